"""Toxicity scores from class-conditional Kneser-Ney models.

Two character models (``charlm``), one of toxic and one of ordinary texts, give
every word of a text two log-likelihoods.  Their difference, also taken per
letter, is high for the expressions that mark toxic texts, and close to zero
for anything rare, since both models fall back to the same shared counts.  A
text is judged by its most telling expressions and by how many it holds for its
length; a logistic curve fitted on labelled texts that the models have not seen
turns that into a score from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import charlm
from tidemark.sources.tables import read_table

SHAPE = charlm.Shape(order=6, bits=18)
TELLING = 4.0
# Most labelled texts to learn from.  Their ids and labels are broadcast, so no text is shuffled.
MODEL_ROWS = 200_000
CURVE_ROWS = 20_000
THRESHOLD = 0.3


def text_signs(texts: pd.Series, look_up: Callable[[list[str]], np.ndarray]) -> np.ndarray:
    """Per text: highest difference, highest per letter, telling words, words (both as logarithms)."""
    signs = []
    for part in charlm.slices(texts):
        lengths = np.fromiter(map(len, part), np.int64, len(part))
        found = np.zeros((len(part), 4))
        full = np.flatnonzero(lengths)
        if len(full):
            first = (np.cumsum(lengths) - lengths)[full]
            scored = look_up([token for tokens in part for token in tokens])
            found[full, 0] = np.maximum.reduceat(scored[:, 0], first)
            found[full, 1] = np.maximum.reduceat(scored[:, 1], first)
            found[full, 2] = np.log1p(np.add.reduceat((scored[:, 0] > TELLING).astype(float), first))
            found[full, 3] = np.log(lengths[full])
        signs.append(found)
    return np.concatenate(signs) if signs else np.zeros((0, 4))


def _curve(signs: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression on ``signs`` and a constant, by Newton steps."""
    shift, scale = signs.mean(0), signs.std(0) + 1e-6
    rows = np.c_[(signs - shift) / scale, np.ones(len(signs))]
    weights = np.zeros(rows.shape[1])
    ridge = np.diag([0.1] * signs.shape[1] + [1e-6])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = (rows * (chance * (1 - chance))[:, None]).T @ rows + ridge + 1e-9 * np.eye(len(weights))
        weights += np.linalg.solve(slope, rows.T @ (toxic - chance) - ridge @ weights)
    weights[:-1] /= scale
    weights[-1] -= weights[:-1] @ shift
    return weights


@dataclass
class ToxicityModel:
    """Fitted models and curve; ``score`` is a column expression for any text column."""

    models: object  # broadcast CharModels
    weights: np.ndarray | None

    def _signs(self, texts: pd.Series) -> np.ndarray:
        def differences(words: list[str]) -> np.ndarray:
            likelihoods, letters = self.models.value.log_likelihoods(words)
            apart = likelihoods[:, 1] - likelihoods[:, 0]
            return np.stack([apart, apart / np.maximum(letters, 1)], axis=1)

        return text_signs(texts, lambda tokens: self.models.value.look_up(tokens, differences, 2))

    def score(self, text: str = "text") -> Column:
        """Score from 0 to 1.  A null or empty text scores as one without telling words."""
        if self.weights is None:
            return F.lit(0.0)
        weights = self.weights

        @F.pandas_udf("double")
        def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for part in texts:
                total = self._signs(part) @ weights[:-1] + weights[-1]
                yield pd.Series(1 / (1 + np.exp(-np.clip(total, -30, 30))))

        return scored(F.col(text))


def fold_of(doc_id: str = "doc_id") -> Column:
    """Remainder by 4 of the CRC-32 of the id as text: a stable split of the documents."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4


def fit(docs: DataFrame, labels: DataFrame, held_out: int = 2, curve_fold: int = 3) -> ToxicityModel:
    """Learn from the labelled texts (labels: doc_id, toxic 0/1) outside the fold ``held_out``.

    The models count up to ``MODEL_ROWS`` whole labelled texts, a sample by hashed
    id if there are more.  The logistic curve is fitted on up to ``CURVE_ROWS``
    labelled texts of ``curve_fold``, which the models have not seen.  Rows with a null id, text or label teach nothing; a text
    labelled both ways counts as toxic.  Without examples of both kinds every
    text scores 0.
    """
    spark = docs.sparkSession
    marks = (
        labels.filter("doc_id is not null and toxic is not null")
        .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("cls")).filter("cls in (0, 1)")
    )
    texts = docs.select("doc_id", "text").filter("text is not null")
    taught = ~fold_of().isin(held_out, curve_fold)

    def sample(of: Column, rows: int) -> DataFrame:
        return F.broadcast(marks.filter(of).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    models = charlm.train(texts.join(sample(taught, MODEL_ROWS), "doc_id"), 2, SHAPE, once_per_text=True)
    model = ToxicityModel(spark.sparkContext.broadcast(models), None)
    shown = sample(fold_of() == curve_fold, CURVE_ROWS)

    def signs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(model._signs(batch["text"]), columns=list("abcd")).assign(cls=batch["cls"].to_numpy())

    seen = texts.join(shown, "doc_id").mapInPandas(signs, "a double, b double, c double, d double, cls int").toPandas()
    toxic = seen["cls"].to_numpy(float)
    if 0 < toxic.sum() < len(toxic) and models.top.any(0).all():
        model.weights = _curve(seen[list("abcd")].to_numpy(), toxic)
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a column ``toxicity``, learned from the labelled ones."""
    return docs.withColumn("toxicity", fit(docs, labels).score("text"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score (0 to 1), predicted (1 from a score of 0.3)."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return scored.select(
        "doc_id",
        (fold_of() == 2).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
