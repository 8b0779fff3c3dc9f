"""Language spans of mixed-language texts.

A word's script first narrows the languages it can belong to; character models
(``charlm``), one per language and learned from the labelled texts, then score
it under those that remain.  Viterbi decoding over the words of a text, with a
penalty for each switch, labels the spans.  The text's own language is the one
that holds most of its letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import charlm
from tidemark.sources.tables import read_table

SHAPE = charlm.Shape(order=5, bits=18)
SWITCH = 12.0
FOREIGN_SCRIPT = -25.0
LEAST_SHARE = 0.001
UNKNOWN = "und"
RESULT = "lang string, score double, spans array<struct<lang: string, first_word: int, words: int>>"


def viterbi(scores: np.ndarray, lengths: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best class of each word, for many texts at once.

    ``scores`` holds the words of all texts one after another (words, classes),
    ``lengths`` their number in each text.  All texts advance together, longest
    first, so that the work at each step covers only those still going on.
    """
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    going = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    classes = scores.shape[1]
    total = np.zeros((len(lengths), classes), np.float32)
    back = np.zeros(scores.shape, np.int16)
    own = np.arange(classes, dtype=np.int16)
    for step, n in enumerate(going):
        now, at = total[:n], first[:n] + step
        best = now.argmax(1)
        switched = (now[np.arange(n), best] - switch)[:, None]
        back[at] = np.where(now >= switched, own, best[:, None])
        total[:n] = np.maximum(now, switched) + scores[at]
        if step % 256 == 255:
            total[:n] -= total[:n].max(1, keepdims=True)
    label = np.zeros(len(scores), np.int16)
    state = total.argmax(1)
    for step in range(len(going) - 1, -1, -1):
        n = going[step]
        at = first[:n] + step
        label[at] = state[:n]
        state[:n] = back[at, state[:n]]
    return label


@dataclass
class LanguageModel:
    """Languages and their models; ``detect`` is a column expression for any text column."""

    languages: list[str]
    models: object  # broadcast CharModels

    def _score_words(self, words: list[str]) -> np.ndarray:
        """Per word: log-likelihood under each language against the best one, then its letters."""
        models = self.models.value
        likelihoods, _ = models.log_likelihoods(words)
        scripts = charlm.scripts_of(words)
        used = models.scripts >= np.maximum(LEAST_SHARE * models.scripts.sum(0), 1)
        allowed = used[scripts]
        allowed[~allowed.any(1)] = True
        best = np.where(allowed, likelihoods, -np.inf).max(1, keepdims=True)
        scores = np.where(allowed, np.maximum(likelihoods - best, FOREIGN_SCRIPT), FOREIGN_SCRIPT)
        scores[scripts < 0] = 0
        return np.c_[scores, [len(w) for w in words]].astype(np.float32)

    def detect_texts(self, texts: pd.Series) -> pd.DataFrame:
        rows: list[tuple] = []
        for part in charlm.slices(texts, chars=6_000_000):
            lengths = np.fromiter(map(len, part), np.int64, len(part))
            found = self.models.value.look_up([token for tokens in part for token in tokens], self._score_words, len(self.languages) + 1)
            labels = viterbi(found[:, :-1], lengths)
            ends = np.cumsum(lengths)
            text = np.repeat(np.arange(len(part)), lengths)
            letters = np.bincount(text * len(self.languages) + labels, found[:, -1], len(part) * len(self.languages))
            letters = letters.reshape(len(part), -1)
            starts = np.flatnonzero((np.diff(labels, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
            sizes = np.diff(np.append(starts, len(labels)))
            firsts = np.searchsorted(starts, ends - lengths)
            lasts = np.searchsorted(starts, ends)
            for i, (most, held) in enumerate(zip(letters.argmax(1), letters, strict=True)):
                if not held.sum():
                    rows.append((UNKNOWN, 0.0, []))
                    continue
                begin = ends[i] - lengths[i]
                spans = [
                    {"lang": self.languages[labels[starts[k]]], "first_word": int(starts[k] - begin), "words": int(sizes[k])}
                    for k in range(firsts[i], lasts[i])
                ]
                rows.append((self.languages[most], float(held[most] / held.sum()), spans))
        return pd.DataFrame(rows, columns=["lang", "score", "spans"])

    def detect(self, text: str = "text") -> Column:
        """Struct of the text's language, its share of the letters and the spans.

        A null text, or one without a letter, has the language ``und``, score 0 and no spans.
        """
        if not self.languages:
            return F.from_json(F.lit(f'{{"lang": "{UNKNOWN}", "score": 0.0, "spans": []}}'), RESULT)

        @F.pandas_udf(RESULT)
        def detected(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for part in texts:
                yield self.detect_texts(part)

        return detected(F.col(text))


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows (text, lang) that have both; the languages are the values of ``lang``."""
    spark = labelled.sparkSession
    rows = labelled.select("text", "lang").filter("text is not null and lang is not null")
    languages = sorted(r.lang for r in rows.select("lang").distinct().collect())
    numbers = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1 if languages else F.lit(0)
    models = charlm.train(rows.select("text", numbers.cast("int").alias("cls")), max(len(languages), 1), SHAPE)
    return LanguageModel(languages, spark.sparkContext.broadcast(models))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score (its share of the letters), spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = docs.withColumn("found", fit(docs.filter(~held_out)).detect("text"))
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"), F.col("found.score"), F.col("found.spans")
    )
