"""Mixing of sources to target weights in a tree of domains, languages and sources.

A token budget flows down the tree.  Siblings share their parent's budget by
weight; one that cannot use its share leaves the rest to its siblings, and only
when all of them are exhausted does it go back to the parent's own siblings.  A
leaf can supply its documents ``max_epochs`` times.  Its share is filled with
whole epochs and a prefix of the next one, in an order seeded for each epoch.

Only token counts per leaf and per slice of the order are gathered.  The chosen
documents are found by comparing their place in the order with one cut per leaf,
so no text is shuffled and no leaf is sorted, however much of the data it holds.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.stages import stored
from tidemark.llm.tokens import share_vocabulary, worker_encoder
from tidemark.sources.tables import read_table

LEVELS = ("domain", "language", "origin")
SLICES = 4096
SEED = 9
MAX_EPOCHS = 2

# Production weights.  Paths that are not listed weigh 1 beside their siblings.
CRAWLED = ("src0",)
WEIGHTS = {("crawled",): 0.3, ("collected",): 0.7, ("crawled", "en"): 2.0, ("collected", "en"): 2.0}


def token_count(spark: SparkSession, text: str = "text", vocabulary: str | None = None) -> Column:
    """Tokens of a text with its end mark; a null text has the end mark only."""
    shared = share_vocabulary(spark, vocabulary)

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = worker_encoder(shared)
        for part in texts:
            yield pd.Series([len(encoder.encode(text or "")) // 4 + 1 for text in part], dtype="int64")

    return count(F.col(text))


def share_budget(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Split the column ``budget`` of each group of siblings by weight, capped by ``capacity``.

    ``nodes`` has the columns ``parents``, budget (equal among siblings), weight
    and capacity.  The result has the column ``share``; the shares of siblings
    add up to their budget or, if that is less, to their capacities.
    """
    order = Window.partitionBy(*parents).orderBy(F.col("capacity") / F.col("weight"), *[c for c in LEVELS if c in nodes.columns])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    used = F.coalesce(F.sum("capacity").over(before), F.lit(0))
    rest = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rate = (F.col("budget") - used) / rest
    return (
        nodes.withColumn("rate", rate)
        .withColumn("full", F.col("capacity") <= F.col("weight") * F.col("rate"))
        .withColumn("rate", F.first(F.when(~F.col("full"), F.col("rate")), ignorenulls=True).over(whole))
        .withColumn("share", F.when(F.col("full"), F.col("capacity").cast("double")).otherwise(F.greatest(F.lit(0.0), F.col("weight") * F.col("rate"))))
        .drop("rate", "full")
    )


def plan_leaves(leaves: DataFrame, weights: Mapping[tuple[str, ...], float], budget: float | None, max_epochs: int) -> DataFrame:
    """``leaves`` (the levels, tokens) with each leaf's ``share`` of the budget in tokens."""
    spark = leaves.sparkSession
    rows = [(*path, *[None] * (len(LEVELS) - len(path)), float(weight)) for path, weight in weights.items()]
    given = spark.createDataFrame(rows, ", ".join(f"w_{c} string" for c in LEVELS) + ", given double")
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    left_out = F.lit(False)
    for path, weight in weights.items():
        if weight == 0:
            left_out = left_out | reduce(and_, (F.col(level) == name for level, name in zip(LEVELS, path)))
    # What is left out supplies nothing, so its weight no longer matters.
    capacity = leaves.withColumn("capacity", F.when(left_out, 0).otherwise(F.col("tokens") * max_epochs))
    total = F.lit(float(budget)) if budget is not None else F.sum("tokens").over(Window.partitionBy())
    shares = None
    for depth in range(1, len(LEVELS) + 1):
        own, parents = list(LEVELS[:depth]), list(LEVELS[: depth - 1])
        nodes = capacity.groupBy(*own).agg(F.sum("capacity").alias("capacity"), F.sum("tokens").alias("tokens"))
        nodes = nodes.withColumn("budget", total) if shares is None else nodes.join(shares, parents)
        match = [F.col(f"w_{c}").eqNullSafe(F.col(c) if c in own else F.lit(None)) for c in LEVELS]
        nodes = nodes.join(given, match, "left").withColumn("weight", F.when(F.col("given") > 0, F.col("given")).otherwise(1.0))
        shares = share_budget(nodes, parents).select(*own, F.col("share").alias("budget"))
    return leaves.join(shares.withColumnRenamed("budget", "share"), list(LEVELS))


def place_in_epoch(epoch: Column, doc_id: str = "doc_id", seed: int = SEED) -> Column:
    """A document's place in the seeded order of an epoch, as a number from 0 up to 2**62."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch.cast("int"), F.col(doc_id)), 2)


def choose(
    docs: DataFrame,
    domain: Column,
    weights: Mapping[tuple[str, ...], float] = WEIGHTS,
    budget: float | None = None,
    max_epochs: int = MAX_EPOCHS,
    vocabulary: str | None = None,
) -> DataFrame:
    """Rows of ``docs`` (doc_id, text, lang, source and others) as ``doc``, each as often as it is chosen, with its ``epoch`` from 1.

    ``domain`` says which domain a row belongs to; the tree's other levels are
    ``lang`` and ``source``.  Weights are given by path, such as ("web", "en");
    what weighs 0 is left out.
    The budget counts tokens and defaults to those of all documents.  A null
    domain, language or source is a node of its own, called ``unknown``.  Rows
    with equal ids stand at the same place of the order.  An empty table gives no
    rows.  Each leaf gets its share less at most one document's tokens.
    """
    spark = docs.sparkSession
    keys = [F.coalesce(c.cast("string"), F.lit("unknown")) for c in (domain, F.col("lang"), F.col("source"))]
    named = [key.alias(name) for key, name in zip(keys, LEVELS, strict=True)]
    counted = stored(docs.select("doc_id", *named, token_count(spark, "text", vocabulary).alias("tokens")), "mixing/tokens")
    leaves = counted.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    plan = stored(
        plan_leaves(leaves, weights, budget, max_epochs)
        .withColumn("epochs", F.floor(F.col("share") / F.col("tokens")).cast("int"))
        .withColumn("rest", F.col("share") - F.col("epochs") * F.col("tokens")),
        "mixing/plan",
    )
    # The last epoch's prefix: whole slices of the order first, then single documents of the slice where the share ends.
    placed = counted.join(plan.select(*LEVELS, "epochs", "rest"), list(LEVELS)).withColumn("place", place_in_epoch(F.col("epochs") + 1))
    width = (1 << 62) // SLICES
    piece = (F.col("place") / width).cast("int")
    running = Window.partitionBy(*LEVELS).orderBy("piece")
    slices = (
        placed.groupBy(*LEVELS, piece.alias("piece")).agg(F.sum("tokens").alias("own"), F.first("rest").alias("rest"))
        .withColumn("before", F.sum("own").over(running) - F.col("own"))
        .filter((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("own") > F.col("rest")))
    )
    inside = Window.partitionBy(*LEVELS).orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    ends = (
        placed.withColumn("piece", piece).join(slices.select(*LEVELS, "piece", "before"), [*LEVELS, "piece"])
        .withColumn("reached", F.col("before") + F.sum("tokens").over(inside))
        .groupBy(*LEVELS, "piece").agg(F.max(F.when(F.col("reached") <= F.col("rest"), F.col("place"))).alias("last"))
        .select(*LEVELS, F.coalesce("last", F.col("piece").cast("long") * width - 1).alias("cut"))
    )
    cuts = stored(plan.join(ends, list(LEVELS), "left").select(*[F.col(c).alias(f"_{c}") for c in LEVELS], F.col("epochs").alias("_epochs"), F.coalesce("cut", F.lit(-1)).alias("_cut")), "mixing/cuts")
    times = F.col("_epochs") + (place_in_epoch(F.col("_epochs") + 1, "doc.doc_id") <= F.col("_cut")).cast("int")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), *[key.alias(f"_{name}") for key, name in zip(keys, LEVELS, strict=True)])
    chosen = rows.join(cuts, [f"_{name}" for name in LEVELS]).withColumn("_times", times).filter("_times > 0")
    return chosen.select("doc", F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("epoch"))


def mix(docs: DataFrame, *args, **kwargs) -> DataFrame:
    """The chosen rows of ``choose`` with the columns of ``docs`` and ``epoch``, which takes the place of a column of that name."""
    columns = [F.col(f"doc.`{c}`") for c in docs.columns if c.lower() != "epoch"]
    return choose(docs, *args, **kwargs).select(*columns, "epoch")


def production_domain(source: str = "source") -> Column:
    """``crawled`` for the crawled sources, ``collected`` for all others."""
    return F.when(F.col(source).isin(*CRAWLED), "crawled").when(F.col(source).isNotNull(), "collected")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed to the production weights: doc_id, lang, source and epoch of each chosen copy."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return mix(docs, production_domain()).select("doc_id", "lang", "source", "epoch")
