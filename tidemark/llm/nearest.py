"""Exact search for the vectors with the largest inner products.

Each vector is summarised by the means and deviations of its segments, at a
coarse and a fine resolution.  By the Cauchy-Schwarz inequality in each segment,
two summaries bound the inner product from above, and so the distance from below.
Only candidates whose coarse and then fine bound still reach a query's best
results so far are compared in full, so the result is exact.

Queries and candidates are dealt to blocks of a bounded size; each pair of
blocks is one task's work, and only its best results move on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.stages import stored
from tidemark.sources.tables import read_table

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 16384
SEGMENTS = (4, 16)
TOGETHER = 64  # queries compared at a time
SCALE = 64
LIMIT = (1 << 63) - 1


def summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Weighted segment means, then deviations; the product of two summaries bounds the inner product."""
    width = -(-vectors.shape[1] // segments)
    padded = np.zeros((len(vectors), segments * width))
    padded[:, : vectors.shape[1]] = vectors
    parts = padded.reshape(len(vectors), segments, width)
    means = parts.mean(2)
    return np.concatenate([means * np.sqrt(width), np.linalg.norm(parts - means[:, :, None], axis=2)], axis=1)


def products(candidates: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Exact integer inner products, one column per query, held within 64 bits."""
    if np.abs(candidates).max(initial=0) * np.abs(queries).max(initial=0) * max(queries.shape[1], 1) < 2**53:
        return (candidates @ queries.T).astype(np.int64)
    others = [[int(b) for b in query] for query in queries]
    whole = [[sum(int(a) * b for a, b in zip(row, query, strict=True)) for query in others] for row in candidates]
    return np.array([[max(-LIMIT, min(LIMIT, x)) for x in row] for row in whole], np.int64).reshape(len(candidates), len(queries))


def best_in_block(query_ids, queries, ids, candidates, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query: its id, and the ids and products of its ``k`` best candidates, ties to the smaller id.

    Queries are taken some at a time.  A candidate stays as long as its bound
    reaches what any of them needs.
    """
    levels = [(summary(queries, s), summary(candidates, s)) for s in SEGMENTS]
    for first in range(0, len(queries), TOGETHER):
        part = slice(first, first + TOGETHER)
        own = ids[:, None] == query_ids[part][None, :]
        least = np.full(own.shape[1], -LIMIT)
        coarse = np.where(own, -np.inf, levels[0][1] @ levels[0][0][part].T)
        if len(ids) > k:
            promising = np.argpartition(-coarse, k, axis=0)[:k]
            for i, rows in enumerate(promising.T):
                if not own[rows, i].any():
                    least[i] = products(candidates[rows], queries[part][i : i + 1]).min()
        open_ = np.arange(len(ids))
        for asked, others in levels:
            bound = others[open_] @ asked[part].T
            open_ = open_[(bound + 1e-9 * np.abs(bound) + 1e-6 >= least).any(axis=1)]
        exact = products(candidates[open_], queries[part])
        for i, query_id in enumerate(query_ids[part]):
            rows = np.flatnonzero((exact[:, i] >= least[i]) & ~own[open_, i])
            if len(rows) > k:
                # All that equal the k-th best stay until ids decide.
                rows = rows[exact[rows, i] >= np.partition(exact[rows, i], -k)[-k]]
            order = rows[np.lexsort((ids[open_[rows]], -exact[rows, i]))[:k]]
            yield query_id, ids[open_[order]], exact[order, i]


def largest_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = SCALE) -> DataFrame:
    """The ``k`` best candidates of each query: query_id, rank from 1, vec_id, score.

    ``vectors`` has vec_id and embedding.  Components become floor(scale * x).
    All rows but those with the query's id are candidates.  Of rows that repeat a
    query's id, the one with the smallest vector asks.  Null vectors, those
    with a null or non-finite component and rows without an id take no part;
    shorter vectors count as filled up with zeros.  Products beyond 64 bits are
    held at the limit.  An empty table gives no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("scaled"), F.coalesce(is_query, F.lit(False)).alias("is_query"))

    def floored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(scaled=[np.floor(np.asarray(v, np.float64)).tobytes() for v in batch["scaled"]])

    ready = stored(rows.mapInPandas(floored, "vec_id long, scaled binary, is_query boolean"), "nearest/vectors")
    total, asked = ready.agg(F.count("*"), F.count_if("is_query")).first()
    query_blocks, blocks = max(1, -(-asked // QUERY_BLOCK)), max(1, -(-total // CANDIDATE_BLOCK))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    own = F.xxhash64("vec_id")
    sides = (
        ready.filter("is_query").groupBy("vec_id").agg(F.min("scaled").alias("scaled"), F.lit(True).alias("is_query"))
        .withColumn("query_block", F.pmod(own, F.lit(query_blocks)).cast("int")).withColumn("block", every(blocks))
        .unionByName(
            ready.withColumn("is_query", F.lit(False)).withColumn("block", F.pmod(own, F.lit(blocks)).cast("int")).withColumn("query_block", every(query_blocks))
        )
    )

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        width = max(map(len, rows["scaled"])) // 8
        matrix = np.frombuffer(b"".join(v.ljust(8 * width, b"\0") for v in rows["scaled"]), np.float64).reshape(len(rows), width)
        asked, ids = rows["is_query"].to_numpy(bool), rows["vec_id"].to_numpy()
        found = [
            pd.DataFrame({"query_id": query, "vec_id": near, "score": score})
            for query, near, score in best_in_block(ids[asked], matrix[asked], ids[~asked], matrix[~asked], k)
        ]
        return pd.concat(found) if found else pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "vec_id", "score")})

    best = sides.groupBy("query_block", "block").applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return largest_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
