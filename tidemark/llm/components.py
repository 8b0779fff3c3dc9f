"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.stages import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among them.

    With ``larger`` the larger neighbours move; otherwise each node and its
    smaller neighbours do.  ``edges`` has every link once, as (low, high).
    """
    centre, other = ("low", "high") if larger else ("high", "low")
    if larger:
        both = edges.union(edges.select(F.col("high").alias("low"), F.col("low").alias("high")))
        edges, centre, other = both, "low", "high"
    least = edges.groupBy(F.col(centre).alias("centre")).agg(F.least(F.min(other), F.first(centre)).alias("least"))
    moved = edges.withColumnRenamed(centre, "centre").join(least, "centre")
    if larger:
        moved = moved.filter(F.col(other) > F.col("centre")).select(F.col("least").alias("low"), F.col(other).alias("high"))
    else:
        moved = moved.select(F.col("least").alias("low"), F.col(other).alias("high")).union(
            moved.select(F.col("least").alias("low"), F.col("centre").alias("high"))
        )
    return moved.filter("low < high").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component): each linked id with the smallest id it can reach.

    ``edges`` has columns low and high with low < high.  Each round at least
    halves the longest chain in practice, so few rounds are needed; every round
    is written out.  No links give no rows.
    """
    edges = stored(edges.select("low", "high").distinct(), "components")
    before = None
    while True:
        edges = stored(_star(_star(edges, larger=True), larger=False), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct()
            )
        before = now
