"""Positions of rows within large groups, without sorting a group in one task.

``row_number`` over ``partitionBy(group).orderBy(n)`` sorts every row of a
group in one task, so one hot group (a huge log file) would run on a single
core.  Here a group's positions come from counts instead:

1. identical rows (copies) collapse to one row with their count; Spark
   counts partially in every task, so a hot group of copies never moves whole;
2. rows fall into blocks of ``block`` consecutive order values; the row
   count of every block earlier in the group gives the block's first
   position (a window over block totals: a few rows per group);
3. inside a block a running sum of copy counts gives each distinct row its
   first position (a window over at most ``block`` distinct order values);
4. each distinct row is expanded back to its copies in chunks of at most
   ``chunk`` rows, and the chunks are rebalanced over the cluster (hashed on
   group, order value and chunk) before being expanded, so even one row
   repeated a billion times is written by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import broadcast_if_small

# Consecutive order values ranked together in one window partition.
DEFAULT_BLOCK = 1 << 20

# Copies expanded by one generated row.
DEFAULT_CHUNK = 1 << 16


def positions_within(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    name: str = "position",
    block: int = DEFAULT_BLOCK,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """All rows of ``rows`` with a 0-based ``name`` column: the row's position
    within its ``keys`` group in ``order`` order (a long column).

    Rows that are equal in every column are copies; they get consecutive
    positions.  Other rows that share ``keys`` and ``order`` also get
    consecutive positions, in no particular order among themselves.  NULL
    order values come first, as in an ascending sort.
    """
    cols = rows.columns
    count = "_copies"
    distinct = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias(count))
    blk = F.coalesce(F.floor(F.col(order) / F.lit(block)), F.lit(-1)).cast("long")
    distinct = distinct.withColumn("_blk", blk)

    totals = distinct.groupBy(*keys, "_blk").agg(F.sum(count).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_blk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_block_start"))

    within = Window.partitionBy(*keys, "_blk").orderBy(F.col(order).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = distinct.join(offsets, [*keys, "_blk"]).select(
        *cols,
        count,
        (F.col("_block_start") + F.coalesce(F.sum(count).over(within), F.lit(0))).alias("_first"),
    )

    starts = F.sequence(F.lit(0).cast("long"), F.col(count) - 1, F.lit(chunk).cast("long"))
    pieces = ranked.select(*cols, count, "_first", F.explode(starts).alias("_k")).hint(
        "rebalance", *keys, order, "_k"
    )
    last = F.least(F.col("_k") + F.lit(chunk), F.col(count)) - 1
    return pieces.select(
        *cols, F.explode(F.sequence(F.col("_first") + F.col("_k"), F.col("_first") + last)).alias(name)
    )


def numbered_in_order(rows: DataFrame, key: str, order: Sequence[str], folder: str, name: str = "position") -> DataFrame:
    """``rows`` with a 0-based ``name``: the row's position among those of its ``key`` in ``order``.

    The rows are sorted in ranges over the cluster and written to ``folder``, so
    no key is sorted in one task.  A range's first position is the number of rows
    of its key in all ranges before, from one count per range and key.
    """
    sorted_rows = rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    sorted_rows.select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_row")).write.parquet(folder)
    schema = rows.select("*", F.lit(0).alias("_range"), F.lit(0).cast("long").alias("_row")).schema
    written = rows.sparkSession.read.schema(schema).parquet(folder)
    ranges = written.groupBy(key, "_range").agg(F.count("*").alias("_size"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(key, "_range", "_first", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    return written.join(broadcast_if_small(starts), [key, "_range"]).select(
        *rows.columns, (F.col("_start") + F.col("_row") - F.col("_first")).alias(name)
    )
