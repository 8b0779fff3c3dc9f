"""Each event with the latest earlier entry of the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOUND = "struct<moment: timestamp, value: string>"


def join_latest(events: DataFrame, entries: DataFrame, keys: Sequence[str], block_seconds: int = 3600) -> DataFrame:
    """``events`` with ``found``: moment and value of the latest entry of their key, not after their own moment.

    Both sides have ``keys`` and ``moment``; entries have a text ``value`` too.
    Of entries at one moment the smallest value counts.  Without an entry, or
    with a null in a key, ``found`` is NULL.

    Time is cut into blocks.  A window finds the entry within an event's own
    block, and the last entry of the blocks before is taken over where it finds
    none, so a busy key is spread over as many tasks as it has blocks.
    """
    usable = F.col("moment").isNotNull()
    for key in keys:
        usable = usable & F.col(key).isNotNull()
    best = entries.where(usable).groupBy(*keys, "moment").agg(F.min("value").alias("value"))
    event = F.struct(*events.columns)
    rows = (
        events.select(*keys, "moment", event.alias("_event"), F.lit(None).cast(FOUND).alias("_entry"))
        .unionByName(best.select(*keys, "moment", F.struct("moment", "value").alias("_entry")), allowMissingColumns=True)
        .withColumn("_block", F.floor(F.unix_seconds("moment") / F.lit(block_seconds)))
    )
    until_now = Window.partitionBy(*keys, "_block").orderBy("moment").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*keys, "_block").agg(F.max("_entry").alias("_last"))
    carried = blocks.select(*keys, "_block", F.max("_last").over(before).alias("_carried"))
    return (
        rows.withColumn("_own", F.max("_entry").over(until_now))
        .where("_event is not null")
        .join(carried, [*keys, "_block"], "left")
        .select("_event.*", F.coalesce("_own", "_carried").alias("found"))
    )
