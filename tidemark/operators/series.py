"""Time series of event counts: buckets, alignment, gap fill, long form.

Counting is one grouped aggregation with a conditional count per series, so
two or more streams are aligned without a join and each input is scanned
once.  Spark aggregates partially inside every task before the shuffle, so
the shuffle carries at most (tasks x buckets) rows whatever the skew of the
input.  Everything after the aggregation runs on the small bucket table.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timestamps import STEP_US, ceil_to, floor_to, minute_label, to_micros

# Buckets of a gap expanded together when gaps are spread.
GAP_CHUNK = 4096


def bucket_of(moment: Column, step: str = "minute", label: str = "end") -> Column:
    """Bucket of an event: its one-minute label, floored to ``step`` (UTC).

    With the default end label a minute ending at 11:00 belongs to hour 11:00,
    so the last minute of an hour or day counts in the next one.
    """
    minute = minute_label(moment, label)
    if step == "minute":
        return minute
    return floor_to(minute, STEP_US[step])


def series_counts(
    events: DataFrame,
    streams: Sequence[str],
    step: str = "minute",
    label: str = "end",
    key: str = "range_end",
    keep: Column | None = None,
) -> DataFrame:
    """One row per non-empty bucket with one ``long`` count column per stream.

    Buckets without events have no row; a missing stream counts 0.

    ``keep`` counts only rows meeting a condition, tested inside the
    aggregation instead of in a filter.  Use it when ``moment`` is parsed
    from text: Catalyst copies a filter's expression below the projection
    that computes it, so a filter on a parsed moment would parse every line
    again; a condition inside the aggregate is evaluated once per row.
    """
    bucket = bucket_of(F.col("moment"), step, label)
    if keep is None:
        return events.groupBy(bucket.alias(key)).agg(
            *[F.count_if(F.col("stream") == s).alias(s) for s in streams]
        )
    counted = events.groupBy(bucket.alias(key)).agg(
        *[F.count_if(keep & (F.col("stream") == s)).alias(s) for s in streams]
    )
    return counted.where(F.greatest(*[F.col(s) for s in streams], F.lit(0)) > 0)


def long_counts(events: DataFrame, step: str = "minute", label: str = "end", key: str = "range_end") -> DataFrame:
    """Counts per ``(stream, bucket)`` for any number of streams, in long form."""
    return events.groupBy("stream", bucket_of(F.col("moment"), step, label).alias(key)).agg(
        F.count(F.lit(1)).alias("count")
    )


def expand_ranges(ranges: DataFrame, step_us: Column) -> DataFrame:
    """Every bucket ``_us`` from ``_first`` to ``_last`` (microseconds) of each row, with its other columns.

    Long ranges are cut into chunks of GAP_CHUNK buckets that are spread over the
    cluster, so no array and no task holds a whole gap, however far it reaches.
    """
    step_us = step_us.cast("long")
    size = step_us * GAP_CHUNK
    others = [c for c in ranges.columns if c != "_first"]
    chunks = ranges.select(*others, F.explode(F.sequence("_first", "_last", size)).alias("_first")).hint("rebalance", "_first")
    last = F.least(F.col("_first") + size - step_us, F.col("_last"))
    others.remove("_last")
    return chunks.select(*others, F.explode(F.sequence("_first", last, step_us)).alias("_us"))


def fill_gaps(
    counts: DataFrame,
    step: str,
    value_cols: Sequence[str],
    key: str = "range_end",
    start_at: str | _dt.datetime | None = None,
) -> DataFrame:
    """Add a zero row for every empty bucket between the first and last one.

    The grid spans the data's own first and last bucket; it is not padded to
    any "now".  ``start_at`` cuts the grid's start to the first bucket at or
    after that instant, which equals filling first and filtering after, while
    never building buckets that a later lookback filter would drop.

    Each bucket looks up the next one with ``lead`` and emits itself plus the
    empty buckets up to that next one, so the bucket table is read once and
    no join is needed.  The window has no partition key: it runs over the
    bucket table, whose size is bounded by the time span divided by the
    step, never over events.  Filters on the result cannot travel below the
    window into the event scan.
    """
    step_us = STEP_US[step]
    here = F.unix_micros(F.col(key))
    following = F.unix_micros(F.lead(key).over(Window.orderBy(key)))
    with_next = counts.select(key, *value_cols, here.alias("_here"), following.alias("_next"))
    first = F.col("_here")
    if start_at is not None:
        first = F.greatest(first, F.unix_micros(ceil_to(F.timestamp_micros(F.lit(to_micros(start_at))), step_us)))
    last = F.coalesce(F.col("_next") - F.lit(step_us), F.col("_here"))
    ranges = with_next.where(first <= last).select(*value_cols, "_here", first.alias("_first"), last.alias("_last"))
    grid = expand_ranges(ranges, F.lit(step_us))
    own = F.col("_us") == F.col("_here")
    return grid.select(
        F.timestamp_micros("_us").alias(key),
        *[F.when(own, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("long").alias(c) for c in value_cols],
    )


def fill_gaps_per_series(
    counts: DataFrame,
    step: str,
    series: str = "topic",
    value: str = "count",
    key: str = "range_end",
    start_at: str | _dt.datetime | None = None,
) -> DataFrame:
    """Gap fill in long form: every series present gets a row for every bucket
    of the common grid (first to last bucket over all series), zero when empty.

    Within a series each bucket emits itself and the empty buckets up to the
    series' next bucket; a series' first bucket also emits the grid's start
    and its last one the grid's end.  The windows run over the bucket table
    (series times buckets), never over events, and no join is needed.
    """
    step_us = STEP_US[step]
    in_series = Window.partitionBy(series).orderBy(key)
    everywhere = Window.partitionBy()
    here = F.unix_micros(F.col(key))
    marked = counts.select(
        series, key, value,
        here.alias("_here"),
        F.unix_micros(F.lag(key).over(in_series)).alias("_prev"),
        F.unix_micros(F.lead(key).over(in_series)).alias("_next"),
        F.unix_micros(F.min(key).over(everywhere)).alias("_lo"),
        F.unix_micros(F.max(key).over(everywhere)).alias("_hi"),
    )
    first = F.when(F.col("_prev").isNull(), F.col("_lo")).otherwise(F.col("_here"))
    if start_at is not None:
        first = F.greatest(first, F.unix_micros(ceil_to(F.timestamp_micros(F.lit(to_micros(start_at))), step_us)))
    last = F.coalesce(F.col("_next") - F.lit(step_us), F.col("_hi"))
    ranges = marked.where(first <= last).select(series, value, "_here", first.alias("_first"), last.alias("_last"))
    grid = expand_ranges(ranges, F.lit(step_us))
    own = F.col("_us") == F.col("_here")
    return grid.select(
        F.timestamp_micros("_us").alias(key),
        series,
        F.when(own, F.coalesce(F.col(value), F.lit(0))).otherwise(F.lit(0)).cast("long").alias(value),
    )


def series_extent(counts: DataFrame, key: str = "range_end") -> DataFrame:
    """First and last label of a series, as one row."""
    return counts.agg(F.min(key).alias("first"), F.max(key).alias("last"))


def to_long(series: DataFrame, value_cols: Sequence[str], key: str = "range_end") -> DataFrame:
    """One row per (label, series name) with its count: the data behind a line chart."""
    return series.unpivot(key, list(value_cols), "series", "count")
