"""Answer every logged report request with its preset's report as of its own time.

A request asked at ``as_of`` with preset (step ``s``, lookback ``l``) wants the
buckets ``b`` from ``max(first, L)`` to ``last``, where ``L`` is the first
bucket at or after ``as_of - l``, ``first``/``last`` are the first and last
buckets holding an event newer than the retention cutoff ``R = as_of - 30
days``, and each bucket counts its events newer than ``R``.

Scanning the events once per request would multiply requests by events.
Instead the events are reduced once to small tables and every per-request
question becomes an equi-join:

* ``minutes``: per minute, the count of each stream and the newest moment;
* ``buckets``: the minute counts rolled up to each preset step;
* whether any event lies between ``R`` and bucket ``L`` (so the report starts
  at ``L``): the request is expanded to the days that range touches and joined
  by day to the day's list of non-empty minutes (at most 1,440 entries);
* the request's grid ``L..last`` joined by bucket to ``buckets``;
* the one minute where the retention cutoff can split a reported bucket
  (``R`` within the minute before ``L``): only the events of such minutes
  (a semi-join against the requests' list of them) are reduced to distinct
  moments, joined by minute, and subtracted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timestamps import DAY_US, MINUTE_US, STEP_US
from ..operators.series import expand_ranges
from ..sources.tables import broadcast_if_small
from .report import PRESETS, SERIES

RETENTION_US = 30 * DAY_US


def _floor(us: Column, step: int) -> Column:
    return us - F.pmod(us, F.lit(step))


def _ceil(us: Column, step: int) -> Column:
    return us + F.pmod(-us, F.lit(step))


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests whose preset is exactly a known preset name."""
    return requests.where(F.col("preset").isin(list(PRESETS)))


def rejected_requests(requests: DataFrame) -> DataFrame:
    """How many requests name an unknown preset, by that preset text."""
    return (
        requests.where(~F.coalesce(F.col("preset").isin(list(PRESETS)), F.lit(False)))
        .groupBy("preset")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def _preset_columns() -> tuple[Column, Column]:
    step = lookback = None
    for name, (step_name, delta) in PRESETS.items():
        test = F.col("preset") == name
        s = F.lit(STEP_US[step_name])
        lb = F.lit(int(delta.total_seconds()) * 1_000_000)
        step = F.when(test, s) if step is None else step.when(test, s)
        lookback = F.when(test, lb) if lookback is None else lookback.when(test, lb)
    return step, lookback


def minute_table_schema(series: Sequence[str] = SERIES) -> str:
    """Schema of ``minute_table``, for reading a written one back without inference."""
    return ", ".join(["mstart bigint", *[f"{s} bigint" for s in series], "newest bigint"])


def minute_table(kept: DataFrame, series: Sequence[str] = SERIES) -> DataFrame:
    """Per minute start (epoch microseconds): the count of each series and the
    newest moment.  Its size is bounded by the time span in minutes.

    Every per-request question reads this table several times; callers that
    run on large data write it once and pass the written table, so the events
    are not scanned again for each use.
    """
    ev = kept.select("stream", F.unix_micros("moment").alias("us"))
    return ev.groupBy(_floor(F.col("us"), MINUTE_US).alias("mstart")).agg(
        *[F.count_if(F.col("stream") == s).alias(s) for s in series],
        F.max("us").alias("newest"),
    )


def reports_for_requests(
    kept: DataFrame,
    requests: DataFrame,
    series: Sequence[str] = SERIES,
    minutes: DataFrame | None = None,
) -> DataFrame:
    """``request_id, range_end`` and one count per series for every valid request.

    ``kept`` holds events ``(stream, moment)`` after the keyword filter but
    before any retention cut, since each request has its own cutoff.
    ``minutes`` is ``minute_table(kept, series)``, computed here when not given.
    """
    ev = kept.select("stream", F.unix_micros("moment").alias("us"))
    minute = _floor(F.col("us"), MINUTE_US)
    if minutes is None:
        minutes = minute_table(kept, series)

    step, lookback = _preset_columns()
    req = valid_requests(requests).select(
        "request_id",
        step.alias("step"),
        F.unix_micros("requested_at").alias("as_of"),
        lookback.alias("lookback"),
    )
    req = req.select(
        "*",
        (F.col("as_of") - F.lit(RETENTION_US)).alias("cut"),
        (F.col("as_of") - F.col("lookback") + F.pmod(-(F.col("as_of") - F.col("lookback")), F.col("step"))).alias(
            "lo"
        ),
    )

    # Last bucket: from the newest event overall, if it survives the cutoff.
    # The newest moment is one value, attached as a scalar subquery.
    newest = minutes.agg(F.max("newest")).scalar()
    label_of_newest = _floor(newest, MINUTE_US) + F.lit(MINUTE_US)
    req = req.select(
        "*",
        F.when(
            newest > F.col("cut"),
            label_of_newest - F.pmod(label_of_newest, F.col("step")),
        ).alias("hi"),
    )

    # Does any event newer than the cutoff fall in a bucket at or before lo?
    # Such events have moments in (cut, lo + step - 1 minute).
    until = F.col("lo") + F.col("step") - F.lit(MINUTE_US)
    days = minutes.groupBy(_floor(F.col("mstart"), DAY_US).alias("day")).agg(
        F.collect_list(F.struct("mstart", "newest")).alias("mins")
    )
    probe = req.select(
        "request_id",
        "cut",
        until.alias("until"),
        F.explode(F.sequence(_floor(F.col("cut"), DAY_US), _floor(until - F.lit(1), DAY_US), F.lit(DAY_US))).alias(
            "day"
        ),
    ).where(F.col("until") > F.col("cut"))
    hit = F.exists(
        "mins",
        lambda m: ((m["mstart"] > F.col("cut")) & (m["mstart"] < F.col("until")))
        | ((m["mstart"] <= F.col("cut")) & (m["newest"] > F.col("cut"))),
    )
    early = probe.join(days, "day").groupBy("request_id").agg(F.bool_or(hit).alias("early"))

    # Grid of each request, joined by bucket to the rolled-up counts.
    grid = expand_ranges(
        req.where(F.col("hi") >= F.col("lo")).select("request_id", "step", "cut", "lo", F.col("lo").alias("_first"), F.col("hi").alias("_last")),
        F.col("step"),
    ).withColumnRenamed("_us", "b")
    label = F.col("mstart") + F.lit(MINUTE_US)
    rolled = []
    for step_name in sorted({s for s, _ in PRESETS.values()}):
        size = STEP_US[step_name]
        rolled.append(
            minutes.groupBy(F.lit(size).alias("step"), (label - F.pmod(label, F.lit(size))).alias("b")).agg(
                *[F.sum(s).alias(s) for s in series]
            )
        )
    buckets = rolled[0]
    for r in rolled[1:]:
        buckets = buckets.unionByName(r)
    counted = grid.join(buckets, ["step", "b"], "left")

    # Events at or before the cutoff that still land in bucket lo.
    # Such events lie in the minute before lo or, when the cutoff is lo itself,
    # exactly at lo.
    fix_minute = F.col("lo") - F.lit(MINUTE_US)
    needs_fix = req.where((F.col("cut") >= fix_minute) & (F.col("cut") <= F.col("lo"))).select(
        "request_id", "cut", F.explode(F.array(fix_minute, F.col("lo"))).alias("mstart")
    )
    # Only events of minutes some request must correct are reduced to their
    # distinct moments; the minute list is bounded by the request log.
    fix_minutes = broadcast_if_small(needs_fix.select("mstart").distinct())
    moments = (
        ev.withColumn("mstart", minute)
        .join(fix_minutes, "mstart", "left_semi")
        .groupBy("mstart", "us")
        .agg(*[F.count_if(F.col("stream") == s).alias(s) for s in series])
    )
    fixes = (
        needs_fix.join(moments, "mstart")
        .where(F.col("us") <= F.col("cut"))
        .groupBy("request_id")
        .agg(*[F.sum(s).alias(f"_fix_{s}") for s in series])
    )
    counted = counted.join(fixes, "request_id", "left")
    at_lo = F.col("b") == F.col("lo")
    counted = counted.select(
        "request_id", "b", "lo",
        *[
            (F.coalesce(F.col(s), F.lit(0)) - F.when(at_lo, F.coalesce(F.col(f"_fix_{s}"), F.lit(0))).otherwise(0))
            .cast("long")
            .alias(s)
            for s in series
        ],
    )

    # Start at lo when an earlier kept event exists, else at the first
    # non-empty bucket of the request's own grid.
    nonempty = F.greatest(*[F.col(s) for s in series]) > 0
    per_request = Window.partitionBy("request_id")
    first_nonempty = F.min(F.when(nonempty, F.col("b"))).over(per_request)
    answered = counted.join(early, "request_id", "left").withColumn("_first", first_nonempty)
    start = F.when(F.coalesce(F.col("early"), F.lit(False)), F.col("lo")).otherwise(F.col("_first"))
    return answered.where(F.col("b") >= start).select(
        "request_id", F.timestamp_micros("b").alias("range_end"), *series
    )
