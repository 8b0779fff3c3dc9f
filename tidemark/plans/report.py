"""Requests against failed responses over time: the traffic report.

Plan, for events ``(stream, moment, text)``:

1. retention: keep ``moment > as_of - 30 days``;
2. responses: drop lines mentioning an accepted level (or, optionally, keep
   only lines whose level token is accepted);
3. count per end-labelled minute, re-bucketed to the preset's step;
4. zero-fill the grid between the first and last bucket;
5. keep buckets at or after ``as_of - lookback``.

Steps 1-3 are one scan and one partial+final aggregation; steps 4-5 run on
the bucket table, whose size is bounded by the time span, not the data.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import (
    DEFAULT_ACCEPTED_LEVELS,
    app_page,
    level_accepted,
    mentions_any,
    request_target,
    split_target,
    strip_line,
    token_at,
)
from ..functions.timestamps import STEP_US, as_utc_literal, ceil_to, floor_to, to_micros
from ..operators.filters import RETENTION, exclude_keywords, keyword_match, retention_filter
from ..operators.latest import join_latest
from ..operators.series import (
    bucket_of,
    fill_gaps,
    fill_gaps_per_series,
    long_counts,
    series_counts,
    to_long,
)
from ..sources.tables import computed_once

# Report presets: name -> (bucket step, lookback).  '1m' means 30 days.
PRESETS = {
    "1h": ("minute", _dt.timedelta(hours=1)),
    "1d": ("hour", _dt.timedelta(days=1)),
    "7d": ("day", _dt.timedelta(days=7)),
    "1m": ("day", _dt.timedelta(days=30)),
}

DEFAULT_PRESET = "1d"
SERIES = ("requests", "responses")


def preset(name: str) -> tuple[str, _dt.timedelta]:
    """Step and lookback of a preset; a clear ``ValueError`` for an unknown name."""
    try:
        return PRESETS[name]
    except (KeyError, TypeError):
        raise ValueError(f"unknown report preset {name!r}; expected one of {sorted(PRESETS)}") from None


def keep_events(
    events: DataFrame,
    as_of: str | _dt.datetime,
    failure_streams: Iterable[str] = ("responses",),
    keywords: Iterable[str] = DEFAULT_ACCEPTED_LEVELS,
    retention: _dt.timedelta = RETENTION,
    failure_suffix: str | None = None,
) -> DataFrame:
    """Retention cut, then keyword exclusion on the failure streams.

    ``failure_suffix`` instead marks as failure streams all streams whose name
    ends with it, e.g. every topic ending in 'responses'.
    """
    kept = retention_filter(events, as_of, retention)
    if failure_suffix is not None:
        return exclude_keywords(kept, keywords, stream_test=F.col("stream").endswith(failure_suffix))
    return exclude_keywords(kept, keywords, streams=list(failure_streams))


def keep_events_by_level(
    events: DataFrame,
    as_of: str | _dt.datetime,
    failure_streams: Iterable[str] = ("responses",),
    accept: Sequence[str] = DEFAULT_ACCEPTED_LEVELS,
    position: int = 2,
    retention: _dt.timedelta = RETENTION,
) -> DataFrame:
    """Retention cut, then keep failure-stream lines whose level token is accepted.

    The level is the token at ``position`` of the stripped line with one
    leading '[' and one trailing ']' removed; mentions elsewhere do not count.
    """
    kept = retention_filter(events, as_of, retention)
    level = F.regexp_replace(token_at(strip_line(F.col("text")), position), r"^\[|\]$", "")
    on_failure = F.col("stream").isin(list(failure_streams))
    return kept.where(~on_failure | level_accepted(level, accept))


def keep_condition(
    as_of: str | _dt.datetime,
    failure_streams: Iterable[str] = ("responses",),
    keywords: Iterable[str] = DEFAULT_ACCEPTED_LEVELS,
    retention: _dt.timedelta = RETENTION,
) -> Column:
    """The test of ``keep_events`` as one condition, for counting in place."""
    as_of_dt = _dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    fresh = F.col("moment") > as_utc_literal(as_of_dt - retention)
    failure = F.col("stream").isin(list(failure_streams))
    return fresh & ~(failure & keyword_match(F.col("text"), list(keywords)))


def build_report(
    kept: DataFrame,
    as_of: str | _dt.datetime,
    preset_name: str = DEFAULT_PRESET,
    series: Sequence[str] = SERIES,
    label: str = "end",
    keep: Column | None = None,
) -> DataFrame:
    """Gap-free counts per bucket of the preset over its lookback, from kept events.

    Columns: ``range_end`` (``range_start`` with ``label="start"``) and one
    ``long`` count per series.  No kept events give no rows.  With ``keep``,
    ``kept`` may hold all events and only those meeting ``keep`` count.
    """
    step, lookback = preset(preset_name)
    key = "range_end" if label == "end" else "range_start"
    as_of_dt = _dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    counts = series_counts(kept, series, step=step, label=label, key=key, keep=keep)
    filled = fill_gaps(counts, step, series, key=key, start_at=as_of_dt - lookback)
    return filled.orderBy(key)


def traffic_report(
    events: DataFrame,
    as_of: str | _dt.datetime,
    preset_name: str = DEFAULT_PRESET,
    keywords: Iterable[str] = DEFAULT_ACCEPTED_LEVELS,
    label: str = "end",
) -> DataFrame:
    """Requests against failed responses for a preset, from ``(stream, moment, text)`` events."""
    preset(preset_name)
    return build_report(keep_events(events, as_of, keywords=keywords), as_of, preset_name, label=label)


def aligned_counts(kept: DataFrame, series: Sequence[str] = SERIES) -> DataFrame:
    """Per end-labelled minute, the count of each series; 0 where one is missing."""
    return series_counts(kept, series, step="minute")


def dense_series(kept: DataFrame, step: str, series: Sequence[str] = SERIES) -> DataFrame:
    """Counts per bucket, zero-filled from the first to the last bucket, no lookback."""
    return fill_gaps(series_counts(kept, series, step=step), step, series)


def report_extent(
    kept: DataFrame,
    as_of: str | _dt.datetime,
    preset_name: str = DEFAULT_PRESET,
) -> DataFrame:
    """First and last minute label of the kept events and of the report's rows.

    The report is gap-filled, so its rows run from the later of its first
    bucket and the lookback start to its last bucket; the extent follows from
    one aggregation without building the report.
    """
    step, lookback = preset(preset_name)
    as_of_dt = _dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    minute = bucket_of(F.col("moment"), "minute")
    agg = kept.agg(F.min(minute).alias("merged_first"), F.max(minute).alias("merged_last"))
    step_us = STEP_US[step]
    first_b = floor_to(F.col("merged_first"), step_us)
    last_b = floor_to(F.col("merged_last"), step_us)
    start = F.greatest(first_b, ceil_to(F.timestamp_micros(F.lit(to_micros(as_of_dt - lookback))), step_us))
    has = start <= last_b
    return agg.select(
        "merged_first",
        "merged_last",
        F.when(has, start).alias("selected_first"),
        F.when(has, last_b).alias("selected_last"),
    )


def report_long(report: DataFrame, series: Sequence[str] = SERIES) -> DataFrame:
    """The report as one named series per stream: ``range_end, series, count``."""
    return to_long(report, series)


def per_topic_report(
    kept: DataFrame,
    as_of: str | _dt.datetime,
    preset_name: str = DEFAULT_PRESET,
) -> DataFrame:
    """One gap-filled series per stream (here: per topic), any number of them.

    Every stream with a kept event gets a row for every bucket of the common
    grid at or after the lookback start.  Columns: range_end, topic, count.
    """
    step, lookback = preset(preset_name)
    as_of_dt = _dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    counts = long_counts(kept, step=step).withColumnRenamed("stream", "topic")
    filled = fill_gaps_per_series(counts, step, series="topic", start_at=as_of_dt - lookback)
    return filled.orderBy("range_end", "topic")


def report_from_minute_counts(
    minute_counts: DataFrame,
    as_of: str | _dt.datetime,
    preset_name: str = DEFAULT_PRESET,
    series: Sequence[str] = SERIES,
) -> DataFrame:
    """The report from pre-aggregated ``(stream, range_end, count)`` minute counts.

    Minute labels are re-bucketed and summed, which gives the same rows as
    counting the events themselves.  The minute counts must already be
    filtered (retention and keywords).
    """
    step, lookback = preset(preset_name)
    as_of_dt = _dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    bucket = F.col("range_end") if step == "minute" else floor_to(F.col("range_end"), STEP_US[step])
    counts = minute_counts.groupBy(bucket.alias("range_end")).agg(
        *[F.sum(F.when(F.col("stream") == s, F.col("count")).otherwise(0)).cast("long").alias(s) for s in series]
    )
    filled = fill_gaps(counts, step, series, start_at=as_of_dt - lookback)
    return filled.orderBy("range_end")


def page_failures(stamped: DataFrame, as_of: str | _dt.datetime) -> DataFrame:
    """Requests and failed responses per page, from stamped lines (stream, moment, line).

    Only lines within the retention count.  One row per page found in either
    stream, and one for lines without a page.
    """
    kept = keep_events(stamped.withColumnRenamed("line", "text"), as_of)
    failure = F.col("stream") == "responses"
    requested, _ = split_target(request_target("text"))
    return (
        kept.select(F.when(failure, app_page("text")).otherwise(requested).alias("page"), failure.alias("failure"), "moment")
        .groupBy("page")
        .agg(
            F.count_if(~F.col("failure")).alias("requests"), F.count_if("failure").alias("failures"),
            F.max(F.when(F.col("failure"), F.col("moment"))).alias("last_failure"),
        )
    )


def trace_failures(stamped: DataFrame, host: Column, keywords: Iterable[str] = DEFAULT_ACCEPTED_LEVELS) -> DataFrame:
    """Each failed response with the latest request for the same page on the same host.

    ``stamped`` has log_dir, file_name, line_no, stream, moment and line; lines
    without a moment are left out.  ``host`` says where a line comes from.
    """
    timed = computed_once(stamped, "moment").where(F.col("moment").isNotNull()).withColumn("host", host)
    failed = (F.col("stream") == "responses") & ~mentions_any("line", list(keywords))
    failures = timed.where(failed).select("log_dir", "file_name", "line_no", "moment", "host", app_page("line").alias("page"))
    targets = timed.where(F.col("stream") == "requests").select("host", request_target("line").alias("target"), "moment", F.col("line").alias("value"))
    requested, _ = split_target(F.col("target"))
    requests = computed_once(targets.select("host", requested.alias("page"), "moment", "value"), "page")
    return join_latest(failures, requests, ["host", "page"]).select(
        "log_dir", "file_name", "line_no", "moment", "page",
        F.col("found.moment").alias("request_moment"), F.col("found.value").alias("request"),
        (F.unix_seconds("moment") - F.unix_seconds("found.moment")).alias("gap_seconds"),
    )
