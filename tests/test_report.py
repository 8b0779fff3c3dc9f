"""The traffic report against a brute-force Python version of its rules.

Rules: keep events newer than as_of - 30 days (strict); drop response lines
that mention an accepted level anywhere, or have no text; label each event
by the end of its minute; re-bucket labels to the preset's step; fill empty
buckets between the first and last with zeros; keep buckets at or after
as_of - lookback.
"""

import datetime as dt
import random

import pytest

from tidemark.plans import report as rp

AS_OF = dt.datetime(2026, 12, 5, 0, 10, 30)
KEYWORDS = ("DEBUG", "INFO", "WARNING")
STEPS = {"minute": dt.timedelta(minutes=1), "hour": dt.timedelta(hours=1), "day": dt.timedelta(days=1)}


def _floor(t, step):
    epoch = dt.datetime(1970, 1, 1)
    size = STEPS[step]
    return epoch + ((t - epoch) // size) * size


def brute_report(events, as_of, preset, label="end"):
    step, lookback = rp.PRESETS[preset]
    kept = []
    for stream, moment, text in events:
        if moment is None or moment <= as_of - dt.timedelta(days=30):
            continue
        if stream == "responses" and (text is None or any(k in text for k in KEYWORDS)):
            continue
        kept.append((stream, moment))
    counts = {}
    for stream, moment in kept:
        minute = _floor(moment, "minute") + (dt.timedelta(minutes=1) if label == "end" else dt.timedelta(0))
        b = _floor(minute, step)
        req, resp = counts.get(b, (0, 0))
        counts[b] = (req + (stream == "requests"), resp + (stream == "responses"))
    if not counts:
        return []
    out, b = [], min(counts)
    while b <= max(counts):
        if b >= as_of - lookback:
            out.append((b, *counts.get(b, (0, 0))))
        b += STEPS[step]
    return out


def _random_events(seed, n=300):
    rng = random.Random(seed)
    texts = [
        "2026-12-01 10:00:00 [ERROR] shop: failed /x 1",
        "2026-12-01 10:00:00 [INFO] shop: served /x 1",
        "2026-12-01 10:00:00 [CRITICAL] api: failed /y see INFO page",
        "2026-12-01 10:00:00 [WARNING] api: served /y",
        None,
        "",
    ]
    events = []
    for _ in range(n):
        stream = rng.choice(["requests", "responses", "other"])
        moment = AS_OF - dt.timedelta(seconds=rng.randrange(-7200, 35 * 86400))
        events.append((stream, moment, rng.choice(texts)))
    # Odd rows: exactly at the retention cutoff, one second after it, a
    # repeated row, a minute ending on the hour and an event in the future.
    cutoff = AS_OF - dt.timedelta(days=30)
    events += [
        ("requests", cutoff, "x"),
        ("requests", cutoff + dt.timedelta(seconds=1), "x"),
        ("responses", AS_OF - dt.timedelta(minutes=30), "[ERROR] boom"),
        ("responses", AS_OF - dt.timedelta(minutes=30), "[ERROR] boom"),
        ("requests", dt.datetime(2026, 12, 4, 10, 59, 30), "x"),
        ("requests", AS_OF + dt.timedelta(hours=3), "x"),
    ]
    return events


def _events_df(spark, events):
    return spark.createDataFrame(events, "stream string, moment timestamp, text string")


@pytest.mark.parametrize("preset", ["1h", "1d", "7d", "1m"])
@pytest.mark.parametrize("seed", [7, 8])
def test_report_matches_brute_force(spark, preset, seed):
    events = _random_events(seed)
    got = [tuple(r) for r in rp.traffic_report(_events_df(spark, events), AS_OF, preset).collect()]
    assert got == brute_report(events, AS_OF, preset)


def test_report_with_start_labels(spark):
    events = _random_events(9)
    got = [tuple(r) for r in rp.traffic_report(_events_df(spark, events), AS_OF, "1d", label="start").collect()]
    assert got == brute_report(events, AS_OF, "1d", label="start")


def test_hour_begins_with_the_minute_ending_on_it(spark):
    events = [("requests", dt.datetime(2026, 12, 4, 10, 59, 30), "x")]
    rows = rp.traffic_report(_events_df(spark, events), AS_OF, "1d").collect()
    assert [(r.range_end, r.requests) for r in rows] == [(dt.datetime(2026, 12, 4, 11, 0), 1)]


def test_report_without_events_has_no_rows(spark):
    empty = spark.createDataFrame([], "stream string, moment timestamp, text string")
    assert rp.traffic_report(empty, AS_OF, "1d").count() == 0


def test_unknown_preset_is_rejected(spark):
    empty = spark.createDataFrame([], "stream string, moment timestamp, text string")
    with pytest.raises(ValueError):
        rp.traffic_report(empty, AS_OF, "30d")


def test_report_by_level_counts_only_level_tokens(spark):
    events = [
        ("responses", AS_OF - dt.timedelta(hours=2), "2026-12-04 22:00:00 [ERROR] p: failed see INFO page"),
        ("responses", AS_OF - dt.timedelta(hours=2), "2026-12-04 22:00:00 [INFO] p: served"),
    ]
    kept = rp.keep_events_by_level(_events_df(spark, events), AS_OF, accept=["ERROR", "CRITICAL"])
    rows = rp.build_report(kept, AS_OF, "1d").collect()
    assert sum(r.responses for r in rows) == 1
    # The default keyword rule drops both lines: each mentions INFO.
    assert rp.traffic_report(_events_df(spark, events), AS_OF, "1d").count() == 0


def test_report_from_minute_counts_equals_report_from_events(spark):
    events = _random_events(11)
    df = rp.keep_events(_events_df(spark, events), AS_OF)
    from tidemark.streaming.refresh import minute_counts

    from_minutes = rp.report_from_minute_counts(minute_counts(df), AS_OF, "1d").collect()
    assert [tuple(r) for r in from_minutes] == brute_report(events, AS_OF, "1d")


def test_long_form_and_extent(spark):
    events = _random_events(12)
    report = rp.traffic_report(_events_df(spark, events), AS_OF, "1d")
    wide = {tuple(r) for r in report.collect()}
    long = rp.report_long(report).collect()
    assert len(long) == 2 * len(wide)
    extent = rp.report_extent(rp.keep_events(_events_df(spark, events), AS_OF), AS_OF, "1d").first()
    assert extent.selected_first == min(w[0] for w in wide)
    assert extent.selected_last == max(w[0] for w in wide)


def test_retention_is_strict_and_lookback_keeps_later_labels(spark):
    from tidemark.operators.filters import lookback_filter, retention_filter
    from tidemark.operators.series import series_extent

    cutoff = AS_OF - dt.timedelta(days=30)
    events = _events_df(spark, [
        ("requests", cutoff, "x"),
        ("requests", cutoff + dt.timedelta(microseconds=1), "x"),
        ("requests", AS_OF + dt.timedelta(days=400), "x"),  # no upper bound
    ])
    kept = sorted(r.moment for r in retention_filter(events, AS_OF).collect())
    assert kept == [cutoff + dt.timedelta(microseconds=1), AS_OF + dt.timedelta(days=400)]

    labels = [AS_OF - dt.timedelta(hours=h) for h in (30, 24, 1)] + [AS_OF + dt.timedelta(hours=5)]
    series = spark.createDataFrame([(t, 1) for t in labels], "range_end timestamp, requests long")
    start = AS_OF - dt.timedelta(days=1)
    got = sorted(r.range_end for r in lookback_filter(series, AS_OF, dt.timedelta(days=1)).collect())
    assert got == [t for t in sorted(labels) if t >= start]
    extent = series_extent(series).first()
    assert (extent.first, extent.last) == (min(labels), max(labels))
