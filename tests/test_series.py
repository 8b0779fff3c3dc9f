"""Bucket counts and gap fill against brute-force versions on built rows."""

import datetime as dt
import random

import pytest

from tidemark.functions.timestamps import STEP_US
from tidemark.operators.series import fill_gaps, fill_gaps_per_series, series_counts, to_long

BASE = dt.datetime(2026, 11, 1)


def _bucket_rows(spark, buckets, step):
    size = dt.timedelta(microseconds=STEP_US[step])
    rows = [(BASE + size * b, r, s) for b, (r, s) in buckets.items()]
    return spark.createDataFrame(rows, "range_end timestamp, requests long, responses long")


def _brute_fill(buckets, step, start_at=None):
    if not buckets:
        return []
    size = dt.timedelta(microseconds=STEP_US[step])
    lo, hi = min(buckets), max(buckets)
    out = []
    for b in range(lo, hi + 1):
        label = BASE + size * b
        if start_at is not None and label < start_at:
            continue
        r, s = buckets.get(b, (0, 0))
        out.append((label, r, s))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("step", ["minute", "hour", "day"])
def test_fill_gaps_matches_brute_force(spark, seed, step):
    rng = random.Random(seed)
    buckets = {rng.randrange(0, 60): (rng.randrange(0, 5), rng.randrange(0, 5)) for _ in range(rng.randrange(1, 12))}
    df = _bucket_rows(spark, buckets, step)
    got = sorted(tuple(r) for r in fill_gaps(df, step, ["requests", "responses"]).collect())
    assert got == _brute_fill(buckets, step)
    size = dt.timedelta(microseconds=STEP_US[step])
    start = BASE + size * 20 + dt.timedelta(seconds=1)
    got = sorted(tuple(r) for r in fill_gaps(df, step, ["requests", "responses"], start_at=start).collect())
    assert got == _brute_fill(buckets, step, start)


def test_fill_gaps_edge_cases(spark):
    empty = spark.createDataFrame([], "range_end timestamp, requests long, responses long")
    assert fill_gaps(empty, "hour", ["requests", "responses"]).count() == 0
    single = _bucket_rows(spark, {5: (1, 0)}, "hour")
    assert [tuple(r) for r in fill_gaps(single, "hour", ["requests", "responses"]).collect()] == _brute_fill(
        {5: (1, 0)}, "hour"
    )
    # A start after the last bucket leaves nothing.
    late = BASE + dt.timedelta(hours=6)
    assert fill_gaps(single, "hour", ["requests", "responses"], start_at=late).count() == 0


def test_fill_gaps_per_series_uses_common_grid(spark):
    rows = [
        ("a", BASE + dt.timedelta(hours=1), 3),
        ("a", BASE + dt.timedelta(hours=4), 1),
        ("b", BASE + dt.timedelta(hours=2), 2),
        ("c", BASE + dt.timedelta(hours=6), 5),
    ]
    df = spark.createDataFrame(rows, "topic string, range_end timestamp, count long")
    got = sorted(tuple(r) for r in fill_gaps_per_series(df, "hour").collect())
    have = {(t, e): c for t, e, c in rows}
    expected = sorted(
        (BASE + dt.timedelta(hours=h), t, have.get((t, BASE + dt.timedelta(hours=h)), 0))
        for t in "abc"
        for h in range(1, 7)
    )
    assert got == expected
    cut = fill_gaps_per_series(df, "hour", start_at=BASE + dt.timedelta(hours=3, minutes=30)).collect()
    assert sorted(tuple(r) for r in cut) == [e for e in expected if e[0] >= BASE + dt.timedelta(hours=4)]


def test_series_counts_count_duplicates_and_keep_totals(spark):
    rows = [
        ("requests", BASE + dt.timedelta(minutes=1, seconds=5)),
        ("requests", BASE + dt.timedelta(minutes=1, seconds=5)),
        ("responses", BASE + dt.timedelta(minutes=1, seconds=59)),
        ("responses", BASE + dt.timedelta(minutes=59, seconds=30)),
        ("other", BASE + dt.timedelta(minutes=3)),
    ]
    df = spark.createDataFrame(rows, "stream string, moment timestamp")
    minutes = {r.range_end: (r.requests, r.responses) for r in series_counts(df, ["requests", "responses"]).collect()}
    assert minutes[BASE + dt.timedelta(minutes=2)] == (2, 1)
    assert minutes[BASE + dt.timedelta(hours=1)] == (0, 1)
    hours = series_counts(df, ["requests", "responses"], step="hour").collect()
    assert sum(r.requests + r.responses for r in hours) == 4
    # The minute ending at 01:00 belongs to the 01:00 hour.
    assert {r.range_end: r.responses for r in hours}[BASE + dt.timedelta(hours=1)] == 1


def test_to_long_one_row_per_series(spark):
    df = spark.createDataFrame([(BASE, 1, 2)], "range_end timestamp, requests long, responses long")
    got = sorted(tuple(r) for r in to_long(df, ["requests", "responses"]).collect())
    assert got == [(BASE, "requests", 1), (BASE, "responses", 2)]


@pytest.mark.parametrize("start", [None, 3000])
def test_spread_gaps_gives_the_same_grid(spark, start):
    # One far-off bucket makes a gap of many chunks.
    buckets = {0: (1, 0), 5: (0, 2), 10_000: (3, 1)}
    df = _bucket_rows(spark, buckets, "minute")
    start_at = None if start is None else BASE + dt.timedelta(minutes=start, seconds=1)
    got = sorted(
        tuple(r) for r in fill_gaps(df, "minute", ["requests", "responses"], start_at=start_at).collect()
    )
    assert got == _brute_fill(buckets, "minute", start_at)
