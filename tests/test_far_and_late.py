"""Records far in the future, reports asked at exact minutes, and refreshes that are repeated."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.functions.timestamps import access_line_moment
from tidemark.operators.render import render_access_lines, render_app_lines
from tidemark.plans import report as rp
from tidemark.plans.requests import reports_for_requests
from tidemark.sources import broker
from tidemark.streaming.sinks import VersionedTable

DAY = dt.timedelta(days=1)
PRESETS = {"1h": ("m", dt.timedelta(hours=1)), "1d": ("h", DAY), "7d": ("d", 7 * DAY), "1m": ("d", 30 * DAY)}
SIZE = {"m": dt.timedelta(minutes=1), "h": dt.timedelta(hours=1), "d": DAY}
ZERO = dt.datetime(2020, 1, 1)


def plain_report(events, as_of, preset):
    """The report rules step by step: retention, labels, buckets, gap fill, lookback."""
    step, back = PRESETS[preset]
    size = SIZE[step]
    counts = {}
    for stream, moment in events:
        if moment > as_of - 30 * DAY:
            label = moment - (moment - ZERO) % SIZE["m"] + SIZE["m"]
            bucket = label - (label - ZERO) % size
            counts.setdefault(bucket, {"requests": 0, "responses": 0})[stream] += 1
    rows = []
    at = min(counts, default=None)
    while counts and at <= max(counts):
        row = counts.get(at, {"requests": 0, "responses": 0})
        if at >= as_of - back:
            rows.append((at, row["requests"], row["responses"]))
        at += size
    return rows


def test_requests_at_exact_minutes_hours_and_days(spark):
    rng = random.Random(3)
    start = dt.datetime(2026, 11, 1)
    exact = [start + dt.timedelta(minutes=m) for m in (0, 0, 1, 59, 60, 1440, 1441)]
    events = [(rng.choice(["requests", "responses"]), m) for m in exact]
    events += [(rng.choice(["requests", "responses"]), start + dt.timedelta(seconds=rng.randrange(35 * 86400))) for _ in range(60)]
    asked = [start + 30 * DAY + d for d in (dt.timedelta(0), dt.timedelta(minutes=1), dt.timedelta(hours=1), DAY, dt.timedelta(seconds=30))]
    requests = [(i, at, preset) for i, (at, preset) in enumerate((a, p) for a in asked for p in PRESETS)]
    got = reports_for_requests(
        spark.createDataFrame(events, "stream string, moment timestamp"),
        spark.createDataFrame(requests, "request_id long, requested_at timestamp, preset string"),
    )
    expected = [(i, *row) for i, at, preset in requests for row in plain_report(events, at, preset)]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_report_with_a_record_a_century_ahead(spark):
    as_of = dt.datetime(2026, 12, 5)
    events = [("requests", as_of), ("responses", as_of + 36525 * DAY)]
    df = spark.createDataFrame(events, "stream string, moment timestamp")
    report = rp.build_report(df, as_of, "1d")
    assert report.count() == 36525 * 24 + 1
    assert report.agg(F.sum("requests"), F.sum("responses")).first()[:] == (1, 1)


def test_published_lines_keep_their_time_and_order(spark):
    start = dt.datetime(2026, 12, 4, 12)
    lines = [("requests", start + dt.timedelta(seconds=i * 7 % 300), f"line {i}") for i in range(300)]
    events = spark.createDataFrame(lines, "stream string, moment timestamp, line string")
    sent = broker.by_partition(broker.broker_rows(events, {"requests": "prod-requests"}), 3)
    tasks = sent.select("partition", "event_time", F.spark_partition_id().alias("task")).collect()
    for number in range(3):
        own = [r for r in tasks if r.partition == number]
        assert own and len({r.task for r in own}) == 1
        assert [r.event_time for r in own] == sorted(r.event_time for r in own)
    # Kafka's own time is the time of sending.
    kafka = sent.select("topic", "value", broker.event_time_header(F.col("event_time")).alias("headers"), F.current_timestamp().alias("timestamp"))
    back = broker.with_event_times(kafka).select(F.decode("value", "UTF-8"), "timestamp")
    assert sorted(map(tuple, back.collect())) == sorted((line, moment) for _, moment, line in lines)


def test_a_repeated_refresh_leaves_an_open_version_alone(spark, scratch):
    table = VersionedTable(f"{scratch}/report")
    table.write(spark.range(3), 0)
    opened = table.read(spark)
    table.write(spark.range(5), 0)
    assert opened.count() == 3 and table.read(spark).count() == 3
    table.write(spark.range(7), 1)
    assert table.read(spark).count() == 7 and opened.count() == 3


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Europe/Berlin"])
def test_rendered_times_ignore_the_session_zone(spark, zone):
    # 02:30 does not exist in New York on this day.
    before = spark.conf.get("spark.sql.session.timeZone")
    events = spark.range(1).select(
        F.lit(7).cast("long").alias("event_id"), F.lit(1).cast("long").alias("user_id"), F.lit("error").alias("event_type"),
        F.timestamp_seconds(F.lit(1772937000)).alias("ts"),
    )
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert "[08/Mar/2026:03:30:00 +01:00]" in render_access_lines(events).first().line
        assert render_app_lines(events).first().line.startswith("2026-03-08 02:30:00 [")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_months_are_written_as_in_logs(spark):
    lines = [(f'1.1.1.1 - - [04/{m}/2026:10:00:00 +00:00] "-"',) for m in ("Dec", "DEC", "dec", "Dez")]
    got = spark.createDataFrame(lines, "line string").select(access_line_moment("line").alias("m")).collect()
    assert [r.m is not None for r in got] == [True, False, False, False]
