"""Time expressions: buckets, broker units, time tokens and line times."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.timestamps import (
    access_line_moment,
    app_line_moment,
    ceil_to,
    classify_time_token,
    floor_to,
    HOUR_US,
    layout_moment,
    minute_label,
    record_moment,
    time_layout,
)

UTC = dt.timezone.utc


def _ts(*args):
    return dt.datetime(*args)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_minute_label_end_and_start(spark):
    v = _ts(2026, 11, 3, 10, 59, 30)
    assert _one(spark, minute_label(F.col("v")), v, "v timestamp") == _ts(2026, 11, 3, 11, 0)
    assert _one(spark, minute_label(F.col("v"), "start"), v, "v timestamp") == _ts(2026, 11, 3, 10, 59)
    on_edge = _ts(2026, 11, 3, 11, 0)
    assert _one(spark, minute_label(F.col("v")), on_edge, "v timestamp") == _ts(2026, 11, 3, 11, 1)


def test_floor_and_ceil_are_utc_aligned_in_any_session_zone(spark):
    inside = 1_762_165_200_000_001  # one microsecond after 2025-11-03 10:20 UTC
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(
            F.unix_micros(floor_to(F.timestamp_micros(F.lit(inside)), HOUR_US)).alias("f"),
            F.unix_micros(ceil_to(F.timestamp_micros(F.lit(inside)), HOUR_US)).alias("c"),
            F.unix_micros(ceil_to(F.timestamp_micros(F.lit(inside - 1 - 20 * 60_000_000)), HOUR_US)).alias("e"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.f == inside - 1 - 20 * 60_000_000
    assert row.c == row.f + HOUR_US
    assert row.e == row.f


def test_record_moment_microsecond_producer(spark):
    true_time = dt.datetime(2026, 11, 20, 12, 0, 0, 123000, tzinfo=UTC)
    micros = int(true_time.timestamp() * 1_000_000)
    df = spark.createDataFrame([(micros,)], "ms long").select(
        record_moment(F.timestamp_millis("ms"), "us").alias("us"),
        record_moment(F.timestamp_millis(F.lit(micros // 1000)), "ms").alias("ms"),
    )
    row = df.first()
    assert row.us == true_time.replace(tzinfo=None)
    assert row.ms == true_time.replace(tzinfo=None)


def test_classify_time_tokens_in_order(spark):
    cases = {
        "22/Jul/2024": "dd/MMM/yyyy",
        "02/Jul/2024": "dd/MMM/yyyy",
        "2024-07-02": "yyyy-MM-dd",
        "16:49:06": "H:mm:ss",
        "22/Jul/2024:16:49:06": "dd/MMM/yyyy:H:mm:ss",
        "16:49": "H:mm",
        "+01:00": "zone",
        "+0100": "zone",
        "-05": "zone",
        "16": None,
        "GET": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.f for r in df.select("v", classify_time_token(F.col("v")).alias("f")).collect()}
    assert got == cases


def test_access_line_zones_and_bad_months(spark):
    lines = {
        '::1 - - [01/Dec/2026:10:00:00 +01:00] "GET / HTTP/1.1" 200 5': _ts(2026, 12, 1, 9, 0),
        '10.0.0.1 - u [01/Dec/2026:10:00:00 +0100] "GET / HTTP/1.1" 200 5': _ts(2026, 12, 1, 9, 0),
        '10.0.0.1 - - [01/Dec/2026:10:00:00 -0500] "GET / HTTP/1.1" 200 5 "-" "a"': _ts(2026, 12, 1, 15, 0),
        '10.0.0.1 - - [01/Dec/2026:10:00:00 +00:00] "-" 400 0': _ts(2026, 12, 1, 10, 0),
        '10.0.0.1 - - [01/Dez/2026:10:00:00 +01:00] "GET / HTTP/1.1" 200 5': None,
        "not a log line": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in lines], "v string")
    got = {r.v: r.m for r in df.select("v", access_line_moment(F.col("v")).alias("m")).collect()}
    assert got == lines


def test_app_line_times(spark):
    lines = {
        "2026-12-01 10:00:00 [INFO] home: served / ": _ts(2026, 12, 1, 10, 0),
        "2026-12-01 10:00:00,532 [INFO] home: served / ": None,
        "2026-02-30 10:00:00 [INFO] home: x": None,
        "Traceback (most recent call last):": None,
        "2026-12-01": None,
    }
    df = spark.createDataFrame([(k,) for k in lines], "v string")
    got = {r.v: r.m for r in df.select("v", app_line_moment(F.col("v")).alias("m")).collect()}
    assert got == lines


def test_layout_inference_and_parse_by_layout(spark):
    line = '10.0.0.1 - - [02/Dec/2026:07:05:09 +0100] "GET / HTTP/1.1" 200 5'
    df = spark.createDataFrame([(line,)], "v string").select(time_layout(F.col("v")).alias("layout"), "v")
    layout = df.first().layout
    assert [(e.pos, e.fmt) for e in layout] == [(3, "dd/MMM/yyyy:H:mm:ss"), (4, "zone")]
    moment = df.select(layout_moment(F.col("v"), F.col("layout")).alias("m")).first().m
    assert moment == _ts(2026, 12, 2, 6, 5, 9)
    app = spark.createDataFrame([("2026-12-02 07:05:09 [INFO] p: m",)], "v string")
    parsed = app.select(layout_moment(F.col("v"), time_layout(F.col("v"))).alias("m")).first().m
    assert parsed == _ts(2026, 12, 2, 7, 5, 9)


def test_application_times_are_read_without_a_date_formatter(spark):
    cases = {
        "2024-02-29 23:59:59 x": dt.datetime(2024, 2, 29, 23, 59, 59), "2023-02-29 10:00:00": None, "2024-01-01 24:00:00": None,
        "2024-01-01 10:60:00": None, "2024-01-01 10:00:60": None, "2024-01-01 \t 10:00:01": dt.datetime(2024, 1, 1, 10, 0, 1), "": None,
    }
    df = spark.createDataFrame([(line,) for line in cases], "line string").select("line", app_line_moment(F.col("line")).alias("moment"))
    assert {r.line: r.moment for r in df.collect()} == cases
    assert "gettimestamp" not in df._jdf.queryExecution().optimizedPlan().toString().lower()
