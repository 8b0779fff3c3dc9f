"""Stamping lines by their directory's inferred time layout."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators.layouts import infer_time_layouts
from tidemark.sources.logs import stamp_by_layout

SCHEMA = "log_dir string, file_name string, line_no long, stream string, line string"


def test_layouts_of_other_formats(spark):
    rows = [
        # Level first, then date and time: not one of the two fixed formats.
        ("/l/a", "a.log", 1, "responses", "[INFO] 2026-12-01 10:00:05 boot"),
        ("/l/a", "a.log", 2, "responses", "[ERROR] 2026-12-01 10:01:00 fail"),
        ("/l/a", "a.log", 3, "responses", "    at Frame.call(Frame.java:10)"),
        # Times with fractions leave a date-only layout: nothing is stamped.
        ("/l/b", "b.log", 1, "responses", "2026-12-01 10:00:00,532 [INFO] p: m"),
        ("/l/b", "b.log", 2, "responses", "2026-12-01 10:00:01,001 [INFO] p: m"),
        # No line holds a date: no layout at all.
        ("/l/c", "c.log", 1, "responses", "just some text"),
        # Zone given as +HH.
        ("/l/d", "d.log", 1, "requests", '10.0.0.1 - - [02/Dec/2026:07:05:09 -05] "GET / HTTP/1.1" 200 5'),
    ]
    lines = spark.createDataFrame(rows, SCHEMA)
    layouts = {r.log_dir: [(e.pos, e.fmt) for e in r.layout] for r in infer_time_layouts(lines).collect()}
    assert layouts == {
        "/l/a": [(1, "yyyy-MM-dd"), (2, "H:mm:ss")],
        "/l/b": [(0, "yyyy-MM-dd")],
        "/l/d": [(3, "dd/MMM/yyyy:H:mm:ss"), (4, "zone")],
    }
    got = {(r.log_dir, r.line_no): r.moment for r in stamp_by_layout(lines, infer_time_layouts(lines)).collect()}
    assert got == {
        ("/l/a", 1): dt.datetime(2026, 12, 1, 10, 0, 5),
        ("/l/a", 2): dt.datetime(2026, 12, 1, 10, 1, 0),
        ("/l/a", 3): None,
        ("/l/b", 1): None,
        ("/l/b", 2): None,
        ("/l/c", 1): None,
        ("/l/d", 1): dt.datetime(2026, 12, 2, 12, 5, 9),
    }


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_layout_stamps_agree_with_the_fixed_line_formats(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    by_layout = jobs.stamp_by_inferred_layout(spark, folder).withColumnRenamed("moment", "a")
    fixed = jobs.stamp_log_lines(spark, folder).withColumnRenamed("moment", "b")
    joined = by_layout.join(fixed, ["log_dir", "file_name", "line_no", "stream", "line"], "full")
    assert joined.count() == fixed.count() == by_layout.count()
    assert joined.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0


def test_canonical_parse_equals_parsing_by_the_joined_pattern(spark):
    from tidemark.functions.timestamps import layout_moment, moment_by_layout, scrubbed_tokens, time_layout

    lines = [
        '10.0.0.1 - - [02/Dec/2026:07:05:09 +0100] "GET / HTTP/1.1" 200 5',
        '10.0.0.1 - - [02/dec/2026:7:05:09 -05] "GET / HTTP/1.1" 200 5',
        "2026-12-02 07:05:09 [INFO] page: message ",
        "[WARN] 2026-12-02 7:05 boot",
        "07:05:09 2026-12-02 time first",
        "02/Dec/2026 07:05:09 +05:30 spaced",
        "2026-02-30 07:05:09 impossible day",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string").select(
        "line", time_layout(F.col("line")).alias("layout")
    )
    got = df.select(
        "line",
        layout_moment(F.col("line"), F.col("layout")).alias("joined"),
        moment_by_layout(scrubbed_tokens(F.col("line")), F.col("layout")).alias("canonical"),
    ).collect()
    for r in got:
        assert r.joined == r.canonical, r.line
    assert sum(r.canonical is not None for r in got) == 6


def test_tokens_are_scrubbed_one_by_one_even_if_nothing_is_left(spark, capsys):
    from tidemark.functions.timestamps import scrubbed_tokens

    df = spark.createDataFrame([('10.0.0.1 [] "é" [02/Dec/2026:07:05:09\t+0100] "GET /',), ("",), (None,)], "line string")
    tokens = df.select(scrubbed_tokens(F.col("line")).alias("t"))
    assert [r.t for r in tokens.collect()] == [["10.0.0.1", "", "", "02/Dec/2026:07:05:09", "+0100"], [""], None]
    tokens.explain()
    assert "lambdafunction" not in capsys.readouterr().out


def test_filters_read_computed_columns_without_computing_them_again(spark, capsys):
    from tidemark.sources.tables import computed_once

    df = spark.createDataFrame([("a1", 1), ("b", 2), (None, 3)], "line string, n int")
    digits = computed_once(df.withColumn("digit", F.regexp_extract("line", "[0-9]", 0)), "digit")
    kept = digits.where((F.col("digit") != "") & (F.col("digit") != "7"))
    assert digits.columns == ["line", "n", "digit"]
    assert [tuple(r) for r in kept.collect()] == [("a1", 1, "1")]
    kept.explain()
    assert capsys.readouterr().out.count("regexp_extract") == 1


def test_layouts_are_found_once_before_lines_are_stamped(spark, tmp_path):
    lines = spark.createDataFrame([("a", "x.log", 1, "2026-12-02 07:05:09 [INFO] up")], "log_dir string, file_name string, line_no long, line string")
    for table in ("access_lines", "app_lines"):
        lines.write.parquet(f"{tmp_path}/{table}.parquet")
    stamped = jobs.stamp_by_inferred_layout(spark, str(tmp_path))
    assert stamped.where("moment is not null").count() == 2
    assert any("/layouts/" in path for path in stamped.inputFiles())


def test_pages_of_requests_are_taken_apart_once(spark, capsys):
    from tidemark.plans.report import trace_failures

    # Log lines made up for this test.
    rows = [
        ("h", "a.log", 1, "requests", 10, '1.2.3.4 - - [x] "GET /cart?id=1 HTTP/1.1" 500 1'),
        ("h", "a.log", 2, "requests", 11, '1.2.3.4 - - [x] "-" 400 1'),
        ("h", "b.log", 1, "responses", 12, "2026-12-02 07:05:09 [ERROR] cart: broken"),
    ]
    lines = spark.createDataFrame(rows, "log_dir string, file_name string, line_no long, stream string, s long, line string")
    traced = trace_failures(lines.withColumn("moment", F.timestamp_seconds("s")).drop("s"), F.col("log_dir"))
    assert [(r.page, r.gap_seconds) for r in traced.collect()] == [("cart", 2)]
    traced.explain()
    filters = [row for row in capsys.readouterr().out.splitlines() if "Filter" in row]
    assert filters and not any("regexp_extract" in row for row in filters)
