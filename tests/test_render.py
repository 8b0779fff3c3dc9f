"""Rendered log lines parse back to the times they were rendered from."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.text import extract_level, request_target, split_target
from tidemark.functions.timestamps import access_line_moment, app_line_moment
from tidemark.operators.render import render_access_lines, render_app_lines

EVENTS = "event_id long, ts timestamp_ntz, user_id long, event_type string"


def _events(spark):
    base = dt.datetime(2026, 11, 3, 7, 5, 9, 123456)
    kinds = ["view", "click", "purchase", "signup", "error", "unknown"]
    rows = [(i, base + dt.timedelta(minutes=13 * i), i % 40, kinds[i % len(kinds)]) for i in range(1, 120)]
    rows += [(1001, base, 3, "error"), (1003, base, 4, "error")]
    rows += [(500, None, 1, "view"), (501, base, None, "view")]  # rows that cannot be rendered
    return spark.createDataFrame(rows, EVENTS)


def test_access_lines_round_trip(spark):
    ev = _events(spark)
    lines = render_access_lines(ev)
    back = lines.join(ev, "event_id").select(
        access_line_moment(F.col("line")).alias("parsed"),
        F.date_trunc("second", F.col("ts").cast("timestamp")).alias("want"),
        F.col("line"),
    )
    rows = back.collect()
    assert rows and all(r.parsed == r.want for r in rows)
    page, _ = split_target(request_target(F.col("line")))
    pages = {r.p for r in lines.select(page.alias("p")).collect()}
    assert "index" in pages


def test_app_lines_round_trip_and_levels(spark):
    ev = _events(spark)
    lines = render_app_lines(ev)
    joined = lines.join(ev, "event_id")
    offset = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.pmod("event_id", F.lit(7)))
    rows = joined.select(
        app_line_moment(F.col("line")).alias("parsed"),
        (F.date_trunc("second", F.col("ts").cast("timestamp")) + offset).alias("want"),
        extract_level(F.col("line"), 2).alias("level"),
        "event_type",
    ).collect()
    assert rows and all(r.parsed == r.want for r in rows)
    assert {r.level for r in rows if r.event_type == "error"} == {"ERROR", "CRITICAL"}
