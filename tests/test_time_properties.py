"""Property: a time written into a log line parses back to the same instant."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.timestamps import access_line_moment, app_line_moment

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

instants = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 12, 31)).map(
    lambda t: t.replace(microsecond=0)
)
# Offsets in whole hours, written as +HH:MM, +HHMM or +HH; or with minutes, in the first two styles.
zones = st.one_of(
    st.tuples(st.integers(-12, 14).map(lambda h: h * 60), st.sampled_from(["colon", "plain", "hours"])),
    st.tuples(st.sampled_from([-570, -210, 330, 345, 525]), st.sampled_from(["colon", "plain"])),
)


def _zone_text(minutes, style):
    sign = "-" if minutes < 0 else "+"
    h, m = divmod(abs(minutes), 60)
    if style == "colon":
        return f"{sign}{h:02d}:{m:02d}"
    if style == "plain":
        return f"{sign}{h:02d}{m:02d}"
    return f"{sign}{h:02d}"


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(instants, zones), min_size=1, max_size=60))
def test_access_line_time_round_trip(spark, cases):
    rows, expected = [], []
    for utc, (minutes, style) in cases:
        local = utc + dt.timedelta(minutes=minutes)
        stamp = f"{local.day:02d}/{MONTHS[local.month - 1]}/{local.year}:{local:%H:%M:%S}"
        rows.append((f'10.0.0.1 - - [{stamp} {_zone_text(minutes, style)}] "GET / HTTP/1.1" 200 5',))
        expected.append(utc)
    df = spark.createDataFrame(rows, "line string")
    got = [r.m for r in df.select(access_line_moment(F.col("line")).alias("m")).collect()]
    assert got == expected


@settings(max_examples=10, deadline=None)
@given(st.lists(instants, min_size=1, max_size=60))
def test_app_line_time_round_trip(spark, times):
    rows = [(f"{t:%Y-%m-%d %H:%M:%S} [INFO] page: message ",) for t in times]
    df = spark.createDataFrame(rows, "line string")
    got = [r.m for r in df.select(app_line_moment(F.col("line")).alias("m")).collect()]
    assert got == times
