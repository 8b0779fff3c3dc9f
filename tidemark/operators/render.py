"""Export event rows as log text: HTTP access lines and application lines.

Rows are rendered with ``format_string``/``date_format`` on the JVM, so an
export is one map-only pass followed by a text write.  ``events`` has
``event_id long, ts timestamp_ntz (UTC wall clock), user_id long,
event_type string``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Per event type: (method, path, status code, level, verb).  The level of an
# 'error' event is ERROR for an even event_id and CRITICAL for an odd one.
EVENT_KINDS = {
    "view": ("GET", "", 200, "INFO", "served"),
    "click": ("GET", "product", 200, "DEBUG", "served"),
    "purchase": ("POST", "purchase", 201, "INFO", "served"),
    "signup": ("PUT", "users", 200, "WARNING", "served"),
    "error": ("GET", "api/data", 503, None, "failed"),
}

# Access-line tails by event_id % 3: common format, combined with '-' as the
# referrer, combined with a referrer.
ACCESS_TAILS = ("", ' "-" "agent/1.0"', ' "http://example.org/" "agent/1.0"')


MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def _by_kind(index: int) -> Column:
    expr = None
    for kind, values in EVENT_KINDS.items():
        value = values[index]
        test = F.col("event_type") == kind
        lit = F.lit(value)
        expr = F.when(test, lit) if expr is None else expr.when(test, lit)
    return expr


def _renderable(events: DataFrame) -> DataFrame:
    return events.where(
        F.col("event_type").isin(list(EVENT_KINDS)) & F.col("ts").isNotNull() & F.col("user_id").isNotNull()
    )


def _utc_text(events: DataFrame, seconds: Column) -> Column:
    """``ts`` plus some seconds as UTC text ``yyyy-MM-dd HH:mm:ss``.

    The text is built from a timestamp without a zone, so a clock change in the
    session's time zone does not touch it.
    """
    ts = F.col("ts")
    if dict(events.dtypes)["ts"] != "timestamp_ntz":
        at = F.unix_seconds(ts)
        day, second = F.floor(at / 86400).cast("int"), F.pmod(at, F.lit(86400))
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        ts = epoch + F.make_dt_interval(day, F.lit(0), F.lit(0), second)
    later = ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    return F.substring(later.cast("string"), 1, 19)


def _param() -> Column:
    return F.when(F.col("event_type") == "click", F.pmod(F.col("event_id"), F.lit(1000)).cast("string")).otherwise(
        F.lit("")
    )


def render_access_lines(events: DataFrame) -> DataFrame:
    """``event_id, line`` in common or combined access-log format (zone +01:00)."""
    ev = _renderable(events)
    user = F.when(F.pmod("user_id", F.lit(16)) == 0, F.lit("-")).otherwise(F.concat(F.lit("user"), F.col("user_id")))
    local = _utc_text(ev, F.lit(3600))
    month = F.element_at(F.array(*map(F.lit, MONTHS)), F.substring(local, 6, 2).cast("int"))
    when = F.concat(
        F.substring(local, 9, 2), F.lit("/"), month, F.lit("/"), F.substring(local, 1, 4), F.lit(":"), F.substring(local, 12, 8)
    )
    param = _param()
    query = F.when(param == "", F.lit("")).otherwise(F.concat(F.lit("?"), param))
    tail = F.element_at(F.array(*[F.lit(t) for t in ACCESS_TAILS]), (F.pmod("event_id", F.lit(3)) + 1).cast("int"))
    line = F.concat(
        F.lit("10.0.0."), F.pmod("user_id", F.lit(250)).cast("string"), F.lit(" - "), user,
        F.lit(" ["), when, F.lit(' +01:00] "'), _by_kind(0), F.lit(" /"), _by_kind(1), query,
        F.lit(' HTTP/1.1" '), _by_kind(2).cast("string"), F.lit(" 512"), tail,
    )
    return ev.select("event_id", line.alias("line"))


def render_app_lines(events: DataFrame) -> DataFrame:
    """``event_id, line`` as ``<time> [<LEVEL>] <page>: <verb> /<path><decoy> <param>``.

    Every 50th event_id writes no line; every 97th mentions 'see INFO page'.
    """
    ev = _renderable(events).where(F.pmod("event_id", F.lit(50)) != 0)
    level = F.when(
        F.col("event_type") == "error",
        F.when(F.pmod("event_id", F.lit(2)) == 0, F.lit("ERROR")).otherwise(F.lit("CRITICAL")),
    ).otherwise(_by_kind(3))
    when = _utc_text(ev, F.pmod("event_id", F.lit(7)))
    path = _by_kind(1)
    page = F.when(path == "", F.lit("index")).otherwise(path)
    decoy = F.when(F.pmod("event_id", F.lit(97)) == 0, F.lit(" see INFO page")).otherwise(F.lit(""))
    line = F.concat(
        when, F.lit(" ["), level, F.lit("] "), page, F.lit(": "), _by_kind(4), F.lit(" /"), path, decoy,
        F.lit(" "), _param(),
    )
    return ev.select("event_id", line.alias("line"))
