"""Time expressions: bucketing, time-token formats, log-line stamping.

Bucketing works on epoch microseconds with integer arithmetic, so minute,
hour and day buckets are UTC-aligned whatever ``spark.sql.session.timeZone``
says, and zoned log times are parsed with the zone written into the pattern.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col, scrub_token, tokenize

MINUTE_US = 60 * 1_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

STEP_US = {"minute": MINUTE_US, "hour": HOUR_US, "day": DAY_US}


def as_utc_literal(instant: str | _dt.datetime) -> Column:
    """A timestamp literal for a UTC wall-clock time, independent of the session zone.

    Strings are read as ``yyyy-MM-dd HH:mm:ss[.ffffff]`` in UTC; naive datetimes
    are taken as UTC as well.
    """
    if isinstance(instant, str):
        instant = _dt.datetime.fromisoformat(instant)
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=_dt.timezone.utc)
    micros = round(instant.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def to_micros(instant: str | _dt.datetime) -> int:
    """Epoch microseconds of a UTC wall-clock time given as text or datetime."""
    if isinstance(instant, str):
        instant = _dt.datetime.fromisoformat(instant)
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=_dt.timezone.utc)
    delta = instant - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def floor_to(ts: Column | str, step_us: int) -> Column:
    """Floor a timestamp to a UTC-aligned step given in microseconds."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(step_us)))


def ceil_to(ts: Column | str, step_us: int) -> Column:
    """Smallest step boundary at or after a timestamp."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us + F.pmod(-us, F.lit(step_us)))


def minute_label(ts: Column | str, label: str = "end") -> Column:
    """Label of a timestamp's one-minute window ``[start, end)``.

    ``label="end"`` (the default) names a window by its end, so 10:59:30 is
    labelled 11:00 and later re-bucketing puts it in the 11:00 hour;
    ``label="start"`` names it by its start.
    """
    if label not in ("end", "start"):
        raise ValueError(f"label must be 'end' or 'start', not {label!r}")
    start = floor_to(ts, MINUTE_US)
    if label == "start":
        return start
    return F.timestamp_micros(F.unix_micros(start) + F.lit(MINUTE_US))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp."""
    return F.unix_seconds(_col(ts))


def record_moment(ts: Column | str, unit: str = "ms") -> Column:
    """Event time of a broker record from its timestamp field.

    ``unit="ms"`` reads the field as it is meant.  ``unit="us"`` is for
    producers that wrote epoch microseconds into the millisecond field: the
    field's epoch milliseconds are then the true epoch microseconds.
    """
    if unit == "ms":
        return _col(ts)
    if unit == "us":
        return F.timestamp_micros(F.unix_millis(_col(ts)))
    raise ValueError(f"unit must be 'ms' or 'us', not {unit!r}")


# The six time-token formats, tried in this order; a token takes the first one
# that matches it whole.  Each entry: (format name, whole-token regex).
TIME_TOKEN_FORMATS = (
    ("dd/MMM/yyyy", r"(0[1-9]|[12][0-9]|3[01])/[A-Za-z]{3}/[0-9]{4}"),
    ("yyyy-MM-dd", r"[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])"),
    ("H:mm:ss", r"([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"),
    (
        "dd/MMM/yyyy:H:mm:ss",
        r"(0[1-9]|[12][0-9]|3[01])/[A-Za-z]{3}/[0-9]{4}:([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
    ),
    ("H:mm", r"([01]?[0-9]|2[0-3]):[0-5][0-9]"),
    ("zone", r"[+-]([0-9]{2}:[0-9]{2}|[0-9]{4}|[0-9]{2})"),
)

DATE_FORMATS = ("dd/MMM/yyyy", "yyyy-MM-dd", "dd/MMM/yyyy:H:mm:ss")

# How many characters a token of each format has; a token is matched only against those of its length.
_TOKEN_LENGTHS = {
    "dd/MMM/yyyy": (11,),
    "yyyy-MM-dd": (10,),
    "H:mm:ss": (7, 8),
    "dd/MMM/yyyy:H:mm:ss": (19, 20),
    "H:mm": (4, 5),
    "zone": (3, 5, 6),
}


def classify_time_token(token: Column) -> Column:
    """Name of the first time format that matches the whole token, else NULL."""
    expr = None
    for name, pattern in TIME_TOKEN_FORMATS:
        test = F.length(token).isin(*_TOKEN_LENGTHS[name]) & token.rlike(f"^(?:{pattern})$")
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr


def time_layout(stripped: Column | str, count: int = 5) -> Column:
    """``array<struct<pos:int, fmt:string>>`` of the leading tokens that hold time.

    Tokens are scrubbed of everything but ``[A-Za-z0-9_/:+,-.]`` first, so a
    bracketed ``[22/Jul/2024:16:49:06`` still reads as a date-time.
    """
    tagged = F.transform(
        scrubbed_tokens(stripped, count),
        lambda tok, i: F.struct(i.cast("int").alias("pos"), classify_time_token(tok).alias("fmt")),
    )
    return F.filter(tagged, lambda t: t["fmt"].isNotNull())


def _normalise_zone(zone: Column) -> Column:
    """+HH, +HHMM or +HH:MM (or minus) as +HH:MM."""
    return (
        F.when(F.length(zone) == 3, F.concat(zone, F.lit(":00")))
        .when(F.length(zone) == 5, F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)))
        .otherwise(zone)
    )


# An access line's time: tokens 3 and 4 of the stripped line, '[' + local
# date-time and zone + ']'.  One anchored regex finds both, so a long line is
# decoded for the regex engine once.
_ACCESS_TIME = (
    r"^\S+\s+\S+\s+\S+\s+"
    r"\[([0-9]{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\s+[+-][0-9]{2}(?::?[0-9]{2})?)\](?:\s|$)"
)

# An application line's time: tokens 0 and 1, 'yyyy-MM-dd' and 'HH:mm:ss'.
_APP_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}\s+[0-9]{2}:[0-9]{2}:[0-9]{2})(?:\s|$)"


def access_line_moment(stripped: Column | str) -> Column:
    """UTC instant of an access line's ``[dd/MMM/yyyy:HH:mm:ss ZONE]`` (tokens 3 and 4).

    Months must be English abbreviations; the zone may be written +HH:MM,
    +HHMM or +HH (or with a minus).  Anything else gives NULL.

    The line is matched once; the zone's colon is then left out of the short
    match alone.  Each step reads the previous one exactly once, so the
    expression stays one regex pass over the line even where the optimizer
    copies it into a filter.
    """
    found = F.regexp_extract(_col(stripped), _ACCESS_TIME, 1)
    plain = F.regexp_replace(found, r"\s+([+-][0-9]{2}):?", " $1")
    return F.try_to_timestamp(plain, F.lit("dd/MMM/yyyy:HH:mm:ss X"))


def app_line_moment(stripped: Column | str) -> Column:
    """UTC instant of an application line whose tokens 0 and 1 read
    ``yyyy-MM-dd`` and ``HH:mm:ss`` exactly (a zoneless clock taken as UTC).

    Fractions such as ``10:00:00,532`` and impossible dates give NULL.
    """
    found = F.regexp_extract(_col(stripped), _APP_TIME, 1)

    def part(at: int, below: int) -> Column:
        number = F.substring(found, at, 2).try_cast("int")
        return F.when(number < below, number)

    # Its digits have fixed places, so they are read without a date formatter.
    days = F.unix_date(F.substring(found, 1, 10).try_cast("date")).cast("long")
    return F.timestamp_seconds(days * 86_400 + part(-8, 24) * 3_600 + part(-5, 60) * 60 + part(-2, 60))


# Spark datetime patterns for each time-token format, used to parse a line by
# an inferred layout.  'zone' maps to a normalised +HH:MM offset.
_FORMAT_PATTERNS = {
    "dd/MMM/yyyy": "dd/MMM/yyyy",
    "yyyy-MM-dd": "yyyy-MM-dd",
    "H:mm:ss": "H:mm:ss",
    "dd/MMM/yyyy:H:mm:ss": "dd/MMM/yyyy:H:mm:ss",
    "H:mm": "H:mm",
    "zone": "XXX",
}


def layout_moment(stripped: Column | str, layout: Column, default_zone: str = "+00:00") -> Column:
    """Parse a line by a time layout: join the layout's scrubbed tokens and parse
    them with the matching pattern.  Lines without a zone token are read in
    ``default_zone`` (UTC unless told otherwise).  Unparseable text gives NULL.
    """
    tokens = F.transform(tokenize(stripped, 5), scrub_token)
    mapping = F.create_map(*[x for k, v in _FORMAT_PATTERNS.items() for x in (F.lit(k), F.lit(v))])
    parts = F.transform(
        layout,
        lambda e: F.when(e["fmt"] == "zone", _normalise_zone(F.get(tokens, e["pos"]))).otherwise(F.get(tokens, e["pos"])),
    )
    patterns = F.transform(layout, lambda e: mapping[e["fmt"]])
    has_zone = F.exists(layout, lambda e: e["fmt"] == "zone")
    text = F.when(has_zone, F.array_join(parts, " ")).otherwise(
        F.concat(F.array_join(parts, " "), F.lit(" " + default_zone))
    )
    pattern = F.when(has_zone, F.array_join(patterns, " ")).otherwise(F.concat(F.array_join(patterns, " "), F.lit(" XXX")))
    return F.try_to_timestamp(text, pattern)


# Formats carrying a date, and formats carrying a time of day; a date-time
# token is both.
TIME_OF_DAY_FORMATS = ("H:mm:ss", "dd/MMM/yyyy:H:mm:ss", "H:mm")


def scrubbed_tokens(stripped: Column | str, count: int = 5) -> Column:
    """The first ``count`` tokens of a stripped line, each scrubbed as for layouts.

    The tokens hold no white space, so they are scrubbed together, with a space between them.
    """
    joined = F.array_join(tokenize(stripped, count), " ")
    return F.split(F.regexp_replace(joined, r"[^\w/:+,\-. ]+", ""), " ")


def layout_places(layout: Column) -> list[Column]:
    """Where a layout has its date, time of day and zone: ``date_pos, date_fmt, time_pos, time_fmt, zone_pos``.

    One evaluation for each layout saves searching it again for every line.
    """
    def first(formats):
        return F.get(F.filter(layout, lambda e: e["fmt"].isin(list(formats))), 0)

    date, time, zone = first(DATE_FORMATS), first(TIME_OF_DAY_FORMATS), first(["zone"])
    return [
        date["pos"].alias("date_pos"), date["fmt"].alias("date_fmt"),
        time["pos"].alias("time_pos"), time["fmt"].alias("time_fmt"), zone["pos"].alias("zone_pos"),
    ]


def follows_layout(tokens: Column, places: Column) -> Column:
    """Whether the tokens at the layout's places (see ``layout_places``) have its
    formats, with months written exactly ``Jan`` to ``Dec``."""
    months = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"

    def fits(pos: str, fmt: Column, formats) -> Column:
        token, test = F.get(tokens, places[pos]), F.lit(False)
        for name, pattern in TIME_TOKEN_FORMATS:
            if name in formats:
                test = F.when(fmt == name, token.rlike(f"^(?:{pattern.replace('[A-Za-z]{3}', months)})$")).otherwise(test)
        return F.coalesce(test, F.lit(False))

    clock = places["time_pos"].isNull() | (places["time_pos"] == places["date_pos"]) | fits("time_pos", places["time_fmt"], TIME_OF_DAY_FORMATS)
    zone = places["zone_pos"].isNull() | fits("zone_pos", F.lit("zone"), ["zone"])
    return fits("date_pos", places["date_fmt"], DATE_FORMATS) & clock & zone


def moment_by_layout(tokens: Column, layout: Column, default_zone: str = "+00:00") -> Column:
    """``moment_by_places`` for a layout that comes with the line."""
    return moment_by_places(tokens, F.struct(*layout_places(layout)), default_zone)


def moment_by_places(tokens: Column, places: Column, default_zone: str = "+00:00") -> Column:
    """UTC instant of a line from its scrubbed tokens and the places (see
    ``layout_places``) of a layout holding exactly one date, at most one time of
    day (midnight when it has none) and at most one zone (zone ``default_zone``
    when it has none).

    The layout's date, time and zone are assembled into one canonical text and
    parsed with one of two constant patterns, so Spark builds each date
    formatter once instead of once per line.  Gives the same instants as
    ``layout_moment`` for such layouts; anything unreadable gives NULL.
    """
    date_tok, time_tok = F.get(tokens, places["date_pos"]), F.get(tokens, places["time_pos"])
    numeric_date = places["date_fmt"] == "yyyy-MM-dd"
    day = F.when(numeric_date, date_tok).otherwise(F.substring(date_tok, 1, 11))
    clock = (
        F.when(places["time_pos"].isNull(), F.lit("00:00:00"))
        .when(places["time_fmt"] == "dd/MMM/yyyy:H:mm:ss", F.substring(time_tok, 13, 8))
        .when(places["time_fmt"] == "H:mm", F.concat(time_tok, F.lit(":00")))
        .otherwise(time_tok)
    )
    zone = F.coalesce(_normalise_zone(F.get(tokens, places["zone_pos"])), F.lit(default_zone))
    text = F.concat(day, F.lit(" "), clock, F.lit(" "), zone)
    return F.when(numeric_date, F.try_to_timestamp(text, F.lit("yyyy-MM-dd H:mm:ss XXX"))).otherwise(
        F.try_to_timestamp(text, F.lit("dd/MMM/yyyy H:mm:ss XXX"))
    )
