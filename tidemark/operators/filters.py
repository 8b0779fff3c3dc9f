"""Row filters over events ``(stream, moment, text)``.

Each filter is a plain ``where`` so Catalyst can fuse it into the scan's
whole-stage code and push what it can into the Parquet reader.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import mentions_any
from ..functions.timestamps import as_utc_literal

RETENTION = _dt.timedelta(days=30)


def _instant(as_of: str | _dt.datetime | Column) -> Column:
    return as_of if isinstance(as_of, Column) else as_utc_literal(as_of)


def retention_filter(
    events: DataFrame,
    as_of: str | _dt.datetime | Column,
    retention: _dt.timedelta = RETENTION,
    moment: str = "moment",
) -> DataFrame:
    """Keep events with ``moment > as_of - retention`` (strict, no upper bound)."""
    if isinstance(as_of, Column):
        cutoff = as_of - F.make_dt_interval(F.lit(retention.days), F.lit(0), F.lit(0), F.lit(retention.seconds))
    else:
        start = (_dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of) - retention
        cutoff = as_utc_literal(start)
    return events.where(F.col(moment) > cutoff)


def keyword_match(text: Column, keywords: Iterable[str]) -> Column:
    """True when the text is NULL or mentions any keyword; such rows are excluded."""
    keywords = list(keywords)
    if not keywords:
        return F.lit(False)
    return text.isNull() | mentions_any(text, keywords)


def exclude_keywords(
    events: DataFrame,
    keywords: Iterable[str],
    streams: Iterable[str] | None = None,
    text: str = "text",
    stream: str = "stream",
    stream_test: Column | None = None,
) -> DataFrame:
    """Drop events of ``streams`` whose text mentions any keyword (case-sensitive,
    anywhere in the line), and those with NULL text.  Other streams pass.

    An empty keyword list drops nothing.  ``streams=None`` applies the test to
    every row; ``stream_test`` gives the streams as a predicate instead.
    """
    keywords = list(keywords)
    if not keywords:
        return events
    hit = keyword_match(F.col(text), keywords)
    if stream_test is not None:
        hit = stream_test & hit
    elif streams is not None:
        hit = F.col(stream).isin(list(streams)) & hit
    return events.where(~hit)


def lookback_filter(
    series: DataFrame,
    as_of: str | _dt.datetime,
    lookback: _dt.timedelta,
    key: str = "range_end",
) -> DataFrame:
    """Keep buckets whose label is at or after ``as_of - lookback``; later labels stay."""
    start = (_dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of) - lookback
    return series.where(F.col(key) >= as_utc_literal(start))
