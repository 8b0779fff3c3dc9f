"""Continuously maintained minute counts of broker streams.

Input is a streaming DataFrame of events ``(stream, moment, text)`` (from
Kafka or a file stream of broker records).  The retention cutoff is fixed when
the query starts.  Without a watermark a late record still updates its
window and no window is ever evicted, so the result does not depend on how
records are split into batches or on their arrival order; the optional
watermark bounds state and emits each window once it closes.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import DEFAULT_ACCEPTED_LEVELS
from ..functions.timestamps import minute_label
from ..operators.filters import exclude_keywords, retention_filter
from .sinks import VersionedTable

WINDOW_COLUMNS = ["stream", "window_start", "window_end", "count"]
WINDOW_SCHEMA = "stream string, window_start timestamp, window_end timestamp, count long"


def kept_stream(
    events: DataFrame,
    as_of: str | _dt.datetime | None,
    failure_streams: Sequence[str] = ("responses",),
    keywords: Sequence[str] = DEFAULT_ACCEPTED_LEVELS,
) -> DataFrame:
    """Keyword exclusion on failure streams and, unless ``as_of`` is None, a retention cut at that instant."""
    retained = events if as_of is None else retention_filter(events, as_of)
    return exclude_keywords(retained, keywords, streams=list(failure_streams))


def window_counts(kept: DataFrame, watermark: str | None = None) -> DataFrame:
    """Counts per stream and one-minute window ``[window_start, window_end)``."""
    if watermark:
        kept = kept.withWatermark("moment", watermark)
    counted = kept.groupBy("stream", F.window("moment", "1 minute")).agg(F.count(F.lit(1)).alias("count"))
    return counted.select(
        "stream",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "count",
    )


def aligned_window_counts(kept: DataFrame, series: Sequence[str] = ("requests", "responses")) -> DataFrame:
    """Both streams in one table: per end-labelled minute, a count per series.

    Two streaming aggregates cannot be joined in complete mode, so the streams
    arrive as one union and are counted conditionally.
    """
    return kept.groupBy(minute_label(F.col("moment")).alias("range_end")).agg(
        *[F.count_if(F.col("stream") == s).alias(s) for s in series]
    )


def start_live_table(
    counts: DataFrame,
    name: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the whole aggregate as an in-memory table ``name``, replaced on
    every refresh (complete mode), queryable with ``spark.table(name)``."""
    writer = (
        counts.writeStream.format("memory")
        .queryName(name)
        .outputMode("complete")
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_versioned_table(
    counts: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the whole aggregate as a durable versioned table (complete mode).

    Progress and aggregation state live in ``checkpoint``; after a restart
    the query resumes after the last processed record.
    """
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(table.writer())
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_closed_windows(
    counts: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Append each window to a Parquet table once the watermark closes it."""
    writer = (
        counts.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def memory_table_name(prefix: str) -> str:
    """A session-unique name for an in-memory result table."""
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_live_table(spark: SparkSession, name: str) -> DataFrame:
    """Snapshot of an in-memory window table as ``(stream, window_start, window_end, count)``."""
    return spark.table(name).select(*WINDOW_COLUMNS)
