"""Land every broker record as a decoded event in a durable table, exactly once.

The Parquet file sink records each committed micro-batch in its own log, and
the checkpoint records the source offsets; together a restarted query
resumes after the last written record and never writes one twice.  Readers
of the table (``spark.read.parquet(path)``) see only committed files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.ingest import utc_date
from ..sources.broker import MICROSECOND_TOPICS, decode_records

EVENT_COLUMNS = ["topic", "partition", "offset", "stream", "moment", "value"]


def start_archive(
    records: DataFrame,
    path: str,
    checkpoint: str,
    microsecond_topics: Iterable[str] = MICROSECOND_TOPICS,
    available_now: bool = False,
) -> StreamingQuery:
    """Decode a stream of broker records into ``path``, partitioned by stream and date."""
    events = decode_records(records, microsecond_topics).withColumn("date", utc_date(F.col("moment")))
    writer = (
        events.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("stream", "date")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_archive(spark, path: str) -> DataFrame:
    """The archived events in their column order."""
    return spark.read.parquet(path).select(*EVENT_COLUMNS)
