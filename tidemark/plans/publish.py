"""Publishing ingested lines to the broker topics.

Each published line becomes one keyless record of its stream's topic, with
the line as UTF-8 bytes and its event time carried along.  Each sink orders
the records of a topic by event time and value, without sorting a topic in one
task.  Publishing
runs between the ingest's write and its marks commit: a failed delivery fails
the run before any mark moves.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.positions import numbered_in_order
from ..sources.broker import broker_rows, write_kafka
from ..sources.tables import broadcast_if_small
from .ingest import IngestStore

# Topic of each ingested stream.
TOPIC_OF_STREAM = {"requests": "prod-requests", "responses": "prod-responses"}


# The shape in which Spark reads a topic.
RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
    "timestampType int, headers array<struct<key: string, value: binary>>"
)


class OutboxSink:
    """Appends records to a Parquet table in the broker's own shape (a stand-in for the broker).

    Each topic has one partition.  Offsets follow the event time, then the value,
    within what one call sends, and go on from call to call.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def send(self, records: DataFrame) -> None:
        """Append ``topic, value, event_time`` rows.  One call at a time: each reads the last offsets first."""
        spark = records.sparkSession
        numbered = numbered_in_order(
            records.select("topic", "event_time", "value"), "topic", ["event_time", "value"], f"{self.path}/sorted/{uuid.uuid4().hex}", "number"
        )
        ends = self.records(spark).groupBy("topic").agg((F.max("offset") + 1).alias("end"))
        numbered.join(broadcast_if_small(ends), "topic", "left").select(
            F.lit(None).cast("binary").alias("key"), "value", "topic", F.lit(0).alias("partition"),
            (F.coalesce("end", F.lit(0)) + F.col("number")).alias("offset"), F.col("event_time").alias("timestamp"),
            F.lit(0).alias("timestampType"), F.lit(None).cast("array<struct<key: string, value: binary>>").alias("headers"),
        ).write.mode("append").parquet(f"{self.path}/records")

    def _exists(self, spark: SparkSession) -> bool:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/records")
        return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def records(self, spark: SparkSession) -> DataFrame:
        """All records sent, as a topic reads."""
        if not self._exists(spark):
            return spark.createDataFrame([], RECORD_SCHEMA)
        return spark.read.schema(RECORD_SCHEMA).parquet(f"{self.path}/records")

    def stream(self, spark: SparkSession) -> DataFrame:
        """The records as a stream that goes on with what is sent later."""
        return spark.readStream.schema(RECORD_SCHEMA).parquet(f"{self.path}/records")

    def read(self, spark: SparkSession) -> DataFrame:
        return self.records(spark).select("topic", "value", F.col("timestamp").alias("event_time"))


class KafkaSink:
    """Sends records to Kafka through Spark's Kafka connector."""

    def __init__(self, bootstrap_servers: str, partitions: int = 1):
        self.bootstrap_servers = bootstrap_servers
        self.partitions = partitions

    def send(self, records: DataFrame) -> None:
        write_kafka(records, self.bootstrap_servers, self.partitions)


def ingest_and_publish(
    store: IngestStore,
    access_lines: DataFrame,
    app_lines: DataFrame,
    log_files: DataFrame,
    seed_marks: DataFrame,
    sink,
) -> DataFrame:
    """Run one ingest, send its published lines, then commit the marks.

    Returns the records sent (read back from an outbox sink, otherwise the
    records as built).
    """
    sent: dict[str, DataFrame] = {}

    def deliver(published: DataFrame) -> None:
        records = broker_rows(published, TOPIC_OF_STREAM)
        sink.send(records)
        sent["records"] = records

    store.run(access_lines, app_lines, log_files, seed_marks, before_commit=deliver)
    if isinstance(sink, OutboxSink):
        return sink.read(store.spark)
    return sent["records"].select("topic", "value", F.col("event_time"))
