"""Broker records in the Kafka source-row shape, and their decoding into events.

A broker record has ``key, value, topic, partition, offset, timestamp,
timestampType, headers``.  Kafka itself is reached through Spark's Kafka
connector (``spark-sql-kafka-0-10``); every other function works the same on a
Kafka DataFrame and on a stored table of such rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.payloads import bad_record_reason, raw_text, utf8_text
from ..functions.text import app_page, extract_level, request_target, split_target, stream_label, strip_line
from ..functions.timestamps import record_moment

# Topics whose producer wrote epoch microseconds into the millisecond
# timestamp field; their records are decoded with unit "us".
MICROSECOND_TOPICS = ("legacy-requests",)

# Default mapping of report series to topics.
DEFAULT_STREAM_TOPICS = {"requests": "prod-requests", "responses": "prod-responses"}


def _moment_for(topics: Iterable[str] | None, microsecond_topics: Iterable[str]) -> Column:
    """Record time, with the microsecond fix only where a selected topic needs it.

    When none of the selected topics is a microsecond topic the moment is the
    raw ``timestamp`` column, so time predicates reach the Parquet scan.
    """
    micro = list(microsecond_topics)
    if topics is not None:
        micro = [t for t in micro if t in set(topics)]
    if not micro:
        return F.col("timestamp")
    return F.when(F.col("topic").isin(micro), record_moment("timestamp", "us")).otherwise(F.col("timestamp"))


def decode_records(
    records: DataFrame,
    microsecond_topics: Iterable[str] = MICROSECOND_TOPICS,
    extra: Iterable[str] = (),
) -> DataFrame:
    """One event per record: topic, partition, offset, stream, moment, value.

    ``stream`` is the topic's text after its last hyphen, ``moment`` the record
    time in each topic's unit and ``value`` the UTF-8 text with invalid
    sequences replaced by U+FFFD.  Columns named in ``extra`` are carried along.
    Nothing is filtered or de-duplicated.
    """
    return records.select(
        "topic",
        "partition",
        "offset",
        stream_label("topic").alias("stream"),
        _moment_for(None, microsecond_topics).alias("moment"),
        utf8_text("value").alias("value"),
        *extra,
    )


def event_table(records: DataFrame, microsecond_topics: Iterable[str] = MICROSECOND_TOPICS) -> DataFrame:
    """Usable records of all topics as clean events, re-sent copies dropped.

    Copies share topic, key, value and time; the one with the smallest partition
    and offset stays.  Where the value is a JSON object with a text ``line``,
    that is the event's line.  ``host`` is the record's key, or the JSON object's
    ``host``.  ``level`` is that of response lines.
    """
    usable = records.where(bad_record_reason("value").isNull())
    first = usable.groupBy("topic", "key", "value", "timestamp").agg(F.min(F.struct("partition", "offset")).alias("place"))
    decoded = decode_records(first.select("topic", "place.*", "timestamp", "value", "key"), microsecond_topics, extra=["key"])
    # Only a text that starts like an object is parsed.
    parsed = F.when(F.ltrim("value").startswith("{"), F.try_parse_json("value"))

    def text_field(name: str) -> Column:
        field = F.try_variant_get("_json", f"$.{name}", "variant")
        return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get("_json", f"$.{name}", "string"))

    lines = decoded.withColumn("_json", parsed).select(
        "topic", "partition", "offset", "stream", "moment",
        F.coalesce(utf8_text("key"), text_field("host")).alias("host"),
        strip_line(F.coalesce(text_field("line"), "value")).alias("line"),
    )
    responses = F.col("stream") == "responses"
    page, _ = split_target(request_target("line"))
    return lines.select(
        "topic", "partition", "offset", "stream", "moment", "host",
        F.when(responses, extract_level("line", 2)).alias("level"),
        F.when(responses, app_page("line")).otherwise(page).alias("page"),
        "line",
    )


def stream_events(
    records: DataFrame,
    streams: Mapping[str, str] = DEFAULT_STREAM_TOPICS,
    microsecond_topics: Iterable[str] = MICROSECOND_TOPICS,
) -> DataFrame:
    """Events ``(stream, moment, text)`` of the topics named in ``streams``.

    ``streams`` maps a series label to its topic; labels must be distinct.
    ``text`` is the payload viewed as a string for keyword tests.
    """
    labels = list(streams)
    if len(set(labels)) != len(labels):
        raise ValueError("stream labels must be distinct")
    topics = list(streams.values())
    label = None
    for name, topic in streams.items():
        test = F.col("topic") == topic
        label = F.when(test, F.lit(name)) if label is None else label.when(test, F.lit(name))
    return records.where(F.col("topic").isin(topics)).select(
        label.alias("stream"),
        _moment_for(topics, microsecond_topics).alias("moment"),
        raw_text("value").alias("text"),
    )


def topic_events(records: DataFrame, microsecond_topics: Iterable[str] = MICROSECOND_TOPICS) -> DataFrame:
    """Events ``(stream, moment, text)`` of every topic, labelled by the full topic name."""
    return records.select(
        F.col("topic").alias("stream"),
        _moment_for(None, microsecond_topics).alias("moment"),
        raw_text("value").alias("text"),
    )


def quarantine_records(records: DataFrame) -> DataFrame:
    """Records that cannot become text events: ``topic, partition, offset, reason``.

    ``reason`` is 'null_value' or 'bad_utf8'.  Empty strings, JSON text and
    re-sent copies are usable and not listed.
    """
    return (
        records.select("topic", "partition", "offset", bad_record_reason("value").alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Iterable[str],
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the given topics from Kafka, from the earliest offset by default.

    ``max_offsets_per_trigger`` bounds a micro-batch, so a large backlog is
    read in checkpointed steps.  Needs
    ``org.apache.spark:spark-sql-kafka-0-10_2.13`` on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return with_event_times(reader.load())


def event_time_header(moment: Column) -> Column:
    """Headers carrying an event time as epoch milliseconds, for Kafka's sink,
    which has no timestamp column of its own."""
    millis = F.unix_millis(moment).cast("string").cast("binary")
    return F.array(F.struct(F.lit("event_time").alias("key"), millis.alias("value")))


def header_event_time(headers: Column) -> Column:
    """Event time read back from an ``event_time`` header written by ``event_time_header``."""
    entry = F.filter(headers, lambda h: h["key"] == "event_time")
    return F.timestamp_millis(F.get(entry, 0)["value"].cast("string").cast("long"))


def with_event_times(records: DataFrame) -> DataFrame:
    """Kafka records whose ``timestamp`` is the event time their header carries, if any.

    Kafka stamps a record written by ``write_kafka`` with the time of sending.
    """
    return records.withColumn("timestamp", F.coalesce(header_event_time(F.col("headers")), F.col("timestamp")))


def by_partition(records: DataFrame, partitions: int) -> DataFrame:
    """Records with the ``partition`` each goes to, dealt so that one task writes each partition in time order."""
    number = F.pmod(F.xxhash64("value"), F.lit(partitions)).cast("int")
    return (
        records.withColumn("partition", number).repartition("topic", "partition")
        .sortWithinPartitions("topic", "partition", "event_time", "value")
    )


def broker_rows(events: DataFrame, topic_by_stream: Mapping[str, str]) -> DataFrame:
    """Shape stamped lines ``(stream, moment, line)`` as records ``(topic, value, event_time)``."""
    topic = None
    for stream, name in topic_by_stream.items():
        test = F.col("stream") == stream
        topic = F.when(test, F.lit(name)) if topic is None else topic.when(test, F.lit(name))
    return events.select(
        topic.alias("topic"),
        F.col("line").cast("binary").alias("value"),
        F.col("moment").alias("event_time"),
    )


def write_kafka(records: DataFrame, bootstrap_servers: str, partitions: int = 1) -> None:
    """Publish ``(topic, value, event_time)`` rows to Kafka as keyless records.

    ``partitions`` is the number of partitions to use in each topic; within
    each, offsets follow the event time.  The event time travels in an
    ``event_time`` header, which ``read_kafka`` turns back into the record time.  A failed delivery
    fails the write job, so callers store their progress only afterwards.
    """
    (
        by_partition(records, partitions)
        .select("topic", "partition", "value", event_time_header(F.col("event_time")).alias("headers"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )


def explode_payloads(batches: DataFrame, items: str = "items", topic: str = "topic", time: str = "time") -> DataFrame:
    """One record per item of each batch: ``topic, item, value, time``.

    ``items`` is an array column; every item of a batch shares the batch's
    topic and time, and ``item`` is its 0-based position in the array.  An
    empty or NULL array gives no records.
    """
    return batches.select(
        F.col(topic).alias("topic"),
        F.posexplode(items).alias("item", "value"),
        F.col(time).alias("time"),
    ).select("topic", F.col("item").cast("int"), "value", "time")
