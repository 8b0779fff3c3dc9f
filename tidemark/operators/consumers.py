"""Consumer-group positions over broker records, and sampling from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.payloads import utf8_text
from ..functions.text import preview
from ..functions.timestamps import record_moment
from ..sources.broker import MICROSECOND_TOPICS


def resume_positions(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Where each group resumes in every partition it committed, and what remains.

    ``position`` is the offset of the latest commit by time (the largest offset
    among commits at that time); ``end_offset`` is one past the partition's
    largest offset (0 without records); ``remaining`` never goes below 0.
    """
    latest = commits.groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("committed_at", "offset"))["offset"].alias("position")
    )
    ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    end = F.coalesce(F.col("end_offset"), F.lit(0)).cast("long")
    return latest.join(ends, ["topic", "partition"], "left").select(
        "group_id", "topic", "partition", F.col("position").cast("long"),
        end.alias("end_offset"), F.greatest(end - F.col("position"), F.lit(0)).cast("long").alias("remaining"),
    )


def start_offsets(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Where each group starts in every partition of the topics it committed: (group_id, topic, partition, start)."""
    positions = resume_positions(commits, records).select("group_id", "topic", "partition", "position")
    partitions = records.select("topic", "partition").distinct()
    return (
        commits.select("group_id", "topic").distinct()
        .join(partitions, "topic")
        .join(positions, ["group_id", "topic", "partition"], "left")
        .select("group_id", "topic", "partition", F.coalesce("position", F.lit(0)).cast("long").alias("start"))
    )


def topic_list(topics: str | Sequence[str]) -> list[str]:
    """Topics given as a list or as one comma-separated string, blanks dropped."""
    if isinstance(topics, str):
        topics = topics.split(",")
    return [t.strip() for t in topics if t and t.strip()]


def sample_unread(
    commits: DataFrame,
    records: DataFrame,
    n: int = 3,
    microsecond_topics=MICROSECOND_TOPICS,
    topics: str | Sequence[str] | None = None,
) -> DataFrame:
    """Up to ``n`` unread records per (group, topic), first by (partition, offset).

    Partitions a group never committed start at offset 0.  ``row_number`` with
    a ``<= n`` filter lets Spark keep only the top ``n`` per group inside each
    task before the shuffle, so a hot topic never sorts whole in one task.
    ``topics`` (a list or a comma-separated string) limits the sample to
    those topics; by default every topic a group committed is sampled.
    """
    positions = resume_positions(commits, records).select("group_id", "topic", "partition", "position")
    pairs = commits.select("group_id", "topic").distinct()
    if topics is not None:
        wanted = topic_list(topics)
        pairs = pairs.where(F.col("topic").isin(wanted))
        records = records.where(F.col("topic").isin(wanted))
    candidates = (
        records.select("topic", "partition", "offset")
        .join(pairs, "topic")
        .join(positions, ["group_id", "topic", "partition"], "left")
        .where(F.col("offset") >= F.coalesce(F.col("position"), F.lit(0)))
    )
    first = Window.partitionBy("group_id", "topic").orderBy("partition", "offset")
    moment = F.when(
        F.col("topic").isin(list(microsecond_topics)), record_moment("timestamp", "us")
    ).otherwise(F.col("timestamp"))
    # Only offsets are ranked; the few chosen records are then fetched whole.
    chosen = candidates.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= n).drop("_n", "position")
    return (
        chosen.join(records.select("topic", "partition", "offset", "timestamp", "value"), ["topic", "partition", "offset"])
        .select(
            "group_id", "topic", "partition", "offset",
            F.unix_seconds(moment).alias("epoch_seconds"),
            preview(utf8_text("value")).alias("preview"),
        )
    )


def next_commits(sample: DataFrame, committed_at) -> DataFrame:
    """Commit rows that move each group past the records it was shown."""
    return sample.groupBy("group_id", "topic", "partition").agg(
        (F.max("offset") + 1).alias("offset")
    ).withColumn("committed_at", committed_at)
