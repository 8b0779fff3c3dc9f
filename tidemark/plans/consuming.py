"""Consumer groups that read a topic's records in batches and remember where they stopped."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.consumers import next_commits, start_offsets
from ..sources.broker import decode_records
from ..sources.tables import broadcast_if_small
from ..streaming.sinks import VersionedTable

COMMIT_COLUMNS = ["group_id", "topic", "partition", "offset", "committed_at"]


class GroupPositions:
    """Positions that groups have committed below one folder, on top of a given log of commits."""

    def __init__(self, spark: SparkSession, commits: DataFrame, folder: str):
        self.spark = spark
        self.given = commits.select(*COMMIT_COLUMNS)
        self.table = VersionedTable(f"{folder.rstrip('/')}/positions")
        self.earlier = self.table.read(spark, self.given.schema)

    def known(self) -> DataFrame:
        """All commits, given and own; the latest one of a group and partition decides."""
        return self.given.unionByName(self.earlier)

    def move_past(self, seen: DataFrame) -> None:
        """Commit that the groups have had the records ``seen`` (group_id, topic, partition, offset)."""
        types = {f.name: f.dataType for f in self.given.schema}
        # Never before a commit already there, whatever the clocks say.
        now = F.greatest(F.current_timestamp().cast(types["committed_at"]), self.known().agg(F.max("committed_at")).scalar())
        moved = next_commits(seen, now).select(*[F.col(name).cast(kind) for name, kind in types.items()])
        latest = self.earlier.unionByName(moved).groupBy("group_id", "topic", "partition").agg(
            F.max(F.struct("committed_at", "offset")).alias("last")
        )
        positions = latest.select("group_id", "topic", "partition", "last.offset", "last.committed_at")
        self.table.write(positions, self.table.next_version(self.spark))


def consume_unread(commits: DataFrame, records: DataFrame, folder: str) -> DataFrame:
    """Every record that each group hasn't read yet, as an event, in one batch.

    A group starts in every partition of its topics at its latest commit, or at 0.
    The events are written below ``folder`` before the groups' positions move on,
    and the next call with the same folder goes on from there.  After a failure
    in between, the same records come again and none is lost.

    Scans skip what all groups of a topic have read, as far as the stored offsets allow.
    """
    spark = records.sparkSession
    positions = GroupPositions(spark, commits, folder)
    starts = broadcast_if_small(start_offsets(positions.known(), records))
    least = starts.groupBy("topic").agg(F.min("start").alias("start")).collect()  # one row per topic
    wanted = reduce(lambda a, b: a | b, ((F.col("topic") == r.topic) & (F.col("offset") >= r.start) for r in least), F.lit(False))
    unread = records.where(wanted).join(starts, ["topic", "partition"]).where("offset >= start")
    events = decode_records(unread, extra=["group_id"]).select("group_id", "topic", "partition", "offset", "stream", "moment", "value")
    batches = VersionedTable(f"{folder.rstrip('/')}/events")
    number = batches.next_version(spark)
    batches.write(events, number)
    written = spark.read.schema(events.schema).parquet(batches.latest(spark))
    positions.move_past(written)
    return written
