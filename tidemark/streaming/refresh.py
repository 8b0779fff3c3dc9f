"""Reports kept current from a live stream, also while no record arrives.

One stream counts new records into a table of totals.  A second one is the
clock: it replaces the report table at every interval from the totals, whether
or not records came, so old hours leave the report in time.  The totals are
bounded by the time span, so a refresh is a small job however much has streamed in.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.timestamps import minute_label
from ..plans.report import PRESETS
from .sinks import VersionedTable
from .totals import reports_from_totals, traffic_totals, traffic_totals_table

REPORTS_SCHEMA = "preset string, range_end timestamp, requests long, responses long"


def minute_counts(kept: DataFrame) -> DataFrame:
    """Counts per stream and end-labelled minute, with the newest moment in each."""
    return kept.groupBy("stream", minute_label(F.col("moment")).alias("range_end")).agg(
        F.count(F.lit(1)).alias("count"), F.max("moment").alias("newest")
    )


class LiveReports:
    """Report tables below one folder that follow a stream until they are stopped.

    ``as_of=None`` reports as of the time of each refresh.  Retention follows
    that instant, so the stream should not be cut by time before.
    """

    def __init__(
        self, spark: SparkSession, folder: str, presets: Iterable[str] = tuple(PRESETS), as_of: str | _dt.datetime | None = None
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.presets = list(presets)
        self.as_of = as_of
        self.totals = traffic_totals_table(f"{self.folder}/totals")
        self.table = VersionedTable(f"{self.folder}/reports")
        self.counting: StreamingQuery | None = None
        self.clock: StreamingQuery | None = None

    def refresh(self) -> None:
        """Replace the reports by new ones from the totals; readers see the old or the new table whole."""
        instant = self.as_of or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        reports = reports_from_totals(self.totals.read(self.spark), instant, self.presets)
        self.table.write(reports.coalesce(1), self.table.next_version(self.spark))

    def start(self, kept: DataFrame, every: str = "60 seconds") -> None:
        """Count the stream ``kept`` and refresh the reports every ``every`` until ``stop``.

        After a restart with the same folder, counting goes on after the last
        record counted.
        """

        def tick(_: DataFrame, __: int) -> None:
            if self.counting.exception():
                raise self.counting.exception()
            self.refresh()

        self.counting = self.totals.follow(kept, traffic_totals, every=every)
        ticks = self.spark.readStream.format("rate").option("numPartitions", 1).load()
        self.clock = (
            ticks.writeStream.foreachBatch(tick).option("checkpointLocation", f"{self.folder}/clock")
            .trigger(processingTime=every).start()
        )

    def stop(self) -> None:
        """Count the records there are, refresh the reports a last time, and end both streams."""
        try:
            self.counting.processAllAvailable()
        finally:
            self.clock.stop()
            self.counting.stop()
        self.refresh()

    def read(self) -> DataFrame:
        """The newest reports: preset, range_end, requests, responses."""
        return self.table.read(self.spark, REPORTS_SCHEMA)
