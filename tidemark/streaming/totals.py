"""Totals of a stream, kept up to date from new records alone.

Every micro-batch writes one small set of changes: what its records add to the
totals that they touch.  Now and then the changes are merged into one table, so
readers add up a bounded number of them.  No total is ever closed: a late record
changes its minute, hour and day like any other.  The stream keeps no state
besides its position, and nothing passes through the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType, TimestampType

from ..functions.timestamps import STEP_US, floor_to, minute_label
from ..operators.filters import retention_filter
from ..operators.series import fill_gaps
from ..plans.report import PRESETS, SERIES, preset
from .sinks import VersionedTable

TRAFFIC_SCHEMA = "unit string, range_end timestamp, requests long, responses long, newest timestamp"
UNITS = ("minute", "hour", "day")


class TotalsTable:
    """A table of totals by key below one folder, with the position of its stream.

    Columns besides ``keys`` are summed; of timestamps the latest counts.  A
    micro-batch that is repeated after a failure counts once, because changes
    are committed under the number of their batch.
    """

    def __init__(self, path: str, schema: str, keys: Sequence[str], merge_every: int = 60):
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.merge_every = merge_every
        self._changes = VersionedTable(f"{self.path}/changes")
        self._merged = VersionedTable(f"{self.path}/merged")

    def _added_up(self, rows: DataFrame) -> DataFrame:
        fields = [f for f in self.schema if f.name not in self.keys]
        sums = [(F.max if isinstance(f.dataType, TimestampType) else F.sum)(f.name).alias(f.name) for f in fields]
        return rows.groupBy(*self.keys).agg(*sums).select(*self.schema.names)

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Commit the changes of one micro-batch, and merge when enough have come together."""
        spark = changes.sparkSession
        self._changes.write(changes.select(*self.schema.names), batch_id)
        merged, _ = next(self._merged.committed(spark), (-1, None))
        if batch_id - merged >= self.merge_every:
            self._merged.write(self.read(spark), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The totals over every committed batch."""
        number, merged = next(self._merged.committed(spark), (-1, None))
        folders = [folder for _, folder in self._changes.committed(spark, after=number)]
        if merged:
            folders.append(merged)
        if not folders:
            return spark.createDataFrame([], self.schema)
        return self._added_up(spark.read.schema(self.schema).parquet(*folders))

    def follow(
        self, events: DataFrame, totals: Callable[[DataFrame], DataFrame], every: str | None = None
    ) -> StreamingQuery:
        """Count a stream into the table: every ``every`` until stopped, or once over all there is if None.

        ``totals`` turns a micro-batch of ``events`` into its changes.  The
        stream's position lies in the table's folder, so the next call goes on
        after the last record counted.
        """
        writer = events.writeStream.foreachBatch(lambda batch, batch_id: self.add(totals(batch), batch_id)).option(
            "checkpointLocation", f"{self.path}/position"
        )
        return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def traffic_totals_table(path: str) -> TotalsTable:
    """The totals that all reports can be answered from."""
    return TotalsTable(path, TRAFFIC_SCHEMA, ["unit", "range_end"])


def traffic_totals(kept: DataFrame, series: Sequence[str] = SERIES) -> DataFrame:
    """Requests and failed responses per minute, hour and day, with the newest moment in each.

    ``kept`` has the events that count.  An hour is the sum of the minutes whose
    labels (their ends) lie in it, and so is a day.
    """
    minutes = kept.groupBy(minute_label(F.col("moment")).alias("minute")).agg(
        *[F.count_if(F.col("stream") == s).alias(s) for s in series], F.max("moment").alias("newest")
    )
    ranges = [F.struct(F.lit(unit).alias("unit"), floor_to(F.col("minute"), STEP_US[unit]).alias("range_end")) for unit in UNITS]
    return (
        minutes.select(F.inline(F.array(*ranges)), *series, "newest")
        .groupBy("unit", "range_end")
        .agg(*[F.sum(s).alias(s) for s in series], F.max("newest").alias("newest"))
    )


def reports_from_totals(
    totals: DataFrame, as_of: str | _dt.datetime, presets: Iterable[str] = tuple(PRESETS), series: Sequence[str] = SERIES
) -> DataFrame:
    """The reports of several presets as (preset, range_end, one count per series).

    Each reads the totals of its own step.  A total counts as long as its newest
    record is within the retention at ``as_of``.
    """
    instant = _dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    retained = retention_filter(totals, instant, moment="newest")
    reports = []
    for name in presets:
        step, lookback = preset(name)
        counts = retained.where(F.col("unit") == step).select("range_end", *series)
        filled = fill_gaps(counts, step, series, start_at=instant - lookback)
        reports.append(filled.select(F.lit(name).alias("preset"), "range_end", *series))
    return reduce(DataFrame.unionByName, reports)
