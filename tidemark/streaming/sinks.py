"""Sinks for streaming results that readers consult while the stream runs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

COMMITTED = "committed-"


class VersionedTable:
    """A table replaced whole on every refresh, with atomic visibility.

    Each refresh writes a complete version below ``<path>/v=<n>/``, every
    attempt in a folder of its own.  An empty file naming the attempt then
    commits it.  A repeated refresh never touches files that a reader may have
    open, and its attempt counts only if none was committed before.  Readers open
    the newest committed version, so they see the old table or the new one, never
    a mix.  They list the versions once and look into the newest ones only.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _names(self, spark: SparkSession, folder: str) -> list[str]:
        sc = spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
        return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []

    def _committed(self, spark: SparkSession, version: str) -> str | None:
        """The folder of a version's committed attempt."""
        marks = [n for n in self._names(spark, f"{self.path}/{version}") if n.startswith(COMMITTED)]
        return f"{self.path}/{version}/{marks[0][len(COMMITTED):]}" if marks else None

    def write(self, df: DataFrame, version: int) -> None:
        spark = df.sparkSession
        name, attempt = f"v={version:012d}", f"attempt={uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{name}/{attempt}")
        if self._committed(spark, name) is None:
            sc = spark.sparkContext
            mark = sc._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}/{COMMITTED}{attempt}")
            mark.getFileSystem(sc._jsc.hadoopConfiguration()).createNewFile(mark)

    def next_version(self, spark: SparkSession) -> int:
        """A version number above all that exist."""
        versions = [n for n in self._names(spark, self.path) if n.startswith("v=")]
        return int(versions[-1][len("v="):]) + 1 if versions else 0

    def committed(self, spark: SparkSession, after: int = -1) -> Iterator[tuple[int, str]]:
        """(number, folder) of each committed version above ``after``, the newest first."""
        for name in reversed(self._names(spark, self.path)):
            if name.startswith("v=") and int(name[len("v="):]) > after:
                folder = self._committed(spark, name)
                if folder:
                    yield int(name[len("v="):]), folder

    def latest(self, spark: SparkSession) -> str | None:
        """The folder of the newest committed version."""
        return next((folder for _, folder in self.committed(spark)), None)

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """The newest committed version; an empty table of ``schema`` before the first."""
        newest = self.latest(spark)
        if newest is None:
            if schema is None:
                raise RuntimeError(f"no committed version under {self.path}")
            return spark.createDataFrame([], schema)
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(newest)

    def writer(self):
        """A ``foreachBatch`` function writing each micro-batch as a version."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            self.write(batch, batch_id)

        return write_batch
