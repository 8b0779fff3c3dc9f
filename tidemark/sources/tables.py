"""Access to a folder of Parquet tables and to the session's shared work folder."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` of a folder as a file stream.

    A table stored as a directory of Parquet files is streamed from that
    directory, so files added to it later arrive as new micro-batches; a
    table stored as one file is streamed from its folder, filtered to that
    file name.  The file source remembers which files it has read in the
    query's checkpoint, so a restarted query never reads a file twice.
    """
    path = table_path(tables_dir, name)
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Durable outputs, stream checkpoints and lineage cuts live under it, so
    they survive the loss of any executor.  The setting must be present; the
    library never falls back to a machine-local folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, time-ordered folder for one run of ``job`` under the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{shared_dir(spark)}/tidemark/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Redistribute a narrow batch input over the cluster before costly per-row work.

    A scan yields one task per file split; a table stored as a few large
    row groups would run regex parsing on a handful of cores.  When the
    input has fewer partitions than the cluster's default parallelism it is
    redistributed; a wide input (the normal case for large data) is returned
    untouched, so no shuffle is added where the scan is already parallel.

    With ``keys`` (columns that nearly identify a row, such as a line's
    directory, file and number) rows are hash-partitioned on them, which is
    deterministic on retry without the sort a round-robin split needs.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)


def computed_once(df: DataFrame, *names: str) -> DataFrame:
    """``df`` with the columns ``names`` computed once per row, however often later filters read them.

    Spark moves a filter below the projection that computes its columns, and
    computes them there again for each time the filter names them.  It leaves a
    filter on exploded columns above them; here each row explodes to itself.
    """
    once = F.explode(F.array(F.struct(*names))).alias("_once")
    kept = df.select(*[c for c in df.columns if c not in names], once)
    return kept.select(*[F.col(f"_once.{c}").alias(c) if c in names else c for c in df.columns])


# Most rows a side may have to be broadcast by ``broadcast_if_small``.  The
# sides it is used for (file listings, per-directory marks) have a few short
# columns, so this bounds the broadcast to a few megabytes.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only when it is proven to hold at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows of the (small, listing-
    sized) input.  Above the bound the frame is returned as it is and the
    join shuffles both sides on the key, so the broadcast never grows with
    the data.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
