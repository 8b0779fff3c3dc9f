"""Application events put together from the lines of rotated files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import strip_line, strip_line_end
from ..functions.timestamps import app_line_moment

# A head starts with a date, as a token of its own.
HEAD = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(\s|$)"
ROTATED = r"^(.*\.log)\.([0-9]+)$"
# Up to this many neighbouring lines are looked through together.
CHUNK_BITS = 16


def log_order(file_name: str = "file_name") -> tuple[Column, Column]:
    """The log that a file belongs to, and a number that rises from its oldest file to the live one."""
    number = F.regexp_extract(file_name, ROTATED, 2)
    log = F.when(number != "", F.regexp_extract(file_name, ROTATED, 1)).otherwise(F.col(file_name))
    return log, F.when(number != "", -number.try_cast("decimal(38,0)")).otherwise(F.lit(1))


def assemble_events(lines: DataFrame, folder: str) -> DataFrame:
    """One row per head line, with the follow-up lines that belong to it as ``trace``.

    ``lines`` has log_dir, file_name, line_no and line.  The lines after a head
    belong to it up to the next head of the same log, also where rotation put
    them into the next file.  Lines before a log's first head are in no row.

    The lines are sorted in ranges over the cluster and written to ``folder``.
    Each chunk of neighbouring lines finds the last head before each line, and
    takes over the last head of the chunks before where it has none yet.  So no
    log is sorted or read through in one task, however large it is.
    """
    log, age = log_order()
    order = ["log_dir", "_log", "_age", "file_name", "line_no"]
    ordered = (
        lines.select("log_dir", "file_name", "line_no", "line", log.alias("_log"), age.alias("_age"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("log_dir", "_log", "file_name", "line_no", "line", F.monotonically_increasing_id().alias("_place"))
    )
    ordered.write.parquet(folder)
    written = lines.sparkSession.read.schema(ordered.schema).parquet(folder)
    head = strip_line("line").rlike(HEAD)
    marked = written.select("*", head.alias("_is_head"), F.shiftright("_place", CHUNK_BITS).alias("_chunk"))
    last_head = F.max(F.when(F.col("_is_head"), F.col("_place")))

    chunks = marked.groupBy("log_dir", "_log", "_chunk").agg(last_head.alias("_last"))
    before = Window.partitionBy("log_dir", "_log").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select("log_dir", "_log", "_chunk", F.max("_last").over(before).alias("_carried"))
    within = Window.partitionBy("log_dir", "_log", "_chunk").orderBy("_place")
    owned = (
        marked.select("log_dir", "_log", "_chunk", "_place", "_is_head", F.when(~F.col("_is_head"), strip_line_end("line")).alias("_text"))
        .withColumn("_own", last_head.over(within))
        .where("not _is_head")
        .join(carried, ["log_dir", "_log", "_chunk"])
        .select(F.coalesce("_own", "_carried").alias("_head"), "_place", "_text")
        .where("_head is not null")
    )
    traces = owned.groupBy("_head").agg(F.sort_array(F.collect_list(F.struct("_place", "_text"))).getField("_text").alias("trace"))
    heads = marked.where("_is_head").select("log_dir", "file_name", "line_no", strip_line("line").alias("line"), "_place")
    return heads.join(traces, F.col("_place") == F.col("_head"), "left").select(
        "log_dir", "file_name", "line_no", app_line_moment("line").alias("moment"), "line",
        F.coalesce("trace", F.array().cast("array<string>")).alias("trace"),
    )


def failure_kinds(failures: DataFrame) -> DataFrame:
    """Assembled failures grouped into kinds: the same text and trace but for numbers and times.

    A kind is the line without its date and time, followed by the trace's lines
    that are not blank, with every run of digits as '#'.
    """
    message = F.regexp_replace("line", r"^\S+(\s+\S+)?\s*", "")
    text = F.concat_ws("\n", message, F.filter("trace", lambda entry: entry != ""))
    kinds = failures.select(F.regexp_replace(text, "[0-9]+", "#").alias("kind"), "log_dir", "moment")
    # First per directory, so that directories are counted without keeping their names.
    return (
        kinds.groupBy("kind", "log_dir").agg(F.count("*").alias("n"), F.min("moment").alias("first"), F.max("moment").alias("last"))
        .groupBy("kind")
        .agg(
            F.sum("n").alias("failures"), F.count("*").alias("log_dirs"),
            F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
        )
    )
