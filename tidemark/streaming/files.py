"""Stamp the lines of closed, rotated log files as they appear in a folder.

Rotated backups never change once written, which is what Spark's file stream
source needs: each new file is read once, and the checkpoint remembers which
files were read, so a restart never reads a file again.  (Live files are
appended to in place and are not read here; the batch ingest covers them.)

Files are laid out as ``<root>/stream=<s>/log_dir=<d>/<file name>``; the
partition values in the path fill the ``stream`` and ``log_dir`` columns.  As
in every folder that Spark reads, names that begin with '.' or '_' are hidden.
"""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import strip_line
from ..functions.timestamps import access_line_moment, app_line_moment
from ..sources.logs import scanned_file_name

LAYOUT_SCHEMA = "value string, stream string, log_dir string"
STAMPED_COLUMNS = ["log_dir", "file_name", "stream", "moment", "line"]


def rotated_file_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the files under ``root`` as a stream, split on '\\n' only."""
    reader = spark.readStream.schema(LAYOUT_SCHEMA).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(root).select("value", "stream", "log_dir", scanned_file_name())


def stamp_file_lines(lines: DataFrame) -> DataFrame:
    """``log_dir, file_name, stream, moment, line`` with each stream's time format."""
    line = strip_line("value")
    moment = F.when(F.col("stream") == "requests", access_line_moment(line)).otherwise(app_line_moment(line))
    return lines.select("log_dir", "file_name", "stream", moment.alias("moment"), line.alias("line"))


def start_stamping(
    lines: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Append the stamped lines to a Parquet table at ``path``."""
    writer = (
        stamp_file_lines(lines)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def runs_by_key(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Groups of rows with equal ``keys`` from batches sorted by them, each as a
    stream of slices, so that a group is never held whole."""

    def slices():
        for batch in batches:
            columns = [batch[k] for k in keys]
            new = np.zeros(batch.num_rows, bool)
            for column in columns:
                same = pc.fill_null(pc.equal(column[1:], column[:-1]), False)
                new[1:] |= ~same.to_numpy(zero_copy_only=False)
            for start, end in itertools.pairwise([0, *np.flatnonzero(new).tolist(), batch.num_rows]):
                if end > start:
                    yield tuple(column[start].as_py() for column in columns), batch.slice(start, end - start)

    for key, parts in itertools.groupby(slices(), key=lambda part: part[0]):
        yield key, (rows for _, rows in parts)


def joined_text(texts: pa.Array) -> memoryview:
    """The strings of an array in UTF-8, one after the other, without a copy; nulls add nothing."""
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    return memoryview(data or b"")[ends[texts.offset]:ends[texts.offset + len(texts)]]


def _partition_value(value: str | None) -> str:
    """A value as Spark writes it in a partition folder's name."""
    if not value:
        return "__HIVE_DEFAULT_PARTITION__"
    return re.sub(r"[\x00-\x1f\x7f\"#%'*/:=?\\{\[\]^]", lambda c: f"%{ord(c[0]):02X}", value)


def write_rotated_files(lines: DataFrame, root: str) -> None:
    """Write line-table rows ``(stream, log_dir, file_name, line_no, line)`` as
    text files in the layout ``rotated_file_stream`` reads, lines in order.

    Each task writes its files one after the other, line by line as they are
    sorted.  A file gets its name once it is complete, so a running stream
    never reads half of it, and a task that is run again replaces it.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = FileSystem.from_uri(re.sub("^file:/+", "/", root))
        for (stream, log_dir, file_name), parts in runs_by_key(batches, "stream", "log_dir", "file_name"):
            folder = f"{top}/stream={_partition_value(stream)}/log_dir={_partition_value(log_dir)}"
            files.create_dir(folder)
            hidden = f"{folder}/.{uuid.uuid4().hex}"
            with files.open_output_stream(hidden) as out:
                for rows in parts:
                    out.write(joined_text(rows["text"]))
            files.move(hidden, f"{folder}/{file_name}")
            yield pa.RecordBatch.from_pydict({"file_name": [file_name]})

    keys = ["stream", "log_dir", "file_name"]
    in_order = lines.select(*keys, "line_no", F.concat("line", F.lit("\n")).alias("text")).repartition(*keys).sortWithinPartitions(*keys, "line_no")
    in_order.mapInArrow(write, "file_name string").write.format("noop").mode("overwrite").save()
