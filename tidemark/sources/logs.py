"""Log lines: from line tables or from the text files of log directories.

A line table has ``log_dir, file_name, line_no, line``; one directory feeds
one stream ('requests' for HTTP access logs, 'responses' for application
logs).  Raw text files are read with Spark's splittable text scan and tagged
with their directory and file name from ``_metadata.file_path``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.text import strip_line
from ..functions.timestamps import (
    DATE_FORMATS,
    TIME_OF_DAY_FORMATS,
    access_line_moment,
    app_line_moment,
    follows_layout,
    layout_places,
    moment_by_places,
    scrubbed_tokens,
)
from .tables import broadcast_if_small

REQUESTS = "requests"
RESPONSES = "responses"

# How each stream's lines carry their time.
_MOMENT_OF_STREAM = {REQUESTS: access_line_moment, RESPONSES: app_line_moment}


def tag_lines(lines: DataFrame, stream: str, *extra: str) -> DataFrame:
    """Stripped lines of one stream: ``log_dir, file_name, line_no, stream, line``
    and any ``extra`` columns carried along."""
    return lines.select(
        "log_dir", "file_name", "line_no", F.lit(stream).alias("stream"), strip_line("line").alias("line"), *extra
    )


def read_log_lines(access_lines: DataFrame, app_lines: DataFrame) -> DataFrame:
    """All lines of both line tables, stripped and tagged with their stream."""
    return tag_lines(access_lines, REQUESTS).unionByName(tag_lines(app_lines, RESPONSES))


def stamp(tagged: DataFrame, stream: str) -> DataFrame:
    """Add ``moment``: the line's UTC time by its stream's format, or NULL."""
    return tagged.withColumn("moment", _MOMENT_OF_STREAM[stream](F.col("line")))


def stamp_log_lines(access_lines: DataFrame, app_lines: DataFrame) -> DataFrame:
    """Every line with its event time: ``log_dir, file_name, line_no, stream, moment, line``.

    Lines without a readable time (blank, stack traces, unknown month names,
    fractions, impossible dates, non-log text) keep a NULL moment.
    """
    cols = ["log_dir", "file_name", "line_no", "stream", "moment", "line"]
    return (
        stamp(tag_lines(access_lines, REQUESTS), REQUESTS)
        .select(cols)
        .unionByName(stamp(tag_lines(app_lines, RESPONSES), RESPONSES).select(cols))
    )


def _folder_paths(spark: SparkSession, folders: Iterable[str]) -> list[str]:
    """The path part of each folder as the file system names it (no scheme, decoded)."""
    # Looked up once: each name takes several calls into the JVM.
    new_path, conf = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, spark.sparkContext._jsc.hadoopConfiguration()
    paths = [new_path(folder) for folder in folders]
    return [path.getFileSystem(conf).makeQualified(path).toUri().getPath().rstrip("/") or "/" for path in paths]


def read_log_files(spark: SparkSession, folders: Mapping[str, str], glob: str = "*log*") -> DataFrame:
    """Lines of the files matching ``glob`` in each folder, by stream.

    ``folders`` maps a directory to its stream.  All folders are read by one
    splittable text scan; each line's folder comes from ``_metadata.file_path``
    and is matched to the folder list (broadcast after a size check).  An
    empty file gives no rows and a missing folder is an error.  Returns
    ``log_dir, file_name, stream, line`` with lines stripped; ``log_dir`` is
    the folder as given.  The text scan has no line numbers; order by time
    where order matters.
    """
    items = list(folders.items())
    listing = spark.createDataFrame(
        [(folder.rstrip("/"), path, stream) for (folder, stream), path in zip(items, _folder_paths(spark, folders))],
        "log_dir string, _dir string, stream string",
    )
    scan = spark.read.option("pathGlobFilter", glob).text([folder for folder, _ in items])
    path = F.url_decode(F.replace(_plain_path(F.col("_metadata.file_path")), F.lit("+"), F.lit("%2B")))
    lines = scan.select(
        F.regexp_extract(path, r"^(.*)/[^/]+$", 1).alias("_dir"),
        F.col("_metadata.file_name").alias("file_name"),
        strip_line("value").alias("line"),
    )
    return lines.join(broadcast_if_small(listing), "_dir").select("log_dir", "file_name", "stream", "line")


def _plain_path(path: Column) -> Column:
    """A file's path without its scheme and authority."""
    return F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")


def changed_files(spark: SparkSession, folders: Mapping[str, str], marks: Mapping[str, float], glob: str = "*log*") -> list[Row]:
    """The files of all folders modified at or after their folder's mark (epoch seconds, 0 without one).

    ``folders`` maps a directory to its stream.  All folders are listed
    together and no file is opened.  File systems keep modification times in
    milliseconds, so the marks are compared in them.  A missing folder is an
    error.  Returns rows of ``uri, dir_uri, log_dir, stream, mark``, where
    ``dir_uri`` is the file's folder as ``_metadata.file_path`` writes it.
    """
    known = spark.createDataFrame(
        [
            (path, folder, stream, float(marks.get(folder, 0.0)))
            for (folder, stream), path in zip(folders.items(), _folder_paths(spark, folders))
        ],
        "dir string, log_dir string, stream string, mark double",
    )
    # Without its content column this source reads the listing only.
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(list(folders)).select(
        F.col("path").alias("uri"), _folder_of(F.col("_metadata.file_path")).alias("dir_uri"), F.unix_millis("modificationTime").alias("modified")
    )
    named = files.withColumn("dir", F.regexp_extract(_plain_path(F.col("uri")), r"^(.*)/[^/]+$", 1))
    changed = named.join(broadcast_if_small(known), "dir").where(F.col("modified") >= F.floor(F.col("mark") * 1000))
    return changed.select("uri", "dir_uri", "log_dir", "stream", "mark").collect()


def _folder_of(path: Column) -> Column:
    """A path up to and with its last '/'."""
    return F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)))


def scanned_file_name() -> Column:
    """``file_name``, the name of the file that a scan reads, decoded where it holds encoded characters."""
    name = F.col("_metadata.file_name")
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded).otherwise(name).alias("file_name")


def lines_of_files(spark: SparkSession, files: list[Row]) -> DataFrame:
    """Lines of the files that ``changed_files`` lists, read by one scan that opens no other file.

    Returns ``log_dir``, ``file_name``, ``line_no``, ``line`` and ``mark``.
    Text files have no line numbers, so ``line_no`` is NULL.
    """
    folders = spark.createDataFrame(
        sorted({(f.dir_uri, f.log_dir, f.mark) for f in files}), "dir_uri string, log_dir string, mark double"
    )
    scan = spark.read.text([re.sub(r"([\\{}\[\]*?])", r"\\\1", f.uri) for f in files])
    # Lines are matched to the few folders by their path as it is, not decoded for each line.
    lines = scan.select(_folder_of(F.col("_metadata.file_path")).alias("dir_uri"), scanned_file_name(), F.col("value").alias("line"))
    return lines.join(broadcast_if_small(folders), "dir_uri").select(
        "log_dir", "file_name", F.lit(None).cast("long").alias("line_no"), "line", "mark"
    )


def rotation_number(file_name: str = "file_name"):
    """The number after the last '.log.' of a file name; 0 for a live file."""
    tail = F.substring_index(F.col(file_name), ".log.", -1)
    digits = F.regexp_extract(tail, r"^([0-9]+)$", 1)
    has = F.col(file_name).contains(".log.") & (digits != "")
    return F.when(has, digits.cast("decimal(38,0)")).otherwise(F.lit(0).cast("decimal(38,0)"))


def candidate_files(log_files: DataFrame, marks: DataFrame) -> DataFrame:
    """Files whose name contains 'log' and whose modification time (epoch seconds,
    fractions kept) is at or after their directory's mark (0 without one).

    Returns ``log_dir, file_name, mark``.
    """
    listed = log_files.select("log_dir", "file_name", "modification_time")
    joined = listed.join(marks.select("log_dir", "mark"), "log_dir", "left")
    mark = F.coalesce(F.col("mark"), F.lit(0.0))
    mtime = F.unix_micros("modification_time") / F.lit(1_000_000.0)
    return joined.where(F.col("file_name").contains("log") & (mtime >= mark)).select(
        "log_dir", "file_name", mark.alias("mark")
    )


def select_rotated_files(log_files: DataFrame, marks: DataFrame, cap: int | None = 3) -> DataFrame:
    """Each directory's most recent candidate files, at most ``cap`` of them.

    Recency follows the rotation number (.2 before .10), then the name.  The
    window runs per directory over its file listing, never over lines.
    """
    ranked = candidate_files(log_files, marks).withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("log_dir").orderBy(rotation_number(), F.col("file_name"))),
    )
    if cap is not None:
        ranked = ranked.where(F.col("rank") <= cap)
    return ranked.select("log_dir", "file_name", F.col("rank").cast("int"))


def file_arrival(log_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per log file, its listed size against the bytes of its lines, each with a newline.

    ``status`` is 'complete', 'missing' (bytes did not arrive), 'surplus' or
    'unlisted'.  Files count whose names contain 'log'.
    """
    arrived = lines.where(F.col("file_name").contains("log")).groupBy("log_dir", "file_name").agg(
        F.count("*").alias("lines"), F.sum(F.octet_length("line") + 1).alias("bytes"), F.lit(None).cast("long").alias("listed")
    )
    listed = log_files.where(F.col("file_name").contains("log")).select(
        "log_dir", "file_name", F.lit(0).cast("long").alias("lines"), F.lit(0).cast("long").alias("bytes"), F.col("size_bytes").alias("listed")
    )
    files = arrived.unionByName(listed).groupBy("log_dir", "file_name").agg(
        F.sum("lines").alias("lines"), F.sum("bytes").alias("arrived_bytes"), F.max("listed").alias("listed_bytes")
    )
    status = (
        F.when(F.col("listed_bytes").isNull(), "unlisted")
        .when(F.col("arrived_bytes") == F.col("listed_bytes"), "complete")
        .when(F.col("arrived_bytes") < F.col("listed_bytes"), "missing")
        .otherwise("surplus")
    )
    return files.withColumn("status", status)


def with_layout_moment(lines: DataFrame, layouts: DataFrame, exact: bool = False) -> DataFrame:
    """``lines`` (with ``log_dir`` and a stripped ``line``) plus ``moment``,
    parsed by their directory's time layout.

    A line's moment joins the layout's tokens and parses them with the
    layout's formats, in the layout's zone token or else UTC.  A layout must
    hold exactly one date, exactly one time of day (a date-time token is
    both) and at most one zone; a directory whose layout holds a date but no
    time of day stamps nothing, since a date alone would put every line at
    midnight, and so does a directory without a usable layout.  The layouts
    (one row per directory) are broadcast after a size check and otherwise
    joined by shuffle.

    With ``exact``, a line is stamped only if it follows its layout token by
    token, and a layout without a time of day stamps midnight.
    """

    def how_many(formats):
        return F.size(F.filter("layout", lambda e: e["fmt"].isin(list(formats))))

    usable = layouts.where(
        (how_many(DATE_FORMATS) == 1) & how_many(TIME_OF_DAY_FORMATS).between(0 if exact else 1, 1) & (how_many(["zone"]) <= 1)
    )
    places = usable.select("log_dir", F.struct(*layout_places(F.col("layout"))).alias("_places"))
    joined = lines.join(broadcast_if_small(places), "log_dir", "left")
    # The tokens are their own column: the moment reads them several times,
    # and a separate projection computes them once per line.
    tokens = joined.select(*lines.columns, "_places", scrubbed_tokens(F.col("line")).alias("_tokens"))
    moment = moment_by_places(F.col("_tokens"), F.col("_places"))
    if exact:
        moment = F.when(follows_layout(F.col("_tokens"), F.col("_places")), moment)
    return tokens.select(*lines.columns, moment.alias("moment"))


def stamp_by_layout(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Stamp stripped lines ``log_dir, file_name, line_no, stream, line`` by their
    directory's time layout (see ``with_layout_moment``).

    Returns ``log_dir, file_name, line_no, stream, moment, line``.
    """
    return with_layout_moment(lines, layouts).select("log_dir", "file_name", "line_no", "stream", "moment", "line")
