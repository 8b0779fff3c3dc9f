"""Incremental ingest of rotating log directories with stored high-water marks.

One run:

1. candidate files: names containing 'log', modified at or after their
   directory's mark (no cap on their number);
2. every line of a candidate file is stamped; a line is *published* when its
   time is known and its epoch seconds are strictly above the mark, and
   *rejected* (quarantined) when it has no time.  Older lines are skipped;
3. published and rejected lines are written in one job to the run's folder,
   partitioned by status, stream and date.  Rows are rebalanced on those
   columns first, so each folder gets a few full files rather than one small
   file per input task; adaptive execution splits a hot day over several
   tasks instead of sending it to one;
4. only then is a new marks snapshot written: per directory the newest
   published second, or the old mark when nothing was published.  A mark
   never decreases, and an empty run leaves marks unchanged.

The marks snapshot is the commit point: a run whose marks were never written
(a crash between steps 3 and 4) is invisible to readers, and the next run
publishes its lines again.  Spark retries lost tasks and commits each write
job atomically, so an executor loss never duplicates or drops a row.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.layouts import infer_time_layouts
from ..sources.logs import REQUESTS, RESPONSES, candidate_files, changed_files, lines_of_files, stamp, tag_lines, with_layout_moment
from ..sources.tables import broadcast_if_small, computed_once

def utc_date(moment):
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / F.lit(86_400)).cast("int"))


LINE_COLUMNS = ["log_dir", "file_name", "line_no", "stream", "moment", "line"]


def stamped_candidates(
    access_lines: DataFrame,
    app_lines: DataFrame,
    log_files: DataFrame,
    marks: DataFrame,
    stamp_by: str = "format",
) -> DataFrame:
    """Candidate-file lines with ``moment``, their directory's ``mark`` and a
    ``status`` of 'published', 'rejected' or 'skipped'.

    Each line table is joined once to the candidate listing, which both
    keeps candidate files only and attaches the mark; lines are stripped and
    parsed after the join, so lines of other files are never parsed.  The
    listing is broadcast when its size check allows; a listing too large for
    that is joined by shuffling both sides on (log_dir, file_name).

    ``stamp_by="format"`` reads access lines and application lines by their
    known formats.  ``stamp_by="layout"`` first infers each directory's time
    layout from all of its candidate lines and parses every line by it, so
    directories in other formats are ingested too.
    """
    files = broadcast_if_small(candidate_files(log_files, marks))
    parts = [
        (table.select("log_dir", "file_name", "line_no", "line").join(files, ["log_dir", "file_name"], "inner"), stream)
        for table, stream in ((access_lines, REQUESTS), (app_lines, RESPONSES))
    ]
    return with_status(parts, stamp_by)


def with_status(parts: Iterable[tuple[DataFrame, str]], stamp_by: str = "format") -> DataFrame:
    """Stamped lines with their ``status``, from pairs of candidate lines (with ``mark``) and their stream."""
    if stamp_by not in ("format", "layout"):
        raise ValueError(f"stamp_by must be 'format' or 'layout', not {stamp_by!r}")
    tagged = ((tag_lines(lines, stream, "mark"), stream) for lines, stream in parts)
    stamped = reduce(DataFrame.unionByName, (stamp(t, stream) if stamp_by == "format" else t for t, stream in tagged))
    if stamp_by == "layout":
        stamped = with_layout_moment(stamped, infer_time_layouts(stamped))
    return with_line_status(stamped)


def with_line_status(stamped: DataFrame) -> DataFrame:
    """``stamped`` with ``status``: rejected without a time, published after the mark, else skipped."""
    status = (
        F.when(F.col("moment").isNull(), F.lit("rejected"))
        .when(F.unix_seconds("moment") > F.col("mark"), F.lit("published"))
        .otherwise(F.lit("skipped"))
    )
    return stamped.withColumn("status", status)


def summarize(stamped: DataFrame, by: tuple[str, ...] = ("stream",)) -> DataFrame:
    """Per group of ``by`` with a candidate line: published and rejected counts,
    first and last published line by ``(moment, line)`` and the newest
    published moment.  Spark aggregates each group partially in every task,
    so a hot directory is combined before it is shuffled."""
    pub = F.col("status") == "published"
    key = F.when(pub, F.struct("moment", "line"))
    return stamped.groupBy(*by).agg(
        F.count_if(pub).alias("published"),
        F.min(key)["line"].alias("first_line"),
        F.max(key)["line"].alias("last_line"),
        F.max(F.when(pub, F.col("moment"))).alias("newest"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
    )


def summarize_directories(stamped: DataFrame) -> DataFrame:
    """Per log directory with a candidate line: what the run published and
    rejected, the mark it started from and the mark it stores."""
    counts = summarize(stamped, by=("log_dir", "stream"))
    marks = stamped.groupBy("log_dir").agg(F.max("mark").alias("mark"))
    newest_second = F.coalesce(F.unix_seconds("newest").cast("double"), F.lit(0.0))
    return counts.join(marks, "log_dir").select(
        "log_dir", "stream", "published", "rejected", "first_line", "last_line", "newest", "mark",
        F.greatest(F.col("mark"), newest_second).alias("next_mark"),
    )


def next_marks(published: DataFrame, marks: DataFrame, log_dirs: DataFrame) -> DataFrame:
    """Marks for the next run, one per directory of ``log_dirs`` or of ``marks``.

    A directory's mark becomes its newest published second; without a
    published line it keeps its mark (0.0 when it never had one).
    """
    newest = published.groupBy("log_dir").agg(F.max(F.unix_seconds("moment")).cast("double").alias("_new"))
    dirs = log_dirs.select("log_dir").unionByName(marks.select("log_dir")).distinct()
    return (
        dirs.join(marks.select("log_dir", F.col("mark").alias("_old")), "log_dir", "left")
        .join(newest, "log_dir", "left")
        .select(
            "log_dir",
            F.greatest(F.coalesce("_old", F.lit(0.0)), F.coalesce("_new", F.lit(0.0))).alias("mark"),
        )
    )


@dataclass
class LineSource:
    """A line table that feeds one stream, with its own file listing and first marks."""

    stream: str
    lines: DataFrame
    files: DataFrame
    marks: DataFrame


@dataclass
class IngestRun:
    """Outputs of one committed run, read back from the store."""

    run_id: str
    published: DataFrame
    rejected: DataFrame
    marks: DataFrame
    summary: DataFrame
    directory_summary: DataFrame


class IngestStore:
    """Durable state of an ingest pipeline under one folder.

    ``runs/run_id=<id>/status=<s>/stream=<s>/date=<d>/``: lines of each run;
    ``marks/run_id=<id>/``: the marks snapshot that commits a run.  A run is
    committed once its marks folder holds Spark's ``_SUCCESS`` marker.

    Reads name their schema, so reading a run back needs no schema-inference
    job, and they open only the folders they need: one run's lines, or the
    newest marks, never the whole history.
    """

    RUN_SCHEMA = (
        "log_dir string, file_name string, line_no long, moment timestamp, line string, "
        "status string, stream string, date date"
    )
    MARK_SCHEMA = "log_dir string, mark double"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed_ids(self) -> list[str]:
        """Ids of committed runs, from the marks folder's listing (metadata only)."""
        sc = self.spark.sparkContext
        folder = sc._jvm.org.apache.hadoop.fs.Path(f"{self.root}/marks")
        fs = folder.getFileSystem(sc._jsc.hadoopConfiguration())
        if not fs.exists(folder):
            return []
        ids = []
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("run_id="):
                if fs.exists(sc._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    ids.append(name[len("run_id="):])
        return sorted(ids)

    def committed_runs(self) -> list[str]:
        """Ids of all committed runs, oldest first."""
        return self._committed_ids()

    def latest_run(self) -> str | None:
        """Id of the newest committed run, or None."""
        ids = self._committed_ids()
        return ids[-1] if ids else None

    def current_marks(self, seed: DataFrame) -> DataFrame:
        """Marks of the newest committed run, or ``seed`` before the first run.

        The snapshot is pinned to that run's folder, so plans built on it keep
        their meaning after later runs commit.
        """
        run_id = self.latest_run()
        if run_id is None:
            return seed.select("log_dir", "mark")
        return self.spark.read.schema(self.MARK_SCHEMA).parquet(f"{self.root}/marks/run_id={run_id}")

    def _run_lines(self, run_id: str) -> DataFrame:
        return self.spark.read.schema(self.RUN_SCHEMA).parquet(f"{self.root}/runs/run_id={run_id}")

    def lines(self, status: str = "published", run_id: str | None = None) -> DataFrame:
        """Lines of committed runs (or of one committed run), by status."""
        committed = self._committed_ids()
        wanted = [run_id] if run_id is not None else committed
        wanted = [r for r in wanted if r in set(committed)]
        if not wanted:
            cols = "log_dir string, file_name string, line_no long, stream string, moment timestamp, line string"
            return self.spark.createDataFrame([], cols)
        if run_id is not None:
            return self._run_lines(run_id).where(F.col("status") == status).select(*LINE_COLUMNS)
        runs = f"{self.root}/runs"
        every = self.spark.read.schema(self.RUN_SCHEMA + ", run_id string").option("basePath", runs).parquet(runs)
        return every.where((F.col("status") == status) & F.col("run_id").isin(wanted)).select(*LINE_COLUMNS)

    def run(
        self,
        access_lines: DataFrame,
        app_lines: DataFrame,
        log_files: DataFrame,
        seed_marks: DataFrame,
        before_commit: Callable[[DataFrame], None] | None = None,
        stamp_by: str = "format",
    ) -> IngestRun:
        """Ingest what is new since the committed marks and commit new marks.

        ``before_commit`` receives the run's published lines after they are
        written and before the marks are; if it raises, nothing is committed.
        ``stamp_by`` chooses how lines get their time (see ``stamped_candidates``).
        """
        marks = self.current_marks(seed_marks)
        stamped = stamped_candidates(access_lines, app_lines, log_files, marks, stamp_by)
        run_id = self._commit(stamped, marks, log_files, before_commit)
        return self._result(run_id, stamped)

    def run_by_layout(self, sources: Iterable[LineSource], before_commit: Callable[[DataFrame], None] | None = None) -> IngestRun:
        """Ingest any number of sources, stamping lines by the time layout of their directory.

        The layout is inferred from the directory's candidate files.  A line that
        departs from it is rejected; a layout without a time of day stamps
        midnight.  The layouts are written once and read back, so that the lines
        are not searched again for each use of them.
        """
        sources = list(sources)
        marks = self.current_marks(reduce(DataFrame.unionByName, (s.marks.select("log_dir", "mark") for s in sources)))
        lines = reduce(DataFrame.unionByName, (
            tag_lines(s.lines.join(broadcast_if_small(candidate_files(s.files, marks)), ["log_dir", "file_name"]), s.stream, "mark")
            for s in sources
        ))
        layouts = f"{self.root}/layouts/{uuid.uuid4().hex}"
        infer_time_layouts(lines).write.parquet(layouts)
        stamped = with_line_status(with_layout_moment(lines, self.spark.read.parquet(layouts), exact=True))
        log_dirs = reduce(DataFrame.unionByName, (s.files.select("log_dir") for s in sources))
        return self._result(self._commit(stamped, marks, log_dirs, before_commit), stamped)

    def run_folders(
        self,
        folders: Mapping[str, str],
        before_commit: Callable[[DataFrame], None] | None = None,
        stamp_by: str = "format",
        seed_marks: DataFrame | None = None,
    ) -> IngestRun:
        """Ingest what is new in folders of log files, given as folder -> stream.

        All folders are listed together, and one text scan for each stream opens
        only the files modified since their folder's mark.  ``seed_marks`` holds
        the marks before the first run.  Summaries come from the written
        lines, because the files may have grown since; a folder without a
        published or rejected line has no row there.
        """
        none = self.spark.createDataFrame([], self.MARK_SCHEMA)
        marks = self.current_marks(none if seed_marks is None else seed_marks)
        known = dict(marks.where(F.col("log_dir").isin(list(folders))).collect())
        files = changed_files(self.spark, folders, known)
        by_stream = {stream: [f for f in files if f.stream == stream] for stream in dict.fromkeys(folders.values())}
        no_lines = self.spark.createDataFrame([], "log_dir string, file_name string, line_no long, line string, mark double")
        parts = [(lines_of_files(self.spark, own) if own else no_lines, stream) for stream, own in by_stream.items()]
        log_dirs = self.spark.createDataFrame([(folder,) for folder in folders], "log_dir string")
        run_id = self._commit(with_status(parts, stamp_by), marks, log_dirs, before_commit)
        old_marks = broadcast_if_small(marks.select("log_dir", F.col("mark").alias("_old")))
        written = self._run_lines(run_id).join(old_marks, "log_dir", "left").withColumn("mark", F.coalesce("_old", F.lit(0.0)))
        return self._result(run_id, written)

    def _commit(
        self, stamped: DataFrame, marks: DataFrame, log_dirs: DataFrame, before_commit: Callable[[DataFrame], None] | None
    ) -> str:
        """Write a run's lines, then the marks that commit it; returns the run's id."""
        stamp_now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        run_id = f"{stamp_now}-{uuid.uuid4().hex[:8]}"
        (
            computed_once(stamped, "moment", "status").where(F.col("status") != "skipped")
            .select(*LINE_COLUMNS, "status", utc_date(F.col("moment")).alias("date"))
            .hint("rebalance", "status", "stream", "date")
            .write.mode("append")
            .partitionBy("status", "stream", "date")
            .parquet(f"{self.root}/runs/run_id={run_id}")
        )
        written = self._run_lines(run_id)
        published = written.where(F.col("status") == "published")
        if before_commit is not None:
            before_commit(published.select(*LINE_COLUMNS))
        new_marks = next_marks(published, marks, log_dirs)
        new_marks.write.mode("overwrite").parquet(f"{self.root}/marks/run_id={run_id}")
        return run_id

    def _result(self, run_id: str, stamped: DataFrame) -> IngestRun:
        return IngestRun(
            run_id=run_id,
            published=self.lines("published", run_id),
            rejected=self.lines("rejected", run_id),
            marks=self.spark.read.schema(self.MARK_SCHEMA).parquet(f"{self.root}/marks/run_id={run_id}"),
            summary=summarize(stamped),
            directory_summary=summarize_directories(stamped),
        )
