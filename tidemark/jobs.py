"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns a DataFrame.  Jobs that must leave
durable output (ingest runs, archives, streaming tables) write under the
session's ``spark.checkpoint.dir`` and return the written table.

Report jobs use a fixed reporting instant, ``REPORT_AS_OF``, so reruns are
reproducible; the plan functions in ``tidemark.plans`` take any ``as_of``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.payloads import bad_record_reason, json_payload, utf8_text
from .functions.text import (
    DEFAULT_ACCEPTED_LEVELS,
    extract_level,
    level_accepted,
    mentions_any,
    request_target,
    split_target,
    strip_line,
)
from .functions.timestamps import minute_label
from .operators import assemble, layouts, render
from .operators.filters import exclude_keywords
from .operators.positions import positions_within
from .operators.consumers import resume_positions
from .plans import consuming, ingest, publish, recovery, requests, sampling
from .plans import report as rp
from .sources import broker, logs
from .sources.tables import broadcast_if_small, new_run_dir, read_table, spread, stream_table
from .streaming import archive, counts, refresh, totals

# The reporting instant of the batch jobs (UTC).
REPORT_AS_OF = "2026-12-05 00:10:30"
MORNING_AS_OF = "2026-12-04 09:00:00"

# Where a log directory names its host.
HOST_FOLDER = "^/srv/logs/([^/]*)/"

# Files a streaming job reads per micro-batch: a backlog is worked off in
# bounded batches, each checkpointed, so a failure repeats one batch only.
STREAM_FILES_PER_BATCH = 1000


def _broker_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = read_table(spark, tables_dir, "broker_records")
    return broker.stream_events(records, broker.DEFAULT_STREAM_TOPICS)


def _kept_broker_events(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return rp.keep_events(_broker_events(spark, tables_dir), as_of)


# ---------------------------------------------------------------- reports


def report(
    spark: SparkSession,
    tables_dir: str,
    as_of: str | None = None,
    preset: str = rp.DEFAULT_PRESET,
    topics: Mapping[str, str] = broker.DEFAULT_STREAM_TOPICS,
    keywords: Iterable[str] = DEFAULT_ACCEPTED_LEVELS,
) -> DataFrame:
    """Requests against failed responses at a chosen instant, now by default (UTC unless it names an offset).

    ``topics`` names the topic of each of the two streams.  Responses that
    mention one of ``keywords`` are no failures.
    """
    instant = _dt.datetime.now(_dt.timezone.utc) if as_of is None else _dt.datetime.fromisoformat(as_of)
    if instant.tzinfo:
        instant = instant.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    events = broker.stream_events(read_table(spark, tables_dir, "broker_records"), topics)
    return rp.build_report(rp.keep_events(events, instant, keywords=keywords), instant, preset)


def traffic_report_as_of_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default report as someone saw it who asked on the morning of the last full day."""
    return report(spark, tables_dir, as_of=MORNING_AS_OF)


def traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly requests against failed responses over the last day (preset 1d)."""
    return rp.build_report(_kept_broker_events(spark, tables_dir), REPORT_AS_OF, "1d")


def traffic_report_last_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute requests against failed responses over the last hour (preset 1h)."""
    return rp.build_report(_kept_broker_events(spark, tables_dir), REPORT_AS_OF, "1h")


def traffic_report_last_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily requests against failed responses over the last seven days (preset 7d)."""
    return rp.build_report(_kept_broker_events(spark, tables_dir), REPORT_AS_OF, "7d")


def traffic_report_last_30_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily requests against failed responses over the last thirty days (preset 1m)."""
    return rp.build_report(_kept_broker_events(spark, tables_dir), REPORT_AS_OF, "1m")


def traffic_report_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly report with responses kept by an exact level-token match."""
    kept = rp.keep_events_by_level(_broker_events(spark, tables_dir), REPORT_AS_OF)
    return rp.build_report(kept, REPORT_AS_OF, "1d")


def traffic_report_label_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly report with minutes labelled by their start."""
    return rp.build_report(_kept_broker_events(spark, tables_dir), REPORT_AS_OF, "1d", label="start")


def traffic_report_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly report as one named series per stream."""
    return rp.report_long(traffic_report(spark, tables_dir))


def report_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last minute label of the kept data and of the hourly report."""
    return rp.report_extent(_kept_broker_events(spark, tables_dir), REPORT_AS_OF, "1d")


def topic_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly last-day counts, one series per broker topic.

    The keyword exclusion applies to every topic whose name ends in 'responses'.
    """
    records = read_table(spark, tables_dir, "broker_records")
    kept = rp.keep_events(broker.topic_events(records), REPORT_AS_OF, failure_suffix="responses")
    return rp.per_topic_report(kept, REPORT_AS_OF, "1d")


def aligned_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and failed responses per end-labelled minute, side by side."""
    return rp.aligned_counts(_kept_broker_events(spark, tables_dir))


def dense_minute_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The aligned minute counts with every empty minute between first and last as zeros."""
    return rp.dense_series(_kept_broker_events(spark, tables_dir), "minute")


def hourly_traffic_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All retained history in gap-free hours, without a lookback cut."""
    return rp.dense_series(_kept_broker_events(spark, tables_dir), "hour")


def report_for_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged report request answered with its preset's report as of its time.

    Requests naming an unknown preset get no rows; their count per preset text
    is written beside the answers.
    """
    events = exclude_keywords(_broker_events(spark, tables_dir), DEFAULT_ACCEPTED_LEVELS, streams=["responses"])
    report_requests = read_table(spark, tables_dir, "report_requests")
    run_dir = new_run_dir(spark, "report_for_requests")
    requests.rejected_requests(report_requests).write.mode("overwrite").parquet(f"{run_dir}/rejected")
    # The minute table is read by several branches of the plan; writing it
    # once keeps the events to one scan for it (plus one for the cutoff minutes).
    requests.minute_table(events).write.mode("overwrite").parquet(f"{run_dir}/minutes")
    minutes = spark.read.schema(requests.minute_table_schema()).parquet(f"{run_dir}/minutes")
    return requests.reports_for_requests(events, report_requests, minutes=minutes)


def page_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, the requests and the failed responses of the last thirty days, and the latest failure."""
    return rp.page_failures(stamp_log_lines(spark, tables_dir), REPORT_AS_OF)


def trace_failures_to_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failed response with the request that most likely caused it: the last one for its page on its host."""
    return rp.trace_failures(stamp_log_lines(spark, tables_dir), F.regexp_extract("log_dir", HOST_FOLDER, 1))


# ---------------------------------------------------------------- broker records


def topic_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unfiltered record counts per topic and end-labelled minute, every topic."""
    records = read_table(spark, tables_dir, "broker_records")
    events = broker.topic_events(records).withColumnRenamed("stream", "topic")
    return events.groupBy("topic", minute_label(F.col("moment")).alias("range_end")).agg(
        F.count(F.lit(1)).alias("count")
    )


def decode_broker_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broker record as an event: stream label, time in its topic's unit, text."""
    return broker.decode_records(read_table(spark, tables_dir, "broker_records"))


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that cannot become text events, quarantined beside the events that the others became."""
    run_dir = new_run_dir(spark, "quarantine")
    records = read_table(spark, tables_dir, "broker_records")
    bad = broker.quarantine_records(records)
    bad.write.parquet(f"{run_dir}/bad_records")
    broker.decode_records(records.where(bad_record_reason("value").isNull())).write.parquet(f"{run_dir}/events")
    return spark.read.schema(bad.schema).parquet(f"{run_dir}/bad_records")


def build_event_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean event table of all topics, with the unusable records quarantined beside it."""
    run_dir = new_run_dir(spark, "event_table")
    records = read_table(spark, tables_dir, "broker_records")
    broker.quarantine_records(records).write.parquet(f"{run_dir}/bad_records")
    events = broker.event_table(records)
    events.write.parquet(f"{run_dir}/events")
    return spark.read.schema(events.schema).parquet(f"{run_dir}/events")


def consume_unread_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record that each consumer group hasn't read yet; the groups' positions move on.

    To go on from call to call, give ``plans.consuming.consume_unread`` a folder that stays.
    """
    commits = read_table(spark, tables_dir, "consumer_commits")
    return consuming.consume_unread(commits, read_table(spark, tables_dir, "broker_records"), new_run_dir(spark, "consume"))


def encode_json_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """prod-responses records re-encoded as compact JSON with sorted keys."""
    records = read_table(spark, tables_dir, "broker_records")
    rows = records.where((F.col("topic") == "prod-responses") & F.col("value").isNotNull())
    line = utf8_text("value")
    payload = json_payload(
        {
            "line": line,
            "level": extract_level(strip_line(line), 2),
            "offset": F.col("offset"),
            "partition": F.col("partition"),
        }
    )
    return rows.select("topic", "partition", "offset", payload.alias("payload"))


def consumer_resume_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer group and partition: resume offset, partition end and records left."""
    return resume_positions(
        read_table(spark, tables_dir, "consumer_commits"), read_table(spark, tables_dir, "broker_records")
    )


def sample_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three unread records per group and topic with a short preview.

    The groups' new positions are committed in the run's folder.  To go on from
    call to call, give ``plans.sampling.show_next`` a folder that stays.
    """
    commits = read_table(spark, tables_dir, "consumer_commits")
    return sampling.show_next(commits, read_table(spark, tables_dir, "broker_records"), new_run_dir(spark, "sample"))


# ---------------------------------------------------------------- log lines


def _line_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, name), "log_dir", "file_name", "line_no")


def read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All log lines, stripped and tagged with stream, directory and file."""
    return logs.read_log_lines(_line_table(spark, tables_dir, "access_lines"), _line_table(spark, tables_dir, "app_lines"))


def stamp_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log line with its UTC event time, or NULL when it has none."""
    return logs.stamp_log_lines(_line_table(spark, tables_dir, "access_lines"), _line_table(spark, tables_dir, "app_lines"))


def infer_time_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log directory, which leading tokens hold the time and in which format."""
    return layouts.infer_time_layouts(read_log_lines(spark, tables_dir))


def stamp_by_inferred_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log line stamped by the time layout inferred for its directory.

    Layouts are found from all lines of each directory (no sampling), then
    every line is parsed with its directory's layout; this handles any log
    format whose time sits in the first five tokens, not only the two known
    line formats.
    """
    lines = read_log_lines(spark, tables_dir)
    found = layouts.infer_time_layouts(lines)
    # Written once and read back, so that the lines are not searched again for each use of the layouts.
    path = f"{new_run_dir(spark, 'stamp-by-layout')}/layouts"
    found.write.parquet(path)
    return logs.stamp_by_layout(lines, spark.read.schema(found.schema).parquet(path))


def recover_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that the layout inferred for their directory can't stamp, stamped by the formats among them."""
    services = logs.tag_lines(_line_table(spark, tables_dir, "service_lines"), "services")
    lines = read_log_lines(spark, tables_dir).unionByName(services)
    return recovery.recover_lines(lines, new_run_dir(spark, "recover"))


def classify_app_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level of every application line and whether it is an accepted level."""
    app = read_table(spark, tables_dir, "app_lines")
    level = extract_level(strip_line("line"), 2)
    return app.select(
        "log_dir", "file_name", "line_no", level.alias("level"),
        level_accepted(level, DEFAULT_ACCEPTED_LEVELS).alias("accepted"),
    )


def assemble_app_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application lines with the stack traces and other follow-up lines that belong to them."""
    lines = _line_table(spark, tables_dir, "app_lines")
    return assemble.assemble_events(lines, f"{new_run_dir(spark, 'assemble')}/ordered")


def group_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed responses grouped by their text and stack trace, numbers ignored."""
    failures = assemble_app_events(spark, tables_dir).where(~mentions_any("line", DEFAULT_ACCEPTED_LEVELS))
    return assemble.failure_kinds(failures)


def check_file_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log files whose listed size differs from the bytes that arrived in the line tables, and all others."""
    lines = read_table(spark, tables_dir, "access_lines").unionByName(read_table(spark, tables_dir, "app_lines"))
    return logs.file_arrival(read_table(spark, tables_dir, "log_files"), lines)


def split_request_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page and parameter of each access line's requested target."""
    access = read_table(spark, tables_dir, "access_lines")
    page, param = split_target(request_target(strip_line("line")))
    return access.select("log_dir", "file_name", "line_no", page.alias("page"), param.alias("param"))


def select_rotated_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each directory's three most recent log files at or after its stored mark."""
    return logs.select_rotated_files(
        read_table(spark, tables_dir, "log_files"), read_table(spark, tables_dir, "ingest_marks"), cap=3
    )


def explode_payload_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each app-log file published as a batch: one record per line, sharing the
    batch's topic and the file's modification time.

    A line's item is its 0-based position in its file, computed from block
    counts so that no file is sorted whole in one task.
    """
    app = read_table(spark, tables_dir, "app_lines")
    files = read_table(spark, tables_dir, "log_files").select("log_dir", "file_name", "modification_time")
    lines = app.select("log_dir", "file_name", "line_no", strip_line("line").alias("value"))
    numbered = positions_within(lines, ["log_dir", "file_name"], "line_no", name="item")
    return numbered.join(broadcast_if_small(files), ["log_dir", "file_name"], "left").select(
        "log_dir", "file_name",
        F.col("item").cast("int").alias("item"),
        F.lit("prod-responses").alias("topic"),
        "value",
        F.col("modification_time").alias("time"),
    )


def files_to_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default hourly report straight from the raw log lines of every file."""
    stamped = stamp_log_lines(spark, tables_dir)
    events = stamped.select("stream", "moment", F.col("line").alias("text"))
    return rp.build_report(events, REPORT_AS_OF, "1d", keep=rp.keep_condition(REPORT_AS_OF))


# ---------------------------------------------------------------- ingest


def _ingest_once(spark: SparkSession, tables_dir: str) -> ingest.IngestRun:
    store = ingest.IngestStore(spark, new_run_dir(spark, "ingest"))
    return store.run(
        _line_table(spark, tables_dir, "access_lines"),
        _line_table(spark, tables_dir, "app_lines"),
        read_table(spark, tables_dir, "log_files"),
        read_table(spark, tables_dir, "ingest_marks"),
    )


def ingest_log_directories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One incremental ingest run: the stamped lines it published."""
    return _ingest_once(spark, tables_dir).published


def ingest_by_inferred_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One incremental ingest run over web, application and service logs in any format
    whose time the first tokens hold: the stamped lines it published."""
    files, marks = read_table(spark, tables_dir, "log_files"), read_table(spark, tables_dir, "ingest_marks")
    service_files, service_marks = read_table(spark, tables_dir, "service_files"), read_table(spark, tables_dir, "service_marks")
    access, app, services = (_line_table(spark, tables_dir, name) for name in ("access_lines", "app_lines", "service_lines"))
    # Web and application logs share a listing; their marks are named once.
    sources = [
        ingest.LineSource(logs.REQUESTS, access, files, marks),
        ingest.LineSource(logs.RESPONSES, app, files, marks.limit(0)),
        ingest.LineSource("services", services, service_files, service_marks),
    ]
    return ingest.IngestStore(spark, new_run_dir(spark, "ingest-by-layout")).run_by_layout(sources).published


def ingest_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One incremental ingest run: the candidate lines it could not stamp."""
    return _ingest_once(spark, tables_dir).rejected.select("log_dir", "file_name", "line_no", "stream", "line")


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One incremental ingest run: published and rejected counts per stream."""
    return _ingest_once(spark, tables_dir).summary


def ingest_directory_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One incremental ingest run, per log directory: published and rejected
    counts, first and last published line, newest time, and the mark the
    directory started from and stores for the next run."""
    return _ingest_once(spark, tables_dir).directory_summary


def next_ingest_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One incremental ingest run: the marks it stores, per listed directory."""
    run = _ingest_once(spark, tables_dir)
    dirs = read_table(spark, tables_dir, "log_files").select("log_dir").distinct()
    return run.marks.join(dirs, "log_dir", "left_semi")


def publish_to_broker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ingest run published as broker records, in (moment, line) order per topic.

    Without a Kafka connector the records land in an outbox table of the run.
    """
    return _publish(spark, tables_dir, new_run_dir(spark, "publish"))


def _publish(spark: SparkSession, tables_dir: str, run_dir: str) -> DataFrame:
    return publish.ingest_and_publish(
        ingest.IngestStore(spark, f"{run_dir}/ingest"),
        _line_table(spark, tables_dir, "access_lines"),
        _line_table(spark, tables_dir, "app_lines"),
        read_table(spark, tables_dir, "log_files"),
        read_table(spark, tables_dir, "ingest_marks"),
        publish.OutboxSink(f"{run_dir}/outbox"),
    )


def rebuild_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole log history published again in time order, every line with its own time."""
    stamped = stamp_log_lines(spark, tables_dir).where("moment is not null")
    outbox = publish.OutboxSink(f"{new_run_dir(spark, 'rebuild')}/outbox")
    outbox.send(publish.broker_rows(stamped, publish.TOPIC_OF_STREAM))
    return outbox.records(spark).select("topic", "partition", "offset", "timestamp", "value")


# ---------------------------------------------------------------- exports


def render_access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event rows exported as HTTP access-log lines, also written as text files."""
    lines = render.render_access_lines(read_table(spark, tables_dir, "events"))
    lines.select("line").write.mode("overwrite").text(f"{new_run_dir(spark, 'render')}/http-access")
    return lines


def render_app_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event rows exported as application-log lines, also written as text files."""
    lines = render.render_app_lines(read_table(spark, tables_dir, "events"))
    lines.select("line").write.mode("overwrite").text(f"{new_run_dir(spark, 'render')}/app")
    return lines


# ---------------------------------------------------------------- streams


def _kept_record_stream(spark: SparkSession, tables_dir: str, as_of: str | None = REPORT_AS_OF) -> DataFrame:
    records = stream_table(spark, tables_dir, "broker_records", STREAM_FILES_PER_BATCH)
    return counts.kept_stream(broker.stream_events(records, broker.DEFAULT_STREAM_TOPICS), as_of)


def stream_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live per-minute counts of both topics, each update writing only the minutes it changes."""
    return _followed_minutes(spark, tables_dir, "stream_minute_counts", starts=1)


def resume_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live minute counts, stopped and started again: every record counts once."""
    return _followed_minutes(spark, tables_dir, "resume_minute_counts", starts=2)


def _followed_minutes(spark: SparkSession, tables_dir: str, job: str, starts: int) -> DataFrame:
    table = totals.TotalsTable(new_run_dir(spark, job), counts.WINDOW_SCHEMA, counts.WINDOW_COLUMNS[:-1])
    for _ in range(starts):
        counts.run_to_end(table.follow(_kept_record_stream(spark, tables_dir), counts.window_counts))
    return table.read(spark)


def stream_aligned_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both topics in one live table: requests and failed responses per minute."""
    schema = "range_end timestamp, requests long, responses long"
    table = totals.TotalsTable(new_run_dir(spark, "stream_aligned_counts"), schema, ["range_end"])
    counts.run_to_end(table.follow(_kept_record_stream(spark, tables_dir), counts.aligned_window_counts))
    return table.read(spark)


def maintain_traffic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute, hour and day totals of requests and failed responses, from new records alone.

    The four report ranges are answered from the totals beside them.
    """
    run_dir = new_run_dir(spark, "traffic_totals")
    table = totals.traffic_totals_table(f"{run_dir}/totals")
    counts.run_to_end(table.follow(_kept_record_stream(spark, tables_dir), totals.traffic_totals))
    totals.reports_from_totals(table.read(spark), REPORT_AS_OF).write.parquet(f"{run_dir}/reports")
    return table.read(spark).drop("newest")


def stream_watermarked_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute counts with a 10-minute lateness limit, each window emitted once closed."""
    run_dir = new_run_dir(spark, "stream_watermarked_counts")
    query = counts.start_closed_windows(
        counts.window_counts(_kept_record_stream(spark, tables_dir), watermark="10 minutes"),
        f"{run_dir}/table", f"{run_dir}/checkpoint", available_now=True,
    )
    counts.run_to_end(query)
    return spark.read.parquet(f"{run_dir}/table").select(*counts.WINDOW_COLUMNS)


def archive_decoded_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broker record landed once as a decoded event, partitioned by stream and date."""
    run_dir = new_run_dir(spark, "archive")
    for _ in range(2):
        query = archive.start_archive(
            stream_table(spark, tables_dir, "broker_records", STREAM_FILES_PER_BATCH),
            f"{run_dir}/events", f"{run_dir}/checkpoint",
            available_now=True,
        )
        counts.run_to_end(query)
    return archive.read_archive(spark, f"{run_dir}/events")


def stream_refresh_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default report kept current from the stream, one whole version per refresh."""
    live = refresh.LiveReports(spark, new_run_dir(spark, "stream_refresh_report"), [rp.DEFAULT_PRESET], as_of=REPORT_AS_OF)
    live.start(_kept_record_stream(spark, tables_dir, as_of=None))
    live.stop()
    return live.read().drop("preset")


def logs_to_live_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New log lines sent to the topics, and all four report ranges kept current from there.

    The job stops once every record is counted.  ``refresh.LiveReports`` with
    ``as_of=None`` runs until it is stopped.
    """
    run_dir = new_run_dir(spark, "live_reports")
    _publish(spark, tables_dir, run_dir)
    sent = broker.stream_events(publish.OutboxSink(f"{run_dir}/outbox").stream(spark), broker.DEFAULT_STREAM_TOPICS)
    live = refresh.LiveReports(spark, f"{run_dir}/live", as_of=REPORT_AS_OF)
    live.start(counts.kept_stream(sent, None))
    live.stop()
    return live.read()
