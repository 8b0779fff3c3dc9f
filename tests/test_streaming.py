"""Streaming queries equal their batch forms, also across restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tidemark.operators.series import series_counts
from tidemark.plans import report as rp
from tidemark.sources.broker import stream_events
from tidemark.sources.tables import stream_table
from tidemark.streaming import counts, refresh
from tidemark.streaming.sinks import VersionedTable

AS_OF = "2026-12-05 00:10:30"
START = dt.datetime(2026, 12, 4, 20, 0, 0)
SCHEMA = "topic string, partition int, offset long, timestamp timestamp, value binary"


def _batch(spark, folder, name, first_offset, n):
    rows = []
    for i in range(first_offset, first_offset + n):
        topic = "prod-requests" if i % 3 else "prod-responses"
        text = f"{START + dt.timedelta(seconds=37 * i):%Y-%m-%d %H:%M:%S} [{'ERROR' if i % 2 else 'INFO'}] p: m"
        # Late records: every 7th one is two hours older than its neighbours.
        moment = START + dt.timedelta(seconds=37 * i) - dt.timedelta(hours=2 if i % 7 == 0 else 0)
        rows.append((topic, 0, i, moment, text.encode()))
    df = spark.createDataFrame(rows, SCHEMA)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "part", name))


def _events(stream_df):
    return stream_events(stream_df)


def test_window_counts_stream_equals_batch_and_survives_restart(spark, scratch):
    tables = os.path.join(scratch, "tables")
    _batch(spark, tables, "a", 0, 200)
    table = VersionedTable(os.path.join(scratch, "counts"))
    checkpoint = os.path.join(scratch, "checkpoint")

    def run_once():
        records = spark.readStream.schema(SCHEMA).parquet(os.path.join(tables, "part", "*"))
        kept = counts.kept_stream(_events(records), AS_OF)
        query = counts.start_versioned_table(counts.window_counts(kept), table, checkpoint, available_now=True)
        counts.run_to_end(query)

    run_once()
    _batch(spark, tables, "b", 200, 150)
    run_once()
    run_once()  # nothing new: counts stay the same

    batch_records = spark.read.schema(SCHEMA).parquet(os.path.join(tables, "part", "*"))
    kept = rp.keep_events(_events(batch_records), AS_OF)
    expected = sorted(
        (r.stream, r.window_start, r["count"])
        for r in kept.groupBy("stream", F.window("moment", "1 minute").start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("count"))
        .collect()
    )
    got = sorted((r.stream, r.window_start, r["count"]) for r in table.read(spark, counts.WINDOW_SCHEMA).collect())
    assert got == expected


def test_aligned_stream_counts_equal_batch(spark, scratch):
    tables = os.path.join(scratch, "tables")
    _batch(spark, tables, "a", 0, 120)
    records = spark.readStream.schema(SCHEMA).parquet(os.path.join(tables, "part", "*"))
    name = counts.memory_table_name("aligned")
    query = counts.start_live_table(
        counts.aligned_window_counts(counts.kept_stream(_events(records), AS_OF)),
        name, os.path.join(scratch, "checkpoint"), available_now=True,
    )
    counts.run_to_end(query)
    got = sorted(tuple(r) for r in spark.table(name).select("range_end", "requests", "responses").collect())
    batch = rp.keep_events(_events(spark.read.schema(SCHEMA).parquet(os.path.join(tables, "part", "*"))), AS_OF)
    expected = sorted(tuple(r) for r in series_counts(batch, ["requests", "responses"]).collect())
    assert got == expected


def test_refreshed_report_equals_batch_report(spark, scratch):
    tables = os.path.join(scratch, "tables")
    _batch(spark, tables, "a", 0, 300)
    records = spark.readStream.schema(SCHEMA).parquet(os.path.join(tables, "part", "*"))
    live = refresh.LiveReports(spark, os.path.join(scratch, "report"), ["1d"], as_of=AS_OF)
    live.start(counts.kept_stream(_events(records), None), every="1 second")
    live.stop()
    got = [tuple(r) for r in live.read().drop("preset").orderBy("range_end").collect()]
    batch = _events(spark.read.schema(SCHEMA).parquet(os.path.join(tables, "part", "*")))
    expected = [tuple(r) for r in rp.traffic_report(batch, AS_OF, "1d").collect()]
    assert got == expected and got


def test_stream_table_reads_a_table_folder(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    df = stream_table(spark, folder, "broker_records")
    assert df.isStreaming
    assert "timestamp" in df.columns


def test_watermarked_counts_drop_late_rows_and_emit_closed_windows(spark, scratch):
    tables = os.path.join(scratch, "tables")
    base = dt.datetime(2026, 12, 4, 20, 0, 0)

    def write(name, moments):
        rows = [("prod-requests", 0, i, m, b"GET / 1") for i, m in enumerate(moments)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(tables, "part", name)
        )

    on_time_a = [base + dt.timedelta(seconds=40 * i) for i in range(60)]
    on_time_b = [base + dt.timedelta(minutes=40, seconds=25 * i) for i in range(40)]
    late = [base - dt.timedelta(hours=3, seconds=i) for i in range(5)]  # far behind the watermark
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")

    def run():
        records = spark.readStream.schema(SCHEMA).parquet(os.path.join(tables, "part", "*"))
        kept = counts.kept_stream(_events(records), AS_OF)
        query = counts.start_closed_windows(counts.window_counts(kept, watermark="10 minutes"), out, checkpoint,
                                            available_now=True)
        counts.run_to_end(query)

    write("a", on_time_a)
    run()
    write("b", on_time_b + late)
    run()
    got = {r.window_start: r["count"] for r in spark.read.parquet(out).collect()}
    watermark = max(on_time_a + on_time_b) - dt.timedelta(minutes=10)
    expected = {}
    for m in on_time_a + on_time_b:
        start = m.replace(second=0, microsecond=0)
        if start + dt.timedelta(minutes=1) <= watermark:
            expected[start] = expected.get(start, 0) + 1
    # Every window is emitted once, after it closed; the late rows count nowhere.
    assert got == expected


def test_stream_table_reads_a_table_stored_as_a_directory(spark, scratch):
    folder = os.path.join(scratch, "tables")
    _batch(spark, scratch, "x", 0, 30)
    spark.read.parquet(os.path.join(scratch, "part", "x")).write.parquet(os.path.join(folder, "broker_records.parquet"))
    df = stream_table(spark, folder, "broker_records")
    name = counts.memory_table_name("rows")
    query = df.writeStream.format("memory").queryName(name).option(
        "checkpointLocation", os.path.join(scratch, "checkpoint")
    ).trigger(availableNow=True).start()
    counts.run_to_end(query)
    assert spark.table(name).count() == 30
