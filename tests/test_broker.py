"""Broker records: decoding, quarantine, payloads and consumer positions."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tidemark.functions.payloads import json_payload
from tidemark.operators.consumers import next_commits, resume_positions, sample_unread
from tidemark.plans.sampling import show_next
from tidemark.sources.broker import decode_records, quarantine_records, stream_events

RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
    "timestampType int, headers array<struct<key:string,value:binary>>"
)
T = dt.datetime(2026, 12, 1, 10, 0, 0, 250000)


def _records(spark):
    """Broker rows with record times given as epoch milliseconds.

    The legacy producer's field holds epoch microseconds; as milliseconds that
    lies near year 58800, which Python datetimes cannot hold, so the column is
    built in Spark.
    """
    ms = int((T - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    rows = [
        (None, b"GET / 1", "prod-requests", 0, 0, ms, 0, None),
        (b"h1", b"2026-12-01 10:00:00 [ERROR] x", "prod-responses", 0, 0, ms, 0, [("host", b"h1")]),
        (None, None, "prod-responses", 0, 1, ms, 0, None),
        (None, b"bad \xff\xfe bytes", "prod-responses", 1, 0, ms, 0, None),
        (None, b"", "prod-requests", 0, 1, ms, 0, None),
        (None, b"GET /legacy 1", "legacy-requests", 0, 0, ms * 1000, 0, None),
    ]
    df = spark.createDataFrame(rows, RECORD_SCHEMA.replace("timestamp timestamp", "ms long"))
    return df.select(
        "key", "value", "topic", "partition", "offset",
        F.timestamp_millis("ms").alias("timestamp"), "timestampType", "headers",
    )


def test_decode_records_fixes_microsecond_topics(spark):
    rows = {(r.topic, r.partition, r.offset): r for r in decode_records(_records(spark)).collect()}
    assert rows[("legacy-requests", 0, 0)].moment == T
    assert rows[("legacy-requests", 0, 0)].stream == "requests"
    assert rows[("prod-responses", 0, 1)].value is None
    assert "�" in rows[("prod-responses", 1, 0)].value
    assert rows[("prod-requests", 0, 1)].value == ""


def test_quarantine_reasons(spark):
    got = sorted((r.topic, r.partition, r.offset, r.reason) for r in quarantine_records(_records(spark)).collect())
    assert got == [("prod-responses", 0, 1, "null_value"), ("prod-responses", 1, 0, "bad_utf8")]


def test_stream_events_label_topics_explicitly(spark):
    events = stream_events(_records(spark), {"requests": "prod-requests", "failures": "prod-responses"})
    got = sorted((r.stream, r.text or "") for r in events.collect())
    assert [s for s, _ in got] == ["failures", "failures", "failures", "requests", "requests"]
    assert ("requests", "GET / 1") in got


def test_json_payload_sorted_keys_and_kept_nulls(spark):
    df = spark.createDataFrame([("ünïcode line", None, 3)], "line string, level string, offset long")
    payload = df.select(json_payload({"line": F.col("line"), "level": F.col("level"), "offset": F.col("offset")}))
    text = payload.first()[0]
    assert text == '{"level":null,"line":"ünïcode line","offset":3}'
    assert json.loads(text) == {"level": None, "line": "ünïcode line", "offset": 3}


def _commits(spark):
    t = dt.datetime(2026, 12, 4)
    rows = [
        ("g", "prod-requests", 0, 1, t),
        ("g", "prod-requests", 0, 1, t),  # logged twice
        ("g", "prod-requests", 0, 0, t - dt.timedelta(hours=1)),
        ("g", "prod-responses", 0, 5, t),  # past the end of the partition
    ]
    return spark.createDataFrame(rows, "group_id string, topic string, partition int, offset long, committed_at timestamp")


def test_resume_positions(spark):
    got = sorted(tuple(r) for r in resume_positions(_commits(spark), _records(spark)).collect())
    assert got == [("g", "prod-requests", 0, 1, 2, 1), ("g", "prod-responses", 0, 5, 2, 0)]


def test_sample_unread_and_next_commits(spark):
    sample = sample_unread(_commits(spark), _records(spark), n=3)
    got = sorted((r.topic, r.partition, r.offset) for r in sample.collect())
    # prod-requests resumes at offset 1; prod-responses partition 1 was never
    # committed and starts at 0, partition 0 has nothing left.
    assert got == [("prod-requests", 0, 1), ("prod-responses", 1, 0)]
    commits = sorted(tuple(r)[:4] for r in next_commits(sample, F.lit(None).cast("timestamp")).collect())
    assert commits == [("g", "prod-requests", 0, 2), ("g", "prod-responses", 1, 1)]


def test_sample_limited_to_topics_given_as_text(spark):
    from tidemark.operators.consumers import topic_list

    assert topic_list(" prod-requests, ,prod-responses") == ["prod-requests", "prod-responses"]
    sample = sample_unread(_commits(spark), _records(spark), n=3, topics="prod-requests")
    assert sorted((r.topic, r.offset) for r in sample.collect()) == [("prod-requests", 1)]
    assert sample_unread(_commits(spark), _records(spark), topics=["nope"]).count() == 0


def test_explode_payloads_one_record_per_item(spark):
    from tidemark.sources.broker import explode_payloads

    batches = spark.createDataFrame(
        [("prod-responses", ["a", "b", "a"], T), ("prod-requests", [], T), ("x", None, T)],
        "topic string, items array<string>, time timestamp",
    )
    got = sorted(tuple(r) for r in explode_payloads(batches).collect())
    assert got == [("prod-responses", 0, "a", T), ("prod-responses", 1, "b", T), ("prod-responses", 2, "a", T)]


def test_sampling_goes_on_where_the_last_call_stopped(spark, scratch):
    commits, records = _commits(spark), _records(spark)
    later = records.where("topic = 'prod-requests' and offset = 1")
    records = records.unionByName(later.withColumn("offset", F.explode(F.expr("sequence(2L, 6L)"))))
    calls = [[tuple(r) for r in show_next(commits, records, scratch, n=1).collect()] for _ in range(3)]
    assert [len(call) for call in calls] == [2, 1, 1]
    assert sorted(sum(calls, [])) == sorted(tuple(r) for r in sample_unread(commits, records, n=3).collect())
