"""Consumer groups reading on, event tables, failures traced to requests and recovered lines.

All log lines and broker records written here are made up for the tests.
"""

import datetime as dt
import json
import os
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators.latest import join_latest
from tidemark.plans.consuming import GroupPositions, consume_unread
from tidemark.plans.recovery import recover_lines

EDGES = " \t\r\n\f\v"


def _rows(data_root, tables, name):
    """A table's rows, with times as numbers: some lie beyond Python's dates."""
    table = pq.read_table(os.path.join(data_root, tables, f"{name}.parquet"))
    for i, field in enumerate(table.schema):
        if pa.types.is_timestamp(field.type):
            table = table.set_column(i, field.name, table[field.name].cast("int64"))
    return table.to_pylist()


def _utf8(value):
    return None if value is None else value.decode("utf-8", errors="replace")


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_every_unread_record_once_per_group(spark, data_root, tables):
    latest, pairs = {}, set()
    for c in _rows(data_root, tables, "consumer_commits"):
        key = (c["group_id"], c["topic"], c["partition"])
        latest[key] = max(latest.get(key, (c["committed_at"], c["offset"])), (c["committed_at"], c["offset"]))
        pairs.add(key[:2])
    expected = sorted(
        (group, r["topic"], r["partition"], r["offset"], _utf8(r["value"]))
        for r in _rows(data_root, tables, "broker_records") for group, topic in pairs
        if topic == r["topic"] and r["offset"] >= latest.get((group, topic, r["partition"]), (None, 0))[1]
        and r["value"] is not None
    )
    got = jobs.consume_unread_records(spark, os.path.join(data_root, tables))
    columns = ["group_id", "topic", "partition", "offset", "value"]
    assert sorted(map(tuple, got.where("value is not null").select(columns).collect())) == expected


def test_groups_go_on_where_they_stopped(spark, scratch, monkeypatch):
    schema = "topic string, partition int, offset long, timestamp timestamp, value binary"
    moment = dt.datetime(2026, 12, 1)

    def records(count):
        return spark.createDataFrame([("a-b", 0, i, moment, b"x") for i in range(count)], schema)

    commits = spark.createDataFrame([("g", "a-b", 0, 2, moment)], "group_id string, topic string, partition int, offset long, committed_at timestamp")

    def offsets(count):
        return sorted(r.offset for r in consume_unread(commits, records(count), scratch).collect())

    with monkeypatch.context() as broken:
        broken.setattr(GroupPositions, "move_past", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            offsets(4)
    assert offsets(4) == [2, 3]
    assert offsets(4) == []
    assert offsets(6) == [4, 5]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_event_table(spark, data_root, tables):
    first = {}
    for r in _rows(data_root, tables, "broker_records"):
        try:
            text = r["value"].decode("utf-8")
        except (AttributeError, UnicodeDecodeError):
            continue
        key, place = (r["topic"], r["key"], text, r["timestamp"]), (r["partition"], r["offset"])
        first[key] = min(first.get(key, place), place)
    expected = []
    for (topic, key, text, _), (partition, offset) in first.items():
        try:
            parsed = json.loads(text)
        except ValueError:
            parsed = None
        parsed = parsed if isinstance(parsed, dict) else {}
        host = _utf8(key) if key is not None else parsed.get("host") if isinstance(parsed.get("host"), str) else None
        line = (parsed["line"] if isinstance(parsed.get("line"), str) else text).strip(EDGES)
        tokens = re.split(r"[ \t\r\n\f\v]+", line)
        level = page = None
        if topic.endswith("responses"):
            level = re.sub(r"\[\b|\b\]", "", tokens[2], flags=re.ASCII) if len(tokens) > 2 else None
            page = tokens[3][:-1] if len(tokens) > 3 and tokens[3].endswith(":") else None
        else:
            quoted = re.match(r'[^"]*"([^"]*)"', line)
            target = (quoted[1].split(" ") + [""])[1] if quoted else ""
            page = (target[1:].split("?")[0] or "index") if target.startswith("/") else None
        expected.append((topic, partition, offset, host, level, page, line))
    got = jobs.build_event_table(spark, os.path.join(data_root, tables)).drop("stream", "moment")
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:3]) == sorted(expected, key=lambda r: r[:3])


def test_latest_entry_across_blocks(spark):
    def at(seconds):
        return dt.datetime(2026, 12, 1) + dt.timedelta(seconds=seconds)

    events = [("k", at(5)), ("k", at(10)), ("k", at(99_999)), ("k", at(1)), (None, at(10)), ("other", at(10))]
    entries = [("k", at(5), "b"), ("k", at(5), "a"), ("k", at(9_000), "c"), ("k", at(200_000), "d"), (None, at(1), "e")]
    found = join_latest(
        spark.createDataFrame(events, "key string, moment timestamp"),
        spark.createDataFrame(entries, "key string, moment timestamp, value string"), ["key"],
    )
    got = {(r.key, r.moment): r.found and r.found.value for r in found.collect()}
    assert got == dict(zip(events, ["a", "a", "c", None, None, None], strict=True))


def test_lines_in_older_formats_get_their_time(spark, scratch):
    new = [("/l/a", "a.log", i, f"2026-12-01 10:00:0{i} [INFO] p: m") for i in range(4)]
    old = [("/l/a", "a.log", 10 + i, f"[0{i + 1}/Nov/2026:09:00:00 +0000] m") for i in range(3)]
    oldest = [("/l/a", "a.log", 20, "x 2026-10-01 08:00 m"), ("/l/a", "a.log", 21, "  at Frame.call")]
    rows = [(*r[:3], "responses", r[3].strip()) for r in [*new, *old, *oldest, ("/l/b", "b.log", 1, "no time here")]]
    lines = spark.createDataFrame(rows, "log_dir string, file_name string, line_no long, stream string, line string")
    got = {r.line_no: (r.round, r.moment) for r in recover_lines(lines, scratch + "/run").collect()}
    assert got == {
        10: (1, dt.datetime(2026, 11, 1, 9)), 11: (1, dt.datetime(2026, 11, 2, 9)), 12: (1, dt.datetime(2026, 11, 3, 9)),
        20: (2, dt.datetime(2026, 10, 1, 8)),
    }
    never = spark.read.parquet(scratch + "/run/quarantine")
    assert sorted(r.line for r in never.select(F.col("line")).collect()) == ["at Frame.call", "no time here"]
