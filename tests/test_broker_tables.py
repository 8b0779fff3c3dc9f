"""Broker-record jobs over the stored tables against plain-Python versions.

The expected rows are computed from the Parquet files with pyarrow and the
standard library, without Spark.
"""

import datetime as dt
import json
import os
import re

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tidemark import jobs

EPOCH = dt.datetime(1970, 1, 1)


def _records(folder):
    table = pq.read_table(os.path.join(folder, "broker_records.parquet"),
                          columns=["topic", "partition", "offset", "timestamp", "value"])
    millis = pc.cast(pc.cast(table["timestamp"], "timestamp[ms]"), "int64").to_pylist()
    return zip(table["topic"].to_pylist(), table["partition"].to_pylist(), table["offset"].to_pylist(),
               millis, table["value"].to_pylist())


def _utf8(b):
    return None if b is None else b.decode("utf-8", errors="replace")


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_decode_broker_records(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    expected = []
    for topic, partition, offset, ms, value in _records(folder):
        micros = ms if topic == "legacy-requests" else ms * 1000
        expected.append((topic, partition, offset, topic.rsplit("-", 1)[-1],
                         EPOCH + dt.timedelta(microseconds=micros), _utf8(value)))
    got = [tuple(r) for r in jobs.decode_broker_records(spark, folder).collect()]
    assert sorted(got, key=lambda r: r[:3]) == sorted(expected, key=lambda r: r[:3])


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_encode_json_payloads(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    expected = {}
    for topic, partition, offset, _, value in _records(folder):
        if topic != "prod-responses" or value is None:
            continue
        line = _utf8(value)
        tokens = re.split(r"\s+", line.strip(" \t\r\n\f\v"))
        level = tokens[2] if len(tokens) > 2 else None
        if level is not None:
            level = re.sub(r"\[\b|\b\]", "", level, flags=re.ASCII)
        expected[(topic, partition, offset)] = {"level": level, "line": line, "offset": offset, "partition": partition}
    got = {}
    for r in jobs.encode_json_payloads(spark, folder).collect():
        payload = json.loads(r.payload)
        assert list(payload) == sorted(payload)
        # Compact: no spaces between tokens, exactly as a compact encoder writes it.
        assert r.payload == json.dumps(payload, separators=(",", ":"), ensure_ascii=False)
        got[(r.topic, r.partition, r.offset)] = payload
    assert got == expected


def test_archive_holds_each_decoded_record_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    archived = [tuple(r) for r in jobs.archive_decoded_events(spark, folder).collect()]
    decoded = [tuple(r) for r in jobs.decode_broker_records(spark, folder).collect()]
    assert len({r[:3] for r in archived}) == len(archived)
    assert sorted(archived, key=lambda r: r[:3]) == sorted(decoded, key=lambda r: r[:3])
