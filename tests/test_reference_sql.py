"""Every job that has reference SQL returns exactly what that SQL returns.

The SQL runs in DuckDB over the same Parquet tables, registered as views
named after them.  Both the smallest scale and the odd tables (nulls,
repeated rows and repeated keys) are checked.
"""

import datetime as dt
import math
import os

import duckdb
import pytest

from tidemark import jobs
from tidemark.sql import reference_sql

TABLES = [
    "access_lines", "app_lines", "log_files", "ingest_marks", "broker_records",
    "consumer_commits", "report_requests", "events", "service_lines", "service_files", "service_marks",
]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _duckdb_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    return cols, sorted((tuple(_norm(x) for x in r) for r in result.fetchall()), key=_key)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_equals_reference_sql(spark, data_root, name, tables):
    folder = os.path.join(data_root, tables)
    exp_cols, exp_rows = _duckdb_rows(folder, reference_sql()[name])
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == exp_cols
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    assert len(got) == len(exp_rows)
    assert got == exp_rows
