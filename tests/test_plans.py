"""Plan shape: native expressions only, one scan per input, pruned columns."""

import os
import re

import pytest

from tidemark import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "traffic_report", "traffic_report_last_hour", "traffic_report_by_level", "topic_traffic_report",
        "dense_minute_series", "files_to_traffic_report", "stamp_log_lines", "infer_time_layouts",
        "report_for_requests", "consumer_resume_positions", "split_request_paths", "render_app_lines",
        "stamp_by_inferred_layout", "explode_payload_batches", "read_log_lines", "classify_app_levels",
    ],
)
def test_no_python_in_plans(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_report_from_files_scans_each_line_table_once(spark, data_root):
    df = jobs.files_to_traffic_report(spark, os.path.join(data_root, "sf0.001"))
    scans = [line for line in _plan(df).splitlines() if "FileScan parquet" in line]
    assert len([s for s in scans if re.search(r"access_lines\.parquet", s)]) == 1
    assert len([s for s in scans if re.search(r"app_lines\.parquet", s)]) == 1


def test_broker_report_prunes_columns_and_pushes_the_retention_filter(spark, data_root):
    df = jobs.traffic_report(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<value:binary,topic:string,timestamp:timestamp>" in scan
    assert "GreaterThan(timestamp," in scan and "In(topic," in scan


@pytest.mark.parametrize(
    "name",
    ["traffic_report", "traffic_report_last_week", "topic_traffic_report", "stamp_log_lines", "render_app_lines",
     "report_extent", "sample_topic_records"],
)
def test_results_do_not_depend_on_the_session_time_zone(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.001")

    def rows():
        return sorted(map(tuple, getattr(jobs, name)(spark, folder).collect()), key=str)

    expected = rows()
    try:
        for zone in ("America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert rows() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
