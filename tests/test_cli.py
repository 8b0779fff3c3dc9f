"""The command line runs a job over a table folder and writes its result."""

import os

import pytest

from tidemark import jobs
from tidemark.__main__ import job_names, main


def test_every_job_is_listed():
    names = job_names()
    assert "traffic_report" in names and "ingest_log_directories" in names
    assert all(callable(getattr(jobs, n)) for n in names)


def test_run_a_job_and_write_its_result(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "report")
    assert main(["traffic_report", folder, out], spark=spark) == 0
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == sorted(tuple(r) for r in jobs.traffic_report(spark, folder).collect())


def test_unknown_job_is_an_error(spark, data_root, scratch):
    with pytest.raises(SystemExit):
        main(["no_such_job", data_root, scratch], spark=spark)


def test_report_at_a_chosen_instant(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    chosen = ["--as-of", jobs.REPORT_AS_OF, "--preset", "7d", "--topics", "prod-requests,prod-responses"]
    assert main(["report", folder, f"{scratch}/week", *chosen], spark=spark) == 0
    written = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/week").collect())
    assert written == sorted(tuple(r) for r in jobs.traffic_report_last_week(spark, folder).collect())
    with pytest.raises(SystemExit):
        main(["traffic_report", folder, f"{scratch}/no", "--preset", "7d"], spark=spark)
