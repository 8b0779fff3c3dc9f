"""Rotated log files: one text file for each, stamped by the file stream.  All lines are made up for the tests."""

import datetime as dt
import os

import pyarrow as pa

from tidemark.streaming import counts, files


def test_each_rotated_file_is_one_text_file_that_the_stream_stamps(spark, scratch):
    app, odd = "/srv/logs/h1/app", "/srv/lögs/a=b [1]"
    rows = [("responses", app, "app.log.1", n, f"2026-12-01 10:00:{n:02d} [INFO] shop: {n}") for n in range(30, 0, -1)]
    rows += [("responses", app, "app.log.2", 1, "no time"), ("responses", odd, "app 100%+.log.2", 1, "2026-12-01 10:00:00 ü ")]
    lines = spark.createDataFrame(rows, "stream string, log_dir string, file_name string, line_no long, line string")
    files.write_rotated_files(lines, f"{scratch}/files")
    found = [os.path.join(d, n) for d, _, names in os.walk(f"{scratch}/files") for n in names]
    assert sorted(map(os.path.basename, found)) == ["app 100%+.log.2", "app.log.1", "app.log.2"]
    with open(next(f for f in found if f.endswith(".1")), encoding="utf-8") as first:
        assert first.read().splitlines() == [r[4] for r in reversed(rows[:30])]

    stream = files.rotated_file_stream(spark, f"{scratch}/files")
    counts.run_to_end(files.start_stamping(stream, f"{scratch}/out", f"{scratch}/checkpoint", available_now=True))
    got = {tuple(r) for r in spark.read.parquet(f"{scratch}/out").select("log_dir", "file_name", "stream", "moment", "line").collect()}
    assert len(got) == 32
    assert (app, "app.log.2", "responses", None, "no time") in got
    assert (odd, "app 100%+.log.2", "responses", dt.datetime(2026, 12, 1, 10), "2026-12-01 10:00:00 ü") in got


def test_groups_of_rows_are_found_across_batches():
    batches = [pa.RecordBatch.from_pydict({"k": k, "text": t}) for k, t in (
        (["a", "a", None], ["1", None, "2"]), ([None, "b"], ["3", "é"]), (["b"], ["5"]),
    )]
    got = [(key, b"".join(files.joined_text(rows["text"]) for rows in parts)) for key, parts in files.runs_by_key(batches, "k")]
    assert got == [(("a",), b"1"), ((None,), b"23"), (("b",), "é5".encode())]
