"""Incremental ingest over small directories built here."""

import datetime as dt
import os

from tidemark.plans.ingest import IngestStore
from tidemark.sources.logs import changed_files, lines_of_files, select_rotated_files

HTTP = "/srv/logs/h1/http"
APP = "/srv/logs/h1/app"
LINE_SCHEMA = "log_dir string, file_name string, line_no long, line string"
FILE_SCHEMA = "log_dir string, file_name string, modification_time timestamp, size_bytes long"


def _epoch(t):
    return (t - dt.datetime(1970, 1, 1)).total_seconds()


def _access(t, path="/"):
    return f'10.0.0.1 - - [{t:%d/%b/%Y:%H:%M:%S} +00:00] "GET {path} HTTP/1.1" 200 5'


def _tables(spark):
    t0 = dt.datetime(2026, 12, 1, 10, 0, 0)
    access = [
        (HTTP, "http-access.log.1", 1, _access(t0)),
        (HTTP, "http-access.log.1", 2, _access(t0 + dt.timedelta(seconds=30))),
        (HTTP, "http-access.log", 1, _access(t0 + dt.timedelta(minutes=5)) + "\r"),
        (HTTP, "http-access.log", 2, _access(t0 + dt.timedelta(minutes=5))),  # written twice in a row
        (HTTP, "http-access.log", 3, "garbage without a time"),
    ]
    app = [
        (APP, "app.log", 1, f"{t0:%Y-%m-%d %H:%M:%S} [ERROR] shop: failed /x 1"),
        (APP, "app.log", 2, "Traceback (most recent call last):"),
        (APP, "app.log", 3, f"{t0 + dt.timedelta(minutes=1):%Y-%m-%d %H:%M:%S} [INFO] shop: served / "),
    ]
    files = [
        (HTTP, "http-access.log.1", t0 + dt.timedelta(seconds=31), 200),
        (HTTP, "http-access.log", t0 + dt.timedelta(minutes=6), 300),
        (HTTP, "logrotate.status", t0, 10),
        (APP, "app.log", t0 + dt.timedelta(minutes=2), 200),
    ]
    # The HTTP directory was published up to its first line's second.
    marks = [(HTTP, _epoch(t0))]
    return (
        spark.createDataFrame(access, LINE_SCHEMA),
        spark.createDataFrame(app, LINE_SCHEMA),
        spark.createDataFrame(files, FILE_SCHEMA),
        spark.createDataFrame(marks, "log_dir string, mark double"),
        t0,
    )


def test_ingest_publishes_new_lines_once_and_commits_marks(spark, scratch):
    access, app, files, marks, t0 = _tables(spark)
    store = IngestStore(spark, scratch)
    first = store.run(access, app, files, marks)
    published = sorted((r.file_name, r.line_no) for r in first.published.collect())
    # Line 1 of the backup is in the mark's own second and is skipped.
    assert published == [
        ("app.log", 1), ("app.log", 3),
        ("http-access.log", 1), ("http-access.log", 2), ("http-access.log.1", 2),
    ]
    assert all("\r" not in r.line for r in first.published.collect())
    rejected = sorted((r.file_name, r.line_no) for r in first.rejected.collect())
    assert rejected == [("app.log", 2), ("http-access.log", 3)]
    new_marks = {r.log_dir: r.mark for r in first.marks.collect()}
    assert new_marks == {HTTP: _epoch(t0 + dt.timedelta(minutes=5)), APP: _epoch(t0 + dt.timedelta(minutes=1))}
    summary = {r.stream: r for r in first.summary.collect()}
    assert summary["requests"].published == 3 and summary["requests"].rejected == 1
    assert summary["responses"].first_line.startswith(f"{t0:%Y-%m-%d %H:%M:%S} [ERROR]")

    again = store.run(access, app, files, marks)
    assert again.published.count() == 0
    assert {r.log_dir: r.mark for r in again.marks.collect()} == new_marks
    # Over all committed runs, every line was published once.
    assert len(store.committed_runs()) == 2
    assert sorted((r.file_name, r.line_no) for r in store.lines("published").collect()) == published
    # Lines without a time cannot be placed against a mark, so every run that
    # reads their file quarantines them again: twice here.
    assert store.lines("rejected").count() == 4


def test_failed_delivery_commits_nothing(spark, scratch):
    access, app, files, marks, _ = _tables(spark)
    store = IngestStore(spark, scratch)

    def fail(published):
        raise RuntimeError("broker unreachable")

    try:
        store.run(access, app, files, marks, before_commit=fail)
    except RuntimeError:
        pass
    assert store.latest_run() is None
    # The next run starts from the old marks and publishes the lines again.
    assert store.run(access, app, files, marks).published.count() == 5


def test_select_rotated_files_orders_by_rotation_number(spark):
    t = dt.datetime(2026, 12, 1)
    names = ["app.log", "app.log.1", "app.log.2", "app.log.10", "logrotate.status", "notes.txt"]
    files = spark.createDataFrame([(APP, n, t, 1) for n in names], FILE_SCHEMA)
    marks = spark.createDataFrame([], "log_dir string, mark double")
    # Names without a rotation number count as 0 and then sort by name.
    got = select_rotated_files(files, marks, cap=3).orderBy("rank").collect()
    assert [r.file_name for r in got] == ["app.log", "logrotate.status", "app.log.1"]
    uncapped = select_rotated_files(files, marks, cap=None).orderBy("rank").collect()
    assert [r.file_name for r in uncapped] == ["app.log", "logrotate.status", "app.log.1", "app.log.2", "app.log.10"]
    late = spark.createDataFrame([(APP, _epoch(t) + 0.5)], "log_dir string, mark double")
    assert select_rotated_files(files, late).count() == 0


def test_read_log_files_tags_lines_with_folder_and_stream(spark, scratch):
    import os

    from tidemark.sources.logs import read_log_files

    http = os.path.join(scratch, "web 1+a", "http")
    app = os.path.join(scratch, "web2", "app")
    os.makedirs(http)
    os.makedirs(app)
    with open(os.path.join(http, "http-access.log"), "w", newline="") as f:
        f.write("first line \r\nsecond\n\n")
    with open(os.path.join(http, "http-access.log.1"), "w") as f:
        f.write("")  # an empty file just after rotation
    with open(os.path.join(app, "app.log.2"), "w") as f:
        f.write("\tonly app line\n")
    with open(os.path.join(app, "notes.txt"), "w") as f:
        f.write("not a log\n")
    got = sorted(tuple(r) for r in read_log_files(spark, {http + "/": "requests", app: "responses"}).collect())
    assert got == [
        (http, "http-access.log", "requests", ""),
        (http, "http-access.log", "requests", "first line"),
        (http, "http-access.log", "requests", "second"),
        (app, "app.log.2", "responses", "only app line"),
    ]


def test_ingest_by_inferred_layout_reads_other_formats(spark, scratch):
    t0 = dt.datetime(2026, 12, 1, 10, 0, 0)
    odd_dir = "/srv/logs/h2/app"
    app = spark.createDataFrame(
        [
            (odd_dir, "app.log", 1, f"[ERROR] {t0:%Y-%m-%d %H:%M:%S} shop: failed"),
            (odd_dir, "app.log", 2, f"[INFO] {t0 + dt.timedelta(seconds=5):%Y-%m-%d %H:%M:%S} shop: served"),
            (odd_dir, "app.log", 3, "    at Frame.call(Frame.java:10)"),
        ],
        LINE_SCHEMA,
    )
    access = spark.createDataFrame([(HTTP, "http-access.log", 1, _access(t0))], LINE_SCHEMA)
    files = spark.createDataFrame(
        [(odd_dir, "app.log", t0 + dt.timedelta(minutes=1), 100), (HTTP, "http-access.log", t0, 80)], FILE_SCHEMA
    )
    marks = spark.createDataFrame([], "log_dir string, mark double")
    by_format = IngestStore(spark, scratch + "/format").run(access, app, files, marks)
    assert sorted(r.line_no for r in by_format.rejected.collect() if r.log_dir == odd_dir) == [1, 2, 3]
    by_layout = IngestStore(spark, scratch + "/layout").run(access, app, files, marks, stamp_by="layout")
    got = sorted((r.log_dir, r.line_no, r.moment) for r in by_layout.published.collect())
    assert got == [
        (HTTP, 1, t0),
        (odd_dir, 1, t0),
        (odd_dir, 2, t0 + dt.timedelta(seconds=5)),
    ]
    assert [r.line_no for r in by_layout.rejected.collect()] == [3]


def _write(folder, name, lines, modified):
    """A log file with made-up lines, last modified at ``modified`` (UTC)."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as out:
        out.writelines(f"{line}\n" for line in lines)
    os.utime(path, (_epoch(modified), _epoch(modified)))


def test_log_folders_are_ingested_as_they_grow_and_rotate(spark, scratch):
    http, app = f"{scratch}/http", f"{scratch}/app"
    t0 = dt.datetime(2026, 12, 1, 10, 0, 0)
    at = [t0 + dt.timedelta(minutes=m) for m in range(6)]
    _write(http, "access.log", [_access(at[0]), _access(at[1]), "no time"], at[1])
    _write(http, "notes.txt", [_access(at[1])], at[5])
    _write(app, "app.log", [f"{at[0]:%Y-%m-%d %H:%M:%S} [ERROR] shop: failed / 1"], at[0])
    folders = {http: "requests", app: "responses"}
    store = IngestStore(spark, f"{scratch}/store")

    first = store.run_folders(folders)
    assert sorted((r.log_dir, r.moment) for r in first.published.collect()) == [(app, at[0]), (http, at[0]), (http, at[1])]
    assert [r.line for r in first.rejected.collect()] == ["no time"]
    assert {r.log_dir: r.mark for r in first.marks.collect()} == {http: _epoch(at[1]), app: _epoch(at[0])}

    # The live file is rotated after one more line, and a new one is begun.
    _write(http, "access.log.1", [_access(at[0]), _access(at[1]), _access(at[2])], at[2])
    _write(http, "access.log", [_access(at[3])], at[3])
    second = store.run_folders(folders)
    assert sorted((r.file_name, r.moment) for r in second.published.collect()) == [("access.log", at[3]), ("access.log.1", at[2])]
    assert {r.log_dir: (r.published, r.next_mark) for r in second.directory_summary.collect()} == {http: (2, _epoch(at[3]))}

    third = store.run_folders(folders)
    assert third.published.count() == 0
    assert {r.log_dir: r.mark for r in third.marks.collect()} == {http: _epoch(at[3]), app: _epoch(at[0])}
    assert store.lines().count() == 5


def test_lines_of_changed_files_are_matched_to_folders_not_files(spark, scratch):
    folder = f"{scratch}/web 1+a%20é"
    os.makedirs(folder)
    for n in range(5):
        with open(f"{folder}/app log+%.{n}", "w") as out:
            out.write(f"line {n}\n")
    changed = changed_files(spark, {folder: "responses"}, {folder: 1.5})
    lines = lines_of_files(spark, changed)
    assert sorted((r.log_dir, r.file_name, r.line, r.mark) for r in lines.collect()) == [
        (folder, f"app log+%.{n}", f"line {n}", 1.5) for n in range(5)
    ]
    assert len({(f.dir_uri, f.log_dir) for f in changed}) == 1
