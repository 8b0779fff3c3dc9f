"""Positions within groups, computed from block counts, equal row_number."""

import random

import pytest

from tidemark.operators.positions import positions_within


@pytest.mark.parametrize("block,chunk", [(4, 3), (1 << 20, 1 << 16), (1, 1)])
def test_positions_equal_sorted_enumeration(spark, block, chunk):
    rng = random.Random(block * 31 + chunk)
    rows = []
    for f in range(4):
        line_nos = rng.sample(range(1, 60), rng.randrange(1, 25))
        for n in line_nos:
            # Some lines are repeated, one of them many times.
            copies = 9 if n == line_nos[0] else rng.choice([1, 1, 1, 2])
            rows += [(f"dir{f % 2}", f"file{f}", n, f"text {f} {n}")] * copies
    df = spark.createDataFrame(rows, "log_dir string, file_name string, line_no long, line string")
    got = positions_within(df, ["log_dir", "file_name"], "line_no", block=block, chunk=chunk).collect()
    expected = {}
    for key in {(d, f) for d, f, _, _ in rows}:
        group = sorted(r for r in rows if (r[0], r[1]) == key)
        for i, r in enumerate(group):
            expected.setdefault(r, []).append(i)
    seen = {}
    for r in got:
        seen.setdefault((r.log_dir, r.file_name, r.line_no, r.line), []).append(r.position)
    assert {k: sorted(v) for k, v in seen.items()} == expected
    assert len(got) == len(rows)
