"""Copied log files, against a comparison of all pairs of files."""

import random
from datetime import datetime, timedelta

import pytest

from eventide.operators.copies import file_copies

LINES = "file_path string, file_time timestamp, line_id long, record string"


def copies(files):
    """``files``: path -> (time, lines)."""
    out = {}
    for a, (time_a, lines_a) in files.items():
        originals = [(-len(lines_b), time_b, b.encode(), b) for b, (time_b, lines_b) in files.items()
                     if b != a and lines_b[:len(lines_a)] == lines_a
                     and (len(lines_b) > len(lines_a) or (time_b, b.encode()) < (time_a, a.encode()))]
        if originals:
            best = min(originals)
            out[a] = (len(lines_a), best[3], -best[0])
    return out


@pytest.mark.parametrize("rows_per_bucket", ["1000000", "7"])
def test_copies_equal_comparison_of_all_pairs(spark, rows_per_bucket):
    rng = random.Random(5)
    base = [rng.choice(["a", "", "a\r", "A", " a", "é", "é"]) for _ in range(30)]
    files = {f"/logs/é{i}" if i % 3 else f"/logs/z{i}": (
        datetime(2026, 3, 2, 8) + timedelta(seconds=rng.randint(0, 3)),
        base[:rng.choice([1, 2, 9, 30])] + rng.choice([[], [], ["a"], ["", "b"]])) for i in range(40)}
    ids = iter(range(10_000))
    rows = [(path, time + timedelta(seconds=i), next(ids), line)
            for path, (time, lines) in files.items() for i, line in enumerate(lines)]
    rng.shuffle(rows)
    spark.conf.set("eventide.scan.rowsPerBucket", rows_per_bucket)
    try:
        found = file_copies(spark.createDataFrame(rows, LINES)).collect()
    finally:
        spark.conf.unset("eventide.scan.rowsPerBucket")
    assert {r.file_path: (r.lines, r.copy_of, r.copy_of_lines) for r in found} == copies(files)
    assert len(found) == len({r.file_path for r in found})
    assert not {r.copy_of for r in found} & {r.file_path for r in found}


def test_no_files_have_no_copies(spark):
    assert file_copies(spark.createDataFrame([], LINES)).collect() == []
