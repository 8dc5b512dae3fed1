"""Word splitting, changelog interpretation, topic encodings and freshness on small
hand-made inputs."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from eventide.functions.text import path_matches, split_words
from eventide.operators import changelog as C
from eventide.operators import freshness as Fr
from eventide.operators import topics
from eventide.operators.words import running_word_count, word_count
from eventide.streaming.loads import increment


def test_split_words_cases(spark):
    cases = {"a b": ["a", "b"], "a  b": ["a", "", "b"], " a": ["", "a"], "a  ": ["a"],
             "": [""], " ": [], "a\tb": ["a\tb"], "a b\r": ["a", "b\r"], " x y": [" x", "y"]}
    df = spark.createDataFrame([(k,) for k in cases], "r string")
    got = {r.r: list(r.t) for r in df.select("r", split_words("r").alias("t")).collect()}
    assert got == cases


def test_path_filter(spark):
    paths = {"/d/logs_1.json": True, "/d/sub/logs_22.json": True, "/d/logs_3xjson": True,
             "/d/logs_x.json": False, "/d/logs_4.json.bak": False, "/d/LOGS_5.json": False,
             "logs_6.json": False}
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    assert {r.p: r.m for r in df.select("p", path_matches("p").alias("m")).collect()} == paths


def test_running_and_total_counts(spark):
    lines = spark.createDataFrame([(1, "/d/logs_1.json", "a b a"), (2, "/d/logs_1.json", "b"),
                                   (3, "/d/logs_1.json.bak", "a")],
                                  "line_id long, file_path string, record string")
    run = [(r.word, r["count"]) for r in running_word_count(lines).orderBy("line_id", "pos").collect()]
    assert run == [("a", 1), ("b", 1), ("a", 2), ("b", 2)]
    assert {r.word: r["count"] for r in word_count(lines).collect()} == {"a": 2, "b": 2}


CHANGES = "change_seq long, commit_id long, committed_at timestamp, op string, id long, json string"


def changes(spark, rows):
    t = datetime(2026, 3, 2, 8, 0, 10, tzinfo=timezone.utc)
    return spark.createDataFrame([(s, c, t, op, i, j) for s, c, op, i, j in rows], CHANGES)


def test_put_delete_changelog(spark):
    # put(1,a) put(2,b) | put(1,c) delete(2), in two commits.
    ch = changes(spark, [(1, 0, "+I", 1, "a"), (2, 0, "+I", 2, "b"), (3, 1, "-U", 1, "a"),
                         (4, 1, "+U", 1, "c"), (5, 1, "-D", 2, "b"), (5, 1, "-D", 2, "b")])
    assert [(r.id, r.json) for r in C.keyed_table(ch).collect()] == [(1, "c")]
    diff = sorted((r.commit_id, r.id, r.op, r.json) for r in C.table_diff_per_commit(ch).collect())
    assert diff == [(0, 1, "+I", "a"), (0, 2, "+I", "b"), (1, 1, "+U", "c"), (1, 1, "-U", "a"),
                    (1, 2, "-D", "b")]
    sizes = sorted((r.commit_id, r.rows_held) for r in C.table_size_per_commit(ch).collect())
    assert sizes == [(0, 2), (1, 1)]
    issues = sorted((r.change_seq, r.issue) for r in C.changelog_anomalies(ch).collect())
    assert issues == [(5, "repeat")]
    multiset = sorted((r.id, r.json, r.copies) for r in C.changelog_to_multiset(ch).collect())
    assert multiset == [(1, "c", 1)]


def test_anomalies(spark):
    ch = changes(spark, [(1, 0, "-D", 9, None), (2, 0, "+I", 1, "a"), (3, 0, "+I", 1, "b"),
                         (4, 0, "-U", 1, "x"), (5, 0, "+U", 1, "c"), (6, 0, "+U", 1, "d")])
    issues = sorted((r.change_seq, r.issue) for r in C.changelog_anomalies(ch).collect())
    assert issues == [(1, "retract_missing"), (3, "insert_existing"), (4, "retract_mismatch"),
                      (6, "update_without_before")]


def test_upsert_topic_records(spark):
    # Made-up payloads for the test.
    ch = changes(spark, [(1, 0, "+I", 1, "Alice"), (2, 0, "-U", 1, "Alice"), (3, 0, "+U", 1, None),
                         (4, 0, "-D", 1, "Alice"), (5, 0, "+I", -2, "x")])
    recs = {r.change_seq: (bytes(r.key), r.value) for r in topics.changelog_topic_records(ch).collect()}
    assert sorted(recs) == [1, 3, 4, 5]
    assert recs[1][0].hex() == "0000000000000001"
    assert json.loads(bytes(recs[1][1])) == {"id": 1, "json": "Alice"}
    assert json.loads(bytes(recs[3][1])) == {"id": 1, "json": None}
    assert recs[4][1] is None
    assert recs[5][0].hex() == "fffffffffffffffe"


def test_raw_records(spark):
    # Made-up payloads for the test.
    df = spark.createDataFrame([(1, "Alice"), (2, ""), (3, None)], "seq long, json string")
    recs = {r.seq: (r.key, r.value) for r in topics.raw_records(df, "json", "t", ("seq",)).collect()}
    assert recs == {1: (None, bytearray(b"Alice")), 2: (None, bytearray(b"")), 3: (None, None)}


def test_freshness_time_diff(spark):
    df = spark.createDataFrame([(datetime(2026, 1, 1, 0, 0, 0, 900000, tzinfo=timezone.utc),),
                                (datetime(2026, 1, 1, 0, 0, 4, tzinfo=timezone.utc),), (None,)],
                               "event_time timestamp")
    as_of = F.lit("2026-01-01 00:00:02.100").cast("timestamp")
    got = [r.time_diff for r in Fr.with_time_diff(df, as_of).collect()]
    assert got == [1, -1, None]


def test_increment(spark):
    df = spark.createDataFrame([(1, 1), (2, -1), (3, None), (4, -(2 ** 63))], "seq long, value long")
    assert [r.value for r in increment(df).orderBy("seq").collect()] == [2, 0, None, -(2 ** 63) + 1]
    big = spark.createDataFrame([(1, 2 ** 63 - 1)], "seq long, value long")
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW|overflow"):
        increment(big).collect()


def test_last_record_per_key(spark):
    from eventide.streaming.sinks import last_record_per_key

    recs = spark.createDataFrame([(b"k", b"1", 1), (b"k", None, 3), (b"k", b"2", 2), (None, b"x", 9)],
                                 "key binary, value binary, o long")
    got = sorted(((r.key, r.value) for r in last_record_per_key(recs, "o").collect()), key=repr)
    assert got == [(None, bytearray(b"x")), (bytearray(b"k"), None)]
