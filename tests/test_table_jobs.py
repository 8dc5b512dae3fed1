import os
import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from eventide.operators.changelog import keyed_table_history, table_diff_per_commit, table_size_per_commit
from eventide.session import new_work_dir
from eventide.sources import tables as Tb
from eventide.sources.generator import generated_rows, stop_after
from eventide.sources.history import KeyedHistory
from eventide.streaming.changelog import start_follow_keyed_table
from eventide.streaming.jobs import start_changelog_load
from eventide.streaming.loads import start_load
from tests.test_streaming import run

CHANGES = "change_seq long, commit_id long, committed_at timestamp, op string, id long, json string"


def made_up_changes(n, seed):
    """Changes whose order within the log now and then differs from that of their commits."""
    rng = random.Random(seed)
    rows = [(i + rng.choice([0, 0, 0, -9]) * 1000 // 1000, i // 4, None, rng.choice(["+I", "+U", "-U", "-D"]), rng.randint(1, 4),
             rng.choice(["a", "b", None])) for i in range(10, n + 10)]
    unique = {r[0]: r for r in rows}
    return [*unique.values(), *rng.sample(list(unique.values()), n // 10)]


def table_after(rows, commit):
    last = {}
    for r in sorted((r for r in rows if r[1] <= commit), key=lambda r: r[0]):
        last[r[4]] = (r[3] in ("+I", "+U"), r[5])
    return {k: v for k, (held, v) in last.items() if held}


def net_changes(rows, start=-1):
    out, before = [], table_after(rows, start)
    for c in sorted({r[1] for r in rows if r[1] > start}):
        after = table_after(rows, c)
        for k in {*before, *after}:
            if k not in before:
                out.append((c, k, "+I", after[k]))
            elif k not in after:
                out.append((c, k, "-D", before[k]))
            elif before[k] != after[k]:
                out += [(c, k, "-U", before[k]), (c, k, "+U", after[k])]
        before = after
    return sorted(out, key=repr)


def test_latest_change_decides_across_commits(spark):
    rows = made_up_changes(70, 1) + [(500, 30, None, "+I", 9, "x"), (499, 31, None, "-D", 9, None)]
    changes = spark.createDataFrame(rows, CHANGES)
    diff = table_diff_per_commit(changes).select("commit_id", "id", "op", "json")
    assert sorted(map(tuple, diff.collect()), key=repr) == net_changes(rows)
    sizes = {r.commit_id: r.rows_held for r in table_size_per_commit(changes).collect()}
    assert sizes == {c: len(table_after(rows, c)) for c in {r[1] for r in rows}}
    held = {(r.id, r.json) for r in keyed_table_history(changes).where("valid_to is null").collect()}
    assert held == set(table_after(rows, 10 ** 6).items())


def test_table_is_read_as_of_any_commit_without_older_files(spark):
    rows = made_up_changes(120, 2)
    history = KeyedHistory(spark, new_work_dir(spark, "history-test"), span=5)
    history.load(spark.createDataFrame(rows, CHANGES))
    for round_ in range(2):
        for commit in (-1, 0, 9, 14, 15, 22, 99):
            assert {r.id: r.json for r in history.as_of(commit).collect()} == table_after(rows, commit), (round_, commit)
        history.take_snapshot(7)
        history.take_snapshot(14)
    plan = history.as_of(22)._jdf.queryExecution().executedPlan().toString()
    assert "part#" in plan and "> 2)" in plan.replace("cast(", "") and "upto=14" in " ".join(history.as_of(22).inputFiles())


@pytest.mark.parametrize("start", [-1, 12])
def test_late_follower_equals_one_that_ran_from_the_start(spark, start):
    rows = made_up_changes(100, 3)
    wd = new_work_dir(spark, "late-follow-test")
    history = KeyedHistory(spark, wd, span=5)
    history.load(spark.createDataFrame(rows, CHANGES))
    last = history.last_changes(start)
    for lo, hi in [(-1, 17), (17, 10 ** 6), (12, 17)]:  # the last part comes a second time
        part = [r for r in rows if lo < r[1] <= hi]
        spark.createDataFrame(part, CHANGES).coalesce(1).write.mode("append").parquet(f"{wd}/in")
        run(start_follow_keyed_table(spark.readStream.schema(CHANGES).parquet(f"{wd}/in"), wd, (start, last)))
    got = [tuple(r) for r in spark.read.parquet(f"{wd}/out").select("commit_id", "id", "op", "json").collect()]
    snapshot = [(start, k, "+I", v) for k, v in table_after(rows, start).items()]
    assert sorted(got, key=repr) == sorted([*snapshot, *net_changes(rows, start)], key=repr)


def test_follower_goes_on_after_a_rewrite(spark):
    wd = new_work_dir(spark, "compaction-test")
    name = "compaction_" + os.path.basename(wd).replace("-", "_")
    Tb.create_append_table(spark, name, "commit_id BIGINT, random_text STRING", f"{wd}/v0")
    rows = [(i // 3, random.Random(i // 2).choice(["", "a", None])) for i in range(60)]

    def commit(lo, hi):
        spark.createDataFrame([r for r in rows if lo <= r[0] < hi], "commit_id long, random_text string").repartition(4) \
            .write.insertInto(name)

    def follow():
        run(Tb.follow_commits(spark, name, f"{wd}/out", f"{wd}/checkpoint"))
        return sorted(map(repr, map(tuple, spark.read.parquet(f"{wd}/out").select("commit_id", "random_text").collect())))
    commit(0, 5)
    assert len(follow()) == 15
    commit(5, 10)  # not read before the rewrite
    before = spark.table(name).inputFiles()
    with pytest.raises(AnalysisException):  # a rewrite that fails leaves the table as it was
        Tb.compact_table(spark, name, f"{wd}/v0")
    assert spark.table(name).count() == 30
    Tb.compact_table(spark, name, f"{wd}/v1")
    assert len(spark.table(name).inputFiles()) == 1 < len(before)
    commit(10, 15)
    assert len(follow()) == 45
    Tb.compact_table(spark, name, f"{wd}/v2")
    commit(15, 20)
    want = sorted(map(repr, rows))
    assert follow() == follow() == want
    assert sorted(map(repr, map(tuple, spark.table(name).collect()))) == want


def test_generated_stream_keeps_its_rate_and_ends(spark):
    schema = T.StructType([T.StructField("json", T.StringType())])
    found = {}
    for seed, clocks in ((1, [999, 1000, 4700, 99_000]), (1, [99_000]), (2, [99_000])):
        wd = new_work_dir(spark, "generator-test")
        for now in clocks:
            run(start_load(generated_rows(spark, schema, 1000, 2, 20, seed, now_ms=now), f"{wd}/out", f"{wd}/checkpoint"))
            rows = spark.read.schema("row_no long, due_at timestamp, json string").parquet(f"{wd}/out").collect()
            assert sorted(r.row_no for r in rows) == [i for i in range(20) if 1000 + i * 500 <= now]
            assert all(r.due_at.timestamp() == 1 + r.row_no / 2 and len(r.json) == 100 for r in rows)
        found.setdefault(seed, []).append({r.row_no: r.json for r in rows})
    assert found[1][0] == found[1][1]
    assert len({*found[1][0].values(), *found[2][0].values()}) == 40


def test_live_generator_stops_at_its_last_row(spark):
    import time
    schema = T.StructType([T.StructField("json", T.StringType())])
    start = int(time.time() * 1000)
    rows = generated_rows(spark, schema, start, 5, 12)
    query = rows.writeStream.format("memory").queryName("live_rows").trigger(processingTime="300 milliseconds").start()
    stop_after(query, 12)
    assert time.time() * 1000 >= start + 11 * 200
    assert sorted(r.row_no for r in spark.table("live_rows").collect()) == list(range(12))


def test_storage_of_a_long_load_stays_bounded(spark):
    rows = made_up_changes(160, 4)
    wd = new_work_dir(spark, "bounded-load-test")
    db = "bounded_" + os.path.basename(wd).replace("-", "_")
    Tb.create_database(spark, db, f"{wd}/warehouse")
    table = Tb.KeyedTable(spark, f"{db}.keyed", ["id"], "id BIGINT, json STRING")
    for batch, lo in enumerate(range(0, 45, 5)):
        part = [r for r in rows if lo <= r[1] < lo + 5]
        spark.createDataFrame(part, CHANGES).drop("committed_at").coalesce(1).write.mode("append").parquet(f"{wd}/in")
        source = spark.readStream.schema(CHANGES).parquet(f"{wd}/in").drop("committed_at")
        run(start_changelog_load(source, table, f"{wd}/sizes", f"{wd}/checkpoint", available_now=True))
        want = table_after(rows, lo + 4)
        assert {r.id: r.json for r in table.current().collect()} == want
        size = spark.read.parquet(f"{wd}/sizes").where(f"batch_id = {batch}").first()
        keys = len({r[4] for r in rows if r[1] < lo + 5})
        assert (size.keys, size.rows_held) == (keys, len(want))
        assert len(want) <= size.stored_rows <= 2 * keys + len({r[0] for r in part})
        assert size.stored_rows == sum(spark.read.parquet(f).count() for f in table.changes().inputFiles())
        # A batch that is tried again after the rewrite changes nothing.
        table.write_changes(spark.createDataFrame(part, CHANGES), batch)
        table.remove_outdated(batch)
        assert {r.id: r.json for r in table.current().collect()} == want
