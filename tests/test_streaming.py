"""Streaming jobs give the batch answers however the input is cut into micro-batches,
and survive restarts."""

import os
import random

import pytest
from pyspark.sql import functions as F

from eventide.operators import timeouts as T
from eventide.session import new_work_dir
from eventide.sources.logs import read_log_directory, scan_log_directory
from eventide.sources.tables import KeyedTable
from eventide.streaming import deadlines, jobs, loads, timeouts, words
from tests.test_timeouts import F1, SCHEMA, marker_set

# Far-future event time of the end-of-input heartbeat row.
HEARTBEAT = 7258118400000


def stage(spark, path, batches):
    for rows in batches:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(path)


def shifted(rows, by=10_000):
    return [(s, k, t + by, m) for s, k, t, m in rows]


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def live_markers(spark, batches):
    wd = new_work_dir(spark, "live-test")
    # Input ends with two heartbeat batches: the first advances the watermark past
    # every deadline, the second runs under it.
    stage(spark, f"{wd}/in", batches + [[(99, None, HEARTBEAT, None)], [(100, None, HEARTBEAT, None)]])
    src = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{wd}/in")
    run(loads.start_load(timeouts.live_inactivity_timeout(src, 100, 100), f"{wd}/out", f"{wd}/cp"))
    return spark.read.parquet(f"{wd}/out")


def test_live_detector_does_not_depend_on_batching(spark):
    rows = shifted(F1)
    one = live_markers(spark, [rows])
    many = live_markers(spark, [rows[:3], rows[3:5], rows[5:]])
    want = [("sensor0", 10500), ("sensor1", 10200), ("sensor1", 10500)]
    assert marker_set(one) == marker_set(many) == want
    assert one.where("not is_timeout").count() == 9


def detect(spark, wd, delay, stop=False, **options):
    """Run both queries of the detector over what is staged, then end the input."""
    src = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{wd}/in")
    run(deadlines.start_readings(src, wd, delay, **options))

    def catch_up():
        run(deadlines.start_deadlines(spark, wd, delay))
    catch_up()
    return None if stop else deadlines.end_of_input(spark, wd, catch_up)


def random_readings(n, seed):
    """Made-up readings with disorder, ties, odd timestamps and values, in arrival order."""
    rng, now, out = random.Random(seed), 5_000, []
    for seq in range(n):
        now += rng.choice([0, 5, 20, 60, 150])
        ts = rng.choice([now, now, now - rng.randint(0, 300), None if seq % 9 == 4 else now, 0 if seq % 23 == 7 else now])
        out.append((seq * 2, rng.choice("aab") + "0", ts, rng.choice([1.0, -1.0, None])))
    return out


@pytest.mark.parametrize("delay, rows, cuts", [
    (0, shifted(F1), [2, 4, 7]), (100, shifted(F1), [2, 4, 7]), (100, random_readings(120, 3), [1, 30, 31, 90])])
def test_deadline_detector_equals_replay_rule(spark, delay, rows, cuts):
    wd = new_work_dir(spark, "deadline-test")
    half = len(cuts) // 2
    parts = [rows[a:b] for a, b in zip([0, *cuts], [*cuts, len(rows)])]
    stage(spark, f"{wd}/in", parts[:half])
    detect(spark, wd, delay, stop=True)
    stage(spark, f"{wd}/in", parts[half:])
    streamed = detect(spark, wd, delay)
    batch = T.replay_timeout(spark.createDataFrame(rows, SCHEMA), delay=delay)
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.collect()))


def test_watermark_raised_by_the_clock(spark):
    # The clock is set by the rows: twenty places in the arrival order take 100 ms.
    rows = random_readings(120, 6)
    wd = new_work_dir(spark, "clock-test")
    stage(spark, f"{wd}/in", [rows[:50], rows[50:]])
    tick = deadlines.clock_tick(F.timestamp_millis(F.col("seq") * 5))
    streamed = detect(spark, wd, 100, tick=tick)
    batch = T.replay_timeout(spark.createDataFrame(rows, SCHEMA), delay=100, advance_every=20)
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.collect()))
    every = T.replay_timeout(spark.createDataFrame(rows, SCHEMA), delay=100)
    assert marker_set(every) != marker_set(batch)


def test_detector_remembers_last_readings(spark):
    wd = new_work_dir(spark, "remember-test")
    rows = random_readings(80, 8)
    stage(spark, f"{wd}/in", [rows[:50], rows[50:]])
    detect(spark, wd, 100, stop=True)
    got = {r.id: tuple(r)[1:] for r in deadlines.remembered(spark, wd, 100).collect()}
    top, want = None, {}
    for seq, key, ts, measure in rows:
        if ts is not None:
            want[key] = (seq, ts, measure, ts + 100, top)
            top = ts if top is None else max(top, ts)
    for key, (*row, met) in want.items():
        out = top - 101 >= row[3] and (met is None or top > met)
        assert got.pop(key) == (*row, not out)
    assert not got


def write_log(root, rel, lines):
    path = os.path.join(root.replace("file:", ""), rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))


def test_log_scan_line_numbers_across_splits(spark):
    # Made-up log files; small splits force a file to be read by several tasks.
    wd = new_work_dir(spark, "logs-test")
    root = f"{wd}/logs"
    big = [f"line {i} " + "x" * (i % 7) + ("\r" if i % 5 == 0 else "") for i in range(400)] + ["", " "]
    write_log(root, "var/a dir/logs_1.json", big)
    write_log(root, "var/logs_2.json.bak", ["skipped"])
    write_log(root, "var/logs_3xjson", ["kept"])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        got = read_log_directory(spark, root).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(r.file_path.rsplit("/", 1)[-1], {})[r.line_no] = r.record
    assert set(by_file) == {"logs_1.json", "logs_3xjson"}
    assert by_file["logs_1.json"] == {i + 1: line for i, line in enumerate(big)}
    assert any(r.file_path.endswith("/var/a dir/logs_1.json") for r in got)


def test_running_word_count_stream_matches_batch(spark):
    wd = new_work_dir(spark, "words-test")
    root = f"{wd}/logs"
    write_log(root, "d/logs_1.json", ["a b a", "the the"])
    src = scan_log_directory(spark, root, streaming=True, max_files_per_trigger=1)
    run(words.start_numbered_lines(src, wd))
    run(words.start_running_word_count(spark, wd))
    write_log(root, "d/logs_2.json", ["a  the", ""])
    src = scan_log_directory(spark, root, streaming=True, max_files_per_trigger=1)
    run(words.start_numbered_lines(src, wd))
    run(words.start_running_word_count(spark, wd))
    out = spark.read.parquet(f"{wd}/out").orderBy("batch_id", "line_no", "pos").collect()
    assert [(r.word, r["count"]) for r in out] == [
        ("a", 1), ("b", 1), ("a", 2), ("the", 1), ("the", 2), ("a", 3), ("", 1), ("the", 3), ("", 2)]


def test_running_word_count_goes_on_from_range_to_range(spark, monkeypatch):
    # Made-up log files whose words are spread over many ranges of lines.
    monkeypatch.setattr(words, "LINES_PER_RANGE", 3)
    wd = new_work_dir(spark, "word-ranges-test")
    seen, expected = {}, []
    for k in (1, 2):
        lines = [f"a {'b' * (i % 3)} a{i % 5}" for i in range(60)]
        write_log(f"{wd}/logs", f"d/logs_{k}.json", lines)
        run(words.start_numbered_lines(scan_log_directory(spark, f"{wd}/logs", streaming=True), wd))
        run(words.start_running_word_count(spark, wd))
        for word in " ".join(lines).split(" "):
            seen[word] = seen.get(word, 0) + 1
            expected.append((word, seen[word]))
    out = spark.read.parquet(f"{wd}/out").orderBy("batch_id", "line_no", "pos").collect()
    assert [(r.word, r["count"]) for r in out] == expected


def test_numbering_lines_leaves_them_in_place(spark):
    # Made-up log file. Without broadcasts by size, as on large folders.
    wd = new_work_dir(spark, "numbering-test")
    write_log(f"{wd}/logs", "d/logs_1.json", ["a b", "c"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = words.ordered_lines(scan_log_directory(spark, f"{wd}/logs"))
        plan = lines._jdf.queryExecution().executedPlan().toString()
        assert [r.record for r in lines.orderBy("line_key").collect()] == ["a b", "c"]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_keyed_table_reload_is_idempotent(spark):
    wd = new_work_dir(spark, "keyed-test")
    table = KeyedTable(spark, "keyed_" + os.path.basename(wd).replace("-", "_"), ["id"],
                       "id BIGINT, json STRING", location=f"{wd}/t").create()
    ch = spark.createDataFrame([(1, "a", "+I", 1), (2, "b", "+I", 2), (1, "a", "-U", 3),
                                (1, "c", "+U", 4), (2, "b", "-D", 5)],
                               "id long, json string, op string, change_seq long")
    table.write_changes(ch, 0)
    first = sorted(map(tuple, table.current().collect()))
    table.write_changes(ch, 1)
    table.write_changes(ch, 1)
    assert sorted(map(tuple, table.current().collect())) == first == [(1, "c")]


def test_restarted_load_writes_each_row_once(spark):
    wd = new_work_dir(spark, "load-test")
    rows = [(i, "s", i * 10, 1.0) for i in range(30)]
    stage(spark, f"{wd}/in", [rows[:10], rows[10:20]])
    src = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{wd}/in")
    run(loads.start_load(src, f"{wd}/out", f"{wd}/cp"))
    stage(spark, f"{wd}/in", [rows[20:]])
    src = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{wd}/in")
    run(loads.start_load(src, f"{wd}/out", f"{wd}/cp"))
    got = spark.read.parquet(f"{wd}/out")
    assert got.count() == 30 and got.select("seq").distinct().count() == 30


def test_window_stats_stream_emits_closed_windows_once(spark):
    wd = new_work_dir(spark, "window-test")
    stage(spark, f"{wd}/in", [[(0, "a", 10_000, 1.0), (1, "a", 10_500, 3.0)],
                              [(2, "a", 11_200, 2.0), (3, "b", 11_900, float("nan"))],
                              [(4, None, HEARTBEAT, None)], [(5, None, HEARTBEAT, None)]])
    src = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{wd}/in")
    run(loads.start_load(jobs.live_window_stats(src), f"{wd}/out", f"{wd}/cp"))
    got = sorted((r.id, r.window_start.timestamp(), r.readings, r.min_measure, r.max_measure)
                 for r in spark.read.parquet(f"{wd}/out").collect())
    assert got == [("a", 10.0, 2, 1.0, 3.0), ("a", 11.0, 1, 2.0, 2.0), ("b", 11.0, 1, None, None)]


def test_follow_table_reads_snapshot_then_new_commits(spark):
    from eventide.sources import tables as Tb

    wd = new_work_dir(spark, "follow-test")
    name = "append_" + os.path.basename(wd).replace("-", "_")
    Tb.create_append_table(spark, name, "commit_id BIGINT, random_text STRING", f"{wd}/t")
    spark.createDataFrame([(0, "a"), (0, "a"), (1, "b")], "commit_id long, random_text string") \
        .write.insertInto(name)
    pos = Tb.saved_start_position(spark, f"{wd}/pos", lambda: 1)
    assert Tb.saved_start_position(spark, f"{wd}/pos", lambda: 99) == pos == 1

    def follow(start=None, out="out"):
        rows = Tb.follow_table(spark, name, start_after=start)
        run(jobs.start_follow(rows, f"{wd}/{out}", f"{wd}/cp-{out}"))
    follow()
    follow(("commit_id", pos), "latest")
    spark.createDataFrame([(2, "c")], "commit_id long, random_text string").write.insertInto(name)
    follow()
    follow(("commit_id", pos), "latest")
    everything = sorted(map(tuple, spark.read.parquet(f"{wd}/out").collect()))
    assert everything == [("+I", 0, "a"), ("+I", 0, "a"), ("+I", 1, "b"), ("+I", 2, "c")]
    latest = sorted(map(tuple, spark.read.parquet(f"{wd}/latest").collect()))
    assert latest == [("+I", 2, "c")]


def test_live_last_reading_in_update_mode(spark):
    wd = new_work_dir(spark, "last-test")
    stage(spark, f"{wd}/in", [[(0, "a", 50, 1.0), (1, "b", 10, 2.0)], [(2, "a", 40, None)]])
    src = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{wd}/in")
    from eventide.streaming.sinks import batch_partition_writer

    q = (jobs.live_last_reading(src).writeStream.outputMode("update")
         .foreachBatch(batch_partition_writer(f"{wd}/out"))
         .option("checkpointLocation", f"{wd}/cp").trigger(availableNow=True).start())
    run(q)
    out = spark.read.parquet(f"{wd}/out")
    latest = out.groupBy("id").agg(F.max_by(F.struct("seq", "timestamp", "deadline"), "batch_id").alias("r"))
    got = sorted((r.id, r.r.seq, r.r.timestamp, r.r.deadline) for r in latest.collect())
    assert got == [("a", 2, 40, 140), ("b", 1, 10, 110)]


def test_synthetic_stream_matches_bulk_rows(spark):
    from pyspark.sql import types as Ty

    from eventide.sources.synthetic import synthetic_rows, synthetic_stream

    schema = Ty.StructType([Ty.StructField("random_text", Ty.StringType()),
                            Ty.StructField("event_time", Ty.TimestampType())])
    q = (synthetic_stream(spark, schema, rows_per_second=50, seed=3, max_rows=20).writeStream
         .format("memory").queryName("rate_rows").trigger(processingTime="1 second").start())
    try:
        import time
        deadline = time.time() + 60
        while spark.table("rate_rows").count() < 20 and time.time() < deadline:
            time.sleep(1)
    finally:
        q.stop()
    streamed = sorted(map(tuple, spark.table("rate_rows").collect()))
    assert len(streamed) == 20
    assert streamed == sorted(map(tuple, synthetic_rows(spark, schema, 20, seed=3).collect()))


def test_live_tumbling_word_count_by_file_time(spark):
    wd = new_work_dir(spark, "tumbling-test")
    rows = [("/d/logs_1.json", "2026-03-02 08:00:01", "a b"), ("/d/logs_1.json", "2026-03-02 08:00:03", "a"),
            ("/d/logs_2.json", "2026-03-02 08:00:07", "b"), ("/d/logs_3.json", "2026-03-02 08:00:30", "z")]
    spark.createDataFrame(rows, "file_path string, file_time string, record string") \
        .selectExpr("file_path", "cast(file_time as timestamp) as file_time", "record") \
        .coalesce(1).write.parquet(f"{wd}/in")
    src = spark.readStream.schema("file_path string, file_time timestamp, record string").parquet(f"{wd}/in")
    q = loads.start_load(jobs.live_tumbling_word_count(src, time_col="file_time"), f"{wd}/out", f"{wd}/cp")
    run(q)
    got = sorted((r.window_start.second, r.word, r["count"]) for r in spark.read.parquet(f"{wd}/out").collect())
    # The last window stays open: nothing later has passed its end.
    assert got == [(0, "a", 2), (0, "b", 1), (5, "b", 1)]
