"""Late window repair, reading validation and keyed-table following on small made-up rows."""

from pyspark.sql import functions as F

from eventide.operators.readings import late_window_repairs, window_stats, with_issues, with_repairs
from eventide.plans.sensors import validate_into_tables
from eventide.session import new_work_dir
from eventide.streaming.changelog import start_follow_keyed_table

READINGS = "seq long, id string, timestamp long, measure double"


def test_repaired_windows_equal_the_complete_ones(spark):
    rows = spark.createDataFrame([(1, "a", 10, 1.0), (2, "a", 2010, 2.0), (3, "a", 20, 5.0), (4, "b", 30, None)],
                                 READINGS)
    live, complete = window_stats(rows.where("seq < 3")), window_stats(rows)
    repairs = late_window_repairs(live, complete)
    assert sorted((r.id, r.live_readings, r.readings) for r in repairs.collect()) == [("a", 1, 2), ("b", 0, 1)]
    mended = with_repairs(live, repairs)
    assert mended.exceptAll(complete).isEmpty() and complete.exceptAll(mended).isEmpty()
    assert late_window_repairs(mended, complete).isEmpty()


def test_clean_and_quarantined_readings_are_stored_apart(spark):
    rows = spark.createDataFrame([(1, "a", 10, 1.0), (2, "a", 10, 1.0), (3, "a", None, 2.0), (4, "b", 0, None)],
                                 READINGS)
    clean, quarantine = validate_into_tables(rows, new_work_dir(spark, "validation-test"))
    assert [tuple(r) for r in clean.collect()] == [(1, "a", 10, 1.0)]
    assert {r.seq: r.issues for r in quarantine.collect()} == {
        2: ["redelivered"], 3: ["null_timestamp"], 4: ["zero_timestamp", "null_measure"]}


def test_checked_readings_lie_in_partitions_of_bounded_size(spark):
    rows = spark.range(2000).select(F.col("id").alias("seq"), F.lit("a").alias("id"),
                                    (F.col("id") + 1).alias("timestamp"), F.lit(1.5).alias("measure"))
    spark.conf.set("eventide.scan.rowsPerBucket", "50")
    try:
        sizes = with_issues(rows).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("eventide.scan.rowsPerBucket")
    assert sum(r["count"] for r in sizes) == 2000
    assert max(r["count"] for r in sizes) <= 100


def test_repeated_readings_are_flagged_with_and_without_a_set_clock(spark):
    rows = [(4, "a", 10, float("nan")), (2, "a", 10, float("nan")), (3, "a", None, None), (1, "a", None, None),
            (6, None, 0, -0.0), (5, None, 0, 0.0), (8, "b", 7, 0.0), (7, "b", 7, -0.0), (9, "b", 7, None)]
    found = with_issues(spark.createDataFrame(rows, READINGS)).where(F.array_contains("issues", "redelivered"))
    assert sorted(r.seq for r in found.collect()) == [3, 4, 6, 8]


def test_changes_seen_before_add_nothing(spark):
    schema = "change_seq long, commit_id long, committed_at timestamp, op string, id long, json string"
    rows = [(1, 1, None, "+I", 7, "x"), (2, 2, None, "-D", 7, "x"), (3, 2, None, "+I", 8, None)]
    wd = new_work_dir(spark, "follow-test")
    for part in (rows, rows, [(4, 3, None, "+I", 8, "y")]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{wd}/in")
        query = start_follow_keyed_table(spark.readStream.schema(schema).parquet(f"{wd}/in"), wd)
        query.awaitTermination()
    diff = spark.read.parquet(f"{wd}/out").collect()
    assert sorted((r.commit_id, r.id, r.op, r.json or "") for r in diff) == [
        (1, 7, "+I", "x"), (2, 7, "-D", "x"), (2, 8, "+I", ""), (3, 8, "+U", "y"), (3, 8, "-U", "")]
