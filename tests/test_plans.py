"""Physical plans stay on the JVM, read only the columns they need, and never put
input-sized data through a single task."""

import re

import pytest

from eventide.plans import changelogs, freshness, logs, sensors

JOBS = [sensors.inactivity_timeout, sensors.sensor_timeout_bounded, sensors.activity_sessions,
        sensors.late_rows_flagged, sensors.watermark_delay_sweep, sensors.readings_dedup,
        sensors.readings_as_changelog, sensors.arrival_disorder_stats, sensors.minute_summary,
        changelogs.keyed_table, changelogs.keyed_table_follow, changelogs.keyed_table_size_per_commit,
        logs.word_count, logs.running_word_count, logs.top_words, freshness.commit_freshness]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_batch_plans(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(logs.word_count(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(set(s.split(",")) <= {"file_path:string", "record:string"} for s in schemas)
    plan = plan_of(sensors.inactivity_timeout(spark, sf001))
    assert "PushedFilters: [IsNotNull(timestamp)" in plan


def test_single_partition_exchanges_only_carry_summaries(spark, sf001):
    # A global running maximum moves only its per-bucket summary through one partition.
    df = sensors.late_rows_flagged(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    text = df._jdf.queryExecution().executedPlan().toString()
    found = list(re.finditer(r"Exchange SinglePartition", text))
    assert found
    for m in found:
        below = text[m.end():m.end() + 400]
        assert "HashAggregate" in below or "ObjectHashAggregate" in below, below


@pytest.mark.parametrize("job,most", [(sensors.inactivity_timeout, 3), (sensors.activity_sessions, 3)])
def test_ordered_scans_shuffle_the_table_once(spark, sf001, job, most):
    # Without broadcasts and with many ranges per key, as on large tables.
    changed = {"eventide.scan.rowsPerBucket": "5000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        df = job(spark, sf001)
        df.write.format("noop").mode("overwrite").save()
        plan = plan_of(df)
        assert len(re.findall(r"(?<!Reused)Exchange hashpartitioning", plan)) <= most, plan
    finally:
        for name in changed:
            spark.conf.unset(name)
