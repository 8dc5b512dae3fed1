import random
from collections import defaultdict

import pytest

from eventide.operators.ordered import ROWS_PER_BUCKET_CONF
from eventide.operators.outages import concurrent_silences, sensors_at
from eventide.plans import sensors
from eventide.plans.oracles import oracle_sql
from tests.compare import assert_same_rows

SCHEMA = "seq long, id string, timestamp long, measure double"


def made_up_readings(n, seed):
    rng = random.Random(seed)
    times = [rng.choice([None, 0, 59_900, 60_000]) if rng.random() < 0.1 else rng.randint(1, 1900) * 100 + rng.choice([0, 1])
             for _ in range(n)]
    return [(i, rng.choice("aAbcd"), t, 1.0) for i, t in enumerate(times)]


def silent_at(rows):
    """For each millisecond the number of silent and of observed sensors, by the definition."""
    of = defaultdict(set)
    for _, key, t, _ in rows:
        if t:
            of[key].add(t)
    silent, seen = defaultdict(int), defaultdict(int)
    for times in of.values():
        for t in range(min(times), max(times) + 1):
            seen[t] += 1
            silent[t] += t not in times and not any(t - k in times for k in range(1, 100)) and t > min(times)
    return silent, seen


@pytest.mark.parametrize("rows_per_range", [1_000_000, 7])
def test_equals_counting_every_millisecond(spark, rows_per_range):
    rows = made_up_readings(90, 4)
    silent, seen = silent_at(rows)
    minutes = {t // 60_000 for _, _, t, _ in rows if t}
    want = set()
    for m in minutes:
        peak = max(silent[t] for t in range(m * 60_000, m * 60_000 + 60_000))
        want.add((m * 60, peak, next(t for t in range(m * 60_000, m * 60_000 + 60_000) if silent[t] == peak)))
    readings = spark.createDataFrame(rows, SCHEMA)
    asked = [(i, t) for i, t in enumerate([None, 0, 1, 99, 10_000, 60_000, 100_100, 10_000, 10 ** 7])]
    spark.conf.set(ROWS_PER_BUCKET_CONF, rows_per_range)
    try:
        got = {(int(r.window_start.timestamp()), r.peak_silent, r.peak_at) for r in concurrent_silences(readings).collect()}
        moments = sensors_at(spark.createDataFrame(asked, "k long, t long"), readings, "t").collect()
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)
    assert got == want
    assert sorted((r.k, r.observed_sensors, r.silent_sensors) for r in moments) == [
        (i, seen[t], silent[t]) for i, t in asked]


def test_no_readings(spark):
    assert concurrent_silences(spark.createDataFrame([(1, "a", None, 1.0), (2, "a", 0, 1.0)], SCHEMA)).collect() == []


def test_job_equals_sql(spark, sf001):
    assert_same_rows(sensors.concurrent_silences(spark, sf001), sf001, oracle_sql("concurrent_silences"))
