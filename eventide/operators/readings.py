"""Sensor-reading quality, statistics and state.

Everything here is a grouped aggregate (partially aggregated before the shuffle, so a
hot sensor costs no more than a cold one) or an ordered scan from
:mod:`eventide.operators.ordered`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import MS_PER_MINUTE, floor_ms, window_start_ts
from eventide.functions.values import usable_measure
from eventide.operators.ordered import bounded_partitions, neighbour_in_key, prefix_max_in_key
from eventide.operators.timeouts import TIMEOUT_MS, timed, with_gap_flags

READING_COLUMNS = ["seq", "id", "timestamp", "measure"]
# The epoch-ms origin for trend fits: 2026-03-02 08:00:00 UTC.
TREND_ORIGIN_MS = 1772438400000


def dedup_readings(readings: DataFrame) -> DataFrame:
    """Drop redelivered readings, keeping each reading's first arrival unchanged."""
    # min over the struct orders by seq first; the carried measure keeps its exact bits.
    first = (readings.groupBy("id", "timestamp", "measure")
             .agg(F.min(F.struct("seq", F.col("measure").alias("m"))).alias("f")))
    return first.select(F.col("f.seq").alias("seq"), "id", "timestamp",
                        F.col("f.m").alias("measure"))


def _with_first_arrivals(readings: DataFrame) -> DataFrame:
    """Add ``first_seq``, the smallest seq of the readings with the same id, timestamp and measure
    (may be null for a reading that came only once).

    Nearly all readings differ, so merging them before the shuffle saves nothing and would hold
    every reading of an input split in memory. Timed readings are dealt out into partitions of
    bounded size instead; a sensor's readings of one millisecond are few. Those without a set clock
    may repeat without end and are merged.
    """
    timed = F.coalesce(F.col("timestamp") != 0, F.lit(False))
    same = Window.partitionBy("id", "timestamp", "measure")
    dealt = (readings.where(timed).repartition(bounded_partitions(readings), "id", "timestamp")
             .withColumn("first_seq", F.min("seq").over(same)))
    untimed = readings.where(~timed)
    firsts = (untimed.groupBy(F.col("id").alias("f_id"), F.col("timestamp").alias("f_ts"),
                              F.col("measure").alias("f_m"))
              .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("_n"))
              .where("_n > 1").drop("_n"))
    # Null-safe equi-join on the reading's identity; a skewed group is split by AQE.
    cond = (F.col("id").eqNullSafe(F.col("f_id")) & F.col("timestamp").eqNullSafe(F.col("f_ts"))
            & F.col("measure").eqNullSafe(F.col("f_m")))
    return dealt.unionByName(untimed.join(firsts, cond, "left").drop("f_id", "f_ts", "f_m"))


def with_issues(readings: DataFrame) -> DataFrame:
    """Every reading with ``issues``, the (possibly empty) list of problems found.

    Issues: null_timestamp, zero_timestamp, null_measure, nan_measure, marker_value
    (a real ``-1.0`` that looks like a marker) and redelivered (an earlier reading
    has the same id, timestamp and measure).
    """
    m = F.col("measure")
    checks = [
        ("null_timestamp", F.col("timestamp").isNull()),
        ("zero_timestamp", F.col("timestamp") == 0),
        ("null_measure", m.isNull()),
        ("nan_measure", F.isnan(m)),
        ("marker_value", m == F.lit(-1.0)),
        ("redelivered", F.col("seq") > F.col("first_seq")),
    ]
    issues = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name))
                                       for name, c in checks]))
    return _with_first_arrivals(readings).select(*readings.columns, issues.alias("issues"))


def validate_readings(readings: DataFrame) -> DataFrame:
    """One row (seq, id, issue) per reading and issue found; clean readings give none."""
    return with_issues(readings).select("seq", "id", F.explode("issues").alias("issue"))


def hot_keys(readings: DataFrame, n: int = 10, key: str = "id") -> DataFrame:
    """The ``n`` keys with the most rows, their count and share of all rows."""
    counts = readings.groupBy(key).agg(F.count(F.lit(1)).alias("readings"))
    total = readings.agg(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("readings").desc(), F.col(key).asc()).limit(n)
    # The ranking window runs over at most n rows.
    rank = F.row_number().over(Window.orderBy(F.col("readings").desc(), F.col(key).asc()))
    return top.select(rank.cast("int").alias("rank"), key, "readings",
                      (F.col("readings") / total).alias("share"))


def window_stats(readings: DataFrame, width_ms: int = 1000) -> DataFrame:
    """Per sensor and tumbling event-time window: reading count and measure range."""
    m = usable_measure()
    return (timed(readings)
            .groupBy("id", window_start_ts("timestamp", width_ms).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.min(m).alias("min_measure"),
                 F.max(m).alias("max_measure"), F.avg(m).alias("avg_measure")))


def late_window_repairs(live: DataFrame, complete: DataFrame) -> DataFrame:
    """The complete figures of windows whose live result missed readings that came late.

    Both are results of :func:`window_stats`. ``live_readings`` is the live count, 0 for a
    window that has no live result. Windows equal in both give no row.
    """
    seen = live.select("id", "window_start", F.col("readings").alias("_live"))
    missed = F.coalesce("_live", F.lit(0))
    return (complete.join(seen, ["id", "window_start"], "left").where(F.col("readings") > missed)
            .select("id", "window_start", missed.cast("long").alias("live_readings"), "readings",
                    "min_measure", "max_measure", "avg_measure"))


def with_repairs(live: DataFrame, repairs: DataFrame) -> DataFrame:
    """The live windows with the repaired ones in their place."""
    kept = live.join(repairs, ["id", "window_start"], "left_anti")
    return kept.unionByName(repairs.drop("live_readings"))


def minute_summary(readings: DataFrame, timeout: int = TIMEOUT_MS) -> DataFrame:
    """Per UTC minute of event time: readings, distinct sensors and gap-rule markers
    whose marker time falls in the minute."""
    flagged = with_gap_flags(readings, timeout)
    minute = floor_ms("timestamp", MS_PER_MINUTE)
    marker_minute = floor_ms(F.col("timestamp") + F.lit(timeout), MS_PER_MINUTE)
    # Distinct sensors per minute: dedupe (minute, id) first, then count.
    per_sensor = (timed(readings).groupBy(minute.alias("m"), "id")
                  .agg(F.count(F.lit(1)).alias("n")))
    reading_side = per_sensor.groupBy("m").agg(F.sum("n").alias("readings"),
                                               F.count(F.lit(1)).alias("sensors"))
    marker_side = (flagged.where("gap_marked").groupBy(marker_minute.alias("m"))
                   .agg(F.count(F.lit(1)).alias("markers")))
    both = reading_side.join(marker_side, "m", "full")
    return both.select(F.timestamp_millis("m").alias("window_start"),
                       F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
                       F.coalesce("sensors", F.lit(0)).cast("long").alias("sensors"),
                       F.coalesce("markers", F.lit(0)).cast("long").alias("markers"))


def active_sensors_approx(readings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct sensors per UTC minute, from mergeable HLL sketches.

    The sketch keeps exact coupons while a minute has few sensors, so small counts
    come out exact; ``lg_config_k = 14`` gives about 0.8% relative error beyond that.
    """
    return (timed(readings)
            .groupBy(window_start_ts("timestamp", MS_PER_MINUTE).alias("window_start"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_config_k))
                 .cast("double").alias("approx_sensors")))


def measure_quantiles(readings: DataFrame, probs=(0.5, 0.9, 0.99),
                      accuracy: int = 10_000) -> DataFrame:
    """Per sensor: number of usable measures and approximate quantiles of them."""
    m = usable_measure()
    pct = F.percentile_approx(m, list(probs), accuracy)
    names = [f"p{int(round(p * 100))}" for p in probs]
    out = (readings.groupBy("id")
           .agg(F.count(m).alias("n"), pct.alias("_q")))
    return out.select("id", "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def trend_fit(readings: DataFrame, origin_ms: int = TREND_ORIGIN_MS) -> DataFrame:
    """Least-squares line ``measure = intercept + slope * seconds`` per sensor.

    Uses population covariance and variance, which Spark merges across partitions
    with numerically stable updates. Null when fewer than two points or no spread
    in time.
    """
    pts = readings.where(F.col("timestamp").isNotNull() & (F.col("timestamp") != 0)
                         & F.col("measure").isNotNull() & ~F.isnan("measure"))
    pts = pts.select("id", ((F.col("timestamp") - F.lit(origin_ms)) / F.lit(1000.0)).alias("x"),
                     F.col("measure").alias("y"))
    agg = pts.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"),
                                F.avg("y").alias("my"), F.var_pop("x").alias("vx"),
                                F.covar_pop("x", "y").alias("cxy"))
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.when(ok, F.col("cxy") / F.col("vx"))
    return agg.select("id", "n", F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
                      slope.alias("slope"))


def arrival_disorder(readings: DataFrame) -> DataFrame:
    """Per sensor: readings, how many arrived behind a newer reading of the same
    sensor, and the largest such lateness."""
    scanned = prefix_max_in_key(timed(readings), ["id"], ["seq"], "timestamp", "_newest")
    lateness = F.when(F.col("timestamp") < F.col("_newest"), F.col("_newest") - F.col("timestamp"))
    return (scanned.groupBy("id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(lateness).alias("out_of_order"),
                 F.coalesce(F.max(lateness), F.lit(0)).cast("long").alias("max_lateness_ms")))


def last_reading_per_key(readings: DataFrame, timeout: int = TIMEOUT_MS) -> DataFrame:
    """The state a deadline detector holds per sensor: its last-arrived timed reading
    and the deadline that reading set."""
    last = (timed(readings).groupBy("id")
            .agg(F.max_by(F.struct("seq", "timestamp", "measure"), "seq").alias("r")))
    return last.select("id", "r.seq", "r.timestamp", "r.measure",
                       (F.col("r.timestamp") + F.lit(timeout)).alias("deadline"))


def readings_as_changelog(readings: DataFrame) -> DataFrame:
    """Each sensor's latest reading as a keyed row, emitted as kind-tagged changes:
    ``+I`` for the first reading, then ``-U`` (previous values) and ``+U`` (new values)
    for every later one, both carrying the later reading's ``seq``."""
    prev = neighbour_in_key(timed(readings), ["id"], ["seq"], ["timestamp", "measure"],
                            "prev", prefix="prev_")
    rows = F.when(~F.col("prev_exists"), F.array(
        F.struct(F.lit("+I").alias("op"), F.col("timestamp").alias("t"), F.col("measure").alias("m"))
    )).otherwise(F.array(
        F.struct(F.lit("-U").alias("op"), F.col("prev_timestamp").alias("t"),
                 F.col("prev_measure").alias("m")),
        F.struct(F.lit("+U").alias("op"), F.col("timestamp").alias("t"), F.col("measure").alias("m"))))
    return prev.select("seq", "id", F.explode(rows).alias("c")).select(
        "seq", "c.op", "id", F.col("c.t").alias("timestamp"), F.col("c.m").alias("measure"))
