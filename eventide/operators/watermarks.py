"""Watermarks and late data, replayed over an arrival-ordered table.

A live job advances its watermark to ``max(event time seen) - delay - 1`` as
readings arrive. Given the arrival order (``seq``) we can compute, for every reading,
the watermark it met on arrival: a running maximum over all earlier readings of any
key. That global running maximum is computed in ``seq`` buckets (a per-bucket maximum,
a prefix over the small bucket table, and a window inside each bucket), so it is
spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import (add_order_buckets, parallel_buckets, prefix_max_in_key,
                                        prefix_sum)

# Lateness buckets: name (the lower bound in ms) and the inclusive upper bound.
LATENESS_BUCKETS = [("on_time", 0), ("1", 100), ("101", 1000), ("1001", 10000),
                    ("10001", 60000), ("60001", None)]


def with_max_before(readings: DataFrame, out_col: str = "max_before", ts: str = "timestamp",
                    seq: str = "seq", bucket_col: str | None = None) -> DataFrame:
    """Add the largest non-null event time among readings with smaller ``seq``.

    ``bucket_col`` may name a ``seq`` bucket already added by
    :func:`eventide.operators.ordered.add_order_buckets`, to reuse its cut points.
    """
    return prefix_max_in_key(readings, [], [seq], ts, out_col, bucket_col=bucket_col)


def with_arrival_watermark(readings: DataFrame, delay: int, out_col: str = "watermark",
                           ts: str = "timestamp", seq: str = "seq",
                           bucket_col: str | None = None) -> DataFrame:
    """Add the watermark each reading met on arrival: the largest event time of
    earlier readings minus ``delay + 1``; null for the first reading."""
    out = with_max_before(readings, "_max_before", ts, seq, bucket_col)
    return out.withColumn(out_col, F.col("_max_before") - F.lit(delay + 1)).drop("_max_before")


def late_rows_flagged(readings: DataFrame, delay: int = 100) -> DataFrame:
    """Every reading with the watermark it met and whether it was late (its event
    time at or behind that watermark). Late readings are kept."""
    wm = with_arrival_watermark(readings, delay)
    is_late = (F.when(F.col("timestamp").isNull(), F.lit(None).cast("boolean"))
               .when(F.col("watermark").isNull(), F.lit(False))
               .otherwise(F.col("timestamp") <= F.col("watermark")))
    return wm.select("seq", "id", "timestamp", "watermark", is_late.alias("is_late"))


def watermark_advances(readings: DataFrame) -> DataFrame:
    """Readings that raise a zero-delay watermark: event time strictly above every
    earlier one. The new watermark is ``timestamp - 1``."""
    timed = readings.where(F.col("timestamp").isNotNull())
    out = with_max_before(timed)
    raised = F.col("max_before").isNull() | (F.col("timestamp") > F.col("max_before"))
    return out.where(raised).select("seq", "timestamp",
                                    (F.col("timestamp") - 1).alias("watermark"))


def with_lateness(readings: DataFrame) -> DataFrame:
    """Timed readings with ``lateness``: largest earlier event time minus their own
    (null for the first reading)."""
    timed = readings.where(F.col("timestamp").isNotNull())
    return with_max_before(timed).withColumn("lateness", F.col("max_before") - F.col("timestamp"))


def lateness_histogram(readings: DataFrame) -> DataFrame:
    """Readings per lateness bucket; all buckets appear, empty ones with 0."""
    late = with_lateness(readings).select(F.coalesce("lateness", F.lit(0)).alias("l"))
    bucket = F.lit("60001")
    for name, upper in reversed(LATENESS_BUCKETS[:-1]):
        bucket = F.when(F.col("l") <= upper, F.lit(name)).otherwise(bucket)
    counts = late.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("readings"))
    spark = readings.sparkSession
    names = spark.createDataFrame([(n, i) for i, (n, _) in enumerate(LATENESS_BUCKETS)],
                                  "bucket string, _order int")
    return (F.broadcast(names).join(counts, "bucket", "left")
            .select("bucket", F.coalesce("readings", F.lit(0)).cast("long").alias("readings")))


def min_watermark_delay(readings: DataFrame, max_late_share: float = 0.001) -> DataFrame:
    """The smallest delay ``d >= 0`` for which at most ``max_late_share`` of readings
    are late (lateness ``>= d + 1``), with that late count and the reading count.

    Works on the table of distinct positive lateness values and a running count
    from the largest down, so nothing input-sized is sorted in one task.
    """
    lat = with_lateness(readings).select("lateness")
    totals = lat.agg(F.count(F.lit(1)).alias("n"),
                     F.count(F.when(F.col("lateness") >= 1, 1)).alias("late")).first()
    n, late_total = totals["n"], totals["late"]
    allowed = int(max_late_share * n + 1e-9)
    spark = readings.sparkSession
    if late_total <= allowed:
        return spark.createDataFrame([(0, late_total, n)],
                                     "delay_ms bigint, late_rows bigint, readings bigint")
    values = (lat.where(F.col("lateness") >= 1).groupBy("lateness")
              .agg(F.count(F.lit(1)).alias("cnt")))
    # above = number of readings strictly later than this value.
    ranked = prefix_sum(values, ["lateness"], "cnt", "_ge", descending=True)
    ranked = ranked.withColumn("above", F.col("_ge") - F.col("cnt"))
    # The answer is the smallest lateness value v with at most `allowed` readings above
    # it; under delay v exactly those readings are late.
    return (ranked.where(F.col("above") <= allowed).orderBy("lateness").limit(1)
            .select(F.col("lateness").cast("long").alias("delay_ms"),
                    F.col("above").cast("long").alias("late_rows"),
                    F.lit(n).cast("long").alias("readings")))


def delay_sweep(readings: DataFrame, delays=(0, 100, 1000, 10000, 60000, 600000),
                timeout: int = 100) -> DataFrame:
    """For each watermark delay: readings that arrive late, markers the replay rule
    emits, and gap-rule markers it misses. One pass computes every delay."""
    from eventide.operators.ordered import neighbour_in_key
    from eventide.operators.timeouts import with_gap_flags

    gap = with_gap_flags(readings, timeout).select("seq", "gap_marked")
    timed = add_order_buckets(readings.where(F.col("timestamp").isNotNull()), "seq", "_seq_b",
                              min_buckets=parallel_buckets(readings))
    mb = with_max_before(timed, "mb", bucket_col="_seq_b")
    nxt = neighbour_in_key(mb, ["id"], ["seq"], ["mb"], "next", prefix="next_", bucket_col="_seq_b")
    nxt = nxt.join(gap, "seq")
    aggs = []
    for d in delays:
        wm = F.col("mb") - F.lit(d + 1)
        nwm = F.col("next_mb") - F.lit(d + 1)
        late = F.coalesce(F.col("timestamp") <= wm, F.lit(False))
        fires = (nwm >= F.col("timestamp") + F.lit(timeout)) & (wm.isNull() | (nwm > wm))
        marked = ~F.col("next_exists") | F.coalesce(fires, F.lit(False))
        aggs += [F.count(F.when(late, 1)).alias(f"late_{d}"),
                 F.count(F.when(marked, 1)).alias(f"replay_{d}"),
                 F.count(F.when(F.col("gap_marked") & ~marked, 1)).alias(f"missed_{d}")]
    wide = nxt.agg(*aggs)
    stack = ", ".join(f"{d}L, late_{d}, replay_{d}, missed_{d}" for d in delays)
    return wide.selectExpr(
        f"stack({len(delays)}, {stack}) as (delay_ms, late_rows, replay_markers, missed_markers)")
