"""Inactivity detection: when does a sensor fall silent?

Readings are rows of (seq, id, timestamp, measure): ``seq`` is the arrival order
(unique), ``timestamp`` the event time in epoch milliseconds. A silence is a gap
after a reading longer than the timeout; its marker is a synthetic reading at
``timestamp + timeout`` with measure ``-1.0``.

Two rules decide which readings are followed by a silence:

* the **gap rule** judges each sensor's readings in event-time order (ties by
  ``seq``): a reading is marked if it is the last one or the next reading is more
  than ``timeout`` later. Arrival order does not matter.
* the **replay rule** reproduces a live detector that keeps one deadline per
  sensor, reset by each arriving reading, and fires it once a shared watermark
  (largest event time seen minus ``delay + 1``) reaches it. It depends on arrival
  order and on the watermark delay.

All work is DataFrame expressions; per-key ordering uses the bucketed scans of
:mod:`eventide.operators.ordered`, so a hot sensor is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.values import usable_measure
from eventide.operators.ordered import add_order_buckets, neighbour_in_key, parallel_buckets
from eventide.operators.watermarks import with_arrival_watermark

TIMEOUT_MS = 100
MARKER_MEASURE = -1.0
READING_COLUMNS = ["seq", "id", "timestamp", "measure"]


def timed(readings: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Readings that carry an event time; only these arm deadlines."""
    return readings.where(F.col(ts).isNotNull())


def with_gap_flags(readings: DataFrame, timeout: int = TIMEOUT_MS, key: str = "id",
                   ts: str = "timestamp", seq: str = "seq") -> DataFrame:
    """Timed readings with ``next_timestamp`` (same key, event-time order) and
    ``gap_marked``: no next reading, or the next is more than ``timeout`` later."""
    out = neighbour_in_key(timed(readings, ts), [key], [ts, seq], [ts], "next", prefix="next_")
    return out.withColumn(
        "gap_marked",
        F.col("next_timestamp").isNull() | ((F.col("next_timestamp") - F.col(ts)) > timeout))


def markers_from(flagged: DataFrame, flag: str | Column, timeout: int = TIMEOUT_MS,
                 marker_measure: float = MARKER_MEASURE) -> DataFrame:
    """Marker rows (seq, id, timestamp + timeout, marker measure, is_timeout) for the
    readings where ``flag`` holds."""
    cond = F.col(flag) if isinstance(flag, str) else flag
    return (flagged.where(cond)
            .select("seq", "id", (F.col("timestamp") + F.lit(timeout)).alias("timestamp"),
                    F.lit(marker_measure).cast("double").alias("measure"),
                    F.lit(True).alias("is_timeout")))


def with_markers(readings: DataFrame, markers: DataFrame) -> DataFrame:
    """Every reading unchanged (``is_timeout`` false) followed by the markers."""
    passed = readings.select(*READING_COLUMNS, F.lit(False).alias("is_timeout"))
    return passed.unionByName(markers)


def inactivity_timeout(readings: DataFrame, timeout: int = TIMEOUT_MS,
                       marker_measure: float = MARKER_MEASURE) -> DataFrame:
    """Every reading plus one marker per silence longer than ``timeout`` (gap rule).

    Readings without a timestamp pass through and get no marker. Ids compare byte
    for byte; redelivered copies are readings too.
    """
    flagged = with_gap_flags(readings, timeout)
    return with_markers(readings, markers_from(flagged, "gap_marked", timeout, marker_measure))


def with_replay_flags(readings: DataFrame, delay: int, timeout: int = TIMEOUT_MS,
                      advance_every: int | None = None) -> DataFrame:
    """Timed readings with ``replay_marked`` under the replay rule.

    ``W(r)`` is the largest timestamp among readings with smaller ``seq``, minus
    ``delay + 1``. A reading ``r`` whose next reading of the same id by ``seq`` is
    ``n`` is marked if ``W(n) >= r.timestamp + timeout`` and ``W(n) > W(r)`` (or
    ``W(r)`` is null); the last reading of each id is always marked (the end of
    input fires every remaining deadline).

    With ``advance_every`` the watermark is raised periodically, as by a clock: only at
    the end of each stretch of that many ``seq`` values, not after every reading.
    """
    # One set of seq buckets serves both the global watermark and the per-key scan.
    t = add_order_buckets(timed(readings), "seq", "_seq_b", min_buckets=parallel_buckets(readings))
    wm = with_arrival_watermark(t, delay=delay, out_col="wm", bucket_col="_seq_b")
    if advance_every:
        stretch = Window.partitionBy(F.floor(F.col("seq") / advance_every)).orderBy("seq")
        wm = wm.withColumn("wm", F.first("wm").over(stretch))
    nxt = neighbour_in_key(wm, ["id"], ["seq"], ["wm"], "next", prefix="next_", bucket_col="_seq_b")
    deadline = F.col("timestamp") + F.lit(timeout)
    fires = ((F.col("next_wm") >= deadline)
             & (F.col("wm").isNull() | (F.col("next_wm") > F.col("wm"))))
    return (nxt.withColumn("replay_marked", ~F.col("next_exists") | F.coalesce(fires, F.lit(False)))
            .drop("_seq_b"))


def replay_timeout(readings: DataFrame, delay: int, timeout: int = TIMEOUT_MS,
                   marker_measure: float = MARKER_MEASURE,
                   advance_every: int | None = None) -> DataFrame:
    """Every reading plus the markers a live per-sensor deadline detector emits when
    the watermark trails the largest event time by ``delay`` ms, raised after every
    reading or once per ``advance_every`` arrival positions."""
    flagged = with_replay_flags(readings, delay, timeout, advance_every)
    return with_markers(readings, markers_from(flagged, "replay_marked", timeout, marker_measure))


def silences(readings: DataFrame, timeout: int = TIMEOUT_MS) -> DataFrame:
    """One row per silence: the gap after a reading longer than ``timeout``, or the
    open silence after a sensor's last reading."""
    flagged = with_gap_flags(readings, timeout).where("gap_marked")
    return flagged.select(
        "id", F.col("timestamp").alias("start_ts"), F.col("next_timestamp").alias("end_ts"),
        (F.col("next_timestamp") - F.col("timestamp")).alias("silence_ms"),
        (F.col("timestamp") + F.lit(timeout)).alias("marker_ts"))


def activity_sessions(readings: DataFrame, gap: int = TIMEOUT_MS) -> DataFrame:
    """Bursts per sensor: readings at most ``gap`` ms apart share a session.

    Each time range of a sensor is cut into sessions and summed up on its own. Only a range's
    first and last session can go on in another range, so only those are put together over
    the whole sensor.
    """
    t = add_order_buckets(timed(readings), "timestamp", "_ts_b")
    w = Window.partitionBy("id", "_ts_b").orderBy("timestamp", "seq")
    start = F.when(_starts_session(F.lag("timestamp").over(w), F.col("timestamp"), gap), F.col("timestamp"))
    m = usable_measure()
    parts = (t.withColumn("_start", start)
             .withColumn("session_start", F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("id", "_ts_b", "session_start")
             .agg(F.max("timestamp").alias("session_end"), F.count(F.lit(1)).alias("readings"),
                  F.min(m).alias("min_measure"), F.max(m).alias("max_measure"),
                  F.sum(m).alias("_sum"), F.count(m).alias("_measures")))
    w = Window.partitionBy("id", "_ts_b").orderBy("session_start")
    parts = parts.withColumn("_end_of_range", F.lag(F.lit(1)).over(w).isNull() | F.lead(F.lit(1)).over(w).isNull())
    w = Window.partitionBy("id").orderBy("session_start")
    start = F.when(_starts_session(F.lag("session_end").over(w), F.col("session_start"), gap), F.col("session_start"))
    joined = (parts.where("_end_of_range").withColumn("_start", start)
              .withColumn("session_start", F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("id", "session_start")
              .agg(F.max("session_end").alias("session_end"), F.sum("readings").alias("readings"),
                   F.min("min_measure").alias("min_measure"), F.max("max_measure").alias("max_measure"),
                   F.sum("_sum").alias("_sum"), F.sum("_measures").alias("_measures")))
    both = parts.where("not _end_of_range").select(joined.columns).unionByName(joined)
    return both.select("id", "session_start", "session_end", "readings", "min_measure", "max_measure",
                       F.try_divide("_sum", "_measures").alias("avg_measure"))


def _starts_session(before: Column, now: Column, gap: int) -> Column:
    return before.isNull() | (now - before > gap)


def silence_summary(readings: DataFrame, timeout: int = TIMEOUT_MS) -> DataFrame:
    """Per sensor: readings, silences (gap-rule marks) and the longest and total
    length of closed silences."""
    flagged = with_gap_flags(readings, timeout)
    closed_gap = F.when(F.col("gap_marked") & F.col("next_timestamp").isNotNull(),
                        F.col("next_timestamp") - F.col("timestamp"))
    return (flagged.groupBy("id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col("gap_marked"), 1)).alias("silences"),
                 F.max(closed_gap).alias("longest_gap_ms"),
                 F.sum(closed_gap).alias("total_gap_ms")))


def uptime(readings: DataFrame, alive_ms: int = TIMEOUT_MS) -> DataFrame:
    """Per sensor: share of its observed span covered by the union of the intervals
    ``[t, t + alive_ms)`` over its reading timestamps."""
    flagged = neighbour_in_key(timed(readings), ["id"], ["timestamp", "seq"], ["timestamp"],
                               "next", prefix="next_")
    # Each reading covers up to the next one, at most alive_ms; the last covers alive_ms.
    cover = F.least(F.coalesce(F.col("next_timestamp") - F.col("timestamp"), F.lit(alive_ms)),
                    F.lit(alive_ms))
    agg = (flagged.groupBy("id")
           .agg(F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
                F.sum(cover).alias("active_ms")))
    return agg.withColumn(
        "uptime", F.col("active_ms") / (F.col("last_ts") + F.lit(alive_ms) - F.col("first_ts")))


def gap_quantile(readings: DataFrame, q: float = 0.99, accuracy: int = 10_000) -> DataFrame:
    """Per sensor: number of gaps between consecutive readings (event-time order) and
    an approximate ``q`` quantile of them -- a data-driven timeout."""
    flagged = neighbour_in_key(timed(readings), ["id"], ["timestamp", "seq"], ["timestamp"],
                               "next", prefix="next_")
    gaps = flagged.where(F.col("next_exists")).select(
        "id", (F.col("next_timestamp") - F.col("timestamp")).alias("gap"))
    return (gaps.groupBy("id")
            .agg(F.count(F.lit(1)).alias("gaps"),
                 F.percentile_approx("gap", q, accuracy).cast("double").alias("p99_gap_ms")))
