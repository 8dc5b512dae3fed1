"""How many sensors are silent at the same time.

A sensor is silent from ``timeout`` after a reading until just before its next one. It isn't
before its first or after its last reading, since nothing says whether it was there. Every silence
adds one sensor at its start and removes it at its end. A running sum over these moments gives the
number at any time, carried from one time range to the next so that no task sees the whole table.

Readings without an event time, or with 0 from a clock that was never set, are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import prefix_sum
from eventide.operators.timeouts import TIMEOUT_MS, silences

MINUTE_MS = 60_000


def dated(readings: DataFrame) -> DataFrame:
    """Readings whose sensor knew the time."""
    return readings.where(F.col("timestamp").isNotNull() & (F.col("timestamp") != 0))


def _steps(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """(at, step): by how much the number of open intervals changes at each moment."""
    both = F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("step")),
                   F.struct(F.col(end).alias("at"), F.lit(-1).alias("step")))
    return intervals.select(F.inline(both))


def closed_silences(readings: DataFrame, timeout: int = TIMEOUT_MS) -> DataFrame:
    """(id, silent_from, silent_until) for each silence that ended; the end isn't part of it."""
    ended = silences(dated(readings), timeout).where(F.col("end_ts").isNotNull())
    return ended.select("id", F.col("marker_ts").alias("silent_from"), F.col("end_ts").alias("silent_until"))


def concurrent_silences(readings: DataFrame, timeout: int = TIMEOUT_MS, width: int = MINUTE_MS) -> DataFrame:
    """Per window in which any sensor has a reading: the largest number of sensors silent at one
    millisecond, and the first such millisecond."""
    window = (F.floor(F.col("timestamp") / width) * width).alias("at")
    windows = dated(readings).select(window).distinct()
    # A window opens with the sensors that were silent already, so its start counts as a moment too.
    moments = (_steps(closed_silences(readings, timeout), "silent_from", "silent_until")
               .unionByName(windows.select("at", F.lit(0).alias("step"))).groupBy("at").agg(F.sum("step").alias("step")))
    silent = prefix_sum(moments, ["at"], "step", "silent")
    peaks = (silent.groupBy((F.floor(F.col("at") / width) * width).alias("window"))
             .agg(F.max(F.struct("silent", (-F.col("at")).alias("before"))).alias("peak")))
    return peaks.join(windows, peaks["window"] == windows["at"], "left_semi").select(
        F.timestamp_millis("window").alias("window_start"), F.col("peak.silent").cast("long").alias("peak_silent"),
        (-F.col("peak.before")).alias("peak_at"))


def sensors_at(moments: DataFrame, readings: DataFrame, at: str, timeout: int = TIMEOUT_MS) -> DataFrame:
    """Add ``observed_sensors`` and ``silent_sensors`` at each row's time ``at`` (epoch ms).

    A sensor is observed from its first to its last reading.
    """
    seen = dated(readings).groupBy("id").agg(F.min("timestamp").alias("first"), (F.max("timestamp") + 1).alias("gone"))
    changes = (_steps(seen, "first", "gone").select("at", F.col("step").alias("seen"), F.lit(0).alias("step"))
               .unionByName(_steps(closed_silences(readings, timeout), "silent_from", "silent_until")
                            .select("at", F.lit(0).alias("seen"), "step"))
               .unionByName(moments.select(F.col(at).alias("at"), F.lit(0).alias("seen"), F.lit(0).alias("step"))))
    totals = changes.where(F.col("at").isNotNull()).groupBy("at").agg(F.sum("seen").alias("seen"), F.sum("step").alias("step"))
    totals = prefix_sum(totals, ["at"], "seen", "observed_sensors")
    totals = prefix_sum(totals, ["at"], "step", "silent_sensors").select(
        F.col("at").alias("_at"), F.col("observed_sensors").cast("long"), F.col("silent_sensors").cast("long"))
    return moments.join(totals, moments[at] == totals["_at"], "left").drop("_at").fillna(
        0, ["observed_sensors", "silent_sensors"])
