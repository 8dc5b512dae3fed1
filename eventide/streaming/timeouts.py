"""Live silence markers by the gap rule, over a stream of sensor readings.

Readings pass through a stateless branch. Markers come from ``session_window(event_time, timeout)``,
whose sessions close when the watermark passes ``last reading + timeout``. They do not depend on how
the input is cut into micro-batches.

A row whose ``id`` is null is a heartbeat: it advances event time and is never
emitted. To end a bounded input, send a heartbeat with a far-future timestamp and
then one more micro-batch (a second heartbeat): the watermark the first one raises
is applied in the next batch, which closes every remaining session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.timeouts import MARKER_MEASURE, READING_COLUMNS, TIMEOUT_MS

EVENT_TIME = "event_time"


def with_event_time(readings: DataFrame, delay_ms: int) -> DataFrame:
    """Event time from epoch ms, with a watermark ``delay_ms`` behind the largest seen."""
    ev = readings.withColumn(EVENT_TIME, F.timestamp_millis("timestamp"))
    return ev.withWatermark(EVENT_TIME, f"{delay_ms} milliseconds")


def _passthrough(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("id").isNotNull()).select(
        *READING_COLUMNS, F.lit(False).alias("is_timeout"))


def live_inactivity_timeout(readings: DataFrame, timeout_ms: int = TIMEOUT_MS,
                            delay_ms: int = 600_000,
                            marker_measure: float = MARKER_MEASURE) -> DataFrame:
    """Streaming readings plus gap-rule markers, each emitted once its deadline is
    behind the watermark. Readings too late for the watermark still pass through;
    only their markers may differ from the batch gap rule.

    The pass-through branch carries no watermark of its own, and heartbeats are
    dropped only after aggregating (by an aggregated flag), so no filter on ``id`` can
    be pushed below the watermark and hide a heartbeat from it.
    """
    ev = with_event_time(readings.where(F.col("timestamp").isNotNull()), delay_ms)
    sessions = (ev.groupBy(F.session_window(EVENT_TIME, f"{timeout_ms} milliseconds").alias("s"), "id")
                .agg(F.max(F.struct("timestamp", "seq")).alias("last"),
                     F.max(F.col("id").isNotNull()).alias("_reading")))
    markers = sessions.where(F.col("_reading")).select(
        F.col("last.seq").alias("seq"), "id",
        (F.col("last.timestamp") + F.lit(timeout_ms)).alias("timestamp"),
        F.lit(marker_measure).cast("double").alias("measure"), F.lit(True).alias("is_timeout"))
    return _passthrough(readings).unionByName(markers)
