"""A live silence detector that keeps one deadline per sensor, with Spark's timers.

Every reading sets its sensor's deadline anew. A marker is due once a watermark, which every
reading raises, passes the deadline first. The detector is two streaming queries:

* :func:`start_readings` passes the readings on and settles what a micro-batch can settle by
  itself: whether the watermark passed a deadline before the sensor's next reading of that batch.
  This is a plan over ranges of the arrival order, so a busy sensor is spread over many tasks. Of
  each sensor only its first and last reading of the batch go on to the second query.
* :func:`start_deadlines` keeps every sensor's last reading in Spark's state store and sets an
  event-time timer for its deadline. The marker is written when the timer fires, or when the
  sensor's next reading finds that the watermark had passed.

Both write to one table, and the result does not depend on how the input is cut into batches.
Readings must arrive in ``seq`` order. A retried batch replaces its own partition, and the second
query skips readings that it has seen, so no marker is written twice. :func:`end_of_input` lets
the remaining timers fire. :func:`remembered` reads what the detector holds of each sensor.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from eventide.operators.ordered import add_order_buckets, neighbour_in_key, parallel_buckets
from eventide.operators.timeouts import MARKER_MEASURE, READING_COLUMNS, TIMEOUT_MS
from eventide.operators.watermarks import with_max_before
from eventide.session import rocksdb_state
from eventide.streaming.sinks import batch_partition_writer, read_batch_before

ENDS_SCHEMA = ("seq long, id string, timestamp long, measure double, met long, top long, "
               "is_first boolean, is_last boolean, batch_id long")
MARKER_SCHEMA = "seq long, id string, timestamp long, measure double, is_timeout boolean"
STATE = "last_reading"
END_OF_TIME = 7_258_118_400_000  # 2200-01-01


def _marker(seq, id, timestamp):
    return F.struct(seq.alias("seq"), id.alias("id"), timestamp.alias("timestamp"),
                    F.lit(MARKER_MEASURE).alias("measure"), F.lit(True).alias("is_timeout"))


def clock_tick(arrived: str | Column | None = None, every_ms: int = 100) -> Column:
    """The stretch of the clock in which a reading arrived, by its arrival time or else by now."""
    at = F.current_timestamp() if arrived is None else arrived
    return F.floor(F.unix_millis(at) / every_ms)


def settle_batch(batch: DataFrame, top: int | None, delay_ms: int, timeout_ms: int = TIMEOUT_MS,
                 tick: Column | None = None) -> DataFrame:
    """The timed readings of one micro-batch with what is known of them.

    ``top`` is the largest event time of earlier batches. Adds ``met``, the watermark each reading met;
    ``top``, the largest event time up to and with it; ``raised``, whether it raised the watermark;
    ``is_first``, whether it is its sensor's first of the batch; and ``marker``, the marker of the
    sensor's previous reading if that one's deadline had passed.

    With ``tick`` the watermark rises by the clock: the readings of a tick all meet what it was when
    the tick began. A new batch begins a new tick.
    """
    timed = batch.where(F.col("timestamp").isNotNull() & F.col("id").isNotNull()).select(
        *READING_COLUMNS, F.lit(None).alias("_tick") if tick is None else tick.alias("_tick"))
    timed = add_order_buckets(timed, "seq", "_range", min_buckets=parallel_buckets(batch))
    timed = with_max_before(timed, "_before", bucket_col="_range")
    before = F.greatest("_before", F.lit(top).cast("long"))
    timed = timed.withColumn("_before", before)
    risen = F.col("_before")
    if tick is not None:
        risen = F.first("_before").over(Window.partitionBy("_tick").orderBy("seq"))
    timed = (timed.withColumn("met", risen - F.lit(delay_ms + 1))
             .withColumn("top", F.greatest("_before", "timestamp"))
             .withColumn("raised", F.col("_before").isNull() | (F.col("timestamp") > F.col("_before"))))
    known = neighbour_in_key(timed, ["id"], ["seq"], ["seq", "timestamp", "met"], "prev", prefix="prev_",
                             bucket_col="_range")
    passed = _passed(F.col("met"), F.col("prev_timestamp") + timeout_ms, F.col("prev_met"))
    return known.select(*READING_COLUMNS, "met", "top", "raised", (~F.col("prev_exists")).alias("is_first"),
                        F.when(passed, _marker(F.col("prev_seq"), F.col("id"), F.col("prev_timestamp") + timeout_ms)
                               ).alias("marker"))


def _passed(watermark, deadline, met):
    """Whether a watermark fires a deadline set by a reading that met the watermark ``met``."""
    return (watermark >= deadline) & (met.isNull() | (watermark > met))


def start_readings(readings: DataFrame, work_dir: str, delay_ms: int, timeout_ms: int = TIMEOUT_MS,
                   available_now: bool = True, interval: str = "1 second", trace: bool = False,
                   tick: Column | None = None) -> StreamingQuery:
    """Pass readings on to ``work_dir/out`` with the markers that their own batch settles.

    Every reading raises the watermark, or with ``tick`` (see :func:`clock_tick`) the clock does.
    With ``trace`` the readings that raised the watermark are written to ``work_dir/trace``.
    """
    spark = readings.sparkSession
    ends_path = f"{work_dir}/ends"

    def process(batch: DataFrame, batch_id: int) -> None:
        before = read_batch_before(spark, ends_path, batch_id)
        top = None if before is None else before.agg(F.max("top")).first()[0]
        known = settle_batch(batch, top, delay_ms, timeout_ms, tick).persist()
        try:
            passed_on = batch.where(F.col("id").isNotNull()).select(*READING_COLUMNS, F.lit(False).alias("is_timeout"))
            markers = known.where(F.col("marker").isNotNull()).select("marker.*")
            batch_partition_writer(f"{work_dir}/out")(passed_on.unionByName(markers), batch_id)
            if trace:
                raised = known.where("raised").select("seq", "timestamp", (F.col("timestamp") - 1).alias("watermark"))
                batch_partition_writer(f"{work_dir}/trace")(raised, batch_id)
            columns = [*READING_COLUMNS, "met", "top"]
            last = known.groupBy("id").agg(F.max(F.struct("seq", *[c for c in columns if c not in ("seq", "id")])).alias("r"))
            ends = (last.select("id", "r.*", F.lit(False).alias("is_first"), F.lit(True).alias("is_last"))
                    .unionByName(known.where("is_first").select(*columns, "is_first", F.lit(False).alias("is_last"))))
            batch_partition_writer(ends_path)(ends, batch_id)
        finally:
            known.unpersist()

    return _start(readings.writeStream.foreachBatch(process), f"{work_dir}/readings-checkpoint", available_now, interval)


def _start(writer, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


class Deadlines(StatefulProcessor):
    """Holds a sensor's last reading and the timer of its deadline.

    Fires when the watermark reaches the deadline and has risen since the reading came.
    """

    def __init__(self, timeout_ms: int):
        self.timeout_ms = timeout_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.last = handle.getValueState(STATE, "seq long, timestamp long, measure double, met long, fired boolean")

    def _due(self, timestamp: int, met: int | None) -> int:
        deadline = timestamp + self.timeout_ms
        return deadline if met is None else max(deadline, met + 1)

    def _marker(self, id: str, seq: int, timestamp: int) -> Row:
        return Row(seq=seq, id=id, timestamp=timestamp + self.timeout_ms, measure=MARKER_MEASURE, is_timeout=True)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if key[0] is None:  # only moves event time on
            return
        last = self.last.get()
        timer = None if last is None or last[4] else self._due(last[1], last[3])
        # A sensor's first reading of a batch comes before its last one, which may be the same.
        for r in sorted(rows, key=lambda r: (r.seq, r.is_last)):
            if last is not None and r.seq <= last[0]:
                continue
            if r.is_first and last is not None and not last[4] and r.met is not None and r.met >= self._due(last[1], last[3]):
                yield self._marker(key[0], last[0], last[1])
                last = (*last[:4], True)
            if r.is_last:
                last = (r.seq, r.timestamp, r.measure, r.met, False)
        if last is None:
            return
        self.last.update(last)
        due = None if last[4] else self._due(last[1], last[3])
        if timer != due:
            if timer is not None:
                self.handle.deleteTimer(timer)
            if due is not None:
                self.handle.registerTimer(due)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        last = self.last.get()
        if last is not None and not last[4]:
            self.last.update((*last[:4], True))
            yield self._marker(key[0], last[0], last[1])

    def close(self) -> None:
        pass


def start_deadlines(spark: SparkSession, work_dir: str, delay_ms: int, timeout_ms: int = TIMEOUT_MS,
                    available_now: bool = True, interval: str = "1 second") -> StreamingQuery:
    """Write the markers of deadlines that pass between a sensor's batches to ``work_dir/out``."""
    ends = spark.readStream.schema(ENDS_SCHEMA).parquet(f"{work_dir}/ends")
    # The largest event time so far never lies behind the watermark, so no reading counts as late.
    clock = F.timestamp_millis(F.greatest("top", F.lit(1)))
    markers = (ends.withColumn("clock", clock).withWatermark("clock", f"{delay_ms + 1} milliseconds").groupBy("id")
               .transformWithState(Deadlines(timeout_ms), MARKER_SCHEMA, "append", "eventTime"))
    write = batch_partition_writer(f"{work_dir}/out")
    # Partitions from -1 down, beside those of the readings.
    writer = markers.writeStream.foreachBatch(lambda batch, batch_id: write(batch, -1 - batch_id))
    with rocksdb_state(spark):
        return _start(writer, f"{work_dir}/deadlines-checkpoint", available_now, interval)


def end_of_input(spark: SparkSession, work_dir: str, run) -> DataFrame:
    """Let all remaining deadlines pass and return all readings and markers.

    ``run`` runs :func:`start_deadlines` until it has caught up. The watermark rises after the batch
    that brings the end of time, and the next batch fires the timers.
    """
    for i in range(2):
        end = spark.createDataFrame([(END_OF_TIME,)], "top long")
        missing = [F.lit(None).cast(t).alias(c) for c, t in (f.split(" ") for f in ENDS_SCHEMA.split(", "))
                   if c not in ("top", "batch_id")]
        batch_partition_writer(f"{work_dir}/ends")(end.select("top", *missing), 2 ** 62 + i)
        run()
    return spark.read.schema(f"{MARKER_SCHEMA}, batch_id long").parquet(f"{work_dir}/out").drop("batch_id")


def remembered(spark: SparkSession, work_dir: str, delay_ms: int, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """What a stopped detector holds of each sensor, read from its state store: the last reading, its
    deadline, and ``is_pending``, whether the marker of that deadline is still to come."""
    state = (spark.read.format("statestore").option("stateVarName", STATE)
             .load(f"{work_dir}/deadlines-checkpoint").select("key.id", "value.*"))
    top = spark.read.schema(ENDS_SCHEMA).parquet(f"{work_dir}/ends").agg(F.max("top").alias("top"))
    deadline = F.col("timestamp") + timeout_ms
    passed = _passed(F.col("top") - F.lit(delay_ms + 1), deadline, F.col("met"))
    return state.join(F.broadcast(top)).select("id", "seq", "timestamp", "measure", deadline.alias("deadline"),
                                               (~passed).alias("is_pending"))
