"""Streaming jobs: a source, the operators, and checkpointed sinks.

Each ``start_*`` function starts one Structured Streaming query and returns it; the
caller decides how long it runs (``availableNow`` for catch-up runs, a processing-time
trigger for a service). Checkpoints make every job resumable; every sink is either
Spark's exactly-once file sink or a per-batch partition that a retried batch replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.freshness import with_time_diff
from eventide.functions.values import usable_measure
from eventide.operators.topics import raw_records
from eventide.sources.logs import with_line_numbers
from eventide.sources.tables import KeyedTable
from eventide.streaming.sinks import batch_partition_writer, fan_out, print_sink, topic_sink
from eventide.streaming.timeouts import EVENT_TIME, with_event_time


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_topic_job(generated: DataFrame, topic: str, topic_path: str, print_path: str, checkpoint: str,
                    view: str = "generated", available_now: bool = False,
                    commit_interval: str = "10 seconds",
                    kafka_options: dict | None = None) -> StreamingQuery:
    """Name the stream as a view, select its ``json`` column in SQL, and send the same
    rows to a print sink and to a keyless topic as raw UTF-8 messages."""
    generated.createOrReplaceTempView(view)
    selected = generated.sparkSession.sql(f"SELECT seq, json FROM {view}")
    records = raw_records(selected, "json", topic, keep=("seq",))
    sink = fan_out({"print": print_sink(print_path),
                    "topic": topic_sink(topic, topic_path, kafka_options)})
    writer = records.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, commit_interval).start()


def start_keyed_upsert(generated: DataFrame, table: KeyedTable, key: str, order: str,
                       rejects_path: str, print_path: str, checkpoint: str,
                       available_now: bool = False,
                       commit_interval: str = "10 seconds") -> StreamingQuery:
    """Upsert a stream into a keyed table (last row per key wins) while printing it.

    Rows with a null key cannot be keyed and go to ``rejects_path`` instead. Outdated rows are
    removed from the table as it grows.
    """
    table.create()

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.where(F.col(key).isNotNull())
                     .select(key, F.col(order).alias(table.order)), batch_id)
        table.remove_outdated(batch_id)

    def reject(batch: DataFrame, batch_id: int) -> None:
        batch_partition_writer(rejects_path)(batch.where(F.col(key).isNull()), batch_id)

    sink = fan_out({"print": print_sink(print_path), "table": upsert, "rejects": reject})
    writer = generated.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, commit_interval).start()


def start_changelog_load(changes: DataFrame, table: KeyedTable, report_path: str, checkpoint: str,
                         available_now: bool = False, commit_interval: str = "10 seconds") -> StreamingQuery:
    """Load a stream of changes into a keyed table whose storage stays in proportion to its keys.

    A key's change with the largest order decides, even if it came in an earlier batch. Of each
    batch only the last change per key is stored, and outdated changes are removed as the table grows.
    ``report_path`` gets a row per batch: its ``last_commit`` and the table's sizes after it.
    """
    table.create()
    values = [c for c in changes.columns if c not in table.key]

    def load(batch: DataFrame, batch_id: int) -> None:
        last = batch.groupBy(*table.key).agg(F.max_by(F.struct(*values), table.order).alias("_last"))
        table.write_changes(last.select(*table.key, "_last.*"), batch_id)
        table.remove_outdated(batch_id)
        commit = batch.agg(F.max("commit_id")).first()[0]
        batch_partition_writer(report_path)(
            table.sizes().withColumn("last_commit", F.lit(commit).cast("long")), batch_id)

    writer = changes.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, commit_interval).start()


def start_append_load(generated: DataFrame, table: str, checkpoint: str,
                      available_now: bool = False,
                      commit_interval: str = "5 seconds") -> StreamingQuery:
    """Append a stream to a keyless table; event times are kept to milliseconds."""
    rows = generated.withColumn("event_time", F.date_trunc("millisecond", "event_time"))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, commit_interval).toTable(table)


def start_follow(changes: DataFrame, out_path: str, checkpoint: str,
                 available_now: bool = True, interval: str = "1 second",
                 as_of=None, with_freshness: bool = False) -> StreamingQuery:
    """Write a table follower's rows to ``out_path``; with ``with_freshness`` each row
    also gets ``time_diff``, whole seconds from its event time to reading time."""
    rows = with_time_diff(changes, as_of) if with_freshness else changes
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def start_line_scan(lines: DataFrame, out_path: str, checkpoint: str,
                    available_now: bool = True, poll: str = "5 seconds") -> StreamingQuery:
    """Write the lines of each new matching file, with line numbers, per batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch_partition_writer(out_path)(with_line_numbers(batch), batch_id)

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, poll).start()


def live_window_stats(readings: DataFrame, width_ms: int = 1000, delay_ms: int = 100) -> DataFrame:
    """Tumbling event-time windows per sensor under a watermark; each window is
    emitted once, when the watermark passes its end (append mode)."""
    ev = with_event_time(readings.where(F.col("timestamp").isNotNull()), delay_ms)
    m = usable_measure()
    stats = (ev.groupBy(F.window(EVENT_TIME, f"{width_ms} milliseconds").alias("w"), "id")
             .agg(F.count(F.lit(1)).alias("readings"), F.min(m).alias("min_measure"),
                  F.max(m).alias("max_measure"), F.avg(m).alias("avg_measure"),
                  F.max(F.col("id").isNotNull()).alias("_reading")))
    # Heartbeats (null id) are dropped after aggregating, so the filter cannot be
    # pushed below the watermark.
    return stats.where(F.col("_reading")).select(
        "id", F.col("w.start").alias("window_start"), "readings", "min_measure", "max_measure",
        "avg_measure")


def live_last_reading(readings: DataFrame, timeout_ms: int = 100) -> DataFrame:
    """Each sensor's last-arrived timed reading and the deadline it set, kept in the
    state store; use update output mode to receive each changed sensor's row."""
    last = (readings.where(F.col("timestamp").isNotNull() & F.col("id").isNotNull())
            .groupBy("id").agg(F.max_by(F.struct("seq", "timestamp", "measure"), "seq").alias("r")))
    return last.select("id", "r.seq", "r.timestamp", "r.measure",
                       (F.col("r.timestamp") + F.lit(timeout_ms)).alias("deadline"))


def live_tumbling_word_count(lines: DataFrame, width: str = "5 seconds",
                             time_col: str | None = None, delay: str = "0 seconds") -> DataFrame:
    """Word counts per tumbling window of ``time_col``, or of the processing time the
    lines are read when it is None; each window is emitted once it closes."""
    from eventide.operators.words import tokens

    t = lines.withColumn("_t", F.col(time_col) if time_col else F.current_timestamp())
    t = tokens(t.withWatermark("_t", delay), ("_t",))
    counts = t.groupBy(F.window("_t", width).alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "word", "count")
