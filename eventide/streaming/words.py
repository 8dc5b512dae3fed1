"""Streaming word counts over a watched log directory.

* :func:`word_totals` keeps per-word totals in Spark's state store (partial
  aggregation before the shuffle, checkpointed state, update output mode). The
  updates go to a batch-partitioned table; the current totals are each word's latest
  update (:func:`latest_totals`).
* :func:`start_numbered_lines` and :func:`start_running_word_count` emit, for every token, the count
  of its word so far. The first stores each new line once, with its number. The second keeps totals per
  word in Spark's state store. When these rise, it counts on from the totals before through the new
  lines, range by range, so that no word ends up in one task.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.ordered import BUCKET, order_splits, parallel_buckets, with_order_bucket
from eventide.operators.words import tokens
from eventide.sources.logs import with_line_numbers
from eventide.streaming.sinks import batch_partition_writer, read_batch_before

# A line's key: its batch, its file's rank in the batch, and its number in the file.
LINE_BITS, BATCH_SHIFT = 28, 44
LINES_PER_RANGE = 100_000
LINE_SCHEMA = "file_path string, file_time timestamp, line_no int, record string, line_key long, batch_id long"


def word_totals(lines: DataFrame) -> DataFrame:
    """Streaming per-word totals of already filtered lines (use update output mode)."""
    return tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def start_word_totals(lines: DataFrame, out_path: str, checkpoint: str,
                      available_now: bool = True, poll: str = "5 seconds"):
    """Run :func:`word_totals`, storing each batch's updated totals under ``out_path``."""
    writer = (word_totals(lines).writeStream.outputMode("update")
              .foreachBatch(batch_partition_writer(out_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=poll)
    return writer.start()


def latest_totals(spark: SparkSession, out_path: str) -> DataFrame:
    """Each word's latest total among the stored updates."""
    updates = spark.read.parquet(out_path)
    return (updates.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))
            .select("word", F.col("count").cast("long").alias("count")))


def ordered_lines(lines: DataFrame) -> DataFrame:
    """Number a batch's lines in arrival order: files by (file_time, file_path), then
    line number. Adds ``line_key``, increasing in that order."""
    # One row per file of the batch, whose paths Spark has listed already.
    files = lines.select("file_time", "file_path").distinct().withColumn(
        "_file_rank", F.row_number().over(Window.orderBy("file_time", "file_path")).cast("long"))
    out = with_line_numbers(lines).join(F.broadcast(files), ["file_time", "file_path"])
    return out.withColumn("line_key", F.shiftleft(F.col("_file_rank"), LINE_BITS)
                          + F.col("line_no")).drop("_file_rank")


def _stored_lines(spark: SparkSession, work_dir: str, batch_id: int | None = None) -> DataFrame | None:
    """The lines of one batch, or of all; None if there are none yet."""
    part = "" if batch_id is None else f"/batch_id={batch_id}"
    try:
        return spark.read.parquet(f"{work_dir}/lines{part}")
    except AnalysisException:
        return None


def start_numbered_lines(lines: DataFrame, work_dir: str, available_now: bool = True, poll: str = "5 seconds"):
    """Store each new line with its position in arrival order under ``work_dir/lines``."""
    spark, write = lines.sparkSession, batch_partition_writer(f"{work_dir}/lines")

    def process(batch: DataFrame, batch_id: int) -> None:
        # A stored batch is whole. It stays as it is if the stream tries it again, so that none of its
        # files is counted twice.
        if _stored_lines(spark, work_dir, batch_id) is None:
            write(ordered_lines(batch), batch_id)

    return _start(lines.writeStream.foreachBatch(process), f"{work_dir}/lines-checkpoint", available_now, poll)


def _start(writer, checkpoint: str, available_now: bool, poll: str):
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=poll)).start()


def _counted_on(lines: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per token of new lines with its word's count so far. ``totals`` has the ``total`` of each
    of their words after them.

    Lines are dealt out in ranges, and each range gets the count that its words start from.
    """
    splits = order_splits(lines, "line_key", LINES_PER_RANGE, 4 * parallel_buckets(lines))
    lines = with_order_bucket(lines, "line_key", splits)
    found = tokens(lines, (BUCKET,)).groupBy(BUCKET, "word").agg(F.count(F.lit(1)).alias("_n"))
    onwards = Window.partitionBy("word").orderBy(F.desc(BUCKET)).rowsBetween(Window.unboundedPreceding, 0)
    starts = found.withColumn("_onwards", F.sum("_n").over(onwards)).join(totals, "word").select(
        BUCKET, F.col("word").alias("record"), (F.col("total") - F.col("_onwards")).alias("_before"))
    # A start is a line of one word that comes before the others of its range.
    keep = ("file_path", "file_time", "line_no", "line_key", BUCKET, "_before")
    dealt = lines.unionByName(starts, allowMissingColumns=True).repartition(2 * (len(splits) + 1), BUCKET)
    so_far = Window.partitionBy(BUCKET, "word").orderBy(F.asc_nulls_first("line_key"), "pos").rowsBetween(
        Window.unboundedPreceding, 0)
    counted = tokens(dealt, keep, with_pos=True).withColumn("count", F.sum(F.coalesce("_before", F.lit(1))).over(so_far))
    return counted.where(F.col("line_key").isNotNull()).select(
        "file_path", "file_time", "line_no", F.col("pos").cast("int").alias("pos"), "word", "count")


def start_running_word_count(spark: SparkSession, work_dir: str, available_now: bool = True, poll: str = "5 seconds"):
    """Run the per-occurrence running word count over the stored lines; rows go to ``work_dir/out``."""
    write, totals_path = batch_partition_writer(f"{work_dir}/out"), f"{work_dir}/totals"
    lines = spark.readStream.schema(LINE_SCHEMA).parquet(f"{work_dir}/lines")
    totals = tokens(lines, ("batch_id",)).groupBy("word").agg(F.count(F.lit(1)).alias("total"), F.max("batch_id").alias("newest"))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch_partition_writer(totals_path)(batch.withColumnRenamed("newest", "lines_upto"), batch_id)
        now = spark.read.parquet(f"{totals_path}/batch_id={batch_id}")
        before = read_batch_before(spark, totals_path, batch_id)
        counted = -1 if before is None else before.agg(F.max("lines_upto")).first()[0]
        upto = now.agg(F.max("lines_upto")).first()[0]
        new = _stored_lines(spark, work_dir).where((F.col("batch_id") > counted) & (F.col("batch_id") <= upto))
        # Lines are in order within their batch, and batches follow each other.
        new = new.withColumn("line_key", F.shiftleft("batch_id", BATCH_SHIFT) + F.col("line_key"))
        write(_counted_on(new, now), batch_id)

    return _start(totals.writeStream.outputMode("update").foreachBatch(process), f"{work_dir}/checkpoint", available_now, poll)
