"""Micro-batch sinks: fan-out to several sinks and idempotent batch writes.

``foreachBatch`` may run a batch again after a failure. Every writer here stores a
batch under its own ``batch_id`` partition and overwrites only that partition, so a
retried batch replaces its earlier output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BatchSink = Callable[[DataFrame, int], None]


def fan_out(sinks: Mapping[str, BatchSink]) -> BatchSink:
    """One ``foreachBatch`` function that sends the same rows to every sink.

    The batch is persisted once so every sink sees identical rows and the source is
    read once.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for sink in sinks.values():
                sink(batch, batch_id)
        finally:
            batch.unpersist()
    return run


def print_sink(path: str, preview_rows: int = 0) -> BatchSink:
    """Print every row of each batch as a line of JSON text under ``path``.

    Tasks write their lines in parallel, so nothing passes through the driver.
    ``preview_rows`` also shows that many rows on the console.
    """
    write = batch_partition_writer(path, "text")

    def run(batch: DataFrame, batch_id: int) -> None:
        row = F.to_json(F.struct(*batch.columns), {"ignoreNullFields": "false"})
        write(batch.select(row.alias("value")), batch_id)
        if preview_rows:
            print(f"-- batch {batch_id}")
            batch.show(preview_rows)
    return run


def batch_partition_writer(path: str, fmt: str = "parquet") -> BatchSink:
    """Write each batch to ``path/batch_id=N``, replacing that partition on retry."""
    def run(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").format(fmt).save(path))
    return run


def last_record_per_key(records: DataFrame, order: str) -> DataFrame:
    """Keep each key's last record of a batch (keyless records all stay). Kafka writes
    from many tasks in no fixed order, so only one record per key keeps a compacted
    topic's final value right."""
    keyed = records.where(F.col("key").isNotNull())
    last = keyed.groupBy("key").agg(F.max_by(F.col("value"), F.col(order)).alias("value"))
    return last.unionByName(records.where(F.col("key").isNull()).select("key", "value"))


def topic_sink(topic: str, path: str | None = None,
               kafka_options: Mapping[str, str] | None = None,
               order: str | None = None) -> BatchSink:
    """Publish (key, value) records to a topic.

    With ``kafka_options`` (``kafka.bootstrap.servers`` and so on) the records go to
    Kafka, reduced to each key's last record of the batch by ``order`` when given;
    otherwise every record is stored in a Parquet record log at ``path``, one
    partition per batch.
    """
    if kafka_options:
        def to_kafka(batch: DataFrame, batch_id: int) -> None:
            records = last_record_per_key(batch, order) if order else batch.select("key", "value")
            (records.write.format("kafka").options(**kafka_options)
             .option("topic", topic).save())
        return to_kafka
    if path is None:
        raise ValueError("a topic sink needs kafka_options or a path")
    return batch_partition_writer(path)


def read_batch_before(spark, path: str, batch_id: int | None) -> DataFrame | None:
    """What a :func:`batch_partition_writer` stored for the latest batch before
    ``batch_id`` (any batch if None), without its ``batch_id``; None if nothing.

    The previous batch's partition is read directly, so the cost does not grow with
    the number of stored batches; only when it is missing are the partitions listed.
    """
    if batch_id is not None and batch_id > 0:
        try:
            return spark.read.parquet(f"{path}/batch_id={batch_id - 1}")
        except AnalysisException:
            pass
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:
        return None
    ids = stored.select("batch_id")
    if batch_id is not None:
        ids = ids.where(F.col("batch_id") < batch_id)
    last = ids.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    return stored.where(F.col("batch_id") == last).drop("batch_id")
