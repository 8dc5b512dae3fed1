"""Checkpointed incremental loads: a stream appended to a Parquet table exactly once.

The file sink commits each micro-batch to its own log; a batch that is attempted
again after a restart is recognised there and written only once, and the checkpoint
makes a restarted query continue where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def start_load(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True,
               trigger_interval: str = "5 seconds"):
    """Append ``stream`` to the Parquet folder ``path``."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=trigger_interval))
    return writer.start()


def increment(df: DataFrame, col: str = "value") -> DataFrame:
    """Add one to a long column in 64-bit arithmetic; the largest long raises an
    overflow error (ANSI mode) instead of wrapping; null stays null."""
    return df.withColumn(col, F.col(col) + F.lit(1).cast("long"))
