"""Random rows as a streaming source at a set rate.

Row ``row_no`` is due ``row_no / rows_per_second`` seconds after the start, and no row comes before it
is due. The source's position is a row number, which the stream's checkpoint keeps, so a restarted
stream goes on with the next row. Values follow from seed and row number alone.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from eventide.sources.synthetic import DEFAULT_TEXT_LENGTH, value_for

TASK_ROWS = 1_000_000
BATCH_ROWS = 10_000


class RowRange(InputPartition):
    def __init__(self, start: int, end: int):
        self.start, self.end = start, end


class NumberReader(DataSourceStreamReader):
    """Row numbers that are due by now. ``now`` (epoch ms) sets the clock."""

    def __init__(self, options: dict[str, str]):
        self.rate = float(options.get("rowspersecond", 1))
        self.start_ms = int(options["start"])
        self.rows = int(options["rows"]) if "rows" in options else None
        self.now = int(options["now"]) if "now" in options else None

    def initialOffset(self) -> dict:
        return {"row_no": 0}

    def latestOffset(self) -> dict:
        now = time.time() * 1000 if self.now is None else self.now
        due = max(0, int((now - self.start_ms) * self.rate // 1000) + 1) if now >= self.start_ms else 0
        return {"row_no": due if self.rows is None else min(due, self.rows)}

    def partitions(self, start: dict, end: dict) -> list[RowRange]:
        first, last = start["row_no"], end["row_no"]
        return [RowRange(i, min(i + TASK_ROWS, last)) for i in range(first, last, TASK_ROWS)]

    def read(self, partition: RowRange) -> Iterator[pa.RecordBatch]:
        for i in range(partition.start, partition.end, BATCH_ROWS):
            numbers = pa.array(range(i, min(i + BATCH_ROWS, partition.end)), pa.int64())
            yield pa.RecordBatch.from_arrays([numbers], ["row_no"])


class Numbers(DataSource):
    """``spark.readStream.format("row_numbers")`` with the options ``start`` (epoch ms),
    ``rowsPerSecond``, ``rows`` (never ends without) and ``now``."""

    @classmethod
    def name(cls) -> str:
        return "row_numbers"

    def schema(self) -> str:
        return "row_no long"

    def streamReader(self, schema: T.StructType) -> DataSourceStreamReader:
        return NumberReader({k.lower(): v for k, v in self.options.items()})


def generated_rows(spark: SparkSession, schema: T.StructType, start_ms: int, rows_per_second: float = 1,
                   rows: int | None = None, seed: int = 0, now_ms: int | None = None,
                   text_length: int = DEFAULT_TEXT_LENGTH) -> DataFrame:
    """A stream of ``row_no``, ``due_at`` and seeded values of ``schema``, ``rows`` in all if given."""
    spark.dataSource.register(Numbers)
    reader = (spark.readStream.format("row_numbers").option("start", start_ms).option("rowsPerSecond", rows_per_second))
    for name, value in (("rows", rows), ("now", now_ms)):
        if value is not None:
            reader = reader.option(name, value)
    due = F.timestamp_millis((F.lit(start_ms) + F.col("row_no") * F.lit(1000) / F.lit(rows_per_second)).cast("long"))
    values = [value_for(f, seed, F.col("row_no"), text_length, (start_ms, start_ms + 1)) for f in schema.fields]
    return reader.load().select("row_no", due.alias("due_at"), *values)


def stop_after(query: StreamingQuery, rows: int, poll_seconds: float = 0.2) -> None:
    """Let a stream of generated rows run until it has written ``rows`` rows, then stop it."""
    while query.isActive:
        last = query.lastProgress
        if last and '"row_no":{}'.format(rows) in str(last["sources"][0]["endOffset"]).replace("'", '"').replace(" ", ""):
            query.processAllAvailable()
            query.stop()
        time.sleep(poll_seconds)
    if query.exception() is not None:
        raise query.exception()
