"""Seeded random rows for a declared or copied schema.

Every value is a hash of (seed, column, row number), so the same seed gives the same
rows however many tasks produce them, and rows are generated in parallel from
``spark.range`` (bulk) or the ``rate`` source (a stream at a set rate).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default event-time range: 2026-03-02 08:00:00 to 10:00:00 UTC, in epoch ms.
DEFAULT_TIME_RANGE_MS = (1772438400000, 1772445600000)
DEFAULT_TEXT_LENGTH = 100


def _hash(seed: int, name: str, row: Column, salt: int = 0) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(name), F.lit(salt), row)


def _unit(seed: int, name: str, row: Column) -> Column:
    """A uniform value in [0, 1)."""
    return F.pmod(_hash(seed, name, row), F.lit(1 << 53)).cast("double") / float(1 << 53)


def _text(seed: int, name: str, row: Column, length: int) -> Column:
    chunks = [F.sha2(F.concat_ws(":", F.lit(seed), F.lit(name), F.lit(i), row.cast("string")), 256)
              for i in range((length + 63) // 64)]
    return F.substring(F.concat(*chunks), 1, length)


INTEGER_BYTES = {T.LongType: 8, T.IntegerType: 4, T.ShortType: 2, T.ByteType: 1}


def value_for(field: T.StructField, seed: int, row: Column, text_length: int,
              time_range_ms: tuple[int, int]) -> Column:
    """A seeded value of the field's type for row number ``row``."""
    name, dt = field.name, field.dataType
    if isinstance(dt, T.StringType):
        out = _text(seed, name, row, text_length)
    elif isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        lo, hi = time_range_ms
        ms = F.lit(lo) + F.pmod(_hash(seed, name, row), F.lit(hi - lo))
        out = F.timestamp_millis(ms)
    elif isinstance(dt, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        out = F.shiftright(_hash(seed, name, row), 64 - 8 * INTEGER_BYTES[type(dt)])
    elif isinstance(dt, T.DecimalType):
        digits = F.pmod(_hash(seed, name, row), F.lit(10 ** min(dt.precision, 18)))
        out = digits.cast("decimal(19,0)") / F.lit(Decimal(10) ** min(dt.scale, 18))
    elif isinstance(dt, (T.DoubleType, T.FloatType)):
        out = _unit(seed, name, row)
    elif isinstance(dt, T.BooleanType):
        out = _unit(seed, name, row) < 0.5
    elif isinstance(dt, T.DateType):
        out = F.date_add(F.lit("2026-01-01").cast("date"), F.pmod(_hash(seed, name, row), F.lit(365)).cast("int"))
    else:
        raise TypeError(f"no generator for {dt.simpleString()} column {name}")
    return out.cast(dt).alias(name)


def synthetic_rows(spark: SparkSession, schema: T.StructType, n: int, seed: int = 0,
                   text_length: int = DEFAULT_TEXT_LENGTH,
                   time_range_ms: tuple[int, int] = DEFAULT_TIME_RANGE_MS) -> DataFrame:
    """``n`` seeded rows of ``schema``, generated in parallel."""
    row = F.col("id")
    return spark.range(n).select(*[value_for(f, seed, row, text_length, time_range_ms)
                                   for f in schema.fields])


def synthetic_stream(spark: SparkSession, schema: T.StructType, rows_per_second: int = 1,
                     seed: int = 0, max_rows: int | None = None,
                     text_length: int = DEFAULT_TEXT_LENGTH,
                     time_range_ms: tuple[int, int] = DEFAULT_TIME_RANGE_MS) -> DataFrame:
    """A stream of seeded rows at ``rows_per_second``; row ``k`` equals row ``k`` of
    :func:`synthetic_rows`. ``max_rows`` caps the stream."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    if max_rows is not None:
        rate = rate.where(F.col("value") < max_rows)
    row = F.col("value")
    return rate.select(*[value_for(f, seed, row, text_length, time_range_ms) for f in schema.fields])
