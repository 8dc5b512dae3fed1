"""Jobs over ``append_rows``, the commits of an append-only table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import freshness as Fr
from eventide.sources.synthetic import synthetic_rows
from eventide.session import read_table

TABLE = "append_rows"


def commit_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    return Fr.commit_freshness(read_table(spark, base_dir, TABLE))


def freshness_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return Fr.lag_quantiles(read_table(spark, base_dir, TABLE))


def synthetic_append_rows(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """As many seeded random rows as the append table holds, in its schema
    (random_text STRING, event_time TIMESTAMP)."""
    table = read_table(spark, base_dir, TABLE).select("random_text", "event_time")
    return synthetic_rows(spark, table.schema, table.count(), seed)
