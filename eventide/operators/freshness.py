"""Freshness of an append table: how old rows are when committed or read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import hour_start, millis_between, whole_seconds_between


def time_diff(event_time: str | Column, as_of: Column | None = None) -> Column:
    """Whole seconds from the event time to ``as_of`` (default: the current time, read
    once per query), truncated toward zero."""
    return whole_seconds_between(event_time, as_of if as_of is not None else F.current_timestamp())


def with_time_diff(rows: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Rows with ``time_diff`` at reading time."""
    return rows.withColumn("time_diff", time_diff("event_time", as_of))


def commit_lag_ms() -> Column:
    """Milliseconds from a row's event time to its commit; negative for clock skew."""
    return millis_between("event_time", "committed_at")


def commit_freshness(rows: DataFrame) -> DataFrame:
    """Per commit: rows added and how old their event times were when committed."""
    lag = commit_lag_ms()
    return (rows.groupBy("commit_id")
            .agg(F.max("committed_at").alias("committed_at"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("event_time").isNull(), 1)).alias("null_event_time"),
                 F.min(lag).alias("min_lag_ms"), F.max(lag).alias("max_lag_ms"),
                 F.avg(lag).alias("avg_lag_ms")))


def lag_quantiles(rows: DataFrame, probs=(0.5, 0.95, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Per UTC hour of commit: rows with a lag and approximate lag quantiles."""
    lagged = rows.where(F.col("event_time").isNotNull()).select(
        hour_start("committed_at").alias("hour_start"), commit_lag_ms().alias("lag"))
    q = F.percentile_approx("lag", list(probs), accuracy)
    out = lagged.groupBy("hour_start").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = [f"p{int(round(p * 100))}_lag_ms" for p in probs]
    return out.select("hour_start", "n",
                      *[F.col("_q")[i].cast("double").alias(nm) for i, nm in enumerate(names)])
