"""Message-topic records: raw keyless messages and keyed upsert records.

A record is ``(key BINARY, value BINARY)``. An upsert topic is keyed by the raw
8-byte key; its value is a JSON object of all columns, a delete is a null value
(a tombstone) and before-images of updates are not sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.records import json_bytes, long_key_bytes, utf8_bytes
from eventide.operators.changelog import distinct_changes


def raw_records(df: DataFrame, value_col: str, topic: str, keep=()) -> DataFrame:
    """Keyless records whose value is the UTF-8 bytes of one string column."""
    return df.select(*keep, F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                     utf8_bytes(value_col).alias("value"))


def upsert_records(changes: DataFrame, key_col: str = "id", value_cols=("id", "json"),
                   keep=("change_seq",)) -> DataFrame:
    """Upsert-topic records for kind-tagged changes: ``-U`` dropped, ``-D`` a tombstone."""
    value = F.when(F.col("op") == "-D", F.lit(None).cast("binary")).otherwise(json_bytes(*value_cols))
    return (changes.where(F.col("op") != "-U")
            .select(*keep, long_key_bytes(key_col).alias("key"), value.alias("value")))


def changelog_topic_records(changes: DataFrame) -> DataFrame:
    """Records of a changelog whose copies share a ``change_seq``: one per change."""
    return upsert_records(distinct_changes(changes))


def compacted(records: DataFrame, order: str = "change_seq", key_cols=("id", "key")) -> DataFrame:
    """What a compacted upsert topic settles to: the last record per key, dropping
    keys whose last record is a tombstone."""
    last = (records.groupBy(*key_cols)
            .agg(F.max_by(F.col("value"), F.col(order)).alias("value"),
                 F.max(order).alias("_o")))
    return last.where(F.col("value").isNotNull()).select(*key_cols, "value")


def alert_records(markers: DataFrame) -> DataFrame:
    """Topic records for silence markers, keyed by the UTF-8 bytes of the sensor id."""
    return markers.select("id", "timestamp", utf8_bytes("id").alias("key"),
                          json_bytes("id", "timestamp", "measure").alias("value"))
