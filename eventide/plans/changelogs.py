"""Jobs over ``change_rows``, the changelog of a keyed table (id -> json)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import changelog as C
from eventide.operators import topics
from eventide.session import new_work_dir, read_table
from eventide.sources.history import KeyedHistory
from eventide.sources.tables import KeyedTable, create_append_table, replace_rows

TABLE = "change_rows"


def load_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def keyed_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.keyed_table(load_changes(spark, base_dir))


def keyed_table_follow(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.table_diff_per_commit(load_changes(spark, base_dir))


def keyed_table_upsert_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed table's per-commit changes projected to the constant key 1, as
    upsert-topic records: the topic then holds only the latest row."""
    from eventide.streaming.changelog import constant_key_records

    return constant_key_records(C.table_diff_per_commit(load_changes(spark, base_dir)), 1)


def changelog_to_multiset(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.changelog_to_multiset(load_changes(spark, base_dir))


def topic_upsert_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return topics.changelog_topic_records(load_changes(spark, base_dir))


def upsert_topic_compacted(spark: SparkSession, base_dir: str) -> DataFrame:
    d = C.distinct_changes(load_changes(spark, base_dir))
    records = topics.upsert_records(d, keep=("change_seq", "id"))
    return topics.compacted(records)


def changelog_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the changelog's anomalies to a quarantine table under the checkpoint
    root and return them."""
    work = new_work_dir(spark, "changelog-anomalies")
    C.changelog_anomalies(load_changes(spark, base_dir)).write.parquet(f"{work}/quarantine")
    return spark.read.parquet(f"{work}/quarantine")


def key_change_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.key_change_stats(load_changes(spark, base_dir))


def commit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.commit_summary(load_changes(spark, base_dir))


def keyed_table_size_per_commit(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.table_size_per_commit(load_changes(spark, base_dir))


def load_changelog(table: KeyedTable, changes: DataFrame, batch_id: int) -> DataFrame:
    """Load changes into a keyed table as one batch and return the table's rows.

    Copies of a change count once; loading the same changes again (under any batch
    id) leaves the rows unchanged, since the last change per key still decides.
    """
    table.create()
    d = C.distinct_changes(changes).select("id", "json", "op", "change_seq")
    table.write_changes(d, batch_id)
    return table.current()


def changelog_keyed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create a keyed table (id BIGINT primary key, json STRING) under the checkpoint
    root and load the whole changelog into it."""
    work = new_work_dir(spark, "keyed-table")
    name = "keyed_" + work.rsplit("/", 1)[-1].replace("-", "_")
    table = KeyedTable(spark, name, ["id"], "id BIGINT, json STRING", order="change_seq",
                       location=f"{work}/table")
    return load_changelog(table, load_changes(spark, base_dir), 0)


def repaired_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The changelog without repeats, missing before-images and stray deletes."""
    return C.repaired_changelog(load_changes(spark, base_dir))


def keyed_table_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the keyed table's history to a table under the checkpoint root and return it."""
    path = new_work_dir(spark, "keyed-table-history")
    C.keyed_table_history(load_changes(spark, base_dir)).write.parquet(path)
    return spark.read.parquet(path)


FIRST_READABLE_COMMIT = 359


def keyed_table_expire(spark: SparkSession, base_dir: str,
                       first_readable: int = FIRST_READABLE_COMMIT) -> DataFrame:
    """Store the changelog as a table, then drop the changes that no commit from
    ``first_readable`` on needs. Returns the stored changes that remain."""
    work = new_work_dir(spark, "keyed-table-expire")
    name = "history_" + work.rsplit("/", 1)[-1].replace("-", "_")
    create_append_table(spark, name, "change_seq BIGINT, commit_id BIGINT, committed_at TIMESTAMP, "
                        "op STRING, id BIGINT, json STRING", f"{work}/all")
    load_changes(spark, base_dir).select(C.CHANGE_COLUMNS).write.insertInto(name)
    return replace_rows(name, C.unexpired_changes(spark.table(name), first_readable), f"{work}/kept")


SNAPSHOT_COMMIT = 359
COMMITS_PER_SNAPSHOT = 240


def keyed_table_snapshot(spark: SparkSession, base_dir: str, commit: int = SNAPSHOT_COMMIT) -> DataFrame:
    """Load all commits into a keyed table with regular snapshots, then read it as of one commit."""
    changes = load_changes(spark, base_dir)
    history = KeyedHistory(spark, new_work_dir(spark, "keyed-table-as-of"))
    history.load(changes)
    for upto in range(COMMITS_PER_SNAPSHOT - 1, (changes.agg(F.max("commit_id")).first()[0] or 0) + 1, COMMITS_PER_SNAPSHOT):
        history.take_snapshot(upto)
    return history.as_of(commit)
