"""Append tables and keyed (primary-key) tables on plain Parquet.

An **append table** is a Parquet catalog table written by one streaming writer; its
commit log lets followers read the current rows and then each new commit once.

A **keyed table** keeps its changes, not its rows: every load appends a partition
``batch_id=N`` of change rows (a retried load overwrites its own partition, so
retries write nothing twice), and the table's current rows are the last change per
key -- a partially aggregated ``max_by``. Parquet tables have no ``PRIMARY KEY`` or
``MERGE``; the key columns are kept in the table properties. Changes that later ones
replaced are removed by rewriting the table once they outnumber its keys, so a long
stream of changes costs storage for its keys only.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.changelog import HOLDING_OPS
from eventide.streaming.sinks import batch_partition_writer


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """``CREATE DATABASE IF NOT EXISTS``, optionally at a warehouse location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def create_append_table(spark: SparkSession, name: str, columns_ddl: str,
                        location: str | None = None) -> None:
    """``CREATE TABLE IF NOT EXISTS name (columns) USING parquet``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet{where}")


def schema_like(spark: SparkSession, name: str):
    """The schema of an existing table, for a source that copies it
    (``CREATE TABLE ... LIKE``)."""
    return spark.table(name).schema


def follow_table(spark: SparkSession, name: str, max_files_per_trigger: int | None = None,
                 start_after: tuple[str, object] | None = None) -> DataFrame:
    """Stream a table's current rows and then each later commit, as insert-only
    changelog rows (``op = '+I'``: an append table only inserts).

    ``start_after = (column, value)`` skips rows at or before a saved position, so a
    follower can start from the commits made after its first launch.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.table(name)
    if start_after is not None:
        col, value = start_after
        rows = rows.where(F.col(col) > F.lit(value))
    return rows.select(F.lit("+I").alias("op"), *rows.columns)


def replace_rows(name: str, rows: DataFrame, location: str) -> DataFrame:
    """Make ``rows`` the rows of an unpartitioned table, which they may be read from.

    They are written to the new folder ``location`` first. The table then moves there in one
    step, so a run that fails midway leaves it as it was.
    """
    spark = rows.sparkSession
    rows.select(spark.table(name).columns).write.parquet(location)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def compact_table(spark: SparkSession, name: str, location: str, file_bytes: int = 256 << 20) -> DataFrame:
    """Rewrite an append table's many small files into few of about ``file_bytes``.

    The rows are copied to the new folder ``location``, and the table moves there in one step; until
    then it is read and followed as before. Run it between two commits of the table's writer. The old
    folder stays for readers that are still busy with it. :func:`follow_commits` goes on after the
    move with the next commit.
    """
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_location(spark, name))
    size = path.getFileSystem(hadoop).getContentSummary(path).getLength()
    return replace_rows(name, spark.table(name).coalesce(max(1, math.ceil(size / file_bytes))), location)


def table_location(spark: SparkSession, name: str) -> str:
    """The folder that holds a table's files."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
    return details.where("col_name = 'Location'").first()["data_type"]


def follow_commits(spark: SparkSession, name: str, out_path: str, checkpoint: str, commit: str = "commit_id",
                   available_now: bool = True, interval: str = "1 second") -> StreamingQuery:
    """Follow an append table across rewrites of its files; its rows go to ``out_path``.

    Each folder that the table has lived in is followed with a checkpoint of its own, from the commit
    after the last one read before. A commit's files must appear together, and a running follower must
    be started again after a rewrite.
    """
    version = uuid.uuid5(uuid.NAMESPACE_URL, table_location(spark, name)).hex
    rows = spark.readStream.table(name)
    try:
        read = spark.read.parquet(out_path).where(F.col("version") != version).agg(F.max(commit)).first()[0]
    except AnalysisException:  # nothing read yet
        read = None
    if read is not None:
        rows = rows.where(F.col(commit) > read)
    writer = (rows.writeStream.foreachBatch(batch_partition_writer(f"{out_path}/version={version}"))
              .option("checkpointLocation", f"{checkpoint}/{version}"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def saved_start_position(spark: SparkSession, path: str, compute) -> object:
    """The start position stored at ``path``; on first launch ``compute()`` is called
    and its value saved, so restarts keep the first launch's position."""
    try:
        text = spark.read.text(path, wholetext=True).first()[0]
        return json.loads(text)["position"]
    except AnalysisException:
        pass
    value = compute()
    spark.createDataFrame([(json.dumps({"position": value}),)], "value string") \
        .coalesce(1).write.mode("errorifexists").text(path)
    return value


class KeyedTable:
    """A primary-key table stored as batch-partitioned change rows.

    ``key`` names the key columns, ``columns_ddl`` the value columns; change rows also
    carry ``op`` (``+I``, ``-U``, ``+U``, ``-D``) and an ``order`` column that orders
    changes within a key.
    """

    def __init__(self, spark: SparkSession, name: str, key: Sequence[str], columns_ddl: str,
                 order: str = "change_seq", location: str | None = None):
        self.spark, self.name, self.key, self.order = spark, name, list(key), order
        self.columns_ddl, self.location = columns_ddl, location

    def create(self) -> "KeyedTable":
        """Create the change table if absent."""
        where = f" LOCATION '{self.location}'" if self.location else ""
        props = json.dumps(self.key).replace("'", "")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.columns_ddl}, op STRING, "
            f"{self.order} BIGINT, batch_id BIGINT) USING parquet PARTITIONED BY (batch_id)"
            f"{where} TBLPROPERTIES ('primary_key' = '{props}')")
        return self

    def write_changes(self, changes: DataFrame, batch_id: int) -> None:
        """Store one batch of changes; writing the same batch id again replaces it."""
        cols = [f.name for f in self.spark.table(self.name).schema.fields if f.name != "batch_id"]
        # A micro-batch may belong to its own session; the view must live there.
        session = changes.sparkSession
        view = f"changes_{uuid.uuid4().hex}"
        changes.select(*cols).createOrReplaceTempView(view)
        try:
            session.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION (batch_id = {int(batch_id)}) "
                        f"SELECT {', '.join(cols)} FROM {view}")
        finally:
            session.catalog.dropTempView(view)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Store rows as ``+I`` changes: the last row per key wins."""
        self.write_changes(rows.withColumn("op", F.lit("+I")), batch_id)

    def changes(self) -> DataFrame:
        return self.spark.table(self.name)

    def _last_changes(self) -> DataFrame:
        """Each key's last change (by order, then batch), removals too."""
        ch = self.changes()
        values = [c for c in ch.columns if c not in (*self.key, "batch_id")]
        last = F.max_by(F.struct(*values), F.struct(self.order, "batch_id")).alias("_last")
        return ch.groupBy(*self.key).agg(last).select(*self.key, "_last.*")

    def current(self) -> DataFrame:
        """The table's rows: per key, the last change if it leaves the key holding a row."""
        return self._last_changes().where(F.col("op").isin(*HOLDING_OPS)).drop("op", self.order)

    def sizes(self) -> DataFrame:
        """One row: ``keys`` ever changed, ``rows_held`` now, and ``stored_rows``, outdated ones included."""
        stored = self.changes().groupBy(*self.key).agg(
            F.count("*").alias("n"), F.max_by("op", F.struct(self.order, "batch_id")).alias("op"))
        return stored.agg(F.count("*").alias("keys"), F.count_if(F.col("op").isin(*HOLDING_OPS)).alias("rows_held"),
                          F.coalesce(F.sum("n"), F.lit(0)).alias("stored_rows"))

    def remove_outdated(self, batch_id: int) -> bool:
        """Rewrite the table without outdated changes if it holds many; returns whether it did.

        It does once the changes stored before ``batch_id`` outnumber those kept by the last rewrite. The
        table then never stores more than two changes per key beside that batch, and a change is
        rewritten few times however long the stream is. A key's last removal is kept, as a change that
        precedes it may still arrive.

        The kept changes are added before the old partitions are dropped, and a change stored twice counts
        once. So the table is whole at every moment, also after a failure midway. A query that is
        still reading dropped files must be run again, and streams that follow the table's files would
        see kept changes again: follow a :class:`~eventide.sources.history.KeyedHistory` instead. Dropping
        partitions frees storage only if the table was created without a location.
        """
        self.spark.catalog.refreshTable(self.name)
        stored = {r["batch_id"]: r["count"] for r in self.changes().groupBy("batch_id").count().collect()}
        newest_rewrite = min([0, *stored])  # rewrites are numbered -1, -2, ...
        kept = stored[newest_rewrite] if newest_rewrite < 0 else 0
        if sum(stored.values()) - kept - stored.get(batch_id, 0) <= kept:
            return False
        columns = self.spark.table(self.name).columns
        (self._last_changes().withColumn("batch_id", F.lit(newest_rewrite - 1).cast("long"))
         .select(*columns).write.insertInto(self.name))
        drop = ", ".join(f"PARTITION (batch_id = {b})" for b in stored)
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {drop}")
        self.spark.catalog.refreshTable(self.name)
        return True
