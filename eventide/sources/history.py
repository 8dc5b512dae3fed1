"""A keyed table that can be read as it was after any commit.

Changes are stored in parts of ``span`` commits. Beside them lie snapshots, which hold each id's last
change up to a commit. A read starts from the last snapshot that isn't too new and applies only the
parts after it, so it skips the files of all older commits.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.changelog import CHANGE_COLUMNS, holds

LAST = ["change_seq", "op", "json"]


class KeyedHistory:
    """The changes and snapshots of one keyed table under ``path``."""

    def __init__(self, spark: SparkSession, path: str, span: int = 60):
        self.spark, self.path, self.span = spark, path, span

    def load(self, changes: DataFrame) -> None:
        """Store commits. Loading a part again replaces it, so a part must be loaded whole."""
        part = F.floor(F.col("commit_id") / self.span).alias("part")
        (changes.select(*CHANGE_COLUMNS, part).repartition("part").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(f"{self.path}/changes"))

    def take_snapshot(self, commit: int) -> None:
        """Store the table as of the end of the part that holds ``commit``."""
        upto = (commit // self.span + 1) * self.span - 1
        self.last_changes(upto).write.mode("overwrite").parquet(f"{self.path}/snapshots/upto={upto}")

    def _snapshot_before(self, commit: int) -> int | None:
        """The newest snapshot that holds no commit after this one."""
        try:
            taken = self.spark.read.parquet(f"{self.path}/snapshots")
        except AnalysisException:  # none taken yet
            return None
        return taken.where(F.col("upto") <= commit).agg(F.max("upto")).first()[0]

    def last_changes(self, commit: int) -> DataFrame:
        """(id, change_seq, op, json): the change that decides each id after a commit, removals too."""
        later = self.spark.read.parquet(f"{self.path}/changes").where(F.col("commit_id") <= commit)
        start = self._snapshot_before(commit)
        if start is not None:
            later = later.where(F.col("part") > start // self.span)
        later = later.where(F.col("part") <= commit // self.span).select("id", *LAST)
        if start is not None:
            later = later.unionByName(self.spark.read.parquet(f"{self.path}/snapshots/upto={start}"))
        return later.groupBy("id").agg(F.max_by(F.struct(*LAST), "change_seq").alias("c")).select("id", "c.*")

    def as_of(self, commit: int) -> DataFrame:
        """(id, json) of the ids that hold a row after a commit."""
        return self.last_changes(commit).where(holds("op")).select("id", "json")
