"""Session settings and shared working folders.

Jobs that write intermediate tables, stream checkpoints or sink output keep them
under the folder named by ``spark.checkpoint.dir``: on a cluster that is a shared
file system or object store every executor can reach, never a local disk.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROW_KEY = "_row"

# Settings every job in this library assumes: UTC session time, adaptive execution
# with skew-join splitting, Arrow for the few pandas-backed steps, and live sessions merged
# before the shuffle, so that a sensor with many readings sends few rows.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    STATE_STORE_CONF: ROCKSDB,
}


def build_session(app_name: str = "eventide", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Give streams started within a state store that can hold timers, whatever the session's is."""
    before = spark.conf.get(STATE_STORE_CONF, None)
    spark.conf.set(STATE_STORE_CONF, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE_CONF)
        else:
            spark.conf.set(STATE_STORE_CONF, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``, which a cluster must set to a folder every
    executor can reach. Only a single-machine (``local``) session without the setting
    gets a fresh local folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventide-"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/eventide/{name}-{uuid.uuid4().hex[:12]}"


def with_row_keys(df: DataFrame) -> DataFrame:
    """Add a key of its own to each row, for joins where ids may be null or repeated.

    The rows are written once to the shared folder, so that a retried task reads the same keys.
    """
    path = new_work_dir(df.sparkSession, "keyed-rows")
    df.withColumn(ROW_KEY, F.monotonically_increasing_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def table_path(base_dir: str, name: str) -> str:
    """Path of a Parquet table ``name`` stored in ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str):
    """Read the Parquet table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))
