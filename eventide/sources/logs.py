"""Watched log directories read as raw lines.

Files are read as text, one row per ``\\n``-terminated line (a trailing ``\\r`` stays
in the record), with the file's path and modification time from the ``_metadata``
column. Only files whose whole path matches the pattern are kept. Spark itself skips
files and folders whose names start with ``_`` or ``.``.

Line numbers are recovered without sorting a file in one task: every file split is
read in order by one task, so a row's position inside its split is its offset from
the split's first ``monotonically_increasing_id``; adding the line counts of the
file's earlier splits gives the line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.text import LOG_PATH_PATTERN, path_matches, strip_uri_scheme

POLL_INTERVAL = "5 seconds"


def file_path_of_metadata() -> F.Column:
    """The source file's path without URI scheme or percent-encoding."""
    raw = strip_uri_scheme(F.col("_metadata.file_path"))
    return F.url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))


def _reader(spark: SparkSession, streaming: bool, name_glob: str | None,
            max_files_per_trigger: int | None, max_bytes_per_trigger: int | None):
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("text").option("lineSep", "\n")
              .option("recursiveFileLookup", "true"))
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif streaming and max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader


def scan_log_directory(spark: SparkSession, directory: str, pattern: str = LOG_PATH_PATTERN,
                       streaming: bool = False, name_glob: str | None = None,
                       max_files_per_trigger: int | None = None,
                       max_bytes_per_trigger: int | None = 1 << 30) -> DataFrame:
    """Raw lines of the matching files under ``directory``.

    Columns: ``record``, ``file_path``, ``file_time`` (modification time, the moment
    the file appeared) and two position columns that :func:`with_line_numbers` turns
    into line numbers. With ``streaming`` each file is read once, as it appears, in batches of
    about ``max_bytes_per_trigger``, or of a number of files if that is given.
    ``name_glob`` skips files by name before they are opened; use it only if no wanted
    path fails it.
    """
    df = _reader(spark, streaming, name_glob, max_files_per_trigger, max_bytes_per_trigger).load(directory)
    df = df.select(F.col("value").alias("record"), file_path_of_metadata().alias("file_path"),
                   F.col("_metadata.file_modification_time").alias("file_time"),
                   F.col("_metadata.file_block_start").alias("_split_start"))
    # The path filter drops whole files, so rows of a kept split stay consecutive.
    df = df.where(path_matches("file_path", pattern))
    if streaming:
        # Row positions are taken per micro-batch, in with_line_numbers.
        return df
    return df.withColumn("_row", F.monotonically_increasing_id())


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Replace the position columns of a (batch) scan with ``line_no``, 1-based.

    A micro-batch of a streaming scan has no row positions yet; they are taken here,
    directly on the scan, before anything reorders its rows.
    """
    if "_row" not in lines.columns:
        lines = lines.withColumn("_row", F.monotonically_increasing_id())
    splits = (lines.groupBy("file_path", "_split_start")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")))
    # One row per split; a file has few splits, so this window is small per file.
    before = Window.partitionBy("file_path").orderBy("_split_start").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # Spark has listed the files already, so a row for each split can go to every task; the lines stay in place.
    out = lines.join(F.broadcast(splits.drop("_n")), ["file_path", "_split_start"])
    line_no = (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("int")
    return out.select("file_path", "file_time", line_no.alias("line_no"), "record")


def read_log_directory(spark: SparkSession, directory: str,
                       pattern: str = LOG_PATH_PATTERN) -> DataFrame:
    """Batch read: (file_path, file_time, line_no, record) of every matching file."""
    return with_line_numbers(scan_log_directory(spark, directory, pattern))
