"""Jobs over ``log_lines``, the lines of the files in a watched log directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import words as Wd
from eventide.operators.copies import file_copies
from eventide.operators.events import with_events
from eventide.operators.outages import sensors_at
from eventide.session import new_work_dir, read_table

TABLE = "log_lines"


def load_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def log_lines_matching(spark: SparkSession, base_dir: str) -> DataFrame:
    return Wd.matching_lines(load_lines(spark, base_dir)).select(
        "line_id", "file_path", "line_no", "record")


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return Wd.word_count(load_lines(spark, base_dir))


def word_count_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    return Wd.word_count_per_file(load_lines(spark, base_dir))


def tumbling_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return Wd.tumbling_word_count(load_lines(spark, base_dir))


def top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return Wd.top_words(load_lines(spark, base_dir), 100)


def distinct_words_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return Wd.distinct_words_approx(load_lines(spark, base_dir))


def heavy_hitter_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return Wd.heavy_hitters(load_lines(spark, base_dir), 0.001)


def log_file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return Wd.file_inventory(load_lines(spark, base_dir))


def log_file_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The files whose lines another file begins with, so that they aren't counted twice."""
    return file_copies(load_lines(spark, base_dir))


def running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return Wd.running_word_count(load_lines(spark, base_dir))


def parse_into_tables(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write the events of the matching files to one table and all their other lines to a
    quarantine table, in one pass over the lines. Returns both tables."""
    spark, work = lines.sparkSession, new_work_dir(lines.sparkSession, "log-events")
    parsed = with_events(Wd.matching_lines(lines)).select(
        "line_id", "file_path", "line_no", "event.*", F.when(F.col("event").isNull(), F.col("record")).alias("record"),
        F.when(F.col("event").isNull(), "quarantine").otherwise("events").alias("table"))
    parsed.write.partitionBy("table").parquet(work)
    stored = spark.read.schema(parsed.schema).parquet(work)
    return (stored.where("table = 'events'").select("line_id", "event_time", "level", "message"),
            stored.where("table = 'quarantine'").select("line_id", "file_path", "line_no", "record"))


def log_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The events of the watched log files; lines that are none go to a quarantine table."""
    return parse_into_tables(load_lines(spark, base_dir))[0]


def error_outage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged error with the number of sensors observed and silent at that moment."""
    errors = log_events(spark, base_dir).where("level = 'ERROR'").withColumn("_at", F.unix_millis("event_time"))
    return sensors_at(errors, read_table(spark, base_dir, "sensor_readings"), "_at").select(
        "line_id", "event_time", "message", "observed_sensors", "silent_sensors")
