"""Jobs over ``sensor_readings``: silence detection, watermarks and reading quality.

``sensor_readings`` holds (seq, id, timestamp, measure): ``seq`` is the unique arrival
order and ``timestamp`` the event time in epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import readings as R
from eventide.operators import timeouts as T
from eventide.operators import topics
from eventide.operators import outages
from eventide.operators import watermarks as W
from eventide.session import new_work_dir, read_table

TABLE = "sensor_readings"


def load_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE).select("seq", "id", "timestamp", "measure")


def inactivity_timeout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading plus a marker for each silence over 100 ms (event-time gap rule)."""
    return T.inactivity_timeout(load_readings(spark, base_dir))


def sensor_timeout_bounded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Markers of a live detector whose watermark trails by 100 ms (replay rule)."""
    return T.replay_timeout(load_readings(spark, base_dir), delay=100)


def sensor_timeout_per_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """Markers of a live detector with a zero-delay watermark raised after every reading."""
    return T.replay_timeout(load_readings(spark, base_dir), delay=0)


# Arrival positions between two watermarks: the readings of about 100 ms at 1,000 a second.
PERIODIC_ADVANCE = 100


def sensor_timeout_periodic(spark: SparkSession, base_dir: str) -> DataFrame:
    """The deadline detector under a watermark 100 ms behind that is raised periodically."""
    return T.replay_timeout(load_readings(spark, base_dir), 100, advance_every=PERIODIC_ADVANCE)


def concurrent_silences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per minute, the largest number of sensors silent at the same moment."""
    return outages.concurrent_silences(load_readings(spark, base_dir))


def sensor_silences(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.silences(load_readings(spark, base_dir))


def activity_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.activity_sessions(load_readings(spark, base_dir))


def sensor_silence_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.silence_summary(load_readings(spark, base_dir))


def sensor_uptime(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.uptime(load_readings(spark, base_dir))


def suggested_timeout(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.gap_quantile(load_readings(spark, base_dir), 0.99)


def minute_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.minute_summary(load_readings(spark, base_dir))


def sensor_window_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.window_stats(load_readings(spark, base_dir), 1000)


def reading_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write readings without issue to a clean table and the others, with their issues, to a
    quarantine table. Return one row per quarantined reading and issue."""
    clean, quarantine = validate_into_tables(load_readings(spark, base_dir),
                                             new_work_dir(spark, "reading-validation"))
    return quarantine.select("seq", "id", F.explode("issues").alias("issue"))


def validate_into_tables(readings: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Check readings once and store them as the tables ``path/clean`` and ``path/quarantine``;
    returns both as stored."""
    spark = readings.sparkSession
    tagged = R.with_issues(readings).persist()
    try:
        tagged.where(F.size("issues") == 0).drop("issues").write.parquet(f"{path}/clean")
        tagged.where(F.size("issues") > 0).write.parquet(f"{path}/quarantine")
    finally:
        tagged.unpersist()
    return spark.read.parquet(f"{path}/clean"), spark.read.parquet(f"{path}/quarantine")


def readings_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.dedup_readings(load_readings(spark, base_dir))


def hot_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.hot_keys(load_readings(spark, base_dir), 10)


def arrival_disorder_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.arrival_disorder(load_readings(spark, base_dir))


def active_sensors_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.active_sensors_approx(load_readings(spark, base_dir))


def measure_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.measure_quantiles(load_readings(spark, base_dir))


def measure_trend_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.trend_fit(load_readings(spark, base_dir))


def last_reading_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.last_reading_per_key(load_readings(spark, base_dir))


def readings_as_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.readings_as_changelog(load_readings(spark, base_dir))


def late_rows_flagged(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.late_rows_flagged(load_readings(spark, base_dir), delay=100)


def watermark_advances(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.watermark_advances(load_readings(spark, base_dir))


def watermark_delay_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.delay_sweep(load_readings(spark, base_dir))


def min_watermark_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.min_watermark_delay(load_readings(spark, base_dir))


def lateness_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.lateness_histogram(load_readings(spark, base_dir))


def replay_gap_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings where the arrival-order detector (100 ms delay) and the event-time gap
    rule disagree on whether a silence follows."""
    readings = load_readings(spark, base_dir)
    gap = T.with_gap_flags(readings).select("seq", "gap_marked")
    replay = T.with_replay_flags(readings, delay=100).select("seq", "id", "timestamp",
                                                             "replay_marked")
    both = replay.join(gap, "seq")
    return both.where(F.col("gap_marked") != F.col("replay_marked")).select(
        "seq", "id", "timestamp", "gap_marked", "replay_marked")


def timeout_alert_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each gap-rule marker as a topic record keyed by sensor id."""
    flagged = T.with_gap_flags(load_readings(spark, base_dir))
    return topics.alert_records(T.markers_from(flagged, "gap_marked"))
