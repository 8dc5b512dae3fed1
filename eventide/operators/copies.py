"""Log files that only repeat the beginning of another file.

Backups and rotated copies hold lines that another file holds too, so counting both counts
them twice. Two digests of 64 bits stand for the first n lines of a file, for every n. They are
running xors of one hash per line and position, so a long file is digested in many tasks. A
file repeats another if the digests at its end are among the other's.

Files with a common beginning are never compared in pairs: each beginning keeps only the one
file that is the best original for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import BUCKET, add_order_buckets, running_count_in_key, running_xor_in_key
from eventide.session import new_work_dir

DIGESTS = ["digest_1", "digest_2"]


def beginnings(lines: DataFrame) -> DataFrame:
    """(file_path, lines, digest_1, digest_2): the digests of every file's first 1, 2, 3 ... lines."""
    rows = add_order_buckets(lines.select("file_path", "line_id", "record"), "line_id")
    rows = running_count_in_key(rows, ["file_path"], ["line_id"], "lines", bucket_col=BUCKET)
    # A null record is a line of its own kind, unlike an empty one.
    line = [F.col("lines"), F.col("record").isNull(), F.col("record")]
    rows = rows.select("file_path", "line_id", BUCKET, "lines",
                       *[F.xxhash64(F.lit(name), *line).alias(name) for name in DIGESTS])
    rows = running_xor_in_key(rows, ["file_path"], ["line_id"], DIGESTS, bucket_col=BUCKET)
    return rows.select("file_path", "lines", *DIGESTS)


def file_copies(lines: DataFrame) -> DataFrame:
    """Every file that repeats the beginning of another, with the longest such file.

    ``lines`` has (file_path, file_time, line_id, record). Of files with equal content, the first by
    time and then by path is the original. Columns: file_path, lines, copy_of, copy_of_lines.
    """
    path = new_work_dir(lines.sparkSession, "file-beginnings")
    beginnings(lines).write.parquet(path)
    starts = lines.sparkSession.read.parquet(path)
    files = lines.groupBy("file_path").agg(F.count("*").alias("lines"), F.min("file_time").alias("file_time"))
    whole = starts.join(files.drop("file_time"), ["file_path", "lines"])
    shared = starts.join(whole.select("lines", *DIGESTS), ["lines", *DIGESTS], "left_semi")
    # The smallest of these is the longest file, then the earliest, then the first by path.
    rank = F.struct((-F.col("lines")).alias("minus_lines"), "file_time", "file_path")
    originals = (shared.withColumnRenamed("lines", "length").join(files, "file_path")
                 .groupBy(F.col("length").alias("lines"), *DIGESTS).agg(F.min(rank).alias("best")))
    return (whole.join(originals, ["lines", *DIGESTS]).where(F.col("best.file_path") != F.col("file_path"))
            .select("file_path", "lines", F.col("best.file_path").alias("copy_of"),
                    (-F.col("best.minus_lines")).alias("copy_of_lines")))
