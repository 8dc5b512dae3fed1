"""Word counts over log lines.

Lines come with the path of the file they were read from. Only files whose whole
path matches the log pattern are read. Lines split at every single space as
:func:`eventide.functions.text.split_words` describes; the empty token is a word.
Word totals are grouped aggregates, partially aggregated before the shuffle, so a
very common word costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import LOG_PATH_PATTERN, path_matches, split_words
from eventide.operators.ordered import running_count_in_key


def matching_lines(lines: DataFrame, pattern: str = LOG_PATH_PATTERN,
                   path: str = "file_path") -> DataFrame:
    """Lines of the files whose whole path matches ``pattern``."""
    return lines.where(path_matches(path, pattern))


def tokens(lines: DataFrame, keep: tuple[str, ...] = (), record: str = "record",
           with_pos: bool = False) -> DataFrame:
    """One row per token: the kept columns, ``word`` and, if asked, ``pos`` (0-based)."""
    words = split_words(record)
    if with_pos:
        return lines.select(*keep, F.posexplode(words).alias("pos", "word"))
    return lines.select(*keep, F.explode(words).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """Total tokens per distinct word over the lines of matching files."""
    return (tokens(matching_lines(lines)).groupBy("word")
            .agg(F.count(F.lit(1)).alias("count")))


def word_count_per_file(lines: DataFrame) -> DataFrame:
    """Tokens per matching file and word."""
    return (tokens(matching_lines(lines), ("file_path",)).groupBy("file_path", "word")
            .agg(F.count(F.lit(1)).alias("count")))


def tumbling_word_count(lines: DataFrame, time_col: str = "file_time",
                        width: str = "5 seconds") -> DataFrame:
    """Tokens per tumbling window of ``time_col`` and word."""
    t = tokens(matching_lines(lines), (time_col,))
    return (t.groupBy(F.window(time_col, width).alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "word", "count"))


def top_words(lines: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words, ties broken by word (UTF-8 byte order)."""
    from pyspark.sql import Window

    top = word_count(lines).orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def distinct_words_approx(lines: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Exact token count and an HLL estimate of distinct words (about 0.4% error)."""
    t = tokens(matching_lines(lines))
    # Sketches skip empty strings, but the empty token is a word.
    word = F.concat(F.lit("x"), "word")
    return t.agg(F.count(F.lit(1)).alias("tokens"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(word, lg_config_k))
                 .cast("double").alias("approx_words"))


def heavy_hitters(lines: DataFrame, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all tokens, with their counts.

    Counts come from the partially aggregated word totals, so they are exact; the
    token total is a scalar subquery.
    """
    counts = word_count(lines)
    total = counts.agg(F.sum("count")).scalar()
    return (counts.where(F.col("count") >= F.lit(share) * total)
            .select("word", F.col("count").cast("double").alias("approx_count")))


def file_inventory(lines: DataFrame, pattern: str = LOG_PATH_PATTERN) -> DataFrame:
    """Per file: whether the path filter takes it, lines, empty lines, tokens and
    when it was first seen."""
    return (lines.groupBy("file_path")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("record") == "", 1)).alias("empty_lines"),
                 F.sum(F.size(split_words("record"))).cast("long").alias("tokens"),
                 F.min("file_time").alias("first_seen"))
            .select("file_path", path_matches("file_path", pattern).alias("matched"),
                    "lines", "empty_lines", "tokens", "first_seen"))


def running_word_count(lines: DataFrame, order: str = "line_id") -> DataFrame:
    """One row per token in line order with the count of that exact word so far,
    this occurrence included.

    The count is a running count within the word, computed over (word, line-range)
    segments so the most common words are spread over many tasks.
    """
    t = tokens(matching_lines(lines), (order,), with_pos=True)
    return running_count_in_key(t, ["word"], [order, "pos"], "count").select(
        order, F.col("pos").cast("int").alias("pos"), "word", "count")
