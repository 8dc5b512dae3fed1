"""Dropping boilerplate lines by log-template parsing.

Lines are parsed as in a fixed-depth template tree. The first level is the number of
tokens and the next levels are the leading tokens; tokens with a digit are variable from
the start. A line that at least ``min_docs`` documents have is boilerplate by itself. Other
lines are generalised: their tokens that fewest documents of the leaf have at that place
become variable fields, and lines that differ only in such fields share a template. A leaf
holds any number of templates. One found in at least ``min_docs`` documents is boilerplate,
and its lines are dropped from all of them. Common words that prose happens to share are no
template: each of them stands in far more documents than all of them together.

Most lines of a corpus sit in leaves that few documents share. Those are ruled out by one
count over leaf hashes, with a map-side sum; tokens are compared only in the leaves that
recur. Equal lines are merged before that, so a line that a third of all documents carry
is one row with a count.

A line of ``long_bytes`` or more doesn't recur by chance. It is dropped from all documents
once two have it word for word, so whole copies of documents should be removed before.
A short line (under ``min_tokens`` tokens) needs ``short_docs`` documents. In scripts that put
no spaces between words, each letter is a token.

Ids play no part: rows with null or repeated ids are documents like any other.
Null text stays null with no lines. Repeats of a line inside one document count once.
Blank lines are never dropped. An empty table gives an empty
result. Extra columns are kept except those that the result defines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import ROW_KEY, checkpoint_root, with_row_keys

FIELD = "<*>"
DEPTH = 2
# Letters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Chinese, Japanese.
UNSPACED = (r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u2E80-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F"
            r"\x{20000}-\x{3FFFF}]")
BROADCAST_ROWS = 500_000  # of 8 to 16 bytes


def _plain(line: Column) -> Column:
    """The line without blanks at its ends and with spaces as its only blanks."""
    blank = F.lit(" ")
    return F.trim(F.replace(F.replace(line, F.lit("\t"), blank), F.lit("\r"), blank))


def _spaced(plain: Column) -> Column:
    """The line's tokens, one space apart."""
    unspaced = (F.octet_length(plain) > F.char_length(plain)) & plain.rlike(UNSPACED)
    return F.when(unspaced, F.regexp_replace(
        plain, f"(?<=[^ ])(?={UNSPACED})|(?<={UNSPACED})(?=[^ ])", " ")).otherwise(plain)


def _masked(spaced: Column) -> Column:
    """The tokens with those that hold a digit made variable."""
    return F.when(spaced.rlike(r"\d"), F.regexp_replace(
        spaced, r"(?<![^ ])(?=[^ ]*\d)[^ ]+", FIELD)).otherwise(spaced)


def _count(line: Column, part: str) -> Column:
    """How often a line holds a string."""
    rest = F.replace(line, F.lit(part), F.lit(""))
    return ((F.octet_length(line) - F.octet_length(rest)) / len(part)).cast("int")


def _leaf(masked: Column) -> Column:
    """The leaf a masked line falls into: number of tokens and leading tokens."""
    return F.xxhash64(_count(masked, " "), F.substring_index(masked, " ", DEPTH))


def _small(df: DataFrame) -> DataFrame:
    """Broadcast a table of hashes after counting it; a larger one is shuffled."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _masked_lines(plain: Column) -> Column:
    """The masked lines of a document's plain lines. Nested steps work out each line once."""
    return F.transform(F.transform(plain, _spaced), _masked)


def with_lines(docs: DataFrame, min_docs: int, min_tokens: int, short_docs: int, long_bytes: int,
               text: str) -> DataFrame:
    """Each row (``doc``) with what the later steps need of its lines, worked out once and stored.

    ``line`` holds a hash of each plain line, ``template`` one of each masked line that differs, ``least`` the number
    of documents from which a line is boilerplate (0 for blank lines), and ``leaf`` the leaf of each distinct
    masked line.
    """
    def least(plain: Column) -> Column:
        return (F.when(plain == "", 0).when(F.octet_length(plain) >= long_bytes, 2)
                .when(_count(plain, " ") + 1 >= min_tokens, min_docs).otherwise(short_docs))

    rows = docs.select(F.struct("*").alias("doc"), F.transform(F.split(F.col(text), "\n"), _plain).alias("plain"))
    rows = rows.withColumn("masked", _masked_lines(F.col("plain")))
    return with_row_keys(rows.select(
        "doc", F.transform("plain", lambda p: F.xxhash64(p)).alias("line"), F.transform("plain", least).alias("least"),
        F.zip_with("plain", "masked", lambda p, m: F.when(p != m, F.xxhash64(m))).alias("template"),
        F.transform(F.array_distinct(F.filter("masked", lambda m: m != "")), _leaf).alias("leaf")))


def repeated_lines(rows: DataFrame) -> DataFrame:
    """Hashes (``line``) of the lines that recur word for word in enough documents."""
    return (rows.select(F.inline(F.array_distinct(F.arrays_zip("line", "least")))).where("least > 0")
            .groupBy("line", "least").count().where(F.col("count") >= F.col("least")).select("line"))


def recurring_lines(rows: DataFrame, min_docs: int, min_tokens: int, short_docs: int,
                    common: float, fixed: float, text: str) -> DataFrame:
    """Hashes (``line``) of the masked lines that recur themselves or whose template does.

    ``fixed``: share of a template's tokens that must be fixed. ``common``: share that a
    template must have of the documents with its rarest fixed token at that place.
    """
    busy = (rows.select(F.explode("leaf").alias("leaf")).groupBy("leaf").count()
            .where(F.col("count") >= min_docs).select("leaf").checkpoint())
    masked = _masked_lines(F.transform(F.split(F.col("doc")[text], "\n"), _plain))
    merged = (rows.select(F.explode(F.array_distinct(F.filter(masked, lambda m: m != ""))).alias("masked"))
              .withColumn("leaf", _leaf(F.col("masked"))).join(_small(busy), "leaf")
              .groupBy("leaf", "masked").agg(F.count("*").alias("docs"))
              .withColumn("tokens", _count(F.col("masked"), " ") + 1).checkpoint())
    least = F.when(F.col("tokens") >= min_tokens, min_docs).otherwise(short_docs)
    own = merged.where((F.col("docs") >= least) & (
        F.col("tokens") - _count(F.col("masked"), FIELD) >= fixed * F.col("tokens")))

    tokens = (merged.where(F.col("tokens") >= min_tokens)
              .select("leaf", F.xxhash64("masked").alias("line"), "docs", "tokens",
                      F.posexplode(F.split("masked", " ")).alias("place", "token"))
              .where(F.col("token") != FIELD)
              .select("line", "docs", "tokens", F.xxhash64("leaf", "place", "token").alias("part")))
    support = (tokens.groupBy("part").agg(F.sum("docs").alias("support"))
               .where(F.col("support") >= min_docs))
    # A template's fixed tokens have its documents and more, its fields' values mostly fewer.
    # So a line's template is found by leaving out its rarest tokens one by one. The hashes of
    # the tokens that stay, combined, stand for the set.
    by_support = Window.partitionBy("line").orderBy(F.desc("support"), "part")
    templates = (tokens.join(support, "part")
                 .withColumn("fixed", F.row_number().over(by_support))
                 .withColumn("template", F.bit_xor("part").over(
                     by_support.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                 .where(F.col("fixed") >= fixed * F.col("tokens"))
                 .select("line", "docs", "support", "template").checkpoint())
    recurring = (templates.groupBy("template").agg(F.sum("docs").alias("docs"), F.min("support").alias("support"))
                 .where((F.col("docs") >= min_docs) & (F.col("docs") >= common * F.col("support")))
                 .select("template"))
    return (templates.join(recurring, "template").select("line")
            .unionByName(own.select(F.xxhash64("masked").alias("line"))).distinct())


def drop_recurring_lines(docs: DataFrame, min_docs: int = 10, min_tokens: int = 4,
                         common: float = 0.1, fixed: float = 0.6, text: str = "text",
                         short_docs: int = 50, long_bytes: int = 200) -> DataFrame:
    """Documents without their boilerplate lines, with n_lines and n_dropped."""
    checkpoint_root(docs.sparkSession)
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = with_lines(docs.select(*columns), min_docs, min_tokens, short_docs, long_bytes, text)
    drop = (recurring_lines(rows, min_docs, min_tokens, short_docs, common, fixed, text)
            .unionByName(repeated_lines(rows)).distinct().checkpoint())
    hashes = rows.select(ROW_KEY, F.posexplode(F.arrays_zip("line", "template")).alias("place", "of"))
    hits = (hashes.select(ROW_KEY, "place", F.explode(F.array_compact(F.array("of.line", "of.template"))).alias("line"))
            .join(_small(drop), "line").groupBy(ROW_KEY).agg(F.collect_set("place").alias("drop")))
    value = F.col("doc")[text]
    kept = F.filter(F.split(value, "\n"), lambda x, i: ~F.array_contains("drop", i))
    cut = F.col("drop").isNotNull()
    n_lines = F.coalesce(F.size(F.split(value, "\n")), F.lit(0))
    return (rows.select(ROW_KEY, "doc").join(hits, ROW_KEY, "left")
            .select("doc", n_lines.alias("n_lines"), F.when(cut, kept).alias("kept"))
            .select(*[F.coalesce(F.array_join("kept", "\n"), value).alias(c) if c == text else F.col("doc")[c].alias(c)
                      for c in columns],
                    "n_lines", F.coalesce(F.col("n_lines") - F.size("kept"), F.lit(0)).alias("n_dropped")))
