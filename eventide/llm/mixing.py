"""Mixing the sources of a corpus to target weights.

Each source gets a share of all words by its weight. A source too small for its share is
repeated up to ``max_repeats`` times, and what it can't fill goes to the others by weight.
The target over the source's size is its repetition rate. A document is emitted
floor(rate) times, and once more if a draw hashed from its id falls below the fraction.

The draws of a source share one seed. Among a few seeds the one whose words come nearest
the target is used: every document keeps its chance, but a few very long documents no
longer decide how far the mix is off. Equal inputs always give equal mixes.

Null text has no words, a null source is a source of its own, and a document without words
is treated like any other of its source. An empty table gives an empty mix. Extra columns
are kept except those that the result defines.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import checkpoint_root

SEEDS = 16
BROADCAST_BYTES = 8 << 20
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Add ``target`` to a table of one row per source (source, source_size).

    Weights repeat over the sources in code point order, null last. Sources are taken by
    how soon they reach their limit as all shares grow together. A source is held at its
    limit if what is left for it and those after it, dealt by weight, would exceed it.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    limit = F.col("source_size") * F.lit(float(max_repeats))
    by_need = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before, every = by_need.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    ranked = (sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                      (rank % len(weights) + 1).cast("int")))
              .withColumn("limit", limit)
              .withColumn("left", F.sum("source_size").over(every)
                          - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
              .withColumn("level", F.col("left") / (F.sum("weight").over(every) - F.coalesce(
                  F.sum("weight").over(before), F.lit(0.0))))
              .withColumn("held", F.col("limit") <= F.col("level") * F.col("weight")))
    # The first source not held sets the level for itself and all after it.
    level = F.min(F.when(~F.col("held"), F.struct(F.col("limit") / F.col("weight"), "level")))
    return (ranked.withColumn("level", level.over(every)["level"])
            .select("source", "source_size", F.when(F.col("held"), F.col("limit"))
                    .otherwise(F.least("limit", F.col("level") * F.col("weight"))).alias("target")))


def _draw(id_col: str, seed: Column) -> Column:
    """Even draw from 0 to 1, fixed by the id and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), seed), 11) / F.lit(float(1 << 53))


def _copies(id_col: str, rate: Column, seed: Column) -> Column:
    whole = F.floor(rate)
    return (whole + (_draw(id_col, seed) < rate - whole).cast("int")).cast("int")


def mix_sources(docs: DataFrame, weights: Sequence[float], max_repeats: float = 3.0,
                text: str = "text", source: str = "source", id_col: str = "doc_id") -> DataFrame:
    """Add size, source_size, target (both of the source, in words), copies and taken.

    One pass counts words per document and keeps only ids, sources and counts. The plan,
    a row per source, is broadcast if it is small and joined like any table otherwise.
    """
    own = ("size", "source_size", "target", "copies", "taken", "_seed", "_source")
    docs = docs.select(*[c for c in docs.columns if c not in own])
    spark = docs.sparkSession
    checkpoint_root(spark)
    sized = docs.select(id_col, F.col(source).alias("source"),
                        word_count(F.col(text)).alias("size")).checkpoint()
    totals = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                            weights, max_repeats).checkpoint()
    small = (totals.agg(F.sum(F.coalesce(F.octet_length("source"), F.lit(0)) + 64)).first()[0]
             or 0) <= BROADCAST_BYTES
    side = F.broadcast if small else (lambda df: df)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)

    def with_plan(rows: DataFrame, plan: DataFrame, name: str) -> DataFrame:
        plan = plan.withColumnRenamed("source", "_source")
        return rows.join(side(plan), rows[name].eqNullSafe(plan["_source"])).drop("_source")

    tried = with_plan(sized, totals, "source").groupBy("source").agg(
        F.first("target").alias("target"), *[F.sum(F.col("size") * _copies(
            id_col, rate, F.lit(k))).alias(f"_{k}") for k in range(SEEDS)])
    best = reduce(F.least, [F.struct(F.abs(F.col(f"_{k}") - F.col("target")), F.lit(k).alias("seed"))
                            for k in range(SEEDS)])
    seeds = tried.select("source", best["seed"].alias("_seed"))
    plan = totals.join(seeds, totals["source"].eqNullSafe(seeds["source"])).select(
        totals["source"], "source_size", "target", "_seed").checkpoint()
    return (with_plan(docs, plan, source)
            .withColumn("size", word_count(F.col(text)))
            .withColumn("copies", _copies(id_col, rate, F.col("_seed")))
            .withColumn("taken", F.col("size") * F.col("copies")).drop("_seed"))


def emit_copies(mixed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it."""
    return (mixed.where("copies > 0")
            .select(*columns, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy"))
            .drop("_copy"))
