"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of (a, b); a component is its smallest node.

    Alternating star contraction: each round links every node's neighbours to the smallest
    node among them, so paths shrink by halves. Minimums are summed map-side before they are
    joined back, which keeps hubs cheap. Each round is checkpointed to the shared folder.
    """
    checkpoint_root(edges.sparkSession)

    def star(both: DataFrame, larger: bool) -> DataFrame:
        """Link the neighbours on one side of each node to the smallest near it."""
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        near = both.join(low, "a")
        links = near.where(F.col("b") > F.col("a")) if larger else near.where(F.col("b") < F.col("a"))
        out = links.select(F.col("b").alias("a"), F.col("low").alias("b"))
        if not larger:
            out = out.unionByName(low.select("a", F.col("low").alias("b")))
        return out.where("a != b").distinct()

    def turned(e: DataFrame) -> DataFrame:
        return e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))

    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        "a != b").distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.col("b").cast("decimal(38,0)")),
                          F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
        wide = star(turned(links), larger=True)
        links = star(wide, larger=False).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
