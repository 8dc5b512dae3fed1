"""The bucketed ordered scans agree with plain window functions, also when a key
spans many buckets."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators.ordered import (add_order_buckets, neighbour_in_key, prefix_max_in_key,
                                        prefix_sum, running_count_in_key)

rows_st = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "x", "y"]),
                             st.one_of(st.none(), st.integers(-50, 50))),
                   min_size=1, max_size=60)


def frame(spark, rows):
    return spark.createDataFrame([(i * 7 + 3, k, v) for i, (k, v) in enumerate(rows)],
                                 "o long, k string, v long")


@settings(max_examples=20, deadline=None)
@given(rows_st)
def test_neighbours_and_prefix_match_windows(spark, rows):
    df = frame(spark, rows)
    w = Window.partitionBy("k").orderBy("o")
    want = (df.select("o", F.lead("v").over(w).alias("n"), F.lag("v").over(w).alias("p"),
                      F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"),
                      F.row_number().over(w).alias("c"),
                      F.max("v").over(Window.orderBy("o").rowsBetween(Window.unboundedPreceding, -1)).alias("g"))
            .orderBy("o").collect())
    nxt = neighbour_in_key(df, ["k"], ["o"], ["v"], "next", rows_per_bucket=3)
    prv = neighbour_in_key(df, ["k"], ["o"], ["v"], "prev", rows_per_bucket=3)
    pm = prefix_max_in_key(df, ["k"], ["o"], "v", "m", rows_per_bucket=3)
    rc = running_count_in_key(df, ["k"], ["o"], "c", rows_per_bucket=3)
    gm = prefix_max_in_key(df, [], ["o"], "v", "g", rows_per_bucket=3)
    got = {r.o: [r.next_v] for r in nxt.collect()}
    for r in prv.collect():
        got[r.o].append(r.prev_v)
    for r in pm.collect():
        got[r.o].append(r.m)
    for r in rc.collect():
        got[r.o].append(r.c)
    for r in gm.collect():
        got[r.o].append(r.g)
    assert [got[r.o] for r in want] == [[r.n, r.p, r.m, r.c, r.g] for r in want]


def test_buckets_are_contiguous_and_spread(spark):
    df = spark.range(1000).withColumnRenamed("id", "o")
    b = add_order_buckets(df, "o", "b", rows_per_bucket=100).groupBy("b").agg(
        F.min("o").alias("lo"), F.max("o").alias("hi"), F.count("*").alias("n")).orderBy("b").collect()
    assert len(b) >= 8
    assert all(x.hi < y.lo for x, y in zip(b, b[1:]))
    assert max(x.n for x in b) <= 200


def test_prefix_sum_descending(spark):
    df = spark.createDataFrame([(v, c) for v, c in [(5, 1), (3, 2), (9, 4), (1, 1)]], "v long, c long")
    got = {r.v: r.s for r in prefix_sum(df, ["v"], "c", "s", descending=True, rows_per_bucket=1).collect()}
    assert got == {9: 4, 5: 5, 3: 7, 1: 8}
