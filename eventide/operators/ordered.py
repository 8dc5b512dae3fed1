"""Order-dependent scans that scale past one task.

A window such as ``lead(ts) OVER (PARTITION BY id ORDER BY seq)`` sends every row of a
key to one task, and a global running maximum (no ``PARTITION BY``) sends the whole
table to one task. Both fail when a key holds a large share of the data.

The scans here cut the order column into contiguous buckets by approximate
quantiles. Each (key, bucket) segment is scanned with an ordinary window in its own
task; a small per-segment summary carries values across segment borders. The summary has at most ``keys x buckets`` rows, and one key contributes at most
``buckets`` rows, so a hot key costs many small tasks instead of one huge one. With
no key the summary has one row per bucket and is broadcast; its size is bounded by
``max_buckets``.

Order columns must be non-null and, together with the key, unique.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_order_bucket"
ROWS_PER_BUCKET_CONF = "eventide.scan.rowsPerBucket"
DEFAULT_ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 100_000


def _bucket_count(df: DataFrame, n: int, rows_per_bucket: int | None, min_buckets: int) -> int:
    """Buckets of about ``rows_per_bucket`` rows, and at least ``min_buckets``."""
    if rows_per_bucket is None:
        rows_per_bucket = int(df.sparkSession.conf.get(ROWS_PER_BUCKET_CONF,
                                                       str(DEFAULT_ROWS_PER_BUCKET)))
    wanted = max(math.ceil(n / max(rows_per_bucket, 1)), min_buckets)
    return int(min(max(wanted, 1), MAX_BUCKETS, max(n, 1)))


def parallel_buckets(df: DataFrame) -> int:
    """Bucket floor for scans without a key: one bucket per core, so even a small
    table is scanned in parallel."""
    return df.sparkSession.sparkContext.defaultParallelism


def bounded_partitions(df: DataFrame) -> int:
    """Number of partitions that hold about as many rows each as a bucket, however large ``df`` is."""
    return _bucket_count(df, df.count(), None, parallel_buckets(df))


def order_splits(df: DataFrame, order_col: str, rows_per_bucket: int | None = None,
                 min_buckets: int = 1) -> list[float]:
    """Cut points that split ``order_col`` into contiguous ranges of similar row counts.

    Two small jobs over the one column: a row count, then approximate quantiles of a
    bounded random sample (about 200 rows per bucket), which is enough to balance
    buckets without ranking every row.
    """
    values = df.select(F.col(order_col).cast("double").alias("x")).where(F.col("x").isNotNull())
    n = values.count()
    k = _bucket_count(df, n, rows_per_bucket, min_buckets)
    if k <= 1:
        return []
    target = max(20_000, 200 * k)
    if n > target:
        values = values.sample(fraction=min(1.0, 1.5 * target / n), seed=17)
    probs = [i / k for i in range(1, k)]
    cuts = values.agg(F.percentile_approx("x", probs, max(1_000, 20 * k))).first()[0] or []
    return sorted({float(c) for c in cuts if c is not None and not math.isnan(c)})


def with_order_bucket(df: DataFrame, order_col: str, splits: list[float],
                      bucket_col: str = BUCKET) -> DataFrame:
    """Add ``bucket_col``, the index of the range of ``splits`` holding ``order_col``."""
    if not splits:
        return df.withColumn(bucket_col, F.lit(0))
    tmp = f"{bucket_col}_x"
    bucketizer = Bucketizer(splits=[-math.inf, *splits, math.inf], inputCol=tmp,
                            outputCol=bucket_col, handleInvalid="keep")
    out = bucketizer.transform(df.withColumn(tmp, F.col(order_col).cast("double")))
    return out.withColumn(bucket_col, F.col(bucket_col).cast("int")).drop(tmp)


def add_order_buckets(df: DataFrame, order_col: str, bucket_col: str = BUCKET,
                      rows_per_bucket: int | None = None, min_buckets: int = 1) -> DataFrame:
    """Add ``bucket_col``: contiguous ranges of ``order_col`` holding similar row counts.

    The bucket never decreases as ``order_col`` grows, so scanning buckets in order
    and rows in order inside each bucket follows ``order_col``. Add it once and pass
    ``bucket_col`` to every scan over the same order, so the cut points are computed
    once. Scans without a key should ask for ``min_buckets = parallel_buckets(df)``.
    """
    return with_order_bucket(df, order_col,
                             order_splits(df, order_col, rows_per_bucket, min_buckets), bucket_col)


def _ensure_bucket(df: DataFrame, order_cols: Sequence[str], bucket_col: str | None,
                   rows_per_bucket: int | None, keys: Sequence[str] = ()) -> tuple[DataFrame, str, bool]:
    if bucket_col is not None:
        return df, bucket_col, False
    floor = 1 if keys else parallel_buckets(df)
    return add_order_buckets(df, order_cols[0], BUCKET, rows_per_bucket, floor), BUCKET, True


def _seg_window(keys: Sequence[str], bucket: str, order_cols: Sequence[str]):
    return Window.partitionBy(*keys, bucket).orderBy(*order_cols)


def _bucket_window(keys: Sequence[str], bucket: str):
    return Window.partitionBy(*keys).orderBy(bucket) if keys else Window.orderBy(bucket)


def _join_back(df: DataFrame, summary: DataFrame, keys: Sequence[str], bucket: str) -> DataFrame:
    """Left-join the per-segment summary onto the rows.

    Null-safe equality keeps Spark from inferring not-null filters on the summary
    side, so both sides stay on the same shuffle (it is reused) and null keys join
    like any other key. Without keys the summary holds one row per bucket (at most
    ``MAX_BUCKETS``) and is broadcast.
    """
    names = [*keys, bucket]
    values = [c for c in summary.columns if c not in names]
    side = summary.select(*[F.col(c).alias(f"_sj_{c}") for c in names], *values)
    if not keys:
        side = F.broadcast(side)
    cond = None
    for c in names:
        eq = F.col(c).eqNullSafe(F.col(f"_sj_{c}"))
        cond = eq if cond is None else cond & eq
    return df.join(side, cond, "left").drop(*[f"_sj_{c}" for c in names])


def neighbour_in_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                     cols: Sequence[str], direction: str = "next", prefix: str | None = None,
                     bucket_col: str | None = None,
                     rows_per_bucket: int | None = None) -> DataFrame:
    """Add the values of ``cols`` from the next (or previous) row of the same key.

    Equivalent to ``lead``/``lag`` over ``PARTITION BY keys ORDER BY order_cols`` but
    spread over (key, bucket) segments. Adds ``{prefix}{c}`` for each column and
    ``{prefix}exists``; all are null/false when there is no such row. The bucket
    is cut on ``order_cols[0]``, so rows tied on it stay in one segment.
    """
    if direction not in ("next", "prev"):
        raise ValueError("direction must be 'next' or 'prev'")
    prefix = prefix if prefix is not None else f"{direction}_"
    df, bucket, added = _ensure_bucket(df, order_cols, bucket_col, rows_per_bucket, keys)
    shift, opposite = (F.lead, F.lag) if direction == "next" else (F.lag, F.lead)
    packed = F.struct(*[F.col(c).alias(c) for c in cols], F.lit(True).alias("_present"))
    w = _seg_window(keys, bucket, order_cols)
    inner = df.withColumn("_nb", shift(packed).over(w))
    # A segment's rows find their neighbours in place, but for the one at its far end. That
    # row's neighbour is the near end of another segment of the key, so only the ends, at most
    # two rows per segment, pass through a window over the whole key.
    inner = inner.withColumn("_near_end", opposite(F.lit(1)).over(w).isNull())
    settled = inner.where(F.col("_nb").isNotNull()).drop("_near_end")
    ends = inner.where(F.col("_nb").isNull() | F.col("_near_end"))
    across = Window.partitionBy(*keys).orderBy(bucket, *order_cols)
    far = (ends.withColumn("_other", shift(packed).over(across)).where(F.col("_nb").isNull())
           .withColumn("_nb", F.col("_other")).drop("_other", "_near_end"))
    out = settled.unionByName(far)
    out = out.select(*df.columns, *[F.col(f"_nb.{c}").alias(f"{prefix}{c}") for c in cols],
                     F.coalesce(F.col("_nb._present"), F.lit(False)).alias(f"{prefix}exists"))
    return out.drop(bucket) if added else out


def prefix_max_in_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                      value: str | Column, out_col: str, inclusive: bool = False,
                      bucket_col: str | None = None,
                      rows_per_bucket: int | None = None) -> DataFrame:
    """Add ``out_col``: max of ``value`` over earlier rows of the key (this one too if
    ``inclusive``). Nulls are ignored; null when no such row has a value. ``keys`` may
    be empty for a running maximum over the whole table.
    """
    df, bucket, added = _ensure_bucket(df, order_cols, bucket_col, rows_per_bucket, keys)
    v = F.col(value) if isinstance(value, str) else value
    df = df.withColumn("_pm_v", v)
    end = Window.currentRow if inclusive else -1
    w = _seg_window(keys, bucket, order_cols).rowsBetween(Window.unboundedPreceding, end)
    inner = df.withColumn("_pm_in", F.max("_pm_v").over(w))
    seg = df.groupBy(*keys, bucket).agg(F.max("_pm_v").alias("_pm_seg"))
    seg = seg.select(*keys, bucket, F.max("_pm_seg").over(
        _bucket_window(keys, bucket).rowsBetween(Window.unboundedPreceding, -1)).alias("_pm_carry"))
    out = _join_back(inner, seg, keys, bucket)
    out = out.withColumn(out_col, F.greatest(F.col("_pm_carry"), F.col("_pm_in")))
    out = out.drop("_pm_v", "_pm_in", "_pm_carry")
    return out.drop(bucket) if added else out


def running_count_in_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                         out_col: str, bucket_col: str | None = None,
                         rows_per_bucket: int | None = None) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row within its key (``row_number``)."""
    df, bucket, added = _ensure_bucket(df, order_cols, bucket_col, rows_per_bucket, keys)
    inner = df.withColumn("_rc_in", F.row_number().over(_seg_window(keys, bucket, order_cols)))
    seg = df.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_rc_seg"))
    seg = seg.select(*keys, bucket, F.sum("_rc_seg").over(
        _bucket_window(keys, bucket).rowsBetween(Window.unboundedPreceding, -1)).alias("_rc_carry"))
    out = _join_back(inner, seg, keys, bucket)
    out = out.withColumn(out_col, (F.coalesce(F.col("_rc_carry"), F.lit(0)) + F.col("_rc_in"))
                         .cast("long"))
    out = out.drop("_rc_in", "_rc_carry")
    return out.drop(bucket) if added else out


def running_xor_in_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                       cols: Sequence[str], bucket_col: str | None = None,
                       rows_per_bucket: int | None = None) -> DataFrame:
    """Replace each of the whole-number columns ``cols`` by the xor of its values over the key's
    rows up to this one."""
    df, bucket, added = _ensure_bucket(df, order_cols, bucket_col, rows_per_bucket, keys)
    w = _seg_window(keys, bucket, order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = df.withColumns({c: F.bit_xor(c).over(w) for c in cols})
    before = _bucket_window(keys, bucket).rowsBetween(Window.unboundedPreceding, -1)
    seg = df.groupBy(*keys, bucket).agg(*[F.bit_xor(c).alias(f"_rx_{c}") for c in cols])
    seg = seg.select(*keys, bucket, *[F.bit_xor(f"_rx_{c}").over(before).alias(f"_rx_{c}") for c in cols])
    out = _join_back(inner, seg, keys, bucket)
    out = out.withColumns({c: F.col(c).bitwiseXOR(F.coalesce(F.col(f"_rx_{c}"), F.lit(0))) for c in cols})
    out = out.drop(*[f"_rx_{c}" for c in cols])
    return out.drop(bucket) if added else out


def prefix_sum(df: DataFrame, order_cols: Sequence[str], value: str, out_col: str,
               descending: bool = False, inclusive: bool = True,
               rows_per_bucket: int | None = None) -> DataFrame:
    """Running sum of ``value`` over the whole table in order (``descending`` reverses it)."""
    key = order_cols[0]
    flipped = df.withColumn("_ps_o", -F.col(key) if descending else F.col(key))
    order = ["_ps_o", *[c for c in order_cols[1:]]]
    b = add_order_buckets(flipped, "_ps_o", BUCKET, rows_per_bucket, parallel_buckets(df))
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    inner = b.withColumn("_ps_in", F.sum(value).over(w))
    seg = b.groupBy(BUCKET).agg(F.sum(value).alias("_ps_seg"))
    seg = seg.select(BUCKET, F.sum("_ps_seg").over(
        Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)).alias("_ps_carry"))
    out = inner.join(F.broadcast(seg), on=BUCKET, how="left")
    out = out.withColumn(out_col, F.coalesce(F.col("_ps_carry"), F.lit(0))
                         + F.coalesce(F.col("_ps_in"), F.lit(0)))
    return out.drop("_ps_o", "_ps_in", "_ps_carry", BUCKET)
