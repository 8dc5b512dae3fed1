"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

A document's fingerprint has 64 bits. A bit is set if it is set in more than half of the
hashes of the document's word shingles. Fingerprints that differ in few bits are linked,
and linked documents form groups.

Fingerprints are searched in a hierarchical index. Sorted by Gray rank, neighbours share
most of their bits. Each node keeps the bits that all fingerprints below it have in common,
so two nodes whose common bits already differ too much are pruned with all that is below
them; the remaining pairs are opened level by level down to single fingerprints.

To spread the search, the bits are cut into one band more than may differ. Two linked
fingerprints agree in at least one band, and each band's values are dealt to groups that
are indexed on their own. Equal fingerprints are merged first. A group reports a spanning
set of links, not all pairs, and nodes that are already connected are not compared again;
groups of thousands of near copies thus stay cheap and no link is lost.

A document with fewer words than a shingle is one shingle. Null text or text without words
has fingerprint 0 and is linked like any other. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.graph import components
from eventide.llm.texts import text_chunks, with_arrays
from eventide.session import ROW_KEY, checkpoint_root, with_row_keys

BITS = 64
FANOUT = 8
GROUP_ROWS = 8192
PAIRS_AT_ONCE = 1 << 13
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: bytes, shingle: int, seed: int = 42) -> int:
    """SimHash of one text's word shingles, repeats included."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    end = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    start = np.append(0, end[:-1] + 1)
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(
        start[:len(words) - size + 1].tolist(), end[size - 1:].tolist())], np.uint64)
    # Bits of 255 hashes at a time fit into bytes that add up without widening.
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    counts = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, keep: Sequence[str], shingle: int = 4,
                      text: str = "text") -> DataFrame:
    """Add ``simhash``, the fingerprint as a signed 64-bit integer."""
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [fingerprint(chunk.text(i), shingle)
                 for chunk in text_chunks(batch.column(text)) for i in range(len(chunk))]
        return [pa.array(np.array(found, np.uint64).view(np.int64))]

    return with_arrays(docs, keep, "simhash long", compute)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class _Forest:
    """Union-find over array positions, joined many pairs at a time."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def linked(codes: np.ndarray, most: int) -> np.ndarray:
    """For each distinct code the position of a code that stands for its connected group."""
    n = len(codes)
    order = np.argsort(gray_rank(codes), kind="stable")
    sorted_codes, forest = codes[order], _Forest(n)
    for step in range(1, min(FANOUT, n)):  # near copies mostly lie side by side
        close = np.flatnonzero(np.bitwise_count(sorted_codes[step:] ^ sorted_codes[:-step]) <= most)
        forest.join(close, close + step)

    # Per level: bits set in all codes of a node, and bits set in any.
    every, some = [sorted_codes], [sorted_codes]
    while len(every[-1]) > FANOUT:
        cut = np.arange(0, len(every[-1]), FANOUT)
        every.append(np.bitwise_and.reduceat(every[-1], cut))
        some.append(np.bitwise_or.reduceat(some[-1], cut))

    def groups() -> list[tuple[np.ndarray, np.ndarray]]:
        """Per level: smallest and largest group root below each node."""
        out = [(forest.root, forest.root)]
        for level in every[1:]:
            cut = np.arange(0, len(out[-1][0]), FANOUT)
            out.append((np.minimum.reduceat(out[-1][0], cut), np.maximum.reduceat(out[-1][1], cut)))
        return out

    top = len(every) - 1
    a, b = np.triu_indices(len(every[top]))
    todo, below = [(top, a, b)], groups()
    while todo:
        level, a, b = todo.pop()
        if len(a) > PAIRS_AT_ONCE:
            todo += [(level, a[i:i + PAIRS_AT_ONCE], b[i:i + PAIRS_AT_ONCE])
                     for i in range(0, len(a), PAIRS_AT_ONCE)]
            continue
        differ = (every[level][a] & ~some[level][b]) | (every[level][b] & ~some[level][a])
        low, high = below[level]
        joined = (low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b])
        open_ = (np.bitwise_count(differ) <= most) & ~joined
        a, b = a[open_], b[open_]
        if level == 0:
            if len(a):
                forest.join(a, b)
                below = groups()
            continue
        child = np.arange(FANOUT)
        a = (a[:, None, None] * FANOUT + child[:, None] + 0 * child).ravel()
        b = (b[:, None, None] * FANOUT + 0 * child[:, None] + child).ravel()
        size = len(every[level - 1])
        real = (a < size) & (b < size) & (a <= b if level > 1 else a < b)
        if real.any():
            todo.append((level - 1, a[real], b[real]))
    out = np.empty(n, np.int64)
    out[order] = order[forest.root]
    return out


def fingerprint_links(codes: DataFrame, most: int) -> DataFrame:
    """Links (a, b) between the ids of near fingerprints, enough to connect each group.

    ``codes``: distinct ``simhash`` and an ``id`` each.
    """
    bands = most + 1
    n = codes.count()
    # Groups of about GROUP_ROWS, by as many leading bits of a band as that takes.
    bits = min(BITS // bands, max(0, math.ceil(math.log2(max(n, 1) / GROUP_ROWS))))
    keys = [F.shiftrightunsigned("simhash", BITS - k * (BITS // bands) - bits).bitwiseAND((1 << bits) - 1)
            for k in range(bands if bits else 1)]
    dealt = codes.select("id", "simhash", F.posexplode(F.array(*keys)).alias("band", "key"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["id"].to_numpy()
        near = linked(group["simhash"].to_numpy().view(np.uint64), most)
        other = near != np.arange(len(near))
        return pd.DataFrame({"a": ids[other], "b": ids[near[other]]})

    return dealt.groupBy("band", "key").applyInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, most: int = 4, text: str = "text",
                    id_col: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """(id, simhash, component_id) per document, and its columns ``keep``.

    ``component_id`` is the smallest id that can be reached over links, itself included.
    """
    checkpoint_root(docs.sparkSession)
    prints = with_fingerprints(docs.select(id_col, *keep, text), [id_col, *keep], shingle, text).checkpoint()
    codes = prints.groupBy("simhash").agg(F.min(id_col).alias("id")).checkpoint()
    groups = components(fingerprint_links(codes, most))
    codes = codes.join(groups, codes["id"] == groups["node"], "left").select(
        F.col("simhash").alias("_simhash"), F.coalesce("component", "id").alias("component_id"))
    return prints.join(codes, prints["simhash"] == codes["_simhash"]).drop("_simhash")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, most: int = 4, text: str = "text",
                     id_col: str = "doc_id") -> DataFrame:
    """The document with the smallest id of each group, with its columns as they were.

    Ids may be null, which counts as largest, or repeated; one row of a group stays.
    """
    rows = with_row_keys(docs)
    groups = near_duplicates(rows, shingle, most, text, ROW_KEY, [id_col])
    order = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), ROW_KEY)
    first = groups.groupBy("component_id").agg(F.min(order).alias("first")).select(f"first.{ROW_KEY}")
    return rows.join(first, ROW_KEY, "left_semi").drop(ROW_KEY)
