"""Removing training documents that contain benchmark passages.

Texts are read as lower-cased words. A window is ``WINDOW`` consecutive words of a
benchmark item, or the whole item if it is shorter. Each task builds suffix arrays over the
words of its shard of training text and looks every window up in them by binary search.
That gives all places where it occurs verbatim; matches that continue one another are
joined to the longest common passages.

A suffix is compared on as many words as a window has, which is all that the search needs.
Suffixes whose first words begin no window can't match and are left out before sorting.

The benchmark is sent to the tasks in blocks of at most ``BLOCK_BYTES`` of text, with one
pass over the corpus for each. What the passes find is joined by a key of each row's own, so
ids may be null or repeated. Null or empty texts have no words and are never
contaminated. Empty tables on either side work. Extra columns can be kept by name.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.texts import RangeHash, Texts, byte_codes, spans, text_chunks, with_arrays
from eventide.session import ROW_KEY, with_row_keys

WINDOW = 13
BLOCK_BYTES = 1 << 20
BLOOM_BITS = 22

_byte = np.arange(256)
WORD_BYTES = ((_byte >= 48) & (_byte < 58)) | ((_byte > 96) & (_byte < 123)) | (_byte > 127)
WORD_BYTES[65:91] = True  # upper case is lowered
CODES = byte_codes(13)
CODES[65:91] = CODES[97:123]


def word_codes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A code for each word, and the number of words before each text and after the last."""
    starts, ends = spans(WORD_BYTES[texts.data], texts.offsets)
    codes = RangeHash(CODES[texts.data]).of(starts, ends) | np.uint64(1)  # 0 is no word
    return codes, np.searchsorted(starts, texts.offsets)


def suffix_keys(codes: np.ndarray, at: np.ndarray, ends: np.ndarray, fill: int = 0) -> np.ndarray:
    """The words from each position, up to its end or a window's length, as sortable bytes."""
    where = at[:, None] + np.arange(WINDOW)
    inside = where < ends[:, None]
    keys = np.where(inside, codes[np.minimum(where, len(codes) - 1)], np.uint64(fill))
    return np.ascontiguousarray(keys.astype(">u8")).view(f"S{8 * WINDOW}").ravel()


class Windows:
    """The windows of a block of benchmark items."""

    def __init__(self, ids: Sequence[str], texts: Sequence[str | None]):
        codes, place, item, end = [], [], [], []
        for chunk in text_chunks(pa.array(texts, pa.large_string())):
            words, first = word_codes(chunk)
            done = sum(map(len, codes))
            codes.append(words)
            for k, (a, b) in enumerate(zip(first[:-1], first[1:])):
                if b > a:
                    starts = np.arange(a, max(b - WINDOW, a) + 1)
                    place.append(starts + done)
                    end.append(np.minimum(starts + WINDOW, b) + done)
                    item.append(np.full(len(starts), chunk.row + k))
        self.ids = list(ids)
        self.size = len(place)
        if not place:
            return
        codes, self.place, end = map(np.concatenate, (codes, place, end))
        self.item, self.length = np.concatenate(item), end - self.place
        self.low = suffix_keys(codes, self.place, end)
        self.high = suffix_keys(codes, self.place, end, 2**64 - 1)
        # Windows are recognised by their first words, as many as the shortest has, up to 4.
        self.lead = int(min(4, self.length.min()))
        self.starts = RangeHash(codes).of(self.place, self.place + self.lead)
        self.seen = np.zeros(1 << BLOOM_BITS, bool)
        self.seen[self.starts >> np.uint64(64 - BLOOM_BITS)] = True

    def matches(self, codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(word position, window) of every occurrence in the words of a shard."""
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not self.size or len(codes) < self.lead:
            return nothing
        at = np.arange(len(codes) - self.lead + 1)
        begins = RangeHash(codes).of(at, at + self.lead)
        at = np.flatnonzero(self.seen[begins >> np.uint64(64 - BLOOM_BITS)])
        at = at[np.isin(begins[at], self.starts)]
        if not len(at):
            return nothing
        ends = first[np.searchsorted(first, at, "right")]
        keys = suffix_keys(codes, at, ends)
        order = np.argsort(keys, kind="stable")  # the suffix array
        keys = keys[order]
        low, high = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        found = high - low
        window = np.repeat(np.arange(len(found)), found)
        within = np.arange(len(window)) - np.repeat(np.cumsum(found) - found, found)
        return at[order[np.repeat(low, found) + within]], window


def _passages(windows: Windows, place: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join matches of successive windows of an item at successive places: start, end, item."""
    item, shift = windows.item[window], place - windows.place[window]
    order = np.lexsort((place, shift, item))
    place, item, shift = place[order], item[order], shift[order]
    new = np.ones(len(place), bool)
    new[1:] = (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (place[1:] > place[:-1] + 1)
    head, last = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], [True] * bool(len(new))))
    return place[head], place[last] + windows.length[window[order][last]], item[head]


MATCHES = "n_words long, passages array<struct<start:int,end:int,item:string>>"


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: Sequence[str],
                  text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Add n_words and ``passages``: the longest common passages with benchmark items, as
    word ranges of the document, for one block of items."""
    rows = benchmark.select(F.col(item_id).cast("string"), text).toPandas()
    windows = docs.sparkSession.sparkContext.broadcast(Windows(rows.iloc[:, 0], [
        x if isinstance(x, str) else None for x in rows.iloc[:, 1]]))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        sought, n_words, found = windows.value, [], []
        for chunk in text_chunks(batch.column(text)):
            codes, first = word_codes(chunk)
            n_words.append(np.diff(first))
            lists: list[list] = [[] for _ in range(len(chunk))]
            start, end, item = _passages(sought, *sought.matches(codes, first)) if sought.size else ([],) * 3
            doc = np.searchsorted(first, start, "right") - 1
            for d, a, b, i in zip(doc, start, end, item):
                lists[d].append({"start": a - first[d], "end": b - first[d], "item": sought.ids[i]})
            found += lists
        struct = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("item", pa.string())])
        return [pa.array(np.concatenate(n_words), pa.int64()), pa.array(found, pa.list_(struct))]

    return with_arrays(docs, keep, MATCHES, compute)


def covered(passages: Column) -> Column:
    """Number of words inside any of the passages."""
    start = F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("hit"))
    return F.aggregate(F.array_sort(passages), start, lambda a, p: F.struct(
        F.greatest(a["reach"], p["end"]).alias("reach"),
        (a["hit"] + F.greatest(F.lit(0), p["end"] - F.greatest(a["reach"], p["start"]))).alias("hit")),
        lambda a: a["hit"])


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, share: int = 20,
                      keep: Sequence[str] | None = None, text: str = "text",
                      item_id: str = "item_id") -> DataFrame:
    """Add n_words, n_hit, items, longest and contaminated to the columns ``keep``.

    A word is hit if it lies inside an occurrence of a window. A document is contaminated
    if at least one word in ``share`` is hit. ``items`` are the benchmark items found,
    sorted, and ``longest`` is the length of the longest common passage in words.
    """
    own = ("n_words", "n_hit", "items", "longest", "contaminated", "passages")
    keep = [c for c in (keep or docs.columns) if c not in own]
    size = benchmark.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    block = F.pmod(F.xxhash64(item_id), F.lit(blocks))
    if blocks == 1:
        found = find_passages(docs, benchmark, keep, text, item_id)
    else:
        docs = with_row_keys(docs.select(*dict.fromkeys([*keep, text])))
        found = find_passages(docs, benchmark.where(block == 0), [*keep, ROW_KEY], text, item_id)
    for k in range(1, blocks):
        more = find_passages(docs.select(ROW_KEY, text), benchmark.where(block == k), [ROW_KEY], text, item_id)
        more = more.select(F.col(ROW_KEY).alias("_id"), F.col("passages").alias("_more")).where(F.size("_more") > 0)
        found = (found.join(more, found[ROW_KEY] == more["_id"], "left")
                 .withColumn("passages", F.concat("passages", F.coalesce("_more", F.array())))
                 .drop("_id", "_more"))
    return (found.withColumn("n_hit", covered(F.col("passages")))
            .withColumn("items", F.array_sort(F.array_distinct(F.col("passages.item"))))
            .withColumn("longest", F.coalesce(F.array_max(F.transform(
                "passages", lambda p: p["end"] - p["start"])), F.lit(0)))
            .withColumn("contaminated", (F.col("n_hit") > 0)
                        & (share * F.col("n_hit") >= F.col("n_words"))).drop("passages", ROW_KEY))
