"""How often the tokens of two tokenizers cover the same text.

Both tokenizers cut a text into tokens. Where tokens of both end at the same byte, the text
is cut into groups, and all tokens of one that share a group with tokens of the other are
linked. ``count_links`` counts, for each pair of token ids, the documents that hold it
linked; ``align`` adds each document's groups and looks those counts up.

Counts are kept in dense vectors. The pairs are dealt into shards by their first id, and a
minimal perfect hash numbers the distinct pairs of each. The tasks' counts are scattered
into vectors by that number and summed in a tree. Beside each count lies its pair, so that
an unknown pair is never mistaken for a known one. There are at most as many pairs as the
product of both vocabularies, however large the corpus.

``align`` works through the texts a second time. It sends ``BLOCK_BYTES`` of vectors to the
tasks at once and takes one more pass for each further block.

Null and empty texts, and texts that either tokenizer changes, have no tokens: all numbers
are 0 and ``groups`` is empty. An empty table gives an empty result.
"""

from __future__ import annotations

import json
import pickle
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from eventide.llm.texts import byte_letters, mix, text_chunks
from eventide.session import ROW_KEY, new_work_dir, with_row_keys

SHARDS = 128
FAN = 32
CHUNK_BYTES = 1 << 23
BLOCK_BYTES = 1 << 28
HELD_PAIRS = 1 << 22
SECOND_IDS = 1 << 15  # a pair is first id * SECOND_IDS + second id
COUNTS = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"

# How byte-level tokenizers of this family cut a text before they merge bytes.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Places at which no token of either tokenizer can go on: before a space that follows or starts a word.
CUT = re.compile(r"(?<=\S)(?= )|(?<=[^ ])(?= \S)")
SPACES = {c for c in map(chr, range(0x3001)) if c.isspace()}


class Tokenizers:
    """A byte-level tokenizer (a ``tokenizers`` definition) and a sentencepiece model."""

    def __init__(self, byte_spec: str, piece_model: bytes):
        import sentencepiece
        import tiktoken

        spec = json.loads(byte_spec)
        letters = byte_letters()
        special = {t["content"] for t in spec.get("added_tokens", [])}
        ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in spec["model"]["merges"]]
        ids = [ranks[bytes(letters[c] for c in t)] for t in merged]
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"] or ids != sorted(ids):
            raise ValueError("the first tokenizer must be byte-level, without normalizer and with ids in merge order")
        self.first = tiktoken.Encoding("first", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        self.first_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.first_bytes[list(ranks.values())] = [len(t) for t in ranks]
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        n = self.second.get_piece_size()
        if n > SECOND_IDS:
            raise ValueError(f"the second tokenizer may have {SECOND_IDS} ids at most")
        self.pieces = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in enumerate(map(self.second.id_to_piece, range(n)))]
        self.piece_bytes = np.array([len(p) for p in self.pieces])
        self.space = self.second.piece_to_id("▁")
        if any(re.search("[^▁]▁", self.second.id_to_piece(i)) for i in range(n)):
            raise ValueError("the second tokenizer must not have pieces that reach into the next word")
        ids = range(max(n, len(self.first_bytes)))
        self.written = np.array([[f"{i}{end}" for i in ids] for end in ",|;"], object)


@lru_cache(1)
def _tokenizers(byte_spec: str, piece_model: bytes) -> Tokenizers:
    return Tokenizers(byte_spec, piece_model)


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of ranges, one range after the other."""
    before = np.cumsum(size) - size
    return np.repeat(start - before, size) + np.arange(size.sum())


class Words(NamedTuple):
    """The distinct words of a chunk, aligned. Word i has the links ``links[at[i]:at[i + 1]]``."""

    right: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    at: np.ndarray
    links: np.ndarray
    written: list[str]


def align_words(words: Sequence[str], tools: Tokenizers, write: bool) -> Words:
    """Align words, each taken with a space before it."""
    n = len(words)
    second = [ids or [tools.space] for ids in tools.second.encode(list(words), num_threads=1)]
    text = [b" " + w.encode() for w in words]
    right = np.ones(n, bool)
    piece = tools.pieces.__getitem__
    if b"".join(map(piece, chain.from_iterable(second))) != b"".join(text):
        right = np.array([b"".join(map(piece, ids)) == t for ids, t in zip(second, text)])
    # Words next to white space are encoded on their own, all others in one go.
    alone = np.array([w[:1].isspace() or w[-1:].isspace() or not w for w in words], bool)
    order = np.concatenate([np.flatnonzero(right & ~alone), np.flatnonzero(right & alone)])
    joined = b"".join(text[i] for i in np.flatnonzero(right & ~alone)).decode()
    first = [tools.first.encode_to_numpy(joined, disallowed_special=()).astype(np.int64)]
    first += [np.array(tools.first.encode_ordinary(text[i].decode()), np.int64) for i in np.flatnonzero(right & alone)]
    a = np.concatenate(first)
    b = np.fromiter(chain.from_iterable(second[i] for i in order), np.int64)

    word_end = np.cumsum(np.array([len(text[i]) for i in order], np.int64))
    end_a, end_b = np.cumsum(tools.first_bytes[a]), np.cumsum(tools.piece_bytes[b])
    group_end = np.intersect1d(end_a, end_b, assume_unique=True)
    group_a, group_b = np.searchsorted(group_end, end_a), np.searchsorted(group_end, end_b)
    size_a, size_b = np.bincount(group_a, minlength=len(group_end)), np.bincount(group_b, minlength=len(group_end))
    start_a, start_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b
    pairs = size_a * size_b
    g = np.repeat(np.arange(len(group_end)), pairs)
    k = np.arange(len(g)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
    links = a[start_a[g] + k // size_b[g]] * SECOND_IDS + b[start_b[g] + k % size_b[g]]

    word = np.searchsorted(word_end, group_end)  # of each group

    def per_word(values: np.ndarray) -> np.ndarray:
        out = np.zeros(n, np.int64)
        np.add.at(out, order[word], values)
        return out

    n_links = per_word(pairs)
    written = [""] * n
    if write:
        # Each group's ids of the first tokenizer come before those of the second.
        parts = np.empty(len(a) + len(b), object)
        parts[np.arange(len(a)) + start_b[group_a]] = np.where(end_a == group_end[group_a], *tools.written[[1, 0]][:, a])
        parts[np.arange(len(b)) + (start_a + size_a)[group_b]] = np.where(
            end_b == group_end[group_b], *tools.written[[2, 0]][:, b])
        parts = parts.tolist()
        ends = np.cumsum(per_word(size_a + size_b)[order]).tolist()
        for i, start, end in zip(order.tolist(), [0, *ends], ends):
            written[i] = "".join(parts[start:end])
    # Links lie in the order of ``order``; put them back into the order of the words.
    at = np.concatenate([[0], np.cumsum(n_links)])
    start = np.zeros(n, np.int64)
    start[order] = np.cumsum(n_links[order]) - n_links[order]
    return Words(right, per_word(size_a), per_word(size_b), per_word(np.ones_like(pairs)), at,
                 links[_ranges(start, n_links)], written)


class Chunk(NamedTuple):
    """Aligned texts: text i has the words ``used[at[i]:at[i + 1]]``."""

    words: Words
    used: np.ndarray
    at: np.ndarray
    right: np.ndarray


def align_texts(texts: Sequence[str], tools: Tokenizers, write: bool = False) -> Chunk:
    """Align texts by their distinct words."""
    cut = [t.split(" ") if t else [] for t in texts]
    index: dict[str, int] = {}
    for i, words in enumerate(cut):
        # White space on both sides of a cut could belong to one token.
        if "" in words or {w[-1] for w in words} & SPACES:
            cut[i] = [w[1:] for w in CUT.split(" " + texts[i])]
    for words in cut:
        index.update(dict.fromkeys(words))
    for i, w in enumerate(index):
        index[w] = i
    at = np.concatenate([[0], np.cumsum([len(w) for w in cut])]).astype(np.int64)
    used = np.fromiter(map(index.__getitem__, chain.from_iterable(cut)), np.int64, at[-1])
    words = align_words(list(index), tools, write)
    wrong = np.concatenate([[0], np.cumsum(~words.right[used])])
    return Chunk(words, used, at, (wrong[at[1:]] == wrong[at[:-1]]) & (at[1:] > at[:-1]))


def _chunks(batch: pa.RecordBatch, text: str) -> Iterator[tuple[int, list[str]]]:
    for chunk in text_chunks(batch.column(text), CHUNK_BYTES, 1 << 20):
        yield chunk.row, [chunk.text(i).decode() for i in range(len(chunk))]


def _pairs_of_documents(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked pairs of a chunk and how many of its documents hold each."""
    words, n = chunk.words, len(chunk.words.right)
    doc = np.repeat(np.arange(len(chunk.right)), np.diff(chunk.at))
    keep = chunk.right[doc]
    doc, word = np.divmod(np.unique(doc[keep] * n + chunk.used[keep]), n)
    size = np.diff(words.at)[word]
    links = words.links[_ranges(words.at[word], size)]
    distinct, links = np.unique(links, return_inverse=True)
    held = np.unique(np.repeat(doc, size) * len(distinct) + links)
    return distinct, np.bincount(held % max(len(distinct), 1), minlength=len(distinct))


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    pairs, at = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
    total = np.zeros(len(pairs), np.int64)
    np.add.at(total, at, np.concatenate([n for _, n in parts]))
    return pairs, total


class PerfectHash:
    """Gives each of n distinct keys its own number below n.

    On each level the keys are thrown into twice as many slots. A key that is alone in its slot
    stays there, and the others go on to the next level. A key's number is the count of taken
    slots before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, before = [], 0
        while len(keys):
            slots = -(-2 * len(keys) // 64) * 64
            at = self._slot(keys, len(self.levels), slots)
            taken = np.bincount(at, minlength=slots) == 1
            bits = np.packbits(taken, bitorder="little").view("<u8")
            counts = np.cumsum(np.bitwise_count(bits), dtype=np.int64)
            self.levels.append((bits, np.concatenate([[before], before + counts[:-1]]).astype(np.uint32)))
            before += int(counts[-1])
            keys = keys[~taken[at]]

    @staticmethod
    def _slot(keys: np.ndarray, level: int, slots: int) -> np.ndarray:
        seeded = (keys.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        return (mix(mix(seeded) + np.uint64(level)) % np.uint64(slots)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; any number, or -1, for other keys."""
        out, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (bits, before) in enumerate(self.levels):
            at = self._slot(keys[left], level, 64 * len(bits))
            block, bit = at >> 6, (at & 63).astype(np.uint64)
            taken = (bits[block] >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(bits[block] & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[taken]] = (before[block] + below)[taken]
            left = left[~taken]
        return out


class PairCounts(NamedTuple):
    """A shard's count vector: ``counts`` has twice the count, plus one for an id's highest."""

    hash: PerfectHash
    keys: np.ndarray
    counts: np.ndarray

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = self.hash.numbers(pairs)
        known = (at >= 0) & (self.keys[at] == pairs)
        found = np.where(known, self.counts[at], 0)
        return found >> 1, (found & 1).astype(bool)


def count_links(docs: DataFrame, byte_spec: str, piece_model: bytes, text: str = "text") -> DataFrame:
    """(shard, hash, pairs, counts): in how many documents each pair of ids is linked.

    One row per shard that has pairs, for ``read_counts``.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((byte_spec, piece_model))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools, parts = _tokenizers(*shared.value), []
        for batch in batches:
            for _, texts in _chunks(batch, "text"):
                parts.append(_pairs_of_documents(align_texts(texts, tools)))
                if sum(len(p) for p, _ in parts) > HELD_PAIRS:
                    parts = [_summed(parts)]
        if not parts:
            return
        pairs, n = _summed(parts)
        shard = pairs // SECOND_IDS % SHARDS
        for s in np.unique(shard).tolist():
            mine = shard == s
            yield pa.RecordBatch.from_arrays([
                pa.array([s], pa.int32()), pa.array([TaskContext.get().partitionId()], pa.int64()),
                pa.array([pairs[mine]], pa.list_(pa.int64())), pa.array([n[mine]], pa.list_(pa.int64()))],
                ["shard", "part", "pairs", "n"])

    path = new_work_dir(spark, "token-pairs")
    docs.select(F.col(text).alias("text")).mapInArrow(
        count, "shard int, part long, pairs array<long>, n array<long>").write.parquet(path)
    counted = spark.read.parquet(path)

    def number(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows["pair"].to_numpy()
        found = PerfectHash(keys)
        ordered = np.empty_like(keys)
        ordered[found.numbers(keys)] = keys
        return pd.DataFrame({"of": rows["shard"][:1], "hash": [pickle.dumps(found)], "keys": [ordered.tobytes()]})

    path = new_work_dir(spark, "pair-numbers")
    (counted.select("shard", F.explode("pairs").alias("pair")).distinct().groupBy("shard")
     .applyInPandas(number, "of int, hash binary, keys binary").write.parquet(path))
    numbered = spark.read.parquet(path)

    def scatter(rows: pd.DataFrame) -> pd.DataFrame:
        found = pickle.loads(rows["hash"].iloc[0])
        total = np.zeros(rows["size"].iloc[0], np.int64)
        for pairs, n in zip(rows["pairs"], rows["n"]):
            total[found.numbers(pairs)] += n
        return _vector(rows, total)

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.frombuffer(rows["counts"].iloc[0], np.int64).copy()
        for more in rows["counts"].iloc[1:]:
            total += np.frombuffer(more, np.int64)
        return _vector(rows, total)

    def _vector(rows: pd.DataFrame, total: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"shard": rows["shard"][:1], "part": rows["part"].iloc[0] // FAN, "counts": [total.tobytes()]})

    one = F.floor(F.col("part") / FAN)
    parts = counted.agg(F.max("part")).first()[0] or 0
    hashes = numbered.select("of", "hash", (F.octet_length("keys") / 8).cast("long").alias("size"))
    sums = counted.join(hashes, counted["shard"] == hashes["of"]).groupBy("shard", one).applyInPandas(
        scatter, "shard int, part long, counts binary")
    while parts >= FAN:
        parts //= FAN
        sums = sums.groupBy("shard", one).applyInPandas(add, "shard int, part long, counts binary")
    schema = "shard int, hash binary, pairs binary, counts binary"
    return sums.join(numbered, sums["shard"] == numbered["of"]).select(
        "shard", "hash", F.col("keys").alias("pairs"), "counts").mapInPandas(_mark_highest, schema)


def _mark_highest(rows: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Double the counts and add one to the highest of each first id."""
    for some in rows:
        for i, (pairs, counts) in enumerate(zip(some["pairs"], some["counts"])):
            keys, n = np.frombuffer(pairs, np.int64), np.frombuffer(counts, np.int64)
            ids, first = np.unique(keys // SECOND_IDS, return_inverse=True)
            most = np.zeros(len(ids), np.int64)
            np.maximum.at(most, first, n)
            some.at[i, "counts"] = (2 * n + (n == most[first])).tobytes()
        yield some


def read_counts(hash: bytes, pairs: bytes, counts: bytes) -> PairCounts:
    """A shard's counts, ready for look-ups."""
    return PairCounts(pickle.loads(hash), np.frombuffer(pairs, np.int64), np.frombuffer(counts, np.int64))


def align(docs: DataFrame, byte_spec: str, piece_model: bytes, keep: Sequence[str] = ("doc_id",),
          text: str = "text") -> DataFrame:
    """Align the tokens of both tokenizers in each document and look up how common its links are.

    Adds the numbers of tokens, groups and links; ``n_best``, the links that are the most common
    one of their first id; ``count_sum``, the sum of all links' counts; and ``groups``, the ids of
    each group as ``a1,a2|b1;a3|b2,b3``. A document counts once for each pair that it holds.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "pair-counts")
    count_links(docs, byte_spec, piece_model, text).write.parquet(path)
    rows = spark.read.parquet(path)
    sizes = {r.shard: r.bytes for r in rows.select(
        "shard", F.expr("octet_length(pairs) + octet_length(counts)").alias("bytes")).collect()}
    blocks: list[list[int]] = [[]]
    for shard in sorted(sizes):
        if blocks[-1] and sum(sizes[s] for s in [*blocks[-1], shard]) > BLOCK_BYTES:
            blocks.append([])
        blocks[-1].append(shard)
    if len(blocks) > 1:
        docs, keep = with_row_keys(docs.select(*keep, text)), [*keep, ROW_KEY]
    out = None
    for block in blocks:
        table = {r.shard: (bytes(r.hash), bytes(r.pairs), bytes(r.counts))
                 for r in rows.where(F.col("shard").isin(block)).toLocalIterator()}
        found = _looked_up(docs, keep, text, spark.sparkContext.broadcast((byte_spec, piece_model)),
                           spark.sparkContext.broadcast(table), first=out is None)
        if out is None:
            out = found
            continue
        more = found.select(F.col(ROW_KEY).alias("_same"), F.col("n_best").alias("_best"), F.col("count_sum").alias("_sum"))
        out = out.join(more, out[ROW_KEY] == more["_same"]).withColumns(
            {"n_best": F.col("n_best") + F.col("_best"), "count_sum": F.col("count_sum") + F.col("_sum")}).drop(*more.columns)
    return out.drop(ROW_KEY)


def _looked_up(docs: DataFrame, keep: Sequence[str], text: str, tools, table, first: bool) -> DataFrame:
    added = _parse_datatype_string(COUNTS)
    schema = StructType([*[docs.schema[c] for c in keep], *added.fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {s: read_counts(*row) for s, row in table.value.items()}
        for batch in batches:
            for row, texts in _chunks(batch, text):
                yield pa.RecordBatch.from_arrays([
                    *[batch.column(c).slice(row, len(texts)) for c in keep],
                    *_numbers(align_texts(texts, _tokenizers(*tools.value), write=first), counts)],
                    [*keep, *added.names])

    return docs.select(*keep, text).mapInArrow(run, schema)


def _numbers(chunk: Chunk, counts: dict[int, PairCounts]) -> list[pa.Array]:
    words = chunk.words
    shard = words.links // SECOND_IDS % SHARDS
    count, best = np.zeros(len(shard), np.int64), np.zeros(len(shard), bool)
    order = np.argsort(shard, kind="stable")
    for mine in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
        if len(mine) and (of := counts.get(int(shard[mine[0]]))):
            count[mine], best[mine] = of.find(words.links[mine])

    def sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[at[1:]] - total[at[:-1]]

    per_word = [words.n_a, words.n_b, words.n_groups, np.diff(words.at), sums(best, words.at), sums(count, words.at)]
    numbers = [pa.array(np.where(chunk.right, sums(v[chunk.used], chunk.at), 0), pa.int64()) for v in per_word]
    used, at, written = chunk.used.tolist(), chunk.at.tolist(), words.written
    groups = ["".join([written[w] for w in used[a:b]])[:-1] if ok else ""
              for ok, a, b in zip(chunk.right.tolist(), at, at[1:])]
    return [*numbers, pa.array(groups, pa.string())]
