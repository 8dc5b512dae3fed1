"""Removing verbatim repeats of at least ``WIDTH`` bytes, by induced suffix sorting.

A byte is removed if it lies in a ``WIDTH``-byte string that also starts earlier: in a
document with a smaller id, or before it in the same one. Finding those strings means
sorting all suffixes of the corpus to that depth. As in induced sorting, only a sample of
suffixes is sorted globally and the order of all others follows from it:

1. *Sample.* A suffix is sampled if the hash of its first ``LEAD`` bytes is the smallest
   among ``WIDTH`` bytes. Equal strings have equal samples, and every string holds one. The
   starts of the strings that share a sample form a run, about one per 32 bytes.
2. *Sort the sample.* Each shard sends its sampled suffixes as sorted runs, named by their
   lead and by the whole stretch of text that the run spans. Merging them tells for each
   name whether an earlier shard has it, and whether the same lead goes on differently
   somewhere. Most leads are unique, and all their strings with them.
3. *Induce the rest.* If an earlier run spans the same text, all its strings are repeats.
   Only where one lead has several continuations do single strings have to be compared,
   which takes one more merge.

Shards are ranges of document ids, so their numbers give the order of first occurrence. The
runs wait in Spark's shuffle files, which are on disk, and a merge task reads one range of
names; no step holds more than a shard or a range. A shard sends each name once however
often it occurs, so a passage in a third of all documents is one entry per shard. Names and
strings are told apart by 96 bits of hash.

Null text is empty. Texts shorter than ``WIDTH`` bytes are kept whole. An empty table gives
an empty result.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.texts import RangeHash, Texts, byte_codes, mix, text_chunks
from eventide.operators.ordered import add_order_buckets

WIDTH = 100
LEAD = 32
SHARD_BYTES = 8 << 20
CODES = byte_codes(4)
LOW = np.uint64(0xFFFFFFFF)

# Entries of one range of names from one shard, or the answer to them.
RUN = "shard int, range int, names binary, more binary, known binary"
REPEATED, FORKED = 1, 2


class Runs(NamedTuple):
    """Runs of string starts by their sampled suffix, in order of the text."""

    lead: np.ndarray
    span: np.ndarray  # low 32 bits of the hash of the text that the run spans
    start: np.ndarray
    end: np.ndarray


def sampled_suffixes(texts: Texts) -> tuple[Runs, RangeHash]:
    """The runs of one chunk of text."""
    hashes = RangeHash(CODES[texts.data])
    none = np.zeros(0, np.int64)
    if len(texts.data) < WIDTH:
        return Runs(none.astype(np.uint64), none.astype(np.uint32), none, none), hashes
    sums = hashes.sums
    lead = mix((sums[LEAD:] - sums[:-LEAD]) * hashes.back[:len(sums) - LEAD])
    # Smallest hash in each window, its place in the low bits: the leftmost wins a tie.
    least = (lead & ~LOW) | np.arange(len(lead), dtype=np.uint64)
    windows, size = WIDTH - LEAD + 1, 1
    while 2 * size <= windows:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < windows:
        least = np.minimum(least[:size - windows], least[windows - size:])
    sample = (least & LOW).astype(np.int64)
    whole = np.ones(len(sample) + 1, bool)  # the string at a start stays within one text
    whole[-1] = False
    for end in texts.offsets[1:]:
        whole[max(end - WIDTH + 1, 0):end] = False
    change = np.ones(len(sample) + 1, bool)
    change[1:-1] = sample[1:] != sample[:-1]
    start = np.flatnonzero(whole[:-1] & (change[:-1] | ~np.append(False, whole[:-2])))
    end = np.flatnonzero(whole[:-1] & (change[1:] | ~whole[1:])) + 1
    return Runs(lead[sample[start]], hashes.of(start, end + WIDTH - 1).astype(np.uint32), start, end), hashes


class _Shard:
    """A shard's documents in order, and its distinct names in order of range and name."""

    def __init__(self, docs: pa.Table):
        self.docs = docs.sort_by("doc_id").combine_chunks()
        text = self.docs.column("text")
        self.chunks = list(text_chunks(text.combine_chunks() if text.num_chunks != 1 else text.chunk(0)))
        self.runs = [sampled_suffixes(c)[0] for c in self.chunks]
        self.names = _Names(*[np.concatenate([getattr(r, f) for r in self.runs]) for f in ("lead", "span")])

    def strings(self, known: np.ndarray) -> tuple[list[np.ndarray], _Names, list[np.ndarray]]:
        """Per chunk the starts of repeated strings, then the strings still to be compared.

        ``known`` has what the merge found for each distinct name.
        """
        state = known[self.names.which]
        repeated = (state == REPEATED) | ~self.names.first
        forked = (state == FORKED) & ~repeated
        sure, open_, name, more, at = [], [], [], [], 0
        for chunk, runs in zip(self.chunks, self.runs):
            own = slice(at, at + len(runs.start))
            at = own.stop
            sure.append(_ranges(runs.start[repeated[own]], runs.end[repeated[own]]))
            start, end = runs.start[forked[own]], runs.end[forked[own]]
            places = _ranges(start, end)
            open_.append(places)
            name.append(RangeHash(CODES[chunk.data]).of(places, places + WIDTH) if len(places)
                        else np.zeros(0, np.uint64))
            more.append(np.repeat(runs.lead[forked[own]], end - start).astype(np.uint32))
        return sure, _Names(np.concatenate(name), np.concatenate(more)), open_


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All integers of the given ranges, one range after the other."""
    n = end - start
    return np.arange(n.sum()) + np.repeat(start - (np.cumsum(n) - n), n)


class _Names:
    """Distinct (name, more) pairs of a shard, sorted, and where they occur."""

    def __init__(self, name: np.ndarray, more: np.ndarray):
        order = np.lexsort((more, name))  # stable: the first of equals is the earliest
        name, more = name[order], more[order]
        new = np.ones(len(order), bool)
        new[1:] = (name[1:] != name[:-1]) | (more[1:] != more[:-1])
        self.name, self.more = name[new], more[new]
        self.which = np.empty(len(order), np.int64)
        self.which[order] = np.cumsum(new) - 1
        self.first = np.zeros(len(order), bool)
        self.first[order[new]] = True

    def to_rows(self, shard: int, ranges: int, known: np.ndarray | None = None) -> pa.Table:
        """One row per range of names; one more with range -1 keeps ``known`` for later."""
        place = ((self.name >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        used, cut = np.unique(place, return_index=True)
        cut = np.append(cut, len(place))
        rows = [(shard, int(r), self.name[a:b].tobytes(), self.more[a:b].tobytes(), None)
                for r, a, b in zip(used, cut[:-1], cut[1:])]
        if known is not None:
            rows.append((shard, -1 - shard, None, None, known.tobytes()))
        return _table(rows)


def _table(rows: list[tuple]) -> pa.Table:
    kinds = {"shard": pa.int32(), "range": pa.int32(), "names": pa.binary(), "more": pa.binary(),
             "known": pa.binary()}
    columns = list(zip(*rows)) or [[]] * len(kinds)
    return pa.table({c: pa.array(v, k) for (c, k), v in zip(kinds.items(), columns)})


def merge_runs(runs: pa.Table) -> pa.Table:
    """For each name of a range: is it in an earlier shard, and does it fork?"""
    rows = runs.to_pylist()
    if rows[0]["range"] < 0:  # a shard's note to itself
        return runs
    name = np.concatenate([np.frombuffer(r["names"], np.uint64) for r in rows])
    more = np.concatenate([np.frombuffer(r["more"], np.uint32) for r in rows])
    sizes = [len(r["more"]) // 4 for r in rows]
    shard = np.repeat([r["shard"] for r in rows], sizes)
    order = np.lexsort((shard, more, name))
    name, more = name[order], more[order]
    head = np.append(True, name[1:] != name[:-1])
    new = head | np.append(True, more[1:] != more[:-1])
    group = np.cumsum(head) - 1
    forks = np.bincount(group, new) > 1
    found = np.empty(len(order), np.uint8)
    found[order] = np.where(~new, REPEATED, np.where(forks[group], FORKED, 0))
    ends = np.cumsum(sizes)
    return _table([(r["shard"], r["range"], None, None, found[e - n:e].tobytes())
                   for r, n, e in zip(rows, sizes, ends)])


def _found(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """What a shard noted for itself, and the answers in order of its names."""
    rows = sorted(answers.select(["range", "known"]).to_pylist(), key=lambda r: r["range"])
    note = b"".join(r["known"] for r in rows if r["range"] < 0)
    return (np.frombuffer(note, np.uint8),
            np.frombuffer(b"".join(r["known"] for r in rows if r["range"] >= 0), np.uint8))


def _cut(shard: _Shard, repeats: list[np.ndarray]) -> pa.Table:
    """Remove what the repeated strings cover and describe what is left."""
    n_bytes, removed, spans, digests = [], [], [], []
    for texts, starts in zip(shard.chunks, repeats):
        depth = np.zeros(len(texts.data) + 1, np.int32)
        np.add.at(depth, starts, 1)
        np.subtract.at(depth, starts + WIDTH, 1)
        gone = np.cumsum(depth[:-1]) > 0
        for a, b in zip(texts.offsets[:-1], texts.offsets[1:]):
            own = gone[a:b]
            n_bytes.append(b - a)
            removed.append(int(own.sum()))
            spans.append(int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()))
            digests.append(hashlib.sha256(texts.data[a:b][~own].tobytes()).hexdigest())
    return pa.table({"doc_id": shard.docs.column("doc_id"), "n_bytes": pa.array(n_bytes, pa.int64()),
                     "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
                     "kept_sha256": pa.array(digests, pa.string())})


def remove_repeats(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and the digest of what is kept."""
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    rows, size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    per_shard = max(1, int(rows * SHARD_BYTES / max(size or 0, SHARD_BYTES)))
    ranges = max(1, (size or 0) // SHARD_BYTES)
    sharded = add_order_buckets(docs, "doc_id", "shard", rows_per_bucket=per_shard)

    def send_samples(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return _Shard(table).names.to_rows(key[0].as_py(), ranges)

    def send_strings(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        known = _found(answers)[1]
        return _Shard(table).strings(known)[1].to_rows(key[0].as_py(), ranges, known)

    def finish(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        known, found = _found(answers)
        shard = _Shard(table)
        sure, names, places = shard.strings(known)
        repeated = (found[names.which] == REPEATED) | ~names.first
        at, repeats = 0, []
        for certain, own in zip(sure, places):
            repeats.append(np.concatenate([certain, own[repeated[at:at + len(own)]]]))
            at += len(own)
        return _cut(shard, repeats)

    by_shard = sharded.groupBy("shard")
    named = by_shard.applyInArrow(send_samples, RUN).groupBy("range").applyInArrow(merge_runs, RUN)
    strings = by_shard.cogroup(named.groupBy("shard")).applyInArrow(send_strings, RUN)
    compared = strings.groupBy("range").applyInArrow(merge_runs, RUN)
    return by_shard.cogroup(compared.groupBy("shard")).applyInArrow(
        finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
