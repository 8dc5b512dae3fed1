"""Language identification by rank-order n-gram profiles.

A profile is the list of a language's most frequent n-grams, most frequent first. A text is
compared by out-of-place distance: how far the ranks of its own most frequent n-grams lie
from their ranks in each profile, with the full profile length for those that are missing.
The nearest language wins.

N-grams are taken over 64 symbols: the letters a to z, one symbol for all that separates
words, and the bytes of other letters in a few classes that don't tell upper from lower
case. N-grams don't reach across words. All of a text is counted, and profiles are learnt
from all labelled texts.

Null text and text without a letter is ``und`` with score 0, as is everything when no
labelled text was given. Equal distances go to the first language in code point order.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.texts import Texts, text_chunks, with_arrays

PROFILE = 400
UNKNOWN = "und"
CODE_BITS = 20
LETTER = re.compile(r"[^\W\d_]")

SYMBOLS = np.zeros(256, np.uint32)
SYMBOLS[65:91] = SYMBOLS[97:123] = np.arange(1, 27)
SYMBOLS[128:192] = 27 + (np.arange(128, 192) & 31)
SYMBOLS[192:] = 59 + np.minimum(np.arange(192, 256) - 192, 127) // 16


def ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Code and row of every 1-, 2- and 3-gram of a chunk."""
    n = len(texts.data)
    s = np.zeros(n + 2, np.uint32)  # a text's neighbours count as separators
    s[1:-1] = SYMBOLS[texts.data]
    row = np.repeat(np.arange(len(texts), dtype=np.uint32), np.diff(texts.offsets))
    edge = np.zeros(n + 1, bool)
    edge[texts.offsets] = True
    before, here = np.where(edge[:-1], 0, s[:-2]), s[1:-1]
    after = np.where(edge[1:], 0, s[2:])
    inside = here > 0
    row, before, here, after = row[inside], before[inside], here[inside], after[inside]
    one = here | np.uint32(1 << 18)
    two = (before << np.uint32(6)) | here | np.uint32(2 << 18)
    three = (before << np.uint32(12)) | (here << np.uint32(6)) | after
    return np.concatenate([one, two, three]), np.concatenate([row] * 3)


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang",
                   length: int = PROFILE) -> dict[str, np.ndarray]:
    """The ``length`` most frequent n-grams of each language, from all rows with a language.

    Tasks send one count per language, n-gram and batch. The result has ``length`` numbers
    per language, which is all that reaches the driver.
    """
    def count(batches):
        for batch in batches:
            names, totals = batch.column("lang").dictionary_encode(), {}
            which = names.indices.to_numpy(zero_copy_only=False)
            for chunk in text_chunks(batch.column("text")):
                codes, row = ngrams(chunk)
                own = which[chunk.row:chunk.row + len(chunk)][row]
                for k in np.unique(own):
                    totals[k] = totals.get(k, 0) + np.bincount(codes[own == k], minlength=1 << CODE_BITS)
            for k, n in totals.items():
                code = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([
                    pa.array([names.dictionary[int(k)].as_py()] * len(code), pa.string()),
                    pa.array(code, pa.int32()), pa.array(n[code], pa.int64())], ["lang", "code", "n"])

    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        "lang is not null and text is not null")
    ranked = (labelled.mapInArrow(count, "lang string, code int, n long")
              .groupBy("lang", "code").agg(F.sum("n").alias("n"))
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("lang").orderBy(F.desc("n"), "code")))
              .where(F.col("rank") <= length).orderBy("lang", "rank").collect())
    profiles: dict[str, list[int]] = {}
    for r in ranked:
        profiles.setdefault(r["lang"], []).append(r["code"])
    return {k: np.array(v) for k, v in sorted(profiles.items())}


def _top_ngrams(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, code and rank of each text's most frequent n-grams."""
    codes, row = ngrams(texts)
    keys = np.sort((row << np.uint32(CODE_BITS)) | codes)  # up to 4,000 rows fit
    head = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    n = np.diff(np.append(head, len(keys))).astype(np.uint64)
    keys = keys[head].astype(np.uint64)
    row, code = keys >> np.uint64(CODE_BITS), keys & np.uint64((1 << CODE_BITS) - 1)
    rarest = np.uint64((1 << 31) - 1)
    order = np.sort((row << np.uint64(52)) | ((rarest - np.minimum(n, rarest)) << np.uint64(CODE_BITS)) | code)
    row = (order >> np.uint64(52)).astype(np.int64)
    rank = np.arange(len(row)) - np.searchsorted(row, np.arange(len(texts)))[row]
    top = rank < length
    return row[top], (order[top] & np.uint64((1 << CODE_BITS) - 1)).astype(np.int64), rank[top]


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], keep: Sequence[str] | None = None,
             text: str = "text", length: int = PROFILE) -> DataFrame:
    """Add lang_pred and score (1 for equal rankings, 0 for nothing in common)."""
    keep = [c for c in (keep or docs.columns) if c not in ("lang_pred", "score")]
    names = [*profiles, UNKNOWN]

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        places = np.full((len(profiles), 1 << CODE_BITS), length, np.int32)
        for k, codes in enumerate(profiles.values()):
            places[k, codes] = np.arange(len(codes))
        best, score = [np.zeros(0, int)], [np.zeros(0)]
        for chunk in text_chunks(batch.column(text)):
            row, code, rank = _top_ngrams(chunk, length)
            apart = np.full((len(profiles) + 1, len(chunk)), np.inf)
            for k in range(len(profiles)):
                place = places[k, code]
                off = np.where(place < length, np.abs(place - rank), length)
                apart[k] = np.bincount(row, off, len(chunk))
            n = np.bincount(row, minlength=len(chunk))
            letters = np.zeros(len(chunk), bool)
            for i in np.flatnonzero(n):
                letters[i] = bool(LETTER.search(chunk.text(i).decode("utf-8", "replace")))
            pick = np.where(letters, apart.argmin(0), len(profiles))
            nearest = np.minimum(apart.min(0), length * np.maximum(n, 1))
            best.append(pick)
            score.append(np.where(pick < len(profiles), 1 - nearest / (length * np.maximum(n, 1)), 0.0))
        return [pa.array(names, pa.string()).take(pa.array(np.concatenate(best))),
                pa.array(np.concatenate(score), pa.float64())]

    return with_arrays(docs, keep, "lang_pred string, score double", compute)
