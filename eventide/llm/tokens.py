"""Token-id datasets: tokenised documents in coded, checksummed segments.

A dataset is a folder of Parquet files. Each row is a segment of about ``SEGMENT_IDS`` ids
with its documents' ids and lengths and its coded blocks (see ``coder``), so it can be read
without any other segment. Documents are in ascending id order over the dataset and lie
whole within a segment. Spark's writer commits the files, so a lost executor or a repeated
task leaves no partial segment.

Null text has no tokens but its end id. An empty table gives an empty dataset.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm import coder
from eventide.llm.texts import Texts, byte_letters, text_chunks
from eventide.session import new_work_dir

SEGMENT_IDS = coder.BLOCK_IDS * coder.LANES
TOKENIZER_FILE = "word_bpe_49k.json"
CHUNK_BYTES = 1 << 23
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PLAIN_WORD = "^ ?[a-zß-öø-ÿ]+$"
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\n", b"abcdefghijklmnopqrstuvwxyz ")
SPACES = bytes.maketrans(b"\n", b" ")
# Kinds of bytes: the second byte of an accented letter follows its first. The apostrophe is no
# mark, since it can start a suffix.
OTHER, SPACE, LETTER, MARK, ACCENT, ACCENTED = range(6)
KINDS = bytes(SPACE if b == 0x20 else LETTER if chr(b) in "abcdefghijklmnopqrstuvwxyz" else
              MARK if chr(b) in "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~" else ACCENT if b == 0xC3 else
              ACCENTED if 0x9F <= b < 0xC0 and b != 0xB7 else OTHER for b in range(256))
ONLY_SPACES = bytes(SPACE if b == 0x20 else OTHER for b in range(256))
SEGMENT = ("first_id long, part int, doc_ids array<long>, n_tokens array<int>, n long, block_ids int, symbols binary, "
           "slots binary, checksums array<long>, blocks array<binary>")


class WordEncoder:
    """Encodes texts word by word, for a lower-casing byte-level tokenizer that drops white space
    and keeps runs of letters and of punctuation apart; others are refused.

    Such a tokenizer gives the same ids for a text as for its words one after the other.
    Each distinct word of a chunk is therefore encoded once, without the punctuation around
    it. Lower-case words of Latin letters need no normalising, so they are merged all at a
    time, with a zero byte for the mark that ends a word.
    """

    def __init__(self, spec: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(spec)
        rules = json.loads(spec)
        model, end = rules["model"], rules["model"].get("end_of_word_suffix")
        steps = [(rules["normalizer"] or {}).get("normalizers", []), (rules["pre_tokenizer"] or {}).get("pretokenizers", [])]
        kinds = [step["type"] for part in steps for step in part]
        special = {t["content"] for t in rules["added_tokens"]}
        letters = byte_letters()

        def as_bytes(token: str) -> bytes:
            return bytes(letters[c] for c in token.removesuffix(end)) + (b"\0" if token.endswith(end) else b"")

        if kinds != ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"] or not end or \
                steps[-1][0]["pattern"] != {"Regex": SPLIT}:
            raise ValueError("needs a lower-casing byte-level tokenizer that drops white space")
        ranks = {as_bytes(t): i for t, i in model["vocab"].items() if t not in special}
        merged = [ranks[as_bytes("".join(m) if isinstance(m, list) else m.replace(" ", ""))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("needs a tokenizer with ids in merge order")
        self.merger = tiktoken.Encoding("words", pat_str=r"[^ \x00]*\x00", mergeable_ranks=ranks, special_tokens={})
        self.ends_word = np.zeros(max(ranks.values()) + 1, bool)
        self.ends_word[[i for t, i in ranks.items() if t[-1:] == b"\0" and len(t) > 1]] = True

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words, and where each word's ids start and how many it has."""
        is_plain = pc.match_substring_regex(words, PLAIN_WORD)
        plain, rest = words.filter(is_plain), words.filter(pc.invert(is_plain)).to_pylist()
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(plain)], plain), pa.scalar("\0", plain.type))
        ids = self.merger.encode_to_numpy(joined[0].as_py() + "\0" if len(plain) else "", disallowed_special=())
        others = [e.ids for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        sizes = np.concatenate([np.diff(ends, prepend=0), np.array([len(x) for x in others], np.int64)])
        order = np.argsort(~is_plain.to_numpy(zero_copy_only=False), kind="stable")
        start, size = np.empty_like(sizes), np.empty_like(sizes)
        start[order], size[order] = np.cumsum(sizes) - sizes, sizes
        return np.concatenate([ids, np.fromiter(chain.from_iterable(others), np.uint32)]), start, size

    def encode(self, texts: Texts, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with the end id, and how many each text has."""
        words, ends = _words(texts)
        words = words.dictionary_encode()
        ids, start, size = self._encode_words(words.dictionary)
        # The end id counts as one more word, which follows each text's last.
        ids, start, size = np.append(ids, np.uint32(end)), np.append(start, len(ids)), np.append(size, 1)
        used = np.insert(words.indices.to_numpy(), ends, len(size) - 1)
        n = size[used]
        after = np.cumsum(n)
        found = ids[np.repeat(start[used] - (after - n), n) + np.arange(after[-1])]
        return found, np.diff(after[ends + np.arange(len(ends))], prepend=0)


def _words(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in lower case, with the space before them, and each text's end among them.

    Words are cut at white space and between letters and punctuation. Special tokens are
    written in one case, so texts that may hold one keep theirs and are cut at white space only.
    """
    data, offsets = texts.data.tobytes(), texts.offsets
    lower = data.translate(LOWER)
    kind = lower.translate(KINDS)
    if b"<|" in data:
        lower, kind = bytearray(lower), bytearray(kind)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if data.find(b"<|", a, b) >= 0:
                lower[a:b] = data[a:b].translate(SPACES)
                kind[a:b] = lower[a:b].translate(ONLY_SPACES)
    kind = np.frombuffer(kind, np.uint8)
    letter, mark = kind == LETTER, kind == MARK
    ends_letter = letter[:-1].copy()
    ends_letter[1:] |= (kind[1:-1] == ACCENTED) & (kind[:-2] == ACCENT)
    starts = np.zeros(len(kind) + 1, bool)
    starts[1:-1] = (kind[1:] == SPACE) | (mark[1:] & ends_letter) | (letter[1:] & mark[:-1])
    starts[offsets] = True
    at = np.flatnonzero(starts)
    words = pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(lower)])
    return words, np.searchsorted(at, offsets[1:])


@lru_cache(2)
def _encoder(spec: str) -> WordEncoder:
    return WordEncoder(spec)


def _row(part: int, doc_ids: list, ids: list[np.ndarray]) -> pa.RecordBatch:
    coded = coder.encode(np.concatenate(ids))
    names = ["first_id", "part", "doc_ids", "n_tokens", *coded._fields]
    values = [doc_ids[0], part, doc_ids, [len(x) for x in ids], *coded]
    kinds = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64(), pa.int32(), pa.binary(),
             pa.binary(), pa.list_(pa.int64()), pa.list_(pa.binary())]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)


def tokenizer_spec(path: str | None = None) -> str:
    """A tokenizer's definition, by default of the one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def write_tokens(docs: DataFrame, path: str, spec: str, end: int = 1, text: str = "text",
                 id_col: str = "doc_id") -> None:
    """Tokenise documents and write them to the dataset ``path`` in ascending id order.

    The texts are dealt out by id range once; everything after that streams through the
    tasks, which hold one segment at a time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        doc_ids: list = []
        ids: list[np.ndarray] = []
        held = part = 0
        for batch in batches:
            names = batch.column("id").to_pylist()
            for chunk in text_chunks(batch.column("text"), CHUNK_BYTES, batch.num_rows):
                found, sizes = encoder.encode(chunk, end)
                for k, got in enumerate(np.split(found, np.cumsum(sizes)[:-1])):
                    if held and held + len(got) > SEGMENT_IDS:
                        yield _row(part, doc_ids, ids)
                        doc_ids, ids, held, part = [], [], 0, part + 1
                    doc_ids.append(names[chunk.row + k])
                    ids.append(got)
                    held += len(got)
        if ids:
            yield _row(part, doc_ids, ids)

    (docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id").mapInArrow(segments, SEGMENT)
     .write.parquet(path))


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) per document of a dataset.

    ``start`` is the number of ids of all documents before it, and ``ids_crc32`` the
    checksum of its ids as little-endian 32-bit integers. Damaged blocks raise an error.
    """
    rows = spark.read.schema(SEGMENT).parquet(path)
    # One row per segment, which holds millions of ids.
    before = Window.orderBy("first_id", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.select(
        F.col("first_id").alias("_first"), F.col("part").alias("_part"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                data = coder.decode(coder.Segment(*[row[f] for f in coder.Segment._fields])).astype("<u4")
                ends = np.cumsum(row["n_tokens"])
                cuts = list(zip((ends - row["n_tokens"]).tolist(), ends.tolist()))
                n = len(cuts)
                ids = pa.array([data[a:b] for a, b in cuts] if with_ids else [None] * n, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array([a for a, _ in cuts], pa.int64()),
                    pa.array(row["n_tokens"], pa.int64()),
                    pa.array([zlib.crc32(data[a:b]) for a, b in cuts], pa.int64()), ids,
                    pa.array([row["doc_ids"][0]] * n, pa.int64()), pa.array([row["part"]] * n, pa.int32()),
                ], ["doc_id", "at", "n_tokens", "ids_crc32", "ids", "first_id", "part"])

    found = rows.mapInArrow(documents, "doc_id long, at long, n_tokens long, ids_crc32 long, ids array<int>, "
                                       "first_id long, part int")
    same = found["first_id"].eqNullSafe(starts["_first"]) & (found["part"] == starts["_part"])
    return found.join(starts, same).select(
        "doc_id", (F.col("_before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32",
        *(["ids"] if with_ids else []))


def tokenise(docs: DataFrame, spec: str, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Write a dataset to a new shared folder and read back its documents' places and checksums."""
    path = new_work_dir(docs.sparkSession, "tokens")
    write_tokens(docs, path, spec, text=text, id_col=id_col)
    return read_tokens(docs.sparkSession, path, with_ids=False)
