"""Encoding texts into the pieces of a sentencepiece model of the merge type, and back.

Such a model starts from single characters and keeps merging the neighbours whose joint piece
has the highest score, the leftmost first among equals. The result can be found without
merging: every prefix of a text has exactly one last piece. It is the piece that ends there and
fits the last piece of the text before it, and two pieces fit if merging their joint text gives
just these two. So one pass over the matches of all pieces fills a table of last pieces, and the
ids are read from it backwards.

No piece reaches from a word into the white space after it, so words are encoded one by one, and
words met lately aren't encoded again. A word of any length takes one table of its own length.

Null counts as empty. Empty text has no ids. Ids outside the model decode to nothing.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType, _parse_datatype_string

from eventide.llm.texts import text_chunks

SPACE = "▁"
CHUNK_BYTES = 1 << 22
KEPT_FITS = 1 << 19
KEPT_WORDS = 200_000
UNKNOWN = -1
EACH_BYTE = "mark-each-byte"
NORMAL, BYTE = 1, 6  # kinds of pieces in a model file

codecs.register_error(EACH_BYTE, lambda wrong: ("\ufffd" * (wrong.end - wrong.start), wrong.end))


class PieceTable:
    """The pieces of a model and which of them may follow each other."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        plain = not rules.precompiled_charsmap and rules.escape_whitespaces and not rules.remove_extra_whitespaces
        kinds = {p.type for p in spec.pieces} - {NORMAL, BYTE, 2, 3}  # 2 and 3: unknown and control
        if spec.trainer_spec.model_type != 2 or not plain or kinds or not spec.trainer_spec.byte_fallback \
                or spec.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("needs a model of the merge type that keeps texts as they are and falls back to bytes")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.score = {p.piece: p.score for p in spec.pieces if p.type == NORMAL}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.score):
            raise ValueError("needs a model without pieces that reach into the next word")
        self.text = [p.piece if p.type == NORMAL else "" for p in spec.pieces]
        self.bytes = [bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else t.replace(SPACE, " ").encode()
                      for p, t in zip(spec.pieces, self.text)]
        self.of_byte = {b[0]: i for i, (p, b) in enumerate(zip(spec.pieces, self.bytes)) if p.type == BYTE}
        self.matches = ahocorasick.Automaton()
        # For each piece, the parts at its right and left end while it is being merged, each with
        # the score at which it becomes part of the next larger one.
        self.right_end: dict[int, list] = {}
        self.left_end: dict[int, list] = {}
        for i, piece in enumerate(self.text):
            if piece and self._learn(i, piece) and len(piece) > 1:
                self.matches.add_word(piece, (i, len(piece)))
        self.single = {t: i for i, t in enumerate(self.text) if len(t) == 1}
        self.matches.make_automaton()
        self.known_fits: dict[int, bool] = {}
        self.known_words: dict[str, list[int]] = {}

    def _learn(self, i: int, piece: str) -> bool:
        """Merge a piece's characters and note its ends; false if that doesn't give the piece."""
        parts, right, left = list(piece), [], []
        while len(parts) > 1:
            found = [self.score.get(a + b, float("-inf")) for a, b in zip(parts, parts[1:])]
            best = max(found)
            if best == float("-inf"):
                return False
            k = found.index(best)
            if k == 0:
                left.append((parts[0], best))
            if k == len(parts) - 2:
                right.append((parts[-1], best))
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        self.right_end[i] = [*right, (piece, float("-inf"))]
        self.left_end[i] = [*left, (piece, float("-inf"))]
        return True

    def fits(self, a: int, b: int) -> bool:
        """Whether merging the text of both pieces gives just them."""
        right, left = self.right_end[a], self.left_end[b]
        i = j = 0
        while True:
            (x, x_score), (y, y_score) = right[i], left[j]
            across = self.score.get(x + y)
            if across is not None and across > x_score and across >= y_score:
                return False
            if i == len(right) - 1 and j == len(left) - 1:
                return True
            if j == len(left) - 1 or (i < len(right) - 1 and x_score >= y_score):
                i += 1
            else:
                j += 1

    def encode(self, word: str) -> list[int]:
        """The ids of a word, with the marks of the white space before it."""
        known, n = self.known_fits, len(self.text)
        # Where no longer piece fits, the last piece is a single character.
        single = self.single.get
        last, size = [UNKNOWN, *[single(c, UNKNOWN) for c in word]], [1] * (len(word) + 1)
        for at, (piece, length) in self.matches.iter(word):
            end = at + 1
            if size[end] > 1:
                continue
            before = last[end - length]
            if end > length and before != UNKNOWN:
                pair = before * n + piece
                fits = known.get(pair)
                if fits is None:
                    known[pair] = fits = self.fits(before, piece)
                if not fits:
                    continue
            last[end], size[end] = piece, length
        ids, at = [], len(word)
        while at:
            if last[at] == UNKNOWN:
                ids += [self.of_byte[c] for c in reversed(word[at - 1].encode())]
            else:
                ids.append(last[at])
            at -= size[at]
        ids.reverse()
        return ids

    def encode_texts(self, texts: Sequence[str]) -> list[list[int]]:
        """The ids of each text."""
        if len(self.known_fits) > KEPT_FITS:
            self.known_fits.clear()
        if len(self.known_words) > KEPT_WORDS:
            self.known_words.clear()
        cut = [_words(self.prefix + t) if t else [] for t in texts]
        for word in set(chain.from_iterable(cut)).difference(self.known_words):
            self.known_words[word] = self.encode(word)
        find = self.known_words.__getitem__
        return [list(chain.from_iterable(map(find, words))) for words in cut]

    def decode(self, ids: Sequence[int]) -> str:
        """The text of ids; each byte that belongs to no character becomes U+FFFD."""
        n = len(self.bytes)
        ids = [i for i in ids if 0 <= i < n]
        text = b"".join([self.bytes[i] for i in ids]).decode(errors=EACH_BYTE)
        return text[1:] if self.prefix and ids and self.text[ids[0]][:1] == SPACE else text


def _words(text: str) -> list[str]:
    """Cut a text before the white space that follows a word."""
    text = text.replace(" ", SPACE)
    if SPACE * 2 in text or text[0] != SPACE:
        return re.findall(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", text)
    return [SPACE + w for w in text[1:].split(SPACE)]


@lru_cache(1)
def _table(model: bytes) -> PieceTable:
    return PieceTable(model)


def _with_column(df: DataFrame, keep: Sequence[str], added: str, column: str, model: bytes, compute) -> DataFrame:
    schema = StructType([*[df.schema[c] for c in keep], *_parse_datatype_string(added).fields])
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(shared.value)
        for batch in batches:
            for row, values in compute(table, batch.column(column)):
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(row, len(values)) for c in keep], values], schema.names)

    return df.select(*dict.fromkeys([*keep, column])).mapInArrow(run, schema)


def with_piece_ids(docs: DataFrame, model: bytes, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep`` and ``piece_ids``, the ids of each text."""
    def compute(table: PieceTable, column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
        for chunk in text_chunks(column, CHUNK_BYTES, 1 << 20):
            ids = table.encode_texts([chunk.text(i).decode() for i in range(len(chunk))])
            yield chunk.row, pa.array(ids, pa.list_(pa.int32()))

    return _with_column(docs, keep, "piece_ids array<int>", text, model, compute)


def with_decoded_text(encoded: DataFrame, model: bytes, keep: Sequence[str] = ("doc_id",),
                      ids: str = "piece_ids") -> DataFrame:
    """The columns ``keep`` and ``decoded``, the text that the ids stand for; null ids count as none."""
    def compute(table: PieceTable, column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
        for at in range(0, len(column), 1000):
            some = column.slice(at, 1000)
            yield at, pa.array([table.decode(x.values.to_numpy() if x.is_valid else ()) for x in some], pa.string())

    return _with_column(encoded, keep, "decoded string", ids, model, compute)
