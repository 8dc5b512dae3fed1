"""Array access to text columns inside Arrow tasks.

Arrow hands a task the UTF-8 bytes of a whole batch as one buffer. The operators work on
that buffer in chunks of bounded size, so memory follows the chunk and not the batch; a
text longer than a chunk is a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType, _parse_datatype_string

CHUNK_BYTES = 1 << 21
CHUNK_ROWS = 4000
MULTIPLIER = 0x9E3779B97F4A7C15 | 1


class Texts(NamedTuple):
    """Texts of consecutive rows: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray
    row: int  # of the batch, at which the chunk starts

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


def text_chunks(column: pa.Array, most_bytes: int = CHUNK_BYTES,
                most_rows: int = CHUNK_ROWS) -> Iterator[Texts]:
    """Cut a string column into chunks; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1
        end = min(max(end, start + 1), start + most_rows, n)
        yield Texts(data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start], start)
        start = end


def with_arrays(df: DataFrame, keep: Sequence[str], added: str | StructType,
                compute: Callable[[pa.RecordBatch], Sequence[pa.Array]]) -> DataFrame:
    """The columns ``keep`` of ``df`` and those of ``added``, computed batch by batch."""
    if isinstance(added, str):
        added = _parse_datatype_string(added)
    names = [*keep, *added.names]
    schema = StructType([*[df.schema[c] for c in keep], *added.fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c) for c in keep], *compute(batch)], names)

    return df.mapInArrow(run, schema)


def _inverse(x: int) -> int:
    """Inverse of an odd number modulo 2**64."""
    y = x
    for _ in range(6):
        y = y * (2 - x * y) % 2**64
    return y


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n; kept and doubled as needed."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(1 << max(10, (n - 1).bit_length()), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RangeHash:
    """Hashes of any ranges of a sequence, each in constant time.

    Sums of value times power are kept for all prefixes; the difference of two, moved back
    to the range's start, depends on the range's contents alone.
    """

    def __init__(self, values: np.ndarray, base: int = MULTIPLIER):
        n = len(values)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * powers(base, n), out=self.sums[1:])
        self.back = powers(_inverse(base), n + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


def byte_codes(seed: int) -> np.ndarray:
    """A random 64-bit code for each byte value."""
    return np.random.default_rng(seed).integers(1, 2**63, 256, np.uint64)


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of marked bytes; no run crosses from one text to the next."""
    before = np.zeros(len(inside) + 1, bool)
    before[1:] = inside
    before[offsets] = False
    after = np.zeros(len(inside) + 1, bool)
    after[:-1] = inside
    after[offsets] = False  # what follows a text's last byte is outside it
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable bytes are
    written as themselves, the others as the letters from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
