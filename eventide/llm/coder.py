"""Range coding of token ids under mixed order-0 to order-2 predictions.

Ids are cut into blocks, each with a code and a checksum of its own. All blocks of a
segment advance together, one id at a time, so each step is array work over the blocks. They
learn from each other too: what one block has seen helps to predict the next ids of all.

For the next id a block asks the order-2 and the order-1 context which id has followed the
same two ids, or the same id, and how surely. How far to trust either is learnt for each
pair of confidences, which mixes both into the odds of "as order 2 says",
"as order 1 says" and "neither". In the last case the id follows with its order-0 odds, its
share of the segment. All of it is one interval of the range coder.

The coder keeps 64 bits. When an interval falls below 32 bits its leading word is written.
An interval that straddles two leading words is cut to the lower one, so no carry occurs.
All odds are shares of a power of two, which spares most divisions.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

BLOCK_IDS = 2048
LANES = 2048  # blocks that a full segment has
SLOT_BITS = 18  # resolution of order-0 odds
CONTEXT_BITS = (16, 17)
CERTAIN = 3
ID_BITS = 24
ODDS_BITS = 14
REFRESH = 16  # steps after which the odds are worked out anew
CASES = 3  # as order 2 says, as order 1 says, neither
TRUSTS = 2 * (CERTAIN + 1) ** 2  # pairs of confidences, for orders that agree and that don't


def _number(value: int, kind: type = np.uint64) -> np.ndarray:
    """A number that NumPy needn't convert at each step."""
    return np.array(value, kind)


WORD, LOW_WORD, NEXT_WORD = _number(32), _number(0xFFFFFFFF), _number(1 << 32)
ODDS, SLOTS, EVERY_SLOT = _number(ODDS_BITS), _number(SLOT_BITS), _number(1 << SLOT_BITS)


class Segment(NamedTuple):
    """Coded ids: how many, ids per block, the order-0 table, and the blocks."""

    n: int
    block_ids: int
    symbols: bytes
    slots: bytes
    checksums: list[int]
    blocks: list[bytes]


def _shares(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids that occur, and their slots of 2**SLOT_BITS: at least one each."""
    n = np.bincount(ids)
    symbols = np.flatnonzero(n)
    if len(symbols) > 1 << (SLOT_BITS - 1):
        raise ValueError(f"more than {1 << (SLOT_BITS - 1)} different ids in a segment")
    n, free = n[symbols], (1 << SLOT_BITS) - len(symbols)
    slots = 1 + n * free // n.sum()
    slots[np.argmax(slots)] += (1 << SLOT_BITS) - slots.sum()
    return symbols, slots


def _places(symbols: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """For each id its first slot, in the upper word, and how many it has."""
    slots = slots.astype(np.uint64)
    places = np.zeros(int(symbols[-1]) + 1, np.uint64)
    places[symbols] = ((np.cumsum(slots) - slots) << WORD) | slots
    return places


class _Model:
    """What the blocks of a segment have learnt so far.

    An entry of ``seen`` is an id and, above it, how surely it comes; order 2 keeps that two bits higher than order 1.
    """

    ONE, TWO, SPREAD = (_number(x, np.uint32) for x in (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35))
    ID, ABOVE, AGREE = (_number(x, np.uint32) for x in ((1 << ID_BITS) - 1, ID_BITS, TRUSTS // 2))
    CASE = _number(TRUSTS, np.uint8)
    SHIFTS = [_number(32 - bits, np.uint32) for bits in CONTEXT_BITS]
    ONCE = [_number(1 << at, np.uint32) for at in (ID_BITS, ID_BITS + 2)]
    TWICE = [_number(2 << at, np.uint32) for at in (ID_BITS, ID_BITS + 2)]
    NEARLY = [_number((CERTAIN - 1) << at, np.uint32) for at in (ID_BITS, ID_BITS + 2)]

    def __init__(self, lanes: int):
        self.seen = [np.zeros(1 << bits, np.uint32) for bits in CONTEXT_BITS]
        self.times = np.repeat([1, 1, 2], TRUSTS)  # how often each case came with each trust
        self.last = np.zeros(lanes, np.uint32), np.zeros(lanes, np.uint32)
        self.age = 0

    def predict(self) -> None:
        """Sets the ids that both orders expect, how far to trust them, and where each case starts among the odds."""
        one, two = self.last
        mixed = one * self.ONE, (two * self.TWO + one) * self.SPREAD
        self.at = [(h >> shift).astype(np.intp) for h, shift in zip(mixed, self.SHIFTS)]
        found = [t.take(i, mode="clip") for t, i in zip(self.seen, self.at)]
        self.guess = [f & self.ID for f in found]
        self.held = [f - g for f, g in zip(found, self.guess)]
        agree = (self.guess[0] == self.guess[1]).astype(np.uint32)
        self.trust = (((self.held[0] + self.held[1]) >> self.ABOVE) + agree * self.AGREE).astype(np.intp)
        if self.age % REFRESH == 0:
            self._weigh()
        self.age += 1

    def _weigh(self) -> None:
        """Sets the odds of the cases for each trust, and where they start."""
        times = self.times.reshape(CASES, TRUSTS)
        parts = 1 + times * ((1 << ODDS_BITS) - CASES) // times.sum(0)
        parts[2] = (1 << ODDS_BITS) - parts[0] - parts[1]
        self.parts = parts.astype(np.uint64)
        self.starts = np.cumsum(self.parts, 0) - self.parts

    def share(self, missed: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each block's case starts among its odds, and its part of them; counts the cases."""
        case = self.trust + ((missed.view(np.uint8) + other.view(np.uint8)) * self.CASE).astype(np.intp)
        self.times += np.bincount(case, minlength=CASES * TRUSTS)
        return self.starts.take(case, mode="clip"), self.parts.take(case, mode="clip")

    def learn(self, ids: np.ndarray) -> None:
        """Trusts entries that held more and others less; those without trust give way to the new id."""
        for table, at, guess, held, once, twice, nearly in zip(
                self.seen, self.at, self.guess, self.held, self.ONCE, self.TWICE, self.NEARLY):
            kept = guess + np.minimum(held, nearly) - once
            np.putmask(kept, held == 0, ids)
            # Of blocks that meet in a context the surest leaves its entry, in whatever order they are written.
            table[at] = 0
            np.maximum.at(table, at, kept + (guess == ids).astype(np.uint32) * twice)
        self.last = ids, self.last[0]


def _within_word(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Widths of intervals, cut where the leading word changes."""
    return np.minimum(width, NEXT_WORD - (low & LOW_WORD))


def _table(rows: int, columns: int) -> np.ndarray:
    """Room for ids, with rows some way apart: at distances of a power of two a column's ids crowd in the cache."""
    return np.empty((rows, columns + 16), np.uint32)[:, :columns]


def _steps(ids: np.ndarray, lanes: int, block: int) -> np.ndarray:
    """The first ids of all blocks, then their second ones, and so on; the last block is filled up."""
    by_block, whole = _table(lanes, block), len(ids) // block
    by_block[-1] = ids[0]
    by_block[:whole] = ids[:whole * block].reshape(whole, block)
    by_block[whole:, :len(ids) - whole * block] = ids[whole * block:]
    return np.ascontiguousarray(by_block.T)


def _checksum(ids: np.ndarray, data: bytes) -> int:
    """Covers a block's ids and its code, whose last bits may not matter to them."""
    return zlib.crc32(data, zlib.crc32(ids.astype("<u4", copy=False)))


def encode(ids: np.ndarray) -> Segment:
    """Code a sequence of ids below 2**24."""
    n = len(ids)
    if not n:
        return Segment(0, BLOCK_IDS, b"", b"", [], [])
    block = min(BLOCK_IDS, max(64, -(-n // LANES)))
    lanes = -(-n // block)
    symbols, slots = _shares(ids)
    place_of = _places(symbols, slots)
    steps = _steps(ids, lanes, block)
    model = _Model(lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    out = np.zeros((block + 2) * lanes, np.uint32)  # the blocks' first words, then their second ones, and so on
    free = np.arange(lanes)  # where each block's next word goes
    for now in steps:
        model.predict()
        missed = now != model.guess[1]
        other = missed & (now != model.guess[0])
        before, part = model.share(missed, other)
        unit = width >> ODDS
        slot = (unit * part) >> SLOTS
        place = place_of.take(now, mode="clip")
        np.putmask(place, ~other, EVERY_SLOT)
        low += unit * before + slot * (place >> WORD)
        width = slot * (place & LOW_WORD)
        model.learn(now)
        full = (width <= LOW_WORD).nonzero()[0]
        if len(full):
            a, at = low[full], free[full]
            width[full] = _within_word(a, width[full]) << WORD
            low[full] = a << WORD
            out[at] = a >> WORD
            free[full] = at + lanes
    for _ in range(2):
        out[free] = low >> WORD
        free += lanes
        low <<= WORD
    used = free // lanes
    out = np.ascontiguousarray(out.reshape(-1, lanes)[:used.max()].T, ">u4")
    blocks = [words[:k].tobytes() for words, k in zip(out, used)]
    return Segment(n, block, symbols.astype("<u4").tobytes(), slots.astype("<u4").tobytes(),
                   [_checksum(ids[k * block:(k + 1) * block], b) for k, b in enumerate(blocks)], blocks)


@np.errstate(invalid="ignore")  # damaged blocks can give positions beyond all slots
def decode(segment: Segment) -> np.ndarray:
    """The ids of a segment; raises ``ValueError`` for a block that doesn't fit its checksum."""
    n, block, lanes = segment.n, segment.block_ids, len(segment.blocks)
    if not n:
        return np.zeros(0, np.uint32)
    symbols, slots = np.frombuffer(segment.symbols, "<u4"), np.frombuffer(segment.slots, "<u4")
    id_at = np.repeat(symbols, slots)
    place_of = _places(symbols, slots)
    longest = max(map(len, segment.blocks)) // 4 + 1
    words = np.zeros((lanes, longest), np.uint32)
    for k, data in enumerate(segment.blocks):
        words[k, :len(data) // 4] = np.frombuffer(data[:len(data) // 4 * 4], ">u4")
    words = words.T.astype(np.uint64).ravel()  # the blocks' first words, then their second ones, and so on
    used = np.arange(lanes) + 2 * lanes  # where each block's next word is
    model = _Model(lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    ahead = (words[:lanes] << WORD) | words.take(used - lanes, mode="clip")  # the code, seen from low
    steps = _table(block, lanes)
    for now in steps:
        model.predict()
        unit = width >> ODDS
        missed = ahead >= unit * model.starts[1].take(model.trust, mode="clip")
        other = ahead >= unit * model.starts[2].take(model.trust, mode="clip")
        before, part = model.share(missed, other)
        slot = np.maximum((unit * part) >> SLOTS, 1)
        skip = unit * before
        ahead -= skip
        # Rounding may give the next slot, never an earlier one.
        drawn = (ahead / slot + 2**-20).astype(np.int64).view(np.uint64)
        drawn -= drawn * slot > ahead
        id_at.take(drawn.view(np.int64), mode="clip", out=now)
        place = place_of.take(now, mode="clip")
        hit = ~other
        np.putmask(place, hit, EVERY_SLOT)
        np.putmask(now, hit, model.guess[0])
        np.putmask(now, ~missed, model.guess[1])
        rest = slot * (place >> WORD)
        ahead -= rest
        low += skip + rest
        width = slot * (place & LOW_WORD)
        model.learn(now)
        full = (width <= LOW_WORD).nonzero()[0]
        if len(full):
            a, at = low[full], used[full]
            width[full] = _within_word(a, width[full]) << WORD
            low[full] = a << WORD
            ahead[full] = (ahead[full] << WORD) | words.take(at, mode="clip")
            used[full] = at + lanes
    ids = steps.T.ravel()[:n]
    for k, (data, want) in enumerate(zip(segment.blocks, segment.checksums)):
        if _checksum(ids[k * block:(k + 1) * block], data) != want:
            raise ValueError(f"block {k} doesn't fit its checksum")
    return ids
