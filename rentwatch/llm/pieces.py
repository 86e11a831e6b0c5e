"""Whole columns of text cut into words or pieces with array operations, and results remembered by piece.

Texts are handled as one byte array with text boundaries, so the cost per
word is that of a few array operations rather than of Python objects.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLANKS = np.zeros(256, dtype=bool)
BLANKS[[32, *range(9, 14)]] = True
MARKS = ".,;:!?&$%#*"
_MARK = np.zeros(256, dtype=bool)
_MARK[list(MARKS.encode())] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD) ^ (h >> np.uint64(41))


def _position_codes(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 2 * len(_powers)), _STEP, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers


@dataclass
class Pieces:
    """Byte ranges of the pieces of a column, in order, with a 64-bit hash each."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # number of the first piece of each text, and the total

    def text(self, i: int) -> str:
        return self.data[self.starts[i] : self.ends[i]].tobytes().decode()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column without NULLs, and the texts' boundaries in them."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1 + column.offset)[column.offset :]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def _hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> Pieces:
    if len(starts):
        spans = np.diff(np.append(starts, len(data)))
        codes = _BYTE_CODES[data[starts[0] :]]
        position = np.arange(len(codes)) - np.repeat(starts - starts[0], spans)
        lengths = ends - starts
        codes *= _position_codes(int(spans.max()))[position]
        codes[position >= np.repeat(lengths, spans)] = 0
        hashes = mixed(np.add.reduceat(codes, starts - starts[0]) + lengths.astype(np.uint64))
    else:
        hashes = np.zeros(0, np.uint64)
    return Pieces(data, starts, ends, hashes, np.searchsorted(starts, bounds))


def words(column: pa.Array, fold_case: bool = False, blanks: np.ndarray = BLANKS) -> Pieces:
    """Runs of bytes other than ``blanks``; ``fold_case`` lower-cases A to Z."""
    data, bounds = text_bytes(column)
    if fold_case:
        data = LOWER[data]
    inside = np.append(~blanks[data], False)
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~inside))
    return _hashed(data, starts, ends, bounds)


def bpe_pieces(column: pa.Array) -> Pieces:
    """Every text cut where byte-pair encoding always parts words, so that the pieces make up the whole text.

    Cuts lie before a blank that follows a visible character, and before a mark
    of ``MARKS`` that follows a letter. General Punctuation and the like, some of
    which are blanks, are never followed by a cut.
    """
    data, bounds = text_bytes(column)
    padded = np.concatenate((np.zeros(3, np.uint8), data))
    last, second, third = padded[2:-1], padded[1:-2], padded[:-3]
    high = last > 127
    unclear = high & ((second == 0xC2) | ((second > 127) & (third >= 0xE1) & (third <= 0xE3)))
    cut = BLANKS[data] & (last > 32) & (last != 127) & ~unclear
    # Two-byte characters that begin with C3 are letters but for the signs of multiplication and division.
    latin = high & (second == 0xC3) & (last != 0x97) & (last != 0xB7)
    cut |= _MARK[data] & (_LETTER[last] | latin)
    cut[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(cut)
    return _hashed(data, starts, np.append(starts[1:], len(data))[: len(starts)], bounds)


class Remembered:
    """Arrays of numbers by piece, each made once while it stays in the table.

    Pieces are known by their 64-bit hash. A slot holds one piece; a newer one
    takes its place, so memory stays bounded and results never depend on it.
    """

    def __init__(self, make: Callable[[list[str]], list[np.ndarray]], dtype: str, slot_bits: int = 21, values: int = 12_000_000):
        self.make, self.shift = make, np.uint64(64 - slot_bits)
        self.keys = np.zeros(1 << slot_bits, dtype=np.uint64)
        self.at = np.zeros(1 << slot_bits, dtype=np.int32)
        self.sizes = np.zeros(1 << slot_bits, dtype=np.int32)
        self.pool, self.used, self.most = np.zeros(1 << 16, dtype=dtype), 0, values

    def _store(self, values: np.ndarray) -> int:
        if self.used + len(values) > self.most:
            self.keys[:] = 0
            self.used = 0
        if self.used + len(values) > len(self.pool):
            larger = np.zeros(2 * (self.used + len(values)), dtype=self.pool.dtype)
            larger[: self.used] = self.pool[: self.used]
            self.pool = larger
        at = self.used
        self.pool[at : at + len(values)] = values
        self.used += len(values)
        return at

    def of(self, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
        """The values of all pieces in a row, and how many belong to each piece."""
        slots = (pieces.hashes >> self.shift).astype(np.int64)
        new = np.flatnonzero(self.keys[slots] != pieces.hashes)
        if len(new):
            hashes, first, which = np.unique(pieces.hashes[new], return_index=True, return_inverse=True)
            made = self.make([pieces.text(i) for i in new[first]])
            sizes = np.fromiter(map(len, made), np.int64, len(made))
            flat = np.concatenate(made) if made else np.zeros(0, self.pool.dtype)
            if self.used + len(flat) > self.most:
                # Starting over: what this call still needs is made again below.
                self.keys[:] = 0
                self.used = 0
                if len(new) < len(pieces.hashes):
                    return self.of(pieces)
            at = self._store(flat) + np.concatenate(([0], np.cumsum(sizes)[:-1]))
            own = (hashes >> self.shift).astype(np.int64)
            old_at, old_sizes = self.at[slots].astype(np.int64), self.sizes[slots].astype(np.int64)
            self.keys[own], self.at[own], self.sizes[own] = hashes, at, sizes
            old_at[new], old_sizes[new] = at[which], sizes[which]
            return self._gather(old_at, old_sizes), old_sizes
        at, sizes = self.at[slots].astype(np.int64), self.sizes[slots].astype(np.int64)
        return self._gather(at, sizes), sizes

    def _gather(self, at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        return self.pool[np.repeat(at - (ends - sizes), sizes) + np.arange(total)]


def per_text(pieces: Pieces, sizes: np.ndarray) -> np.ndarray:
    """Boundaries of the texts' values when each piece has ``sizes`` values."""
    return np.concatenate(([0], np.cumsum(sizes)))[pieces.first]
