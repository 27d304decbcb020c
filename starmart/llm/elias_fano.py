"""Elias-Fano coding: ascending numbers in little more than the bits that tell them apart.

The lower bits of each number are packed side by side.  The upper bits are
unary: bit ``upper + i`` is set for number i, so zeros part the numbers with
one upper part from those with the next.
"""

from __future__ import annotations

import numpy as np

_ONE, _WORD = np.uint64(1), np.uint64(64)


def pack(values: np.ndarray, width: int) -> np.ndarray:
    """Numbers of ``width`` bits (at most 63) side by side in 64-bit words."""
    out = np.zeros(len(values) * width // 64 + 2, np.uint64)
    at = np.arange(len(values), dtype=np.uint64) * np.uint64(width)
    word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
    values = values.astype(np.uint64)
    np.bitwise_or.at(out, word, values << shift)
    over = np.flatnonzero(shift + np.uint64(width) > _WORD)
    np.bitwise_or.at(out, word[over] + 1, values[over] >> (_WORD - shift[over]))
    return out


def unpack(packed: np.ndarray, width: int, at: np.ndarray) -> np.ndarray:
    """The numbers at some places of a packed sequence."""
    bit = at.astype(np.uint64) * np.uint64(width)
    word, shift = (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)
    upper = (packed[word + 1] << _ONE) << (np.uint64(63) - shift)
    return ((packed[word] >> shift) | upper) & np.uint64((1 << width) - 1)


def encode(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
    """Ascending 64-bit numbers as arrays whose names begin with ``name``."""
    values = values.astype(np.uint64)
    n = len(values)
    top = int(values[-1]) if n else 0
    width = max(0, min(63, (top // max(1, n)).bit_length() - 1))
    place = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
    bits = np.zeros(((top >> width) + n) // 64 + 1, np.uint64)
    np.bitwise_or.at(bits, place >> 6, _ONE << (place & 63).astype(np.uint64))
    ones = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
    low = pack(values & np.uint64((1 << width) - 1), width) if width else np.zeros(2, np.uint64)
    return {
        f"{name}.shape": np.array([n, width]),
        f"{name}.low": low,
        f"{name}.high": bits,
        f"{name}.ones": ones,
        f"{name}.zeros": np.arange(len(ones)) * 64 - ones,
    }


class EliasFano:
    """A coded sequence, read in place."""

    def __init__(self, arrays: dict[str, np.ndarray], name: str):
        self.n, self.width = (int(x) for x in arrays[f"{name}.shape"])
        self.low, self.high = arrays[f"{name}.low"], arrays[f"{name}.high"]
        self.counts = {1: arrays[f"{name}.ones"], 0: arrays[f"{name}.zeros"]}

    def _select(self, rank: np.ndarray, bit: int) -> np.ndarray:
        """Place of the set (or unset) bit with each number."""
        word = np.searchsorted(self.counts[bit], rank, "right") - 1
        left = rank - self.counts[bit][word]
        bits = self.high[word] if bit else ~self.high[word]
        place = np.zeros(len(rank), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            part = (bits >> place.astype(np.uint64)) & np.uint64((1 << width) - 1)
            count = np.bitwise_count(part)
            beyond = left >= count
            left = left - np.where(beyond, count, 0)
            place += np.where(beyond, width, 0)
        return word * 64 + place

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        upper = (self._select(at, 1) - at).astype(np.uint64) << np.uint64(self.width)
        return upper | unpack(self.low, self.width, at) if self.width else upper

    def find(self, values: np.ndarray) -> np.ndarray:
        """Place of the first number not below each value, among those with its upper bits; -1 if it is not equal."""
        upper = (values >> np.uint64(self.width)).astype(np.int64)
        zeros = int(self.counts[0][-1])
        inside = np.flatnonzero(upper < zeros) if self.n else np.zeros(0, np.int64)
        upper = upper[inside]
        begin = np.where(upper > 0, self._select(np.maximum(upper - 1, 0), 0) - np.maximum(upper - 1, 0), 0)
        end = np.minimum(self._select(upper, 0) - upper, self.n)
        out = np.full(len(values), -1)
        out[inside] = successor(self.low, self.width, begin, end, values[inside] & np.uint64((1 << self.width) - 1))
        return out


def successor(packed: np.ndarray, width: int, begin: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Place of each value in its own ascending range of a packed sequence, -1 where it is missing."""
    low, high = begin.copy(), end.copy()
    while len(rows := np.flatnonzero(low < high)):
        middle = (low[rows] + high[rows]) >> 1
        below = unpack(packed, width, middle) < values[rows] if width else np.zeros(len(rows), bool)
        low[rows[below]] = middle[below] + 1
        high[rows[~below]] = middle[~below]
    found = low < end
    if width:
        found[found] = unpack(packed, width, low[found]) == values[found]
    return np.where(found, low, -1)
