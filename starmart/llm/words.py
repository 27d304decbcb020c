"""Words of whole texts as flat numpy arrays, for use inside Arrow tasks.

Texts are cut into words at byte level: every delimiter used here is an ASCII
byte, so cutting UTF-8 bytes gives the same words as cutting characters.  Each
word carries a 64-bit hash that depends on its bytes alone, so equal words have
equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that one numpy pass handles; a longer text is a pass of its own.
PASS_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C13)  # odd, so it has an inverse modulo 2**64
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))


def word_table(delimiters: bytes) -> np.ndarray:
    """For each byte value, whether it belongs to a word."""
    table = np.ones(256, bool)
    table[list(delimiters)] = False
    return table


# Words between white space: everything but blank, tab, line feed, vertical tab, form feed, return.
PLAIN_WORDS = word_table(b" \t\n\v\f\r")
# Letters and digits, with every non-ASCII character counted as a letter.
ALNUM_WORDS = word_table(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
# Lower-cases A-Z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = {False: _powers(_STEP, 1), True: _powers(_STEP_INVERSE, 1)}


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """Powers of the hash step (or of its inverse), kept between calls for usual sizes."""
    if len(_POWERS[inverse]) < n:
        grown = _powers(_STEP_INVERSE if inverse else _STEP, max(n, 1 << 20))
        if n > 2 * PASS_BYTES:
            return grown
        _POWERS[inverse] = grown
    return _POWERS[inverse][:n]


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for each range; equal contents give equal hashes anywhere."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes)), out=sums[1:])
    lengths = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * powers(len(codes) + 1, True)[starts] + lengths)


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of data[start:end] for each byte range."""
    return range_hashes(_BYTE_CODES[data], starts, ends)


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive codes."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    at = np.arange(n)
    return range_hashes(codes, at, at + size)


@dataclass
class Words:
    """Words of some texts: ``first[i]:first[i + 1]`` are the words of text i."""

    data: np.ndarray  # the texts' bytes, after folding
    starts: np.ndarray  # byte range of each word in data
    ends: np.ndarray
    first: np.ndarray
    text_starts: np.ndarray  # where each text begins in data, then the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return byte_hashes(self.data, self.starts, self.ends)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, table: np.ndarray = PLAIN_WORDS, fold: np.ndarray | None = None) -> Words:
    """Cut every text into its words."""
    data, bounds = text_bytes(texts)
    if fold is not None:
        data = fold[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = table[data]
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    # A text's end is a word's end even where the next text begins with a word.
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    both = cuts[inside[cuts] & inside[cuts + 1]]
    begins[both] = stops[both] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(data, starts, ends, np.searchsorted(starts, bounds), bounds)


def lay_out(words: Words, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all words, or of those in ``keep``, with a blank after each, and where each begins."""
    starts, ends = (words.starts, words.ends) if keep is None else (words.starts[keep], words.ends[keep])
    lengths = ends - starts
    places = np.concatenate([[0], np.cumsum(lengths + 1)])
    out = np.full(places[-1], 0x20, np.uint8)
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(places[:-1], lengths) + within] = words.data[np.repeat(starts, lengths) + within]
    return out, places


def kept_texts(words: Words, keep: np.ndarray) -> pa.Array:
    """For each text its words for which ``keep`` is true, joined by single blanks."""
    data, places = lay_out(words, keep)
    bounds = places[np.concatenate([[0], np.cumsum(keep)])[words.first]]
    joined = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return pc.utf8_rtrim(joined, " ").cast(pa.string())


def passes(batch: pa.RecordBatch, column: str = "text", size: int = PASS_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``size`` bytes of text, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    at = 0
    while at < len(ends):
        done = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, done + size, "right")))
        yield batch.slice(at, stop - at)
        at = stop
