"""Token ids of whole texts, exactly as the tokenizers library gives them.

Running the library over whole texts spends most of its time on words it has
seen before.  A ``TextEncoder`` cuts texts at places where the library's result
cannot depend on what lies on the other side, encodes each distinct piece once
in a worker (pieces are told apart by a 64-bit hash) and puts the ids together
again.  Cuts are made before a single blank and
around a single line feed, with a printable character on both sides.  Texts
that hold one of the vocabulary's special strings go to the library whole.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starmart.llm.words import byte_hashes, passes, text_bytes

# Bytes of text encoded at a time; the more there are, the more pieces repeat.
ENCODE_BYTES = 6 << 20
# Of these, bytes that are cut and looked up in one go: that takes many times their size in memory.
SLICE_BYTES = 1 << 20
# Distinct pieces are encoded many to a call, with a fence around a mark between them.
MARK = "\x01"
FENCE = f"\n{MARK}\n"
PIECES_IN_A_CALL = 500
# Once a worker remembers so many pieces it adds no more; the rest are encoded each time.
REMEMBERED_PIECES = 2_000_000


def _solid() -> tuple[np.ndarray, np.ndarray]:
    """Bytes that surely end, and surely begin, a character that is not white space."""
    begins = np.zeros(256, bool)
    begins[0x21:0x7F] = True
    leads = np.zeros(256, bool)
    leads[0xC3:0xE0] = True  # two-byte characters; white space has none from C3 on
    return begins, leads


_ASCII, _LEADS = _solid()


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where pieces begin in ``data``; the start of every text is one of them."""
    n = len(data)
    cut = np.zeros(n + 1, bool)
    if n > 2:
        ends = _ASCII[data]
        ends[1:] |= _LEADS[data[:-1]]
        begins = _ASCII[data] | _LEADS[data]
        between = np.zeros(n, bool)
        between[1:-1] = ends[:-2] & begins[2:]
        cut[:-1] = between & ((data == 0x20) | (data == 0x0A))
        cut[1:] |= between & (data == 0x0A)
    cut[bounds] = True
    return np.flatnonzero(cut)


class TextEncoder:
    """Encodes texts without added special tokens, truncation or padding."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        mark, fence = (self.library.encode(x, add_special_tokens=False).ids for x in (MARK, FENCE))
        if len(mark) != 1 or fence.count(mark[0]) != 1:
            raise ValueError(f"{path} has no token of its own for the character that separates pieces")
        self.mark, self.before = mark[0], fence.index(mark[0])
        self.after = len(fence) - self.before - 1
        # Pieces seen before, by ascending hash, and where their ids lie in ``ids``.
        self.seen = np.zeros(0, np.uint64)
        self.begin, self.end = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all texts and where each text's ids begin."""
        found = [np.array(e.ids, np.uint32) for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        first = np.zeros(len(found) + 1, np.int64)
        np.cumsum([len(x) for x in found], out=first[1:])
        return np.concatenate([np.zeros(0, np.uint32), *found]), first

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Flat ids, and where the ids of each piece begin and end.

        Pieces that begin and end with a printable character are encoded many
        to a call with a fence between them; the others one by one.
        """
        data, bounds = text_bytes(pieces)
        if not len(pieces):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        head, tail = np.minimum(bounds[:-1], max(0, len(data) - 1)), np.maximum(bounds[1:] - 1, 0)
        head = np.minimum(head + (data[head] == 0x20), tail) if len(data) else head
        plain = np.diff(bounds) > 0
        if len(data):
            plain &= (_ASCII[data[head]] | _LEADS[data[head]]) & (_ASCII[data[tail]] | _LEADS[data[np.maximum(tail - 1, 0)]])
        plain &= ~pc.match_substring(pieces, MARK).to_numpy(zero_copy_only=False)
        rows, odd = np.flatnonzero(plain), np.flatnonzero(~plain)
        groups = np.append(np.arange(0, len(rows), PIECES_IN_A_CALL), len(rows)).astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(groups, pieces.take(pa.array(rows))), pa.scalar(FENCE, pa.large_string()))
        ids, first = self._encode_all(joined.to_pylist())
        marks = np.flatnonzero(ids == self.mark)
        starts = np.sort(np.concatenate([first[:-1], marks + 1 + self.after]))
        ends = np.sort(np.concatenate([first[1:], marks - self.before]))
        own, at = self._encode_all(pieces.take(pa.array(odd)).to_pylist())
        begin, end = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        begin[rows], end[rows] = starts, ends
        begin[odd], end[odd] = at[:-1] + len(ids), at[1:] + len(ids)
        return np.concatenate([ids, own]), begin, end

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Distinct pieces, which of them each text holds in order, and where each text begins."""
        data, bounds = text_bytes(texts)
        starts = piece_starts(data, bounds)
        offsets = np.append(starts, len(data)) if not len(starts) or starts[-1] < len(data) else starts
        pieces = pa.Array.from_buffers(
            pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        ).dictionary_encode()
        return pieces.dictionary, pieces.indices.to_numpy(), np.searchsorted(offsets[:-1], bounds)

    def _look_up(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As ``_encode_pieces``, but only pieces not seen before go to the library."""
        data, bounds = text_bytes(pieces)
        hashes = byte_hashes(data, bounds[:-1], bounds[1:])
        at = np.searchsorted(self.seen, hashes)
        found = np.zeros(len(hashes), bool)
        inner = at < len(self.seen)
        found[inner] = self.seen[at[inner]] == hashes[inner]
        fresh = np.flatnonzero(~found)
        ids, begin, end = self._encode_pieces(pieces.take(pa.array(fresh)))
        all_ids = np.concatenate([self.ids, ids])
        begin, end = begin + len(self.ids), end + len(self.ids)
        starts, ends = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        starts[found], ends[found] = self.begin[at[found]], self.end[at[found]]
        starts[fresh], ends[fresh] = begin, end
        if len(self.seen) < REMEMBERED_PIECES:
            seen = np.concatenate([self.seen, hashes[fresh]])
            order = np.argsort(seen, kind="stable")
            self.seen, self.ids = seen[order], all_ids
            self.begin = np.concatenate([self.begin, begin])[order]
            self.end = np.concatenate([self.end, end])[order]
        return all_ids, starts, ends


    def _special_rows(self, texts: pa.Array) -> np.ndarray:
        found = np.zeros(len(texts), bool)
        for mark in self.special:
            found |= pc.match_substring(texts, mark, ignore_case=True).to_numpy(zero_copy_only=False)
        return np.flatnonzero(found)

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; a null text has none."""
        texts = pc.fill_null(texts, "")
        pieces, places, first = self._pieces(texts)
        _, begin, end = self._look_up(pieces)
        sums = np.zeros(len(places) + 1, np.int64)
        np.cumsum((end - begin)[places], out=sums[1:])
        out = sums[first[1:]] - sums[first[:-1]]
        if len(rows := self._special_rows(texts)):
            out[rows] = np.diff(self._encode_all(texts.take(pa.array(rows)).to_pylist())[1])
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all texts and where each text's ids begin."""
        whole = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [self._encode_slice(part["text"]) for part in passes(whole, size=SLICE_BYTES)]
        bounds = np.zeros(len(texts) + 1, np.int64)
        np.cumsum(np.concatenate([np.zeros(0, np.int64), *(np.diff(own) for _, own in parts)]), out=bounds[1:])
        return np.concatenate([np.zeros(0, np.uint32), *(ids for ids, _ in parts)]), bounds

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.fill_null(texts, "")
        pieces, places, first = self._pieces(texts)
        known, begin, end = self._look_up(pieces)
        lengths = (end - begin)[places]
        ends = np.zeros(len(places) + 1, np.int64)
        np.cumsum(lengths, out=ends[1:])
        ids = known[np.arange(ends[-1]) + np.repeat(begin[places] - ends[:-1], lengths)]
        bounds = ends[first]
        if len(rows := self._special_rows(texts)):
            whole, own = self._encode_all(texts.take(pa.array(rows)).to_pylist())
            parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            for k, row in enumerate(rows):
                parts[row] = whole[own[k] : own[k + 1]]
            ids = np.concatenate(parts)
            np.cumsum([len(p) for p in parts], out=bounds[1:])
        return ids, bounds


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of a vocabulary file, read once in each Python worker."""
    return TextEncoder(path)


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to the ids of every text."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
