"""Substring deduplication: words of passages that occurred before are removed.

Documents are parsed by recompression.  Each round names runs of one symbol and
pairs of neighbouring symbols; a symbol's name is a hash of what it stands for,
so equal passages get equal names everywhere without an exchange of
dictionaries.  Whether two neighbours form a pair depends on their own names,
hence a passage holds the same symbols wherever it occurs, except near its
ends.  Every symbol carries the range of words it depends on.

A window of words is filed under the least symbol (by a hash of the words it depends
on) among those that depend on words of the
window alone.  Neighbouring windows mostly share that symbol and travel as one
*stretch*.  Two windows can only be equal if they are filed under the same
symbol:

* a stretch that occurred before is a repeat as a whole;
* if a symbol occurs in different stretches, their windows are compared one by
  one, which concerns the ends of repeated passages;
* all other windows are unique.

Each task first settles repeats among its own documents and sends one
occurrence of a stretch, so a passage with a great many copies is no burden to
any task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.staging import carried, carried_from, staged, with_carried
from starmart.llm.words import kept_texts, mix, passes, range_hashes, split_words

ROUNDS = 3
# Stretches that a task settles among themselves before it sends them on.
_BLOCK = 1 << 21
# Stands for a null id.
_NO_ID = -(1 << 63)
_FAR = 1 << 40

# One stretch: symbol, content, document, its row, first window there, number of windows.
STRETCH = np.dtype([("symbol", "u8"), ("content", "u8"), ("doc", "i8"), ("row", "i8"), ("at", "i4"), ("n", "i4")])


def parse(codes: np.ndarray, owner: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, ...]:
    """Symbols after some rounds: name, first word, and the range of words each depends on."""
    name, start = codes, np.arange(len(codes))
    low, high = start, start + 1
    for k in range(rounds):
        doc = owner[start]
        # What lies beyond a document's end is unknown, so nothing may depend on it.
        joined = doc[1:] == doc[:-1]
        before = np.concatenate([[-_FAR], np.where(joined, low[:-1], -_FAR)])
        after = np.concatenate([np.where(joined, high[1:], _FAR), [_FAR]])
        if k == 0:
            # Runs; later rounds never pair equal symbols, so they leave no new ones to name.
            first = np.flatnonzero(np.concatenate([[True], ~(joined & (name[1:] == name[:-1]))]))
            last = np.append(first[1:], len(name)) - 1
            length = (last - first + 1).astype(np.uint64)
            name = np.where(length > 1, mix(name[first] + length), name[first])
            start, low, high = start[first], before[first], after[last]
            doc = owner[start]
            joined = doc[1:] == doc[:-1]
            before = np.concatenate([[-_FAR], np.where(joined, low[:-1], -_FAR)])
            after = np.concatenate([np.where(joined, high[1:], _FAR), [_FAR]])
        left = mix(name + np.uint64(k)) >> np.uint64(63) == 1
        opens = np.append(left[:-1] & ~left[1:] & joined, False)
        closes = np.concatenate([[False], opens[:-1]])
        alone = ~opens & ~closes
        low = np.where(alone & ~left, np.minimum(low, before), low)
        high = np.where(alone & left, np.maximum(high, after), high)
        partner = np.append(np.flatnonzero(opens) + 1, len(name) - 1)[:-1]
        name, high = name.copy(), high.copy()
        name[opens] = mix(name[opens] * np.uint64(3) + mix(name[partner]) + np.uint64(k))
        high[opens] = high[partner]
        name, start, low, high = name[~closes], start[~closes], low[~closes], high[~closes]
    return name, start, low, high


def stretches(codes: np.ndarray, first: np.ndarray, docs: np.ndarray, keys: np.ndarray, size: int) -> np.ndarray:
    """All windows of ``size`` words, as stretches; text i has the words first[i]:first[i + 1]."""
    counts = np.diff(first)
    n = np.maximum(counts - size + 1, 0)
    if not n.any():
        return np.zeros(0, STRETCH)
    owner = np.repeat(np.arange(len(counts)), counts)
    text = np.repeat(np.arange(len(counts)), n)
    windows = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + first[text]
    _, start, low, high = parse(codes, owner)
    usable = (low >= 0) & (high <= len(codes)) & (high - low <= size)
    start, low, high = start[usable], low[usable], high[usable]
    # A symbol together with all it depends on is rarer than the symbol alone.
    name = range_hashes(codes, low, high)
    begin, end = np.searchsorted(low, windows), np.searchsorted(high, windows + size, "right")
    chosen = np.full(len(windows), -1)
    if len(name):
        rank = mix(name)
        least = np.full(len(windows), ~np.uint64(0))
        for k in range(int((end - begin).max(initial=0))):
            at = np.minimum(begin + k, len(name) - 1)
            better = (begin + k < end) & (rank[at] < least)
            chosen[better], least[better] = at[better], rank[at[better]]
    heads = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (chosen[1:] < 0) | (text[1:] != text[:-1])]))
    length = np.diff(np.append(heads, len(windows)))
    out = np.zeros(len(heads), STRETCH)
    a, symbol = windows[heads], chosen[heads]
    content = range_hashes(codes, a, a + length + size - 1)
    out["content"] = content
    out["symbol"] = content
    known = symbol >= 0
    if known.any():
        place = (start[symbol[known]] - a[known]).astype(np.uint64)
        out["symbol"][known] = name[symbol[known]]
        out["content"][known] = mix(content[known] + place)
    out["doc"], out["row"] = docs[text[heads]], keys[text[heads]]
    out["at"], out["n"] = a - first[text[heads]], length
    return out


def settle(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First occurrence of each stretch, in order, and all later ones."""
    found = found[np.lexsort((found["at"], found["row"], found["doc"], found["content"], found["symbol"]))]
    new = np.ones(len(found), bool)
    new[1:] = (found["symbol"][1:] != found["symbol"][:-1]) | (found["content"][1:] != found["content"][:-1])
    return found[new], found[~new]


def _blobs(found: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes]]:
    """Stretches by bucket of their symbol, column after column, which compresses well."""
    bucket = (found["symbol"] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    found, bounds = found[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
    for k in np.flatnonzero(np.diff(bounds)):
        part = found[bounds[k] : bounds[k + 1]]
        yield int(k), b"".join(part[c].tobytes() for c in STRETCH.names)


def _from_blob(blob: bytes) -> np.ndarray:
    out, at = np.zeros(len(blob) // STRETCH.itemsize, STRETCH), 0
    for c in STRETCH.names:
        out[c] = np.frombuffer(blob, STRETCH[c], len(out), at)
        at += out[c].nbytes
    return out


def _repeats(docs: DataFrame, cut: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """Windows that occurred before, and those still to be compared one by one.

    ``cut`` turns a batch of ``docs`` into stretches.  Rows: ``key``, ``at``,
    ``n`` (windows from ``at`` on), ``repeat`` (false: still to be compared).
    """
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def rows() -> pa.RecordBatch:
            first, later = settle(np.concatenate(held))
            held.clear()
            parts = list(_blobs(first, buckets))
            # Repeats are settled; they go along by row.
            later["symbol"] = mix(later["row"])
            parts += [(~k, blob) for k, blob in _blobs(later, buckets)]
            return pa.RecordBatch.from_arrays([pa.array([k for k, _ in parts], pa.int32()), pa.array([b for _, b in parts], pa.binary())], ["bucket", "blob"])

        for batch in batches:
            for part in passes(batch):
                held.append(cut(part))
                if sum(map(len, held)) >= _BLOCK:
                    yield rows()
        if held:
            yield rows()

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: np.ndarray, repeat: np.ndarray) -> Iterator[pa.RecordBatch]:
            for at in range(0, len(found), 100_000):
                part = found[at : at + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part["row"]), pa.array(part["at"]), pa.array(part["n"]), pa.array(repeat[at : at + 100_000])],
                    ["key", "at", "n", "repeat"],
                )

        held = [np.zeros(0, STRETCH)]
        for batch in batches:
            for bucket, blob in zip(batch["bucket"].to_pylist(), batch["blob"].to_pylist()):
                found = _from_blob(blob)
                if bucket < 0:
                    yield from rows(found, np.ones(len(found), bool))
                else:
                    held.append(found)
        first, later = settle(np.concatenate(held))
        yield from rows(later, np.ones(len(later), bool))
        same = first["symbol"][1:] == first["symbol"][:-1]
        shared = np.append(same, False) | np.concatenate([[False], same]) if len(first) else np.zeros(0, bool)
        yield from rows(first[shared], np.zeros(int(shared.sum()), bool))

    sent = docs.mapInArrow(send, "bucket int, blob binary")
    return sent.repartition("bucket").mapInArrow(receive, "key long, at int, n int, repeat boolean")


def _by_row(windows: DataFrame) -> DataFrame:
    """One row per row of the input: its windows as longs, ``at`` in the upper half and ``n`` in the lower."""
    return windows.groupBy("key").agg(F.collect_list(F.expr("shiftleft(cast(at as long), 32) + n")).alias("windows"))


def _marked(windows: pa.Array, first: np.ndarray, total: int, size: int) -> np.ndarray:
    """Which of all words (or, for size 1, windows) the listed windows cover."""
    windows = windows.fill_null([]) if windows.null_count else windows
    packed = windows.flatten().to_numpy(zero_copy_only=False)
    base = np.repeat(first[:-1], np.diff(windows.offsets.to_numpy()))
    edges = np.zeros(total + 1, np.int64)
    begin = base + (packed >> 32)
    np.add.at(edges, np.minimum(begin, total), 1)
    np.add.at(edges, np.minimum(begin + (packed & 0xFFFFFFFF) + size - 1, total), -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeats(docs: DataFrame, size: int = 20, carry: Sequence[str] = ()) -> DataFrame:
    """Remove every word of ``docs`` (``doc_id``, ``text``) in a window of ``size`` words that occurred before.

    "Before" means in a document with a smaller id, or earlier in the same
    one.  Windows are judged on the texts as given.  One row per input row:
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words that stay,
    joined by single blanks.  A null or empty text has no words.  Rows without
    an id come first in order.  Every row is a text of its own: of rows that
    share an id, or have none, one keeps what they have in common.  Columns to
    ``carry`` come along in the struct ``row``.
    """
    # Ids can be missing or repeated; keys are written once, so that every step sees the same.
    columns = F.struct(*dict.fromkeys(["doc_id", "text", *carry])).alias("given")
    keyed = staged(docs.select(F.monotonically_increasing_id().alias("key"), columns), "keyed-documents")
    doc_id = F.col("given.doc_id").cast("long")
    given = keyed.select("key", F.coalesce(doc_id, F.lit(_NO_ID)).alias("doc"), F.col("given.text").alias("text"))

    def all_windows(part: pa.RecordBatch) -> np.ndarray:
        words = split_words(part["text"])
        return stretches(words.hashes(), words.first, part["doc"].to_numpy(), part["key"].to_numpy(), size)

    def listed_windows(part: pa.RecordBatch) -> np.ndarray:
        words = split_words(part["text"])
        codes, counts = words.hashes(), words.counts
        at = np.flatnonzero(_marked(part["windows"], words.first, len(codes), 1))
        row = np.searchsorted(words.first, at, "right") - 1
        at, row = (x[at + size <= words.first[row + 1]] for x in (at, row)) if len(counts) else (at, row)
        out = np.zeros(len(at), STRETCH)
        out["symbol"] = out["content"] = range_hashes(codes, at, at + size)
        out["doc"], out["row"] = (part[c].to_numpy()[row] for c in ("doc", "key"))
        out["at"], out["n"] = at - words.first[row], 1
        return out

    found = staged(_repeats(given, all_windows), "repeated-stretches")
    open_windows = _by_row(found.where("not repeat"))
    compared = _repeats(given.join(open_windows, "key"), listed_windows)
    repeated = _by_row(found.where("repeat").unionByName(compared.where("repeat")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in passes(batch):
                words = split_words(part["text"])
                removed = _marked(part["windows"], words.first, len(words.starts), size)
                sums = np.concatenate([[0], np.cumsum(removed)])[words.first]
                columns = {
                    "doc_id": part["doc_id"],
                    "n_words": pa.array(words.counts),
                    "n_removed": pa.array(np.diff(sums)),
                    "kept": kept_texts(words, ~removed),
                }
                yield pa.RecordBatch.from_pydict(columns | carried_from(part))

    joined = keyed.select("key", doc_id.alias("doc_id"), F.col("given.text").alias("text"), *carried(carry, "given.")).join(repeated, "key", "left")
    return joined.mapInArrow(cut, with_carried("doc_id long, n_words long, n_removed long, kept string", joined))
