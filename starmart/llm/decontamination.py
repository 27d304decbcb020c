"""Benchmark decontamination: where documents repeat passages of benchmark items.

Each task indexes its share of the documents, a megabyte of text at a time,
with an FM-index over word numbers and searches it for all windows of the
benchmark at once.  Words that no item holds are left out of the index first:
no window can reach across them.

Spark tasks write the benchmark's windows to files in the shared scratch folder,
in blocks of bounded size.  Search tasks map one block after another, so neither
they nor the driver ever hold a large benchmark whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.fm_index import SEPARATOR, FMIndex
from starmart.llm.mapped import read_arrays, write_arrays
from starmart.llm.staging import carried, carried_from, with_carried
from starmart.llm.words import ALNUM_WORDS, LOWER, Words, passes, split_words
from starmart.session import scratch_folder

# Bytes of benchmark text whose windows make one block; a longer item is a block of its own.
BLOCK_BYTES = 2 << 20


def phrase_arrays(items: pa.RecordBatch, size: int) -> dict[str, np.ndarray]:
    """The distinct windows of some items (``item_id`` and ``text``, strings) as arrays; empty if no item has a word."""
    words = split_words(items["text"], ALNUM_WORDS, LOWER)
    if not len(words.starts):
        return {}
    codes = words.hashes()
    vocabulary = np.unique(codes)
    numbers = np.searchsorted(vocabulary, codes) + 1
    n = np.where(words.counts > 0, np.maximum(words.counts - size + 1, 1), 0)
    owner = np.repeat(np.arange(len(items)), n)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + words.first[owner]
    inside = np.arange(size) < np.minimum(words.counts[owner], size)[:, None]
    windows = np.where(inside, numbers[np.minimum(at[:, None] + np.arange(size), len(numbers) - 1)], 0)
    distinct, which = np.unique(windows, axis=0, return_inverse=True)
    order = np.argsort(which.ravel(), kind="stable")
    names = [name.encode() for name in pc.fill_null(items["item_id"], "").to_pylist()]
    return {
        "vocabulary": vocabulary,
        "words": distinct.ravel(),
        "lengths": (distinct > 0).sum(axis=1),
        # Items by phrase: those of phrase i are items[first[i]:first[i + 1]].
        "items": owner[order],
        "first": np.searchsorted(which.ravel()[order], np.arange(len(distinct) + 1)),
        # Each name is followed by one more byte, so that there are bytes even if all names are empty.
        "names": np.frombuffer(b"".join(name + b"\n" for name in names), np.uint8),
        "name_ends": np.cumsum([len(name) + 1 for name in names]),
    }


class Phrases:
    """One block of benchmark windows, as word numbers."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.vocabulary, self.lengths = arrays["vocabulary"], arrays["lengths"]
        self.words = arrays["words"].reshape(len(self.lengths), -1)
        self._items, self._first = arrays["items"], arrays["first"]
        self._names, self._name_ends = arrays["names"], arrays["name_ends"]

    def items(self, phrase: int) -> Iterator[str]:
        """Ids of the items that hold a phrase."""
        for item in self._items[self._first[phrase] : self._first[phrase + 1]].tolist():
            begin = self._name_ends[item - 1] if item else 0
            yield self._names[begin : self._name_ends[item] - 1].tobytes().decode()

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences in ``words``: the phrase and the word it begins at."""
        none = np.zeros(0, np.int64)
        if not len(words.starts):
            return none, none
        codes = words.hashes()
        number = np.searchsorted(self.vocabulary, codes)
        known = self.vocabulary[np.minimum(number, len(self.vocabulary) - 1)] == codes
        # Stretches of known words within a document that are long enough for some phrase.
        breaks = np.zeros(len(codes) + 1, bool)
        breaks[words.first] = True
        opens = np.flatnonzero(known & (breaks[:-1] | ~np.concatenate([[False], known[:-1]])))
        ends = np.flatnonzero(known & (breaks[1:] | ~np.append(known[1:], False))) + 1
        enough = ends - opens >= self.lengths.min()
        opens, sizes = opens[enough], (ends - opens)[enough]
        if not len(opens):
            return none, none
        places = np.concatenate([[0], np.cumsum(sizes + 1)])
        text = np.full(places[-1], SEPARATOR, np.int64)
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        text[np.repeat(places[:-1], sizes) + within] = number[np.repeat(opens, sizes) + within] + 1
        index = FMIndex(text, len(self.vocabulary) + 1)
        low, high = index.search(self.words, self.lengths)
        count = high - low
        phrase = np.repeat(np.arange(len(low)), count)
        at = index.locate(np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count) + low[phrase])
        stretch = np.searchsorted(places, at, "right") - 1
        return phrase, opens[stretch] + at - places[stretch]


@lru_cache(maxsize=1)
def read_phrases(folder: str, name: str) -> Phrases:
    """A block as a task last read it: a benchmark of one block is opened once per worker."""
    return Phrases(read_arrays(folder, name))


def write_phrases(benchmark: DataFrame, size: int, folder: str) -> list[str]:
    """Write the windows of ``benchmark`` (``item_id``, ``text``) under ``folder``; return the names of the blocks."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in passes(batch, size=BLOCK_BYTES)):
            arrays = phrase_arrays(part, size)
            if arrays:
                # An attempt of a task writes files of its own; only those of the one that ends well are named.
                name = f"phrases-{uuid.uuid4().hex}"
                write_arrays(folder, name, arrays)
                yield pa.RecordBatch.from_pydict({"name": [name]})

    items = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    held = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = items.repartition(-(-held // BLOCK_BYTES) or 1)
    return sorted(row["name"] for row in dealt.mapInArrow(write, "name string").collect())


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 13, carry: Sequence[str] = ()) -> DataFrame:
    """Mark the words of ``docs`` (``doc_id``, ``text``) that repeat ``size`` words in a row of a benchmark item.

    Words are letters and digits, in lower case.  An item (``item_id``,
    ``text``) of fewer words must occur whole; one without words never does.
    One row per input row: ``doc_id``, ``n_words``, ``n_hit``, ``spans`` (array
    of the first word of each marked stretch and the word after its last) and
    ``items`` (distinct ids of the items found, as strings, in order).  A
    null text has no words.  Repeated rows are kept.  Columns to ``carry`` come
    along in the struct ``row``.
    """

    folder = scratch_folder(docs.sparkSession, "benchmark-phrases")
    blocks = write_phrases(benchmark, size, folder)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in passes(batch)):
            words = split_words(part["text"], ALNUM_WORDS, LOWER)
            edges = np.zeros(len(words.starts) + 1, np.int64)
            items: list[set[str]] = [set() for _ in range(len(part))]
            for block in blocks:
                phrases = read_phrases(folder, block)
                phrase, at = phrases.find(words)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + phrases.lengths[phrase], -1)
                row = np.searchsorted(words.first, at, "right") - 1
                for r, p in np.unique(np.stack([row, phrase]), axis=1).T.tolist():
                    items[r].update(phrases.items(p))
            hit = np.cumsum(edges[:-1]) > 0
            sums = np.concatenate([[0], np.cumsum(hit)])[words.first]
            spans = [_spans(hit[a:b]) if n else [] for a, b, n in zip(words.first[:-1], words.first[1:], np.diff(sums))]
            columns = {
                "doc_id": part["doc_id"],
                "n_words": pa.array(words.counts),
                "n_hit": pa.array(np.diff(sums)),
                "spans": pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
                "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_pydict(columns | carried_from(part))

    out = "doc_id long, n_words long, n_hit long, spans array<struct<begin: long, end: long>>, items array<string>"
    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *carried(carry))
    return given.mapInArrow(search, with_carried(out, given))


def _spans(hit: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
    return [{"begin": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]


def contaminated(n_words: str = "n_words", n_hit: str = "n_hit"):
    """Whether repeated words are a twentieth of a document or more."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))
