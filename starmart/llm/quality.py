"""Quality rules: counts per document, fixed limits, and an isolation forest over the counts.

The forest isolates documents by random splits of their statistics; those that
few splits suffice to set apart are anomalous.  It is grown on a bounded sample
of documents labelled good, within the range of all documents but the most
extreme, and documents labelled good or bad set the score from which one is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.staging import carried, carried_from, staged, with_carried
from starmart.llm.words import ALNUM_WORDS, byte_hashes, mix, passes, range_hashes, split_words

# Fixed limits: fewer words, or a larger share (in percent) of repeated words, and a document fails.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

# The forest: trees, documents per tree, and about how many labelled documents are used at most.
TREES = 200
TREE_ROWS = 256
LABELLED_ROWS = 50_000
# The share of documents at either end that does not count for the range of all.
EXTREME = 0.005
# Rejecting a good document weighs as much as keeping so many bad ones.
GOOD_WEIGHT = 50

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_CONTINUES = (np.arange(256) & 0xC0) == 0x80
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LETTERS = ALNUM_WORDS | _UPPER
_LETTERS[48:58] = False
_MARKS = np.zeros(256, bool)
_MARKS[33:127] = True
_MARKS &= ~(_LETTERS | _SYMBOLS)
_MARKS[48:58] = False

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# What the forest sees is the make-up of the words: characters, symbols and other marks per
# word, capitals per letter.  Repetition has its fixed limit; a single repeated sentence is
# rare enough to look anomalous in a good document.
_MADE_OF = (("word_chars", "n_words"), ("n_symbols", "n_words"), ("n_marks", "n_words"), ("n_capitals", "n_letters"))
_MEASURED = (*COUNTS, "n_marks", "n_capitals", "n_letters")
# Shares of a short document are drawn towards the usual ones, as if it had so many more words or letters.
_STEADYING = 100.0


def shares(counts: dict[str, np.ndarray], usual: np.ndarray | None = None) -> np.ndarray:
    """What the forest sees of each document; ``usual`` are the shares of all text."""
    if usual is None:
        return np.array([counts[a].sum() / max(1, counts[b].sum()) for a, b in _MADE_OF])
    # Roots, for the difference between none and some matters more than that between much and more.
    return np.sqrt(np.stack([(counts[a] + _STEADYING * u) / (counts[b] + _STEADYING) for (a, b), u in zip(_MADE_OF, usual)], axis=1))


def _repeated(owner: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each code whether its text holds it twice or more, and whether it did earlier in the text."""
    keys = mix(codes + mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    often, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    often[order[1:][same]] = often[order[:-1][same]] = True
    again[order[1:][same]] = True
    return often, again


def rule_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of each text."""
    words = split_words(texts)
    data, n, counts, owner = words.data, len(words.first) - 1, words.counts, words.owner()
    per_text = lambda rows: np.bincount(rows, minlength=n).astype(np.int64)
    # A word's bytes lie in one text, so sums between word bounds count by text.
    bounds = np.append(words.starts, len(data))[words.first]
    inside = lambda table: np.diff(np.concatenate([[0], np.cumsum(table[data])])[bounds])
    spaces = np.zeros(256, bool)
    spaces[[32, 9, 10, 11, 12, 13]] = True

    # Lines with a word: the stretches between line feeds and text bounds that hold a word's start.
    feeds = np.flatnonzero(data == 10)
    line = np.searchsorted(feeds, words.starts)
    heads = np.flatnonzero(np.concatenate([[True], (line[1:] != line[:-1]) | (owner[1:] != owner[:-1])])[: len(line)])
    edges = words.text_starts
    line_start = np.maximum(np.concatenate([[0], feeds + 1])[line[heads]], edges[owner[heads]])
    line_end = np.minimum(np.append(feeds, len(data))[line[heads]], edges[owner[heads] + 1])
    _, again = _repeated(owner[heads], byte_hashes(data, line_start, line_end))

    codes = words.hashes()
    windows = np.maximum(counts - REPEAT_WINDOW + 1, 0)
    text = np.repeat(np.arange(n), windows)
    at = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows) + words.first[text]
    often, _ = _repeated(text, range_hashes(codes, at, at + REPEAT_WINDOW))
    cover = np.zeros(len(codes) + 1, np.int64)
    np.add.at(cover, at[often], 1)
    np.add.at(cover, at[often] + REPEAT_WINDOW, -1)

    out = {
        "n_words": counts.astype(np.int64),
        "word_chars": inside(~_CONTINUES & ~spaces),
        "n_symbols": inside(_SYMBOLS),
        "n_dup_lines": per_text(owner[heads][again]),
        "n_repeat_words": per_text(owner[np.cumsum(cover[:-1]) > 0]),
    }
    return out | {
        "n_marks": inside(_MARKS),
        "n_capitals": inside(_UPPER),
        "n_letters": inside(_LETTERS & ~_CONTINUES),
    }


class IsolationForest:
    """Random trees that tell how few splits set a row apart from the ``rows`` they were grown on.

    Splits fall anywhere in the ``box`` (least and greatest values) that is left
    at a node, not only between the node's rows, so that a row unlike all of
    ``rows`` soon finds itself alone even if there are many others like it.
    """

    def __init__(self, rows: np.ndarray, box: tuple[np.ndarray, np.ndarray], trees: int = TREES, size: int = TREE_ROWS, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.size = min(size, len(rows))
        self.depth = max(1, int(np.ceil(np.log2(max(2, self.size)))))
        nodes = 2 ** (self.depth + 1)
        # Node k has the children 2k and 2k + 1; a leaf has feature -1 and holds its path length.
        self.feature = np.full((trees, nodes), -1)
        self.value = np.zeros((trees, nodes))
        for tree in range(trees if len(rows) else 0):
            todo = [(1, 0, rows[rng.choice(len(rows), self.size, replace=False)], *box)]
            while todo:
                node, depth, part, low, high = todo.pop()
                usable = np.flatnonzero(high > low)
                if depth == self.depth or len(part) < 2 or not len(usable):
                    self.value[tree, node] = depth + self.usual_depth(len(part))
                    continue
                feature = rng.choice(usable)
                cut = rng.uniform(low[feature], high[feature])
                self.feature[tree, node], self.value[tree, node] = feature, cut
                left = part[:, feature] <= cut
                below, above = high.copy(), low.copy()
                below[feature] = above[feature] = cut
                todo += [(2 * node, depth + 1, part[left], low, below), (2 * node + 1, depth + 1, part[~left], above, high)]

    @staticmethod
    def usual_depth(n: int) -> float:
        """Mean path length in a tree of n random rows."""
        return 0.0 if n < 2 else 1.0 if n == 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row, from 0 to 1."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, value in zip(self.feature, self.value):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.depth):
                own = feature[node]
                node = np.where(own < 0, node, 2 * node + (rows[every, own] > value[node]))
            total += value[node]
        return 2.0 ** (-total / len(self.feature) / max(self.usual_depth(self.size), 1e-9))


def threshold(good: np.ndarray, bad: np.ndarray) -> float:
    """Score above which to reject, for the least weighted errors; infinite if a class is missing."""
    if not len(good) or not len(bad):
        return float("inf")
    cuts = np.unique(np.concatenate([good, bad]))
    lost = len(good) - np.searchsorted(np.sort(good), cuts, "right")
    missed = np.searchsorted(np.sort(bad), cuts, "right")
    best = int(np.argmin(GOOD_WEIGHT * lost + missed))
    # Halfway to the next score seen, so that rows like those kept stay clear of the limit.
    return float((cuts[best] + cuts[min(best + 1, len(cuts) - 1)]) / 2)


def _sampled(total: int, size: int):
    """True for about ``size`` of ``total`` documents, the same in every run."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, size / max(1, total)))


def _failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])


def _range(measured: DataFrame, usual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest shares of all documents within the fixed limits, a few extreme ones left aside."""
    within = measured.where(f"n_words >= {MIN_WORDS} and 100 * n_repeat_words <= {MAX_REPEATED_PERCENT} * n_words")
    seen = [F.sqrt((F.col(a) + _STEADYING * float(u)) / (F.col(b) + _STEADYING)) for (a, b), u in zip(_MADE_OF, usual)]
    found = within.agg(*(F.percentile_approx(x, [EXTREME, 1 - EXTREME], 10_000) for x in seen)).first()
    low, high = np.array([x or (0.0, 0.0) for x in found], float).T
    return low, high


def _fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, IsolationForest, float]:
    """The usual shares, the forest and the score above which to reject.

    All documents are measured; a bounded sample of those with an id reaches the driver.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in passes(batch)):
            found = rule_statistics(part["text"])
            yield pa.RecordBatch.from_pydict({"quality": part["quality"], "sampled": part["sampled"]} | {c: pa.array(found[c]) for c in _MEASURED})

    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality")).where("quality is not null and doc_id is not null")
    # About LABELLED_ROWS rows at most, so every task can have them.
    known = F.broadcast(known.where(_sampled(known.count(), LABELLED_ROWS)).groupBy("doc_id").agg(F.min("quality").alias("quality")))
    sampled = F.col("doc_id").isNotNull() & (_sampled(docs.count(), TREES * TREE_ROWS) | F.col("quality").isNotNull())
    given = docs.join(known, "doc_id", "left").select("quality", sampled.alias("sampled"), "text")
    measured = staged(given.mapInArrow(measure, "quality int, sampled boolean, " + ", ".join(f"{c} long" for c in _MEASURED)), "document-counts")
    rows = measured.where("sampled").toPandas()
    counts = {c: rows[c].to_numpy() for c in _MEASURED}
    open_rows = ~_failed(counts)
    counts, quality = {c: x[open_rows] for c, x in counts.items()}, rows.quality.to_numpy(float)[open_rows]
    good = quality == 1 if (quality == 1).any() else np.ones(len(quality), bool)
    usual = shares({c: x[good] for c, x in counts.items()})
    seen = shares(counts, usual)
    box = _range(measured, usual)
    forest = IsolationForest(seen[good], box)
    scores = forest.scores(seen)
    return usual, forest, threshold(scores[quality == 1], scores[quality == 0])


def assess_quality(docs: DataFrame, labels: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (``doc_id``, ``text``).

    ``labels`` (``doc_id``, ``quality`` 1 or 0) says which documents are good.
    Returns ``doc_id``, the columns in COUNTS, ``base_failed`` (a fixed limit is
    broken), ``anomaly`` (0 to 1) and ``kept``, and the columns to ``carry``
    in the struct ``row``.  Null and empty texts have no words and fail.
    Without good and bad labels only the fixed limits reject.  Repeated rows
    are kept and judged alike.
    """
    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *carried(carry))
    usual, forest, limit = _fit(given.select("doc_id", "text"), labels)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in passes(batch)):
            counts = rule_statistics(part["text"])
            failed, found = _failed(counts), forest.scores(shares(counts, usual))
            columns = {"doc_id": part["doc_id"]} | {c: pa.array(counts[c]) for c in COUNTS}
            verdict = {"base_failed": pa.array(failed), "anomaly": pa.array(found), "kept": pa.array(~failed & (found <= limit))}
            yield pa.RecordBatch.from_pydict(columns | verdict | carried_from(part))

    counted = ", ".join(f"{c} long" for c in COUNTS)
    return given.mapInArrow(judge, with_carried(f"doc_id long, {counted}, base_failed boolean, anomaly double, kept boolean", given))
