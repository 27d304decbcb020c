"""Language-model scoring with a trie of word triples in Elias-Fano coding.

The first level of the trie holds every word of the training texts with its
exact count, the second every word that followed it, the third every word that
followed such a pair.  Pointers lead from each level to the next.  The trie is
cut into shards by the hash of the first word; what follows one of the few very
common words is spread over all shards.  Spark counts triples, a task writes
each shard to the shared folder, and scoring tasks map the shards into memory,
so that they read only the pages they need.

A word ``w`` after ``u v`` has the probability ``(count(u, v, w) - D) / count(u, v)``,
if the trie holds the triple, plus what all triples of ``u v`` leave over, times
the probability of ``w`` after ``v``.  That one is made up likewise from pairs and
the probability of ``w`` alone, ``(count(w) + A) / (N + A * (V + 1))``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.elias_fano import EliasFano, encode, pack, successor
from starmart.llm.mapped import binary_views, read_arrays, write_arrays
from starmart.llm.staging import staged
from starmart.llm.words import LOWER, mix, passes, split_words

ADDED = 0.1  # A: what every word's count is raised by
DISCOUNT = 0.6  # D: what every pair's and triple's count is lowered by
# The token that ends a text and, as a context, precedes its first word.
END = mix(np.array([1], np.uint64))[0]
# Bits by which the trie tells the words after a word, and those after a pair, apart.
_CHILD_BITS, _THIRD_BITS = 40, 32
_CUT, _THIRD_CUT = np.uint64(64 - _CHILD_BITS), np.uint64(64 - _THIRD_BITS)
# Text that one numpy pass handles here: each token takes part in many arrays.
_PASS_BYTES = 2 << 20
# Scoring visits every shard once a pass, so its passes are larger.
_SCORE_BYTES = 6 << 20
# Tokens a task counts before it sends them on.
_BLOCK_TOKENS = 2 << 20
# Probabilities and counts are rounded down to one of 256 steps; the least count is 1 - D.
_STEPS_PER_DECADE = 30
_LEAST_STEP = int(np.floor(np.log10(1 - DISCOUNT) * _STEPS_PER_DECADE))
# Rows that show which words are very common, and how many such words there can be.
_LAYOUT_ROWS, _MOST_COMMON = 1000, 1000


@dataclass
class Model:
    folder: str
    shards: list[str]  # file names in order of the words' hashes; their number is a power of two
    tokens: int
    words: int
    common: np.ndarray  # hashes of the very common words, ascending
    common_counts: np.ndarray  # for each its count and its number of different followers


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text's end included, and where each text begins."""
    words = split_words(texts, fold=LOWER)
    return np.insert(words.hashes(), words.first[1:], END), words.first + np.arange(len(words.first))


def _before(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The token before each token; a text begins as if after an end."""
    out = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)[: len(tokens)]
    out[first[:-1]] = END
    return out


def _is_common(words: np.ndarray, common: np.ndarray) -> np.ndarray:
    return common[np.minimum(np.searchsorted(common, words), len(common) - 1)] == words if len(common) else np.zeros(len(words), bool)


def _homes(first: np.ndarray, second: np.ndarray, common: np.ndarray, bits: int) -> np.ndarray:
    """The shard of each pair of words."""
    spread = _is_common(first, common)
    key = first.copy()
    key[spread] = mix(first[spread] + second[spread])
    return (key >> np.uint64(64 - bits)).astype(np.int64)


def _heads(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the row before."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def _merge(rows: tuple[np.ndarray, ...], order: np.ndarray) -> tuple[np.ndarray, ...]:
    """Rows of three words and a count in a given order, with equal neighbours made one."""
    u, v, w, n = (x[order] for x in rows)
    heads = _heads(u, v, w)
    return u[heads], v[heads], w[heads], np.add.reduceat(n, heads) if len(heads) else n


def _squeeze(u: np.ndarray, v: np.ndarray, w: np.ndarray, n: np.ndarray) -> bytes:
    """Triples column after column, each word and each pair once."""
    pairs = _heads(u, v)
    words = np.searchsorted(pairs, _heads(u))
    five_bytes = v[pairs].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]
    sizes = lambda heads, total: np.diff(np.append(heads, total)).astype(np.uint32)
    parts = (u[pairs[words]], sizes(words, len(pairs)), sizes(pairs, len(u)), n.astype(np.uint32), five_bytes, w.astype(np.uint32))
    return np.array([len(words), len(pairs), len(u)]).tobytes() + b"".join(p.tobytes() for p in parts)


def _unsqueeze(blob: pa.Buffer) -> tuple[np.ndarray, ...]:
    n_words, n_pairs, n = np.frombuffer(blob, np.int64, 3).tolist()
    at = 24

    def take(kind: type, count: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(blob, kind, count, at)
        at += out.nbytes
        return out

    words, per_word, per_pair, counts = take(np.uint64, n_words), take(np.uint32, n_words), take(np.uint32, n_pairs), take(np.uint32, n)
    v = np.zeros((n_pairs, 8), np.uint8)
    v[:, :5] = take(np.uint8, 5 * n_pairs).reshape(-1, 5)
    return np.repeat(np.repeat(words, per_word), per_pair), np.repeat(v.view("<u8").ravel(), per_pair), take(np.uint32, n), counts.astype(np.int64)


def _steps(probability: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(-np.log10(np.maximum(probability, 1e-30)) * _STEPS_PER_DECADE), 255).astype(np.uint8)


def _from_steps(steps: np.ndarray) -> np.ndarray:
    return 10.0 ** (-steps.astype(float) / _STEPS_PER_DECADE)


def _shard_arrays(u: np.ndarray, v: np.ndarray, w: np.ndarray, n: np.ndarray) -> tuple[dict[str, np.ndarray], tuple[np.ndarray, ...]]:
    """One shard of the trie from its triples; and its words, their counts and their numbers of followers."""
    pairs = _heads(u, v)
    words = np.searchsorted(pairs, _heads(u))
    per_pair, followers = np.diff(np.append(pairs, len(u))), np.diff(np.append(words, len(pairs)))
    pair_counts = np.add.reduceat(n, pairs)
    totals = np.add.reduceat(pair_counts, words)
    lowered = np.floor(np.log10(pair_counts - DISCOUNT) * _STEPS_PER_DECADE) - _LEAST_STEP
    arrays = {
        **encode(u[pairs[words]], "words"),
        **encode(np.concatenate([[0], np.cumsum(totals)]), "counts"),
        **encode(np.append(words, len(pairs)), "pairs"),
        "second": pack(v[pairs], _CHILD_BITS),
        "lowered": np.minimum(lowered, 255).astype(np.uint8),
        "rest": _steps(DISCOUNT * per_pair / pair_counts),
        **encode(np.append(pairs, len(u)), "triples"),
        "third": pack(w, _THIRD_BITS),
        "share": _steps((n - DISCOUNT) / np.repeat(pair_counts, per_pair)),
    }
    return arrays, (u[pairs[words]], totals, followers)


def _common_words(docs: DataFrame, bits: int) -> np.ndarray:
    """Words so common in some rows that what follows them would crowd a shard.

    This decides where triples are kept, not which.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.unique(_tokens(part["text"])[0], return_counts=True) for batch in batches for part in passes(batch, size=_PASS_BYTES)]
        if found:
            words, which = np.unique(np.concatenate([w for w, _ in found]), return_inverse=True)
            n = np.bincount(which, np.concatenate([n for _, n in found]), len(words))
            often = np.argsort(-n, kind="stable")[:_MOST_COMMON]
            often = often[n[often] > 0.25 / (1 << bits) * n.sum()]
            yield pa.RecordBatch.from_arrays([pa.array(words[often].view(np.int64))], ["word"])

    # The limit leaves one task.
    rows = docs.select("text").limit(_LAYOUT_ROWS).mapInArrow(count, "word long").collect()
    return np.unique(np.array([r.word for r in rows], np.int64).view(np.uint64))


def train_model(docs: DataFrame, folder: str) -> Model:
    """Train on all rows of ``docs`` (``text``) and write the trie's shards under ``folder``.

    Words are lower-cased (A-Z).  A null or empty text is an end alone.  An
    empty table gives a model that knows no word.
    """
    bits = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()
    common = _common_words(docs, bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def rows() -> pa.RecordBatch:
            # Every text ends in an end, which also precedes the next text and follows itself.
            around = np.concatenate([[END], *held, [END]])
            held.clear()
            u, v, w = around[:-2], around[1:-1], around[2:]
            w = np.where(v == END, END, w)
            home = _homes(u, v, common, bits)
            # Sorted by shard and the upper bits of each word; triples that these do not part are merged later.
            key = home.astype(np.uint64) << np.uint64(64 - bits) | (u << np.uint64(bits)) >> np.uint64(40) << np.uint64(40 - bits)
            key |= ((v >> np.uint64(44)) << np.uint64(20) | w >> np.uint64(44)) >> np.uint64(bits)
            order = np.argsort(key)
            bounds = np.searchsorted(home[order], np.arange((1 << bits) + 1)).tolist()
            triples = (u, v >> _CUT, w >> _THIRD_CUT, np.ones(len(u), np.int64))
            parts = [(k, _squeeze(*_merge(triples, order[a:b]))) for k, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
            return pa.RecordBatch.from_arrays([pa.array([k for k, _ in parts], pa.int32()), pa.array([b for _, b in parts], pa.binary())], ["shard", "triples"])

        for part in (p for batch in batches for p in passes(batch, size=_PASS_BYTES)):
            held.append(_tokens(part["text"])[0])
            if sum(map(len, held)) >= _BLOCK_TOKENS:
                yield rows()
        if held:
            yield rows()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Several shards may reach one task.
        shards: dict[int, list[pa.Buffer]] = {}
        for batch in batches:
            for shard, blob in zip(batch["shard"].to_pylist(), binary_views(batch["triples"])):
                shards.setdefault(shard, []).append(blob)
        for shard in sorted(shards):
            rows = tuple(np.concatenate(x) for x in zip(*map(_unsqueeze, shards.pop(shard))))
            rows = _merge(rows, np.lexsort(rows[2::-1]))
            arrays, (words, totals, followers) = _shard_arrays(*rows)
            name = f"shard-{shard:06d}-{uuid.uuid4().hex[:12]}"
            write_arrays(folder, name, arrays)
            spread = _is_common(words, common)
            parts = [{"word": w, "n": n, "followers": f} for w, n, f in zip(*(x[spread].astype(np.int64).tolist() for x in (words.view(np.int64), totals, followers)))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([name]), pa.array([int(totals.sum())]), pa.array([int((~spread).sum())]),
                 pa.array([parts], pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64()), ("followers", pa.int64())])))],
                ["shard", "name", "tokens", "words", "common"],
            )

    triples = docs.select("text").mapInArrow(count, "shard int, triples binary").repartition("shard")
    schema = "shard int, name string, tokens long, words long, common array<struct<word: long, n: long, followers: long>>"
    written = staged(triples.mapInArrow(write, schema), "model-shards")
    # One row per shard, and one per very common word.
    rows = {r.shard: r for r in written.drop("common").collect()}
    sums = written.select(F.inline("common")).groupBy("word").agg(F.sum("n").alias("n"), F.sum("followers").alias("followers")).collect()
    sums = {r.word: (r.n, r.followers) for r in sums}
    common_counts = np.array([sums.get(w, (0, 0)) for w in common.view(np.int64).tolist()], np.int64).reshape(-1, 2)
    names = [rows[k].name if k in rows else "" for k in range(1 << bits)]
    return Model(folder, names, sum(r.tokens for r in rows.values()), sum(r.words for r in rows.values()) + len(sums), common, common_counts)


class Shard:
    def __init__(self, folder: str, name: str):
        arrays = read_arrays(folder, name)
        self.words, self.counts, self.pairs, self.triples = (EliasFano(arrays, x) for x in ("words", "counts", "pairs", "triples"))
        self.second, self.lowered, self.rest = arrays["second"], arrays["lowered"], arrays["rest"]
        self.third, self.share = arrays["third"], arrays["share"]

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of each word here, and its number of different followers; 0 if unknown."""
        at = self.words.find(words)
        known = np.maximum(at, 0)
        return tuple(np.where(at >= 0, (x[known + 1] - x[known]).astype(np.int64), 0) for x in (self.counts, self.pairs))

    def find_pairs(self, at: np.ndarray, child: np.ndarray) -> np.ndarray:
        """Place of each pair of the known word at ``at`` and another, -1 if unknown."""
        begin, end = (self.pairs[x].astype(np.int64) for x in (at, at + 1))
        return successor(self.second, _CHILD_BITS, begin, end, child)

    def follow(self, pair: np.ndarray, child: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each word after a known pair: its own share, and the factor of the rest."""
        begin, end = (self.triples[x].astype(np.int64) for x in (pair, pair + 1))
        found = successor(self.third, _THIRD_BITS, begin, end, child)
        share = np.zeros(len(pair))
        share[found >= 0] = _from_steps(self.share[found[found >= 0]])
        return share, _from_steps(self.rest[pair])


@lru_cache(maxsize=4096)
def _shard(folder: str, name: str) -> Shard:
    return Shard(folder, name)


def token_scores(model: Model, tokens: np.ndarray, before: np.ndarray, texts: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token its training count, its log10 probability alone, and after what is before it.

    That is the token in ``before`` or, where ``tokens`` are whole ``texts``, two
    tokens for all but the first of a text.
    """
    bits = (len(model.shards) - 1).bit_length()
    words, which = np.unique(np.concatenate([tokens, before]), return_inverse=True)
    own, context = which[: len(tokens)], which[len(tokens) :]
    bounds = np.searchsorted(words, np.arange(len(model.shards), dtype=np.uint64) << np.uint64(64 - bits)).tolist() + [len(words)]
    count, followers = np.zeros(len(words)), np.zeros(len(words))
    for k, name in enumerate(model.shards):
        if name and bounds[k + 1] > bounds[k]:
            part = slice(bounds[k], bounds[k + 1])
            count[part], followers[part] = _shard(model.folder, name).look_up(words[part])
    spread = _is_common(words, model.common)
    count[spread], followers[spread] = model.common_counts[np.searchsorted(model.common, words[spread])].T
    alone = (count + ADDED) / (model.tokens + ADDED * (model.words + 1))

    pair_share, share, rest = np.zeros(len(tokens)), np.zeros(len(tokens)), np.ones(len(tokens))
    home = _homes(before, tokens, model.common, bits)
    order = np.argsort(home.astype(np.uint16) if bits <= 16 else home, kind="stable")
    cuts = np.searchsorted(home[order], np.arange(len(model.shards) + 1))
    child = tokens >> _CUT
    place = np.full(len(words), -1)
    for k, name in enumerate(model.shards):
        rows = order[cuts[k] : cuts[k + 1]]
        if not name or not len(rows):
            continue
        shard = _shard(model.folder, name)
        wanted = np.unique(context[rows])
        place[wanted] = shard.words.find(words[wanted])
        rows = rows[place[context[rows]] >= 0]
        pair = shard.find_pairs(place[context[rows]], child[rows])
        rows, pair = rows[pair >= 0], pair[pair >= 0]
        pair_share[rows] = 10.0 ** ((shard.lowered[pair].astype(float) + _LEAST_STEP) / _STEPS_PER_DECADE) / count[context[rows]]
        if not texts:
            continue
        # The pair is the context of the token after it.
        inner = tokens[rows] != END
        share[rows[inner] + 1], rest[rows[inner] + 1] = shard.follow(pair[inner], tokens[rows[inner] + 1] >> _THIRD_CUT)
    left = np.where(count > 0, DISCOUNT * followers / np.maximum(count, 1), 1)[context]
    return count[own], np.log10(alone[own]), np.log10(share + rest * (pair_share + left * alone[own]))


def score_texts(docs: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text`` and the columns to ``keep``).

    Adds ``n_tokens`` (with the end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability from word counts alone)
    and ``score`` (log10 probability under the model).  A null or empty text is
    an end alone.
    """
    keep = keep or []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in passes(batch, size=_SCORE_BYTES)):
            tokens, first = _tokens(part["text"])
            count, alone, score = token_scores(model, tokens, _before(tokens, first), texts=True)
            sums = lambda x: np.add.reduceat(x, first[:-1])
            columns = {name: part[name] for name in ("doc_id", *keep)} | {
                "n_tokens": pa.array(np.diff(first)),
                "n_known": pa.array(sums((count > 0).astype(np.int64))),
                "train_tokens": pa.array(np.full(len(part), model.tokens)),
                "base_score": pa.array(sums(alone)),
                "score": pa.array(sums(score)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *keep, "text")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema if f.name != "text")
    return given.mapInArrow(run, f"{kept}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
