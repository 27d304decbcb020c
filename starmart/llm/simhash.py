"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

A fingerprint is cut into three segments.  If two fingerprints differ in at
most four bits, then at least two of the segments differ in at most two bits
each.  The binary Golay code turns "nearly equal" into "equal": every segment
is given the codewords nearest to it, one or six of them, such that two
segments at most two bits apart always have one in common.  A pair of segments'
codewords is a join key; fingerprints that meet under a key are compared bit by
bit.  Keys see distinct fingerprints only, and a key's fingerprints are linked
by enough pairs to connect them, never by all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import LOWER, lay_out, passes, split_words
from starmart.operators.components import connected_components
from starmart.session import reliable_checkpoint

# The keys are exact up to this distance.
MAX_BITS = 4
HASH_SEED = 42

_SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and number of bits
_GOLAY = 0xAE3  # generator polynomial of the (23, 12) code
# Groups up to this size are compared by shifting; larger ones by walking from link to link.
_SHIFTED = 16


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every run of ``size`` lower-cased words, and where each text's hashes begin.

    A text of fewer words has one hash, of all its words; one without words has none.
    """
    words = split_words(texts, fold=LOWER)
    spaced, places = lay_out(words)
    n = np.where(words.counts > 0, np.maximum(words.counts - size + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], n)
    last = np.minimum(at + size, np.repeat(words.first[1:], n)) - 1
    text, digest = spaced.tobytes(), xxhash.xxh64_intdigest
    hashes = (digest(text[a:b], HASH_SEED) for a, b in zip(places[at].tolist(), (places[last + 1] - 1).tolist()))
    return np.fromiter(hashes, np.uint64, len(at)), first


def fingerprints(texts: pa.Array, size: int) -> np.ndarray:
    """64-bit fingerprint of each text: a bit is set if it is set in over half of the hashes."""
    hashes, first = shingle_hashes(texts, size)
    n = np.diff(first)
    out = np.zeros(len(n), np.uint64)
    some = np.flatnonzero(n)
    if len(some):
        begin = first[some]
        for bit in range(64):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), begin)
            out[some] |= (2 * ones > n[some].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return out


def fingerprint_documents(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed long) of every row of ``docs`` (``doc_id``, ``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in passes(batch):
                found = fingerprints(part["text"], shingle).view(np.int64)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found)], ["doc_id", "fingerprint"])

    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return given.mapInArrow(run, "doc_id long, fingerprint long")


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator polynomial."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (_GOLAY << (bit - 11)), rest)
    return rest


@lru_cache(maxsize=1)
def _differences() -> np.ndarray:
    """For each syndrome, the differences of at most four bits to a codeword: one, or six."""
    bits = 1 << np.arange(23)
    patterns = np.array([sum(bits[list(c)]) for n in range(5) for c in combinations(range(23), n)])
    found: list[list[int]] = [[] for _ in range(2048)]
    for pattern, syndrome in zip(patterns.tolist(), _syndrome(patterns).tolist()):
        found[syndrome].append(pattern)
    # Where four-bit differences exist beside a nearer codeword of fewer than three bits, they repeat the first.
    return np.array([(x + x[:1] * 6)[:6] for x in found])


def segment_codes(segments: np.ndarray) -> np.ndarray:
    """Six codeword numbers (12 bits, perhaps repeated) for each 23-bit segment."""
    return (segments[:, None] ^ _differences()[_syndrome(segments)]) >> 11


def join_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints, and the row each belongs to; no row has a key twice."""
    codes = [segment_codes((prints >> np.uint64(a)).astype(np.int64) & ((1 << n) - 1)) for a, n in _SEGMENTS]
    keys = [
        (k << 24 | codes[a][:, :, None] << 12 | codes[b][:, None, :]).reshape(len(prints), 36)
        for k, (a, b) in enumerate(combinations(range(3), 2))
    ]
    table = np.sort(np.concatenate(keys, axis=1), axis=1)
    new = np.ones(table.shape, bool)
    new[:, 1:] = table[:, 1:] != table[:, :-1]
    return table[new], np.nonzero(new)[0]


def _walk(prints: np.ndarray, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected among ``prints``, one at most for each of them."""
    links, rest = [], prints
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(rest ^ at) <= bits
            if near.any():
                links.append((np.full(near.sum(), at), rest[near]))
                reached.extend(rest[near])
                rest = rest[~near]
    return links


def links_by_key(keys: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of fingerprints at most ``bits`` apart that share a key; ``keys`` is sorted."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    small = np.repeat(sizes <= _SHIFTED, sizes)
    links = []
    for shift in range(1, min(_SHIFTED, len(keys))):
        a, b = prints[:-shift], prints[shift:]
        near = (keys[:-shift] == keys[shift:]) & small[shift:]
        near[near] = np.bitwise_count(a[near] ^ b[near]) <= bits
        links.append((a[near], b[near]))
    for at in np.flatnonzero(sizes > _SHIFTED):
        links += _walk(prints[starts[at] : starts[at] + sizes[at]], bits)
    if not links:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    pairs = np.unique(np.stack([np.concatenate(x) for x in zip(*links)]), axis=1)
    return pairs[0], pairs[1]


def link_fingerprints(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links (``src``, ``dst``) that connect distinct ``fingerprint`` values at most ``bits`` apart."""
    if bits > MAX_BITS:
        raise ValueError(f"keys are exact up to {MAX_BITS} bits")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)
            keys, rows = join_keys(values)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int32()), pa.array(values[rows].view(np.int64))], ["key", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int32), np.zeros(0, np.uint64)

        def found(n: int) -> pa.RecordBatch:
            a, b = links_by_key(keys[:n], prints[:n], bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["src", "dst"])

        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            prints = np.concatenate([prints, batch["fingerprint"].to_numpy().view(np.uint64)])
            # The last key may go on in the next batch.
            if len(keys) and (n := int(np.searchsorted(keys, keys[-1]))):
                yield found(n)
                keys, prints = keys[n:], prints[n:]
        if len(keys):
            yield found(len(keys))

    keyed = prints.select("fingerprint").mapInArrow(spread, "key int, fingerprint long")
    by_key = keyed.repartition("key").sortWithinPartitions("key")
    return by_key.mapInArrow(compare, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if their fingerprints differ in at most ``bits`` bits;
    ``component_id`` is the least id that links reach, the document's own
    included.  Null texts and texts without words have fingerprint 0 and are
    linked like any other.  Repeated rows are kept; a row without an id gets
    its group's component, null if nothing in the group has an id.
    """
    marked = reliable_checkpoint(fingerprint_documents(docs, shingle))
    firsts = reliable_checkpoint(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    groups = connected_components(link_fingerprints(firsts, bits)).withColumnRenamed("node", "fingerprint")
    placed = firsts.join(groups, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(placed.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
