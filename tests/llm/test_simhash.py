"""Near-duplicate groups against every pair compared."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import xxhash

from starmart.llm.simhash import fingerprints, join_keys, near_duplicates, segment_codes


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_the_definition():
    texts = ["", None, "One", "a b c", "A b\tC  d\n", "é É ü one two three four", "x " * 40, "the End", " lead", "ab cd ef gh ij kl"]
    assert [int(x) for x in fingerprints(pa.array(texts), 4)] == [plain_fingerprint(t) for t in texts]


def test_segments_two_bits_apart_share_a_code():
    rng = np.random.default_rng(1)
    for _ in range(3000):
        a = int(rng.integers(1 << 23))
        b = a ^ (1 << int(rng.integers(23))) ^ (1 << int(rng.integers(23)))
        left, right = segment_codes(np.array([a, b]))
        assert set(left) & set(right)


def test_fingerprints_four_bits_apart_share_a_key():
    rng = random.Random(2)
    for _ in range(2000):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), 4):
            b ^= 1 << bit
        keys, rows = join_keys(np.array([a, b], np.uint64))
        assert set(keys[rows == 0]) & set(keys[rows == 1])


def test_groups_equal_all_pairs_compared(spark):
    # Invented texts: copies with a few words changed, exact copies, texts without words, and unrelated ones.
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "short"), (4, "SHORT")]
    for base in range(12):
        words = rng.choices(vocabulary, k=150)
        for _ in range(rng.choice([1, 4, 40])):
            copy = list(words)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}

    prints = {i: plain_fingerprint(t) for i, t in rows}
    parent = {i: i for i in prints}

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i in prints:
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    assert found == {i: root(i) for i in prints}
    assert len(set(found.values())) < len(rows) - 50


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
