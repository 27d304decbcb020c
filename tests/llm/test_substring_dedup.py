"""Repeated passages against a plain scan over all windows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from starmart.llm.substring_dedup import remove_repeats


def plain_removal(rows: list[tuple[int, str | None]], size: int) -> dict[int, tuple[int, int, str]]:
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            if window in seen:
                gone[i : i + size] = [True] * size
            seen.add(window)
        out[doc] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    return out


def made_up_documents(seed: int, vocabulary: int) -> list[tuple[int, str | None]]:
    """Invented texts with shared passages of many lengths, runs of one word, and periodic parts."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(vocabulary)}"
    shared = [[word() for _ in range(rng.randint(15, 70))] for _ in range(12)]
    rows: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, "  \n")]
    for doc in range(3, 160):
        parts = []
        for _ in range(rng.randint(1, 5)):
            kind = rng.random()
            if kind < 0.45:
                parts.append([word() for _ in range(rng.randint(0, 60))])
            elif kind < 0.8:
                passage = rng.choice(shared)
                a = rng.randrange(len(passage))
                parts.append(passage[a : a + rng.randint(10, 70)] if rng.random() < 0.5 else passage)
            elif kind < 0.9:
                parts.append([word()] * rng.randint(1, 60))
            else:
                parts.append([word(), word()] * rng.randint(1, 30))
        rows.append((doc, rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p)))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed, vocabulary", [(1, 2000), (2, 5), (3, 40)])
def test_removal_equals_a_plain_scan(spark, seed, vocabulary):
    rows = made_up_documents(seed, vocabulary)
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, kept string").repartition(5)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(docs).collect()}
    expected = plain_removal(rows, 20)
    assert found == expected
    assert sum(x[1] for x in expected.values()) > 500


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"a{i}" for i in range(40))
    rows = [(1, text), (1, text), (2, text), (None, text)]
    found = sorted((str(r.doc_id), r.n_removed) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == [("1", 40), ("1", 40), ("2", 40), ("None", 0)]
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_without_an_id_are_texts_of_their_own(spark):
    # Invented texts of different lengths: some without an id, some that share one.
    passage = [f"p{i}" for i in range(30)]
    text = lambda name, before, after: " ".join([f"{name}{i}" for i in range(before)] + passage + [f"{name}x{i}" for i in range(after)])
    rows = [(None, text("a", 200, 5)), (None, "short text"), (None, text("b", 0, 90)), (None, None), (7, text("c", 50, 0)), (7, "other words"), (7, text("d", 3, 3)), (8, "x y z " * 5)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(d) for d, _ in rows)
    assert sorted(r.n_removed for r in found) == [0, 0, 0, 0, 0, 30, 30, 30]
    kept = " ".join(r.kept for r in found).split()
    assert sorted(kept) == sorted([w for _, t in rows for w in (t or "").split() if w not in passage] + passage)


def test_hashes_of_equal_windows_are_equal():
    from starmart.llm.words import window_hashes

    codes = np.array([5, 6, 7, 5, 6, 7, 5, 6, 8], np.uint64)
    found = window_hashes(codes, 3)
    assert found[0] == found[3] and len(set(found.tolist())) == 4
