"""Benchmark passages found by the index against a plain search."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from starmart.llm import decontamination
from starmart.llm.decontamination import find_contamination
from starmart.llm.fm_index import SEPARATOR, FMIndex


def words_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_search(docs, items, size=13):
    out = {}
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item, passage in items:
            own = words_of(passage)
            for i in range(max(1, len(own) - size + 1) if own else 0):
                window = own[i : i + size]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(item))
        out[doc] = (len(words), len(hit), sorted(found))
    return out


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_marks_equal_a_plain_search(spark, monkeypatch, block_bytes):
    # Invented items and documents, with passages cut anywhere, in other case and with other punctuation.
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(4)
    word = lambda: rng.choice(["la", "né", "42", "word"]) + str(rng.randrange(3))
    items = [(i, " ".join(word() for _ in range(rng.choice([2, 5, 13, 20, 40])))) for i in range(25)]
    items += [(25, None), (26, " .,! "), (27, items[3][1]), (28, "Solo")]
    docs = [(0, None), (1, ""), (2, "..."), (3, "x-SOLO."), (4, items[5][1])]
    for doc in range(5, 90):
        parts = []
        for _ in range(rng.randint(1, 6)):
            own = [word() for _ in range(rng.randint(0, 30))] if rng.random() < 0.5 else words_of(rng.choice(items)[1])
            a = rng.randrange(len(own)) if own and rng.random() < 0.5 else 0
            parts += own[a:]
        docs.append((doc, rng.choice([" ", ", ", "\n"]).join(w.upper() if rng.random() < 0.2 and w.isascii() else w for w in parts)))
    frame = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, items int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = find_contamination(frame, bench).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == plain_search(docs, items)
    assert all(sum(s.end - s.begin for s in r.spans) == r.n_hit for r in rows)


def test_phrases_of_words_the_text_lacks():
    # The text's numbers need two bits, those of the phrases up to seven.
    text = np.array([1, 2, 3, 1, 2, SEPARATOR, 2, 2, SEPARATOR])
    phrases = np.array([(a, b) for a in range(1, 100) for b in range(100)])
    lengths = (phrases > 0).sum(axis=1)
    index = FMIndex(text, 100)
    low, high = index.search(phrases, lengths)
    for phrase, n, a, b in zip(phrases.tolist(), lengths, low, high):
        expected = [at for at in range(len(text) - n + 1) if text[at : at + n].tolist() == phrase[:n]]
        assert sorted(index.locate(np.arange(a, b))) == expected


def test_items_without_an_id(spark):
    # Invented rows; an item without an id counts under the empty name.
    docs = spark.createDataFrame([(None, "one two"), (None, "one two"), (1, "two")], "doc_id long, text string")
    bench = spark.createDataFrame([(None, "One, two!")], "item_id long, text string")
    assert sorted((r.n_words, r.n_hit, r["items"]) for r in find_contamination(docs, bench).collect()) == [(1, 0, []), (2, 2, [""]), (2, 2, [""])]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert find_contamination(none, bench).count() == 0
    assert [tuple(r) for r in find_contamination(some, bench).collect()] == [(1, 2, 0, [], [])]
