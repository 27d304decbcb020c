"""Rule counts against their definitions, and verdicts on documents with known labels."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from starmart.llm.quality import _MEASURED, COUNTS, _range, assess_quality, rule_statistics


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(x in lines[:i] for i, x in enumerate(lines)),
        len(repeated),
    )


def test_counts_equal_their_definitions():
    rng = random.Random(6)
    texts = [None, "", " \n\n ", "a\na\n\n a\na", "é|ñ <b>", "same\n", "same", "x " * 30, "漢字 🙂 *"]
    for _ in range(300):
        parts = [rng.choice(["a", "bé", "#", "\n", "\n", " ", "  ", "\t", "one two three four five six seven eight nine", "z\n"]) for _ in range(rng.randint(0, 25))]
        texts.append(rng.choice(["", " "]).join(parts))
    found = rule_statistics(pa.array(texts))
    assert [tuple(int(found[c][i]) for c in COUNTS) for i in range(len(texts))] == [plain_counts(t) for t in texts]


def test_labels_set_the_threshold(spark):
    # Invented documents: plain sentences, and the same with symbols after every word.
    rng = random.Random(7)
    rows, labels = [(0, None), (1, "")], []
    for doc in range(2, 900):
        bad = doc % 8 == 0
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) + ("###" if bad else "") for _ in range(rng.randint(25, 200))]
        rows.append((doc, " ".join(words).capitalize() + "."))
        if doc % 2 == 0:
            labels.append((doc, int(not bad)))
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, kept int")
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    found = {r.doc_id: r.kept for r in assess_quality(docs, known).collect()}
    assert len(found) == len(rows) and not found[0] and not found[1]
    unseen = [d for d in range(3, 900, 2)]
    assert sum(found[d] for d in unseen) >= 0.99 * len(unseen)
    assert sum(found[d] for d in range(8, 900, 8)) <= 3


def test_one_extreme_document_leaves_the_range_alone(spark):
    # Made-up counts: a thousand usual documents, with and without one full of symbols.
    usual = np.array([5.0, 0.01, 0.1, 0.05])
    row = lambda k, symbols: (100 + k % 7, 500 + k % 50, symbols, 0, 0, 10 + k % 3, 5 + k % 4, 450)
    names = ", ".join(f"{c} long" for c in _MEASURED)
    rows = [row(k, k % 4) for k in range(1000)]
    plain, extreme = (_range(spark.createDataFrame(x, names), usual) for x in (rows, [*rows, row(0, 20_000)]))
    # One document more shifts ranks a little; the least and greatest values would lie far apart.
    assert np.allclose(plain, extreme, atol=0.01) and (plain[0] < plain[1]).all()


def test_no_labels_and_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(30))), (2, "few words")], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in assess_quality(docs, labels).collect()} == {1: True, 2: False}
    assert assess_quality(docs.limit(0), labels).count() == 0
