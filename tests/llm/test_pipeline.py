"""Stages of the corpus pipeline on small invented tables with missing and repeated ids."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(9)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60))
    same, other, nameless = text(), text(), text()
    rows = [(5, same), (3, same), (3, same), (None, same), (7, other), (7, other), (None, nameless), (None, nameless), (9, text()), (None, text())]
    docs = spark.createDataFrame([(i, t, "en", None, len(t)) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(((r.doc_id or 0, r.text) for r in kept.collect()))
    assert found == sorted([(3, same), (7, other), (0, nameless), (9, rows[8][1]), (0, rows[9][1])])
    assert corpus_pipeline.keep_one_of_each(spark, docs.limit(0), "").count() == 0


def test_repeats_are_cut_and_texts_counted_anew(spark):
    words = " ".join(f"w{i}" for i in range(30))
    rows = [(1, words), (2, f"before {words} after"), (3, words), (4, None), (4, "few words")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)
    found = sorted(((r.doc_id, r.text, r.n_chars) for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()), key=str)
    assert found == [(1, words, len(words)), (2, "before after", 12), (4, "few words", 9), (4, None, 0)]
