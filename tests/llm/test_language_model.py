"""The trie's coding, exact word counts, and how well the model predicts texts it has not seen."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from starmart.llm.elias_fano import EliasFano, encode, pack, unpack
from starmart.llm.language_model import score_texts, train_model


def test_coded_sequences_come_back():
    rng = np.random.default_rng(1)
    for n, top in [(1, 1), (5, 3), (1000, 10), (1000, 1 << 20), (3000, (1 << 64) - 1), (0, 1)]:
        values = np.sort(rng.integers(0, top, n, np.uint64, endpoint=True))
        coded = EliasFano(encode(values, "x"), "x")
        assert (coded[np.arange(n)] == values).all()
        distinct = np.unique(values)
        coded = EliasFano(encode(distinct, "x"), "x")
        assert (coded.find(distinct) == np.arange(len(distinct))).all()
        other = np.setdiff1d(rng.integers(0, top, 500, np.uint64, endpoint=True), distinct)
        assert (coded.find(other) == -1).all()
    numbers = rng.integers(0, 1 << 44, 999, np.uint64)
    assert (unpack(pack(numbers, 44), 44, np.arange(999)) == numbers).all()


@pytest.fixture(scope="module")
def texts():
    # Invented language: each word mostly has a few usual followers.
    rng = random.Random(5)
    usual = {w: [rng.randrange(300) for _ in range(4)] for w in range(300)}
    rows = [(0, None), (1, ""), (2, "unheard Of")]
    for doc in range(3, 700):
        w, words = rng.randrange(300), []
        for _ in range(rng.randint(1, 120)):
            w = rng.choice(usual[w]) if rng.random() < 0.8 else rng.randrange(300)
            words.append(f"W{w}")
        rows.append((doc, " ".join(words)))
    return rows


def test_scores(spark, texts, tmp_path):
    docs = spark.createDataFrame([(d, t, "x") for d, t in texts], "doc_id long, text string, score string")
    model = train_model(docs.where("doc_id >= 3 and doc_id % 10 <> 0"), str(tmp_path))
    rows = {r.doc_id: r for r in score_texts(docs, model).collect()}
    tokens = {d: [*re.findall(r"\S+", (t or "").lower()), None] for d, t in texts}
    counts = Counter(w for d, own in tokens.items() if d >= 3 and d % 10 for w in own)
    n, v = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for d, own in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own)
        assert rows[d].base_score == pytest.approx(base)
        assert (rows[d].n_tokens, rows[d].n_known, rows[d].train_tokens) == (len(own), sum(w in counts for w in own), n)
    unseen = [rows[d] for d in rows if d >= 3 and d % 10 == 0]
    gain = sum(r.score - r.base_score for r in unseen) / sum(r.n_tokens for r in unseen)
    assert gain > 0.5  # each token is over three times as probable


def test_probabilities_sum_to_one_at_most(spark, texts, tmp_path):
    from starmart.llm.language_model import END, _tokens, token_scores
    import pyarrow as pa

    docs = spark.createDataFrame(texts, "doc_id long, text string")
    model = train_model(docs, str(tmp_path))
    words = np.unique(_tokens(pa.array([t or "" for _, t in texts]))[0])
    for context in [END, *words[:20]]:
        _, _, score = token_scores(model, words, np.full(len(words), context, np.uint64))
        assert 0.9 < (10**score).sum() <= 1.0001


def test_pairs_and_triples_seen_once_count(spark, tmp_path):
    # Invented texts; one word is so common that its followers are spread over the shards.
    rng = random.Random(8)
    rows = [(d, " ".join("the" if rng.random() < 0.3 else f"w{int(rng.paretovariate(0.6)) % 500}" for _ in range(rng.randint(0, 40)))) for d in range(400)]
    model = train_model(spark.createDataFrame(rows, "doc_id long, text string").where("doc_id < 300").repartition(3), str(tmp_path))
    words, pairs, triples = Counter(), Counter(), Counter()
    for _, text in rows[:300]:
        tokens = [None, *text.split(), None]
        words.update(tokens[1:])
        pairs.update(zip(tokens, tokens[1:]))
        triples.update(zip(tokens, tokens[1:], tokens[2:]))
    after, after_pair = Counter(u for u, _ in pairs), Counter((u, v) for u, v, _ in triples)
    n, size = sum(words.values()), len(words)

    def probability(u, v, w, first):
        p = (words[w] + 0.1) / (n + 0.1 * (size + 1))
        if words[v]:
            p = (max(pairs[v, w] - 0.6, 0) + 0.6 * after[v] * p) / words[v]
        if pairs[u, v] and not first:
            p = (max(triples[u, v, w] - 0.6, 0) + 0.6 * after_pair[u, v] * p) / pairs[u, v]
        return p

    assert len(model.common) and (model.tokens, model.words) == (n, size)
    for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), model).collect():
        tokens = [None, None, *rows[r.doc_id][1].split(), None]
        exact = sum(math.log10(probability(*tokens[i - 2 : i + 1], i == 2)) for i in range(2, len(tokens)))
        # Shares are rounded down to steps of a thirtieth of a decade, at most twice for a token.
        assert exact - 2 * r.n_tokens / 30 <= r.score <= exact + 1e-6


def test_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = train_model(none, str(tmp_path))
    assert score_texts(none, model).count() == 0
    some = score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (some.n_tokens, some.n_known, some.train_tokens) == (3, 0, 0)
