"""Mined negatives against a comparison of all rows; all vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from starmart.llm import hard_negatives
from starmart.llm.hard_negatives import mine_hard_negatives
from starmart.session import scratch_folder

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def plain_negatives(rows: list[tuple], step: int) -> list[tuple]:
    good = [(i, l, [math.floor(256 * x) for x in v]) for i, l, v, _ in rows if None not in (i, l, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, label, vector in good:
        if a % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, l, v in good if i != a)
        for minus_p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(i, -n) for n, i, l in scored if l != label and -30 * minus_p <= -100 * n <= -90 * minus_p][:10]
            out += [(a, positive, k + 1, i, -minus_p, n) for k, (i, n) in enumerate(fits)]
    return sorted(out)


def mined(spark, rows: list[tuple], step: int) -> list[tuple]:
    vectors = spark.createDataFrame(rows, SCHEMA)
    return sorted(tuple(r) for r in mine_hard_negatives(vectors, scratch_folder(spark, "vectors"), f"vec_id % {step} = 0").collect())


def clustered(rng: np.random.Generator, n: int, size: int) -> np.ndarray:
    centres = rng.normal(size=(12, size))
    return (centres[rng.integers(12, size=n)] + 0.3 * rng.normal(size=(n, size))).astype(np.float32)


@pytest.mark.parametrize("kind", ["spread", "clustered", "coarse"])
def test_same_as_comparing_all(spark, kind, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 20)
    monkeypatch.setattr(hard_negatives, "SPLITS", 4)
    rng = np.random.default_rng(4)
    vectors = {
        "spread": lambda: rng.normal(size=(1200, 16)),
        "clustered": lambda: clustered(rng, 1200, 6),
        # Few different numbers, so that scores are often equal.
        "coarse": lambda: rng.integers(-2, 3, size=(1200, 3)) / 4,
    }[kind]()
    rows = [(i, int(rng.integers(4)), [float(np.float32(x)) for x in v], "x") for i, v in enumerate(vectors)]
    expected = plain_negatives(rows, 20)
    assert len(expected) > 1000
    assert mined(spark, rows, 20) == expected


def test_odd_rows(spark):
    rng = np.random.default_rng(5)
    vector = lambda n=4: [float(x) for x in rng.normal(size=n).astype(np.float32)]
    rows = [(i, i % 3, vector(), "x") for i in range(200)]
    same = vector()
    rows += [(i, i % 2, same, "x") for i in range(200, 400)]
    rows += [(400, None, vector(), "x"), (None, 1, vector(), "x"), (401, 1, None, "x"), (402, 1, [1.0, None], "x"), (403, 1, [float("nan")] * 4, "x")]
    rows += [(404, 1, [float("inf")] * 4, "x"), (405, 7, vector(), "x"), (410, 8, vector(2), "x"), (411, 8, vector(3), "x"), (420, 1, [0.0] * 4, "x"), (430, 1, [], "x")]
    assert mined(spark, rows, 10) == plain_negatives(rows, 10)
    assert mined(spark, [], 10) == [] and mined(spark, [(1, 1, same, "x")], 1) == [] and mined(spark, rows[:9], 1000) == plain_negatives(rows[:9], 1000)


def test_rings_leave_subtrees_out():
    # Vectors in tight groups: few leaves can hold what is near one of them.
    rng = np.random.default_rng(6)
    rows = np.floor(256 * clustered(rng, 3000, 8) / 10)
    tree = hard_negatives.Tree(8, float(np.sqrt((rows**2).sum(axis=1).max())))
    tree.grow(rows, 100)
    for node, _, distances, nearest in tree.descend(rows):
        for child in np.unique(nearest):
            tree.nodes[node].least[:, child] = distances[nearest == child].min(axis=0)
            tree.nodes[node].most[:, child] = distances[nearest == child].max(axis=0)
    anchors, leaf = rows[:50], tree.leaf(rows)
    low, high = tree.rings(anchors)
    square = (anchors**2).sum(axis=1)[:, None] + tree.radius**2
    distances = np.sqrt(np.maximum(square - 2 * anchors @ rows.T, 0))
    assert (low[:, leaf] <= distances).all() and (distances <= high[:, leaf]).all()
    tenth = np.sort(distances, axis=1)[:, 9:10]
    assert (low > tenth).mean() > 0.5
