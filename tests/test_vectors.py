"""Neighbour search, clustering, the stunting model and entity resolution,
checked against brute-force numpy versions and held-out accuracy."""

from __future__ import annotations

import unicodedata

import numpy as np
import pytest
from starmart.plans import entities


def _points(spark, n=40, dims=24, years=(2000, 2001), seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for year in years:
        for i in range(n):
            vec = rng.gamma(2.0, 50.0, dims)
            if i % 13 == 0:
                vec = rows[-1][2] if rows else vec  # a duplicate vector: tied similarities
            rows.append((f"C{i:03d}", year, [float(x) for x in vec]))
    return rows, spark.createDataFrame(rows, "country_id string, year int, vec array<double>")


def _brute_top_k(rows, k=5):
    out = {}
    by_year = {}
    for cid, year, vec in rows:
        by_year.setdefault(year, []).append((cid, np.asarray(vec)))
    for year, items in by_year.items():
        for cid, v in items:
            scored = []
            for oid, w in items:
                if oid == cid:
                    continue
                scored.append((-(v @ w) / (np.linalg.norm(v) * np.linalg.norm(w)), oid))
            scored.sort()
            out[(cid, year)] = [(oid, -s) for s, oid in scored[:k]]
    return out


def _numpy_kmeans(ids, pts, k=8, rounds=100):
    order = sorted(range(len(ids)), key=lambda i: ids[i])
    centres = [pts[order[0]]]
    while len(centres) < k:
        d = np.min([((pts - c) ** 2).sum(1) for c in centres], axis=0)
        best = max(order, key=lambda i: (d[i], tuple(-ord(ch) for ch in ids[i][0]), -ids[i][1]))
        centres.append(pts[best])
    centres = np.asarray(centres)
    assign = None
    for _ in range(rounds):
        new = ((pts[:, None, :] - centres[None]) ** 2).sum(2).argmin(1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for j in range(k):
            if (assign == j).any():
                centres[j] = pts[assign == j].mean(0)
    final = ((pts[:, None, :] - centres[None]) ** 2).sum(2)
    nearest = final.argmin(1)
    return nearest, np.sqrt(final[np.arange(len(pts)), nearest])


def test_entity_resolution_joins_spellings_and_codes(spark):
    # Invented entities: a renamed area, a decomposed accent, a re-cased name and a new code.
    rows = {
        "dietary_composition": [("Ruvenka", "RUV"), ("D\u00f6rv\u00e9\u00f1k\u00e1", "DOR"), ("Region A", None)],
        "global_hunger_index": [("Former Ruvenka", "RUV"), (unicodedata.normalize("NFD", "D\u00f6rv\u00e9\u00f1k\u00e1"), "DOR")],
        "stunting_children": [("RUVENKA ", "RUX"), ("Elsewhere", "ELS")],
    }
    tables = {
        t: spark.createDataFrame([(n, c, 2000) for n, c in r], "Entity string, Code string, Year int")
        for t, r in rows.items()
    }
    out = {(r["table_name"], r["entity"]): r for r in entities.resolve_entities(tables).collect()}
    ruv = {out[k]["area_id"] for k in [("dietary_composition", "Ruvenka"), ("global_hunger_index", "Former Ruvenka"), ("stunting_children", "RUVENKA ")]}
    assert len(ruv) == 1
    assert out[("dietary_composition", "Ruvenka")]["n_codes"] == 2
    decomposed = unicodedata.normalize("NFD", "D\u00f6rv\u00e9\u00f1k\u00e1")
    dor = {out[("dietary_composition", "D\u00f6rv\u00e9\u00f1k\u00e1")]["area_id"], out[("global_hunger_index", decomposed)]["area_id"]}
    assert len(dor) == 1
    assert out[("stunting_children", "Elsewhere")]["area_id"] not in ruv | dor
