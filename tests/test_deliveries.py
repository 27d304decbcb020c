"""Delivery and profiling jobs without reference SQL, checked against pandas on the odd tables."""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
import pytest

from starmart.foods import DIET_MEASURES, ENTITY_TABLES, INDEX_TABLE, RAW_TABLES
from starmart.jobs import delivery_jobs
from starmart.sources.landing import measure_column


def _frame(folder: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{table}.parquet")


def test_delivery_revisions_brute_force(spark, odd):
    got = delivery_jobs.delivery_revisions(spark, odd).toPandas()
    expected = []
    for table in [INDEX_TABLE, "underweight_children", "wasting_children", "stunting_children"]:
        df = _frame(odd, table)
        df["Code"] = df["Code"].astype(object).where(df["Code"].notna(), None)
        m = measure_column(table)
        keyed = df.assign(_code=df["Code"].fillna("\0null"))
        for (entity, code, year), grp in keyed.groupby(["Entity", "_code", "Year"], dropna=False):
            loads = []
            for ts, sub in sorted(grp.groupby("loaded_at"), key=lambda x: x[0]):
                vals = sub[m]
                present = sorted(set(float(v) for v in vals.dropna()))
                loads.append((ts, ([None] if vals.isna().any() else []) + present))
            for (ts, vals), (pts, pvals) in zip(loads[1:], loads[:-1]):
                if vals != pvals:
                    expected.append((table, entity, None if code == "\0null" else code, int(year), ts))
    got_keys = sorted(
        (r.table_name, r.country_name, r.country_id, int(r.year), pd.Timestamp(r.loaded_at).tz_localize(None))
        for r in got.itertuples()
    )
    exp_keys = sorted((t, e, c, y, pd.Timestamp(ts).tz_localize(None)) for t, e, c, y, ts in expected)
    assert got_keys == exp_keys


def test_raw_quality_quarantine_brute_force(spark, odd):
    got = delivery_jobs.raw_quality_quarantine(spark, odd).toPandas()
    counts = {}
    for table in ENTITY_TABLES:
        df = _frame(odd, table)
        blank = df["Entity"].map(lambda s: s.strip() == "")
        empty = df["Code"].map(lambda s: s == "" if isinstance(s, str) else False)
        rules = {"blank_entity": blank, "empty_code": empty}
        if table == "dietary_composition":
            rules["negative_kcal"] = (df[[m.landing_column for m in DIET_MEASURES]] < 0).any(axis=1)
        else:
            v = df[measure_column(table)]
            key = "score_out_of_range" if table == INDEX_TABLE else "prevalence_out_of_range"
            rules[key] = (v < 0) | (v > 100)
            rules["null_measure"] = v.isna()
        for reason, mask in rules.items():
            n = int(mask.fillna(False).sum())
            if n:
                counts[(table, reason)] = n
    got_counts = got.groupby(["table_name", "reason"]).size().to_dict()
    assert got_counts == counts


def test_entity_name_variants_brute_force(spark, odd):
    got = delivery_jobs.entity_name_variants(spark, odd).toPandas()
    pairs = pd.concat([_frame(odd, t)[["Entity", "Code"]] for t in ENTITY_TABLES]).drop_duplicates()

    def norm(s):
        return " ".join(unicodedata.normalize("NFC", s).casefold().split())

    pairs["n"] = pairs["Entity"].map(norm)
    expected = {}
    for key, grp in pairs.groupby("n"):
        variants = sorted(set(grp["Entity"]), key=lambda s: s.encode("utf-8"))
        if len(variants) >= 2:
            codes = sorted(set(c for c in grp["Code"] if isinstance(c, str)), key=lambda s: s.encode("utf-8"))
            expected[key] = (variants, len(variants), codes)
    got_map = {r.normalized_name: (list(r.variants), r.n_variants, list(r.codes)) for r in got.itertuples()}
    assert got_map == expected


def test_column_profile_brute_force(spark, odd):
    got = delivery_jobs.column_profile(spark, odd).toPandas()
    for table in RAW_TABLES:
        df = _frame(odd, table)
        sub = got[got.table_name == table].sort_values("position")
        assert list(sub.column_name) == list(df.columns)
        for r, col in zip(sub.itertuples(), df.columns):
            values = df[col].dropna()
            if values.dtype.kind == "f":
                values = values + 0.0
            assert r.rows == len(df) and r.nulls == df[col].isna().sum() and r.distinct_values == values.nunique()


def test_approx_distinct_areas_within_bound(spark, odd):
    got = delivery_jobs.approx_distinct_areas(spark, odd).toPandas()
    for table in ENTITY_TABLES:
        df = _frame(odd, table)
        exact = df.groupby("Year")["Code"].nunique()
        sub = got[got.table_name == table].set_index("year")["areas"]
        assert sorted(sub.index) == sorted(exact.index)
        for year, n in exact.items():
            assert abs(sub[year] - n) <= max(1, 0.05 * n)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approx_quantiles_rank_error(spark, folder_name):
    import os

    from .conftest import data_root

    folder = os.path.join(data_root(), folder_name)
    got = delivery_jobs.approx_kcal_quantiles(spark, folder).toPandas()
    from starmart.plans import warehouse as wh

    fact = wh.WarehousePlan(wh.landing_inputs(spark, folder)).country_dietary_fact.toPandas()
    fact = fact[fact.country_id != "ZZ_TOTAL"]
    for r in got.itertuples():
        values = np.sort(fact[(fact.food_id == r.food_id) & (fact.year == r.year)].kcal_per_day.to_numpy())
        assert len(values) == r.rows
        tol = max(1, 0.01 * r.rows)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = np.flatnonzero(values == v) + 1
            assert len(ranks) and np.min(np.abs(ranks - q * r.rows)) <= tol
