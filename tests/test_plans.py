"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import re

import pytest

from starmart.jobs import analysis_jobs
from starmart.operators.snapshot import latest_per_key
from starmart.plans import warehouse as wh
from starmart.store import TableStore


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _unpartitioned_windows(text: str) -> list[str]:
    """Window nodes without partition keys; a node reads "Window [functions], [keys], [order]"."""
    nodes = [line for line in text.splitlines() if re.search(r"\bWindow \[", line)]
    return [n for n in nodes if not re.search(r"\], \[(?![^\]]* (ASC|DESC) )[^\]]+\]", n)]


@pytest.fixture(scope="module")
def plan(spark, sf0001):
    return wh.WarehousePlan(wh.landing_inputs(spark, sf0001))


def test_fact_plan_pushes_year_and_prunes_columns(plan):
    text = _plan(plan.country_dietary_fact)
    assert "GreaterThanOrEqual(Year,2000)" in text
    assert "miscellaneous_group_kcal" not in text
    assert "source_file" not in text


@pytest.mark.parametrize(
    "name",
    ["country_dietary_fact", "region_dietary_fact", "ghi_fact", "children_malnutrition_fact", "nutrition_dim"],
)
def test_warehouse_plans_stay_in_the_jvm_without_cartesian_products(plan, name):
    text = _plan(getattr(plan, name))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


@pytest.mark.parametrize(
    "job",
    ["macronutrient_supply", "diet_shares", "kcal_year_over_year", "top_foods_per_country", "country_year_panel"],
)
def test_fact_windows_are_partitioned(spark, sf0001, job):
    text = _plan(getattr(analysis_jobs, job)(spark, sf0001))
    assert "BatchEvalPython" not in text and "CartesianProduct" not in text
    assert not _unpartitioned_windows(text)


def test_an_unpartitioned_window_is_noticed(spark):
    assert _unpartitioned_windows(_plan(spark.range(9).selectExpr("row_number() OVER (ORDER BY id)")))
    assert not _unpartitioned_windows(
        _plan(spark.range(9).selectExpr("row_number() OVER (PARTITION BY id % 2 ORDER BY id)"))
    )


def test_wide_diet_rows_are_not_shuffled_to_join_the_countries(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100kB")
    try:
        text = _plan(wh.WarehousePlan(wh.landing_inputs(spark, sf0001)).country_dietary_fact)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text and "Exchange hashpartitioning" not in text


def test_diet_facts_are_shuffled_while_wide_and_come_out_sorted(spark, plan, tmp_path, monkeypatch):
    monkeypatch.setattr("starmart.operators.tables.LEAST_SORTED_ROWS", 100)
    wide = wh.country_diet(plan.filtered, plan.country_dim_seed)
    fact = wh.sorted_diet_fact(TableStore(spark, str(tmp_path)).write(wide, "wide"), "country_id", plan.food_dim)
    # A plan lists a step above the steps it reads from.
    text = _plan(fact)
    assert text.count("Exchange rangepartitioning") == 1
    assert text.index("Expand") < text.index("Exchange rangepartitioning")
    keys = [(r.country_id, r.year, r.food_id) for r in fact.collect()]
    assert keys == sorted(keys)
    expected = plan.country_dietary_fact
    assert fact.exceptAll(expected).isEmpty() and expected.exceptAll(fact).isEmpty()


def test_more_diet_rows_are_sorted_in_more_ranges(plan, monkeypatch):
    monkeypatch.setattr("starmart.operators.tables.MOST_SORTED_ROWS", 2000)
    wide = wh.country_diet(plan.filtered, plan.country_dim_seed)
    once, twice = (
        wh.sorted_diet_fact(df, "country_id", plan.food_dim).rdd.getNumPartitions() for df in (wide, wide.union(wide))
    )
    assert twice >= 2 * once - 1 > 1


def test_merging_deliveries_shuffles_the_rows_once(spark):
    rows = spark.createDataFrame([], "k string, year int, value double, loaded_at timestamp, source_file string")
    text = _plan(latest_per_key(rows, ["k", "year"]))
    assert text.count("Exchange hashpartitioning") == 1 and "Join" not in text
    # What a later delivery replaces is dropped before the shuffle.
    assert "WindowGroupLimit" in text.split("Exchange hashpartitioning")[1]
