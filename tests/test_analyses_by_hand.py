"""Analyses of a few invented facts against results worked out by hand."""

from __future__ import annotations

import pytest

from starmart.foods import FOOD_LABELS
from starmart.plans import analysis as an

FIRST, SECOND = list(FOOD_LABELS.values())[:2]


def rows(df) -> set[tuple]:
    found = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.fixture(scope="module")
def diet(spark):
    # B has one food only; A's second food came in two rows in 2002.
    facts = [("A", 2000, 1, 100.0), ("A", 2000, 2, 300.0), ("A", 2002, 1, 150.0), ("A", 2002, 2, 100.0), ("A", 2002, 2, 50.0), ("B", 2000, 1, 200.0)]
    return spark.createDataFrame(facts, "country_id string, year int, food_id int, kcal_per_day double")


@pytest.fixture(scope="module")
def foods(spark):
    return spark.createDataFrame([(1, FIRST), (2, SECOND)], "food_id int, food_name string")


@pytest.fixture(scope="module")
def regions(spark):
    facts = [(7, 2000, 1, 0.0), (7, 2003, 1, 30.0), (7, 2003, 2, 10.0)]
    return spark.createDataFrame(facts, "region_id int, year int, food_id int, kcal_per_day double")


@pytest.fixture(scope="module")
def scores(spark):
    facts = [("A", 2000, 30.0), ("B", 2000, 30.0), ("C", 2000, 40.0), ("C", 2000, None), ("A", 2006, 25.0), ("A", 2012, 9.9)]
    return spark.createDataFrame(facts, "country_id string, year int, ghi double")


@pytest.fixture(scope="module")
def types(spark):
    return spark.createDataFrame([(1, "stunting"), (2, "underweight"), (3, "wasting")], "malnutrition_id int, malnutrition_type string")


@pytest.fixture(scope="module")
def rates(spark):
    facts = [("A", 2000, 1, 40.0), ("A", 2002, 1, 36.0), ("A", 2004, 1, 32.0), ("A", 2004, 2, 20.0), ("A", 2004, 3, 8.0), ("B", 2000, 1, 10.0), ("B", 2001, 1, None)]
    return spark.createDataFrame(facts, "country_id string, year int, malnutrition_id int, malnutrition_rate double")


def test_nutrients_count_only_where_known(spark, diet):
    nutrition = spark.createDataFrame([(1, 0.1, 0.2, 0.01)], "food_id int, protein_per_kcal double, carbs_per_kcal double, fat_per_kcal double")
    assert rows(an.macronutrient_supply(diet, nutrition)) == {("A", 2000, 10.0, 20.0, 1.0), ("A", 2002, 15.0, 30.0, 1.5), ("B", 2000, 20.0, 40.0, 2.0)}


def test_shares_and_totals(diet, regions):
    assert rows(an.diet_shares(diet, regions)) == {
        ("country", "A", 2000, 1, 100.0, 0.25), ("country", "A", 2000, 2, 300.0, 0.75),
        ("country", "A", 2002, 1, 150.0, 0.5), ("country", "A", 2002, 2, 150.0, 0.5), ("country", "B", 2000, 1, 200.0, 1.0),
        ("region", "7", 2000, 1, 0.0, None), ("region", "7", 2003, 1, 30.0, 0.75), ("region", "7", 2003, 2, 10.0, 0.25),
    }
    assert rows(an.total_kcal_by_country_year(diet)) == {("A", 2000, 400.0, 2, 2), ("A", 2002, 300.0, 3, 2), ("B", 2000, 200.0, 1, 1)}


def test_foods_over_the_years(diet, foods):
    # In 2002 both foods tie, and the lower id wins.
    assert rows(an.top_foods_per_country(diet, foods, 1)) == {("A", 2000, 1, 2, SECOND, 300.0), ("A", 2002, 1, 1, FIRST, 150.0), ("B", 2000, 1, 1, FIRST, 200.0)}
    changes = {r for r in rows(an.kcal_year_over_year(diet)) if r[4]}
    assert changes == {("A", 1, 2002, 150.0, 2000, 100.0, 50.0, 0.5), ("A", 2, 2002, 150.0, 2000, 300.0, -150.0, -0.5)}
    assert {r for r in rows(an.rolling_kcal_average(diet)) if r[2] == 2002} == {("A", 1, 2002, 150.0, 125.0, 2), ("A", 2, 2002, 150.0, 225.0, 2)}
    assert {r[4] for r in rows(an.rolling_kcal_average(diet, 2)) if r[2] == 2002} == {150.0}


def test_rollup_and_pivot(diet, foods):
    assert rows(an.kcal_rollup(diet, foods)) == {
        (0, 2000, FIRST, 300.0, 2, 2), (0, 2000, SECOND, 300.0, 1, 1), (0, 2002, FIRST, 150.0, 1, 1), (0, 2002, SECOND, 150.0, 2, 1),
        (1, 2000, None, 600.0, 3, 2), (1, 2002, None, 300.0, 3, 1), (2, None, None, 900.0, 6, 2),
    }
    assert {r[:4] for r in rows(an.food_pivot_matrix(diet, foods))} == {("A", 2000, 100.0, 300.0), ("A", 2002, 150.0, 150.0), ("B", 2000, 200.0, None)}


def test_index_ranks_and_bands(spark, scores):
    assert rows(an.index_ranking(scores)) == {
        ("C", 2000, 40.0, 1, None, None), ("A", 2000, 30.0, 2, None, None), ("B", 2000, 30.0, 2, None, None),
        ("A", 2006, 25.0, 1, 2000, -5.0), ("A", 2012, 9.9, 1, 2006, -15.1),
    }
    # A score on a limit belongs to the band above it.
    limits = spark.createDataFrame([(str(x), 2000, x) for x in (9.9, 10.0, 20.0, 35.0, 50.0)], "country_id string, year int, ghi double")
    assert {r[1:] for r in rows(an.ghi_severity_bands(limits))} == {
        ("low", 1, 9.9), ("moderate", 1, 10.0), ("serious", 1, 20.0), ("alarming", 1, 35.0), ("extremely alarming", 1, 50.0)
    }


def test_rates_between_and_before_surveys(scores, rates, types):
    assert {r for r in rows(an.malnutrition_trends(rates)) if r[1] == 1} == {("A", 1, 2000, 2004, 32.0, 3, -2.0), ("B", 1, 2000, 2000, 10.0, 1, None)}
    filled = {r[2:] for r in rows(an.prevalence_interpolated(rates)) if r[:2] == ("A", 1)}
    assert filled == {(2000, 40.0, False), (2001, 38.0, True), (2002, 36.0, False), (2003, 34.0, True), (2004, 32.0, False)}
    # The survey of 2004 is two years old in 2006 and too old in 2012.
    assert {r for r in rows(an.ghi_prevalence_asof(scores, rates, types)) if r[0] == "A"} == {
        ("A", 2000, 30.0, 40.0, 2000, None, None, None, None),
        ("A", 2006, 25.0, 32.0, 2004, 8.0, 2004, 20.0, 2004),
        ("A", 2012, 9.9, None, None, None, None, None, None),
    }
    assert rows(an.malnutrition_cooccurrence(rates, types)) == {("A", 2004, 32.0, 8.0, 20.0)}


def test_sources_side_by_side(diet, scores, rates, types):
    covered = rows(an.indicator_coverage(diet, scores, rates, types))
    assert {r for r in covered if r[0] == "A"} == {
        ("A", "diet", 2000, 2002, 2, 1), ("A", "ghi", 2000, 2012, 3, 10), ("A", "stunting", 2000, 2004, 3, 2),
        ("A", "underweight", 2004, 2004, 1, 0), ("A", "wasting", 2004, 2004, 1, 0),
    }
    panel = rows(an.country_year_panel(diet, scores, rates, types))
    assert {r for r in panel if r[1] == 2000} == {("A", 2000, 400.0, 30.0, 40.0, None, None), ("B", 2000, 200.0, 30.0, 10.0, None, None), ("C", 2000, None, 40.0, None, None, None)}
    assert ("A", 2004, None, None, 32.0, 8.0, 20.0) in panel


def test_across_countries(spark, rates, types):
    # Eleven countries at 100 and one at 220 have mean 110 and variance 1100.  The world total plays no part.
    facts = [(f"C{i:02d}", 2000, 1, 100.0) for i in range(11)] + [("HI", 2000, 1, 220.0), (an.WORLD_CODE, 2000, 1, 1e9)]
    schema = "country_id string, year int, food_id int, kcal_per_day double"
    assert rows(an.kcal_outliers(spark.createDataFrame(facts, schema))) == {("HI", 1, 2000, 220.0, 110.0, round(11**0.5, 9))}
    diets = spark.createDataFrame([(c, 2000, 1, float(k)) for k, c in enumerate("XYZ")] + [("X", 2001, 1, 5.0)], schema)
    stunting = [(c, 2000, 1, 30.0 - 10 * k) for k, c in enumerate("XYZ")] + [("X", 2001, 1, 9.0)]
    found = an.diet_vs_stunting_correlation(diets, spark.createDataFrame(stunting, rates.schema), types)
    assert rows(found) == {(2000, 3, -1.0), (2001, 1, None)}


def test_regions_over_the_years(spark, regions):
    names = spark.createDataFrame([(7, "Region")], "region_id int, region_name string")
    assert rows(an.region_kcal_trends(regions, names)) == {(7, "Region", 2000, 0.0, 1, None, None), (7, "Region", 2003, 40.0, 2, 2000, 40.0)}
