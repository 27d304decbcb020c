"""A hand-worked warehouse: invented rows whose every result is known in advance."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.foods import (
    DIET_MEASURES,
    INDEX_ANNOTATION_CSV_HEADER,
    INDEX_CSV_HEADER,
    MALNUTRITION_SOURCES,
    RAW_DIET_MEASURES,
)
from starmart.plans import build as builds
from starmart.plans import loads, validation
from starmart.plans import warehouse as wh
from starmart.store import TableStore

DIET_COLUMNS = ["country_name", "country_id", "year", *RAW_DIET_MEASURES]

# Invented areas and values; measures not listed are NULL.
DIET_ROWS = [
    ("Alphaland", "ALP", 1999, {"miscellanous_group": 5.0, "starchy_roots": 100.0, "beef": 50.0, "wheat": 400.0}),
    ("Alphaland", "ALP", 2000, {"miscellanous_group": 5.0, "starchy_roots": 120.0, "beef": 0.0, "wheat": 400.0}),
    ("Betaland", "BET", 2001, {"beef": 80.0, "wheat": 200.0}),
    ("Emptyland", "EMP", 2001, {"miscellanous_group": 9.0}),
    ("Northern Bloc", None, 2000, {"miscellanous_group": 1.0, "starchy_roots": 60.0, "beef": 40.0}),
    ("Everywhere", "AGG_ALL", 2000, {"wheat": 300.0}),
]

NUTRIENT_ROWS = [
    ("beef", 0.0625, 0.0, 0.125),
    ("starchy_root_generic", 0.0, 0.25, 0.015625),
    ("wheat", 0.015625, 0.1875, 0.03125),
    ("meat_generic", 0.03125, 0.0, 0.125),
]

ENTITY = "country_name string, country_id string, year int"


@pytest.fixture(scope="module")
def inputs(spark):
    diet = spark.createDataFrame(
        [(n, c, y, *[m.get(col) for col in RAW_DIET_MEASURES]) for n, c, y, m in DIET_ROWS],
        ", ".join([ENTITY] + [f"{c} double" for c in RAW_DIET_MEASURES]),
    )
    nutrients = spark.createDataFrame(
        NUTRIENT_ROWS, "food_name string, fat_per_kcal double, carbs_per_kcal double, protein_per_kcal double"
    )
    index = spark.createDataFrame(
        [("Alphaland", "ALP", 2000, 20.5), ("Gammaland", "GAM", 2021, 27.5), ("Beta Republic", "BET", 2006, 9.0)],
        f"{ENTITY}, ghi_score double",
    )
    schema = f"{ENTITY}, prevalence double"
    underweight = spark.createDataFrame(
        [("Alphaland", "ALP", 1995, 10.0), ("Alphaland", "ALP", 1995, 10.0)], schema
    )
    wasting = spark.createDataFrame(
        [("Alphaland", "ALP", 1995, 10.0), ("Northern Bloc", None, 2020, 3.0)], schema
    )
    stunting = spark.createDataFrame(
        [("Deltaland", "DEL", 2010, 30.0), ("Deltaland", "DEL", 2010, 31.0)], schema
    )
    return wh.RawInputs(diet, nutrients, index, underweight, wasting, stunting)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_filtered_long_and_combined_counts(inputs):
    filtered = wh.dietary_filtered(inputs.diet)
    assert filtered.count() == 5
    assert wh.dietary_long(filtered).count() == 8
    assert wh.malnutrition_combined(inputs.underweight, inputs.wasting, inputs.stunting).count() == 5


def test_dimensions(inputs):
    plan = wh.WarehousePlan(inputs)
    assert rows(plan.food_dim, "food_id", "food_name") == [(1, "beef"), (2, "starchy roots"), (3, "wheat")]
    assert rows(plan.region_dim, "region_id", "region_name") == [(1, "Northern Bloc")]
    assert rows(plan.country_dim_seed, "country_id", "country_name") == [
        ("AGG_ALL", "Everywhere"),
        ("ALP", "Alphaland"),
        ("BET", "Betaland"),
    ]
    assert rows(plan.country_dim, "country_id") == [("AGG_ALL",), ("ALP",), ("BET",), ("DEL",), ("GAM",)]
    assert rows(plan.malnutrition_dim, "malnutrition_id", "malnutrition_type") == [
        (1, "stunting"),
        (2, "underweight"),
        (3, "wasting"),
    ]


def test_facts(inputs):
    plan = wh.WarehousePlan(inputs)
    country = plan.country_dietary_fact
    assert country.count() == 6
    assert country.agg(F.sum("kcal_per_day")).first()[0] == 1100.0
    region = plan.region_dietary_fact
    assert region.count() == 2
    assert region.agg(F.sum("kcal_per_day")).first()[0] == 100.0
    assert rows(plan.ghi_fact, "country_id", "year", "ghi") == [("ALP", 2000, 20.5), ("GAM", 2021, 27.5)]
    assert plan.children_malnutrition_fact.count() == 4


def test_rejects(inputs):
    plan = wh.WarehousePlan(inputs)
    assert rows(plan.rejects, "source", "country_name", "reason") == [
        ("index", "Beta Republic", "name_not_in_dimension"),
        ("wasting", "Northern Bloc", "no_code"),
    ]


def test_nutrition_binds_by_name_and_overrides_are_a_parameter(inputs):
    plan = wh.WarehousePlan(inputs)
    by_food = {r["food_id"]: r for r in plan.nutrition_dim.collect()}
    assert sorted(by_food) == [1, 3]  # the starchy-root name cleans to a near miss
    assert by_food[1]["protein_per_kcal"] == 0.125 and by_food[1]["fat_per_kcal"] == 0.0625
    overrides = {"meat_generic": "other meats", "cereal_generic": "other cereals", "starchy_root_generic": "starchy roots"}
    fixed = wh.nutrition_dim(wh.nutrients_cleaned(inputs.nutrients, overrides), plan.food_dim)
    assert fixed.count() == 3


def test_build_publishes_clean_input_and_is_rerun_safe(spark, inputs, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    first = {r["table_name"]: r for r in builds.build_warehouse(inputs, store).collect()}
    assert all(r["published"] and r["violations"] == 0 for r in first.values())
    assert first["country_dietary_fact"]["row_count"] == 6
    before = {n: rows(store.published(n), *store.published(n).columns) for n in first}
    builds.build_warehouse(inputs, store)
    after = {n: rows(store.published(n), *store.published(n).columns) for n in first}
    assert before == after


def test_build_with_violations_writes_nothing(spark, inputs, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    builds.build_warehouse(inputs, store)
    published = rows(store.published("ghi_fact"), "country_id", "year", "ghi")
    bad_index = inputs.index.unionByName(
        spark.createDataFrame([("Alphaland", "ALP", 2006, None)], f"{ENTITY}, ghi_score double")
    )
    bad = wh.RawInputs(inputs.diet, inputs.nutrients, bad_index, inputs.underweight, inputs.wasting, inputs.stunting)
    report = {r["table_name"]: r for r in builds.build_warehouse(bad, store).collect()}
    assert report["ghi_fact"]["violations"] == 1
    assert not any(r["published"] for r in report.values())
    assert rows(store.published("ghi_fact"), "country_id", "year", "ghi") == published


def test_quarantined_build_holds_back_nulls(spark, inputs, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    bad_index = inputs.index.unionByName(
        spark.createDataFrame([("Alphaland", "ALP", 2006, None)], f"{ENTITY}, ghi_score double")
    )
    bad = wh.RawInputs(inputs.diet, inputs.nutrients, bad_index, inputs.underweight, inputs.wasting, inputs.stunting)
    result = builds.build_warehouse_quarantined(bad, store)
    report = {r["table_name"]: r for r in result.report.collect()}
    assert report["ghi_fact"]["quarantined"] == 1 and report["ghi_fact"]["row_count"] == 2
    assert all(r["published"] for r in report.values())


def test_quarantined_build_writes_long_facts_once_and_releases_them_only_if_valid(
    spark, inputs, tmp_path, monkeypatch
):
    store, stage = TableStore(spark, str(tmp_path / "wh")), TableStore(spark, str(tmp_path / "stage"))
    builds.build_warehouse_quarantined(inputs, store, stage)
    assert not [p for p in (tmp_path / "stage").iterdir() if "kcal_per_day" in spark.read.parquet(str(p)).columns]
    before = rows(store.published("country_dim"), "country_id", "country_name")
    # Keep an invented code with two names, which breaks the primary key.
    monkeypatch.setattr(builds, "_ambiguous_removed", lambda df: (df, df.limit(0).withColumn("reason", F.lit(""))))
    second = inputs.index.unionByName(
        spark.createDataFrame([("Deltaland", "DEL", 2006, 7.0), ("Old Deltaland", "DEL", 2006, 7.0)], inputs.index.schema)
    )
    bad = wh.RawInputs(inputs.diet, inputs.nutrients, second, inputs.underweight, inputs.wasting, inputs.stunting)
    with pytest.raises(ValueError, match="country_dim"):
        builds.build_warehouse_quarantined(bad, store)
    assert rows(store.published("country_dim"), "country_id", "country_name") == before


def test_quarantined_build_accounts_for_every_row_of_ambiguous_areas(spark, inputs, tmp_path):
    # Invented areas: one code under two names, one name under two codes.
    diet = spark.createDataFrame(
        [(n, c, 2001, *[100.0 if m in ("beef", "wheat") else None for m in RAW_DIET_MEASURES])
         for n, c in [("Epsiland", "EPS"), ("Old Epsiland", "EPS"), ("Zetaland", "ZE1"), ("Zetaland", "ZE2")]],
        inputs.diet.schema,
    )
    index = spark.createDataFrame([("Epsiland", "EPS", 2006, 7.0)], f"{ENTITY}, ghi_score double")
    given = wh.RawInputs(
        inputs.diet.unionByName(diet), inputs.nutrients, inputs.index.unionByName(index),
        inputs.underweight, inputs.wasting, inputs.stunting,
    )
    store = TableStore(spark, str(tmp_path / "wh"))
    result = builds.build_warehouse_quarantined(given, store)
    found = {tuple(r) for r in result.rejects.select("source", "country_name", "country_id", "value").collect()}
    assert found == {
        ("diet", "Emptyland", "EMP", None),
        ("diet", "Epsiland", "EPS", 200.0),
        ("diet", "Old Epsiland", "EPS", 200.0),
        ("diet", "Zetaland", "ZE1", 200.0),
        ("diet", "Zetaland", "ZE2", 200.0),
        ("index", "Beta Republic", "BET", 9.0),
        ("index", "Epsiland", "EPS", 7.0),
        ("wasting", "Northern Bloc", None, 3.0),
    }
    assert result.rejects.count() == len(found)
    report = {r["table_name"]: r for r in result.report.collect()}
    assert report["country_dim"]["quarantined"] == 4
    assert report["country_dietary_fact"]["row_count"] == 6


def test_interrupted_publication_leaves_the_old_tables(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    store.publish({"a": spark.range(3), "b": spark.range(4)})
    earlier = store.published("a")
    failing = spark.range(1).select(F.raise_error(F.lit("lost")).alias("id"))
    with pytest.raises(Exception, match="lost"):
        store.publish({"a": spark.range(5), "b": failing})
    assert (store.published("a").count(), store.published("b").count()) == (3, 4)
    store.publish({"a": spark.range(6), "b": spark.range(7)})
    assert (store.published("a").count(), store.published("b").count(), earlier.count()) == (6, 7, 3)


def test_check_reports_count_failing_rows(spark, inputs):
    tables = dict(wh.WarehousePlan(inputs).tables())
    tables["ghi_fact"] = spark.createDataFrame(
        [("ALP", 2000, 1.0), ("XXX", 2000, None), ("XXX", None, 2.0), (None, 2001, 3.0)],
        "country_id string, year int, ghi double",
    )
    tables["food_dim"] = tables["food_dim"].where("food_id <> 3")
    tables["region_dim"] = tables["region_dim"].unionByName(tables["region_dim"])
    orphans = {r["child"]: r["orphans"] for r in validation.foreign_key_report(tables).collect()}
    assert {k: n for k, n in orphans.items() if n} == {
        "ghi_fact.country_id": 2,
        "country_dietary_fact.food_id": 3,
        "nutrition_dim.food_id": 1,
    }
    assert len(orphans) == 8
    keys = [tuple(r) for r in validation.primary_key_report(spark, tables).collect()]
    assert keys == [("region_dim", "1", 2)]
    nulls = {(r["table_name"], r["column_name"]): r["null_rows"] for r in validation.not_null_report(tables).collect()}
    assert len(nulls) == 27
    assert {k for k, n in nulls.items() if n} == {("ghi_fact", c) for c in ("country_id", "year", "ghi")}
    summary = {r["table_name"]: (r["row_count"], r["violations"]) for r in validation.violation_summary(tables).collect()}
    assert summary["ghi_fact"] == (4, 5)
    assert summary["region_dim"] == (2, 2)
    assert summary["country_dietary_fact"] == (6, 3)


def test_delivered_csv_files_become_the_nine_tables(spark, inputs, tmp_path):
    delivery = tmp_path / "delivery"
    delivery.mkdir()

    def deliver(table, headers, df, sep=","):
        lines = [sep.join("" if v is None else str(v) for v in row) for row in df.collect()]
        (delivery / f"{table}.csv").write_text("\n".join([headers, *lines]) + "\n")

    entity = "Entity,Code,Year,"
    deliver("dietary_composition", entity + ",".join(f'"{m.csv_header}"' for m in DIET_MEASURES), inputs.diet)
    deliver("food_nutrients", loads.NUTRIENT_HEADER_LINE, inputs.nutrients, ";")
    annotated = inputs.index.withColumn("annotation", F.lit(None).cast("string"))
    deliver("global_hunger_index", entity + f"{INDEX_CSV_HEADER},{INDEX_ANNOTATION_CSV_HEADER}", annotated)
    for kind, (table, _, header) in MALNUTRITION_SOURCES.items():
        deliver(table, entity + f'"{header}"', getattr(inputs, kind))

    from_files, from_rows = TableStore(spark, str(tmp_path / "a")), TableStore(spark, str(tmp_path / "b"))
    report = builds.build_warehouse(loads.load_delivery(spark, str(delivery), from_files), from_files).collect()
    builds.build_warehouse(inputs, from_rows)
    assert len(report) == 9 and all(r["published"] for r in report)
    for r in report:
        a, b = from_files.published(r["table_name"]), from_rows.published(r["table_name"])
        assert rows(a, *a.columns) == rows(b, *a.columns)
