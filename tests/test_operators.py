"""Unit tests of the reusable operators on small invented rows."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmart.functions.labels import clean_food_name, replace_tokens, trim_labels
from starmart.functions.names import normalize_name_text
from starmart.operators.dimensions import extend_dimension, surrogate_keys
from starmart.operators.quality import check_foreign_key, check_not_null, check_primary_key
from starmart.operators.reshape import union_distinct, unpivot_labelled, zip_unnest
from starmart.operators.snapshot import latest_per_key
from starmart.operators.tables import SPECS_BY_NAME, append_positional, create_table, sorted_load
from starmart.plans import loads
from starmart.store import TableStore


def test_clean_food_name_rules(spark):
    names = ["meat_generic", "cereal_generic", "animal_fats_generic", " nuts_generic ", "Barley", "sugar_crop_generic"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(clean_food_name(F.col("n"))).collect()]
    assert got == ["other meats", "other cereals", "animal fats", "nuts", "Barley", "sugar crop"]


def test_trim_only_spaces_and_replace_all(spark):
    df = spark.createDataFrame([("\t a_b_c \t",)], "n string")
    row = df.select(trim_labels(F.col("n")), replace_tokens(F.col("n"), [("_", " ")])).first()
    assert row[0] == "\t a_b_c \t"
    assert row[1] == "\t a b c \t"


def test_unpivot_drops_nulls_unless_asked(spark):
    df = spark.createDataFrame([("x", 1.0, None), ("y", None, 0.0)], "id string, a double, b double")
    labels = {"a": "label a", "b": "label b"}
    long = unpivot_labelled(df, ["id"], labels, "name", "value")
    assert sorted(tuple(r) for r in long.collect()) == [("x", "label a", 1.0), ("y", "label b", 0.0)]
    assert unpivot_labelled(df, ["id"], labels, "name", "value", keep_nulls=True).count() == 4


def test_zip_unnest_pairs_positions(spark):
    df = zip_unnest(spark, {"column_name": ["a_b", "c"], "label": ["a b", "c"]})
    assert [tuple(r) for r in df.collect()] == [("a_b", "a b"), ("c", "c")]


def test_union_distinct_keeps_tags(spark):
    a = spark.createDataFrame([("x", None), ("x", None)], "k string, v double")
    b = spark.createDataFrame([("x", None)], "k string, v double")
    out = union_distinct({"one": a, "two": b}, "tag")
    assert sorted(tuple(r) for r in out.collect()) == [("x", None, "one"), ("x", None, "two")]


def test_extend_dimension_excludes_null_and_keeps_existing(spark):
    dim = spark.createDataFrame([("ABC", "Alpha")], "country_id string, country_name string")
    source = spark.createDataFrame(
        [("ABC", "Alpha Renamed"), (None, "Region"), ("abc", "alpha"), ("NEW", "New"), ("NEW", "New Too")],
        "country_id string, country_name string",
    )
    out = extend_dimension(dim, source, "country_id", ["country_id", "country_name"])
    assert sorted(tuple(r) for r in out.collect()) == [
        ("ABC", "Alpha"),
        ("NEW", "New"),
        ("NEW", "New Too"),
        ("abc", "alpha"),
    ]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_dense_ids_distributed_equal_single_task(spark, partitions):
    # Invented codes; the empty string and mixed case are codes too.
    codes = ["", "B", "a", "ZZ_TOTAL", "C-1", "b", "Ä", "AA"]
    members = spark.createDataFrame([(c,) for c in codes], "country_id string").repartition(partitions)
    single = surrogate_keys(members, "country_id", "area_id", id_type="bigint", fixed_list=True)
    spread = surrogate_keys(members, "country_id", "area_id", id_type="bigint")
    expected = [(i + 1, c) for i, c in enumerate(sorted(codes, key=lambda s: s.encode("utf-8")))]
    assert sorted(tuple(r) for r in single.collect()) == expected
    assert sorted(tuple(r) for r in spread.collect()) == expected


def test_latest_per_key_matches_brute_force(spark):
    t = dt.datetime
    # Invented deliveries: revisions, a replayed file, two rows in one file, NULL codes.
    rows = [
        ("A", "AAA", 2000, 1.0, "f1", t(2020, 1, 1)),
        ("A", "AAA", 2000, 2.0, "f2", t(2021, 1, 1)),
        ("A", "AAA", 2000, 2.0, "f2", t(2021, 1, 1)),
        ("A", "AAA", 2000, 3.0, "f3", t(2021, 1, 1)),
        ("R", None, 2000, 5.0, "f1", t(2020, 1, 1)),
        ("R", None, 2000, 6.0, "f4", t(2019, 1, 1)),
        ("B", "BBB", 2001, 7.0, "f5", t(2022, 1, 1)),
        ("B", "BBB", 2001, 8.0, "f5", t(2022, 1, 1)),
    ]
    schema = "name string, code string, year int, v double, source_file string, loaded_at timestamp"
    got = latest_per_key(spark.createDataFrame(rows, schema), ["name", "code", "year"])
    pdf = pd.DataFrame(rows, columns=["name", "code", "year", "v", "source_file", "loaded_at"]).fillna({"code": "<null>"})
    best = pdf.sort_values(["loaded_at", "source_file"]).groupby(["name", "code", "year"]).tail(1)
    keep = pdf.merge(best[["name", "code", "year", "loaded_at", "source_file"]]).drop_duplicates()
    expected = sorted((r.name, None if r.code == "<null>" else r.code, r.year, r.v) for r in keep.itertuples())
    assert sorted((r[0], r[1], r[2], r[3]) for r in got.collect()) == expected


def test_checks_report_violations(spark):
    dim = spark.createDataFrame([("A", "x"), ("A", "y"), (None, "z"), ("B", "w")], "k string, n string")
    pk = {r["key_value"]: r["n_rows"] for r in check_primary_key(dim, "k", "dim").collect()}
    assert pk == {"A": 2, None: 1}
    child = spark.createDataFrame([("A",), ("C",), (None,), ("C",)], "k string")
    fk = check_foreign_key(child, dim, "k", "k", "child", "dim").first()
    assert fk["orphans"] == 2
    nn = {r["column_name"]: r["null_rows"] for r in check_not_null(dim, ["k", "n"], "dim").collect()}
    assert nn == {"k": 1, "n": 0}


def test_positional_insert_swaps_fat_and_protein(spark, tmp_path):
    spec = SPECS_BY_NAME["nutrition_dim"]
    table = create_table(spark, spec, str(tmp_path / "nutrition_dim"), "positional_test")
    rows = spark.createDataFrame([(1, 0.0625, 0.0, 0.125)], "food_id int, fat double, carbs double, protein double")
    append_positional(rows, table)
    got = spark.table(table).first()
    assert got["protein_per_kcal"] == 0.0625 and got["fat_per_kcal"] == 0.125


def test_more_rows_are_sorted_in_more_ranges(spark, monkeypatch):
    monkeypatch.setattr("starmart.operators.tables.MOST_SORTED_ROWS", 100)
    parts = [sorted_load(spark.range(n), ["id"]).rdd.glom().map(len).collect() for n in (1000, 4000)]
    assert [len(p) for p in parts] == [11, 41] and [sum(p) for p in parts] == [1000, 4000]
    assert max(parts[1]) < 300


def test_sorted_load_writes_sorted_files(spark, tmp_path):
    df = spark.range(0, 2000).select(
        (F.col("id") % 37).cast("string").alias("country_id"), (F.col("id") % 11).cast("int").alias("year")
    )
    path = str(tmp_path / "sorted")
    sorted_load(df, ["country_id", "year"]).write.parquet(path)
    files = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    ranges = []
    for f in files:
        pdf = pd.read_parquet(os.path.join(path, f))
        keys = list(zip(pdf["country_id"], pdf["year"]))
        assert keys == sorted(keys)
        if keys:
            ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_normalize_name_text():
    assert normalize_name_text("  Dörvéñká \t") == "dörvéñká"
    assert normalize_name_text("Dörvéñká") == normalize_name_text("DÖRVÉÑKÁ")
    assert normalize_name_text("Former  Yugo") == "former yugo"
    assert normalize_name_text("STRASSE") == normalize_name_text("straße")


def _write_lines(path, lines):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.csv"), "w") as handle:
        handle.write("\n".join(lines) + "\n")


def test_prevalence_loader_binds_header_and_keeps_text(spark, tmp_path):
    header = 'Entity,Code,Year,"Prevalence of wasting, weight for height (% of children under 5)"'
    # Invented rows: a trailing blank and an empty code.
    _write_lines(str(tmp_path / "in"), [header, "Alpha ,ABC,2001,3.5", "Region,,2002,"])
    store = TableStore(spark, str(tmp_path / "wh"))
    got = sorted(tuple(r) for r in loads.load_prevalence(spark, "wasting", str(tmp_path / "in"), store).collect())
    assert got == [("Alpha ", "ABC", 2001, 3.5), ("Region", None, 2002, None)]


def test_loader_failures_leave_previous_table(spark, tmp_path):
    header = 'Entity,Code,Year,"Prevalence of wasting, weight for height (% of children under 5)"'
    store = TableStore(spark, str(tmp_path / "wh"))
    _write_lines(str(tmp_path / "good"), [header, "Alpha,ABC,2001,3.5"])
    loads.load_prevalence(spark, "wasting", str(tmp_path / "good"), store)
    _write_lines(str(tmp_path / "no_header"), ["Alpha,ABC,2001,3.5", "Beta,BBB,2001,4.5"])
    with pytest.raises(Exception):
        loads.load_prevalence(spark, "wasting", str(tmp_path / "no_header"), store)
    _write_lines(str(tmp_path / "malformed"), [header, "Alpha,ABC,2001,3.5,extra"])
    with pytest.raises(Exception):
        loads.load_prevalence(spark, "wasting", str(tmp_path / "malformed"), store)
    assert [tuple(r) for r in store.read("wasting_children_raw").collect()] == [("Alpha", "ABC", 2001, 3.5)]


def test_nutrient_loader_skips_quoted_header_and_rejects_wrong_width(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    _write_lines(str(tmp_path / "ok"), [loads.NUTRIENT_HEADER_LINE, "beef;0.0625;0;0.125", " nuts ;0.5;0.25;0.125"])
    got = sorted(tuple(r) for r in loads.load_nutrients(spark, str(tmp_path / "ok"), store).collect())
    assert got == [(" nuts ", 0.5, 0.25, 0.125), ("beef", 0.0625, 0.0, 0.125)]
    _write_lines(str(tmp_path / "bad"), [loads.NUTRIENT_HEADER_LINE, "beef;0.0625;0;0.125;9"])
    with pytest.raises(Exception):
        loads.load_nutrients(spark, str(tmp_path / "bad"), store)


def test_export_by_year_reads_back_one_year(spark, sf0001):
    from starmart.jobs import quality_jobs

    whole = quality_jobs.export_facts_by_year(spark, sf0001)
    path = TableStore(spark).path("exports/country_dietary_fact_by_year")
    year = whole.select(F.min("year")).first()[0]
    one = spark.read.parquet(f"{path}/year={year}")
    assert one.count() == whole.where(F.col("year") == year).count()


def test_catalog_table_operators(spark, tmp_path):
    from starmart.operators.tables import WAREHOUSE_SCHEMA, append_named, create_schema, replace_table, reset_schema

    names = create_schema(spark, WAREHOUSE_SCHEMA, str(tmp_path / "schema"), "schema_test")
    assert len(names) == 9
    assert spark.table("schema_test.food_dim").count() == 0
    rows = spark.createDataFrame([("wheat", 1)], "a string, b int")
    append_named(rows, "schema_test.food_dim", ["food_name", "food_id"])
    assert [tuple(r) for r in spark.table("schema_test.food_dim").collect()] == [(1, "wheat")]
    reset_schema(spark, WAREHOUSE_SCHEMA, "schema_test")
    assert not spark.catalog.tableExists("schema_test.food_dim")
    replaced = replace_table(spark, rows, "replaced_table_test", str(tmp_path / "replaced"))
    replaced = replace_table(spark, rows.union(rows), "replaced_table_test", str(tmp_path / "replaced"))
    assert replaced.count() == 2


def test_distributed_dense_ids_on_many_members(spark):
    members = spark.range(0, 5000).select(F.format_string("K%05d", (F.col("id") * 7919) % 5000).alias("code"))
    got = surrogate_keys(members.repartition(9), "code", "code_id", id_type="bigint")
    rows = sorted((r["code"], r["code_id"]) for r in got.collect())
    assert [i for _, i in rows] == list(range(1, 5001))
