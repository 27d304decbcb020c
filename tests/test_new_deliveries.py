"""Later deliveries, malformed files and blank names change only what they should."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.foods import INDEX_ANNOTATION_CSV_HEADER, INDEX_CSV_HEADER, RAW_TABLES
from starmart.jobs import warehouse_jobs
from starmart.plans import entities, loads
from starmart.sources.landing import read_landing
from starmart.store import TableStore


def test_a_plan_sees_files_that_arrived_since_the_last_one(spark, sf0001, tmp_path):
    folder = str(tmp_path)
    late = F.col("Code") >= "M"
    for table in RAW_TABLES:
        rows = read_landing(spark, sf0001, table)
        first = rows.where(~late | F.col("Code").isNull()) if "Code" in rows.columns else rows
        first.write.parquet(f"{folder}/{table}.parquet")
    before = warehouse_jobs.country_dim_seed(spark, folder).count()
    for table in RAW_TABLES:
        rows = read_landing(spark, sf0001, table)
        if "Code" in rows.columns:
            rows.where(late).write.mode("append").parquet(f"{folder}/{table}.parquet")
    whole = warehouse_jobs.country_dim_seed(spark, sf0001).count()
    assert before < whole == warehouse_jobs.country_dim_seed(spark, folder).count()
    expected = warehouse_jobs.country_dietary_fact(spark, sf0001).count()
    assert warehouse_jobs.country_dietary_fact(spark, folder).count() == expected


HEADER = ["Entity", "Code", "Year", INDEX_CSV_HEADER, INDEX_ANNOTATION_CSV_HEADER]


@pytest.mark.parametrize(
    "header, row",
    [
        (HEADER, "Alpha,ALP"),
        (HEADER, "Alpha,ALP,2000,5.5"),
        (HEADER, "Alpha,ALP,2000,5.5,,extra,more"),
        ([*HEADER[:4], "notes"], "Alpha,ALP,2000,5.5,"),
        (["Area", *HEADER[1:]], "Alpha,ALP,2000,5.5,"),
    ],
)
def test_malformed_index_files_leave_the_table_alone(spark, tmp_path, header, row):
    # Invented, deliberately malformed deliveries.
    store = TableStore(spark, str(tmp_path / "tables"))
    good, bad = tmp_path / "good.csv", tmp_path / "bad.csv"
    good.write_text(",".join(HEADER) + "\nAlpha,ALP,2000,5.5,\n")
    bad.write_text(",".join(header) + f"\n{row}\n")
    loads.load_index(spark, str(good), store)
    with pytest.raises(Exception):
        loads.load_index(spark, str(bad), store)
    assert [tuple(r) for r in store.read("global_hunger_index_raw").collect()] == [("Alpha", "ALP", 2000, 5.5)]


def test_loaded_rows_stay_readable_when_the_table_is_replaced(spark, tmp_path):
    # Invented deliveries.
    store = TableStore(spark, str(tmp_path / "tables"))
    for name, code in (("one", "ALP"), ("two", "BET")):
        (tmp_path / f"{name}.csv").write_text(",".join(HEADER) + f"\nArea,{code},2000,5.5,\n")
    first = loads.load_index(spark, str(tmp_path / "one.csv"), store)
    loads.load_index(spark, str(tmp_path / "two.csv"), store)
    assert [r.country_id for r in first.collect()] == ["ALP"]
    assert [r.country_id for r in store.read("global_hunger_index_raw").collect()] == ["BET"]


def test_blank_codes_and_names_join_nothing(spark):
    rows = [("Ashan", ""), ("Belor", ""), ("Ceril", " "), ("", "DDD"), ("  ", "EEE"), ("Ashan", "AAA")]
    table = spark.createDataFrame([(n, c, 2000) for n, c in rows], "Entity string, Code string, Year int")
    found = {(r.entity, r.code): r.area_id for r in entities.resolve_entities({"global_hunger_index": table}).collect()}
    assert found["Ashan", ""] == found["Ashan", "AAA"]
    assert len(set(found.values())) == 5
