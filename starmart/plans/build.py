"""Full refreshes of the warehouse: stage, validate, then publish all nine tables or none.

Dimensions and facts are first written to a fresh staging folder under the
shared checkpoint folder.  Validation reads the staged tables, so each table is
computed once, a lost executor recomputes from staged files rather than from
the raw input, and the joins that build facts see each staged dimension's
real size.  Only when every check passes are the staged tables published to the
store, as one version; otherwise the previous tables stay as they were.  Identifiers follow
natural-key order, so a rerun on the same input writes identical tables.

The quarantined build, which is expected to pass, writes its tables sorted to a
draft of the next version, validates them there and then releases the draft, so
the long facts are written once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.tables import WAREHOUSE_SCHEMA, conform_to_spec, sorted_load
from starmart.plans import warehouse as wh
from starmart.plans.validation import violation_summary
from starmart.store import TableStore

REPORT_SCHEMA = "table_name string, row_count bigint, violations bigint, published boolean"
QUARANTINE_REPORT_SCHEMA = "table_name string, row_count bigint, quarantined bigint, published boolean"


# Dimensions that a plan has written to the staging folder by the time it is asked for its tables.
STAGED = frozenset({"food_dim", "region_dim", "country_dim", "malnutrition_dim"})


def _stage_all(stage: TableStore, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write every table not yet staged, unsorted: staging computes each table once."""
    staged = {}
    for spec in WAREHOUSE_SCHEMA:
        df = tables[spec.name]
        staged[spec.name] = df if spec.name in STAGED else stage.write(conform_to_spec(df, spec), spec.name)
    return staged


def publish(store: TableStore, staged: dict[str, DataFrame]) -> None:
    """Publish the nine staged tables, typed by their specs, as one version.

    Facts are sorted here, from the staged files: the range partitioner's
    sampling pass then reads staged rows instead of recomputing the joins
    that made them.
    """
    store.publish({s.name: sorted_load(conform_to_spec(staged[s.name], s), s.sort_keys) for s in WAREHOUSE_SCHEMA})


def _write_draft(
    draft: TableStore, stage: TableStore, tables: dict[str, DataFrame], diets: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write the nine tables, sorted, to ``draft``; those in ``diets`` are given as wide rows with an id."""
    written = {}
    for spec in WAREHOUSE_SCHEMA:
        if spec.name in diets:
            wide = stage.write(diets[spec.name], f"{spec.name}_wide")
            df = conform_to_spec(wh.sorted_diet_fact(wide, spec.sort_keys[0], tables["food_dim"]), spec)
        else:
            df = conform_to_spec(tables[spec.name], spec)
            df = sorted_load(stage.write(df, spec.name), spec.sort_keys) if spec.is_fact else df
        written[spec.name] = draft.write(df, spec.name, mode="error")
    return written


def build_warehouse(inputs: wh.RawInputs, store: TableStore, stage: TableStore | None = None) -> DataFrame:
    """Compute, validate and (when clean) publish the nine tables; report per table.

    The rejected source rows are written to the store as ``warehouse_rejects``
    whether or not the tables are published.
    """
    spark = store.spark
    stage = stage or store.staging("warehouse-build")
    plan = wh.WarehousePlan(inputs, stage)
    staged = _stage_all(stage, plan.tables())
    store.write(plan.rejects, "warehouse_rejects")
    summary = violation_summary(staged).collect()
    clean = all(r["violations"] == 0 for r in summary)
    if clean:
        publish(store, staged)
    rows = [(r["table_name"], r["row_count"], r["violations"], clean) for r in summary]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


@dataclass
class QuarantinedBuild:
    report: DataFrame
    quarantine: DataFrame
    rejects: DataFrame


def _ambiguous_removed(countries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Country rows left after removing codes with several names, then names with several codes."""
    several_names = (
        countries.groupBy("country_id").agg(F.count_distinct("country_name").alias("n")).where(F.col("n") > 1)
    )
    remaining = countries.join(several_names.select("country_id"), "country_id", "left_anti")
    several_codes = (
        remaining.groupBy("country_name").agg(F.count_distinct("country_id").alias("n")).where(F.col("n") > 1)
    )
    kept = remaining.join(several_codes.select("country_name"), "country_name", "left_anti")
    removed = countries.join(kept, ["country_id", "country_name"], "left_anti")
    reason = (
        removed.join(several_names.select("country_id", F.lit(True).alias("_multi")), "country_id", "left")
        .select(
            "country_id",
            "country_name",
            F.when(F.col("_multi"), F.lit("code_with_several_names"))
            .otherwise(F.lit("name_with_several_codes"))
            .alias("reason"),
        )
    )
    return kept.select("country_id", "country_name"), reason


MEASURES = {
    "country_dietary_fact": "kcal_per_day",
    "region_dietary_fact": "kcal_per_day",
    "ghi_fact": "ghi",
    "children_malnutrition_fact": "malnutrition_rate",
}


def published_totals(store: TableStore) -> DataFrame:
    """Rows of each published table and, for facts, the sum of their measure, read back from the tables."""
    parts = [
        store.published(spec.name).agg(
            F.lit(spec.name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.expr(f"sum({MEASURES.get(spec.name, 'CAST(NULL AS DOUBLE)')})").alias("measure_sum"),
        )
        for spec in WAREHOUSE_SCHEMA
    ]
    return reduce(DataFrame.unionByName, parts)


def build_warehouse_quarantined(
    inputs: wh.RawInputs, store: TableStore, stage: TableStore | None = None
) -> QuarantinedBuild:
    """Hold back rows that would break the constraints, then publish the rest.

    NULL scores and rates are quarantined; every code with several names and
    then every name with several codes leave the country dimension; source
    rows, those of the diet included, whose names then match no country become
    rejects.  The remaining tables pass every check and are published together
    with ``warehouse_quarantine`` and ``warehouse_rejects``.
    """
    spark = store.spark
    stage = stage or store.staging("warehouse-build-quarantined")
    plan = wh.WarehousePlan(inputs, stage)
    foods, regions, types = plan.food_dim, plan.region_dim, plan.malnutrition_dim
    seed, from_index, combined = plan.country_dim_seed, plan.country_dim_from_index, plan.malnutrition_combined
    kept, removed = _ambiguous_removed(plan.country_dim)
    countries = stage.write(kept, "country_dim_kept")
    removed = stage.write(removed, "country_dim_removed")

    seed_kept = stage.write(seed.join(countries, ["country_id", "country_name"], "left_semi"), "seed_kept")
    from_index_kept = from_index.join(countries, ["country_id", "country_name"], "left_semi")
    index_ok = inputs.index.where(F.col("ghi_score").isNotNull())
    index_null = inputs.index.where(F.col("ghi_score").isNull())
    combined_ok = combined.where(F.col("prevalence").isNotNull())
    combined_null = combined.where(F.col("prevalence").isNull())

    tables = {
        "country_dim": countries,
        "region_dim": regions,
        "food_dim": foods,
        "nutrition_dim": plan.nutrition_dim,
        "malnutrition_dim": types,
        "children_malnutrition_fact": wh.children_malnutrition_fact(combined_ok, countries, types),
        "ghi_fact": wh.ghi_fact(index_ok, from_index_kept),
    }
    diets = {
        "country_dietary_fact": wh.country_diet(plan.filtered, seed_kept),
        "region_dietary_fact": wh.region_diet(plan.filtered, regions),
    }
    draft = store.draft()
    written = _write_draft(draft, stage, tables, diets)

    quarantine = (
        index_null.select(
            F.lit("ghi_fact").alias("table_name"),
            "country_name",
            "country_id",
            "year",
            F.col("ghi_score").alias("value"),
            F.lit("null_measure").alias("reason"),
        )
        .unionByName(
            combined_null.select(
                F.lit("children_malnutrition_fact").alias("table_name"),
                "country_name",
                "country_id",
                "year",
                F.col("prevalence").alias("value"),
                F.lit("null_measure").alias("reason"),
            )
        )
        .unionByName(
            removed.select(
                F.lit("country_dim").alias("table_name"),
                "country_name",
                "country_id",
                F.lit(None).cast("int").alias("year"),
                F.lit(None).cast("double").alias("value"),
                "reason",
            )
        )
    )
    quarantine = draft.write(quarantine, "warehouse_quarantine", mode="error")
    rejects = wh.warehouse_rejects(
        index_ok, from_index_kept, combined_ok, countries, wh.diet_totals(plan.filtered), seed_kept
    )

    summary = {r["table_name"]: r for r in violation_summary(written).collect()}
    bad = {name: r["violations"] for name, r in summary.items() if r["violations"]}
    if bad:
        raise ValueError(f"quarantined build still violates constraints: {bad}")
    held = {r["table_name"]: r["n"] for r in quarantine.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    draft.write(rejects, "warehouse_rejects", mode="error")
    store.release(draft)
    rows = [
        (spec.name, summary[spec.name]["row_count"], int(held.get(spec.name, 0)), True) for spec in WAREHOUSE_SCHEMA
    ]
    return QuarantinedBuild(
        spark.createDataFrame(rows, QUARANTINE_REPORT_SCHEMA),
        store.published("warehouse_quarantine"),
        store.published("warehouse_rejects"),
    )
