"""Delivery, snapshot, profiling and raw-quality jobs over a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.foods import (
    DIET_MEASURES,
    DIET_TABLE,
    ENTITY_TABLES,
    INDEX_MEASURE,
    INDEX_TABLE,
    MALNUTRITION_SOURCES,
    RAW_TABLES,
    WORLD_CODE,
)
from starmart.jobs import sqlparts as q
from starmart.operators.snapshot import latest_per_key
from starmart.plans import deliveries as dl
from starmart.plans import warehouse as wh
from starmart.sources import landing
from starmart.store import TableStore

SINGLE_MEASURE_TABLES = (INDEX_TABLE,) + tuple(t for t, _, _ in MALNUTRITION_SOURCES.values())


def _landing(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {name: landing.read_landing(spark, folder, name) for name in names}


# ------------------------------------------------------------------ snapshots

SNAPSHOT_KEY = ["country_name", "country_id", "year"]


def diet_snapshot(diet_with_lineage: DataFrame) -> DataFrame:
    """Current diet state: the latest delivered row(s) per entity, code and year."""
    return latest_per_key(diet_with_lineage, SNAPSHOT_KEY)


def diet_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all diet deliveries into the snapshot table dietary_composition_snapshot."""
    snap = diet_snapshot(landing.raw_diet(spark, folder, lineage=True))
    return TableStore(spark).write(snap, "dietary_composition_snapshot")


def _latest_sql(select: str, table: str, keys: str) -> str:
    return f"""
SELECT DISTINCT {select} FROM (
  SELECT *, max(loaded_at) OVER k AS _lt FROM {table} WINDOW k AS (PARTITION BY {keys})
) a
WHERE loaded_at = _lt AND source_file = (
  SELECT max(source_file) FROM {table} b
  WHERE b.loaded_at = a._lt AND b.Entity = a.Entity AND b.Code IS NOT DISTINCT FROM a.Code AND b.Year = a.Year
)"""


DIET_LATEST_SNAPSHOT_SQL = _latest_sql(
    "Entity AS country_name, Code AS country_id, Year AS year, "
    + ", ".join(f"{m.landing_column} AS {m.raw_column}" for m in DIET_MEASURES)
    + ", source_file, loaded_at",
    DIET_TABLE,
    "Entity, Code, Year",
)


def prevalence_stack(spark: SparkSession, folder: str) -> DataFrame:
    """The three prevalence tables with lineage, tagged by malnutrition type."""
    parts = [
        landing.raw_prevalence(spark, folder, kind, lineage=True).select(
            F.lit(kind).alias("malnutrition_type"), *SNAPSHOT_KEY, "prevalence", "source_file", "loaded_at"
        )
        for kind in MALNUTRITION_SOURCES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def prevalence_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Latest delivered prevalence per type, entity, code and year; table prevalence_snapshot."""
    snap = latest_per_key(prevalence_stack(spark, folder), ["malnutrition_type", *SNAPSHOT_KEY])
    return TableStore(spark).write(snap, "prevalence_snapshot")


PREVALENCE_LATEST_SNAPSHOT_SQL = " UNION ALL ".join(
    "SELECT * FROM ("
    + _latest_sql(
        f"'{kind}' AS malnutrition_type, Entity AS country_name, Code AS country_id, Year AS year, "
        f"{measure} AS prevalence, source_file, loaded_at",
        table,
        "Entity, Code, Year",
    )
    + ")"
    for kind, (table, measure, _) in MALNUTRITION_SOURCES.items()
)


def index_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Latest delivered hunger-index score per entity, code and year; table index_snapshot."""
    df = landing.read_landing(spark, folder, INDEX_TABLE).select(
        F.col("Entity").alias("country_name"),
        F.col("Code").alias("country_id"),
        F.col("Year").alias("year"),
        F.col(INDEX_MEASURE).alias("ghi_score"),
        F.col("annotations").alias("annotation"),
        "source_file",
        "loaded_at",
    )
    return TableStore(spark).write(latest_per_key(df, SNAPSHOT_KEY), "index_snapshot")


INDEX_LATEST_SNAPSHOT_SQL = _latest_sql(
    f"Entity AS country_name, Code AS country_id, Year AS year, {INDEX_MEASURE} AS ghi_score, "
    "annotations AS annotation, source_file, loaded_at",
    INDEX_TABLE,
    "Entity, Code, Year",
)


# ----------------------------------------------------------------- deliveries


def delivery_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: rows, repeats, areas, aggregates and years covered."""
    return dl.delivery_manifest(_landing(spark, folder, ENTITY_TABLES))


DELIVERY_MANIFEST_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, source_file, loaded_at, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t} x WHERE x.source_file = a.source_file
                                          AND x.loaded_at = a.loaded_at)) AS repeated_rows,
       count(DISTINCT Code) AS areas, count(DISTINCT CASE WHEN Code IS NULL THEN Entity END) AS aggregates,
       min(Year) AS min_year, max(Year) AS max_year
FROM {t} a GROUP BY source_file, loaded_at"""
    for t in ENTITY_TABLES
)


def delivery_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Loads that changed a previously delivered index score or prevalence value."""
    return dl.delivery_revisions(_landing(spark, folder, SINGLE_MEASURE_TABLES))


def publication_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Days from the end of each data year to its loading, per table."""
    return dl.publication_lag(_landing(spark, folder, ENTITY_TABLES))


PUBLICATION_LAG_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, Year AS year, count(*) AS rows,
       CAST(min(lag) AS INTEGER) AS min_lag_days, CAST(max(lag) AS INTEGER) AS max_lag_days, avg(lag) AS avg_lag_days
FROM (SELECT Year, floor((epoch_us(loaded_at) - epoch_us(make_timestamptz(Year + 1, 1, 1, 0, 0, 0, 'UTC')))
                          / 86400000000.0) AS lag FROM {t}) GROUP BY Year"""
    for t in ENTITY_TABLES
)


def country_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Names each area code was delivered under, with first and last load times."""
    return dl.country_name_history(_landing(spark, folder, ENTITY_TABLES))


COUNTRY_NAME_HISTORY_SQL = (
    "SELECT Code AS country_id, Entity AS country_name, min(loaded_at) AS first_loaded_at, "
    "max(loaded_at) AS last_loaded_at, count(*) AS rows, list_sort(list(DISTINCT t)) AS tables FROM ("
    + " UNION ALL ".join(f"SELECT '{t}' AS t, Code, Entity, loaded_at FROM {t}" for t in ENTITY_TABLES)
    + ") WHERE Code IS NOT NULL GROUP BY Code, Entity"
)


# ------------------------------------------------------------------ profiling


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows of each raw table, with and without lineage columns."""
    return dl.exact_duplicate_rows(_landing(spark, folder, RAW_TABLES))


def _plain_columns(table: str) -> str:
    names = [f.name for f in landing.LANDING_SCHEMAS[table].fields if f.name not in landing.LINEAGE_COLUMNS]
    return ", ".join(f'"{n}"' for n in names)


EXACT_DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {_plain_columns(t)} FROM {t})) AS distinct_without_lineage"""
    for t in RAW_TABLES
)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs and distinct values of every column of every raw table."""
    return dl.column_profile(_landing(spark, folder, RAW_TABLES))


def entity_row_skew(spark: SparkSession, folder: str) -> DataFrame:
    """The ten entities with the most diet rows and their share of all rows."""
    return dl.entity_row_skew(landing.read_landing(spark, folder, DIET_TABLE))


ENTITY_ROW_SKEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rows DESC, entity) AS INTEGER) AS rank, entity, rows,
       rows / (SELECT count(*) FROM {DIET_TABLE}) AS share
FROM (SELECT Entity AS entity, count(*) AS rows FROM {DIET_TABLE} GROUP BY Entity ORDER BY rows DESC, entity LIMIT 10)
"""


def raw_quality_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows breaking a value rule, one row per rule; table raw_quality_quarantine."""
    out = dl.raw_quality_quarantine(_landing(spark, folder, ENTITY_TABLES))
    return TableStore(spark).write(out, "raw_quality_quarantine")


def entity_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Names equal after Unicode, case and white-space normalisation but stored differently."""
    return dl.entity_name_variants(_landing(spark, folder, ENTITY_TABLES))


# -------------------------------------------------------------- approximate


def approx_distinct_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct area codes per table and year (HyperLogLog, 1% relative error)."""
    return dl.approx_distinct_areas(_landing(spark, folder, ENTITY_TABLES))


def approx_kcal_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of country calories per food and year."""
    plan = wh.WarehousePlan(wh.landing_inputs(spark, folder))
    fact = plan.country_dietary_fact.where(F.col("country_id") != F.lit(WORLD_CODE))
    return fact.groupBy("food_id", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("kcal_per_day", [0.5, 0.9], 10000).alias("_p"),
    ).select("food_id", "year", "rows", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))


APPROX_DISTINCT_AREAS_EXACT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, Year AS year, count(DISTINCT Code) AS areas FROM {t} GROUP BY Year"
    for t in ENTITY_TABLES
)

APPROX_KCAL_QUANTILES_GROUPS_SQL = f"""
SELECT food_id, year, count(*) AS rows, list_sort(list(kcal_per_day)) AS sorted_values
FROM ({q.COUNTRY_DIETARY_FACT}) WHERE country_id <> '{WORLD_CODE}' GROUP BY food_id, year
"""
