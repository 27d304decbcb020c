"""Build, validation and dimension-report jobs over a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.foods import ENTITY_TABLES, INDEX_TABLE, MALNUTRITION_SOURCES
from starmart.functions.labels import clean_food_name
from starmart.jobs import sqlparts
from starmart.operators.dimensions import surrogate_keys
from starmart.operators.tables import SPECS_BY_NAME, append_positional as insert_by_position, create_table
from starmart.plans import build as builds
from starmart.plans import validation
from starmart.plans import warehouse as wh
from starmart.sources import landing
from starmart.store import TableStore


def _warehouse(spark: SparkSession, folder: str):
    return wh.WarehousePlan(wh.landing_inputs(spark, folder))


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh: stage all nine tables, validate, publish all or none; report per table."""
    return builds.build_warehouse(wh.landing_inputs(spark, folder), TableStore(spark))


def build_warehouse_quarantined(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh that holds back rows breaking the constraints and publishes the rest."""
    return builds.build_warehouse_quarantined(wh.landing_inputs(spark, folder), TableStore(spark)).report


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """NULL or repeated key values of the four keyed dimensions."""
    warehouse = _warehouse(spark, folder)
    return validation.primary_key_report(spark, warehouse.tables())


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan counts of the eight declared foreign keys."""
    warehouse = _warehouse(spark, folder)
    return validation.foreign_key_report(warehouse.tables())


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the 27 required columns of the nine tables."""
    warehouse = _warehouse(spark, folder)
    return validation.not_null_report(warehouse.tables())


def warehouse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Index and prevalence rows whose entity name matches no country, with the reason."""
    return TableStore(spark).write(_warehouse(spark, folder).rejects, "warehouse_rejects")


WAREHOUSE_REJECTS_SQL = f"""
SELECT 'index' AS source, Entity AS country_name, Code AS country_id, Year AS year,
       global_hunger_index_2021 AS value,
       CASE WHEN Code IS NULL THEN 'no_code' ELSE 'name_not_in_dimension' END AS reason
FROM global_hunger_index
WHERE Entity NOT IN (SELECT country_name FROM ({sqlparts.COUNTRY_DIM_FROM_INDEX}))
UNION ALL
SELECT malnutrition_type, country_name, country_id, year, prevalence,
       CASE WHEN country_id IS NULL THEN 'no_code' ELSE 'name_not_in_dimension' END
FROM ({sqlparts.MALNUTRITION_COMBINED})
WHERE country_name NOT IN (SELECT country_name FROM ({sqlparts.COUNTRY_DIM}))
"""


def unknown_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the index and prevalence inputs that the diet-seeded dimension lacks."""
    seed = wh.country_dim_seed(wh.dietary_filtered(landing.raw_diet(spark, folder)))
    known = seed.select("country_id").distinct()
    tables = [INDEX_TABLE] + [t for t, _, _ in MALNUTRITION_SOURCES.values()]
    parts = []
    for table in tables:
        rows = landing.read_landing(spark, folder, table).where(F.col("Code").isNotNull())
        parts.append(rows.select(F.lit(table).alias("table_name"), F.col("Code").alias("country_id"), "Entity"))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return (
        stacked.join(known, "country_id", "left_anti")
        .groupBy("table_name", "country_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_set("Entity")).alias("names"))
    )


UNKNOWN_CODES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, Code AS country_id, count(*) AS rows, list_sort(list(DISTINCT Entity)) AS names
FROM {table} WHERE Code IS NOT NULL AND Code NOT IN (SELECT country_id FROM ({sqlparts.COUNTRY_DIM_SEED}))
GROUP BY Code"""
    for table in [INDEX_TABLE] + [t for t, _, _ in MALNUTRITION_SOURCES.values()]
)


def ambiguous_country_names(spark: SparkSession, folder: str) -> DataFrame:
    """Codes with several names and names with several codes in the final country dimension."""
    warehouse = _warehouse(spark, folder)
    dim = warehouse.country_dim

    def several(key: str, partner: str, kind: str) -> DataFrame:
        return (
            dim.groupBy(key)
            .agg(F.array_sort(F.collect_set(partner)).alias("partners"))
            .withColumn("n", F.size("partners"))
            .where(F.col("n") >= 2)
            .select(F.lit(kind).alias("kind"), F.col(key).alias("value"), "n", "partners")
        )

    return several("country_id", "country_name", "code").unionByName(several("country_name", "country_id", "name"))


AMBIGUOUS_COUNTRY_NAMES_SQL = f"""
WITH d AS ({sqlparts.COUNTRY_DIM})
SELECT 'code' AS kind, country_id AS value, CAST(count(DISTINCT country_name) AS INTEGER) AS n,
       list_sort(list(DISTINCT country_name)) AS partners
FROM d GROUP BY country_id HAVING count(DISTINCT country_name) >= 2
UNION ALL
SELECT 'name', country_name, CAST(count(DISTINCT country_id) AS INTEGER),
       list_sort(list(DISTINCT country_id))
FROM d GROUP BY country_name HAVING count(DISTINCT country_id) >= 2
"""


def append_positional(spark: SparkSession, folder: str) -> DataFrame:
    """Insert nutrition rows by position (food_id, fat, carbs, protein) into a typed nutrition_dim.

    The target declares protein, carbs, fat, so protein_per_kcal receives fat
    and fat_per_kcal receives protein.  It shows what a load by position does
    to this table; the warehouse itself binds columns by name.
    """
    inputs = wh.landing_inputs(spark, folder)
    foods = wh.food_dim(wh.dietary_filtered(inputs.diet))
    cleaned = wh.nutrients_cleaned(inputs.nutrients)
    rows = cleaned.join(F.broadcast(foods), "food_name").select(
        "food_id", "fat_per_kcal", "carbs_per_kcal", "protein_per_kcal"
    )
    store = TableStore(spark).staging("positional-insert")
    table = create_table(spark, SPECS_BY_NAME["nutrition_dim"], store.path("nutrition_dim"), "starmart_positional")
    insert_by_position(rows, table)
    return spark.table(table)


APPEND_POSITIONAL_SQL = f"""
SELECT f.food_id, n.fat_per_kcal AS protein_per_kcal, n.carbs_per_kcal, n.protein_per_kcal AS fat_per_kcal
FROM ({sqlparts.NUTRIENTS_CLEANED}) n JOIN ({sqlparts.FOOD_DIM}) f USING (food_name)
"""


def export_facts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Write the country diet fact into one subfolder per year, replacing any earlier export."""
    fact = _warehouse(spark, folder).country_dietary_fact
    store = TableStore(spark)
    name = "exports/country_dietary_fact_by_year"
    # Range partitions keep each year's rows in few contiguous tasks (few files per
    # year) while a large year still spreads over several tasks.
    ranged = fact.repartitionByRange("year", "country_id", "food_id")
    ranged.write.mode("overwrite").partitionBy("year").parquet(store.path(name))
    back = spark.read.parquet(store.path(name))
    return back.select("country_id", F.col("year").cast("int"), "food_id", "kcal_per_day")


def area_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dense 64-bit ids for every distinct area code of the five entity tables, in code order."""
    codes = None
    for table in ENTITY_TABLES:
        part = landing.read_landing(spark, folder, table).select(F.col("Code").alias("country_id"))
        codes = part if codes is None else codes.unionByName(part)
    members = codes.where(F.col("country_id").isNotNull()).distinct()
    return surrogate_keys(members, "country_id", "area_id", id_type="bigint")


AREA_KEYS_SQL = "SELECT row_number() OVER (ORDER BY country_id) AS area_id, country_id FROM (" + " UNION ".join(
    f"SELECT Code AS country_id FROM {t} WHERE Code IS NOT NULL" for t in ENTITY_TABLES
) + ")"


def nutrient_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Foods without coefficients, and cleaned nutrient names that match no food."""
    inputs = wh.landing_inputs(spark, folder)
    foods = wh.food_dim(wh.dietary_filtered(inputs.diet)).select("food_name")
    named = inputs.nutrients.select(F.col("food_name").alias("raw_name")).withColumn(
        "food_name", clean_food_name(F.col("raw_name"))
    )
    without_nutrients = foods.join(named.select("food_name"), "food_name", "left_anti").select(
        F.lit("food_without_nutrients").alias("kind"),
        F.col("food_name").alias("name"),
        F.array().cast("array<string>").alias("raw_names"),
    )
    without_food = (
        named.join(foods, "food_name", "left_anti")
        .groupBy("food_name")
        .agg(F.array_sort(F.collect_set("raw_name")).alias("raw_names"))
        .select(F.lit("nutrient_without_food").alias("kind"), F.col("food_name").alias("name"), "raw_names")
    )
    return without_nutrients.unionByName(without_food)


NUTRIENT_COVERAGE_GAPS_SQL = f"""
WITH foods AS ({sqlparts.FOOD_DIM}),
named AS (SELECT foodName AS raw_name, food_name FROM (
    SELECT foodName, CASE foodName WHEN 'meat_generic' THEN 'other meats' WHEN 'cereal_generic' THEN 'other cereals'
        ELSE trim(replace(replace(foodName, '_', ' '), 'generic', ''), ' ') END AS food_name FROM food_nutrients))
SELECT 'food_without_nutrients' AS kind, food_name AS name, CAST([] AS VARCHAR[]) AS raw_names
FROM foods WHERE food_name NOT IN (SELECT food_name FROM named)
UNION ALL
SELECT 'nutrient_without_food', food_name, list_sort(list(DISTINCT raw_name))
FROM named WHERE food_name NOT IN (SELECT food_name FROM foods) GROUP BY food_name
"""
