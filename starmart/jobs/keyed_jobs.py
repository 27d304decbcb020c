"""Jobs on facts in normal form: current values, their history, and figures for country groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.foods import (
    DIET_MEASURES,
    DROPPED_MEASURE,
    ENTITY_TABLES,
    FOOD_LABELS,
    INDEX_MEASURE,
    INDEX_TABLE,
    MALNUTRITION_SOURCES,
    MEMBERS_TABLE,
    POPULATION_TABLE,
    WORLD_CODE,
)
from starmart.jobs import sqlparts as q
from starmart.plans import keyed as kd
from starmart.plans import warehouse as wh
from starmart.sources import landing
from starmart.store import TableStore


def _merged_facts(spark: SparkSession, folder: str, diet_only: bool = False) -> DataFrame:
    """The keyed facts in a table of this job's own, since it reads them more than once."""
    facts = kd.keyed_facts(kd.delivered_values(spark, folder, diet_only))
    return TableStore(spark).staging("keyed-facts").write(facts, "facts")


def keyed_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Write one current value per area, year and item to the table keyed_facts."""
    return TableStore(spark).write(kd.keyed_facts(kd.delivered_values(spark, folder)), "keyed_facts")


def fact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every value each fact has had, with the load times it was current, to the table fact_history."""
    return TableStore(spark).write(kd.fact_history(kd.delivered_values(spark, folder)), "fact_history")


def country_name_scd(spark: SparkSession, folder: str) -> DataFrame:
    """Every name of each area code with the load times between which it was current."""
    names = [landing.read_landing(spark, folder, t).selectExpr("Entity AS country_name", "Code AS country_id", "loaded_at") for t in ENTITY_TABLES]
    return kd.country_names([(rows, {}) for rows in names])


def region_diet_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Calories delivered for each country group beside the population-weighted mean of its members."""
    population, members = (landing.read_landing(spark, folder, t) for t in (POPULATION_TABLE, MEMBERS_TABLE))
    return kd.region_diet_reconciliation(_merged_facts(spark, folder, diet_only=True), population, members)


def global_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Population-weighted yearly means of diet, nutrients, hunger and malnutrition for the world and each country group."""
    population, members = (landing.read_landing(spark, folder, t) for t in (POPULATION_TABLE, MEMBERS_TABLE))
    nutrients = wh.nutrients_cleaned(landing.raw_nutrients(spark, folder))
    return kd.global_trends(_merged_facts(spark, folder), nutrients, population, members)


def ghi_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """An estimated hunger index for every country and year, beside the published score where there is one."""
    return kd.ghi_estimates(_merged_facts(spark, folder))


_MEASURES = [(t, m, kind) for kind, (t, m, _) in MALNUTRITION_SOURCES.items()] + [(INDEX_TABLE, INDEX_MEASURE, "ghi")]
_OWNER = "CASE WHEN coalesce(Code, '') = '' THEN 'region' ELSE 'country' END AS kind, coalesce(nullif(Code, ''), Entity) AS area"

# Every delivered non-NULL value under the key of its fact.
_DELIVERED = " UNION ALL ".join(
    f"SELECT {_OWNER}, Year AS year, '{item}' AS item, {measure} AS value, source_file, loaded_at "
    f"FROM {table} WHERE {measure} IS NOT NULL{condition}"
    for table, measure, item, condition in [
        *(("dietary_composition", m.landing_column, FOOD_LABELS[m.raw_column], " AND Year >= 2000") for m in DIET_MEASURES if m.raw_column != DROPPED_MEASURE),
        *((table, measure, item, "") for table, measure, item in _MEASURES),
    ]
)

KEYED_FACTS_SQL = f"""
SELECT kind, area, year, item, value, loaded_at FROM ({_DELIVERED})
QUALIFY row_number() OVER (PARTITION BY kind, area, year, item ORDER BY loaded_at DESC, source_file DESC, value DESC) = 1
"""


def _versions_sql(states: str, keys: str, value: str) -> str:
    return f"""
WITH states AS ({states}),
changes AS (
  SELECT *, lag({value}) OVER (PARTITION BY {keys} ORDER BY loaded_at) AS before FROM states
)
SELECT {keys}, {value}, loaded_at AS valid_from,
       lead(loaded_at) OVER k AS valid_to, lead(loaded_at) OVER k IS NULL AS is_current
FROM changes WHERE before IS NULL OR before <> {value}
WINDOW k AS (PARTITION BY {keys} ORDER BY loaded_at)
"""


FACT_HISTORY_SQL = _versions_sql(
    f"""SELECT * FROM ({_DELIVERED})
  QUALIFY row_number() OVER (PARTITION BY kind, area, year, item, loaded_at ORDER BY source_file DESC, value DESC) = 1""",
    "kind, area, year, item",
    "value",
)

COUNTRY_NAME_SCD_SQL = _versions_sql(
    "SELECT country_id, loaded_at, min(country_name) AS country_name FROM ("
    + " UNION ALL ".join(f"SELECT Code AS country_id, Entity AS country_name, loaded_at FROM {t} WHERE Code <> ''" for t in ENTITY_TABLES)
    + ") GROUP BY country_id, loaded_at",
    "country_id",
    "country_name",
)

_POPULATION = """
SELECT Code AS area, Year AS year, population FROM (
  SELECT * FROM area_population WHERE Code <> '' AND population IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Code, Year ORDER BY loaded_at DESC, source_file DESC, population DESC) = 1
) WHERE population > 0
"""
_MEMBERS = "SELECT DISTINCT Aggregate AS group_name, Code AS area FROM aggregate_members WHERE Code <> ''"
_FOODS = ", ".join(f"'{FOOD_LABELS[m.raw_column]}'" for m in DIET_MEASURES if m.raw_column != DROPPED_MEASURE)

REGION_DIET_RECONCILIATION_SQL = f"""
WITH facts AS (SELECT * FROM ({KEYED_FACTS_SQL}) WHERE item IN ({_FOODS})),
delivered AS (
  SELECT area AS group_name, year, item AS food_name, value AS delivered_kcal FROM facts
  WHERE kind = 'region' AND area IN (SELECT Aggregate FROM aggregate_members)
),
computed AS (
  SELECT group_name, f.year, item AS food_name, sum(value * population) / sum(population) AS computed_kcal, count(*) AS countries
  FROM facts f JOIN ({_POPULATION}) p ON f.area = p.area AND f.year = p.year JOIN ({_MEMBERS}) m ON f.area = m.area
  WHERE kind = 'country' GROUP BY ALL
)
SELECT group_name, year, food_name, delivered_kcal, computed_kcal, delivered_kcal - computed_kcal AS gap_kcal, coalesce(countries, 0) AS countries
FROM delivered FULL JOIN computed USING (group_name, year, food_name)
"""

GLOBAL_TRENDS_SQL = f"""
WITH facts AS (SELECT * FROM ({KEYED_FACTS_SQL}) WHERE kind = 'country' AND area <> '{WORLD_CODE}'),
foods AS (
  SELECT food_name AS item, max(protein_per_kcal) AS protein, max(carbs_per_kcal) AS carbs, max(fat_per_kcal) AS fat
  FROM ({q.NUTRIENTS_CLEANED}) GROUP BY food_name
),
diet AS (
  SELECT area, year, sum(value) AS total_kcal, sum(value * coalesce(protein, 0)) AS protein_g,
         sum(value * coalesce(carbs, 0)) AS carbs_g, sum(value * coalesce(fat, 0)) AS fat_g
  FROM facts LEFT JOIN foods USING (item) WHERE item IN ({_FOODS}) GROUP BY area, year
),
yearly AS (
  SELECT area, year AS measured, item AS indicator, value FROM facts WHERE item NOT IN ({_FOODS})
  UNION ALL SELECT area, year, indicator, value FROM diet UNPIVOT (value FOR indicator IN (total_kcal, protein_g, carbs_g, fat_g))
),
counted AS (
  SELECT y.area, indicator, p.year, population, value
  FROM yearly y JOIN ({_POPULATION}) p ON y.area = p.area AND p.year BETWEEN measured AND measured + 5 AND p.year >= 2000
  QUALIFY row_number() OVER (PARTITION BY y.area, indicator, p.year ORDER BY measured DESC) = 1
),
members AS ({_MEMBERS} UNION SELECT 'World', area FROM counted)
SELECT group_name, indicator, year, sum(value * population) / sum(population) AS value,
       count(*) AS countries, CAST(sum(population) AS BIGINT) AS population
FROM counted JOIN members USING (area) GROUP BY ALL
"""
