"""Warehouse steps as runnable jobs over a landing folder.

Each job takes the session and the folder holding the landing Parquet tables,
runs one step of the warehouse build on the whole input, writes the step's
table where the step is a load, and returns the table.  The constants ending
in ``_SQL`` state the same results in DuckDB SQL over the landing tables; the
tests compare each job with its SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.foods import DIET_MEASURES, RETAINED_FOODS
from starmart.jobs import sqlparts
from starmart.operators.tables import SPECS_BY_NAME, sorted_load
from starmart.plans import warehouse as wh
from starmart.store import TableStore

FOOD_DIM_SQL = sqlparts.FOOD_DIM
REGION_DIM_SQL = sqlparts.REGION_DIM
COUNTRY_DIM_SEED_SQL = sqlparts.COUNTRY_DIM_SEED
COUNTRY_DIM_FROM_INDEX_SQL = sqlparts.COUNTRY_DIM_FROM_INDEX
COUNTRY_DIM_SQL = sqlparts.COUNTRY_DIM
MALNUTRITION_COMBINED_SQL = sqlparts.MALNUTRITION_COMBINED
MALNUTRITION_DIM_SQL = sqlparts.MALNUTRITION_DIM
COUNTRY_DIETARY_FACT_SQL = sqlparts.COUNTRY_DIETARY_FACT
REGION_DIETARY_FACT_SQL = sqlparts.REGION_DIETARY_FACT
NUTRIENTS_CLEANED_SQL = sqlparts.NUTRIENTS_CLEANED
NUTRITION_DIM_SQL = sqlparts.NUTRITION_DIM
GHI_FACT_SQL = sqlparts.GHI_FACT
CHILDREN_MALNUTRITION_FACT_SQL = sqlparts.CHILDREN_MALNUTRITION_FACT
DIETARY_LONG_SQL = sqlparts.DIET_LONG
DIETARY_FILTERED_SQL = (
    "SELECT Entity AS country_name, Code AS country_id, Year AS year, "
    + ", ".join(f"{m.landing_column} AS {m.raw_column}" for m in DIET_MEASURES if m.raw_column in RETAINED_FOODS)
    + " FROM dietary_composition WHERE Year >= 2000"
)


def _plan(spark: SparkSession, folder: str) -> wh.WarehousePlan:
    return wh.WarehousePlan(wh.landing_inputs(spark, folder))


def _write_sorted(store: TableStore, df: DataFrame, name: str) -> DataFrame:
    spec = SPECS_BY_NAME.get(name)
    keys = list(spec.sort_keys) if spec else []
    return store.write(sorted_load(df, keys), name)


# Each job writes only the table it is named for; the dimensions it needs are
# planned from the same landing folder.


def dietary_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Diet rows from 2000 on without the miscellaneous group; table dietary_composition_filtered."""
    return TableStore(spark).write(_plan(spark, folder).filtered, "dietary_composition_filtered")


def dietary_long(spark: SparkSession, folder: str) -> DataFrame:
    """The filtered diet unpivoted to one row per food value; table dietary_composition_unpivoted."""
    df = wh.dietary_long(_plan(spark, folder).filtered)
    return TableStore(spark).write(df, "dietary_composition_unpivoted")


def food_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Foods with at least one value from 2000 on, numbered by label; table food_dim."""
    return TableStore(spark).write(_plan(spark, folder).food_dim, "food_dim")


def region_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Uncoded aggregates with diet data from 2000 on, numbered by name; table region_dim."""
    return TableStore(spark).write(_plan(spark, folder).region_dim, "region_dim")


def country_dim_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Coded diet entities with data from 2000 on (the first rows of country_dim)."""
    return _plan(spark, folder).country_dim_seed


def country_dietary_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Calories per country, year and food; table country_dietary_fact, written sorted."""
    return _write_sorted(TableStore(spark), _plan(spark, folder).country_dietary_fact, "country_dietary_fact")


def region_dietary_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Calories per region, year and food; table region_dietary_fact, written sorted."""
    return _write_sorted(TableStore(spark), _plan(spark, folder).region_dietary_fact, "region_dietary_fact")


def nutrients_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Nutrient food names rewritten into diet food labels; table food_nutrients_cleaned."""
    return TableStore(spark).write(_plan(spark, folder).nutrients_cleaned, "food_nutrients_cleaned")


def nutrition_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients per food id, bound by column name; table nutrition_dim."""
    return TableStore(spark).write(_plan(spark, folder).nutrition_dim, "nutrition_dim")


def country_dim_from_index(spark: SparkSession, folder: str) -> DataFrame:
    """The diet-seeded country dimension plus codes first seen in the hunger index."""
    return _plan(spark, folder).country_dim_from_index


def ghi_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Scores per country and year by exact name; table ghi_fact, written sorted."""
    return _write_sorted(TableStore(spark), _plan(spark, folder).ghi_fact, "ghi_fact")


def malnutrition_combined(spark: SparkSession, folder: str) -> DataFrame:
    """The three prevalence sources tagged by type, exact repeats removed; table children_malnutrition_combined."""
    inputs = wh.landing_inputs(spark, folder)
    combined = wh.malnutrition_combined(inputs.underweight, inputs.wasting, inputs.stunting)
    return TableStore(spark).write(combined, "children_malnutrition_combined")


def country_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Diet entities, then codes first seen in the index, then in prevalence; table country_dim."""
    return TableStore(spark).write(_plan(spark, folder).country_dim, "country_dim")


def malnutrition_dim(spark: SparkSession, folder: str) -> DataFrame:
    """The malnutrition indicator types numbered by name; table malnutrition_dim."""
    return TableStore(spark).write(_plan(spark, folder).malnutrition_dim, "malnutrition_dim")


def children_malnutrition_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Rates per country, year and indicator by exact name; written sorted."""
    fact = _plan(spark, folder).children_malnutrition_fact
    return _write_sorted(TableStore(spark), fact, "children_malnutrition_fact")
