"""The dimensional warehouse: raw inputs to five dimensions and four facts.

Every function here is a lazy DataFrame plan.  The shape of the work:

* The wide diet table is filtered (year pushed into the Parquet scan) and
  stays wide for as long as possible.  One aggregate over it keeps a row per
  (code, name) with the foods that have values; the food, region and country
  dimensions all come from that small table, which is written to files first.
  Spark then knows how small the dimensions are before it plans a fact, and
  never shuffles the wide rows to join them.
* Facts join the wide rows to the country or region dimension by name and only
  then unpivot (one Expand, no shuffle), so the join probes once per wide row
  instead of once per food.  Food ids come from a join with ``food_dim``,
  whose size is bounded by the 24 retained foods.
* Distinct steps are two-phase aggregates; a heavily repeated entity such as
  the world total is collapsed map-side before any shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.store import TableStore
from starmart.foods import DROPPED_MEASURE, FOOD_LABELS, RETAINED_FOODS
from starmart.functions.labels import clean_food_name
from starmart.operators.dimensions import (
    distinct_members,
    extend_dimension,
    surrogate_keys,
)
from starmart.operators.reshape import (
    drop_columns,
    filter_min_year,
    split_on_null_key,
    union_distinct,
    unpivot_labelled,
)
from starmart.operators.tables import in_ranges
from starmart.sources import landing

FIRST_YEAR = 2000
ENTITY = ["country_name", "country_id", "year"]


@dataclass
class RawInputs:
    """The six raw tables, columns under their short names."""

    diet: DataFrame
    nutrients: DataFrame
    index: DataFrame
    underweight: DataFrame
    wasting: DataFrame
    stunting: DataFrame


class LandingInputs:
    """The six raw tables read from a landing folder, each only when first used."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def diet(self) -> DataFrame:
        return landing.raw_diet(self.spark, self.folder)

    @cached_property
    def nutrients(self) -> DataFrame:
        return landing.raw_nutrients(self.spark, self.folder)

    @cached_property
    def index(self) -> DataFrame:
        return landing.raw_index(self.spark, self.folder)

    @cached_property
    def underweight(self) -> DataFrame:
        return landing.raw_prevalence(self.spark, self.folder, "underweight")

    @cached_property
    def wasting(self) -> DataFrame:
        return landing.raw_prevalence(self.spark, self.folder, "wasting")

    @cached_property
    def stunting(self) -> DataFrame:
        return landing.raw_prevalence(self.spark, self.folder, "stunting")


def landing_inputs(spark: SparkSession, folder: str) -> LandingInputs:
    return LandingInputs(spark, folder)


# ---------------------------------------------------------------- diet side


def dietary_filtered(diet: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Diet rows from ``first_year`` on, without the miscellaneous group."""
    kept = filter_min_year(diet, "year", first_year)
    return drop_columns(kept.select(*ENTITY, *RETAINED_FOODS, DROPPED_MEASURE), [DROPPED_MEASURE])


def diet_entities(filtered: DataFrame) -> DataFrame:
    """One row per (code, name), wide as the diet: a food is NULL if the entity never has a value for it.

    The dimensions of the diet depend only on which foods have values, so they
    can be read off this table instead of the diet rows.
    """
    return filtered.groupBy("country_id", "country_name").agg(*[F.expr(f"max({c}) AS {c}") for c in RETAINED_FOODS])


def any_food_value(df: DataFrame) -> Column:
    """True when the wide row has at least one non-NULL retained food value."""
    return F.expr(f"coalesce({', '.join(RETAINED_FOODS)}) IS NOT NULL")


def dietary_long(filtered: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per (wide row, food) with a non-NULL value: name, code, year, food, kcal."""
    return unpivot_labelled(
        filtered, [*ENTITY, *extra], FOOD_LABELS, "food_name", "kcal_per_day"
    ).select(*ENTITY, "food_name", "kcal_per_day", *extra)


def food_dim(filtered: DataFrame) -> DataFrame:
    """Foods with at least one value, numbered 1..N by label.

    A single global aggregate (one partial count row per partition) decides
    which of the 24 foods are present; numbering then touches at most 24 rows.
    """
    counts = filtered.agg(*[F.expr(f"count({c}) AS `{FOOD_LABELS[c]}`") for c in RETAINED_FOODS])
    present = (
        counts.unpivot([], [FOOD_LABELS[c] for c in RETAINED_FOODS], "food_name", "n")
        .where(F.col("n") > 0)
        .select("food_name")
    )
    return surrogate_keys(present, "food_name", "food_id", fixed_list=True)


def region_dim(filtered: DataFrame) -> DataFrame:
    """Aggregates (rows without a code) that have a food value, numbered 1..N by name."""
    _, uncoded = split_on_null_key(filtered, "country_id")
    names = uncoded.where(any_food_value(uncoded)).select(F.col("country_name").alias("region_name"))
    return surrogate_keys(names.distinct(), "region_name", "region_id")


def country_dim_seed(filtered: DataFrame) -> DataFrame:
    """Distinct (code, name) pairs of coded rows that have a food value."""
    coded, _ = split_on_null_key(filtered, "country_id")
    return distinct_members(coded.where(any_food_value(coded)), ["country_id", "country_name"])


def _fact_from_wide(wide_with_id: DataFrame, id_column: str, foods: DataFrame) -> DataFrame:
    long = unpivot_labelled(
        wide_with_id.select(id_column, "year", *RETAINED_FOODS),
        [id_column, "year"],
        FOOD_LABELS,
        "food_name",
        "kcal_per_day",
    )
    return long.join(F.broadcast(foods.select("food_name", "food_id")), "food_name").select(
        id_column, "year", "food_id", "kcal_per_day"
    )


def sorted_diet_fact(wide_with_id: DataFrame, id_column: str, foods: DataFrame) -> DataFrame:
    """The fact of staged wide rows, sorted by id, year and food id for writing.

    Rows are shuffled and sorted while still wide, a fraction of the long rows in
    number and bytes.  Only the foods within an id and year are then left to sort,
    so the rows of one id and year share a task.
    """
    keys = [id_column, "year"]
    long_rows = wide_with_id.count() * len(RETAINED_FOODS)
    ranged = in_ranges(wide_with_id, keys, long_rows).sortWithinPartitions(*keys)
    return _fact_from_wide(ranged, id_column, foods).sortWithinPartitions(*keys, "food_id")


def region_diet(filtered: DataFrame, regions: DataFrame) -> DataFrame:
    """Wide diet rows of aggregates under their region id."""
    _, uncoded = split_on_null_key(filtered, "country_id")
    named = uncoded.join(
        regions.select(F.col("region_name").alias("country_name"), "region_id"), "country_name"
    )
    return named.select("region_id", "year", *RETAINED_FOODS)


def region_dietary_fact(filtered: DataFrame, regions: DataFrame, foods: DataFrame) -> DataFrame:
    """Calories per region id, year and food id; repeated rows stay repeated."""
    return _fact_from_wide(region_diet(filtered, regions), "region_id", foods)


def country_diet(filtered: DataFrame, countries: DataFrame) -> DataFrame:
    """Wide diet rows of coded areas under the country id that their exact name has in ``countries``."""
    coded, _ = split_on_null_key(filtered, "country_id")
    named = coded.drop("country_id").join(countries.select("country_name", "country_id"), "country_name")
    return named.select("country_id", "year", *RETAINED_FOODS)


def country_dietary_fact(filtered: DataFrame, countries: DataFrame, foods: DataFrame) -> DataFrame:
    """Calories per country id, year and food id, countries resolved by exact name.

    The id comes from the dimension, so a name held by two codes yields a row
    for each code.
    """
    return _fact_from_wide(country_diet(filtered, countries), "country_id", foods)


# ----------------------------------------------------------- nutrient side


def nutrients_cleaned(nutrients: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    return nutrients.select(
        clean_food_name(F.col("food_name"), overrides).alias("food_name"),
        "fat_per_kcal",
        "carbs_per_kcal",
        "protein_per_kcal",
    )


def nutrition_dim(cleaned: DataFrame, foods: DataFrame) -> DataFrame:
    """Coefficients per food id, each under its own name (bound by name, never position)."""
    return cleaned.join(F.broadcast(foods.select("food_name", "food_id")), "food_name").select(
        "food_id", "protein_per_kcal", "carbs_per_kcal", "fat_per_kcal"
    )


# ---------------------------------------------------------- indicator side


def country_dim_from_index(seed: DataFrame, index: DataFrame) -> DataFrame:
    return extend_dimension(seed, index, "country_id", ["country_id", "country_name"])


def ghi_fact(index: DataFrame, countries: DataFrame) -> DataFrame:
    """Scores per country id and year, countries resolved by exact name; NULL scores pass."""
    return (
        index.drop("country_id")
        .join(countries.select("country_name", "country_id"), "country_name")
        .select("country_id", "year", F.col("ghi_score").alias("ghi"))
    )


def malnutrition_combined(underweight: DataFrame, wasting: DataFrame, stunting: DataFrame) -> DataFrame:
    """The three prevalence sources tagged by type, exact duplicate rows removed."""
    cols = ["country_name", "country_id", "year", "prevalence"]
    stacked = union_distinct(
        {
            "underweight": underweight.select(*cols),
            "wasting": wasting.select(*cols),
            "stunting": stunting.select(*cols),
        },
        "malnutrition_type",
    )
    return stacked.select("country_name", "country_id", "year", "malnutrition_type", "prevalence")


def country_dim(from_index: DataFrame, combined: DataFrame) -> DataFrame:
    return extend_dimension(from_index, combined, "country_id", ["country_id", "country_name"])


def malnutrition_dim(combined: DataFrame) -> DataFrame:
    types = combined.select("malnutrition_type").distinct()
    return surrogate_keys(types, "malnutrition_type", "malnutrition_id", fixed_list=True)


def children_malnutrition_fact(combined: DataFrame, countries: DataFrame, types: DataFrame) -> DataFrame:
    return (
        combined.drop("country_id")
        .join(countries.select("country_name", "country_id"), "country_name")
        .join(F.broadcast(types), "malnutrition_type")
        .select("country_id", "year", "malnutrition_id", F.col("prevalence").alias("malnutrition_rate"))
    )


def diet_totals(filtered: DataFrame) -> DataFrame:
    """Coded diet rows with the calories of all their foods as ``kcal`` (NULL if no food has a value)."""
    coded, _ = split_on_null_key(filtered, "country_id")
    total = " + ".join(f"coalesce({c}, 0)" for c in RETAINED_FOODS)
    return coded.select(*ENTITY, F.when(any_food_value(coded), F.expr(total)).alias("kcal"))


def warehouse_rejects(
    index: DataFrame,
    index_countries: DataFrame,
    combined: DataFrame,
    countries: DataFrame,
    diet: DataFrame | None = None,
    diet_countries: DataFrame | None = None,
) -> DataFrame:
    """Source rows whose entity name matches no country, with the reason.

    Coded diet rows always match the dimension made from them, so they are
    looked at only if ``diet`` (see ``diet_totals``) is given with the
    countries that are left for it.
    """

    def rejected(rows: DataFrame, dim: DataFrame, source: Column, value: str) -> DataFrame:
        names = dim.select("country_name").distinct()
        return rows.join(names, "country_name", "left_anti").select(
            source.alias("source"),
            "country_name",
            "country_id",
            "year",
            F.col(value).alias("value"),
            F.when(F.col("country_id").isNull(), F.lit("no_code"))
            .otherwise(F.lit("name_not_in_dimension"))
            .alias("reason"),
        )

    found = rejected(index, index_countries, F.lit("index"), "ghi_score").unionByName(
        rejected(combined, countries, F.col("malnutrition_type"), "prevalence")
    )
    return found if diet is None else found.unionByName(rejected(diet, diet_countries, F.lit("diet"), "kcal"))


# ------------------------------------------------------------ whole build


class WarehousePlan:
    """Lazily planned warehouse tables over raw inputs.

    Each table is planned on first use only, so a query that needs one fact
    plans (and runs) nothing else.  Dimensions are written to the ``stage``
    store (default: a fresh one) and read back before later tables use them:
    this cuts lineage (a lost executor recomputes from staged files, not from
    the raw input), and the joins that build facts see each staged dimension's
    real size when Spark chooses between a broadcast and a shuffle join.
    """

    def __init__(self, inputs: RawInputs, stage: TableStore | None = None):
        self.inputs = inputs
        self._given_stage = stage

    @cached_property
    def stage(self) -> TableStore:
        return self._given_stage or TableStore(self.inputs.diet.sparkSession).staging("dimensions")

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write a small table that several others read to files of this plan's own.

        A plan made after new deliveries then sees them, whatever ran before in
        the session, and Spark knows the table's real size.
        """
        return self.stage.write(df, name)

    @cached_property
    def filtered(self) -> DataFrame:
        return dietary_filtered(self.inputs.diet)

    @cached_property
    def diet_entities(self) -> DataFrame:
        return self._keep(diet_entities(self.filtered), "diet_entities")

    @cached_property
    def food_dim(self) -> DataFrame:
        return self._keep(food_dim(self.diet_entities), "food_dim")

    @cached_property
    def region_dim(self) -> DataFrame:
        return self._keep(region_dim(self.diet_entities), "region_dim")

    @cached_property
    def country_dim_seed(self) -> DataFrame:
        return self._keep(country_dim_seed(self.diet_entities), "country_dim_seed")

    @cached_property
    def country_dim_from_index(self) -> DataFrame:
        return self._keep(country_dim_from_index(self.country_dim_seed, self.inputs.index), "country_dim_from_index")

    @cached_property
    def malnutrition_combined(self) -> DataFrame:
        i = self.inputs
        return self._keep(malnutrition_combined(i.underweight, i.wasting, i.stunting), "malnutrition_combined")

    @cached_property
    def country_dim(self) -> DataFrame:
        return self._keep(country_dim(self.country_dim_from_index, self.malnutrition_combined), "country_dim")

    @cached_property
    def malnutrition_dim(self) -> DataFrame:
        return self._keep(malnutrition_dim(self.malnutrition_combined), "malnutrition_dim")

    @cached_property
    def nutrients_cleaned(self) -> DataFrame:
        return nutrients_cleaned(self.inputs.nutrients)

    @cached_property
    def nutrition_dim(self) -> DataFrame:
        return nutrition_dim(self.nutrients_cleaned, self.food_dim)

    @cached_property
    def country_dietary_fact(self) -> DataFrame:
        return country_dietary_fact(self.filtered, self.country_dim_seed, self.food_dim)

    @cached_property
    def region_dietary_fact(self) -> DataFrame:
        return region_dietary_fact(self.filtered, self.region_dim, self.food_dim)

    @cached_property
    def ghi_fact(self) -> DataFrame:
        return ghi_fact(self.inputs.index, self.country_dim_from_index)

    @cached_property
    def children_malnutrition_fact(self) -> DataFrame:
        return children_malnutrition_fact(self.malnutrition_combined, self.country_dim, self.malnutrition_dim)

    @cached_property
    def rejects(self) -> DataFrame:
        return warehouse_rejects(
            self.inputs.index, self.country_dim_from_index, self.malnutrition_combined, self.country_dim
        )

    def tables(self) -> dict[str, DataFrame]:
        """All nine tables, in publishing order."""
        return {name: getattr(self, name) for name in TABLE_NAMES}


TABLE_NAMES = (
    "country_dim",
    "region_dim",
    "food_dim",
    "nutrition_dim",
    "malnutrition_dim",
    "children_malnutrition_fact",
    "country_dietary_fact",
    "region_dietary_fact",
    "ghi_fact",
)
