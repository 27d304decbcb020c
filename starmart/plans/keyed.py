"""Facts in normal form: one current value per area, year and item, and what can be computed from it.

A delivered row belongs to its area code whatever name it carries, and to its
name only if it has no code.  So a fact neither multiplies when an area is
renamed nor repeats when a file is delivered again, which the name-based
warehouse facts do.

The diet stays wide while deliveries are merged: one aggregate picks the latest
value of every food of an area-year, and only the merged rows are unpivoted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.foods import FOOD_LABELS, MALNUTRITION_SOURCES, RETAINED_FOODS, WORLD_CODE
from starmart.operators.versions import versions
from starmart.plans.warehouse import FIRST_YEAR
from starmart.sources import landing

KEY = ["kind", "area", "year"]
# Delivered rows, and the item that each measure column holds.
Source = tuple[DataFrame, dict[str, str]]

# A survey stands in for so many years after its own.
CARRIED_YEARS = 5
WORLD = "World"
# What a country is estimated at if no other country was ever scored.
USUAL_SCORE = 20.0


def delivered_values(spark: SparkSession, folder: str, diet_only: bool = False) -> list[Source]:
    """The landing tables whose measures become facts."""
    diet = landing.raw_diet(spark, folder, lineage=True).where(F.col("year") >= FIRST_YEAR)
    found: list[Source] = [(diet, {c: FOOD_LABELS[c] for c in RETAINED_FOODS})]
    if diet_only:
        return found
    found.append((landing.raw_index(spark, folder, lineage=True), {"ghi_score": "ghi"}))
    return found + [(landing.raw_prevalence(spark, folder, kind, lineage=True), {"prevalence": kind}) for kind in MALNUTRITION_SOURCES]


def _merged(source: Source, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key and item: the non-NULL value that is greatest by the columns ``order``, then by itself."""
    rows, items = source
    code = F.expr("nullif(country_id, '')")
    owned = rows.withColumn("kind", F.when(code.isNull(), "region").otherwise("country")).withColumn("area", F.coalesce(code, "country_name"))
    best = [F.expr(f"max(CASE WHEN {c} IS NOT NULL THEN struct({order}, {c} AS value) END) AS {c}") for c in items]
    merged = owned.groupBy(*keys).agg(*best)
    cells = F.array(*(F.struct(F.lit(item).alias("item"), F.col(c).alias("best")) for c, item in items.items()))
    return merged.select(*keys, F.inline(cells)).where("best IS NOT NULL").select(*keys, "item", "best.*")


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def keyed_facts(sources: Sequence[Source]) -> DataFrame:
    """The value loaded last for each kind, area, year and item, and when that was; a NULL never replaces a value."""
    found = _union([_merged(s, KEY, "loaded_at, source_file") for s in sources])
    return found.select(*KEY, "item", "value", "loaded_at")


def fact_history(sources: Sequence[Source]) -> DataFrame:
    """Every value that each fact has had, with the load times between which it was current."""
    states = _union([_merged(s, [*KEY, "loaded_at"], "source_file") for s in sources])
    return versions(states, [*KEY, "item"], "value")


def country_names(sources: Sequence[Source]) -> DataFrame:
    """Every name that each area code has had; of several names loaded at once the first in byte order counts."""
    rows = _union([rows.select("country_id", "country_name", "loaded_at") for rows, _ in sources])
    states = rows.where("country_id <> ''").groupBy("country_id", "loaded_at").agg(F.min("country_name").alias("country_name"))
    return versions(states, ["country_id"], "country_name")


def populations(delivered: DataFrame) -> DataFrame:
    """``area``, ``year`` and ``population``: the number loaded last, where it is above 0."""
    latest = F.expr("max(CASE WHEN population IS NOT NULL THEN struct(loaded_at, source_file, population) END).population")
    known = delivered.where("Code <> ''").groupBy(F.col("Code").alias("area"), F.col("Year").alias("year")).agg(latest.alias("population"))
    return known.where("population > 0")


def memberships(delivered: DataFrame) -> DataFrame:
    """``group_name`` and ``area`` (a code), each pair once."""
    return delivered.where("Code <> ''").select(F.col("Aggregate").alias("group_name"), F.col("Code").alias("area")).distinct()


def _weighted_mean() -> Column:
    return F.sum(F.col("value") * F.col("population")) / F.sum("population")


def region_diet_reconciliation(facts: DataFrame, population: DataFrame, members: DataFrame) -> DataFrame:
    """Calories delivered for each group beside the population-weighted mean of its countries.

    ``facts`` are keyed food values, ``population`` and ``members`` the
    delivered tables.  A group counts even if none of its members has a code.
    """
    groups = members.select(F.col("Aggregate").alias("group_name")).distinct()
    keys = ["group_name", "year", "food_name"]
    named = facts.withColumnRenamed("item", "food_name")
    regions = named.where("kind = 'region'").withColumnRenamed("area", "group_name").join(groups, "group_name")
    delivered = regions.select(*keys, F.col("value").alias("delivered_kcal"))
    countries = named.where("kind = 'country'").join(populations(population), ["area", "year"]).join(memberships(members), "area")
    computed = countries.groupBy(*keys).agg(_weighted_mean().alias("computed_kcal"), F.count("*").alias("countries"))
    return delivered.join(computed, keys, "full").select(
        *keys,
        "delivered_kcal",
        "computed_kcal",
        (F.col("delivered_kcal") - F.col("computed_kcal")).alias("gap_kcal"),
        F.coalesce("countries", F.lit(0).cast("long")).alias("countries"),
    )


def _countries(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("kind") == "country").where(F.col("area") != WORLD_CODE)


def country_indicators(facts: DataFrame, nutrients: DataFrame) -> DataFrame:
    """``area``, ``year``, ``indicator``, ``value``: total calories, nutrient grams, hunger index and prevalence rates.

    ``nutrients`` are cleaned coefficients; of several for a food the greatest
    counts, and a food without one adds nothing.
    """
    supply = {"protein_g": "protein_per_kcal", "carbs_g": "carbs_per_kcal", "fat_g": "fat_per_kcal"}
    # As many rows as there are foods.
    foods = F.broadcast(nutrients.groupBy(F.col("food_name").alias("item")).agg(*(F.max(c).alias(c) for c in supply.values())))
    values = _countries(facts)
    is_food = F.col("item").isin([FOOD_LABELS[c] for c in RETAINED_FOODS])
    diet = values.where(is_food).join(foods, "item", "left").groupBy("area", "year").agg(
        F.sum("value").alias("total_kcal"),
        *(F.sum(F.col("value") * F.coalesce(c, F.lit(0.0))).alias(name) for name, c in supply.items()),
    )
    long = diet.unpivot(["area", "year"], ["total_kcal", *supply], "indicator", "value")
    return long.unionByName(values.where(~is_food).select("area", "year", F.col("item").alias("indicator"), "value"))


def global_trends(facts: DataFrame, nutrients: DataFrame, population: DataFrame, members: DataFrame) -> DataFrame:
    """Population-weighted yearly means of each indicator for the world and every country group.

    Surveys are irregular, so a country's latest value counts for its own year
    and the CARRIED_YEARS after it, until there is a newer one.
    """
    in_time = Window.partitionBy("area", "indicator").orderBy("year")
    first = F.greatest("year", F.lit(FIRST_YEAR))
    last = F.least(F.col("year") + CARRIED_YEARS, F.lead("year").over(in_time) - 1)
    lasting = country_indicators(facts, nutrients).withColumn("_last", last).where(F.col("_last") >= first)
    yearly = lasting.select("area", "indicator", "value", F.explode(F.sequence(first, "_last")).alias("year"))
    counted = yearly.join(populations(population), ["area", "year"])
    world = counted.select(F.lit(WORLD).alias("group_name"), "area")
    groups = memberships(members).unionByName(world).distinct()
    return counted.join(groups, "area").groupBy("group_name", "indicator", "year").agg(
        _weighted_mean().alias("value"), F.count("*").alias("countries"), F.sum("population").alias("population")
    )


def ghi_estimates(facts: DataFrame) -> DataFrame:
    """An estimated hunger index for every country and year, beside the score where there is one.

    Between two scored years of a country the estimate lies on the line between
    them; before the first and after the last it follows the mean yearly change
    of all other countries; and a country with no other score gets the mean of
    all others.  A score has no part in its own estimate.  Sums are decimal, so
    that what is left after taking a country out does not depend on it at all.
    """
    countries = _countries(facts)
    exact = "decimal(24,9)"
    scores = countries.where("item = 'ghi'").select("area", "year", F.col("value").alias("score"))
    ends = lambda pick: F.expr(f"{pick}_by(score, year)").cast(exact)
    own = scores.groupBy("area").agg(
        F.sum(F.col("score").cast(exact)).alias("own_sum"),
        F.count("*").alias("own_n"),
        F.when(F.count("*") > 1, (ends("max") - ends("min")) / (F.max("year") - F.min("year"))).cast(exact).alias("own_change"),
    )
    totals = own.agg(F.sum("own_sum"), F.sum("own_n"), F.sum("own_change"), F.count("own_change")).first()
    all_sum, all_n, all_change, changing = totals
    span = scores.agg(F.min("year"), F.max("year")).first()
    if span[0] is None:
        return countries.select(F.col("area").alias("country_id"), "year", F.col("value").alias("score"), F.col("value").alias("estimate")).limit(0)

    def mean_of_others(total, n: int, own_total: str, own_n: Column) -> Column:
        left = F.nullif(F.lit(n) - own_n, F.lit(0))
        return ((F.lit(total or 0).cast(exact) - F.coalesce(own_total, F.lit(0).cast(exact))) / left).cast("double")

    mean = mean_of_others(all_sum, all_n, "own_sum", F.coalesce("own_n", F.lit(0)))
    change = F.coalesce(mean_of_others(all_change, changing, "own_change", F.col("own_change").isNotNull().cast("int")), F.lit(0.0))
    grid = countries.select("area").distinct().select("area", F.explode(F.sequence(F.lit(span[0]), F.lit(span[1]))).alias("year"))
    known = grid.join(scores, ["area", "year"], "left").join(own, "area", "left")
    in_time = Window.partitionBy("area").orderBy("year")
    scored = F.when(F.col("score").isNotNull(), F.struct("year", "score"))
    near = known.select(
        "area",
        "year",
        "score",
        F.last(scored, True).over(in_time.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.first(scored, True).over(in_time.rowsBetween(1, Window.unboundedFollowing)).alias("after"),
        mean.alias("mean"),
        change.alias("change"),
    )
    estimate = F.expr(
        f"""CASE WHEN before IS NOT NULL AND after IS NOT NULL
                 THEN before.score + (after.score - before.score) * (year - before.year) / (after.year - before.year)
                 ELSE coalesce(before.score + change * (year - before.year), after.score - change * (after.year - year), mean, {USUAL_SCORE}) END"""
    )
    bounded = F.least(F.greatest(estimate, F.lit(0.0)), F.lit(100.0))
    return near.select(F.col("area").alias("country_id"), "year", "score", bounded.alias("estimate"))
