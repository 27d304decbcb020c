"""Read-side queries over the warehouse facts.

Each function takes warehouse tables (published, staged or planned) and
returns a lazy DataFrame.  The pattern throughout: aggregate facts to their
natural grain first (partial aggregation map-side, so a heavily repeated
entity never concentrates raw rows in a task), and run windows only over the
aggregated rows, whose groups are bounded by the number of foods, indicators
or years.  Small lookup tables (foods, indicator types) are broadcast; their
size is bounded by the fixed food and indicator lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.foods import FOOD_LABELS, WORLD_CODE

INDICATORS = ("stunting", "wasting", "underweight")


def _safe_div(num: Column, den: Column) -> Column:
    return F.when(den.isNotNull() & (den != 0), num / den)


def country_food_kcal(country_fact: DataFrame) -> DataFrame:
    """Summed calories per (country_id, year, food_id); repeats each count."""
    return country_fact.groupBy("country_id", "year", "food_id").agg(F.sum("kcal_per_day").alias("kcal"))


def countries_only(df: DataFrame) -> DataFrame:
    """Drop the world total, which is delivered as an area but is not a country."""
    return df.where(F.col("country_id") != F.lit(WORLD_CODE))


def yearly_scores(ghi_fact: DataFrame) -> DataFrame:
    """Greatest non-NULL score per (country_id, year)."""
    return (
        ghi_fact.where(F.col("ghi").isNotNull())
        .groupBy("country_id", "year")
        .agg(F.max("ghi").alias("ghi"))
    )


def yearly_rates(cm_fact: DataFrame, types: DataFrame) -> DataFrame:
    """Greatest non-NULL rate per (country_id, malnutrition_id, year), with the type name."""
    rates = (
        cm_fact.where(F.col("malnutrition_rate").isNotNull())
        .groupBy("country_id", "malnutrition_id", "year")
        .agg(F.max("malnutrition_rate").alias("rate"))
    )
    return rates.join(F.broadcast(types), "malnutrition_id")


def macronutrient_supply(country_fact: DataFrame, nutrition: DataFrame) -> DataFrame:
    """Grams of protein, carbohydrate and fat per person per day, per country and year."""
    paired = country_fact.join(nutrition, "food_id", "left")

    def grams(coefficient: str) -> Column:
        return F.coalesce(F.sum(F.col("kcal_per_day") * F.col(coefficient)), F.lit(0.0))

    return paired.groupBy("country_id", "year").agg(
        grams("protein_per_kcal").alias("protein_g"),
        grams("carbs_per_kcal").alias("carbs_g"),
        grams("fat_per_kcal").alias("fat_g"),
    )


def diet_shares(country_fact: DataFrame, region_fact: DataFrame) -> DataFrame:
    """Each food's share of an entity's calories per year, countries and regions together."""
    entities = country_fact.select(
        F.lit("country").alias("entity_type"), F.col("country_id").alias("entity_id"), "year", "food_id", "kcal_per_day"
    ).unionByName(
        region_fact.select(
            F.lit("region").alias("entity_type"),
            F.col("region_id").cast("string").alias("entity_id"),
            "year",
            "food_id",
            "kcal_per_day",
        )
    )
    per_food = entities.groupBy("entity_type", "entity_id", "year", "food_id").agg(
        F.sum("kcal_per_day").alias("kcal")
    )
    total = F.sum("kcal").over(Window.partitionBy("entity_type", "entity_id", "year"))
    return per_food.withColumn("share", _safe_div(F.col("kcal"), total))


def total_kcal_by_country_year(country_fact: DataFrame) -> DataFrame:
    return country_fact.groupBy("country_id", "year").agg(
        F.sum("kcal_per_day").alias("total_kcal"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("food_id").cast("int").alias("foods"),
    )


def top_foods_per_country(country_fact: DataFrame, foods: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` foods with the most calories per country and year (ties by food id)."""
    per_food = country_food_kcal(country_fact)
    order = Window.partitionBy("country_id", "year").orderBy(F.col("kcal").desc(), F.col("food_id").asc())
    top = per_food.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(F.broadcast(foods), "food_id").select(
        "country_id", "year", F.col("rank").cast("int"), "food_id", "food_name", "kcal"
    )


def kcal_year_over_year(country_fact: DataFrame) -> DataFrame:
    per_food = country_food_kcal(country_fact)
    w = Window.partitionBy("country_id", "food_id").orderBy("year")
    out = per_food.withColumn("previous_year", F.lag("year").over(w)).withColumn(
        "previous_kcal", F.lag("kcal").over(w)
    )
    change = F.col("kcal") - F.col("previous_kcal")
    return out.select(
        "country_id",
        "food_id",
        "year",
        "kcal",
        "previous_year",
        "previous_kcal",
        change.alias("change"),
        _safe_div(change, F.col("previous_kcal")).alias("pct_change"),
    )


def rolling_kcal_average(country_fact: DataFrame, years: int = 5) -> DataFrame:
    """Mean calories over the years in [year - years + 1, year] that have a value."""
    per_food = country_food_kcal(country_fact)
    w = Window.partitionBy("country_id", "food_id").orderBy("year").rangeBetween(-(years - 1), 0)
    return per_food.select(
        "country_id",
        "food_id",
        "year",
        "kcal",
        F.avg("kcal").over(w).alias("avg_5y"),
        F.count(F.lit(1)).over(w).cast("int").alias("years_in_window"),
    )


def food_pivot_matrix(country_fact: DataFrame, foods: DataFrame) -> DataFrame:
    """One wide row per country and year, one column per food (NULL where absent).

    Conditional sums in one aggregation: no separate pivot-value job, and
    the food names are fixed by the food list.
    """
    named = country_fact.join(F.broadcast(foods), "food_id")
    columns = [
        F.sum(F.when(F.col("food_name") == F.lit(label), F.col("kcal_per_day"))).alias(column)
        for column, label in FOOD_LABELS.items()
    ]
    return named.groupBy("country_id", "year").agg(*columns)


def kcal_rollup(country_fact: DataFrame, foods: DataFrame) -> DataFrame:
    """Totals by (year, food), by year and overall, tagged by level 0, 1 and 2."""
    named = country_fact.join(F.broadcast(foods), "food_id")
    rolled = named.rollup("year", "food_name").agg(
        F.grouping_id().alias("gid"),
        F.sum("kcal_per_day").alias("kcal"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("country_id").alias("countries"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return rolled.select(
        level.cast("int").alias("level"), "year", "food_name", "kcal", "fact_rows", "countries"
    )


def index_ranking(ghi_fact: DataFrame) -> DataFrame:
    """Rank per year (ties share a rank) and change since each country's previous score.

    A rank is 1 + the number of countries scoring higher that year.  It is
    computed over the distinct (year, score) values with their country
    counts, a table far smaller than the countries themselves, and joined
    back; no window holds all countries of a year.  The previous score comes
    from a window per country, whose rows are that country's years.
    """
    scores = yearly_scores(ghi_fact)
    levels = scores.groupBy("year", "ghi").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.partitionBy("year").orderBy(F.col("ghi").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select(
        "year", "ghi", (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("int").alias("rank")
    )
    by_country = Window.partitionBy("country_id").orderBy("year")
    ranked = scores.join(ranks, ["year", "ghi"])
    ranked = ranked.withColumn("previous_year", F.lag("year").over(by_country)).withColumn(
        "previous_ghi", F.lag("ghi").over(by_country)
    )
    return ranked.select(
        "country_id", "year", "ghi", "rank", "previous_year", (F.col("ghi") - F.col("previous_ghi")).alias("change")
    )


def malnutrition_trends(cm_fact: DataFrame) -> DataFrame:
    """Latest rate and least-squares slope per country and indicator."""
    rows = cm_fact.where(F.col("malnutrition_rate").isNotNull())
    agg = rows.groupBy("country_id", "malnutrition_id").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("latest_year"),
        F.max(F.struct("year", "malnutrition_rate")).alias("_latest"),
        F.count(F.lit(1)).alias("n_obs"),
        F.covar_pop("malnutrition_rate", "year").alias("_cov"),
        F.var_pop("year").alias("_var"),
    )
    slope = F.when(F.col("first_year") < F.col("latest_year"), F.col("_cov") / F.col("_var"))
    return agg.select(
        "country_id",
        "malnutrition_id",
        "first_year",
        "latest_year",
        F.col("_latest.malnutrition_rate").alias("latest_rate"),
        "n_obs",
        slope.alias("slope"),
    )


def prevalence_interpolated(cm_fact: DataFrame) -> DataFrame:
    """Observed yearly rates plus straight-line rates for the years between surveys."""
    rates = (
        cm_fact.where(F.col("malnutrition_rate").isNotNull())
        .groupBy("country_id", "malnutrition_id", "year")
        .agg(F.max("malnutrition_rate").alias("rate"))
    )
    w = Window.partitionBy("country_id", "malnutrition_id").orderBy("year")
    spans = rates.withColumn("next_year", F.lead("year").over(w)).withColumn("next_rate", F.lead("rate").over(w))
    last = F.coalesce(F.col("next_year") - 1, F.col("year"))
    filled = spans.withColumn("y", F.explode(F.sequence(F.col("year"), last)))
    step = (F.col("next_rate") - F.col("rate")) * (F.col("y") - F.col("year")) / (F.col("next_year") - F.col("year"))
    interpolated = F.col("y") != F.col("year")
    return filled.select(
        "country_id",
        "malnutrition_id",
        F.col("y").cast("int").alias("year"),
        F.when(interpolated, F.col("rate") + step).otherwise(F.col("rate")).alias("rate"),
        interpolated.alias("interpolated"),
    )


def ghi_prevalence_asof(ghi_fact: DataFrame, cm_fact: DataFrame, types: DataFrame, lookback: int = 5) -> DataFrame:
    """Each score with each indicator's latest yearly rate in [year - lookback, year].

    An as-of join as an equi-join: each score fans out to its ``lookback + 1``
    candidate years (a fixed bound), joins the yearly rates on (country, year),
    and keeps the latest match per indicator.
    """
    scores = yearly_scores(ghi_fact)
    rates = yearly_rates(cm_fact, types).select(
        "country_id", F.col("year").alias("rate_year"), "malnutrition_type", "rate"
    )
    candidates = scores.withColumn(
        "rate_year", F.explode(F.sequence(F.col("year") - lookback, F.col("year")))
    )
    matched = candidates.join(rates, ["country_id", "rate_year"], "left")
    picks = [
        F.max(F.when(F.col("malnutrition_type") == F.lit(t), F.struct("rate_year", "rate"))).alias(t)
        for t in INDICATORS
    ]
    best = matched.groupBy("country_id", "year", "ghi").agg(*picks)
    cols = []
    for t in INDICATORS:
        cols += [F.col(f"{t}.rate").alias(t), F.col(f"{t}.rate_year").cast("int").alias(f"{t}_year")]
    return best.select("country_id", "year", "ghi", *cols)


def diet_vs_stunting_correlation(country_fact: DataFrame, cm_fact: DataFrame, types: DataFrame) -> DataFrame:
    totals = countries_only(country_fact).groupBy("country_id", "year").agg(F.sum("kcal_per_day").alias("total_kcal"))
    stunting = (
        yearly_rates(cm_fact, types)
        .where(F.col("malnutrition_type") == "stunting")
        .select("country_id", "year", F.col("rate").alias("stunting"))
    )
    both = countries_only(totals.join(stunting, ["country_id", "year"]))
    agg = both.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("total_kcal", "stunting").alias("_cov"),
        F.var_pop("total_kcal").alias("_vx"),
        F.var_pop("stunting").alias("_vy"),
    )
    ok = (F.col("n") >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    corr = F.when(ok, F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy")))
    return agg.select("year", "n", corr.alias("corr"))


SEVERITY_BANDS = (
    ("low", None, 10.0),
    ("moderate", 10.0, 20.0),
    ("serious", 20.0, 35.0),
    ("alarming", 35.0, 50.0),
    ("extremely alarming", 50.0, None),
)


def severity_band(score: Column) -> Column:
    """Band of a hunger-index score on the published severity scale."""
    expr = None
    for name, _, upper in SEVERITY_BANDS:
        if upper is None:
            expr = expr.otherwise(F.lit(name))
        else:
            cond = score < F.lit(upper)
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def ghi_severity_bands(ghi_fact: DataFrame) -> DataFrame:
    scores = yearly_scores(ghi_fact)
    return (
        scores.withColumn("band", severity_band(F.col("ghi")))
        .groupBy("year", "band")
        .agg(F.count(F.lit(1)).alias("countries"), F.avg("ghi").alias("avg_ghi"))
    )


def indicator_coverage(
    country_fact: DataFrame, ghi_fact: DataFrame, cm_fact: DataFrame, types: DataFrame
) -> DataFrame:
    sources = (
        country_fact.select("country_id", "year", F.lit("diet").alias("source"))
        .unionByName(ghi_fact.select("country_id", "year", F.lit("ghi").alias("source")))
        .unionByName(
            cm_fact.join(F.broadcast(types), "malnutrition_id").select(
                "country_id", "year", F.col("malnutrition_type").alias("source")
            )
        )
    )
    years = sources.distinct()
    agg = years.groupBy("country_id", "source").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count(F.lit(1)).alias("n_years")
    )
    return agg.select(
        "country_id",
        "source",
        "first_year",
        "last_year",
        F.col("n_years").cast("int").alias("n_years"),
        (F.col("last_year") - F.col("first_year") + 1 - F.col("n_years")).cast("int").alias("gaps"),
    )


def _rates_wide(cm_fact: DataFrame, types: DataFrame) -> DataFrame:
    rates = yearly_rates(cm_fact, types)
    return rates.groupBy("country_id", "year").agg(
        *[F.max(F.when(F.col("malnutrition_type") == F.lit(t), F.col("rate"))).alias(t) for t in INDICATORS]
    )


def malnutrition_cooccurrence(cm_fact: DataFrame, types: DataFrame) -> DataFrame:
    wide = _rates_wide(cm_fact, types)
    return wide.where(
        F.col("stunting").isNotNull() & F.col("wasting").isNotNull() & F.col("underweight").isNotNull()
    ).select("country_id", "year", "stunting", "wasting", "underweight")


def kcal_outliers(country_fact: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Country values more than ``threshold`` population deviations from the food-year mean.

    Per-(food, year) statistics are an aggregate (one row per food and year)
    joined back, not a window over all countries of a year.
    """
    per_food = countries_only(country_food_kcal(country_fact))
    stats = per_food.groupBy("food_id", "year").agg(
        F.avg("kcal").alias("mean_kcal"), F.stddev_pop("kcal").alias("_sd")
    )
    scored = per_food.join(stats, ["food_id", "year"]).where(F.col("_sd") > 0)
    z = (F.col("kcal") - F.col("mean_kcal")) / F.col("_sd")
    return scored.withColumn("z", z).where(F.abs(F.col("z")) > threshold).select(
        "country_id", "food_id", "year", "kcal", "mean_kcal", "z"
    )


def country_year_panel(
    country_fact: DataFrame, ghi_fact: DataFrame, cm_fact: DataFrame, types: DataFrame
) -> DataFrame:
    """One row per country-year present in any source, sources side by side.

    The sources are stacked and grouped once (one shuffle) instead of
    full-outer-joined pairwise.
    """
    empty = {c: F.lit(None).cast("double") for c in ("total_kcal", "ghi", *INDICATORS)}

    def part(df: DataFrame, **values: Column) -> DataFrame:
        cols = {**empty, **values}
        return df.select("country_id", "year", *[v.alias(k) for k, v in cols.items()])

    totals = country_fact.groupBy("country_id", "year").agg(F.sum("kcal_per_day").alias("v"))
    scores = yearly_scores(ghi_fact)
    rates = yearly_rates(cm_fact, types).where(F.col("malnutrition_type").isin(*INDICATORS))
    stacked = part(totals, total_kcal=F.col("v")).unionByName(part(scores, ghi=F.col("ghi")))
    for t in INDICATORS:
        stacked = stacked.unionByName(
            part(rates.where(F.col("malnutrition_type") == t), **{t: F.col("rate")})
        )
    return stacked.groupBy("country_id", "year").agg(
        *[F.max(c).alias(c) for c in ("total_kcal", "ghi", *INDICATORS)]
    )


def region_kcal_trends(region_fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Total calories per regional aggregate and year, with the change since its previous year.

    Facts are summed to one row per region and year first; the window then
    runs per region over its years only.
    """
    totals = region_fact.groupBy("region_id", "year").agg(
        F.sum("kcal_per_day").alias("total_kcal"), F.count_distinct("food_id").cast("int").alias("foods")
    )
    w = Window.partitionBy("region_id").orderBy("year")
    out = totals.withColumn("previous_year", F.lag("year").over(w)).withColumn(
        "previous_total_kcal", F.lag("total_kcal").over(w)
    )
    return out.join(regions, "region_id").select(
        "region_id",
        "region_name",
        "year",
        "total_kcal",
        "foods",
        "previous_year",
        (F.col("total_kcal") - F.col("previous_total_kcal")).alias("change"),
    )


def protein_vs_stunting(country_fact: DataFrame, nutrition: DataFrame, cm_fact: DataFrame, types: DataFrame) -> DataFrame:
    """Per year, the cross-country correlation of protein supply with child stunting.

    Protein grams per country-year come from macronutrient_supply; the world
    total is left out.  NULL when fewer than three countries or either side
    has no variance.
    """
    protein = countries_only(macronutrient_supply(country_fact, nutrition)).select("country_id", "year", "protein_g")
    stunting = (
        yearly_rates(cm_fact, types)
        .where(F.col("malnutrition_type") == "stunting")
        .select("country_id", "year", F.col("rate").alias("stunting"))
    )
    agg = protein.join(stunting, ["country_id", "year"]).groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("protein_g").alias("mean_protein_g"),
        F.avg("stunting").alias("mean_stunting"),
        F.covar_pop("protein_g", "stunting").alias("_cov"),
        F.var_pop("protein_g").alias("_vx"),
        F.var_pop("stunting").alias("_vy"),
    )
    ok = (F.col("n") >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return agg.select(
        "year", "n", "mean_protein_g", "mean_stunting", F.when(ok, F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy"))).alias("corr")
    )
