"""Read-side analysis jobs over a landing folder.

Each job plans the warehouse tables it needs from the landing tables (no
intermediate writes) and runs one analysis on them.  ``*_SQL`` constants give
the same results in DuckDB SQL over the landing tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.foods import FOOD_LABELS, WORLD_CODE
from starmart.jobs import sqlparts as q
from starmart.plans import analysis as an
from starmart.plans import warehouse as wh


def _tables(spark: SparkSession, folder: str) -> wh.WarehousePlan:
    return wh.WarehousePlan(wh.landing_inputs(spark, folder))


def macronutrient_supply(spark: SparkSession, folder: str) -> DataFrame:
    """Grams of protein, carbohydrate and fat per person per day, per country and year."""
    t = _tables(spark, folder)
    return an.macronutrient_supply(t.country_dietary_fact, t.nutrition_dim)


MACRONUTRIENT_SUPPLY_SQL = f"""
SELECT f.country_id, f.year,
       coalesce(sum(f.kcal_per_day * n.protein_per_kcal), 0.0) AS protein_g,
       coalesce(sum(f.kcal_per_day * n.carbs_per_kcal), 0.0) AS carbs_g,
       coalesce(sum(f.kcal_per_day * n.fat_per_kcal), 0.0) AS fat_g
FROM ({q.COUNTRY_DIETARY_FACT}) f LEFT JOIN ({q.NUTRITION_DIM}) n USING (food_id)
GROUP BY f.country_id, f.year
"""


def diet_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each food's share of a country's or region's calories per year."""
    t = _tables(spark, folder)
    return an.diet_shares(t.country_dietary_fact, t.region_dietary_fact)


DIET_SHARES_SQL = f"""
WITH e AS (
  SELECT 'country' AS entity_type, country_id AS entity_id, year, food_id, kcal_per_day FROM ({q.COUNTRY_DIETARY_FACT})
  UNION ALL
  SELECT 'region', CAST(region_id AS VARCHAR), year, food_id, kcal_per_day FROM ({q.REGION_DIETARY_FACT})
), k AS (
  SELECT entity_type, entity_id, year, food_id, sum(kcal_per_day) AS kcal FROM e GROUP BY ALL
)
SELECT entity_type, entity_id, year, food_id, kcal,
       CASE WHEN sum(kcal) OVER w = 0 THEN NULL ELSE kcal / sum(kcal) OVER w END AS share
FROM k WINDOW w AS (PARTITION BY entity_type, entity_id, year)
"""


def total_kcal_by_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Total daily calories per country and year over the 24 retained foods."""
    return an.total_kcal_by_country_year(_tables(spark, folder).country_dietary_fact)


TOTAL_KCAL_BY_COUNTRY_YEAR_SQL = f"""
SELECT country_id, year, sum(kcal_per_day) AS total_kcal, count(*) AS fact_rows,
       CAST(count(DISTINCT food_id) AS INTEGER) AS foods
FROM ({q.COUNTRY_DIETARY_FACT}) GROUP BY country_id, year
"""


def top_foods_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """The three foods with the most calories per country and year."""
    t = _tables(spark, folder)
    return an.top_foods_per_country(t.country_dietary_fact, t.food_dim)


TOP_FOODS_PER_COUNTRY_SQL = f"""
SELECT country_id, year, CAST(rank AS INTEGER) AS rank, food_id, food_name, kcal FROM (
  SELECT k.*, row_number() OVER (PARTITION BY country_id, year ORDER BY kcal DESC, food_id) AS rank
  FROM ({q.COUNTRY_FOOD_KCAL}) k
) JOIN ({q.FOOD_DIM}) USING (food_id) WHERE rank <= 3
"""


def kcal_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Change in each food's calories since the country's previous year."""
    return an.kcal_year_over_year(_tables(spark, folder).country_dietary_fact)


KCAL_YEAR_OVER_YEAR_SQL = f"""
SELECT country_id, food_id, year, kcal, previous_year, previous_kcal, kcal - previous_kcal AS change,
       CASE WHEN previous_kcal = 0 THEN NULL ELSE (kcal - previous_kcal) / previous_kcal END AS pct_change
FROM (
  SELECT k.*, lag(year) OVER w AS previous_year, lag(kcal) OVER w AS previous_kcal
  FROM ({q.COUNTRY_FOOD_KCAL}) k WINDOW w AS (PARTITION BY country_id, food_id ORDER BY year)
)
"""


def rolling_kcal_average(spark: SparkSession, folder: str) -> DataFrame:
    """Five-year moving average of each food's calories per country."""
    return an.rolling_kcal_average(_tables(spark, folder).country_dietary_fact)


ROLLING_KCAL_AVERAGE_SQL = f"""
SELECT country_id, food_id, year, kcal, avg(kcal) OVER w AS avg_5y, CAST(count(*) OVER w AS INTEGER) AS years_in_window
FROM ({q.COUNTRY_FOOD_KCAL})
WINDOW w AS (PARTITION BY country_id, food_id ORDER BY year RANGE BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


def food_pivot_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The country diet fact back in wide form: one row per country-year, one column per food."""
    t = _tables(spark, folder)
    return an.food_pivot_matrix(t.country_dietary_fact, t.food_dim)


FOOD_PIVOT_MATRIX_SQL = (
    "SELECT country_id, year, "
    + ", ".join(
        f"sum(CASE WHEN food_name = '{label}' THEN kcal_per_day END) AS {column}"
        for column, label in FOOD_LABELS.items()
    )
    + f" FROM ({q.COUNTRY_DIETARY_FACT}) JOIN ({q.FOOD_DIM}) USING (food_id) GROUP BY country_id, year"
)


def kcal_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Calorie totals by year and food, by year, and overall."""
    t = _tables(spark, folder)
    return an.kcal_rollup(t.country_dietary_fact, t.food_dim)


KCAL_ROLLUP_SQL = f"""
SELECT CAST(CASE grouping(year, food_name) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       year, food_name, sum(kcal_per_day) AS kcal, count(*) AS fact_rows, count(DISTINCT country_id) AS countries
FROM ({q.COUNTRY_DIETARY_FACT}) JOIN ({q.FOOD_DIM}) USING (food_id)
GROUP BY ROLLUP (year, food_name)
"""


def index_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Hunger-index rank per year and change since each country's previous score."""
    return an.index_ranking(_tables(spark, folder).ghi_fact)


INDEX_RANKING_SQL = f"""
SELECT country_id, year, ghi, CAST(rank() OVER (PARTITION BY year ORDER BY ghi DESC) AS INTEGER) AS rank,
       lag(year) OVER w AS previous_year, ghi - lag(ghi) OVER w AS change
FROM ({q.YEARLY_SCORE}) WINDOW w AS (PARTITION BY country_id ORDER BY year)
"""


def malnutrition_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Latest rate and least-squares trend per country and indicator."""
    return an.malnutrition_trends(_tables(spark, folder).children_malnutrition_fact)


MALNUTRITION_TRENDS_SQL = f"""
SELECT country_id, malnutrition_id, min(year) AS first_year, max(year) AS latest_year,
       max(malnutrition_rate) FILTER (WHERE year = latest) AS latest_rate, count(*) AS n_obs,
       CASE WHEN min(year) < max(year) THEN regr_slope(malnutrition_rate, year) END AS slope
FROM (SELECT *, max(year) OVER (PARTITION BY country_id, malnutrition_id) AS latest
      FROM ({q.CHILDREN_MALNUTRITION_FACT}) WHERE malnutrition_rate IS NOT NULL)
GROUP BY country_id, malnutrition_id
"""


def prevalence_interpolated(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly malnutrition rates with straight-line values between surveys."""
    return an.prevalence_interpolated(_tables(spark, folder).children_malnutrition_fact)


PREVALENCE_INTERPOLATED_SQL = f"""
WITH r AS (
  SELECT country_id, malnutrition_id, year, rate,
         lead(year) OVER w AS ny, lead(rate) OVER w AS nr
  FROM ({q.YEARLY_RATE}) WINDOW w AS (PARTITION BY country_id, malnutrition_id ORDER BY year)
)
SELECT country_id, malnutrition_id, CAST(y AS INTEGER) AS year,
       CASE WHEN y = r.year THEN rate ELSE rate + (nr - rate) * (y - r.year) / (ny - r.year) END AS rate,
       y <> r.year AS interpolated
FROM r, LATERAL (SELECT unnest(range(r.year, coalesce(ny, r.year + 1))) AS y)
"""


def ghi_prevalence_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Each score with the latest malnutrition rates of the same country up to five years before."""
    t = _tables(spark, folder)
    return an.ghi_prevalence_asof(t.ghi_fact, t.children_malnutrition_fact, t.malnutrition_dim)


def _asof_sql(kind: str) -> str:
    return f"""(SELECT r.rate FROM ({q.YEARLY_RATE}) r WHERE r.country_id = s.country_id
       AND r.malnutrition_type = '{kind}' AND r.year BETWEEN s.year - 5 AND s.year ORDER BY r.year DESC LIMIT 1) AS {kind},
       (SELECT CAST(r.year AS INTEGER) FROM ({q.YEARLY_RATE}) r WHERE r.country_id = s.country_id
       AND r.malnutrition_type = '{kind}' AND r.year BETWEEN s.year - 5 AND s.year ORDER BY r.year DESC LIMIT 1) AS {kind}_year"""


GHI_PREVALENCE_ASOF_SQL = (
    "SELECT s.country_id, s.year, s.ghi, "
    + ", ".join(_asof_sql(k) for k in an.INDICATORS)
    + f" FROM ({q.YEARLY_SCORE}) s"
)


def diet_vs_stunting_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the cross-country correlation of total calories with stunting."""
    t = _tables(spark, folder)
    return an.diet_vs_stunting_correlation(t.country_dietary_fact, t.children_malnutrition_fact, t.malnutrition_dim)


DIET_VS_STUNTING_CORRELATION_SQL = f"""
WITH t AS (SELECT country_id, year, sum(kcal_per_day) AS total_kcal FROM ({q.COUNTRY_DIETARY_FACT})
           WHERE country_id <> '{WORLD_CODE}' GROUP BY ALL),
s AS (SELECT country_id, year, rate AS stunting FROM ({q.YEARLY_RATE}) WHERE malnutrition_type = 'stunting'),
a AS (SELECT year, count(*) AS n, covar_pop(total_kcal, stunting) AS c, var_pop(total_kcal) AS vx,
             var_pop(stunting) AS vy FROM t JOIN s USING (country_id, year) GROUP BY year)
SELECT year, n, CASE WHEN n >= 3 AND vx > 0 AND vy > 0 THEN c / sqrt(vx * vy) END AS corr FROM a
"""


def ghi_severity_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Countries per year in each hunger-index severity band."""
    return an.ghi_severity_bands(_tables(spark, folder).ghi_fact)


GHI_SEVERITY_BANDS_SQL = f"""
SELECT year, CASE WHEN ghi < 10 THEN 'low' WHEN ghi < 20 THEN 'moderate' WHEN ghi < 35 THEN 'serious'
                  WHEN ghi < 50 THEN 'alarming' ELSE 'extremely alarming' END AS band,
       count(*) AS countries, avg(ghi) AS avg_ghi
FROM ({q.YEARLY_SCORE}) GROUP BY ALL
"""


def indicator_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """First year, last year, years and gaps per country and source."""
    t = _tables(spark, folder)
    return an.indicator_coverage(t.country_dietary_fact, t.ghi_fact, t.children_malnutrition_fact, t.malnutrition_dim)


INDICATOR_COVERAGE_SQL = f"""
WITH s AS (
  SELECT country_id, year, 'diet' AS source FROM ({q.COUNTRY_DIETARY_FACT})
  UNION ALL SELECT country_id, year, 'ghi' FROM ({q.GHI_FACT})
  UNION ALL SELECT country_id, year, malnutrition_type FROM ({q.CHILDREN_MALNUTRITION_FACT})
            JOIN ({q.MALNUTRITION_DIM}) USING (malnutrition_id)
)
SELECT country_id, source, min(year) AS first_year, max(year) AS last_year,
       CAST(count(DISTINCT year) AS INTEGER) AS n_years,
       CAST(max(year) - min(year) + 1 - count(DISTINCT year) AS INTEGER) AS gaps
FROM s GROUP BY country_id, source
"""


def malnutrition_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Country-years with stunting, wasting and underweight all measured."""
    t = _tables(spark, folder)
    return an.malnutrition_cooccurrence(t.children_malnutrition_fact, t.malnutrition_dim)


MALNUTRITION_COOCCURRENCE_SQL = f"""
SELECT country_id, year,
       max(rate) FILTER (WHERE malnutrition_type = 'stunting') AS stunting,
       max(rate) FILTER (WHERE malnutrition_type = 'wasting') AS wasting,
       max(rate) FILTER (WHERE malnutrition_type = 'underweight') AS underweight
FROM ({q.YEARLY_RATE}) GROUP BY country_id, year
HAVING count(DISTINCT malnutrition_type) FILTER (WHERE malnutrition_type IN ('stunting','wasting','underweight')) = 3
"""


def kcal_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Country calorie values more than three deviations from the food-year mean."""
    return an.kcal_outliers(_tables(spark, folder).country_dietary_fact)


KCAL_OUTLIERS_SQL = f"""
WITH k AS (SELECT * FROM ({q.COUNTRY_FOOD_KCAL}) WHERE country_id <> '{WORLD_CODE}'),
s AS (SELECT food_id, year, avg(kcal) AS mean_kcal, stddev_pop(kcal) AS sd FROM k GROUP BY ALL)
SELECT country_id, food_id, year, kcal, mean_kcal, (kcal - mean_kcal) / sd AS z
FROM k JOIN s USING (food_id, year) WHERE sd > 0 AND abs((kcal - mean_kcal) / sd) > 3
"""


def country_year_panel(spark: SparkSession, folder: str) -> DataFrame:
    """One row per country and year: calories, hunger index and the three malnutrition rates."""
    t = _tables(spark, folder)
    return an.country_year_panel(t.country_dietary_fact, t.ghi_fact, t.children_malnutrition_fact, t.malnutrition_dim)


COUNTRY_YEAR_PANEL_SQL = f"""
WITH t AS (SELECT country_id, year, sum(kcal_per_day) AS total_kcal FROM ({q.COUNTRY_DIETARY_FACT}) GROUP BY ALL),
g AS ({q.YEARLY_SCORE}),
r AS (SELECT country_id, year,
        max(rate) FILTER (WHERE malnutrition_type = 'stunting') AS stunting,
        max(rate) FILTER (WHERE malnutrition_type = 'wasting') AS wasting,
        max(rate) FILTER (WHERE malnutrition_type = 'underweight') AS underweight
      FROM ({q.YEARLY_RATE}) GROUP BY ALL),
k AS (SELECT country_id, year FROM t UNION SELECT country_id, year FROM g UNION SELECT country_id, year FROM r)
SELECT k.country_id, k.year, t.total_kcal, g.ghi, r.stunting, r.wasting, r.underweight
FROM k LEFT JOIN t USING (country_id, year) LEFT JOIN g USING (country_id, year) LEFT JOIN r USING (country_id, year)
"""


def region_kcal_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Total calories per regional aggregate and year, and the change since its previous year."""
    t = _tables(spark, folder)
    return an.region_kcal_trends(t.region_dietary_fact, t.region_dim)


REGION_KCAL_TRENDS_SQL = f"""
SELECT region_id, region_name, year, total_kcal, foods, lag(year) OVER w AS previous_year,
       total_kcal - lag(total_kcal) OVER w AS change
FROM (SELECT region_id, year, sum(kcal_per_day) AS total_kcal, CAST(count(DISTINCT food_id) AS INTEGER) AS foods
      FROM ({q.REGION_DIETARY_FACT}) GROUP BY region_id, year)
JOIN ({q.REGION_DIM}) USING (region_id)
WINDOW w AS (PARTITION BY region_id ORDER BY year)
"""


def protein_vs_stunting(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the cross-country correlation of protein supply with child stunting."""
    t = _tables(spark, folder)
    return an.protein_vs_stunting(
        t.country_dietary_fact, t.nutrition_dim, t.children_malnutrition_fact, t.malnutrition_dim
    )


PROTEIN_VS_STUNTING_SQL = f"""
WITH p AS (SELECT f.country_id, f.year, coalesce(sum(f.kcal_per_day * n.protein_per_kcal), 0.0) AS protein_g
           FROM ({q.COUNTRY_DIETARY_FACT}) f LEFT JOIN ({q.NUTRITION_DIM}) n USING (food_id)
           WHERE f.country_id <> '{WORLD_CODE}' GROUP BY f.country_id, f.year),
s AS (SELECT country_id, year, rate AS stunting FROM ({q.YEARLY_RATE}) WHERE malnutrition_type = 'stunting'),
a AS (SELECT year, count(*) AS n, avg(protein_g) AS mean_protein_g, avg(stunting) AS mean_stunting,
             covar_pop(protein_g, stunting) AS c, var_pop(protein_g) AS vx, var_pop(stunting) AS vy
      FROM p JOIN s USING (country_id, year) GROUP BY year)
SELECT year, n, mean_protein_g, mean_stunting,
       CASE WHEN n >= 3 AND vx > 0 AND vy > 0 THEN c / sqrt(vx * vy) END AS corr FROM a
"""
