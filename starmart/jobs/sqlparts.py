"""Building blocks for the DuckDB reference SQL that tests compare jobs with.

The SQL reads the landing tables as views under their own names.  Shared
pieces (the unpivoted diet, the dimensions) are written once here and reused
by each query's reference SQL.
"""

from __future__ import annotations

from starmart.foods import DIET_MEASURES, DROPPED_MEASURE, FOOD_LABELS

_RETAINED = [m for m in DIET_MEASURES if m.raw_column != DROPPED_MEASURE]

# Diet from 2000 on, one row per non-NULL food value.
DIET_LONG = " UNION ALL ".join(
    f"SELECT Entity AS country_name, Code AS country_id, Year AS year, "
    f"'{FOOD_LABELS[m.raw_column]}' AS food_name, {m.landing_column} AS kcal_per_day "
    f"FROM dietary_composition WHERE Year >= 2000 AND {m.landing_column} IS NOT NULL"
    for m in _RETAINED
)

FOOD_DIM = f"""
SELECT CAST(row_number() OVER (ORDER BY food_name) AS INTEGER) AS food_id, food_name
FROM (SELECT DISTINCT food_name FROM ({DIET_LONG}))
"""

REGION_DIM = f"""
SELECT CAST(row_number() OVER (ORDER BY country_name) AS INTEGER) AS region_id, country_name AS region_name
FROM (SELECT DISTINCT country_name FROM ({DIET_LONG}) WHERE country_id IS NULL)
"""

COUNTRY_DIM_SEED = f"""
SELECT DISTINCT country_id, country_name FROM ({DIET_LONG}) WHERE country_id IS NOT NULL
"""

COUNTRY_DIM_FROM_INDEX = f"""
SELECT country_id, country_name FROM ({COUNTRY_DIM_SEED})
UNION ALL
SELECT DISTINCT Code, Entity FROM global_hunger_index
WHERE Code IS NOT NULL AND Code NOT IN (SELECT country_id FROM ({COUNTRY_DIM_SEED}))
"""

MALNUTRITION_COMBINED = """
SELECT Entity AS country_name, Code AS country_id, Year AS year, 'underweight' AS malnutrition_type,
       prevalence_underweight_pct AS prevalence FROM underweight_children
UNION
SELECT Entity, Code, Year, 'wasting', prevalence_wasting_pct FROM wasting_children
UNION
SELECT Entity, Code, Year, 'stunting', prevalence_stunting_pct FROM stunting_children
"""

COUNTRY_DIM = f"""
SELECT country_id, country_name FROM ({COUNTRY_DIM_FROM_INDEX})
UNION ALL
SELECT DISTINCT country_id, country_name FROM ({MALNUTRITION_COMBINED})
WHERE country_id IS NOT NULL
  AND country_id NOT IN (SELECT country_id FROM ({COUNTRY_DIM_FROM_INDEX}))
"""

MALNUTRITION_DIM = f"""
SELECT CAST(row_number() OVER (ORDER BY malnutrition_type) AS INTEGER) AS malnutrition_id, malnutrition_type
FROM (SELECT DISTINCT malnutrition_type FROM ({MALNUTRITION_COMBINED}))
"""

COUNTRY_DIETARY_FACT = f"""
SELECT c.country_id, l.year, f.food_id, l.kcal_per_day
FROM ({DIET_LONG}) l
JOIN ({COUNTRY_DIM_SEED}) c ON l.country_name = c.country_name
JOIN ({FOOD_DIM}) f ON l.food_name = f.food_name
WHERE l.country_id IS NOT NULL
"""

REGION_DIETARY_FACT = f"""
SELECT r.region_id, l.year, f.food_id, l.kcal_per_day
FROM ({DIET_LONG}) l
JOIN ({REGION_DIM}) r ON l.country_name = r.region_name
JOIN ({FOOD_DIM}) f ON l.food_name = f.food_name
WHERE l.country_id IS NULL
"""

NUTRIENTS_CLEANED = """
SELECT CASE foodName
         WHEN 'meat_generic' THEN 'other meats'
         WHEN 'cereal_generic' THEN 'other cereals'
         ELSE trim(replace(replace(foodName, '_', ' '), 'generic', ''), ' ')
       END AS food_name,
       fatGramsPerKcal AS fat_per_kcal,
       carbohydrateGramsPerKcal AS carbs_per_kcal,
       proteinGramsPerKcal AS protein_per_kcal
FROM food_nutrients
"""

NUTRITION_DIM = f"""
SELECT f.food_id, n.protein_per_kcal, n.carbs_per_kcal, n.fat_per_kcal
FROM ({NUTRIENTS_CLEANED}) n JOIN ({FOOD_DIM}) f USING (food_name)
"""

GHI_FACT = f"""
SELECT c.country_id, g.Year AS year, g.global_hunger_index_2021 AS ghi
FROM global_hunger_index g JOIN ({COUNTRY_DIM_FROM_INDEX}) c ON g.Entity = c.country_name
"""

CHILDREN_MALNUTRITION_FACT = f"""
SELECT c.country_id, m.year, d.malnutrition_id, m.prevalence AS malnutrition_rate
FROM ({MALNUTRITION_COMBINED}) m
JOIN ({COUNTRY_DIM}) c ON m.country_name = c.country_name
JOIN ({MALNUTRITION_DIM}) d ON m.malnutrition_type = d.malnutrition_type
"""

# Summed calories per country, year and food.
COUNTRY_FOOD_KCAL = f"""
SELECT country_id, year, food_id, sum(kcal_per_day) AS kcal
FROM ({COUNTRY_DIETARY_FACT}) GROUP BY country_id, year, food_id
"""

# Greatest non-NULL score per country and year.
YEARLY_SCORE = f"""
SELECT country_id, year, max(ghi) AS ghi FROM ({GHI_FACT})
WHERE ghi IS NOT NULL GROUP BY country_id, year
"""

# Greatest non-NULL rate per country, indicator and year.
YEARLY_RATE = f"""
SELECT f.country_id, f.malnutrition_id, d.malnutrition_type, f.year, max(f.malnutrition_rate) AS rate
FROM ({CHILDREN_MALNUTRITION_FACT}) f JOIN ({MALNUTRITION_DIM}) d USING (malnutrition_id)
WHERE f.malnutrition_rate IS NOT NULL
GROUP BY f.country_id, f.malnutrition_id, d.malnutrition_type, f.year
"""
