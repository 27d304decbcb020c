"""Food groups of the diet input and the names they take through the warehouse.

Every diet delivery carries one kilocalorie measure per food group.  A measure
has three names: the column of the landing-zone Parquet table, the header of the
delivered CSV file, and the short column name of the raw diet table.  The
warehouse labels each retained food by its short name with spaces in place of
underscores (``food_map``).
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FoodMeasure:
    landing_column: str
    csv_label: str
    item_code: str
    raw_column: str

    @property
    def csv_header(self) -> str:
        return (
            f"{self.csv_label} | {self.item_code} || Food available for consumption"
            " | 0664pc || kilocalories per day per capita"
        )

    @property
    def food_label(self) -> str:
        return FOOD_LABELS.get(self.raw_column, self.raw_column)


# The 25 diet measures in file order: landing column, CSV label, item code and
# raw column name.  The raw name of the first one keeps the delivered spelling
# ("miscellanous").
DIET_MEASURES: tuple[FoodMeasure, ...] = (
    FoodMeasure("miscellaneous_group_kcal", "Miscellaneous group", "00002928", "miscellanous_group"),
    FoodMeasure("alcoholic_beverages_kcal", "Alcoholic Beverages", "00002924", "alcoholic_beverages"),
    FoodMeasure("animal_fats_group_kcal", "Animal fats group", "00002946", "animal_fats"),
    FoodMeasure("vegetable_oils_kcal", "Vegetable Oils", "00002914", "vegetable_oils"),
    FoodMeasure("oilcrops_kcal", "Oilcrops", "00002913", "oil_crops"),
    FoodMeasure("fish_and_seafood_kcal", "Fish and seafood", "00002960", "fish_and_seafood"),
    FoodMeasure("sugar_crops_kcal", "Sugar crops", "00002908", "sugar_crops"),
    FoodMeasure("sugar_and_sweeteners_kcal", "Sugar & Sweeteners", "00002909", "sugar_and_sweeteners"),
    FoodMeasure("starchy_roots_kcal", "Starchy Roots", "00002907", "starchy_roots"),
    FoodMeasure("meat_other_kcal", "Meat, Other", "00002735", "other_meats"),
    FoodMeasure("meat_sheep_and_goat_kcal", "Meat, sheep and goat", "00002732", "sheep_and_goat"),
    FoodMeasure("pork_kcal", "Pork", "00002733", "pork"),
    FoodMeasure("meat_poultry_kcal", "Meat, poultry", "00002734", "poultry"),
    FoodMeasure("meat_beef_kcal", "Meat, beef", "00002731", "beef"),
    FoodMeasure("eggs_kcal", "Eggs", "00002949", "eggs"),
    FoodMeasure("milk_kcal", "Milk", "00002948", "milk"),
    FoodMeasure("nuts_kcal", "Nuts", "00002551", "nuts"),
    FoodMeasure("fruit_kcal", "Fruit", "00002919", "fruit"),
    FoodMeasure("vegetables_kcal", "Vegetables", "00002918", "vegetables"),
    FoodMeasure("pulses_kcal", "Pulses", "00002911", "pulses"),
    FoodMeasure("cereals_other_kcal", "Cereals, Other", "00002520", "other_cereals"),
    FoodMeasure("barley_kcal", "Barley", "00002513", "barley"),
    FoodMeasure("maize_kcal", "Maize", "00002514", "maize"),
    FoodMeasure("rice_kcal", "Rice", "00002807", "rice"),
    FoodMeasure("wheat_kcal", "Wheat", "00002511", "wheat"),
)

# food_map: the 24 retained diet columns and the food label each is stored under.
FOOD_LABELS: dict[str, str] = {
    "alcoholic_beverages": "alcoholic beverages",
    "animal_fats": "animal fats",
    "vegetable_oils": "vegetable oils",
    "oil_crops": "oil crops",
    "fish_and_seafood": "fish and seafood",
    "sugar_crops": "sugar crops",
    "sugar_and_sweeteners": "sugar and sweeteners",
    "starchy_roots": "starchy roots",
    "other_meats": "other meats",
    "sheep_and_goat": "sheep and goat",
    "pork": "pork",
    "poultry": "poultry",
    "beef": "beef",
    "eggs": "eggs",
    "milk": "milk",
    "nuts": "nuts",
    "fruit": "fruit",
    "vegetables": "vegetables",
    "pulses": "pulses",
    "other_cereals": "other cereals",
    "barley": "barley",
    "maize": "maize",
    "rice": "rice",
    "wheat": "wheat",
}

# The food group that the warehouse leaves out of every calorie figure.
DROPPED_MEASURE = "miscellanous_group"

RAW_DIET_MEASURES: tuple[str, ...] = tuple(m.raw_column for m in DIET_MEASURES)
RETAINED_FOODS: tuple[str, ...] = tuple(c for c in RAW_DIET_MEASURES if c != DROPPED_MEASURE)

# Nutrient names that do not clean into their diet label by the general rule.
NUTRIENT_NAME_OVERRIDES: dict[str, str] = {
    "meat_generic": "other meats",
    "cereal_generic": "other cereals",
}

# The three child-malnutrition indicators: tag, landing measure column and CSV header.
MALNUTRITION_SOURCES: dict[str, tuple[str, str, str]] = {
    "underweight": (
        "underweight_children",
        "prevalence_underweight_pct",
        "Prevalence of underweight, weight for age (% of children under 5)",
    ),
    "wasting": (
        "wasting_children",
        "prevalence_wasting_pct",
        "Prevalence of wasting, weight for height (% of children under 5)",
    ),
    "stunting": (
        "stunting_children",
        "prevalence_stunting_pct",
        "Prevalence of stunting, height for age (% of children under 5)",
    ),
}

INDEX_TABLE = "global_hunger_index"
INDEX_MEASURE = "global_hunger_index_2021"
INDEX_CSV_HEADER = "Global Hunger Index (2021)"
INDEX_ANNOTATION = "annotations"
INDEX_ANNOTATION_CSV_HEADER = "411773-annotations"

DIET_TABLE = "dietary_composition"
NUTRIENT_TABLE = "food_nutrients"

# Landing tables that describe areas (all but the nutrient coefficients).
ENTITY_TABLES: tuple[str, ...] = (
    DIET_TABLE,
    INDEX_TABLE,
    "underweight_children",
    "wasting_children",
    "stunting_children",
)
RAW_TABLES: tuple[str, ...] = (DIET_TABLE, NUTRIENT_TABLE) + ENTITY_TABLES[1:]

# How many people live in each area, and which areas belong to which aggregate.
POPULATION_TABLE = "area_population"
MEMBERS_TABLE = "aggregate_members"

# The world total is delivered as an area with this code; it is not a country.
WORLD_CODE = "ZZ_TOTAL"
