"""Landing-zone tables: one Parquet table per delivered dataset.

``read_landing`` returns a table as delivered.  The ``raw_*`` readers select
and rename its columns into the raw tables the warehouse is built from; the
selection reaches the Parquet scan, so unused columns are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from starmart.foods import (
    DIET_MEASURES,
    DIET_TABLE,
    INDEX_MEASURE,
    INDEX_TABLE,
    MALNUTRITION_SOURCES,
    MEMBERS_TABLE,
    NUTRIENT_TABLE,
    POPULATION_TABLE,
)
from starmart.operators.reshape import project_rename

ENTITY_COLUMNS = {"Entity": "country_name", "Code": "country_id", "Year": "year"}
LINEAGE_COLUMNS = ("source_file", "loaded_at")


def _entity_schema(*measures: tuple[str, object]) -> StructType:
    fields = [
        StructField("Entity", StringType()),
        StructField("Code", StringType()),
        StructField("Year", IntegerType()),
    ]
    fields += [StructField(name, dtype) for name, dtype in measures]
    fields += [StructField("source_file", StringType()), StructField("loaded_at", TimestampType())]
    return StructType(fields)


# Declared schemas of the landing tables.  Reading with a declared schema skips
# footer-based schema inference on the driver and fails loudly on drift.
LANDING_SCHEMAS: dict[str, StructType] = {
    DIET_TABLE: _entity_schema(*[(m.landing_column, DoubleType()) for m in DIET_MEASURES]),
    NUTRIENT_TABLE: StructType(
        [
            StructField("foodName", StringType()),
            StructField("fatGramsPerKcal", DoubleType()),
            StructField("carbohydrateGramsPerKcal", DoubleType()),
            StructField("proteinGramsPerKcal", DoubleType()),
        ]
    ),
    INDEX_TABLE: _entity_schema((INDEX_MEASURE, DoubleType()), ("annotations", StringType())),
    **{
        table: _entity_schema((measure, DoubleType()))
        for table, measure, _ in MALNUTRITION_SOURCES.values()
    },
    POPULATION_TABLE: _entity_schema(("population", LongType())),
    MEMBERS_TABLE: StructType(
        [StructField(c, StringType()) for c in ("Aggregate", "Entity", "Code", "source_file")]
        + [StructField("loaded_at", TimestampType())]
    ),
}


def landing_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_landing(spark: SparkSession, folder: str, table: str) -> DataFrame:
    schema = LANDING_SCHEMAS.get(table)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(landing_path(folder, table))


def diet_renames(lineage: bool = False) -> dict[str, str]:
    mapping = dict(ENTITY_COLUMNS)
    mapping.update({m.landing_column: m.raw_column for m in DIET_MEASURES})
    if lineage:
        mapping.update({c: c for c in LINEAGE_COLUMNS})
    return mapping


def raw_diet(spark: SparkSession, folder: str, lineage: bool = False) -> DataFrame:
    """Diet rows: country_name, country_id, year and the 25 measures under short names."""
    return project_rename(read_landing(spark, folder, DIET_TABLE), diet_renames(lineage))


def raw_nutrients(spark: SparkSession, folder: str) -> DataFrame:
    """Nutrient rows: food_name, fat_per_kcal, carbs_per_kcal, protein_per_kcal."""
    return project_rename(
        read_landing(spark, folder, NUTRIENT_TABLE),
        {
            "foodName": "food_name",
            "fatGramsPerKcal": "fat_per_kcal",
            "carbohydrateGramsPerKcal": "carbs_per_kcal",
            "proteinGramsPerKcal": "protein_per_kcal",
        },
    )


def raw_index(spark: SparkSession, folder: str, lineage: bool = False) -> DataFrame:
    """Index rows: country_name, country_id, year, ghi_score (annotation not kept)."""
    mapping = dict(ENTITY_COLUMNS)
    mapping[INDEX_MEASURE] = "ghi_score"
    if lineage:
        mapping.update({c: c for c in LINEAGE_COLUMNS})
    return project_rename(read_landing(spark, folder, INDEX_TABLE), mapping)


def raw_prevalence(spark: SparkSession, folder: str, kind: str, lineage: bool = False) -> DataFrame:
    """Prevalence rows of one indicator: country_name, country_id, year, prevalence."""
    table, measure, _ = MALNUTRITION_SOURCES[kind]
    mapping = dict(ENTITY_COLUMNS)
    mapping[measure] = "prevalence"
    if lineage:
        mapping.update({c: c for c in LINEAGE_COLUMNS})
    return project_rename(read_landing(spark, folder, table), mapping)


def measure_column(table: str) -> str:
    """The single measure column of an index or prevalence landing table."""
    if table == INDEX_TABLE:
        return INDEX_MEASURE
    for tbl, measure, _ in MALNUTRITION_SOURCES.values():
        if tbl == table:
            return measure
    raise KeyError(table)
