"""Ingest of delivered CSV files into the raw tables.

Each loader reads files under a schema declared for every column of the
file, checks the header, fails on malformed rows, renames columns to their
short names and writes the raw table.  The table is first written to a fresh
staging folder and only then copied over the previous raw table, so a file
that fails to parse leaves the previous table in place.  Loaders return the
rows of the staging folder, which stay readable when a later load replaces the
table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from starmart.foods import (
    DIET_MEASURES,
    DIET_TABLE,
    INDEX_ANNOTATION_CSV_HEADER,
    INDEX_CSV_HEADER,
    INDEX_TABLE,
    MALNUTRITION_SOURCES,
    NUTRIENT_TABLE,
)
from starmart.plans.warehouse import RawInputs
from starmart.sources.csv import csv_header_scan, csv_inferred_scan, csv_positional_scan, schema_report, select_renamed
from starmart.store import TableStore

S, I, D = StringType(), IntegerType(), DoubleType()
ENTITY_HEADERS = [("Entity", S), ("Code", S), ("Year", I)]
ENTITY_RENAMES = {"Entity": "country_name", "Code": "country_id", "Year": "year"}

DIET_CSV_COLUMNS = ENTITY_HEADERS + [(m.csv_header, D) for m in DIET_MEASURES]
INDEX_CSV_COLUMNS = ENTITY_HEADERS + [(INDEX_CSV_HEADER, D), (INDEX_ANNOTATION_CSV_HEADER, S)]
NUTRIENT_CSV_SCHEMA = StructType(
    [
        StructField("food_name", S),
        StructField("fat_per_kcal", D),
        StructField("carbs_per_kcal", D),
        StructField("protein_per_kcal", D),
    ]
)
# The nutrient file's first line: one quoted field holding all four names.
NUTRIENT_HEADER_LINE = '"foodName;""fatGramsPerKcal"";""carbohydrateGramsPerKcal"";""proteinGramsPerKcal"""'


def prevalence_csv_columns(kind: str) -> list:
    return ENTITY_HEADERS + [(MALNUTRITION_SOURCES[kind][2], D)]


def _publish(spark: SparkSession, df: DataFrame, name: str, store: TableStore | None) -> DataFrame:
    store = store or TableStore(spark)
    staged = store.staging(f"load-{name}").write(df, name)
    store.write(staged, name)
    return staged


def load_dietary(spark: SparkSession, paths: str | Sequence[str], store: TableStore | None = None) -> DataFrame:
    """Wide diet CSV files into dietary_composition_raw (short names, values unchanged)."""
    df = csv_header_scan(spark, paths, DIET_CSV_COLUMNS)
    renames = dict(ENTITY_RENAMES)
    renames.update({m.csv_header: m.raw_column for m in DIET_MEASURES})
    return _publish(spark, select_renamed(df, renames), "dietary_composition_raw", store)


def load_nutrients(spark: SparkSession, paths: str | Sequence[str], store: TableStore | None = None) -> DataFrame:
    """The ';'-delimited nutrient file, bound by position, first line skipped, into food_nutrients_raw."""
    df = csv_positional_scan(spark, paths, NUTRIENT_CSV_SCHEMA, sep=";", skip_header=True)
    return _publish(spark, df, "food_nutrients_raw", store)


def load_index(spark: SparkSession, paths: str | Sequence[str], store: TableStore | None = None) -> DataFrame:
    """Hunger-index CSV files into global_hunger_index_raw; the annotation column is dropped."""
    df = csv_header_scan(spark, paths, INDEX_CSV_COLUMNS)
    renames = dict(ENTITY_RENAMES)
    renames[INDEX_CSV_HEADER] = "ghi_score"
    return _publish(spark, select_renamed(df, renames), "global_hunger_index_raw", store)


def load_prevalence(
    spark: SparkSession, kind: str, paths: str | Sequence[str], store: TableStore | None = None
) -> DataFrame:
    """Prevalence CSV files of one indicator into <table>_raw, the measure bound by its header."""
    table, _, header = MALNUTRITION_SOURCES[kind]
    df = csv_header_scan(spark, paths, prevalence_csv_columns(kind))
    renames = dict(ENTITY_RENAMES)
    renames[header] = "prevalence"
    return _publish(spark, select_renamed(df, renames), f"{table}_raw", store)


def load_delivery(spark: SparkSession, folder: str, store: TableStore | None = None) -> RawInputs:
    """Load the six inputs of one delivery, each a file or folder named ``<table>.csv``, for a build."""

    def path(table: str) -> str:
        return f"{folder.rstrip('/')}/{table}.csv"

    prevalence = {
        kind: load_prevalence(spark, kind, path(table), store) for kind, (table, _, _) in MALNUTRITION_SOURCES.items()
    }
    return RawInputs(
        diet=load_dietary(spark, path(DIET_TABLE), store),
        nutrients=load_nutrients(spark, path(NUTRIENT_TABLE), store),
        index=load_index(spark, path(INDEX_TABLE), store),
        **prevalence,
    )


def inferred_schema_report(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Column positions, exact header names and inferred types of CSV files."""
    return schema_report(csv_inferred_scan(spark, paths))
