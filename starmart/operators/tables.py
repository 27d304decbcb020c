"""Table specifications of the warehouse and the operators that write them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from starmart.operators.reshape import conform_types


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, DataType], ...]
    primary_key: str | None = None
    foreign_keys: tuple[ForeignKey, ...] = ()
    sort_keys: tuple[str, ...] = ()
    is_fact: bool = False
    required: tuple[str, ...] = field(default=())

    @property
    def schema(self) -> StructType:
        return StructType([StructField(n, t, nullable=False) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def not_null_columns(self) -> list[str]:
        return list(self.required) or self.column_names


S, I, D = StringType(), IntegerType(), DoubleType()

# The nine published tables: five dimensions, then four facts.  Every column is
# required (NOT NULL).  Coefficients are stored as double.
WAREHOUSE_SCHEMA: tuple[TableSpec, ...] = (
    TableSpec("country_dim", (("country_id", S), ("country_name", S)), primary_key="country_id"),
    TableSpec("region_dim", (("region_id", I), ("region_name", S)), primary_key="region_id"),
    TableSpec("food_dim", (("food_id", I), ("food_name", S)), primary_key="food_id"),
    TableSpec(
        "nutrition_dim",
        (("food_id", I), ("protein_per_kcal", D), ("carbs_per_kcal", D), ("fat_per_kcal", D)),
        foreign_keys=(ForeignKey("food_id", "food_dim", "food_id"),),
    ),
    TableSpec(
        "malnutrition_dim", (("malnutrition_id", I), ("malnutrition_type", S)), primary_key="malnutrition_id"
    ),
    TableSpec(
        "children_malnutrition_fact",
        (("country_id", S), ("year", I), ("malnutrition_id", I), ("malnutrition_rate", D)),
        foreign_keys=(
            ForeignKey("country_id", "country_dim", "country_id"),
            ForeignKey("malnutrition_id", "malnutrition_dim", "malnutrition_id"),
        ),
        sort_keys=("country_id", "year", "malnutrition_id"),
        is_fact=True,
    ),
    TableSpec(
        "country_dietary_fact",
        (("country_id", S), ("year", I), ("food_id", I), ("kcal_per_day", D)),
        foreign_keys=(
            ForeignKey("country_id", "country_dim", "country_id"),
            ForeignKey("food_id", "food_dim", "food_id"),
        ),
        sort_keys=("country_id", "year", "food_id"),
        is_fact=True,
    ),
    TableSpec(
        "region_dietary_fact",
        (("region_id", I), ("year", I), ("food_id", I), ("kcal_per_day", D)),
        foreign_keys=(
            ForeignKey("region_id", "region_dim", "region_id"),
            ForeignKey("food_id", "food_dim", "food_id"),
        ),
        sort_keys=("region_id", "year", "food_id"),
        is_fact=True,
    ),
    TableSpec(
        "ghi_fact",
        (("country_id", S), ("year", I), ("ghi", D)),
        foreign_keys=(ForeignKey("country_id", "country_dim", "country_id"),),
        sort_keys=("country_id", "year"),
        is_fact=True,
    ),
)

SPECS_BY_NAME: dict[str, TableSpec] = {s.name: s for s in WAREHOUSE_SCHEMA}


# Rows that one task sorts, at most and at least; between them all cores get a share.
MOST_SORTED_ROWS = 2_000_000
LEAST_SORTED_ROWS = 100_000


def in_ranges(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Deal ``df`` into ranges of ``keys``, as many as suit tasks that sort ``rows`` rows between them."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    ranges = 1 + max(rows // MOST_SORTED_ROWS, min(cores - 1, rows // LEAST_SORTED_ROWS))
    return df.repartitionByRange(ranges, *keys)


def sorted_load(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Order rows ascending by ``keys`` for writing.

    A range shuffle: the keys are composite (entity, year, member), so even an
    entity holding a large share of rows spreads over many ranges.  The rows are
    counted first and more rows make more ranges, so what a task sorts does not
    grow with the table.  Sorted files carry tight Parquet min/max statistics for
    later filters.
    """
    if not keys:
        return df
    return in_ranges(df, keys, df.count()).sortWithinPartitions(*keys)


def replace_table(spark: SparkSession, df: DataFrame, table: str, path: str) -> DataFrame:
    """Drop ``table`` and recreate it from ``df`` at ``path`` (overwriting the folder)."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    df.write.mode("overwrite").option("path", path).format("parquet").saveAsTable(table)
    return spark.table(table)


def create_table(spark: SparkSession, spec: TableSpec, path: str, namespace: str | None = None) -> str:
    """Create an empty typed table for ``spec`` whose data lives at ``path``."""
    name = f"{namespace}.{spec.name}" if namespace else spec.name
    if namespace:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.createDataFrame([], spec.schema).write.mode("overwrite").parquet(path)
    spark.catalog.createTable(name, path=path, source="parquet", schema=spec.schema)
    return name


def create_schema(
    spark: SparkSession, specs: Sequence[TableSpec], root: str, namespace: str | None = None
) -> list[str]:
    """Create empty typed tables for all ``specs`` under folder ``root``."""
    return [create_table(spark, s, f"{root}/{s.name}", namespace) for s in specs]


def reset_schema(spark: SparkSession, specs: Sequence[TableSpec], namespace: str | None = None) -> None:
    """Drop the spec tables that exist, facts before the dimensions they reference."""
    for spec in sorted(specs, key=lambda s: not s.is_fact):
        name = f"{namespace}.{spec.name}" if namespace else spec.name
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def append_named(df: DataFrame, table: str, columns: Sequence[str]) -> None:
    """Append ``df`` into ``table``, its columns taken as the listed target columns."""
    df.toDF(*columns).write.mode("append").format("parquet").saveAsTable(table)


def append_positional(df: DataFrame, table: str) -> None:
    """Append ``df`` into ``table`` by column position, ignoring column names."""
    df.write.insertInto(table)


def conform_to_spec(df: DataFrame, spec: TableSpec) -> DataFrame:
    return conform_types(df, spec.schema)
