"""CSV scans of delivered files.

Spark binds a CSV schema to columns by position even when the file has a
header.  ``csv_header_scan`` therefore declares a field for every column of
the file, in file order, named by the exact header text, and asks Spark to
verify the header against it (``enforceSchema=false``): a file without the
expected header stops the job instead of losing its first row.  ``FAILFAST``
stops the job on a row with the wrong number of fields, for which every column
must be parsed, needed or not (``columnPruning=false``).  Declared types keep
the scan free of a sampling pass and let numeric filters reach it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType


def header_schema(columns: Sequence[tuple[str, DataType]]) -> StructType:
    return StructType([StructField(name, dtype, nullable=True) for name, dtype in columns])


def csv_header_scan(
    spark: SparkSession,
    path: str | Sequence[str],
    columns: Sequence[tuple[str, DataType]],
    sep: str = ",",
) -> DataFrame:
    """Read comma CSV files whose header must equal ``columns``' names, in order."""
    return (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("columnPruning", False)
        .option("mode", "FAILFAST")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", False)
        .schema(header_schema(columns))
        .csv(path)
    )


def csv_positional_scan(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType,
    sep: str = ";",
    skip_header: bool = True,
) -> DataFrame:
    """Read delimited files by position; the first line is skipped unchecked."""
    return (
        spark.read.option("header", skip_header)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .option("sep", sep)
        .schema(schema)
        .csv(path)
    )


def csv_inferred_scan(spark: SparkSession, path: str | Sequence[str], sep: str = ",") -> DataFrame:
    """Read CSV with a header, taking column types from a pass over the data."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("sep", sep)
        .option("escape", '"')
        .csv(path)
    )


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column: position (from 1), exact column name, lower-case type name."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def select_renamed(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select header-named columns under short names (header texts may hold dots or commas)."""
    return df.select(*[F.col(f"`{old}`").alias(new) for old, new in mapping.items()])
