"""Integrity checks as DataFrame jobs.

Parquet tables enforce no key or NOT NULL constraint, so each check returns
the violating rows (or counts) and the load decides whether to publish.  Every
check is an aggregation or an anti join; none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

PRIMARY_KEY_VIOLATIONS = StructType(
    [
        StructField("table_name", StringType()),
        StructField("key_value", StringType()),
        StructField("n_rows", LongType()),
    ]
)


def check_primary_key(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are NULL or held by more than one row, with their row counts.

    Partial aggregation counts map-side, so a heavily repeated key does not
    concentrate its rows in one task.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col(key).isNull() | (F.col("n_rows") > 1)).select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("string").alias("key_value"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def foreign_key_orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL key has no equal parent key."""
    parents = parent.select(F.col(parent_key).alias(child_key)).distinct()
    return child.where(F.col(child_key).isNotNull()).join(parents, child_key, "left_anti")


def check_foreign_key(
    child: DataFrame, parent: DataFrame, child_key: str, parent_key: str, child_name: str, parent_name: str
) -> DataFrame:
    """One row: the reference and its number of orphan child rows."""
    orphans = foreign_key_orphans(child, parent, child_key, parent_key)
    return orphans.agg(F.count(F.lit(1)).cast("bigint").alias("orphans")).select(
        F.lit(f"{child_name}.{child_key}").alias("child"),
        F.lit(f"{parent_name}.{parent_key}").alias("parent"),
        "orphans",
    )


def check_not_null(df: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """NULL counts of ``columns``, one row per column, from a single pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.unpivot([], [F.col(c) for c in columns], "column_name", "null_rows")
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("null_rows").cast("bigint").alias("null_rows"),
    )


def union_all(spark: SparkSession, parts: Sequence[DataFrame], schema: StructType) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
