"""Validation of a computed warehouse against its declared constraints.

Per table, one pass counts the rows of each combination of foreign keys and the
NULLs in its other required columns.  Only those few counts are joined to the
parents' keys, so a key that holds much of a fact is no burden.  Primary keys
are checked by a grouped count.  Reports are small DataFrames; nothing is collected until the caller asks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.quality import (
    PRIMARY_KEY_VIOLATIONS,
    check_not_null,
    check_primary_key,
    union_all,
)
from starmart.operators.tables import SPECS_BY_NAME, WAREHOUSE_SCHEMA, TableSpec


def primary_key_report(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [
        check_primary_key(tables[s.name], s.primary_key, s.name) for s in WAREHOUSE_SCHEMA if s.primary_key
    ]
    return union_all(spark, parts, PRIMARY_KEY_VIOLATIONS)


def _key_counts(spec: TableSpec, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per combination of foreign keys, marked where a parent has the key.

    ``_rows`` counts rows, ``_nulls`` their NULLs in required columns other than
    the keys, and ``_parent_<i>`` is NULL where the i-th key has no parent row.
    """
    keys = [fk.column for fk in spec.foreign_keys]
    nulls = [F.count_if(F.col(c).isNull()) for c in spec.not_null_columns if c not in keys]
    counts = (
        tables[spec.name]
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"), sum(nulls, F.lit(0).cast("bigint")).alias("_nulls"))
    )
    for i, fk in enumerate(spec.foreign_keys):
        parents = tables[fk.parent].select(F.col(fk.parent_column).alias(fk.column)).distinct()
        counts = counts.join(parents.withColumn(f"_parent_{i}", F.lit(True)), fk.column, "left")
    return counts


def _rows_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("_rows"))), F.lit(0)).cast("bigint")


def _orphans(spec: TableSpec) -> list[Column]:
    return [
        _rows_where(F.col(fk.column).isNotNull() & F.col(f"_parent_{i}").isNull())
        for i, fk in enumerate(spec.foreign_keys)
    ]


def foreign_key_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orphans of every declared foreign key, one pass per child table."""
    parts = []
    for spec in WAREHOUSE_SCHEMA:
        if not spec.foreign_keys:
            continue
        summary = _key_counts(spec, tables).agg(*[o.alias(f"_o{i}") for i, o in enumerate(_orphans(spec))])
        rows = [
            F.struct(
                F.lit(f"{spec.name}.{fk.column}").alias("child"),
                F.lit(f"{fk.parent}.{fk.parent_column}").alias("parent"),
                F.col(f"_o{i}").alias("orphans"),
            )
            for i, fk in enumerate(spec.foreign_keys)
        ]
        parts.append(summary.select(F.inline(F.array(*rows))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def not_null_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [check_not_null(tables[s.name], s.not_null_columns, s.name) for s in WAREHOUSE_SCHEMA]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_summary(name: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, row_count and violations (failing rows, once per failed check)."""
    spec = SPECS_BY_NAME[name]
    keys = [fk.column for fk in spec.foreign_keys]
    null_keys = [_rows_where(F.col(c).isNull()) for c in spec.not_null_columns if c in keys]
    failed = sum([*null_keys, *_orphans(spec)], F.coalesce(F.sum("_nulls"), F.lit(0)))
    summary = _key_counts(spec, tables).agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("row_count"), failed.alias("violations")
    )
    if spec.primary_key:
        dup_rows = check_primary_key(tables[name], spec.primary_key, name).select(
            F.lit(0).cast("bigint").alias("row_count"), F.col("n_rows").alias("violations")
        )
        summary = summary.unionByName(dup_rows).agg(
            F.sum("row_count").alias("row_count"), F.sum("violations").alias("violations")
        )
    return summary.select(
        F.lit(name).alias("table_name"),
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("violations").cast("bigint").alias("violations"),
    )


def violation_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [table_summary(s.name, tables) for s in WAREHOUSE_SCHEMA]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
