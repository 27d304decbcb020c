"""Projection, filtering and reshaping operators.

All are narrow transformations: none moves rows between partitions except
``union_distinct``, whose distinct is a two-phase hash aggregate (repeats are
collapsed map-side before the shuffle, so a heavily repeated row costs one
shuffled row per partition).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select ``mapping``'s source columns, in its order, under their new names."""
    return df.selectExpr(*[f"{_quoted(old)} AS {_quoted(new)}" for old, new in mapping.items()])


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.drop(*columns)


def filter_min_year(df: DataFrame, column: str, minimum: int) -> DataFrame:
    """Keep rows whose ``column`` is at least ``minimum``; a NULL year is dropped.

    The comparison reaches the Parquet scan as a pushed filter.
    """
    return df.where(F.col(column) >= F.lit(minimum))


def split_on_null_key(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows with a key and rows without one; together they are the input."""
    return df.where(F.col(key).isNotNull()), df.where(F.col(key).isNull())


def drop_null_measures(df: DataFrame, measure: str) -> DataFrame:
    """Remove missing observations; zeros and negative values stay."""
    return df.where(F.col(measure).isNotNull())


def tag_source(df: DataFrame, column: str, tag: str) -> DataFrame:
    return df.withColumn(column, F.lit(tag))


def conform_types(df: DataFrame, schema) -> DataFrame:
    """Cast each column of ``schema`` (bound by name) to its declared type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def zip_unnest(spark: SparkSession, columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """Unnest equally long literal lists side by side into one row per position."""
    names = list(columns)
    arrays = [F.array(*[F.lit(v) for v in columns[n]]).alias(n) for n in names]
    zipped = F.arrays_zip(*arrays)
    return spark.range(1).select(F.inline(zipped)).toDF(*names)


def unpivot_labelled(
    df: DataFrame,
    ids: Sequence[str],
    labels: Mapping[str, str],
    name_column: str,
    value_column: str,
    keep_nulls: bool = False,
) -> DataFrame:
    """Turn the ``labels`` measure columns into (label, value) rows.

    One Expand over the input, with no join or shuffle.  Each measure column is
    renamed to its label first, so the label is what lands in ``name_column``.
    Missing values are dropped unless ``keep_nulls``.  The projection is
    given as SQL text, so building the plan costs one call per step however
    many measures there are.
    """
    labelled = df.selectExpr(
        *[_quoted(c) for c in ids],
        *[f"{_quoted(column)} AS {_quoted(label)}" for column, label in labels.items()],
    )
    long = labelled.unpivot(list(ids), list(labels.values()), name_column, value_column)
    return long if keep_nulls else drop_null_measures(long, value_column)


def union_distinct(sources: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Stack tagged sources by column name and remove whole-row duplicates.

    The tag is part of the row, so equal values under two tags both stay.
    NULLs compare equal for the duplicate test.
    """
    tagged = [tag_source(df, tag_column, tag) for tag, df in sources.items()]
    stacked = tagged[0]
    for part in tagged[1:]:
        stacked = stacked.unionByName(part)
    return stacked.distinct()
