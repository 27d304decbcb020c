"""Delivery bookkeeping and raw-data quality over the landing tables.

Landing rows carry their delivered file and load time.  These plans summarise
deliveries, find revisions and late data, profile and quarantine raw rows.
Everything is aggregation or narrow per-row work; a file or area holding a
large share of the rows is collapsed by partial aggregation before any
shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.foods import DIET_MEASURES, DIET_TABLE, INDEX_TABLE, MALNUTRITION_SOURCES
from starmart.functions.names import normalized_name, strip_white_space
from starmart.sources.landing import LINEAGE_COLUMNS, measure_column


def _stack(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def delivery_manifest(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per delivered file: rows, repeated rows, areas, aggregates and year span."""
    parts = []
    for name, df in tables.items():
        counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_file = counted.groupBy("source_file", "loaded_at").agg(
            F.sum("_n").alias("rows"),
            F.count(F.lit(1)).alias("_distinct"),
            F.count_distinct("Code").alias("areas"),
            F.count_distinct(F.when(F.col("Code").isNull(), F.col("Entity"))).alias("aggregates"),
            F.min("Year").alias("min_year"),
            F.max("Year").alias("max_year"),
        )
        parts.append(
            per_file.select(
                F.lit(name).alias("table_name"),
                "source_file",
                "loaded_at",
                F.col("rows").cast("bigint"),
                (F.col("rows") - F.col("_distinct")).cast("bigint").alias("repeated_rows"),
                "areas",
                "aggregates",
                "min_year",
                "max_year",
            )
        )
    return _stack(parts)


def _value_set(values: Column) -> Column:
    """Distinct values ascending, with one NULL first when any value is NULL."""
    present = F.array_sort(F.collect_set(values))
    has_null = F.max(values.isNull().cast("int")) == 1
    return F.when(has_null, F.concat(F.array(F.lit(None).cast("double")), present)).otherwise(present)


def delivery_revisions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Loads whose value set for an (entity, code, year) differs from the previous load's."""
    parts = []
    for name, df in tables.items():
        measure = measure_column(name)
        per_load = df.groupBy("Entity", "Code", "Year", "loaded_at").agg(_value_set(F.col(measure)).alias("values"))
        w = Window.partitionBy("Entity", "Code", "Year").orderBy("loaded_at")
        with_prev = per_load.withColumn("previous_loaded_at", F.lag("loaded_at").over(w)).withColumn(
            "previous_values", F.lag("values").over(w)
        )
        changed = with_prev.where(
            F.col("previous_loaded_at").isNotNull() & ~F.col("values").eqNullSafe(F.col("previous_values"))
        )
        parts.append(
            changed.select(
                F.lit(name).alias("table_name"),
                F.col("Entity").alias("country_name"),
                F.col("Code").alias("country_id"),
                F.col("Year").alias("year"),
                "loaded_at",
                "previous_loaded_at",
                "values",
                "previous_values",
            )
        )
    return _stack(parts)


def publication_lag(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Whole days from the end of each data year to the load, per table and year."""
    day_us = 86_400_000_000
    parts = []
    for name, df in tables.items():
        year_end_us = F.unix_date(F.make_date(F.col("Year") + 1, F.lit(1), F.lit(1))).cast("bigint") * day_us
        lag_days = F.floor((F.unix_micros(F.col("loaded_at")) - year_end_us) / F.lit(day_us))
        parts.append(
            df.select(F.lit(name).alias("table_name"), F.col("Year").alias("year"), lag_days.alias("lag"))
        )
    return (
        _stack(parts)
        .groupBy("table_name", "year")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("lag").cast("int").alias("min_lag_days"),
            F.max("lag").cast("int").alias("max_lag_days"),
            F.avg("lag").alias("avg_lag_days"),
        )
    )


def country_name_history(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (code, name): first and last load, rows and the tables it occurs in."""
    stacked = _stack(
        [
            df.where(F.col("Code").isNotNull()).select(
                F.lit(name).alias("table_name"), "Code", "Entity", "loaded_at"
            )
            for name, df in tables.items()
        ]
    )
    return stacked.groupBy(F.col("Code").alias("country_id"), F.col("Entity").alias("country_name")).agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("table_name")).alias("tables"),
    )


def exact_duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in tables.items():
        plain = [c for c in df.columns if c not in LINEAGE_COLUMNS]
        full = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        without = df.select(*plain).distinct().agg(F.count(F.lit(1)).alias("distinct_without_lineage"))
        parts.append(
            full.select(F.lit(name).alias("table_name"), "rows", "distinct_rows", F.lit(1).alias("_k"))
            .join(without.withColumn("_k", F.lit(1)), "_k")
            .select(
                "table_name",
                F.col("rows").cast("bigint"),
                F.col("distinct_rows").cast("bigint"),
                (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
                F.col("distinct_without_lineage").cast("bigint"),
            )
        )
    return _stack(parts)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every column.

    Per table, one aggregate counts rows and non-NULL values of every column,
    and the distinct counts come from one stacked (position, value) table:
    values are compared as text (doubles first normalised so that -0.0
    equals 0.0), de-duplicated map-side, then counted per position.  This is
    a single shuffle however many columns the table has.  Expressions are
    given as SQL text, one call per step whatever the column count.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        counts = df.selectExpr("count(1) AS _rows", *[f"count({_quoted(c)}) AS _nn{i}" for i, c in enumerate(cols)])
        nn = counts.selectExpr(
            "_rows",
            "inline(array(" + ", ".join(f"struct({i + 1} AS position, _nn{i} AS nn)" for i in range(len(cols))) + "))",
        )

        def as_text(c: str) -> str:
            if df.schema[c].dataType.simpleString() in ("double", "float"):
                return f"CAST({_quoted(c)} + 0.0D AS STRING)"
            return f"CAST({_quoted(c)} AS STRING)"

        stacked = df.selectExpr(
            "inline(array(" + ", ".join(f"struct({i + 1} AS position, {as_text(c)} AS v)" for i, c in enumerate(cols)) + "))"
        )
        distinct = (
            stacked.where(F.col("v").isNotNull())
            .distinct()
            .groupBy("position")
            .agg(F.count(F.lit(1)).alias("distinct_values"))
        )
        meta = df.sparkSession.createDataFrame(
            [(i + 1, c, df.schema[c].dataType.simpleString()) for i, c in enumerate(cols)],
            "position int, column_name string, data_type string",
        )
        parts.append(
            meta.join(nn, "position")
            .join(distinct, "position", "left")
            .select(
                F.lit(name).alias("table_name"),
                F.col("position").cast("int"),
                "column_name",
                "data_type",
                F.col("_rows").cast("bigint").alias("rows"),
                (F.col("_rows") - F.col("nn")).cast("bigint").alias("nulls"),
                F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
            )
        )
    return _stack(parts)


def raw_quality_quarantine(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (raw row, broken value rule); rows breaking no rule are not listed."""
    parts = []
    for name, df in tables.items():
        rules = [
            ("blank_entity", strip_white_space(F.col("Entity")) == F.lit("")),
            ("empty_code", F.col("Code") == F.lit("")),
        ]
        if name == DIET_TABLE:
            negative = " OR ".join(f"coalesce({m.landing_column} < 0, false)" for m in DIET_MEASURES)
            rules.append(("negative_kcal", F.expr(negative)))
        else:
            value = F.col(measure_column(name))
            bad_range = (value < 0) | (value > 100)
            if name == INDEX_TABLE:
                rules.append(("score_out_of_range", bad_range))
            else:
                rules.append(("prevalence_out_of_range", bad_range))
            rules.append(("null_measure", value.isNull()))
        reasons = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)) for reason, cond in rules])
        parts.append(
            df.select(
                F.lit(name).alias("table_name"),
                "source_file",
                "loaded_at",
                F.col("Entity").alias("entity"),
                F.col("Code").alias("code"),
                F.col("Year").alias("year"),
                F.explode(F.array_compact(reasons)).alias("reason"),
            )
        )
    return _stack(parts)


def entity_name_variants(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Names equal after NFC, case folding and white-space cleanup but stored differently.

    Only distinct (name, code) pairs reach the Python normaliser.
    """
    pairs = _stack([df.select("Entity", "Code") for df in tables.values()]).distinct()
    names = pairs.select("Entity").distinct().withColumn("normalized_name", normalized_name(F.col("Entity")))
    joined = pairs.join(names, "Entity")
    grouped = joined.groupBy("normalized_name").agg(
        F.array_sort(F.collect_set("Entity")).alias("variants"),
        F.array_sort(F.collect_set("Code")).alias("codes"),
    )
    return grouped.select(
        "normalized_name", "variants", F.size("variants").alias("n_variants"), "codes"
    ).where(F.col("n_variants") >= 2)


def entity_row_skew(diet: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` entities by row count and their share of all rows."""
    counts = diet.groupBy(F.col("Entity").alias("entity")).agg(F.count(F.lit(1)).alias("rows"))
    total = diet.agg(F.count(F.lit(1)).alias("_total")).withColumn("_k", F.lit(1))
    leaders = counts.orderBy(F.col("rows").desc(), F.col("entity").asc()).limit(top)
    ranked = leaders.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("entity").asc())).cast("int")
    )
    return ranked.withColumn("_k", F.lit(1)).join(total, "_k").select(
        "rank", "entity", "rows", (F.col("rows") / F.col("_total")).alias("share")
    )


def approx_distinct_areas(tables: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct codes per table and year (relative error ``rsd``)."""
    return _stack(
        [
            df.groupBy(F.col("Year").alias("year"))
            .agg(F.approx_count_distinct("Code", rsd).alias("areas"))
            .select(F.lit(name).alias("table_name"), "year", F.col("areas").cast("bigint"))
            for name, df in tables.items()
        ]
    )


def prevalence_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The three prevalence landing tables under their malnutrition type."""
    return {kind: tables[table] for kind, (table, _, _) in MALNUTRITION_SOURCES.items() if table in tables}
