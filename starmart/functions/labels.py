"""Column expressions that clean labels.  All are built-in Spark expressions,
so they run inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.foods import NUTRIENT_NAME_OVERRIDES


def recode_labels(column: Column, overrides: Mapping[str, str], fallback: Column) -> Column:
    """Exact, case-sensitive overrides first; every other value takes ``fallback``."""
    expr = None
    for old, new in overrides.items():
        cond = column == F.lit(old)
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    return fallback if expr is None else expr.otherwise(fallback)


def replace_tokens(column: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    """Replace every occurrence of each literal token, in the given order."""
    for old, new in replacements:
        column = F.replace(column, F.lit(old), F.lit(new))
    return column


def trim_labels(column: Column) -> Column:
    """Strip leading and trailing space characters only; tabs and inner spaces stay."""
    return F.btrim(column, F.lit(" "))


def clean_food_name(column: Column, overrides: Mapping[str, str] | None = None) -> Column:
    """Rewrite a nutrient food name into its diet food label.

    Overridden names map directly.  Any other name has underscores turned into
    spaces, the substring ``generic`` removed and surrounding spaces trimmed;
    case is left alone.
    """
    general = trim_labels(replace_tokens(column, [("_", " "), ("generic", "")]))
    return recode_labels(column, NUTRIENT_NAME_OVERRIDES if overrides is None else overrides, general)
