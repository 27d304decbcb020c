"""Entity-name normalisation.

Spark has no built-in Unicode normalisation, so NFC and full case folding run
in a vectorised pandas UDF.  Callers apply it to distinct names only, never
to every raw row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def normalize_name_text(name: str | None) -> str | None:
    """NFC, then full Unicode case folding, then white space trimmed and collapsed."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFC", name).casefold()
    return " ".join(folded.split())


@pandas_udf(StringType())
def _normalize_names(names: pd.Series) -> pd.Series:
    return names.map(normalize_name_text, na_action="ignore")


def normalized_name(column: Column) -> Column:
    return _normalize_names(column)


def strip_white_space(column: Column) -> Column:
    """Remove leading and trailing white space (any Unicode space separator)."""
    return F.regexp_replace(column, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
