"""Versions of a value over time: the ranges of load times in which each was current."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def versions(states: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Runs of equal ``value`` per key, from one non-null value per key and ``loaded_at``.

    A version is current from ``valid_from``, its first load time, to
    ``valid_to``, that of the next version, which is NULL for the last one
    (``is_current``).  A value that comes back later starts a new version.
    Each key's load times are sorted in one place; repeated deliveries must
    have been merged before.
    """
    in_time = Window.partitionBy(*keys).orderBy("loaded_at")
    changed = states.withColumn("_before", F.lag(value).over(in_time)).where(~F.col(value).eqNullSafe(F.col("_before")))
    ends = changed.withColumn("valid_to", F.lead("loaded_at").over(in_time))
    return ends.select(
        *keys, value, F.col("loaded_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current")
    )
