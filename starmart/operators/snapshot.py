"""Latest-delivery snapshots: merge repeated deliveries into current state.

For each key the rows of the latest delivery win: greatest load time, then
greatest source file; exact repeats collapse.  Applying deliveries one by one
as upserts in load-time order gives the same table.

Rows are shuffled once, by key.  Only rows of rank 1 are wanted, so each task
drops those that a later delivery among its own rows replaces before it shuffles
them: a key delivered again and again costs few rows.  What is left is already
together by key, so repeats are removed where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("loaded_at", "source_file")
) -> DataFrame:
    """Rows of the latest delivery per key; NULL key values are equal to each other."""
    newest_first = Window.partitionBy(*keys).orderBy(*[F.col(o).desc() for o in order])
    latest = df.withColumn("_rank", F.rank().over(newest_first)).where(F.col("_rank") == 1).drop("_rank")
    # A delivery without a load time or a name cannot be placed in order.
    return latest.where(" AND ".join(f"`{o}` IS NOT NULL" for o in order)).distinct()
