"""Dimension operators: member extraction, dense surrogate keys, key resolution.

Dense ids 1..N in natural-key order need a global order.  Members of a fixed
list (foods, indicator types) are numbered by one ``row_number`` task.  All
others are numbered without a single-task window: they are range-partitioned and
sorted, each partition numbers its rows locally, and a per-partition offset
table (one row per partition) is added.  The ranged members are checkpointed
to the shared checkpoint folder first so that partition bounds stay fixed
between the counting job and the numbering job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_root

# Bits below the partition index in monotonically_increasing_id().
_ROW_BITS = 33


def distinct_members(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct tuples of ``columns``; a code with two names gives two rows."""
    return df.select(*columns).distinct()


def surrogate_keys(
    members: DataFrame,
    natural_key: str | Sequence[str],
    id_name: str,
    id_type: str = "int",
    fixed_list: bool = False,
) -> DataFrame:
    """Number distinct ``members`` 1..N in ascending natural-key order.

    Strings order by UTF-8 bytes.  The ids depend only on the member set, never
    on partitioning or row order.  ``fixed_list`` says that the members come from
    a list in the code, such as that of the foods, and cannot grow with the data.
    """
    keys = [natural_key] if isinstance(natural_key, str) else list(natural_key)
    others = [c for c in members.columns if c not in keys]
    if fixed_list:
        numbered = members.withColumn(
            id_name, F.row_number().over(Window.orderBy(*[F.col(k).asc() for k in keys]))
        )
    else:
        numbered = _distributed_dense_ids(members, keys, id_name)
    return numbered.select(F.col(id_name).cast(id_type).alias(id_name), *keys, *others)


def _distributed_dense_ids(members: DataFrame, keys: list[str], id_name: str) -> DataFrame:
    spark = members.sparkSession
    checkpoint_root(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (
        members.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    split = ranged.withColumn("_part", F.shiftright("_mid", _ROW_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )
    sizes = split.groupBy("_part").agg((F.max("_pos") + 1).alias("_size"))
    # One row per partition: small by construction, so a single-task running sum is fine.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna({"_offset": 0})
    return split.join(F.broadcast(offsets), "_part").select(
        *members.columns, (F.col("_offset") + F.col("_pos") + 1).alias(id_name)
    )


def extend_dimension(dim: DataFrame, source: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Existing members plus distinct ``columns`` tuples of ``source`` whose key is unseen.

    The key comparison is exact and a NULL key never enters (``NOT IN``
    semantics over a dimension whose key is never NULL).  Existing rows are
    kept as they are.
    """
    new = (
        source.where(F.col(key).isNotNull())
        .select(*columns)
        .join(dim.select(key).distinct(), key, "left_anti")
        .distinct()
    )
    return dim.select(*columns).unionByName(new)
