"""What operators share: tables that several steps read, and columns that only pass through."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.session import scratch_folder


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared scratch folder and return it as read back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def carried(columns: Sequence[str], within: str = "") -> list[Column]:
    """Columns (``within`` a struct) that an operator hands on unread, as the struct ``row``, so that no name can clash.

    The column ``text`` travels beside the struct, not in it too.
    """
    field = lambda c: F.lit(None).cast("string") if c == "text" else F.col(f"{within}`{c}`")
    return [F.struct(*(field(c).alias(c) for c in columns)).alias("row")] if columns else []


def with_carried(ddl: str, given: DataFrame) -> StructType:
    """The schema in ``ddl``, and ``row`` if ``given`` has it."""
    schema = StructType.fromDDL(ddl)
    return schema.add("row", given.schema["row"].dataType) if "row" in given.columns else schema


def carried_from(part: pa.RecordBatch) -> dict[str, pa.Array]:
    """The struct ``row``, if ``part`` has it, with its text."""
    if "row" not in part.schema.names:
        return {}
    row = part["row"]
    names = [row.type.field(k).name for k in range(row.type.num_fields)]
    return {"row": pa.StructArray.from_arrays([part["text"] if n == "text" else c for n, c in zip(names, row.flatten())], names)}
