"""Where warehouse tables live: Parquet folders under one root.

Tables are written by path rather than through a metastore so that a rerun in a
fresh session replaces them cleanly.  Reading a table back gives Spark real
file sizes, so its planner broadcasts a small dimension by its own size check
and falls back to a shuffle join when the table is large.

Tables that belong together are published as one version: all of them are
written to a folder of their own, and one small file added to a log then makes
that version the current one.  Readers see the old tables or the new ones,
never a mix, and tables read earlier stay readable.  Old versions are kept, as
are drafts that were never released.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.session import scratch_folder, warehouse_root

PUBLICATIONS_SCHEMA = "number long, version string"


def path_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


class TableStore:
    """Named Parquet tables under ``root`` (default: ``<warehouse dir>/starmart``)."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{warehouse_root(spark)}/starmart").rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(
        self,
        df: DataFrame,
        name: str,
        mode: str = "overwrite",
        partition_by: list[str] | None = None,
    ) -> DataFrame:
        """Write ``df`` as table ``name`` and return the table as read back."""
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name, schema=df.schema if not partition_by else None)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Write ``tables`` as a new version and make it the current one, all of them or none."""
        draft = self.draft()
        for name, df in tables.items():
            draft.write(df, name, mode="error")
        self.release(draft)

    def draft(self) -> "TableStore":
        """A store for the tables of a new version, which no reader sees before its release."""
        return self._version(uuid.uuid4().hex)

    def release(self, draft: "TableStore") -> None:
        """Make the tables written to ``draft`` the current version."""
        latest = self._latest_publication()
        version = draft.root.rsplit("/", 1)[-1]
        entry = self.spark.range(1).select(
            F.lit(latest[0] + 1 if latest else 0).cast("long").alias("number"), F.lit(version).alias("version")
        )
        entry.coalesce(1).write.mode("append").parquet(self.path("published/_log"))

    def published(self, name: str) -> DataFrame:
        """Table ``name`` of the current version."""
        latest = self._latest_publication()
        if latest is None:
            raise LookupError(f"nothing has been published under {self.root}")
        return self._version(latest[1]).read(name)

    def _version(self, version: str) -> "TableStore":
        return TableStore(self.spark, self.path(f"published/{version}"))

    def _latest_publication(self) -> tuple[int, str] | None:
        try:
            log = self.spark.read.schema(PUBLICATIONS_SCHEMA).parquet(self.path("published/_log"))
        except AnalysisException as error:
            if not path_missing(error):
                raise
            return None
        row = log.orderBy(F.desc("number"), F.desc("version")).first()
        return None if row is None else (row["number"], row["version"])

    def staging(self, purpose: str) -> "TableStore":
        """A store in a fresh folder under the shared checkpoint folder."""
        return TableStore(self.spark, scratch_folder(self.spark, purpose))
