"""Incremental refresh: take up newly delivered files in batches, then rebuild.

Delivered files are taken up in load-time order, a fixed number of files per
batch.  All batches of a run are copied together, so the landing tables are
read once however many files arrived: their rows go into an accumulated raw
area (one folder per run, named by its first batch), then a processed-files log
records each file and its batch.  A run may stop after any batch; the next
run finds the files the log lacks and carries on with the next batch number.
A run repeated after a crash rewrites the same folder, so no row is applied
twice and none is lost.

The nine tables are rebuilt from the accumulated raw rows by the build that
quarantines rows breaking a constraint, so every refresh publishes.  Dimension ids follow natural-key
order, so a new member can shift ids; facts are therefore rebuilt with their
dimensions rather than appended.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.foods import ENTITY_TABLES
from starmart.operators.dimensions import surrogate_keys
from starmart.plans import warehouse as wh
from starmart.plans.build import build_warehouse_quarantined
from starmart.sources import landing
from starmart.store import TableStore, path_missing

LOG_SCHEMA = "table_name string, source_file string, loaded_at timestamp, batch long"


@dataclass
class RefreshResult:
    batches_applied: int
    pending_files: int
    report: DataFrame | None


class IncrementalRefresh:
    def __init__(self, spark: SparkSession, landing_dir: str, root: str, batch_files: int = 8):
        self.spark = spark
        self.landing_dir = landing_dir
        self.root = root.rstrip("/")
        self.batch_files = batch_files

    @property
    def log_path(self) -> str:
        return f"{self.root}/processed_files"

    def raw_path(self, table: str) -> str:
        return f"{self.root}/raw/{table}"

    def processed(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException as error:
            if not path_missing(error):
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def delivered_files(self) -> DataFrame:
        parts = [
            landing.read_landing(self.spark, self.landing_dir, t)
            .select(F.lit(t).alias("table_name"), "source_file", "loaded_at")
            .distinct()
            for t in ENTITY_TABLES
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def pending(self) -> DataFrame:
        """Files not yet taken up, numbered from 1 in load-time order."""
        todo = self.delivered_files().join(
            self.processed().select("table_name", "source_file", "loaded_at"),
            ["table_name", "source_file", "loaded_at"],
            "left_anti",
        )
        # The numbers rest on a checkpoint, so they stay as they are while batches are recorded.
        return surrogate_keys(todo, ["loaded_at", "table_name", "source_file"], "number", "long")

    def _next_batch(self) -> int:
        row = self.processed().agg(F.max("batch").alias("b")).first()
        return 0 if row is None or row["b"] is None else int(row["b"]) + 1

    def apply_batch(self, files: list[tuple[str, str, object]], batch: int) -> None:
        """Take up the given (table, file, load time) as one batch."""
        taken = self.spark.createDataFrame(files, "table_name string, source_file string, loaded_at timestamp")
        self._apply(taken.withColumn("batch", F.lit(batch).cast("long")), batch)

    def _apply(self, taken: DataFrame, first: int) -> None:
        """Copy the rows of the files ``taken``, whose batches begin with ``first``, and record the files."""
        for table in ENTITY_TABLES:
            # A file may be delivered again later under the same name.
            own = taken.where(F.col("table_name") == table).select("source_file", "loaded_at")
            rows = landing.read_landing(self.spark, self.landing_dir, table)
            rows = rows.join(own, ["source_file", "loaded_at"], "left_semi")
            rows.write.mode("overwrite").parquet(f"{self.raw_path(table)}/batch={first}")
        log = taken.select("table_name", "source_file", "loaded_at", "batch")
        log.coalesce(1).write.mode("append").parquet(self.log_path)

    def take_up(self, max_batches: int | None = None) -> RefreshResult:
        """Apply the batches of pending files, the first ``max_batches`` if given."""
        pending = self.pending()
        total = pending.count()
        batches = -(-total // self.batch_files)
        if max_batches is not None:
            batches = min(batches, max_batches)
        if batches:
            first = self._next_batch()
            batch = F.floor((F.col("number") - 1) / self.batch_files) + first
            taken = pending.where(F.col("number") <= batches * self.batch_files)
            self._apply(taken.withColumn("batch", batch.cast("long")), first)
        return RefreshResult(batches, max(0, total - batches * self.batch_files), None)

    def accumulated_inputs(self) -> wh.RawInputs:
        def raw(table: str) -> DataFrame:
            schema = StructType(list(landing.LANDING_SCHEMAS[table].fields)).add("batch", "long")
            return self.spark.read.schema(schema).parquet(self.raw_path(table)).drop("batch")

        diet = raw("dietary_composition")
        index = raw("global_hunger_index")
        renamed = {
            "diet": landing.project_rename(diet, landing.diet_renames()),
            "index": landing.project_rename(
                index, {**landing.ENTITY_COLUMNS, landing.INDEX_MEASURE: "ghi_score"}
            ),
        }
        prevalence = {}
        for kind, (table, measure, _) in landing.MALNUTRITION_SOURCES.items():
            prevalence[kind] = landing.project_rename(raw(table), {**landing.ENTITY_COLUMNS, measure: "prevalence"})
        return wh.RawInputs(
            diet=renamed["diet"],
            nutrients=landing.raw_nutrients(self.spark, self.landing_dir),
            index=renamed["index"],
            underweight=prevalence["underweight"],
            wasting=prevalence["wasting"],
            stunting=prevalence["stunting"],
        )

    def rebuild(self, store: TableStore) -> DataFrame:
        """Publish the nine tables from all taken-up rows, with the rows held back; report per table."""
        return build_warehouse_quarantined(self.accumulated_inputs(), store).report

    def run(self, store: TableStore, max_batches: int | None = None) -> RefreshResult:
        result = self.take_up(max_batches)
        if result.pending_files:
            return result
        return RefreshResult(result.batches_applied, 0, self.rebuild(store))
