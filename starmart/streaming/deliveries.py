"""Structured Streaming jobs over delivered landing files.

Each job reads a folder of delivered Parquet files as a stream, keeps its
progress in a checkpoint folder, and can be stopped and started again at any
point: the file source records which files each micro-batch took, and every
sink below is exactly-once on replay (an append-only file sink, or versioned
writes keyed by the micro-batch id).

``run_available`` processes whatever files are present and stops (the
``availableNow`` trigger), which is how a scheduled job consumes deliveries
that arrived since its last run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.foods import RETAINED_FOODS
from starmart.operators.reshape import filter_min_year, project_rename
from starmart.operators.snapshot import latest_per_key
from starmart.plans import warehouse as wh
from starmart.sources.landing import LANDING_SCHEMAS, LINEAGE_COLUMNS, diet_renames
from starmart.store import path_missing

LINEAGE = tuple(LINEAGE_COLUMNS)


def read_deliveries(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A landing table's delivered files as a stream, under the table's declared schema."""
    reader = spark.readStream.schema(LANDING_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_available(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait until an availableNow query has processed every file present at its start."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


# ------------------------------------------------------------ long calories


def diet_long_rows(diet_landing: DataFrame) -> DataFrame:
    """Long diet rows (2000 on, one per non-NULL food value) with their lineage."""
    raw = project_rename(diet_landing, diet_renames(lineage=True))
    kept = filter_min_year(raw, "year", wh.FIRST_YEAR).select(*wh.ENTITY, *RETAINED_FOODS, *LINEAGE)
    return wh.dietary_long(kept, extra=LINEAGE)


def start_diet_long_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Append long diet rows to the Parquet folder ``sink``, exactly once across restarts."""
    # A row becomes one per food: even a batch of one large file is spread over all cores before that.
    arrived = read_deliveries(spark, source, "dietary_composition", files_per_batch)
    rows = diet_long_rows(arrived.repartition(spark.sparkContext.defaultParallelism))
    return (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# ------------------------------------------------------------ keyed upserts


class VersionedSnapshot:
    """A keyed snapshot table kept current by micro-batches.

    Batch ``n`` writes only its own latest rows, to ``<path>/batch_<n>``.  Every
    ``compact_every`` batches are merged into one folder ``<path>/version_<n>``,
    as many of those into a greater one, and so on, so a row is written again
    only as often as there are levels.  ``<path>/_commits`` then records the
    batch.  A reader merges the few folders that hold all batches, under the
    latest-delivery rule, so replaying a batch after a failure changes nothing
    and a late delivery never replaces a row with a greater load time.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], compact_every: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.compact_every = compact_every

    @property
    def commits(self) -> str:
        return f"{self.path}/_commits"

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch_{batch_id:012d}"

    def _version_path(self, batch_id: int) -> str:
        return f"{self.path}/version_{batch_id:012d}"

    def _span(self, batch_id: int) -> int:
        """How many batches, up to ``batch_id``, are merged when it is written."""
        done, span = batch_id + 1, 1
        if self.compact_every == 1:
            return done
        while done % (span * self.compact_every) == 0:
            span *= self.compact_every
        return span

    def _folders(self, first: int, last: int) -> list[str]:
        """The folders that hold the batches ``first`` to ``last``, which are numbered without gaps."""
        folders = []
        while last >= first:
            span = self._span(last)
            folders.append(self._version_path(last) if span > 1 else self._batch_path(last))
            last -= span
        return folders

    def _last_batch(self) -> int | None:
        try:
            log = self.spark.read.schema("batch_id long").parquet(self.commits)
        except AnalysisException as error:
            if not path_missing(error):
                raise
            return None
        return log.agg(F.max("batch_id")).first()[0]

    def _merged(self, folders: list[str]) -> DataFrame:
        return latest_per_key(self.spark.read.parquet(*folders), self.keys)

    def read(self) -> DataFrame | None:
        """The current state; None before the first batch."""
        last = self._last_batch()
        return None if last is None else self._merged(self._folders(0, last))

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        latest_per_key(batch, self.keys).write.mode("overwrite").parquet(self._batch_path(batch_id))
        span = self._span(batch_id)
        if span > 1:
            before = self._folders(batch_id - span + 1, batch_id - 1)
            state = self._merged([*before, self._batch_path(batch_id)])
            state.write.mode("overwrite").parquet(self._version_path(batch_id))
        entry = self.spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"))
        entry.write.mode("append").parquet(self.commits)


def start_upsert_stream(
    rows: DataFrame, snapshot: VersionedSnapshot, checkpoint: str
) -> StreamingQuery:
    """Merge each micro-batch of ``rows`` into ``snapshot``."""
    return (
        rows.writeStream.foreachBatch(lambda df, batch_id: snapshot.merge(df, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def diet_upsert_rows(diet_landing: DataFrame) -> DataFrame:
    return project_rename(diet_landing, diet_renames(lineage=True))


def prevalence_upsert_rows(streams: dict[str, DataFrame]) -> DataFrame:
    """The prevalence streams tagged by malnutrition type, in snapshot columns."""
    from starmart.foods import MALNUTRITION_SOURCES

    parts = [
        df.select(
            F.lit(kind).alias("malnutrition_type"),
            F.col("Entity").alias("country_name"),
            F.col("Code").alias("country_id"),
            F.col("Year").alias("year"),
            F.col(MALNUTRITION_SOURCES[kind][1]).alias("prevalence"),
            *LINEAGE,
        )
        for kind, df in streams.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------- daily load counts


def start_loads_per_day_stream(
    streams: dict[str, DataFrame], output: str, checkpoint: str
) -> StreamingQuery:
    """Row counts per (table, UTC day of load time, delivered file), late rows included.

    Each micro-batch counts its own rows only and writes them to
    ``<output>/batch=<n>``, so its work does not grow with what was counted
    before and a replay replaces its own counts.  ``loads_per_day`` adds them up.
    """
    parts = [
        df.select(F.lit(name).alias("table_name"), "source_file", "loaded_at") for name, df in streams.items()
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)

    def write(df: DataFrame, batch_id: int) -> None:
        counts = df.groupBy("table_name", F.window("loaded_at", "1 day").alias("w"), "source_file").agg(
            F.count(F.lit(1)).alias("rows")
        )
        # A row per delivered file and day: no more files than can be written at once.
        counts.coalesce(df.sparkSession.sparkContext.defaultParallelism).select(
            "table_name",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "source_file",
            "rows",
        ).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    return (
        stacked.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def loads_per_day(per_batch: DataFrame) -> DataFrame:
    """Rows and distinct files per (table, day) from the daily counts of all micro-batches."""
    day = ["table_name", "window_start", "window_end"]
    per_file = per_batch.groupBy(*day, "source_file").agg(F.sum("rows").alias("rows"))
    return per_file.groupBy(*day).agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("files")
    )
