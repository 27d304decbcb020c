"""Streams run as scheduled jobs: each run takes up the files that arrived since the last one, then stops.

A stream keeps its progress and its table under ``<warehouse>/starmart/streams``,
so one warehouse folder follows one landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.foods import ENTITY_TABLES, MALNUTRITION_SOURCES
from starmart.store import TableStore
from starmart.streaming import deliveries as st

# Bounds what one micro-batch holds after a long pause.
FILES_PER_BATCH = 1000


def _arriving(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return st.read_deliveries(spark, f"{folder}/{table}.parquet", table, FILES_PER_BATCH)


def follow_diet_long(spark: SparkSession, folder: str) -> DataFrame:
    """Append newly arrived diet rows, one per food, to the long calorie table and return the table."""
    own = TableStore(spark, TableStore(spark).path("streams/diet_long"))
    source = f"{folder}/dietary_composition.parquet"
    st.run_available(st.start_diet_long_stream(spark, source, own.path("table"), own.path("progress"), FILES_PER_BATCH))
    return own.read("table")


def follow_diet_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Merge newly arrived diet rows into the latest row per area and year and return the snapshot."""
    own = TableStore(spark, TableStore(spark).path("streams/diet_snapshot"))
    snapshot = st.VersionedSnapshot(spark, own.path("table"), ["country_name", "country_id", "year"])
    rows = st.diet_upsert_rows(_arriving(spark, folder, "dietary_composition"))
    st.run_available(st.start_upsert_stream(rows, snapshot, own.path("progress")))
    return snapshot.read()


def follow_prevalence_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Merge newly arrived rates of all three indicators into the latest value per area and year and return the snapshot."""
    own = TableStore(spark, TableStore(spark).path("streams/prevalence_snapshot"))
    snapshot = st.VersionedSnapshot(spark, own.path("table"), ["malnutrition_type", "country_name", "country_id", "year"])
    streams = {kind: _arriving(spark, folder, table) for kind, (table, _, _) in MALNUTRITION_SOURCES.items()}
    st.run_available(st.start_upsert_stream(st.prevalence_upsert_rows(streams), snapshot, own.path("progress")))
    return snapshot.read()


def follow_daily_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Count newly arrived rows and files per table and day of loading and return all counts."""
    own = TableStore(spark, TableStore(spark).path("streams/daily_counts"))
    streams = {table: _arriving(spark, folder, table) for table in ENTITY_TABLES}
    st.run_available(st.start_loads_per_day_stream(streams, own.path("table"), own.path("progress")))
    return st.loads_per_day(own.read("table"))
