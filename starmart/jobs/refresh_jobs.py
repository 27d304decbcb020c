"""Refreshes of the published warehouse from what was delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.build import build_warehouse_quarantined, published_totals
from starmart.plans.incremental import IncrementalRefresh
from starmart.plans.loads import load_delivery
from starmart.store import TableStore


def build_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load six delivered CSV inputs (<table>.csv in the folder) and publish the nine tables."""
    store = TableStore(spark)
    return build_warehouse_quarantined(load_delivery(spark, folder, store), store).report


def csv_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the nine tables from six delivered CSV inputs and total what was published."""
    store = TableStore(spark)
    build_warehouse_quarantined(load_delivery(spark, folder, store), store)
    return published_totals(store)


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Take up files delivered since the last refresh and publish the nine tables anew."""
    store = TableStore(spark)
    return IncrementalRefresh(spark, folder, store.path("refresh")).run(store).report
