"""Incremental refresh: stops, restarts and replayed batches give the full-build result."""

from __future__ import annotations

from starmart.foods import ENTITY_TABLES
from starmart.plans import build as builds
from starmart.plans import incremental
from starmart.plans import warehouse as wh
from starmart.plans.incremental import IncrementalRefresh
from starmart.store import TableStore


def test_replayed_batch_is_not_applied_twice(spark, sf0001, tmp_path):
    refresh = IncrementalRefresh(spark, sf0001, str(tmp_path / "state"), batch_files=5)
    first = refresh.take_up(max_batches=1)
    assert first.batches_applied == 1 and first.pending_files > 0
    # A run that stopped after writing batch 0 but is asked to apply it again
    # (as after a crash before its log entry) rewrites the same folder.
    replay = refresh.processed().collect()
    refresh.apply_batch([(r.table_name, r.source_file, r.loaded_at) for r in replay], 0)
    store = TableStore(spark, str(tmp_path / "wh"))
    done = refresh.run(store)
    assert done.pending_files == 0 and done.report is not None
    for table in ENTITY_TABLES:
        accumulated = spark.read.parquet(refresh.raw_path(table)).drop("batch").count()
        assert accumulated == spark.read.parquet(f"{sf0001}/{table}.parquet").count()
    refreshed = {r.table_name: r.row_count for r in done.report.collect()}
    whole = TableStore(spark, str(tmp_path / "full"))
    full = builds.build_warehouse_quarantined(wh.landing_inputs(spark, sf0001), whole)
    assert refreshed == {r.table_name: r.row_count for r in full.report.collect()}
    for table in refreshed:
        a, b = store.published(table), whole.published(table)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert refresh.pending().isEmpty()


def test_many_batches_read_the_landing_tables_once(spark, sf0001, tmp_path, monkeypatch):
    refresh = IncrementalRefresh(spark, sf0001, str(tmp_path / "state"), batch_files=1)
    read, seen = incremental.landing.read_landing, []
    monkeypatch.setattr(incremental.landing, "read_landing", lambda *a: seen.append(a[2]) or read(*a))
    assert refresh.take_up().batches_applied > 5
    # Once for the names of the files and once for their rows.
    assert sorted(seen) == sorted(2 * ENTITY_TABLES)


def test_batches_follow_load_times(spark, sf0001, tmp_path):
    refresh = IncrementalRefresh(spark, sf0001, str(tmp_path / "state"), batch_files=7)
    delivered = refresh.delivered_files().count()
    assert refresh.take_up(max_batches=0).pending_files == delivered
    first, rest = refresh.take_up(max_batches=2), refresh.take_up()
    assert (first.batches_applied, first.pending_files, rest.pending_files) == (2, delivered - 14, 0)
    log = refresh.processed().orderBy("batch", "loaded_at", "table_name", "source_file").collect()
    keys = [(r.loaded_at, r.table_name, r.source_file) for r in log]
    assert len(keys) == delivered and keys == sorted(keys)
