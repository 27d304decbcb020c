"""Streaming jobs stopped and restarted between deliveries equal their batch results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.foods import DIET_MEASURES, ENTITY_TABLES
from starmart.jobs import stream_jobs
from starmart.operators.snapshot import latest_per_key
from starmart.sources.landing import LANDING_SCHEMAS
from starmart.streaming import deliveries as st


def _diet_rows():
    t = dt.datetime
    measures = len(DIET_MEASURES)
    base = [None] * measures

    def row(name, code, year, first, file, when):
        values = list(base)
        values[1] = first
        values[24] = 100.0
        return (name, code, year, *values, file, when)

    # Invented deliveries: a revision arriving before the older file, a replayed file and an aggregate.
    return [
        [row("Alpha", "AAA", 2001, 10.0, "diet/b.csv", t(2021, 5, 1)), row("Alpha", "AAA", 1999, 1.0, "diet/b.csv", t(2021, 5, 1))],
        [row("Alpha", "AAA", 2001, 5.0, "diet/a.csv", t(2020, 5, 1)), row("Region", None, 2001, 7.0, "diet/a.csv", t(2020, 5, 1))],
        [row("Alpha", "AAA", 2001, 10.0, "diet/b.csv", t(2021, 5, 1))],
    ]


def _deliver(spark, waves, target):
    schema = LANDING_SCHEMAS["dietary_composition"]
    for rows in waves:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(target)


def test_long_stream_is_exactly_once_across_restarts(spark, tmp_path):
    waves = _diet_rows()
    src, sink, ckpt = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    for wave in waves:
        _deliver(spark, [wave], src)
        st.run_available(st.start_diet_long_stream(spark, src, sink, ckpt, files_per_batch=1))
    got = spark.read.parquet(sink)
    batch = st.diet_long_rows(spark.read.schema(LANDING_SCHEMAS["dietary_composition"]).parquet(src))
    assert sorted(map(tuple, got.select(*batch.columns).collect())) == sorted(map(tuple, batch.collect()))
    assert got.count() == 8


def test_one_large_file_is_unpivoted_by_several_tasks(spark, tmp_path):
    src, sink = str(tmp_path / "src"), tmp_path / "sink"
    _deliver(spark, [_diet_rows()[0] * 20], src)
    st.run_available(st.start_diet_long_stream(spark, src, str(sink), str(tmp_path / "ckpt"), files_per_batch=1))
    assert spark.read.parquet(str(sink)).count() == 40
    assert len(list(sink.glob("part-*.parquet"))) > 1


def test_upsert_stream_never_rolls_back(spark, tmp_path):
    waves = _diet_rows()
    src = str(tmp_path / "src")
    snapshot = st.VersionedSnapshot(spark, str(tmp_path / "snap"), ["country_name", "country_id", "year"])
    for wave in waves:
        _deliver(spark, [wave], src)
        rows = st.diet_upsert_rows(st.read_deliveries(spark, src, "dietary_composition", 1))
        st.run_available(st.start_upsert_stream(rows, snapshot, str(tmp_path / "ckpt")))
    got = snapshot.read()
    alpha = got.where((F.col("country_name") == "Alpha") & (F.col("year") == 2001)).collect()
    assert len(alpha) == 1 and alpha[0]["alcoholic_beverages"] == 10.0
    everything = st.diet_upsert_rows(spark.read.schema(LANDING_SCHEMAS["dietary_composition"]).parquet(src))
    expected = latest_per_key(everything, ["country_name", "country_id", "year"])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.select(*got.columns).collect()))


def test_loads_per_day_counts_late_files(spark, tmp_path):
    waves = _diet_rows()
    src = str(tmp_path / "src")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for wave in waves:
        _deliver(spark, [wave], src)
        streams = {"dietary_composition": st.read_deliveries(spark, src, "dietary_composition", 1)}
        st.run_available(st.start_loads_per_day_stream(streams, out, ckpt))
    got = {(str(r["window_start"]), r["rows"], r["files"]) for r in st.loads_per_day(spark.read.parquet(out)).collect()}
    assert got == {("2021-05-01 00:00:00", 3, 1), ("2020-05-01 00:00:00", 2, 1)}


def test_each_batch_of_loads_counts_only_its_own_rows(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / name) for name in ("src", "out", "ckpt"))
    for wave in _diet_rows():
        _deliver(spark, [wave], src)
        streams = {"dietary_composition": st.read_deliveries(spark, src, "dietary_composition", 1)}
        st.run_available(st.start_loads_per_day_stream(streams, out, ckpt))
    written = spark.read.parquet(out)
    assert sorted((r["batch"], r["source_file"], r["rows"]) for r in written.collect()) == [
        (0, "diet/b.csv", 2), (1, "diet/a.csv", 2), (2, "diet/b.csv", 1)
    ]


@pytest.mark.parametrize("compact_every", [1, 2, 16])
def test_replayed_snapshot_batch_gives_the_same_state(spark, tmp_path, compact_every):
    schema = LANDING_SCHEMAS["dietary_composition"]
    waves = _diet_rows()
    keys = ["country_name", "country_id", "year"]
    snapshot = st.VersionedSnapshot(spark, str(tmp_path / "snap"), keys, compact_every)
    assert snapshot.read() is None
    batches = [st.diet_upsert_rows(spark.createDataFrame(rows, schema)) for rows in waves]
    for i, batch in enumerate(batches):
        snapshot.merge(batch, i)
    before = sorted(map(tuple, snapshot.read().collect()))
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    assert before == sorted(map(tuple, latest_per_key(everything, keys).collect()))
    snapshot.merge(batches[1], 1)
    snapshot.merge(batches[2], 2)
    assert sorted(map(tuple, snapshot.read().collect())) == before


def test_snapshot_rows_are_rewritten_once_a_level(spark, tmp_path):
    # Made-up batches of one row each.
    snapshot = st.VersionedSnapshot(spark, str(tmp_path / "snap"), ["k"], compact_every=2)
    for i in range(6):
        snapshot.merge(spark.sql(f"SELECT {i} AS k, 'f' AS source_file, timestamp'2020-01-01' AS loaded_at"), i)
    assert sorted(r.k for r in snapshot.read().collect()) == list(range(6))
    versions = sorted((tmp_path / "snap").glob("version_*"))
    assert [spark.read.parquet(str(v)).count() for v in versions] == [2, 4, 2]


def test_scheduled_streams_take_up_what_arrived(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr("starmart.store.warehouse_root", lambda _: str(tmp_path / "warehouse"))
    folder = str(tmp_path / "landing")
    for table in ENTITY_TABLES:
        spark.read.parquet(f"{sf0001}/{table}.parquet").limit(50).write.parquet(f"{folder}/{table}.parquet")
    first = stream_jobs.follow_diet_long(spark, folder).count()
    assert stream_jobs.follow_diet_long(spark, folder).count() == first
    _deliver(spark, _diet_rows()[:2], f"{folder}/dietary_composition.parquet")
    assert stream_jobs.follow_diet_long(spark, folder).count() == first + 6
    names = {r.country_name for r in stream_jobs.follow_diet_snapshot(spark, folder).select("country_name").collect()}
    assert {"Alpha", "Region"} <= names
    kinds = stream_jobs.follow_prevalence_snapshot(spark, folder).select("malnutrition_type").distinct()
    assert kinds.count() == 3
    loads = stream_jobs.follow_daily_loads(spark, folder).groupBy("table_name").agg(F.sum("rows")).collect()
    assert dict(map(tuple, loads)) == {t: 50 + 4 * (t == "dietary_composition") for t in ENTITY_TABLES}
