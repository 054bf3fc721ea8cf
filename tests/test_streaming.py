import datetime as dt

from pyspark.sql import functions as F

from refinery.operators import history, layers
from refinery.schema import LANDING_SCHEMA
from refinery.streaming import landing as streams

from tests.test_layers import listing

T0 = dt.datetime(2025, 1, 1, 6)


def land(spark, folder, rows):
    spark.createDataFrame(rows, LANDING_SCHEMA).write.mode("append").partitionBy("run_id").parquet(folder)


def row(id_, run, name="x", updated_h=None, **kw):
    return listing(id=id_, name=name, brewery_type="micro", state="oh", run_id=run,
                   landed_at=T0 + dt.timedelta(days=run),
                   updated_at=None if updated_h is None else T0 + dt.timedelta(hours=updated_h), **kw)


WAVE_1 = [row("a", 1, updated_h=5), row("a", 1, updated_h=5), row(None, 1), row("b", 1, longitude=-0.0)]
WAVE_2 = [row("a", 2, name="old", updated_h=1), row("b", 2, longitude=0.0), row(None, 2), row("c", 3, updated_h=2)]


def run_waves(spark, scratch, start):
    paths = streams.StreamPaths(scratch)
    source = scratch + "/landing"
    for wave in (WAVE_1, WAVE_2):
        land(spark, source, wave)
        streams.await_all(start(spark, source, paths))
    # A restart with no new files changes nothing.
    streams.await_all(start(spark, source, paths))
    assert not spark.streams.active
    return paths


def batch_landing(spark):
    return spark.createDataFrame(WAVE_1 + WAVE_2, LANDING_SCHEMA)


def test_stream_bronze_and_quarantine(spark, scratch):
    paths = run_waves(spark, scratch, streams.start_bronze)
    bronze = streams.read_bronze(spark, paths)
    assert bronze.count() == layers.bronze_rows(batch_landing(spark)).count() == 4
    assert streams.read_quarantine(spark, paths).count() == 2


def test_stream_gold(spark, scratch):
    paths = run_waves(spark, scratch, streams.start_gold)
    got = {(r["state"], r["brewery_type"]): r["count"] for r in streams.read_gold(spark, paths).collect()}
    assert got == {("OH", "micro"): 4}


def test_stream_reconciliation(spark, scratch):
    paths = run_waves(spark, scratch, streams.start_reconciliation)
    got = sorted(tuple(r) for r in streams.read_reconciliation(spark, paths).collect())
    expected = sorted(tuple(r) for r in history.run_reconciliation(batch_landing(spark)).collect())
    assert got == expected and len(got) == 3


def test_stream_current_listing(spark, scratch):
    paths = run_waves(spark, scratch, streams.start_current_listing)
    got = {r["id"]: r["name"] for r in streams.read_current_listing(spark, paths).collect()}
    assert got == {"a": "x", "b": "x", "c": "x"}
    expected = history.current_versions(batch_landing(spark)).select(*history.CURRENT_COLUMNS)
    assert sorted(map(tuple, streams.read_current_listing(spark, paths).collect()), key=str) == sorted(
        map(tuple, expected.collect()), key=str
    )
    assert streams.read_current_listing(spark, paths).where(F.col("id") == "a").first()["updated_at"] == T0 + dt.timedelta(hours=5)


def test_capped_batches_give_the_same_gold(spark, scratch):
    paths = streams.StreamPaths(scratch)
    source = scratch + "/landing"
    land(spark, source, WAVE_1 + WAVE_2)
    streams.await_all(streams.start_gold(spark, source, paths, max_files_per_trigger=1))
    assert len(streams.snapshots.published_versions(spark, paths.gold)) > 1
    got = {(r["state"], r["brewery_type"]): r["count"] for r in streams.read_gold(spark, paths).collect()}
    assert got == {("OH", "micro"): 4}


def test_reconciliation_is_exact_when_runs_split_over_batches(spark, scratch):
    paths = streams.StreamPaths(scratch)
    source = scratch + "/landing"
    land(spark, source, WAVE_1)
    land(spark, source, WAVE_1 + WAVE_2)
    streams.await_all(streams.start_reconciliation(spark, source, paths, max_files_per_trigger=1))
    got = sorted(tuple(r) for r in streams.read_reconciliation(spark, paths).collect())
    both = spark.createDataFrame(WAVE_1 + WAVE_1 + WAVE_2, LANDING_SCHEMA)
    expected = sorted(tuple(r) for r in history.run_reconciliation(both).collect())
    assert got == expected
