"""Bucketed tables: only the buckets that new rows fall into are read or written."""

import glob
import os

import pytest

from refinery.sources import buckets
from refinery.streaming import landing as streams

from tests.test_streaming import WAVE_1, WAVE_2, land

SCHEMA = "id string, n double"


def rows(spark, *values):
    return spark.createDataFrame(values, SCHEMA)


def damage(files):
    for path in files:
        with open(path, "wb") as f:
            f.write(b"made-up bytes that are no Parquet file")


def stored_files(root):
    return set(glob.glob(f"{root}/**/*.parquet", recursive=True))


def bucket_folder(path):
    return os.path.basename(os.path.dirname(path))


def newest(stored, new):
    """Keeps the greatest number of each id."""
    return stored.unionByName(new).groupBy("id").agg({"n": "max"}).withColumnRenamed("max(n)", "n")


def test_new_rows_read_only_their_own_buckets(spark, scratch):
    root, schema = scratch + "/t", rows(spark, ("a", 0.0)).schema
    added = buckets.add_new_rows(spark, root, 0, rows(spark, *((str(i), float(i)) for i in range(100)), (None, None)))
    assert added.count() == 101
    again = buckets.add_new_rows(spark, root, 1, rows(spark, ("7", 7.0), ("new", 0.0), (None, None)))
    assert [tuple(r) for r in again.collect()] == [("new", 0.0)]
    # A version that is written again does not count its own earlier rows as held.
    assert buckets.add_new_rows(spark, root, 1, rows(spark, ("new", -0.0))).count() == 1
    assert buckets.read_rows(spark, root, schema).count() == 102
    one = buckets.add_new_rows(spark, root, 2, rows(spark, ("7", 8.0)))
    home = bucket_folder(next(iter(stored_files(root + "/v=000000002"))))
    assert one.count() == 1
    damage(path for path in stored_files(root) if bucket_folder(path) != home)
    assert buckets.add_new_rows(spark, root, 3, rows(spark, ("7", 8.0))).count() == 0
    with pytest.raises(Exception):
        buckets.read_rows(spark, root, schema).collect()


def test_a_merge_rewrites_one_bucket_for_one_key(spark, scratch):
    root, schema = scratch + "/t", rows(spark, ("a", 0.0)).schema
    merge = lambda version, *values: buckets.merge_rows(spark, root, version, rows(spark, *values), "id", newest, schema)
    read = lambda: dict(map(tuple, buckets.read_merged(spark, root, schema).collect()))
    merge(0)
    assert read() == {}
    merge(1, *((str(i), 1.0) for i in range(100)), (None, 5.0))
    before = stored_files(root + "/data")
    merge(2, ("7", 2.0))
    written = stored_files(root + "/data") - before
    assert len({bucket_folder(path) for path in written}) == 1
    assert read() == {str(i): 2.0 if i == 7 else 1.0 for i in range(100)}
    # Written again, a version starts from the one before it.
    merge(2, ("8", 3.0))
    assert read() == {str(i): 3.0 if i == 8 else 1.0 for i in range(100)}
    merge(3)
    assert len(read()) == 100


def test_streams_keep_no_state(spark, scratch):
    paths, source = streams.StreamPaths(scratch), scratch + "/landing"
    for wave in (WAVE_1, WAVE_2):
        land(spark, source, wave)
        for start in (streams.start_gold, streams.start_reconciliation, streams.start_current_listing):
            query = start(spark, source, paths)
            query.awaitTermination()
            assert query.lastProgress is None or not query.lastProgress.stateOperators


def test_gold_covers_bronze_from_before_it_was_kept(spark, scratch):
    paths, source = streams.StreamPaths(scratch), scratch + "/landing"
    land(spark, source, WAVE_1)
    streams.await_all(streams.start_bronze(spark, source, paths))
    land(spark, source, WAVE_2)
    streams.await_all(streams.start_gold(spark, source, paths))
    assert [r["count"] for r in streams.read_gold(spark, paths).collect()] == [4]
    assert streams.read_bronze(spark, paths).count() == 4
