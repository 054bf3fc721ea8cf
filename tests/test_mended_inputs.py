"""Texts and files that look odd but must not lose rows. All values are made up for the tests."""

import os
import time

from pyspark.sql import functions as F

from refinery.functions import json as J
from refinery.operators.clusters import connected_components
from refinery.plans.refresh import LayerPaths, consume_landing
from refinery.schema import LISTING_SCHEMA
from refinery.sources import files


def test_text_after_the_first_json_value_is_an_error(spark):
    texts = {'{"id":"a"}': True, ' [1, 2] ': True, "null": True, "7": True, '{"id":"a"}{"id":"b"}': False,
             '[{"id":"a"}] oops': False, "1,2": False, '1,"~end~"': False, "": False, '{"id":': False, "[1]]": False}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", J.parse("text").isNotNull().alias("ok"))
    assert {r["text"]: r["ok"] for r in rows.collect()} == texts


def test_csv_keeps_backslashes_apart_from_null(spark, scratch):
    rows = [("\\N", 1), (None, 2), ("\\\\N", 3), ("", 4), ("a\\N", 5)]
    df = spark.createDataFrame(rows, "text string, n int")
    files.write_csv(df, scratch + "/csv")
    assert sorted(map(tuple, files.read_csv(spark, scratch + "/csv", df.schema).collect()), key=lambda r: r[1]) == rows


def test_old_landed_files_are_read(spark, scratch):
    landing = scratch + "/landing"
    for name, days in (("new", 0), ("old", 30)):
        row = spark.createDataFrame([(name,)], "id string")
        row.coalesce(1).write.json(f"{landing}/{name}")
        for file in os.listdir(f"{landing}/{name}"):
            os.utime(f"{landing}/{name}/{file}", (time.time() - days * 86400,) * 2)
    paths = LayerPaths(scratch + "/layers")
    assert consume_landing(spark, landing + "/*", paths)
    assert {r["id"] for r in spark.read.schema(LISTING_SCHEMA).parquet(paths.bronze).collect()} == {"new", "old"}


def test_long_chains_are_one_component(spark):
    pairs = spark.range(40).select(
        F.col("id"), F.explode(F.array(F.col("id"), F.col("id") + 1)).alias("key")
    )
    labels, _ = connected_components(pairs)
    assert {r["label"] for r in labels.collect()} == {0}


def test_inferred_numbers_keep_how_they_were_written(spark):
    from refinery.operators.landing_files import infer_schema

    lines = ['{"a": 40.0, "b": 40, "c": 1e2, "d": 123456789012345678901234, "e": -0.5}', "7", ""]
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r["field_name"]: r["data_type"] for r in infer_schema(rows).collect()} == {
        "a": "DOUBLE", "b": "BIGINT", "c": "DOUBLE", "d": "BIGINT", "e": "DOUBLE",
    }
