import datetime as dt
import math

from refinery.operators import layers
from refinery.plans.refresh import LayerPaths, consume_landing
from refinery.schema import GOLD_SCHEMA, LANDING_SCHEMA, LISTING_SCHEMA
from refinery.sources import files

from tests.test_layers import frame, listing

# Made-up values that text formats tend to damage.
TRICKY = [
    listing(id=None, name="a, b", city=' "quoted" ', state="", phone="line\nbreak", latitude=float("nan")),
    listing(id=None, name="  padded\t", city=None, state=None, longitude=-180.0, latitude=90.0),
    listing(id=None, name="  padded\t", city=None, state=None, longitude=-180.0, latitude=90.0),
    listing(id=None, name="Ünïcödé 브루잉", street="\\N?", website_url="HTTP://X"),
]


def multiset(df):
    def key(v):
        if isinstance(v, float) and math.isnan(v):
            return "nan"
        return repr(v)

    return sorted(tuple(key(v) for v in r) for r in df.collect())


def test_csv_roundtrip_keeps_values(spark, scratch):
    df = layers.quarantine_rows(frame(spark, TRICKY))
    files.write_csv(df, scratch + "/q")
    assert multiset(files.read_csv(spark, scratch + "/q", LISTING_SCHEMA)) == multiset(df)


def test_csv_overwrite_with_no_rows(spark, scratch):
    files.write_csv(layers.quarantine_rows(frame(spark, TRICKY)), scratch + "/q")
    files.write_csv(layers.quarantine_rows(frame(spark, [listing(id="a")])), scratch + "/q")
    assert files.read_csv(spark, scratch + "/q", LISTING_SCHEMA).count() == 0


def test_json_roundtrip_keeps_microseconds_and_nan(spark, scratch):
    t = dt.datetime(2025, 1, 2, 3, 4, 5, 123456)
    rows = [r[:-3] + (7, t, None) for r in TRICKY]
    df = spark.createDataFrame(rows, LANDING_SCHEMA)
    files.write_json_lines(df, scratch + "/j")
    back = files.read_json_lines(spark, scratch + "/j", LANDING_SCHEMA)
    assert multiset(back) == multiset(df)


def test_partitioned_roundtrip_keeps_state_strings(spark, scratch):
    states = ["01", "1", " OHIO", "ÖSTERREICH", None, "a/b", "x=y"]
    df = spark.createDataFrame([listing(id=str(i), state=s)[:16] for i, s in enumerate(states)], LISTING_SCHEMA)
    files.write_partitioned(df, scratch + "/s", "state")
    back = files.read_partitioned(spark, scratch + "/s", LISTING_SCHEMA)
    assert sorted((r["id"], r["state"]) for r in back.collect()) == sorted((str(i), s) for i, s in enumerate(states))
    plan = back.where("state = '01'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(state" in plan


def test_parquet_tree_of_missing_or_empty_folder(spark, scratch):
    missing = files.read_parquet_tree(spark, scratch + "/nothing", GOLD_SCHEMA)
    assert missing.count() == 0 and missing.schema == GOLD_SCHEMA


def test_parquet_tree_reads_nested_files(spark, scratch):
    gold = spark.createDataFrame([("A", "micro", 1)], GOLD_SCHEMA)
    gold.write.parquet(scratch + "/g/a")
    gold.write.parquet(scratch + "/g/b/c")
    assert files.read_parquet_tree(spark, scratch + "/g", GOLD_SCHEMA).count() == 2


def test_consumed_landing_is_not_reprocessed(spark, scratch):
    paths = LayerPaths(scratch)
    landing = scratch + "/incoming"
    files.write_json_lines(frame(spark, [listing(id="a"), listing(id=None)]).select(*LISTING_SCHEMA.names), landing + "/run=1")
    assert consume_landing(spark, landing, paths, "json", LISTING_SCHEMA)
    assert spark.read.parquet(paths.bronze).count() == 1
    assert files.read_csv(spark, paths.quarantine, LISTING_SCHEMA).count() == 1
    assert not consume_landing(spark, landing, paths, "json", LISTING_SCHEMA)
    assert spark.read.parquet(paths.bronze).count() == 1


def test_large_state_is_written_by_several_tasks(spark, scratch):
    import os

    from pyspark.sql import functions as F

    big = spark.range(20000).select(
        F.col("id").cast("string").alias("id"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in LISTING_SCHEMA.fields[1:14]],
        F.when(F.col("id") < 18000, F.lit("BIG")).otherwise(F.concat(F.lit("S"), (F.col("id") % 5).cast("string"))).alias("state"),
        F.lit("street").alias("street"),
    ).repartition(8)
    previous = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    try:
        files.write_partitioned(big, scratch + "/s", "state")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", previous)
    parts = [f for f in os.listdir(scratch + "/s/state=BIG") if f.endswith(".parquet")]
    assert len(parts) > 1
    assert files.read_partitioned(spark, scratch + "/s", LISTING_SCHEMA).count() == 20000


def test_all_null_ids_give_empty_readable_layers(spark, scratch):
    from refinery.plans.refresh import read_gold, read_silver, refresh_gold, refresh_silver

    paths = LayerPaths(scratch)
    landing = scratch + "/incoming"
    rows = frame(spark, [listing(id=None, name="x"), listing(id=None, name="y")]).select(*LISTING_SCHEMA.names)
    files.write_json_lines(rows, landing + "/run=1")
    consume_landing(spark, landing, paths, "json", LISTING_SCHEMA)
    refresh_silver(spark, paths)
    refresh_gold(spark, paths)
    assert read_silver(spark, paths).count() == 0
    assert read_gold(spark, paths).count() == 0
    assert files.read_csv(spark, paths.quarantine, LISTING_SCHEMA).count() == 2


def test_torn_json_line_is_quarantined_as_an_empty_row(spark, scratch):
    import os

    paths = LayerPaths(scratch)
    os.makedirs(scratch + "/incoming/run=1")
    with open(scratch + "/incoming/run=1/part-0.json", "w") as f:
        # Made-up landed lines: one good record and one cut off mid-way.
        f.write('{"id":"a","name":"A","latitude":1.5}\n{"id":"b","name":"B\n')
    consume_landing(spark, scratch + "/incoming", paths, "json", LISTING_SCHEMA)
    quarantine = files.read_csv(spark, paths.quarantine, LISTING_SCHEMA).collect()
    assert len(quarantine) == 1 and all(v is None for v in quarantine[0])
    assert [r["id"] for r in spark.read.parquet(paths.bronze).collect()] == ["a"]


def test_partition_sizes_match_the_written_folders(spark, scratch):
    import os

    from refinery.plans.refresh import partition_sizes

    rows = [listing(id=str(i), state=s)[:16] for i, s in enumerate(["A", "A", "B", None, "A"])]
    files.write_partitioned(spark.createDataFrame(rows, LISTING_SCHEMA), scratch + "/s", "state")
    got = {r["state"]: (r["rows"], r["files"], r["bytes"]) for r in partition_sizes(spark, scratch + "/s").collect()}
    expected = {}
    for folder in os.listdir(scratch + "/s"):
        if not folder.startswith("state="):
            continue
        parts = [os.path.join(scratch, "s", folder, f) for f in os.listdir(os.path.join(scratch, "s", folder)) if f.endswith(".parquet")]
        state = folder[len("state="):]
        key = None if state == "__HIVE_DEFAULT_PARTITION__" else state
        n = spark.read.parquet(*parts).count()
        expected[key] = (n, len(parts), sum(os.path.getsize(p) for p in parts))
    assert got == expected
    assert got["A"][0] == 3
