import math

from pyspark.sql import Row

from refinery.operators import layers
from refinery.schema import LANDING_SCHEMA, LISTING_COLUMNS


def listing(**values):
    return tuple(values.get(c) for c in LANDING_SCHEMA.names)


def frame(spark, rows):
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_identical_rows_with_id_collapse_in_bronze(spark):
    df = frame(spark, [listing(id="a", name="x"), listing(id="a", name="x")])
    quarantine, bronze = layers.split_landing(df)
    assert bronze.count() == 1
    assert quarantine.count() == 0


def test_identical_rows_without_id_stay_in_quarantine(spark):
    df = frame(spark, [listing(name="x"), listing(name="x")])
    quarantine, bronze = layers.split_landing(df)
    assert quarantine.count() == 2
    assert bronze.count() == 0


def test_empty_id_is_valid_and_rows_sharing_an_id_stay(spark):
    df = frame(spark, [listing(id="", name="x"), listing(id="a", name="x"), listing(id="a", name="X")])
    assert layers.bronze_rows(df).count() == 3


def test_nan_equals_nan_in_bronze(spark):
    df = frame(spark, [listing(id="a", latitude=float("nan")), listing(id="a", latitude=float("nan"))])
    rows = layers.bronze_rows(df).collect()
    assert len(rows) == 1 and math.isnan(rows[0]["latitude"])


def test_silver_normalisation(spark):
    df = frame(spark, [listing(id="a", name="  straße ", city=" Town\t ", state=" ohio")])
    row = layers.silver_from_landing(df).first()
    assert row["name"] == "STRASSE"
    assert row["city"] == "Town\t"
    assert row["state"] == " OHIO"
    assert list(layers.silver_from_landing(df).columns) == list(LISTING_COLUMNS)


def test_silver_is_idempotent(spark):
    df = frame(spark, [listing(id="a", name=" b c ", city=" x ", state="oh"), listing(id="b", state="")])
    once = layers.silver_from_landing(df)
    twice = layers.normalize_silver(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_state_spellings_split_gold_groups(spark):
    df = frame(
        spark,
        [
            listing(id="1", state="ohio", brewery_type="micro"),
            listing(id="2", state="Ohio", brewery_type="micro"),
            listing(id="3", state=" ohio", brewery_type="micro"),
        ],
    )
    gold = {r["state"]: r["count"] for r in layers.gold_from_landing(df).collect()}
    assert gold == {"OHIO": 2, " OHIO": 1}


def test_empty_and_null_state_form_one_gold_group(spark):
    df = frame(spark, [listing(id="1", state="", brewery_type="micro"), listing(id="2", brewery_type="micro")])
    assert layers.gold_from_landing(df).collect() == [Row(state=None, brewery_type="micro", count=2)]


def test_gold_counts_sum_to_silver_rows(spark, sf001):
    from refinery import tables

    landing = tables.landing_listings(spark, sf001)
    silver = layers.silver_from_landing(landing)
    total = layers.gold_counts(silver).agg({"count": "sum"}).first()[0]
    assert total == silver.count() == layers.bronze_rows(landing).count()


def test_quarantine_recovery(spark):
    rows = [
        listing(id=None, name="x", city="c"), listing(id=None, name="x", city="c"),
        listing(id="k1", name="x", city="c"),
        listing(id=None, name="y"), listing(id="k2", name="y"), listing(id="k3", name="y"),
        listing(id=None, name="z"),
        listing(id=None), listing(id=None),
    ]
    got = {r["name"]: (r["quarantined_rows"], r["candidate_ids"], r["recovered_id"]) for r in layers.quarantine_recovery(frame(spark, rows)).collect()}
    assert got == {"x": (2, 1, "k1"), "y": (1, 2, None)}
