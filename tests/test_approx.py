"""The approximate queries stay within their stated error of exact answers."""

import os

from pyspark.sql import functions as F

from refinery import tables
from refinery.operators import layers
from refinery.plans import history, listings


def test_distinct_ids_within_five_percent(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    approx = {r["state"]: r["approx_distinct_ids"] for r in listings.approx_distinct_ids_by_state(spark, base).collect()}
    silver = layers.silver_from_landing(tables.landing_listings(spark, base))
    exact = {r["state"]: r["n"] for r in silver.groupBy("state").agg(F.countDistinct("id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for state, n in exact.items():
        if n <= 1:
            assert approx[state] == n
        else:
            assert abs(approx[state] - n) <= 0.05 * n, (state, approx[state], n)


def test_medians_within_one_percent_of_rank(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = {r["country"]: r for r in listings.approx_coordinate_medians(spark, base).collect()}
    bronze = layers.bronze_rows(tables.landing_listings(spark, base))
    valid = bronze.where(
        "latitude between -90 and 90 and longitude between -180 and 180 and not isnan(latitude) and not isnan(longitude)"
    )
    rows = valid.select("country", "latitude", "longitude").collect()
    by_country = {}
    for r in rows:
        by_country.setdefault(r["country"], []).append(r)
    assert set(by_country) == set(got)
    for country, members in by_country.items():
        n = len(members)
        assert got[country]["rows"] == n
        for col in ("latitude", "longitude"):
            values = sorted(m[col] for m in members)
            value = got[country][f"median_{col}"]
            below = sum(v < value for v in values)
            at_or_below = sum(v <= value for v in values)
            target = (n + 1) / 2
            assert below - 0.01 * n - 1 <= target <= at_or_below + 0.01 * n + 1, (country, col)


def test_distinct_ids_by_run(spark, odd, scratch):
    landing = tables.landing_table(spark, odd)
    path = scratch + "/sketches"
    # Runs arrive in two parts; each is sketched once.
    history.store_id_sketches(spark, landing.where("run_id <= 60"), path)
    history.store_id_sketches(spark, landing, path)
    sketches = spark.read.schema(history.SKETCHES).parquet(path)
    ids = {}
    for row in landing.select("run_id", "id").collect():
        ids.setdefault(row["run_id"], set()).update([row["id"]] if row["id"] is not None else [])
    rows = history.distinct_ids_from_sketches(sketches).collect()
    assert sorted(row["run_id"] for row in rows) == sorted(ids)
    for run, *found in map(tuple, rows):
        for first, estimate in zip((run, run - 29, min(ids)), found):
            exact = len(set().union(*(own for of, own in ids.items() if first <= of <= run)))
            assert abs(estimate - exact) <= (0.05 * exact if exact > 1 else 0)
