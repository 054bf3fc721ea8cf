"""The directory of breweries against a plain merge of the landed rows."""

from collections import Counter, defaultdict
from math import isnan

from pyspark.sql import functions as F

from refinery.operators import directory
from refinery.operators.directory import DIRECTORY_COLUMNS, MERGED_TEXTS, brewery_directory
from refinery.plans import listings
from refinery.tables import landing_table

# Unicode's white space, which is less than what Python strips.
SPACES = "\t\n\x0b\x0c\r \x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))


def plain_directory(rows):
    groups, owner = defaultdict(set), {}
    for row in rows:
        owner.setdefault(row["id"], {row["id"]})
        digits = "".join(c for c in row["phone"] or "" if c in "0123456789")
        host = (row["website_url"] or "").lower()
        host = host.removeprefix("https://") if host.startswith("https://") else host.removeprefix("http://")
        host = host.removeprefix("www.")
        for mark in "/?#":
            host = host.split(mark)[0]
        groups["p" + digits if len(digits) >= 7 else ""].add(row["id"])
        groups["h" + host if host else ""].add(row["id"])
    groups.pop("", None)
    for ids in groups.values():
        joined = set().union(*(owner[i] for i in ids))
        for i in joined:
            owner[i] = joined
    members = defaultdict(list)
    for row in rows:
        members[min(owner[row["id"]], key=str.encode)].append(row)
    change = {"name": str.upper, "state": str.upper, "brewery_type": str.lower}
    when = lambda row: (row["updated_at"] is not None, row["updated_at"] or row["landed_at"], row["landed_at"])
    for brewery, own in members.items():
        merged = {"brewery_id": brewery, "ids": len(owner[brewery]), "longitude": None, "latitude": None}
        for name in MERGED_TEXTS:
            values = [(when(r), change.get(name, str)((r[name] or "").strip(SPACES))) for r in own]
            merged[name] = max(((w, v.encode(), v) for w, v in values if v), default=(None,))[-1]
        places = [(when(r), r["longitude"], r["latitude"]) for r in own if None not in (r["longitude"], r["latitude"])]
        places = [p for p in places if not isnan(p[1] + p[2]) and abs(p[1]) <= 180 and abs(p[2]) <= 90]
        if places:
            _, merged["longitude"], merged["latitude"] = max(places)
        yield tuple(merged[name] for name in DIRECTORY_COLUMNS)


def test_directory_matches_a_plain_merge(spark, odd):
    landing = landing_table(spark, odd)
    expected = set(plain_directory(landing.where("id <> ''").collect()))
    assert set(map(tuple, listings.brewery_directory(spark, odd).collect())) == expected
    # Neither order nor repeats matter.
    shuffled = landing.unionByName(landing.where("run_id % 2 = 0")).orderBy(F.rand(3))
    assert set(map(tuple, brewery_directory(shuffled).collect())) == expected


def test_landed_rows_are_not_sorted_before_they_are_shuffled(spark):
    texts = [f"'{name}' AS {name}" for name in MERGED_TEXTS if name not in ("name", "phone", "website_url")]
    landing = spark.range(40).selectExpr(
        "concat('b', id % 4) AS id", "concat(' name ', id div 20) AS name", *texts, "1.5D AS longitude", "2.5D AS latitude",
        "CAST(NULL AS STRING) AS phone", "concat('https://b', id % 2, '.example') AS website_url",
        "TIMESTAMP_NTZ '2025-01-01' AS updated_at", "TIMESTAMP_NTZ '2025-01-02' + make_dt_interval(id) AS landed_at",
    )
    merged = brewery_directory(landing)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan.split("Exchange hashpartitioning(id#")[-1]
    assert sorted((r["brewery_id"], r["ids"], r["name"]) for r in merged.collect()) == [("b0", 2, "NAME 1"), ("b1", 2, "NAME 1")]


def test_a_directory_of_some_columns_stores_only_what_they_need(spark, odd, monkeypatch):
    landing, stored = landing_table(spark, odd), []
    write = directory.write_parquet
    monkeypatch.setattr(directory, "write_parquet", lambda rows, path: stored.append(rows) or write(rows, path))
    for columns in [("state", "brewery_type"), ("brewery_id", "name", "latitude")]:
        assert Counter(brewery_directory(landing, columns).collect()) == Counter(brewery_directory(landing).select(*columns).collect())
    listings.brewery_census(spark, odd)
    fewer, everything, census = stored[0], stored[1], stored[-1]
    assert census.count() == fewer.count() < everything.count()
    assert census.where("coalesce(name, city, postal_code, country) IS NOT NULL OR longitude IS NOT NULL").isEmpty()


def test_census_counts_every_brewery_and_listing_once(spark, odd):
    rows = listings.brewery_census(spark, odd).collect()
    breweries = listings.brewery_directory(spark, odd)
    assert Counter({(r["state"], r["brewery_type"]): r["breweries"] for r in rows if r["breweries"]}) == Counter(
        (r["state"], r["brewery_type"]) for r in breweries.collect()
    )
    assert sum(r["gold_count"] for r in rows) == listings.silver(spark, odd).count()
    assert len({(r["state"], r["brewery_type"]) for r in rows}) == len(rows)
