import re

from refinery.operators import clusters, layers
from refinery import tables
from tests.test_layers import frame, listing


def test_links_are_transitive(spark):
    rows = [
        listing(id="c", phone="(555) 123-4567"),
        listing(id="b", phone="555.123.4567", website_url="https://www.Shared.example/path"),
        listing(id="a", website_url="http://shared.example?x=1"),
        listing(id="d", phone="123", website_url="www."),
        listing(id="e", website_url="https://other.example"),
    ]
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in clusters.duplicate_clusters(frame(spark, rows)).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3)}


def brute_force(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    owner = {}
    for id_, phone, url in rows:
        keys = []
        if phone is not None:
            digits = re.sub(r"[^0-9]", "", phone)
            if len(digits) >= 7:
                keys.append("p" + digits)
        if url is not None:
            host = re.split(r"[/?#]", re.sub(r"^www\.", "", re.sub(r"^https?://", "", url.lower())))[0]
            if host:
                keys.append("h" + host)
        for k in keys:
            find(id_)
            if k in owner:
                a, b = find(id_), find(owner[k])
                if a != b:
                    parent[a] = b
            else:
                owner[k] = id_
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    out = {}
    for members in groups.values():
        if len(members) > 1:
            first = min(members, key=lambda s: s.encode())
            out.update({m: (first, len(members)) for m in members})
    return out


def test_matches_brute_force_on_sf001(spark, sf001):
    silver = layers.silver_from_landing(tables.landing_listings(spark, sf001))
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in clusters.duplicate_clusters(silver).collect()}
    expected = brute_force([(r["id"], r["phone"], r["website_url"]) for r in silver.select("id", "phone", "website_url").collect()])
    assert got == expected


def test_long_chain_converges_in_few_rounds(spark):
    n = 64
    # Made-up chain: id i shares key i with id i+1.
    pairs = spark.createDataFrame(
        [(f"n{i:03d}", f"k{i}") for i in range(n - 1)] + [(f"n{i + 1:03d}", f"k{i}") for i in range(n - 1)],
        "id string, key string",
    )
    labels, rounds = clusters.connected_components(pairs)
    assert {r["label"] for r in labels.collect()} == {"n000"}
    assert labels.count() == n
    assert rounds <= 12


def test_identity_groups_report_their_signals(spark):
    rows = [
        listing(id="a", name="CAFÉ ROUGE", state="S", phone="555-123-4567"),
        listing(id="b", name="CAFE  ROUGE", state="S"),
        listing(id="c", name="OTHER", state="S", phone="(555) 1234567"),
        listing(id="d", name="CAFE ROUGE", state="T"),
        listing(id="e", name="LONE", state="S", website_url="https://lone.example"),
    ]
    got = {r["id"]: (r["group_id"], r["group_size"], list(r["signals"])) for r in clusters.identity_groups(frame(spark, rows)).collect()}
    assert got == {"a": ("a", 3, ["name", "phone"]), "b": ("a", 3, ["name", "phone"]), "c": ("a", 3, ["name", "phone"])}


def test_ids_that_share_no_key_leave_the_graph(spark):
    pairs = [("a", "k1"), ("b", "k1"), ("b", "k2"), ("c", "k2"), ("d", "k3"), ("e", "k4"), ("e", "k5")]
    labels, _ = clusters.connected_components(spark.createDataFrame(pairs, "id string, key string"))
    assert sorted(map(tuple, labels.collect())) == [("a", "a"), ("b", "a"), ("c", "a")]
    labels, rounds = clusters.connected_components(spark.createDataFrame([], "id string, key string"))
    assert (labels.collect(), rounds) == ([], 0)
