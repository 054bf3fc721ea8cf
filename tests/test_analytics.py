from refinery.operators import analytics


def gold_frame(spark, rows):
    return spark.createDataFrame(rows, "state string, brewery_type string, count long")


def test_top_states_breaks_ties_by_name(spark):
    rows = [(f"S{i:02d}", "micro", 5) for i in range(11)] + [(None, "micro", 100)]
    top = analytics.top_states(gold_frame(spark, rows), 10).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert [r["state"] for r in top] == [f"S{i:02d}" for i in range(10)]


def test_top_states_sums_types(spark):
    rows = [("A", "micro", 2), ("A", "brewpub", 3), ("B", "micro", 4)]
    top = analytics.top_states(gold_frame(spark, rows), 10).collect()
    assert [(r["state"], r["listings"]) for r in top] == [("A", 5), ("B", 4)]


def test_type_share_sums_to_100_and_keeps_null_type(spark):
    rows = [("A", "micro", 2), (None, "micro", 1), ("B", None, 1)]
    shares = {r["brewery_type"]: (r["listings"], r["share_percent"]) for r in analytics.type_share(gold_frame(spark, rows)).collect()}
    assert shares == {"micro": (3, 75.0), None: (1, 25.0)}


def test_type_share_of_empty_gold(spark):
    assert analytics.type_share(gold_frame(spark, [])).count() == 0


def test_state_breakdown_totals_include_null_state(spark):
    rows = [("A", "micro", 2), ("A", "bar", 3), (None, "micro", 1), (None, "bar", 4)]
    out = {(r["state"], r["brewery_type"]): r["state_total"] for r in analytics.state_type_breakdown(gold_frame(spark, rows)).collect()}
    assert out == {("A", "micro"): 5, ("A", "bar"): 5, (None, "micro"): 5, (None, "bar"): 5}


def test_state_totals_drop_null_state(spark):
    rows = [("A", "micro", 2), (None, "micro", 1)]
    assert [tuple(r) for r in analytics.state_totals(gold_frame(spark, rows)).collect()] == [("A", 2)]


def test_coordinate_repairs(spark):
    import math

    from refinery.operators.profiles import coordinate_repairs
    from tests.test_layers import frame, listing

    rows = [
        listing(id="swapped", latitude=-120.5, longitude=45.0),
        listing(id="scaled", latitude=45123456.0, longitude=-120654321.0),
        listing(id="fine", latitude=45.0, longitude=-120.0),
        listing(id="nan", latitude=float("nan"), longitude=500.0),
        listing(id="hopeless", latitude=1e12, longitude=1e12),
    ]
    got = {r["id"]: r for r in coordinate_repairs(frame(spark, rows)).collect()}
    assert set(got) == {"swapped", "scaled"}
    assert (got["swapped"]["repair"], got["swapped"]["repaired_latitude"], got["swapped"]["repaired_longitude"]) == ("swap", 45.0, -120.5)
    assert got["scaled"]["repair"] == "scale" and math.isclose(got["scaled"]["repaired_latitude"], 45.123456)


def test_website_host_profile(spark):
    from refinery.operators.profiles import website_host_profile
    from tests.test_layers import frame, listing

    urls = ["https://www.Shop.example/a", "HTTP://shop.example?x", "shop.example", "https://other.example#f", "", None, "http://"]
    got = {r["host"]: tuple(r)[1:] for r in website_host_profile(frame(spark, [listing(id=str(i), website_url=u) for i, u in enumerate(urls)])).collect()}
    assert got == {"shop.example": (3, 2, 2 / 3 * 100), "other.example": (1, 0, 0.0)}


def test_name_spelling_variants(spark):
    from refinery.operators.profiles import name_spelling_variants
    from tests.test_layers import frame, listing

    names = ["CAFÉ  ROUGE", "CAFE ROUGE", "Café Rouge", "STRAßE", "STRASSE", "STRASSE", "ALONE", None]
    rows = [listing(id=str(i), name=n, state="S") for i, n in enumerate(names)] + [listing(id="x", name="CAFE ROUGE", state="T")]
    got = sorted(tuple(r) for r in name_spelling_variants(frame(spark, rows)).collect())
    assert got == [
        ("S", "CAFE ROUGE", "CAFE ROUGE", 1), ("S", "CAFE ROUGE", "CAFÉ  ROUGE", 1), ("S", "CAFE ROUGE", "Café Rouge", 1),
        ("S", "STRASSE", "STRASSE", 2), ("S", "STRASSE", "STRAßE", 1),
    ]
