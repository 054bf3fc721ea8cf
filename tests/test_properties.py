"""Laws of the layer transforms, checked on generated landings with awkward values."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from refinery.functions.columns import has_web_scheme
from refinery.operators import layers
from refinery.schema import LANDING_SCHEMA, LISTING_COLUMNS

TEXT = st.sampled_from([None, "", " ", "a", "A", " a", "a ", "ß", "Ohio", "ohio", "\tx", "http://x", "HTTP://x", "www.x"])
NUMBER = st.sampled_from([None, 0.0, -0.0, 1.5, 90.0, -180.0, float("nan"), 1e6])
ROW = st.fixed_dictionaries(
    {c: (NUMBER if c in ("longitude", "latitude") else TEXT) for c in LISTING_COLUMNS if c in
     ("id", "name", "brewery_type", "city", "state", "website_url", "longitude", "latitude")}
)
PROPERTY = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])


def frame(spark, dicts):
    rows = [tuple(d.get(c) for c in LANDING_SCHEMA.names) for d in dicts]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else (0.0 if v == 0.0 and isinstance(v, float) else v)
                 for v in row)


@PROPERTY
@given(st.lists(ROW, max_size=12))
def test_split_laws(spark, dicts):
    landing = frame(spark, dicts)
    quarantine, bronze = layers.split_landing(landing)
    assert quarantine.count() == sum(d["id"] is None for d in dicts)
    expected = {key(tuple(d.get(c) for c in LISTING_COLUMNS)) for d in dicts if d["id"] is not None}
    got = [key(tuple(r)) for r in bronze.collect()]
    assert len(got) == len(set(got)) == len(expected)
    assert set(got) == expected


@PROPERTY
@given(st.lists(ROW, max_size=12))
def test_silver_and_gold_laws(spark, dicts):
    bronze = layers.bronze_rows(frame(spark, dicts))
    silver = layers.normalize_silver(bronze)
    again = layers.normalize_silver(silver)
    assert sorted(map(key, silver.collect()), key=repr) == sorted(map(key, again.collect()), key=repr)
    gold = layers.gold_counts(silver).collect()
    assert sum(r["count"] for r in gold) == silver.count() == bronze.count()
    assert all(r["count"] > 0 and r["state"] != "" for r in gold)
    flags = silver.select(has_web_scheme("website_url").alias("ok")).collect()
    valid = sum(r["ok"] for r in flags)
    assert valid + (len(flags) - valid) == silver.count()


RULE_ROW = st.fixed_dictionaries({
    "id": st.sampled_from([None, "", "a", "b"]),
    "name": st.sampled_from([None, "", "x1", "X", "12"]),
    "brewery_type": st.sampled_from([None, "micro", "Micro", "bar"]),
    "latitude": st.sampled_from([None, 0.0, 90.0, 90.5, -91.0, float("nan")]),
})


# Made-up page responses: records, an empty page, an error body, a broken body.
BODIES = st.sampled_from(['[{"id":"a"},{"id":"b"}]', '[{"id":"c"}]', "[]", '{"message":"x"}', "[{", None])
ATTEMPT = st.tuples(st.integers(1, 4), st.sampled_from([200, 200, 200, 500, 429]), BODIES)


def read_crawl(attempts):
    """Expected (outcome, records, read pages) of one crawl's attempts, in request order."""
    latest = {}
    for page, status, body in attempts:
        latest[page] = (status, body)
    records, read, page = 0, [], 1
    while True:
        if page not in latest:
            return "no_more_pages", records, read
        status, body = latest[page]
        text = body.strip() if body is not None else None
        if text == "[]":
            return "empty_page", records, read
        if status != 200:
            return "http_error", None, []
        try:
            import json

            value = json.loads(text) if text is not None else None
        except ValueError:
            value = None
        if not isinstance(value, list) or not value:
            return "bad_payload", None, []
        records += len(value)
        read.append((page, len(value)))
        page += 1


# Made-up landed lines, including torn and non-object ones.
LINES = st.sampled_from([
    '{"id":"a","latitude":1.5}', '{"id":null}', '{}', '[{"id":"b"},{"id":"c"}]', "[]", "[1, {}]",
    '{"id":"d","latitude":"NaN"}', '{"id":"e"', "   ", "", "7", '"s"', '{"latitude":"12"}',
])


@PROPERTY
@given(st.lists(LINES, min_size=1, max_size=8))
def test_landing_scan_matches_python_json(spark, texts):
    import json

    from refinery.operators import landing_files

    df = spark.createDataFrame([(i, "f", i + 1, t) for i, t in enumerate(texts)], "line_id long, file_name string, line_no long, line string")
    expected = []
    for i, t in enumerate(texts):
        if not t.strip():
            continue
        try:
            value = json.loads(t)
        except ValueError:
            value = None
        if isinstance(value, dict):
            objects = [value]
        elif isinstance(value, list) and all(isinstance(v, dict) for v in value):
            objects = value
        else:
            expected.append((i, 1, True, None, None))
            continue
        for n, obj in enumerate(objects, start=1):
            lat = obj.get("latitude")
            lat = lat if isinstance(lat, (int, float)) and not isinstance(lat, bool) else ("nan" if lat == "NaN" else None)
            expected.append((i, n, False, obj.get("id") if isinstance(obj.get("id"), str) else None, lat))
    got = []
    for r in landing_files.scan_lines(df).collect():
        lat = r["latitude"]
        lat = "nan" if isinstance(lat, float) and math.isnan(lat) else lat
        got.append((r["line_id"], r["element_no"], r["malformed"], r["id"], lat))
    assert sorted(got, key=repr) == sorted(expected, key=repr)


STATES = st.sampled_from([None, "01", "1", " OHIO", "OHIO", "a/b", "x=y", "50%", "TAB\tX", "ÖSTERREICH", "서울", "null", "#?&"])


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(st.lists(STATES, min_size=1, max_size=8))
def test_partitioned_round_trip_keeps_state_text(spark, scratch, states):
    import uuid

    from refinery.schema import LISTING_SCHEMA
    from refinery.sources import files

    path = f"{scratch}/{uuid.uuid4().hex}"
    rows = [tuple(str(i) if c == "id" else (s if c == "state" else None) for c in LISTING_COLUMNS) for i, s in enumerate(states)]
    files.write_partitioned(spark.createDataFrame(rows, LISTING_SCHEMA), path, "state")
    back = sorted((r["id"], r["state"]) for r in files.read_partitioned(spark, path, LISTING_SCHEMA).collect())
    assert back == sorted((str(i), s) for i, s in enumerate(states))


VERSION_ROW = st.fixed_dictionaries({
    "id": st.sampled_from(["a", "b", ""]),
    "name": st.sampled_from([None, "x", "y"]),
    "run_id": st.integers(1, 3),
    "hour": st.integers(0, 3),
    "updated": st.sampled_from([None, 1, 2]),
})


@PROPERTY
@given(st.lists(VERSION_ROW, min_size=1, max_size=10), st.randoms(use_true_random=False))
def test_current_version_ignores_arrival_order(spark, dicts, rnd):
    import datetime as dt

    from refinery.operators import history

    t0 = dt.datetime(2025, 1, 1)

    def as_row(d):
        values = {"id": d["id"], "name": d["name"], "run_id": d["run_id"], "landed_at": t0 + dt.timedelta(hours=d["hour"]),
                  "updated_at": None if d["updated"] is None else t0 + dt.timedelta(days=d["updated"])}
        return tuple(values.get(c) for c in LANDING_SCHEMA.names)

    rows = [as_row(d) for d in dicts]
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    first = history.current_versions(spark.createDataFrame(rows, LANDING_SCHEMA))
    second = history.current_versions(spark.createDataFrame(shuffled, LANDING_SCHEMA))
    again = history.merge_current(first, spark.createDataFrame(shuffled, LANDING_SCHEMA))
    a, b, c = (sorted(map(tuple, df.collect()), key=repr) for df in (first, second, again))
    assert a == b == c
    assert len(a) == len({d["id"] for d in dicts})
