"""Queries without a SQL restatement checked against plain-Python computations over the same tables."""

import json
import math
import re

import duckdb
import pytest

from refinery.plans import api, landing_files, listings, reports
from refinery.plans.sql import LAYERS_CTE
from tests.helpers import duck_rows


def layer_rows(base):
    out = {}
    for layer, sql in {
        "landing": LAYERS_CTE + "SELECT * FROM landing",
        "bronze": LAYERS_CTE + "SELECT * FROM bronze",
        "silver": LAYERS_CTE + "SELECT * FROM silver",
        "gold": LAYERS_CTE + "SELECT * FROM gold",
    }.items():
        cols, rows = duck_rows(sql, base)
        out[layer] = (cols, [dict(zip(cols, r)) for r in rows])
    return out


def violations(rule, cols, rows):
    kind, col = rule["rule_kind"], rule["column_name"]
    if kind == "required_column":
        return 0 if col in cols else 1
    if kind == "non_empty":
        return 1 if not rows else 0
    if col not in cols:
        return None
    values = [r[col] for r in rows]
    if kind == "not_null":
        return sum(v is None for v in values)
    if kind == "unique":
        counts = {}
        for v in values:
            counts[v] = counts.get(v, 0) + 1
        return sum(n > 1 for n in counts.values())
    bad = 0
    for v in values:
        if v is None:
            bad += 0 if rule["null_passes"] else 1
        elif kind == "pattern":
            bad += re.search(rule["pattern"], str(v)) is None
        elif kind == "allowed_values":
            bad += v not in list(rule["allowed_values"])
        elif kind == "range":
            lo, hi = rule["min_value"], rule["max_value"]
            nan = isinstance(v, float) and math.isnan(v)
            bad += nan or (lo is not None and not math.isnan(lo) and v < lo) or (hi is not None and not math.isnan(hi) and v > hi)
    return bad


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rule_table_checks(spark, scale):
    import os

    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    layers = layer_rows(base)
    rules = duckdb.sql(f"SELECT * FROM read_parquet('{base}/quality_rules.parquet') WHERE enabled").df().to_dict("records")
    got = {r["rule_id"]: r for r in listings.rule_table_checks(spark, base).collect()}
    assert set(got) == {r["rule_id"] for r in rules}
    for rule in rules:
        cols, rows = layers[rule["layer"]]
        expected = violations(rule, cols, rows)
        row = got[rule["rule_id"]]
        assert row["violations"] == expected, rule
        assert row["total_records"] == len(rows)
        assert row["passed"] is (expected == 0)
        assert (row["message"] is not None) == (expected is None)


def python_type(values):
    kinds = set()
    for v in values:
        if v is None:
            continue
        if isinstance(v, bool):
            kinds.add("boolean")
        elif isinstance(v, int):
            kinds.add("integer")
        elif isinstance(v, float):
            kinds.add("fraction")
        elif isinstance(v, str):
            kinds.add("string")
        else:
            kinds.add("other")
    if "string" in kinds:
        return "STRING"
    if kinds and kinds <= {"integer", "fraction"}:
        return "DOUBLE" if "fraction" in kinds else "BIGINT"
    if kinds == {"boolean"}:
        return "BOOLEAN"
    return "STRING"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landing_json_infer(spark, scale):
    import os

    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    _, lines = duck_rows("SELECT line FROM landing_lines", base)
    seen, corrupt = {}, False
    for (line,) in lines:
        if line is None or not line.strip():
            continue
        try:
            value = json.loads(line)
        except ValueError:
            corrupt = True
            continue
        objects = [value] if isinstance(value, dict) else [v for v in value if isinstance(v, dict)] if isinstance(value, list) else None
        if objects is None:
            corrupt = True
            continue
        for obj in objects:
            for k, v in obj.items():
                seen.setdefault(k, []).append(v)
    expected = {k: python_type(v) for k, v in seen.items()}
    if corrupt:
        expected["_corrupt_record"] = "STRING"
    got = {r["field_name"]: r["data_type"] for r in landing_files.landing_json_infer(spark, base).collect()}
    assert got == expected


def test_quality_summary_rejects(spark, sf001):
    _, docs = duck_rows("SELECT path, content FROM quality_summaries", sf001)
    expected = set()
    for path, content in docs:
        try:
            doc = json.loads(content)
        except ValueError:
            expected.add(path)
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("execution_date"), str):
            expected.add(path)
    got = {r["path"] for r in reports.quality_summary_rejects(spark, sf001).collect()}
    assert got == expected


def test_rejected_crawls_agree_with_the_crawl_summary(spark, sf001):
    rejected = {(r["fetch_id"], r["reason"]) for r in api.rejected_crawls(spark, sf001).collect()}
    summary = {(r["fetch_id"], r["outcome"]) for r in api.fetch_run_summary(spark, sf001).collect()
               if r["outcome"] in ("http_error", "bad_payload")}
    assert rejected == summary


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_check_failure_streaks(spark, scale):
    import os

    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = reports.check_report_scan(spark, base).where("run_timestamp is not null").collect()
    history = {}
    for r in rows:
        history.setdefault((r["deployment"], r["test_name"]), []).append(r)
    expected = set()
    for key, items in history.items():
        items.sort(key=lambda r: (r["run_timestamp"], r["path"]))
        streak = []
        for i, r in enumerate(items + [None]):
            if r is not None and r["passed"] is False:
                streak.append((i, r))
                continue
            if streak:
                expected.add((*key, streak[0][1]["run_timestamp"], streak[-1][1]["run_timestamp"], len(streak),
                              streak[-1][0] == len(items) - 1))
                streak = []
    got = {tuple(r) for r in reports.check_failure_streaks(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_listing_field_changes(spark, scale):
    import os

    from refinery.plans import history
    from refinery.plans.sql import LISTING_SELECT

    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    cols, versions = duck_rows(
        f"SELECT {LISTING_SELECT}, min(landed_at) AS first FROM brewery_landing WHERE id IS NOT NULL GROUP BY {LISTING_SELECT}",
        base,
    )
    fields = [c for c in cols[:16] if c != "id"]

    def text(v):
        if v is None:
            return None
        if isinstance(v, float):
            return "NaN" if math.isnan(v) else repr(v)
        return v

    def same(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return a == b or (math.isnan(a) and math.isnan(b))
        return a == b

    by_id = {}
    for row in versions:
        by_id.setdefault(row[0], []).append(row)
    expected = set()
    for id_, rows in by_id.items():
        # Order by first landing, then by the fields as text with NULL first, as the query does.
        got_rows = rows
        keyed = []
        for r in got_rows:
            spark_text = [None if v is None else str(v) for v in r[1:16]]
            keyed.append(((r[16],) + tuple((t is not None, t or "") for t in spark_text), r))
        ordered = [r for _, r in sorted(keyed, key=lambda x: x[0])]
        for prev, cur in zip(ordered, ordered[1:]):
            for i, f in enumerate(fields, start=1):
                if not same(prev[i], cur[i]):
                    expected.add((id_, cur[16], f, text(prev[i]), text(cur[i])))

    def norm(r):
        def t(v):
            if v is None:
                return None
            try:
                return text(float(v)) if r["field_name"] in ("longitude", "latitude") else v
            except ValueError:
                return v
        return (r["id"], r["changed_at"], r["field_name"], t(r["old_value"]), t(r["new_value"]))

    got = {norm(r) for r in history.listing_field_changes(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_name_spelling_variants(spark, scale):
    import os
    import unicodedata

    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    silver = listings.silver(spark, base).where("name is not null").groupBy("state", "name").count().collect()

    def fold(name):
        # Spacing collapsed, accents stripped, case folded: what the collation ignores for these names.
        name = unicodedata.normalize("NFKD", re.sub(r"\s+", " ", name))
        return "".join(ch for ch in name if not unicodedata.combining(ch)).casefold().replace("æ", "ae")

    groups = {}
    for r in silver:
        groups.setdefault((r["state"], fold(r["name"])), []).append((r["name"], r["count"]))
    expected = set()
    for (state, _), members in groups.items():
        if len(members) >= 2:
            first = min((m[0] for m in members), key=lambda s: s.encode())
            expected |= {(state, first, name, count) for name, count in members}
    assert {tuple(r) for r in listings.name_spelling_variants(spark, base).collect()} == expected


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_listing_identity_groups(spark, scale):
    import os
    import unicodedata

    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = listings.silver(spark, base).select("id", "name", "state", "phone", "website_url").collect()

    def fold(name):
        name = unicodedata.normalize("NFKD", re.sub(r"\s+", " ", name))
        return "".join(ch for ch in name if not unicodedata.combining(ch)).casefold().replace("æ", "ae")

    key_ids = {}
    for r in rows:
        keys = []
        if r["phone"] is not None:
            digits = re.sub(r"[^0-9]", "", r["phone"])
            if len(digits) >= 7:
                keys.append(("phone", digits))
        if r["website_url"] is not None:
            host = re.split(r"[/?#]", re.sub(r"^www\.", "", re.sub(r"^https?://", "", r["website_url"].lower())))[0]
            if host:
                keys.append(("host", host))
        if r["name"] is not None:
            keys.append(("name", r["state"], fold(r["name"])))
        for k in keys:
            key_ids.setdefault(k, set()).add(r["id"])
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for ids in key_ids.values():
        ids = sorted(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[a] = b
    members = {}
    for ids in key_ids.values():
        for i in ids:
            members.setdefault(find(i), set()).add(i)
    signals = {}
    for k, ids in key_ids.items():
        if len(ids) >= 2:
            signals.setdefault(find(next(iter(ids))), set()).add(k[0])
    expected = set()
    for root, ids in members.items():
        if len(ids) >= 2:
            first = min(ids, key=lambda s: s.encode())
            expected |= {(i, first, len(ids), tuple(sorted(signals[root]))) for i in ids}
    got = {(r["id"], r["group_id"], r["group_size"], tuple(r["signals"])) for r in listings.listing_identity_groups(spark, base).collect()}
    assert got == expected
