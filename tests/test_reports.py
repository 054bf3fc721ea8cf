import json

from refinery.operators import reports

DOC_SCHEMA = "path string, content string"


def summary(date, bronze_nulls=0, dup=0, url_invalid=0, gold_invalid=0, success=False, gold=True):
    # Made-up quality summary documents for the test.
    layers = {
        "bronze": {"layer": "bronze", "checks": {"null_checks": {"id": {"null_count": bronze_nulls, "null_percentage": 0.0}}}, "total_records": 10},
        "silver": {"layer": "silver", "checks": {"duplicates": {"count": dup, "percentage": 0.0},
                                                  "website_url_format": {"valid_count": 10 - url_invalid, "invalid_count": url_invalid,
                                                                         "valid_percentage": (10 - url_invalid) * 10.0}}, "total_records": 10},
    }
    if gold:
        layers["gold"] = {"layer": "gold", "checks": {"brewery_type_validation": {"valid_count": 4, "invalid_count": gold_invalid,
                                                                                   "valid_percentage": 100.0 if not gold_invalid else 80.0}}, "total_records": 4}
    return json.dumps({"layer_results": layers, "execution_date": date, "overall_success": success}, indent=4)


def docs(spark, items):
    return spark.createDataFrame(items, DOC_SCHEMA)


def test_latest_summary_by_recorded_time_not_name(spark):
    df = docs(spark, [
        ("dep/data_quality_results/summary_31-01-2025.json", summary("2025-01-31T10:00:00")),
        ("dep/data_quality_results/summary_01-02-2025.json", summary("2025-02-01T10:00:00.123456")),
        ("dep/data_quality_results/summary_data_quality.json", summary("2025-01-15T10:00:00")),
        ("dep/data_quality_results/broken.json", '{"layer_results": '),
    ])
    s = reports.quality_summaries(df)
    assert s.count() == 3
    latest = reports.latest_summaries(s).first()
    assert latest["path"].endswith("summary_01-02-2025.json")
    assert reports.rejected_documents(df).count() == 1


def test_clean_summary_verdicts(spark):
    df = docs(spark, [("d/x.json", summary("2025-01-01T00:00:00", success=False))])
    v = reports.verdicts(reports.quality_summaries(df)).first()
    assert (v["source_verdict"], v["all_checks_passed"], v["stored_matches"]) == (False, True, True)


def test_layer_status_and_metrics(spark):
    df = docs(spark, [("d/x.json", summary("2025-01-01T00:00:00", dup=2, gold=False))])
    latest = reports.latest_summaries(reports.quality_summaries(df))
    status = {r["layer"]: r["passed"] for r in reports.layer_status(latest).collect()}
    assert status == {"bronze": True, "silver": False}
    metrics = {(r["check_name"], r["metric"]): r["value"] for r in reports.metric_listing(latest).collect()}
    assert metrics[("duplicates", "percentage")] == 20.0
    assert metrics[("null_checks.id", "null_count")] == 0.0


def check_report(ts, results):
    # Made-up check-run report for the test.
    tests = [{"test_id": i + 1, "test_name": n, "result": "r", "passed": p, "timestamp": ts} for i, (n, p) in enumerate(results)]
    return json.dumps({"test_run": {"timestamp": ts, "total_tests": len(tests), "passed": sum(p for _, p in results),
                                    "failed": sum(not p for _, p in results)}, "tests": tests})


def test_check_report_totals_and_latest(spark):
    df = docs(spark, [
        ("dep/tests_results/a.json", check_report("2025-01-02T00:00:00", [("x", True), ("y", False)])),
        ("dep/data_quality_results/b.json", check_report("2025-01-03T00:00:00", [])),
        ("dep/tests_results/c.json", "{not json"),
    ])
    rep = reports.check_reports(df)
    totals = {r["path"]: (r["total_tests"], r["passed"], r["failed"], r["pass_rate"], r["stored_consistent"])
              for r in reports.check_totals(rep).collect()}
    assert totals == {"dep/tests_results/a.json": (2, 1, 1, 50.0, True), "dep/data_quality_results/b.json": (0, 0, 0, 0.0, True)}
    latest = reports.latest_check_reports(rep).first()
    assert latest["path"] == "dep/data_quality_results/b.json"
    freq = {r["test_name"]: (r["runs"], r["failures"]) for r in reports.failing_check_frequency(reports.check_rows(rep)).collect()}
    assert freq == {"x": (1, 0), "y": (1, 1)}
