"""Plan checks: SQL-side jobs run without Python evaluation and read only the columns they need."""

import inspect

import pytest

from refinery.plans import api, history, landing_files, listings, reports

# Jobs whose plans are inspected without running writes; the REST fetch runs Python by design.
MODULES = (listings, history, api, landing_files, reports)
SKIP = {"live_endpoint_fetch", "listing_duplicate_clusters", "silver", "gold", "current_listing"}


def jobs():
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in SKIP:
                if list(inspect.signature(fn).parameters) == ["spark", "base_dir"]:
                    yield pytest.param(fn, id=name)


@pytest.mark.parametrize("fn", list(jobs()))
def test_no_python_evaluation(spark, sf001, fn):
    plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_late_rows_read_four_columns(spark, sf001):
    plan = history.late_version_rows(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:string,run_id:bigint,landed_at:timestamp_ntz,updated_at:timestamp_ntz>" in plan


def test_url_filter_reaches_the_scan(spark, sf001):
    plan = listings.valid_url_rows(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(website_url,http://)" in plan
