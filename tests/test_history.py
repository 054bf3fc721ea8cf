import datetime as dt

from refinery.operators import history
from refinery.schema import LANDING_SCHEMA

from tests.test_layers import frame, listing

T0 = dt.datetime(2025, 1, 1, 6)


def row(id_, run, landed_h, updated_h=None, **kw):
    return listing(id=id_, run_id=run, landed_at=T0 + dt.timedelta(hours=landed_h),
                   updated_at=None if updated_h is None else T0 + dt.timedelta(hours=updated_h), **kw)


def test_current_version_prefers_newest_update_and_ignores_order(spark):
    rows = [row("a", 1, 0, 5, name="new"), row("a", 2, 24, 1, name="late old"), row("a", 3, 48, None, name="no time"),
            row("b", 1, 0, None, name="only"), row(None, 1, 0, 9, name="no id")]
    forward = history.current_versions(frame(spark, rows))
    backward = history.current_versions(frame(spark, list(reversed(rows))))
    got = {r["id"]: r["name"] for r in forward.collect()}
    assert got == {"a": "new", "b": "only"}
    assert sorted(map(tuple, forward.collect()), key=str) == sorted(map(tuple, backward.collect()), key=str)


def test_merge_is_idempotent(spark):
    updates = frame(spark, [row("a", 1, 0, 5, name="x"), row("b", 1, 0, 1, name="y")])
    once = history.merge_current(None, updates)
    twice = history.merge_current(once, updates)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_late_version_rows(spark):
    rows = [row("a", 1, 0, 10), row("a", 2, 24, 5), row("a", 2, 24, 5), row("a", 3, 48, 20), row("b", 1, 0, 1)]
    late = history.late_version_rows(frame(spark, rows)).collect()
    assert len(late) == 2
    assert all(r["newer_updated_at"] == T0 + dt.timedelta(hours=10) for r in late)


def test_run_reconciliation(spark):
    rows = [row("a", 1, 0), row("a", 1, 0), row(None, 1, 0), row("b", 2, 24)]
    got = {r["run_id"]: tuple(r)[1:] for r in history.run_reconciliation(frame(spark, rows)).collect()}
    assert got == {1: (3, 1, 2, 1, 1), 2: (1, 0, 1, 1, 0)}


def test_type_mix_drift_is_a_distance(spark):
    rows = [row("a", 1, 0, brewery_type="micro"), row("b", 1, 0, brewery_type="bar"),
            row("c", 2, 24, brewery_type="micro"), row(None, 3, 48)]
    got = {r["run_id"]: r["tv_distance"] for r in history.type_mix_drift(frame(spark, rows)).collect()}
    assert got == {2: 0.5}


def test_gold_change_between_runs(spark):
    rows = [row("a", 1, 0, state="S", brewery_type="micro"), row("b", 2, 24, state="S", brewery_type="bar")]
    got = sorted(tuple(r) for r in history.gold_change_between_runs(frame(spark, rows)).collect())
    assert got == [(2, 1, "S", "bar", 0, 1, 1), (2, 1, "S", "micro", 1, 0, -1)]


def test_landing_schema_columns():
    assert LANDING_SCHEMA.names[-3:] == ["run_id", "landed_at", "updated_at"]
