"""Landings that replace each other, strict reading, audits and clean-up. All listings are made up for the tests."""

import datetime as dt
import json

import pytest

from refinery.operators import layers
from refinery.plans import storage
from refinery.plans.refresh import LayerPaths, consume_landing, refresh_gold, refresh_silver
from refinery.schema import LISTING_SCHEMA
from refinery.sources import files
from tests.test_layers import frame, listing


def test_landed_files_lose_no_record_in_silence(spark, scratch):
    lines = ['{"id":"a"}{"id":"b"}', '{"id":"c"} trailing', '{"id":"d","latitude":1.5,"other":1}', "", "  ", "[]",
             '[{"id":"e"},{"id":"f"}]', "7", '{"id":']
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(scratch + "/landing/run")
    rows = files.read_json_lines(spark, scratch + "/landing/run", LISTING_SCHEMA).collect()
    assert sorted((r["id"] or "", r["latitude"]) for r in rows) == [
        ("", None), ("", None), ("", None), ("", None), ("d", 1.5), ("e", None), ("f", None)
    ]
    paths = LayerPaths(scratch + "/layers")
    consume_landing(spark, scratch + "/landing/*", paths)
    assert {r["id"] for r in spark.read.parquet(paths.bronze).collect()} == {"d", "e", "f"}
    assert files.read_csv(spark, paths.quarantine, LISTING_SCHEMA).count() == 4


def serve(folder, answers):
    for page, (status, body) in answers.items():
        (folder / f"{page}.http").write_text(f"HTTP/1.1 {status} recorded\r\n\r\n{body}", newline="")
    return f"file://{folder}/{{page}}.http"


def test_audit_counts_differences_and_goes_on_after_unreadable_layers(spark, scratch):
    rows = [listing(id=i, state="s", brewery_type="micro", latitude=float("nan")) for i in "abc"]
    landing, paths = frame(spark, rows), LayerPaths(scratch)
    audit = lambda: {r["layer"]: tuple(r)[1:] for r in storage.audit_layers(spark, landing, paths).collect()}
    unknown = (None, None, None, None, False)
    assert audit() == {"bronze": (0, 3, 3, 0, False), "silver": unknown, "gold": unknown}
    files.write_parquet(layers.bronze_rows(landing), paths.bronze)
    refresh_silver(spark, paths)
    assert audit() == {"bronze": (3, 3, 0, 0, True), "silver": (3, 3, 0, 0, True), "gold": (0, 1, 1, 0, False)}
    refresh_gold(spark, paths)
    doubled = layers.bronze_rows(landing).unionByName(layers.bronze_rows(landing).where("id = 'a'"))
    files.write_parquet(doubled, paths.bronze)
    assert audit() == {"bronze": (4, 3, 0, 1, False), "silver": (3, 4, 1, 0, False), "gold": (1, 1, 0, 0, True)}


@pytest.fixture()
def months(spark):
    rows = [listing(id=f"m{m}", run_id=m, landed_at=dt.datetime(2025, m, 5)) for m in (1, 2, 3, 3)]
    return frame(spark, [*rows, listing(id=None, run_id=1, landed_at=dt.datetime(2025, 1, 6))])
