import math

from refinery.operators import landing_files

LINE_SCHEMA = "line_id long, file_name string, line_no long, line string"


def lines(spark, texts, file_name="landing/run=001/part-0.json"):
    return spark.createDataFrame([(i, file_name, i + 1, t) for i, t in enumerate(texts)], LINE_SCHEMA)


# Made-up landed lines: good, torn, blank, arrays and quoted coordinates.
TEXTS = [
    '{"id":"a","name":"A","brewery_type":"micro","latitude":1.5,"longitude":2}',
    '{"id":"b","latitude":"NaN","longitude":"12.5","brewery_count":3}',
    '{"id":"c","name":"torn',
    "   ",
    '[{"id":"d"},{"id":"e","name":"E"}]',
    "[1, 2]",
    "7",
]


def test_scan_lines(spark):
    rows = {(r["line_id"], r["element_no"]): r for r in landing_files.scan_lines(lines(spark, TEXTS)).collect()}
    assert set(rows) == {(0, 1), (1, 1), (2, 1), (4, 1), (4, 2), (5, 1), (6, 1)}
    assert rows[(0, 1)]["longitude"] == 2.0 and rows[(0, 1)]["malformed"] is False
    assert math.isnan(rows[(1, 1)]["latitude"]) and rows[(1, 1)]["longitude"] is None
    assert rows[(2, 1)]["malformed"] is True and rows[(2, 1)]["id"] is None
    assert rows[(4, 2)]["name"] == "E"
    assert rows[(5, 1)]["malformed"] is True and rows[(6, 1)]["malformed"] is True


def test_file_profile(spark):
    row = landing_files.file_profile(lines(spark, TEXTS)).first()
    assert (row["lines"], row["empty_lines"], row["object_lines"], row["array_lines"], row["broken_lines"]) == (7, 1, 2, 2, 2)
    assert row["max_line_no"] == 7


def test_infer_schema(spark):
    texts = ['{"a":1,"b":"x","c":1.5,"d":true,"e":null}', '{"a":2,"c":3,"d":false,"f":1}', '{"f":"s"}', "oops"]
    got = {r["field_name"]: r["data_type"] for r in landing_files.infer_schema(lines(spark, texts)).collect()}
    assert got == {"a": "BIGINT", "b": "STRING", "c": "DOUBLE", "d": "BOOLEAN", "e": "STRING", "f": "STRING",
                   "_corrupt_record": "STRING"}


def test_missing_columns_per_file(spark):
    df = lines(spark, ['{"id":null,"name":"a","brewery_type":"x","latitude":1}'], "f1").unionByName(
        lines(spark, ["broken"], "f2")
    )
    got = sorted((r["file_name"], r["missing_column"]) for r in landing_files.missing_columns(df).collect())
    assert got == [("f1", "longitude")] + [("f2", c) for c in sorted(["id", "name", "brewery_type", "latitude", "longitude"])]
