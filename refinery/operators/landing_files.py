"""Operators over landed JSON Lines held as a table of lines (``line_id, file_name, line_no, line``).

Each line is parsed once into a VARIANT; objects and arrays of objects give
listing records, anything else that is not blank is a broken line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.functions import json as J
from refinery.functions.columns import count_where
from refinery.schema import REQUIRED_COLUMNS


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds ``kind`` ('empty', 'object', 'array', 'scalar', 'broken') and the parsed ``value``."""
    return lines.withColumn("kind", J.json_kind("line")).withColumn("value", J.parse("line"))


def line_objects(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Every JSON object of the lines: object lines and the objects inside array lines."""
    classified = classify_lines(lines)
    elements = F.when(F.col("kind") == "object", F.array(F.col("value"))).when(
        F.col("kind") == "array", J.as_array("value")
    )
    return (
        classified.select(*keep, F.explode(elements).alias("record"))
        .where(J.is_object("record"))
    )


def file_profile(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, blank lines, object lines, array lines, broken lines and last line number."""
    kind = J.json_kind("line")
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        count_where(kind == "empty").alias("empty_lines"),
        count_where(kind == "object").alias("object_lines"),
        count_where(kind == "array").alias("array_lines"),
        count_where(kind.isin("scalar", "broken")).alias("broken_lines"),
        F.max("line_no").cast("long").alias("max_line_no"),
    )


def scan_lines(lines: DataFrame, nan_text: bool = True) -> DataFrame:
    """Permissive scan under the fixed listing schema, one row per record.

    Blank lines give nothing. An object gives one row; an array of objects one
    row per object (``element_no`` from 1). Any other line gives one all-NULL
    row marked ``malformed``, bound for quarantine. Coordinates take JSON
    numbers; the text 'NaN' is NaN and other text NULL.
    """
    classified = classify_lines(lines).where(F.col("kind") != "empty")
    arr = J.as_array("value")
    all_objects = F.forall(arr, lambda e: J.is_object(e))
    good = (F.col("kind") == "object") | ((F.col("kind") == "array") & F.coalesce(all_objects, F.lit(False)))
    elements = F.when(F.col("kind") == "object", F.array(F.col("value"))).when(good, arr).otherwise(
        F.array(F.lit(None).cast("variant"))
    )
    exploded = classified.select(
        "line_id", (~good).alias("malformed"), F.posexplode(elements).alias("_pos", "record")
    )
    return exploded.select(
        "line_id",
        (F.col("_pos") + 1).cast("int").alias("element_no"),
        "malformed",
        *J.typed_listing("record", nan_text=nan_text),
    )


def _type_class(v) -> F.Column:
    t = J.variant_type(v)
    return (
        F.when(J.is_json_null(v), F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "DOUBLE", F.lit("fraction"))
        # Integers become decimals only beyond the range of BIGINT, so a smaller decimal was written as 40.0.
        .when(
            t.startswith("DECIMAL") & (t.rlike(",[1-9]") | F.try_variant_get(v, "$", "bigint").isNotNull()),
            F.lit("fraction"),
        )
        .when(t.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL)"), F.lit("integer"))
        .otherwise(F.lit("other"))
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Inferred type of every top-level key of the landed objects, as ``field_name, data_type``.

    STRING if any value is a string; DOUBLE if numbers include a fraction or
    exponent; BIGINT if all are integers; BOOLEAN if all are booleans; STRING
    for mixtures and keys only seen as null. A ``_corrupt_record`` row is
    added when some non-blank line is not JSON.
    """
    objects = line_objects(lines, keep=())
    entries = objects.select(F.explode(J.as_object("record")).alias("field_name", "value"))
    cls = _type_class(F.col("value"))
    per_key = entries.groupBy("field_name").agg(
        count_where(cls == "string").alias("s"),
        count_where(cls == "fraction").alias("f"),
        count_where(cls == "integer").alias("i"),
        count_where(cls == "boolean").alias("b"),
        count_where(cls == "other").alias("o"),
    )
    numbers = F.col("f") + F.col("i")
    data_type = (
        F.when(F.col("s") > 0, F.lit("STRING"))
        .when((F.col("b") + F.col("o") == 0) & (F.col("f") > 0), F.lit("DOUBLE"))
        .when((F.col("b") + F.col("o") == 0) & (F.col("i") > 0), F.lit("BIGINT"))
        .when((numbers + F.col("o") == 0) & (F.col("b") > 0), F.lit("BOOLEAN"))
        .otherwise(F.lit("STRING"))
    )
    fields = per_key.select("field_name", data_type.alias("data_type"))
    corrupt = (
        lines.where(J.json_kind("line") == "broken")
        .limit(1)
        .select(F.lit("_corrupt_record").alias("field_name"), F.lit("STRING").alias("data_type"))
    )
    return fields.unionByName(corrupt)


def missing_columns(lines: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Per file, the required columns that none of its objects carries as a key."""
    objects = line_objects(lines, keep=("file_name",))
    keys = F.map_keys(J.as_object("record"))
    present = objects.groupBy("file_name").agg(
        *[F.max(F.array_contains(keys, c)).alias(f"_has_{i}") for i, c in enumerate(required)]
    )
    files = lines.select("file_name").distinct()
    found = files.join(present, "file_name", "left")
    missing = F.array_compact(
        F.array(
            *[
                F.when(~F.coalesce(F.col(f"_has_{i}"), F.lit(False)), F.lit(c))
                for i, c in enumerate(required)
            ]
        )
    )
    return found.select("file_name", F.explode(missing).alias("missing_column"))


