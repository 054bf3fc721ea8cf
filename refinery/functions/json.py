"""JSON text handling through Spark's VARIANT type.

Bodies and lines are parsed once with ``try_parse_json`` (NULL for anything
that is not valid JSON); kinds, keys and typed fields are then read from the
variant with built-in functions, so no Python runs per record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from refinery.functions.columns import col
from refinery.schema import COORDINATE_COLUMNS, LISTING_COLUMNS

_NUMERIC_TYPE = "^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"
_END = "~end~"
_EMPTY_VARIANT_MAP = "cast(map() as map<string,variant>)"


def parse(text: str | Column) -> Column:
    """Parse JSON text (outer white space ignored); NULL when it is not exactly one valid JSON value.

    Spark's parser ignores what follows the first value. The text is therefore
    parsed as the first element of an array that a marker must close.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), col(text), F.lit(f',"{_END}"]')))
    single = lambda items: F.when(
        (F.size(items) == 2) & (F.try_variant_get(F.get(items, F.lit(1)), "$", "string") == _END), F.get(items, F.lit(0))
    )
    return F.transform(F.array(as_array(wrapped)), single)[0]


def variant_type(v: str | Column) -> Column:
    """Type name of a variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, OBJECT<...>, ARRAY<...>, VOID."""
    return F.schema_of_variant(col(v))


def field(v: str | Column, key: str) -> Column:
    """The value under a top-level key as a variant; NULL when missing or when ``v`` is not an object."""
    return F.try_variant_get(col(v), f"$['{key}']", "variant")


def as_array(v: str | Column) -> Column:
    """``array<variant>`` when the value is a JSON array, else NULL."""
    return F.try_variant_get(col(v), "$", "array<variant>")


def as_object(v: str | Column) -> Column:
    """``map<string,variant>`` of an object's entries (null values kept), else NULL."""
    return F.try_variant_get(col(v), "$", "map<string,variant>")


def object_or_empty(v: str | Column) -> Column:
    return F.coalesce(as_object(v), F.expr(_EMPTY_VARIANT_MAP))


def is_object(v: str | Column) -> Column:
    return as_object(v).isNotNull()


def is_json_null(v: str | Column) -> Column:
    return F.coalesce(F.is_variant_null(col(v)), F.lit(False))


def is_number(v: str | Column) -> Column:
    return F.coalesce(variant_type(v).rlike(_NUMERIC_TYPE), F.lit(False))


def is_string(v: str | Column) -> Column:
    return F.coalesce(variant_type(v) == "STRING", F.lit(False))


def is_boolean(v: str | Column) -> Column:
    return F.coalesce(variant_type(v) == "BOOLEAN", F.lit(False))


def text_value(v: str | Column) -> Column:
    """A scalar as text: strings unchanged, numbers and booleans as their JSON text; NULL otherwise."""
    v = col(v)
    scalar = is_string(v) | is_number(v) | is_boolean(v)
    return F.when(scalar, F.try_variant_get(v, "$", "string"))


def string_value(v: str | Column) -> Column:
    """Only a JSON string, as text."""
    v = col(v)
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def number_value(v: str | Column, nan_text: bool = False) -> Column:
    """A JSON number as DOUBLE; text gives NULL, or NaN for the text 'NaN' when ``nan_text``."""
    v = col(v)
    out = F.when(is_number(v), F.try_variant_get(v, "$", "double"))
    if nan_text:
        out = out.when(string_value(v) == "NaN", F.lit(float("nan")))
    return out


def typed_listing(v: str | Column, nan_text: bool = False) -> list[Column]:
    """The sixteen listing columns read from a record variant under the fixed schema.

    Missing keys, JSON null and non-object records give NULL; extra keys are
    ignored; coordinates take JSON numbers only.
    """
    out = []
    for name in LISTING_COLUMNS:
        value = field(v, name)
        if name in COORDINATE_COLUMNS:
            out.append(number_value(value, nan_text).alias(name))
        else:
            out.append(text_value(value).alias(name))
    return out


def json_kind(text: str | Column) -> Column:
    """Classify text as 'empty', 'object', 'array', 'scalar' or 'broken'."""
    text = col(text)
    v = parse(text)
    t = variant_type(v)
    return (
        F.when(text.isNull() | text.rlike("^\\s*$"), F.lit("empty"))
        .when(v.isNull(), F.lit("broken"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("scalar"))
    )


def array_length(v: str | Column) -> Column:
    """Number of elements when the variant is an array, else NULL."""
    return F.array_size(as_array(v)).cast("int")


def payload_elements(body: str | Column) -> Column:
    """Elements of a body that is a non-empty JSON array, else NULL."""
    arr = as_array(parse(body))
    return F.when(F.array_size(arr) > 0, arr)
