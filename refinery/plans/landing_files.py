"""Queries over landed JSON Lines files held as a table of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refinery import tables
from refinery.operators import landing_files


def landing_json_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed lines read permissively under the fixed schema; broken lines become all-NULL rows."""
    return landing_files.scan_lines(tables.landing_lines(spark, base_dir))


def landing_json_infer(spark: SparkSession, base_dir: str) -> DataFrame:
    """The schema a reader without a declared schema would infer from the landed lines."""
    return landing_files.infer_schema(tables.landing_lines(spark, base_dir))


def required_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file, the required listing columns it would lack when read without a schema."""
    return landing_files.missing_columns(tables.landing_lines(spark, base_dir))


def landing_file_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: record, blank and broken line counts."""
    return landing_files.file_profile(tables.landing_lines(spark, base_dir))


_KIND = """CASE WHEN line IS NULL OR regexp_matches(line, '^\\s*$') THEN 'empty'
     WHEN NOT coalesce(try(json_valid(line)), false) THEN 'broken'
     WHEN json_type(line) = 'OBJECT' THEN 'object' WHEN json_type(line) = 'ARRAY' THEN 'array' ELSE 'broken' END"""

LANDING_FILE_PROFILE_SQL = f"""
SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE k = 'empty') AS BIGINT) AS empty_lines,
       CAST(count(*) FILTER (WHERE k = 'object') AS BIGINT) AS object_lines,
       CAST(count(*) FILTER (WHERE k = 'array') AS BIGINT) AS array_lines,
       CAST(count(*) FILTER (WHERE k = 'broken') AS BIGINT) AS broken_lines,
       CAST(max(line_no) AS BIGINT) AS max_line_no
FROM (SELECT file_name, line_no, {_KIND} AS k FROM landing_lines)
GROUP BY file_name
"""

REQUIRED_COLUMNS_SQL = f"""
WITH k AS (SELECT file_name, line, {_KIND} AS kind FROM landing_lines),
objs AS (
  SELECT file_name, try_cast(line AS JSON) AS o FROM k WHERE kind = 'object'
  UNION ALL
  SELECT file_name, unnest(try_cast(line AS JSON[])) AS o FROM k WHERE kind = 'array'
),
keys AS (SELECT DISTINCT file_name, unnest(json_keys(o)) AS key FROM objs WHERE json_type(o) = 'OBJECT'),
req AS (SELECT unnest(['id', 'name', 'brewery_type', 'latitude', 'longitude']) AS missing_column)
SELECT f.file_name, r.missing_column
FROM (SELECT DISTINCT file_name FROM landing_lines) f, req r
WHERE NOT EXISTS (SELECT 1 FROM keys WHERE keys.file_name = f.file_name AND keys.key = r.missing_column)
"""


def _scan_field_sql(c: str) -> str:
    t = f"json_type(r, '$.\"{c}\"')"
    v = f"json_extract(r, '$.\"{c}\"')"
    if c in ("longitude", "latitude"):
        return (
            f"CASE WHEN {t} IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST({v} AS DOUBLE) "
            f"WHEN {t} = 'VARCHAR' AND json_extract_string(r, '$.\"{c}\"') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS {c}"
        )
    return (
        f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(r, '$.\"{c}\"') "
        f"WHEN {t} IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'BOOLEAN') THEN CAST({v} AS VARCHAR) END AS {c}"
    )


_LISTING_NAMES = (
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "city", "state_province", "postal_code",
    "country", "longitude", "latitude", "phone", "website_url", "state", "street",
)

LANDING_JSON_SCAN_SQL = f"""
WITH k AS (SELECT line_id, line, {_KIND} AS kind FROM landing_lines),
arrays AS (
  SELECT line_id, line, len(list_filter(try_cast(line AS JSON[]), lambda x: json_type(x) <> 'OBJECT')) = 0 AS all_objects
  FROM k WHERE kind = 'array'
),
recs AS (
  SELECT line_id, 1 AS element_no, false AS malformed, try_cast(line AS JSON) AS r FROM k WHERE kind = 'object'
  UNION ALL
  SELECT line_id, CAST(i AS INTEGER), false, json_extract(line, '$[' || (i - 1) || ']')
  FROM arrays, range(1, CAST((SELECT coalesce(max(json_array_length(line)), 0) FROM arrays) AS BIGINT) + 1) t(i)
  WHERE all_objects AND i <= json_array_length(line)
  UNION ALL
  SELECT line_id, 1, true, NULL FROM arrays WHERE NOT all_objects
  UNION ALL
  SELECT line_id, 1, true, NULL FROM k WHERE kind = 'broken'
)
SELECT line_id, CAST(element_no AS INTEGER) AS element_no, malformed, """ + ", ".join(_scan_field_sql(c) for c in _LISTING_NAMES) + """
FROM recs
"""
