"""Queries over the fetched API pages: payload checks, paged crawls and typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refinery import tables
from refinery.operators import api
from refinery.session import new_work_dir
from refinery.sources import rest


def payload_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every response body classified as an acceptable payload (non-empty JSON array) or not."""
    return api.payload_validation(tables.api_pages(spark, base_dir))


# A body's element count when it parses as a JSON array.
ELEMENTS_SQL = "CASE WHEN try(json_valid(body)) AND json_type(body) = 'ARRAY' THEN CAST(json_array_length(body) AS INTEGER) END"

PAYLOAD_VALIDATION_SQL = f"""
SELECT page_id, coalesce(n > 0, false) AS valid, n AS element_count
FROM (SELECT page_id, {ELEMENTS_SQL} AS n FROM api_pages)
"""

CRAWL_CTE = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT fetch_id, page, page_id, run_id, requested_at, http_status, {ELEMENTS_SQL} AS n,
           count(*) OVER (PARTITION BY fetch_id, page) AS attempts,
           row_number() OVER (PARTITION BY fetch_id, page ORDER BY requested_at DESC, page_id DESC) AS rn
    FROM api_pages
  ) WHERE rn = 1
),
kinds AS (
  SELECT *, CASE WHEN n = 0 THEN 'empty' WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                 WHEN n > 0 THEN 'records' ELSE 'bad_payload' END AS kind
  FROM latest
),
gaps AS (
  SELECT fetch_id, min(p) AS gap FROM (
    SELECT fetch_id, page + 1 AS p FROM kinds k
    WHERE NOT EXISTS (SELECT 1 FROM kinds k2 WHERE k2.fetch_id = k.fetch_id AND k2.page = k.page + 1)
    UNION ALL
    SELECT fetch_id, 1 FROM kinds GROUP BY fetch_id HAVING min(page) <> 1
  ) GROUP BY fetch_id
),
stops AS (
  SELECT fetch_id, arg_min(page, page) AS stop, arg_min(kind, page) AS stop_kind FROM kinds WHERE kind <> 'records' GROUP BY fetch_id
),
crawls AS (
  SELECT a.fetch_id, a.run_id, a.requests, r.retried_pages,
         CASE WHEN s.stop IS NULL OR (g.gap IS NOT NULL AND g.gap < s.stop) THEN g.gap ELSE s.stop END AS end_page,
         CASE WHEN s.stop IS NULL OR (g.gap IS NOT NULL AND g.gap < s.stop) THEN 'no_more_pages'
              WHEN s.stop_kind = 'empty' THEN 'empty_page' ELSE s.stop_kind END AS outcome
  FROM (SELECT fetch_id, max(run_id) AS run_id, CAST(count(*) AS BIGINT) AS requests FROM api_pages GROUP BY fetch_id) a
  JOIN (SELECT fetch_id, CAST(count(*) FILTER (WHERE attempts > 1) AS BIGINT) AS retried_pages FROM kinds GROUP BY fetch_id) r USING (fetch_id)
  LEFT JOIN gaps g USING (fetch_id) LEFT JOIN stops s USING (fetch_id)
),
read AS (SELECT k.*, c.outcome FROM kinds k JOIN crawls c USING (fetch_id) WHERE k.page < c.end_page)
"""


def paged_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The record pages each non-aborted crawl delivers, in page order."""
    return api.paged_fetch(tables.api_pages(spark, base_dir))


PAGED_FETCH_SQL = CRAWL_CTE + """
SELECT fetch_id, run_id, CAST(page AS INTEGER) AS page, requested_at, n AS record_count
FROM read WHERE outcome IN ('empty_page', 'no_more_pages')
"""


def fetch_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per crawl: requests, retried pages, records delivered and why it ended."""
    return api.fetch_run_summary(tables.api_pages(spark, base_dir))


FETCH_RUN_SUMMARY_SQL = CRAWL_CTE + """
SELECT c.fetch_id, c.run_id, c.requests, c.retried_pages,
       CASE WHEN c.outcome IN ('empty_page', 'no_more_pages')
            THEN CAST(coalesce((SELECT sum(n) FROM read r WHERE r.fetch_id = c.fetch_id), 0) AS BIGINT) END AS records,
       c.outcome
FROM crawls c
"""


def payload_records_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of every acceptable payload under the fixed 16-column listing schema."""
    pages = tables.api_pages(spark, base_dir)
    return api.typed_records(api.payload_records(pages))


def head_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five records of each acceptable payload and their ids."""
    return api.head_records(tables.api_pages(spark, base_dir), 5)


HEAD_RECORDS_SQL = f"""
WITH p AS (SELECT page_id, body FROM api_pages WHERE coalesce(({ELEMENTS_SQL}) > 0, false)),
e AS (SELECT page_id, CAST(i AS INTEGER) AS position, json_extract(body, '$[' || (i - 1) || ']') AS r FROM p, range(1, 6) t(i)
      WHERE i <= json_array_length(body))
SELECT page_id, position,
       CASE WHEN json_type(r) = 'OBJECT' AND json_type(r, '$.id') = 'VARCHAR' THEN json_extract_string(r, '$.id') END AS id
FROM e
"""


def required_keys_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Required keys absent from the first five records of each acceptable payload."""
    return api.missing_required_keys(tables.api_pages(spark, base_dir))


REQUIRED_KEYS_SAMPLE_SQL = f"""
WITH p AS (SELECT page_id, body FROM api_pages WHERE coalesce(({ELEMENTS_SQL}) > 0, false)),
e AS (SELECT page_id, CAST(i AS INTEGER) AS position, json_extract(body, '$[' || (i - 1) || ']') AS r FROM p, range(1, 6) t(i)
      WHERE i <= json_array_length(body)),
k AS (SELECT unnest(['id', 'name', 'brewery_type']) AS missing_key)
SELECT page_id, position, missing_key FROM e, k
WHERE json_type(r) <> 'OBJECT' OR NOT list_contains(json_keys(r), missing_key)
"""


def record_key_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which keys the API records carry and how often each is missing, null or mistyped."""
    return api.record_key_profile(tables.api_pages(spark, base_dir))


def rejected_crawls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crawls whose payloads are rejected, with the page and reason."""
    return api.rejected_crawls(tables.api_pages(spark, base_dir))


def typed_field_sql(c: str) -> str:
    t = f"json_type(r, '$.\"{c}\"')"
    if c in ("longitude", "latitude"):
        return f"CASE WHEN {t} IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(r, '$.\"{c}\"') AS DOUBLE) END AS {c}"
    return (
        f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(r, '$.\"{c}\"') "
        f"WHEN {t} IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'BOOLEAN') THEN CAST(json_extract(r, '$.\"{c}\"') AS VARCHAR) END AS {c}"
    )


PAYLOAD_RECORDS_TYPED_SQL = f"""
WITH p AS (SELECT page_id, body FROM api_pages WHERE coalesce(({ELEMENTS_SQL}) > 0, false)),
e AS (SELECT page_id, CAST(i AS INTEGER) AS record_no, json_extract(body, '$[' || (i - 1) || ']') AS r
      FROM p, range(1, CAST((SELECT max(json_array_length(body)) FROM p) AS BIGINT) + 1) t(i) WHERE i <= json_array_length(body))
SELECT page_id, record_no, """ + ", ".join(typed_field_sql(c) for c in (
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "city", "state_province", "postal_code",
    "country", "longitude", "latitude", "phone", "website_url", "state", "street")) + """
FROM e
"""


def live_endpoint_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetch the recorded crawls again from their live endpoints, on the executors.

    The plan repeats every crawl of the page log up to one page past its last
    recorded page. Fetched pages are landed once and returned as stored.
    Unreachable endpoints give rows with an ``error`` and no status.
    """
    plan = rest.crawl_plan(tables.api_pages(spark, base_dir))
    policy = rest.FetchPolicy(timeout=5.0, retries=2, backoff=0.2, requests_per_second=50.0)
    path = new_work_dir(spark, "live_fetch") + "/pages"
    rest.fetch_requests(plan, policy).drop("page_id").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_LISTING_KEYS = ", ".join(f"'{c}'" for c in (
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "city", "state_province", "postal_code",
    "country", "longitude", "latitude", "phone", "website_url", "state", "street"))

RECORD_KEY_PROFILE_SQL = f"""
WITH p AS (SELECT page_id, body FROM api_pages WHERE coalesce(({ELEMENTS_SQL}) > 0, false)),
e AS (SELECT json_extract(body, '$[' || (i - 1) || ']') AS r
      FROM p, range(1, CAST((SELECT max(json_array_length(body)) FROM p) AS BIGINT) + 1) t(i) WHERE i <= json_array_length(body)),
recs AS (SELECT r FROM e WHERE json_type(r) = 'OBJECT'),
kv AS (SELECT k, json_type(r, '$."' || k || '"') AS t FROM recs, unnest(json_keys(r)) u(k)),
counted AS (
  SELECT k AS key_name, count(*) AS w, count(*) FILTER (WHERE t = 'NULL') AS n,
         count(*) FILTER (WHERE t = 'VARCHAR') AS s, count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS num
  FROM kv GROUP BY k
),
names AS (SELECT DISTINCT key_name FROM (SELECT key_name FROM counted UNION ALL SELECT unnest([{_LISTING_KEYS}])))
SELECT names.key_name, CAST((SELECT count(*) FROM recs) AS BIGINT) AS total_records,
       CAST(coalesce(w, 0) AS BIGINT) AS records_with_key, CAST(coalesce(n, 0) AS BIGINT) AS null_values,
       CAST(coalesce(s, 0) AS BIGINT) AS string_values, CAST(coalesce(num, 0) AS BIGINT) AS number_values,
       CAST(coalesce(w, 0) - coalesce(n, 0) - coalesce(s, 0) - coalesce(num, 0) AS BIGINT) AS other_values
FROM names LEFT JOIN counted USING (key_name)
"""


REJECTED_CRAWLS_SQL = CRAWL_CTE + """
SELECT fetch_id, run_id, end_page AS page, outcome AS reason FROM crawls WHERE outcome IN ('http_error', 'bad_payload')
"""


def fetch_pacing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per crawl: request gaps and retry delays, to tune timeouts and rate limits."""
    return api.fetch_pacing(tables.api_pages(spark, base_dir))


FETCH_PACING_PROFILE_SQL = """
WITH g AS (
  SELECT fetch_id, run_id, requested_at,
         epoch_us(requested_at) - epoch_us(lag(requested_at) OVER (PARTITION BY fetch_id ORDER BY requested_at, page_id)) AS gap_us
  FROM api_pages
),
r AS (
  SELECT fetch_id,
         epoch_us(requested_at) - epoch_us(lag(requested_at) OVER (PARTITION BY fetch_id, page ORDER BY requested_at, page_id)) AS delay_us
  FROM api_pages
),
rs AS (SELECT fetch_id, CAST(count(delay_us) AS BIGINT) AS retries, avg(delay_us) / 1e6 AS mean_retry_delay_seconds FROM r GROUP BY fetch_id)
SELECT g.fetch_id, max(run_id) AS run_id, CAST(count(*) AS BIGINT) AS requests,
       (epoch_us(max(requested_at)) - epoch_us(min(requested_at))) / 1e6 AS elapsed_seconds,
       avg(gap_us) / 1e6 AS mean_gap_seconds, max(gap_us) / 1e6 AS max_gap_seconds,
       any_value(rs.retries) AS retries, any_value(rs.mean_retry_delay_seconds) AS mean_retry_delay_seconds
FROM g JOIN rs USING (fetch_id)
GROUP BY g.fetch_id
"""
