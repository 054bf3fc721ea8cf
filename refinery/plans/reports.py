"""Queries over the stored quality summaries and check-run reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refinery import tables
from refinery.operators import reports


def _summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.quality_summaries(tables.quality_summaries(spark, base_dir))


def quality_summary_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per quality summary document: run time, verdict and layer sizes."""
    return _summaries(spark, base_dir).select(*reports.SUMMARY_COLUMNS)


def quality_summary_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality summary documents that could not be parsed, with the reason."""
    return reports.rejected_documents(tables.quality_summaries(spark, base_dir))


_DOCS_CTE = """
WITH docs AS (
  SELECT path, split_part(path, '/', 1) AS deployment, CAST(content AS JSON) AS doc
  FROM quality_summaries WHERE coalesce(try(json_valid(content)), false) AND json_type(content) = 'OBJECT'
),
s AS (
  SELECT path, deployment, try_cast(json_extract_string(doc, '$.execution_date') AS TIMESTAMP) AS execution_date,
         try_cast(json_extract_string(doc, '$.overall_success') AS BOOLEAN) AS overall_success,
         try_cast(json_extract(doc, '$.layer_results.bronze.total_records') AS BIGINT) AS bronze_records,
         try_cast(json_extract(doc, '$.layer_results.silver.total_records') AS BIGINT) AS silver_records,
         try_cast(json_extract(doc, '$.layer_results.gold.total_records') AS BIGINT) AS gold_records,
         doc
  FROM docs
),
summaries AS (SELECT * FROM s WHERE execution_date IS NOT NULL)
"""

QUALITY_SUMMARY_SCAN_SQL = _DOCS_CTE + """
SELECT path, deployment, execution_date, overall_success, bronze_records, silver_records, gold_records FROM summaries
"""


def latest_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per deployment, the most recent summary by recorded run time."""
    latest = reports.latest_summaries(_summaries(spark, base_dir))
    return latest.select("deployment", "path", "execution_date", "overall_success")


LATEST_QUALITY_SUMMARY_SQL = _DOCS_CTE + """
SELECT deployment, path, execution_date, overall_success FROM (
  SELECT *, row_number() OVER (PARTITION BY deployment ORDER BY execution_date DESC, path DESC) AS rn FROM summaries
) WHERE rn = 1
"""


def layer_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pass/fail per layer of each deployment's latest summary."""
    return reports.layer_status(reports.latest_summaries(_summaries(spark, base_dir)))


def quality_metric_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every numeric metric of each deployment's latest summary, duplicate share recomputed."""
    return reports.metric_listing(reports.latest_summaries(_summaries(spark, base_dir)))


def overall_verdict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per summary: the source verdict, a corrected verdict and whether the stored verdict matches."""
    return reports.verdicts(_summaries(spark, base_dir))


def quality_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per deployment and day, the key metrics of the day's last summary."""
    return reports.daily_trend(_summaries(spark, base_dir))


QUALITY_TREND_SQL = _DOCS_CTE + """
SELECT deployment, CAST(execution_date AS DATE) AS day, path,
       try_cast(json_extract(doc, '$.layer_results.bronze.checks.null_checks.id.null_count') AS BIGINT) AS bronze_null_ids,
       try_cast(json_extract(doc, '$.layer_results.silver.checks.duplicates.count') AS BIGINT) AS silver_duplicates,
       try_cast(json_extract(doc, '$.layer_results.silver.checks.website_url_format.valid_percentage') AS DOUBLE) AS url_valid_percentage,
       try_cast(json_extract(doc, '$.layer_results.gold.checks.brewery_type_validation.invalid_count') AS BIGINT) AS gold_invalid_types
FROM (
  SELECT *, row_number() OVER (PARTITION BY deployment, CAST(execution_date AS DATE) ORDER BY execution_date DESC, path DESC) AS rn
  FROM summaries
) WHERE rn = 1
"""


def quality_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summaries whose URL validity departs sharply from the deployment's previous seven."""
    return reports.url_validity_anomalies(_summaries(spark, base_dir))


QUALITY_ANOMALIES_SQL = _DOCS_CTE + """
, pts AS (
  SELECT deployment, path, execution_date,
         try_cast(json_extract(doc, '$.layer_results.silver.checks.website_url_format.valid_percentage') AS DOUBLE) AS value
  FROM summaries
),
w AS (
  SELECT *, count(value) OVER b AS n, avg(value) OVER b AS baseline_mean, stddev_samp(value) OVER b AS baseline_std
  FROM pts WHERE value IS NOT NULL
  WINDOW b AS (PARTITION BY deployment ORDER BY execution_date, path ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT deployment, path, execution_date, value, baseline_mean, baseline_std FROM w
WHERE n = 7 AND baseline_std > 0 AND abs(value - baseline_mean) > 3 * baseline_std
"""


def _check_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.check_reports(tables.check_reports(spark, base_dir))


def check_report_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every recorded check of every check-run report, with its run."""
    return reports.check_rows(_check_reports(spark, base_dir))


_REPORTS_CTE = """
WITH r AS (
  SELECT path, split_part(path, '/', 1) AS deployment, CAST(content AS JSON) AS doc
  FROM check_reports WHERE coalesce(try(json_valid(content)), false) AND json_type(content) = 'OBJECT'
),
rep AS (
  SELECT path, deployment, try_cast(json_extract_string(doc, '$.test_run.timestamp') AS TIMESTAMP) AS run_timestamp,
         CASE WHEN json_type(doc, '$.tests') = 'ARRAY' THEN CAST(json_extract(doc, '$.tests') AS JSON[]) ELSE [] END AS tests, doc
  FROM r
),
rows AS (
  SELECT path, deployment, run_timestamp, try_cast(json_extract(t, '$.test_id') AS BIGINT) AS test_id,
         json_extract_string(t, '$.test_name') AS test_name, json_extract_string(t, '$.result') AS result,
         try_cast(json_extract_string(t, '$.passed') AS BOOLEAN) AS passed,
         try_cast(json_extract_string(t, '$.timestamp') AS TIMESTAMP) AS test_timestamp
  FROM (SELECT *, unnest(tests) AS t FROM rep)
)
"""

CHECK_REPORT_SCAN_SQL = _REPORTS_CTE + "SELECT * FROM rows"


def check_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per report: total, passed and failed checks and pass rate, recomputed from its list."""
    return reports.check_totals(_check_reports(spark, base_dir))


CHECK_TOTALS_SQL = _REPORTS_CTE + """
, t AS (
  SELECT path, doc, CAST(len(tests) AS BIGINT) AS total_tests,
         CAST(len(list_filter(tests, lambda x: try_cast(json_extract_string(x, '$.passed') AS BOOLEAN) = true)) AS BIGINT) AS passed,
         CAST(len(list_filter(tests, lambda x: try_cast(json_extract_string(x, '$.passed') AS BOOLEAN) = false)) AS BIGINT) AS failed
  FROM rep
)
SELECT path, total_tests, passed, failed, coalesce(CAST(passed AS DOUBLE) / nullif(total_tests, 0) * 100, 0) AS pass_rate,
       coalesce(try_cast(json_extract(doc, '$.test_run.total_tests') AS BIGINT) = total_tests
            AND try_cast(json_extract(doc, '$.test_run.passed') AS BIGINT) = passed
            AND try_cast(json_extract(doc, '$.test_run.failed') AS BIGINT) = failed, false) AS stored_consistent
FROM t
"""


def latest_check_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per deployment, the latest check-run report across both report folders."""
    return reports.latest_check_reports(_check_reports(spark, base_dir))


LATEST_CHECK_REPORT_SQL = _REPORTS_CTE + """
SELECT deployment, path, run_timestamp, CAST(len(tests) AS BIGINT) AS total_tests,
       CAST(len(list_filter(tests, lambda x: try_cast(json_extract_string(x, '$.passed') AS BOOLEAN) = false)) AS BIGINT) AS failed
FROM (
  SELECT *, row_number() OVER (PARTITION BY deployment ORDER BY run_timestamp DESC, path DESC) AS rn
  FROM rep WHERE run_timestamp IS NOT NULL
) WHERE rn = 1
"""


def failing_check_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per check name: runs, failures, failure share and last failure."""
    return reports.failing_check_frequency(check_report_scan(spark, base_dir))


FAILING_CHECK_FREQUENCY_SQL = _REPORTS_CTE + """
SELECT test_name, CAST(count(*) AS BIGINT) AS runs, CAST(count(*) FILTER (WHERE passed = false) AS BIGINT) AS failures,
       CAST(count(*) FILTER (WHERE passed = false) AS DOUBLE) / count(*) * 100 AS failure_percentage,
       max(test_timestamp) FILTER (WHERE passed = false) AS last_failure
FROM rows GROUP BY test_name
"""


def check_pass_rate_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily pass rate of the smoke checks over all deployments."""
    return reports.pass_rate_trend(check_report_scan(spark, base_dir))


CHECK_PASS_RATE_TREND_SQL = _REPORTS_CTE + """
SELECT CAST(run_timestamp AS DATE) AS day, CAST(count(DISTINCT path) AS BIGINT) AS reports, CAST(count(*) AS BIGINT) AS tests,
       CAST(count(*) FILTER (WHERE passed) AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE passed) AS DOUBLE) / count(*) * 100 AS pass_rate
FROM rows WHERE run_timestamp IS NOT NULL GROUP BY 1
"""


_LATEST_LAYERS_CTE = _DOCS_CTE + """
, latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY deployment ORDER BY execution_date DESC, path DESC) AS rn FROM summaries
  ) WHERE rn = 1
),
layers AS (
  SELECT deployment, k AS layer, json_extract(doc, '$.layer_results."' || k || '"') AS l
  FROM latest, unnest(CASE WHEN json_type(doc, '$.layer_results') = 'OBJECT' THEN json_keys(json_extract(doc, '$.layer_results')) ELSE [] END) t(k)
),
checks AS (
  SELECT deployment, layer, l, c AS check_name, json_extract(l, '$.checks."' || c || '"') AS cv
  FROM layers, unnest(CASE WHEN json_type(l, '$.checks') = 'OBJECT' THEN json_keys(json_extract(l, '$.checks')) ELSE [] END) t(c)
)
"""

LAYER_STATUS_SQL = _LATEST_LAYERS_CTE + """
SELECT ly.deployment, ly.layer, try_cast(json_extract(ly.l, '$.total_records') AS BIGINT) AS total_records,
       CASE WHEN ly.layer = 'bronze'
            THEN coalesce(try_cast(json_extract(ly.l, '$.checks.null_checks.id.null_count') AS DOUBLE), 0) = 0
            ELSE coalesce((SELECT bool_and(coalesce(try_cast(json_extract(c.cv, '$.valid_percentage') AS DOUBLE), 0) = 100)
                           FROM checks c WHERE c.deployment = ly.deployment AND c.layer = ly.layer), true)
       END AS passed
FROM layers ly
"""

QUALITY_METRIC_LISTING_SQL = _LATEST_LAYERS_CTE + """
, entries AS (
  SELECT deployment, layer, l, check_name, cv, k1, json_extract(cv, '$."' || k1 || '"') AS v1
  FROM checks, unnest(CASE WHEN json_type(cv) = 'OBJECT' THEN json_keys(cv) ELSE [] END) t(k1)
),
leaves AS (
  SELECT deployment, layer, l, check_name, cv, k1 AS metric, CAST(v1 AS DOUBLE) AS value
  FROM entries WHERE json_type(v1) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  UNION ALL
  SELECT deployment, layer, l, check_name || '.' || k1, cv, k2, CAST(json_extract(v1, '$."' || k2 || '"') AS DOUBLE)
  FROM entries, unnest(CASE WHEN json_type(v1) = 'OBJECT' THEN json_keys(v1) ELSE [] END) t(k2)
  WHERE json_type(v1, '$."' || k2 || '"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
)
SELECT deployment, layer, check_name, metric,
       CASE WHEN layer = 'silver' AND check_name = 'duplicates' AND metric = 'percentage'
            THEN coalesce(coalesce(try_cast(json_extract(cv, '$.count') AS DOUBLE), 0)
                          / nullif(try_cast(json_extract(l, '$.total_records') AS DOUBLE), 0) * 100, 0)
            ELSE value END AS value
FROM leaves
"""

OVERALL_VERDICT_SQL = _DOCS_CTE + """
, layers AS (
  SELECT path, json_extract(doc, '$.layer_results."' || k || '"') AS l
  FROM summaries, unnest(CASE WHEN json_type(doc, '$.layer_results') = 'OBJECT' THEN json_keys(json_extract(doc, '$.layer_results')) ELSE [] END) t(k)
),
checks AS (
  SELECT path, c AS check_name, json_extract(l, '$.checks."' || c || '"') AS cv
  FROM layers, unnest(CASE WHEN json_type(l, '$.checks') = 'OBJECT' THEN json_keys(json_extract(l, '$.checks')) ELSE [] END) t(c)
),
flags AS (
  SELECT path,
         coalesce(try_cast(json_extract(cv, '$.valid_percentage') AS DOUBLE), 0) = 100 AS source_ok,
         CASE WHEN check_name = 'null_checks'
              THEN coalesce((SELECT bool_and(coalesce(try_cast(json_extract(cv, '$."' || col || '".null_count') AS DOUBLE), 0) = 0)
                             FROM unnest(CASE WHEN json_type(cv) = 'OBJECT' THEN json_keys(cv) ELSE [] END) u(col)), true)
              WHEN check_name = 'duplicates' THEN coalesce(try_cast(json_extract(cv, '$.count') AS DOUBLE), 0) = 0
              ELSE coalesce(try_cast(json_extract(cv, '$.invalid_count') AS DOUBLE), 0) = 0 END AS fixed_ok
  FROM checks
)
SELECT s.path, coalesce(bool_and(f.source_ok), true) AS source_verdict, coalesce(bool_and(f.fixed_ok), true) AS all_checks_passed,
       coalesce(coalesce(bool_and(f.source_ok), true) = any_value(s.overall_success), false) AS stored_matches
FROM summaries s LEFT JOIN flags f USING (path)
GROUP BY s.path
"""


def check_failure_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive failing runs of each named smoke check per deployment."""
    return reports.failure_streaks(check_report_scan(spark, base_dir))


CHECK_FAILURE_STREAKS_SQL = _REPORTS_CTE + """
, seq AS (
  SELECT deployment, test_name, run_timestamp, coalesce(passed = false, false) AS failed,
         row_number() OVER (PARTITION BY deployment, test_name ORDER BY run_timestamp, path) AS idx,
         count(*) OVER (PARTITION BY deployment, test_name) AS last_idx
  FROM rows WHERE run_timestamp IS NOT NULL
),
fails AS (
  SELECT *, idx - row_number() OVER (PARTITION BY deployment, test_name ORDER BY idx) AS island FROM seq WHERE failed
)
SELECT deployment, test_name, min(run_timestamp) AS first_failure, max(run_timestamp) AS last_failure,
       CAST(count(*) AS BIGINT) AS failed_runs, max(idx) = any_value(last_idx) AS ongoing
FROM fails GROUP BY deployment, test_name, island
"""
