"""Operators over stored report documents: quality summaries and check-run reports.

Documents arrive as ``path, content`` rows. Content is parsed once into a
VARIANT; verdicts are computed with higher-order functions inside each row,
and "latest" picks are grouped ``max`` aggregates over (time, path) structs,
so no deployment's history is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions import json as J
from refinery.functions.columns import count_where, safe_percentage
from refinery.operators.sequence import sequence_within

_EMPTY_MAP = "cast(map() as map<string,variant>)"


def _get(v: Column | str, path: str, type_: str) -> Column:
    return F.try_variant_get(J.col(v) if isinstance(v, str) else v, path, type_)


def iso_ntz(text: Column) -> Column:
    """ISO local date-time text (with or without fractions) as TIMESTAMP_NTZ; NULL if unparseable."""
    return text.try_cast("timestamp_ntz")


def parse_documents(docs: DataFrame) -> DataFrame:
    """``path, deployment, doc`` for contents that parse as a JSON object; others are dropped."""
    doc = J.parse("content")
    return (
        docs.select("path", F.substring_index("path", "/", 1).alias("deployment"), doc.alias("doc"))
        .where(J.is_object("doc"))
    )


def rejected_documents(docs: DataFrame, time_field: str | None = "$.execution_date") -> DataFrame:
    """Documents left out of the history, with the reason (for reporting parse failures)."""
    doc = J.parse("content")
    reason = F.when(doc.isNull(), F.lit("not valid JSON")).when(~J.is_object(doc), F.lit("not a JSON object"))
    if time_field is not None:
        reason = reason.when(
            iso_ntz(_get(doc, time_field, "string")).isNull(), F.lit(f"no parseable {time_field[2:]}")
        )
    return docs.select("path", reason.alias("reason")).where(F.col("reason").isNotNull())


def _layers(doc: str = "doc") -> Column:
    return F.coalesce(_get(doc, "$.layer_results", "map<string,variant>"), F.expr(_EMPTY_MAP))


def _checks(layer: Column) -> Column:
    return F.coalesce(F.try_variant_get(layer, "$.checks", "map<string,variant>"), F.expr(_EMPTY_MAP))


def quality_summaries(docs: DataFrame) -> DataFrame:
    """One row per summary document with a parseable execution_date."""
    parsed = parse_documents(docs)
    return parsed.select(
        "path",
        "deployment",
        iso_ntz(_get("doc", "$.execution_date", "string")).alias("execution_date"),
        _get("doc", "$.overall_success", "boolean").alias("overall_success"),
        _get("doc", "$.layer_results.bronze.total_records", "bigint").alias("bronze_records"),
        _get("doc", "$.layer_results.silver.total_records", "bigint").alias("silver_records"),
        _get("doc", "$.layer_results.gold.total_records", "bigint").alias("gold_records"),
        "doc",
    ).where(F.col("execution_date").isNotNull())


SUMMARY_COLUMNS = (
    "path", "deployment", "execution_date", "overall_success",
    "bronze_records", "silver_records", "gold_records",
)


def latest_by(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key, the row greatest by ``order`` (a grouped ``max_by``, combined map-side)."""
    others = [c for c in df.columns if c not in order and c not in keys]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*order, *others), F.struct(*order)).alias("_b"))
    return best.select(*keys, "_b.*")


def latest_summaries(summaries: DataFrame) -> DataFrame:
    """Per deployment, the summary with the greatest execution_date (ties: greatest path)."""
    return latest_by(summaries, ["deployment"], ["execution_date", "path"])


def layer_status(latest: DataFrame) -> DataFrame:
    """Pass/fail per layer of each latest summary, as the dashboard shows it.

    Bronze passes with no NULL ids; other layers pass when every check has
    valid_percentage 100 (missing counts as 0); a layer without checks passes.
    """
    layers = latest.select("deployment", F.explode(_layers()).alias("layer", "value"))
    bronze_ok = F.coalesce(
        F.try_variant_get(F.col("value"), "$.checks.null_checks.id.null_count", "double"), F.lit(0.0)
    ) == 0
    all_valid = F.forall(
        F.map_values(_checks(F.col("value"))),
        lambda c: F.coalesce(F.try_variant_get(c, "$.valid_percentage", "double"), F.lit(0.0)) == 100,
    )
    return layers.select(
        "deployment",
        "layer",
        F.try_variant_get(F.col("value"), "$.total_records", "bigint").alias("total_records"),
        F.when(F.col("layer") == "bronze", bronze_ok).otherwise(all_valid).alias("passed"),
    )


def metric_listing(latest: DataFrame) -> DataFrame:
    """One row per numeric leaf under each layer's checks, the duplicate share recomputed.

    Nested checks (null checks per column) are named ``<check>.<column>``.
    """
    layers = latest.select("deployment", F.explode(_layers()).alias("layer", "lv"))
    checks = layers.select(
        "deployment", "layer",
        F.try_variant_get(F.col("lv"), "$.total_records", "double").alias("_total"),
        F.explode(_checks(F.col("lv"))).alias("check", "cv"),
    )
    entries = checks.select(
        "deployment", "layer", "_total", "check", "cv",
        F.explode(F.coalesce(J.as_object("cv"), F.expr(_EMPTY_MAP))).alias("k1", "v1"),
    )
    direct = entries.where(J.is_number("v1")).select(
        "deployment", "layer", "_total", "cv", F.col("check").alias("check_name"),
        F.col("k1").alias("metric"), F.try_variant_get(F.col("v1"), "$", "double").alias("value"),
    )
    nested = (
        entries.where(J.is_object("v1"))
        .select(
            "deployment", "layer", "_total", "cv",
            F.concat_ws(".", "check", "k1").alias("check_name"),
            F.explode(J.as_object("v1")).alias("metric", "v2"),
        )
        .where(J.is_number("v2"))
        .select("deployment", "layer", "_total", "cv", "check_name", "metric",
                F.try_variant_get(F.col("v2"), "$", "double").alias("value"))
    )
    rows = direct.unionByName(nested)
    recomputed = safe_percentage(
        F.coalesce(F.try_variant_get(F.col("cv"), "$.count", "double"), F.lit(0.0)), F.col("_total")
    )
    is_dup_share = (F.col("layer") == "silver") & (F.col("check_name") == "duplicates") & (F.col("metric") == "percentage")
    return rows.select(
        "deployment", "layer", "check_name", "metric",
        F.when(is_dup_share, recomputed).otherwise(F.col("value")).alias("value"),
    )


def verdicts(summaries: DataFrame) -> DataFrame:
    """Per summary: the source verdict recomputed, a corrected verdict and whether the stored one matches."""
    def each_check(pred):
        return F.forall(F.map_values(_layers()), lambda l: F.forall(F.map_entries(_checks(l)), pred))

    def zero(v: Column, path: str) -> Column:
        return F.coalesce(F.try_variant_get(v, path, "double"), F.lit(0.0)) == 0

    source = each_check(
        lambda e: F.coalesce(F.try_variant_get(e["value"], "$.valid_percentage", "double"), F.lit(0.0)) == 100
    )
    corrected = each_check(
        lambda e: F.when(
            e["key"] == "null_checks",
            F.forall(
                F.map_values(F.coalesce(J.as_object(e["value"]), F.expr(_EMPTY_MAP))),
                lambda c: zero(c, "$.null_count"),
            ),
        )
        .when(e["key"] == "duplicates", zero(e["value"], "$.count"))
        .otherwise(zero(e["value"], "$.invalid_count"))
    )
    return summaries.select(
        "path",
        source.alias("source_verdict"),
        corrected.alias("all_checks_passed"),
        F.coalesce(source == F.col("overall_success"), F.lit(False)).alias("stored_matches"),
    )


def daily_trend(summaries: DataFrame) -> DataFrame:
    """Per deployment and day, key metrics of the day's last summary."""
    metrics = summaries.select(
        "deployment",
        F.to_date("execution_date").alias("day"),
        "execution_date",
        "path",
        _get("doc", "$.layer_results.bronze.checks.null_checks.id.null_count", "bigint").alias("bronze_null_ids"),
        _get("doc", "$.layer_results.silver.checks.duplicates.count", "bigint").alias("silver_duplicates"),
        _get("doc", "$.layer_results.silver.checks.website_url_format.valid_percentage", "double").alias("url_valid_percentage"),
        _get("doc", "$.layer_results.gold.checks.brewery_type_validation.invalid_count", "bigint").alias("gold_invalid_types"),
    )
    return latest_by(metrics, ["deployment", "day"], ["execution_date", "path"]).drop("execution_date").select(
        "deployment", "day", "path", "bronze_null_ids", "silver_duplicates", "url_valid_percentage", "gold_invalid_types"
    )


def url_validity_anomalies(summaries: DataFrame, history: int = 7, threshold: float = 3.0) -> DataFrame:
    """Summaries whose URL validity is more than ``threshold`` sample deviations from the previous ``history``.

    Each summary is numbered within its deployment, then sent to the
    ``history`` positions after it (a fixed fan-out); grouping by target
    position gives each summary's baseline. No deployment is gathered into
    one task.
    """
    value = _get("doc", "$.layer_results.silver.checks.website_url_format.valid_percentage", "double")
    points = summaries.select("deployment", "path", "execution_date", value.alias("value")).where(
        F.col("value").isNotNull()
    )
    indexed = sequence_within(points, "deployment", ["execution_date", "path"], F.to_date("execution_date"))
    baseline = (
        indexed.select(
            "deployment",
            F.explode(F.sequence(F.col("idx") + 1, F.col("idx") + history)).alias("idx"),
            F.col("value").alias("_v"),
        )
        .groupBy("deployment", "idx")
        .agg(
            F.count("_v").alias("_n"),
            F.avg("_v").alias("baseline_mean"),
            F.stddev_samp("_v").alias("baseline_std"),
        )
    )
    return indexed.join(baseline, ["deployment", "idx"]).where(
        (F.col("_n") == history)
        & (F.col("baseline_std") > 0)
        & (F.abs(F.col("value") - F.col("baseline_mean")) > threshold * F.col("baseline_std"))
    ).select("deployment", "path", "execution_date", "value", "baseline_mean", "baseline_std")


# --- check-run reports -----------------------------------------------------


def check_reports(docs: DataFrame) -> DataFrame:
    """``path, deployment, run_timestamp, tests`` for reports that parse as a JSON object."""
    parsed = parse_documents(docs)
    return parsed.select(
        "path",
        "deployment",
        iso_ntz(_get("doc", "$.test_run.timestamp", "string")).alias("run_timestamp"),
        F.coalesce(_get("doc", "$.tests", "array<variant>"), F.expr("cast(array() as array<variant>)")).alias("tests"),
        "doc",
    )


def check_rows(reports: DataFrame) -> DataFrame:
    """One row per recorded check of every report."""
    return reports.select("path", "deployment", "run_timestamp", F.explode("tests").alias("t")).select(
        "path",
        "deployment",
        "run_timestamp",
        F.try_variant_get(F.col("t"), "$.test_id", "bigint").alias("test_id"),
        F.try_variant_get(F.col("t"), "$.test_name", "string").alias("test_name"),
        F.try_variant_get(F.col("t"), "$.result", "string").alias("result"),
        F.try_variant_get(F.col("t"), "$.passed", "boolean").alias("passed"),
        iso_ntz(F.try_variant_get(F.col("t"), "$.timestamp", "string")).alias("test_timestamp"),
    )


def _passed_count(tests: Column, flag: bool) -> Column:
    return F.size(F.filter(tests, lambda t: F.try_variant_get(t, "$.passed", "boolean") == F.lit(flag))).cast("long")


def check_totals(reports: DataFrame) -> DataFrame:
    """Per report: totals recomputed from its check list, and whether the stored totals agree."""
    total = F.size("tests").cast("long")
    passed = _passed_count(F.col("tests"), True)
    failed = _passed_count(F.col("tests"), False)

    def same(path: str, value: Column) -> Column:
        return F.coalesce(_get("doc", path, "bigint") == value, F.lit(False))

    return reports.select(
        "path",
        total.alias("total_tests"),
        passed.alias("passed"),
        failed.alias("failed"),
        safe_percentage(passed, total).alias("pass_rate"),
        (same("$.test_run.total_tests", total) & same("$.test_run.passed", passed) & same("$.test_run.failed", failed)).alias(
            "stored_consistent"
        ),
    )


def latest_check_reports(reports: DataFrame) -> DataFrame:
    """Per deployment, the report with the greatest run timestamp (ties: greatest path), with its failures."""
    rows = reports.where(F.col("run_timestamp").isNotNull()).select(
        "deployment",
        "path",
        "run_timestamp",
        F.size("tests").cast("long").alias("total_tests"),
        _passed_count(F.col("tests"), False).alias("failed"),
    )
    return latest_by(rows, ["deployment"], ["run_timestamp", "path"]).select(
        "deployment", "path", "run_timestamp", "total_tests", "failed"
    )


def failing_check_frequency(rows: DataFrame) -> DataFrame:
    """Per check name: runs, failures, failure share and the last failure time."""
    failed = F.coalesce(F.col("passed") == F.lit(False), F.lit(False))
    return rows.groupBy("test_name").agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        count_where(failed).alias("failures"),
        F.max(F.when(failed, F.col("test_timestamp"))).alias("last_failure"),
    ).select(
        "test_name", "runs", "failures", safe_percentage("failures", "runs").alias("failure_percentage"), "last_failure"
    )


def pass_rate_trend(rows: DataFrame) -> DataFrame:
    """Per calendar day of the run timestamp: reports, checks, passed checks and pass rate."""
    per_report = (
        rows.where(F.col("run_timestamp").isNotNull())
        .groupBy(F.to_date("run_timestamp").alias("day"), "path")
        .agg(F.count(F.lit(1)).alias("_n"), count_where(F.coalesce(F.col("passed"), F.lit(False))).alias("_p"))
    )
    return per_report.groupBy("day").agg(
        F.count(F.lit(1)).cast("long").alias("reports"),
        F.sum("_n").cast("long").alias("tests"),
        F.sum("_p").cast("long").alias("passed"),
    ).select("day", "reports", "tests", "passed", safe_percentage("passed", "tests").alias("pass_rate"))


def failure_streaks(rows: DataFrame) -> DataFrame:
    """Runs of consecutive failures of each named check per deployment, in run order.

    Check rows are numbered within (deployment, test_name) by (run time,
    path), and failures once more among themselves; consecutive failures
    share the difference of the two numbers (gaps and islands). ``ongoing``
    marks a streak that reaches the check's latest run.
    """
    keys = ["deployment", "test_name"]
    timed = rows.where(F.col("run_timestamp").isNotNull()).select(
        *keys, "run_timestamp", "path", F.coalesce(F.col("passed") == F.lit(False), F.lit(False)).alias("_failed")
    )
    day = F.to_date("run_timestamp")
    indexed = sequence_within(timed, keys, ["run_timestamp", "path"], day)
    last = indexed.groupBy(*keys).agg(F.max("idx").alias("_last"))
    failures = sequence_within(
        indexed.where("_failed").withColumnRenamed("idx", "_all"), keys, ["run_timestamp", "path"], day
    )
    streaks = failures.groupBy(*keys, (F.col("_all") - F.col("idx")).alias("_island")).agg(
        F.min("run_timestamp").alias("first_failure"),
        F.max("run_timestamp").alias("last_failure"),
        F.count(F.lit(1)).cast("long").alias("failed_runs"),
        F.max("_all").alias("_end"),
    )
    return streaks.join(last, keys).select(
        *keys, "first_failure", "last_failure", "failed_runs", (F.col("_end") == F.col("_last")).alias("ongoing")
    )
