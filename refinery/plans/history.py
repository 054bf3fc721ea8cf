"""Run-aware queries over brewery_landing: accounting, versions and run-to-run change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery import tables
from refinery.operators import history, layers
from refinery.plans.sql import LISTING_SELECT
from refinery.schema import LISTING_COLUMNS
from refinery.session import new_work_dir
from refinery.sources import snapshots

_PER_RUN_SILVER_CTE = f"""
WITH bronze AS (SELECT DISTINCT run_id, {LISTING_SELECT} FROM brewery_landing WHERE id IS NOT NULL),
silver AS (
  SELECT run_id, id, trim(upper(replace(name, 'ß', 'ss')), ' ') AS name, brewery_type, trim(city, ' ') AS city,
         nullif(upper(replace(state, 'ß', 'ss')), '') AS state
  FROM bronze
),
gold AS (SELECT run_id, state, brewery_type, CAST(count(*) AS BIGINT) AS count FROM silver GROUP BY ALL),
runs AS (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id FROM (SELECT DISTINCT run_id FROM brewery_landing))
"""


def run_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landing run: landed, quarantined, valid, distinct valid and repeated rows."""
    return history.run_reconciliation(tables.landing_table(spark, base_dir))


RUN_RECONCILIATION_SQL = f"""
WITH d AS (
  SELECT run_id, count(*) AS n FROM (SELECT DISTINCT run_id, {LISTING_SELECT} FROM brewery_landing WHERE id IS NOT NULL)
  GROUP BY run_id
)
SELECT l.run_id, CAST(count(*) AS BIGINT) AS landing_rows,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS quarantined_rows,
       CAST(count(*) FILTER (WHERE id IS NOT NULL) AS BIGINT) AS valid_rows,
       CAST(coalesce(any_value(d.n), 0) AS BIGINT) AS distinct_valid_rows,
       CAST(count(*) FILTER (WHERE id IS NOT NULL) - coalesce(any_value(d.n), 0) AS BIGINT) AS repeated_rows
FROM brewery_landing l LEFT JOIN d ON l.run_id = d.run_id
GROUP BY l.run_id
"""


def quarantine_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landing run: quarantined rows split into broken lines and listings without an id."""
    return history.quarantine_by_run(tables.landing_table(spark, base_dir))


QUARANTINE_BY_RUN_SQL = f"""
SELECT run_id, CAST(count(*) AS BIGINT) AS landing_rows,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS quarantined_rows,
       CAST(count(*) FILTER (WHERE {" AND ".join(f"{c} IS NULL" for c in LISTING_COLUMNS)}) AS BIGINT) AS broken_rows,
       CAST(count(*) FILTER (WHERE id IS NULL AND NOT ({" AND ".join(f"{c} IS NULL" for c in LISTING_COLUMNS)})) AS BIGINT) AS missing_id_rows,
       CAST(count(*) FILTER (WHERE id IS NULL) AS DOUBLE) / count(*) * 100 AS quarantined_percentage
FROM brewery_landing GROUP BY run_id
"""


def run_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landing run: the row-level defects the layer checks look for."""
    return history.run_quality_profile(tables.landing_table(spark, base_dir))


RUN_QUALITY_PROFILE_SQL = """
WITH v AS (SELECT * FROM brewery_landing WHERE id IS NOT NULL),
dup AS (SELECT run_id, count(*) AS n FROM (SELECT run_id, id FROM v GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY 1),
agg AS (
  SELECT run_id, count(*) AS rows,
    count(*) FILTER (WHERE NOT coalesce(starts_with(website_url, 'http://') OR starts_with(website_url, 'https://'), false)) AS u,
    count(*) FILTER (WHERE brewery_type IS NOT NULL AND brewery_type NOT IN ('micro', 'brewpub', 'contract', 'proprietor', 'closed', 'large')) AS t,
    count(*) FILTER (WHERE name IS NULL) AS nn,
    count(*) FILTER (WHERE coalesce(isnan(latitude) OR latitude < -90 OR latitude > 90, false)
                        OR coalesce(isnan(longitude) OR longitude < -180 OR longitude > 180, false)) AS c
  FROM v GROUP BY run_id
),
runs AS (SELECT DISTINCT run_id FROM brewery_landing)
SELECT runs.run_id, CAST(coalesce(rows, 0) AS BIGINT) AS rows, CAST(coalesce(u, 0) AS BIGINT) AS invalid_url_rows,
       CAST(coalesce(t, 0) AS BIGINT) AS invalid_type_rows, CAST(coalesce(nn, 0) AS BIGINT) AS null_name_rows,
       CAST(coalesce(c, 0) AS BIGINT) AS bad_coordinate_rows, CAST(coalesce(dup.n, 0) AS BIGINT) AS duplicate_ids
FROM runs LEFT JOIN agg USING (run_id) LEFT JOIN dup USING (run_id)
"""


def listing_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct listing version with first and last landing, landings and runs."""
    return history.listing_versions(tables.landing_table(spark, base_dir))


LISTING_VERSIONS_SQL = f"""
SELECT {LISTING_SELECT}, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       CAST(count(*) AS BIGINT) AS landings, CAST(count(DISTINCT run_id) AS BIGINT) AS runs
FROM brewery_landing WHERE id IS NOT NULL
GROUP BY {LISTING_SELECT}
"""


def current_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current version of every listing id (newest update wins; late rows never regress)."""
    return history.current_versions(tables.landing_table(spark, base_dir)).select(*history.CURRENT_COLUMNS)


_TEXT_ORDER = ", ".join(
    f"CAST({c} AS VARCHAR) DESC NULLS LAST" if c in ("longitude", "latitude") else f"{c} DESC NULLS LAST"
    for c in LISTING_COLUMNS
)
LISTING_CURRENT_VERSION_SQL = f"""
SELECT {LISTING_SELECT}, updated_at, landed_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY updated_at DESC NULLS LAST, landed_at DESC NULLS LAST, run_id DESC NULLS LAST, {_TEXT_ORDER}
  ) AS rn
  FROM brewery_landing WHERE id IS NOT NULL
) WHERE rn = 1
"""


def late_version_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed rows older than a version of the same id that had already landed."""
    return history.late_version_rows(tables.landing_table(spark, base_dir))


LATE_VERSION_ROWS_SQL = """
WITH r AS (SELECT id, run_id, landed_at, updated_at FROM brewery_landing WHERE id IS NOT NULL AND updated_at IS NOT NULL),
m AS (
  SELECT id, run_id, landed_at, updated_at,
         max(updated_at) OVER (PARTITION BY id ORDER BY landed_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS newer_updated_at
  FROM r
)
SELECT * FROM m WHERE newer_updated_at > updated_at
"""


def gold_counts_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gold table each run would produce from its own landing alone."""
    return history.gold_by_run(tables.landing_table(spark, base_dir))


GOLD_COUNTS_BY_RUN_SQL = _PER_RUN_SILVER_CTE + "SELECT run_id, state, brewery_type, count FROM gold"


def gold_change_between_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-run gold pairs whose counts changed from the previous run present."""
    return history.gold_change_between_runs(tables.landing_table(spark, base_dir))


GOLD_CHANGE_BETWEEN_RUNS_SQL = _PER_RUN_SILVER_CTE + """
, cur AS (SELECT r.run_id, r.previous_run_id, g.state, g.brewery_type, g.count FROM gold g JOIN runs r USING (run_id) WHERE r.previous_run_id IS NOT NULL),
prev AS (SELECT r.run_id, r.previous_run_id, g.state, g.brewery_type, g.count FROM gold g JOIN runs r ON g.run_id = r.previous_run_id),
j AS (
  SELECT coalesce(c.run_id, p.run_id) AS run_id, coalesce(c.previous_run_id, p.previous_run_id) AS previous_run_id,
         CASE WHEN c.run_id IS NOT NULL THEN c.state ELSE p.state END AS state,
         CASE WHEN c.run_id IS NOT NULL THEN c.brewery_type ELSE p.brewery_type END AS brewery_type,
         CAST(coalesce(p.count, 0) AS BIGINT) AS previous_count, CAST(coalesce(c.count, 0) AS BIGINT) AS count
  FROM cur c FULL OUTER JOIN prev p
    ON c.run_id = p.run_id AND c.state IS NOT DISTINCT FROM p.state AND c.brewery_type IS NOT DISTINCT FROM p.brewery_type
)
SELECT run_id, previous_run_id, state, brewery_type, previous_count, count, count - previous_count AS delta
FROM j WHERE count <> previous_count
"""


def type_mix_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total-variation distance between consecutive runs' brewery type mixes."""
    return history.type_mix_drift(tables.landing_table(spark, base_dir))


TYPE_MIX_DRIFT_SQL = _PER_RUN_SILVER_CTE + """
, shares AS (
  SELECT run_id, brewery_type, n / sum(n) OVER (PARTITION BY run_id) AS share
  FROM (SELECT run_id, brewery_type, count(*) AS n FROM silver GROUP BY run_id, brewery_type)
),
cur AS (SELECT r.run_id, r.previous_run_id, s.brewery_type, s.share FROM shares s JOIN runs r USING (run_id) WHERE r.previous_run_id IS NOT NULL),
prev AS (SELECT r.run_id, r.previous_run_id, s.brewery_type, s.share FROM shares s JOIN runs r ON s.run_id = r.previous_run_id),
j AS (
  SELECT coalesce(c.run_id, p.run_id) AS run_id, coalesce(c.previous_run_id, p.previous_run_id) AS previous_run_id,
         c.share IS NOT NULL AS has_cur, p.share IS NOT NULL AS has_prev,
         abs(coalesce(c.share, 0) - coalesce(p.share, 0)) AS d
  FROM cur c FULL OUTER JOIN prev p ON c.run_id = p.run_id AND c.brewery_type IS NOT DISTINCT FROM p.brewery_type
)
SELECT run_id, previous_run_id, sum(d) / 2 AS tv_distance FROM j
GROUP BY run_id, previous_run_id HAVING bool_or(has_cur) AND bool_or(has_prev)
"""


def listing_field_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields that changed between consecutive versions of every listing, with old and new values."""
    return history.listing_field_changes(tables.landing_table(spark, base_dir))


def landing_delay_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landing run: how long after their source update rows land, and how many land over a week late."""
    return history.landing_delay_profile(tables.landing_table(spark, base_dir))


LANDING_DELAY_PROFILE_SQL = """
SELECT run_id, CAST(count(*) AS BIGINT) AS rows,
       min(d) AS min_delay_seconds, avg(d) AS mean_delay_seconds, max(d) AS max_delay_seconds,
       CAST(count(*) FILTER (WHERE d > 7 * 86400) AS BIGINT) AS late_rows
FROM (SELECT run_id, (epoch_us(landed_at) - epoch_us(updated_at)) / 1e6 AS d FROM brewery_landing WHERE updated_at IS NOT NULL)
GROUP BY run_id
"""


def quarantine_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined listings whose id can be recovered from an otherwise identical listing that has one."""
    return layers.quarantine_recovery(tables.landing_table(spark, base_dir))


_FIELDS = [c for c in LISTING_COLUMNS if c != "id"]
QUARANTINE_RECOVERY_SQL = f"""
WITH rejects AS (
  SELECT {", ".join(_FIELDS)}, CAST(count(*) AS BIGINT) AS quarantined_rows
  FROM brewery_landing WHERE id IS NULL GROUP BY ALL
),
candidates AS (
  SELECT {", ".join(_FIELDS)}, CAST(count(DISTINCT id) AS BIGINT) AS candidate_ids, min(id) AS first_id
  FROM brewery_landing WHERE id IS NOT NULL GROUP BY ALL
)
SELECT {", ".join("r." + c for c in _FIELDS)}, r.quarantined_rows, c.candidate_ids,
       CASE WHEN c.candidate_ids = 1 THEN c.first_id END AS recovered_id
FROM rejects r JOIN candidates c ON {" AND ".join(f"r.{c} IS NOT DISTINCT FROM c.{c}" for c in _FIELDS)}
"""


# --- distinct listings, from stored sketches ---------------------------------

# Registers of a sketch as a power of two: a standard error of about 0.6 %.
SKETCH_SIZE = 15
SKETCHES = "run_id bigint, ids binary"


def store_id_sketches(spark: SparkSession, landing: DataFrame, path: str) -> None:
    """Append a sketch of the distinct ids of every run that the table at ``path`` doesn't hold yet.

    A run is read once, when it is new; its rows are sketched map-side.
    """
    if snapshots.exists(spark, path):
        known = spark.read.schema(SKETCHES).parquet(path).select("run_id")
        landing = landing.join(known, "run_id", "left_anti")
    # A sketch ignores empty texts, which are ids here.
    key = F.concat(F.lit("#"), F.col("id"))
    runs = landing.groupBy("run_id").agg(F.hll_sketch_agg(key, SKETCH_SIZE).alias("ids"))
    runs.write.mode("append").parquet(path)


def distinct_ids_from_sketches(sketches: DataFrame, recent: int = 30) -> DataFrame:
    """Estimated distinct ids of each run, of the ``recent`` run numbers up to it and of all runs so far.

    The windows run over one small row per run.
    """
    by_run = Window.partitionBy().orderBy("run_id")
    merged = lambda window: F.hll_sketch_estimate(F.hll_union_agg("ids").over(window)).cast("double")
    return sketches.select(
        "run_id",
        F.hll_sketch_estimate("ids").cast("double").alias("ids_in_run"),
        merged(by_run.rangeBetween(1 - recent, 0)).alias(f"ids_in_{recent}_runs"),
        merged(by_run.rangeBetween(Window.unboundedPreceding, 0)).alias("ids_so_far"),
    )


def distinct_ids_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct listings that each run, the last 30 runs and all runs so far brought, from stored sketches."""
    path = new_work_dir(spark, "distinct_ids_by_run") + "/sketches"
    store_id_sketches(spark, tables.landing_table(spark, base_dir), path)
    return distinct_ids_from_sketches(spark.read.schema(SKETCHES).parquet(path))
