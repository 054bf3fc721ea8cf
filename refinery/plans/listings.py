"""Listing-layer queries: rows, profiles, analytics and quality checks over brewery_landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery import tables
from refinery.operators import analytics, clusters, directory, history, layers, profiles, quality
from refinery.plans.sql import LAYERS_CTE, LISTING_SELECT
from refinery.schema import LISTING_COLUMNS, LISTING_SCHEMA


def _layers(spark: SparkSession, base_dir: str):
    landing = tables.landing_listings(spark, base_dir)
    bronze = layers.bronze_rows(landing)
    silver = layers.normalize_silver(bronze)
    gold = layers.gold_counts(silver)
    return landing, bronze, silver, gold


def silver(spark: SparkSession, base_dir: str) -> DataFrame:
    return _layers(spark, base_dir)[2]


def gold(spark: SparkSession, base_dir: str) -> DataFrame:
    return _layers(spark, base_dir)[3]


def valid_url_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver listings whose website starts with exactly http:// or https://."""
    return profiles.valid_url_rows(silver(spark, base_dir))


VALID_URL_ROWS_SQL = LAYERS_CTE + f"""
SELECT {LISTING_SELECT} FROM silver
WHERE starts_with(website_url, 'http://') OR starts_with(website_url, 'https://')
"""


def unknown_type_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver listings whose non-NULL type is outside the six accepted types."""
    return profiles.unknown_type_rows(silver(spark, base_dir))


UNKNOWN_TYPE_ROWS_SQL = LAYERS_CTE + f"""
SELECT {LISTING_SELECT} FROM silver
WHERE brewery_type IS NOT NULL
  AND brewery_type NOT IN ('micro', 'brewpub', 'contract', 'proprietor', 'closed', 'large')
"""


def coordinate_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze listings with a coordinate outside its inclusive bounds, or NaN."""
    _, bronze, _, _ = _layers(spark, base_dir)
    return profiles.coordinate_outliers(bronze)


COORDINATE_OUTLIERS_SQL = LAYERS_CTE + """
, flagged AS (
  SELECT id, latitude, longitude,
         coalesce(isnan(latitude) OR latitude < -90 OR latitude > 90, false) AS lat_bad,
         coalesce(isnan(longitude) OR longitude < -180 OR longitude > 180, false) AS lon_bad
  FROM bronze
)
SELECT id, latitude, longitude,
       CASE WHEN lat_bad AND lon_bad THEN 'both' WHEN lat_bad THEN 'latitude' ELSE 'longitude' END AS violation
FROM flagged WHERE lat_bad OR lon_bad
"""


def repeated_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids held by more than one silver row, with the row count."""
    return profiles.repeated_keys(silver(spark, base_dir), "id")


REPEATED_IDS_SQL = LAYERS_CTE + """
SELECT id, CAST(count(*) AS BIGINT) AS rows FROM silver GROUP BY id HAVING count(*) > 1
"""


def state_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings per non-NULL gold state."""
    return analytics.state_totals(gold(spark, base_dir))


STATE_TOTALS_SQL = LAYERS_CTE + """
SELECT state, CAST(sum(count) AS BIGINT) AS listings FROM gold WHERE state IS NOT NULL GROUP BY state
"""


def type_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings per type and each type's share of all listings."""
    return analytics.type_share(gold(spark, base_dir))


TYPE_SHARE_SQL = LAYERS_CTE + """
SELECT brewery_type, CAST(sum(count) AS BIGINT) AS listings,
       coalesce(CAST(sum(count) AS DOUBLE) / nullif((SELECT sum(count) FROM gold), 0) * 100, 0) AS share_percent
FROM gold GROUP BY brewery_type
"""


def state_type_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold rows with their state's total."""
    return analytics.state_type_breakdown(gold(spark, base_dir))


STATE_TYPE_BREAKDOWN_SQL = LAYERS_CTE + """
SELECT state, brewery_type, count,
       CAST(sum(count) OVER (PARTITION BY state) AS BIGINT) AS state_total
FROM gold
"""


def top_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten states with most listings, ties by state name."""
    return analytics.top_states(gold(spark, base_dir), 10)


TOP_STATES_SQL = LAYERS_CTE + """
, totals AS (SELECT state, CAST(sum(count) AS BIGINT) AS listings FROM gold WHERE state IS NOT NULL GROUP BY state)
SELECT CAST(row_number() OVER (ORDER BY listings DESC, state ASC) AS INTEGER) AS rank, state, listings
FROM totals ORDER BY listings DESC, state ASC LIMIT 10
"""


def column_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL count and share of each listing column in bronze."""
    _, bronze, _, _ = _layers(spark, base_dir)
    return profiles.column_null_profile(bronze)


COLUMN_NULL_PROFILE_SQL = LAYERS_CTE + """
, unpivoted AS (
  SELECT column_name, is_null FROM (
    SELECT """ + ", ".join(f"CAST({c} IS NULL AS INTEGER) AS {c}" for c in LISTING_SELECT.split(", ")) + """ FROM bronze
  ) UNPIVOT (is_null FOR column_name IN (""" + LISTING_SELECT + """))
), total AS (SELECT count(*) AS n FROM bronze)
SELECT c.column_name, CAST((SELECT n FROM total) AS BIGINT) AS total_records,
       CAST(coalesce(sum(u.is_null), 0) AS BIGINT) AS null_count,
       coalesce(CAST(coalesce(sum(u.is_null), 0) AS DOUBLE) / nullif((SELECT n FROM total), 0) * 100, 0) AS null_percentage
FROM (SELECT unnest(string_split('""" + LISTING_SELECT.replace(" ", "") + """', ',')) AS column_name) c
LEFT JOIN unpivoted u USING (column_name)
GROUP BY c.column_name
"""


NULL_PROFILE_COLUMNS = ("city", "phone", "website_url", "latitude", "longitude")


def null_profile_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per silver state: rows lacking city, phone, website or coordinates."""
    return profiles.null_profile_by_group(silver(spark, base_dir), "state", NULL_PROFILE_COLUMNS)


NULL_PROFILE_BY_STATE_SQL = LAYERS_CTE + " UNION ALL ".join(
    f"""
SELECT state, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / count(*) * 100 AS null_percentage
FROM silver GROUP BY state"""
    for c in NULL_PROFILE_COLUMNS
)


def layer_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality metrics of bronze, silver and gold as one flat table."""
    _, bronze, silver_df, gold_df = _layers(spark, base_dir)
    return quality.layer_quality_report(bronze, silver_df, gold_df)


LAYER_QUALITY_REPORT_SQL = LAYERS_CTE + """
, metrics AS (
  SELECT 'bronze' AS layer, 'null_checks' AS check_name, 'id' AS column_name,
         (SELECT count(*) FROM bronze) AS t, (SELECT count(*) FROM bronze WHERE id IS NULL) AS i, false AS has_valid
  UNION ALL
  SELECT 'silver', 'duplicates', 'id', (SELECT count(*) FROM silver),
         (SELECT count(*) FROM (SELECT id FROM silver GROUP BY id HAVING count(*) > 1)), false
  UNION ALL
  SELECT 'silver', 'website_url_format', 'website_url', (SELECT count(*) FROM silver),
         (SELECT count(*) FROM silver WHERE NOT coalesce(starts_with(website_url, 'http://') OR starts_with(website_url, 'https://'), false)), true
  UNION ALL
  SELECT 'gold', 'brewery_type_validation', 'brewery_type', (SELECT count(*) FROM gold),
         (SELECT count(*) FROM gold WHERE brewery_type IS NOT NULL AND brewery_type NOT IN ('micro', 'brewpub', 'contract', 'proprietor', 'closed', 'large')), true
)
SELECT layer, check_name, column_name, CAST(t AS BIGINT) AS total_records, CAST(i AS BIGINT) AS invalid_count,
       coalesce(CAST(i AS DOUBLE) / nullif(t, 0) * 100, 0) AS invalid_percentage,
       CASE WHEN has_valid THEN CAST(t - i AS BIGINT) END AS valid_count,
       CASE WHEN has_valid THEN coalesce(CAST(t - i AS DOUBLE) / nullif(t, 0) * 100, 0) END AS valid_percentage,
       i = 0 AS passed
FROM metrics
"""


def layer_contract_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-layer rule sets of landing, bronze, silver and gold."""
    landing, bronze, silver_df, gold_df = _layers(spark, base_dir)
    return quality.layer_contract_checks(
        {"landing": landing, "bronze": bronze, "silver": silver_df, "gold": gold_df}
    )


def _null_rule(layer: str, c: str) -> str:
    return f"SELECT '{layer}' AS layer, 'not_null' AS rule_kind, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS v FROM {layer}"


LAYER_CONTRACT_CHECKS_SQL = LAYERS_CTE + """
, results(layer, rule_kind, column_name, v) AS (
""" + "\nUNION ALL ".join(
    [f"SELECT 'landing', 'required_column', '{c}', 0" for c in ("id", "name", "brewery_type", "latitude", "longitude")]
    + [_null_rule("landing", c) for c in ("id", "name", "brewery_type")]
    + [_null_rule("bronze", c) for c in ("id", "name", "brewery_type")]
    + [
        "SELECT 'bronze', 'range', 'latitude', count(*) FILTER (WHERE isnan(latitude) OR latitude < -90 OR latitude > 90) FROM bronze",
        "SELECT 'bronze', 'range', 'longitude', count(*) FILTER (WHERE isnan(longitude) OR longitude < -180 OR longitude > 180) FROM bronze",
        "SELECT 'silver', 'unique', 'id', (SELECT count(*) FROM (SELECT id FROM silver GROUP BY id HAVING count(*) > 1))",
    ]
    + [_null_rule("silver", c) for c in ("id", "name", "brewery_type", "city")]
    + [
        "SELECT 'gold', 'non_empty', NULL, CASE WHEN (SELECT count(*) FROM gold) = 0 THEN 1 ELSE 0 END",
        "SELECT 'gold', 'non_negative', 'count', count(*) FILTER (WHERE count < 0) FROM gold",
    ]
) + """
)
SELECT layer, rule_kind, column_name, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM results
"""


def rule_table_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every enabled rule of the rule table evaluated on its layer."""
    landing, bronze, silver_df, gold_df = _layers(spark, base_dir)
    rules = quality.rules_from_table(tables.quality_rules(spark, base_dir))
    layer_map = {"landing": landing, "bronze": bronze, "silver": silver_df, "gold": gold_df}
    return quality.evaluate_rules(layer_map, rules).select(
        "rule_id", "layer", "total_records", "violations", "passed", "message"
    )


VIOLATING_ROW = T.StructType([*LISTING_SCHEMA.fields, T.StructField("count", T.LongType())])


def rule_violation_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row that violates an enabled rule of the rule table, once per rule, as its layer has it."""
    names = ("landing", "bronze", "silver", "gold")
    rules = quality.rules_from_table(tables.quality_rules(spark, base_dir))
    return quality.rule_violations(dict(zip(names, _layers(spark, base_dir))), rules, VIOLATING_ROW)


def brewery_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """One merged record for each real brewery among all landed listings."""
    return directory.brewery_directory(tables.landing_table(spark, base_dir))


def brewery_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Real breweries per state and type, beside the gold count of the same pair."""
    landing = tables.landing_table(spark, base_dir)
    breweries = directory.brewery_directory(landing, ("state", "brewery_type"))
    return directory.brewery_census(breweries, layers.gold_from_landing(landing))


def state_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw state spellings that differ only in case or outer spaces."""
    return profiles.spelling_variants(tables.landing_table(spark, base_dir), "state")


STATE_SPELLING_VARIANTS_SQL = """
WITH counted AS (
  SELECT upper(replace(trim(state, ' '), 'ß', 'ss')) AS canonical_state, state AS raw_state, CAST(count(*) AS BIGINT) AS rows
  FROM brewery_landing WHERE state IS NOT NULL AND state <> '' GROUP BY 1, 2
)
SELECT canonical_state, raw_state, rows FROM counted
WHERE canonical_state IN (SELECT canonical_state FROM counted GROUP BY 1 HAVING count(*) >= 2)
"""


def approx_distinct_ids_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per silver state (about 1% standard error)."""
    return (
        silver(spark, base_dir)
        .groupBy("state")
        .agg(F.approx_count_distinct("id", rsd=0.01).cast("double").alias("approx_distinct_ids"))
    )


def approx_coordinate_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median coordinates per country over valid bronze coordinates."""
    _, bronze, _, _ = _layers(spark, base_dir)
    lat, lon = F.col("latitude"), F.col("longitude")
    valid = (
        lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
        & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    )
    return (
        bronze.where(valid)
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.percentile_approx("latitude", 0.5, 10000).alias("median_latitude"),
            F.percentile_approx("longitude", 0.5, 10000).alias("median_longitude"),
        )
    )


def listing_duplicate_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver ids linked transitively by a shared phone number or website host."""
    return clusters.duplicate_clusters(silver(spark, base_dir))


def website_host_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing counts and bad-scheme shares per website host in silver, to find sources of bad addresses."""
    return profiles.website_host_profile(silver(spark, base_dir))


WEBSITE_HOST_PROFILE_SQL = LAYERS_CTE + """
, hosts AS (
  SELECT regexp_replace(regexp_replace(regexp_replace(lower(website_url), '^https?://', ''), '^www\\.', ''), '[/?#].*$', '') AS host,
         coalesce(starts_with(website_url, 'http://') OR starts_with(website_url, 'https://'), false) AS ok
  FROM silver
)
SELECT host, CAST(count(*) AS BIGINT) AS listings, CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS invalid_scheme_rows,
       CAST(count(*) FILTER (WHERE NOT ok) AS DOUBLE) / count(*) * 100 AS invalid_percentage
FROM hosts WHERE length(host) > 0 GROUP BY host
"""


def coordinate_repair_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze listings whose out-of-range coordinates look swapped or scaled by 10^6, with the repaired values."""
    _, bronze, _, _ = _layers(spark, base_dir)
    return profiles.coordinate_repairs(bronze)


COORDINATE_REPAIR_CANDIDATES_SQL = LAYERS_CTE + """
, c AS (
  SELECT id, latitude, longitude,
         CASE WHEN longitude BETWEEN -90 AND 90 AND latitude BETWEEN -180 AND 180 THEN 'swap'
              WHEN latitude / 1e6 BETWEEN -90 AND 90 AND longitude / 1e6 BETWEEN -180 AND 180 THEN 'scale' END AS repair
  FROM bronze
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
    AND NOT (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
)
SELECT id, latitude, longitude, repair,
       CASE WHEN repair = 'swap' THEN longitude ELSE latitude / 1e6 END AS repaired_latitude,
       CASE WHEN repair = 'swap' THEN latitude ELSE longitude / 1e6 END AS repaired_longitude
FROM c WHERE repair IS NOT NULL
"""


def name_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver names within a state that differ only in inner spacing, case or accents."""
    return profiles.name_spelling_variants(silver(spark, base_dir))


def listing_identity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver ids linked by a shared phone, website host or name variant, with the linking signals."""
    return clusters.identity_groups(silver(spark, base_dir))


def run_layers(landing: DataFrame) -> dict[str, DataFrame]:
    """Landing, bronze, silver and gold of each run on its own, keyed by ``run_id``."""
    runs_landing = landing.select("run_id", *LISTING_COLUMNS)
    bronze = runs_landing.where(F.col("id").isNotNull()).distinct()
    silver_runs = layers.normalize_silver(bronze, keep=("run_id",))
    return {"landing": runs_landing, "bronze": bronze, "silver": silver_runs, "gold": history.gold_by_run(landing)}


def rule_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every enabled rule of the rule table evaluated on each run's own layers, to see when a rule began failing."""
    landing = tables.landing_table(spark, base_dir)
    rules = quality.rules_from_table(tables.quality_rules(spark, base_dir))
    return quality.evaluate_rules_by(run_layers(landing), rules, landing.select("run_id"), "run_id")
