"""Run-aware operators: per-run accounting, listing versions and run-to-run changes.

Everything here is a grouped aggregate or a join on aggregated tables, so a
hot id or a very large run is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions.columns import (
    count_where,
    safe_percentage,
    has_web_scheme,
    is_unknown_type,
    latitude_out_of_range,
    longitude_out_of_range,
)
from refinery.operators.layers import gold_counts, normalize_silver
from refinery.operators.sequence import sequence_within
from refinery.schema import LISTING_COLUMNS


def _sum_where(flag: Column, amount: Column) -> Column:
    return F.coalesce(F.sum(F.when(flag, amount)), F.lit(0)).cast("long")


def run_reconciliation(landing: DataFrame, run: str = "run_id") -> DataFrame:
    """Per run: landed, quarantined, valid, distinct valid and repeated rows.

    Rows are first counted per distinct (run, row), which collapses repeats
    map-side; the run totals are then sums over those groups.
    """
    per_row = landing.groupBy(run, F.col("id").isNull().alias("_q"), *LISTING_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n")
    )
    q = F.col("_q")
    out = per_row.groupBy(run).agg(
        F.sum("_n").cast("long").alias("landing_rows"),
        _sum_where(q, F.col("_n")).alias("quarantined_rows"),
        _sum_where(~q, F.col("_n")).alias("valid_rows"),
        count_where(~q).alias("distinct_valid_rows"),
    )
    return out.withColumn("repeated_rows", F.col("valid_rows") - F.col("distinct_valid_rows"))


def quarantine_by_run(landing: DataFrame, run: str = "run_id") -> DataFrame:
    """Per run: landed rows, quarantined rows and why: broken lines (every listing field NULL) or a missing id."""
    missing_id = F.col("id").isNull()
    blank = F.lit(True)
    for c in LISTING_COLUMNS:
        blank = blank & F.col(c).isNull()
    return landing.groupBy(run).agg(
        F.count(F.lit(1)).cast("long").alias("landing_rows"),
        count_where(missing_id).alias("quarantined_rows"),
        count_where(blank).alias("broken_rows"),
        count_where(missing_id & ~blank).alias("missing_id_rows"),
    ).withColumn("quarantined_percentage", safe_percentage("quarantined_rows", "landing_rows"))


def landing_delay_profile(landing: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per run, over rows with an ``updated_at``: how long after the source update they landed.

    Delays are in seconds; ``late_rows`` counts rows landing more than
    ``late_after_days`` days after their update.
    """
    delay = F.expr("timestampdiff(MICROSECOND, updated_at, landed_at)") / 1e6
    return (
        landing.where(F.col("updated_at").isNotNull())
        .select("run_id", delay.alias("_d"))
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.min("_d").alias("min_delay_seconds"),
            F.avg("_d").alias("mean_delay_seconds"),
            F.max("_d").alias("max_delay_seconds"),
            count_where(F.col("_d") > late_after_days * 86400).alias("late_rows"),
        )
    )


def run_quality_profile(landing: DataFrame, run: str = "run_id") -> DataFrame:
    """Per run, over rows with an id: invalid URLs and types, NULL names, bad coordinates, repeated ids."""
    flags = {
        "_url": ~has_web_scheme("website_url"),
        "_type": is_unknown_type("brewery_type"),
        "_name": F.col("name").isNull(),
        "_coord": latitude_out_of_range("latitude") | longitude_out_of_range("longitude"),
    }
    per_id = landing.groupBy(run, "id").agg(
        F.count(F.lit(1)).alias("_n"), *[count_where(f).alias(k) for k, f in flags.items()]
    )
    has_id = F.col("id").isNotNull()
    return per_id.groupBy(run).agg(
        _sum_where(has_id, F.col("_n")).alias("rows"),
        _sum_where(has_id, F.col("_url")).alias("invalid_url_rows"),
        _sum_where(has_id, F.col("_type")).alias("invalid_type_rows"),
        _sum_where(has_id, F.col("_name")).alias("null_name_rows"),
        _sum_where(has_id, F.col("_coord")).alias("bad_coordinate_rows"),
        count_where(has_id & (F.col("_n") > 1)).alias("duplicate_ids"),
    )


def listing_versions(landing: DataFrame, run: str = "run_id") -> DataFrame:
    """Each distinct listing row with first and last landing, landings and distinct runs."""
    per_run = (
        landing.where(F.col("id").isNotNull())
        .groupBy(*LISTING_COLUMNS, run)
        .agg(
            F.min("landed_at").alias("_first"),
            F.max("landed_at").alias("_last"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    return per_run.groupBy(*LISTING_COLUMNS).agg(
        F.min("_first").alias("first_landed_at"),
        F.max("_last").alias("last_landed_at"),
        F.sum("_n").cast("long").alias("landings"),
        F.count(F.lit(1)).cast("long").alias("runs"),
    )


CURRENT_COLUMNS = (*LISTING_COLUMNS, "updated_at", "landed_at")


def _version_rank() -> Column:
    """Ordering of competing rows of one id: newest update, then landing, then run, then text.

    Struct comparison puts NULL below every value, as the order requires.
    """
    return F.struct(
        F.col("updated_at"),
        F.col("landed_at"),
        F.col("run_id"),
        *[F.col(c).cast("string") for c in LISTING_COLUMNS],
    )


def current_versions(rows: DataFrame) -> DataFrame:
    """The winning row per id among landed rows (with ``run_id``); NULL ids are skipped.

    A single grouped ``max`` over (rank, row): partial aggregation keeps one
    candidate per id per task, so a hot id does not gather in one task, and
    the result does not depend on arrival order.
    """
    payload = F.struct(*[F.col(c) for c in (*CURRENT_COLUMNS, "run_id")])
    best = (
        rows.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(F.struct(_version_rank().alias("k"), payload.alias("v"))).alias("_best"))
    )
    return best.select("_best.v.*")


def merge_current(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert landed rows into a current-listing table (both carry ``run_id``).

    New ids are inserted, superseded rows replaced and the rest kept. Merging
    the same rows again changes nothing.
    """
    cols = [*CURRENT_COLUMNS, "run_id"]
    combined = updates.select(*cols)
    if current is not None:
        combined = current.select(*cols).unionByName(combined)
    return current_versions(combined)


def late_version_rows(landing: DataFrame) -> DataFrame:
    """Rows landing after a newer version of the same id had already landed.

    For each row, the greatest ``updated_at`` among rows of its id with a
    strictly earlier ``landed_at``. Rows first collapse to one entry per
    (id, landing time) with its greatest ``updated_at`` (a map-side
    aggregate). Those entries are split into hour buckets: a per-(id, hour)
    aggregate carries the maximum of earlier hours, and the window inside a
    bucket only spans one id-hour of distinct landing times, so an id with a
    huge history is spread over many tasks. The result joins back to the
    rows on (id, landing time).
    """
    rows = landing.where(F.col("id").isNotNull() & F.col("updated_at").isNotNull()).select(
        "id", "run_id", "landed_at", "updated_at"
    )
    times = (
        rows.groupBy("id", "landed_at")
        .agg(F.max("updated_at").alias("_u"))
        .withColumn("_b", F.date_trunc("hour", F.col("landed_at")))
    )
    within = Window.partitionBy("id", "_b").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    times = times.withColumn("_in", F.max("_u").over(within))
    earlier_buckets = Window.partitionBy("id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prior = (
        times.groupBy("id", "_b")
        .agg(F.max("_u").alias("_bmax"))
        .withColumn("_prior", F.max("_bmax").over(earlier_buckets))
        .select("id", "_b", "_prior")
    )
    newer = (
        times.join(prior, ["id", "_b"])
        .select("id", "landed_at", F.greatest("_in", "_prior").alias("newer_updated_at"))
        .where(F.col("newer_updated_at").isNotNull())
    )
    return (
        rows.join(newer, ["id", "landed_at"])
        .where(F.col("newer_updated_at") > F.col("updated_at"))
        .select("id", "run_id", "landed_at", "updated_at", "newer_updated_at")
    )


FIELD_COLUMNS = tuple(c for c in LISTING_COLUMNS if c != "id")


def listing_field_changes(landing: DataFrame) -> DataFrame:
    """Per listing id, the fields that differ between consecutive versions, with old and new values.

    Versions are the distinct listing rows of an id (as in ``listing_versions``),
    ordered by first landing, then by their text. Each version is numbered
    within its id (per-day offsets plus a per-day window, so a long history
    is spread over many tasks) and joined to its predecessor by number.
    Values are compared NULL-safe and shown as text.
    """
    versions = listing_versions(landing).select(*LISTING_COLUMNS, F.col("first_landed_at").alias("changed_at"))
    text_order = [F.col(c).cast("string").asc_nulls_first() for c in FIELD_COLUMNS]
    indexed = sequence_within(versions, "id", ["changed_at", *text_order], F.to_date("changed_at"))
    previous = indexed.select(
        "id", (F.col("idx") + 1).alias("idx"), *[F.col(c).alias(f"_old_{c}") for c in FIELD_COLUMNS]
    )
    pairs = indexed.join(previous, ["id", "idx"])
    changes = F.array(
        *[
            F.when(
                ~F.col(c).eqNullSafe(F.col(f"_old_{c}")),
                F.struct(
                    F.lit(c).alias("field_name"),
                    F.col(f"_old_{c}").cast("string").alias("old_value"),
                    F.col(c).cast("string").alias("new_value"),
                ),
            )
            for c in FIELD_COLUMNS
        ]
    )
    return pairs.select("id", "changed_at", F.inline(F.array_compact(changes)))


def gold_by_run(landing: DataFrame, run: str = "run_id") -> DataFrame:
    """The gold table of each run computed from that run's landing alone."""
    bronze = landing.where(F.col("id").isNotNull()).select(run, *LISTING_COLUMNS).distinct()
    silver = normalize_silver(bronze, keep=(run,))
    return gold_counts(silver, keys=(run, "state", "brewery_type"))


def previous_runs(landing: DataFrame, run: str = "run_id") -> DataFrame:
    """Each run present with the greatest smaller run present (NULL for the first).

    The window runs over the distinct run ids, one row per landing run.
    """
    runs = landing.select(run).distinct()
    return runs.withColumn("previous_run_id", F.lag(run).over(Window.orderBy(run)))


def gold_change_between_runs(landing: DataFrame) -> DataFrame:
    """Per-run gold compared with the previous run's: pairs whose counts differ."""
    gold = gold_by_run(landing)
    links = previous_runs(landing).where(F.col("previous_run_id").isNotNull())
    cur = gold.join(links, "run_id").select(
        "run_id", "previous_run_id", "state", "brewery_type", "count"
    )
    before = (
        gold.withColumnRenamed("run_id", "previous_run_id")
        .withColumnRenamed("count", "previous_count")
        .join(links, "previous_run_id")
        .select(
            F.col("run_id").alias("r"),
            F.col("previous_run_id").alias("p"),
            F.col("state").alias("s"),
            F.col("brewery_type").alias("t"),
            "previous_count",
        )
    )
    cond = [
        cur["run_id"] == before["r"],
        cur["state"].eqNullSafe(before["s"]),
        cur["brewery_type"].eqNullSafe(before["t"]),
    ]
    joined = cur.join(before, cond, "full")
    count = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    prev = F.coalesce(F.col("previous_count"), F.lit(0)).cast("long")
    return (
        joined.select(
            F.coalesce("run_id", "r").alias("run_id"),
            F.coalesce("previous_run_id", "p").alias("previous_run_id"),
            F.when(F.col("run_id").isNotNull(), F.col("state")).otherwise(F.col("s")).alias("state"),
            F.when(F.col("run_id").isNotNull(), F.col("brewery_type")).otherwise(F.col("t")).alias("brewery_type"),
            prev.alias("previous_count"),
            count.alias("count"),
        )
        .where(F.col("count") != F.col("previous_count"))
        .withColumn("delta", F.col("count") - F.col("previous_count"))
    )


def type_mix_drift(landing: DataFrame) -> DataFrame:
    """Total-variation distance between the type mix of each run's silver and the previous run's."""
    silver = normalize_silver(
        landing.where(F.col("id").isNotNull()).select("run_id", *LISTING_COLUMNS).distinct(),
        keep=("run_id",),
    )
    counts = silver.groupBy("run_id", "brewery_type").agg(F.count(F.lit(1)).alias("_n"))
    shares = counts.withColumn(
        "share", F.col("_n") / F.sum("_n").over(Window.partitionBy("run_id"))
    ).select("run_id", "brewery_type", "share")
    links = previous_runs(landing).where(F.col("previous_run_id").isNotNull())
    cur = shares.join(links, "run_id")
    before = (
        shares.withColumnRenamed("run_id", "previous_run_id")
        .join(links, "previous_run_id")
        .select(F.col("run_id").alias("r"), F.col("previous_run_id").alias("p"),
                F.col("brewery_type").alias("t"), F.col("share").alias("prev_share"))
    )
    cond = [cur["run_id"] == before["r"], cur["brewery_type"].eqNullSafe(before["t"])]
    joined = cur.join(before, cond, "full").select(
        F.coalesce("run_id", "r").alias("run_id"),
        F.coalesce("previous_run_id", "p").alias("previous_run_id"),
        F.col("share").isNotNull().alias("_cur"),
        F.col("prev_share").isNotNull().alias("_prev"),
        F.abs(F.coalesce("share", F.lit(0.0)) - F.coalesce("prev_share", F.lit(0.0))).alias("_d"),
    )
    return (
        joined.groupBy("run_id", "previous_run_id")
        .agg(
            (F.sum("_d") / 2).alias("tv_distance"),
            F.bool_or("_cur").alias("_has_cur"),
            F.bool_or("_prev").alias("_has_prev"),
        )
        .where(F.col("_has_cur") & F.col("_has_prev"))
        .select("run_id", "previous_run_id", "tv_distance")
    )
