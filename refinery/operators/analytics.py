"""Dashboard analytics over the gold table: totals, shares, breakdowns and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions.columns import safe_percentage


def state_totals(gold: DataFrame, measure: str = "count") -> DataFrame:
    """Sum of the measure per non-NULL state."""
    return (
        gold.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.sum(measure).cast("long").alias("listings"))
    )


def type_share(gold: DataFrame, measure: str = "count") -> DataFrame:
    """Listings per type and their share of all listings (NULL is a type).

    The grand total is a window over the per-type aggregate (one row per
    type), so the input is read once.
    """
    per_type = gold.groupBy("brewery_type").agg(F.sum(measure).cast("long").alias("listings"))
    grand_total = F.sum("listings").over(Window.partitionBy())
    return per_type.withColumn("share_percent", safe_percentage("listings", grand_total))


def state_type_breakdown(gold: DataFrame, measure: str = "count") -> DataFrame:
    """Every gold row with its state's total (the NULL state has its own total).

    Gold holds one row per (state, type), so the per-state window is small.
    """
    per_state = Window.partitionBy("state")
    return gold.select(
        "state",
        "brewery_type",
        F.col(measure).cast("long").alias("count"),
        F.sum(measure).over(per_state).cast("long").alias("state_total"),
    )


def top_states(gold: DataFrame, k: int = 10, measure: str = "count") -> DataFrame:
    """The ``k`` states with most listings, ties broken by state (binary order).

    The ordering is a top-k (``TakeOrderedAndProject``); ranks are numbered on
    the ``k`` surviving rows only.
    """
    ranked = state_totals(gold, measure).orderBy(F.desc("listings"), F.asc("state")).limit(k)
    order = Window.orderBy(F.desc("listings"), F.asc("state"))
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"), "state", "listings"
    )
