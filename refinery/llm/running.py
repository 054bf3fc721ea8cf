"""Running totals and joins over large groups, without a task that sees a whole group."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key is frequent if more than one row in so many has it, so there are fewer frequent keys than this.
FREQUENT_SHARE = 1000


def with_sum_before(rows: DataFrame, group: str, order: list[str], amount: Column, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``amount`` over the rows of the same ``group`` that come before.

    The rows' order is pseudorandom but fixed: by a hash of the columns
    ``order`` and then by these columns, which should tell rows apart. The hash
    deals the rows into about as many chunks as a chunk has rows. A window
    sums within each chunk of a group, another over the chunks' totals, so the
    largest task grows with the square root of the table. ``group`` must not
    be missing. ``rows`` is read more than once, so give a stored table.
    """
    chunks = math.isqrt(rows.count()) + 1
    dealt = rows.withColumn("_chunk", F.pmod(F.xxhash64(*order), F.lit(chunks))).withColumn("_amount", amount)
    earlier = Window.unboundedPreceding, -1
    totals = dealt.groupBy(group, "_chunk").agg(F.sum("_amount").alias("_total"))
    chunks_before = F.sum("_total").over(Window.partitionBy(group).orderBy("_chunk").rowsBetween(*earlier))
    bases = totals.select(group, "_chunk", F.coalesce(chunks_before, F.lit(0)).alias("_base"))
    rows_before = F.sum("_amount").over(Window.partitionBy(group, "_chunk").orderBy(*order).rowsBetween(*earlier))
    return (
        dealt.withColumn("_before", F.coalesce(rows_before, F.lit(0)))
        .join(bases, [group, "_chunk"])
        .withColumn(name, (F.col("_base") + F.col("_before")).cast("long"))
        .drop("_chunk", "_amount", "_before", "_base")
    )


def join_by_key(rows: DataFrame, key: str, found: DataFrame) -> DataFrame:
    """``rows`` joined with ``found``, which holds each key once and in ``n_rows`` how many of the rows have it.

    Frequent keys are joined by broadcast, which leaves their rows where they
    are; all others are joined as Spark sees fit. ``key`` must not be missing.
    Both tables are read more than once, so give stored ones.
    """
    total = found.agg(F.sum("n_rows")).first()[0] or 0
    frequent = F.col("n_rows") * FREQUENT_SHARE > total
    hot = F.broadcast(found.where(frequent).drop("n_rows"))
    others = rows.join(F.broadcast(found.where(frequent).select(key)), key, "left_anti")
    return rows.join(hot, key).unionByName(others.join(found.where(~frequent).drop("n_rows"), key))
