"""Connected components of listings that share a contact key, by contraction.

The graph is bipartite: listing ids on one side, contact keys (normalised
phone numbers and website hosts) on the other. Each round every key picks one
of its ids, the first in an order drawn by hash, and every id joins the group
of an id that one of its keys picked. Only groups that some id still links go
on to the next round, as a smaller graph of the same kind, so all rounds
together move little more than the first. The remaining links are
checkpointed every round to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions.columns import digits_only, web_host
from refinery.session import ensure_checkpoint_dir


def contact_keys(listings: DataFrame, min_phone_digits: int = 7) -> DataFrame:
    """Distinct (id, key) pairs: 'phone:<digits>' with enough digits, 'host:<host>' when non-empty."""
    phone = digits_only("phone")
    host = web_host("website_url")
    keys = F.array(
        F.when(F.length(phone) >= min_phone_digits, F.concat(F.lit("phone:"), phone)),
        F.when(F.length(host) > 0, F.concat(F.lit("host:"), host)),
    )
    return (
        listings.where(F.col("id").isNotNull())
        .select("id", F.explode(F.array_compact(keys)).alias("key"))
        .distinct()
    )


def connected_components(pairs: DataFrame) -> tuple[DataFrame, int]:
    """``(id, label)`` where label is the smallest id connected to ``id`` through shared keys,
    and the number of rounds it took. Ids that share no key with another id are left out."""
    ensure_checkpoint_dir(pairs.sparkSession)
    links, joined = pairs.checkpoint(), []
    while not links.isEmpty():
        drawn = F.struct(F.xxhash64("id", F.lit(len(joined))), "id")
        picks = (
            links.groupBy("key").agg(F.min(drawn)["id"].alias("pick"), F.max(drawn)["id"].alias("_last"))
            .where(F.col("pick") != F.col("_last")).select("key", "pick")
        )
        picked = links.join(picks, "key").select("id", "pick").checkpoint()
        groups = picked.groupBy("id").agg(F.min("pick").alias("group"), F.max("pick").alias("_other")).checkpoint()
        joined.append(groups.select("id", "group"))
        # An id whose keys picked several ids links their groups: each of them to the first.
        split = groups.where(F.col("group") != F.col("_other")).select("id", "group")
        edges = picked.join(split, "id").where(F.col("pick") != F.col("group")).select("group", "pick").distinct()
        links = edges.select(F.explode(F.array("group", "pick")).alias("id"), F.col("pick").alias("key")).distinct().checkpoint()
    if not joined:
        return links.select("id", F.col("id").alias("label")), 0
    found = joined[-1]
    for groups in reversed(joined[:-1]):
        later = found.select(F.col("id").alias("group"), F.col("group").alias("_later"))
        found = groups.join(later, "group", "left").select("id", F.coalesce("_later", "group").alias("group"))
    labels = found.groupBy("group").agg(F.min("id").alias("label"))
    return found.join(labels, "group").select("id", "label").checkpoint(), len(joined)


def duplicate_clusters(listings: DataFrame) -> DataFrame:
    """Ids in clusters of at least two ids, with the cluster's smallest id and size."""
    labels, _ = connected_components(contact_keys(listings))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("cluster_size"))
    return (
        labels.join(sizes.where(F.col("cluster_size") >= 2), "label")
        .select("id", F.col("label").alias("cluster_id"), "cluster_size")
    )


def name_keys(listings: DataFrame) -> DataFrame:
    """(id, key) pairs 'name:<state>|<spelling>' where spellings equal up to spacing, case and accents
    share the group's smallest spelling (per state; the window runs over one row per spelling)."""
    spellings = (
        listings.where(F.col("id").isNotNull() & F.col("name").isNotNull())
        .select("state", "name")
        .distinct()
        .withColumn("_key", F.collate(F.regexp_replace("name", "\\s+", " "), "UNICODE_CI_AI"))
        .withColumn("_first", F.min("name").over(Window.partitionBy("state", "_key")))
        .select(F.col("state").alias("_state"), F.col("name").alias("_name"), "_first")
    )
    named = listings.where(F.col("id").isNotNull() & F.col("name").isNotNull()).select("id", "state", "name")
    keyed = named.join(
        spellings, F.col("state").eqNullSafe(F.col("_state")) & (F.col("name") == F.col("_name"))
    )
    key = F.concat(F.lit("name:"), F.coalesce(F.col("state"), F.lit("")), F.lit("|"), F.col("_first"))
    return keyed.select("id", key.alias("key")).distinct()


def identity_groups(listings: DataFrame) -> DataFrame:
    """Ids linked transitively by a shared phone, website host or name variant within a state.

    One row per id in a group of at least two ids: the group's smallest id,
    its size, and the kinds of key ('host', 'name', 'phone') that link at
    least two of its ids.
    """
    pairs = contact_keys(listings).unionByName(name_keys(listings))
    labels, _ = connected_components(pairs)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("group_size"))
    shared = (
        pairs.join(labels, "id")
        .groupBy("label", "key")
        .agg(F.count(F.lit(1)).alias("_ids"))
        .where(F.col("_ids") >= 2)
        .groupBy("label")
        .agg(F.sort_array(F.collect_set(F.substring_index("key", ":", 1))).alias("signals"))
    )
    return (
        labels.join(sizes.where(F.col("group_size") >= 2), "label")
        .join(shared, "label")
        .select("id", F.col("label").alias("group_id"), "group_size", "signals")
    )
