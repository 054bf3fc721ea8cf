"""The directory of real breweries: listings of one brewery merged into one record, column by column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.columns import empty_to_null, latitude_out_of_range, longitude_out_of_range
from refinery.operators.clusters import connected_components, contact_keys
from refinery.session import new_work_dir
from refinery.sources.files import write_parquet

MERGED_TEXTS = ("name", "brewery_type", "city", "state", "postal_code", "country", "phone", "website_url")
DIRECTORY_COLUMNS = (
    "brewery_id", "ids", "name", "brewery_type", "city", "state", "postal_code", "country", "longitude", "latitude",
    "phone", "website_url",
)
_CASE = {"name": F.upper, "state": F.upper, "brewery_type": F.lower}


def clean_text(name: str) -> Column:
    """A column without outer white space of any kind, in its letter case for the directory; NULL when nothing is left."""
    text = F.regexp_replace(F.col(name), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
    return empty_to_null(_CASE.get(name, lambda c: c)(text))


def _latest(value: Column, *parts: Column) -> Column:
    """Aggregate: ``parts`` of the newest row where ``value`` is present, ties to the greatest parts."""
    return F.max(F.when(value.isNotNull(), F.struct("updated_at", "landed_at", *parts)))


def listing_states(landing: DataFrame) -> DataFrame:
    """Each state in which a listing with an id has landed, once, with its latest landing time.

    Listings often land again unchanged. With strings only among the keys,
    Spark aggregates by hash and doesn't sort the landed rows.
    """
    states = landing.where(F.col("id") != "").groupBy("id", "updated_at", *MERGED_TEXTS, "longitude", "latitude")
    return states.agg(F.max("landed_at").alias("landed_at"))


def brewery_directory(landing: DataFrame, columns: tuple[str, ...] = DIRECTORY_COLUMNS) -> DataFrame:
    """One record per brewery: ids linked by phone or website host, each column with its latest usable value.

    Latest goes by source update time (unknown is oldest), then landing time,
    then value, so neither row order nor repeated rows matter. Coordinates
    come as a pair from one row. Rows without an id take no part. Repeated
    states of a listing collapse in a map-side aggregate before texts are
    cleaned. The distinct states are stored, then merged per id, and the ids
    per brewery. What neither ``columns`` nor the links between ids need is left
    out before rows are shuffled.
    """
    needed = {*columns, "phone", "website_url"}
    if needed & {"longitude", "latitude"}:
        needed |= {"longitude", "latitude"}
    unused = [name for name in (*MERGED_TEXTS, "longitude", "latitude") if name not in needed]
    landing = landing.withColumns({name: F.lit(None).cast(landing.schema[name].dataType) for name in unused})
    path = new_work_dir(landing.sparkSession, "listing_states")
    write_parquet(listing_states(landing), path)
    rows = landing.sparkSession.read.parquet(path)
    # A link table holds only ids with a phone or host; the others are breweries of their own.
    labels, _ = connected_components(contact_keys(rows))
    located = ~(longitude_out_of_range() | latitude_out_of_range()) & F.col("longitude").isNotNull()
    place = F.when(located & F.col("latitude").isNotNull(), F.struct("longitude", "latitude"))
    texts = [clean_text(name).alias(name) for name in MERGED_TEXTS]
    cleaned = rows.select("id", "updated_at", "landed_at", *texts, place.alias("_place"))
    # The latest string can only be found by sorting, which small shuffled partitions do in memory.
    per_id = cleaned.repartition("id").groupBy("id").agg(
        *[_latest(F.col(name), F.col(name).alias("value")).alias(name) for name in MERGED_TEXTS],
        _latest(F.col("_place"), F.col("_place.longitude"), F.col("_place.latitude")).alias("_place"),
    )
    merged = (
        per_id.join(labels, "id", "left")
        .groupBy(F.coalesce("label", "id").alias("brewery_id"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("ids"),
            *[F.max(name)["value"].alias(name) for name in MERGED_TEXTS],
            F.max("_place").alias("_place"),
        )
    )
    return merged.select("*", "_place.longitude", "_place.latitude").select(*columns)


def brewery_census(directory: DataFrame, gold: DataFrame) -> DataFrame:
    """Directory records and gold listings per (state, type), gold's values cleaned like the directory's."""
    keys, zero = ("state", "brewery_type"), F.lit(0).cast("long")
    real = directory.select(*keys, F.lit(1).cast("long").alias("breweries"), zero.alias("gold_count"))
    stored = gold.select(*[clean_text(key).alias(key) for key in keys], zero.alias("breweries"), F.col("count").alias("gold_count"))
    return real.unionByName(stored).groupBy(*keys).agg(
        F.sum("breweries").alias("breweries"), F.sum("gold_count").alias("gold_count")
    )
