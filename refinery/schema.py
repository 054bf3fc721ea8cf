"""Schemas and fixed vocabularies of the listing feed."""

from pyspark.sql import types as T

# The sixteen listing fields, in the order the source sends them.
LISTING_COLUMNS = (
    "id", "name", "brewery_type", "address_1", "address_2", "address_3",
    "city", "state_province", "postal_code", "country", "longitude", "latitude",
    "phone", "website_url", "state", "street",
)
COORDINATE_COLUMNS = ("longitude", "latitude")

LISTING_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DoubleType() if c in COORDINATE_COLUMNS else T.StringType(), True)
        for c in LISTING_COLUMNS
    ]
)

# A landed row: the listing plus the run that landed it.
LANDING_SCHEMA = T.StructType(
    list(LISTING_SCHEMA.fields)
    + [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
        T.StructField("updated_at", T.TimestampNTZType(), True),
    ]
)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("state", T.StringType(), True),
        T.StructField("brewery_type", T.StringType(), True),
        T.StructField("count", T.LongType(), True),
    ]
)

# Brewery types the gold-layer check accepts, matched exactly.
ACCEPTED_TYPES = ("micro", "brewpub", "contract", "proprietor", "closed", "large")

# Columns a landed table must carry, and keys every sampled API record must carry.
REQUIRED_COLUMNS = ("id", "name", "brewery_type", "latitude", "longitude")
REQUIRED_KEYS = ("id", "name", "brewery_type")

# Inclusive coordinate bounds.
LATITUDE_BOUNDS = (-90.0, 90.0)
LONGITUDE_BOUNDS = (-180.0, 180.0)

# Website addresses must start with one of these schemes (case-sensitive).
URL_SCHEMES = ("http://", "https://")

LAYERS = ("landing", "bronze", "silver", "gold")
