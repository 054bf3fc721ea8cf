"""Scalar column expressions for listing checks and metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from refinery.schema import ACCEPTED_TYPES, LATITUDE_BOUNDS, LONGITUDE_BOUNDS, URL_SCHEMES


def col(c: str | Column) -> Column:
    """A column given by name or already as a Column."""
    return F.col(c) if isinstance(c, str) else c


def safe_percentage(part: str | Column, total: str | Column) -> Column:
    """``part / total * 100`` as DOUBLE, 0 when the total is 0 or NULL."""
    ratio = F.try_divide(col(part).cast("double"), col(total).cast("double"))
    return F.coalesce(ratio * F.lit(100.0), F.lit(0.0))


def web_scheme_filter(c: str | Column) -> Column:
    """Starts with exactly ``http://`` or ``https://`` (NULL for NULL), in a form Parquet filters can use."""
    c = col(c)
    test = c.startswith(URL_SCHEMES[0])
    for scheme in URL_SCHEMES[1:]:
        test = test | c.startswith(scheme)
    return test


def has_web_scheme(c: str | Column) -> Column:
    """True when the text starts with exactly ``http://`` or ``https://``; NULL is false."""
    return F.coalesce(web_scheme_filter(c), F.lit(False))


def unknown_type_filter(c: str | Column, accepted=ACCEPTED_TYPES) -> Column:
    """A non-NULL type outside the accepted list, in a form Parquet filters can use."""
    c = col(c)
    return c.isNotNull() & ~c.isin(*accepted)


def is_unknown_type(c: str | Column, accepted=ACCEPTED_TYPES) -> Column:
    """True for a non-NULL type outside the accepted list (exact match)."""
    return F.coalesce(unknown_type_filter(c, accepted), F.lit(False))


def out_of_bounds(c: str | Column, low: float | None, high: float | None) -> Column:
    """True when the value is NaN or outside ``[low, high]``; NULL is in range, a NULL bound is open."""
    c = col(c)
    test = F.isnan(c.cast("double"))
    if low is not None:
        test = test | (c < F.lit(low))
    if high is not None:
        test = test | (c > F.lit(high))
    return F.coalesce(test, F.lit(False))


def latitude_out_of_range(c: str | Column = "latitude") -> Column:
    return out_of_bounds(c, *LATITUDE_BOUNDS)


def longitude_out_of_range(c: str | Column = "longitude") -> Column:
    return out_of_bounds(c, *LONGITUDE_BOUNDS)


def upper_trim(c: str | Column) -> Column:
    """Full-Unicode upper case, then strip ordinary spaces at both ends."""
    return F.trim(F.upper(col(c)))


def empty_to_null(c: str | Column) -> Column:
    return F.nullif(col(c), F.lit(""))


def all_true(flag: Column) -> Column:
    """Aggregate AND of a boolean column; true over no rows."""
    return F.coalesce(F.bool_and(flag), F.lit(True))


def count_where(flag: Column) -> Column:
    """Number of rows where ``flag`` is true, as BIGINT (0 over no rows)."""
    return F.coalesce(F.count_if(flag), F.lit(0)).cast("long")


def digits_only(c: str | Column) -> Column:
    return F.regexp_replace(col(c), "[^0-9]", "")


def web_host(c: str | Column) -> Column:
    """Lower-cased host of a website address: scheme, ``www.`` and path, query or fragment removed."""
    text = F.lower(col(c))
    text = F.regexp_replace(text, "^https?://", "")
    text = F.regexp_replace(text, "^www\\.", "")
    return F.regexp_replace(text, "(?s)[/?#].*$", "")
