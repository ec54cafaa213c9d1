"""Text rules: status normalisation, width checks and cleaning of raw feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AVAILABLE = "yes"
UNAVAILABLE = "no"


def norm_status(col: Column | str = "status") -> Column:
    """Availability status compared with trailing spaces removed and case ignored."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def is_available(col: Column | str = "status") -> Column:
    """True only for status 'yes' (any case, trailing spaces allowed); NULL is unavailable."""
    return F.coalesce(norm_status(col) == F.lit(AVAILABLE), F.lit(False))


def is_usable(col: Column | str = "status") -> Column:
    """False for copies that are damaged or lost (any case, trailing spaces allowed); NULL is usable."""
    return ~F.coalesce(norm_status(col).isin("damaged", "lost"), F.lit(False))


def too_long(col: Column | str, width: int) -> Column:
    """Text longer than its declared width, counting characters after trailing spaces go."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.char_length(F.rtrim(c)) > F.lit(width), F.lit(False))


def clean_field(col: Column | str) -> Column:
    """A raw feed field: surrounding spaces trimmed; empty or the word NULL becomes NULL."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when((c == F.lit("")) | (F.upper(c) == F.lit("NULL")), F.lit(None)).otherwise(c)


# A price written as digits with an optional point and at most two decimals.
PRICE_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?$"


def valid_price(col: Column) -> Column:
    """True when a cleaned price is NULL or matches PRICE_PATTERN."""
    return col.isNull() | col.rlike(PRICE_PATTERN)
