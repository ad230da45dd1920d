"""Tolerant parsing of trade text: malformed values become NULL, never errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A full date, with or without a time after it.
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}|$|Z|z)"
# Suffix of an ISO-8601 instant that carries its own offset.
_OFFSET = r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def clean_text(col: str) -> Column:
    """Trim outer spaces; an empty field is NULL."""
    trimmed = F.trim(F.col(col))
    return F.when(trimmed == "", F.lit(None)).otherwise(trimmed)


def try_decimal(c: Column, precision: int, scale: int) -> Column:
    """Decimal text rounded half away from zero to the scale, NULL if malformed."""
    return c.try_cast(f"decimal({precision},{scale})")


def try_whole(c: Column) -> Column:
    """Whole number from decimal text ('01' is 1, '1.5' is 2), NULL if malformed."""
    return c.try_cast("decimal(38,0)").try_cast("bigint")


def try_iso_date(c: Column) -> Column:
    return F.try_to_date(c, "yyyy-MM-dd")


def instant_to_utc_wall(ts: Column) -> Column:
    """An instant (timestamp) as UTC wall time (timestamp_ntz), in any session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def try_iso_instant_utc(c: Column) -> Column:
    """ISO-8601 instant text as UTC wall time; text without an offset is UTC, and a time alone is malformed."""
    with_zone = F.when(~c.rlike(_ISO), F.lit(None)).when(c.rlike(r"[T ].*" + _OFFSET), c).otherwise(F.concat(c, F.lit("Z")))
    return instant_to_utc_wall(with_zone.try_cast("timestamp"))
