"""Version resolution over change logs.

Both operators are grouped aggregations rather than windows: the partial
aggregate runs before the shuffle, so a key with many copies is combined
map-side instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_arrival(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep the earliest copy of each key by ``order``; optionally count all copies.

    NULL is a key value like any other.  Ties on ``order`` are broken by the
    payload so the result never depends on row order.
    """
    cols = list(order) + [c for c in payload if c not in order]
    aggs = [F.min(F.struct(*cols)).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in cols], *([count_as] if count_as else []))


def latest_arrival(df: DataFrame, key: str, version: str, order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """``latest_version`` of the ``first_arrival`` of each (key, version), in one aggregation.

    The version is compared by its complement, so that its highest value and the
    earliest copy are both the smallest; NULL versions come last.
    """
    cols = [version, *order, *[c for c in payload if c not in (key, version, *order)]]
    ranked = F.struct(F.col(version).isNull().alias("_no_version"), F.bitwise_not(version).alias("_descending"), *cols)
    out = df.groupBy(key).agg(F.min(ranked).alias("_latest"))
    return out.select(key, *[F.col(f"_latest.{c}").alias(c) for c in cols])


def latest_version(df: DataFrame, key: str, version: str, payload: Sequence[str]) -> DataFrame:
    """The row with the highest version per key; NULL versions rank below every number."""
    cols = [version] + [c for c in payload if c not in (key, version)]
    ranked = F.struct(F.col(version).isNotNull().alias("_has_version"), *cols)
    out = df.groupBy(key).agg(F.max(ranked).alias("_latest"))
    return out.select(key, *[F.col(f"_latest.{c}").alias(c) for c in cols])
