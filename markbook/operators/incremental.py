"""Incremental maintenance of stored tables: look-back, merge, stale rows and differences.

An incremental run computes a batch from a look-back window and merges it
with the stored rows of the months it touches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SchemaChanged(ValueError):
    """A batch's columns or types differ from the stored table's."""


def require_same_schema(stored: DataFrame, batch: DataFrame) -> None:
    a = [(f.name, f.dataType.simpleString()) for f in stored.schema.fields]
    b = [(f.name, f.dataType.simpleString()) for f in batch.schema.fields]
    if a != b:
        raise SchemaChanged(f"stored columns {a} differ from batch columns {b}; run a full refresh")


def lookback_start(newest: dt.date | None, days: int) -> dt.date | None:
    """First date an incremental run re-reads: the stored maximum minus ``days``, inclusive."""
    return None if newest is None else newest - dt.timedelta(days=days)


def null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str = "_k_") -> tuple[DataFrame, Column]:
    """Rename ``right``'s keys and return the NULL-safe equality condition."""
    renamed = right.select(*[F.col(k).alias(f"{prefix}{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"{prefix}{k}"])
        cond = c if cond is None else cond & c
    return renamed, cond


def upsert(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows replace stored rows of the same key; other stored rows stay; nothing is deleted."""
    batch_keys, cond = null_safe_match(stored, batch, keys)
    kept = stored.join(batch_keys, cond, "left_anti")
    return kept.unionByName(batch.select(*stored.columns))


def delete_missing(df: DataFrame, valid_keys: DataFrame, keys: Sequence[str], date_col: str, from_date: dt.date) -> DataFrame:
    """Drop rows dated on or after ``from_date`` whose key is absent from ``valid_keys``."""
    recent = df.filter(F.col(date_col) >= F.lit(from_date))
    older = df.filter(~(F.col(date_col) >= F.lit(from_date)) | F.col(date_col).isNull())
    vk, cond = null_safe_match(recent, valid_keys, keys)
    return older.unionByName(recent.join(vk, cond, "left_semi"))


def keyed_diff(stored: DataFrame, source: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Align two versions of a keyed table and label the rows that differ.

    Keys present only in the source are ``missing_in_table``, only in the
    stored table ``missing_in_source``, otherwise ``value_changed``.  Measures
    compare NULL equal to NULL, so a one-sided key whose measures are all
    NULL is not reported.
    """
    s = stored.select(*[F.col(k).alias(f"_s_{k}") for k in keys], *[F.col(m).alias(f"stored_{m}") for m in measures], F.lit(True).alias("_in_stored"))
    t = source.select(*[F.col(k).alias(f"_t_{k}") for k in keys], *[F.col(m).alias(f"source_{m}") for m in measures], F.lit(True).alias("_in_source"))
    cond = None
    for k in keys:
        c = F.col(f"_s_{k}").eqNullSafe(F.col(f"_t_{k}"))
        cond = c if cond is None else cond & c
    joined = s.join(t, cond, "full")
    same = None
    for m in measures:
        c = F.col(f"stored_{m}").eqNullSafe(F.col(f"source_{m}"))
        same = c if same is None else same & c
    difference = (
        F.when(F.col("_in_stored").isNull(), "missing_in_table")
        .when(F.col("_in_source").isNull(), "missing_in_source")
        .otherwise("value_changed")
    )
    return joined.filter(~same).select(
        *[F.coalesce(F.col(f"_s_{k}"), F.col(f"_t_{k}")).alias(k) for k in keys],
        difference.alias("difference"),
        *[c for m in measures for c in (F.col(f"stored_{m}"), F.col(f"source_{m}"))],
    )


def table_diff(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows whose count differs between two tables compared as multisets (NULL equal to NULL).

    One grouped aggregation over the tagged union, with a partial
    aggregate before the shuffle; ``surplus`` is how many more copies the
    side named in ``side`` holds.
    """
    cols = a.columns
    tagged = a.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        b.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    )
    counts = tagged.groupBy(*cols).agg(F.sum("_a").alias("_na"), F.sum("_b").alias("_nb"))
    differ = counts.filter(F.col("_na") != F.col("_nb"))
    side = F.when(F.col("_na") > F.col("_nb"), "only_in_a").otherwise("only_in_b")
    surplus = F.abs(F.col("_na") - F.col("_nb")).cast("bigint")
    return differ.select(side.alias("side"), surplus.alias("surplus"), *cols)


def change_counts(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> dict[str, int]:
    """How many keys were added, changed (any other column differs, NULL equal to NULL) and deleted."""
    values = F.struct(*[F.col(c) for c in before.columns if c not in keys])
    old = before.select(*[F.col(k).alias(f"_old_{k}") for k in keys], values.alias("_old"))
    new = after.select(*keys, values.alias("_new"))
    match = None
    for k in keys:
        same = F.col(k).eqNullSafe(F.col(f"_old_{k}"))
        match = same if match is None else match & same
    added, deleted = F.col("_old").isNull(), F.col("_new").isNull()
    return old.join(new, match, "full").agg(
        F.count_if(added).alias("added"),
        F.count_if(~added & ~deleted & ~F.col("_old").eqNullSafe(F.col("_new"))).alias("changed"),
        F.count_if(deleted).alias("deleted"),
    ).first().asDict()
