"""Time-series alignment: pivot, calendar spine, densify, as-of, fill, totals."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def pivot_long(
    df: DataFrame,
    keys: Sequence[str],
    name_col: str,
    value_col: str,
    mapping: Mapping[str, str],
    carry: Sequence[str] = (),
    casts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Long to wide in one aggregation: ``out = max(value where name = variable)``.

    Unknown names are ignored; ``carry`` columns take their largest non-null
    value so the result is repeatable.  One exchange, with a partial
    aggregate before it.
    """
    casts = casts or {}
    aggs = [F.max(c).alias(c) for c in carry]
    for out, variable in mapping.items():
        value = F.when(F.col(name_col) == variable, F.col(value_col))
        agg = F.max(value)
        if out in casts:
            agg = agg.cast(casts[out])
        aggs.append(agg.alias(out))
    return df.groupBy(*keys).agg(*aggs)


def date_spine(spark: SparkSession, first: dt.date, last: dt.date | None, name: str = "date_day") -> DataFrame:
    """One row per day from ``first`` to ``last``, both included; empty when last < first."""
    if last is None or last < first:
        return spark.range(0).select(F.lit(first).alias(name))
    days = F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day"))
    return spark.range(1).select(F.explode(days).alias(name))


def densify(
    starts: DataFrame,
    start_col: str,
    days: DataFrame,
    day_col: str,
) -> DataFrame:
    """Give every key row one row per day of ``days`` on or after its start.

    ``days`` is a calendar, one row per date, so its size is bounded by the
    date range and it is broadcast; the keys side is never shuffled here.
    """
    return starts.join(F.broadcast(days), F.col(day_col) >= F.col(start_col), "inner")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    by: Sequence[str],
    payload: Sequence[str],
    bucket: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """For each left row, the payload of the latest right row at or before it, per ``by``.

    Both sides are unioned and sorted per ``by`` key, right rows first on
    equal times, and the right payload is carried forward as one struct so a
    NULL field is never filled from an older row.  Unmatched left rows keep
    NULLs.  ``right`` must be unique per (by, right_on); rows with a NULL key
    or time on the right are dropped.  Each ``by`` group is sorted in one
    task, which suits bounded series.  For longer ones, ``bucket`` maps a time to
    its period (such as its month): every period is sorted on its own, after one
    row with the last payload of the periods before it.  ``asof_lookup`` helps
    where the left side repeats its times.
    """
    by = list(by)
    side = "_asof_side"
    time = "_asof_time"
    cond = F.lit(True)
    for c in [*by, right_on]:
        cond = cond & F.col(c).isNotNull()
    right_rows = right.filter(cond).select(
        *by,
        F.col(right_on).alias(time),
        F.lit(0).alias(side),
        F.struct(*payload).alias("_asof_payload"),
    )
    left_cols = left.columns
    left_rows = left.select(
        *[F.col(c) for c in left_cols],
        F.col(left_on).alias(time),
        F.lit(1).alias(side),
        F.lit(None).cast(right_rows.schema["_asof_payload"].dataType).alias("_asof_payload"),
    )
    right_full = right_rows
    for c in left_cols:
        if c not in by:
            right_full = right_full.withColumn(c, F.lit(None).cast(left.schema[c].dataType))
    unioned = left_rows.unionByName(right_full)
    period = [] if bucket is None else ["_asof_period"]
    if bucket is not None:
        unioned = unioned.withColumn("_asof_period", bucket(F.col(time)))
        latest = F.max_by("_asof_payload", F.when(F.col(side) == 0, F.col(time)))
        earlier = Window.partitionBy(*by).orderBy("_asof_period").rowsBetween(Window.unboundedPreceding, -1)
        before = unioned.groupBy(*by, *period).agg(latest.alias("_asof_last")).select(
            *by, *period, F.lit(0).alias(side), F.last("_asof_last", ignorenulls=True).over(earlier).alias("_asof_payload")
        )
        # Without a time, these rows come first in their period.
        unioned = unioned.unionByName(before.filter(F.col("_asof_payload").isNotNull()), allowMissingColumns=True)
    w = Window.partitionBy(*by, *period).orderBy(time, side).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = F.last("_asof_payload", ignorenulls=True).over(w)
    out = unioned.withColumn("_asof_match", carried).filter(F.col(side) == 1)
    return out.select(*left_cols, *[F.col(f"_asof_match.{p}").alias(p) for p in payload])


def asof_lookup(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    payload: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """As-of join run on the distinct (by, time) values of the left side only.

    The as-of sorts just those distinct keys, and the result is joined back
    to the large side with an equi-join, so the large side is never sorted.
    """
    keys = [*by, left_on]
    distinct = left.select(*keys).distinct()
    matched = asof_join(distinct, right, left_on, right_on, by, payload)
    return left.join(matched, keys, "left")


def forward_fill(
    df: DataFrame,
    partition: Sequence[str],
    order: str,
    present: Column,
    carry: Mapping[str, Column],
) -> DataFrame:
    """Carry the ``carry`` values of the latest row where ``present`` holds, per partition."""
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    packed = F.when(present, F.struct(*[v.alias(k) for k, v in carry.items()]))
    out = df.withColumn("_fill", F.last(packed, ignorenulls=True).over(w))
    for k in carry:
        out = out.withColumn(k, F.col(f"_fill.{k}"))
    return out.drop("_fill")


def running_total(df: DataFrame, partition: Sequence[str], order: Sequence[str], col: str, out: str) -> DataFrame:
    """Cumulative sum of ``col`` up to and including each row."""
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(col).over(w))
