"""Gapless positions and running sums over a whole table, without sorting it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    rows: DataFrame,
    name: str,
    bin_column: str,
    order: Sequence[str | Column],
    within: Sequence[str] = (),
    amount: Column | None = None,
    totals_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``amount`` (1 by default) over all earlier rows of the group.

    Rows are ordered by ``bin_column``, then by ``order``, inside each group of
    ``within``.  Every bin is summed up on its own, so a bin should hold about
    one partition of rows; the totals of the bins, one row each, give the start
    of every bin.  ``rows`` is read twice and must be the same both times, unless
    ``totals_from`` holds the same rows in a form that is cheaper to read.
    """
    amount = F.lit(1).cast("long") if amount is None else amount.cast("long")
    keys = [*within, bin_column]
    rows = rows.withColumn("_amount", amount)
    starts = (
        (rows if totals_from is None else totals_from.withColumn("_amount", amount)).groupBy(*keys)
        .agg(F.sum("_amount").alias("_total"))
        .withColumn("_start", F.sum("_total").over(Window.partitionBy(*within).orderBy(bin_column)) - F.col("_total"))
        .select(*[F.col(k).alias(f"_of_{k}") for k in keys], "_start")
    )
    here = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = rows.withColumn("_sum", F.sum("_amount").over(here) - F.col("_amount"))
    same_bin = [summed[k].eqNullSafe(starts[f"_of_{k}"]) for k in keys]
    return summed.join(starts, same_bin).withColumn(name, F.col("_start") + F.col("_sum")).select(*[c for c in rows.columns if c != "_amount"], name)
