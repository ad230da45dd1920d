"""Scalar bounds taken from a table, used as literals in later filters.

A bound such as the newest stored date is one value; fetching it once and
filtering on the literal lets Spark push the filter into the Parquet scan
and prune partitions, which a join against a one-row table would not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalar(df: DataFrame, expr: Column):
    """The single value of an aggregate expression over ``df`` (None when empty)."""
    row = df.agg(expr.alias("_v")).first()
    return None if row is None else row["_v"]


def max_value(df: DataFrame, col: str):
    return scalar(df, F.max(col))
