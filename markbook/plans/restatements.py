"""Restatement detection: stored daily prices that the vendor has since changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.operators.bounds import max_value
from markbook.operators.incremental import keyed_diff
from markbook.plans import core

MEASURES = ["open_price", "high_price", "low_price", "close_price", "volume"]


def price_restatements(stock_prices: DataFrame, stored: DataFrame, check_days: int = 90) -> DataFrame:
    """Stored rows of the last ``check_days`` that differ from a fresh pivot of the source.

    Days newer than the stored maximum are ignored; ``age_days`` counts back
    from that maximum.  Both window filters are literals on the scan.
    """
    last = max_value(stored, "trade_date")
    if last is None:
        last = dt.date(1970, 1, 1)
        stored = stored.limit(0)
    first = last - dt.timedelta(days=check_days)
    window = F.col("trade_date").between(F.lit(first), F.lit(last))
    source = core.daily_prices(stock_prices.filter(window))
    diff = keyed_diff(stored.filter(F.col("trade_date") >= F.lit(first)), source, ["ticker", "trade_date"], MEASURES)
    age = F.datediff(F.lit(last), F.col("trade_date")).cast("int")
    pairs = [c for m in MEASURES for c in (f"stored_{m}", f"source_{m}")]
    return diff.select("ticker", "trade_date", age.alias("age_days"), "difference", *pairs)


def restatement_depth(restatements: DataFrame) -> DataFrame:
    """Restatement counts per kind of difference and age bucket, ordered by both."""
    bucket = (
        F.when(F.col("age_days") <= 5, "0-5 days")
        .when(F.col("age_days") <= 10, "6-10 days")
        .when(F.col("age_days") <= 30, "11-30 days")
        .otherwise("over 30 days")
    )
    out = restatements.groupBy("difference", bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("ticker_days"),
        F.count_distinct("trade_date").cast("bigint").alias("trade_dates"),
        F.max("age_days").cast("int").alias("oldest_age_days"),
    )
    return out.orderBy("difference", "age_bucket")
