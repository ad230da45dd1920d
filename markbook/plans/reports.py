"""Department reports over the PnL fact, and market-data monitoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.functions.money import dec, round_to, rounded_share


def book_pnl_unrounded(fact: DataFrame) -> DataFrame:
    """Per book, currency and day: exact sums and the day-on-day PnL, before rounding.

    The difference runs per book over days then currencies (a NULL
    currency last), on the
    aggregate (one row per book, currency and day), so each window
    partition is bounded by the date range.
    """
    sums = fact.groupBy("book", "currency", "position_date").agg(
        F.sum("market_value").alias("market_value"),
        F.sum("cumulative_cash").alias("cumulative_cash"),
        F.sum("pnl").alias("pnl"),
    )
    w = Window.partitionBy("book").orderBy("position_date", F.col("currency").asc_nulls_last())
    return sums.withColumn("daily_pnl", F.col("pnl") - F.lag("pnl").over(w))


def book_pnl(fact: DataFrame, books: DataFrame) -> DataFrame:
    """Finance report: value, cash and PnL per book, currency and day, rounded to cents."""
    sums = book_pnl_unrounded(fact)
    out = sums.join(books.select("book", "desk_name"), "book", "left")
    return out.select(
        "book", "desk_name", "currency", "position_date",
        *[round_to(c, 2).alias(c) for c in ("market_value", "cumulative_cash", "pnl", "daily_pnl")],
    )


def book_pnl_window(report: DataFrame, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Rows of the Finance report inside a date range.

    The filter sits above the window, so the first day of the range keeps
    its change against the day before the range.
    """
    return report.filter(F.col("position_date").between(F.lit(from_date), F.lit(to_date)))


def open_positions(fact: DataFrame) -> DataFrame:
    """The part of the fact that the Risk report reads: open positions, without their cash and PnL."""
    return fact.filter(F.col("shares_held") != 0).select("book", "trader", "instrument", "currency", "position_date", "shares_held", "market_value", "price_age_days")


def position_exposure(fact: DataFrame, securities: DataFrame) -> DataFrame:
    """Risk report: open positions with value, share of book value and price age.

    Book totals come from a grouped aggregate joined back on (book, day)
    rather than a window, so a book holding most positions is summed with
    a partial aggregate.  The totals, one row per book and day, and the
    securities, one row per ticker, are broadcast, so the fact is not shuffled.
    """
    open_rows = open_positions(fact)
    totals = open_rows.groupBy("book", "position_date").agg(F.sum("market_value").alias("_book_value"))
    joined = open_rows.join(
        F.broadcast(totals.withColumnRenamed("book", "_tbook").withColumnRenamed("position_date", "_tdate")),
        F.col("book").eqNullSafe(F.col("_tbook")) & (F.col("position_date") == F.col("_tdate")),
        "left",
    )
    share = rounded_share(F.col("market_value"), F.col("_book_value"))
    sec = securities.select(F.col("ticker").alias("_ticker"), "asset_class")
    with_class = joined.join(F.broadcast(sec), joined["instrument"] == sec["_ticker"], "left")
    return with_class.select(
        "book", "trader", "instrument", "asset_class", "currency", "position_date", "shares_held",
        round_to("market_value", 2).alias("market_value"),
        round_to(share, 4).alias("share_of_book"),
        "price_age_days",
    )


def position_concentration(exposure: DataFrame) -> DataFrame:
    """Per book and day: open positions and the one holding the largest share of the book.

    The largest share wins; ties go to the smallest instrument, then trader,
    then currency (NULL first).  Positions without a share are counted but
    never chosen.  One grouped aggregate over a struct, so a book with most
    of the positions is still combined map-side.
    """
    share_type = exposure.schema["share_of_book"].dataType
    top = F.when(
        F.col("share_of_book").isNotNull(),
        F.struct((-F.col("share_of_book")).alias("neg_share"), "instrument", "trader", "currency"),
    )
    per_day = exposure.groupBy("book", "position_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("open_positions"),
        F.min(top).alias("_top"),
    )
    return per_day.select(
        "book",
        "position_date",
        "open_positions",
        F.col("_top.instrument").alias("top_instrument"),
        F.col("_top.trader").alias("top_trader"),
        F.col("_top.currency").alias("top_currency"),
        (-F.col("_top.neg_share")).cast(share_type).alias("top_share"),
    )


def cash_balance(fact: DataFrame) -> DataFrame:
    """Treasury report: daily cash flow and running balance per currency, in cents."""
    daily = fact.groupBy("currency", "position_date").agg(F.sum("cash_flow").alias("cash_flow"))
    w = Window.partitionBy("currency").orderBy("position_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "currency",
        "position_date",
        round_to("cash_flow", 2).alias("cash_flow"),
        round_to(F.sum("cash_flow").over(w), 2).alias("cash_balance"),
    )


def feed_completeness(daily: DataFrame) -> DataFrame:
    """Per market-data day: tickers received, missing a close, volume only, and the change.

    The unpartitioned window runs on the per-day aggregate, one row per
    date, never on price rows.
    """
    per_day = daily.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("tickers_received"),
        F.count_if(F.col("close_price").isNull()).alias("tickers_missing_close"),
        F.count_if(F.col("close_price").isNull() & F.col("volume").isNotNull()).alias("tickers_volume_only"),
    )
    ordered = Window.orderBy("trade_date")
    everything = Window.partitionBy()
    return per_day.select(
        "trade_date",
        F.col("tickers_received").cast("bigint").alias("tickers_received"),
        F.col("tickers_missing_close").cast("bigint").alias("tickers_missing_close"),
        F.col("tickers_volume_only").cast("bigint").alias("tickers_volume_only"),
        (F.col("tickers_missing_close") / F.col("tickers_received")).cast("double").alias("share_missing_close"),
        (F.col("tickers_received") - F.lag("tickers_received").over(ordered)).cast("bigint").alias("tickers_received_change"),
        (F.col("trade_date") == F.max("trade_date").over(everything)).alias("is_latest_day"),
    )


def _in_dollars(amount: Column, rate: Column) -> Column:
    """An amount with 6 decimals over a rate with 10, rounded half away from zero to cents; NULL for a rate of 0."""
    parts = F.abs(dec(amount, 28, 6) * 1_000_000).cast("decimal(28,0)") * F.lit(2_000_000).cast("decimal(7,0)")
    divisor = F.abs(dec(rate, 18, 10) * 10_000_000_000).cast("decimal(18,0)")
    cents = F.call_function("div", parts + divisor, F.nullif(divisor, F.lit(0).cast("decimal(18,0)")) * 2)
    sign = F.when((amount < 0) != (rate < 0), -1).otherwise(1)
    return ((cents * sign).cast("decimal(30,0)") * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(38,2)")


def monthly_pnl_usd(fact: DataFrame, books: DataFrame) -> DataFrame:
    """PnL in US dollars at the close of each month, with its change in the month and the year.

    One row per month and book, desk and for the firm.  A month closes on its newest
    day with positions, and only those days are summed.  Amounts are converted and
    rounded per book and currency, so books and desks add up to the firm.
    """
    month = F.trunc("position_date", "month")
    closes = fact.groupBy(month.alias("month")).agg(F.max("position_date").alias("position_date"))
    open_without_value = (F.col("shares_held") != 0) & F.col("pnl").isNull()
    sums = fact.join(closes, "position_date").groupBy("month", "book", "currency").agg(
        F.sum("pnl").alias("pnl"), F.max("usd_fx_rate").alias("rate"), F.count_if(open_without_value).alias("unvalued")
    )
    levels = F.array(*[F.struct(F.lit(level).alias("level"), name.alias("name")) for level, name in (("book", F.col("book")), ("desk", F.col("desk_name")), ("firm", F.lit("all")))])
    named = sums.join(books.select("book", "desk_name"), "book", "left").select("month", F.explode(levels).alias("of"), _in_dollars(F.col("pnl"), F.col("rate")).alias("pnl"), "unvalued")
    totals = named.groupBy("month", "of.level", "of.name").agg(F.coalesce(F.sum("pnl"), F.lit(0)).cast("decimal(38,2)").alias("pnl_to_date"), F.sum("unvalued").alias("unvalued_positions"))
    same = Window.partitionBy("level", "name")
    last_year = F.max(F.struct("month", "pnl_to_date")).over(same.orderBy(F.year("month")).rangeBetween(Window.unboundedPreceding, -1))
    before = {"month_pnl": F.lag("pnl_to_date").over(same.orderBy("month")), "year_pnl": last_year["pnl_to_date"]}
    changes = [(F.col("pnl_to_date") - F.coalesce(old, F.lit(0))).cast("decimal(38,2)").alias(name) for name, old in before.items()]
    return totals.select("month", "level", "name", "pnl_to_date", *changes, "unvalued_positions")
