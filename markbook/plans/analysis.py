"""Why the figures are what they are: aged prices, sources of PnL, later revisions, and risk."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.functions.money import dec, round_to, shares_times_price, times_rate, value_plus_cash
from markbook.operators.timeseries import asof_join
from markbook.plans.core import POSITION_KEY, marked_trades, trading_days

REVISED_AMOUNTS = ("market_value", "cumulative_cash", "pnl")
# Shares of one position that are paired in one task.
SHARES_TOGETHER = 10_000_000


def price_age_report(filled: DataFrame, positions: DataFrame, max_days: int) -> DataFrame:
    """One row per gap in an instrument's prices that lasted over ``max_days`` calendar days.

    ``stale_days`` counts the trading days beyond that age, and ``position_days``
    the open positions valued on them with the old price.
    """
    stale = filled.filter(F.col("price_age_days") > max_days)
    held = positions.filter(F.col("shares_held") != 0).groupBy("instrument", F.col("position_date").alias("calendar_date")).agg(F.count("*").alias("held"))
    return (
        stale.join(held, ["instrument", "calendar_date"], "left")
        .groupBy("instrument", "last_price_date")
        .agg(
            F.max("close_price_usd").alias("close_price_usd"),
            F.count("*").alias("stale_days"),
            F.min("calendar_date").alias("first_stale_day"),
            F.max("calendar_date").alias("last_stale_day"),
            F.max("price_age_days").alias("max_age_days"),
            F.coalesce(F.sum("held"), F.lit(0)).cast("bigint").alias("position_days"),
        )
    )


def counted_trades(live: DataFrame, calendar: DataFrame) -> DataFrame:
    """The live trades that count in a position: all key columns are filled and the market was open."""
    return live.dropna(subset=list(POSITION_KEY)).join(F.broadcast(trading_days(calendar)), F.col("trade_date") == F.col("date_day"), "left_semi")


def traced_trades(live: DataFrame, versions: DataFrame, calendar: DataFrame) -> DataFrame:
    """The live trades that count in a position, each with the file row and load run it came from.

    Summed up to a day, their quantities and cash give the shares and the
    cumulative cash of that day's PnL rows.  The calendar is bounded by the date
    range, so it is broadcast.
    """
    counted = counted_trades(live, calendar)
    source = versions.select(F.col("trade_id").alias("_id"), F.col("version").alias("_version"), "times_loaded", "_source_file", "_source_row_number", "_load_run_id", "_loaded_at")
    return counted.join(source, F.col("trade_id").eqNullSafe(F.col("_id")) & F.col("current_version").eqNullSafe(F.col("_version"))).select(
        *POSITION_KEY, F.col("trade_date").alias("position_date"), "trade_id", F.col("current_version").alias("version"), "signed_quantity", "cash_flow",
        "times_loaded", "_source_file", "_source_row_number", "_load_run_id", "_loaded_at",
    )


def _minus(a: Column, b: Column) -> Column:
    """The exact difference of two 16-decimal amounts."""
    return dec(a, 37, 16) - dec(b, 37, 16)


def pnl_explain(live: DataFrame, calendar: DataFrame, filled: DataFrame, fx_daily: DataFrame) -> DataFrame:
    """Each book's daily change in PnL, split by what caused it.

    The price and rate effects value yesterday's shares, the trading effect
    compares the day's trades with its close.  ``other_effect`` is the rest, such as
    positions that got their first price.  Amounts are summed exactly and rounded last.

    A position has a row on every trading day from its first one on.  So yesterday's
    shares are today's less those traded today, and yesterday's price and rate are looked
    up once per instrument and currency; the daily rows are neither shuffled nor sorted.
    """
    of_instrument = Window.partitionBy("instrument").orderBy("calendar_date")
    prices = filled.withColumn("old_close_price_usd", F.lag("close_price_usd").over(of_instrument))
    of_currency = Window.partitionBy("currency").orderBy("date_day")
    rates = fx_daily.select(F.col("currency").alias("_of"), F.col("date_day").alias("_day"), F.lag("fx_rate").over(of_currency).alias("_old_rate"))
    old_rate = F.when(F.col("currency") == "USD", F.lit(1)).otherwise(F.col("_old_rate")).cast("decimal(38,10)")
    before = (
        marked_trades(live, calendar, prices, fx_daily, ["old_close_price_usd"])
        .join(F.broadcast(rates), (F.col("currency") == F.col("_of")) & (F.col("position_date") == F.col("_day")), "left")
        .withColumns({"old_usd_fx_rate": old_rate, "old_shares_held": (F.col("shares_held") - F.col("traded_quantity")).cast("decimal(38,0)")})
    )
    effects = {
        "price_effect": shares_times_price(F.col("old_shares_held"), times_rate(dec("close_price_usd", 17, 6) - dec("old_close_price_usd", 17, 6), F.col("old_usd_fx_rate"))),
        "fx_effect": shares_times_price(F.col("old_shares_held"), times_rate(F.col("close_price_usd"), dec("usd_fx_rate", 17, 10) - dec("old_usd_fx_rate", 17, 10))),
        "trading_effect": value_plus_cash(shares_times_price(F.col("traded_quantity"), F.col("close_price")), F.col("cash_flow")),
    }
    zero = F.lit(0).cast("decimal(38,16)")
    sums = before.groupBy("book", "currency", "position_date").agg(
        *[F.coalesce(F.sum(effect), zero).alias(name) for name, effect in effects.items()], F.coalesce(F.sum("pnl"), zero).alias("pnl")
    )
    days = Window.partitionBy("book", "currency").orderBy("position_date")
    changed = sums.withColumn("pnl_change", _minus(F.col("pnl"), F.coalesce(F.lag("pnl").over(days), zero)))
    rest = F.col("pnl_change")
    for name in effects:
        rest = _minus(rest, F.col(name))
    return changed.withColumn("other_effect", rest).select(
        "book", "currency", "position_date", *[round_to(c, 2).alias(c) for c in (*effects, "other_effect", "pnl_change")]
    )


def book_pnl_revisions(reported: DataFrame, current: DataFrame, before: dt.date) -> DataFrame:
    """Figures of the Finance report for days before ``before`` that differ from those once reported.

    Both reports go through one aggregate per book, currency and day, so NULL keys
    meet and a day that only one of them has is kept.
    """
    sides = {"reported": reported, "current": current}
    rows = [df.filter(F.col("position_date") < F.lit(before)).select("book", "currency", "position_date", *REVISED_AMOUNTS, F.lit(side).alias("side")) for side, df in sides.items()]
    amounts = [F.max(F.when(F.col("side") == side, F.col(c))).alias(f"{side}_{c}") for c in REVISED_AMOUNTS for side in sides]
    both = rows[0].unionByName(rows[1]).groupBy("book", "currency", "position_date").agg(*amounts, F.count_distinct("side").alias("sides"))
    differs = F.col("sides") < 2
    for c in REVISED_AMOUNTS:
        differs = differs | ~F.col(f"reported_{c}").eqNullSafe(F.col(f"current_{c}"))
    change = F.coalesce(F.col("current_pnl"), F.lit(0)) - F.coalesce(F.col("reported_pnl"), F.lit(0))
    return both.filter(differs).withColumn("pnl_change", change.cast("decimal(38,2)")).drop("sides")


def book_value_at_risk(marked: DataFrame, filled: DataFrame, newest: dt.date | None, percent: int = 1) -> DataFrame:
    """What each book's positions of the ``newest`` day would lose in a day, judged by all past price moves.

    Every trading day after the first is a scenario.  ``value_at_risk`` is the
    smallest loss that at most ``percent`` % of the scenarios exceed.  Positions are
    summed per instrument first; the ranked rows are one per book, currency and day.
    """
    held = marked.filter((F.col("position_date") == F.lit(newest)) & (F.col("shares_held") != 0) & F.col("market_value").isNotNull())
    held = held.groupBy("book", "currency", "position_date", "instrument").agg(F.sum("market_value").alias("value"))
    w = Window.partitionBy("instrument").orderBy("calendar_date")
    old = F.lag("close_price_usd").over(w).cast("double")
    move = F.when(old != 0, F.col("close_price_usd").cast("double") / old - 1)
    moves = filled.select("instrument", "calendar_date", F.coalesce(move, F.lit(0.0)).alias("move"), F.lag("calendar_date").over(w).isNotNull().alias("scenario"))

    group = ["book", "currency", "position_date"]
    days = held.join(moves, "instrument").groupBy(*group, "calendar_date", "scenario").agg(
        F.sum("value").alias("value"), (-F.sum(F.col("value").cast("double") * F.col("move"))).alias("loss")
    )
    alike = Window.partitionBy(*group, "scenario")
    exceeded = F.rank().over(alike.orderBy(F.desc("loss"))) - 1
    ranked = days.withColumn("allowed", F.col("scenario") & (100 * exceeded <= percent * F.count("*").over(alike)))
    return ranked.groupBy(*group).agg(
        round_to(F.max("value"), 2).alias("market_value"),
        F.count_if("scenario").alias("scenarios"),
        F.min(F.when(F.col("allowed"), F.col("loss"))).alias("value_at_risk"),
        F.max(F.when(F.col("scenario"), F.col("loss"))).alias("worst_loss"),
    )


def _numbered_shares(trades: DataFrame) -> DataFrame:
    """Each trade with the numbers of its shares among those its position bought or sold: after ``start`` up to ``end``.

    Days are summed first, so the trades of a position are only sorted within a day.
    """
    key = [*POSITION_KEY, "bought", "trade_date"]
    rows = trades.filter("signed_quantity != 0").select(
        *POSITION_KEY, "trade_date", "booked_at_utc", "trade_id", "price", (F.col("signed_quantity") > 0).alias("bought"), F.abs("signed_quantity").cast("decimal(38,0)").alias("shares")
    )
    earlier = Window.partitionBy(*key[:-1]).orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*key).agg(F.sum("shares").alias("_day")).withColumn("_before", F.coalesce(F.sum("_day").over(earlier), F.lit(0))).drop("_day")
    day = Window.partitionBy(*key).orderBy(F.asc_nulls_last("booked_at_utc"), F.asc_nulls_last("trade_id")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = (F.col("_before") + F.sum("shares").over(day)).cast("decimal(38,0)")
    return rows.join(days, key).withColumn("end", end).withColumn("start", (F.col("end") - F.col("shares")).cast("decimal(38,0)"))


def realized_pnl(trades: DataFrame, marked: DataFrame, store: Callable[[DataFrame, str], DataFrame] = lambda rows, name: rows) -> DataFrame:
    """Realized profit of shares bought and sold, first in first out, and open profit of the others.

    The nth share sold belongs to the nth bought, also if it was sold first.  At every
    share number where a trade ends, an as-of join finds the purchase and the sale that
    hold this share; the shares since the later of their starts are one row.  Long
    positions are joined in ranges of ``SHARES_TOGETHER`` shares.  ``store`` may keep the
    numbered shares, which are read several times.
    """
    key = list(POSITION_KEY)
    numbered = _numbered_shares(trades).drop("booked_at_utc", "shares")
    shares = store(numbered, "numbered_shares").withColumn("place", (-F.col("end")).cast("decimal(38,0)"))

    def together(place: Column) -> Column:
        return F.floor(place / SHARES_TOGETHER)

    pairs = shares.select(*key, "place").distinct()
    for side, bought in (("buy", True), ("sell", False)):
        names = {"trade_id": f"{side}_trade_id", "trade_date": f"{side}_date", "price": f"{side}_price", "start": f"{side}_start"}
        one = shares.filter(F.col("bought") == bought).withColumnsRenamed(names)
        pairs = asof_join(pairs, one, "place", "place", key, list(names.values()), together)
    totals = shares.groupBy(*key).agg(*[F.coalesce(F.max(F.when(F.col("bought") == b, F.col("end"))), F.lit(0)).alias(n) for n, b in (("_buys", True), ("_sales", False))])
    newest = marked.groupBy(*key).agg(F.max_by("close_price", "position_date").alias("_close"))
    no_buy, no_sale = F.col("buy_start").isNull(), F.col("sell_start").isNull()
    start = F.greatest("buy_start", "sell_start", F.when(no_buy, F.col("_buys")), F.when(no_sale, F.col("_sales")))
    realized = dec("quantity", 18, 0) * (dec("sell_price", 18, 6) - dec("buy_price", 18, 6))
    move = F.when(no_sale, dec("_close", 25, 16) - dec("buy_price", 18, 6)).when(no_buy, dec("sell_price", 18, 6) - dec("_close", 25, 16))
    return (
        pairs.join(totals, key).join(newest, key, "left")
        .withColumn("quantity", (-F.col("place") - start).cast("decimal(38,0)"))
        .select(
            *key, "buy_trade_id", "buy_date", "sell_trade_id", "sell_date", "quantity",
            dec("buy_price", 18, 6).alias("buy_price"), dec("sell_price", 18, 6).alias("sell_price"),
            dec(realized, 38, 6).alias("realized_pnl"), dec(shares_times_price(F.col("quantity"), move), 38, 16).alias("unrealized_pnl"),
        )
    )
