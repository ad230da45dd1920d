"""Core models: live trades, daily prices, calendar, positions, fills and marks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.config import PRICE_VARIABLES, VOLUME_VARIABLE, PipelineConfig
from markbook.functions.money import round_to, shares_times_price, times_rate, value_plus_cash
from markbook.operators.timeseries import asof_join, densify, forward_fill, pivot_long
from markbook.operators.versions import latest_version

POSITION_KEY = ("book", "trader", "instrument", "currency")

DAILY_PRICE_COLUMNS = (
    "ticker", "trade_date", "asset_class", "primary_exchange_name",
    "open_price", "high_price", "low_price", "close_price", "volume",
)


def signed_quantity() -> Column:
    """Shares a trade adds to its position; sales count negative."""
    return F.when(F.col("side") == "SELL", -F.col("quantity")).otherwise(F.col("quantity")).cast("decimal(18,0)")


def cash_flow() -> Column:
    """Cash a trade brings in: the price of shares sold, less that of shares bought."""
    return (-signed_quantity() * F.col("price")).cast("decimal(38,6)")


def is_live() -> Column:
    """Whether a trade counts, judged by its latest version."""
    return F.col("status").isNotNull() & (F.col("status") != "CANCEL")


def live_trades(versions: DataFrame) -> DataFrame:
    """Current state of each trade: its highest version, unless that is a CANCEL.

    The latest version is picked before cancellations are dropped, so a
    cancelled trade never falls back to an earlier version.  An amendment
    replaces every field, the trade date included.
    """
    payload = ["status", "book", "trader", "instrument", "side", "quantity", "price", "currency", "trade_date", "booked_at_utc"]
    return current_trades(latest_version(versions, "trade_id", "version", payload))


def current_trades(latest: DataFrame) -> DataFrame:
    """The live trades among the latest versions of all trades."""
    return latest.filter(is_live()).select(
        "trade_id",
        F.col("version").alias("current_version"),
        "book",
        "trader",
        "instrument",
        "side",
        "quantity",
        signed_quantity().alias("signed_quantity"),
        "price",
        "currency",
        "trade_date",
        "booked_at_utc",
        cash_flow().alias("cash_flow"),
    )


def daily_prices(stock_prices: DataFrame) -> DataFrame:
    """Pivot long vendor rows to one bar per ticker and day, in a single aggregation.

    Every ticker-day with any row is kept, so volume-only days have NULL
    prices.  Adjusted and unknown variables are ignored; repeated rows
    change nothing because every measure is a max.
    """
    mapping = dict(PRICE_VARIABLES)
    mapping["volume"] = VOLUME_VARIABLE
    wide = pivot_long(
        stock_prices,
        keys=["ticker", "trade_date"],
        name_col="variable",
        value_col="value",
        mapping=mapping,
        carry=["asset_class", "primary_exchange_name"],
    )
    return wide.select(
        "ticker", "trade_date", "asset_class", "primary_exchange_name",
        *[F.col(c).cast("decimal(38,6)").alias(c) for c in PRICE_VARIABLES],
        F.round(F.col("volume"), 0).cast("bigint").alias("volume"),
    )


def trading_calendar(daily: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """Every day from the start date to the newest day with a close.

    A trading day is one on which at least one ticker has a close; a
    volume-only day is not.  The calendar has one row per date, so its size
    is bounded by the date range and it is safe to broadcast.
    """
    closes = daily.filter(F.col("close_price").isNotNull())
    priced = closes.groupBy(F.col("trade_date").alias("date_day")).agg(F.count(F.lit(1)).alias("tickers_priced"))
    start = F.lit(cfg.start_date)
    bound = closes.agg(F.max("trade_date").alias("last_day"))
    spine = bound.select(
        F.explode(
            F.when(F.col("last_day") >= start, F.sequence(start, F.col("last_day"), F.expr("interval 1 day")))
            .otherwise(F.array().cast("array<date>"))
        ).alias("date_day")
    )
    cal = spine.join(priced, "date_day", "left")
    tickers = F.coalesce(F.col("tickers_priced"), F.lit(0)).cast("bigint")
    return cal.select(
        "date_day",
        F.year("date_day").alias("calendar_year"),
        F.trunc("date_day", "month").alias("calendar_month"),
        F.date_format("date_day", "EEE").alias("day_name"),
        F.dayofweek("date_day").isin(1, 7).alias("is_weekend"),
        (tickers > 0).alias("is_trading_day"),
        tickers.alias("tickers_priced"),
    )


def grid_partitions(df: DataFrame) -> int:
    """Partitions for a key table that is about to be densified over the calendar.

    The key table is small but each key expands to one row per trading
    day, so its exchange uses the full shuffle width with an explicit
    count, which adaptive execution does not coalesce.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def trading_days(calendar: DataFrame) -> DataFrame:
    return calendar.filter("is_trading_day").select("date_day")


def securities(daily: DataFrame) -> DataFrame:
    """Per ticker: attributes of its newest day and its first and last price dates."""
    latest = F.max(F.struct("trade_date", "asset_class", "primary_exchange_name"))
    out = daily.groupBy("ticker").agg(
        latest.alias("_latest"),
        F.min("trade_date").alias("first_price_date"),
        F.max("trade_date").alias("last_price_date"),
    )
    return out.select(
        "ticker",
        F.col("_latest.asset_class").alias("asset_class"),
        F.col("_latest.primary_exchange_name").alias("primary_exchange_name"),
        "first_price_date",
        "last_price_date",
    )


def position_steps(live: DataFrame, calendar: DataFrame) -> DataFrame:
    """What each position holds from one trade date to the next, split by calendar month.

    Trades are netted per position key and day first (a partial aggregate, so a hot
    key is combined before any shuffle), and the running sums are taken over these few
    rows.  ``on_days`` then repeats them for the days they hold on, so the large daily
    grid is never sorted.  A trade on a day without trading, or with a NULL key part,
    starts its position but adds nothing to it.
    """
    key = list(POSITION_KEY)
    net = (
        live.filter(F.col("trade_date").isNotNull())
        .groupBy(*key, "trade_date")
        .agg(F.sum("signed_quantity").alias("net_quantity"), F.sum("cash_flow").alias("net_cash"))
    )
    days = trading_days(calendar)
    counts = F.col("date_day").isNotNull()
    for c in key:
        counts = counts & F.col(c).isNotNull()
    counted = net.join(F.broadcast(days), F.col("trade_date") == F.col("date_day"), "left").select(
        *key, "trade_date", *[F.when(counts, F.col(c)).alias(c) for c in ("net_quantity", "net_cash")]
    )
    dates = Window.partitionBy(*key).orderBy("trade_date")
    so_far = dates.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = counted.select(
        *key,
        "trade_date",
        F.lead("trade_date").over(dates).alias("_until"),
        "net_quantity",
        "net_cash",
        F.sum(F.coalesce(F.col("net_quantity"), F.lit(0)).cast("decimal(38,0)")).over(so_far).cast("decimal(38,0)").alias("shares_held"),
        F.sum(F.coalesce(F.col("net_cash"), F.lit(0)).cast("decimal(38,6)")).over(so_far).cast("decimal(38,6)").alias("cumulative_cash"),
    )
    months = days.groupBy(F.trunc("date_day", "month").alias("_month")).agg(F.min("date_day").alias("_first"), F.max("date_day").alias("_last"))
    holds = (F.col("_last") >= F.col("trade_date")) & (F.col("_until").isNull() | (F.col("_first") < F.col("_until")))
    return steps.join(F.broadcast(months), holds).drop("_first", "_last")


def on_days(steps: DataFrame, days: DataFrame, day: str, by: str | None = None) -> DataFrame:
    """The steps of positions as one row per position and day of ``days``.

    With ``by``, a column of both sides, each position meets only the days of its own
    value; the other columns of ``days`` follow those of the position.  Month by month,
    a key with many days is spread over tasks.  Steps with a ``_since`` begin on that day.
    """
    extra = [c for c in days.columns if c not in (day, by)]
    right = days.select(F.col(day).alias("position_date"), F.trunc(day, "month").alias("_day_month"), *([F.col(by).alias("_by")] if by else []), *extra)
    same = (F.col("_month") == F.col("_day_month")) & (F.col("position_date") >= F.col("trade_date"))
    same = same & (F.col("_until").isNull() | (F.col("position_date") < F.col("_until")))
    if by:
        same = same & (F.col(by) == F.col("_by"))
    if "_since" in steps.columns:
        same = same & (F.col("position_date") >= F.col("_since"))
    traded = F.col("position_date") == F.col("trade_date")
    quantity = F.when(traded, F.col("net_quantity"))
    action = F.when(quantity > 0, "BUY").when(quantity < 0, "SELL").when(quantity == 0, "MIXED").otherwise("HOLD")
    return steps.join(right if by else F.broadcast(right), same).select(
        *POSITION_KEY,
        "position_date",
        action.alias("action"),
        F.coalesce(quantity, F.lit(0)).cast("decimal(38,0)").alias("traded_quantity"),
        F.coalesce(F.when(traded, F.col("net_cash")), F.lit(0)).cast("decimal(38,6)").alias("cash_flow"),
        "shares_held",
        "cumulative_cash",
        *extra,
    )


def positions_with_cash(live: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily positions plus the running cash of each position."""
    return on_days(position_steps(live, calendar), trading_days(calendar), "date_day")


def daily_positions(live: DataFrame, calendar: DataFrame) -> DataFrame:
    """Position per key on every trading day from its first trade on.

    A trade on a non-trading day sets the start but never appears; closed
    positions keep producing HOLD rows.
    """
    return positions_with_cash(live, calendar).drop("cumulative_cash")


def filled_prices(live: DataFrame, calendar: DataFrame, daily: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """Close of every traded instrument on every trading day, carried forward over gaps.

    Prices are hash-partitioned by ticker, and only traded tickers survive a
    co-partitioned semi join, so the fill window needs no further shuffle.
    """
    instruments = (
        live.select("instrument").distinct().repartition(grid_partitions(live), "instrument").withColumn("_start", F.lit(cfg.start_date))
    )
    days = trading_days(calendar).withColumnRenamed("date_day", "calendar_date")
    grid = densify(instruments, "_start", days, "calendar_date").drop("_start")
    closes = (
        daily.filter(F.col("close_price").isNotNull())
        .select(F.col("ticker").alias("instrument"), F.col("trade_date").alias("calendar_date"), "close_price")
        .repartition(grid_partitions(live), "instrument")
        .join(instruments.select("instrument"), "instrument", "left_semi")
    )
    joined = grid.join(closes, ["instrument", "calendar_date"], "left")
    filled = forward_fill(
        joined.withColumn("has_own_price", F.col("close_price").isNotNull()),
        partition=["instrument"],
        order="calendar_date",
        present=F.col("has_own_price"),
        carry={"close_price_usd": F.col("close_price"), "last_price_date": F.col("calendar_date")},
    )
    return filled.select(
        "instrument",
        "calendar_date",
        "has_own_price",
        F.col("close_price_usd").cast("decimal(38,6)").alias("close_price_usd"),
        "last_price_date",
        F.datediff("calendar_date", "last_price_date").cast("int").alias("price_age_days"),
    )


def fx_asof_daily(calendar: DataFrame, fx: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """For each trading day and report currency, the latest USD rate known that day.

    The left side is the calendar times the report currencies, and the
    right side one rate per currency and date, so every as-of partition is
    bounded by the number of days.
    """
    days = trading_days(calendar).select(
        "date_day", F.explode(F.array(*[F.lit(c) for c in cfg.report_currencies])).alias("currency")
    )
    rates = fx.groupBy(F.col("quote_currency").alias("currency"), "rate_date").agg(F.max("fx_rate").alias("fx_rate"))
    return asof_join(days, rates, "date_day", "rate_date", ["currency"], ["rate_date", "fx_rate"]).select(
        "date_day", "currency", "rate_date", F.col("fx_rate").cast("decimal(38,10)").alias("fx_rate")
    )


def marked_positions(positions: DataFrame, filled: DataFrame, fx_daily: DataFrame) -> DataFrame:
    """Mark each daily position to market in its own currency, unrounded.

    ``positions`` carries its running cash (see ``positions_with_cash``).
    """
    joined = positions.join(
        filled,
        (positions["instrument"] == filled["instrument"]) & (positions["position_date"] == filled["calendar_date"]),
        "inner",
    ).drop(filled["instrument"])
    return _valued(joined, fx_daily)


def marked_trades(live: DataFrame, calendar: DataFrame, filled: DataFrame, fx_daily: DataFrame, extra: Sequence[str] = (), since: DataFrame | None = None) -> DataFrame:
    """The marked positions of ``live`` trades, followed by the ``extra`` columns of ``filled``.

    With ``since``, a first day per position, only these positions are marked, and only
    from that day on.
    """
    steps = position_steps(live, calendar)
    if since is not None:
        first = since.select(*[F.col(c).alias(f"_of_{c}") for c in POSITION_KEY], F.col("since").alias("_since"))
        wanted = F.col("_until").isNull() | (F.col("_until") > F.col("_since"))
        for c in POSITION_KEY:
            wanted = wanted & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
        steps = steps.join(first, wanted & (F.last_day("_month") >= F.col("_since")))
    return marked_steps(steps, filled, fx_daily, extra)


def marked_on(steps: DataFrame, filled: DataFrame, fx_daily: DataFrame, day: dt.date | None) -> DataFrame:
    """The marked positions of one trading day; only the steps that hold on it are valued."""
    on = F.lit(day).cast("date")
    held = steps.filter((F.col("_month") == F.trunc(on, "month")) & (F.col("trade_date") <= on) & (F.col("_until").isNull() | (F.col("_until") > on)))
    return marked_steps(held, filled.filter(F.col("calendar_date") == on), fx_daily)


def marked_steps(steps: DataFrame, filled: DataFrame, fx_daily: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The marked positions behind ``position_steps``.

    The steps meet the prices of their instrument before they are repeated for every
    day, so the daily rows are not shuffled.
    """
    prices = filled.select("instrument", "calendar_date", "close_price_usd", "last_price_date", "price_age_days", *extra)
    return _valued(on_days(steps, prices, "calendar_date", "instrument"), fx_daily, extra)


def _valued(joined: DataFrame, fx_daily: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Positions with their price in USD, valued in their own currency.

    The rate table is one row per trading day and report currency, bounded
    by the calendar, so it is broadcast; USD positions take a rate of 1 and
    other currencies without a rate stay NULL.
    """
    rates = F.broadcast(fx_daily.select(F.col("currency").alias("_ccy"), F.col("date_day").alias("_day"), F.col("fx_rate").alias("_rate")))
    with_rate = joined.join(
        rates, (joined["currency"] == rates["_ccy"]) & (joined["position_date"] == rates["_day"]), "left"
    )
    rate = F.when(F.col("currency") == "USD", F.lit(1).cast("decimal(38,10)")).otherwise(F.col("_rate"))
    close = times_rate(F.col("close_price_usd"), F.col("usd_fx_rate"))
    value = shares_times_price(F.col("shares_held"), F.col("close_price"))
    return (
        with_rate.withColumn("usd_fx_rate", rate.cast("decimal(38,10)"))
        .withColumn("close_price", close.cast("decimal(38,16)"))
        .withColumn("market_value", value.cast("decimal(38,16)"))
        .withColumn("pnl", value_plus_cash(F.col("market_value"), F.col("cumulative_cash")).cast("decimal(38,16)"))
        .select(
            "book", "trader", "instrument", "currency", "position_date", "action", "traded_quantity",
            "cash_flow", "shares_held", "close_price_usd", "last_price_date", "price_age_days",
            "usd_fx_rate", "close_price", "market_value", "cumulative_cash", "pnl", *extra,
        )
    )


def pnl_fact(marked: DataFrame) -> DataFrame:
    """The published fact: amounts fixed at 6 decimals, the rate at 10."""
    def r6(c: str):
        return round_to(c, 6).alias(c)

    return marked.select(
        "book", "trader", "instrument", "currency", "position_date", "action", "traded_quantity", "shares_held",
        r6("cash_flow"), r6("close_price_usd"),
        round_to("usd_fx_rate", 10).alias("usd_fx_rate"),
        r6("close_price"), "last_price_date", "price_age_days",
        r6("market_value"), r6("cumulative_cash"), r6("pnl"),
    )


def price_history(daily: DataFrame, fx: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """Days with a close, converted to every report currency at the as-of rate.

    The as-of runs on the distinct trade dates only (bounded by the date
    range) and is joined back to the prices by date, so the price rows are
    never sorted.
    """
    closes = daily.filter(F.col("close_price").isNotNull())
    dates = closes.select("trade_date").distinct().select(
        "trade_date", F.explode(F.array(*[F.lit(c) for c in cfg.report_currencies])).alias("currency")
    )
    rates = fx.groupBy(F.col("quote_currency").alias("currency"), "rate_date").agg(F.max("fx_rate").alias("fx_rate"))
    matched = asof_join(dates, rates, "trade_date", "rate_date", ["currency"], ["fx_rate"])
    per_day = matched.groupBy("trade_date").agg(
        *[F.max(F.when(F.col("currency") == c, F.col("fx_rate"))).alias(f"usd_{c.lower()}_rate") for c in cfg.report_currencies]
    )
    out = closes.join(F.broadcast(per_day), "trade_date", "left")
    converted = []
    for c in cfg.report_currencies:
        rate_col = f"usd_{c.lower()}_rate"
        converted += [
            F.col(rate_col).cast("decimal(38,10)").alias(rate_col),
            F.round(times_rate(F.col("close_price"), F.col(rate_col)), 4).cast("decimal(38,4)").alias(f"close_price_{c.lower()}"),
        ]
    return out.select(
        "ticker", "trade_date", "asset_class", "primary_exchange_name", "open_price", "high_price", "low_price",
        F.col("close_price").alias("close_price_usd"), *converted, "volume",
    )
