"""The build's data checks: declared rules per model, and invariant checks.

Declared checks return one status row per rule.  Invariant checks return
their violating rows; no rows means the check passes.  Tolerances and
limits are parameters with the build's defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markbook.config import BOOK_CURRENCIES, KNOWN_VARIABLES, POSITION_ACTIONS, TRADE_SIDES, TRADE_STATUSES
from markbook.functions.parsing import instant_to_utc_wall
from markbook.operators.quality import (
    BLOCK,
    WARN,
    RowRule,
    FreshnessRule,
    accepted_values,
    count_rows,
    expression_is_true,
    freshness,
    not_null,
    relationship,
    row_rules,
    summarize,
    unique,
)

# Source freshness limits: market data warns after 100 days and errors
# after 150; the loader must have succeeded within 26 hours (warn) or 74 (error).
MARKET_DATA_FRESHNESS = FreshnessRule("price_series", dt.timedelta(days=100), dt.timedelta(days=150))
LOADER_FRESHNESS = FreshnessRule("load_runs", dt.timedelta(hours=26), dt.timedelta(hours=74))


# declared checks

def seed_books(books: DataFrame) -> DataFrame:
    return summarize([
        unique(books, ["book"], "unique_book"),
        row_rules(books, [
            not_null("book"),
            not_null("base_currency"),
            accepted_values("base_currency", BOOK_CURRENCIES, "accepted_base_currency"),
        ]),
    ])


def trade_versions_declared(versions: DataFrame) -> DataFrame:
    required = ["trade_id", "version", "status", "book", "trader", "instrument", "quantity", "price", "currency", "trade_date", "booked_at_utc"]
    return summarize([
        unique(versions, ["trade_id", "version"], "unique_trade_id_version"),
        row_rules(versions, [
            *[not_null(c) for c in required],
            expression_is_true(F.col("version") >= 1, "version_at_least_1"),
            expression_is_true(F.col("quantity") > 0, "quantity_positive"),
            expression_is_true(F.col("price") > 0, "price_positive"),
            accepted_values("status", TRADE_STATUSES, "accepted_status"),
            accepted_values("side", TRADE_SIDES, "accepted_side"),
        ]),
    ])


def price_rows_declared(prices: DataFrame) -> DataFrame:
    return summarize([
        unique(prices, ["ticker", "trade_date", "variable"], "unique_ticker_trade_date_variable", day="trade_date"),
        row_rules(prices, [
            not_null("ticker"),
            not_null("variable"),
            not_null("trade_date"),
            accepted_values("variable", KNOWN_VARIABLES, "accepted_variable", WARN),
        ]),
    ])


def fx_declared(fx: DataFrame) -> DataFrame:
    return summarize([
        unique(fx, ["quote_currency", "rate_date"], "unique_quote_currency_rate_date"),
        row_rules(fx, [not_null("fx_rate")]),
    ])


def live_trades_declared(live: DataFrame, books: DataFrame, daily: DataFrame) -> DataFrame:
    return summarize([
        unique(live, ["trade_id"], "unique_trade_id"),
        row_rules(live, [not_null(c) for c in ("trade_id", "book", "trader", "instrument")]),
        relationship(live, "book", books, "book", "relationship_book"),
        relationship(live, "instrument", daily, "ticker", "relationship_instrument"),
    ])


def calendar_declared(daily: DataFrame, calendar: DataFrame, securities: DataFrame, books: DataFrame) -> DataFrame:
    return summarize([
        unique(daily, ["ticker", "trade_date"], "unique_daily_prices", day="trade_date"),
        unique(calendar, ["date_day"], "unique_date_day"),
        row_rules(calendar, [
            not_null("date_day"),
            expression_is_true(~(F.col("is_weekend") & F.col("is_trading_day")), "no_weekend_trading_day"),
            expression_is_true(~F.col("tickers_priced").between(1, 999), "tickers_priced_plausible", WARN),
        ]),
        unique(securities, ["ticker"], "unique_security"),
        row_rules(securities, [not_null("ticker", "not_null_security")]),
        unique(books, ["book"], "unique_book_dimension"),
        row_rules(books, [not_null("book", "not_null_book_dimension")]),
    ])


def positions_declared(positions: DataFrame, filled: DataFrame) -> DataFrame:
    return summarize([
        unique(positions, ["book", "trader", "instrument", "currency", "position_date"], "unique_position_day", day="position_date"),
        row_rules(positions, [
            not_null("shares_held"),
            accepted_values("action", POSITION_ACTIONS, "accepted_action"),
            expression_is_true(F.col("shares_held") >= 0, "shares_held_non_negative"),
        ]),
        unique(filled, ["instrument", "calendar_date"], "unique_instrument_day", day="calendar_date"),
    ])


def pnl_fact_declared(marked: DataFrame, fact: DataFrame) -> DataFrame:
    return summarize([
        row_rules(marked, [not_null("close_price_usd"), not_null("usd_fx_rate")]),
        unique(fact, ["book", "trader", "instrument", "position_date"], "unique_fact_key", day="position_date"),
        row_rules(fact, [
            *[not_null(c, f"not_null_fact_{c}") for c in ("book", "trader", "instrument", "position_date")],
            expression_is_true(F.col("price_age_days") <= 5, "price_age_at_most_5", WARN),
        ]),
    ])


def price_history_declared(history: DataFrame) -> DataFrame:
    return summarize([
        unique(history, ["ticker", "trade_date"], "unique_ticker_trade_date", day="trade_date"),
        row_rules(history, [not_null(c) for c in ("ticker", "trade_date", "close_price_eur", "close_price_gbp")]),
    ])


def reports_declared(book_pnl: DataFrame, exposure: DataFrame, cash: DataFrame) -> DataFrame:
    return summarize([
        unique(book_pnl, ["book", "position_date"], "unique_finance_key"),
        row_rules(book_pnl, [
            not_null("market_value", "not_null_finance_market_value"),
            not_null("pnl", "not_null_finance_pnl"),
        ]),
        unique(exposure, ["book", "trader", "instrument", "position_date"], "unique_risk_key", day="position_date"),
        row_rules(exposure, [
            not_null("share_of_book"),
            expression_is_true(F.col("share_of_book").between(0, 1), "share_of_book_in_range"),
        ]),
        unique(cash, ["currency", "position_date"], "unique_treasury_key"),
        row_rules(cash, [not_null("cash_balance")]),
    ])


def feed_completeness_latest(feed: DataFrame) -> DataFrame:
    latest = F.col("is_latest_day")
    return summarize([
        unique(feed, ["trade_date"], "unique_trade_date"),
        row_rules(feed, [
            not_null("trade_date"),
            _latest_share_rule(latest, 0.01, "latest_missing_close_warn", WARN),
            _latest_share_rule(latest, 0.2, "latest_missing_close_block", BLOCK),
        ]),
    ])


def _latest_share_rule(latest, limit: float, name: str, severity: str) -> RowRule:
    """On the newest day, the share of tickers missing a close must be at most ``limit``."""
    failing = F.coalesce(latest & ~(F.col("share_missing_close") <= limit), F.lit(False))
    return RowRule(name, failing, severity)


# freshness

def source_freshness(spark: SparkSession, prices: DataFrame, runs: DataFrame, now: dt.datetime) -> DataFrame:
    """Is market data recent, and did a load succeed recently?  ``now`` is UTC wall time."""
    price_newest = prices.agg(F.max("date").cast("timestamp_ntz").alias("newest"))
    load_newest = runs.filter(F.col("status") == "SUCCEEDED").agg(instant_to_utc_wall(F.max("finished_at")).alias("newest"))
    return freshness(spark, price_newest, MARKET_DATA_FRESHNESS, now).unionByName(
        freshness(spark, load_newest, LOADER_FRESHNESS, now)
    )


def freshness_summary(fresh: DataFrame) -> DataFrame:
    failures = F.when(F.col("status") == "pass", 0).otherwise(1).cast("bigint")
    severity = F.when(F.col("status") == "error", "block").otherwise("warn")
    return summarize([fresh.select(F.concat(F.lit("freshness_"), "source").alias("check_name"), severity.alias("severity"), failures.alias("failures"))])


# invariant checks

CONTENT_FIELDS = ("status", "book", "trader", "instrument", "side", "quantity", "price", "currency", "trade_date", "booked_at")


def conflicting_replays(raw: DataFrame) -> DataFrame:
    """Raw (trade_id, version) groups, compared as stored text, with more than one content.

    Distinct contents are counted with two aggregations (distinct, then
    count), so a trade version copied into many files is combined map-side
    and never gathered.  File lists are built only for the conflicting keys.
    NULL keys form groups of their own.
    """
    keys = ["trade_id", "version"]
    contents = raw.select(*keys, F.struct(*CONTENT_FIELDS).alias("_content")).distinct()
    conflicted = (
        contents.groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("bigint").alias("distinct_contents"))
        .filter(F.col("distinct_contents") > 1)
    )
    pairs = raw.select(*keys, "_source_file").distinct()
    k = conflicted.select(*[F.col(c).alias(f"_k_{c}") for c in keys])
    same = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in keys]
    files = (
        pairs.join(k, same[0] & same[1], "left_semi")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_source_file")).alias("files"))
    )
    f = files.select(*[F.col(c).alias(f"_k_{c}") for c in keys], "files")
    joined = conflicted.join(f, same[0] & same[1], "left")
    return joined.select(
        *keys, "distinct_contents", F.coalesce(F.col("files"), F.array().cast("array<string>")).alias("files")
    )


def version_sequence(versions: DataFrame) -> DataFrame:
    """First version not NEW, a later one not AMEND or CANCEL, or anything after a CANCEL."""
    w = Window.partitionBy("trade_id").orderBy(F.col("version").asc_nulls_last())
    seq = versions.select("trade_id", "version", "status", F.lag("status").over(w).alias("previous_status"))
    bad = (
        ((F.col("version") == 1) & (F.col("status") != "NEW"))
        | ((F.col("version") > 1) & ~F.col("status").isin("AMEND", "CANCEL"))
        | (F.col("previous_status") == "CANCEL")
    )
    return seq.filter(bad)


def currency_matches_book(live: DataFrame, books: DataFrame) -> DataFrame:
    joined = live.join(books.select("book", "base_currency"), "book", "inner")
    return joined.filter(F.col("currency") != F.col("base_currency")).select("trade_id", "book", "currency", "base_currency")


def trades_on_trading_days(live: DataFrame, calendar: DataFrame, last_day: dt.date | None) -> DataFrame:
    """Live trades dated inside the calendar on a day that is not a trading day."""
    if last_day is None:
        return live.limit(0).select("trade_id", "trade_date", F.lit(None).cast("string").alias("day_name"))
    cal = calendar.select(F.col("date_day").alias("_day"), "day_name", "is_trading_day")
    dated = live.filter(F.col("trade_date") <= F.lit(last_day))
    joined = dated.join(F.broadcast(cal), dated["trade_date"] == cal["_day"], "left")
    return joined.filter(~F.coalesce(F.col("is_trading_day"), F.lit(False))).select("trade_id", "trade_date", "day_name")


def pending_trades(live: DataFrame, last_day: dt.date | None) -> DataFrame:
    """Live trades dated after the newest market-data day."""
    if last_day is None:
        return live.limit(0).select("trade_id", "trade_date", F.lit(None).cast("date").alias("last_market_day"))
    return live.filter(F.col("trade_date") > F.lit(last_day)).select(
        "trade_id", "trade_date", F.lit(last_day).alias("last_market_day")
    )


def price_jumps(filled: DataFrame, limit: float = 0.4) -> DataFrame:
    """Day-on-day moves of the carried-forward close strictly above ``limit`` either way."""
    w = Window.partitionBy("instrument").orderBy("calendar_date")
    prev = F.lag("close_price_usd").over(w)
    with_prev = filled.select("instrument", "calendar_date", "close_price_usd", prev.alias("previous_close"))
    ratio = (
        F.when(F.col("close_price_usd").isNull() | F.col("previous_close").isNull(), F.lit(None))
        .when(F.col("previous_close") == 0, F.lit(0.0))
        .otherwise(F.col("close_price_usd").cast("double") / F.col("previous_close").cast("double"))
    )
    moved = with_prev.withColumn("relative_move", (ratio - 1).cast("double"))
    return moved.filter(F.abs("relative_move") > limit)


def fx_rate_gaps(fx_daily: DataFrame, limit: int = 2) -> DataFrame:
    """Runs of trading days on which a report currency used an older rate.

    ``fx_daily`` is the as-of rate of every trading day and currency.  A
    trading day after the date of its rate is stale; the stale days that
    share one rate (or that have no rate at all, with a NULL ``rate_date``)
    form one gap, reported when it spans more than ``limit`` trading days.
    A grouped aggregate, so a long gap is combined before the shuffle.
    """
    stale = fx_daily.filter(F.col("rate_date").isNull() | (F.col("date_day") > F.col("rate_date")))
    gaps = stale.groupBy("currency", "rate_date").agg(
        F.min("date_day").alias("first_stale_day"),
        F.max("date_day").alias("last_stale_day"),
        F.count(F.lit(1)).cast("bigint").alias("stale_trading_days"),
    )
    return gaps.filter(F.col("stale_trading_days") > F.lit(limit)).select(
        "currency", "rate_date", "first_stale_day", "last_stale_day", "stale_trading_days"
    )


def exposure_shares(exposure: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Book-days whose position shares do not add up to one."""
    totals = exposure.groupBy("book", "position_date").agg(F.sum("share_of_book").cast("decimal(38,4)").alias("total_share"))
    return totals.filter(F.abs(F.col("total_share") - 1) > tolerance)


def reconcile(a: DataFrame, b: DataFrame, keys: list[str], a_col: str, b_col: str, tolerance: float) -> DataFrame:
    """Full outer match on ``keys`` (NULL equal to NULL); rows differing by more than ``tolerance``.

    A missing side or a NULL amount counts as 0.
    """
    left = a.select(*[F.col(k).alias(f"_a_{k}") for k in keys], a_col)
    right = b.select(*[F.col(k).alias(f"_b_{k}") for k in keys], b_col)
    cond = None
    for k in keys:
        c = F.col(f"_a_{k}").eqNullSafe(F.col(f"_b_{k}"))
        cond = c if cond is None else cond & c
    joined = left.join(right, cond, "full")
    diff = F.abs(F.coalesce(F.col(a_col), F.lit(0)) - F.coalesce(F.col(b_col), F.lit(0)))
    return joined.filter(diff > tolerance).select(
        *[F.coalesce(F.col(f"_a_{k}"), F.col(f"_b_{k}")).alias(k) for k in keys], a_col, b_col
    )


def finance_vs_treasury(book_pnl: DataFrame, cash: DataFrame, tolerance: float = 0.02) -> DataFrame:
    finance = book_pnl.groupBy("currency", "position_date").agg(F.sum("cumulative_cash").cast("decimal(38,2)").alias("cumulative_cash"))
    return reconcile(finance, cash, ["currency", "position_date"], "cumulative_cash", "cash_balance", tolerance)


def treasury_vs_trades(live: DataFrame, cash: DataFrame, last_day: dt.date | None, tolerance: float = 0.01) -> DataFrame:
    if last_day is None:
        trades = live.limit(0)
        treasury = cash.limit(0)
    else:
        trades = live.filter(F.col("trade_date") <= F.lit(last_day))
        treasury = cash.filter(F.col("position_date") == F.lit(last_day))
    from_trades = trades.groupBy("currency").agg(F.sum("cash_flow").cast("decimal(38,6)").alias("cash_from_trades"))
    return reconcile(from_trades, treasury.select("currency", "cash_balance"), ["currency"], "cash_from_trades", "cash_balance", tolerance)


def late_restatements(restatements: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Restated prices older than the incremental lookback, which the upsert cannot repair."""
    return restatements.filter(F.col("age_days") > lookback_days)


def row_count_checks(block: dict[str, DataFrame], warn: dict[str, DataFrame]) -> DataFrame:
    parts = [count_rows(df, name) for name, df in block.items()] + [count_rows(df, name, WARN) for name, df in warn.items()]
    return summarize(parts)
