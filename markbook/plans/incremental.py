"""Incremental builds of the stored daily price table and the price history.

Both re-read a look-back window anchored on the stored table's newest date
(not on today), upsert it, and replace only the months they touch.  A
second run with the same inputs finds the same anchor and batch, so it
changes nothing.  Callers commit the change, with both tables in it if they
belong together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.config import PipelineConfig
from markbook.operators.bounds import max_value
from markbook.operators.incremental import delete_missing, lookback_start, require_same_schema, upsert
from markbook.plans import core
from markbook.sources.store import Change, month_name

KEY = ["ticker", "trade_date"]
DATE = "trade_date"

DAILY_PRICES = "daily_prices"
PRICE_HISTORY = "price_history"


def newest_date(change: Change, name: str) -> dt.date | None:
    """The newest stored date, read from the newest month only."""
    return max_value(change.read(name, change.months(name)[-1:]), DATE)


def _months_from(change: Change, name: str, first: dt.date) -> list[str]:
    return [month for month in change.months(name) if month >= month_name(first)]


def adopt_prices(change: Change, daily: DataFrame, fx: DataFrame, cfg: PipelineConfig) -> None:
    """Store a daily price table from elsewhere, and the price history that follows from it."""
    change.replace(DAILY_PRICES, daily, DATE)
    change.replace(PRICE_HISTORY, core.price_history(change.read(DAILY_PRICES), fx, cfg), DATE)


def refresh_prices(change: Change, stock_prices: DataFrame, fx: DataFrame, cfg: PipelineConfig) -> None:
    """Replace both tables by full builds from all source rows, whatever was stored and with which columns."""
    adopt_prices(change, core.daily_prices(stock_prices), fx, cfg)


def update_daily_prices(change: Change, stock_prices: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """Upsert the last ``lookback_days`` of re-pivoted prices into the stored daily table.

    The window filter is a literal on the source date, so it reaches the
    Parquet scan, and only the months from the window's start on are read back
    and rewritten.  An empty table is built in full.
    """
    newest = newest_date(change, DAILY_PRICES)
    stored = change.read(DAILY_PRICES)
    if newest is None:
        full = core.daily_prices(stock_prices)
        require_same_schema(stored, full)
        change.replace(DAILY_PRICES, full, DATE)
        return change.read(DAILY_PRICES)
    start = lookback_start(newest, cfg.lookback_days)
    batch = core.daily_prices(stock_prices.filter(F.col(DATE) >= F.lit(start)))
    require_same_schema(stored, batch)
    months = _months_from(change, DAILY_PRICES, start)
    change.replace_months(DAILY_PRICES, upsert(change.read(DAILY_PRICES, months), batch, KEY), months)
    return change.read(DAILY_PRICES)


def update_price_history(change: Change, fx: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """Upsert the converted history from the stored daily table, then drop recent rows that lost their close.

    The stale-row window starts at the earlier of the look-back start and
    ``2 * lookback_days`` before the merged maximum, so a run that brings
    in more than one look-back of new days still reaches every stale row.
    A month that loses all its rows is dropped; other months stay as they are.
    """
    stored, daily = change.read(PRICE_HISTORY), change.read(DAILY_PRICES)
    newest = newest_date(change, PRICE_HISTORY)
    if newest is None:
        full = core.price_history(daily, fx, cfg)
        require_same_schema(stored, full)
        change.replace(PRICE_HISTORY, full, DATE)
        return change.read(PRICE_HISTORY)
    start = lookback_start(newest, cfg.lookback_days)
    batch = core.price_history(change.read(DAILY_PRICES, _months_from(change, DAILY_PRICES, start)).filter(F.col(DATE) >= F.lit(start)), fx, cfg)
    require_same_schema(stored, batch)
    closes = daily.filter(F.col("close_price").isNotNull())
    newest_close = max_value(closes.filter(F.col(DATE) >= F.lit(start)), DATE)
    merged_newest = max(newest, newest_close or newest)
    delete_from = min(start, merged_newest - dt.timedelta(days=2 * cfg.lookback_days))
    months = _months_from(change, PRICE_HISTORY, delete_from)
    merged = upsert(change.read(PRICE_HISTORY, months), batch, KEY)
    valid = closes.filter(F.col(DATE) >= F.lit(delete_from)).select(*KEY)
    change.replace_months(PRICE_HISTORY, delete_missing(merged, valid, KEY, DATE, delete_from), months)
    return change.read(PRICE_HISTORY)


def update_prices(change: Change, stock_prices: DataFrame, fx: DataFrame, cfg: PipelineConfig) -> None:
    """Update both tables, or neither if the history has other columns than ``cfg`` asks for."""
    require_same_schema(change.read(PRICE_HISTORY), core.price_history(change.read(DAILY_PRICES, []), fx, cfg))
    update_daily_prices(change, stock_prices, cfg)
    update_price_history(change, fx, cfg)
