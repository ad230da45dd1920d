"""The nightly price build on stored tables that last from night to night.

Each night sees the vendor's rows up to its own day.  It measures how far the vendor
has restated stored prices, before the update overwrites the evidence; then it updates
the daily prices and the price history and commits both together.  The commit's note
keeps what the night changed, so the log is exactly as complete as the tables.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.config import PipelineConfig
from markbook.operators.bounds import max_value
from markbook.operators.incremental import change_counts
from markbook.plans import core, restatements
from markbook.plans.incremental import DAILY_PRICES, DATE, KEY, PRICE_HISTORY, adopt_prices, newest_date, update_prices
from markbook.sources.store import Change, TableStore

log = logging.getLogger(__name__)

NIGHT_LOG = "night date, stored_table string, rows_added bigint, rows_changed bigint, rows_deleted bigint, rows_stored bigint"


def missed_nights(store: TableStore, stock_prices: DataFrame) -> list[dt.date]:
    """Days with a close after the newest stored day, in order; only the newest one if nothing is stored.

    One value per trading day reaches the driver.
    """
    newest = newest_date(store.change(), DAILY_PRICES)
    closes = core.daily_prices(stock_prices if newest is None else stock_prices.filter(F.col(DATE) > F.lit(newest))).filter(F.col("close_price").isNotNull())
    if newest is None:
        only = max_value(closes, DATE)
        return [] if only is None else [only]
    return [row[0] for row in closes.select(DATE).distinct().orderBy(DATE).collect()]


def run_night(store: TableStore, night: dt.date, stock_prices: DataFrame, fx: DataFrame, cfg: PipelineConfig) -> list[dict]:
    """Update both stored tables for one night and return its log rows.  Running it again changes nothing."""
    known = stock_prices.filter(F.col(DATE) <= F.lit(night))
    rates = fx.filter(F.col("rate_date") <= F.lit(night))
    change = store.change()
    restated = [row.asDict() for row in restatements.restatement_depth(restatements.price_restatements(known, change.read(DAILY_PRICES), cfg.restatement_check_days)).collect()]
    update_prices(change, known, rates, cfg)
    rows = [_night_row(change, name) for name in (DAILY_PRICES, PRICE_HISTORY)]
    change.commit({"night": night.isoformat(), "changes": rows, "restated": restated})
    log.info("night %s: %s; restated before: %s", night, rows, restated)
    return [{"night": night, **row} for row in rows]


def _night_row(change: Change, name: str) -> dict:
    months = change.touched(name)
    counts = change_counts(change.read_before(name, months), change.read(name, months), KEY)
    return {"stored_table": name, **{f"rows_{kind}": n for kind, n in counts.items()}, "rows_stored": change.rows(name)}


def catch_up(store: TableStore, adopted: DataFrame, stock_prices: DataFrame, fx: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """Run every missed night in order; a new store starts from the ``adopted`` daily price table.

    A run that stops keeps the nights it has finished, and the next run goes on after them.
    """
    if not store.holds(DAILY_PRICES):
        change = store.change()
        adopt_prices(change, adopted, fx, cfg)
        change.commit({"adopted": True})
    rows = [row for night in missed_nights(store, stock_prices) for row in run_night(store, night, stock_prices, fx, cfg)]
    return store.spark.createDataFrame(rows, NIGHT_LOG)


def undo_nights(store: TableStore, first: dt.date | None = None) -> None:
    """Put both price tables back to how they were before the night ``first`` (by default the earliest one).

    Undoing twice is the same as undoing once, and the nights can run again afterwards.
    """
    nights = {version: night for version in store.versions() if (night := store.commit_record(version)["note"].get("night"))}
    if nights:
        wanted = min(nights.values()) if first is None else first.isoformat()
        before = max(version for version, night in nights.items() if night == wanted) - 1
        store.restore(before, [DAILY_PRICES, PRICE_HISTORY], {"restored": before})
