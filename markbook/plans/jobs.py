"""Runnable jobs: each takes a session and the folder of input tables.

These are the entry points a scheduler calls.  Each builds the models it
needs over the whole input tables and returns the resulting DataFrame;
jobs whose output is a stored table write it before returning it.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.config import PipelineConfig
from markbook.operators.bounds import scalar
from markbook.operators.incremental import SchemaChanged
from markbook.operators.incremental import table_diff as diff_tables
from markbook.plans import analysis, checks, core, daily, fact_updates, incremental, loader, nightly, reports
from markbook.plans.build import Build
from markbook.session import new_run_folder
from markbook.sources import landing
from markbook.sources.store import TableStore
from markbook.sources.tables import read_seed_csv

log = logging.getLogger(__name__)


# Models a job stores before using them.  Live trades feed several
# branches of one plan (positions, instruments, checks) that column pruning
# makes different, so they are resolved once and read back.  The calendar,
# one row per day, is stored for the same reason: the position grid, the
# price grid and the rate table each take it, and recomputing it means
# pivoting the whole long price table again.  Reports read the stored PnL
# fact, as the fact is a published table; checks with a calendar bound read
# the stored daily price table.
LIVE = frozenset({"live_trades", "trading_calendar"})
FACT = frozenset({"live_trades", "trading_calendar", "pnl_fact"})
DAILY = frozenset({"daily_prices", "live_trades"})


def _build(spark: SparkSession, root: str, cfg: PipelineConfig | None = None, materialize: bool | frozenset = False) -> Build:
    return Build(spark, root, cfg, materialize=materialize)


def trade_versions(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).trade_versions


def live_trades(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).live_trades


def stock_prices(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).stock_prices


def fx_rates(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).fx_rates


def books_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).books


def daily_prices(spark: SparkSession, root: str) -> DataFrame:
    """Full build of the daily price table, written in full to the run folder."""
    return _build(spark, root, materialize=frozenset({"daily_prices"})).daily_prices


def trading_calendar(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).calendar


def securities(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).securities


def daily_positions(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, materialize=LIVE).daily_positions


def filled_prices(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, materialize=LIVE).filled_prices


def fx_asof_daily(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).fx_daily


def marked_positions(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, materialize=LIVE).marked_positions


def pnl_fact(spark: SparkSession, root: str) -> DataFrame:
    """The PnL fact, replaced in full in the run folder on every run."""
    return _build(spark, root, materialize=FACT).pnl_fact


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Full build of the converted price history, written in full."""
    b = _build(spark, root)
    return b.store(b.price_history, "price_history")


def book_pnl(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, materialize=FACT).book_pnl


def book_pnl_window(
    spark: SparkSession,
    root: str,
    from_date: dt.date = dt.date(2024, 7, 1),
    to_date: dt.date = dt.date(2024, 9, 30),
) -> DataFrame:
    """A date range of the Finance report; the default is one quarter."""
    return reports.book_pnl_window(_build(spark, root, materialize=FACT).book_pnl, from_date, to_date)


def _exposure_build(spark: SparkSession, root: str) -> Build:
    """A build for the Risk report alone, which stores only the part of the fact that this report reads."""
    b = _build(spark, root, materialize=LIVE)
    b.pnl_fact = b.store(reports.open_positions(b.pnl_fact), "open_positions")
    return b


def position_exposure(spark: SparkSession, root: str) -> DataFrame:
    return _exposure_build(spark, root).position_exposure


def cash_balance(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root, materialize=FACT).cash_balance


def feed_completeness(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).feed_completeness


# restatements and incremental builds

def price_restatements(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).price_restatements


def restatement_depth(spark: SparkSession, root: str) -> DataFrame:
    """Restatement depth, logged before any upsert; measuring never fails the run."""
    depth = _build(spark, root).restatement_depth
    try:
        for row in depth.collect():
            log.info("restatements %s %s: %s ticker-days, %s dates, oldest %s days", *row)
    except Exception as exc:
        log.warning("restatement depth could not be measured: %s", exc)
    return depth


def _open_store(spark: SparkSession, store: str | None) -> TableStore:
    """The table store in the folder ``store``; without one, a new store of this run."""
    return TableStore(spark, store or new_run_folder(spark, "store"))


def daily_prices_incremental(spark: SparkSession, root: str, full_refresh: bool = False) -> DataFrame:
    """Incremental run over a stored daily price table adopted from the given store."""
    b, change = _build(spark, root), _open_store(spark, None).change()
    change.replace(incremental.DAILY_PRICES, core.daily_prices(b.stock_prices) if full_refresh else b.tables.daily_price_store, "trade_date")
    if not full_refresh:
        incremental.update_daily_prices(change, b.stock_prices, b.cfg)
    change.commit()
    return change.read(incremental.DAILY_PRICES)


def price_history_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Incremental price history: the stored history is built from the stored daily table, then updated."""
    b, change = _build(spark, root), _open_store(spark, None).change()
    incremental.adopt_prices(change, b.tables.daily_price_store, b.fx_rates, b.cfg)
    incremental.update_prices(change, b.stock_prices, b.fx_rates, b.cfg)
    change.commit()
    return change.read(incremental.PRICE_HISTORY)


def nightly_catch_up(spark: SparkSession, root: str, store: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Run every missed night on the stored price tables, then build, audit and publish the reports from them.

    Returns what each night changed.  Give the same ``store`` folder every night: the
    tables last in it, and a run with nothing missed returns no rows.
    """
    b, tables = _build(spark, root), _open_store(spark, store)
    nights = nightly.catch_up(tables, b.tables.daily_price_store, b.stock_prices, b.fx_rates, b.cfg)
    stored = _build(spark, root, materialize=daily.SHARED)
    stored.daily_prices, stored.price_history = tables.read(incremental.DAILY_PRICES), tables.read(incremental.PRICE_HISTORY)
    stored.tables.replace("daily_price_store", stored.daily_prices)
    if tables.holds("books"):
        stored.tables.replace("books", tables.read("books"))
    daily.publish_if_clean(stored, now, tables)
    return nights


def update_pnl_fact(spark: SparkSession, root: str, store: str | None = None, stored_at: dt.datetime = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Bring the stored PnL fact up to date with all loaded trades and return the rows that changed.

    Give the same ``store`` folder every time.  A new store starts from the fact of the
    trades loaded before ``stored_at``.
    """
    b, tables = _build(spark, root, materialize=LIVE | {"daily_prices"}), _open_store(spark, store)
    if not tables.holds(fact_updates.PNL_FACT):
        earlier = _build(spark, root, materialize=LIVE)
        earlier.tables.replace("raw_trades", b.tables.raw_trades.filter(F.col("_loaded_at") < F.lit(stored_at)))
        earlier.daily_prices = b.daily_prices
        fact_updates.adopt_fact(tables, earlier)
    return fact_updates.update_fact(tables, b)


def undo_catch_up(spark: SparkSession, root: str, store: str | None = None, first_night: dt.date | None = None) -> DataFrame:
    """Take back the nights from ``first_night`` on (default: all) and return the restored price history.

    A store without any nights runs them first.
    """
    b, tables = _build(spark, root), _open_store(spark, store)
    if not tables.holds(incremental.PRICE_HISTORY):
        nightly.catch_up(tables, b.tables.daily_price_store, b.stock_prices, b.fx_rates, b.cfg)
    nightly.undo_nights(tables, first_night)
    return tables.read(incremental.PRICE_HISTORY)


def full_refresh_market_data(spark: SparkSession, root: str, currencies: tuple[str, ...] = ("EUR", "GBP", "CHF", "JPY"), store: str | None = None) -> DataFrame:
    """Report prices in ``currencies`` from now on, and return the new price history.

    An incremental run is enough while the stored columns fit.  Otherwise it is
    refused, and both stored tables are rebuilt from all history in one commit.
    """
    b, tables = _build(spark, root), _open_store(spark, store)
    wider = _build(spark, root, replace(b.cfg, report_currencies=currencies))
    change = tables.change()
    if not tables.holds(incremental.PRICE_HISTORY):
        incremental.adopt_prices(change, b.tables.daily_price_store, b.fx_rates, b.cfg)
        change.commit({"adopted": True})
    try:
        incremental.update_prices(change, wider.stock_prices, wider.fx_rates, wider.cfg)
    except SchemaChanged as refused:
        log.warning("full refresh: %s", refused)
        incremental.refresh_prices(change, wider.stock_prices, wider.fx_rates, wider.cfg)
    change.commit({"currencies": list(currencies)})
    return change.read(incremental.PRICE_HISTORY)


def replace_book_seed(spark: SparkSession, seed: str, store: str | None = None) -> DataFrame:
    """Replace the stored book list by the CSV file ``seed``, and return it.

    A file that breaks a rule of the book list changes nothing and returns no rows.
    Jobs that take the same ``store`` read the new list from then on.
    """
    books, change = read_seed_csv(spark, seed), _open_store(spark, store).change()
    broken = [row["check_name"] for row in checks.seed_books(books).filter(F.col("status") == "fail").collect()]
    if broken:
        log.error("the book list %s is refused: %s", seed, broken)
        return books.limit(0)
    change.replace("books", books)
    change.commit({"books": seed})
    return change.read("books")


def table_diff(spark: SparkSession, root: str) -> DataFrame:
    """Incremental daily price build against a full rebuild, as multisets of rows."""
    b = _build(spark, root)
    return diff_tables(daily_prices_incremental(spark, root), b.daily_prices)


def check_late_restatements(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return checks.late_restatements(b.price_restatements, b.cfg.lookback_days)


# declared checks

def check_seed_books(spark: SparkSession, root: str) -> DataFrame:
    return checks.seed_books(_build(spark, root).tables.books)


def check_trade_versions_declared(spark: SparkSession, root: str) -> DataFrame:
    return checks.trade_versions_declared(_build(spark, root).trade_versions)


def check_price_rows_declared(spark: SparkSession, root: str) -> DataFrame:
    return checks.price_rows_declared(_build(spark, root).stock_prices)


def check_fx_declared(spark: SparkSession, root: str) -> DataFrame:
    return checks.fx_declared(_build(spark, root).fx_rates)


def check_live_trades_declared(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root, materialize=LIVE)
    return checks.live_trades_declared(b.live_trades, b.tables.books, b.daily_prices)


def check_calendar_declared(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root, materialize=DAILY)
    return checks.calendar_declared(b.daily_prices, b.calendar, b.securities, b.books)


def check_positions_declared(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root, materialize=FACT)
    return checks.positions_declared(b.daily_positions, b.filled_prices)


def check_pnl_fact_declared(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root, materialize=FACT | {"position_steps"})
    return checks.pnl_fact_declared(b.marked_positions, b.pnl_fact)


def check_price_history_declared(spark: SparkSession, root: str) -> DataFrame:
    return checks.price_history_declared(_build(spark, root).price_history)


def check_reports_declared(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root, materialize=FACT)
    return checks.reports_declared(b.book_pnl, b.position_exposure, b.cash_balance)


def check_feed_completeness_latest(spark: SparkSession, root: str) -> DataFrame:
    return checks.feed_completeness_latest(_build(spark, root).feed_completeness)


def check_source_freshness(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """Freshness gate at ``now`` (UTC wall time; default: the current time)."""
    return _build(spark, root).source_freshness(now)


# invariant checks

def check_conflicting_replays(spark: SparkSession, root: str) -> DataFrame:
    return checks.conflicting_replays(_build(spark, root).tables.raw_trades)


def check_version_sequence(spark: SparkSession, root: str) -> DataFrame:
    return checks.version_sequence(_build(spark, root).trade_versions)


def check_currency_matches_book(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root, materialize=LIVE)
    return checks.currency_matches_book(b.live_trades, b.books)


def check_trades_on_trading_days(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root, materialize=DAILY)
    return checks.trades_on_trading_days(b.live_trades, b.calendar, b.last_market_day)


def check_pending_trades(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root, materialize=DAILY)
    return checks.pending_trades(b.live_trades, b.last_market_day)


def check_price_jumps(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root, materialize=LIVE)
    return checks.price_jumps(b.filled_prices, b.cfg.price_jump_limit)


def check_exposure_shares(spark: SparkSession, root: str) -> DataFrame:
    b = _exposure_build(spark, root)
    return checks.exposure_shares(b.position_exposure, b.cfg.share_tolerance)


def fx_rate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Report-currency rate gaps longer than the configured number of trading days."""
    b = _build(spark, root)
    return checks.fx_rate_gaps(b.fx_daily, b.cfg.fx_gap_limit)


def position_exposure_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per book and day, the open position with the largest share of the book."""
    return _exposure_build(spark, root).position_concentration


def price_age_report(spark: SparkSession, root: str, max_days: int = 5) -> DataFrame:
    """Gaps in the prices of traded instruments, with the positions valued on an old price."""
    b = _build(spark, root, materialize=LIVE)
    return analysis.price_age_report(b.filled_prices, b.daily_positions, max_days)


def trace_pnl_to_files(spark: SparkSession, root: str) -> DataFrame:
    """The trades behind the PnL figures, each with its file, row and load run."""
    b = _build(spark, root, materialize=frozenset({"trade_versions"}))
    return analysis.traced_trades(b.live_trades, b.trade_versions, b.calendar)


def pnl_explain(spark: SparkSession, root: str) -> DataFrame:
    """Each book's daily change in PnL by prices, exchange rates and trading."""
    b = _build(spark, root, materialize=LIVE)
    return analysis.pnl_explain(b.live_trades, b.calendar, b.filled_prices, b.fx_daily)


def realized_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Each position's PnL as realized profit of paired shares and open profit of the others."""
    b = _build(spark, root, materialize=LIVE)
    return analysis.realized_pnl(analysis.counted_trades(b.live_trades, b.calendar), b.newest_positions, b.store)


def monthly_pnl_usd(spark: SparkSession, root: str) -> DataFrame:
    """PnL per month and year to date in US dollars, for each book, each desk and the firm."""
    b = _build(spark, root, materialize=FACT)
    return reports.monthly_pnl_usd(b.pnl_fact, b.books)


def book_pnl_revisions(spark: SparkSession, root: str, known_at: dt.datetime = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Book PnL figures that changed after ``known_at`` through trades loaded later."""
    current = _build(spark, root, materialize=LIVE | {"daily_prices"})
    reported = _build(spark, root, materialize=LIVE)
    reported.tables.replace("raw_trades", current.tables.raw_trades.filter(F.col("_loaded_at") < F.lit(known_at)))
    reported.daily_prices = current.daily_prices
    return analysis.book_pnl_revisions(reported.book_pnl, current.book_pnl, known_at.astimezone(dt.timezone.utc).date())


def book_value_at_risk(spark: SparkSession, root: str) -> DataFrame:
    """What each book's newest positions would lose in one day, by every past day's price moves."""
    b = _build(spark, root, materialize=LIVE | {"filled_prices"})
    return analysis.book_value_at_risk(b.newest_positions, b.filled_prices, b.last_market_day)


def reconcile_finance_treasury(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root, materialize=FACT)
    return checks.finance_vs_treasury(b.book_pnl, b.cash_balance, b.cfg.finance_treasury_tolerance)


def reconcile_treasury_trades(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root, materialize=FACT)
    return checks.treasury_vs_trades(b.live_trades, b.cash_balance, b.last_market_day, b.cfg.treasury_trades_tolerance)


def audit_summary(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """Every check's status line; the heavy shared models are stored first."""
    return _build(spark, root, materialize=daily.SHARED | {"pnl_fact", *daily.REPORTS}).audit_summary(now)


# loader

def list_trade_files(spark: SparkSession, root: str) -> DataFrame:
    return landing.list_trade_files(_build(spark, root).tables.trade_file_lines)


def validate_trade_files(spark: SparkSession, root: str) -> DataFrame:
    """Dry run of the loader: every structural problem of the landing trade files."""
    lines = _build(spark, root).tables.trade_file_lines
    return landing.validate_trade_files(lines, landing.list_trade_files(lines))


def _loader_run(spark: SparkSession, root: str, run_id: str | None, now: dt.datetime | None):
    b = _build(spark, root)
    raw = loader.RawTradeLog(spark, f"{b.folder}/raw_trades", existing=[b.tables.raw_trades])
    runs = loader.RunLog(spark, f"{b.folder}/load_runs")
    run_id = run_id or str(uuid.uuid4())
    try:
        result = loader.load_trade_files(spark, b.tables.trade_file_lines, raw, runs, run_id, now)
    except loader.LoadRefused as refused:
        log.warning("load refused: %s", refused)
        result = None
    return result, raw, runs, run_id


def load_landing_folder(spark: SparkSession, root: str, folder: str, store: str | None = None, run_id: str | None = None) -> DataFrame:
    """Load the new good trade files of ``folder``, set the refused ones aside, and return the rows loaded.

    Give the same ``store`` every time: it keeps the rows, the names of loaded files,
    the refused files and the run log.  Files in the ``raw_trades`` table count as loaded.
    """
    store = store or new_run_folder(spark, "store")
    raw = loader.RawTradeLog(spark, f"{store}/trades", existing=[_build(spark, root).tables.raw_trades])
    return loader.load_folder(spark, folder, raw, loader.RunLog(spark, f"{store}/load_runs"), run_id or str(uuid.uuid4())).appended


def ingest_trade_files(spark: SparkSession, root: str, run_id: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Rows one loader run appends; no rows when nothing is new or the run is refused."""
    result, raw, _, _ = _loader_run(spark, root, run_id, now)
    return raw.appended().limit(0) if result is None else result.appended


def record_load_run(spark: SparkSession, root: str, run_id: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    """The run-log row of one loader run; none when validation refused the run."""
    result, _, runs, run_id = _loader_run(spark, root, run_id, now)
    return runs.rows().filter(F.col("run_id") == run_id)


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    return loader.loaded_files(_build(spark, root).tables.raw_trades)


def recent_runs(spark: SparkSession, root: str) -> DataFrame:
    return loader.recent_runs(_build(spark, root).tables.load_runs)


def load_file_results(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    return loader.load_file_results(_build(spark, root).tables.load_runs, run_id)


def purge_load(spark: SparkSession, root: str, run_id: str | None = None, file: str | None = None) -> DataFrame:
    """Take one file's rows of one run out of the stored raw log.

    Without parameters the most recently loaded file of the newest run is
    purged.  Only the months that held its rows are rewritten.
    """
    raw = _build(spark, root).tables.raw_trades
    if run_id is None and file is None:
        newest = scalar(raw, F.max(F.struct("_loaded_at", "_load_run_id", "_source_file")))
        if newest is not None:
            run_id, file = newest["_load_run_id"], newest["_source_file"]
    stored = loader.RawTradeLog(spark, new_run_folder(spark, "trades"))
    stored.append(raw, spark.createDataFrame([], loader.LEDGER))
    stored.purge(run_id, file)
    return stored.appended()


# nightly run

def publish_if_clean(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """The published Finance report, or no rows when a blocking check fails."""
    finance, _, _ = daily.publish_if_clean(_build(spark, root, materialize=daily.SHARED), now)
    return finance


def daily_build(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """Every step of the nightly run, with its outcome."""
    return daily.daily_build(spark, root, now=now)
