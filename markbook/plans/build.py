"""One build: every model of the daily run over one set of input tables.

Models are created once and shared, so a report that needs several of them
reuses the same plan fragments and Spark can reuse their exchanges.  With
``materialize`` set, the heavy shared models and the reports are written to the
run's folder first and read back, which cuts lineage and lets every later step
start from stored data.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from markbook.config import PipelineConfig
from markbook.operators.bounds import max_value
from markbook.plans import checks, core, reports, restatements, staging
from markbook.session import new_run_folder
from markbook.sources.tables import Tables, write_table


class Build:
    def __init__(self, spark: SparkSession, root: str, cfg: PipelineConfig | None = None, materialize: bool | frozenset = False):
        self.spark = spark
        self.root = root
        self.cfg = cfg or PipelineConfig()
        self.tables = Tables(spark, root)
        self.materialize = materialize
        self._folder: str | None = None

    @property
    def folder(self) -> str:
        if self._folder is None:
            self._folder = new_run_folder(self.spark, "build")
        return self._folder

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write a model in full to the run folder and continue from the written copy."""
        return write_table(df, f"{self.folder}/{name}")

    def _maybe_store(self, df: DataFrame, name: str) -> DataFrame:
        """Store a shared model when the build materializes it (all, or the named ones)."""
        return self.store(df, name) if self._stores(name) else df

    def _stores(self, name: str) -> bool:
        return self.materialize is True or (not isinstance(self.materialize, bool) and name in self.materialize)

    # staging
    @cached_property
    def trade_versions(self) -> DataFrame:
        return self._maybe_store(staging.trade_versions(self.tables.raw_trades), "trade_versions")

    @cached_property
    def stock_prices(self) -> DataFrame:
        return staging.stock_prices(self.tables.price_series, self.cfg)

    @cached_property
    def fx_rates(self) -> DataFrame:
        return staging.fx_rates(self.tables.fx_series, self.cfg)

    @cached_property
    def books(self) -> DataFrame:
        return staging.books_dimension(self.tables.books)

    # core
    @cached_property
    def live_trades(self) -> DataFrame:
        """Read from the trade versions where these are stored, else resolved straight from the raw log."""
        if self._stores("trade_versions"):
            live = core.live_trades(self.trade_versions)
        else:
            live = core.current_trades(staging.latest_trade_versions(self.tables.raw_trades))
        return self._maybe_store(live, "live_trades")

    @cached_property
    def daily_prices(self) -> DataFrame:
        return self._maybe_store(core.daily_prices(self.stock_prices), "daily_prices")

    @cached_property
    def calendar(self) -> DataFrame:
        return self._maybe_store(core.trading_calendar(self.daily_prices, self.cfg), "trading_calendar")

    @cached_property
    def securities(self) -> DataFrame:
        return core.securities(self.daily_prices)

    @cached_property
    def position_steps(self) -> DataFrame:
        return self._maybe_store(core.position_steps(self.live_trades, self.calendar), "position_steps")

    @cached_property
    def positions_with_cash(self) -> DataFrame:
        return core.on_days(self.position_steps, core.trading_days(self.calendar), "date_day")

    @cached_property
    def daily_positions(self) -> DataFrame:
        return self.positions_with_cash.drop("cumulative_cash")

    @cached_property
    def filled_prices(self) -> DataFrame:
        return self._maybe_store(core.filled_prices(self.live_trades, self.calendar, self.daily_prices, self.cfg), "filled_prices")

    @cached_property
    def fx_daily(self) -> DataFrame:
        return core.fx_asof_daily(self.calendar, self.fx_rates, self.cfg)

    @cached_property
    def marked_positions(self) -> DataFrame:
        return self._maybe_store(core.marked_steps(self.position_steps, self.filled_prices, self.fx_daily), "marked_positions")

    @cached_property
    def newest_positions(self) -> DataFrame:
        """The marked positions of the newest trading day, on which every position has a row."""
        return core.marked_on(self.position_steps, self.filled_prices, self.fx_daily, self.last_market_day)

    @cached_property
    def pnl_fact(self) -> DataFrame:
        return self._maybe_store(core.pnl_fact(self.marked_positions), "pnl_fact")

    @cached_property
    def price_history(self) -> DataFrame:
        return self._maybe_store(core.price_history(self.daily_prices, self.fx_rates, self.cfg), "price_history")

    # reports
    @cached_property
    def book_pnl(self) -> DataFrame:
        return self._maybe_store(reports.book_pnl(self.pnl_fact, self.books), "book_pnl")

    @cached_property
    def position_exposure(self) -> DataFrame:
        return self._maybe_store(reports.position_exposure(self.pnl_fact, self.securities), "position_exposure")

    @cached_property
    def position_concentration(self) -> DataFrame:
        return reports.position_concentration(self.position_exposure)

    @cached_property
    def cash_balance(self) -> DataFrame:
        return self._maybe_store(reports.cash_balance(self.pnl_fact), "cash_balance")

    @cached_property
    def feed_completeness(self) -> DataFrame:
        return reports.feed_completeness(self.daily_prices)

    # bounds
    @cached_property
    def last_market_day(self):
        """The calendar's newest day, fetched once and used as a literal."""
        return max_value(self.calendar, "date_day")

    # restatements
    @cached_property
    def price_restatements(self) -> DataFrame:
        return restatements.price_restatements(self.stock_prices, self.tables.daily_price_store, self.cfg.restatement_check_days)

    @cached_property
    def restatement_depth(self) -> DataFrame:
        return restatements.restatement_depth(self.price_restatements)

    # declared checks
    def declared_checks(self) -> dict[str, DataFrame]:
        return {
            "check_seed_books": checks.seed_books(self.tables.books),
            "check_trade_versions_declared": checks.trade_versions_declared(self.trade_versions),
            "check_price_rows_declared": checks.price_rows_declared(self.stock_prices),
            "check_fx_declared": checks.fx_declared(self.fx_rates),
            "check_live_trades_declared": checks.live_trades_declared(self.live_trades, self.tables.books, self.daily_prices),
            "check_calendar_declared": checks.calendar_declared(self.daily_prices, self.calendar, self.securities, self.books),
            "check_positions_declared": checks.positions_declared(self.daily_positions, self.filled_prices),
            "check_pnl_fact_declared": checks.pnl_fact_declared(self.marked_positions, self.pnl_fact),
            "check_price_history_declared": checks.price_history_declared(self.price_history),
            "check_reports_declared": checks.reports_declared(self.book_pnl, self.position_exposure, self.cash_balance),
            "check_feed_completeness_latest": checks.feed_completeness_latest(self.feed_completeness),
        }

    def source_freshness(self, now: dt.datetime | None = None) -> DataFrame:
        return checks.source_freshness(self.spark, self.tables.price_series, self.tables.load_runs, now or utc_now())

    def blocking_checks(self) -> dict[str, DataFrame]:
        return {
            "conflicting_replays": checks.conflicting_replays(self.tables.raw_trades),
            "version_sequence": checks.version_sequence(self.trade_versions),
            "currency_matches_book": checks.currency_matches_book(self.live_trades, self.books),
            "trades_on_trading_days": checks.trades_on_trading_days(self.live_trades, self.calendar, self.last_market_day),
            "exposure_shares": checks.exposure_shares(self.position_exposure, self.cfg.share_tolerance),
            "finance_vs_treasury": checks.finance_vs_treasury(self.book_pnl, self.cash_balance, self.cfg.finance_treasury_tolerance),
            "treasury_vs_trades": checks.treasury_vs_trades(self.live_trades, self.cash_balance, self.last_market_day, self.cfg.treasury_trades_tolerance),
        }

    def warning_checks(self) -> dict[str, DataFrame]:
        return {
            "pending_trades": checks.pending_trades(self.live_trades, self.last_market_day),
            "price_jumps": checks.price_jumps(self.filled_prices, self.cfg.price_jump_limit),
            "late_restatements": checks.late_restatements(self.price_restatements, self.cfg.lookback_days),
        }

    def audit_summary(self, now: dt.datetime | None = None) -> DataFrame:
        """One status line per check, for the publish gate."""
        parts = list(self.declared_checks().values())
        parts.append(checks.freshness_summary(self.source_freshness(now)))
        parts.append(checks.row_count_checks(self.blocking_checks(), self.warning_checks()))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def utc_now() -> dt.datetime:
    """The current instant as UTC wall time."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
