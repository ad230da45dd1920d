"""Reference SQL for the models, written for DuckDB over the input tables.

Each ``<model>.sql`` file is one SELECT over the input tables and the models
it depends on, stated directly from what the model returns.  Tests run it in
DuckDB and compare with the Spark result.  ``model_sql`` inlines the
dependencies as a WITH chain.
"""

from __future__ import annotations

from importlib.resources import files

# Models each reference query reads, besides the input tables.
DEPENDS = {
    "trade_versions": [],
    "live_trades": ["trade_versions"],
    "stock_prices": [],
    "fx_rates": [],
    "books_dimension": [],
    "daily_prices": ["stock_prices"],
    "trading_calendar": ["daily_prices"],
    "securities": ["daily_prices"],
    "daily_positions": ["live_trades", "trading_calendar"],
    "filled_prices": ["live_trades", "trading_calendar", "daily_prices"],
    "fx_asof_daily": ["trading_calendar", "fx_rates"],
    "marked_positions": ["daily_positions", "filled_prices", "fx_rates"],
    "pnl_fact": ["marked_positions"],
    "price_history": ["daily_prices", "fx_rates"],
    "book_pnl": ["pnl_fact", "books_dimension"],
    "position_exposure": ["pnl_fact", "securities"],
    "cash_balance": ["pnl_fact"],
    "feed_completeness": ["daily_prices"],
    "book_pnl_window": ["book_pnl"],
    "check_conflicting_replays": [],
    "check_version_sequence": ["trade_versions"],
    "check_currency_matches_book": ["live_trades", "books_dimension"],
    "check_trades_on_trading_days": ["live_trades", "trading_calendar"],
    "check_pending_trades": ["live_trades", "trading_calendar"],
    "check_price_jumps": ["filled_prices"],
    "check_exposure_shares": ["position_exposure"],
    "reconcile_finance_treasury": ["book_pnl", "cash_balance"],
    "reconcile_treasury_trades": ["live_trades", "trading_calendar", "cash_balance"],
    "price_restatements": ["stock_prices"],
    "restatement_depth": ["price_restatements"],
    "check_late_restatements": ["price_restatements"],
    "loaded_files": [],
    "recent_runs": [],
    "load_file_results": [],
    "list_trade_files": [],
    "check_seed_books": [],
    "check_fx_declared": ["fx_rates"],
    "check_price_rows_declared": ["stock_prices"],
    "check_feed_completeness_latest": ["feed_completeness"],
    "fx_rate_gaps": ["fx_asof_daily"],
    "position_exposure_concentration": ["position_exposure"],
    "price_age_report": ["filled_prices", "daily_positions"],
    "trace_pnl_to_files": ["live_trades", "trade_versions", "trading_calendar"],
    "pnl_explain": ["marked_positions"],
    "realized_pnl": ["live_trades", "trading_calendar", "marked_positions"],
    "monthly_pnl_usd": ["pnl_fact", "books_dimension"],
}


def _text(name: str) -> str:
    return files(__package__).joinpath(f"{name}.sql").read_text().strip().rstrip(";")


def _order(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDS[name]:
        _order(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def model_sql(name: str) -> str:
    """The model's reference query with every model it reads inlined as a CTE."""
    chain = _order(name, [])
    if len(chain) == 1:
        return _text(name)
    ctes = ",\n".join(f"{n} AS (\n{_text(n)}\n)" for n in chain)
    return f"WITH {ctes}\nSELECT * FROM {name}"
