"""Every core model equals its DuckDB reference query on the shared tables."""

import os

import pytest

from markbook.plans.build import Build
from markbook.plans.sql import model_sql
from tests.oracle import assert_same, duck

MODELS = {
    "trade_versions": "trade_versions",
    "live_trades": "live_trades",
    "stock_prices": "stock_prices",
    "fx_rates": "fx_rates",
    "books_dimension": "books",
    "daily_prices": "daily_prices",
    "trading_calendar": "calendar",
    "securities": "securities",
    "daily_positions": "daily_positions",
    "filled_prices": "filled_prices",
    "fx_asof_daily": "fx_daily",
    "marked_positions": "marked_positions",
    "pnl_fact": "pnl_fact",
    "price_history": "price_history",
    "book_pnl": "book_pnl",
    "position_exposure": "position_exposure",
    "cash_balance": "cash_balance",
    "feed_completeness": "feed_completeness",
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    root = os.path.join(data_root, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"{root} missing")
    return Build(spark, root), duck(root)


@pytest.mark.parametrize("name", list(MODELS))
def test_model_matches_reference_sql(case, name):
    build, con = case
    assert_same(getattr(build, MODELS[name]), con, model_sql(name))
