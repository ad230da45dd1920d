"""Checks, restatements and loader views equal their DuckDB reference queries."""

import os

import pytest

from markbook.plans import jobs
from markbook.plans.sql import model_sql
from tests.oracle import assert_same, duck

JOBS = [
    "book_pnl_window",
    "check_conflicting_replays",
    "check_version_sequence",
    "check_currency_matches_book",
    "check_trades_on_trading_days",
    "check_pending_trades",
    "check_price_jumps",
    "check_exposure_shares",
    "reconcile_finance_treasury",
    "reconcile_treasury_trades",
    "price_restatements",
    "restatement_depth",
    "check_late_restatements",
    "loaded_files",
    "recent_runs",
    "load_file_results",
    "list_trade_files",
    "check_seed_books",
    "check_fx_declared",
    "check_price_rows_declared",
    "check_feed_completeness_latest",
    "fx_rate_gaps",
    "position_exposure_concentration",
    "price_age_report",
    "trace_pnl_to_files",
    "pnl_explain",
    "realized_pnl",
    "monthly_pnl_usd",
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path, duck(path)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, root, name):
    path, con = root
    assert_same(getattr(jobs, name)(spark, path), con, model_sql(name))
