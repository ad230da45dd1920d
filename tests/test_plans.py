"""Plan shape: no Python in the hot path, no Cartesian products, one exchange for the pivot."""

import os
import re

import pytest

from markbook.plans import analysis
from markbook.plans.build import Build


@pytest.fixture(scope="module")
def build(spark, data_root):
    return Build(spark, os.path.join(data_root, "sf0.001"))


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("model", ["trade_versions", "daily_prices", "daily_positions", "filled_prices", "pnl_fact", "book_pnl", "position_exposure", "price_history"])
def test_no_python_and_no_cartesian(build, model):
    text = plan(getattr(build, model))
    assert "Python" not in text and "ArrowEval" not in text
    assert "CartesianProduct" not in text


def test_pivot_is_one_exchange(build):
    assert len(re.findall(r"Exchange hashpartitioning", plan(build.daily_prices))) == 1


def test_live_trades_are_shuffled_once(build):
    assert len(re.findall(r"Exchange hashpartitioning", plan(build.live_trades))) == 1


def test_price_history_joins_rates_back_by_broadcast(build):
    text = plan(build.price_history)
    assert "BroadcastHashJoin" in text


def test_positions_grid_uses_broadcast_calendar(build):
    text = plan(build.daily_positions)
    assert "BroadcastNestedLoopJoin" in text and "BroadcastExchange" in text


def test_explaining_pnl_shuffles_no_daily_rows_by_position(build):
    explained = plan(analysis.pnl_explain(build.live_trades, build.calendar, build.filled_prices, build.fx_daily))
    by_position = r"Exchange hashpartitioning\(book#\d+, trader"
    assert len(re.findall(by_position, explained)) == len(re.findall(by_position, plan(build.marked_positions)))


def test_lookback_filter_reaches_the_scan(spark, data_root):
    import datetime as dt

    from pyspark.sql import functions as F

    prices = Build(spark, os.path.join(data_root, "sf0.001")).tables.price_series
    text = plan(prices.filter(F.col("date") >= F.lit(dt.date(2024, 12, 1))))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2024-12-01)]" in text
