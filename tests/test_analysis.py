"""Revisions and value at risk on small hand-made inputs."""

import datetime as dt
import os
from decimal import Decimal

from markbook.config import PipelineConfig
from markbook.plans import analysis, core, jobs, staging
from markbook.plans.build import Build
from markbook.sources.tables import write_table
from tests.fixtures import D, closes, fx_rows, raw_trades, trade

UTC = dt.timezone.utc


def test_revisions_keep_changed_and_one_sided_days(spark):
    schema = "book string, currency string, position_date date, market_value decimal(38,2), cumulative_cash decimal(38,2), pnl decimal(38,2)"
    a, b, c, late = D(2025, 1, 2), D(2025, 1, 3), D(2025, 1, 6), D(2025, 1, 7)

    def report(rows):
        return spark.createDataFrame([(book, "USD", day, *(None if v is None else Decimal(v) for v in values)) for book, day, *values in rows], schema)

    old = report([("B1", a, 1, 2, 3), ("B1", b, 1, 2, 3), (None, a, None, 2, None), ("B1", late, 1, 1, 1)])
    new = report([("B1", a, 1, 2, 3), ("B1", b, 1, 2, 5), (None, a, None, 2, None), ("B1", c, None, 4, None), ("B1", late, 9, 9, 9)])
    got = {r.position_date: r for r in analysis.book_pnl_revisions(old, new, late).collect()}
    assert set(got) == {b, c}
    assert (got[b].reported_pnl, got[b].current_pnl, got[b].pnl_change) == (3, 5, 2)
    assert (got[c].reported_cumulative_cash, got[c].current_cumulative_cash, got[c].pnl_change) == (None, 4, 0)


def test_nothing_is_revised_after_the_last_load(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    assert jobs.book_pnl_revisions(spark, root, known_at=dt.datetime(2100, 1, 1, tzinfo=UTC)).isEmpty()
    assert not jobs.book_pnl_revisions(spark, root).isEmpty()


def test_revisions_do_not_store_the_daily_fact(spark, data_root, monkeypatch):
    stored, store = [], Build.store
    monkeypatch.setattr(Build, "store", lambda self, df, name: stored.append(name) or store(self, df, name))
    jobs.book_pnl_revisions(spark, os.path.join(data_root, "sf0.001"))
    assert "live_trades" in stored and "pnl_fact" not in stored


def test_value_at_risk_allows_one_scenario_in_a_hundred(spark):
    days = [D(2025, 1, 1) + dt.timedelta(days=i) for i in range(201)]
    # AAA falls by 50, 40 and 30 percent once each, and rises back the day after; BBB has no price at all.
    falls = {50: 50, 100: 60, 150: 70}
    prices = [("AAA", d, Decimal(falls.get(i, 100))) for i, d in enumerate(days)] + [("BBB", d, None) for d in days]
    filled = spark.createDataFrame(prices, "instrument string, calendar_date date, close_price_usd decimal(38,6)")
    held = [("B1", "USD", "AAA", days[-1], 10, 1000), ("B1", "USD", "BBB", days[-1], 1, 5), ("B1", "USD", "AAA", days[-1], 0, 0), ("B2", "USD", "AAA", days[-1], 1, None), ("B3", "USD", "AAA", days[0], 1, 100)]
    marked = spark.createDataFrame([(*r[:4], Decimal(r[4]), None if r[5] is None else Decimal(r[5])) for r in held], "book string, currency string, instrument string, position_date date, shares_held decimal(38,0), market_value decimal(38,16)")
    (row,) = analysis.book_value_at_risk(marked, filled, days[-1]).collect()
    assert (row.book, row.market_value, row.scenarios) == ("B1", 1005, 200)
    # Two of 200 scenarios may be worse.
    assert abs(row.value_at_risk - 300) < 1e-9 and abs(row.worst_loss - 500) < 1e-9
    (row,) = analysis.book_value_at_risk(marked, filled.filter(filled.calendar_date == days[0]), days[-1]).collect()
    assert (row.scenarios, row.value_at_risk, row.worst_loss) == (0, None, None)


def test_realized_and_open_profit_add_up_to_the_pnl_of_each_position(spark, data_root, monkeypatch):
    root = os.path.join(data_root, "sf0.001")
    whole = sorted(map(str, jobs.realized_pnl(spark, root).collect()))
    # Positions are then paired in many short ranges of shares.
    monkeypatch.setattr(analysis, "SHARES_TOGETHER", 300)
    profits = jobs.realized_pnl(spark, root).collect()
    assert sorted(map(str, profits)) == whole
    key = ("book", "trader", "instrument", "currency")
    total, unknown = {}, set()
    for row in profits:
        position = tuple(row[c] for c in key)
        amount = row.realized_pnl if row.unrealized_pnl is None else row.unrealized_pnl
        if amount is None:
            unknown.add(position)
        total[position] = total.get(position, 0) + (amount or 0)
    newest = {}
    for row in jobs.marked_positions(spark, root).select(*key, "position_date", "pnl").collect():
        position = tuple(row[c] for c in key)
        newest[position] = max(newest.get(position, (row.position_date, row.pnl)), (row.position_date, row.pnl), key=lambda r: r[0])
    known = set(total) - unknown
    assert known and all(total[p] == newest[p][1] for p in known if newest[p][1] is not None)


def positions(spark):
    """Three positions, one of which starts after the last price; every value is made up for the test."""
    days, cfg = [D(2025, 1, 30), D(2025, 1, 31), D(2025, 2, 3)], PipelineConfig(start_date=D(2025, 1, 6))
    trades = [
        trade("T1", 1, "NEW", 5, 9, days[0]), trade("T2", 1, "NEW", 2, 11, days[2], side="SELL"),
        trade("T3", 1, "NEW", 4, 9, days[1], trader="T2"), trade("T4", 1, "NEW", 4, 9, D(2025, 2, 4), trader="T3"),
    ]
    live = core.live_trades(staging.trade_versions(raw_trades(spark, trades)))
    daily = core.daily_prices(staging.stock_prices(closes(spark, [("AAA", d, 10.0 + i) for i, d in enumerate(days)]), cfg))
    calendar = core.trading_calendar(daily, cfg)
    fx = core.fx_asof_daily(calendar, staging.fx_rates(fx_rows(spark, [("EUR", days[0], 0.9)]), cfg), cfg)
    return live, calendar, core.filled_prices(live, calendar, daily, cfg), fx, days[-1]


def test_positions_of_one_day_are_those_marked_on_it(spark):
    live, calendar, filled, fx, newest = positions(spark)
    marked = core.marked_trades(live, calendar, filled, fx)
    rows = sorted(core.marked_on(core.position_steps(live, calendar), filled, fx, newest).collect())
    assert rows == sorted(marked.filter(marked.position_date == newest).collect())
    assert [(row.trader, row.shares_held) for row in rows] == [("T1", 3), ("T2", 4)]
    assert core.marked_on(core.position_steps(live, calendar), filled, fx, None).collect() == []


def test_numbered_shares_are_stored_once(spark, tmp_path):
    live, calendar, filled, fx, _ = positions(spark)
    stored = []

    def store(rows, name):
        stored.append(name)
        return write_table(rows, f"{tmp_path}/{name}")

    trades, marked = analysis.counted_trades(live, calendar), core.marked_trades(live, calendar, filled, fx)
    kept = sorted(map(str, analysis.realized_pnl(trades, marked, store).collect()))
    assert stored == ["numbered_shares"] and len(kept) == 3
    assert kept == sorted(map(str, analysis.realized_pnl(trades, marked).collect()))
