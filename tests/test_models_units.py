"""Model behaviour on small hand-made inputs, one case per rule."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from markbook.config import PipelineConfig
from markbook.operators.incremental import table_diff
from markbook.plans import core, reports, staging
from tests.fixtures import D, LOADED, closes, fx_rows, price_rows, raw_trades, trade

CFG = PipelineConfig(start_date=D(2024, 12, 30))


def calendar_for(spark, days, cfg=CFG):
    rows = closes(spark, [("ZZZ", d, 1.0) for d in days])
    return core.trading_calendar(core.daily_prices(staging.stock_prices(rows, cfg)), cfg)


def positions(spark, trades, days):
    live = core.live_trades(staging.trade_versions(raw_trades(spark, trades)))
    return core.daily_positions(live, calendar_for(spark, days)).orderBy("position_date").collect()


def test_positions_buy_hold_sell(spark):
    days = [D(2024, 12, 31), D(2025, 1, 2), D(2025, 1, 3), D(2025, 1, 6)]
    rows = positions(spark, [trade("T1", 1, "NEW", 100, 100, "2025-01-02"), trade("T2", 1, "NEW", 40, 110, "2025-01-06", side="SELL")], days)
    assert [(r.position_date, r.action, r.shares_held) for r in rows] == [
        (D(2025, 1, 2), "BUY", 100), (D(2025, 1, 3), "HOLD", 100), (D(2025, 1, 6), "SELL", 60)
    ]
    assert rows[0].cash_flow == Decimal("-10000") and rows[2].cash_flow == Decimal("4400")


def test_positions_mixed_day(spark):
    days = [D(2025, 1, 2), D(2025, 1, 3)]
    rows = positions(spark, [
        trade("T1", 1, "NEW", 100, 100, "2025-01-02"),
        trade("T2", 1, "NEW", 50, 102, "2025-01-03"),
        trade("T3", 1, "NEW", 50, 104, "2025-01-03", side="SELL"),
    ], days)
    last = rows[-1]
    assert (last.action, last.traded_quantity, last.cash_flow, last.shares_held) == ("MIXED", 0, Decimal("100"), 100)


def test_trade_on_non_trading_day_sets_start_but_never_appears(spark):
    days = [D(2025, 1, 2), D(2025, 1, 6)]
    rows = positions(spark, [trade("T1", 1, "NEW", 10, 1, "2025-01-04")], days)
    assert [(r.position_date, r.action, r.shares_held) for r in rows] == [(D(2025, 1, 6), "HOLD", 0)]


def test_filled_prices_carry_forward(spark):
    cfg = PipelineConfig(start_date=D(2025, 1, 2))
    prices = closes(spark, [("AAA", D(2025, 1, 2), 100.0), ("AAA", D(2025, 1, 6), 103.0), ("BBB", D(2025, 1, 3), 50.0)])
    daily = core.daily_prices(staging.stock_prices(prices, cfg))
    cal = core.trading_calendar(daily, cfg)
    live = core.live_trades(staging.trade_versions(raw_trades(spark, [trade("T1", 1, "NEW", 1, 1, "2025-01-02")])))
    rows = {(r.instrument, r.calendar_date): r for r in core.filled_prices(live, cal, daily, cfg).collect()}
    third = rows[("AAA", D(2025, 1, 3))]
    assert (third.close_price_usd, third.price_age_days, third.has_own_price) == (Decimal("100.000000"), 1, False)
    assert not any(k[0] == "BBB" for k in rows)


def test_mark_to_market_converts_close_not_trade_price(spark):
    cfg = PipelineConfig(start_date=D(2025, 1, 2))
    prices = closes(spark, [("AAA", D(2025, 1, 2), 100.0), ("AAA", D(2025, 1, 3), 110.01)])
    daily = core.daily_prices(staging.stock_prices(prices, cfg))
    cal = core.trading_calendar(daily, cfg)
    fx = staging.fx_rates(fx_rows(spark, [("EUR", D(2025, 1, 2), 0.9), ("EUR", D(2025, 1, 6), 0.95), ("GBP", D(2025, 1, 2), 0.8)]), cfg)
    raw = raw_trades(spark, [
        trade("E1", 1, "NEW", 10, 90, "2025-01-02", book="B2", currency="EUR"),
        trade("U1", 1, "NEW", 1, 100, "2025-01-03", book="B1", currency="USD"),
    ])
    live = core.live_trades(staging.trade_versions(raw))
    marked = core.marked_positions(core.positions_with_cash(live, cal), core.filled_prices(live, cal, daily, cfg), core.fx_asof_daily(cal, fx, cfg))
    got = {(r.currency, r.position_date): r for r in marked.collect()}
    assert got[("EUR", D(2025, 1, 2))].pnl == 0
    eur = got[("EUR", D(2025, 1, 3))]
    assert eur.close_price == Decimal("99.009") and eur.pnl == Decimal("90.09")
    usd = got[("USD", D(2025, 1, 3))]
    assert usd.usd_fx_rate == 1 and usd.pnl == Decimal("10.01")


def test_daily_prices_pivot_ignores_adjusted_and_keeps_volume_only_days(spark):
    cfg = PipelineConfig(start_date=D(2025, 1, 2))
    rows = price_rows(spark, [
        ("AAA", D(2025, 1, 2), "post-market_close", 100.0),
        ("AAA", D(2025, 1, 2), "post-market_close_adjusted", 99.0),
        ("AAA", D(2025, 1, 2), "nasdaq_volume", 5000.0),
        ("AAA", D(2025, 1, 2), "nasdaq_volume", 5000.0),
        ("BBB", D(2025, 1, 2), "nasdaq_volume", 10.0),
        ("BBB", D(2025, 1, 2), "pre-market_vwap", 7.0),
    ])
    got = {r.ticker: (r.close_price, r.volume) for r in core.daily_prices(staging.stock_prices(rows, cfg)).collect()}
    assert got == {"AAA": (Decimal("100.000000"), 5000), "BBB": (None, 10)}


def test_trade_versions_first_arrival_and_count(spark):
    first = trade("T1", "1", "new", 10, 5, "2025-01-02", side="buy", currency="usd", instrument="aaa")
    again = dict(first, version="01", _source_file="landing/trades_b.csv", _loaded_at=LOADED + dt.timedelta(days=1))
    rows = staging.trade_versions(raw_trades(spark, [again, dict(first, _source_file="landing/trades_a.csv")])).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.status, r.side, r.currency, r.instrument, r.version, r.times_loaded) == ("NEW", "BUY", "USD", "AAA", 1, 2)
    assert r._source_file == "landing/trades_a.csv"


def test_latest_trade_versions_are_the_newest_of_all_versions_as_first_loaded(spark):
    later = LOADED + dt.timedelta(days=1)
    raw = raw_trades(spark, [
        trade("A", 2, "AMEND", 7, 10, "2025-01-03", _loaded_at=later),
        trade("A", "02", "AMEND", 5, 10, "2025-01-03"),
        trade("A", 1, "NEW", 9, 10, "2025-01-02"),
        trade("N", None, "NEW", 1, 10, "2025-01-02"),
        trade("N", -3, "NEW", 2, 10, "2025-01-02", _loaded_at=later),
        dict(trade("X", 1, "NEW", 3, 10, "2025-01-02"), trade_id=None),
    ])
    latest = staging.latest_trade_versions(raw)
    assert {r.trade_id: r.quantity for r in latest.collect()} == {"A": 5, "N": 2, None: 3}
    assert table_diff(core.current_trades(latest), core.live_trades(staging.trade_versions(raw))).isEmpty()


def test_trade_versions_tolerant_parsing(spark):
    rows = staging.trade_versions(raw_trades(spark, [
        dict(trade("T1", "1", "NEW", "1,250", "-3", "2025-01-02"), booked_at="2025-01-02T14:00:00+02:00"),
        dict(trade("T2", "1.5", "NEW", "1O0", "2.5", "2025-1-2"), booked_at="n/a"),
        dict(trade("T3", "1", "NEW", "7", "1", "2025-01-02"), booked_at="2025-01-02T09:30:00"),
    ])).orderBy("trade_id").collect()
    assert rows[0].quantity is None and rows[0].price == Decimal("-3") and rows[0].booked_at_utc == dt.datetime(2025, 1, 2, 12, 0)
    assert rows[1].version == 2 and rows[1].quantity is None and rows[1].trade_date is None and rows[1].booked_at_utc is None
    assert rows[2].booked_at_utc == dt.datetime(2025, 1, 2, 9, 30)


def test_live_trades_amend_cancel_sell(spark):
    raw = raw_trades(spark, [
        trade("A", 1, "NEW", 2000, 10, "2025-01-02"),
        trade("A", 2, "AMEND", 200, 10, "2025-01-03"),
        trade("C", 1, "NEW", 5, 10, "2025-01-02"),
        trade("C", 2, "CANCEL", 5, 10, "2025-01-02"),
        trade("S", 1, "NEW", 5, 20, "2025-01-02", side="SELL"),
        trade("N", 1, None, 5, 20, "2025-01-02"),
    ])
    got = {r.trade_id: r for r in core.live_trades(staging.trade_versions(raw)).collect()}
    assert set(got) == {"A", "S"}
    assert got["A"].cash_flow == Decimal("-2000") and got["A"].trade_date == D(2025, 1, 3) and got["A"].current_version == 2
    assert got["S"].signed_quantity == -5 and got["S"].cash_flow == Decimal("100")


def test_calendar_is_uncapped_and_flags(spark):
    cfg = PipelineConfig(start_date=D(1960, 1, 1))
    cal = calendar_for(spark, [D(2025, 1, 3)], cfg)
    assert cal.count() == (D(2025, 1, 3) - D(1960, 1, 1)).days + 1
    last = cal.filter(F.col("date_day") == D(2025, 1, 3)).first()
    assert (last.day_name, last.is_weekend, last.is_trading_day, last.calendar_month) == ("Fri", False, True, D(2025, 1, 1))


def test_book_pnl_lag_runs_across_currencies_of_a_book(spark):
    fact = spark.createDataFrame(
        [("B1", "USD", D(2025, 1, 2), Decimal("1.005"), Decimal("0"), Decimal("1.005")),
         ("B1", "EUR", D(2025, 1, 2), Decimal("2"), Decimal("0"), Decimal("2")),
         ("B1", "USD", D(2025, 1, 3), Decimal("5"), Decimal("0"), Decimal("5"))],
        "book string, currency string, position_date date, market_value decimal(38,6), cumulative_cash decimal(38,6), pnl decimal(38,6)",
    )
    books = spark.createDataFrame([("B1", "Desk", "USD")], "book string, desk_name string, base_currency string")
    got = {(r.currency, r.position_date): r for r in reports.book_pnl(fact, books).collect()}
    assert got[("EUR", D(2025, 1, 2))].daily_pnl is None
    assert got[("USD", D(2025, 1, 2))].daily_pnl == Decimal("-1.00") and got[("USD", D(2025, 1, 2))].pnl == Decimal("1.01")
    assert got[("USD", D(2025, 1, 3))].daily_pnl == Decimal("4.00")


def test_position_concentration_picks_the_largest_share(spark):
    exposure = spark.createDataFrame(
        [("B1", "T1", "AAA", "USD", D(2025, 1, 2), Decimal("0.2500")),
         ("B1", "T2", "BBB", "USD", D(2025, 1, 2), Decimal("0.7500")),
         ("B1", "T1", "CCC", "USD", D(2025, 1, 2), None),
         ("B1", "T1", "BBB", "USD", D(2025, 1, 3), Decimal("0.5000")),
         ("B1", "T1", "AAA", "USD", D(2025, 1, 3), Decimal("0.5000")),
         (None, "T1", "AAA", "USD", D(2025, 1, 3), None)],
        "book string, trader string, instrument string, currency string, position_date date, share_of_book decimal(24,4)",
    )
    got = {(r.book, r.position_date): tuple(r)[2:] for r in reports.position_concentration(exposure).collect()}
    assert got[("B1", D(2025, 1, 2))] == (3, "BBB", "T2", "USD", Decimal("0.7500"))
    assert got[("B1", D(2025, 1, 3))] == (2, "AAA", "T1", "USD", Decimal("0.5000"))
    assert got[(None, D(2025, 1, 3))] == (1, None, None, None, None)


def test_positions_are_repeated_for_each_day_after_the_running_sums(spark):
    # A trade on a weekend starts the position but adds nothing; a NULL trader never matches a trade.
    raw = raw_trades(spark, [
        trade("T1", 1, "NEW", 9, 5, "2025-01-04"), trade("T2", 1, "NEW", 10, 5, "2025-01-07"), trade("T3", 1, "NEW", 4, 5, "2025-01-09", side="SELL"),
        dict(trade("T4", 1, "NEW", 3, 5, "2025-01-08"), trader=None),
    ])
    daily = core.daily_prices(staging.stock_prices(closes(spark, [("AAA", D(2025, 1, d), 5.0) for d in (3, 6, 7, 8, 9)]), PipelineConfig()))
    days = core.positions_with_cash(core.live_trades(staging.trade_versions(raw)), core.trading_calendar(daily, PipelineConfig()))
    got = sorted((r.trader or "", r.position_date.day, r.action, int(r.shares_held), int(r.cumulative_cash)) for r in days.collect())
    assert got == [
        ("", 8, "HOLD", 0, 0), ("", 9, "HOLD", 0, 0),
        ("T1", 6, "HOLD", 0, 0), ("T1", 7, "BUY", 10, -50), ("T1", 8, "HOLD", 10, -50), ("T1", 9, "SELL", 6, -30),
    ]
    # The daily rows, many more than the trades, are neither sorted nor shuffled.
    plan = days._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("Join") < plan.index("Window")


def test_exposure_does_not_shuffle_the_fact_to_meet_its_book_totals(spark):
    fact = spark.range(1).selectExpr(
        "concat('B', id) book", "'T1' trader", "concat('A', id) instrument", "'USD' currency", "date_add(date'2025-01-02', int(id)) position_date", "cast(1 as decimal(38,0)) shares_held",
        "cast(5 as decimal(38,6)) market_value", "0 price_age_days",
    )
    securities = spark.range(1).selectExpr("concat('A', id) ticker", "'Equity' asset_class")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = reports.position_exposure(fact, securities)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
