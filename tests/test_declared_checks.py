"""Declared checks: clean tables pass, and each rule finds the one defect planted for it."""

import pytest

from markbook.plans import checks

VERSION = "trade_id string, version int, status string, side string, book string, trader string, instrument string, quantity int, price int, currency string, trade_date string, booked_at_utc string"
POSITION = "book string, trader string, instrument string, currency string, position_date string, shares_held int, action string"
FACT = "book string, trader string, instrument string, position_date string, price_age_days int"


def table(spark, schema, clean, key, defects=()):
    """The clean row, and for each defect a row with that change and a key of its own."""
    names = [column.split()[0] for column in schema.split(", ")]
    row = dict(zip(names, clean))
    rows = [row, *({**row, key: f"key {i}", **defect} for i, defect in enumerate(defects))]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema)


def nulls(names, prefix="not_null_"):
    return {prefix + name: {name: None} for name in names}


# Per check: its tables as (schema, clean row, key column, {rule: defect}).
CASES = {
    checks.trade_versions_declared: [
        (VERSION, ("T1", 1, "NEW", "BUY", "B1", "Ann", "AAA", 5, 2, "USD", "2025-01-02", "2025-01-02 10:00"), "trade_id", {
            "unique_trade_id_version": {"trade_id": "T1"},
            **nulls(["trade_id", "version", "status", "book", "trader", "instrument", "quantity", "price", "currency", "trade_date", "booked_at_utc"]),
            "version_at_least_1": {"version": 0},
            "quantity_positive": {"quantity": 0},
            "price_positive": {"price": -2},
            "accepted_status": {"status": "OPEN"},
            "accepted_side": {"side": "HOLD"},
        }),
    ],
    checks.live_trades_declared: [
        ("trade_id string, book string, trader string, instrument string", ("T1", "B1", "Ann", "AAA"), "trade_id", {
            "unique_trade_id": {"trade_id": "T1"},
            **nulls(["trade_id", "book", "trader", "instrument"]),
            "relationship_book": {"book": "B9"},
            "relationship_instrument": {"instrument": "ZZZ"},
        }),
        ("book string", ("B1",), "book", {}),
        ("ticker string", ("AAA",), "ticker", {}),
    ],
    checks.calendar_declared: [
        ("ticker string, trade_date string", ("AAA", "2025-01-02"), "ticker", {"unique_daily_prices": {"ticker": "AAA"}}),
        ("date_day string, is_weekend boolean, is_trading_day boolean, tickers_priced int", ("2025-01-02", False, True, 1500), "date_day", {
            "unique_date_day": {"date_day": "2025-01-02"},
            "not_null_date_day": {"date_day": None},
            "no_weekend_trading_day": {"is_weekend": True},
            "tickers_priced_plausible": {"tickers_priced": 5},
        }),
        ("ticker string", ("AAA",), "ticker", {"unique_security": {"ticker": "AAA"}, "not_null_security": {"ticker": None}}),
        ("book string", ("B1",), "book", {"unique_book_dimension": {"book": "B1"}, "not_null_book_dimension": {"book": None}}),
    ],
    checks.positions_declared: [
        (POSITION, ("B1", "Ann", "AAA", "USD", "2025-01-02", 5, "BUY"), "instrument", {
            "unique_position_day": {"instrument": "AAA"},
            "not_null_shares_held": {"shares_held": None},
            "accepted_action": {"action": "WAIT"},
            "shares_held_non_negative": {"shares_held": -1},
        }),
        ("instrument string, calendar_date string", ("AAA", "2025-01-02"), "instrument", {"unique_instrument_day": {"instrument": "AAA"}}),
    ],
    checks.pnl_fact_declared: [
        ("instrument string, close_price_usd int, usd_fx_rate int", ("AAA", 5, 1), "instrument", nulls(["close_price_usd", "usd_fx_rate"])),
        (FACT, ("B1", "Ann", "AAA", "2025-01-02", 5), "instrument", {
            "unique_fact_key": {"instrument": "AAA"},
            **nulls(["book", "trader", "instrument", "position_date"], "not_null_fact_"),
            "price_age_at_most_5": {"price_age_days": 6},
        }),
    ],
    checks.price_history_declared: [
        ("ticker string, trade_date string, close_price_eur int, close_price_gbp int", ("AAA", "2025-01-02", 5, 4), "ticker", {
            "unique_ticker_trade_date": {"ticker": "AAA"},
            **nulls(["ticker", "trade_date", "close_price_eur", "close_price_gbp"]),
        }),
    ],
    checks.reports_declared: [
        ("book string, position_date string, market_value int, pnl int", ("B1", "2025-01-02", 5, 1), "book", {
            "unique_finance_key": {"book": "B1"},
            **nulls(["market_value", "pnl"], "not_null_finance_"),
        }),
        ("book string, trader string, instrument string, position_date string, share_of_book double", ("B1", "Ann", "AAA", "2025-01-02", 1.0), "instrument", {
            "unique_risk_key": {"instrument": "AAA"},
            "not_null_share_of_book": {"share_of_book": None},
            "share_of_book_in_range": {"share_of_book": 1.5},
        }),
        ("currency string, position_date string, cash_balance int", ("USD", "2025-01-02", 5), "currency", {
            "unique_treasury_key": {"currency": "USD"},
            "not_null_cash_balance": {"cash_balance": None},
        }),
    ],
}


@pytest.mark.parametrize("check", CASES, ids=lambda check: check.__name__)
def test_each_rule_finds_its_defect(spark, check):
    clean = check(*(table(spark, schema, row, key) for schema, row, key, _ in CASES[check])).collect()
    assert {(r.failures, r.status) for r in clean} == {(0, "pass")}
    bad = check(*(table(spark, schema, row, key, defects.values()) for schema, row, key, defects in CASES[check])).collect()
    assert {r.check_name: r.failures for r in bad} == {rule: 1 for *_, defects in CASES[check] for rule in defects}
    assert all(r.status == ("fail" if r.severity == "block" else "warn") for r in bad)
