"""Each check on a clean input and on a planted defect."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from markbook.operators import quality
from markbook.plans import checks, core, staging
from tests.fixtures import D, LOADED, books, closes, raw_trades, trade


def statuses(df):
    return {r.check_name: (r.failures, r.status) for r in df.collect()}


def test_seed_books_rules(spark):
    clean = statuses(checks.seed_books(books(spark)))
    assert all(s == "pass" for _, s in clean.values())
    bad = statuses(checks.seed_books(books(spark, [("B1", "D", "USD"), ("B1", "D", "usd"), (None, "D", None)])))
    assert bad["unique_book"] == (1, "fail")
    assert bad["not_null_book"] == (1, "fail") and bad["not_null_base_currency"] == (1, "fail")
    assert bad["accepted_base_currency"] == (1, "fail")


def test_warn_rules_never_fail(spark):
    df = spark.createDataFrame([(1,), (None,)], "x int")
    out = statuses(quality.summarize([quality.row_rules(df, [quality.not_null("x", severity=quality.WARN)])]))
    assert out["not_null_x"] == (1, "warn")


def test_expression_rule_ignores_null(spark):
    df = spark.createDataFrame([(1,), (None,), (-1,)], "x int")
    out = statuses(quality.summarize([quality.row_rules(df, [quality.expression_is_true(df.x > 0, "positive")])]))
    assert out["positive"] == (1, "fail")


def test_conflicting_replays_compare_raw_text(spark):
    a = trade("T1", "1", "NEW", 10, 5, "2025-01-02", _source_file="landing/a.csv")
    same = dict(a, _source_file="landing/b.csv")
    lower = dict(a, side="buy", _source_file="landing/c.csv")
    padded = dict(a, version="01", _source_file="landing/d.csv")
    clean = checks.conflicting_replays(raw_trades(spark, [a, same, padded])).collect()
    assert clean == []
    rows = checks.conflicting_replays(raw_trades(spark, [a, same, lower, padded])).collect()
    assert [(r.trade_id, r.version, r.distinct_contents, r.files) for r in rows] == [
        ("T1", "1", 2, ["landing/a.csv", "landing/b.csv", "landing/c.csv"])
    ]


def test_version_sequence(spark):
    raw = raw_trades(spark, [
        trade("OK", 1, "NEW", 1, 1, "2025-01-02"), trade("OK", 2, "AMEND", 1, 1, "2025-01-02"),
        trade("A", 1, "AMEND", 1, 1, "2025-01-02"),
        trade("C", 1, "NEW", 1, 1, "2025-01-02"), trade("C", 2, "CANCEL", 1, 1, "2025-01-02"), trade("C", 3, "AMEND", 1, 1, "2025-01-02"),
        trade("G", 1, "NEW", 1, 1, "2025-01-02"), trade("G", 3, "AMEND", 1, 1, "2025-01-02"),
    ])
    got = {(r.trade_id, r.version): r.previous_status for r in checks.version_sequence(staging.trade_versions(raw)).collect()}
    assert got == {("A", 1): None, ("C", 3): "CANCEL"}


def test_currency_matches_book(spark):
    raw = raw_trades(spark, [
        trade("T1", 1, "NEW", 1, 1, "2025-01-02", book="B1", currency="USD"),
        trade("T2", 1, "NEW", 1, 1, "2025-01-02", book="B2", currency="USD"),
        trade("T3", 1, "NEW", 1, 1, "2025-01-02", book="ZZ", currency="JPY"),
    ])
    live = core.live_trades(staging.trade_versions(raw))
    rows = checks.currency_matches_book(live, books(spark)).collect()
    assert [(r.trade_id, r.base_currency) for r in rows] == [("T2", "EUR")]


def _calendar(spark, cfg, days):
    return core.trading_calendar(core.daily_prices(staging.stock_prices(closes(spark, [("AAA", d, 1.0) for d in days]), cfg)), cfg)


def test_trades_on_trading_days_and_pending(spark):
    from markbook.config import PipelineConfig

    cfg = PipelineConfig(start_date=D(2025, 1, 2))
    cal = _calendar(spark, cfg, [D(2025, 1, 2), D(2025, 1, 6)])
    raw = raw_trades(spark, [
        trade("OK", 1, "NEW", 1, 1, "2025-01-02"),
        trade("SAT", 1, "NEW", 1, 1, "2025-01-04"),
        trade("OLD", 1, "NEW", 1, 1, "2024-12-31"),
        trade("LATE", 1, "NEW", 1, 1, "2025-01-07"),
    ])
    live = core.live_trades(staging.trade_versions(raw))
    last = D(2025, 1, 6)
    bad = {r.trade_id: r.day_name for r in checks.trades_on_trading_days(live, cal, last).collect()}
    assert bad == {"SAT": "Sat", "OLD": None}
    pending = [(r.trade_id, r.last_market_day) for r in checks.pending_trades(live, last).collect()]
    assert pending == [("LATE", last)]


def test_price_jumps(spark):
    filled = spark.createDataFrame(
        [("AAA", D(2025, 1, 2), Decimal("100")), ("AAA", D(2025, 1, 3), Decimal("55")), ("AAA", D(2025, 1, 6), Decimal("60")),
         ("ZER", D(2025, 1, 2), Decimal("0")), ("ZER", D(2025, 1, 3), Decimal("5")), ("NUL", D(2025, 1, 2), None), ("NUL", D(2025, 1, 3), Decimal("5"))],
        "instrument string, calendar_date date, close_price_usd decimal(38,6)",
    )
    got = {(r.instrument, r.calendar_date): r.relative_move for r in checks.price_jumps(filled).collect()}
    assert set(got) == {("AAA", D(2025, 1, 3)), ("ZER", D(2025, 1, 3))}
    assert abs(got[("AAA", D(2025, 1, 3))] + 0.45) < 1e-12 and got[("ZER", D(2025, 1, 3))] == -1.0


def test_exposure_shares(spark):
    exp = spark.createDataFrame(
        [("B1", D(2025, 1, 2), Decimal("0.5")), ("B1", D(2025, 1, 2), Decimal("0.5")),
         ("B2", D(2025, 1, 2), Decimal("0.6")), ("B2", D(2025, 1, 2), Decimal("0.3")), ("B3", D(2025, 1, 2), None)],
        "book string, position_date date, share_of_book decimal(38,4)",
    )
    assert [(r.book, r.total_share) for r in checks.exposure_shares(exp).collect()] == [("B2", Decimal("0.9000"))]


def test_reconcile_missing_side_counts_as_zero(spark):
    a = spark.createDataFrame([("USD", Decimal("10.00")), ("EUR", Decimal("5.00")), (None, Decimal("0.01"))], "currency string, x decimal(38,2)")
    b = spark.createDataFrame([("USD", Decimal("10.01")), ("GBP", Decimal("3.00")), (None, Decimal("0.01"))], "currency string, y decimal(38,2)")
    got = {r.currency: (r.x, r.y) for r in checks.reconcile(a, b, ["currency"], "x", "y", 0.02).collect()}
    assert got == {"EUR": (Decimal("5.00"), None), "GBP": (None, Decimal("3.00"))}


def test_freshness_limits_are_strict(spark):
    now = dt.datetime(2025, 1, 10, 12, 0, 0)
    prices = spark.createDataFrame([(D(2025, 1, 10) - dt.timedelta(days=100),)], "date date")
    runs = spark.createDataFrame(
        [("SUCCEEDED", dt.datetime(2025, 1, 9, 10, 0, tzinfo=dt.timezone.utc)), ("FAILED", dt.datetime(2025, 1, 10, 11, 0, tzinfo=dt.timezone.utc))],
        "status string, finished_at timestamp",
    )
    got = {r.source: (r.age_seconds, r.status) for r in checks.source_freshness(spark, prices, runs, now).collect()}
    assert got["price_series"] == (100 * 86400 + 12 * 3600, "warn")
    assert got["load_runs"] == (26 * 3600, "pass")
    empty = runs.filter("status = 'none'")
    got = {r.source: (r.age_seconds, r.status) for r in checks.source_freshness(spark, prices, empty, now).collect()}
    assert got["load_runs"] == (None, "error")


def test_loaded_at_is_an_instant(spark):
    raw = raw_trades(spark, [trade("T1", 1, "NEW", 1, 1, "2025-01-02")])
    assert raw.first()._loaded_at.replace(tzinfo=dt.timezone.utc) == LOADED or raw.first()._loaded_at == LOADED.replace(tzinfo=None)


def test_fx_rate_gaps_match_a_brute_force_walk(spark):
    days = [D(2025, 1, 1) + dt.timedelta(days=i) for i in range(20)]
    rates = {("EUR", days[0]), ("EUR", days[1]), ("EUR", days[7]), ("GBP", days[5]), ("GBP", days[6]), ("GBP", days[19])}
    rows = []
    for ccy in ("EUR", "GBP"):
        for d in days:
            known = [r for c, r in rates if c == ccy and r <= d]
            rows.append((d, ccy, max(known) if known else None))
    fx_daily = spark.createDataFrame(rows, "date_day date, currency string, rate_date date")
    expected = {}
    for d, ccy, rate in rows:
        if rate is None or d > rate:
            expected.setdefault((ccy, rate), []).append(d)
    want = {(c, r, min(v), max(v), len(v)) for (c, r), v in expected.items() if len(v) > 2}
    got = {tuple(r) for r in checks.fx_rate_gaps(fx_daily, 2).collect()}
    assert got == want
    assert ("GBP", None, days[0], days[4], 5) in got and ("EUR", days[1], days[2], days[6], 5) in got


def test_keys_with_a_day_repeat_as_often_as_plain_keys(spark):
    days = [None, None, "2025-01-31", "2025-01-31", "2025-01-31", "2025-02-28", "2025-02-28", "2025-03-31", "2024-01-31"]
    rows = spark.createDataFrame([("AAA", day) for day in days] + [(None, "2025-01-02")] * 2 + [("BBB", "2025-01-31")], "ticker string, day string").withColumn("day", F.to_date("day"))
    for table, failures in ((rows, 4), (rows.limit(0), 0)):
        for day in (None, "day"):
            assert quality.unique(table, ["ticker", "day"], "unique_day", day=day).first()["failures"] == failures
