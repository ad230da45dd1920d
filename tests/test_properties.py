"""Properties: as-of forms agree with a brute-force search; order and replays change nothing."""

import datetime as dt
import random

from pyspark.sql import functions as F

from markbook.operators.incremental import table_diff, upsert
from markbook.operators.timeseries import asof_join, asof_lookup
from markbook.config import PipelineConfig
from markbook.plans import core, staging
from tests.fixtures import price_rows, raw_trades, trade

CFG = PipelineConfig(start_date=dt.date(2024, 12, 30))


def _random_series(seed):
    rnd = random.Random(seed)
    base = dt.date(2025, 1, 1)
    left = [(rnd.choice(["EUR", "GBP", "JPY", None]), base + dt.timedelta(days=rnd.randint(0, 40))) for _ in range(200)]
    right = {}
    for _ in range(60):
        key = (rnd.choice(["EUR", "GBP"]), base + dt.timedelta(days=rnd.randint(0, 40)))
        right[key] = rnd.choice([None, round(rnd.uniform(0.5, 1.5), 4)])
    return left, [(c, d, v) for (c, d), v in right.items()]


def _brute(left, right):
    out = []
    for c, d in left:
        best = max((r for r in right if r[0] == c and r[1] <= d), key=lambda r: r[1], default=None)
        out.append((c, d, best[1] if best else None, best[2] if best else None))
    return sorted(out, key=str)


def test_asof_join_and_lookup_match_brute_force(spark):
    for seed in range(3):
        left, right = _random_series(seed)
        ldf = spark.createDataFrame(left, "ccy string, day date")
        rdf = spark.createDataFrame(right, "ccy string, rate_date date, rate double")
        expected = _brute(left, right)
        joined = asof_join(ldf, rdf, "day", "rate_date", ["ccy"], ["rate_date", "rate"])
        looked = asof_lookup(ldf, rdf, "day", "rate_date", ["rate_date", "rate"], by=["ccy"])
        for df in (joined, looked):
            got = sorted((tuple(r) for r in df.select("ccy", "day", "rate_date", "rate").collect()), key=str)
            assert got == expected


def test_versions_ignore_row_order_and_exact_replays(spark):
    rows = [
        trade(f"T{i % 7}", 1 + i % 3, "NEW", i + 1, 10, "2025-01-02", _source_file=f"landing/trades_{i // 8}.csv", _source_row_number=i)
        for i in range(40)
    ]
    once = staging.trade_versions(raw_trades(spark, rows)).drop("times_loaded")
    shuffled = list(reversed(rows)) + rows[:10]
    again = staging.trade_versions(raw_trades(spark, shuffled).repartition(5)).drop("times_loaded")
    assert table_diff(once, again).count() == 0


def test_upsert_is_idempotent(spark):
    stored = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    batch = spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string")
    first = upsert(stored, batch, ["k"])
    assert table_diff(upsert(first, batch, ["k"]), first).count() == 0
    assert first.filter(F.col("k") == 2).first().v == "B"


def test_hot_trade_and_hot_position_key(spark):
    days = [dt.date(2025, 1, 2) + dt.timedelta(days=i) for i in range(6)]
    hot = [
        trade("HOT", 1 + i % 4, "NEW", 1 + i % 5, 10, days[i % 6], _source_file=f"landing/trades_{i % 50}.csv", _source_row_number=i)
        for i in range(3000)
    ]
    others = [trade(f"C{i}", 1, "NEW", 2, 10, days[i % 6], book="B2", _source_row_number=i) for i in range(30)]
    raw = raw_trades(spark, hot + others).repartition(8)
    versions = staging.trade_versions(raw)
    got = {r.version: r.times_loaded for r in versions.filter(F.col("trade_id") == "HOT").collect()}
    assert got == {v: sum(1 for i in range(3000) if 1 + i % 4 == v) for v in range(1, 5)}
    earliest = min((r for r in hot if r["version"] == "4"), key=lambda r: (r["_source_file"], r["_source_row_number"]))
    live = core.live_trades(versions)
    assert live.filter(F.col("trade_id") == "HOT").first().quantity == int(earliest["quantity"])
    closes_ = price_rows(spark, [("ZZZ", d, "post-market_close", 1.0) for d in days])
    cal = core.trading_calendar(core.daily_prices(staging.stock_prices(closes_, CFG)), CFG)
    held = {r.position_date: r.shares_held for r in core.daily_positions(live, cal).filter(F.col("book") == "B2").collect()}
    expected, running = {}, 0
    for d in days:
        running += 2 * sum(1 for i in range(30) if days[i % 6] == d)
        expected[d] = running
    assert held == expected


def test_asof_join_by_periods_splits_a_long_series(spark):
    """One key holds most rows; its periods are joined apart and still see what came before them."""
    rng = random.Random(8)
    start = dt.date(2024, 1, 1)
    right = {(rng.choice("AAAAB"), start + dt.timedelta(days=rng.randrange(900))): rng.choice([None, 1, 2, 3]) for _ in range(120)}
    left = [(i, rng.choice(["A", "A", "A", "A", "B", None]), rng.choice([start + dt.timedelta(days=rng.randrange(-30, 930)), None] if i % 50 == 0 else [start + dt.timedelta(days=rng.randrange(-30, 930))])) for i in range(2000)]
    ldf = spark.createDataFrame(left, "id int, k string, day date")
    rdf = spark.createDataFrame([(k, d, v) for (k, d), v in right.items()], "k string, at date, v int")
    joined = asof_join(ldf, rdf, "day", "at", ["k"], ["at", "v"], bucket=lambda day: F.trunc(day, "month"))
    got = {r.id: (r.at, r.v) for r in joined.collect()}
    assert len(got) == len(left)
    for i, k, day in left:
        known = [d for key, d in right if key == k and day is not None and d <= day]
        assert got[i] == ((max(known), right[k, max(known)]) if known else (None, None))
