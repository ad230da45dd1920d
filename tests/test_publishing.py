"""The publish gate: a clean build publishes its reports, one defect blocks them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from markbook.config import PipelineConfig
from markbook.plans.build import Build
from markbook.plans.daily import SHARED, daily_build, publish_if_clean
from markbook.sources.store import TableStore
from markbook.sources.tables import LOAD_RUNS
from tests.fixtures import HEADER, D, books, daily_store, fx_rows, lines, price_rows, raw_trades, trade

CFG = PipelineConfig(start_date=D(2025, 1, 6))
NOW = dt.datetime(2025, 1, 7, 20, 0)
VARIABLES = ["pre-market_open", "all-day_high", "all-day_low", "post-market_close"]


def build(spark, folder, currency="USD", loaded=dt.datetime(2025, 1, 7, 18, 0, tzinfo=dt.timezone.utc)):
    """Two priced days and one trade; every value is made up for the test."""
    days = [D(2025, 1, 6), D(2025, 1, 7)]
    prices = [("AAA", d, f"{v}{kind}", 10.0) for d in days for v in VARIABLES for kind in ("", "_adjusted")]
    run = ("00000000-0000-4000-8000-000000000001", loaded, loaded, "SUCCEEDED", 1, 1, 1, 1, None, None)
    tables = {
        "raw_trades": raw_trades(spark, [trade("T1", 1, "NEW", 5, 9, days[0], currency=currency)]),
        "price_series": price_rows(spark, prices + [("AAA", d, "nasdaq_volume", 100.0) for d in days]),
        "fx_series": fx_rows(spark, [(c, d, 0.9) for c in CFG.report_currencies for d in days]),
        "books": books(spark),
        "load_runs": spark.createDataFrame([run], LOAD_RUNS),
        "daily_price_store": daily_store(spark, []),
        "trade_file_lines": lines(spark, {"trades_new.csv": [HEADER, "T2,1,NEW,B1,T1,AAA,BUY,3,9,USD,2025-01-07,2025-01-07T10:00:00Z"]}),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return Build(spark, str(folder), CFG, materialize=SHARED)


def test_a_clean_build_publishes_what_was_audited(spark, tmp_path):
    clean = build(spark, tmp_path)
    finance, audit, published = publish_if_clean(clean, NOW)
    assert audit.where("status = 'fail'").collect() == []
    assert published and finance.count() == 2
    store = TableStore(spark, f"{clean.folder}/reports")
    for name in ("book_pnl", "position_exposure", "cash_balance"):
        assert store.change().tables[f"published_{name}"] == store.change().tables[name]
        assert sorted(store.read(f"published_{name}").collect()) == sorted(getattr(clean, name).collect()) != []


def test_a_stop_between_reports_leaves_the_published_ones(spark, tmp_path):
    clean = build(spark, tmp_path)
    store = TableStore(spark, str(tmp_path / "store"))
    publish_if_clean(clean, NOW, store)
    before = {name: table for name, table in store.change().tables.items() if name.startswith("published_")}
    again = Build(spark, str(tmp_path), CFG, materialize=SHARED)
    again.position_exposure = clean.book_pnl.select(F.raise_error(F.lit("disk full")).alias("position_date"))
    with pytest.raises(Exception, match="disk full"):
        publish_if_clean(again, NOW, store)
    assert before == {name: table for name, table in store.change().tables.items() if name.startswith("published_")} and len(before) == 3


def test_a_defect_blocks_publication(spark, tmp_path):
    finance, audit, published = publish_if_clean(build(spark, tmp_path, currency="EUR"), NOW)
    assert [r.check_name for r in audit.where("status = 'fail'").collect()] == ["currency_matches_book"]
    assert not published and finance.count() == 0


def test_the_nightly_load_makes_old_loads_fresh_again(spark, tmp_path):
    build(spark, tmp_path, loaded=dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc))
    steps = {r.step: (r.status, r.detail) for r in daily_build(spark, str(tmp_path), CFG, NOW).collect()}
    assert steps["load"] == ("SUCCEEDED", "1 files, 1 rows")
    assert steps["publish"][0] == "published", steps
