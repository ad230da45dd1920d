"""Missed nights on lasting tables, taken back and run again, and the book list from its file."""

import datetime as dt
from dataclasses import replace

from markbook.config import PipelineConfig
from markbook.operators.incremental import table_diff
from markbook.plans import core, jobs, nightly, staging
from markbook.sources.store import TableStore
from tests.fixtures import D, closes, fx_rows

CFG = PipelineConfig(start_date=D(2025, 1, 1), lookback_days=3)


def market(spark, upto=20):
    days = [D(2025, 1, d) for d in range(2, upto) if D(2025, 1, d).weekday() < 5]
    source = [(t, d, float(d.day)) for t in ("AAA", "BBB") for d in days if (t, d.day) != ("BBB", 9)]
    rates = [(q, d, 1 + d.day / 100) for q in CFG.report_currencies for d in days]
    return staging.stock_prices(closes(spark, source), CFG), staging.fx_rates(fx_rows(spark, rates), CFG)


def adopted(spark):
    """Stored up to 9 January: one close is wrong, and BBB has one that the vendor has taken back."""
    rows = [("AAA", D(2025, 1, d), float(d) + (d == 8)) for d in (2, 3, 6, 7, 8, 9)] + [("BBB", D(2025, 1, d), float(d)) for d in (2, 3, 6, 7, 8, 9)]
    return core.daily_prices(staging.stock_prices(closes(spark, rows), CFG))


def log_rows(log):
    return [tuple(row) for row in log.collect()]


def test_each_missed_night_runs_once_and_logs_its_changes(spark, tmp_path):
    prices, fx = market(spark, upto=15)
    store = TableStore(spark, str(tmp_path / "store"))
    got = log_rows(nightly.catch_up(store, adopted(spark), prices, fx, CFG))
    assert got == [
        (D(2025, 1, 10), "daily_prices", 2, 1, 0, 14), (D(2025, 1, 10), "price_history", 2, 1, 0, 14),
        (D(2025, 1, 13), "daily_prices", 2, 0, 0, 16), (D(2025, 1, 13), "price_history", 2, 0, 0, 16),
        (D(2025, 1, 14), "daily_prices", 2, 0, 0, 18), (D(2025, 1, 14), "price_history", 2, 0, 0, 18),
    ]
    assert store.commit_record(2)["note"]["restated"] != []
    # Later runs find the tables as the last one left them.
    later = TableStore(spark, str(tmp_path / "store"))
    assert log_rows(nightly.catch_up(later, adopted(spark), prices, fx, CFG)) == []
    more, fx = market(spark, upto=16)
    assert [row[:3] for row in log_rows(nightly.catch_up(later, adopted(spark), more, fx, CFG))] == [(D(2025, 1, 15), "daily_prices", 2), (D(2025, 1, 15), "price_history", 2)]
    assert [row["rows_changed"] + row["rows_added"] + row["rows_deleted"] for row in nightly.run_night(later, D(2025, 1, 15), more, fx, CFG)] == [0, 0]


def test_a_deleted_close_leaves_the_history(spark, tmp_path):
    prices, fx = market(spark, upto=11)
    volume_only = prices.where("NOT (ticker = 'AAA' AND trade_date = '2025-01-09' AND variable = 'post-market_close')")
    [daily, history] = log_rows(nightly.catch_up(TableStore(spark, str(tmp_path / "store")), adopted(spark), volume_only, fx, CFG))
    assert daily[2:] == (2, 2, 0, 14) and history[2:] == (2, 1, 1, 13)


def test_nights_can_be_taken_back_and_run_again(spark, tmp_path):
    prices, fx = market(spark, upto=15)
    store = TableStore(spark, str(tmp_path / "store"))
    first = log_rows(nightly.catch_up(store, adopted(spark), prices, fx, CFG))
    after = store.read("price_history").collect()
    for _ in range(2):
        nightly.undo_nights(store)
        assert table_diff(store.read("price_history"), core.price_history(adopted(spark), fx, CFG)).count() == 0
        assert table_diff(store.read("daily_prices"), adopted(spark)).count() == 0
    assert log_rows(nightly.catch_up(store, adopted(spark), prices, fx, CFG)) == first
    assert sorted(store.read("price_history").collect()) == sorted(after)


def test_an_empty_store_runs_only_the_newest_night(spark, tmp_path):
    prices, fx = market(spark, upto=8)
    got = log_rows(nightly.catch_up(TableStore(spark, str(tmp_path / "store")), adopted(spark).limit(0), prices, fx, replace(CFG)))
    assert got == [(D(2025, 1, 7), "daily_prices", 8, 0, 0, 8), (D(2025, 1, 7), "price_history", 8, 0, 0, 8)]


def test_book_list_from_a_csv_file(spark, tmp_path):
    seed, store = tmp_path / "books.csv", str(tmp_path / "store")
    seed.write_bytes('book,desk_name,base_currency\n007,"Rates, ""fast""\nand slow",EUR\n" 1E5 ",,USD\ntrue,""," GBP"\n'.encode())
    assert jobs.replace_book_seed(spark, str(seed), store).count() == 0
    seed.write_bytes('book,desk_name,base_currency\n007,"Rates, ""fast""\r\nand slow",EUR\n" 1E5 ",,USD\ntrue,"",GBP\nКнига é,x ,GBP\n'.encode())
    want = [(" 1E5 ", None, "USD"), ("007", 'Rates, "fast"\r\nand slow', "EUR"), ("true", None, "GBP"), ("Книга é", "x ", "GBP")]
    assert sorted(tuple(r) for r in jobs.replace_book_seed(spark, str(seed), store).collect()) == want
    seed.write_text("book,desk_name,base_currency\n007,a,EUR\n007,b,EUR\n")
    assert jobs.replace_book_seed(spark, str(seed), store).count() == 0
    assert sorted(tuple(r) for r in TableStore(spark, store).read("books").collect()) == want
