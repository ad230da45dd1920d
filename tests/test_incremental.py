"""Upsert, look-back, restatements and build equality."""

from dataclasses import replace
from decimal import Decimal

from markbook.config import PipelineConfig
from markbook.operators.incremental import SchemaChanged, keyed_diff, require_same_schema, table_diff, upsert
from markbook.plans import core, incremental, restatements, staging
from markbook.sources.store import TableStore
from tests.fixtures import D, closes, fx_rows

import pytest

CFG = PipelineConfig(start_date=D(2025, 1, 1), lookback_days=3)


def prices(spark, rows):
    return staging.stock_prices(closes(spark, rows), CFG)


def rates(spark):
    return staging.fx_rates(fx_rows(spark, [(q, D(2025, 1, 2), 0.9) for q in CFG.report_currencies]), CFG)


def opened(spark, tmp_path, daily):
    """A change of a new store that holds ``daily`` and the history that follows from it."""
    change = TableStore(spark, str(tmp_path / "store")).change()
    incremental.adopt_prices(change, daily, rates(spark), CFG)
    change.commit()
    return change


def test_lookback_batch_window(spark, tmp_path):
    source = prices(spark, [("AAA", D(2025, 1, d), float(d)) for d in (6, 7, 10, 13)])
    change = opened(spark, tmp_path, core.daily_prices(prices(spark, [("AAA", D(2025, 1, d), 1.0) for d in (6, 7, 10)])))
    first = sorted(incremental.update_daily_prices(change, source, CFG).collect())
    got = {r.trade_date.day: r.close_price for r in first}
    assert got == {6: Decimal("1.000000"), 7: Decimal("7.000000"), 10: Decimal("10.000000"), 13: Decimal("13.000000")}
    assert sorted(incremental.update_daily_prices(change, source, CFG).collect()) == first


def test_incremental_equals_full_when_changes_are_inside_the_window(spark, tmp_path):
    days = [D(2025, 1, d) for d in range(2, 20)]
    source = prices(spark, [("AAA", d, float(d.day)) for d in days])
    old = prices(spark, [("AAA", d, float(d.day) + (1 if d.day > 14 else 0)) for d in days[:-2]])
    out = incremental.update_daily_prices(opened(spark, tmp_path, core.daily_prices(old)), source, CFG)
    assert table_diff(out, core.daily_prices(source)).count() == 0


def test_an_empty_store_is_built_in_full(spark, tmp_path):
    full = core.daily_prices(prices(spark, [("AAA", D(2025, 1, d), float(d)) for d in (6, 7)]))
    change = opened(spark, tmp_path, full.limit(0))
    incremental.update_prices(change, prices(spark, [("AAA", D(2025, 1, d), float(d)) for d in (6, 7)]), rates(spark), CFG)
    assert table_diff(change.read("daily_prices"), full).count() == 0
    assert change.rows("price_history") == change.read("price_history").count() == 2


def test_other_report_currencies_are_refused_until_a_full_refresh(spark, tmp_path):
    source = prices(spark, [("AAA", D(2025, 1, 6), 6.0), ("AAA", D(2025, 1, 7), 7.0)])
    change = opened(spark, tmp_path, core.daily_prices(source.where("trade_date < '2025-01-07'")))
    fewer = replace(CFG, report_currencies=CFG.report_currencies[:1])
    with pytest.raises(SchemaChanged):
        incremental.update_prices(change, source, rates(spark), fewer)
    assert change.tables == change.before and change.rows("daily_prices") == 1
    incremental.refresh_prices(change, source, rates(spark), fewer)
    change.commit()
    columns = change.read("price_history").columns
    assert "usd_eur_rate" in columns and "usd_gbp_rate" not in columns and change.rows("price_history") == 2
    incremental.update_prices(change, source, rates(spark), fewer)
    assert change.rows("price_history") == 2


def test_schema_change_is_refused(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([(1, 2)], "k int, v int")
    with pytest.raises(SchemaChanged):
        require_same_schema(a, b)


def test_upsert_updates_inserts_and_never_deletes(spark):
    stored = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    batch = spark.createDataFrame([(2, "B"), (3, "c"), (None, "N")], "k int, v string")
    assert sorted(upsert(stored, batch, ["k"]).collect(), key=str) == sorted(
        [(1, "a"), (2, "B"), (3, "c"), (None, "N")], key=str
    )


def test_keyed_diff_labels(spark):
    schema = "k int, m int"
    stored = spark.createDataFrame([(1, 1), (2, 2), (3, None), (5, 5)], schema)
    source = spark.createDataFrame([(1, 1), (2, 3), (4, 4), (6, None)], schema)
    got = {r.k: r.difference for r in keyed_diff(stored, source, ["k"], ["m"]).collect()}
    assert got == {2: "value_changed", 4: "missing_in_table", 5: "missing_in_source"}


def test_table_diff_is_a_multiset_difference(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None), (3, "y")], "k int, v string")
    got = {(r.side, r.surplus, r.k) for r in table_diff(a, b).collect()}
    assert got == {("only_in_a", 1, 1), ("only_in_a", 1, 2), ("only_in_b", 1, 3)}


def test_restatements_window_and_age(spark):
    cfg = PipelineConfig(start_date=D(2024, 1, 1))
    stored = core.daily_prices(staging.stock_prices(closes(spark, [("AAA", D(2025, 1, 10), 1.0), ("AAA", D(2025, 1, 1), 2.0), ("AAA", D(2024, 6, 1), 9.0)]), cfg))
    source = staging.stock_prices(closes(spark, [("AAA", D(2025, 1, 10), 1.5), ("AAA", D(2025, 1, 5), 3.0), ("AAA", D(2025, 1, 11), 4.0), ("AAA", D(2024, 6, 1), 8.0)]), cfg)
    got = {r.trade_date: (r.difference, r.age_days) for r in restatements.price_restatements(source, stored, 90).collect()}
    assert got == {D(2025, 1, 10): ("value_changed", 0), D(2025, 1, 1): ("missing_in_source", 9), D(2025, 1, 5): ("missing_in_table", 5)}
    depth = [tuple(r) for r in restatements.restatement_depth(restatements.price_restatements(source, stored, 90)).collect()]
    assert depth == [("missing_in_source", "6-10 days", 1, 1, 9), ("missing_in_table", "0-5 days", 1, 1, 5), ("value_changed", "0-5 days", 1, 1, 0)]


def test_history_delete_of_lost_closes(spark, tmp_path):
    change = opened(spark, tmp_path, core.daily_prices(prices(spark, [("AAA", D(2025, 1, d), 1.0) for d in (2, 3, 8, 9)])))
    change.replace("daily_prices", core.daily_prices(prices(spark, [("AAA", D(2025, 1, d), 1.0) for d in (2, 3, 9)])), "trade_date")
    out = incremental.update_price_history(change, rates(spark), CFG)
    assert sorted(r.trade_date.day for r in out.collect()) == [2, 3, 9]


def test_an_emptied_month_goes_without_touching_the_others(spark, tmp_path):
    days = [D(2025, 1, 30), D(2025, 2, 26), D(2025, 3, 3)]
    change = opened(spark, tmp_path, core.daily_prices(prices(spark, [("AAA", d, 1.0) for d in days])))
    files = change.tables["price_history"]["months"]["2025-01"]
    change.replace("daily_prices", core.daily_prices(prices(spark, [("AAA", days[0], 1.0), ("AAA", days[2], 1.0)])), "trade_date")
    incremental.update_price_history(change, rates(spark), CFG)
    assert change.months("price_history") == ["2025-01", "2025-03"]
    assert change.tables["price_history"]["months"]["2025-01"] == files
