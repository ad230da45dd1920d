"""Streamed holdings equal the sums over live trades, however the rows arrive."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from markbook.operators.incremental import table_diff
from markbook.plans import core, staging
from markbook.sources.store import TableStore
from markbook.sources.tables import RAW_TRADES, read_table
from markbook.streaming import holdings
from tests.fixtures import LOADED, raw_trades, trade


def expected(raw):
    live = core.live_trades(staging.trade_versions(raw))
    return live.groupBy(*core.POSITION_KEY).agg(
        F.coalesce(F.sum("signed_quantity"), F.lit(0)).cast("decimal(38,0)").alias("shares_held"),
        F.coalesce(F.sum("cash_flow"), F.lit(0)).cast("decimal(38,6)").alias("cash"),
        F.count(F.lit(1)).alias("trades"),
        F.max("trade_date").alias("last_trade_date"),
    )


def run(spark, folder, name="ckpt"):
    stream = spark.readStream.schema(RAW_TRADES).option("maxFilesPerTrigger", 1).parquet(f"{folder}/raw/*")
    holdings.start_holdings_stream(spark, stream, f"{folder}/store", f"{folder}/{name}").awaitTermination()
    return holdings.read_holdings(spark, f"{folder}/store")


def add(spark, folder, number, rows):
    raw_trades(spark, rows).coalesce(1).write.parquet(f"{folder}/raw/{number:03d}")


def as_dict(df):
    return {(r.book, r.instrument): (int(r.shares_held), float(r.cash), r.trades, str(r.last_trade_date)) for r in df.collect()}


def test_amendments_move_trades_and_cancellations_remove_them(spark, tmp_path):
    folder = str(tmp_path)
    add(spark, folder, 1, [trade("T1", 1, "NEW", 10, 5, "2025-01-04"), trade("T2", 1, "NEW", 4, 2, "2025-01-02", side="SELL")])
    assert as_dict(run(spark, folder)) == {("B1", "AAA"): (6, -42.0, 2, "2025-01-04")}
    add(spark, folder, 2, [trade("T1", 2, "AMEND", 7, 5, "2025-01-03", book="B2")])
    assert as_dict(run(spark, folder)) == {("B1", "AAA"): (-4, 8.0, 1, "2025-01-02"), ("B2", "AAA"): (7, -35.0, 1, "2025-01-03")}
    # A cancellation empties one position; an older version that arrives after it changes nothing.
    add(spark, folder, 3, [trade("T2", 3, "CANCEL", 4, 2, "2025-01-02", side="SELL")])
    add(spark, folder, 4, [trade("T2", 2, "AMEND", 400, 2, "2025-01-02")])
    assert as_dict(run(spark, folder)) == {("B2", "AAA"): (7, -35.0, 1, "2025-01-03")}


def test_the_earliest_copy_wins_even_if_it_arrives_later_and_unread_values_count_as_nothing(spark, tmp_path):
    folder = str(tmp_path)
    late = dict(trade("T1", 1, "NEW", 10, 5, "2025-01-02"), _loaded_at=LOADED + dt.timedelta(days=1))
    unread = trade("T2", "x", "NEW", "1O0", 5, "no date", instrument="BBB")
    add(spark, folder, 1, [late, unread])
    run(spark, folder)
    add(spark, folder, 2, [dict(late, quantity="3", _loaded_at=LOADED), dict(unread, _source_file="landing/zz.csv")])
    assert as_dict(run(spark, folder)) == {("B1", "AAA"): (3, -15.0, 1, "2025-01-02"), ("B1", "BBB"): (0, 0.0, 1, "None")}


def test_a_batch_that_was_stored_before_a_stop_is_not_added_again(spark, tmp_path):
    folder = str(tmp_path)
    add(spark, folder, 1, [trade("T1", 1, "NEW", 10, 5, "2025-01-02")])
    first = as_dict(run(spark, folder))
    commits = TableStore(spark, f"{folder}/store").versions()
    # With an empty checkpoint the same batch comes again under the same number.
    assert as_dict(run(spark, folder, "lost")) == first
    assert TableStore(spark, f"{folder}/store").versions() == commits


def test_any_split_of_the_given_trades_gives_the_sums_over_live_trades(spark, data_root, tmp_path):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "raw_trades")
    parts = [0, 1, 2]
    random.Random(3).shuffle(parts)
    for number, part in enumerate(parts):
        raw.filter(F.pmod(F.hash("_source_file", "_source_row_number"), F.lit(3)) == part).coalesce(1).write.parquet(f"{tmp_path}/raw/{number:03d}")
    assert table_diff(run(spark, str(tmp_path)), expected(raw)).count() == 0


def test_a_batch_appends_only_the_trades_it_changes(spark, tmp_path):
    folder, store = str(tmp_path), TableStore(spark, f"{tmp_path}/store")
    add(spark, folder, 1, [trade(f"T{i}", 1, "NEW", 10, 5, "2025-01-02") for i in range(300)])
    run(spark, folder)
    # One amendment, and one copy that was loaded later and so changes nothing.
    add(spark, folder, 2, [trade("T7", 2, "AMEND", 4, 5, "2025-01-02"), dict(trade("T8", 1, "NEW", 99, 5, "2025-01-02"), _loaded_at=LOADED + dt.timedelta(days=1))])
    assert as_dict(run(spark, folder)) == {("B1", "AAA"): (2994, -14970.0, 300, "2025-01-02")}
    assert store.change().rows(holdings.TRADES) == 301


def test_trades_are_revised_without_a_python_call_per_trade(spark):
    rows = holdings._ranked_effects(raw_trades(spark, [trade("T1", 1, "NEW", 10, 5, "2025-01-02")]))
    plan = holdings._revisions(rows, holdings._revisions(rows, None))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
