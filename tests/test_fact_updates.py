"""The stored PnL fact follows the trades."""

import os

import pytest
from pyspark.sql import functions as F

from markbook.operators.incremental import table_diff
from markbook.plans import core, fact_updates, jobs
from markbook.plans.build import Build
from markbook.sources.store import TableStore


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_the_updated_fact_equals_a_full_build(spark, data_root, tmp_path, tables):
    root, folder = os.path.join(data_root, tables), str(tmp_path / "store")
    changes = jobs.update_pnl_fact(spark, root, folder)
    store = TableStore(spark, folder)
    assert store.versions() == [1, 2] and not changes.isEmpty()
    fact = jobs.pnl_fact(spark, root)
    assert table_diff(store.read(fact_updates.PNL_FACT), fact).isEmpty()

    assert jobs.update_pnl_fact(spark, root, folder).isEmpty()
    assert store.versions() == [1, 2]

    # The changes are those between the first state and the full build.
    store.restore(1, [fact_updates.PNL_FACT])
    before = store.read(fact_updates.PNL_FACT)
    assert table_diff(fact_updates.fact_changes(before, fact), changes).isEmpty()


def test_positions_are_marked_from_the_day_of_their_first_changed_trade(spark, data_root):
    build = Build(spark, os.path.join(data_root, "odd"), materialize=jobs.LIVE)
    whole = build.marked_positions
    since = whole.groupBy(*core.POSITION_KEY).agg(F.median(F.unix_date("position_date")).cast("int").alias("day"))
    since = since.filter("day % 2 = 0").select(*core.POSITION_KEY, F.date_from_unix_date("day").alias("since"))
    rows = core.marked_trades(build.live_trades, build.calendar, build.filled_prices, build.fx_daily, since=since)
    expected = whole.alias("w").join(since.alias("s"), F.expr(" and ".join(f"w.{c} <=> s.{c}" for c in core.POSITION_KEY) + " and position_date >= since")).select("w.*")
    assert not rows.isEmpty() and table_diff(rows, expected).isEmpty()
