"""Keeps a stored PnL fact up to date as trades arrive, change or are cancelled.

The store also keeps the live trades behind the fact.  Comparing them with today's
names the positions that may differ, whatever the age of a trade, and only those are
valued again, from the day of their earliest trade that differs.  When prices, rates or the calendar changed, every position is.  The
fact, its trades and the list of changes are committed together, so readers can follow
the fact by its changes alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.operators.incremental import table_diff
from markbook.plans import core
from markbook.plans.build import Build
from markbook.sources.store import TableStore

PNL_FACT = "pnl_fact"
CHANGES = "pnl_fact_changes"
TRADES = "pnl_fact_trades"
MARKET = "pnl_fact_market"
KEY = (*core.POSITION_KEY, "position_date")


def market_state(build: Build) -> DataFrame:
    """One row that is another one as soon as any daily price, rate or build parameter is."""
    parts = []
    for rows in (build.daily_prices, build.fx_rates):
        whole = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
        parts.append(rows.agg(F.concat_ws(" ", F.count("*"), whole).alias("state")))
    prices, rates = parts
    return prices.crossJoin(rates.withColumnRenamed("state", "rates")).select("state", "rates", F.lit(str(build.cfg)).alias("parameters"))


def adopt_fact(store: TableStore, build: Build) -> None:
    """Store the fact of ``build`` as the state that later updates start from."""
    change = store.change()
    change.replace(PNL_FACT, build.pnl_fact, "position_date")
    change.replace(TRADES, build.live_trades)
    change.replace(MARKET, market_state(build))
    change.commit()


def _of_keys(rows: DataFrame, keys: DataFrame, names: Sequence[str], how: str, since: str | None = None) -> DataFrame:
    """Rows with (``left_semi``) or without (``left_anti``) a partner in ``keys``; NULL equals NULL.

    With ``since``, a column of ``keys``, only rows from that day on have a partner.
    """
    keys = keys.select(*[F.col(name).alias(f"_of_{name}") for name in (*names, *([since] if since else []))])
    same = F.col("position_date") >= F.col(f"_of_{since}") if since else F.lit(True)
    for name in names:
        same = same & F.col(name).eqNullSafe(F.col(f"_of_{name}"))
    return rows.join(keys, same, how)


def fact_changes(stored: DataFrame, current: DataFrame) -> DataFrame:
    """``change`` (added, changed or deleted) and the newest values of each key that differs."""
    values = [c for c in current.columns if c not in KEY]

    def side(rows: DataFrame, is_stored: bool) -> DataFrame:
        return rows.select(*KEY, F.struct(*values).alias("_values"), F.lit(is_stored).alias("_stored"))

    def of(is_stored: bool) -> Column:
        return F.any_value(F.when(F.col("_stored") == is_stored, F.col("_values")), F.lit(True))

    both = side(stored, True).unionByName(side(current, False)).groupBy(*KEY).agg(of(True).alias("_old"), of(False).alias("_new"))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "deleted").otherwise("changed").alias("change")
    newest = F.coalesce("_new", "_old")
    differs = both.filter(~F.col("_old").eqNullSafe(F.col("_new"))).select(change, *KEY, newest.alias("_newest"))
    return differs.select("change", *[F.col(c) if c in KEY else F.col(f"_newest.{c}").alias(c) for c in current.columns])


def update_fact(store: TableStore, build: Build) -> DataFrame:
    """Turn the stored fact into that of ``build`` and return what changed.

    Months without a change keep their files.  Where nothing differs, nothing is committed.
    """
    change = store.change()
    live, stored = build.live_trades, change.read(PNL_FACT)
    moved = table_diff(change.read(TRADES).select(*live.columns), live).groupBy(*core.POSITION_KEY).agg(F.min("trade_date").alias("since"))
    moved = build.store(moved, "moved_positions")
    same_market = table_diff(change.read(MARKET), market_state(build)).isEmpty()
    if same_market:
        live = _of_keys(live, moved, core.POSITION_KEY, "left_semi")
        stored = _of_keys(stored, moved, core.POSITION_KEY, "left_semi", "since")
    filled = core.filled_prices(live, build.calendar, build.daily_prices, build.cfg)
    marked = core.marked_trades(live, build.calendar, filled, build.fx_daily, since=moved if same_market else None)
    change.replace(CHANGES, fact_changes(stored, core.pnl_fact(marked)), "position_date")
    changes = change.read(CHANGES)
    if same_market and not change.rows(CHANGES) and moved.isEmpty():
        return changes

    months = change.months(CHANGES)
    kept = _of_keys(change.read(PNL_FACT, months), changes, KEY, "left_anti")
    change.replace_months(PNL_FACT, kept.unionByName(changes.filter("change != 'deleted'").drop("change")), months)
    change.replace(TRADES, build.live_trades)
    change.replace(MARKET, market_state(build))
    change.commit({"fact_changes": change.rows(CHANGES)})
    return changes
