"""Streaming holdings: what every trader holds while trades are booked, amended and cancelled.

The store keeps one entry per trade: the earliest copy of its highest version.  When
a batch brings a better one, the trade's old effect on its position is taken back and
the new effect is added.  These changes only ever add up, so a trade can arrive late,
move to another position or be cancelled at any age, and the sum is the same however
the rows were split into batches.  A batch reads the stored entries of its own trades
and appends what it changes.  Once a table has doubled since it was last compacted, it
is reduced: the trades to their newest entries, the changes to one per position and
trade date.

Trades and holdings are committed together with the number of the batch, and a batch
that was committed before a stop is not added again.  A store therefore belongs to one
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from markbook.plans.core import POSITION_KEY, cash_flow, is_live, signed_quantity
from markbook.plans.staging import type_trades
from markbook.sources.store import TableStore

TABLE = "holding_changes"
TRADES = "holding_trades"
EFFECT = [*POSITION_KEY, "trade_date", "shares", "cash", "trades"]
# Copies of a trade are ranked by these columns; the least one counts.
RANK = ["version_rank", "loaded_rank", "_source_file", "_source_row_number"]
NO_VERSION = 2**63 - 1


def _ranked_effects(raw: DataFrame) -> DataFrame:
    """Each raw row's rank among the copies of its trade, and what it adds to its position."""
    live = is_live()
    return type_trades(raw).select(
        "trade_id",
        # The complement turns the order round without overflow: the highest version comes first, none last.
        F.coalesce(F.bitwise_not("version"), F.lit(NO_VERSION)).alias("version_rank"),
        F.unix_micros("_loaded_at").alias("loaded_rank"),
        "_source_file",
        "_source_row_number",
        *POSITION_KEY,
        "trade_date",
        F.when(live, F.coalesce(signed_quantity(), F.lit(0))).otherwise(0).cast("decimal(38,0)").alias("shares"),
        F.when(live, F.coalesce(cash_flow(), F.lit(0))).otherwise(0).cast("decimal(38,6)").alias("cash"),
        live.cast("bigint").alias("trades"),
    )


def _revisions(arrived: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The new entry of every trade that changes, with the stored one that it replaces."""
    entry = F.struct(*RANK, *EFFECT)
    both = arrived.select("trade_id", entry.alias("_entry"), F.lit(False).alias("_stored"))
    if stored is not None:
        keys = arrived.select(F.col("trade_id").alias("_arrived")).distinct()
        known = stored.join(keys, F.col("trade_id").eqNullSafe(F.col("_arrived")), "left_semi")
        both = both.unionByName(known.select("trade_id", entry.alias("_entry"), F.lit(True).alias("_stored")))
    best = both.groupBy("trade_id").agg(F.min("_entry").alias("_new"), F.min(F.when(F.col("_stored"), F.col("_entry"))).alias("replaced"))
    changed = best.filter(F.col("replaced").isNull() | (_rank("_new") < _rank("replaced")))
    return changed.select("trade_id", "_new.*", "replaced")


def _rank(entry: str) -> Column:
    return F.struct(*[F.col(f"{entry}.{c}") for c in RANK])


def _newest(entries: DataFrame) -> DataFrame:
    """The newest entry of each trade."""
    best = entries.groupBy("trade_id").agg(F.min(F.struct(*RANK, *EFFECT)).alias("_new"))
    return best.select("trade_id", "_new.*", F.lit(None).cast(entries.schema["replaced"].dataType).alias("replaced"))


def _changes(revisions: DataFrame) -> DataFrame:
    """What the revised trades add to their positions, less what they added before."""
    old = revisions.filter("replaced is not null").select("replaced.*")
    back = old.select(*[(-F.col(c)).alias(c) if c in ("shares", "cash", "trades") else F.col(c) for c in EFFECT])
    return _net(revisions.select(*EFFECT).unionByName(back))


def _net(entries: DataFrame) -> DataFrame:
    """One entry per position and trade date, without those that cancel out."""
    sums = entries.groupBy(*POSITION_KEY, "trade_date").agg(
        F.sum("shares").cast("decimal(38,0)").alias("shares"),
        F.sum("cash").cast("decimal(38,6)").alias("cash"),
        F.sum("trades").alias("trades"),
    )
    return sums.filter("shares != 0 or cash != 0 or trades != 0")


def read_holdings(spark: SparkSession, path: str) -> DataFrame:
    """Shares, cash, number of trades and latest trade date of every position with a live trade."""
    days = _net(TableStore(spark, path).read(TABLE))
    held = days.groupBy(*POSITION_KEY).agg(
        F.sum("shares").cast("decimal(38,0)").alias("shares_held"),
        F.sum("cash").cast("decimal(38,6)").alias("cash"),
        F.sum("trades").alias("trades"),
        F.max(F.when(F.col("trades") > 0, F.col("trade_date"))).alias("last_trade_date"),
    )
    return held.filter("trades > 0")


def start_holdings_stream(
    spark: SparkSession,
    raw_stream: DataFrame,
    store_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the holdings in ``store_path`` current as raw trade rows arrive, in any order."""

    def append(batch: DataFrame, batch_id: int) -> None:
        change = TableStore(spark, store_path).change()
        note = change.store.commit_record(change.version)["note"] if change.version else {"batch": -1, "compacted_rows": {}}
        if batch_id <= note["batch"]:
            return
        stored = change.read(TRADES) if TRADES in change.tables else None
        revisions = change.append(TRADES, _revisions(_ranked_effects(batch), stored))
        change.append(TABLE, _changes(revisions))
        compacted = {name: change.compact(name, reduce, note["compacted_rows"].get(name)) for name, reduce in ((TRADES, _newest), (TABLE, _net))}
        change.commit({"batch": batch_id, "compacted_rows": compacted})

    writer = raw_stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
