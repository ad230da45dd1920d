"""Streaming trade versions: keep the typed version table current as raw rows arrive.

The earliest copy per typed (trade_id, version) and the copy count can be combined
from parts, so each batch appends what it found in its own rows to a log in the table
store, and readers combine the entries of a version.  The result is exactly the batch
result however rows are split into batches: an amendment or back-dated trade can
arrive at any age, and an earlier-loaded copy arriving later still wins.  A batch
writes as much as it brings, whatever the table's size.  Once the log has doubled
since it was last compacted, it is reduced to one entry per version.

The commit of a batch carries its number, and a batch that was committed before a stop
is not counted again.  A store therefore belongs to one checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from markbook.plans.staging import TYPED_TRADE_COLUMNS, trade_versions
from markbook.sources.store import TableStore

TABLE = "trade_version_log"
KEYS = ["trade_id", "version"]
ARRIVAL = ["_loaded_at", "_source_file", "_source_row_number"]
COLUMNS = [*TYPED_TRADE_COLUMNS, "_source_file", "_source_row_number", "_load_run_id", "_loaded_at", "times_loaded"]


def current_versions(log: DataFrame) -> DataFrame:
    """Each trade version with its earliest copy and the number of all copies."""
    rest = [c for c in COLUMNS if c not in (*KEYS, *ARRIVAL, "times_loaded")]
    versions = log.groupBy(*KEYS).agg(F.min(F.struct(*ARRIVAL, *rest)).alias("_first"), F.sum("times_loaded").alias("times_loaded"))
    return versions.select(*KEYS, "_first.*", "times_loaded").select(*COLUMNS)


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    return current_versions(TableStore(spark, path).read(TABLE))


def start_versions_stream(
    spark: SparkSession,
    raw_stream: DataFrame,
    store_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the versions in ``store_path`` current as raw trade rows arrive, in any order."""

    def append(batch: DataFrame, batch_id: int) -> None:
        change = TableStore(spark, store_path).change()
        note = change.store.commit_record(change.version)["note"] if change.version else {"batch": -1, "compacted_rows": None}
        if batch_id <= note["batch"]:
            return
        change.append(TABLE, trade_versions(batch))
        change.commit({"batch": batch_id, "compacted_rows": change.compact(TABLE, current_versions, note["compacted_rows"])})

    writer = raw_stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
