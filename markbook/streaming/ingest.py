"""Streaming loader: landing files arrive over time and each name loads once.

The file source's checkpoint remembers which landing files were processed,
so a restart never reads a file twice.  Each micro-batch runs the loader
over its files: every file is validated on its own, refused files are
reported and skipped, names already in the raw log are skipped, and one
run-log row is written per batch.  The batch's run id is derived from the
checkpoint and batch id.  A batch that is replayed after it succeeded finds its
own run row and does nothing; one that failed is loaded again.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from markbook.plans import loader
from markbook.sources import landing
from markbook.sources.tables import TRADE_FILE_LINES, write_table

log = logging.getLogger(__name__)


def read_landing_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Landing CSV files as a stream of lines (whole files per batch).

    Zero-byte files produce no text and are therefore never seen here.
    """
    reader = spark.readStream.format("text").option("wholetext", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    text = reader.load(folder).select(
        landing.source_path(F.col("_metadata.file_path")).alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_modified_at"),
        F.col("_metadata.file_size").alias("file_bytes"),
        "value",
    )
    body = F.regexp_replace(F.col("value"), r"\r?\n$", "")
    return text.select(
        "file_name", "file_modified_at", "file_bytes", F.posexplode(F.split(body, r"\r?\n")).alias("pos", "line")
    ).select("file_name", "file_modified_at", "file_bytes", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def read_line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """A folder of Parquet files holding landing lines (the trade_file_lines layout) as a stream."""
    reader = spark.readStream.schema(TRADE_FILE_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def batch_run_id(checkpoint: str, batch_id: int) -> str:
    return str(uuid.uuid5(uuid.NAMESPACE_URL, f"{checkpoint}#{batch_id}"))


def start_ingest_stream(
    spark: SparkSession,
    lines: DataFrame,
    raw: loader.RawTradeLog,
    run_log: loader.RunLog,
    refused_path: str,
    checkpoint: str,
    now: Callable[[], dt.datetime] = loader.utc_now,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming loader; with ``available_now`` it stops when the folder is drained."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        run_id = batch_run_id(checkpoint, batch_id)
        if run_log.rows().filter((F.col("run_id") == run_id) & (F.col("status") == "SUCCEEDED")).limit(1).count():
            log.info("batch %s already loaded as run %s", batch_id, run_id)
            return
        batch = batch.persist()
        try:
            # The report comes before the run row, in a folder of the run, so a replay replaces it.
            problems = write_table(landing.validate_trade_files(batch, landing.list_trade_files(batch)), f"{refused_path}/run_id={run_id}")
            loader.load_valid_files(spark, batch, raw, run_log, run_id, now(), problems=problems)
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
