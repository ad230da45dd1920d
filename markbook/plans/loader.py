"""Load trade files into the raw trade log exactly once, and keep a run log.

A run validates every listed trade file first and refuses the whole run on
any problem, before anything is written or logged.  Otherwise it appends
the rows of files whose names it has not loaded yet, in one commit with
their names, and appends one audit row to the run log, also when nothing was new.  A
failed append is logged as FAILED and then raised; a failure to write the
log never hides the load's own error.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from markbook.functions.clock import as_utc
from markbook.sources import landing
from markbook.sources.store import TableStore
from markbook.sources.tables import LOAD_RUNS, RAW_TRADES

log = logging.getLogger(__name__)

ERROR_LIMIT = 4000

LEDGER = "file_name string, file_modified_at timestamp_ntz, file_bytes bigint, rows bigint, run_id string, loaded_at timestamp"
REFUSED = "file_name string, file_modified_at timestamp_ntz, file_bytes bigint, run_id string, line_no bigint, problem string, field_count bigint"


class LoadRefused(RuntimeError):
    """Validation found problems in the landing files; nothing was loaded or logged."""

    def __init__(self, problems: DataFrame, count: int):
        self.problems, self.count = problems, count
        first = [tuple(p) for p in problems.orderBy("file_name", "line_no").limit(3).collect()]
        super().__init__(f"{count} problem(s) in landing trade files, first: {first}")


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, empty if nothing was written there yet; any other read error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def require_uuid(run_id: str) -> str:
    try:
        return str(uuid.UUID(str(run_id)))
    except (ValueError, AttributeError, TypeError) as exc:
        raise ValueError(f"run id {run_id!r} is not a UUID") from exc


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass
class RawTradeLog:
    """The raw trade table: rows loaded elsewhere, plus the table store that new loads append to.

    The store also keeps a ledger of loaded files, since a file with only a header
    leaves no rows, and the files set aside with their problems.
    """

    spark: SparkSession
    append_path: str
    existing: Sequence[DataFrame] = ()

    @property
    def store(self) -> TableStore:
        return TableStore(self.spark, self.append_path)

    def _stored(self, name: str, schema: str | StructType) -> DataFrame:
        change = self.store.change()
        return change.read(name) if name in change.tables else self.spark.createDataFrame([], schema)

    def appended(self) -> DataFrame:
        return self._stored("raw_trades", RAW_TRADES)

    def ledger(self) -> DataFrame:
        """Every file loaded into the store, with its size, time, rows and run."""
        return self._stored("loaded_files", LEDGER)

    def refused(self) -> DataFrame:
        """The files set aside, one row per problem."""
        return self._stored("refused_files", REFUSED)

    def rows(self) -> DataFrame:
        out = self.appended()
        for df in self.existing:
            out = out.unionByName(df.select(*RAW_TRADES.fieldNames()))
        return out

    @cached_property
    def _existing_names(self) -> DataFrame:
        """File names of the rows loaded elsewhere, gathered once however many loads follow."""
        names = self.spark.createDataFrame([], "file_name string")
        for df in self.existing:
            names = names.union(df.select("_source_file"))
        return names.distinct().persist()

    def loaded_names(self) -> DataFrame:
        appended = self.appended().select("_source_file")
        return self._existing_names.union(appended).union(self.ledger().select("file_name")).distinct()

    def append(self, rows: DataFrame, files: DataFrame) -> None:
        """Add the rows of all ``files`` and their ledger entries in one commit."""
        change = self.store.change()
        change.append("raw_trades", rows, "_loaded_at")
        change.append("loaded_files", files)
        change.commit()

    def set_aside(self, problems: DataFrame) -> None:
        change = self.store.change()
        change.append("refused_files", problems)
        change.commit()

    def purge(self, run_id: str | None, file: str | None) -> None:
        """Take out one file's rows of one run; its name then counts as not loaded.

        Only the months in which the run loaded rows are rewritten.
        """
        change = self.store.change()
        if "raw_trades" in change.tables:
            hit = purged(run_id, file)
            months = [row[0] for row in change.read("raw_trades").filter(hit).select(F.date_format("_loaded_at", "yyyy-MM")).distinct().collect()]
            if months:
                change.replace_months("raw_trades", change.read("raw_trades", months).filter(~hit), months)
        if "loaded_files" in change.tables:
            entry = F.coalesce((F.col("run_id") == F.lit(run_id)) & (F.col("file_name") == F.lit(file)), F.lit(False))
            change.replace("loaded_files", change.read("loaded_files").filter(~entry))
        change.commit({"purged": {"run_id": run_id, "file": file}})


@dataclass
class RunLog:
    spark: SparkSession
    path: str

    def append(self, row: dict) -> None:
        row = row | {name: as_utc(row[name]) for name in ("started_at", "finished_at")}
        self.spark.createDataFrame([row], LOAD_RUNS).coalesce(1).write.mode("append").parquet(self.path)

    def rows(self) -> DataFrame:
        return read_appended(self.spark, self.path, LOAD_RUNS)


@dataclass
class LoadResult:
    run_id: str
    appended: DataFrame
    run_row: dict


def new_trade_files(lines: DataFrame, raw: RawTradeLog) -> tuple[DataFrame, DataFrame]:
    """Listed trade files, and those whose name the raw log has not seen."""
    files = landing.list_trade_files(lines)
    fresh = files.join(raw.loaded_names(), "file_name", "left_anti")
    return files, fresh


def load_trade_files(
    spark: SparkSession,
    lines: DataFrame,
    raw: RawTradeLog,
    run_log: RunLog,
    run_id: str,
    now: dt.datetime | None = None,
    clock: Callable[[], dt.datetime] = utc_now,
    refused: Sequence[dict] = (),
) -> LoadResult:
    """One loader run over the landing lines; see the module docstring.

    ``refused`` holds the results of files left out beforehand, for the run log.
    """
    run_id = require_uuid(run_id)
    started = clock()
    problems = landing.validate_trade_files(lines, landing.list_trade_files(lines))
    if count := problems.count():
        raise LoadRefused(problems, count)
    return _load_checked(lines, raw, run_log, run_id, started, now, clock, refused)


def _load_checked(
    lines: DataFrame,
    raw: RawTradeLog,
    run_log: RunLog,
    run_id: str,
    started: dt.datetime,
    now: dt.datetime | None,
    clock: Callable[[], dt.datetime],
    refused: Sequence[dict] = (),
) -> LoadResult:
    """Append the new files of ``lines``, in which no problem was found, and log the run."""
    loaded_at = now or started
    files, fresh = new_trade_files(lines, raw)
    fresh = fresh.cache()
    entries = fresh.select(
        "file_name",
        "file_modified_at",
        "file_bytes",
        F.greatest(F.col("line_count") - 1, F.lit(0)).alias("rows"),
        F.lit(run_id).alias("run_id"),
        F.lit(as_utc(loaded_at)).cast("timestamp").alias("loaded_at"),
    )
    per_file = entries.select("file_name", "rows").orderBy("file_name").collect()
    files_found = files.count()
    row = {
        "run_id": run_id,
        "started_at": started,
        "status": "SUCCEEDED",
        "files_found": files_found,
        "files_uploaded": len(per_file),
        "files_loaded": 0,
        "rows_loaded": 0,
        "error_message": None,
        "copy_results": list(refused),
    }
    rows = landing.parse_trade_rows(lines, fresh, run_id, loaded_at)
    try:
        if per_file:
            raw.append(rows, entries)
        row["files_loaded"] = len(per_file)
        row["rows_loaded"] = sum(r["rows"] for r in per_file)
        row["copy_results"] = [
            {"file": f["file_name"].rsplit("/", 1)[-1], "status": "LOADED", "rows_parsed": f["rows"], "rows_loaded": f["rows"], "errors_seen": 0, "first_error": None}
            for f in per_file
        ] + list(refused)
    except Exception as exc:
        row.update(status="FAILED", files_loaded=0, rows_loaded=0, copy_results=None, error_message=str(exc)[:ERROR_LIMIT])
        row["finished_at"] = clock()
        try:
            run_log.append(row)
        except Exception as log_exc:
            log.error("run log could not be written: %s", log_exc)
        raise
    finally:
        fresh.unpersist()
    row["finished_at"] = clock()
    run_log.append(row)
    appended = raw.appended().filter(F.col("_load_run_id") == run_id)
    return LoadResult(run_id, appended, row)


def load_valid_files(
    spark: SparkSession,
    lines: DataFrame,
    raw: RawTradeLog,
    run_log: RunLog,
    run_id: str,
    now: dt.datetime | None = None,
    clock: Callable[[], dt.datetime] = utc_now,
    problems: DataFrame | None = None,
) -> tuple[LoadResult, DataFrame]:
    """Like ``load_trade_files``, but each file is validated on its own.

    Files with a problem are left out, and their problems are returned as a
    DataFrame over ``lines`` (a bad file may have a problem on every line,
    so they stay distributed); the other new files load.  ``problems`` are those
    of an earlier check of the same lines, which is then not repeated.
    """
    run_id = require_uuid(run_id)
    started = clock()
    if problems is None:
        problems = landing.validate_trade_files(lines, landing.list_trade_files(lines))
    refused = problems.select("file_name").distinct()
    if count := refused.count():
        log.warning("refused trade files: %d", count)
        lines = lines.join(refused, "file_name", "left_anti")
    return _load_checked(lines, raw, run_log, run_id, started, now, clock), problems


def load_folder(
    spark: SparkSession, folder: str, raw: RawTradeLog, run_log: RunLog, run_id: str, clock: Callable[[], dt.datetime] = utc_now
) -> LoadResult:
    """Load every new good file of a landing folder in one commit, and set the refused ones aside.

    A refused file stays where it is; its problems go to ``raw.refused()``, and later
    runs leave it out until its size or time changes.  The run log has one result per
    file of the run, with the first problem of a refused one.  A folder that cannot be
    read stops the run.
    """
    run_id = require_uuid(run_id)
    lines = landing.read_landing_folder(spark, folder)
    seen = raw.refused().select("file_name", "file_modified_at", "file_bytes").distinct()
    lines = lines.join(seen, ["file_name", "file_modified_at", "file_bytes"], "left_anti")
    files = landing.list_trade_files(lines)
    found = landing.validate_trade_files(lines, files).join(files.select("file_name", "file_modified_at", "file_bytes"), "file_name")
    raw.set_aside(found.select("file_name", "file_modified_at", "file_bytes", F.lit(run_id).alias("run_id"), "line_no", "problem", "field_count"))
    now_refused = raw.refused().filter(F.col("run_id") == run_id)
    by_file = now_refused.groupBy("file_name").agg(F.count("*").alias("problems"), F.min(F.struct("line_no", "problem")).alias("first")).orderBy("file_name").collect()
    results = [
        {"file": r["file_name"].rsplit("/", 1)[-1], "status": "REFUSED", "rows_parsed": 0, "rows_loaded": 0, "errors_seen": r["problems"], "first_error": f"line {r['first']['line_no']}: {r['first']['problem']}"}
        for r in by_file
    ]
    for result in results:
        log.warning("refused %s: %s", result["file"], result["first_error"])
    good = lines.join(now_refused.select("file_name").distinct(), "file_name", "left_anti")
    return load_trade_files(spark, good, raw, run_log, run_id, clock=clock, refused=results)


def loaded_files(raw: DataFrame) -> DataFrame:
    """Files already in the raw log, with their rows, runs and load times."""
    return raw.groupBy("_source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("_load_run_id").cast("bigint").alias("runs"),
        F.min("_loaded_at").alias("first_loaded_at"),
        F.max("_loaded_at").alias("last_loaded_at"),
        F.max("_source_file_modified_at").alias("file_modified_at"),
    )


def recent_runs(runs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest runs for the operator, per-file results left out."""
    cols = [c for c in LOAD_RUNS.fieldNames() if c != "copy_results"]
    return runs.orderBy(F.col("started_at").desc_nulls_last(), F.col("run_id").asc()).limit(n).select(*cols)


def load_file_results(runs: DataFrame, run_id: str | None = None) -> DataFrame:
    """One row per per-file result of each selected run."""
    selected = runs if run_id is None else runs.filter(F.col("run_id") == run_id)
    return selected.select("run_id", F.col("status").alias("run_status"), F.explode("copy_results").alias("r")).select(
        "run_id", "run_status", "r.file", "r.status", "r.rows_parsed", "r.rows_loaded", "r.errors_seen", "r.first_error"
    )


def purged(run_id: str | None, file: str | None) -> Column:
    """Rows of one file in one run; unknown or missing parameters match nothing."""
    return F.coalesce((F.col("_load_run_id") == F.lit(run_id)) & (F.col("_source_file") == F.lit(file)), F.lit(False))


def purge_load(raw: DataFrame, run_id: str | None, file: str | None) -> DataFrame:
    """The raw log without one file's rows of one run; unknown parameters remove nothing."""
    return raw.filter(~purged(run_id, file))
