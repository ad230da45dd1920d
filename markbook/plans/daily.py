"""The nightly run: load, freshness gate, restatement depth, models, checks, publish.

Models are written before they are audited, and the department reports
are published only when no blocking check fails; warnings are reported and
never block.  A stale source is a blocking failure of the audit, so it
stops publication rather than the build.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from markbook.config import PipelineConfig
from markbook.plans import loader
from markbook.plans.build import Build, utc_now
from markbook.sources.store import TableStore

log = logging.getLogger(__name__)

STEPS = T.StructType(
    [
        T.StructField("step", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("detail", T.StringType()),
    ]
)


# The fact and the reports go to the table store, from which later steps read them;
# the models that they share are stored in the run's own folder.  Marked positions are
# as many and as wide as the fact, so they are valued from the stored steps and prices.
REPORTS = ("book_pnl", "position_exposure", "cash_balance")
PER_POSITION = ("pnl_fact", "position_exposure")
SHARED = frozenset({"trade_versions", "live_trades", "daily_prices", "trading_calendar", "position_steps", "filled_prices", "price_history"})


def publish_if_clean(build: Build, now: dt.datetime | None = None, store: TableStore | None = None) -> tuple[DataFrame, DataFrame, bool]:
    """Store the fact and the reports, audit them, then publish Finance, Risk and Treasury only when clean.

    Readers of the ``published_`` tables see the three new reports at once, or keep
    the three old ones.  Without a ``store`` the tables go to the run's folder.
    Returns the Finance report as published (empty when blocked), the
    stored audit summary and whether publication happened.
    """
    store = store or TableStore(build.spark, f"{build.folder}/reports")
    change = store.change()
    for name in ("pnl_fact", *REPORTS):
        change.replace(name, getattr(build, name), "position_date", in_place=name in PER_POSITION)
        setattr(build, name, change.read(name))
    change.commit({"stored": list(REPORTS)})
    audit = build.store(build.audit_summary(now), "audit_summary")
    failed = audit.filter(F.col("status") == "fail").select("check_name").collect()
    for w in audit.filter(F.col("status") == "warn").collect():
        log.warning("check %s warns: %s failures", w["check_name"], w["failures"])
    if failed:
        log.error("publication blocked by %s", [r[0] for r in failed])
        return build.book_pnl.limit(0), audit, False
    for name in REPORTS:
        change.share(f"published_{name}", name)
    change.commit({"published": list(REPORTS)})
    return change.read("published_book_pnl"), audit, True


def daily_build(
    spark: SparkSession,
    root: str,
    cfg: PipelineConfig | None = None,
    now: dt.datetime | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run every step over the tables in ``root`` and report each step's outcome."""
    now = now or utc_now()
    build = Build(spark, root, cfg, materialize=SHARED)
    steps: list[tuple[str, str, str]] = []

    raw = loader.RawTradeLog(spark, f"{build.folder}/raw_trades", existing=[build.tables.raw_trades])
    runs = loader.RunLog(spark, f"{build.folder}/load_runs")
    try:
        result = loader.load_trade_files(spark, build.tables.trade_file_lines, raw, runs, run_id or str(uuid.uuid4()), now)
        steps.append(("load", result.run_row["status"], f"{result.run_row['files_loaded']} files, {result.run_row['rows_loaded']} rows"))
        build = Build(spark, root, cfg, materialize=SHARED)
        build.tables.replace("raw_trades", raw.rows())
        build.tables.replace("load_runs", build.tables.load_runs.unionByName(runs.rows()))
    except loader.LoadRefused as refused:
        steps.append(("load", "REFUSED", str(refused)))

    for row in build.source_freshness(now).collect():
        steps.append((f"freshness_{row['source']}", row["status"], f"age {row['age_seconds']} s"))

    try:
        depth = build.restatement_depth.collect()
        steps.append(("restatement_depth", "measured", "; ".join(f"{r[0]} {r[1]}: {r[2]}" for r in depth) or "none"))
    except Exception as exc:
        steps.append(("restatement_depth", "not measured", str(exc)))

    steps.append(("models", "stored", f"pnl_fact {build.pnl_fact.count()} rows"))
    _, audit, published = publish_if_clean(build, now)
    counts = {r["status"]: r["n"] for r in audit.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    steps.append(("audit", "fail" if counts.get("fail") else "pass", ", ".join(f"{k} {v}" for k, v in sorted(counts.items()))))
    steps.append(("publish", "published" if published else "blocked", build.folder))
    return spark.createDataFrame(steps, STEPS)
