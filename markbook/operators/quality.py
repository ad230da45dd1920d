"""Data checks as DataFrames.

A rule counts failing rows.  Row-level rules over one table are fused into a
single aggregation pass (one ``count_if`` per rule); uniqueness and
relationship rules are grouped aggregates or anti joins.  Every rule
produces a one-row DataFrame ``(check_name, severity, failures)``, and
``summarize`` adds the status used by the publish gate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.functions.clock import as_utc
from markbook.functions.parsing import instant_to_utc_wall
from pyspark.sql import types as T

BLOCK = "block"
WARN = "warn"

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


@dataclass(frozen=True)
class RowRule:
    """A rule whose failures are the rows where ``failing`` is true."""

    name: str
    failing: Column
    severity: str = BLOCK


def not_null(col: str, name: str | None = None, severity: str = BLOCK) -> RowRule:
    return RowRule(name or f"not_null_{col}", F.col(col).isNull(), severity)


def accepted_values(col: str, values: Sequence[str], name: str | None = None, severity: str = BLOCK) -> RowRule:
    """A non-null value outside the list fails; comparison is exact text."""
    return RowRule(name or f"accepted_{col}", F.col(col).isNotNull() & ~F.col(col).isin(*values), severity)


def expression_is_true(expr: Column, name: str, severity: str = BLOCK) -> RowRule:
    """Rows where ``expr`` is false fail; NULL is not a failure."""
    return RowRule(name, F.coalesce(~expr, F.lit(False)), severity)


def row_rules(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """All row rules over one table in one pass."""
    counts = df.agg(*[F.count_if(r.failing).alias(f"_r{i}") for i, r in enumerate(rules)])
    packed = F.array(
        *[
            F.struct(F.lit(r.name).alias("check_name"), F.lit(r.severity).alias("severity"), F.col(f"_r{i}").cast("bigint").alias("failures"))
            for i, r in enumerate(rules)
        ]
    )
    return counts.select(F.inline(packed))


def unique(df: DataFrame, cols: Sequence[str], name: str, severity: str = BLOCK, day: str | None = None) -> DataFrame:
    """Distinct key values (NULL a value) that occur twice or more.

    With ``day``, the date among ``cols``, the days of a month are counted side by side in
    one group, so a daily table is combined before it is shuffled.
    """
    if day is None:
        failures = F.count_if(F.col("count") > 1)
        groups = df.groupBy(*cols).count()
    else:
        of_month = F.coalesce(F.day(day), F.lit(0))
        groups = df.groupBy(*[c for c in cols if c != day], F.trunc(day, "month").alias("_month")).agg(*[F.count_if(of_month == n).alias(f"_{n}") for n in range(32)])
        failures = F.coalesce(F.sum(sum((F.col(f"_{n}") > 1).cast("int") for n in range(32))), F.lit(0))
    return groups.agg(failures.cast("bigint").alias("failures")).select(
        F.lit(name).alias("check_name"), F.lit(severity).alias("severity"), "failures"
    )


def relationship(df: DataFrame, col: str, parent: DataFrame, parent_col: str, name: str, severity: str = BLOCK) -> DataFrame:
    """Rows whose non-null ``col`` has no equal value in ``parent``."""
    keys = parent.select(F.col(parent_col).alias("_parent_key")).distinct()
    orphans = df.filter(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")
    return count_rows(orphans, name, severity)


def count_rows(df: DataFrame, name: str, severity: str = BLOCK) -> DataFrame:
    """A check whose failures are the rows of ``df``."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(name).alias("check_name"), F.lit(severity).alias("severity"), "failures"
    )


def with_status(df: DataFrame) -> DataFrame:
    status = F.when(F.col("failures") == 0, "pass").when(F.col("severity") == BLOCK, "fail").otherwise("warn")
    return df.select("check_name", "severity", F.col("failures").cast("bigint").alias("failures"), status.alias("status"))


def summarize(parts: Sequence[DataFrame]) -> DataFrame:
    """Union rule results and add status: pass, else fail (block) or warn (warn)."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return with_status(out)


@dataclass(frozen=True)
class FreshnessRule:
    source: str
    warn_after: dt.timedelta
    error_after: dt.timedelta


def freshness(spark: SparkSession, newest: DataFrame, rule: FreshnessRule, now: dt.datetime) -> DataFrame:
    """Age of the newest row against warn and error limits (strict: exactly at a limit passes).

    ``newest`` is a one-row DataFrame with column ``newest`` (timestamp_ntz,
    UTC wall time).  No row, or a NULL, is an error.
    """
    now_col = instant_to_utc_wall(F.lit(as_utc(now)))
    age = F.timestamp_diff("SECOND", F.col("newest"), now_col)
    status = (
        F.when(F.col("newest").isNull(), "error")
        .when(age > int(rule.error_after.total_seconds()), "error")
        .when(age > int(rule.warn_after.total_seconds()), "warn")
        .otherwise("pass")
    )
    return newest.select(
        F.lit(rule.source).alias("source"),
        F.col("newest").cast("timestamp_ntz").alias("newest"),
        age.cast("bigint").alias("age_seconds"),
        status.alias("status"),
    )
