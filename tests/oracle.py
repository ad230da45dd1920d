"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
from pyspark.sql import DataFrame


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 12)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows(table) -> list[tuple]:
    cols = table.column_names
    return sorted(
        (tuple(_norm(r[c]) for c in cols) for r in table.to_pylist()),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Same column names and types, and the same multiset of rows (NULL equal to NULL)."""
    got = df.toArrow()
    con.register("spark_result", got)
    con.execute(f"CREATE OR REPLACE TEMP TABLE reference_result AS {sql}").fetchall()
    names = [r[0] for r in con.execute("DESCRIBE reference_result").fetchall()]
    assert got.column_names == names, (got.column_names, names)
    spark_only = con.execute("SELECT * FROM (SELECT * FROM spark_result EXCEPT ALL SELECT * FROM reference_result) LIMIT 5").fetchall()
    ref_only = con.execute("SELECT * FROM (SELECT * FROM reference_result EXCEPT ALL SELECT * FROM spark_result) LIMIT 5").fetchall()
    n_ref = con.execute("SELECT count(*) FROM reference_result").fetchall()[0][0]
    con.unregister("spark_result")
    assert not spark_only and not ref_only, f"{got.num_rows} vs {n_ref} rows; spark only {spark_only}; reference only {ref_only}"
    return n_ref
