"""The loader with file names, fields and failures that are easy to get wrong.  All rows are made up for the test."""

import datetime as dt
from decimal import Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from markbook.config import TRADE_FIELDS
from markbook.functions.money import rounded_share, shares_times_price
from markbook.functions.parsing import try_iso_instant_utc
from markbook.plans import loader
from markbook.sources import landing

HEADER = ",".join(TRADE_FIELDS)


def test_fields_are_counted_as_they_are_parsed(spark):
    lines = [",a,b", '"x,y",z', '"say ""hi""",', "", '"' + "q" * 20_000 + '",1']
    got = [r.n for r in spark.createDataFrame([(t,) for t in lines], "line string").select(F.size(landing.csv_fields(F.col("line"))).alias("n")).collect()]
    assert got == [3, 2, 2, 1, 2]


def test_a_file_name_with_a_space_loads_its_rows(spark, tmp_path):
    (tmp_path / "trades_1 copy+%20.csv").write_text(HEADER + "\n,1,NEW" + ",x" * 9 + "\n")
    lines = landing.read_landing_folder(spark, str(tmp_path))
    files = landing.list_trade_files(lines)
    assert landing.validate_trade_files(lines, files).count() == 0
    [row] = landing.parse_trade_rows(lines, files, "r", dt.datetime(2024, 1, 2)).collect()
    assert row.trade_id is None and row.version == "1" and row.status == "NEW" and row.currency == "x"


def test_only_a_missing_table_counts_as_empty(spark, tmp_path):
    assert loader.RunLog(spark, str(tmp_path / "none")).rows().count() == 0
    (tmp_path / "bad").write_text("no parquet")
    with pytest.raises(Exception):
        loader.RunLog(spark, str(tmp_path / "bad")).rows().count()


def test_a_share_is_rounded_once(spark):
    cases = [("123449999.999999", "1000000000"), ("1", "-8"), ("0.00005", "1"), ("5", "0"), (None, "1")]
    frame = spark.createDataFrame(cases, "a string, b string").select(*[F.col(c).cast("decimal(38,6)").alias(c) for c in "ab"])
    got = [None if r.s is None else float(r.s) for r in frame.select(rounded_share(F.col("a"), F.col("b")).alias("s")).collect()]
    assert got == [0.1234, -0.125, 0.0001, 0.0, None]


def test_a_time_alone_is_no_instant(spark):
    texts = ["10:30:00", "2025-01", "2025-01-02T10:30:00", "2025-01-02T10:30:00+01:00", "n/a"]
    got = [r.t for r in spark.createDataFrame([(t,) for t in texts], "c string").select(try_iso_instant_utc(F.col("c")).alias("t")).collect()]
    assert got == [None, None, dt.datetime(2025, 1, 2, 10, 30), dt.datetime(2025, 1, 2, 9, 30), None]


def test_products_of_very_large_holdings_are_exact(spark):
    """A quadrillion shares and more, either way round, against Python's exact arithmetic."""
    cases = [(s, p) for s in ("999999999999999", "1000000000000", "99999999999", "100000000000", "123456789012345678", "0") for p in ("123.4567890123456789", "0.0000000000000001", "987.0000000000000000")]
    cases += [("-" + s, p) for s, p in cases if s != "0"] + [(None, "1.5"), ("1000000000000", None)]
    frame = spark.createDataFrame(cases, "s string, p string").select("s", "p", shares_times_price(F.col("s").cast("decimal(38,0)"), F.col("p").cast("decimal(38,16)")).alias("value"))
    assert frame.schema["value"].dataType.simpleString() == "decimal(38,16)"
    with localcontext(prec=60):
        for s, p, value in frame.collect():
            assert value == (None if s is None or p is None else Decimal(s) * Decimal(p)), (s, p)
