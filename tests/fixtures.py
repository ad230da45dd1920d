"""Small hand-made inputs for unit tests; every value is made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from markbook.sources.tables import BOOKS, DAILY_PRICES, FX_SERIES, PRICE_SERIES, RAW_TRADES, TRADE_FILE_LINES

D = dt.date
LOADED = dt.datetime(2025, 1, 2, 18, 0, 0, tzinfo=dt.timezone.utc)


def raw_trades(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw trade rows; missing fields are NULL, lineage gets defaults."""
    out = []
    for i, r in enumerate(rows):
        base = {f.name: None for f in RAW_TRADES.fields}
        base.update(
            _source_file=f"landing/trades_{i:03d}.csv",
            _source_row_number=1,
            _source_file_modified_at=dt.datetime(2025, 1, 2, 17, 0, 0),
            _load_run_id="00000000-0000-4000-8000-000000000001",
            _loaded_at=LOADED,
        )
        base.update(r)
        out.append(tuple(base[f.name] for f in RAW_TRADES.fields))
    return spark.createDataFrame(out, RAW_TRADES)


def trade(trade_id, version, status, quantity, price, trade_date, side="BUY", book="B1", trader="T1", instrument="AAA", currency="USD", **kw):
    return dict(
        trade_id=trade_id, version=str(version), status=status, book=book, trader=trader, instrument=instrument,
        side=side, quantity=str(quantity), price=str(price), currency=currency, trade_date=str(trade_date),
        booked_at=f"{trade_date}T10:00:00Z", **kw,
    )


def price_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(ticker, date, variable, value) rows of long vendor prices."""
    return spark.createDataFrame(
        [(t, "Equity", "XEX", "Example Exchange", v, d, x) for t, d, v, x in rows], PRICE_SERIES
    )


def closes(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(ticker, date, close) as long vendor rows with a close and a volume."""
    out = []
    for t, d, c in rows:
        out.append((t, d, "post-market_close", c))
        out.append((t, d, "nasdaq_volume", 1000.0))
    return price_rows(spark, out)


def fx_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(quote, date, value) USD-based rates."""
    return spark.createDataFrame(
        [("USD", q, q, d, v, '{"source":"test","rate_type":"close"}') for q, d, v in rows], FX_SERIES
    )


def books(spark: SparkSession, rows=(("B1", "Desk One", "USD"), ("B2", "Desk Two", "EUR"))) -> DataFrame:
    return spark.createDataFrame(list(rows), BOOKS)


def daily_store(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, DAILY_PRICES)


def lines(spark: SparkSession, files: dict[str, list[str] | None]) -> DataFrame:
    """Landing files as lines; ``None`` is a zero-byte file."""
    out = []
    for name, content in files.items():
        modified = dt.datetime(2025, 1, 2, 17, 0, 0)
        if content is None:
            out.append((name, modified, 0, 0, None))
            continue
        size = sum(len(x) + 1 for x in content)
        for i, line in enumerate(content, start=1):
            out.append((name, modified, size, i, line))
    return spark.createDataFrame(out, TRADE_FILE_LINES)


HEADER = "trade_id,version,status,book,trader,instrument,side,quantity,price,currency,trade_date,booked_at"
