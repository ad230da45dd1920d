"""Staging: type the raw inputs, one model per source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.config import PipelineConfig
from markbook.functions.parsing import clean_text, try_decimal, try_iso_date, try_iso_instant_utc, try_whole
from markbook.operators.versions import first_arrival, latest_arrival

ARRIVAL = ("_loaded_at", "_source_file", "_source_row_number")

TYPED_TRADE_COLUMNS = (
    "trade_id", "version", "status", "book", "trader", "instrument", "side",
    "quantity", "price", "currency", "trade_date", "booked_at_utc",
)


def type_trades(raw: DataFrame) -> DataFrame:
    """Trim and type the twelve text fields of raw trade rows; lineage columns pass through."""
    return raw.select(
        clean_text("trade_id").alias("trade_id"),
        try_whole(clean_text("version")).alias("version"),
        F.upper(clean_text("status")).alias("status"),
        clean_text("book").alias("book"),
        clean_text("trader").alias("trader"),
        F.upper(clean_text("instrument")).alias("instrument"),
        F.upper(clean_text("side")).alias("side"),
        try_decimal(clean_text("quantity"), 18, 0).alias("quantity"),
        try_decimal(clean_text("price"), 18, 6).alias("price"),
        F.upper(clean_text("currency")).alias("currency"),
        try_iso_date(clean_text("trade_date")).alias("trade_date"),
        try_iso_instant_utc(clean_text("booked_at")).alias("booked_at_utc"),
        "_source_file",
        "_source_row_number",
        "_load_run_id",
        "_loaded_at",
    )


def trade_versions(raw: DataFrame) -> DataFrame:
    """One row per typed (trade_id, version): the earliest arrival, with how often it arrived.

    '1' and '01' type to the same version and merge here.  The earliest copy
    is chosen by load time, then file, then row number.
    """
    typed = type_trades(raw)
    payload = [c for c in TYPED_TRADE_COLUMNS if c not in ("trade_id", "version")] + ["_load_run_id"]
    first = first_arrival(
        typed,
        keys=["trade_id", "version"],
        order=ARRIVAL,
        payload=payload,
        count_as="times_loaded",
    )
    return first.select(*TYPED_TRADE_COLUMNS, "_source_file", "_source_row_number", "_load_run_id", "_loaded_at", "times_loaded")


def latest_trade_versions(raw: DataFrame) -> DataFrame:
    """The rows of ``trade_versions`` with the highest version of their trade, shuffled once."""
    return latest_arrival(type_trades(raw), "trade_id", "version", ARRIVAL, TYPED_TRADE_COLUMNS).select(*TYPED_TRADE_COLUMNS)


def stock_prices(price_series: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """Vendor long prices from the start date on, values as 6-decimal fixed point."""
    return price_series.filter(F.col("date") >= F.lit(cfg.start_date)).select(
        "ticker",
        "asset_class",
        "primary_exchange_code",
        "primary_exchange_name",
        "variable",
        F.col("date").alias("trade_date"),
        F.col("value").cast("decimal(38,6)").alias("value"),
    )


def fx_rates(fx_series: DataFrame, cfg: PipelineConfig) -> DataFrame:
    """USD-based rates of the report currencies from shortly before the start date."""
    return fx_series.filter(
        (F.col("base_currency_id") == "USD")
        & F.col("quote_currency_id").isin(*cfg.report_currencies)
        & (F.col("date") >= F.lit(cfg.fx_start))
    ).select(
        F.col("base_currency_id").alias("base_currency"),
        F.col("quote_currency_id").alias("quote_currency"),
        "quote_currency_name",
        F.col("date").alias("rate_date"),
        F.col("value").cast("decimal(38,10)").alias("fx_rate"),
        F.get_json_object("provenance", "$.source").alias("rate_source"),
        F.get_json_object("provenance", "$.rate_type").alias("rate_type"),
    )


def books_dimension(books: DataFrame) -> DataFrame:
    """The curated book list: book, desk and base currency."""
    return books.select("book", "desk_name", "base_currency")
