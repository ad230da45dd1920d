"""Typed scans of the input tables.

Every input has a declared schema; nothing is inferred.  Tables are Parquet
datasets named ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()

COPY_RESULT = T.StructType(
    [
        T.StructField("file", _S),
        T.StructField("status", _S),
        T.StructField("rows_parsed", _L),
        T.StructField("rows_loaded", _L),
        T.StructField("errors_seen", _L),
        T.StructField("first_error", _S),
    ]
)

RAW_TRADES = T.StructType(
    [T.StructField(name, _S) for name in (
        "trade_id", "version", "status", "book", "trader", "instrument", "side",
        "quantity", "price", "currency", "trade_date", "booked_at",
    )]
    + [
        T.StructField("_source_file", _S),
        T.StructField("_source_row_number", _L),
        T.StructField("_source_file_modified_at", T.TimestampNTZType()),
        T.StructField("_load_run_id", _S),
        T.StructField("_loaded_at", T.TimestampType()),
    ]
)

TRADE_FILE_LINES = T.StructType(
    [
        T.StructField("file_name", _S),
        T.StructField("file_modified_at", T.TimestampNTZType()),
        T.StructField("file_bytes", _L),
        T.StructField("line_no", _L),
        T.StructField("line", _S),
    ]
)

LOAD_RUNS = T.StructType(
    [
        T.StructField("run_id", _S),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", _S),
        T.StructField("files_found", _L),
        T.StructField("files_uploaded", _L),
        T.StructField("files_loaded", _L),
        T.StructField("rows_loaded", _L),
        T.StructField("error_message", _S),
        T.StructField("copy_results", T.ArrayType(COPY_RESULT)),
    ]
)

PRICE_SERIES = T.StructType(
    [
        T.StructField("ticker", _S),
        T.StructField("asset_class", _S),
        T.StructField("primary_exchange_code", _S),
        T.StructField("primary_exchange_name", _S),
        T.StructField("variable", _S),
        T.StructField("date", T.DateType()),
        T.StructField("value", T.DoubleType()),
    ]
)

PRICE = T.DecimalType(38, 6)

DAILY_PRICES = T.StructType(
    [
        T.StructField("ticker", _S),
        T.StructField("trade_date", T.DateType()),
        T.StructField("asset_class", _S),
        T.StructField("primary_exchange_name", _S),
        T.StructField("open_price", PRICE),
        T.StructField("high_price", PRICE),
        T.StructField("low_price", PRICE),
        T.StructField("close_price", PRICE),
        T.StructField("volume", _L),
    ]
)

FX_SERIES = T.StructType(
    [
        T.StructField("base_currency_id", _S),
        T.StructField("quote_currency_id", _S),
        T.StructField("quote_currency_name", _S),
        T.StructField("date", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("provenance", _S),
    ]
)

BOOKS = T.StructType(
    [
        T.StructField("book", _S),
        T.StructField("desk_name", _S),
        T.StructField("base_currency", _S),
    ]
)

SCHEMAS = {
    "raw_trades": RAW_TRADES,
    "trade_file_lines": TRADE_FILE_LINES,
    "load_runs": LOAD_RUNS,
    "price_series": PRICE_SERIES,
    "daily_price_store": DAILY_PRICES,
    "fx_series": FX_SERIES,
    "books": BOOKS,
}


# Wide decimals take 16 bytes each, mostly zeros, which zstd packs far better than the default codec.
COMPRESSION = "zstd"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the curated book list from a CSV seed with a header row.

    Values are text as written.  A quoted one may hold commas, line breaks and
    doubled quotes; an empty one, quoted or not, is NULL.
    """
    raw = spark.read.schema(BOOKS).options(header=True, multiLine=True, escape='"', enforceSchema=False).csv(path)
    return raw.select(*[F.nullif(F.col(name), F.lit("")).alias(name) for name in BOOKS.names])


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a stored table in full and continue from the written copy."""
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def as_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model to SQL readers as a session view; it stays a lazy plan."""
    df.createOrReplaceTempView(name)
    return df


class Tables:
    """Lazily scanned inputs of one build, each read once per plan."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def replace(self, name: str, df: DataFrame) -> None:
        """Use ``df`` in place of the stored table ``name`` for this build."""
        self._cache[name] = df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
