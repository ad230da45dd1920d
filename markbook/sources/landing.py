"""Landing folder of trade files, as a DataFrame of text lines.

The loader works on one row per line: ``file_name, file_modified_at,
file_bytes, line_no, line``, numbered from 1 with the header, and a single
row with ``line_no`` 0 and a NULL line for a zero-byte file.  Lines are
split, checked and parsed on executors; only file names and counts reach
the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from markbook.config import TRADE_FIELDS
from markbook.functions.clock import as_utc

# Trade files are named trades_<anything>.csv (case-sensitive), matched on
# the last path segment.
TRADE_FILE_PATTERN = r"^trades_.*\.csv$"

# One CSV field and the comma after it: a double-quoted value ("" is a quote
# inside it) or any run of characters without a comma.  The possessive
# quantifiers never go back, so a field of any length is read in one pass.
CSV_FIELD = r'( *+"(?:[^"]++|"")*+" *+|[^,]*+),'


def basename(col: str) -> Column:
    return F.regexp_extract(F.col(col), r"([^/]*)$", 1)


def csv_fields(line: Column) -> Column:
    """The raw fields of a CSV line, quotes kept."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(CSV_FIELD), 1)


def unquote(field: Column) -> Column:
    trimmed = F.trim(field)
    inner = F.regexp_extract(trimmed, r'^"(.*)"$', 1)
    return F.when(trimmed.rlike(r'^".*"$'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(trimmed)


def source_path(encoded: Column) -> Column:
    """The path of a source file as the file system lists it; Spark reports it URL-encoded."""
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The landing folder and its subfolders as lines, read on executors.

    ``file_name`` is the path below ``folder``.  The file listing (names, sizes, times) comes from the file system;
    zero-byte files, which text sources skip, are added from it with line 0.
    A file with bytes but no lines was not read, which is an error.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    listing = []
    top = fs.makeQualified(hpath).toString().rstrip("/")
    found = fs.listFiles(hpath, True)
    while found.hasNext():
        status = found.next()
        modified = dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc).replace(tzinfo=None)
        path = status.getPath().toString()
        listing.append((path, path.removeprefix(top).lstrip("/"), modified, int(status.getLen())))
    files = spark.createDataFrame(listing, "file_path string, file_name string, file_modified_at timestamp_ntz, file_bytes bigint")
    non_empty = [path for path, _, _, size in listing if size > 0]
    if non_empty:
        text = spark.read.text(non_empty, wholetext=True).select(
            source_path(F.col("_metadata.file_path")).alias("file_path"), "value"
        )
        body = F.regexp_replace(F.col("value"), r"\r?\n\z", "")
        lines = text.select("file_path", F.posexplode(F.split(body, r"\r?\n")).alias("pos", "line")).select(
            "file_path", (F.col("pos") + 1).cast("bigint").alias("line_no"), F.regexp_replace("line", r"\r\z", "").alias("line")
        )
    else:
        lines = spark.createDataFrame([], "file_path string, line_no bigint, line string")
    joined = files.join(lines, "file_path", "left")
    return joined.select(
        "file_name",
        "file_modified_at",
        "file_bytes",
        F.coalesce(F.col("line_no"), F.when(F.col("file_bytes") == 0, F.lit(0)).otherwise(F.raise_error(F.concat(F.lit("no lines read from "), "file_path")))).cast("bigint").alias("line_no"),
        "line",
    )


def list_trade_files(lines: DataFrame) -> DataFrame:
    """Trade files of the landing folder, one row each, numbered in binary name order.

    Lines are reduced to one row per file first; only those rows meet in the
    single ordered partition that numbers them.
    """
    trade = lines.filter(basename("file_name").rlike(TRADE_FILE_PATTERN))
    files = trade.groupBy("file_name").agg(
        F.max("file_bytes").alias("file_bytes"),
        F.max("file_modified_at").alias("file_modified_at"),
        F.count_if(F.col("line_no") >= 1).cast("bigint").alias("line_count"),
    )
    order = F.row_number().over(Window.orderBy("file_name")).cast("bigint")
    return files.select("file_name", "file_bytes", "file_modified_at", "line_count", order.alias("file_order"))


PROBLEMS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("problem", T.StringType()),
        T.StructField("field_count", T.LongType()),
    ]
)


def validate_trade_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every structural problem of the listed files; no rows means all pass.

    A zero-byte file is 'empty file' at line 0.  A header whose fields,
    trimmed and lower-cased, differ from the expected names in order is
    'bad header' at line 1, and its rows are not checked.  Any later line
    without exactly 12 fields, a blank line included, is 'bad row'.
    """
    listed = lines.join(files.select("file_name"), "file_name", "left_semi")
    fields = csv_fields(F.col("line"))
    tagged = listed.select("file_name", "file_bytes", "line_no", "line", fields.alias("_fields"))
    empty = tagged.filter(F.col("file_bytes") == 0).select(
        "file_name", F.lit(0).cast("bigint").alias("line_no"), F.lit("empty file").alias("problem"), F.lit(None).cast("bigint").alias("field_count")
    ).distinct()
    headers = tagged.filter((F.col("line_no") == 1) & (F.col("file_bytes") > 0))
    bad_headers = headers.filter(F.coalesce(F.transform("_fields", lambda f: F.lower(F.trim(unquote(f)))) != F.array(*map(F.lit, TRADE_FIELDS)), F.lit(True)))
    bad_header_rows = bad_headers.select(
        "file_name", "line_no", F.lit("bad header").alias("problem"), F.lit(None).cast("bigint").alias("field_count")
    )
    rows = tagged.filter(F.col("line_no") >= 2).join(bad_headers.select("file_name"), "file_name", "left_anti")
    count = F.size(F.coalesce(F.col("_fields"), F.array().cast("array<string>")))
    bad_rows = rows.filter(count != len(TRADE_FIELDS)).select(
        "file_name", "line_no", F.lit("bad row").alias("problem"), count.cast("bigint").alias("field_count")
    )
    return empty.unionByName(bad_header_rows).unionByName(bad_rows)


def parse_trade_rows(lines: DataFrame, files: DataFrame, run_id: str, loaded_at: dt.datetime) -> DataFrame:
    """Data lines of the given files as raw trade rows with their lineage.

    Fields are split as the check of the files splits them (optional double
    quotes, "" inside them is a quote), trimmed of spaces, and an empty field
    becomes NULL.
    """
    data = lines.join(files.select("file_name"), "file_name", "left_semi").filter(F.col("line_no") >= 2)
    row = data.withColumn("_fields", F.transform(csv_fields(F.col("line")), lambda f: F.trim(unquote(f))))
    cleaned = [F.nullif(F.get("_fields", F.lit(i)), F.lit("")).alias(name) for i, name in enumerate(TRADE_FIELDS)]
    return row.select(
        *cleaned,
        F.col("file_name").alias("_source_file"),
        (F.col("line_no") - 1).cast("bigint").alias("_source_row_number"),
        F.col("file_modified_at").cast("timestamp_ntz").alias("_source_file_modified_at"),
        F.lit(run_id).alias("_load_run_id"),
        F.lit(as_utc(loaded_at)).cast("timestamp").alias("_loaded_at"),
    )
