"""Exact duplicates by sorting the texts themselves.

Texts are compared without white space.  Sampled splitters range-partition
them, an external sort inside each partition places equal texts next to each
other, and the sorted aggregate compares neighbours in full and keeps one row
of each run.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.session import new_run_folder

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Splitters are sampled to the driver, so the sort starts with a short lead of
# the text; its hash orders the texts that share a lead.
LEAD_CHARACTERS = 24


def without_white_space(text: Column) -> Column:
    """The text without any character of ``WHITE_SPACE``; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def _digest(column: str) -> Column:
    # Never null, which spares the join a filter that would digest every text once more.
    return F.coalesce(F.sha2(column, 256), F.lit(""))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", longest: bool = True) -> DataFrame:
    """One row per row of ``docs`` with the group of equal texts it belongs to.

    Columns: the identifier, ``keep_id`` (the row that stays), ``group_size``,
    ``kept`` and ``text_sha256`` of the text without white space.  The row with
    the longest original text stays, then the smallest identifier; with
    ``longest=False`` only the identifier counts.  A null text counts as empty.
    A row without an identifier stays only if its whole group has none, and
    repeated rows of one identifier are kept or dropped together.  Other columns
    of ``docs`` are not read.

    A text that fills more than a quarter of an average partition's share of
    rows is dealt over all partitions and sorted there in parts; fewer than four
    texts per partition can be that frequent, which bounds the broadcast.  The
    runs of one text then meet by digest, one row for each partition.  The hash
    and digest of every text and the groups are written to the shared work folder.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        F.col(id_column).alias("id"),
        (F.length(F.coalesce(F.col(text_column), F.lit(""))) if longest else F.lit(0)).alias("length"),
        without_white_space(F.col(text_column)).alias("content"),
    ).withColumn("hash", F.xxhash64("content"))

    folder = new_run_folder(spark, "content-sort")
    rows.select("id", "hash", _digest("content").alias("text_sha256")).write.parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")
    frequent = (
        digests.groupBy("hash").agg(F.count("*").alias("n")).where(F.col("n") > digests.count() / (4 * parts)).select("hash", F.lit(True).alias("frequent"))
    )
    part = F.when(F.col("frequent"), F.pmod(F.xxhash64("id", F.lit("part")), F.lit(parts))).otherwise(0)
    order = [F.col("lead"), F.col("hash"), F.col("part")]
    runs = (
        rows.join(F.broadcast(frequent), "hash", "left")
        .select("id", "length", "content", "hash", part.alias("part"), F.substring("content", 1, LEAD_CHARACTERS).alias("lead"))
        .repartitionByRange(parts, *order)
        .groupBy("lead", "hash", "part", "content")
        # The complement of an identifier orders the other way round and never overflows.
        .agg(F.max(F.struct("length", F.bitwise_not(F.col("id")).alias("inverse"))).alias("best"), F.count("*").alias("n"))
        .select(_digest("content").alias("text_sha256"), "best", "n")
    )
    groups = runs.groupBy("text_sha256").agg(F.bitwise_not(F.max("best")["inverse"]).alias("keep_id"), F.sum("n").alias("group_size"))
    # Read back as a table, so that the join can split a text with very many copies.
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    return digests.join(groups, "text_sha256").select(F.col("id").alias(id_column), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts; rows without an identifier stay."""
    dropped = exact_duplicates(docs, id_column, text_column).where(~F.col("kept")).select(id_column)
    return docs.join(dropped, id_column, "left_anti").select(*docs.columns)
