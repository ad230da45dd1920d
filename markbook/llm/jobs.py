"""Corpus jobs: each takes a session and the folder of input tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.llm import byte_bpe, content_sort, disclosure, near_duplicates, page_templates, sharding, templates, token_counts, token_store, toxicity, warc_bundles
from markbook.session import new_run_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of equal texts it belongs to and the one that stays."""
    return content_sort.exact_duplicates(_table(spark, root, "documents"))


def shuffled_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in a uniform shuffle over eight shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = _table(spark, root, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shuffle_into_shards(rows).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its component of near duplicates: three-word shingles, similarity 0.85 or more."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), shingle_words=3, percent=85)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds 4,096 tokens."""
    return token_counts.token_counts(_table(spark, root, "documents"), _tokenizer_file("piece_bpe_32k.model"), limit=4096)


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token ids to ORC files, and return what the files hold per document."""
    path = f"{new_run_folder(spark, 'tokens')}/ids"
    token_store.write_token_files(_table(spark, root, "documents"), path, _tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_store.token_index(spark, path)


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return byte_bpe.encode_and_decode(_table(spark, root, "documents"), _tokenizer_file("byte_bpe_multi_50k.tiktoken")).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other numbers, names or units."""
    return templates.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC bundles, and return what the bundles hold per page."""
    folder = new_run_folder(spark, "warc")
    return warc_bundles.read_bundles(warc_bundles.write_bundles(_table(spark, root, "pages"), folder), folder)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score, by a model trained on the labelled documents that are not held out."""
    docs = _table(spark, root, "documents")
    return toxicity.score_documents(docs, toxicity.train(docs, _table(spark, root, "labels")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return page_templates.extract_text(_table(spark, root, "pages"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Every document's direct identifiers, counted and digested, and all its spans of personal data."""
    found = disclosure.personal_data(_table(spark, root, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(kind) for kind in ("email", "ip", "card", "phone")]
    direct = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *counts, F.sha2(listed(direct), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
