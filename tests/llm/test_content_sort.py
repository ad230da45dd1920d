"""Exact duplicates against a plain dictionary of texts, with odd rows."""

import hashlib
import re

from markbook.llm.content_sort import drop_exact_duplicates, exact_duplicates

ROWS = [
    (5, "a b", "x"),
    (3, "ab", None),
    (9, "a\tb\r\n", "x"),
    (1, "", "x"),
    (2, None, "x"),
    (4, " \x0b\x0c", "x"),
    (6, "a b", "x"),
    (7, "lang " * 20000, "x"),
    (8, "lang" * 20000, "x"),
    (10, "ab", "x"),
    (10, "ab", "x"),
    *[(100 + i, "same text", "x") for i in range(300)],
]
SCHEMA = "doc_id long, text string, hash string"


def expected():
    groups = {}
    for doc_id, text, _ in ROWS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    return sorted(
        (doc_id, min(members)[1], len(members), doc_id == min(members)[1], hashlib.sha256(text.encode()).hexdigest()) for text, members in groups.items() for _, doc_id in members
    )


def test_groups_match_a_dictionary(spark):
    got = exact_duplicates(spark.createDataFrame(ROWS, SCHEMA).repartition(3))
    assert sorted(map(tuple, got.collect())) == expected()


def test_empty_table_and_missing_identifiers(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(None, "a", "x"), (None, "b", "x"), (1, "b", "x")], SCHEMA)
    assert {(r.doc_id, r.keep_id, r.kept) for r in exact_duplicates(docs).collect()} == {(None, None, True), (None, 1, False), (1, 1, True)}


def test_dropping_keeps_one_row_of_each_group_and_all_columns(spark):
    docs = spark.createDataFrame([r for r in ROWS if r[0] != 10], SCHEMA)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [4, 6, 7, 9, 100]
