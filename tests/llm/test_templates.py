"""Leaked benchmark items: planted copies are found, other texts are left alone."""

import random

from markbook.llm.templates import find_leaks

# Made up for the test.
ITEMS = [
    (1, "Anna buys 12 apples and 3 pears for Bert. How many apples does Anna keep if Bert takes 3 of them?"),
    (2, "the quick brown fox jumps over the lazy dog while it rains"),
    (3, None),
    (4, ""),
    (5, "two words"),
]
FILL = "some other words come first and then "


def docs():
    question = ITEMS[0][1]
    return [
        (10, FILL + question + " and more"),
        (11, FILL + question.replace("12", "1,250").replace("3", "7").replace("Anna", "Clara").replace("Bert", "Émil")),
        # The same name stands for two others: not the same question.
        (12, FILL + "Clara buys 12 apples and 3 pears for Doris. How many apples does Emil keep if Frank takes 9 of them?"),
        (13, "THE quick,%%% brown### fox jumps over\nthe lazy dog while it rains"),
        (14, "the quick brown fox sleeps all day"),
        (15, None),
        (16, ""),
        (17, "two words"),
        (18, "two words more"),
        (None, question),
        (19, "long text " * 200_000 + ITEMS[1][1]),
        (13, "a repeated identifier"),
    ]


def test_planted_items(spark):
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs()], "doc_id long, text string, item_id string").repartition(3)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(frame, items).collect()}
    assert got == {(10, 1), (11, 1), (13, 2), (17, 5), (19, 2)}


def test_copies_with_a_run_of_repeated_numbers(spark):
    # Made up for the test: lists of zeros and ones, with a table of numbers elsewhere in the document.
    rng = random.Random(2)
    rows = [(i, f"sort the list {' '.join(rng.choice('01') for _ in range(20))} and return it") for i in range(20)]
    docs = [(i, f"{FILL}{text} today {'4 5 6 ' * 50}") for i, text in rows]
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(rows, "item_id long, text string"))
    assert {(i, i) for i in range(20)} <= {(r.doc_id, r.item_id) for r in got.collect()}


def test_copies_in_other_case(spark):
    docs = [(1, FILL + ITEMS[0][1].lower()), (2, FILL.upper() + ITEMS[0][1].upper())]
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(1, 1), (2, 1)}


def test_empty_tables(spark):
    items, none = spark.createDataFrame(ITEMS, "item_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    assert find_leaks(none, items).count() == 0
    assert find_leaks(spark.createDataFrame(docs(), "doc_id long, text string"), items.where("item_id > 9")).count() == 0
