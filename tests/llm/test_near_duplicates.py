"""Near duplicates against set comparisons of all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from markbook.llm import near_duplicates as nd
from markbook.llm.components import connected_components

SCHEMA = "doc_id long, text string, node string"


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if len(words) >= k else ({tuple(words)} if words else set())


def brute_force(rows, k, percent):
    sets = {i: shingles(t, k) for i, t, _ in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return sorted((i, len(sets[i]), group[i], i == group[i]) for i in sets)


def corpus(n=60, seed=3):
    """Invented texts: families of copies with ever more changed words, and odd rows."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        base = [f"w{rng.randrange(900)}" for _ in range(rng.choice([2, 40, 150]))]
        for _ in range(rng.choice([1, 2, 9])):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(900)}"
            rows.append((len(rows) * 3, " ".join(words), None))
    long = "Ünï  lang\t" * 3 + " ".join(f"t{i}" for i in range(300_000))
    odd = [None, "", " \n\t", "one", "ONE", "one two", "É é", "é É", long, long + " end", " " + long.upper().replace("Ü", "Ü")]
    return rows + [(100_001 + i, text, "x") for i, text in enumerate(odd)]


@pytest.mark.parametrize("k, percent", [(3, 85), (5, 80)])
def test_components_match_brute_force(spark, k, percent):
    rows = corpus()
    got = nd.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3), k, percent)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, k, percent)


@pytest.mark.parametrize("region_texts", [20, 60])
def test_large_regions_match_brute_force(spark, monkeypatch, region_texts):
    monkeypatch.setattr(nd, "REGION_TEXTS", region_texts)
    rng = random.Random(5)
    letter = [f"w{i}" for i in range(200)]
    # Made-up form letters: each differs in one word, a few in so many that only some others are near.
    letters = []
    for i in range(120):
        words = list(letter)
        for _ in range(1 if i % 10 else 5):
            words[rng.randrange(len(words))] = f"name{i}"
        letters.append((500_000 + i, " ".join(words), None))
    rows = [row for row in corpus(20) if len(row[1] or "") < 10_000] + letters
    got = nd.near_duplicates(spark.createDataFrame(rows, SCHEMA), 3, 85)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 3, 85)


def test_empty_table_and_missing_or_repeated_identifiers(spark):
    assert nd.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c d e", None), (7, "a b c d e", None), (7, "a b c d e", None), (8, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in nd.near_duplicates(docs).collect()) == [(0, 0, True), (7, 7, True), (7, 7, True), (8, 8, True)]
    assert nd.drop_near_duplicates(docs).count() == 4


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(500) if i != 250] + [(900, 900)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 if i <= 250 else 251 for i in range(501)}


def test_rows_that_share_an_identifier_are_linked_by_their_own_text(spark):
    shared, unique = " ".join(f"s{i}" for i in range(60)), " ".join(f"u{i}" for i in range(60))
    for rows in ([(7, unique), (7, shared), (9, shared + " end")], [(7, shared), (7, unique), (9, shared + " end")]):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        assert sorted((r.doc_id, r.component_id) for r in nd.near_duplicates(docs).collect()) == [(7, 7), (7, 7), (9, 7)]
    docs = spark.createDataFrame([(5, unique), (5, shared), (3, shared)], "doc_id long, text string")
    assert sorted(map(tuple, nd.drop_near_duplicates(docs).collect())) == [(3, shared), (5, unique)]


def test_large_regions_of_alike_texts_without_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nd, "REGION_TEXTS", 15)
    rng = random.Random(9)
    rows = []
    for i in range(150):
        words = [f"w{k}" for k in range(200)]
        place = rng.randrange(150)
        words[place : place + 30] = [f"own{i}-{k}" for k in range(30)]
        rows.append((i, " ".join(words), None))
    got = nd.near_duplicates(spark.createDataFrame(rows, SCHEMA), 3, 85)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 3, 85)


def test_an_order_is_cut_between_the_least_alike_neighbours():
    common = np.array([0, 3, 1, 8, 8, 0, 8, 8, 8])
    total = np.arange(10)
    assert nd.cut(common, total, 0, 9, 9) == [0]
    assert nd.cut(common, total, 0, 9, 5) == [0, 5]
    assert nd.cut(common, total, 0, 9, 3) == [0, 2, 5, 8]
    assert nd.cut(common, np.append(0, np.full(9, 50).cumsum()), 0, 9, 10) == list(range(9))
