"""Spelling variants against a comparison of every word with every other.  All words are made up."""

import random
from collections import Counter

import pytest

from markbook.llm import spelling_variants
from markbook.llm.spelling_variants import spelling_variants as variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def plain(texts):
    upper = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    count = Counter("".join(c if c.isascii() and c.isalpha() or "À" <= c <= "ÿ" else " " for c in " ".join(t or "" for t in texts)).translate(upper).split())
    words = {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(others, key=lambda v: (-words[v], v)) for w, others in near.items() if others}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.mark.parametrize("cell, box, sample", [(30_000, 24, 200_000), (40, 2, 300), (3, 1, 200_000)])
def test_equals_all_pairs(spark, monkeypatch, cell, box, sample):
    monkeypatch.setattr(spelling_variants, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling_variants, "BOX_PLACES", box)
    monkeypatch.setattr(spelling_variants, "SAMPLE_WORDS", sample)
    monkeypatch.setattr(spelling_variants, "SEARCH_WORDS", 50)
    rng = random.Random(cell)
    words = ["".join(rng.choices("abcéÉ", k=rng.randint(4, 8))) for _ in range(500)]
    texts = [" ".join(w.title() if rng.random() < 0.1 else w for w in rng.choices(words, weights=[1 / (i + 9) for i in range(500)], k=60)) for _ in range(120)]
    texts += ["a" * 4000 + " " + "a" * 4001, None, "", "12 ×÷×÷× ×÷×÷×-Ω"] * 3
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    got = variants(docs).collect()
    assert len(got) == len({r.word for r in got})
    assert {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == plain(texts)


def test_no_words(spark):
    assert variants(spark.createDataFrame([(None,), ("of a to",)], "text string")).count() == 0
