"""Toxicity: accuracy on held-out texts, and defined scores for odd rows.

All texts are made up for the test.
"""

import random

import numpy as np

from markbook.llm.toxicity import drop_toxic, fit, held_out, posterior_labels, score_documents, train


def corpus(n=600, seed=5):
    rng = random.Random(seed)
    docs, labels = [], []
    for i in range(n):
        words = ["".join(rng.choices("aeioulmnrst", k=rng.randrange(2, 9))) for _ in range(120)]
        toxic = i % 6 == 0
        if toxic:
            for _ in range(5):
                words[rng.randrange(120)] = rng.choice(["worthless", "grumblekin", "grumbleth", "zorkface"])
        docs.append((i, " ".join(words), "en", None))
        labels.append((i, int(toxic)))
    return docs, labels


SCHEMA = "doc_id long, text string, lang string, score string"


def test_held_out_accuracy_and_odd_rows(spark):
    rows, marks = corpus()
    rows += [(1000, None, None, None), (1001, "", None, None), (1002, "what a pile of words " * 50_000, None, None), (None, "worthless zorkface grumblekin", None, None)]
    docs, labels = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([*marks, (None, 1), (1000, None)], "doc_id long, toxic int")
    model = train(docs, labels)
    got = {r.doc_id: r for r in score_documents(docs, model).collect()}
    assert len(got) == len(rows)
    unseen = [(got[i].predicted, toxic) for i, toxic in marks if got[i].held_out]
    assert len(unseen) > 80 and np.mean([a == b for a, b in unseen]) >= 0.97
    assert got[1000].score == got[1001].score < 0.5 and got[1002].predicted == 0 and got[None].predicted == 1

    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.predicted == 0}


def test_held_out_labels_are_never_used(spark):
    rows, marks = corpus(200)
    docs = spark.createDataFrame(rows, SCHEMA)
    aside = {r.doc_id for r in docs.where(held_out()).collect()}
    first, second = (train(docs, spark.createDataFrame([(i, 1 - t if flip and i in aside else t) for i, t in marks], "doc_id long, toxic int")) for flip in (False, True))
    assert np.array_equal(first.features, second.features) and np.allclose(first.weights, second.weights)


def test_without_labels_the_lexicon_decides(spark):
    docs = spark.createDataFrame([(1, "you are a worthless idiot", "en", None), (2, "a fine day", "en", None)], SCHEMA)
    model = train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.doc_id: r.predicted for r in score_documents(docs, model).collect()} == {1: 1, 2: 0}
    assert score_documents(docs.limit(0), model).count() == 0


def test_repeated_voters_do_not_outvote_the_label():
    rng = np.random.RandomState(0)
    labels = (rng.rand(400) < 0.3).astype(int)
    good = (labels == 1) & (rng.rand(400) < 0.8)
    noise = rng.rand(400) < 0.3
    posterior = posterior_labels(np.column_stack([good, *[noise] * 30]).astype(float), labels)
    assert np.mean((posterior > 0.5) == (labels == 1)) > 0.97


def test_one_kind_of_label_only():
    assert len(fit([np.array([5], np.uint64)], np.array([0]), 0.0).features) > 5
