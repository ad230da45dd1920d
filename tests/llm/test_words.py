"""Texts of one batch never touch each other: each gives the same features and templates as alone."""

import random

import numpy as np

from markbook.llm.templates import template_words
from markbook.llm.toxicity import text_features


def joined(texts):
    parts = [text.encode() for text in texts]
    return np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], np.cumsum([len(part) for part in parts])]).astype(np.int64)


def test_neighbouring_texts_change_nothing():
    rng = random.Random(6)
    for _ in range(500):
        texts = ["".join(rng.choices(["!", "?", ".", ",", "3", "5", " ", "Ann", "km", "FINE", "é"], k=rng.randint(1, 6))) for _ in range(5)] + [""]
        rng.shuffle(texts)
        features, rows = text_features(*joined(texts))
        template, values, first = template_words(*joined(texts))
        for i, text in enumerate(texts):
            if text:
                alone, _ = text_features(*joined([text]))
                assert sorted(features[rows == i]) == sorted(alone), texts
                words = slice(first[i], first[i + 1])
                assert [part.tolist() for part in template_words(*joined([text]))[:2]] == [template[words].tolist(), values[words].tolist()], texts
