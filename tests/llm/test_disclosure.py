"""Personal data: direct identifiers against the plain patterns, and words that give an identifier away.  All persons and numbers are made up."""

import random
import re

from markbook.llm.disclosure import identifiers, personal_data, sanitise


def plain_identifiers(text):
    def digits(m):
        return re.sub("[^0-9]", "", m.group())

    def luhn(number):
        return sum(int(d) if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for i, d in enumerate(reversed(number))) % 10 == 0

    found = [(m.start(), 0, "email", m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, "ip", m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(part) <= 255 for part in m.group().split("."))]
    found += [(m.start(), 2, "card", m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 12 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [(m.start(), 3, "phone", m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_identifiers_equal_the_plain_patterns():
    rng = random.Random(2)
    parts = ["a", "b@c.de", "@", ".", "..", "-", " ", "+", "+1 (200) 555-0100", "4111 1111-1111 1111", "1.2.3.4", "0255", "256", "7", "12", "é", "_", "@x.y", "\n", "378282246310005"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert identifiers(text) == plain_identifiers(text), text
    assert identifiers("1" * 200_000 + "a" * 200_000 + "@") == []


def corpus(spark):
    rng = random.Random(3)
    words = [a + b for a in ("ba", "ko", "mi", "ru") for b in ("lo", "ne", "ta", "si", "du")]
    filler = lambda: " ".join(rng.choices(words, k=6))
    rows = [(i, f"{filler()} {filler()}") for i in range(400)]
    rows += [(400 + i, f"{filler()} Quillfeather, file AB-{7000 + i}, wrote from q.f@mail.example {filler()}") for i in range(6)]
    rows += [(500, "Mr Quillfeather came."), (501, ""), (502, None), (503, "balo @ mine"), (503, "+49 30 5550 1234")]
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, id string")


def test_words_that_stand_only_near_an_identifier_are_revealing(spark):
    docs = corpus(spark)
    spans = [(r["doc_id"], [tuple(s) for s in r["spans"]]) for r in personal_data(docs).collect()]
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(spans) == docs.count()
    for name, found in spans:
        if name < 400 or name in (501, 502):
            assert found == []
        elif name < 500:
            marked = [(kind, texts[name][start:end]) for kind, start, end in found]
            assert ("term", "Quillfeather") in marked and ("email", "q.f@mail.example") in marked
    assert dict(spans)[500] == [("term", 3, 15)]
    assert sorted(len(found) for name, found in spans if name == 503) == [0, 1]


def test_sanitised_texts(spark):
    clean = {r["doc_id"]: r["text"] for r in sanitise(corpus(spark)).collect()}
    assert clean[500] == "Mr [...] came." and clean[501] == clean[502] == ""
    assert not any("Quillfeather" in text or "@mail" in text for text in clean.values())
    assert "[email]" in clean[400]
    assert personal_data(corpus(spark).limit(0)).count() == 0
