"""Personal data in texts: direct identifiers, and the words that give them away.

Email addresses, IP addresses, card and phone numbers are found by their form.
Other words can reveal the same person: a name or a customer number that appears
wherever one address does.  How much a word tells about an identifier is measured
over the whole corpus.  With ``D`` documents, of which ``D(e)`` hold the identifier
and ``D(w)`` the word, the identifier needs ``log(D / D(e))`` of information to be
singled out, and seeing the word provides ``log(D D(e, w) / (D(e) D(w)))`` of it.
A word that provides ``threshold`` of what is needed is taken out, in all texts.
One with digits is first generalised by masking them, if the masked form tells less.

A word must stand near the identifier in several different surroundings, so that
copies of one text do not make its words suspicious.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.session import new_run_folder

KINDS = ("email", "ip", "card", "phone", "term")

# Runs that cannot begin a match are taken whole, which keeps the search linear.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?+")
_IP = re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

# A word is a run of ASCII letters and digits and of all characters beyond ASCII.
OTHER_ASCII = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = re.compile(f"[^{OTHER_ASCII}]+")

NEAR_WORDS = 12
MIN_SURROUNDINGS = 3
THRESHOLD = 0.9


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """All (kind, start, end) of direct identifiers, by start and then by kind."""
    found = []
    if "@" in text:
        found += [("email", *m.span()) for m in _EMAIL.finditer(text) if "@" in m.group()]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            parts = [part.lstrip("0") for part in m.group().split(".")]
            if len(parts) == 4 and all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
                found.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            digits = _NOT_DIGIT.sub("", m.group())
            if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m.group())) <= 15]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def _texts(batch: pa.RecordBatch) -> Iterator[str]:
    return (value.as_py() for value in batch.column("text"))


def _nearby_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(identifier, word, surroundings) for the words near each identifier, once per text; the empty word stands for the identifier itself."""
    for batch in batches:
        rows = []
        for text in _texts(batch):
            near = set()
            spans = identifiers(text)
            for kind, start, end in spans:
                # A word takes up to 40 characters here; the cut only bounds the work beside very long runs.
                before = [m.group() for m in _WORD.finditer(text, max(0, start - 40 * NEAR_WORDS), start)][-NEAR_WORDS:]
                after = [m.group() for m in _WORD.finditer(text, end, end + 40 * NEAR_WORDS)][:NEAR_WORDS]
                value = text[start:end].lower() if kind == "email" else _NOT_DIGIT.sub("." if kind == "ip" else "", text[start:end])
                surroundings = " ".join(before[-2:] + after[:2])
                near |= {(f"{kind}:{value}", word, surroundings) for word in ["", *before, *after]}
            rows += near
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.string()) for column in (zip(*rows) if rows else ([], [], []))], ["identifier", "word", "surroundings"])


def _distinct_words(text: Column) -> Column:
    return F.array_distinct(F.split(text, f"[{OTHER_ASCII}]+"))


def _masked(word: Column) -> Column:
    return F.regexp_replace(word, "[0-9]", "#")


def revealing_words(docs: DataFrame, text_column: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Lower-case ``word``s that reveal an identifier, with the ``general`` form to put in their place (null: none)."""
    text = docs.select(F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    near = text.where(F.col("text").rlike("[0-9@]")).mapInArrow(_nearby_words, "identifier string, word string, surroundings string")
    near = near.groupBy("identifier", F.lower("word").alias("word"), F.xxhash64(F.lower("surroundings")).alias("surroundings")).agg(F.count("*").alias("docs"))
    counts = text.select(F.explode(_distinct_words(F.lower("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("with_word"))
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "disclosure")
    near.write.parquet(f"{folder}/near")
    counts.write.parquet(f"{folder}/counts")
    near, counts = spark.read.parquet(f"{folder}/near"), spark.read.parquet(f"{folder}/counts")

    # An identifier without enough surroundings has no word with enough either.
    rare = near.where("word = ''").groupBy("identifier").agg(F.sum("docs").alias("with_identifier"), F.count("*").alias("places")).where(F.col("places") >= MIN_SURROUNDINGS)
    words = near.where("word != ''").join(rare.select("identifier", "with_identifier"), "identifier")
    total = text.count()

    def revealing(words: DataFrame, counts: DataFrame) -> DataFrame:
        both = words.groupBy("identifier", "word", "with_identifier").agg(F.sum("docs").alias("with_both"), F.countDistinct("surroundings").alias("places"))
        needed = F.log(F.lit(float(total)) / F.col("with_identifier"))
        missing = F.log(F.greatest(F.col("with_word") / F.col("with_both"), F.lit(1.0)))
        told = both.where(F.col("places") >= MIN_SURROUNDINGS).join(counts, "word").where((needed > 0) & (missing <= (1 - threshold) * needed))
        return told.select("word").distinct()

    found = revealing(words, counts)
    general = revealing(
        words.where(F.col("word").rlike("[0-9]")).withColumn("word", _masked(F.col("word"))),
        counts.where(F.col("word").rlike("[0-9]")).groupBy(_masked(F.col("word")).alias("word")).agg(F.sum("with_word").alias("with_word")),
    ).select(F.col("word").alias("too_close"))
    masked = _masked(F.col("word"))
    return found.join(general, masked == F.col("too_close"), "left").select("word", F.when(F.col("too_close").isNull() & (masked != F.col("word")), masked).alias("general"))


def _with_revealing_words(docs: DataFrame, id_column: str, text_column: str, threshold: float) -> DataFrame:
    """Rows of (id, text, hits): the revealing words that a text holds, as written, with their general forms.

    The words and the hits are written first.  Their measured size then decides
    whether Spark sends them to every task or joins by key.
    """
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "disclosure")
    revealing_words(docs, text_column, threshold).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    held = rows.select("id", F.explode(_distinct_words(F.col("text"))).alias("written")).join(words, F.lower("written") == F.col("word"))
    held.groupBy(F.col("id").alias("of")).agg(F.collect_set(F.struct("written", "general")).alias("hits")).write.parquet(f"{folder}/hits")
    return rows.join(spark.read.parquet(f"{folder}/hits"), F.col("id").eqNullSafe(F.col("of")), "left").select("id", "text", "hits")


def _spans(text: str, hits: dict[str, str | None]) -> list[tuple[str, int, int]]:
    """Direct identifiers, and the revealing words outside them."""
    found = identifiers(text)
    if not hits:
        return found
    terms, at, covered = [], 0, 0
    for m in _WORD.finditer(text):
        while at < len(found) and found[at][1] < m.end():
            covered = max(covered, found[at][2])
            at += 1
        if m.group() in hits and m.start() >= covered:
            terms.append(("term", *m.span()))
    return sorted(found + terms, key=lambda span: (span[1], KINDS.index(span[0])))


def _hits(batch: pa.RecordBatch) -> Iterator[dict[str, str | None]]:
    return ({hit["written"]: hit["general"] for hit in value.as_py() or ()} for value in batch.column("hits"))


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Per row: the identifier and ``spans``, an array of (kind, start, end) in code points, the end exclusive.

    Kinds are email, ip, card and phone for direct identifiers and term for revealing
    words.  Spans are ordered by start and then by kind.  Null and empty texts have
    none.  Rows keep their number; if an identifier is repeated, its rows share the
    revealing words.  Other columns are not read.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), span)) for span in _spans(text, hits)] for text, hits in zip(_texts(batch), _hits(batch))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, kind)], ["id", "spans"])

    rows = _with_revealing_words(docs, id_column, text_column, threshold)
    return rows.mapInArrow(find, f"id {rows.schema['id'].dataType.simpleString()}, spans array<struct<kind: string, start: bigint, end: bigint>>").withColumnRenamed("id", id_column)


def sanitise(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Per row: the identifier and the text without personal data.

    A direct identifier becomes its kind in brackets; where several overlap, the first
    one names them all.  A revealing word becomes its general form or ``[...]``.
    """
    def clean(text: str, hits: dict[str, str | None]) -> str:
        parts, at = [], 0
        for kind, start, end in _spans(text, hits):
            if start >= at:
                parts += [text[at:start], (hits[text[start:end]] or "[...]") if kind == "term" else f"[{kind}]"]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(map(clean, _texts(batch), _hits(batch)), pa.string())], ["id", "text"])

    rows = _with_revealing_words(docs, id_column, text_column, threshold)
    return rows.mapInArrow(replace, f"id {rows.schema['id'].dataType.simpleString()}, text string").withColumnsRenamed({"id": id_column, "text": text_column})
