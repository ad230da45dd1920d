"""Benchmark questions hidden in a corpus, also with other numbers, names or units.

Numbers, names and units become typed placeholders.  Windows of the remaining
template, and of the plain words, are hashed and joined with those of the benchmark.  A question that was
only re-parameterised keeps its template, and each of its values is replaced by
the same other value throughout; the slots of the matching windows show that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.llm.words import continues, letters_and_digits, sequences, span_hashes, text_slices, word_spans
from markbook.session import new_run_folder

WINDOW_WORDS = 5
# Windows of an item whose shifts differ by at most half of this are taken as one occurrence.
PLACE_WORDS = 32
# Words taken as a unit where they follow a number.
UNITS = """
    mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers
    mg g kg t oz lb lbs gram grams kilogram kilograms pound pounds ounce ounces ton tons
    ml l liter liters litre litres gallon gallons
    s ms min h hr second seconds minute minutes hour hours day days week weeks month months year years
    percent dollars euros cents usd eur gbp mph kmh degrees
""".split()

# The filter keeps one bit for each value of a hash's upper 24 bits, 2 MB whatever the benchmark's size.
FILTER_BITS = 24

_DIGIT = np.isin(np.arange(256), [*range(ord("0"), ord("9") + 1)])
_CAPITAL = np.isin(np.arange(256), [*range(ord("A"), ord("Z") + 1)])
_ENDS_SENTENCE = np.isin(np.arange(256), [ord(c) for c in ".!?:\n"])
_NUMBER, _UNIT, _NAME = np.uint64(1), np.uint64(2), np.uint64(3)


def _hashes_of(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    starts, ends, _ = word_spans(letters_and_digits(data), np.array([0, len(data)]))
    return span_hashes(data, starts, ends)


_UNIT_HASHES = _hashes_of(UNITS)


def template_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every template word, of the word itself, and the first word of each row; the two differ at placeholders.

    A number starts with a digit and may hold points and commas between digits.  A
    name is a capitalised word that does not start a sentence.
    """
    word = letters_and_digits(data)
    digit = _DIGIT[data]
    joined = continues(data, offsets)
    word[1:-1] |= digit[:-2] & digit[2:] & np.isin(data[1:-1], [ord("."), ord(",")]) & joined[1:-1] & joined[2:]
    starts, ends, first = word_spans(word, offsets)
    values = span_hashes(data, starts, ends)

    number = digit[starts]
    follows = np.ones(len(starts), bool)
    follows[first[:-1][first[:-1] < len(starts)]] = False
    unit = follows & np.concatenate([[False], number[:-1]])[: len(starts)] & np.isin(values, _UNIT_HASHES)
    stops = np.concatenate([[0], np.cumsum(_ENDS_SENTENCE[data])])
    gap = np.concatenate([[0], ends[:-1]])[: len(starts)]
    second = data[np.minimum(starts + 1, len(data) - 1)]
    capital = _CAPITAL[data[starts]] | ((data[starts] == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    name = capital & follows & (stops[starts] == stops[gap])

    template = values.copy()
    for placeholder, at in ((_NAME, name), (_UNIT, unit), (_NUMBER, number)):
        template[at] = placeholder
    return template, values, first


def _windows(length: int, wanted: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Template and plain windows of each text, only those the filter lets through if there is one.

    Plain windows find copies in which other case hides or adds names.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id")
            for row, data, offsets in text_slices(batch.column("text")):
                template, values, first = template_words(data, offsets)
                hashes, begin, at = sequences(template, first, length)
                plain, _, _ = sequences(values, first, length)
                other = np.flatnonzero(plain != hashes)
                run = np.concatenate([np.arange(len(hashes)), other])
                hashes = np.concatenate([hashes, plain[other]])
                if wanted is not None:
                    bit = hashes >> np.uint64(64 - FILTER_BITS)
                    kept = np.flatnonzero((wanted[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1))
                    run, hashes = run[kept], hashes[kept]
                else:
                    values = np.where(template != values, values, np.uint64(0))
                owner = np.searchsorted(begin, run, side="right") - 1
                padded = np.concatenate([values, np.zeros(length, np.uint64)])
                slots = padded[at[run][:, None] + np.arange(length)].reshape(-1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(row + owner)),
                        pa.array(hashes.view(np.int64)),
                        pa.array(at[run] - first[owner]),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(run) + 1, dtype=np.int32) * length), pa.array(slots)),
                    ],
                    ["id", "window", "position", "slots"],
                )

    return windows


def _filter(items: DataFrame) -> np.ndarray:
    """The bits of all benchmark windows, put together by Spark; at most 2^18 rows reach the driver."""
    bits = items.selectExpr(f"shiftrightunsigned(window, {70 - FILTER_BITS}) as place", f"shiftleft(1L, cast(shiftrightunsigned(window, {64 - FILTER_BITS}) & 63 as int)) as bit")
    wanted = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    for row in bits.groupBy("place").agg(F.bit_or("bit").alias("bits")).toLocalIterator():
        wanted[row["place"]] = np.int64(row["bits"]).view(np.uint64)
    return wanted


def find_leaks(docs: DataFrame, items: DataFrame, percent: int = 80, item_column: str = "item_id", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that hold an item of ``items``, word for word or with other values.

    One row per document and item, for the occurrence that covers most of the item:
    both identifiers, ``coverage`` (the share of the item's windows found there) and ``consistency`` (how far each
    value of the item is replaced by one value throughout, 1 without placeholders);
    both are at least ``percent`` / 100.

    Rows without an identifier and null or empty texts are not searched and not
    searched for.  Repeated rows of one identifier count as one document.  An item
    of fewer than five words is found only in a text of just these words.  Other
    columns are not read.
    """
    folder = new_run_folder(docs.sparkSession, "templates")
    schema = "id long, window long, position long, slots array<long>"

    def texts(table: DataFrame, column: str) -> DataFrame:
        return table.select(F.col(column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")

    texts(items, item_column).mapInArrow(_windows(WINDOW_WORDS, None), schema).write.parquet(f"{folder}/items")
    items = docs.sparkSession.read.parquet(f"{folder}/items")
    found = texts(docs, id_column).mapInArrow(_windows(WINDOW_WORDS, _filter(items)), schema)
    matches = found.alias("d").join(items.alias("i"), "window").selectExpr(
        "d.id as doc", "i.id as item", "i.position as position", "d.position - i.position as shift", "filter(zip_with(i.slots, d.slots, (old, new) -> struct(old, new)), s -> s.old != 0) as slots"
    )
    # Words put in or left out move the rest of an item a little, so nearby shifts are one occurrence:
    # two rows of places, half a place apart.  Each window counts where most of the item matches.
    shifts = matches.groupBy("doc", "item", "shift").agg(F.collect_set(F.struct("position", "slots")).alias("found"))
    places = F.explode(F.expr(f"array(2 * floor(shift / {PLACE_WORDS}), 2 * floor((shift + {PLACE_WORDS // 2}) / {PLACE_WORDS}) + 1)")).alias("place")
    placed = shifts.select("doc", "item", "shift", places, F.size("found").alias("support"), F.explode("found").alias("match"))
    best = placed.groupBy("doc", "item", "place", "match.position").agg(F.max_by("match.slots", F.struct("support", "shift")).alias("slots"))
    windows = items.groupBy(F.col("id").alias("item")).agg((F.max("position") + 1).alias("windows"))
    (
        best.groupBy("doc", "item", "place")
        .agg(F.count("*").alias("found"), F.flatten(F.collect_list("slots")).alias("slots"))
        .join(windows, "item")
        .where(100 * F.col("found") >= percent * F.col("windows"))
        .select("doc", "item", "place", (F.col("found") / F.col("windows")).alias("coverage"), "slots")
        .write.parquet(f"{folder}/occurrences")
    )
    covered = docs.sparkSession.read.parquet(f"{folder}/occurrences")

    values = covered.select("doc", "item", "place", F.explode("slots").alias("slot")).groupBy("doc", "item", "place", "slot.old", "slot.new").agg(F.count("*").alias("n"))
    agreed = (
        values.groupBy("doc", "item", "place", "old")
        .agg(F.max("n").alias("most"), F.sum("n").alias("n"))
        .groupBy("doc", "item", "place")
        .agg((F.sum("most") / F.sum("n")).alias("consistency"))
    )
    return (
        covered.drop("slots")
        .join(agreed, ["doc", "item", "place"], "left")
        .withColumn("consistency", F.coalesce("consistency", F.lit(1.0)))
        .where(F.col("consistency") * 100 >= percent)
        .groupBy("doc", "item")
        .agg(F.max(F.struct("coverage", "consistency")).alias("best"))
        .select(F.col("doc").alias(id_column), F.col("item").alias(item_column), "best.coverage", "best.consistency")
    )
