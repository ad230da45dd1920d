"""Grouping of spelling variants: words one edit apart, each led to its most frequent form.

One replaced letter moves one unit of a word's letter counts, and one inserted letter
adds one.  So words are placed by their letter counts, and a k-d tree finds the places
one edit away: a cut of the tree is crossed only by a word whose count lies beside it,
which leaves out all boxes further away.  Words at such places are then compared letter
by letter.

The words of each length have a tree of their own.  Its upper part, learnt from a bounded
sample, deals the words to cells that tasks search in parallel; each cell has a lower part
over all its words.  A word is stored in one cell and looked for in every cell of its own
length and of the next one where its neighbours can be.  A cell that holds too many words
at one place is divided by hash, and the words looked for visit all its parts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.session import new_run_folder

# Words are runs of A-Z, a-z and À-ÿ, which all fit into one byte of ISO 8859-1.  The
# pattern between them names what it matches: its negated form takes eight times as long.
BETWEEN_WORDS = r"[\x00-@\[-`{-¿Ā-\x{10FFFF}]+"

MIN_LETTERS = 5
MIN_COUNT = 3
# The form of a word must be this many times as frequent.
FORM_FACTOR = 2

SAMPLE_WORDS = 200_000
CELL_WORDS = 30_000
BOX_PLACES = 24
SEARCH_WORDS = 10_000
BLOCK_BYTES = 1 << 25

_BIT = np.uint64(1) << (np.arange(256) % 64).astype(np.uint64)


def _letters(words: np.ndarray) -> np.ndarray:
    """The letters of equally long words, one row each."""
    return words.view(np.uint8).reshape(len(words), -1)


def _counts(letters: np.ndarray) -> np.ndarray:
    """How often each word has each letter; one row per letter."""
    rows = np.repeat(np.arange(len(letters)), letters.shape[1])
    return np.bincount(letters.ravel().astype(np.int64) * len(letters) + rows, minlength=256 * len(letters)).reshape(256, -1).astype(np.int32)


def _grow(counts: np.ndarray, rows: np.ndarray, size: int, boxes: list[np.ndarray]) -> tuple | int:
    """A k-d tree over ``rows``: (letter, cut, node up to the cut, node over it), or the number of a box."""
    if len(rows) > size:
        letter = int(np.argmax(counts[:, rows].var(axis=1)))
        here = counts[letter, rows]
        cut = min(int(np.median(here)), int(here.max()) - 1)
        if here.min() <= cut:
            return letter, cut, _grow(counts, rows[here <= cut], size, boxes), _grow(counts, rows[here > cut], size, boxes)
    boxes.append(rows)
    return len(boxes) - 1


def _reach(node: tuple | int, counts: np.ndarray, rows: np.ndarray, gains: np.ndarray, loses: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Boxes with the rows that get there if they may gain one letter, lose one letter, or both."""
    if not len(rows):
        return
    if isinstance(node, int):
        yield node, rows
        return
    letter, cut, low, high = node
    over = counts[letter, rows] - cut
    stays = over <= 0
    able = stays | (loses & (over == 1))
    yield from _reach(low, counts, rows[able], gains[able], (loses & stays)[able])
    able = ~stays | (gains & (over == 0))
    yield from _reach(high, counts, rows[able], (gains & ~stays)[able], loses[able])


class _Places:
    """Sorted words of one length, and the different letter counts among them."""

    def __init__(self, words: np.ndarray, n: np.ndarray):
        order = np.argsort(words)
        self.words, self.n = words[order], n[order]
        self.letters = _letters(self.words)
        alike = np.sort(self.letters, axis=1).view(words.dtype).ravel()
        _, first, place = np.unique(alike, return_index=True, return_inverse=True)
        self.counts = _counts(self.letters[first])
        self.present = np.bitwise_or.reduce(_BIT[self.letters[first]], axis=1)
        self.members = np.argsort(place, kind="stable")
        self.begin = np.searchsorted(place[self.members], np.arange(len(first) + 1))
        self.tree = None

    def grow(self) -> None:
        self.boxes: list[np.ndarray] = []
        self.tree = _grow(self.counts, np.arange(len(self.present)), BOX_PLACES, self.boxes)


def _near_places(stored: _Places, sought: _Places, longer: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of places one edit apart, with the letter that the sought words lose (0: none) and the one they gain."""
    every = np.arange(len(sought.present))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for box, rows in _reach(stored.tree, sought.counts, every, np.ones(len(every), bool), np.full(len(every), not longer)):
        there = stored.boxes[box]
        a, b = np.nonzero(np.bitwise_count(sought.present[rows, None] ^ stored.present[there]) <= 2 - longer)
        found.append((rows[a], there[b]))
    a, b = (np.concatenate(part) for part in zip(*found))
    lost, gained = np.zeros(len(a), np.uint8), np.zeros(len(a), np.uint8)
    near = np.zeros(len(a), bool)
    for i in range(0, len(a), 1 << 16):
        part = slice(i, i + (1 << 16))
        change = stored.counts[:, b[part]] - sought.counts[:, a[part]]
        near[part] = np.abs(change).sum(axis=0) == 2 - longer
        gained[part], lost[part] = change.argmax(axis=0), 0 if longer else change.argmin(axis=0)
    return a[near], b[near], lost[near], gained[near]


def near_words(stored: _Places, sought: _Places) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (sought, stored) of words one edit apart; stored words are as long as the sought ones or one letter longer."""
    length = sought.letters.shape[1]
    longer = stored.letters.shape[1] > length
    places, _, lost, gained = _near_places(stored, sought, longer)
    members = sought.begin[places + 1] - sought.begin[places]
    ends = np.cumsum(members)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    at, block = 0, max(1, BLOCK_BYTES // (length * length))
    while at < len(places):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + block)))
        size = members[at:stop]
        inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        word = sought.members[np.repeat(sought.begin[places[at:stop]], size) + inside]
        new, old = np.repeat(gained[at:stop], size), np.repeat(lost[at:stop], size)
        letters = sought.letters[word]
        if longer:
            # Beside an equal letter, only the place behind it counts.
            row, place = np.nonzero(np.hstack([letters != new[:, None], np.ones((len(word), 1), bool)]))
            columns = np.arange(length + 1)
            changed = letters[row[:, None], np.minimum(columns - (columns > place[:, None]), length - 1)]
        else:
            row, place = np.nonzero(letters == old[:, None])
            changed = letters[row]
        changed[np.arange(len(row)), place] = new[row]
        wanted = np.ascontiguousarray(changed).view(stored.words.dtype).ravel()
        hit = np.minimum(np.searchsorted(stored.words, wanted), len(stored.words) - 1)
        same = stored.words[hit] == wanted
        found.append((word[row[same]], hit[same]))
        at = stop
    # A place is found once per box and pair, so no pair of words is found twice.
    return tuple(np.concatenate(part) for part in zip(*found))


def _summary(words: _Places, of: np.ndarray, others: _Places, near: np.ndarray) -> pa.RecordBatch:
    """Per word with neighbours: how many there are, and the most frequent one (of equals the first in code-point order)."""
    order = np.lexsort((near, -others.n[near], of))
    named, first, count = np.unique(of[order], return_index=True, return_counts=True)
    best = near[order[first]]
    text = [pa.array([word.decode("latin-1") for word in part.tolist()], pa.string()) for part in (words.words[named], others.words[best])]
    return pa.RecordBatch.from_arrays([text[0], pa.array(count, pa.int64()), pa.array(others.n[best], pa.int64()), text[1]], ["word", "n_near", "near_n", "near"])


def _encoded(words: pa.Array, length: int) -> np.ndarray:
    return np.array([word.encode("latin-1") for word in words.to_pylist()], f"S{length}")


def _search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by cell and part, the stored words first; the words looked for pass by in blocks."""
    cell, stored, waiting = None, None, []
    for batch in batches:
        keys = np.stack([batch.column(name).to_numpy(zero_copy_only=False) for name in ("length", "cell", "part", "sought")], axis=1).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1]) if len(keys) else []
        for start, stop in zip(starts, [*starts[1:], len(keys)]):
            length, sought = int(keys[start][0]), int(keys[start][3])
            if cell != tuple(keys[start][:3]):
                cell, stored, waiting = tuple(keys[start][:3]), None, []
            rows = batch.slice(start, stop - start)
            if not sought:
                waiting.append((_encoded(rows.column("word"), length), rows.column("n").to_numpy()))
                continue
            if not waiting:
                continue
            if stored is None:
                stored = _Places(*(np.concatenate(part) for part in zip(*waiting)))
                stored.grow()
            for i in range(0, len(rows), SEARCH_WORDS):
                part = rows.slice(i, SEARCH_WORDS)
                here = _Places(_encoded(part.column("word"), sought), part.column("n").to_numpy())
                a, b = near_words(stored, here)
                yield _summary(here, a, stored, b)
                if sought < length:
                    yield _summary(stored, b, here, a)


def _upper_trees(vocabulary: DataFrame) -> dict[int, tuple[tuple | int, list[int]]]:
    """Per word length, a tree of cells and the number of parts of each cell, from at most about ``SAMPLE_WORDS`` words."""
    share = min(1.0, SAMPLE_WORDS / max(1, vocabulary.count()))
    sample = vocabulary.where(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20)))).select("word").toPandas()["word"]
    trees = {}
    for length, words in sample.groupby(sample.str.len()):
        counts, boxes = _counts(_letters(_encoded(pa.array(words), length))), []
        tree = _grow(counts, np.arange(len(words)), max(1, int(CELL_WORDS * share)), boxes)
        trees[length] = tree, [int(len(box) / share // CELL_WORDS) + 1 for box in boxes]
    return trees


def _deal(trees: dict[int, tuple[tuple | int, list[int]]]):
    """A function that sends words to the cell that stores them and to the cells that may hold their neighbours."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = np.array(batch.column("word").to_pylist(), object), batch.column("n").to_numpy()
            lengths = np.array([len(word) for word in words], np.int64)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                counts = _counts(_letters(np.array([word.encode("latin-1") for word in words[rows]], f"S{length}")))
                yes, no, every = np.ones(len(rows), bool), np.zeros(len(rows), bool), np.arange(len(rows))
                for target, sought, gains, loses in ((length, 0, no, no), (length, length, yes, yes), (length + 1, length, yes, no)):
                    tree, parts = trees.get(int(target), (0, [1]))
                    for cell, found in _reach(tree, counts, every, gains, loses):
                        found = rows[found]
                        if sought:
                            part = np.tile(np.arange(parts[cell]), len(found))
                            found = np.repeat(found, parts[cell])
                        else:
                            part = np.array([zlib.crc32(word.encode()) % parts[cell] for word in words[found]], np.int64)
                        same = [np.full(len(found), value, np.int64) for value in (target, cell, sought)]
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (same[0], same[1], part, same[2], n[found])] + [pa.array(words[found], pa.string())], ["length", "cell", "part", "sought", "n", "word"])

    return deal


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``word`` and ``n`` of all words with enough letters and occurrences; only A-Z are lower-cased."""
    upper, lower = (bytes(range(ord(a), ord(a) + 26)).decode() for a in "Aa")
    words = docs.select(F.explode(F.split(F.col(text_column), BETWEEN_WORDS)).alias("word")).where(F.char_length("word") >= MIN_LETTERS)
    written = words.groupBy("word").agg(F.count("*").alias("n"))
    return written.groupBy(F.translate("word", upper, lower).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _last_forms(forms: DataFrame, folder: str) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms; each round doubles the steps taken.

    The counts at least double with every form, so chains are short.
    """
    spark, links, step = forms.sparkSession, forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), 0
    while True:
        links.write.parquet(f"{folder}/links-{step}")
        links = spark.read.parquet(f"{folder}/links-{step}")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        on = links.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        links = links.join(on, F.col("root") == F.col("_at"), "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved"))
        step += 1


def spelling_variants(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Every word of the texts that is long and frequent enough, with its main form.

    Returns ``word``; ``form``, its most frequent neighbour by one edit (of equals the
    first in code-point order), if that is at least twice as frequent, else null;
    ``root``, the last of the chain of forms, or the word itself; its count ``n``; the
    number of neighbours ``n_near``; and ``form_n``, the count of the form.  Null texts
    have no words, and no other column is read.
    """
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "spelling")
    count_words(docs, text_column).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    dealt = words.mapInArrow(_deal(_upper_trees(words)), "length long, cell long, part long, sought long, n long, word string")
    cells = dealt.repartition("length", "cell", "part").sortWithinPartitions("length", "cell", "part", "sought")
    found = cells.mapInArrow(_search_cells, "word string, n_near long, near_n long, near string")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= FORM_FACTOR * F.col("n")
    words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("best.less")).alias("form_n")
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    roots = _last_forms(forms.where("form IS NOT NULL"), folder)
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
