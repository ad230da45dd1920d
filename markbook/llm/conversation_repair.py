"""Repair of chat conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is empty, or an optional system turn followed by user and
assistant turns in pairs.  The repair is the cheapest sequence of edits that gets
there: keep a turn (K), give it the role that is due (R), delete it (D), or insert
an empty turn (I).  A branch-and-bound search finds it, and of equally cheap
sequences the one whose letters sort first.

Conversations may have any length.  Faults and places are found by windows over
short digests, the search runs on segments of bounded length in parallel, and the
texts are read once, in order, as a stream: a task holds one letter per turn of a
conversation, never its texts.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_TURNS = 2048

RETYPE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

# What has been written so far: nothing, a system turn, a question without its
# answer, or complete pairs.  Each has one role that is due next.
START, SYSTEM, ASKED, PAIRED = range(4)
DUE = ("user", "user", "assistant", "user")
AFTER_DUE = (ASKED, ASKED, PAIRED, ASKED)
COMPLETE = (START, PAIRED)

WHITE_SPACE = " \t\n\x0b\f\r"
NEVER = float("inf")


def _edits(state: int, role: str, fault: str) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn as (letter, cost, state after it), in the order of their letters."""
    yield "D", DELETE, state
    if fault in "bd":
        return
    extra = CUT_OFF if fault == "t" else 0
    if role == DUE[state][0]:
        yield "K", extra, AFTER_DUE[state]
    elif role == "s" and state == START:
        yield "K", extra, SYSTEM
    yield "R", RETYPE + extra, AFTER_DUE[state]


def _suffix_bounds(turns: list[str], at_end: list[float], closing: bool) -> list[list[float]]:
    """For every place and state, the least that the edits of the remaining turns can cost."""
    def with_inserts(costs: list[float]) -> list[float]:
        for _ in DUE:
            costs = [min(cost, INSERT + costs[AFTER_DUE[state]]) for state, cost in enumerate(costs)]
        return costs

    bounds = [with_inserts(at_end) if closing else at_end]
    for turn in reversed(turns):
        after = bounds[-1]
        bounds.append(with_inserts([min(cost + after[to] for _, cost, to in _edits(state, *turn)) for state in range(4)]))
    return bounds[::-1]


def cheapest_edits(turns: list[str], entry: int = START, exits: Iterable[int] = COMPLETE, closing: bool = True) -> tuple[int, str] | None:
    """The least (cost, letters) that lead from state ``entry`` to one of ``exits``, or None.

    ``turns`` holds two letters per turn: the initial of its role and its fault (b, d,
    t or -).  The search goes depth first over an explicit stack.  It leaves a prefix
    when its cost and the bound of the rest exceed the best repair found, when it
    costs the same and sorts later, or when a better prefix reached the same place
    and state.  Of two equally dear prefixes at one place and state neither begins
    with the other, so the order of the prefixes decides that of the whole repairs.
    Only the last part of a conversation is ``closing`` and may end with insertions.
    """
    bounds = _suffix_bounds(turns, [0 if state in exits else NEVER for state in range(4)], closing)
    best: tuple[float, str] = (NEVER, "")
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, "", 0, entry)]
    while stack:
        cost, letters, at, state = stack.pop()
        bound = cost + bounds[at][state]
        if bound == NEVER or bound > best[0] or (bound == best[0] and letters > best[1]):
            continue
        if (at, state) in reached and reached[at, state] <= (cost, letters):
            continue
        reached[at, state] = (cost, letters)
        if at == len(turns) and state in exits and (cost, letters) < best:
            best = (cost, letters)
        edits = [(letter, price, at + 1, to) for letter, price, to in _edits(state, *turns[at])] if at < len(turns) else []
        if edits or closing:
            edits.append(("I", INSERT, at, AFTER_DUE[state]))
        stack += [(cost + price, letters + letter, to_at, to) for letter, price, to_at, to in sorted(edits, reverse=True)]
    return None if best[0] == NEVER else best


def _segment_options(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest edits of each segment, for every state it may begin and end with."""
    for batch in batches:
        options = []
        for segment, last, code in zip(*(batch.column(name).to_pylist() for name in ("segment", "last", "code"))):
            turns = [code[i : i + 2] for i in range(0, len(code), 2)]
            found = []
            for entry in range(4) if segment else (START,):
                for exits in (COMPLETE,) if last else ((state,) for state in range(4)):
                    if edits := cheapest_edits(turns, entry, exits, last):
                        found.append({"entry": entry, "exit": exits[-1], "cost": edits[0], "letters": edits[1]})
            options.append(found)
        kind = pa.list_(pa.struct([("entry", pa.int32()), ("exit", pa.int32()), ("cost", pa.int64()), ("letters", pa.string())]))
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in ("id", "segment", "code")), pa.array(options, kind)], ["id", "segment", "code", "options"])


def _join_segments(segments: Iterable[list[dict]]) -> tuple[int, str]:
    """The cheapest edits of a whole conversation from those of its segments in order."""
    best = {START: (0, "")}
    for options in segments:
        reached: dict[int, tuple[int, str]] = {}
        for option in options:
            if option["entry"] in best:
                cost, letters = best[option["entry"]]
                edits = (cost + option["cost"], letters + option["letters"])
                reached[option["exit"]] = min(edits, reached.get(option["exit"], edits))
        best = reached
    return min(best.values())


def _replay(letters: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """The repaired turns as (edit, role, text)."""
    state, turns = START, iter(turns)
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        if letter != "K":
            role = DUE[state]
        yield letter, role, text
        state = SYSTEM if state == START and role[0] == "s" else AFTER_DUE[state]


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(identifier, codes, cost, letters, rows) of each conversation; the rows are a stream of (turn, role, text)."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for name, group in itertools.groupby(rows, key=lambda row: row[0]):
        codes, options, first = [], [], None
        for first in group:
            if first[1] is None:
                break
            codes.append(first[2])
            options.append(first[3])
        yield name, "".join(codes), *_join_segments(options), (row[4:] for row in itertools.chain([first], group))


def _place_and_fault(turns: DataFrame) -> DataFrame:
    """One row per segment: the role initial and the fault of its turns, two letters each."""
    ended = F.rtrim("text", F.lit(WHITE_SPACE))
    light = turns.select("id", "turn", "role", "digest", F.when(ended == "", "b").when(~F.substring(ended, -1, 1).isin(".", "!", "?"), "t").otherwise("-").alias("fault"))
    seen = F.row_number().over(Window.partitionBy("id", "role", "digest").orderBy("turn")) > 1
    initial = F.substring("role", 1, 1)
    code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), F.when(seen & (F.col("fault") != "b"), "d").otherwise(F.col("fault")))
    in_order = Window.partitionBy("id").orderBy("turn", "role", "digest", "code")
    placed = light.select("id", "turn", "role", "digest", code.alias("code")).select(
        "id", "code", F.row_number().over(in_order).alias("place"), F.lead("code").over(in_order).isNull().alias("last")
    )
    segment = F.floor((F.col("place") - 1) / SEGMENT_TURNS).cast("long").alias("segment")
    return placed.groupBy("id", segment).agg(
        F.max("last").alias("last"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "code"))), lambda x: x["code"]), "").alias("code")
    )


def _planned(turns: DataFrame, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    """Every conversation's segments with their cheapest edits, followed by its turns in order."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    turns = turns.select(
        F.col(id_column).alias("id"), F.col(turn_column).alias("turn"), F.coalesce(F.col(role_column), F.lit("")).alias("role"), text.alias("text"), F.sha2(text, 256).alias("digest")
    )
    kind = turns.schema["id"].dataType.simpleString()
    options = "array<struct<entry: int, exit: int, cost: bigint, letters: string>>"
    plans = _place_and_fault(turns).mapInArrow(_segment_options, f"id {kind}, segment long, code string, options {options}")
    both = plans.unionByName(turns, allowMissingColumns=True)
    ordered = both.repartition("id").sortWithinPartitions("id", F.col("segment").asc_nulls_last(), "turn", "role", "digest")
    return ordered.select("id", "segment", "code", "options", "turn", "role", "text")


def repair_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """The repaired conversations: identifier, ``place`` from 0, ``edit`` (K, R or I), ``role`` and ``text``.

    Turns are taken in the order of ``turn_column``, nulls first; turns with the same
    number are ordered by role and by the digest of their text.  A turn is blank
    without a character other than white space, a duplicate if an earlier one has its
    role and text, and cut off unless it ends with a full stop, exclamation or question mark.
    Null roles and texts count as empty, a null identifier as one more conversation,
    and a conversation that loses all turns has no rows.  Other columns are not read.
    """
    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, _, _, letters, rows in _conversations(batches):
            turns = enumerate(_replay(letters, (row[1:] for row in rows)))
            while part := list(itertools.islice(turns, 256)):
                yield pa.RecordBatch.from_pylist([{"id": name, "place": place, "edit": edit, "role": role, "text": text} for place, (edit, role, text) in part], schema)

    ordered = _planned(turns, id_column, turn_column, role_column, text_column)
    schema = _arrow_schema(ordered, place=pa.int64(), edit=pa.string(), role=pa.string(), text=pa.string())
    kind = ordered.schema["id"].dataType.simpleString()
    return ordered.mapInArrow(repaired, f"id {kind}, place long, edit string, role string, text string").withColumnRenamed("id", id_column)


def repair_report(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Per conversation: its faults, the cost and letters of its repair, and a digest of the result.

    ``gaps`` counts the turn numbers missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated`` the turns by their first fault; ``illegal`` the
    neighbours whose roles may not follow each other.  ``repaired_sha256`` is the digest
    of the repaired turns as ``role:text``, joined by line feeds.  See
    ``repair_conversations`` for the order of turns and the treatment of nulls.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (_report_row(*conversation) for conversation in _conversations(batches))
        while part := list(itertools.islice(results, 1024)):
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in part], schema)

    ordered = _planned(turns, id_column, turn_column, role_column, text_column)
    schema = _arrow_schema(ordered, **dict.fromkeys(counts, pa.int64()), audit=pa.string(), repaired_sha256=pa.string())
    kind = ordered.schema["id"].dataType.simpleString()
    columns = ", ".join(f"{name} long" for name in counts)
    return ordered.mapInArrow(report, f"id {kind}, {columns}, audit string, repaired_sha256 string").withColumnRenamed("id", id_column)


def _report_row(name: object, codes: str, cost: int, letters: str, rows: Iterable[tuple]) -> tuple:
    numbers = {"first": None, "last": None, "distinct": 0}

    def texts() -> Iterator[tuple[str, str]]:
        for turn, role, text in rows:
            if turn is not None and turn != numbers["last"]:
                numbers["first"] = turn if numbers["first"] is None else numbers["first"]
                numbers["last"] = turn
                numbers["distinct"] += 1
            yield role, text

    digest, turns = hashlib.sha256(), texts()
    for place, (_, role, text) in enumerate(_replay(letters, turns)):
        digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
    gaps = numbers["last"] - numbers["first"] + 1 - numbers["distinct"] if numbers["distinct"] else 0
    roles, faults = codes[::2], codes[1::2]
    illegal = sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in itertools.pairwise(roles))
    return name, gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, letters, digest.hexdigest()


def _arrow_schema(ordered: DataFrame, **columns: pa.DataType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_type

    return pa.schema([("id", to_arrow_type(ordered.schema["id"].dataType)), *columns.items()])
