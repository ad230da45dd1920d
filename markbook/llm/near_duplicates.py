"""Near duplicates by an LSH forest over MinHash signatures.

A text's signature holds one minimum for each of 64 hash functions over its
word shingles.  Each of 16 trees reads the signatures from another starting
function and sorts them.  Neighbours in such an order with a common prefix of four
minima or more are candidates; together they form a region.  Where a region is too
much for one task, it is cut between the neighbours with the shortest common prefix,
level by level, so the depth adapts to how alike the texts are.  Regions are compared
on the exact shingle sets.  What the cuts left apart is then compared with its whole
region, so a large region gives the same components as all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.llm.components import connected_components
from markbook.llm.words import mix, not_space, sequences, span_hashes, text_slices, word_spans
from markbook.session import new_run_folder

HASHES = 64
# Two texts of similarity s share a prefix of 4 in one of the 16 trees with
# probability 1 - (1 - s^4)^16: 0.99999 at 0.85 and 0.9998 at 0.8.
PREFIX = 4
# Minima beyond the prefix that the orders are sorted by.
DEEPER = 8
# What one task compares: so many texts, with so many shingles in all.
REGION_TEXTS = 2_000
REGION_SHINGLES = 2_000_000
# Rows of one region that are held while an order is read.
HELD_ROWS = 200_000
REPRESENTATIVES = 16
BROADCAST_IDS = 1_000_000

_FACTORS = (np.random.RandomState(11).randint(1, 1 << 31, HASHES, dtype=np.int64) * 2 + 1).astype(np.uint32)


SIGNED = ["id", "text_hash", "n_shingles", "set_hash", "signature"]


def _shingle_sets(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, offsets in text_slices(column):
        starts, ends, first = word_spans(not_space(data), offsets)
        shingles, begin, _ = sequences(span_hashes(data, starts, ends), first, length)
        for a, b in zip(begin[:-1], begin[1:]):
            yield np.unique(shingles[a:b])


def _signatures(length: int):
    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, signed = [], [], []
            for shingles in _shingle_sets(batch.column("text"), length):
                sizes.append(len(shingles))
                sums.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
                low = (shingles >> np.uint64(32)).astype(np.uint32)
                # One row of minima at a time keeps the working set in cache.
                signed.append(np.array([(low * f).min() for f in _FACTORS], ">u4").tobytes() if len(low) else None)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(signed, pa.binary())], SIGNED)

    return signatures


def _sets(length: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shingles in _shingle_sets(batch.column("text"), length):
                total = int(shingles.sum(dtype=np.uint64).view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array([len(shingles)], pa.int64()), pa.array([total], pa.int64()), pa.array([shingles.tobytes()], pa.binary())], ["n_shingles", "set_hash", "shingles"])

    return sets


def shared_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many elements each two sets share, counted over blocks of elements."""
    values, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.cumsum(counts > 1) - 1
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = counts[inverse] > 1
    rows, at = rows[shared], place[inverse[shared]]
    order = np.argsort(at, kind="stable")
    rows, at = rows[order], at[order]
    total = np.zeros((len(sets), len(sets)), np.float64)
    for start in range(0, int(at[-1]) + 1 if len(at) else 0, columns):
        a, b = np.searchsorted(at, [start, start + columns])
        block = np.zeros((len(sets), columns), np.float32)
        block[rows[a:b], at[a:b] - start] = 1
        total += block @ block.T
    return np.rint(total).astype(np.int64)


def _links(percent: int):
    def links(table: pa.Table) -> pa.Table:
        """Each text of the region with the smallest one it is linked to, over any number of links."""
        ids = np.array(table.column("node").to_pylist(), np.int64)
        order = np.argsort(ids)
        ids = ids[order]
        column = table.column("shingles").to_pylist()
        sets = [np.frombuffer(column[i], np.uint64) for i in order]
        shared = shared_counts(sets)
        size = np.array([len(s) for s in sets])
        linked = 100 * shared >= percent * (size[:, None] + size[None, :] - shared)
        group = np.full(len(ids), -1)
        for first in range(len(ids)):
            if group[first] < 0:
                reached = np.zeros(len(ids), bool)
                reached[first] = True
                edge = reached.copy()
                while edge.any():
                    edge = linked[edge].any(axis=0) & ~reached
                    reached |= edge
                group[reached] = first
        other = group != np.arange(len(ids))
        return pa.table({"a": ids[group[other]], "b": ids[other]}, pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return links


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's place in every order: a hash of the tree and its first minima, then a byte of each deeper one."""
    for batch in batches:
        minima = np.frombuffer(b"".join(batch.column("signature").to_pylist()), ">u4").astype(np.uint64).reshape(-1, HASHES)
        for tree in range(HASHES // PREFIX):
            turned = np.roll(minima, -tree * PREFIX, axis=1)
            prefix = np.full(len(minima), tree, np.uint64)
            for k in range(PREFIX):
                prefix = mix(prefix ^ mix(turned[:, k] + np.uint64(k + 1)))
            deeper = turned[:, PREFIX : PREFIX + DEEPER].astype(np.uint8).copy().view(">u8")[:, 0].astype(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(prefix.view(np.int64)), pa.array(deeper.view(np.int64)), *(batch.column(c) for c in ("node", "id", "weight"))], ["region", "deeper", "node", "id", "weight"]
            )


def cut(common: np.ndarray, total: np.ndarray, start: int, end: int, limit: int, depth: int = 1) -> list[int]:
    """Where to cut sorted neighbours into parts of at most ``limit``, between the least alike first.

    ``common[i]`` is the length of the prefix that row i shares with the row before it
    and ``total`` the running sum of weights.  A single row may weigh more.
    """
    if total[end] - total[start] <= limit or end - start == 1:
        return [start]
    # Beyond the last level every row is a part of its own until it is packed.
    edges = np.flatnonzero(common[start + 1 : end] < depth) if depth <= DEEPER else np.arange(end - start - 1)
    edges = [start, *(edges + start + 1).tolist(), end]
    parts, filled = [], limit
    for a, b in zip(edges, edges[1:]):
        weight = int(total[b] - total[a])
        if weight > limit:
            parts += cut(common, total, a, b, limit, depth + 1)
            filled = limit
        elif filled + weight <= limit:
            filled += weight
        else:
            parts.append(a)
            filled = weight
    return parts


def _neighbours(limit: int):
    names = ["region", "deeper", "node", "id", "weight"]

    def parts(rows: list[np.ndarray], open_start: bool, open_end: bool) -> pa.RecordBatch:
        region, deeper, node, ids, weight = rows
        new = np.append(True, region[1:] != region[:-1])
        starts = np.append(np.flatnonzero(new), len(region))
        total = np.append(0, np.cumsum(weight))
        differs = np.append(0, deeper[1:] ^ deeper[:-1]).astype(np.int64).view(np.uint64)
        common = sum((differs >> np.uint64(64 - 8 * k) == 0).astype(np.int64) for k in range(1, DEEPER)) + (differs == 0)
        begins = new.copy()
        for run in np.flatnonzero(np.diff(total[starts]) > limit):
            begins[cut(common, total, starts[run], starts[run + 1], limit)] = True
        # A text without a neighbour is no candidate, unless its region may go on elsewhere.
        alone = np.diff(starts) == 1
        alone[0] &= not open_start
        alone[-1] &= not open_end
        chosen = ~np.repeat(alone, np.diff(starts))
        part = node[np.flatnonzero(begins)[np.cumsum(begins) - 1]]
        return pa.RecordBatch.from_arrays([pa.array(c[chosen]) for c in (region, part, node, ids, weight)], ["region", "part", "node", "id", "weight"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, open_start = None, True
        for batch in batches:
            if not len(batch):
                continue
            rows = [batch.column(name).to_numpy() for name in names]
            held = rows if held is None else [np.concatenate(pair) for pair in zip(held, rows)]
            # The last region may go on in the next batch.
            end = int(np.argmax(held[0] == held[0][-1]))
            if len(held[0]) - end > HELD_ROWS:
                end = len(held[0])
            if end:
                goes_on = end == len(held[0])
                yield parts([column[:end] for column in held], open_start, goes_on)
                held, open_start = None if goes_on else [column[end:] for column in held], goes_on
        if held is not None:
            yield parts(held, open_start, True)

    return neighbours


def _regions(texts: DataFrame, folder: str) -> DataFrame:
    """The candidates of all orders: ``region`` with its number ``n`` and ``total`` weight, ``part``, ``node``, ``id`` and ``weight``."""
    spark = texts.sparkSession
    weight = F.greatest("n_shingles", F.lit(REGION_SHINGLES // REGION_TEXTS)).alias("weight")
    columns = "node long, id long, weight long"
    orders = texts.select("signature", "node", "id", weight).mapInArrow(_orders, f"region long, deeper long, {columns}")
    place = ["region", "deeper", "node"]
    orders.repartitionByRange(*place).sortWithinPartitions(*place).mapInArrow(_neighbours(REGION_SHINGLES), f"region long, part long, {columns}").write.parquet(f"{folder}/neighbours")
    found = spark.read.parquet(f"{folder}/neighbours")
    same = found.groupBy("region").agg(F.count("*").alias("n"), F.sum("weight").alias("total"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("members"))
    # Many trees find the same few texts; one region of each kind is enough.
    regions = same.where("n > 1").groupBy("n", "total", "members").agg(F.min("region").alias("region"))
    found.join(regions.select("region", "n", "total"), "region").write.parquet(f"{folder}/regions")
    return spark.read.parquet(f"{folder}/regions")


def _parts(large: DataFrame) -> DataFrame:
    """Each text with its neighbours in the largest region it is in, and a few representatives in all parts of a region."""
    own = large.groupBy("node", "id").agg(F.max(F.struct("n", "region", "part")).alias("largest")).select("largest.region", "largest.part", "node", "id")
    few = large.groupBy("region", F.pmod(F.xxhash64("node", F.lit(1)), F.lit(REPRESENTATIVES))).agg(F.min(F.struct("node", "id")).alias("text"))
    few = own.select("region", "part").distinct().join(few, "region").select("region", "part", "text.node", "text.id")
    return own.union(few).distinct().select(F.xxhash64("region", "part").alias("region"), "node", "id")


def _left_apart(large: DataFrame, components: DataFrame) -> DataFrame:
    """Blocks that bring together all pairs of a large region that may still join two components.

    These are the pairs with a text outside the region's heaviest component.
    """
    known = large.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = known.groupBy("region", "total", "component").agg(F.sum("weight").alias("weight"))
    most = sizes.groupBy("region", "total").agg(F.max(F.struct("weight", "component")).alias("most"))
    most = most.where("most.weight < total").select("region", F.col("most.component").alias("main"), (F.col("total") - F.col("most.weight")).alias("others"))
    half = max(REGION_SHINGLES // 2, 1)
    known = known.join(most, "region").withColumn("hash", F.xxhash64("node", F.lit(2)))
    rows, columns = F.ceil(F.col("others") / half), F.ceil(F.col("total") / half)

    def every(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))

    others = known.where("component != main").select("region", F.pmod("hash", rows).alias("row"), every(columns).alias("column"), "node", "id")
    everyone = known.select("region", every(rows).alias("row"), F.pmod("hash", columns).alias("column"), "node", "id")
    return others.union(everyone).distinct().select(F.xxhash64("region", "row", "column").alias("region"), "node", "id")


def _components(docs: DataFrame, shingle_words: int, percent: int, id_column: str, text_column: str) -> DataFrame:
    """``id``, ``text_hash``, ``n_shingles`` and ``component`` of each row of ``docs``."""
    spark = docs.sparkSession
    folder = new_run_folder(spark, "near-duplicates")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signatures = texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(_signatures(shingle_words), "id long, text_hash long, n_shingles long, set_hash long, signature binary")
    signatures.write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")

    # Equal sets are one node, whatever their identifiers.
    node = F.xxhash64("set_hash", "n_shingles").alias("node")
    usable = signed.where("id is not null and n_shingles > 0").select("*", node)
    distinct = usable.groupBy("node").agg(F.min("id").alias("id"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("signature").alias("signature"))
    regions = _regions(distinct, folder)

    def compare(regions: DataFrame, name: str) -> DataFrame:
        regions.write.parquet(f"{folder}/{name}-regions")
        regions = spark.read.parquet(f"{folder}/{name}-regions")
        wanted = regions.select("id").distinct()
        wanted = F.broadcast(wanted) if regions.count() <= BROADCAST_IDS else wanted.hint("shuffle_hash")
        sets = texts.join(wanted, "id", "left_semi").mapInArrow(_sets(shingle_words), "n_shingles long, set_hash long, shingles binary")
        sets = sets.select(node, "shingles").dropDuplicates(["node"])
        regions.select("region", "node").join(sets, "node").groupBy("region").applyInArrow(_links(percent), "a long, b long").write.parquet(f"{folder}/{name}-links")
        return spark.read.parquet(f"{folder}/{name}-links")

    large = regions.where(F.col("total") > REGION_SHINGLES)
    links = compare(regions.where(F.col("total") <= REGION_SHINGLES).select("region", "node", "id").union(_parts(large)), "first")
    components = connected_components(links)
    if not large.isEmpty():
        more = compare(_left_apart(large, components), "second")
        if not more.isEmpty():
            components = connected_components(components.select("node", "component").union(more))
    named = distinct.select("node", "id").join(components, "node", "left").select("node", "id", F.coalesce("component", "node").alias("component"))
    least = named.groupBy("component").agg(F.min("id").alias("least"))
    classes = named.join(least, "component").select("node", F.col("least").alias("component"))
    unlinked = signed.where("id is null or n_shingles = 0").select("id", "text_hash", "n_shingles", F.col("id").alias("component"))
    return usable.join(classes, "node").select("id", "text_hash", "n_shingles", "component").union(unlinked)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the component of near duplicates it belongs to.

    Two texts are linked if ``100 * shared >= percent * united`` holds for their sets
    of distinct shingles of ``shingle_words`` words; a text with fewer words is one
    shingle.  Columns: the identifier, ``n_shingles``, ``component_id`` (the smallest
    identifier reachable over links) and ``kept`` (the row is that one).

    Null and empty texts have no shingles and are linked with nothing, like rows
    without an identifier, which are kept.  Rows that share an identifier but not the
    text are each linked by their own text.  Other columns are not read.

    Equal sets are merged first, so copies of any number cost one comparison.
    Regions of any size are linked in full; one that is too much for a task costs more
    the more of its texts are outside its largest component.
    """
    found = _components(docs, shingle_words, percent, id_column, text_column)
    return found.select(F.col("id").alias(id_column), "n_shingles", F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each component of near duplicates.

    Equal rows of the identifier that stays all stay; exact duplicates are removed elsewhere.
    """
    found = _components(docs, shingle_words, percent, id_column, text_column)
    dropped = found.where("id != component").select("id", "text_hash").distinct()
    same = (docs[id_column].cast("long") == dropped["id"]) & (F.xxhash64(docs[text_column]) == dropped["text_hash"])
    return docs.join(dropped, same, "left_anti")
