"""A uniform shuffle into shards of exact size.

The rows of every input partition are dealt to the shards by a communication
matrix: how many rows go from partition i to shard j.  Drawn from the
multivariate hypergeometric distribution, the matrix is as likely as under a
full random permutation of all rows.  Each partition permutes its rows and
sends them off by its row of the matrix, and each shard permutes what arrives.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.llm.positions import running_total
from markbook.session import checkpoint_root


def communication_matrix(partition_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows to send from each partition to each shard; shard sizes differ by one at most."""
    total = sum(partition_rows)
    room = np.array([total // shards + (j < total % shards) for j in range(shards)], dtype=np.int64)
    draw = np.random.RandomState(seed)
    matrix = np.zeros((len(partition_rows), shards), dtype=np.int64)
    for i, rows in enumerate(partition_rows):
        for j in range(shards):
            others = int(room[j + 1 :].sum())
            if rows and room[j]:
                matrix[i, j] = draw.hypergeometric(int(room[j]), others, rows) if others else rows
            rows -= int(matrix[i, j])
        room -= matrix[i]
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int = 8, seed: int = 20) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, its place in the shard from 0.

    Shard sizes differ by one row at most, slots have no gaps, and every order of
    the rows is equally likely.  Nulls, repeated rows and any columns are fine; an
    empty table gives an empty result.  Columns named ``shard`` and ``slot`` are replaced.

    The rows are checkpointed first, so that a repeated task finds the same rows
    in the same partition.  The driver sees one count per partition.
    """
    spark = rows.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    placed = rows.select(*kept, F.spark_partition_id().alias("_from"), F.monotonically_increasing_id().alias("_row")).checkpoint()
    counts = sorted((r._from, r.n) for r in placed.groupBy("_from").agg(F.count("*").alias("n")).collect())
    matrix = communication_matrix([n for _, n in counts], shards, seed)
    ends = spark.createDataFrame([(i, [int(x) for x in np.cumsum(row)]) for (i, _), row in zip(counts, matrix)], "_from int, _ends array<bigint>")

    local = Window.partitionBy("_from").orderBy(F.xxhash64("_row", F.lit(seed)), "_row")
    dealt = (
        placed.withColumn("_place", F.row_number().over(local))
        .join(F.broadcast(ends), "_from")
        .withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_place"))))
        .withColumn("_order", F.xxhash64("_row", F.lit(seed + 1)))
        # Equal ranges of the random order, so that several tasks number one shard.
        .withColumn("_bin", F.shiftright("_order", 54))
    )
    return running_total(dealt, "slot", "_bin", ["_order", "_row"], within=["shard"]).select(*kept, "shard", "slot")
