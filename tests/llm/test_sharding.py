"""The uniform shuffle: exact sizes, gapless slots, and no trace of the input order."""

from collections import Counter

import numpy as np

from markbook.llm.sharding import communication_matrix, shuffle_into_shards


def test_sizes_slots_and_rows(spark):
    rows = spark.createDataFrame([(i, None if i % 7 else "x", i) for i in range(1003)] + [(1, "x", 1)] * 5, "doc_id long, text string, slot long").repartition(5)
    got = shuffle_into_shards(rows, 8).collect()
    assert Counter(r.doc_id for r in got) == Counter([*range(1003), *[1] * 5])
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [126] * 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_and_tiny_tables(spark):
    assert shuffle_into_shards(spark.createDataFrame([], "doc_id long")).count() == 0
    assert {(r.shard, r.slot) for r in shuffle_into_shards(spark.range(3), 8).collect()} == {(0, 0), (1, 0), (2, 0)}


def test_matrix_rows_and_columns_add_up_and_are_even_on_average():
    total = np.zeros((3, 4))
    for seed in range(400):
        matrix = communication_matrix([10, 0, 31], 4, seed)
        assert matrix.sum(1).tolist() == [10, 0, 31] and sorted(matrix.sum(0)) == [10, 10, 10, 11]
        total += matrix
    assert np.allclose(total[0] / 400, 2.5, atol=0.35)


def test_shards_do_not_follow_the_input_order(spark):
    got = shuffle_into_shards(spark.range(4000, numPartitions=4), 4).toPandas()
    assert got.groupby("shard").id.mean().between(1800, 2200).all()
    assert abs(np.corrcoef(got.id, got.slot)[0, 1]) < 0.06
