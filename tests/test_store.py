"""The table store: changes are seen whole, conflicts are refused, earlier states come back."""

import datetime as dt

import pytest

from markbook.sources.store import ChangeConflict, TableStore, VersionGone
from markbook.sources.tables import write_table

SCHEMA = "day date, n int"


def days(spark, *rows):
    return spark.createDataFrame([(dt.date(2025, *day) if day else None, n) for day, n in rows], SCHEMA)


def stored(store, name="t"):
    return sorted(r.n for r in store.read(name).collect())


def test_a_change_is_invisible_until_its_commit(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    change = store.change()
    change.replace("t", days(spark, ((1, 2), 1), ((2, 3), 2), (None, 3)), "day")
    change.replace("u", days(spark, ((1, 2), 9)))
    assert not store.holds("t") and change.rows("t") == 3
    change.commit({"by": "test"})
    assert stored(store) == [1, 2, 3] and stored(store, "u") == [9]
    assert store.commit_record(1)["note"] == {"by": "test"}
    assert store.change().months("t") == ["0000-00", "2025-01", "2025-02"]


def test_months_are_replaced_dropped_and_appended(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    change = store.change()
    change.replace("t", days(spark, ((1, 2), 1), ((2, 3), 2), ((3, 4), 3)), "day")
    change.commit()
    march = change.tables["t"]["months"]["2025-03"]
    change.replace_months("t", days(spark, ((2, 5), 20)), ["2025-01", "2025-02"])
    assert change.touched("t") == ["2025-01", "2025-02"] and change.tables["t"]["months"]["2025-03"] == march
    change.append("t", days(spark, ((3, 9), 30)))
    change.commit()
    assert stored(store) == [3, 20, 30]
    assert [r.n for r in store.read("t", ["2025-02"]).collect()] == [20]
    with pytest.raises(ValueError):
        change.replace_months("t", days(spark, ((3, 1), 0)), ["2025-02"])


def test_the_second_of_two_writers_is_refused(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    first, second = store.change(), store.change()
    first.replace("t", days(spark, ((1, 2), 1)))
    second.replace("t", days(spark, ((1, 2), 2)))
    first.commit()
    with pytest.raises(ChangeConflict):
        second.commit()
    assert stored(store) == [1] and store.versions() == [1]


def test_earlier_states_come_back_or_nothing_changes(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    for n in (1, 2):
        change = store.change()
        change.replace("t", days(spark, ((1, 2), n)))
        change.replace("u", days(spark, ((1, 2), n)))
        change.commit()
    store.restore(1, ["t"])
    assert stored(store) == [1] and stored(store, "u") == [2]
    assert store.restore(1, ["t"]) == 3
    with pytest.raises(VersionGone):
        store.restore(7, ["t"])
    assert stored(store) == [1]


def test_stored_tables_are_written_with_the_compact_codec(spark, tmp_path):
    rows = days(spark, ((1, 2), 1))
    write_table(rows, str(tmp_path / "table"))
    change = TableStore(spark, str(tmp_path / "store")).change()
    change.replace("table", rows, "day")
    for folder in ("table", "store"):
        files = [file.name for file in (tmp_path / folder).rglob("part-*.parquet")]
        assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_rows_written_in_place_are_not_shuffled(spark, tmp_path):
    change = TableStore(spark, str(tmp_path)).change()
    rows = spark.range(0, 90, numPartitions=3).selectExpr("id", "date_add(date'2025-01-01', int(id % 40)) AS day")
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    change.replace("table", rows, "day", in_place=True)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    assert change.months("table") == ["2025-01", "2025-02"] and change.rows("table") == 90
    assert sorted(change.read("table").collect()) == sorted(rows.collect())
    # One file of each task that holds rows of the month.
    assert len(change.read("table", ["2025-01"]).inputFiles()) == 3
