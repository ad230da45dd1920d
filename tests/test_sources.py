"""Reading a real landing folder, and publishing views."""

import datetime as dt
import uuid

import pytest

from markbook.plans import loader
from markbook.sources import landing
from markbook.sources.tables import as_view
from tests.fixtures import HEADER, raw_trades

ROW = "T1,1,NEW,B1,Ann A.,AAA,BUY,10,5.5,USD,2025-01-02,2025-01-02T10:00:00Z"


def test_landing_folder_lines_and_empty_files(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "trades_2025-01-02.csv").write_text(HEADER + "\n" + ROW + "\n")
    (folder / "trades_2025-01-03.csv").write_text(HEADER + "\r\n" + ROW + "\r\n\r\n")
    (folder / "trades_2025-01-04.csv").write_text("")
    (folder / "README.txt").write_text("drop files here\n")
    lines = landing.read_landing_folder(spark, str(folder))
    got = sorted((r.file_name.rsplit("/", 1)[-1], r.line_no, r.line, r.file_bytes > 0) for r in lines.collect())
    assert ("trades_2025-01-04.csv", 0, None, False) in got
    assert [g for g in got if g[0] == "trades_2025-01-02.csv"] == [
        ("trades_2025-01-02.csv", 1, HEADER, True), ("trades_2025-01-02.csv", 2, ROW, True)
    ]
    assert [g[1:3] for g in got if g[0] == "trades_2025-01-03.csv"] == [(1, HEADER), (2, ROW), (3, "")]
    problems = {(r.file_name.rsplit("/", 1)[-1], r.problem) for r in landing.validate_trade_files(lines, landing.list_trade_files(lines)).collect()}
    assert problems == {("trades_2025-01-03.csv", "bad row"), ("trades_2025-01-04.csv", "empty file")}


def test_load_from_a_real_folder(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "trades_2025-01-02.csv").write_text(HEADER + "\n" + ROW + "\n")
    raw = loader.RawTradeLog(spark, str(tmp_path / "raw"))
    runs = loader.RunLog(spark, str(tmp_path / "runs"))
    res = loader.load_trade_files(spark, landing.read_landing_folder(spark, str(folder)), raw, runs, str(uuid.uuid4()), dt.datetime(2025, 1, 2, 19))
    row = res.appended.first()
    assert (row.trade_id, row._source_row_number) == ("T1", 1) and row._source_file.endswith("trades_2025-01-02.csv")


def test_as_view(spark):
    as_view(spark.createDataFrame([(1,)], "x int"), "markbook_test_view")
    assert spark.sql("SELECT sum(x) AS s FROM markbook_test_view").first().s == 1


def test_folder_load_sets_bad_files_aside_and_loads_the_rest_once(spark, tmp_path):
    folder = tmp_path / "landing" / "desk 1"
    folder.mkdir(parents=True)
    (folder / "trades_a b.csv").write_bytes(f'{HEADER}\r\n{ROW.replace("Ann A.", chr(34) + "Ann, " + chr(34) * 2 + "A" + chr(34) * 3)}\r\n'.encode())
    (folder / "trades_bad.csv").write_text(f"{HEADER}\n{ROW}\nT2,1\n")
    (folder / "trades_none.csv").write_text(HEADER + "\n")
    (folder / "trades_old.csv").write_text(f"{HEADER}\n{ROW}\n")
    known = raw_trades(spark, [dict(trade_id="T0", _source_file="desk 1/trades_old.csv")])
    raw = loader.RawTradeLog(spark, str(tmp_path / "raw"), existing=[known])
    runs = loader.RunLog(spark, str(tmp_path / "runs"))

    def load():
        return loader.load_folder(spark, str(tmp_path / "landing"), raw, runs, str(uuid.uuid4()))

    first = load()
    assert [(r.trader, r._source_file, r._source_row_number) for r in first.appended.collect()] == [('Ann, "A"', "desk 1/trades_a b.csv", 1)]
    assert {(c["file"], c["status"]) for c in first.run_row["copy_results"]} == {("trades_a b.csv", "LOADED"), ("trades_none.csv", "LOADED"), ("trades_bad.csv", "REFUSED")}
    assert [(r.file_name, r.line_no, r.problem, r.field_count) for r in raw.refused().collect()] == [("desk 1/trades_bad.csv", 3, "bad row", 2)]
    second = load()
    assert second.appended.count() == 0 and second.run_row["copy_results"] == [] and raw.refused().count() == 1
    # A corrected file loads, and so does a purged one.
    (folder / "trades_bad.csv").write_text(f"{HEADER}\n{ROW}\n{ROW}\n")
    assert load().appended.count() == 2
    raw.purge(first.run_id, "desk 1/trades_a b.csv")
    assert raw.appended().count() == 2 and load().appended.count() == 1
    with pytest.raises(Exception):
        loader.load_folder(spark, str(tmp_path / "no such folder"), raw, runs, str(uuid.uuid4()))
    assert runs.rows().count() == 4
