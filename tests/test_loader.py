"""Loading trade files once: validation, first run, re-run, resend and failures."""

import datetime as dt
import uuid

import pytest

from markbook.plans import loader
from markbook.sources import landing
from tests.fixtures import HEADER, lines, raw_trades

GOOD = [HEADER, "T1,1,NEW,B1,Ann A.,AAA,BUY,10,5.5,USD,2025-01-02,2025-01-02T10:00:00Z"]
NOW = dt.datetime(2025, 1, 2, 19, 0, 0)


def test_list_in_name_order_and_ignore_other_files(spark):
    df = lines(spark, {"in/trades_2025-01-03.csv": GOOD, "in/trades_2025-01-02.csv": GOOD, "in/README.txt": ["hello"], "in/Trades_x.csv": GOOD})
    got = [(r.file_name, r.file_order, r.line_count) for r in landing.list_trade_files(df).collect()]
    assert sorted(got, key=lambda r: r[1]) == [("in/trades_2025-01-02.csv", 1, 2), ("in/trades_2025-01-03.csv", 2, 2)]


def test_validation_problems(spark):
    df = lines(spark, {
        "in/trades_a.csv": ["version,trade_id" + HEADER[len("trade_id,version"):], GOOD[1]],
        "in/trades_b.csv": [HEADER, "T1,1,NEW,B1,Ann, A.,AAA,BUY,10,5.5,USD,2025-01-02,2025-01-02T10:00:00Z"],
        "in/trades_c.csv": [HEADER, "T1,1,NEW,B1,Ann A.,AAA,BUY,10,5.5,USD,2025-01-02"],
        "in/trades_d.csv": [HEADER, 'T1,1,NEW,B1,"Ann, A.",AAA,BUY,10,5.5,USD,2025-01-02,2025-01-02T10:00:00Z', ""],
        "in/trades_e.csv": None,
        "in/trades_f.csv": [" Trade_ID ,VERSION,STATUS,BOOK,TRADER,INSTRUMENT,SIDE,QUANTITY,PRICE,CURRENCY,TRADE_DATE,BOOKED_AT"],
    })
    got = {(r.file_name, r.line_no, r.problem, r.field_count) for r in landing.validate_trade_files(df, landing.list_trade_files(df)).collect()}
    assert got == {
        ("in/trades_a.csv", 1, "bad header", None),
        ("in/trades_b.csv", 2, "bad row", 13),
        ("in/trades_c.csv", 2, "bad row", 11),
        ("in/trades_d.csv", 3, "bad row", 1),
        ("in/trades_e.csv", 0, "empty file", None),
    }


def test_quoted_fields_parse(spark):
    df = lines(spark, {"in/trades_q.csv": [HEADER, ' T1 , 1 ,NEW,B1,"Ann, ""A""",AAA,BUY,,5.5,USD,2025-01-02,2025-01-02T10:00:00Z']})
    row = landing.parse_trade_rows(df, landing.list_trade_files(df), str(uuid.uuid4()), NOW).first()
    assert (row.trade_id, row.version, row.trader, row.quantity, row._source_row_number) == ("T1", "1", 'Ann, "A"', None, 1)


def _stores(spark, tmp_path, existing=()):
    raw = loader.RawTradeLog(spark, str(tmp_path / "raw"), existing=list(existing))
    runs = loader.RunLog(spark, str(tmp_path / "runs"))
    return raw, runs


def test_first_run_rerun_and_renamed_resend(spark, tmp_path):
    raw, runs = _stores(spark, tmp_path)
    files = {"in/trades_1.csv": GOOD, "in/trades_2.csv": [HEADER]}
    first = loader.load_trade_files(spark, lines(spark, files), raw, runs, str(uuid.uuid4()), NOW)
    assert first.appended.count() == 1 and first.run_row["files_loaded"] == 2 and first.run_row["rows_loaded"] == 1
    assert [c["file"] for c in first.run_row["copy_results"]] == ["trades_1.csv", "trades_2.csv"]
    again = loader.load_trade_files(spark, lines(spark, files), raw, runs, str(uuid.uuid4()), NOW)
    # the ledger also knows the header-only file, which left no raw row
    assert again.appended.count() == 0 and again.run_row["files_uploaded"] == 0 and again.run_row["rows_loaded"] == 0
    assert again.run_row["copy_results"] == []
    files["in/trades_1_resend.csv"] = GOOD
    resend = loader.load_trade_files(spark, lines(spark, files), raw, runs, str(uuid.uuid4()), NOW)
    assert resend.appended.count() == 1 and resend.run_row["files_found"] == 3
    assert runs.rows().count() == 3 and raw.rows().count() == 2


def test_refused_run_writes_nothing(spark, tmp_path):
    raw, runs = _stores(spark, tmp_path)
    with pytest.raises(loader.LoadRefused):
        loader.load_trade_files(spark, lines(spark, {"in/trades_1.csv": GOOD, "in/trades_2.csv": None}), raw, runs, str(uuid.uuid4()), NOW)
    assert raw.rows().count() == 0 and runs.rows().count() == 0


def test_run_id_must_be_a_uuid(spark, tmp_path):
    raw, runs = _stores(spark, tmp_path)
    with pytest.raises(ValueError):
        loader.load_trade_files(spark, lines(spark, {"in/trades_1.csv": GOOD}), raw, runs, "not-a-uuid", NOW)


def test_failed_append_is_logged_then_raised(spark, tmp_path):
    raw, runs = _stores(spark, tmp_path)

    class Broken(loader.RawTradeLog):
        def append(self, rows, files):
            raise OSError("disk full " + "x" * 5000)

    broken = Broken(spark, raw.append_path)
    with pytest.raises(OSError):
        loader.load_trade_files(spark, lines(spark, {"in/trades_1.csv": GOOD}), broken, runs, str(uuid.uuid4()), NOW)
    row = runs.rows().first()
    assert row.status == "FAILED" and row.files_loaded == 0 and len(row.error_message) == 4000


def test_existing_names_are_skipped(spark, tmp_path):
    old = raw_trades(spark, [dict(trade_id="T0", _source_file="in/trades_1.csv")])
    raw, runs = _stores(spark, tmp_path, [old])
    res = loader.load_trade_files(spark, lines(spark, {"in/trades_1.csv": GOOD}), raw, runs, str(uuid.uuid4()), NOW)
    assert res.appended.count() == 0 and res.run_row["files_found"] == 1


def test_purge_and_run_views(spark):
    raw = raw_trades(spark, [
        dict(trade_id="A", _load_run_id="r1", _source_file="f1"),
        dict(trade_id="B", _load_run_id="r2", _source_file="f1"),
        dict(trade_id="C", _load_run_id="r1", _source_file="f2"),
    ])
    assert sorted(r.trade_id for r in loader.purge_load(raw, "r1", "f1").collect()) == ["B", "C"]
    assert loader.purge_load(raw, "nope", "f1").count() == 3
    files = {r._source_file: (r.rows, r.runs) for r in loader.loaded_files(raw).collect()}
    assert files == {"f1": (2, 2), "f2": (1, 1)}


def test_load_valid_files_skips_bad_files_and_keeps_their_problems(spark, tmp_path):
    bad = [HEADER] + ["T9,1,NEW,B1"] * 500
    df = lines(spark, {"in/trades_good.csv": GOOD, "in/trades_bad.csv": bad})
    raw = loader.RawTradeLog(spark, str(tmp_path / "raw"))
    runs = loader.RunLog(spark, str(tmp_path / "runs"))
    result, problems = loader.load_valid_files(spark, df, raw, runs, str(uuid.uuid4()), NOW)
    assert {r.trade_id for r in result.appended.collect()} == {"T1"}
    assert result.run_row["files_loaded"] == 1 and result.run_row["rows_loaded"] == 1
    assert problems.filter("file_name = 'in/trades_bad.csv' AND problem = 'bad row'").count() == 500
    assert problems.filter("file_name = 'in/trades_good.csv'").count() == 0
