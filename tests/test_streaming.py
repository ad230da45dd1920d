"""Streaming forms: same result as the batch jobs, and restarts load nothing twice."""

import datetime as dt

from pyspark.sql import functions as F

from markbook.operators.incremental import table_diff
from markbook.plans import loader, staging
from markbook.sources import landing
from markbook.sources.store import TableStore
from markbook.sources.tables import RAW_TRADES
from markbook.streaming import ingest, versions
from tests.fixtures import HEADER, LOADED, lines, raw_trades, trade

ROW = "T{n},1,NEW,B1,Ann A.,AAA,BUY,10,5.5,USD,2025-01-02,2025-01-02T10:00:00Z"


def test_versions_stream_equals_batch_even_when_the_earlier_copy_arrives_later(spark, tmp_path):
    early = dict(trade("T1", 1, "NEW", 10, 5, "2025-01-02"), _source_file="landing/a.csv")
    late_copy = dict(early, _source_file="landing/b.csv", _loaded_at=LOADED + dt.timedelta(days=1))
    other = trade("T2", "01", "NEW", 1, 1, "2025-01-03")
    batches = [[late_copy, other], [early, dict(other, version="1", _source_file="landing/c.csv")]]
    src = tmp_path / "raw"
    for i, rows in enumerate(batches):
        raw_trades(spark, rows).coalesce(1).write.parquet(str(src / f"{i:03d}"))
    stream = spark.readStream.schema(RAW_TRADES).option("maxFilesPerTrigger", 1).parquet(str(src / "*"))
    versions.start_versions_stream(spark, stream, str(tmp_path / "store"), str(tmp_path / "ckpt")).awaitTermination()
    streamed = versions.read_versions(spark, str(tmp_path / "store"))
    batch = staging.trade_versions(raw_trades(spark, batches[0] + batches[1]))
    assert table_diff(streamed, batch).count() == 0
    assert streamed.filter(F.col("trade_id") == "T1").first()._source_file == "landing/a.csv"


def _write_file(spark, folder, order, name, content):
    lines(spark, {name: content}).coalesce(1).write.parquet(f"{folder}/{order:03d}")


def test_ingest_stream_restart_loads_each_name_once(spark, tmp_path):
    land = str(tmp_path / "landing")
    raw = loader.RawTradeLog(spark, str(tmp_path / "raw"))
    runs = loader.RunLog(spark, str(tmp_path / "runs"))
    ckpt = str(tmp_path / "ckpt")
    now = dt.datetime(2025, 1, 3, 6, 0)

    def run():
        stream = ingest.read_line_stream(spark, f"{land}/*", files_per_batch=1)
        ingest.start_ingest_stream(spark, stream, raw, runs, str(tmp_path / "refused"), ckpt, now=lambda: now).awaitTermination()

    _write_file(spark, land, 1, "in/trades_1.csv", [HEADER, ROW.format(n=1)])
    _write_file(spark, land, 2, "in/trades_2.csv", [HEADER, ROW.format(n=2), ""])
    run()
    _write_file(spark, land, 3, "in/trades_3.csv", [HEADER, ROW.format(n=3)])
    _write_file(spark, land, 4, "in/trades_1_copy.csv", [HEADER, ROW.format(n=1)])
    _write_file(spark, land, 5, "in/trades_1.csv", [HEADER, ROW.format(n=9)])
    run()
    got = sorted((r._source_file, r.trade_id) for r in raw.rows().collect())
    assert got == [("in/trades_1.csv", "T1"), ("in/trades_1_copy.csv", "T1"), ("in/trades_3.csv", "T3")]
    refused = {r.file_name for r in spark.read.parquet(str(tmp_path / "refused")).collect()}
    assert refused == {"in/trades_2.csv"}
    assert runs.rows().count() == 5


def test_ingest_stream_checks_the_lines_of_a_batch_once(spark, tmp_path, monkeypatch):
    checked, check = [], landing.validate_trade_files
    monkeypatch.setattr(landing, "validate_trade_files", lambda *args: checked.append(args) or check(*args))
    _write_file(spark, str(tmp_path / "landing"), 1, "in/trades_1.csv", [HEADER, ROW.format(n=1)])
    _write_file(spark, str(tmp_path / "landing"), 2, "in/trades_2.csv", [HEADER, ROW.format(n=2), ""])
    raw, runs = loader.RawTradeLog(spark, str(tmp_path / "raw")), loader.RunLog(spark, str(tmp_path / "runs"))
    stream = ingest.read_line_stream(spark, str(tmp_path / "landing/*"))
    ingest.start_ingest_stream(spark, stream, raw, runs, str(tmp_path / "refused"), str(tmp_path / "ckpt")).awaitTermination()
    assert [row.trade_id for row in raw.rows().collect()] == ["T1"]
    assert len(checked) == 1


def test_each_batch_of_versions_writes_only_its_own_rows(spark, tmp_path):
    src, store = tmp_path / "raw", TableStore(spark, str(tmp_path / "store"))
    many = [trade(f"T{i}", 1, "NEW", 10, 5, "2025-01-02") for i in range(500)]
    batches = [many, [trade("T3", 2, "AMEND", 11, 5, "2025-01-02")], [dict(many[4], _source_file="landing/again.csv")], [trade(f"U{i}", 1, "NEW", 1, 1, "2025-01-02") for i in range(700)]]

    def run(number):
        raw_trades(spark, batches[number]).coalesce(1).write.parquet(str(src / f"{number:03d}"))
        stream = spark.readStream.schema(RAW_TRADES).parquet(str(src / "*"))
        versions.start_versions_stream(spark, stream, store.folder, str(tmp_path / "ckpt")).awaitTermination()
        return store.change().rows(versions.TABLE), versions.read_versions(spark, store.folder).count()

    assert [run(n) for n in range(3)] == [(500, 500), (501, 501), (502, 501)]
    # The log has more than doubled and is compacted.
    assert run(3) == (1201, 1201)
    batch = staging.trade_versions(raw_trades(spark, many).union(raw_trades(spark, batches[1])).union(raw_trades(spark, batches[2])).union(raw_trades(spark, batches[3])))
    assert table_diff(versions.read_versions(spark, store.folder), batch).count() == 0


def test_a_batch_of_versions_stored_before_a_stop_is_not_counted_again(spark, tmp_path):
    raw_trades(spark, [trade("T1", 1, "NEW", 10, 5, "2025-01-02")] * 2).coalesce(1).write.parquet(str(tmp_path / "raw" / "000"))
    for checkpoint in ("ckpt", "lost"):
        # With an empty checkpoint the same batch comes again under the same number.
        stream = spark.readStream.schema(RAW_TRADES).parquet(str(tmp_path / "raw" / "*"))
        query = versions.start_versions_stream(spark, stream, str(tmp_path / "store"), str(tmp_path / checkpoint))
        query.awaitTermination()
        # No trade is held in the memory of the stream.
        assert not query.lastProgress or not query.lastProgress["stateOperators"]
    assert [r.times_loaded for r in versions.read_versions(spark, str(tmp_path / "store")).collect()] == [2]
