"""WARC bundles: exact round trip, revisits, and random access through the seek table."""

import base64
import glob
import hashlib

import zstandard

from markbook.llm import warc_bundles

PAGES = [
    (5, "http://a.example/", "<p>same</p>"),
    (2, "http://a.example/ b\r\nX: y", "<p>same</p>"),
    (3, None, None),
    (4, "http://c.example/", ""),
    (6, "http://d.example/", "é\r\n\r\nWARC/1.1\r\n" * 200_000),
    (None, "http://e.example/", "<p>same</p>"),
    (7, "http://f.example/", "single"),
    (7, "http://f.example/", "single"),
    *[(100 + i, "http://g.example/", f"page {i} " * 1500) for i in range(600)],
]


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string").repartition(2)
    index = warc_bundles.write_bundles(pages, str(tmp_path / "warc"))
    got = sorted(map(tuple, warc_bundles.read_bundles(index, str(tmp_path / "warc")).collect()), key=str)
    first = {}
    for page_id, _, html in PAGES:
        if page_id is not None:
            first[html or ""] = min(first.get(html or "", page_id), page_id)
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        to = first[html or ""] if page_id is not None and page_id != first[html or ""] else None
        expected.append((page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if to is not None else "response", to))
    assert got == sorted(expected, key=str)

    assert index.select("file", "frame").distinct().count() > 4
    one = warc_bundles.read_bundles(index.where("page_id = 250"), str(tmp_path / "warc")).collect()
    assert [r.payload_bytes for r in one] == [len("page 150 " * 1500)]


def test_bundles_are_plain_zstandard_streams(spark, tmp_path):
    folder = str(tmp_path / "warc")
    warc_bundles.write_bundles(spark.createDataFrame(PAGES[:4], "page_id long, url string, html string").coalesce(1), folder)
    [file] = glob.glob(f"{folder}/*.warc.zst")
    with open(file, "rb") as stream:
        text = zstandard.ZstdDecompressor().stream_reader(stream, read_across_frames=True).read()
    assert text.count(b"WARC/1.1\r\n") == 4 and b"\r\nX: y" not in text


def test_empty_table(spark, tmp_path):
    index = warc_bundles.write_bundles(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "warc"))
    assert warc_bundles.read_bundles(index, str(tmp_path / "warc")).count() == 0
