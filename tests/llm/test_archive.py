"""Web archives: what is written is read back, by URL and whole."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from trafficlens.llm import archive
from trafficlens.llm.workers import share_code


@pytest.fixture(scope="module")
def pages(spark):
    share_code(spark)
    rows = [(i, f"http://site{i % 7}.example.com/p{i}?q={i % 3}", f"<p>page {i % 40} é</p>" * (i % 5), "x") for i in range(300)]
    rows += [(1000, None, None, "x"), (1001, "", "", "x"), (1002, "not a url", "<b>", "x"), (1003, "http://[bad", "y", "x"), (1004, "http://big.example.com/", "z" * 2_000_000, "x")]
    rows += [(2000 + i, "http://same.example.com/", f"v{i}", "x") for i in range(50)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, key string").repartition(4)


def test_every_page_is_found_with_its_payload(spark, pages, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "BLOCK_LINES", 20)
    path = str(tmp_path / "a")
    archive.write_archive(pages, path)
    found = {r.page_id: r for r in archive.find_captures(spark, path, pages).collect()}
    rows, holder = pages.collect(), {}
    assert len(found) == len(rows)
    for r in rows:
        holder[r.html or ""] = max(r.page_id, holder.get(r.html or "", 0))
    for r in rows:
        payload, got = (r.html or "").encode(), found[r.page_id]
        assert (got.url, got.payload_bytes) == (r.url, len(payload))
        assert got.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if holder[r.html or ""] == r.page_id:
            assert (got.record_type, got.refers_to, bytes(got.payload)) == ("response", None, payload)
        else:
            assert (got.record_type, got.refers_to, got.payload) == ("revisit", holder[r.html or ""], None)


def test_lookup_by_url(spark, pages, tmp_path):
    path = str(tmp_path / "a")
    archive.write_archive(pages, path)
    asked = spark.createDataFrame([("https://www.SITE3.example.com/p3?q=0#top",), ("http://same.example.com",), ("http://none.example.com/",)], "url string")
    assert sorted(r.page_id for r in archive.find_captures(spark, path, asked).collect()) == [3, *range(2000, 2050)]
    members = b"".join(gzip.decompress(f.read_bytes()) for f in Path(path, "warc").iterdir())
    assert members.count(b"WARC/1.1\r\n") == pages.count()


def test_small_payloads_are_stored_each_and_empty_tables_work(spark, pages, tmp_path):
    twice = spark.createDataFrame([(1, "http://a.example.com/", "ab"), (2, "http://b.example.com/", "ab")], "page_id long, url string, html string")
    archive.write_archive(twice, str(tmp_path / "small"), least_bytes=3)
    assert {r.record_type for r in archive.find_captures(spark, str(tmp_path / "small"), twice).collect()} == {"response"}
    archive.write_archive(pages.limit(0), str(tmp_path / "none"))
    assert archive.find_captures(spark, str(tmp_path / "none"), pages).count() == 0


def test_keys_sort_by_reversed_host():
    assert archive.url_key("https://www.Shop.Example.com:8080/a?b=1#c") == "com,example,shop)/a?b=1"
    assert archive.url_key("http://example.com") == "com,example)/" and archive.url_key(None) == ""
