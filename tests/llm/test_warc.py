"""Archives: exact round trips and damaged records."""

from __future__ import annotations

import gzip
import io

import pytest

from screenlab.llm.warc import archive_report, payload_digest, read_archive, read_warc, record_member, write_pages

PAGE = "page_id long, url string, html string, extra int"
HTML = ["<p>a</p>", None, "", "<p>é\0\r\n\r\n</p>\n", "<p>a</p>", "x" * 300_000, "<p>a</p>", "<p>a</p>"]


def test_round_trip_with_revisits(spark, tmp_path):
    pages = [(i, None if i % 3 else f"http://h/{i} b\n", html, 0) for i, html in enumerate(HTML)]
    write_pages(spark.createDataFrame(pages, PAGE).repartition(3), str(tmp_path / "w"))
    archived = read_warc(spark, str(tmp_path / "w"))
    got = {r.page_id: r for r in archive_report(archived).collect()}
    assert len(got) == len(HTML)
    data = {i: (html or "").encode() for i, html in enumerate(HTML)}
    for i, payload in data.items():
        last = max(j for j in data if data[j] == payload)
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), payload_digest(payload))
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if i == last else ("revisit", last))
    kept = {r.record_id: r.payload for r in archived.filter("record_type = 'response'").collect()}
    assert all(kept[f"urn:x-page:{i}"] == data[i] for i in data if got[i].record_type == "response")


def test_files_are_plain_gzip_with_a_member_for_each_record(spark, tmp_path):
    write_pages(spark.createDataFrame([(1, "u", "one", 0), (2, "u", "two", 0)], PAGE).coalesce(1), str(tmp_path / "w"), 10)
    (file,) = (tmp_path / "w").glob("part-*")
    assert gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\n") == 2


def test_empty_table_and_small_payloads(spark, tmp_path):
    write_pages(spark.createDataFrame([], PAGE), str(tmp_path / "none"))
    assert read_warc(spark, str(tmp_path / "none")).count() == 0
    write_pages(spark.createDataFrame([(1, "u", "same", 0), (2, "u", "same", 0)], PAGE), str(tmp_path / "w"), 5)
    assert {r.record_type for r in read_warc(spark, str(tmp_path / "w")).collect()} == {"response"}


def test_damage_is_noticed():
    good = record_member("urn:a", None, b"payload") + b"\0\0" + record_member("urn:b", None, b"x" * 200_000)
    read = lambda data: list(read_archive(io.BufferedReader(io.BytesIO(data))))
    assert [r["payload_bytes"] for r in read(good)] == [7, 200_000]
    # corrupted on purpose: a changed payload and a cut archive
    with pytest.raises(ValueError, match="digest"):
        read(gzip.compress(gzip.decompress(record_member("urn:a", None, b"payload")).replace(b"payload\r\n\r\n", b"paylaod\r\n\r\n")))
    with pytest.raises((EOFError, ValueError)):
        read(good[:-30])


def test_archives_of_other_writers():
    """Records made up after those of public crawls: an older version, several types, few fields."""

    def member(kind, block, *fields):
        head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:{kind}>", f"Content-Length: {len(block)}", *fields]
        return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    http = b"HTTP/1.1 200 OK\r\nServer: caf\xe9\r\nno colon\r\n\r\n<p>"
    data = [
        member("warcinfo", b"software: made up\r\n", "Content-Type: application/warc-fields"),
        member("request", b"GET / HTTP/1.1\r\n\r\n", "Content-Type: application/http; msgtype=request", "WARC-Target-URI: http://h/"),
        member("response", http, "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{payload_digest(b'<p>')}"),
        member("metadata", b"", "WARC-Refers-To: <urn:response>", "WARC-Block-Digest: md5:unchecked"),
        member("revisit", b"", "WARC-Profile: p"),
    ]
    found = {r["record_type"]: r for r in read_archive(io.BufferedReader(io.BytesIO(b"".join(data))))}
    assert list(found) == ["warcinfo", "request", "response", "metadata", "revisit"]
    assert (found["response"]["payload"], found["response"]["payload_bytes"]) == (b"<p>", 3)
    assert found["warcinfo"]["payload"].startswith(b"software") and found["request"]["target_uri"] == "http://h/"
    assert found["metadata"]["refers_to"] == "urn:response" and found["revisit"]["payload"] is found["revisit"]["payload_bytes"] is None
