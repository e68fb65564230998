"""Web archives: exact round trips, record linking, and content that looks like archives."""

from __future__ import annotations

import base64
import gzip
import hashlib

from beatstar.llm import warc

PAGES = "html string, page_id long, url string, type string"


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_pages_come_back_whole(spark, tmp_path):
    trap = "a WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0\r\n\r\nWARC/1."
    texts = ["<p>é 中\n</p>", trap, "", None, "x" * 300_000, trap, "same", "same", "same", "\r\n\r\n", " "]
    urls = ["http://a.example/x?y=1#z", "http://b.example/WARC/1.0", None, "", "http://c.example", "bad\r\nWARC-Type: revisit", *["http://d.example/"] * 5]
    ids = [0, 1, 2, 3, 4, 5, 8, 7, None, 9, 9]
    rows = [(t, i, u, "x") for t, i, u in zip(texts, ids, urls, strict=True)]
    pages = spark.createDataFrame(rows, PAGES).repartition(3)
    warc.write_archives(pages, str(tmp_path / "w"), "2024-05-01T00:00:00Z")
    found = warc.captures(warc.read_records(spark, str(tmp_path / "w"))).collect()
    assert len(found) == len(rows)
    by_id, records = {}, {}
    for row in found:
        (about,), (request,) = row.metadata, row.requests
        name = bytes(about.payload).decode().removeprefix("page-id: ").strip()
        by_id[name, row.response.declared_digest] = row.response
        records[row.response.record_id] = name
        assert request.header.startswith("GET /") and request.concurrent_to == [row.response.record_id]
    revisits = {}
    for text, i, *_ in rows:
        response = by_id["" if i is None else str(i), digest(text)]
        if response.type == "revisit":
            revisits[i] = records[response.refers_to]
            assert response.payload == b"" and f"Content-Length: {len(text or '')}" in response.header
        else:
            assert bytes(response.payload).decode() == (text or "") and response.payload_digest == digest(text)
    assert revisits == {3: "2", 5: "1", 8: "7", None: "7"}


def test_small_payloads_and_repeated_rows(spark, tmp_path):
    rows = [("ab", 1, "u", ""), ("ab", 2, "u", ""), ("abc", 3, "u", ""), ("abc", 3, "u", ""), ("abc", 4, "u", "")]
    warc.write_archives(spark.createDataFrame(rows, PAGES), str(tmp_path / "w"), "2024-05-01T00:00:00Z", least_bytes=3)
    found = warc.captures(warc.read_records(spark, str(tmp_path / "w"))).collect()
    assert sorted(r.response.type for r in found) == ["response"] * 4 + ["revisit"]
    assert all(len(r.requests) == len(r.metadata) == 1 for r in found)
    warc.write_archives(spark.createDataFrame([], PAGES), str(tmp_path / "none"), "2024-05-01T00:00:00Z")
    assert warc.captures(warc.read_records(spark, str(tmp_path / "none"))).count() == 0


def test_archives_of_other_crawlers(spark, tmp_path):
    """Records compressed one by one, links in the other direction, binary content, a file cut short."""

    def record(kind, name, block, *more):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *more, f"Content-Length: {len(block)}"]
        return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    http = "Content-Type: application/http"
    picture = bytes(range(256)) + b"WARC/1.0\r\n"
    with open(tmp_path / "a.warc.gz", "wb") as out:
        out.write(record("warcinfo", "i", b"software: x\r\n"))
        out.write(record("request", "q", b"GET / HTTP/1.1\r\n\r\n", http))
        out.write(record("response", "r", b"HTTP/1.1 200 OK\r\n\r\n" + picture, http, "WARC-Concurrent-To: <q>"))
        out.write(record("metadata", "m", b"fetchTimeMs: 5", "WARC-Concurrent-To: <q>"))
        out.write(record("metadata", "n", b"note: y", "WARC-Concurrent-To: <r>"))
        out.write(record("response", "s", b"HTTP/1.1 404 Not Found\r\n\r\ncut", http.lower()))
    with gzip.open(tmp_path / "b.warc.gz", "wb") as out:
        out.write(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <t>\r\nContent-Length: 99\r\n\r\nonly this")
    found = {r.response.record_id: r for r in warc.captures(warc.read_records(spark, str(tmp_path))).collect()}
    assert set(found) == {"<r>", "<s>", "<t>"}
    assert bytes(found["<r>"].response.payload) == picture
    assert [r.record_id for r in found["<r>"].requests] == ["<q>"]
    assert sorted(r.record_id for r in found["<r>"].metadata) == ["<m>", "<n>"]
    assert found["<s>"].requests is None and bytes(found["<t>"].response.payload) == b"only this"
