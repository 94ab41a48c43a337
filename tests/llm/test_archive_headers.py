"""Archives as crawlers wrote them: compressed, with odd URLs and HTTP headers."""

from __future__ import annotations

import gzip
import zlib

import pytest

from portico.llm import web_archive


def test_spaces_and_compression_lose_no_record():
    head = b"filedesc://t 0.0.0.0 20200101000000 text/plain 14\n1 0 T\nfields\n\n\n"
    urls = ["http://a.org/x y#z 1", "http://b.org/"]
    records = [f"{url} 1.2.3.4 20200102030405 text/html; charset=x 3\n".encode() + b"a\nb\n" for url in urls]
    packed = b"".join(gzip.compress(part) for part in [head, *records])
    for content in (head + b"".join(records), packed):
        found = list(web_archive.arc_records(content))
        assert [(h["url"], h["type"], payload, cut) for h, payload, cut in found] == [
            (url, "text/html; charset=x", b"a\nb", False) for url in urls]
    assert len(list(web_archive.arc_records(packed[:-12]))) == 2
    with pytest.raises(ValueError, match="no archive header"):
        list(web_archive.arc_records(head + b"not a header\n" + records[0]))


def arc(url: str, block: bytes) -> bytes:
    return f"{url} 1.2.3.4 20200102030405 text/html {len(block)}\n".encode() + block + b"\n"


def test_captures_that_differ_in_their_http_header_only(spark, tmp_path):
    answer = b"HTTP/1.1 200 OK\r\nDate: %s\r\nContent-Type: text/html\r\n\r\n<p>same\r\n\r\npage\x00\xff</p>"
    blocks = {"http://a.org/1": answer % b"Mon", "http://a.org/2": answer % b"Tue", "http://a.org/3": b"HTTP/1.0 204 none\r\nA: b\r\n\r\n",
              "dns:a.org": b"20200102 a.org 1.2.3.4", "http://a.org/raw": b"<p>no header</p>"}
    content = b"filedesc://t 0.0.0.0 20200101000000 text/plain 14\n1 0 T\nfields\n\n\n" + b"".join(arc(u, b) for u, b in blocks.items())
    records = web_archive.convert_archives(spark.createDataFrame([(content,)], "content binary"))
    folder = str(tmp_path / "warc")
    web_archive.write_warc(web_archive.mark_revisits(records, "target_uri"), folder, records_per_file=3)
    back = {r.target_uri: r for r in web_archive.read_warc(spark, folder).collect()}
    assert set(back) == set(blocks)
    body = b"<p>same\r\n\r\npage\x00\xff</p>"
    one, two = back["http://a.org/1"], back["http://a.org/2"]
    assert (one.record_type, one.refers_to, one.refers_to_uri, one.payload) == ("revisit", two.record_id, "http://a.org/2", b"")
    assert (two.record_type, two.payload, two.payload_digest) == ("response", body, web_archive.sha1_base32(body))
    assert one.payload_bytes == two.payload_bytes == len(body)
    assert b"Mon" in one.http_header and b"Tue" in two.http_header
    assert {u: r.content_type for u, r in back.items()} == {
        u: "application/http; msgtype=response" if b.startswith(b"HTTP/") else "text/html" for u, b in blocks.items()}
    assert all(r.payload_type == "text/html" for r in back.values())
    assert bytes(back["http://a.org/3"].payload) == b"" and bytes(back["dns:a.org"].payload) == blocks["dns:a.org"]

    members = 0
    for file in (tmp_path / "warc").glob("part-*"):
        rest = file.read_bytes()
        while rest:
            unpacker = zlib.decompressobj(31)
            record = unpacker.decompress(rest)
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n") and unpacker.eof
            members, rest = members + 1, unpacker.unused_data
    assert members == len(blocks)


def test_no_archives_and_clashing_columns(spark, tmp_path):
    records = web_archive.convert_archives(spark.createDataFrame([(None, "x"), (b"", "y")], "content binary, payload string"))
    assert records.count() == 0
    web_archive.write_warc(web_archive.mark_revisits(records, "target_uri"), str(tmp_path / "none"))
    assert web_archive.read_warc(spark, str(tmp_path / "none")).count() == 0


def test_large_records_and_small_reads():
    stream = web_archive.ByteStream(gzip.compress(b"one\n" + b"x" * 3_000_000 + b"\nlast"))
    assert (stream.line(), len(stream.read(3_000_000)), stream.line(), stream.line(), stream.line(), stream.read(5)) == (
        b"one\n", 3_000_000, b"\n", b"last", b"", b"")
