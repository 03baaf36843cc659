"""Bodies of archived responses as servers send them: in chunks, compressed, broken."""

import gzip
import zlib

import pytest

from lendwise.llm.web_archive import decode_body, derive_records, digest

# A made-up page.
PAGE = "<p>Zażółć <a href='/next'>one</a></p>".encode() * 50


def chunked(body, size=100):
    parts = [body[i:i + size] for i in range(0, len(body), size)]
    return b"".join(b"%x;note=1\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def raw_deflate(body):
    packer = zlib.compressobj(wbits=-15)
    return packer.compress(body) + packer.flush()


@pytest.mark.parametrize("coding, body", [
    ("", PAGE), ("identity", PAGE), ("gzip", gzip.compress(PAGE)), ("deflate", zlib.compress(PAGE)), ("deflate", raw_deflate(PAGE)),
    ("deflate, gzip", gzip.compress(zlib.compress(PAGE)))])
def test_codings(coding, body):
    assert decode_body([("Content-Encoding", coding)], body) == PAGE
    assert decode_body([("content-encoding", coding), ("Transfer-Encoding", "chunked")], chunked(body)) == PAGE


def test_broken_and_unknown_bodies():
    packed = gzip.compress(PAGE)
    assert decode_body([("Content-Encoding", "gzip")], b"not packed") == b""
    assert decode_body([("Content-Encoding", "br")], PAGE) == b""
    assert PAGE.startswith(decode_body([("Content-Encoding", "gzip")], packed[:-12]))
    assert decode_body([("Transfer-Encoding", "chunked")], PAGE) == PAGE


def test_records_of_a_packed_page(spark):
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n\r\n"
    good, broken = chunked(gzip.compress(PAGE)), b"no gzip"
    rows = [(name, "u", "d", bytearray(head + body), None, None) for name, body in (("good", good), ("broken", broken))]
    made = {(r.refers_to, r.warc_type): r for r in derive_records(spark.createDataFrame(
        rows, "record_id string, target_uri string, warc_date string, block binary, block_digest string, payload_digest string")).collect()}
    assert set(made) == {("good", "metadata"), ("good", "conversion"), ("broken", "metadata")}
    assert "Zażółć one" in bytes(made["good", "conversion"].block).decode()
    assert b"outlink: /next" in made["good", "metadata"].block
    assert made["good", "metadata"].source_payload_digest == digest(good)
