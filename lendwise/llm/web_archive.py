"""Derive metadata and plain-text records from the response records of a web archive (WARC 1.1).

Each response gives a ``metadata`` record with its HTTP status, headers, digests
and outgoing links, and, if it holds text, a ``conversion`` record with that text.
Both name the response they refer to.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD = ("record_id string, warc_type string, refers_to string, target_uri string, warc_date string, "
          "content_type string, block binary, block_digest string, source_block_digest string, source_payload_digest string")

_HIDDEN = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)")
_BREAKS = re.compile(r"(?i)</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|section|article|header|footer|blockquote|pre|title)\b[^>]*>")
_TAG = re.compile(r"<[/!?a-zA-Z][^>]*>?")
_LINK = re.compile(r"""(?is)<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
_CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.I)


def digest(data: bytes) -> str:
    """A digest as web archives write it: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def plain_text(page: str) -> str:
    """The visible text of an HTML page, one line per block, without blank lines."""
    text = html.unescape(_TAG.sub(" ", _BREAKS.sub("\n", _HIDDEN.sub(" ", page))))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def parse_http(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body of an HTTP response; a block without a status line is all body."""
    if not block.startswith(b"HTTP/"):
        return "", [], block
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(k.strip(), v.strip()) for k, _, v in (line.partition(":") for line in lines)], body


def join_chunks(body: bytes) -> bytes:
    """Undo chunked transfer; a body that doesn't begin with a chunk was stored without its chunk sizes."""
    parts, at = [], 0
    while size := re.compile(rb"([0-9a-fA-F]{1,8})[ \t]*(?:;[^\r\n]*)?\r\n").match(body, at):
        start, n = size.end(), int(size[1], 16)
        parts.append(body[start:start + n])
        at = start + n + 2
        if not n:
            break
    return b"".join(parts) if parts else body


def decode_body(headers: list[tuple[str, str]], body: bytes) -> bytes:
    """The body as its page was written: chunks joined, gzip and deflate undone.

    What can't be decoded comes out empty; of a compressed body that was cut off, the part that is there stays.
    """
    values = {k.lower(): v.lower() for k, v in headers}
    if "chunked" in values.get("transfer-encoding", ""):
        body = join_chunks(body)
    for coding in reversed([c.strip() for c in values.get("content-encoding", "").split(",")]):
        if coding in ("gzip", "x-gzip", "deflate"):
            # Some servers send deflate data without the zlib header.
            wrapped = coding != "deflate" or body[:1] in (b"\x78", b"\x58", b"\x38")
            try:
                body = zlib.decompressobj(47 if wrapped else -15).decompress(body)
            except zlib.error:
                return b""
        elif coding not in ("", "identity"):
            return b""
    return body


def derive_records(responses: DataFrame) -> DataFrame:
    """Build the derived records of ``responses(record_id, target_uri, warc_date, block, block_digest, payload_digest)``.

    Returns rows of ``RECORD``. Ids follow from the response's id and the record
    type, so a repeated run gives the same ones; repeated responses give repeated
    records. Missing digests are computed. A null block counts as empty and gives
    metadata only, as does a body that is neither HTML nor plain text or can't be
    decoded. Links and text are taken from the decoded body, digests from the stored one.
    """
    columns = ["record_id", "target_uri", "warc_date", "block", "block_digest", "payload_digest"]

    def derive(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [r for values in frame.itertuples(index=False, name=None) for r in _derive_one(*values)]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")])

    return responses.select(columns).mapInPandas(derive, RECORD)


def _derive_one(record_id, target_uri, warc_date, block, block_digest, payload_digest) -> Iterator[tuple]:
    block = bytes(block or b"")
    status, headers, body = parse_http(block)
    block_digest, payload_digest = block_digest or digest(block), payload_digest or digest(body)
    body = decode_body(headers, body)
    kind = next((v for k, v in headers if k.lower() == "content-type"), "text/html")
    charset = _CHARSET.search(kind)
    try:
        page = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = body.decode("utf-8", "replace")
    is_html = "html" in kind.lower()
    links = [html.unescape(next(filter(None, m), "")) for m in _LINK.findall(page)] if is_html else []
    fields = [("http-status", status), *((f"http-header-{k.lower()}", v) for k, v in headers),
              ("source-block-digest", block_digest), ("source-payload-digest", payload_digest),
              *(("outlink", " ".join(link.split())) for link in links if link)]
    made = [("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields).encode())]
    if body and (is_html or kind.lower().startswith("text/plain")):
        made.append(("conversion", "text/plain; charset=utf-8", (plain_text(page) if is_html else page).encode("utf-8", "replace")))
    for warc_type, content_type, data in made:
        own_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_type} {record_id}')}>"
        yield (own_id, warc_type, record_id, target_uri, warc_date, content_type, data, digest(data), block_digest, payload_digest)


def as_warc() -> Column:
    """A derived record as bytes of a WARC file; absent fields are left out."""
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.col("warc_type")), line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Refers-To", F.col("refers_to")), line("WARC-Target-URI", F.col("target_uri")),
        line("WARC-Date", F.col("warc_date")), line("WARC-Block-Digest", F.col("block_digest")),
        line("Content-Type", F.col("content_type")), line("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"))
    return F.concat(head.cast("binary"), F.col("block"), F.lit("\r\n\r\n").cast("binary"))
