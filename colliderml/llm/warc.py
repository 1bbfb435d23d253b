"""Derivatives of WARC response records: metadata records and plain-text conversion records.

Each response yields one record of either kind. Both name the response in WARC-Refers-To, keep its target URI
and date, and carry a digest of their own block. The metadata record (JSON) also holds the response's own
headers and digests, the page's title, links and language; the conversion record holds the page's text.
"""

from __future__ import annotations

import html
import json
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame

from colliderml.llm.arrow import map_rows

DERIVED = pa.schema([
    ("record_id", pa.string()),
    ("warc_type", pa.string()),
    ("refers_to", pa.string()),
    ("target_uri", pa.string()),
    ("date", pa.string()),
    ("content_type", pa.string()),
    ("source_payload_digest", pa.string()),
    ("block_digest", pa.string()),
    ("content_length", pa.int64()),
    ("block", pa.binary()),
])
# An svg element may close itself, and one that nothing closes hides no text after it.
UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<svg\b(?:[^<]|<(?!/?svg\b))*+</svg\s*>|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
#: Comments and what scripts and styles hold, without the opening tags, whose attributes may have ">" in quotes.
UNLINKED = re.compile(r"""<!--.*?(?:-->|\Z)|(<(script|style)\b(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+>).*?(?:</\2\s*>|\Z)""", re.I | re.S)
BLOCKS = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|head|header|hr|li|main|nav|ol|p|pre|section|table|title|td|th|tr|ul)\b[^>]*>", re.I)
TAGS = re.compile(r"<[a-zA-Z/!?][^>]*>")
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.I | re.S)
LANGUAGE = re.compile(r"""<html\b[^>]*?\blang\s*=\s*["']?([\w-]+)""", re.I)
LINKS = re.compile(r"""<(a|img|link|script|iframe)\b[^>]*?\b(?:href|src)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
CHUNK = re.compile(rb"(?:\r\n)?([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.I)


def digest(data: bytes) -> str:
    return "sha1:" + b32encode(sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body of an HTTP response; a block without headers is all body."""
    head, gap, body = block.partition(b"\r\n\r\n")
    if not gap or not head.startswith(b"HTTP/"):
        return "", [], block
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(name.strip(), value.strip()) for name, colon, value in (line.partition(":") for line in lines) if colon], body


def dechunked(body: bytes) -> bytes:
    """The chunks of a body put together; what is not in chunks stays as it is."""
    parts, at = [], 0
    while chunk := CHUNK.match(body, at):
        at = chunk.end() + int(chunk[1], 16)
        if at == chunk.end():
            return b"".join(parts)
        parts.append(body[chunk.end() : at])
    return b"".join(parts) + body[at:]


def inflated(body: bytes, window: int) -> bytes:
    """All that can be unpacked of a gzip or deflate body, which may be cut short or have several members."""
    parts = []
    while body:
        stream = zlib.decompressobj(window)
        try:
            for at in range(0, len(body), 1 << 12):
                parts.append(stream.decompress(body[at : at + (1 << 12)]))
                if stream.eof:
                    break
        except zlib.error:
            break
        body = stream.unused_data + body[at + (1 << 12) :] if stream.eof else b""
    return b"".join(parts)


def unpacked(body: bytes, coding: str) -> bytes:
    """The body without one transfer or content coding; a body that does not have the named coding stays as it is."""
    if coding == "chunked":
        return dechunked(body)
    if coding in ("gzip", "x-gzip"):
        return inflated(body, 31) or body
    if coding == "deflate":  # with a zlib header, as the standard has it, or without, as some servers send it
        return inflated(body, 15) or inflated(body, -15) or body
    if coding in ("br", "zstd"):
        parts = []
        try:
            with pa.CompressedInputStream(pa.BufferReader(body), {"br": "brotli"}.get(coding, coding)) as stream:
                while part := stream.read(1 << 16):
                    parts.append(part)
        except OSError:
            pass  # cut short or not packed
        return b"".join(parts) or body
    return body


def without_codings(body: bytes, headers: list[tuple[str, str]], header: str) -> bytes:
    """The body without the codings that a header lists, the last one undone first."""
    codings = [coding.strip().lower() for name, value in headers if name.lower() == header for coding in value.split(",")]
    for coding in reversed(codings):
        body = unpacked(body, coding)
    return body


def decoded(body: bytes, content_type: str) -> str:
    """The body as text, by the charset that its headers or its first kilobyte name, else UTF-8."""
    named = CHARSET.search(content_type) or CHARSET.search(body[:1024].decode("latin-1"))
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def page_text(page: str) -> str:
    """What a reader sees of an HTML page, a line for each block."""
    text = html.unescape(TAGS.sub("", BLOCKS.sub("\n", UNSEEN.sub(" ", page))))
    return "\n".join(line for line in (" ".join(line.split()) for line in text.split("\n")) if line)


def derive(response: dict) -> list[dict]:
    """The metadata and the conversion record of one response."""
    block = response["block"] or b""
    status, headers, body = split_http(block)
    content_type = next((value for name, value in headers if name.lower() == "content-type"), "")
    payload = without_codings(body, headers, "transfer-encoding")
    page = decoded(without_codings(payload, headers, "content-encoding"), content_type)
    title, language = TITLE.search(page), LANGUAGE.search(page)
    payload_digest = response["payload_digest"] or digest(payload)
    metadata = {
        "http": {"status": status, "headers": headers},
        "payload_digest": payload_digest,
        "block_digest": digest(block),
        "title": " ".join(html.unescape(title[1]).split()) if title else None,
        "language": language[1] if language else None,
        "links": [{"tag": m[1].lower(), "url": html.unescape(m[2] or m[3] or m[4] or "")} for m in LINKS.finditer(UNLINKED.sub(r"\1 ", page))],
    }
    made = [
        ("metadata", "application/json", json.dumps(metadata, ensure_ascii=False).encode("utf-8", "replace")),
        ("conversion", "text/plain; charset=utf-8", page_text(page).encode("utf-8", "replace")),
    ]
    source = response["record_id"] or ""
    return [
        {
            # The same response always gives the same ids, so a repeated task makes no new records.
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>",
            "warc_type": kind,
            "refers_to": response["record_id"],
            "target_uri": response["target_uri"],
            "date": response["date"],
            "content_type": kind_type,
            "source_payload_digest": payload_digest,
            "block_digest": digest(data),
            "content_length": len(data),
            "block": data,
        }
        for kind, kind_type, data in made
    ]


def derive_records(responses: DataFrame) -> DataFrame:
    """Two derived records for every response row.

    ``responses`` has record_id, target_uri, date and payload_digest (strings) and ``block``, the HTTP response
    with its headers. A missing digest is computed; a null block is an empty page; a null record_id stays null in
    ``refers_to``. Repeated responses give repeated records.
    """

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            rows = [row for values in zip(*batch.values(), strict=True) for row in derive(dict(zip(batch, values, strict=True)))]
            yield {name: [row[name] for row in rows] for name in DERIVED.names}

    return map_rows(responses, ["record_id", "target_uri", "date", "payload_digest", "block"], run, DERIVED)


def warc_bytes(record: dict) -> bytes:
    """A derived record in WARC/1.1 format."""
    headers = {
        "WARC-Type": record["warc_type"],
        "WARC-Record-ID": record["record_id"],
        "WARC-Refers-To": record["refers_to"],
        "WARC-Target-URI": record["target_uri"],
        "WARC-Date": record["date"],
        "WARC-Block-Digest": record["block_digest"],
        "Content-Type": record["content_type"],
        "Content-Length": record["content_length"],
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items() if value is not None)]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + record["block"] + b"\r\n\r\n"
