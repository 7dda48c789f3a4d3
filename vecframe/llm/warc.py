"""Metadata and plain-text records derived from captured web responses.

Each WARC ``response`` record gives a ``metadata`` record with the source's HTTP header fields and digests,
and, if it holds text, a ``conversion`` record with the page as plain text. Both refer to the
response and keep its address and date, so that a reader gets from a text back to its capture.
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
from pyspark.sql import DataFrame

# Comments, scripts and styles without an end reach to the end of the page; other elements don't.
_UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(template|noscript)\b[^>]*>.*?</\2\s*>", re.S | re.I)
# The end tag of a head may be left out: a head ends before the first text or element that can't stand in it.
_HEAD = re.compile(r"<head\b[^>]*>(?:\s|<(?:base|link|meta)\b[^>]*>|<title\b[^>]*>.*?</title\s*>)*+", re.S | re.I)
_TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.S | re.I)
_BREAK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>", re.I)
_TAG = re.compile(r"<(?:[a-zA-Z/!?])[^>]*>")
_SPACES, _LINES = re.compile(r"[^\S\n]{2,}|[^\S\n ]"), re.compile(r" ?\n[ \n]*")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
# Size of a chunk, after the line break that ends the one before, and such a line that was cut off.
_CHUNK = re.compile(rb"(?:\r\n)?([0-9a-f]{1,16})[ \t]*(?:;[^\n]*)?\r\n", re.I)
_CUT_CHUNK = re.compile(rb"\r?\n?(?:[0-9a-f]{1,16}[ \t]*(?:;[^\n]*)?\r?)?\Z", re.I)
# Packed bytes that are unpacked at once; what came before a damaged piece is kept.
_PIECE = 1 << 14

SCHEMA = ("record_id string, record_type string, refers_to string, target_uri string, date string, "
          "content_type string, block string, block_digest string, header string")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_text(page: str) -> str:
    """The visible text of an HTML page, a line for each block."""
    page = _HEAD.sub(" ", _UNSEEN.sub(" ", page)).replace("\r", " ").replace("\n", " ")
    page = html.unescape(_TAG.sub("", _BREAK.sub("\n", page)))
    return _LINES.sub("\n", _SPACES.sub(" ", page)).strip()


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, header fields in order, and body of an HTTP response."""
    head, mark, body = block.partition(b"\r\n\r\n")
    if not head.startswith(b"HTTP/"):
        return "", [], block
    status, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("latin-1")).split("\r\n")
    return status, [(n.strip(), v.strip()) for n, colon, v in (x.partition(":") for x in lines) if colon], body


def _unchunked(body: bytes) -> bytes | None:
    """The chunks put together, also of a body that was cut off; None if the body isn't chunked."""
    out, at = [], 0
    while found := _CHUNK.match(body, at):
        size = int(found[1], 16)
        if not size:
            return b"".join(out)
        at = found.end() + size
        out.append(body[found.end() : at])
    return b"".join(out) if out and _CUT_CHUNK.match(body, min(at, len(body))) else None


def _unpacked(body: bytes, window: int) -> bytes | None:
    """Everything that zlib unpacks, of all members; None if the body isn't packed this way."""
    out, at, ended = [], 0, False
    try:
        while at < len(body):
            member = zlib.decompressobj(window)
            while at < len(body) and not member.eof:
                piece = body[at : at + _PIECE]
                out.append(member.decompress(piece))
                at += len(piece) - len(member.unused_data)
            ended |= member.eof
            if window < 0:  # a raw stream has no header by which another one could be told from rubbish
                break
    except zlib.error:
        if window < 0:
            return None
    return b"".join(out) if ended or any(out) else None


def without_codings(body: bytes, fields: list[tuple[str, str]], name: str) -> bytes:
    """The body before the codings that the header fields ``name`` list were applied.

    Undoes chunked, gzip and deflate. Captures may keep the field of a coding that was undone already, so a
    body that is not coded as named stays as it is, as does one in any other coding.
    """
    codings = [c.strip().lower() for n, v in fields if n.lower() == name for c in v.split(",")]
    for coding in reversed(codings):
        plain = None
        if coding == "chunked":
            plain = _unchunked(body)
        elif coding in ("gzip", "x-gzip"):
            plain = _unpacked(body, 31)
        elif coding == "deflate":  # with the zlib header, as specified, or without, as some servers send it
            plain = _unpacked(body, 15)
            plain = _unpacked(body, -15) if plain is None else plain
        body = body if plain is None else plain
    return body


def decoded(body: bytes, content_type: str) -> str:
    """The body in the character set that its header or first kilobyte names, else in UTF-8."""
    named = _CHARSET.search(content_type) or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def _record(kind: str, source: str, uri: str | None, date: str | None, content_type: str, block: str) -> tuple:
    data = block.encode("utf-8", "replace")
    own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source}')}>"
    fields = [("WARC-Type", kind), ("WARC-Record-ID", own), ("WARC-Refers-To", source), ("WARC-Target-URI", uri), ("WARC-Date", date),
              ("WARC-Block-Digest", digest(data)), ("Content-Type", content_type), ("Content-Length", str(len(data)))]
    header = "WARC/1.1\r\n" + "".join(f"{n}: {' '.join(v.split())}\r\n" for n, v in fields if v is not None)
    return own, kind, source, uri, date, content_type, block, digest(data), header


def derivatives(source: str, uri: str | None, date: str | None, block: bytes | None) -> list[tuple]:
    """The metadata record of a response and, for HTML and plain text, the conversion record."""
    status, fields, body = split_response(bytes(block or b""))
    payload = without_codings(body, fields, "transfer-encoding")
    body = without_codings(payload, fields, "content-encoding")
    content_type = next((v for n, v in fields if n.lower() == "content-type"), "")
    kind = content_type.split(";")[0].strip().lower()
    text = None
    lines = [("source-status", status), *((f"source-header-{n}", v) for n, v in fields),
             ("source-block-digest", digest(bytes(block or b""))), ("source-payload-digest", digest(payload))]
    if kind in ("text/html", "application/xhtml+xml", ""):
        page = decoded(body, content_type)
        text = page_text(page)
        if title := _TITLE.search(page):
            lines.append(("title", html.unescape(title[1])))
    elif kind == "text/plain":
        text = decoded(body, content_type)
    about = "".join(f"{n}: {' '.join(v.split())}\r\n" for n, v in lines if v)
    out = [_record("metadata", source, uri, date, "application/warc-fields", about)]
    return out if text is None else [*out, _record("conversion", source, uri, date, "text/plain; charset=utf-8", text)]


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of ``responses(record_id, target_uri, date, block)``.

    ``block`` is the HTTP response as captured; a null one counts as empty, and one without a status
    line as an HTML body. Chunked, gzip and deflate bodies are decoded first. A written record is ``header``, an empty line, ``block`` and two line breaks.
    Record ids follow from the response's, so a repeated run gives equal records. Repeated rows stay; rows
    without a record_id are left out, as nothing could refer to them.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        for b in batches:
            rows = zip(b["record_id"], b["target_uri"], b["date"], b["block"])
            yield pd.DataFrame([x for r in rows for x in derivatives(*r)], columns=names)

    return responses.filter("record_id is not null").select("record_id", "target_uri", "date", "block").mapInPandas(run, SCHEMA)
