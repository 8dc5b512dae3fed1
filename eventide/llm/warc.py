"""Derivatives of archived web pages: linked metadata and plain-text records.

Each WARC response record with an HTTP message gives a ``metadata`` record (the source's
status, all its HTTP and WARC headers and the page's title) and, if its body is text, a
``conversion`` record with the readable text. Both name the response in WARC-Refers-To and
keep its target URI and date; the metadata record also names the conversion. Record ids are
derived from the response's id, so a repeated run writes the same records.

Rows that are null or no response record give nothing. A body in an unknown or wrong
encoding is read as UTF-8 with replacement characters.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.texts import with_arrays

# Elements and comments that are never closed end with the page, so each is read once.
HIDDEN = re.compile(r"<(script|style|title|template|noscript)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)", re.S | re.I)
TITLE = re.compile(r"<title\b[^<>]*>(.*?)(?:</title\s*>|\Z)", re.S | re.I)
LINE_END = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li"
                      r"|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>", re.I)
TAG = re.compile(r"<[a-zA-Z/!?](?:[^>\"']++|\"[^\"]*\"|'[^']*')*+>|<[a-zA-Z/!?][^>]*>")
SPACES, LINES = re.compile(r"[^\S\n]+"), re.compile(r" ?\n[ \n]*")
CHUNK = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.I)


def page_text(page: str) -> str:
    """Readable text of an HTML page, one line per block."""
    page = HIDDEN.sub(" ", page)
    end = page.rfind(">") + 1  # no tag ends after it
    page = TAG.sub("", LINE_END.sub("\n", page[:end])) + page[end:]
    return LINES.sub("\n", SPACES.sub(" ", html.unescape(page))).strip()


def parse_headers(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """First line, headers (names in lower case, the first of repeats) and the rest."""
    head, _, rest = block.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon:
            headers.setdefault(name.strip().lower(), value.strip())
    return first, headers, rest


def header_lines(block: bytes) -> list[tuple[str, str]]:
    """All headers in their order, repeats included, with names in lower case."""
    lines = block.partition(b"\r\n\r\n")[0].decode("utf-8", "replace").split("\r\n")[1:]
    return [(name.strip().lower(), value.strip()) for name, colon, value in (x.partition(":") for x in lines) if colon]


def unchunked(body: bytes) -> bytes:
    """A body without chunked transfer coding; from where it isn't coded, it stays as it is."""
    parts, at = [], 0
    while size := CHUNK.match(body, at):
        n = int(size[1], 16)
        if not n:
            return b"".join(parts)
        parts.append(body[size.end():size.end() + n])
        at = size.end() + n + 2
    return b"".join(parts) + body[at:]


def unpacked(body: bytes) -> bytes:
    """All members of a compressed body; one that isn't compressed stays as it is."""
    parts, rest = [], body
    while rest:
        member = zlib.decompressobj(47)
        try:
            parts.append(member.decompress(rest))
        except zlib.error:  # servers name encodings that they don't use, or pad the end
            break
        rest = member.unused_data
    return b"".join(parts) if parts else body


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(source_id: str, kind: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {kind}')}>"


def _record(kind: str, source: dict[str, str], content_type: str, block: bytes, **more: str) -> dict:
    """A derived record: its main headers as fields, and all of it as bytes of a WARC file."""
    own = record_id(source["warc-record-id"], kind)
    headers = {"WARC-Type": kind, "WARC-Record-ID": own, "WARC-Refers-To": source["warc-record-id"],
               "WARC-Target-URI": source.get("warc-target-uri"), "WARC-Date": source.get("warc-date"),
               "WARC-Block-Digest": _digest(block), "Content-Type": content_type,
               "Content-Length": str(len(block)), **more}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return {"warc_type": kind, "record_id": own, "refers_to": source["warc-record-id"],
            "target_uri": headers["WARC-Target-URI"], "date": headers["WARC-Date"],
            "block_digest": headers["WARC-Block-Digest"],
            "record": f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"}


def derive(record: bytes | None) -> list[dict]:
    """The metadata record of a response, and its text if it has any."""
    version, source, block = parse_headers(record or b"")
    if not version.startswith("WARC/") or source.get("warc-type") != "response" or not source.get("warc-record-id"):
        return []
    length = source.get("content-length", "")
    message = block[:int(length)] if length.isdecimal() else block
    status, http, body = parse_headers(message)
    if "chunked" in http.get("transfer-encoding", "").lower():
        body = unchunked(body)
    if http.get("content-encoding", "").lower() in ("gzip", "x-gzip", "deflate"):
        body = unpacked(body)
    kind = http.get("content-type", "text/html").lower()
    fields = [("status", status), *((f"http-{k}", v) for k, v in header_lines(message)), *header_lines(record)]
    out = []
    if kind.startswith("text/") or "html" in kind:
        charset = CHARSET.search(kind)
        try:
            page = body.decode(charset[1] if charset else "utf-8", "replace")
        except LookupError:
            page = body.decode("utf-8", "replace")
        if "html" in kind:
            if title := TITLE.search(page):
                fields.append(("title", " ".join(html.unescape(title[1]).split())))
            page = page_text(page)
        out.append(_record("conversion", source, "text/plain; charset=utf-8", page.encode("utf-8", "replace")))
        fields.append(("conversion", out[0]["record_id"]))
    notes = "".join(f"{k}: {v}\r\n" for k, v in fields).encode("utf-8", "replace")
    return [_record("metadata", source, "application/warc-fields", notes), *out]


FIELDS = ("warc_type", "record_id", "refers_to", "target_uri", "date", "block_digest", "record")


def derivatives(responses: DataFrame, keep: Sequence[str] = (), record: str = "record") -> DataFrame:
    """The derived records of a table of WARC records, one row each.

    ``record`` of the result holds complete WARC records; written one after the other they
    are a WARC file.
    """
    kind = pa.struct([(f, pa.binary() if f == "record" else pa.string()) for f in FIELDS])
    sql = ", ".join(f"{f}: {'binary' if f == 'record' else 'string'}" for f in FIELDS)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([derive(x.as_py()) for x in batch.column(record)], pa.list_(kind))]

    keep = [c for c in keep if c not in FIELDS]
    return with_arrays(responses.select(*keep, record), keep, f"_made array<struct<{sql}>>", compute).select(
        *keep, F.inline("_made"))
