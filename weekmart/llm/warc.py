"""Derived WARC records: for each HTTP response, its metadata and its plain text.

Both derived records point to the response by WARC-Refers-To and keep its target and date.
The metadata holds the response's headers and payload digest and names the text record made
beside it; a repeated header field has the list of its values there. Text is read from the
body after undoing its transfer and content encodings.

Odd rows: a record that is null, malformed or no response gives one row with its problem
and no derived record. A response that is neither HTML nor plain text gives metadata only;
so does one whose encoding is unknown or broken, with the problem named beside it.
Repeated records give equal derived records, ids included.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

HIDDEN = {"script", "style", "noscript", "template"}
BLOCKS = {"address", "article", "aside", "blockquote", "br", "dd", "div", "dl", "dt", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section", "table", "td", "th", "title", "tr", "ul"}
ADDRESSES = {"href", "src", "action"}


class Page(HTMLParser):
    """The title, meta fields, links and visible text of a page."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.title, self.meta, self.links = "", {}, []
        self.lines: list[list[str]] = [[]]
        self.hidden, self.in_title = 0, False
        self.feed(html)
        self.close()
        self.text = "\n".join(line for parts in self.lines if (line := " ".join("".join(parts).split())))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections of an unknown kind, such as `<![if x]>`, are comments."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        fields = dict(attrs)
        self.hidden += tag in HIDDEN
        self.in_title = tag == "title"
        if tag == "meta" and (name := fields.get("name") or fields.get("property")):
            self.meta[name] = fields.get("content")
        self.links += [{"path": f"{tag.upper()}@/{name}", "url": value} for name, value in attrs if name in ADDRESSES and value]
        if tag in BLOCKS:
            self.lines.append([])

    def handle_endtag(self, tag: str) -> None:
        self.hidden = max(0, self.hidden - (tag in HIDDEN))
        self.in_title = self.in_title and tag != "title"
        if tag in BLOCKS:
            self.lines.append([])

    def handle_data(self, data: str) -> None:
        if self.in_title:
            self.title += data
        if not self.hidden:
            self.lines[-1].append(data)


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


class Fields:
    """A header's fields in their order, repeated ones included.

    Names are looked up without regard to case; of a repeated field the first is found.
    """

    def __init__(self, pairs: list[tuple[str, str]]) -> None:
        self.pairs = pairs
        self.first = {name.lower(): value for name, value in reversed(pairs)}

    def __contains__(self, name: str) -> bool:
        return name.lower() in self.first

    def __getitem__(self, name: str) -> str:
        return self.first[name.lower()]

    def get(self, name: str, otherwise: str | None = None) -> str | None:
        return self.first.get(name.lower(), otherwise)

    def by_name(self) -> dict[str, str | list[str]]:
        """Each name as written with its value, or the list of its values if it is repeated."""
        values: dict[str, list[str]] = {}
        for name, value in self.pairs:
            values.setdefault(name, []).append(value)
        return {name: own if len(own) > 1 else own[0] for name, own in values.items()}


def fields_of(head: bytes) -> tuple[str, Fields]:
    """The first line and the named fields of a header, folded lines joined."""
    first, *lines = re.sub(rb"\r?\n[ \t]+", b" ", head).decode("utf-8", "replace").splitlines() or [""]
    return first, Fields([(name.strip(), value.strip()) for name, found, value in (line.partition(":") for line in lines) if found])


def split_record(record: bytes) -> tuple[str, Fields, bytes]:
    """A record's version line, fields and block; ValueError if it is none."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, fields = fields_of(head)
    size = fields.get("Content-Length", "")
    if not found or not version.startswith("WARC/") or not size.isdecimal() or len(rest) < int(size):
        raise ValueError("not a complete WARC record")
    return version, fields, rest[: int(size)]


def _joined_chunks(body: bytes) -> bytes:
    """A chunked body in one piece; one that was joined before stays as it is."""
    parts, at = [], 0
    while size := re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n").match(body, at):
        length, begin = int(size[1], 16), size.end()
        if not length:
            return b"".join(parts)
        if body[begin + length : begin + length + 2] != b"\r\n":
            break
        parts.append(body[begin : begin + length])
        at = begin + length + 2
    return body


def _unpacked(body: bytes, encoding: str) -> bytes:
    if encoding in ("gzip", "x-gzip"):
        # Some crawlers unpack bodies and keep the header.
        return gzip.decompress(body) if body.startswith(b"\x1f\x8b") else body
    if encoding == "deflate":
        try:
            return zlib.decompress(body)
        except zlib.error:
            return zlib.decompress(body, -zlib.MAX_WBITS)
    if encoding == "zstd":
        return zstandard.ZstdDecompressor().decompressobj().decompress(body)
    if encoding in ("", "identity"):
        return body
    raise ValueError(f"unknown content encoding {encoding}")


def decoded_body(body: bytes, http: Fields) -> bytes:
    """The body without its transfer and content encodings; ValueError if one can't be undone."""
    if "chunked" in http.get("Transfer-Encoding", "").lower():
        body = _joined_chunks(body)
    for encoding in reversed(http.get("Content-Encoding", "").lower().split(",")):
        try:
            body = _unpacked(body, encoding.strip())
        except (OSError, EOFError, zlib.error, zstandard.ZstdError) as broken:
            raise ValueError(f"broken {encoding.strip()} body") from broken
    return body


def write_record(kind: str, record_id: str, source: Fields, content_type: str, block: bytes) -> bytes:
    """A record derived from the response with fields `source`."""
    kept = {name: source[name] for name in ("WARC-Target-URI", "WARC-Date", "WARC-Warcinfo-ID") if name in source}
    fields = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": source["WARC-Record-ID"], **kept,
              "WARC-Block-Digest": digest(block), "Content-Type": content_type, "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.0\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def derive(record: bytes | None) -> list[dict]:
    """The derived records of one response, or its problem."""
    try:
        version, fields, block = split_record(record or b"")
        if fields.get("WARC-Type", "").lower() != "response" or "WARC-Record-ID" not in fields:
            raise ValueError("not a response with an id")
    except ValueError as problem:
        return [{"problem": str(problem)}]
    head, _, body = block.partition(b"\r\n\r\n")
    status, http = fields_of(head)
    kind = http.get("Content-Type", "text/html").lower()
    charset = re.search(r"charset=[\"']?([\w.:-]+)", kind)
    problem = None
    try:
        content = decoded_body(body, http)
    except ValueError as found:
        content, problem = b"", str(found)
    try:
        text = content.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        text = content.decode("utf-8", "replace")
    page = Page(text) if "html" in kind and not problem else None
    source_id, payload = fields["WARC-Record-ID"], fields.get("WARC-Payload-Digest") or digest(body)
    ids = {name: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {source_id}')}>" for name in ("metadata", "conversion")}
    has_text = page is not None or kind.startswith("text/plain") and not problem
    about = {
        "format": version, "warc_header": fields.by_name(), "http_status": status, "http_headers": http.by_name(), "payload_digest": payload,
        "text_record": ids["conversion"] if has_text else None,
        "html": page and {"title": " ".join(page.title.split()), "meta": page.meta, "links": page.links},
    }
    made = [("metadata", "application/json", json.dumps(about, ensure_ascii=False).encode("utf-8", "replace"))]
    if has_text:
        made.append(("conversion", "text/plain; charset=utf-8", (page.text if page else text).encode("utf-8", "replace")))
    return [{"type": name, "record_id": ids[name], "refers_to": source_id, "target_uri": fields.get("WARC-Target-URI"), "payload_digest": payload,
             "block_digest": digest(content), "record": write_record(name, ids[name], fields, content_type, content), "problem": problem} for name, content_type, content in made]


COLUMNS = {"type": pa.string(), "record_id": pa.string(), "refers_to": pa.string(), "target_uri": pa.string(), "payload_digest": pa.string(), "block_digest": pa.string(), "record": pa.binary(), "problem": pa.string()}


def derived_records(responses: DataFrame, key: str) -> DataFrame:
    """Metadata and text records for `responses`, which has `record`, a whole WARC record each.

    Returns the column `key` of the response, type (metadata or conversion), record_id,
    refers_to, target_uri, payload_digest, block_digest, record and problem.
    """
    kind = responses.schema[key].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, made) for i, record in enumerate(batch["record"]) for made in derive(record.as_py())]
            own = batch[key].take(pa.array([i for i, _ in rows], pa.int64()))
            yield pa.record_batch([own, *(pa.array([made.get(name) for _, made in rows], form) for name, form in COLUMNS.items())], names=[key, *COLUMNS])

    schema = ", ".join([f"`{key}` {kind}", *(f"{name} {'binary' if form == pa.binary() else 'string'}" for name, form in COLUMNS.items())])
    return responses.select(key, "record").mapInArrow(build, schema)
