import gzip
import json
import zlib

from weekmart.llm.warc import derive, derived_records, digest, split_record

HTML = '<html><head><title>A &amp; b</title><meta name="author" content="x"><script>no()</script></head><body><p>Ünder <b>one</b></p><div>two<br>three <a href="/q">q</a></div></body></html>'


def response(body, kind="text/html; charset=iso-8859-1", extra="", warc="response"):
    """A made-up response record."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: {kind}\r\nX-Own: a: b\r\n\r\n".encode() + body
    return f"WARC/1.0\r\nWARC-Type: {warc}\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a/é\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n{extra}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def test_records_refer_to_their_response(spark):
    body = HTML.encode("iso-8859-1")
    rows = [(1, response(body)), (2, response(b"plain\n text", "text/plain", "WARC-Payload-Digest: sha1:GIVEN\r\n")), (3, response(b"\x00\xff", "image/png"))]
    out = {(r.page_id, r.type): r for r in derived_records(spark.createDataFrame(rows, "page_id long, record binary"), "page_id").collect()}
    assert set(out) == {(1, "metadata"), (1, "conversion"), (2, "metadata"), (2, "conversion"), (3, "metadata")}
    for r in out.values():
        version, fields, block = split_record(bytes(r.record))
        assert version == "WARC/1.0" and fields["WARC-Refers-To"] == r.refers_to == "<urn:uuid:1>"
        assert fields["WARC-Target-URI"] == r.target_uri == "http://a/é" and fields["WARC-Block-Digest"] == r.block_digest == digest(block)
    text = split_record(bytes(out[1, "conversion"].record))[2].decode()
    assert text == "A & b\nÜnder one\ntwo\nthree q"
    about = json.loads(split_record(bytes(out[1, "metadata"].record))[2])
    assert about["html"] == {"title": "A & b", "meta": {"author": "x"}, "links": [{"path": "A@/href", "url": "/q"}]}
    assert about["http_headers"]["X-Own"] == "a: b" and about["payload_digest"] == digest(body) and about["text_record"] == out[1, "conversion"].record_id
    assert out[2, "conversion"].payload_digest == "sha1:GIVEN" and split_record(bytes(out[2, "conversion"].record))[2] == b"plain\n text"


def test_repeated_fields_stay_and_names_may_have_any_case(spark):
    record = response(b"x", "text/plain\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2", "WARC-Concurrent-To: <urn:uuid:2>\r\nWARC-Concurrent-To: <urn:uuid:3>\r\n")
    for name in (b"Content-Length", b"WARC-Type", b"WARC-Record-ID", b"WARC-Target-URI"):
        record = record.replace(name, name.lower())
    out = {r.type: r for r in derived_records(spark.createDataFrame([(1, record)], "page_id long, record binary"), "page_id").collect()}
    assert set(out) == {"metadata", "conversion"} and out["metadata"].target_uri == "http://a/é"
    about = json.loads(split_record(bytes(out["metadata"].record))[2])
    assert about["http_headers"]["Set-Cookie"] == ["a=1", "b=2"]
    assert about["warc_header"]["WARC-Concurrent-To"] == ["<urn:uuid:2>", "<urn:uuid:3>"]


def test_records_that_are_no_responses_are_named(spark):
    rows = [("a", None), ("b", b""), ("c", response(b"x")[:-20]), ("d", response(b"x", warc="request")), (None, response(b""))]
    out = derived_records(spark.createDataFrame(rows, "page string, record binary"), "page").collect()
    assert [(r.page, r.type) for r in out if r.problem] == [("a", None), ("b", None), ("c", None), ("d", None)]
    assert sorted(r.type for r in out if not r.problem) == ["conversion", "metadata"]
    assert derived_records(spark.createDataFrame([], "page string, record binary"), "page").collect() == []


def text_of(record):
    found = {r["type"]: r for r in derive(record)}
    return split_record(found["conversion"]["record"])[2].decode() if "conversion" in found else found["metadata"]["problem"]


def test_malformed_sections_are_comments():
    for section in ("<![foo[x]]>", "<![ x]>", "<![if IE]>", "<![CDATA[x]]>", "<!x y>", "<![", "<!"):
        page = f"<p>before</p>{section}<p>after</p>"
        assert text_of(response(page.encode())).startswith("before")
        if section.endswith(">"):
            assert text_of(response(page.encode())) == "before\nafter"


def test_encoded_bodies_are_decoded():
    page = HTML.encode("iso-8859-1")
    plain = text_of(response(page))
    chunked = b"%x\r\n%s\r\n%X;a=b\r\n%s\r\n0\r\n\r\n" % (20, page[:20], len(page) - 20, page[20:])
    raw = zlib.compressobj(wbits=-15)
    bodies = {"Content-Encoding: gzip": gzip.compress(page), "Content-Encoding: GZIP ": page, "Content-Encoding: deflate": zlib.compress(page),
              "Content-encoding: deflate": raw.compress(page) + raw.flush(), "Transfer-Encoding: chunked": chunked, "Transfer-encoding: chunked": page}
    for header, body in bodies.items():
        assert text_of(response(body, f"text/html; charset=iso-8859-1\r\n{header}")) == plain
    assert text_of(response(b"x", "text/html\r\nContent-Encoding: own")) == "unknown content encoding own"
    assert text_of(response(gzip.compress(page)[:-9], "text/plain\r\nContent-Encoding: gzip")) == "broken gzip body"


def test_long_and_repeated_records(spark):
    record = response(b"<p>word</p>" * 200_000)
    rows = derived_records(spark.createDataFrame([(1, record, "own")] * 2, "page_id long, record binary, type string"), "page_id").collect()
    assert len(rows) == 4 and len(set(rows)) == 2
    assert {len(split_record(bytes(r.record))[2]) for r in rows if r.type == "conversion"} == {5 * 200_000 - 1}
