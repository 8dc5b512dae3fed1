import gzip
import time

from eventide.llm.warc import derivatives, derive, page_text, parse_headers


def response(body: bytes, http: str = "Content-Type: text/html", kind: str = "response") -> bytes:
    """A made-up WARC record."""
    block = f"HTTP/1.1 200 OK\r\n{http}\r\n\r\n".encode() + body
    return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.b/é\r\n"
            f"WARC-Date: 2026-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:ABC\r\nContent-Length: {len(block)}\r\n\r\n"
            ).encode() + block + b"\r\n\r\n"


def test_records_are_linked_and_keep_the_source():
    page = b"<html><head><title>A &amp;\n B</title></head><body><p>One</p><p>Two &eacute;<script>x</script></body></html>"
    metadata, text = derive(response(page))
    assert (metadata["warc_type"], text["warc_type"]) == ("metadata", "conversion")
    for made in (metadata, text):
        version, head, block = parse_headers(made["record"])
        assert version == "WARC/1.1" and head["warc-refers-to"] == made["refers_to"] == "<urn:uuid:1>"
        assert head["warc-target-uri"] == "http://a.b/é" and head["warc-date"] == "2026-01-01T00:00:00Z"
        assert len(block) == int(head["content-length"]) + 4 and head["warc-block-digest"] == made["block_digest"]
    assert text["record"].endswith("\r\n\r\nOne\nTwo é\r\n\r\n".encode())
    notes = metadata["record"].decode()
    for line in ("status: HTTP/1.1 200 OK", "http-content-type: text/html", "warc-payload-digest: sha1:ABC",
                 "title: A & B", f"conversion: {text['record_id']}"):
        assert line in notes
    assert derive(response(page)) == [metadata, text]


def test_encodings_and_other_types():
    latin = derive(response("<p>é".encode("latin-1"), "Content-Type: text/html; charset=ISO-8859-1"))
    packed = derive(response(gzip.compress("<p>é".encode()), "Content-Type: text/html\r\nContent-Encoding: gzip"))
    assert latin[1]["block_digest"] == packed[1]["block_digest"]
    assert "�".encode() in derive(response(b"\xff", "Content-Type: text/plain; charset=none"))[1]["record"]
    assert [r["warc_type"] for r in derive(response(b"\x89PNG", "Content-Type: image/png"))] == ["metadata"]


def test_whole_bodies_and_all_headers():
    # A made-up body of two gzip members, sent in chunks.
    body = gzip.compress(b"<p>one") + gzip.compress(b"<p>two")
    coded = b"".join(b"%x;a=b\r\n%s\r\n" % (len(x), x) for x in (body[:9], body[9:])) + b"0\r\n\r\n"
    http = "Content-Type: text/html\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked\r\nX-A: 1\r\nX-A: 2"
    metadata, text = derive(response(coded, http))
    assert text["record"].endswith(b"\r\n\r\none\ntwo\r\n\r\n")
    for line in (b"http-x-a: 1\r\n", b"http-x-a: 2\r\n", b"warc-type: response\r\n"):
        assert line in metadata["record"]
    assert derive(response(b"plain", "Transfer-Encoding: chunked"))[1]["record"].endswith(b"\r\n\r\nplain\r\n\r\n")


def test_text_of_odd_pages():
    assert page_text("") == "" and page_text("a < b <3") == "a < b <3"
    assert page_text("x<a title='>'>y</a><!-- <p> -->z<br/>\n\n w") == "xy z\nw"
    assert page_text("<p title=\"open>text" + "<" * 1000 + "a" * 100_000).startswith("text")


def test_rows_without_a_response_give_nothing(spark):
    rows = [(1, None), (2, b""), (3, b"junk"), (4, response(b"", kind="request")), (5, response(b""))]
    found = derivatives(spark.createDataFrame(rows, "page_id long, record binary"), keep=["page_id", "record"]).collect()
    assert [(r.page_id, r.warc_type) for r in found] == [(5, "metadata"), (5, "conversion")]
    assert derivatives(spark.createDataFrame([], "page_id long, record binary")).collect() == []


def test_unclosed_tags_end_with_the_page_in_linear_time():
    assert page_text("a<script>b") == page_text("a<!-- b <p>") == "a"
    assert page_text("<head><title>t</title><meta x><p>text") == "text"  # the end of a head may be left out
    for tag in ("<script>", "<!--", "<title>", "<title ", "<p ", "<a \"", "<a '\">", "</script", "<script></style>"):
        start = time.process_time()
        derive(response(f"text{tag * 100_000}".encode()))
        assert time.process_time() - start < 2, tag
