"""Archives as crawlers write them, with records of many kinds.  All records are made up for the test."""

import base64
import gzip
import hashlib

from tickwatch.llm import warc

PAGE = b"<p>caf\xc3\xa9</p>"
HTTP = "application/http; msgtype="


def record(kind, number, content, *headers):
    lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{number}>", *headers, f"Content-Length: {len(content)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + content + b"\r\n\r\n"


def test_records_of_all_kinds_are_read(spark, tmp_path):
    answer = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + PAGE
    digest = "WARC-Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(PAGE).digest()).decode()
    records = [
        record("warcinfo", 1, b"software: made up\r\n", "Content-Type: application/warc-fields"),
        record("request", 2, b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n", f"Content-Type: {HTTP}request", "WARC-Target-URI: http://a.example/"),
        record("response", 3, answer, f"Content-Type: {HTTP}response", "WARC-Target-URI: http://a.example/"),
        record("response", 4, answer, f"Content-Type: {HTTP}response", digest),
        record("revisit", 5, b"HTTP/1.1 200 OK\r\n\r\n", f"Content-Type: {HTTP}response", digest, "WARC-Refers-To: <urn:uuid:4>"),
        record("metadata", 6, b""),
    ]
    (tmp_path / "in").mkdir()
    # One stream over the whole file in the first archive, a member for each record in the second.
    (tmp_path / "in" / "a.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "in" / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    found = warc.read_archives(spark, warc.normalise_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))).collect()
    page, sha1 = hashlib.sha1(PAGE).hexdigest(), lambda data: hashlib.sha1(data).hexdigest()
    expected = [
        ("warcinfo", sha1(b"software: made up\r\n"), 19, b"software: made up\r\n"), ("request", sha1(b""), 0, b""), ("response", page, len(PAGE), PAGE),
        ("response", page, len(PAGE), PAGE), ("revisit", page, None, None), ("metadata", sha1(b""), 0, b""),
    ]
    read = sorted((r.record_id, r.record_type, r.payload_digest, r.payload_length, r.payload) for r in found)
    assert read[::2] == read[1::2] == [(f"<urn:uuid:{n}>", *row) for n, row in enumerate(expected, 1)]
