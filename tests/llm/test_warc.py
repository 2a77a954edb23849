"""Web archives: exact round trips, revisits, and ZIP directories against the standard library."""

import gzip
import hashlib
import io
import json
import zipfile

from seriesflow.llm.warc import archive_pages, index_key, read_archives, zip_members


def test_pages_come_back_as_they_were(spark):
    long = "<p>é\r\n\r\n</p>" * 40
    pages = [(5, "http://a/ b?c=1\r\nX: y", long), (3, None, long), (9, "http://c", long), (1, "u", "short"), (2, "u", "short"),
             (7, "u", None), (8, "u", ""), (4, "u", "x" * 9_000_000), (3, None, long), (None, "u", long), (None, "u", "alone")]
    table = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, digest string")
    got = archive_pages(table.repartition(3)).collect()
    assert len(got) == len(pages)
    found = sorted(((r.page_id, r.record_type, r.refers_to, r.payload_bytes,
                     None if r.payload is None else bytes(r.payload).decode()) for r in got), key=repr)
    want = [(i, "revisit", 3, len(long.encode()), None) if html == long and i in (5, 9)
            else (i, "response", None, len((html or "").encode()), html or "") for i, _, html in pages]
    assert found == sorted(want, key=repr)
    assert archive_pages(table.limit(0)).count() == 0


def test_directory_of_a_zip64_file():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as made:
        for i in range(66_000):
            made.writestr(f"m{i}", f"member {i}")
        made.writestr("packed", "z" * 100, compress_type=zipfile.ZIP_DEFLATED)
        made.comment = b"a closing note"
    members = zip_members(out, len(out.getvalue()))
    assert len(members) == 66_000 and "packed" not in members
    for i in (0, 1, 65_999):
        m = members[f"m{i}"]
        assert out.getvalue()[m.start:m.start + m.length] == f"member {i}".encode()


def foreign_record(kind, record_id, block, *more):
    """A record as other tools write it; ids and contents are made up for the test."""
    fields = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{record_id}>", *more, f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.0", *fields, "", ""]).encode() + block + b"\r\n\r\n"


def test_archives_of_other_tools(spark, tmp_path):
    page, http = b"<p>made up</p>" * 9, b"HTTP/1.1 200 OK\r\ncontent-type: text/html\r\n\r\n"
    chunked = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    records = {
        "a.warc.gz": [foreign_record("warcinfo", "0", b"software: some tool"),
                      foreign_record("response", "1", http + page, "WARC-Target-URI: http://a.example/", "warc-payload-digest: sha1:ABC"),
                      foreign_record("request", "2", b"GET / HTTP/1.1\r\n\r\n")],
        "b.warc": [foreign_record("revisit", "3", b"", "WARC-Payload-Digest: sha1:ABC", "WARC-Refers-To: <urn:uuid:1>"),
                   foreign_record("response", "4", chunked + b"3\r\nabc\r\n0\r\n\r\n", "WARC-Payload-Digest: sha256:00")]}
    lines = []
    with zipfile.ZipFile(tmp_path / "made.wacz", "w") as made:
        for name, own in records.items():
            data = b""
            for record in own:
                record = gzip.compress(record) if name.endswith("gz") else record
                place = {"url": "http://a.example/", "offset": str(len(data)), "length": str(len(record)), "filename": name}
                lines.append(f"example,a)/ 20200101000000 {json.dumps(place)}\n")
                data += record
            made.writestr(f"archive/{name}", data)
        made.writestr("indexes/index.cdx.gz", gzip.compress("".join(["!meta {}\n", *lines[:2]]).encode()) + gzip.compress("".join(lines[2:4]).encode()))
        made.writestr("indexes/index.idx", "example,a)/ 20200101000000 {}")
        made.writestr("indexes/more.cdxj", lines[4])
        made.writestr("datapackage.json", "{}", compress_type=zipfile.ZIP_DEFLATED)
    rows = read_archives(spark.createDataFrame([(f"file://{tmp_path}/made.wacz",)], "path string")).collect()
    got = {r.record_id[10:-1]: (r.record_type, r.page_id, r.url, r.payload_digest, r.payload and bytes(r.payload)) for r in rows}
    last = b"3\r\nabc\r\n0\r\n\r\n"
    assert got == {"1": ("response", None, "http://a.example/", hashlib.sha256(page).hexdigest(), page),
                   "3": ("revisit", None, None, "sha1:ABC", None), "4": ("response", None, None, hashlib.sha256(last).hexdigest(), last)}


def test_index_keys():
    assert index_key("http://www.Example.org/A?b=1") == "org,example,www)/a?b=1"
    assert index_key("http://[broken") == "http://[broken"
