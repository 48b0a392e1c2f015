"""Pages written to archives and read back."""

import hashlib

from tardyjet.llm.warc import assemble_captures, read_records, write_captures

_LONG = "<p>" + "long page é\r\n\r\n" * 100
# made-up pages: line ends and record marks inside, copies, empty and missing parts
PAGES = [
    (1, "http://a.example/x?q=1", _LONG),
    (2, "http://b.example/", _LONG),
    (3, "http://c.example/", _LONG),
    (4, None, None),
    (5, "not an address", ""),
    (6, "http://d.example/", "short\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nshort"),
    (7, "http://e.example/", "short\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nshort"),
    (8, "http://f.example/\r\nWARC-Type: metadata", "\r\n" * 2000),
    (9, "http://g.example/", "é" * 500),
    (10, "http://h.example/", "é" * 500),
    (11, "http://i.example/", "x" * 3_000_000),
]


def _written(spark, tmp_path, pages):
    path = str(tmp_path / "archives")
    write_captures(spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 as digest", "2 as bytes"), path)
    return path


def test_captures_come_back_whole(spark, tmp_path):
    captures = assemble_captures(read_records(spark, _written(spark, tmp_path, PAGES), payloads=True)).collect()
    assert len(captures) == len(PAGES)
    html = {page_id: text or "" for page_id, _, text in PAGES}
    revisits = {1: 3, 2: 3, 9: 10}
    for capture in captures:
        (about,) = capture.metadata
        page_id = int(about.fields["page-id"])
        payload = html.pop(page_id).encode()
        assert capture.request.type == "request"
        assert capture.response.payload_bytes == len(payload)
        assert capture.response.payload_digest == hashlib.sha1(payload).hexdigest()
        if page_id in revisits:
            assert capture.response.type == "revisit" and capture.response.payload is None
            assert int(about.fields["refers-to-page-id"]) == revisits[page_id]
        else:
            assert capture.response.type == "response" and bytes(capture.response.payload) == payload
            assert "refers-to-page-id" not in about.fields
    assert not html


def test_records_without_partners(spark, tmp_path):
    records = read_records(spark, _written(spark, tmp_path, PAGES[:2]))
    alone = assemble_captures(records.where("type in ('response', 'revisit')")).collect()
    assert len(alone) == 2 and all(c.request is None and c.metadata == [] for c in alone)
    assert assemble_captures(records.where("type = 'request'")).count() == 0
    assert assemble_captures(records.unionAll(records)).count() == 2


def test_no_pages(spark, tmp_path):
    assert assemble_captures(read_records(spark, _written(spark, tmp_path, []))).count() == 0


def test_odd_records(spark, tmp_path):
    # made-up records: lengths that are no numbers, and metadata that names only the request
    def record(kind, name, length, block, *headers):
        return "\r\n".join(["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {name}", *headers, f"Content-Length: {length}", "", block, "", ""])

    records = [
        record("response", "<r1>", 26, "HTTP/1.1 200 OK\r\n\r\nhello\r\n"),
        record("response", "<r2>", "many", "HTTP/1.1 200 OK\r\n\r\nlost"),
        record("revisit", "<r3>", 43, "HTTP/1.1 200 OK\r\nContent-Length: unknown\r\n"),
        record("request", "<q1>", 4, "GET ", "WARC-Concurrent-To: <r1>"),
        record("metadata", "<m1>", 6, "a: b\r\n", "WARC-Concurrent-To: <q1>"),
    ]
    (tmp_path / "odd.warc").write_bytes("".join(records).encode())
    found = {c.capture_id: c for c in assemble_captures(read_records(spark, str(tmp_path / "odd.warc"))).collect()}
    assert {i: c.response.payload_bytes for i, c in found.items()} == {"<r1>": 7, "<r2>": 0, "<r3>": 0}
    assert found["<r1>"].request.record_id == "<q1>" and [m.fields for m in found["<r1>"].metadata] == [{"a": "b"}]


def test_repeated_page_ids_and_a_page_copied_often(spark, tmp_path):
    pages = [(i, None, _LONG) for i in range(300)] + [(299, None, _LONG), (None, None, _LONG), (7, None, "short"), (7, None, "short")]
    found = assemble_captures(read_records(spark, _written(spark, tmp_path, pages))).collect()
    assert len(found) == len(pages)
    whole = [c.metadata[0].fields.get("page-id") for c in found if c.response.type == "response"]
    assert sorted(whole) == ["299", "299", "7", "7"]
    assert all(c.metadata[0].fields["refers-to-page-id"] == "299" for c in found if c.response.type == "revisit")
