import base64
import gzip
import hashlib
import json

import pytest

from candlework.llm.warc import (
    Message,
    format_record,
    format_digest,
    parse_record,
    read_warc,
    write_warc,
)
from candlework.llm.warc_derivatives import derive_records
from candlework.llm.web_pages import parse_html, read_page

# All pages and records in this file, including the corrupt ones, are synthetic test data.
HTML_PAGE = (
    '<!DOCTYPE html><title>A &amp; B</title><meta name="description" content="1 > 0"><script>x="</p>"</script>'
    "<!-- <p>no --><H1>Caf&eacute;</H1><p>one <b>t</b>wo\n three<br><a href='/x?a=1&amp;b=2'>link</a> 1 < 2"
).encode()


def make_response_record(body, *http_fields, name="a", **warc_fields):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_fields, "", ""]).encode() + body
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2024-05-06T07:08:09Z",
        "WARC-Target-URI": "https://example.com/",
        "WARC-Block-Digest": format_digest(block),
        "WARC-Payload-Digest": "sha256:" + hashlib.sha256(body).hexdigest(),
    }
    return format_record(fields | warc_fields, block)


def table(spark, records):
    return spark.createDataFrame(
        [(record, "extra") for record in records], "record BINARY, warc_type STRING"
    )


def test_derives_linked_metadata_and_conversion_records_from_response(spark):
    response = make_response_record(
        HTML_PAGE,
        "Content-Type: text/html",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "X-Folded: one",
        "\ttwo",
    )
    rows = {
        row.warc_type: row for row in derive_records(table(spark, [response])).collect()
    }
    metadata, conversion = (
        parse_record(rows[warc_type].record) for warc_type in ("metadata", "conversion")
    )
    assert conversion.body.decode() == "Café\none two three\nlink 1 < 2"
    assert (
        metadata.get("WARC-Concurrent-To")
        == conversion.get("WARC-Record-ID")
        != metadata.get("WARC-Record-ID")
    )
    for record in (metadata, conversion):
        assert (record.get("WARC-Refers-To"), record.get("WARC-Date")) == (
            "<urn:test:a>",
            "2024-05-06T07:08:09Z",
        )
        assert (
            base64.b32decode(record.get("WARC-Block-Digest")[5:])
            == hashlib.sha1(record.body).digest()
        )

    envelope = json.loads(metadata.body)["Envelope"]
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert envelope["WARC-Header-Metadata"] == dict(parse_record(response).fields)
    assert (
        envelope["Payload-Metadata"]["Block-Digest-Valid"]
        and http_metadata["Entity-Digest-Valid"]
    )
    assert http_metadata["Headers"] == {
        "Content-Type": "text/html",
        "Set-Cookie": ["a", "b"],
        "X-Folded": "one two",
    }
    assert http_metadata["HTML-Metadata"] == {
        "Head": {
            "Title": "A & B",
            "Metas": [{"name": "description", "content": "1 > 0"}],
        },
        "Links": [{"path": "A@/href", "url": "/x?a=1&b=2"}],
    }


def test_handles_malformed_and_edge_case_records(spark):
    records = [
        None,
        b"not a record",
        make_response_record(HTML_PAGE)[:-20],
        make_response_record(HTML_PAGE, name="request", **{"WARC-Type": "request"}),
        make_response_record(
            b"\x89PNG",
            "Content-Type: image/png",
            name="image",
            **{"WARC-Payload-Digest": "sha1:WRONG"},
        ),
        make_response_record(b"junk", "Content-Encoding: gzip", name="damaged"),
        *2 * [make_response_record(b"", name="empty", **{"WARC-Target-URI": None})],
        make_response_record(b"<p>word" * 300_000, name="long"),
    ]
    rows = derive_records(table(spark, records).coalesce(1)).collect()
    assert [(row.refers_to, row.warc_type, bool(row.problem)) for row in rows] == [
        *3 * [(None, None, True)],
        ("<urn:test:image>", "metadata", False),
        ("<urn:test:damaged>", "metadata", True),
        *2
        * [
            ("<urn:test:empty>", "metadata", False),
            ("<urn:test:empty>", "conversion", False),
        ],
        ("<urn:test:long>", "metadata", False),
        ("<urn:test:long>", "conversion", False),
    ]
    assert b'"Entity-Digest-Valid": false' in rows[3].record and rows[5:7] == rows[7:9]
    assert parse_record(rows[-1].record).body.count(b"word") == 300_000
    assert derive_records(table(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("fields", "body"),
    [
        ({"Content-Type": "text/plain; charset=ISO-8859-1"}, "été".encode("latin-1")),
        ({"Content-Type": "text/html; charset=unheard-of"}, "été".encode()),
        ({}, '<meta charset="cp1252">été'.encode("cp1252")),
        ({}, "été".encode("utf-16")),
        ({"Content-Encoding": "gzip"}, gzip.compress("été".encode(), mtime=0)),
        (
            {"Transfer-Encoding": "chunked"},
            b"1\r\n\xc3\r\n4;x\r\n\xa9t\xc3\xa9\r\n0\r\n\r\n",
        ),
    ],
    ids=["header", "unknown charset", "meta", "byte-order mark", "gzip", "chunks"],
)
def test_decodes_response_bodies(fields, body):
    assert (
        read_page(Message("HTTP/1.1 200 OK", list(fields.items()), body)).text == "été"
    )


@pytest.mark.parametrize("opening", ["<a b='", "<script>", "<!--", "<a ", "<"])
def test_parses_unclosed_markup_in_single_pass(opening):
    assert parse_html("start" + opening * 100_000).text.startswith("start")


def test_warc_files_round_trip_and_truncated_gzip_yields_null_record(spark, tmp_path):
    records = [
        make_response_record(bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n"),
        make_response_record(b"", name="b"),
    ]
    write_warc(table(spark, [*records, None]), str(tmp_path))
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(records[0]) + gzip.compress(records[1])[:40]
    )
    rows = read_warc(spark, str(tmp_path)).collect()
    assert sorted(row.record for row in rows if "cut.warc" not in row.file) == records
    assert [row.record for row in rows if "cut.warc" in row.file] == [records[0], None]
