"""Tests for WARC file round trips and records derived from HTTP responses."""

import base64
import gzip
import hashlib
import json
import uuid

import pytest
from pyspark.errors import PythonException

from labqc.llm.derivatives import build_derived_records
from labqc.llm.warc import read_warc, write_warc
from labqc.llm.web_pages import parse_html, read_response
from tests.support import assert_same_rows, collect_tuples

RECORD_SCHEMA = "headers array<struct<name string, value string>>, block binary"
# All pages and URLs are synthetic test data.
HTML_PAGE = """<!DOCTYPE html><html><head><title>Caf&eacute; menu</title>
<meta name=description content="Soup &amp; bread"><script>var t = "</p><a href=no>";</script>
<style>p {}</style></head><body><!-- <p>hidden --><h1>To<b>day</b></h1><P title="a > b">1 < 2,
 naïve<br>see <A HREF='/more?a=1&amp;b=2'>more</a><img src=x.png alt="A dish"></body></html>"""
EXPECTED_TEXT = "Café menu\nToday\n1 < 2, naïve\nsee more"


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def http(payload, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + payload


def record(kind, block, **fields):
    headers = [
        (f"WARC-{name.replace('_', '-')}", value) for name, value in fields.items()
    ]
    return [
        ("WARC-Type", kind),
        *headers,
        ("Content-Length", str(len(block or b""))),
    ], block


def collect_derivatives(spark, records):
    df = spark.createDataFrame(records, RECORD_SCHEMA).selectExpr(
        "*", "1 AS source", "2 AS response"
    )
    return [
        (dict(row.headers), row.block) for row in build_derived_records(df).collect()
    ]


def test_parse_html_extracts_text_title_and_links():
    assert parse_html(HTML_PAGE) == {
        "title": "Café menu",
        "metas": [{"name": "description", "value": "Soup & bread"}],
        "links": [
            {"tag": "a", "url": "/more?a=1&b=2", "text": "more"},
            {"tag": "img", "url": "x.png", "text": "A dish"},
        ],
        "text": EXPECTED_TEXT,
    }


@pytest.mark.parametrize(
    "broken", ["<a ", '<a x="', "<!--", "<script ", "<", "<a '\"", "&#1"]
)
def test_parse_html_handles_long_malformed_markup(broken):
    assert parse_html("<p>start</p>" + broken * 100_000 + "1" * 5000)[
        "text"
    ].startswith("start")


@pytest.mark.parametrize(
    ("block", "text"),
    [
        (
            http(
                "<p>é".encode("latin-1"), "content-type: text/html; charset=ISO-8859-1"
            ),
            "é",
        ),
        (http('<meta charset="koi8-r">ж'.encode("koi8-r")), "ж"),
        (http(b"a\xffb", "Content-Type: text/html; charset=unheard-of"), "a�b"),
        (
            http(b"4\r\n<p>a\r\n2;x\r\nbc\r\n0\r\n\r\n", "Transfer-Encoding: chunked"),
            "abc",
        ),
        (
            http(gzip.compress(b"<p>packed", mtime=0), "Content-Encoding: gzip"),
            "packed",
        ),
        (http(b"\xff\xff", "Content-Encoding: br"), ""),
        (http(b"<p> as\n is", "Content-Type: text/plain"), "<p> as\n is"),
        (http(b"\x89PNG", "Content-Type: image/png"), ""),
        (b"HTTP/1.1 304 Not Modified", ""),
        (b"<p>no status line", "no status line"),
    ],
)
def test_payloads_are_decompressed_and_decoded(block, text):
    assert read_response(block)["text"] == text


def test_derived_records_are_linked_and_preserve_headers_and_digests(spark):
    block = http(HTML_PAGE.encode(), "Content-Type: text/html", "Vary: a", "Vary: b")
    fields = {
        "Record_ID": "<urn:x:1>",
        "Target_URI": "http://a.example/",
        "Date": "2024-05-06",
    }
    source = record("response", block, **fields, Payload_Digest="md5:as-given")
    (metadata, content), (conversion, text) = collect_derivatives(spark, [source])

    for headers, sibling, body in [
        (metadata, conversion, content),
        (conversion, metadata, text),
    ]:
        inherited = [
            headers[f"WARC-{name}"] for name in ("Refers-To", "Target-URI", "Date")
        ]
        assert inherited == list(fields.values())
        assert (
            headers["WARC-Concurrent-To"]
            == sibling["WARC-Record-ID"]
            != headers["WARC-Record-ID"]
        )
        assert uuid.UUID(headers["WARC-Record-ID"].strip("<>")).version == 5
        assert (headers["WARC-Block-Digest"], headers["Content-Length"]) == (
            sha1(body),
            str(len(body)),
        )
    assert (metadata["WARC-Type"], conversion["WARC-Type"]) == (
        "metadata",
        "conversion",
    )
    assert text.decode() == EXPECTED_TEXT

    envelope = json.loads(content)["Envelope"]
    assert envelope["WARC-Header-Metadata"] == dict(source[0])
    assert envelope["Payload-Metadata"]["Block-Digest"] == sha1(block)
    response = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert response["Headers"] == {"Content-Type": "text/html", "Vary": "a, b"}
    assert response["Entity-Digest"] == sha1(HTML_PAGE.encode())
    assert response["HTML-Metadata"]["Head"]["Title"] == "Café menu"


def test_build_derived_records_handles_edge_cases(spark):
    empty = record("response", None)
    large = record("response", http(b"<p>word " * 200_000))
    result = collect_derivatives(
        spark, [record("request", b"GET /"), (None, b"x"), empty, empty, large]
    )
    assert [block for _, block in result[1::2]] == [
        b"",
        b"",
        b"\n".join([b"word"] * 200_000),
    ]
    assert result[:2] == result[2:4] and "WARC-Refers-To" not in result[0][0]
    assert collect_derivatives(spark, []) == []


@pytest.mark.parametrize("count", [0, 40])
def test_warc_write_read_round_trip(spark, tmp_path, count):
    blocks = [b"", b"\r\n\r\nWARC/1.1\r\n", bytes(range(256)), b"x" * 500_000]
    records = [
        record("resource", blocks[i % 4], Target_URI=f"é:{i // 8}")
        for i in range(count)
    ]
    df = spark.createDataFrame(records, RECORD_SCHEMA).coalesce(2)
    (tmp_path / "part-000000-lost.warc.gz").write_bytes(b"half")
    manifest = write_warc(df, str(tmp_path), file_bytes=2000).collect()
    assert (
        sum(entry.n_records for entry in manifest) == count
        and len(manifest) >= count / 4
    )
    assert_same_rows(read_warc(spark, str(tmp_path)), collect_tuples(df))


def test_written_bytes_conform_to_warc_spec(spark, tmp_path):
    malformed = [
        ([("WARC-Type", "a\r\nb"), ("content-length", "99")], b"body"),
        (None, None),
    ]
    (entry,) = write_warc(
        spark.createDataFrame(malformed, RECORD_SCHEMA).coalesce(1), str(tmp_path)
    ).collect()
    assert gzip.decompress((tmp_path / entry.name).read_bytes()) == (
        b"WARC/1.1\r\nWARC-Type: a  b\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
        b"WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )


def test_reads_third_party_files_and_raises_on_truncation(spark, tmp_path):
    content = (
        b"WARC/1.0\r\nNote: folded\r\n\tline\r\ncontent-length:  2\r\n\r\nok\r\n\r\n"
    )
    (tmp_path / "a.warc").write_bytes(content)
    (tmp_path / "b c.warc.gz").write_bytes(gzip.compress(content * 2))
    headers = [
        {"name": "Note", "value": "folded line"},
        {"name": "content-length", "value": "2"},
    ]
    assert_same_rows(read_warc(spark, str(tmp_path)), [(headers, b"ok")] * 3)
    (tmp_path / "cut.warc").write_bytes(content[:-5])
    with pytest.raises(PythonException, match="cut.warc ends in the middle"):
        read_warc(spark, str(tmp_path)).collect()
