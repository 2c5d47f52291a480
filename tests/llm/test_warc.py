"""Tests for WARC reading and writing. All pages and archives, including forged and corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from orderstow.llm import queries
from orderstow.llm.warc import index_records, read_pages, read_records, write_pages
from orderstow.session import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    generate_prose,
    with_clashing_columns,
)
from tests.support import read_rows


def make_resource_record(block):
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nX-Note: on\r\n two lines\r\ncontent-length: %d\r\n\r\n%b\r\n\r\n"
        % (
            len(block),
            block,
        )
    )


def create_pages_df(spark, rows):
    row_dicts = [dict(zip(("page_id", "url", "html"), row)) for row in rows]
    return create_local_dataframe(
        spark, row_dicts, "page_id bigint, url string, html string"
    ).coalesce(2)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize("compress", [False, True])
def test_pages_round_trip_with_duplicate_payloads_as_revisits(
    spark, tmp_path, compress
):
    embedded_warc = (
        make_resource_record(b"one") + make_resource_record(b"two")
    ).decode()
    htmls = [
        *EDGE_CASE_TEXTS,
        embedded_warc,
        embedded_warc[:-4],
        generate_prose(1, 20_000),
        "<p>hot</p>",
        embedded_warc,
        *["<p>hot</p>"] * 9,
    ]
    output_dir = str(tmp_path / "100% new")
    rows = [
        (page_id, f"http://a.example/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    write_pages(create_pages_df(spark, rows), output_dir, compress=compress)
    payloads = [(html or "").encode() for html in htmls]
    assert index_by_id(read_pages(spark, output_dir, split_bytes=997), "page_id") == {
        page_id: {
            "page_id": page_id,
            "url": f"http://a.example/{page_id}",
            "record_type": (
                "response" if payloads.index(payload) == page_id else "revisit"
            ),
            "refers_to": (
                None if payloads.index(payload) == page_id else payloads.index(payload)
            ),
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": digest(payload),
        }
        for page_id, payload in enumerate(payloads)
    }
    archive_bytes = b"".join(
        path.read_bytes() for path in Path(output_dir).glob("part-*")
    )
    assert (gzip.decompress(archive_bytes) if compress else archive_bytes).count(
        b"<p>hot</p>"
    ) == 1


@pytest.mark.parametrize("name", ["a.warc", "a.warc.gz"])
def test_archives_embedded_in_payloads_are_not_parsed_as_records(spark, tmp_path, name):
    def serialize_record(block):
        return (
            gzip.compress(make_resource_record(block), compresslevel=0)
            if name.endswith("gz")
            else make_resource_record(block)
        )

    embedded_warc = b"".join(serialize_record(b"inner %d" % i) for i in range(4))
    # When uncompressed, dropping the 4-byte terminator makes the embedded records chain into the next real record.
    blocks = [
        b"first",
        embedded_warc,
        embedded_warc[:-4],
        b"WARC/1.0\r\nContent-Length: 99999\r\n\r\n",
        b"\x1f\x8b\x08",
        b"",
    ]
    (tmp_path / name).write_bytes(b"".join(map(serialize_record, blocks)))
    records = (
        read_records(index_records(spark, str(tmp_path), split_bytes=61), 61)
        .orderBy("offset")
        .collect()
    )
    assert [record.payload for record in records] == blocks
    assert records[0].fields == {
        "warc-type": "resource",
        "x-note": "on two lines",
        "content-length": "5",
    }


def test_truncated_record_raises_if_strict_else_returns_valid_prefix(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_resource_record(b"one")
        + make_resource_record(b"two")[:-6]
        + make_resource_record(b"three")
    )
    with pytest.raises(ValueError, match="cut.warc"):
        index_records(spark, str(tmp_path))
    valid_prefix_df = read_records(index_records(spark, str(tmp_path), strict=False))
    assert [record.payload for record in valid_prefix_df.collect()] == [b"one"]


def test_handles_edge_case_rows_small_payloads_and_clashing_columns(spark, out):
    rows = [
        (None, None, "long"),
        (4, "a\r\nb: c", "long"),
        (4, "é", "long"),
        (7, "u", "long"),
        (7, "u", "long"),
    ]
    pages_df = create_pages_df(spark, [*rows, (1, "u", "x"), (2, "u", "x")])
    write_pages(
        with_clashing_columns(pages_df, "payload", "response_id"),
        out,
        min_revisit_bytes=2,
    )
    assert sorted(
        map(
            tuple,
            read_pages(spark, out).select("page_id", "url", "refers_to").collect(),
        ),
        key=repr,
    ) == [
        (1, "u", None),
        (2, "u", None),
        (4, "a%0D%0Ab:%20c", None),
        (4, "é", None),
        (7, "u", 4),
        (7, "u", 4),
        (None, "about:blank", 4),
    ]
    with pytest.raises(FileExistsError):
        write_pages(pages_df, out)


def test_empty_table(spark, out):
    write_pages(create_pages_df(spark, []), out)
    assert read_pages(spark, out).collect() == []


def test_report_on_stored_pages(spark, small_dir):
    payloads = {
        row["page_id"]: row["html"].encode() for row in read_rows(small_dir, "pages")
    }
    rows = index_by_id(queries.warc_round_trip(spark, small_dir), "page_id")
    assert rows.keys() == payloads.keys()
    for page_id, payload in payloads.items():
        canonical_id = min(
            other_id for other_id in payloads if payloads[other_id] == payload
        )
        type_and_reference = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        assert tuple(rows[page_id].values()) == (
            page_id,
            len(payload),
            digest(payload),
            *type_and_reference,
        )
