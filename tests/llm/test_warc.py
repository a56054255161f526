"""Tests for WARC archives. The pages and the third-party archive are synthetic test data."""

import base64
import gzip
import hashlib
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.warc import (
    UNKNOWN_DATE,
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from shoptrail.llm.warc_records import BLANK_LINE, split_records
from tests.llm.corpus import with_conflicting_columns, sample, table
from tests.support import force_large_data_paths, assert_rows

CAPTURE_SCHEMA = (
    "capture_id long, url string, date string, http_head binary, payload binary"
)
FAKE_WARC_RECORD = (
    b"\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
)
PAYLOADS = [
    b"\r",
    b"\r\n",
    b"x\r\n\r",
    b"\r\n" * 5,
    FAKE_WARC_RECORD,
    bytes(range(256)) * 20_000,
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind, block, *extra_headers):
    header_lines = [
        "WARC/1.0",
        f"warc-type: {kind}",
        *extra_headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(header_lines).encode() + BLANK_LINE + block + BLANK_LINE


def members(folder):
    """Yield (header fields, block) for each record, one per gzip member, bypassing the reader under test."""
    for file in folder.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(remaining).partition(BLANK_LINE)
            version, *lines = header.decode().split("\r\n")
            assert version == "WARC/1.1" and block.endswith(BLANK_LINE)
            yield dict(line.split(": ", 1) for line in lines), block[:-4]
            remaining = decompressor.unused_data


@given(
    st.lists(
        st.lists(st.sampled_from([b"\r", b"\n", b"\r\n", b"x", FAKE_WARC_RECORD])).map(
            b"".join
        )
    )
)
def test_splits_records_by_content_length_regardless_of_content(blocks):
    archive = b"".join(record("resource", block) for block in blocks)
    assert [block for _, block in split_records(archive.split(BLANK_LINE))] == blocks


def test_query_marks_duplicates_as_revisits_of_first_page(spark, tmp_path):
    sample_df = sample(spark, "pages")
    duplicates_df = sample_df.selectExpr(
        "100000 - page_id", "url", "if(page_id < 90, 'é', html)"
    )
    edge_cases_df = table(
        spark, "page_id long, url string, html string", [(-1, None, None), (-2, "", "")]
    )
    pages_df = sample_df.union(duplicates_df).union(edge_cases_df)
    with_conflicting_columns(pages_df, "payload", "header").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(pages_df.collect()):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(payload), digest(payload), *type_and_reference, True)
        )
    with force_large_data_paths(spark):
        assert_rows(queries.archived_pages(spark, str(tmp_path)), expected)


def test_archives_conform_to_warc_spec_and_round_trip_payloads(spark, tmp_path):
    rows = [
        (n, f"x://{n}", None, None, payload) for n, payload in enumerate(PAYLOADS * 2)
    ]
    rows += [
        rows[0],
        (
            None,
            "x://a b\r\nWARC-Type: é",
            "2024-01-15T00:00:00Z",
            None,
            FAKE_WARC_RECORD,
        ),
    ]
    captures_df = table(spark, CAPTURE_SCHEMA, [*rows, (50, None, None, None, None)])
    manifest_df = write_archives(
        with_conflicting_columns(captures_df, "header", "original"), str(tmp_path)
    )
    assert (
        manifest_df.groupBy().sum("records").first()[0] == 14
        and (tmp_path / "_SUCCESS").exists()
    )

    records_by_id = {
        fields["WARC-Record-ID"]: (fields, block) for fields, block in members(tmp_path)
    }
    assert len(records_by_id) == 14 + manifest_df.count()
    for fields, block in records_by_id.values():
        assert int(fields["Content-Length"]) == len(block)
        assert fields["WARC-Block-Digest"] == f"sha1:{digest(block)}"
        if fields["WARC-Type"] == "revisit":
            original_fields, original_block = records_by_id[fields["WARC-Refers-To"]]
            payload = original_block.partition(BLANK_LINE)[2]
            assert fields["WARC-Payload-Digest"] == f"sha1:{digest(payload)}"
            assert (
                fields["WARC-Refers-To-Target-URI"]
                == original_fields["WARC-Target-URI"]
            )
            assert block.partition(BLANK_LINE)[2] == b""

    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    assert_rows(
        resolved_df.select("capture_id", "url", "date", "payload", "refers_to"),
        [
            (n, url, UNKNOWN_DATE, body, n - 6 if n >= 6 else None)
            for n, url, *_, body in rows[:12]
        ]
        + [
            (
                None,
                "x://a%20b%0D%0AWARC-Type:%20é",
                "2024-01-15T00:00:00Z",
                FAKE_WARC_RECORD,
                4,
            )
        ]
        + [(50, "about:blank", UNKNOWN_DATE, b"", None)],
    )
    with pytest.raises(FileExistsError):
        write_archives(captures_df, str(tmp_path))


def test_deduplicates_payloads_in_third_party_archives(spark, tmp_path):
    def make_http_record(kind, day, payload, *extra_headers):
        block = b"HTTP/1.0 404 Gone" + BLANK_LINE + payload
        capture_headers = (
            f"WARC-Date: 2024-01-0{day}T00:00:00Z",
            f"WARC-Target-URI:\r\n x://{day}",
        )
        return record(
            kind,
            block,
            "Content-Type: application/http",
            *capture_headers,
            *extra_headers,
        )

    source = tmp_path / "crawl"
    target = str(tmp_path / "deduplicated")
    source.mkdir()
    digest_header = f"WARC-Payload-Digest: sha1:{hashlib.sha1(b'page').hexdigest()}"
    (source / "late.warc").write_bytes(
        record("request", b"") + make_http_record("revisit", 3, b"", digest_header)
    )
    with pytest.raises(ValueError, match="no response"):
        deduplicate_archives(spark, str(source), target)

    early_records = make_http_record("response", 2, b"page") + make_http_record(
        "response", 1, b"page"
    )
    (source / "early.warc.gz").write_bytes(gzip.compress(early_records))
    deduplicate_archives(spark, str(source), target)
    assert_rows(
        read_archives(spark, target).select(
            "url", "record_type", "payload", "http_head"
        ),
        [("x://1", "response", b"page", b"HTTP/1.0 404 Gone")]
        + [(f"x://{day}", "revisit", None, b"HTTP/1.0 404 Gone") for day in (2, 3)],
    )


def test_detects_corrupt_and_truncated_records(spark, tmp_path):
    corrupt_record = record(
        "response", b"altered" * 9, f"WARC-Payload-Digest: sha1:{digest(b'page')}"
    )
    (tmp_path / "altered.warc").write_bytes(corrupt_record)
    assert read_archives(spark, str(tmp_path)).first().intact is False
    (tmp_path / "short.warc").write_bytes(corrupt_record[:-30])
    with pytest.raises(Exception, match="is cut off"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_archives(
        table(spark, CAPTURE_SCHEMA), str(tmp_path / "none")
    ).isEmpty()
    assert resolve_revisits(read_archives(spark, str(tmp_path / "none"))).isEmpty()
