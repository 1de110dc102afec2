"""WARC round-trip tests. All pages, forged records and corrupt files are synthetic test data."""

import base64
import gzip
import hashlib
from datetime import datetime, timezone

import pytest

from clipdex.llm.warc_reader import UNREADABLE, read_warc, resolve_revisits
from clipdex.llm.warc_records import serialize_record
from clipdex.llm.warc_writer import write_warc
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, create_dataframe

FORGED_RECORD = serialize_record(
    {"WARC-Type": "response", "WARC-Page-ID": 666}, b"forged"
)


def make_pages_df(spark, rows):
    return create_dataframe(spark, TABLE_SCHEMAS["pages"], rows)


def make_resource_record(content):
    return serialize_record({"WARC-Type": "resource"}, content)


@pytest.mark.parametrize(
    ("gzip_level", "split_bytes"), [(None, 1000), (0, 4096), (6, 2**22)]
)
def test_round_trip_preserves_pages_and_does_not_parse_embedded_records(
    spark, tmp_path, gzip_level, split_bytes
):
    texts = [
        (text or "").encode()
        for text in [*EDGE_CASE_TEXTS[1:], generate_text(0, 10_000)]
    ]
    warc_like_payloads = [
        FORGED_RECORD * 200,
        FORGED_RECORD[:-4],
        gzip.compress(FORGED_RECORD) * 200,
        b"WARC/1.1\r\n" * 99,
    ]
    payloads = texts + warc_like_payloads
    rows = [
        (n, f"http://example.com/{n}", payload) for n, payload in enumerate(payloads)
    ]
    pages_df = create_dataframe(
        spark, "page_id bigint, url string, html binary", rows
    ).coalesce(2)
    assert write_warc(pages_df, str(tmp_path / "a b"), gzip_level=gzip_level) == len(
        rows
    )

    records_df = read_warc(spark, str(tmp_path / "a b"), split_bytes=split_bytes)
    digests = [
        base64.b32encode(hashlib.sha1(payload).digest()).decode()
        for payload in payloads
    ]
    assert_rows(
        resolve_revisits(records_df),
        [
            (n, url, "response", html, len(html), digests[n], None)
            for n, url, html in rows
        ],
    )


def test_duplicate_payloads_are_written_as_revisits_and_resolved(
    spark, as_if_large, tmp_path
):
    duplicate_html = "<p>same</p>"
    page_ids = [9, 3, 3, 5, None]
    rows = [(n, "u", duplicate_html) for n in page_ids] + [
        (1, None, None),
        (2, "a b\r\nX: y", ""),
        (4, "", "x"),
    ]
    write_warc(
        with_clashing_columns(make_pages_df(spark, rows)),
        str(tmp_path),
        min_revisit_bytes=1,
    )
    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert warc_bytes.count(duplicate_html.encode()) == page_ids.count(3)

    resolved_df = resolve_revisits(read_warc(spark, str(tmp_path)))
    assert_rows(
        resolved_df.selectExpr(
            "page_id", "url", "string(payload)", "record_type", "refers_to"
        ),
        [
            *[(3, "u", duplicate_html, "response", None)] * 2,
            *((n, "u", duplicate_html, "revisit", 3) for n in (9, 5, None)),
            (1, "about:blank", "", "response", None),
            (2, "a%20b%0D%0AX:%20y", "", "response", None),
            (4, "about:blank", "x", "response", None),
        ],
    )


def test_writer_emits_standard_records_and_rejects_non_empty_directory(spark, tmp_path):
    pages_df = make_pages_df(spark, [(7, "http://example.com/", "é")])
    captured_at = datetime(2025, 3, 9, 12, tzinfo=timezone.utc)
    write_warc(pages_df, str(tmp_path), gzip_level=None, captured_at=captured_at)
    (file,) = tmp_path.iterdir()
    header, http_header, payload, rest = file.read_bytes().split(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ") for line in lines)
    assert (version, payload.decode(), rest) == ("WARC/1.1", "é", b"")
    assert fields["WARC-Date"] == "2025-03-09T12:00:00Z"
    assert fields["WARC-Record-ID"].startswith("<urn:uuid:")
    assert int(fields["Content-Length"]) == len(http_header) + 4 + len(payload)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_reader_finds_record_boundaries_across_splits_and_reports_corruption(
    spark, tmp_path
):
    first = make_resource_record(FORGED_RECORD)
    second = make_resource_record(b"second")
    folded_header_record = (
        b"WARC/1.0\r\nwarc-type:\r\n metadata\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    )
    files = {
        "whole.warc": first + folded_header_record + second,
        "cut.warc": first + second[:-1],
        "gap.warc": second + b"junk" + first,
        "one-member.warc.gz": gzip.compress(first + second),
        "empty.warc": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    records_df = read_warc(spark, str(tmp_path), split_bytes=5)
    assert_rows(
        records_df.selectExpr(
            "substring_index(file, '/', -1)", "offset", "record_type", "payload"
        ),
        [
            ("whole.warc", 0, "resource", FORGED_RECORD),
            ("whole.warc", len(first), "metadata", b"hi"),
            ("whole.warc", len(first + folded_header_record), "resource", b"second"),
            ("cut.warc", 0, "resource", FORGED_RECORD),
            ("cut.warc", len(first), UNREADABLE, None),
            ("gap.warc", 0, "resource", b"second"),
            ("gap.warc", len(second), UNREADABLE, None),
            ("one-member.warc.gz", 0, UNREADABLE, None),
        ],
    )
