"""Tests for WARC round trips, payload deduplication and format compliance."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from datetime import UTC, datetime

import pytest

from deskload.llm.warc import (
    read_archives,
    read_pages,
    resolve_revisits,
    write_archives,
)
from deskload.llm.warc_format import (
    MalformedArchiveError,
    parse_records,
    serialize_record,
)
from deskload.sources.tables import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, generate_text, untidy

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
WHEN = datetime(2020, 2, 3, 4, 5, 6, tzinfo=UTC)
RESOLVED_COLUMNS = ("payload_bytes", "payload_digest", "record_type", "refers_to")


def reference_revisits(pages, min_bytes=0):
    first_id_by_payload, result = {}, {}
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        result[page_id] = (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        )
    return result


def read_resolved_records(spark, path):
    return collect_by_id(
        resolve_revisits(read_archives(spark, str(path), payloads=False)),
        *RESOLVED_COLUMNS,
        key="page_id",
    )


def test_round_trip_with_edge_case_pages_and_heavily_duplicated_payload(
    spark, tmp_path
):
    # Synthetic page whose body looks like a WARC record.
    warc_like_body = (
        "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    bodies = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        warc_like_body,
        generate_text(1, 400_000),
        generate_text(1, 400_000),
        *["<p>not found</p>"] * 2_500,
    ]
    pages = [
        (100 - i, f"http://example.org/{i}", html) for i, html in enumerate(bodies)
    ]
    pages += [
        (200, None, "a"),
        (201, "http://example.org/é x\r\nWARC-Type: revisit", "a"),
    ]
    path = tmp_path / "a b"
    write_archives(
        untidy(create_local_dataframe(spark, pages, PAGES_SCHEMA), "page_id"),
        str(path),
        WHEN,
        shard_bytes=100_000,
    )

    assert read_resolved_records(spark, path) == reference_revisits(pages)
    restored = collect_by_id(read_pages(spark, str(path)), "url", "html", key="page_id")
    assert restored.pop(201) == (
        "http://example.org/%C3%A9%20x%0D%0AWARC-Type:%20revisit",
        b"a",
    )
    assert restored == {
        page_id: (url, (html or "").encode()) for page_id, url, html in pages[:-1]
    }
    archives = [gzip.decompress(file.read_bytes()) for file in path.glob("*.warc.gz")]
    assert len(archives) > 8 and b"".join(archives).count(b"not found") == 1


def test_revisit_references_response_and_records_support_random_access(spark, tmp_path):
    pages = [
        (2, "http://example.org/copy", "same"),
        (1, "http://example.org/first", "same"),
    ]
    write_archives(
        create_local_dataframe(spark, pages, PAGES_SCHEMA), str(tmp_path), WHEN
    )
    index = collect_by_id(
        spark.read.parquet(str(tmp_path / "index")),
        "file",
        "offset",
        "length",
        key="page_id",
    )
    members = {
        page_id: (tmp_path / file).read_bytes()[offset : offset + size]
        for page_id, (file, offset, size) in index.items()
    }
    [(response, response_body)], [(revisit, revisit_body)] = (
        parse_records(io.BytesIO(gzip.decompress(members[page_id])))
        for page_id in (1, 2)
    )
    assert (
        response_body.startswith(b"HTTP/1.1 200 OK\r\n")
        and response_body == revisit_body + b"same"
    )
    assert (
        response["warc-date"]
        == revisit["warc-refers-to-date"]
        == "2020-02-03T04:05:06Z"
    )
    assert (
        response["warc-record-id"]
        == revisit["warc-refers-to"]
        != revisit["warc-record-id"]
    )
    assert response["warc-payload-digest"] == revisit["warc-payload-digest"]
    assert revisit["warc-refers-to-target-uri"] == "http://example.org/first"
    assert revisit["warc-profile"].endswith("identical-payload-digest")


def test_rewriting_without_a_response_promotes_its_first_revisit(spark, tmp_path):
    pages = [
        (page_id, None, html)
        for page_id, html in enumerate(["long one"] * 3 + ["tiny"] * 2)
    ]
    write_archives(
        create_local_dataframe(spark, pages, PAGES_SCHEMA), str(tmp_path / "old"), WHEN
    )
    remaining_df = read_pages(spark, str(tmp_path / "old")).filter("page_id > 0")
    write_archives(remaining_df, str(tmp_path / "new"), WHEN, min_bytes=5)
    assert read_resolved_records(spark, tmp_path / "new") == reference_revisits(
        pages[1:], min_bytes=5
    )


def test_reads_uncompressed_third_party_archive_and_resolves_orphan_revisit_to_null(
    spark, tmp_path
):
    records = [
        serialize_record({"WARC-Type": "warcinfo"}, b"software: other"),
        serialize_record(
            {
                "warc-type": "response",
                "WARC-Record-ID": "<a>",
                "Note": "folded\r\n line",
            },
            b"no HTTP",
        ),
        serialize_record(
            {
                "WARC-Type": "revisit",
                "WARC-Record-ID": "<b>",
                "WARC-Refers-To": "<gone>",
            },
            b"",
        ),
    ]
    (tmp_path / "other.warc").write_bytes(b"".join(records))
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    assert collect_by_id(resolved_df, "payload", "payload_bytes", key="record_id") == {
        "<a>": (b"no HTTP", 7),
        "<b>": (None, None),
    }


def test_rejects_malformed_records():
    record = serialize_record({"WARC-Type": "response"}, b"payload")
    # Deliberately malformed: truncated body, truncated header, leading junk and altered payload.
    for malformed in (
        record[:-6],
        record[:20],
        b"junk" + record,
        record.replace(b"payload", b"PAYLOAD"),
    ):
        with pytest.raises(MalformedArchiveError):
            list(parse_records(io.BytesIO(malformed)))


def test_writes_empty_table_and_rejects_existing_output(spark, tmp_path):
    write_archives(create_local_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path), WHEN)
    assert read_resolved_records(spark, tmp_path) == {}
    with pytest.raises(FileExistsError):
        write_archives(
            create_local_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path), WHEN
        )
