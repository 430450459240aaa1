"""Read and write deduplicated WARC archives, where duplicate payloads are revisit records referencing the original."""

from __future__ import annotations

import gzip
import io
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from deskload.config import require_positive
from deskload.frames import aggregate_by
from deskload.llm.groups import salted_join, find_duplicate_keys
from deskload.llm.rows import deduplicate_by_key, save
from deskload.llm.shard_files import (
    SHARD_BYTES,
    ShardWriter,
    resolve_empty_folder,
    open_file,
)
from deskload.llm.warc_format import (
    REVISIT_PROFILE,
    digest,
    parse_records,
    extract_payload,
    serialize_record,
)
from deskload.llm.workers import SLICE_BYTES, Columns, map_partitions, slices

RECORD_SCHEMA = """page_id BIGINT, url STRING, record_type STRING, record_id STRING, original_id STRING,
    captured_at STRING, payload_digest STRING, payload_bytes BIGINT, payload BINARY"""
# SHA-1 is vulnerable to collision attacks, so the deduplication key also includes a second hash and the payload length.
PAYLOAD_KEY = ("sha1", "second_hash", "size")
# Placeholder for missing URLs, since every response record requires a target URI.
UNKNOWN_URL = "about:unknown"
GZIP_MAGIC = b"\x1f\x8b"


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_bytes: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to ``.warc.gz`` files in the new folder ``path``.

    The payload is the HTML, UTF-8 encoded if it is a string and empty if it is null. Among pages with identical
    payloads of at least ``min_bytes``, the lowest ``page_id`` is written as a response and the rest as revisits. Only
    headers are shuffled by digest; payloads are partitioned by page id, so duplicates do not cause skew. URL characters
    that are invalid in a header are percent-encoded. Pages are deduplicated by id, and null ids are dropped.

    Each record is a separate gzip member. Its file, offset and length are stored in the ``index`` Parquet table, which
    is written last. Pages never span records, other columns are ignored, and empty input produces only an empty index.
    """
    require_positive("shard_bytes", shard_bytes)
    folder = resolve_empty_folder(pages.sparkSession, path)
    warc_date = f"{captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at:%Y-%m-%dT%H:%M:%SZ}"
    captures = deduplicate_by_key(pages, "page_id", "url", "html").selectExpr(
        "page_id", "url", "coalesce(CAST(html AS BINARY), X'') AS payload"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        with ShardWriter(folder, ".warc.gz", shard_bytes) as writer:
            for batch in slices(batches, "payload"):
                members = [
                    gzip.compress(_build_record(warc_date, **page), 4, mtime=0)
                    for page in batch.to_pylist()
                ]
                yield [
                    batch["page_id"],
                    *zip(*map(writer.append, members)),
                    list(map(len, members)),
                ]

    records = captures.join(
        _find_revisits(captures, min_bytes), "page_id", "left"
    ).sortWithinPartitions("page_id")
    index = map_partitions(
        records,
        write_partition,
        "page_id BIGINT, file STRING, offset BIGINT, length BIGINT",
    )
    index.write.parquet(f"{path}/index")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read response and revisit records from the ``.warc`` and ``.warc.gz`` files in ``path``, streaming each file.

    For responses, ``payload_digest`` and ``payload_bytes`` are computed from the stored payload. For revisits, the
    digest and the ``original_id`` of the referenced record come from the headers. A corrupt file fails the job.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    ).select("_metadata.file_path")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for uri in batch["file_path"].to_pylist():
                yield from _read_file(uri, payloads)

    records = map_partitions(files, read_partition, RECORD_SCHEMA)
    return records if payloads else records.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit with its original response's size, payload (if loaded) and page id (as ``refers_to``).

    Revisits are joined to responses on record id and payload digest. These columns are null for unmatched revisits.
    """
    records = save(records, "records")
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    join_keys = ["original_id", "payload_digest"]
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'")
    revisit_counts = save(
        aggregate_by(revisits, join_keys, copies="count(*)"), "revisited"
    )
    originals = responses.selectExpr(
        "record_id AS original_id",
        "payload_digest",
        "page_id AS refers_to",
        *payload_columns,
    )
    originals = originals.join(revisit_counts, join_keys, "left_semi").dropDuplicates(
        join_keys
    )
    resolved = salted_join(
        revisits.drop(*payload_columns),
        originals,
        join_keys,
        ["record_id"],
        "left",
        sizes=revisit_counts,
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive's pages with their full HTML as bytes, so they can be filtered, merged and rewritten."""
    return resolve_revisits(read_archives(spark, path)).selectExpr(
        "page_id", "url", "payload AS html"
    )


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return the pages whose payload duplicates an earlier page's, with that page's id and URL as ``original``."""
    headers = captures.filter(f"length(payload) >= {min_bytes}").selectExpr(
        "page_id",
        "url",
        "sha1(payload) AS sha1",
        "xxhash64(payload) AS second_hash",
        "length(payload) AS size",
    )
    headers = save(headers, "headers")
    originals = find_duplicate_keys(
        headers, PAYLOAD_KEY, "originals", original="min(struct(page_id, url))"
    )
    duplicates = salted_join(headers, originals, PAYLOAD_KEY, ["page_id"])
    return save(
        duplicates.filter("page_id != original.page_id").select("page_id", "original"),
        "revisits",
    )


def _build_record(
    warc_date: str, page_id: int, url: str | None, payload: bytes, original: dict | None
) -> bytes:
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    payload_digest = digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(warc_date, page_id, payload_digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _format_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Page-ID": str(page_id),
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return serialize_record(fields, http_headers.encode() + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(
            warc_date, original["page_id"], payload_digest
        ),
        "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
        "WARC-Refers-To-Date": warc_date,
        "WARC-Truncated": "length",
    }
    return serialize_record(fields | revisit_fields, http_headers.encode())


def _make_record_id(warc_date: str, page_id: int, payload_digest: str) -> str:
    """Build a deterministic record id that any task can compute and that is stable across retries."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_date}/{page_id}/{payload_digest}').urn}>"


def _format_target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else UNKNOWN_URL


def _read_file(uri: str, payloads: bool) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    with io.BufferedReader(open_file(uri), SLICE_BYTES) as file:
        stream = (
            gzip.GzipFile(fileobj=file) if file.peek(2).startswith(GZIP_MAGIC) else file
        )
        for fields, block in parse_records(stream):
            if fields.get("warc-type") in ("response", "revisit"):
                rows.append(_record_to_row(fields, block, payloads))
                buffered_bytes += len(block) + sum(map(len, fields.values()))
            if buffered_bytes >= SLICE_BYTES:
                yield list(zip(*rows))
                rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def _record_to_row(fields: dict[str, str], block: bytes, payloads: bool) -> tuple:
    url = fields.get("warc-target-uri", UNKNOWN_URL)
    header = (
        int(fields["page-id"]) if "page-id" in fields else None,
        None if url == UNKNOWN_URL else url,
        *map(
            fields.get, ("warc-type", "warc-record-id", "warc-refers-to", "warc-date")
        ),
    )
    if fields["warc-type"] == "revisit":
        return (
            *header,
            fields.get("warc-payload-digest", "").removeprefix("sha1:").upper(),
            None,
            None,
        )
    payload = extract_payload(fields, block)
    return *header, digest(payload), len(payload), payload if payloads else None
