"""Read and write token ids as framed binary records, with a separate index for single-seek random access.

A dataset is a folder. ``shards/`` holds the records in ascending ``doc_id`` order. Each payload is a 64-bit document id
followed by its token ids (16-bit if the vocabulary fits, otherwise 32-bit), all little-endian. ``index/`` is a Parquet
table with one row per record. It is written last, so its presence marks the dataset as complete.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from deskload.config import InvalidParameters, require_positive
from deskload.frames import aggregate_by
from deskload.llm.framing import CorruptRecord, frame_records, unframe_records
from deskload.llm.rows import deduplicate_by_key, save
from deskload.llm.shard_files import (
    SHARD_BYTES,
    ShardWriter,
    resolve_empty_folder,
    open_file,
)
from deskload.llm.tokenizing import BatchTokenizer, load_tokenizer
from deskload.llm.workers import (
    Columns,
    lengths_to_offsets,
    broadcast_file,
    split_by_size,
    to_list_array,
    map_partitions,
    slices,
)
from deskload.operators.joins import left_join_lookup
from deskload.sources.sorted_table import SortedTable
from deskload.sources.storage import Folder, work_folder

DOC_ID = struct.Struct("<q")
INDEX_SCHEMA = "doc_id BIGINT, shard STRING, offset BIGINT, length BIGINT, id_bytes INT, n_tokens BIGINT, start BIGINT"


def write_token_records(
    documents: DataFrame,
    tokenizer_path: str,
    path: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each full ``text`` with a ``tokenizers`` file, append ``end_id``, and write a new dataset to ``path``.

    No other special tokens are added. A null or empty text produces a record containing only the end id, and records
    never span files. Empty input produces an empty index. Documents are deduplicated by id, and null ids are dropped.
    Other columns are ignored.
    """
    require_positive("shard_bytes", shard_bytes)
    if not 0 <= end_id < 1 << 31:
        raise InvalidParameters(f"end_id must be a token id, got {end_id!r}")
    spark = documents.sparkSession
    shards_uri = f"{resolve_empty_folder(spark, path)}/shards"
    tokenizer_broadcast = broadcast_file(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokenizer = load_tokenizer(tokenizer_broadcast.value)
        id_bytes = 2 if max(tokenizer.largest_id, end_id) < 1 << 16 else 4
        with ShardWriter(
            shards_uri, f".u{8 * id_bytes}.tfrecord", shard_bytes
        ) as writer:
            yield from _append_records(
                writer, slices(batches, "text"), tokenizer, end_id, id_bytes
            )

    texts = (
        deduplicate_by_key(documents, "doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    texts = texts.selectExpr("doc_id", "make_valid_utf8(coalesce(text, '')) AS text")
    _with_global_offsets(
        save(map_partitions(texts, write_partition, INDEX_SCHEMA), "locations")
    ).write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index of record locations. ``start`` is the total number of tokens in all preceding records."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def shuffle_index(index: DataFrame, seed: int) -> DataFrame:
    """Return the index in a random order determined only by ``seed``.

    Reading records in this order avoids a Spark shuffle of the token data.
    """
    hashed_index = index.selectExpr("*", f"xxhash64({seed}L, doc_id) AS place")
    return hashed_index.orderBy("place").drop("place")


def read_token_records(index: DataFrame, path: str, packed: bool = False) -> DataFrame:
    """Read the records referenced by ``index``, in index order, as ``doc_id``, ``start`` and ``ids``.

    If ``packed`` is set, ids are returned as little-endian 32-bit integers in a binary column instead of an array. The
    job fails if a record has an invalid checksum or does not match its index entry.
    """
    shards_uri = f"{Folder(index.sparkSession, path).uri}/shards"

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in filter(len, batches):
            for start, end in split_by_size(batch["length"].to_numpy()):
                entries = batch.slice(start, end - start)
                sequences = _read_sequences(shards_uri, entries.to_pylist())
                offsets = lengths_to_offsets([len(seq) for seq in sequences])
                ids = (
                    [seq.tobytes() for seq in sequences]
                    if packed
                    else to_list_array(np.concatenate(sequences), offsets)
                )
                yield [entries["doc_id"], entries["start"], ids]

    return map_partitions(
        index,
        read_partition,
        f"doc_id BIGINT, start BIGINT, ids {'BINARY' if packed else 'ARRAY<INT>'}",
    )


def _append_records(
    writer: ShardWriter,
    batches: Iterator[pa.RecordBatch],
    tokenizer: BatchTokenizer,
    end_id: int,
    id_bytes: int,
) -> Iterator[Columns]:
    """Write one record per document and yield its index entry, with ``start`` relative to its shard."""
    shard_token_count = 0
    for batch in batches:
        doc_ids = batch["doc_id"].to_pylist()
        ids, token_offsets = tokenizer.encode(batch["text"])
        ids = np.insert(ids, token_offsets[1:], end_id).astype(f"<u{id_bytes}")
        sequences = [
            ids[start:end]
            for start, end in pairwise(token_offsets + np.arange(len(token_offsets)))
        ]
        records = frame_records(
            [
                DOC_ID.pack(doc_id) + sequence.tobytes()
                for doc_id, sequence in zip(doc_ids, sequences)
            ]
        )
        entries = []
        for doc_id, sequence, record in zip(doc_ids, sequences, records):
            shard, offset = writer.append(record)
            start = shard_token_count if offset else 0
            entries.append(
                (doc_id, shard, offset, len(record), id_bytes, len(sequence), start)
            )
            shard_token_count = start + len(sequence)
        yield list(zip(*entries))


def _with_global_offsets(locations: DataFrame) -> DataFrame:
    """Convert ``start`` from a shard-relative token offset to a global one."""
    shard_sizes = aggregate_by(locations, ["shard"], tokens="sum(n_tokens)")
    sorted_sizes = SortedTable.write(
        shard_sizes, ["shard"], work_folder(locations.sparkSession, "shard-sizes")
    )
    shard_offsets = sorted_sizes.running_total("tokens").selectExpr(
        "shard", "running_total - tokens AS earlier"
    )
    joined_df = left_join_lookup(
        locations, shard_offsets, "shard", sorted_sizes.rows.count()
    )
    return joined_df.selectExpr(
        *locations.drop("start").columns, "earlier + start AS start"
    )


def _read_sequences(shards_uri: str, entries: list[dict]) -> list[np.ndarray]:
    """Read and validate the records for the given index entries, opening each shard file only once."""
    records = [b""] * len(entries)
    sorted_locations = sorted(
        (entry["shard"], entry["offset"], entry["length"], i)
        for i, entry in enumerate(entries)
    )
    for shard, shard_locations in groupby(
        sorted_locations, key=lambda location: location[0]
    ):
        with open_file(f"{shards_uri}/{shard}") as file:
            for _, offset, length, i in shard_locations:
                records[i] = file.read_at(length, offset)
    sequences = []
    for entry, payload in zip(entries, unframe_records(records)):
        ids = np.frombuffer(payload, f"<u{entry['id_bytes']}", offset=DOC_ID.size)
        if (*DOC_ID.unpack_from(payload), len(ids)) != (
            entry["doc_id"],
            entry["n_tokens"],
        ):
            raise CorruptRecord(
                f"{entry['shard']} does not hold document {entry['doc_id']} at {entry['offset']}"
            )
        sequences.append(ids.astype("<i4"))
    return sequences
