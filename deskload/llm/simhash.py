"""Near-duplicate detection with SimHash (Charikar, 2002), comparing 64-bit document fingerprints by Hamming distance.

Texts are read once and never shuffled. Fingerprints are deduplicated first, so exact duplicates add no search cost.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from deskload.config import require_positive
from deskload.frames import with_columns, aggregate_by
from deskload.llm.components import connected_components
from deskload.llm.groups import salted_join
from deskload.llm.pigeonring import Pigeonring
from deskload.llm.rows import deduplicate_by_key, save
from deskload.llm.words import WordBatch
from deskload.llm.workers import (
    lengths_to_offsets,
    to_list_array,
    map_texts,
    concat_ranges,
)

# Matches the seed of Spark's xxhash64, so shingle hashes can be reproduced in SQL.
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 100_000
# Lookup table from each byte value (row) to its eight bits (columns, least significant first).
BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def find_simhash_duplicates(
    documents: DataFrame,
    words: int = 5,
    ring: Pigeonring = Pigeonring(),
    known: DataFrame | None = None,
) -> DataFrame:
    """Cluster near-duplicates, returning each ``doc_id`` with its signed ``fingerprint``, ``component_id`` and ``kept``.

    Documents are linked if their fingerprints are within Hamming distance ``ring.distance``, with no false negatives.
    Each connected component is identified by its smallest id, and that document is the one kept. Null or blank texts
    have fingerprint zero, which is matched like any other. Null ids are dropped and ids are deduplicated. Texts are
    never truncated, other columns are ignored, and empty input returns no rows.

    For incremental runs, pass a previous result computed with the same ``words`` as ``known``. Its documents are
    reclustered with the new ones using only their fingerprints. If an id also appears in ``documents``, the new text
    takes precedence. Null fingerprints are treated as zero.
    """
    require_positive("words", words)
    texts = deduplicate_by_key(documents, "doc_id", "text")
    schema = "doc_id BIGINT, fingerprint BIGINT"
    fingerprints = save(
        map_texts(
            texts,
            lambda batch: [batch["doc_id"], compute_simhashes(batch["text"], words)],
            schema,
        ),
        "prints",
    )
    if known is not None:
        previous_fingerprints = (
            deduplicate_by_key(known, "doc_id", "fingerprint")
            .fillna(0)
            .join(fingerprints, "doc_id", "left_anti")
        )
        fingerprints = save(fingerprints.union(previous_fingerprints), "prints")
    distinct_fingerprints = save(
        aggregate_by(
            fingerprints, ["fingerprint"], doc_id="min(doc_id)", copies="count(*)"
        ),
        "distinct-prints",
    )
    components = distinct_fingerprints.join(
        connected_components(ring.links(distinct_fingerprints)).hint("shuffle_hash"),
        "doc_id",
        "left",
    )
    duplicate_clusters = components.filter(
        "copies > 1 OR component_id IS NOT NULL"
    ).selectExpr(
        "fingerprint", "copies", "coalesce(component_id, doc_id) AS component_id"
    )
    labelled = salted_join(
        fingerprints,
        save(duplicate_clusters, "grouped-prints"),
        ["fingerprint"],
        ["doc_id"],
        "left",
    )
    labelled = with_columns(
        labelled,
        component_id="coalesce(component_id, doc_id)",
        kept="doc_id = component_id",
    )
    return labelled.select("doc_id", "fingerprint", "component_id", "kept")


def compute_simhashes(texts: pa.Array, shingle_size: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its XXH64 shingle hashes, counting duplicates.

    A shingle is ``shingle_size`` ASCII-lowercased words joined by spaces. A shorter text produces a single shingle.
    """
    words = WordBatch(pc.ascii_lower(texts))
    counts, starts, widths = words.shingles(shingle_size)
    row_indices = np.repeat(np.arange(len(texts)), counts)
    bit_counts = np.zeros((len(texts), 8, 8))
    for offset in range(0, len(starts), SHINGLE_BATCH_SIZE):
        chunk = slice(offset, offset + SHINGLE_BATCH_SIZE)
        shingles = to_list_array(
            words.flat.take(concat_ranges(starts[chunk], widths[chunk])),
            lengths_to_offsets(widths[chunk]),
        )
        shingle_bytes = (
            pc.binary_join(shingles, " ")
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingle_bytes, repeat(HASH_SEED)),
            "<u8",
            len(shingle_bytes),
        )
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            byte_counts = np.bincount(
                256 * row_indices[chunk] + byte_values, minlength=256 * len(texts)
            )
            bit_counts[:, byte_index] += byte_counts.reshape(-1, 256) @ BYTE_TO_BITS
    return np.packbits(2 * bit_counts > counts[:, None, None], bitorder="little").view(
        "<i8"
    )
