"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskload.config import InvalidParameters
from deskload.sources.storage import Folder, work_folder

PACKAGE_DIR = Path(__file__).resolve().parents[1]
ARCHIVE_NAME = "deskload-for-executors.zip"
# Process text in slices of about this many bytes so that the derived arrays fit in the CPU cache.
SLICE_BYTES = 1 << 20
MAX_BROADCAST_BYTES = 64 << 20

type Columns = Sequence[pa.Array | np.ndarray | Sequence]

_ship_lock = threading.Lock()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield each output batch as columns in ``schema`` order."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each non-empty batch to produce the columns of ``schema``."""
    return map_partitions(
        df, lambda batches: (func(batch) for batch in batches if len(batch)), schema
    )


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Like ``map_batches``, but first slice each batch by the byte size of its ``text`` column."""
    return map_partitions(
        df, lambda batches: map(func, slices(batches, "text")), schema
    )


def slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Split batches into row slices with at most ``SLICE_BYTES`` in ``column``, excluding their longest value."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (
            batch.slice(start, end - start) for start, end in split_by_size(sizes)
        )


def split_by_size(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return index ranges of consecutive items whose ``sizes`` sum to about ``SLICE_BYTES``."""
    slice_ids = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    return pairwise([0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def evict_if_full(cache: dict, max_size: int) -> None:
    """Evict the newest quarter of a full cache. Frequent words appear early, so older entries are more useful."""
    if len(cache) >= max_size:
        while len(cache) > 3 * max_size // 4:
            cache.popitem()


def broadcast_file(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a vocabulary file so that executors do not need a local copy."""
    if Path(path).stat().st_size > MAX_BROADCAST_BYTES:
        raise InvalidParameters(f"{path} is larger than {MAX_BROADCAST_BYTES} bytes")
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application. A zipped package is assumed to be shipped already."""
    sc = spark.sparkContext
    with _ship_lock:
        if not PACKAGE_DIR.is_dir() or any(
            name.endswith(ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    module.relative_to(PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, work_folder(spark, "package"))
        folder.touch(ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(f"{folder.uri}/{ARCHIVE_NAME}")
