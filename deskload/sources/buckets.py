"""Parquet directories bucketed by one column, so joins and aggregations on it never shuffle the stored data."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deskload.config import require_positive
from deskload.functions.literals import literal, quoted
from deskload.sources.storage import Folder, get_input_size_bytes, is_local_mode

BUCKET_MARKER_PREFIX = "_buckets-"
MIN_CLUSTER_BUCKETS, MAX_BUCKETS = 200, 100_000
INPUT_BYTES_PER_BUCKET = 128 << 20
# Disable the _SUCCESS marker, which every append would otherwise overwrite.
NO_SUCCESS_FILE = "'mapreduce.fileoutputcommitter.marksuccessfuljobs' = 'false'"


class BucketSpec:
    """Bucketing specification for the files under ``root``. The bucket count is fixed by the first write.

    By default, the count scales with that write's input size, with at least one bucket per core. Spark reads bucketing
    metadata only from its catalog, so a directory is registered as an external table while the query plan is built.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        column: str,
        num_buckets: int | None = None,
    ) -> None:
        self._spark = spark
        self._root = Folder(spark, root)
        self.column = column
        self._wanted, self._fixed = num_buckets, None
        if num_buckets is not None:
            require_positive("buckets", num_buckets)

    def append(
        self,
        df: DataFrame,
        path: str,
        partition: str | None = None,
        order: Sequence[str] = (),
    ) -> None:
        """Append ``df`` to ``path`` as one file per bucket and ``partition``, each sorted by ``order``."""
        sort_clause = f"SORTED BY ({', '.join(map(quoted, order))})" if order else ""
        repartitioned = self.deal(df)
        with self._declared(path, df.schema, sort_clause, partition) as table_name:
            repartitioned.select(
                *map(quoted, self._spark.table(table_name).columns)
            ).write.insertInto(table_name)

    def read(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given immediate subdirectories of the root as a single bucketed scan."""
        dir_names = ",".join(path.rpartition("/")[2] for path in paths)
        with self._declared(self._root / f"{{{dir_names}}}", schema) as table_name:
            return self._spark.table(table_name)

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the stored bucketing."""
        return df.repartition(self._count(df), quoted(self.column))

    def among(self, stored: DataFrame, keys: DataFrame) -> DataFrame:
        """Semi-join ``stored`` to the non-null ``keys`` on the bucket column. Only ``keys`` is shuffled."""
        return stored.join(
            self.deal(keys).distinct().hint("shuffle_hash"), self.column, "left_semi"
        )

    def _count(self, initial_df: DataFrame | None = None) -> int:
        if self._fixed is None:
            if not self._root.count(f"{BUCKET_MARKER_PREFIX}*"):
                self._root.touch(
                    f"{BUCKET_MARKER_PREFIX}{self._wanted or self._default_count(initial_df)}"
                )
            self._fixed = int(
                self._root.find(f"{BUCKET_MARKER_PREFIX}*")[0].removeprefix(
                    BUCKET_MARKER_PREFIX
                )
            )
        return self._fixed

    def _default_count(self, df: DataFrame | None) -> int:
        min_buckets = 1 if is_local_mode(self._spark) else MIN_CLUSTER_BUCKETS
        buckets_by_size = (
            0 if df is None else get_input_size_bytes(df) // INPUT_BYTES_PER_BUCKET
        )
        return min(
            max(
                min_buckets,
                self._spark.sparkContext.defaultParallelism,
                buckets_by_size,
            ),
            MAX_BUCKETS,
        )

    @contextmanager
    def _declared(
        self,
        path: str,
        schema: StructType,
        sort_clause: str = "",
        partition: str | None = None,
    ) -> Iterator[str]:
        table_name = f"deskload_buckets_{uuid.uuid4().hex}"
        self._spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet OPTIONS ({NO_SUCCESS_FILE}) "
            + (f"PARTITIONED BY ({quoted(partition)}) " if partition else "")
            + f"CLUSTERED BY ({quoted(self.column)}) {sort_clause} INTO {self._count()} BUCKETS "
            + f"LOCATION {literal(Folder(self._spark, path).full_path)}"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")
