"""CSV reading and writing. All strings round-trip unchanged, except that empty strings are read back as null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting without trimming. Spark's defaults trim whitespace on write and treat backslash and NUL specially.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

FILE_OPTIONS = {
    **CSV_DIALECT,
    "header": "true",
    "encoding": "UTF-8",
    # An explicit line separator stops the reader from auto-detecting it and normalising line breaks inside values.
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

READ_OPTIONS = {
    **FILE_OPTIONS,
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

# Multiline CSV files are not splittable across tasks, so cap the size of each file.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header. The output directory must not already exist."""
    df.write.options(**FILE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files, failing on any header or value that does not match ``schema``."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
