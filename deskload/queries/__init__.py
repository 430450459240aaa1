"""Standard help desk jobs and reports that run against a single data directory.

Every public function here takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` contains each table as
``<name>.parquet``. Jobs write any output to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, which the tests use as a reference.
"""
