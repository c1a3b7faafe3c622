"""Predefined queries that run the library's jobs against the platform's standard tables.

Every public function in these modules takes ``(spark, data_dir)``, where ``data_dir`` contains one
``NAME.parquet`` per table, and returns a DataFrame. Jobs write any output to a new directory
under ``spark.checkpoint.dir``. Each ``*_sql`` module defines the expected results of the matching
query module in DuckDB SQL, for the tests to compare against.
"""

from datetime import datetime

# Fixed as-of timestamp (UTC) for queries that depend on the current time.
NOW = datetime(2024, 1, 10, 16)
