"""Inventory of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.sources.landing import build_file_inventory, build_largest_files
from marketlake.sources.raw import read_raw


def run_landing_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """One row per landed file: feed, size, data rows and header."""
    return build_file_inventory(read_raw(spark, folder, "landing_lines"))


def run_largest_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest landed files in KB."""
    return build_largest_files(build_file_inventory(read_raw(spark, folder, "landing_lines")))


# DuckDB statements over the raw lines stating what the inventory returns.
LANDING_FILE_INVENTORY_SQL = r"""
SELECT file_name, min(feed) AS feed, CAST(SUM(strlen(line) + 1) AS BIGINT) AS size_bytes,
  COUNT(*) FILTER (WHERE line_no > 1) AS data_rows, regexp_replace(arg_min(line, line_no), '\r$', '') AS header
FROM landing_lines GROUP BY file_name
"""

LARGEST_LANDED_FILES_SQL = f"""
SELECT file_name, CAST(ROUND(CAST(size_bytes AS DECIMAL(20,0)) / 1024, 2) AS DOUBLE) AS size_kb
FROM ({LANDING_FILE_INVENTORY_SQL}) i ORDER BY size_bytes DESC, file_name LIMIT 5
"""
