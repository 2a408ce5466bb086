"""Loading the marketplace's CSV exports into bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.sources.files import read_csv_folder
from marketlake.sources.raw import MARKETPLACE_TABLES, RAW_COLUMNS
from marketlake.sources.store import TableStore


def typed_columns(text: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Text columns as the given (name, type) pairs. A missing column, or text that isn't of its type, is an error."""
    return text.select([F.col(name).cast(kind).alias(name) for name, kind in columns])


def load_marketplace_csv(spark: SparkSession, landing: str, store: TableStore) -> dict[str, DataFrame]:
    """Load the CSV files of the nine marketplace tables into bronze tables; returns the stored tables by name.

    `landing` has a folder of files for each table. Fields bind by header name and get the table's types. Every
    field arrives as it was exported: line breaks, quotes, outer spaces and empty text survive, NULL stays NULL and
    repeated rows stay. A rerun replaces the tables.
    """
    return {name: store.replace(typed_columns(read_csv_folder(spark, f"{landing}/{name}"), RAW_COLUMNS[name]), f"bronze_{name}")
            for name in MARKETPLACE_TABLES}
