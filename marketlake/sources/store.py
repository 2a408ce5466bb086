"""Stored tables under a shared root folder.

A table is a folder `<root>/<name>` with one Parquet folder for each version. Writes replace, append,
or replace only the slices of given keys; each written table is read back from storage (which also
cuts the lineage) and registered as a temporary view of the same name, so SQL steps can use it.

A replacement is a new version, and the newest finished one is the table. Results that still read an
earlier version stay right, and a write that fails leaves the table as it was. Earlier versions are
kept until `keep_newest` removes them, once nothing reads them any more. One writer per table is
assumed.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.session import work_root

FIRST_VERSION = "v0"


def input_store(spark: SparkSession, area: str, folder: str) -> "TableStore":
    """The store of the tables built from one input folder, under the shared work folder."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, f"{work_root(spark)}/marketlake/{area}/{tag}")


class TableStore:
    """Named Parquet tables in one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: set[str] = set()  # versions that this store has written

    def path(self, name: str) -> str:
        """The folder of the table's newest finished version, or of its first one while there is none."""
        fs, folder = self._jfs(f"{self.root}/{name}")
        found = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        versions = sorted((v for v in found if v.startswith("v")), reverse=True)
        newest = next((v for v in versions if self._finished(f"{self.root}/{name}/{v}")), FIRST_VERSION)
        return f"{self.root}/{name}/{newest}"

    def versions(self, name: str) -> list[str]:
        """The folders of the table's finished versions, the oldest first."""
        fs, folder = self._jfs(f"{self.root}/{name}")
        found = sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []
        return [f"{self.root}/{name}/{v}" for v in found if v.startswith("v") and self._finished(f"{self.root}/{name}/{v}")]

    def keep_newest(self, name: str, keep: int = 2) -> list[str]:
        """Remove all but the newest `keep` versions of a table from storage; returns the removed folders.

        Call it when no result reads older versions any more. Only versions that this store object has written are
        removed; those of other runs stay, as others may still read them.
        """
        if keep < 1:
            raise ValueError("the newest version is the table itself and must stay")
        outdated = [v for v in self.versions(name)[:-keep] if v in self._made]
        for version in outdated:
            self._delete(version)
        return outdated

    def _jfs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, jpath

    def _finished(self, path: str) -> bool:
        fs, marker = self._jfs(path + "/_SUCCESS")
        return bool(fs.exists(marker))

    def exists(self, name: str) -> bool:
        return self._finished(self.path(name))

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        df.createOrReplaceTempView(name)
        return df

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
                check: Callable[[DataFrame], None] | None = None) -> DataFrame:
        """Make `df` the table's new version; returns the stored rows. `df` may read the table itself.

        `check` gets the written rows before they become the table, and refuses them by raising an error.
        """
        version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"
        target = f"{self.root}/{name}/{version}"
        written = target if check is None else f"{self.root}/{name}/unchecked-{version}"
        df.write.partitionBy(*(partition_by or [])).parquet(written)
        if check is not None:
            try:
                check(self.spark.read.parquet(written))
            except Exception:
                self._delete(written)
                raise
            fs, source = self._jfs(written)
            if not fs.rename(source, self._jfs(target)[1]):
                raise OSError(f"could not rename {written} to {target}")
        self._made.add(target)
        return self.read(name)

    def rewrite(self, name: str, fn) -> DataFrame:
        """Replace a table with a query over itself."""
        return self.replace(fn(self.read(name)), name)

    def create_if_absent(self, name: str, schema: StructType) -> DataFrame:
        """An empty table with the declared schema unless one exists."""
        if not self.exists(name):
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(self.path(name))
        return self.read(name)

    def append(self, df: DataFrame, name: str, schema: StructType | None = None) -> DataFrame:
        """Append rows (cast to the declared schema when given); a rerun appends again."""
        if schema is not None:
            self.create_if_absent(name, schema)
            df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        df.write.mode("append").parquet(self.path(name))
        return self.read(name)

    def replace_slices(self, df: DataFrame, name: str, keys: list[str], key_rows: DataFrame,
                       schema: StructType | None = None) -> DataFrame:
        """Delete the rows of every key in `key_rows`, insert `df` (rows of those keys).

        Keys whose new result is empty end with no rows; rows of other keys stay as they were.
        """
        if schema is not None:
            self.create_if_absent(name, schema)
            df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        if not self.exists(name):
            return self.replace(df, name)
        keys_df = key_rows.select(*keys).distinct()

        def merged(current: DataFrame) -> DataFrame:
            kept = current.join(keys_df, [current[k].eqNullSafe(keys_df[k]) for k in keys], "left_anti")
            return kept.unionByName(df.select(*current.columns))

        return self.rewrite(name, merged)

    def publish(self, name: str, table: str | None = None, comment: str | None = None,
                column_comments: dict[str, str] | None = None) -> DataFrame:
        """Register the stored table in the session catalog as an external table, with comments.

        `table` may be qualified (`schema.table`); the schema is created on demand. Dropping the
        catalog entry later leaves the files in place.
        """
        qualified = table or name
        if "." in qualified:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {qualified.rsplit('.', 1)[0]}")
        location = self.path(name).replace("'", "\\'")
        if self.spark.catalog.tableExists(qualified):
            rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()
            current = next((r["data_type"] for r in rows if r["col_name"] == "Location"), None)
            if current is not None and current.rstrip("/") != self._qualified_path(name):
                self.spark.sql(f"DROP TABLE {qualified}")  # an external table: its files stay
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} USING parquet LOCATION '{location}'")
        self.spark.sql(f"REFRESH TABLE {qualified}")
        if comment is not None:
            self.spark.sql(f"COMMENT ON TABLE {qualified} IS {_sql_literal(comment)}")
        for col, text in (column_comments or {}).items():
            self.spark.sql(f"ALTER TABLE {qualified} ALTER COLUMN `{col}` COMMENT {_sql_literal(text)}")
        return self.spark.table(qualified)

    def _qualified_path(self, name: str) -> str:
        fs, jpath = self._jfs(self.path(name))
        return str(fs.makeQualified(jpath)).rstrip("/")

    def _delete(self, path: str) -> None:
        """Remove a folder this store made itself in the same run (staged or refused rows)."""
        fs, jpath = self._jfs(path)
        if fs.exists(jpath):
            fs.delete(jpath, True)


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
