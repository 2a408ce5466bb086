"""File readers: header CSV, positional CSV, folders of CSVs with differing headers, binary files."""

from __future__ import annotations

import csv
from functools import reduce
from typing import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlake.sources.landing import number_lines, split_offsets, strip_cr

#: Stands for a missing field while files are parsed, so that it differs from empty text.
NO_TEXT = "\u0001no text\u0001"


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, multi_line: bool = False,
             escape: str = '"') -> DataFrame:
    """Header CSV; types inferred (an extra pass) unless a schema is given.

    `multi_line` with `escape='"'` reads quoted free text that spans lines, as review exports need.
    """
    r = spark.read.option("header", True).option("multiLine", multi_line).option("escape", escape)
    r = r.schema(schema) if schema is not None else r.option("inferSchema", True)
    return r.csv(path)


def read_csv_positional(spark: SparkSession, path: str, names: Sequence[str], header_first_field: str | None = None
                        ) -> DataFrame:
    """CSV read as strings and named by position; with `header_first_field`, rows whose first field
    equals it (the header lines) are dropped, which also drops rows whose first field is NULL."""
    df = spark.read.option("header", False).csv(path).toDF(*names)
    if header_first_field is not None:
        df = df.where(F.col(names[0]) != header_first_field)
    return df


def with_file_metadata(df: DataFrame, out: str = "source_file") -> DataFrame:
    """Each row's source file path (file-based DataFrames only)."""
    return df.withColumn(out, F.col("_metadata.file_path"))


def read_file_lines(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """(file_name, line_no, line) for every non-empty line of the matching files under `path`.

    Files are read line by line in splits, so a large file is spread over many tasks.
    """
    raw = (spark.read.format("text").option("recursiveFileLookup", True).option("pathGlobFilter", glob).load(path)
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_block"), F.col("value").alias("line")))
    return number_lines(raw, split_offsets(raw)).where(strip_cr("line") != "").select("file_name", "line_no", "line")


def read_csv_folder(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """All CSV files under `path`, fields bound by header name into the union of all headers (as text).

    Columns appear in order of first appearance, after `file_name`; a file lacking a column reads NULL there.
    Quoted fields may hold commas, quotes, backslashes and line breaks, which all stay as they are. An empty
    field is NULL, and `""` is empty text. Files with the same header are read together. A file with line breaks in
    quotes can't be split, so each file is read by one task; write large exports as many files.
    """
    names = F.col("_metadata.file_path").alias("file_name")
    first_lines = (spark.read.format("text").options(recursiveFileLookup=True, pathGlobFilter=glob, lineSep="\n").load(path)
                   .where(F.col("_metadata.file_block_start") == 0)
                   .select(names, F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
                   .groupBy("file_name").agg(F.min_by("line", "at").alias("header")))
    groups = (first_lines.groupBy("header").agg(F.array_sort(F.collect_list("file_name")).alias("files"))
              .orderBy("files").collect())  # file names, which Spark's own listing holds on the driver as well
    parts = []
    for group in groups:
        line = group["header"].removesuffix("\r")
        header = [name or f"_unnamed_{i + 1}" for i, name in enumerate(next(csv.reader([line]), []))]
        schema = StructType([StructField(name, StringType()) for name in header])
        reader = spark.read.schema(schema).options(header=True, multiLine=True, escape='"', nullValue=NO_TEXT, lineSep="\n")
        rows = reader.csv([unquote(f) for f in group["files"]]).select(names, *[F.col(f"`{n}`") for n in header])
        if line != group["header"]:  # lines end with CR LF, and the CR came along with an unquoted last field
            last = F.col(f"`{header[-1]}`")
            rows = rows.withColumn(header[-1], F.when(last != "\r", strip_cr(last)).when(last.isNull(), last))
        parts.append(rows)
    if not parts:
        return spark.createDataFrame([], "file_name string")
    return reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts)


def write_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV files with a header line that `read_csv_folder` reads back unchanged, as text.

    NULL is an empty field and empty text is `""`.
    """
    (df.select([F.col(f"`{c}`").cast("string").alias(c) for c in df.columns]).write
     .options(header=True, escape='"', emptyValue='""', nullValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
     .csv(path))


def read_binary_files(spark: SparkSession, glob: str) -> DataFrame:
    """One row per matching file: path, modificationTime, length, content."""
    return spark.read.format("binaryFile").load(glob)


def scan_landed_files(spark: SparkSession, landing: str) -> DataFrame:
    """One row per file at any depth below `landing`: file_name (the path below it), length and content.

    Each file is held whole by the task that reads it. Leave `content` out of a selection, and no file is opened.
    Spark passes over files without any bytes.
    """
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing)
    root = str(jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(jpath))
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(landing)
    return files.select(F.expr(f"substring(path, {len(root) + 2})").alias("file_name"), "length", "content")


def largest_files(spark: SparkSession, path: str, k: int = 5, glob: str = "*") -> DataFrame:
    """The k largest files under `path` with their size in KB; file contents are not read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", glob)
             .load(path).select("path", "length"))
    return (files.orderBy(F.col("length").desc(), F.col("path")).limit(k)
            .select("path", F.round(F.col("length").cast("decimal(20,0)") / 1024, 2).cast("double").alias("size_kb")))
