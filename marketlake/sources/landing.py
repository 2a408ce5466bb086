"""Landed CSV feeds held as lines: (feed, file_name, landed_at, line_no, line).

A landed file is its lines in `line_no` order; line 1 is the header. Fields are bound to columns
by header name, not by position, so files whose headers add, drop or reorder columns load
correctly. Parsing uses Spark's own CSV parser (`from_csv`) on each line, so quoted commas and
quotes are handled as in any CSV read.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def strip_cr(col: str | Column) -> Column:
    """The line without a trailing carriage return (files may be CR LF)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "\r$", "")


def _in_scan_order(raw: DataFrame) -> DataFrame:
    return raw.withColumn("_scan", F.monotonically_increasing_id())


def split_offsets(raw: DataFrame) -> DataFrame:
    """One row per file split: what to add to a line's place in the scan to get its number in the file.

    `raw` is a line-mode file read with `file_name` and `_block` (the start offset of the split that a
    line came from). A split is read in one piece, so its lines have consecutive places; the lines of earlier
    splits of the file come on top.
    """
    splits = _in_scan_order(raw).groupBy("file_name", "_block").agg(F.min("_scan").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    return splits.select("file_name", "_block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_shift"))


def number_lines(raw: DataFrame, offsets: DataFrame) -> DataFrame:
    """Give each line of a line-mode file read its 1-based number within its file, as `line_no`.

    `offsets` are the `split_offsets` of the same read. Where they are few, they are broadcast and no line is
    shuffled. No file has to fit in one task.
    """
    rest = [c for c in raw.columns if c not in ("_block", "line")]
    return _in_scan_order(raw).join(offsets, ["file_name", "_block"]).select(
        *rest, (F.col("_scan") + F.col("_shift")).cast("int").alias("line_no"), "line")


def most_fields(lines: DataFrame) -> int:
    """The largest number of fields that any line can have (one small aggregate)."""
    w = lines.agg(F.max(F.size(F.split("line", ","))).alias("w")).first()["w"]
    return int(w or 1)


def csv_fields(text: str | Column, width: int) -> Column:
    """The fields of a CSV line as an array of `width` texts: quotes removed, NULL where empty or absent."""
    parsed = F.from_csv(text, ", ".join(f"_f{i} string" for i in range(width)), {"escape": '"', "mode": "PERMISSIVE"})
    return F.transform(F.array(parsed), lambda p: F.array(*[p[f"_f{i}"] for i in range(width)]))[0]


def parse_fields(lines: DataFrame, width: int | None = None) -> DataFrame:
    """Data lines joined to their file's header: `_header` (names) and `_arr` (raw field texts).

    Both are parsed with Spark's CSV parser. Fields past the header's last name are called
    `_extra_1`, `_extra_2` and so on.
    """
    width = width or most_fields(lines)
    text = lines.withColumn("_text", strip_cr("line"))
    named = F.array_max(F.transform("_names", lambda n, i: F.when(n.isNotNull(), i + 1)))
    names = F.transform("_names", lambda n, i: F.when(i >= F.coalesce("_named", F.lit(0)), F.concat(F.lit("_extra_"), i + 1 - F.coalesce("_named", F.lit(0))))
                        .otherwise(F.coalesce(n, F.concat(F.lit("_unnamed_"), i + 1))))
    headers = (text.where(F.col("line_no") == 1).select("file_name", csv_fields("_text", width).alias("_names"))
               .withColumn("_named", named).select("file_name", names.alias("_header")))
    data = text.where(F.col("line_no") > 1).join(headers, "file_name", "inner")
    return data.withColumn("_arr", csv_fields("_text", width))


def field(name: str) -> Column:
    """The raw text of the named field in a `parse_fields` row; NULL when the file lacks the column."""
    pos = F.array_position(F.col("_header"), F.lit(name)).cast("int")
    return F.when(pos > 0, F.try_element_at(F.col("_arr"), pos))


def fields_by_name() -> Column:
    """Every field of a `parse_fields` row as a map from header name to raw text, in header order."""
    return F.map_from_arrays(F.col("_header"), F.col("_arr"))


def bind_by_header(lines: DataFrame, columns: Sequence[str], rescue: bool = False, width: int | None = None,
                   keep: Sequence[str] = ("feed", "file_name", "landed_at", "line_no")) -> DataFrame:
    """One row per data line with each of `columns` as its raw text, found by header name.

    A column the file lacks is NULL; an empty field is NULL; quotes are removed. With `rescue`,
    `_rescued_data` holds the file's other columns as a JSON object of name to raw text (NULL when
    there are none with a value).
    """
    parsed = parse_fields(lines, width)
    out = [F.col(k) for k in keep if k in lines.columns] + [field(c).alias(c) for c in columns]
    if rescue:
        known = F.array(*[F.lit(c) for c in columns])
        extra = F.map_filter(fields_by_name(), lambda k, v: ~F.array_contains(known, k) & v.isNotNull())
        out.append(F.when(F.cardinality(extra) > 0, F.to_json(extra)).alias("_rescued_data"))
    return parsed.select(*out)


def build_file_inventory(lines: DataFrame) -> DataFrame:
    """One row per landed file: feed, size in bytes (UTF-8 plus one line feed per line), data rows, header."""
    return lines.groupBy("file_name").agg(
        F.min("feed").alias("feed"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("size_bytes"),
        F.count_if(F.col("line_no") > 1).alias("data_rows"),
        strip_cr(F.min_by("line", "line_no")).alias("header"),
    )


def build_largest_files(inventory: DataFrame, k: int = 5) -> DataFrame:
    """The k largest files (ties by name) with their size in KB, rounded half-up to 2 places."""
    size_kb = F.round(F.col("size_bytes").cast("decimal(20,0)") / F.lit(1024), 2).cast("double")
    return (inventory.orderBy(F.col("size_bytes").desc(), F.col("file_name")).limit(k)
            .select("file_name", size_kb.alias("size_kb")))
