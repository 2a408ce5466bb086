"""Profiling and data-quality audits of the raw tables.

Each audit reads a table once: all per-column measures of a table are one aggregate whose single
row is unpivoted with `stack`, so the number of scans does not grow with the number of columns.
Exact distinct counts go through a (column, value) aggregate that collapses repeats map-side.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from typing import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from marketlake.functions.numeric import share
from marketlake.plans.silver import REVIEW_QUARANTINE_SQL, SILVER_REVIEWS_SQL, STAGED_REVIEWS_SQL
from marketlake.sources.raw import MARKETPLACE_TABLES, RAW_COLUMNS, RAW_TABLES, read_raw, read_raw_tables

# Intended keys of the marketplace tables.
INTENDED_KEYS = {
    "order_headers": ["order_id"],
    "customers": ["customer_id"],
    "sellers": ["seller_id"],
    "products": ["product_id"],
    "category_translation": ["product_category_name"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id"],
}

# Single-column keys whose health is checked.
SINGLE_KEYS = {
    "order_headers": "order_id",
    "customers": "customer_id",
    "sellers": "seller_id",
    "products": "product_id",
    "order_reviews": "review_id",
}


class CheckFailed(ValueError):
    """A table constraint was violated; the write was refused."""


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _stack(agg_row: DataFrame, table: str, columns: list[str], fields: list[str]) -> DataFrame:
    """Unpivot a one-row aggregate whose columns are `<field>__<column>` into one row per column."""
    parts = []
    for c in columns:
        parts.append(f"'{c}'")
        parts.extend(f"`{f}__{c}`" for f in fields)
    expr = f"stack({len(columns)}, {', '.join(parts)}) as (column_name, {', '.join(fields)})"
    return agg_row.selectExpr(expr).select(F.lit(table).alias("table_name"), "*")


def enforce_check(df: DataFrame, name: str, condition: Column) -> None:
    """Raise `CheckFailed` unless `condition` is true on every row (NULL counts as a violation)."""
    bad = df.agg(F.count_if(~F.coalesce(condition, F.lit(False))).alias("n")).first()["n"]
    if bad:
        raise CheckFailed(f"check {name} failed on {bad} rows")


# --------------------------------------------------------------------------- row counts

def build_table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: its name and row count (repeats included)."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_cnt")).select(F.lit(n).alias("table_name"), "row_cnt")
                   for n, df in tables.items()])


# --------------------------------------------------------------------------- numeric summary

NUMERIC_TYPES = (IntegerType, LongType, DoubleType)


def _numeric_summary(table: str, df: DataFrame) -> DataFrame | None:
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    if not cols:
        return None
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        clean = F.when(~F.isnan(v), v)
        aggs += [F.count(c).alias(f"count__{c}"), F.avg(clean).alias(f"mean__{c}"),
                 F.min(clean).alias(f"min__{c}"), F.max(clean).alias(f"max__{c}")]
    return _stack(df.agg(*aggs), table, cols, ["count", "mean", "min", "max"])


def build_numeric_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count, mean, min and max of every int, bigint and double column (NaN and NULL skipped)."""
    return _union([s for n, df in tables.items() if (s := _numeric_summary(n, df)) is not None])


# --------------------------------------------------------------------------- column profile

def _as_text(c: Column, dtype) -> Column:
    if isinstance(dtype, TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def _cells(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(column_no, value-as-text) for every cell; columns are numbered through all tables, to keep shuffled rows short."""
    frames, first = [], 0
    for df in tables.values():
        fields = df.schema.fields
        parts = ", ".join(f"{first + i}, {_sql_text(f)}" for i, f in enumerate(fields))
        frames.append(df.selectExpr(f"stack({len(fields)}, {parts}) as (column_no, value)"))
        first += len(fields)
    return _union(frames)


def _with_column_names(counts: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """`counts` with table_name and column_name in place of column_no."""
    names = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name")) for t, df in tables.items() for c in df.columns])
    return counts.withColumn("name", names[F.col("column_no")]).select("name.*", *[c for c in counts.columns if c != "column_no"])


def _sql_text(f) -> str:
    if isinstance(f.dataType, TimestampType):
        return f"date_format(`{f.name}`, 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
    return f"cast(`{f.name}` as string)"


def _profile_wide(table: str, df: DataFrame) -> DataFrame:
    cols = [f.name for f in df.schema.fields]
    aggs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs += [F.count(c).alias(f"non_null_count__{f.name}"),
                 _as_text(F.min(c), f.dataType).alias(f"min_value__{f.name}"),
                 _as_text(F.max(c), f.dataType).alias(f"max_value__{f.name}")]
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    stacked = _stack(df.agg(*aggs), table, cols, ["non_null_count", "min_value", "max_value"])
    type_map = F.create_map(*[x for n, t in types.items() for x in (F.lit(n), F.lit(t))])
    return stacked.withColumn("data_type", type_map[F.col("column_name")])


def build_profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column: type, non-NULL count, exact distinct count, min and max as text."""
    wide = _union([_profile_wide(n, df) for n, df in tables.items()])
    distinct = (_cells(tables).where(F.col("value").isNotNull()).distinct()
                .groupBy("column_no").agg(F.count(F.lit(1)).alias("distinct_count")))
    out = wide.join(_with_column_names(distinct, tables), ["table_name", "column_name"], "left")
    return out.select("table_name", "column_name", "data_type", "non_null_count",
                      F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
                      "min_value", "max_value")


def build_approx_profile_columns(tables: Mapping[str, DataFrame], rsd: float = 0.02) -> DataFrame:
    """Per column: exact non-NULL count and a HyperLogLog++ distinct estimate.

    Cells are unpivoted to (column, value) and grouped by column, so one small sketch per
    column is merged map-side; the cost does not depend on how many columns a table has.
    """
    return _with_column_names(_cells(tables).groupBy("column_no").agg(
        F.count("value").alias("non_null_count"),
        F.approx_count_distinct("value", rsd).cast("double").alias("approx_distinct"),
    ), tables)


# --------------------------------------------------------------------------- keys

def build_duplicate_key_audit(tables: Mapping[str, DataFrame], keys: Mapping[str, list[str]] = INTENDED_KEYS) -> DataFrame:
    """Per table: rows, distinct key tuples (NULL is a value) and their difference."""
    frames = []
    for n, k in keys.items():
        agg = tables[n].agg(F.count(F.lit(1)).alias("total_rows"),
                            F.count_distinct(F.struct(*k)).alias("distinct_keys"))
        frames.append(agg.select(F.lit(n).alias("table_name"), "total_rows", "distinct_keys",
                                 (F.col("total_rows") - F.col("distinct_keys")).alias("duplicates")))
    return _union(frames)


def build_primary_key_check(tables: Mapping[str, DataFrame], keys: Mapping[str, str] = SINGLE_KEYS) -> DataFrame:
    """Per table: rows, distinct non-NULL ids, rows minus distinct ids, NULL ids."""
    frames = []
    for n, k in keys.items():
        agg = tables[n].agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(k).alias("unique_ids"),
                            F.count_if(F.col(k).isNull()).alias("null_ids"))
        frames.append(agg.select(F.lit(n).alias("table_name"), "n_rows", "unique_ids",
                                 (F.col("n_rows") - F.col("unique_ids")).alias("dupes"), "null_ids"))
    return _union(frames)


def build_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys seen more than once (NULL is one key) with their row counts, most frequent first."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1)
            .orderBy(F.col("cnt").desc(), F.col(key).asc_nulls_last()))


def build_key_frequency(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The k heaviest non-NULL keys, each row also carrying total rows and distinct keys."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))
    heaviest = per_key.where(F.col(key).isNotNull()).orderBy(F.col("cnt").desc(), F.col(key).asc()).limit(k)
    return heaviest.select(key, "cnt", per_key.agg(F.sum("cnt")).scalar().alias("total_rows"),
                           per_key.agg(F.count(key)).scalar().alias("distinct_prefixes"))


# --------------------------------------------------------------------------- missing values

def missing_condition(c: Column, dtype) -> Column:
    """NULL; blank after trimming spaces for text; NaN for float and double."""
    if isinstance(dtype, StringType):
        return c.isNull() | (F.trim(c) == "")
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _missing(table: str, df: DataFrame) -> DataFrame:
    fields = df.schema.fields
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[
        F.count_if(missing_condition(F.col(f.name), f.dataType)).alias(f"missing_count__{f.name}") for f in fields])
    parts = ", ".join(f"'{f.name}', `missing_count__{f.name}`, _rows" for f in fields)
    stacked = row.selectExpr(f"stack({len(fields)}, {parts}) as (column_name, missing_count, rows)")
    ratio = F.when(F.col("rows") > 0, F.col("missing_count") / F.col("rows")).otherwise(F.lit(0.0))
    return stacked.select(F.lit(table).alias("table_name"), "column_name", "missing_count",
                          ratio.cast("double").alias("missing_ratio"))


def build_missing_value_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Missing cells per column of every table, most missing first within a table."""
    return (_union([_missing(n, df) for n, df in tables.items()])
            .orderBy("table_name", F.col("missing_count").desc(), "column_name"))


def build_null_counts(df: DataFrame) -> DataFrame:
    """One row: total rows and the NULL count of every column (blank text is not NULL)."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"n_null_{c}") for c in df.columns])


def build_score_check(reviews: DataFrame, col: str = "review_score", low: int = 1, high: int = 5) -> DataFrame:
    """One row: rows checked, rows with a NULL or out-of-range score, and whether the check passed."""
    bad = ~F.coalesce(F.col(col).between(low, high), F.lit(False))
    return reviews.agg(F.count(F.lit(1)).alias("rows_checked"), F.count_if(bad).alias("violations")).withColumn(
        "passed", F.col("violations") == 0)


def build_quarantine_audit(staged: DataFrame, clean: DataFrame) -> DataFrame:
    """How bad the review quarantine is: ratio, rows per defect, rows in neither or both outputs.

    The quarantine is the staged rows meeting any test, so one pass over the staged rows, joined
    to the distinct clean ids, gives every figure.
    """
    from marketlake.plans.silver import quarantine_tests

    t = quarantine_tests()
    quarantined = t["null_id"] | t["null_score"] | t["bad_creation"] | t["bad_answer"]
    in_range = F.col("review_score").between(1, 5)
    clean_ids = clean.select(F.col("review_id").alias("_rid")).distinct()
    s = staged.join(clean_ids, staged["review_id"] == clean_ids["_rid"], "left")
    row = s.agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(quarantined).alias("quarantined_rows"),
        F.count_if(t["null_id"]).alias("null_id_rows"),
        F.count_if(t["null_score"]).alias("null_score_rows"),
        F.count_if(t["bad_creation"]).alias("bad_creation_rows"),
        F.count_if(t["bad_answer"]).alias("bad_answer_rows"),
        F.count_if(F.col("review_id").isNotNull() & F.col("review_score").isNotNull() & ~in_range)
        .alias("out_of_range_rows"),
        F.count_if(quarantined & F.col("_rid").isNotNull()).alias("quarantined_with_clean_id"),
    )
    ratio = F.when(F.col("staged_rows") > 0, F.col("quarantined_rows") / F.col("staged_rows")).otherwise(F.lit(0.0))
    return row.select("staged_rows", "quarantined_rows", ratio.cast("double").alias("bad_ratio"), "null_id_rows",
                      "null_score_rows", "bad_creation_rows", "bad_answer_rows", "out_of_range_rows",
                      "quarantined_with_clean_id")


def build_quarantine_repair(staged: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Quarantined reviews with plain mistakes repaired, and the share of them that are in order after that.

    A date written dd/MM/yyyy becomes that day. A missing score takes the score that other staged rows of the same
    review id hold, if they agree on one from 1 to 5. Ids are never filled. `is_fixed` tells whether the row now has an id, a score from
    1 to 5, and no date text without a time; `fixable_share` is the same on every row.
    """
    def repaired(raw: str, parsed: str) -> Column:
        text = F.trim(raw)
        day = F.when(text.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_timestamp(text, F.lit("dd/MM/yyyy")))
        return F.coalesce(parsed, day).alias(parsed)

    def settled(raw: str, parsed: str) -> Column:
        return F.coalesce(F.trim(raw) == "", F.lit(True)) | F.col(parsed).isNotNull()

    dates = [("review_creation_date_str", "review_creation_ts"), ("review_answer_timestamp_str", "review_answer_ts")]
    scores = (staged.where(F.col("review_id").isNotNull() & F.col("review_score").between(1, 5)).groupBy("review_id")
              .agg(F.min("review_score").alias("_low"), F.max("review_score").alias("_high")).where("_low = _high").select("review_id", "_low"))
    rows = quarantine.join(scores, "review_id", "left").select(
        "review_id", "order_id", F.coalesce("review_score", "_low").alias("review_score"),
        *[repaired(*date) for date in dates], *[raw for raw, _ in dates])
    good = F.col("review_id").isNotNull() & F.coalesce(F.col("review_score").between(1, 5), F.lit(False))
    rows = rows.withColumn("is_fixed", good & settled(*dates[0]) & settled(*dates[1])).drop(*[raw for raw, _ in dates])
    fixable = rows.agg(share(F.count_if("is_fixed"), F.count(F.lit(1)))).scalar()
    return rows.withColumn("fixable_share", fixable)


# Links between the marketplace tables: child table and column, parent table and column.
LINKS = [
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
]


def build_relation_audit(tables: Mapping[str, DataFrame], links=tuple(LINKS)) -> DataFrame:
    """By link between two tables: child rows, those without a key or with one that no parent has, and unused parent keys.

    Rows are counted by key before the join, so a key that many rows share is one row there. Keys are compared as they
    are: case and outer spaces matter.
    """
    def audit(child: str, column: str, parent: str, key: str) -> DataFrame:
        held = tables[child].groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("n"))
        known = tables[parent].select(F.col(key).alias("parent_key")).where("parent_key is not null").distinct()
        orphan = F.col("key").isNotNull() & F.col("parent_key").isNull()
        total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
        counts = held.join(known, F.col("key") == F.col("parent_key"), "full_outer").agg(
            total(F.lit(True)).alias("child_rows"), total(F.col("key").isNull()).alias("null_rows"), total(orphan).alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_keys"), F.count_if(F.col("n").isNull()).alias("unused_keys"))
        return counts.select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), F.lit(parent).alias("parent_table"), "child_rows",
                             "null_rows", "orphan_rows", "orphan_keys",
                             share(F.col("orphan_rows"), F.col("child_rows") - F.col("null_rows")).alias("orphan_ratio"), "unused_keys")

    return reduce(DataFrame.unionAll, [audit(*link) for link in links])


# --------------------------------------------------------------------------- runners

def run_table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each of the eleven raw tables."""
    return build_table_row_counts(read_raw_tables(spark, folder))


def run_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, min and max of every numeric column of the raw tables."""
    return build_numeric_summary(read_raw_tables(spark, folder))


def run_profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Exact per-column profile of every raw table."""
    return build_profile_columns(read_raw_tables(spark, folder))


def run_approx_profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct counts of every raw column, one scan per table."""
    return build_approx_profile_columns(read_raw_tables(spark, folder))


def run_duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows against distinct intended keys for the marketplace tables."""
    return build_duplicate_key_audit(read_raw_tables(spark, folder, MARKETPLACE_TABLES))


def run_missing_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells per column of every raw table."""
    return build_missing_value_report(read_raw_tables(spark, folder))


def run_primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Health of the single-column keys."""
    return build_primary_key_check(read_raw_tables(spark, folder, tuple(SINGLE_KEYS)))


def run_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of every raw review column."""
    return build_null_counts(read_raw(spark, folder, "order_reviews"))


def run_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Raw review ids seen more than once."""
    return build_duplicate_keys(read_raw(spark, folder, "order_reviews"), "review_id")


def run_key_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Geolocation points per zip prefix: the ten heaviest prefixes with totals."""
    return build_key_frequency(read_raw(spark, folder, "geolocation"), "geolocation_zip_code_prefix")


def run_review_score_check(spark: SparkSession, folder: str) -> DataFrame:
    """Store silver reviews through their score gate, which refuses bad scores; returns a one-row report."""
    from marketlake.plans.marketplace import Marketplace, default_store, store_silver_reviews

    return build_score_check(store_silver_reviews(default_store(spark, folder), Marketplace(spark, folder).silver_reviews))


def run_relation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, dangling and unused keys of every link between the marketplace tables, as received."""
    return build_relation_audit(read_raw_tables(spark, folder, MARKETPLACE_TABLES))


def run_review_quarantine_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined reviews with plain mistakes repaired, and the share that this mends."""
    from marketlake.plans.marketplace import Marketplace

    m = Marketplace(spark, folder)
    return build_quarantine_repair(m.staged_reviews, m.review_quarantine)


def run_quarantine_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of the review quarantine against the staged and clean reviews."""
    from marketlake.plans.marketplace import Marketplace

    m = Marketplace(spark, folder)
    return build_quarantine_audit(m.staged_reviews, m.silver_reviews)


def store_history_slice(store, report: DataFrame, history: str = "missing_profile_history") -> DataFrame:
    """Write a report as its `run_ts` slice of the history (a partition); other runs stay untouched."""
    (report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_ts")
     .parquet(store.path(history)))
    return store.read(history)


def run_missing_profile_history(spark: SparkSession, folder: str, run_ts: _dt.datetime | None = None,
                                history: str = "missing_profile_history") -> DataFrame:
    """Store this run's missing-value report as the `run_ts` slice of the history; return that slice."""
    from marketlake.plans.marketplace import default_store

    ts = run_ts or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    report = run_missing_value_report(spark, folder).select(
        F.lit(ts).cast("timestamp").alias("run_ts"), "table_name", "column_name", "missing_count", "missing_ratio")
    stored = store_history_slice(default_store(spark, folder), report, history)
    return (stored.where(F.col("run_ts") == F.lit(ts).cast("timestamp"))
            .select(F.col("run_ts").cast("timestamp"), "table_name", "column_name", "missing_count", "missing_ratio"))


# --------------------------------------------------------------------------- expected-result SQL
# DuckDB statements over the raw tables stating what each audit returns; the per-column ones are
# spelled out from the raw column list.

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_cnt FROM {t}" for t in RAW_TABLES)

DUPLICATE_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS total_rows, COUNT(DISTINCT row({', '.join(k)})) AS distinct_keys, "
    f"COUNT(*) - COUNT(DISTINCT row({', '.join(k)})) AS duplicates FROM {t}" for t, k in INTENDED_KEYS.items())

PRIMARY_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS n_rows, COUNT(DISTINCT {k}) AS unique_ids, "
    f"COUNT(*) - COUNT(DISTINCT {k}) AS dupes, COUNT(*) FILTER (WHERE {k} IS NULL) AS null_ids FROM {t}"
    for t, k in SINGLE_KEYS.items())

NULL_COUNTS_SQL = "SELECT COUNT(*) AS total_rows, " + ", ".join(
    f"COUNT(*) FILTER (WHERE {c} IS NULL) AS n_null_{c}" for c, _ in RAW_COLUMNS["order_reviews"]) + \
    " FROM order_reviews"

DUPLICATE_KEYS_SQL = """
SELECT review_id, COUNT(*) AS cnt FROM order_reviews GROUP BY review_id HAVING COUNT(*) > 1 ORDER BY cnt DESC
"""

KEY_FREQUENCY_SQL = """
SELECT geolocation_zip_code_prefix, COUNT(*) AS cnt, (SELECT COUNT(*) FROM geolocation) AS total_rows,
  (SELECT COUNT(DISTINCT geolocation_zip_code_prefix) FROM geolocation) AS distinct_prefixes
FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY 1 ORDER BY cnt DESC, geolocation_zip_code_prefix LIMIT 10
"""


def _missing_sql(c: str, t: str) -> str:
    if t == "string":
        return f"{c} IS NULL OR trim({c}) = ''"
    if t == "double":
        return f"{c} IS NULL OR isnan({c})"
    return f"{c} IS NULL"


MISSING_VALUE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{tbl}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {_missing_sql(c, t)}) AS missing_count, "
    f"COALESCE(COUNT(*) FILTER (WHERE {_missing_sql(c, t)}) / NULLIF(COUNT(*), 0), 0.0) AS missing_ratio FROM {tbl}"
    for tbl, cols in RAW_COLUMNS.items() for c, t in cols)

NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{tbl}' AS table_name, '{c}' AS column_name, COUNT({c}) AS count, "
    f"AVG(CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END) AS mean, "
    f"MIN(CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END) AS min, "
    f"MAX(CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END) AS max FROM {tbl}"
    for tbl, cols in RAW_COLUMNS.items() for c, t in cols if t in ("int", "bigint", "double"))

REVIEW_SCORE_CHECK_SQL = f"""
SELECT COUNT(*) AS rows_checked,
  COUNT(*) FILTER (WHERE review_score IS NULL OR review_score NOT BETWEEN 1 AND 5) AS violations,
  COUNT(*) FILTER (WHERE review_score IS NULL OR review_score NOT BETWEEN 1 AND 5) = 0 AS passed
FROM ({SILVER_REVIEWS_SQL}) r
"""

QUARANTINE_AUDIT_SQL = f"""
WITH s AS (SELECT * FROM ({STAGED_REVIEWS_SQL}) x),
q AS (SELECT * FROM ({REVIEW_QUARANTINE_SQL}) y),
c AS (SELECT DISTINCT review_id FROM ({SILVER_REVIEWS_SQL}) z)
SELECT (SELECT COUNT(*) FROM s) AS staged_rows, (SELECT COUNT(*) FROM q) AS quarantined_rows,
  COALESCE((SELECT COUNT(*) FROM q) / NULLIF((SELECT COUNT(*) FROM s), 0), 0.0) AS bad_ratio,
  (SELECT COUNT(*) FROM s WHERE review_id IS NULL) AS null_id_rows,
  (SELECT COUNT(*) FROM s WHERE review_score IS NULL) AS null_score_rows,
  (SELECT COUNT(*) FROM s WHERE trim(review_creation_date_str) <> '' AND review_creation_ts IS NULL)
    AS bad_creation_rows,
  (SELECT COUNT(*) FROM s WHERE trim(review_answer_timestamp_str) <> '' AND review_answer_ts IS NULL)
    AS bad_answer_rows,
  (SELECT COUNT(*) FROM s WHERE review_id IS NOT NULL AND review_score IS NOT NULL
     AND review_score NOT BETWEEN 1 AND 5) AS out_of_range_rows,
  (SELECT COUNT(*) FROM q WHERE review_id IN (SELECT review_id FROM c)) AS quarantined_with_clean_id
"""

REVIEW_QUARANTINE_REPAIR_SQL = rf"""
WITH one AS (
  SELECT review_id, MIN(review_score) AS score FROM ({STAGED_REVIEWS_SQL}) s
  WHERE review_id IS NOT NULL AND review_score BETWEEN 1 AND 5 GROUP BY 1 HAVING COUNT(DISTINCT review_score) = 1
),
r AS (
  SELECT q.review_id, q.order_id, COALESCE(q.review_score, one.score) AS review_score, review_creation_date_str AS c, review_answer_timestamp_str AS a,
    COALESCE(review_creation_ts, CASE WHEN regexp_full_match(trim(review_creation_date_str), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
      THEN try_strptime(trim(review_creation_date_str), '%d/%m/%Y') END) AS review_creation_ts,
    COALESCE(review_answer_ts, CASE WHEN regexp_full_match(trim(review_answer_timestamp_str), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
      THEN try_strptime(trim(review_answer_timestamp_str), '%d/%m/%Y') END) AS review_answer_ts
  FROM ({REVIEW_QUARANTINE_SQL}) q LEFT JOIN one ON q.review_id = one.review_id
),
f AS (
  SELECT *, review_id IS NOT NULL AND COALESCE(review_score BETWEEN 1 AND 5, false) AND (COALESCE(trim(c), '') = '' OR review_creation_ts IS NOT NULL)
    AND (COALESCE(trim(a), '') = '' OR review_answer_ts IS NOT NULL) AS is_fixed FROM r
)
SELECT review_id, order_id, review_score, review_creation_ts, review_answer_ts, is_fixed,
  CAST(ROUND(CAST(COUNT(*) FILTER (WHERE is_fixed) OVER () / COUNT(*) OVER () AS DECIMAL(38,9)), 4) AS DOUBLE) AS fixable_share
FROM f
"""


def _relation_sql(child: str, column: str, parent: str, key: str) -> str:
    known, used = f"(SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)", f"(SELECT {column} FROM {child} WHERE {column} IS NOT NULL)"
    lost = f"{column} IS NOT NULL AND {column} NOT IN {known}"
    return f"""
SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table, COUNT(*) AS child_rows,
  COUNT(*) - COUNT({column}) AS null_rows, COUNT(*) FILTER (WHERE {lost}) AS orphan_rows, COUNT(DISTINCT {column}) FILTER (WHERE {lost}) AS orphan_keys,
  COALESCE(CAST(ROUND(CAST(COUNT(*) FILTER (WHERE {lost}) / NULLIF(COUNT({column}), 0) AS DECIMAL(38,9)), 4) AS DOUBLE), 0.0) AS orphan_ratio,
  (SELECT COUNT(DISTINCT {key}) FROM {parent} WHERE {key} IS NOT NULL AND {key} NOT IN {used}) AS unused_keys
FROM {child}"""


RELATION_AUDIT_SQL = "\nUNION ALL".join(_relation_sql(*link) for link in LINKS)
