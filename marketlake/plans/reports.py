"""Report jobs on the wide order export of a storefront.

The export is cleaned once (`build_clean_flat_orders`); every report is one grouped aggregate
over the cleaned rows. Where a report runs "per key" (per segment, per status, per warehouse
and shipping pair), all keys are computed in one job and the stored output is partitioned or
sliced by key, so a rerun replaces exactly the slices it recomputes.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from marketlake.functions.numeric import exact_avg, exact_sum, round_half_up
from marketlake.operators.transforms import cast_columns, clamp_min, fill_defaults, lowercase_columns
from marketlake.sources.raw import read_raw
from marketlake.sources.store import TableStore, input_store

# Order statuses the export may carry (exact text).
VALID_ORDER_STATUSES = ("completed", "shipped", "cancelled", "returned")

PAIR_KEYS = ["warehouse_code", "shipping_type"]

DELIVERY_SUMMARY_SCHEMA = StructType([
    StructField("warehouse_code", StringType()),
    StructField("shipping_type", StringType()),
    StructField("total_orders", LongType()),
    StructField("total_sales_amount", DoubleType()),
    StructField("avg_delivery_days", DoubleType()),
    StructField("late_orders", LongType()),
    StructField("on_time_orders", LongType()),
    StructField("late_order_percentage", DoubleType()),
])

PAIR_LOOKUP_SCHEMA = StructType([StructField("warehouse_code", StringType()), StructField("shipping_type", StringType())])


def report_store(spark: SparkSession, folder: str) -> TableStore:
    """Report tables of one export live in their own folder under the shared work folder."""
    return input_store(spark, "reports", folder)


# --------------------------------------------------------------------------- cleaning

def build_clean_flat_orders(raw: DataFrame) -> DataFrame:
    """Lower-case names, instants from ISO text, coupon and campaign defaults, no negative revenue."""
    df = lowercase_columns(raw)
    df = cast_columns(df, {"order_timestamp": "timestamp", "delivered_timestamp": "timestamp"})
    df = fill_defaults(df, {"coupon_code": "NO_COUPON", "campaign_name": "UNKNOWN"})
    df = clamp_min(df, "net_amount", 0.0)
    return df.withColumn("delivery_status",
                         F.when(F.col("is_late_delivery"), F.lit("late")).otherwise(F.lit("on_time")))


def build_quality_snapshot(raw: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    """One row of defect counts over the raw export (0, never NULL, on an empty table)."""
    status = F.col("Order_Status")
    return raw.agg(
        F.count(F.lit(1)).alias("total_row_count"),
        F.count_if(F.col("Order_Id").isNull()).alias("null_order_id_count"),
        F.count_if(F.col("Net_Amount") < 0).alias("negative_net_amount_count"),
        F.count_if(F.col("State").isNull() | (F.trim(F.col("State")) == "")).alias("null_state_count"),
        F.count_if(status.isNull() | ~status.isin(*VALID_ORDER_STATUSES)).alias("invalid_order_status_count"),
    ).select((F.current_timestamp() if now is None else F.lit(now).cast("timestamp")).alias("quality_check_timestamp"),
             "*")


# --------------------------------------------------------------------------- sales measures

def sales_measures() -> list[Column]:
    """Rows, net sales (2 places) and mean delivery days (2 places, NULLs ignored)."""
    return [
        F.count(F.lit(1)).alias("total_orders"),
        round_half_up(exact_sum("net_amount"), 2).alias("total_sales_amount"),
        round_half_up(exact_avg("delivery_days"), 2).alias("avg_delivery_days"),
    ]


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole, rounded half-up to 2 places, in exact arithmetic."""
    return round_half_up(F.try_divide(part.cast("decimal(20,0)") * 100, whole.cast("decimal(20,0)")), 2)


def build_state_category_sales(clean: DataFrame) -> DataFrame:
    """Sales measures and the late-delivery rate per (state, product category)."""
    return clean.groupBy("state", "product_category").agg(
        *sales_measures(), F.count_if(F.col("is_late_delivery")).alias("_late")
    ).withColumn("late_delivery_rate_pct", pct(F.col("_late"), F.col("total_orders"))).drop("_late")


def build_state_segment_sales(clean: DataFrame) -> DataFrame:
    """Sales measures per (state, customer segment)."""
    return clean.groupBy("state", "customer_segment").agg(*sales_measures())


def build_customer_segments(clean: DataFrame) -> DataFrame:
    """Distinct non-NULL segments, sorted: the keys of the per-segment report."""
    return (clean.where(F.col("customer_segment").isNotNull()).select("customer_segment").distinct()
            .orderBy("customer_segment"))


def build_segment_sales(clean: DataFrame, segments: DataFrame) -> DataFrame:
    """State sales measures for every listed segment, in one aggregate."""
    rows = clean.join(segments.select("customer_segment").distinct(), "customer_segment", "left_semi")
    return rows.groupBy("customer_segment", "state").agg(*sales_measures())


def build_order_status_frequency(clean: DataFrame) -> DataFrame:
    """Non-NULL statuses by row count, most frequent first (ties by status)."""
    return (clean.where(F.col("order_status").isNotNull()).groupBy("order_status")
            .agg(F.count(F.lit(1)).alias("status_count"))
            .orderBy(F.col("status_count").desc(), F.col("order_status")))


def build_top_status_sales(clean: DataFrame, status: str | None = None) -> DataFrame:
    """Sales measures per state for one status; by default the most frequent one.

    The default is picked inside the plan (a semi join to the top status row), not on the driver.
    """
    if status is None:
        chosen = build_order_status_frequency(clean).limit(1).select("order_status")
        rows = clean.join(chosen, "order_status", "left_semi")
    else:
        rows = clean.where(F.col("order_status") == F.lit(status))  # pushed down to the scan
    return rows.groupBy("state", "order_status").agg(*sales_measures())


def build_warehouse_shipping_pairs(clean: DataFrame) -> DataFrame:
    """Distinct (warehouse, shipping type) pairs with both parts present, sorted."""
    return (clean.where(F.col("warehouse_code").isNotNull() & F.col("shipping_type").isNotNull())
            .select(*PAIR_KEYS).distinct().orderBy(*PAIR_KEYS))


def build_delivery_summary(clean: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Per pair: sales measures, late and on-time orders and the late percentage."""
    rows = clean if pairs is None else clean.join(pairs.select(*PAIR_KEYS).distinct(), PAIR_KEYS, "left_semi")
    if pairs is None:
        rows = rows.where(F.col("warehouse_code").isNotNull() & F.col("shipping_type").isNotNull())
    late = F.col("delivery_status") == "late"
    return rows.groupBy(*PAIR_KEYS).agg(
        *sales_measures(),
        F.count_if(late).alias("late_orders"),
        F.count_if(~late).alias("on_time_orders"),
    ).withColumn("late_order_percentage", pct(F.col("late_orders"), F.col("total_orders")))


# --------------------------------------------------------------------------- stored outputs

def store_segment_outputs(store: TableStore, segment_sales: DataFrame, name: str = "gold_segment_sales") -> DataFrame:
    """One stored output per segment (a partition); a rerun replaces only the segments it writes.

    Folders are named after the segment's bytes in hexadecimal, because a folder name can't hold an
    empty text and may be read back as a number. The segment itself is an ordinary column.
    """
    rows = segment_sales
    if store.exists(name):
        new = segment_sales.select(F.col("customer_segment").alias("_new")).distinct()
        kept = store.read(name).join(new, F.col("customer_segment").eqNullSafe(F.col("_new")), "left_anti")
        rows = rows.unionByName(kept.select(*segment_sales.columns))
    folder = F.coalesce(F.concat(F.lit("s"), F.hex(F.encode("customer_segment", "UTF-8"))), F.lit("none"))
    return store.replace(rows.withColumn("segment_folder", folder), name, ["segment_folder"]).select(*segment_sales.columns)


def refresh_pair_lookup(store: TableStore, pairs: DataFrame, name: str = "lookup_warehouse_shipping") -> DataFrame:
    """Create the lookup if absent, replace all its rows (definition kept), read it back sorted."""
    store.create_if_absent(name, PAIR_LOOKUP_SCHEMA)
    typed = pairs.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in PAIR_LOOKUP_SCHEMA.fields])
    return store.replace(typed, name).orderBy(*PAIR_KEYS)


def append_delivery_summary(store: TableStore, summary: DataFrame, name: str = "gold_delivery_summary") -> DataFrame:
    """Create the summary table with its declared schema if absent and append this run's rows."""
    return store.append(summary, name, DELIVERY_SUMMARY_SCHEMA)


def refresh_delivery_summary(store: TableStore, clean: DataFrame, lookup: DataFrame,
                             name: str = "gold_delivery_summary_lookup") -> DataFrame:
    """Replace each looked-up pair's rows with its new summary row; other pairs stay untouched."""
    summary = build_delivery_summary(clean, lookup)
    return store.replace_slices(summary, name, PAIR_KEYS, lookup, DELIVERY_SUMMARY_SCHEMA)


def insert_rows_by_name(store: TableStore, name: str, rows: DataFrame) -> DataFrame:
    """Insert rows into a stored table by column name, cast to its schema; returns the table.

    Names match whatever their case, and columns that the rows lack are NULL. A column that the table lacks, or a value that
    doesn't fit its column's type, is an error and inserts nothing.
    """
    target = store.read(name).schema
    given = {c.lower(): c for c in rows.columns}
    unknown = sorted(set(given) - {f.name.lower() for f in target.fields})
    if unknown:
        raise ValueError(f"{name} has no columns {', '.join(unknown)}")
    typed = rows.select([
        (F.col(f"`{given[f.name.lower()]}`") if f.name.lower() in given else F.lit(None)).cast(f.dataType).alias(f.name) for f in target.fields
    ])
    typed.write.mode("append").parquet(store.path(name))
    return store.read(name)


# --------------------------------------------------------------------------- runners

def clean_flat_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned wide export as a lazy DataFrame (not stored)."""
    return build_clean_flat_orders(read_raw(spark, folder, "flat_orders"))


def run_clean_flat_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned wide export, stored as the silver wide table `silver_flat_orders`."""
    return report_store(spark, folder).replace(clean_flat_orders(spark, folder), "silver_flat_orders")


def run_insert_segment_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of new customer segments inserted into a copy of the raw export, which is then cleaned and reported.

    Cleaning comes after the insert, so new rows get the same defaults and flags as all others. The tables
    `flat_orders`, `silver_flat_orders` and `gold_state_segment_sales` with the new segments are kept apart from those of the
    export alone. Returns the cleaned table.
    """
    store = input_store(spark, "reports_with_segments", folder)
    store.replace(read_raw(spark, folder, "flat_orders"), "flat_orders")
    wide = insert_rows_by_name(store, "flat_orders", read_raw(spark, folder, "segment_orders"))
    clean = store.replace(build_clean_flat_orders(wide), "silver_flat_orders")
    store.replace(build_state_segment_sales(clean), "gold_state_segment_sales")
    return clean


def run_flat_orders_quality_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Defect counts of the raw export, stored as `flat_orders_quality_snapshot`."""
    snap = build_quality_snapshot(read_raw(spark, folder, "flat_orders"))
    return report_store(spark, folder).replace(snap, "flat_orders_quality_snapshot")


def run_state_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and late rate per state and category, stored as `gold_state_category_sales`."""
    df = build_state_category_sales(clean_flat_orders(spark, folder))
    return report_store(spark, folder).replace(df, "gold_state_category_sales")


def run_state_segment_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per state and segment, stored as `gold_state_segment_sales`."""
    df = build_state_segment_sales(clean_flat_orders(spark, folder))
    return report_store(spark, folder).replace(df, "gold_state_segment_sales")


def run_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The segment keys of the per-segment report."""
    return build_customer_segments(clean_flat_orders(spark, folder))


def run_segment_sales_fanout(spark: SparkSession, folder: str, segments: Sequence[str] | None = None) -> DataFrame:
    """The per-segment report: one stored output per segment, returned as their union."""
    clean = clean_flat_orders(spark, folder)
    if segments is None:
        keys = build_customer_segments(clean)
        stored = store_segment_outputs(report_store(spark, folder), build_segment_sales(clean, keys))
        out = stored.join(keys, "customer_segment", "left_semi")
    else:
        listed = clean.where(F.col("customer_segment").isin(list(segments)))  # pushed down to the scan
        sales = listed.groupBy("customer_segment", "state").agg(*sales_measures())
        out = store_segment_outputs(report_store(spark, folder), sales).where(
            F.col("customer_segment").isin(list(segments)))
    return out.select("customer_segment", "state", "total_orders", "total_sales_amount", "avg_delivery_days")


def run_order_status_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses by frequency."""
    return build_order_status_frequency(clean_flat_orders(spark, folder))


def run_top_status_sales(spark: SparkSession, folder: str, status: str | None = None) -> DataFrame:
    """Sales per state for one status, by default the most frequent."""
    return build_top_status_sales(clean_flat_orders(spark, folder), status)


def observed_pairs(clean: DataFrame) -> tuple[DataFrame, Observation]:
    """The pairs, plus an observation that reports their number once an action has run on them."""
    obs = Observation("warehouse_shipping_pairs")
    return build_warehouse_shipping_pairs(clean).observe(obs, F.count(F.lit(1)).alias("pair_count")), obs


def run_warehouse_shipping_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Existing warehouse and shipping pairs; their number is stored as `warehouse_shipping_pair_count`."""
    store = report_store(spark, folder)
    pairs = store.replace(build_warehouse_shipping_pairs(clean_flat_orders(spark, folder)), "warehouse_shipping_pairs")
    store.replace(pairs.agg(F.count(F.lit(1)).alias("pair_count")), "warehouse_shipping_pair_count")
    return pairs.orderBy(*PAIR_KEYS)


def run_refresh_pair_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Store the pairs as the lookup table (rows replaced) and read it back sorted."""
    pairs = build_warehouse_shipping_pairs(clean_flat_orders(spark, folder))
    return refresh_pair_lookup(report_store(spark, folder), pairs)


def run_delivery_summary_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append this run's delivery summary to `gold_delivery_summary`; returns this run's rows."""
    clean = clean_flat_orders(spark, folder)
    summary = build_delivery_summary(clean, build_warehouse_shipping_pairs(clean))
    append_delivery_summary(report_store(spark, folder), summary)
    return summary.select([F.col(f.name).cast(f.dataType) for f in DELIVERY_SUMMARY_SCHEMA.fields])


def run_refresh_delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rerunnable delivery summary: each looked-up pair's rows replaced; the stored table returned."""
    clean = clean_flat_orders(spark, folder)
    store = report_store(spark, folder)
    lookup = refresh_pair_lookup(store, build_warehouse_shipping_pairs(clean))
    return refresh_delivery_summary(store, clean, lookup)


def run_flat_orders_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole report job, tasks in order, keys handed from task to task through stored tables.

    Returns one row per stored output: its name and row count.
    """
    store = report_store(spark, folder)
    clean = store.replace(clean_flat_orders(spark, folder), "silver_flat_orders")
    outputs: list[tuple[str, DataFrame]] = [("clean_flat_orders", clean)]
    outputs.append(("flat_orders_quality_snapshot", store.replace(
        build_quality_snapshot(read_raw(spark, folder, "flat_orders")), "flat_orders_quality_snapshot")))
    outputs.append(("state_category_sales", store.replace(build_state_category_sales(clean),
                                                           "gold_state_category_sales")))
    outputs.append(("state_segment_sales", store.replace(build_state_segment_sales(clean),
                                                          "gold_state_segment_sales")))
    segments = store.replace(build_customer_segments(clean), "task_customer_segments")
    outputs.append(("customer_segments", segments))
    outputs.append(("segment_sales_fanout", store_segment_outputs(store, build_segment_sales(clean, segments))
                    .join(segments, "customer_segment", "left_semi")))
    freq = store.replace(build_order_status_frequency(clean), "task_order_status_frequency")
    outputs.append(("order_status_frequency", freq))
    top = freq.orderBy(F.col("status_count").desc(), F.col("order_status")).limit(1).select("order_status")
    outputs.append(("top_status_sales", store.replace(
        clean.join(top, "order_status", "left_semi").groupBy("state", "order_status").agg(*sales_measures()),
        "gold_top_status_sales")))
    pairs, pair_obs = observed_pairs(clean)
    lookup = refresh_pair_lookup(store, pairs)
    outputs.append(("refresh_pair_lookup", lookup))
    pair_count = pair_obs.get.get("pair_count")
    spark.sparkContext.setJobDescription(f"delivery summary for {pair_count} warehouse/shipping pairs")
    outputs.append(("refresh_delivery_summary", refresh_delivery_summary(store, clean, lookup)))
    counts = [df.agg(F.count(F.lit(1)).alias("row_cnt")).select(F.lit(n).alias("table_name"), "row_cnt")
              for n, df in outputs]
    return reduce(DataFrame.unionAll, counts)


# --------------------------------------------------------------------------- expected-result SQL
# DuckDB statements over the raw export stating what each report returns.

CLEAN_FLAT_ORDERS_SQL = """
SELECT COALESCE(Campaign_Name, 'UNKNOWN') AS campaign_name, City AS city,
  COALESCE(Coupon_Code, 'NO_COUPON') AS coupon_code, Currency AS currency, Customer_Id AS customer_id,
  Customer_Segment AS customer_segment,
  CAST(TRY_CAST(Delivered_Timestamp AS TIMESTAMPTZ) AS TIMESTAMP) AS delivered_timestamp,
  Delivery_Days AS delivery_days, Device_Type AS device_type, Discount_Amount AS discount_amount,
  Discount_Rate AS discount_rate, Gross_Amount AS gross_amount, Is_Late_Delivery AS is_late_delivery,
  CASE WHEN Net_Amount < 0 THEN 0.0 ELSE Net_Amount END AS net_amount, Order_Id AS order_id,
  Order_Status AS order_status, CAST(TRY_CAST(Order_Timestamp AS TIMESTAMPTZ) AS TIMESTAMP) AS order_timestamp,
  Payment_Method AS payment_method, Product_Category AS product_category, Product_Id AS product_id,
  Product_Name AS product_name, Quantity AS quantity, Review_Score AS review_score, Sales_Channel AS sales_channel,
  Shipping_Fee AS shipping_fee, Shipping_Type AS shipping_type, State AS state, Unit_Price AS unit_price,
  Warehouse_Code AS warehouse_code,
  CASE WHEN Is_Late_Delivery THEN 'late' ELSE 'on_time' END AS delivery_status
FROM flat_orders
"""

# The cleaned export once the text rows of `segment_orders` are inserted with the export's types.
WITH_SEGMENT_ORDERS_SQL = """
WITH all_orders AS (
  SELECT * FROM flat_orders
  UNION ALL BY NAME
  SELECT * REPLACE (CAST(delivery_days AS INTEGER) AS delivery_days, CAST(discount_amount AS DOUBLE) AS discount_amount,
    CAST(discount_rate AS DOUBLE) AS discount_rate, CAST(gross_amount AS DOUBLE) AS gross_amount,
    CAST(is_late_delivery AS BOOLEAN) AS is_late_delivery, CAST(net_amount AS DOUBLE) AS net_amount, CAST(quantity AS INTEGER) AS quantity,
    CAST(review_score AS INTEGER) AS review_score, CAST(shipping_fee AS DOUBLE) AS shipping_fee, CAST(unit_price AS DOUBLE) AS unit_price)
  FROM segment_orders
)
"""
INSERT_SEGMENT_ROWS_SQL = WITH_SEGMENT_ORDERS_SQL + CLEAN_FLAT_ORDERS_SQL.replace("FROM flat_orders", "FROM all_orders")

# Without the run-time column `quality_check_timestamp`.
FLAT_ORDERS_QUALITY_COUNTS_SQL = """
SELECT COUNT(*) AS total_row_count,
  COUNT(*) FILTER (WHERE Order_Id IS NULL) AS null_order_id_count,
  COUNT(*) FILTER (WHERE Net_Amount < 0) AS negative_net_amount_count,
  COUNT(*) FILTER (WHERE State IS NULL OR trim(State) = '') AS null_state_count,
  COUNT(*) FILTER (WHERE Order_Status IS NULL OR Order_Status NOT IN ('completed', 'shipped', 'cancelled', 'returned'))
    AS invalid_order_status_count
FROM flat_orders
"""

_SALES = """COUNT(*) AS total_orders,
  CAST(ROUND(SUM(CAST(net_amount AS DECIMAL(24,8))), 2) AS DOUBLE) AS total_sales_amount,
  CAST(ROUND(CAST(AVG(delivery_days) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_delivery_days"""

STATE_CATEGORY_SALES_SQL = f"""
SELECT state, product_category, {_SALES},
  CAST(ROUND(CAST(100.0 * COUNT(*) FILTER (WHERE is_late_delivery) / COUNT(*) AS DECIMAL(38,9)), 2) AS DOUBLE)
    AS late_delivery_rate_pct
FROM ({CLEAN_FLAT_ORDERS_SQL}) c GROUP BY state, product_category
"""

STATE_SEGMENT_SALES_SQL = f"""
SELECT state, customer_segment, {_SALES} FROM ({CLEAN_FLAT_ORDERS_SQL}) c GROUP BY state, customer_segment
"""

CUSTOMER_SEGMENTS_SQL = f"""
SELECT DISTINCT customer_segment FROM ({CLEAN_FLAT_ORDERS_SQL}) c WHERE customer_segment IS NOT NULL ORDER BY 1
"""

SEGMENT_SALES_FANOUT_SQL = f"""
SELECT customer_segment, state, {_SALES} FROM ({CLEAN_FLAT_ORDERS_SQL}) c
WHERE customer_segment IS NOT NULL GROUP BY customer_segment, state
"""

ORDER_STATUS_FREQUENCY_SQL = f"""
SELECT order_status, COUNT(*) AS status_count FROM ({CLEAN_FLAT_ORDERS_SQL}) c WHERE order_status IS NOT NULL
GROUP BY order_status ORDER BY status_count DESC, order_status
"""

TOP_STATUS_SALES_SQL = f"""
SELECT state, order_status, {_SALES} FROM ({CLEAN_FLAT_ORDERS_SQL}) c
WHERE order_status = (SELECT order_status FROM ({ORDER_STATUS_FREQUENCY_SQL}) f LIMIT 1)
GROUP BY state, order_status
"""

WAREHOUSE_SHIPPING_PAIRS_SQL = f"""
SELECT DISTINCT warehouse_code, shipping_type FROM ({CLEAN_FLAT_ORDERS_SQL}) c
WHERE warehouse_code IS NOT NULL AND shipping_type IS NOT NULL ORDER BY 1, 2
"""

DELIVERY_SUMMARY_SQL = f"""
SELECT warehouse_code, shipping_type, {_SALES},
  COUNT(*) FILTER (WHERE delivery_status = 'late') AS late_orders,
  COUNT(*) FILTER (WHERE delivery_status <> 'late') AS on_time_orders,
  CAST(ROUND(CAST(100.0 * COUNT(*) FILTER (WHERE delivery_status = 'late') / COUNT(*) AS DECIMAL(38,9)), 2)
    AS DOUBLE) AS late_order_percentage
FROM ({CLEAN_FLAT_ORDERS_SQL}) c
WHERE warehouse_code IS NOT NULL AND shipping_type IS NOT NULL GROUP BY warehouse_code, shipping_type
"""

# The report job's result: each stored output's row count, from the expected-result SQL of its step.
FLAT_ORDERS_REPORT_JOB_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_cnt FROM ({sql}) q" for name, sql in [
        ("clean_flat_orders", CLEAN_FLAT_ORDERS_SQL), ("flat_orders_quality_snapshot", FLAT_ORDERS_QUALITY_COUNTS_SQL),
        ("state_category_sales", STATE_CATEGORY_SALES_SQL), ("state_segment_sales", STATE_SEGMENT_SALES_SQL),
        ("customer_segments", CUSTOMER_SEGMENTS_SQL), ("segment_sales_fanout", SEGMENT_SALES_FANOUT_SQL),
        ("order_status_frequency", ORDER_STATUS_FREQUENCY_SQL), ("top_status_sales", TOP_STATUS_SALES_SQL),
        ("refresh_pair_lookup", WAREHOUSE_SHIPPING_PAIRS_SQL), ("refresh_delivery_summary", DELIVERY_SUMMARY_SQL)])
