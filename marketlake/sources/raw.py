"""Raw (bronze) inputs: one Parquet file per table in a folder.

Timestamps arrive as zone-less microsecond values; they are read as Spark `timestamp` in the
session zone so every job compares and formats them the same way.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

# The nine marketplace tables of the batch pipeline.
MARKETPLACE_TABLES = (
    "order_headers",
    "customers",
    "sellers",
    "products",
    "category_translation",
    "order_items",
    "order_payments",
    "order_reviews",
    "geolocation",
)

# Every raw input: the marketplace tables, the wide order export and the landed feed lines.
RAW_TABLES = MARKETPLACE_TABLES + ("flat_orders", "landing_lines")


def with_session_timestamps(df: DataFrame) -> DataFrame:
    """Zone-less timestamp columns become session-zone timestamps (same wall-clock values)."""
    casts = {f.name: F.col(f.name).cast("timestamp") for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)}
    return df.withColumns(casts) if casts else df


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table from `<folder>/<name>.parquet`."""
    return with_session_timestamps(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))


def input_state(spark: SparkSession, folder: str, names) -> str:
    """A short text that changes when files of these tables are added, removed or rewritten."""
    seen = []
    for name in names:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        whole = fs.getContentSummary(path)
        seen.append((name, whole.getLength(), whole.getFileCount(), fs.getFileStatus(path).getModificationTime()))
    return hashlib.sha1(repr(seen).encode()).hexdigest()[:12]


def read_raw_tables(spark: SparkSession, folder: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    """Several raw tables by name (lazy: nothing is read until an action)."""
    return {n: read_raw(spark, folder, n) for n in names}


# Column names and types of the raw inputs (Spark type names), as the exports deliver them.
RAW_COLUMNS = {
    "order_headers": [("order_id", "string"), ("customer_id", "string"), ("order_status", "string"),
                      ("order_purchase_timestamp", "timestamp"), ("order_approved_at", "timestamp"),
                      ("order_delivered_carrier_date", "timestamp"), ("order_delivered_customer_date", "timestamp"),
                      ("order_estimated_delivery_date", "timestamp")],
    "customers": [("customer_id", "string"), ("customer_unique_id", "string"), ("customer_zip_code_prefix", "int"),
                  ("customer_city", "string"), ("customer_state", "string")],
    "sellers": [("seller_id", "string"), ("seller_zip_code_prefix", "int"), ("seller_city", "string"),
                ("seller_state", "string")],
    "products": [("product_id", "string"), ("product_category_name", "string"), ("product_name_lenght", "int"),
                 ("product_description_lenght", "int"), ("product_photos_qty", "int"), ("product_weight_g", "int"),
                 ("product_length_cm", "int"), ("product_height_cm", "int"), ("product_width_cm", "int")],
    "category_translation": [("product_category_name", "string"), ("product_category_name_english", "string")],
    "order_items": [("order_id", "string"), ("order_item_id", "int"), ("product_id", "string"),
                    ("seller_id", "string"), ("shipping_limit_date", "timestamp"), ("price", "double"),
                    ("freight_value", "double")],
    "order_payments": [("order_id", "string"), ("payment_sequential", "int"), ("payment_type", "string"),
                       ("payment_installments", "int"), ("payment_value", "double")],
    "order_reviews": [("review_id", "string"), ("order_id", "string"), ("review_score", "string"),
                      ("review_comment_title", "string"), ("review_comment_message", "string"),
                      ("review_creation_date", "string"), ("review_answer_timestamp", "string")],
    "geolocation": [("geolocation_zip_code_prefix", "int"), ("geolocation_lat", "double"),
                    ("geolocation_lng", "double"), ("geolocation_city", "string"), ("geolocation_state", "string")],
    "flat_orders": [("Campaign_Name", "string"), ("City", "string"), ("Coupon_Code", "string"), ("Currency", "string"),
                    ("Customer_Id", "string"), ("Customer_Segment", "string"), ("Delivered_Timestamp", "string"),
                    ("Delivery_Days", "int"), ("Device_Type", "string"), ("Discount_Amount", "double"),
                    ("Discount_Rate", "double"), ("Gross_Amount", "double"), ("Is_Late_Delivery", "boolean"),
                    ("Net_Amount", "double"), ("Order_Id", "string"), ("Order_Status", "string"),
                    ("Order_Timestamp", "string"), ("Payment_Method", "string"), ("Product_Category", "string"),
                    ("Product_Id", "string"), ("Product_Name", "string"), ("Quantity", "int"), ("Review_Score", "int"),
                    ("Sales_Channel", "string"), ("Shipping_Fee", "double"), ("Shipping_Type", "string"),
                    ("State", "string"), ("Unit_Price", "double"), ("Warehouse_Code", "string")],
    "landing_lines": [("feed", "string"), ("file_name", "string"), ("landed_at", "timestamp"), ("line_no", "int"),
                      ("line", "string")],
}
