"""Streaming staging of the append-only order-lines table, and its enrichment and summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.streaming.files import drain


def stage_order_items(spark: SparkSession, source: str, staged: str, checkpoint: str) -> DataFrame:
    """Stream the appends of the order-lines table at `source` into `staged` with `total_amount`.

    The source must only ever be appended to; a restart takes only appends since the last run.
    """
    schema = spark.read.parquet(source).schema
    stream = spark.readStream.schema(schema).parquet(source)
    drain(stream.withColumn("total_amount", F.col("price") + F.col("freight_value")), checkpoint, path=staged)
    return spark.read.parquet(staged)


def price_segment(total: Column) -> Column:
    """< 50 low, < 150 medium, otherwise (NULL too) high."""
    return F.when(total < 50, "low").when(total < 150, "medium").otherwise("high")


def enrich_items(staged: DataFrame) -> DataFrame:
    """Staged lines with a price segment and a freight flag (false when freight is NULL)."""
    return staged.withColumns({
        "price_segment": price_segment(F.col("total_amount")),
        "has_freight": F.coalesce(F.col("freight_value") > 0, F.lit(False)),
    })


def item_segment_summary(enriched: DataFrame) -> DataFrame:
    """Per price segment: line count, revenue and mean line value, unrounded."""
    return enriched.groupBy("price_segment").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("total_amount").alias("avg_order_value"),
    )


# DuckDB statements over the raw order lines stating what the staged, enriched and summarised
# streams hold once every append has been taken.
ITEM_STREAM_STAGING_SQL = "SELECT *, price + freight_value AS total_amount FROM order_items"

ITEM_ENRICHMENT_SQL = f"""
SELECT *, CASE WHEN total_amount < 50 THEN 'low' WHEN total_amount < 150 THEN 'medium' ELSE 'high' END
    AS price_segment,
  COALESCE(freight_value > 0, false) AS has_freight
FROM ({ITEM_STREAM_STAGING_SQL}) s
"""

ITEM_SEGMENT_SUMMARY_SQL = f"""
SELECT price_segment, COUNT(*) AS total_orders, SUM(total_amount) AS total_revenue, AVG(total_amount) AS avg_order_value
FROM ({ITEM_ENRICHMENT_SQL}) e GROUP BY price_segment
"""
