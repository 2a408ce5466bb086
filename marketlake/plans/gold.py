"""Gold layer: order performance and customer, seller and product summaries.

The flagship `order_performance` aggregates each child table to one row per order before
joining, so no parent row multiplies and every join input is already hash-partitioned on
`order_id` by its own aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numeric import exact, exact_avg, round_half_up
from marketlake.functions.text import display_label
from marketlake.operators.relational import (
    Order,
    bucketize,
    dedupe_by_key,
    group_mode,
    join_child_summaries,
    lookup_with_fallback,
    optional_filters,
    running_share,
    top_k,
)
from marketlake.plans.silver import (
    CATEGORY_LOOKUP_SQL,
    SILVER_CUSTOMERS_SQL,
    SILVER_ORDER_ITEMS_SQL,
    SILVER_ORDERS_SQL,
    SILVER_PAYMENTS_SQL,
    SILVER_PRODUCT_MEASURES_SQL,
    SILVER_REVIEWS_SQL,
    SILVER_SELLERS_SQL,
    distinct_orders,
)


def build_order_performance(silver_orders: DataFrame, silver_items: DataFrame, silver_payments: DataFrame,
                            silver_reviews: DataFrame) -> DataFrame:
    """One row per order: timing, value, line count, first payment type, payments and mean score."""
    orders = distinct_orders(silver_orders).select(
        "order_id", "purchase_date", "order_status_group", "delivery_days", "delay_days")
    lines = silver_items.groupBy("order_id").agg(
        round_half_up(F.sum(exact("price") + exact("freight_value")), 2).alias("order_value"),
        F.count(F.lit(1)).alias("item_count"),
    )
    pays = silver_payments.groupBy("order_id").agg(
        F.min(F.struct("payment_sequential", "payment_type"))["payment_type"].alias("payment_type"),
        round_half_up(F.sum("payment_value"), 2).alias("total_payment"),
        round_half_up(exact_avg(F.when(F.col("payment_installments") != 0, F.col("payment_installments"))), 2)
        .alias("avg_installments"),
    )
    reviews = silver_reviews.groupBy("order_id").agg(
        round_half_up(exact_avg("review_score"), 2).alias("avg_review_score"))
    return join_child_summaries(orders, "order_id", [lines, pays, reviews]).select(
        "order_id", "purchase_date", "order_status_group", "delivery_days", "delay_days", "order_value",
        "item_count", "payment_type", "total_payment", "avg_installments", "avg_review_score")


def customer_locations(customers: DataFrame) -> DataFrame:
    """One location per customer id (first by state, then zip) for joining orders to places."""
    return dedupe_by_key(customers, ["customer_id"], ["customer_state", "customer_zip_code_prefix", "customer_city"]
                         ).select("customer_id", "customer_state", "customer_zip_code_prefix")


def order_places(silver_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per order: its customer's id, state and zip prefix."""
    return distinct_orders(silver_orders).select("order_id", "customer_id").join(customer_locations(customers), "customer_id", "left")


def build_placed_orders(perf: DataFrame, silver_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The rows of `order_performance` with each order's customer and place."""
    return perf.join(order_places(silver_orders, customers), "order_id", "left")


def delivery_speed(days) -> object:
    """<= 3 '0-3 day', 4-7 '4-7 day', 8-14 '8-14 day', otherwise (NULL too) '15+ day'."""
    return bucketize(days, [(days <= 3, "0-3 day"), (days <= 7, "4-7 day"), (days <= 14, "8-14 day")], "15+ day")


def build_delivery_speed_satisfaction(perf: DataFrame) -> DataFrame:
    """Reviewed orders per delivery-speed band: count, mean value and mean review."""
    return (
        perf.where(F.col("avg_review_score").isNotNull())
        .withColumn("delivery_speed", delivery_speed(F.col("delivery_days")))
        .groupBy("delivery_speed")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            round_half_up(exact_avg("order_value"), 2).alias("avg_value"),
            round_half_up(exact_avg("avg_review_score"), 2).alias("avg_review"),
        )
    )


def build_avg_order_value(perf: DataFrame) -> DataFrame:
    """One row: the mean non-NULL order value, rounded half-up to cents."""
    return perf.agg(round_half_up(exact_avg("order_value"), 2).alias("avg_order_value"))


# SQL bodies of the stored functions over a table of `order_performance` rows.
AVG_ORDER_VALUE_FUNCTION = """
CREATE OR REPLACE {kind} FUNCTION avg_order_value()
RETURNS DOUBLE
RETURN (SELECT CAST(ROUND(AVG(CAST(order_value AS DECIMAL(24,8))), 2) AS DOUBLE) FROM {table})
"""

ORDER_PERFORMANCE_SUMMARY_FUNCTION = """
CREATE OR REPLACE {kind} FUNCTION order_performance_summary(
    payment_filter STRING DEFAULT NULL, min_order_value DOUBLE DEFAULT NULL, max_delivery_days INT DEFAULT NULL)
RETURNS TABLE (payment_type STRING, order_count BIGINT, avg_order_value DOUBLE, avg_review DOUBLE,
               avg_delivery_days DOUBLE)
RETURN
  SELECT payment_type,
         COUNT(*) AS order_count,
         CAST(ROUND(AVG(CAST(order_value AS DECIMAL(24,8))), 2) AS DOUBLE) AS avg_order_value,
         CAST(ROUND(AVG(CAST(avg_review_score AS DECIMAL(24,8))), 2) AS DOUBLE) AS avg_review,
         CAST(ROUND(AVG(CAST(delivery_days AS DECIMAL(24,8))), 2) AS DOUBLE) AS avg_delivery_days
  FROM {table}
  WHERE (payment_filter IS NULL OR payment_type = payment_filter)
    AND (min_order_value IS NULL OR order_value >= min_order_value)
    AND (max_delivery_days IS NULL OR delivery_days <= max_delivery_days)
  GROUP BY payment_type
"""


def register_order_functions(spark: SparkSession, table: str = "order_performance", persistent: bool = True) -> None:
    """Store `avg_order_value()` and `order_performance_summary(...)` in the current schema.

    With `persistent`, `table` must be a catalog table and the functions outlive the session;
    otherwise they are session functions (which may also read a temporary view).
    """
    kind = "" if persistent else "TEMPORARY"
    spark.sql(AVG_ORDER_VALUE_FUNCTION.format(kind=kind, table=table))
    spark.sql(ORDER_PERFORMANCE_SUMMARY_FUNCTION.format(kind=kind, table=table))


def build_order_performance_by_payment(perf: DataFrame, payment_filter: str | None = None,
                                       min_order_value: float | None = None,
                                       max_delivery_days: int | None = None) -> DataFrame:
    """Filter orders by the given parameters (None = off), then summarise per payment type."""
    kept = optional_filters(perf, [
        (payment_filter, F.col("payment_type") == F.lit(payment_filter)),
        (min_order_value, F.col("order_value") >= F.lit(min_order_value)),
        (max_delivery_days, F.col("delivery_days") <= F.lit(max_delivery_days)),
    ])
    return kept.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("order_count"),
        round_half_up(exact_avg("order_value"), 2).alias("avg_order_value"),
        round_half_up(exact_avg("avg_review_score"), 2).alias("avg_review"),
        round_half_up(exact_avg("delivery_days"), 2).alias("avg_delivery_days"),
    )


# --------------------------------------------------------------------------- customers

def build_top_states_by_city_diversity(customers: DataFrame, k: int = 5) -> DataFrame:
    """The k states whose customers live in the most distinct cities (ties by state)."""
    per_state = (customers.where(F.col("customer_state").isNotNull())
                 .groupBy("customer_state").agg(F.count_distinct("customer_city").alias("distinct_cities")))
    return top_k(per_state, [Order("distinct_cities", desc=True), Order("customer_state")], k)


def build_customer_distribution_by_state(customers: DataFrame) -> DataFrame:
    """Per state: distinct cities, customers, customers per city and the top city (ties to smaller name)."""
    c = customers.where(F.col("customer_state").isNotNull())
    per_state = c.groupBy("customer_state").agg(
        F.count_distinct("customer_city").alias("distinct_cities"),
        F.count(F.lit(1)).alias("total_customers"),
    )
    top = group_mode(c.where(F.col("customer_city").isNotNull()), ["customer_state"], ["customer_city"],
                     count_col="top_city_customers").withColumnRenamed("customer_city", "top_city")
    out = per_state.join(top, "customer_state", "left")
    avg = F.when(F.col("distinct_cities") > 0, round_half_up(
        F.try_divide(F.col("total_customers").cast("decimal(20,0)"), F.col("distinct_cities").cast("decimal(20,0)")), 2))
    return out.select("customer_state", "distinct_cities", "total_customers", avg.alias("avg_customers_per_city"),
                      "top_city", "top_city_customers")


# --------------------------------------------------------------------------- sellers

def build_seller_city_pareto(sellers: DataFrame) -> DataFrame:
    """Sellers per (city, state): dense rank by count and the cumulative share of all sellers.

    The ranking windows run over the per-city aggregate, whose size is the number of cities.
    """
    from pyspark.sql import Window

    per_city = (sellers.select(display_label("seller_city").alias("city_display"),
                               F.col("seller_state").alias("state_code"))
                .groupBy("city_display", "state_code").agg(F.count(F.lit(1)).alias("seller_count")))
    rank_w = Window.orderBy(F.col("seller_count").desc(), F.col("city_display").asc_nulls_last())
    ranked = per_city.withColumn("rnk", F.dense_rank().over(rank_w))
    return running_share(ranked, "seller_count", [Order("seller_count", desc=True), Order("city_display"),
                                                  Order("state_code")], "cum_share", 3).select(
        "city_display", "state_code", "seller_count", "rnk", "cum_share")


# --------------------------------------------------------------------------- products

def build_product_category_summary(products: DataFrame) -> DataFrame:
    """Per category: mean weight, sides and volume (2 places) and mean density (3 places)."""
    return (
        products.where(F.col("product_category_name").isNotNull())
        .groupBy("product_category_name")
        .agg(
            round_half_up(exact_avg("product_weight_g"), 2).alias("avg_weight_g"),
            round_half_up(exact_avg("product_length_cm"), 2).alias("avg_length_cm"),
            round_half_up(exact_avg("product_height_cm"), 2).alias("avg_height_cm"),
            round_half_up(exact_avg("product_width_cm"), 2).alias("avg_width_cm"),
            round_half_up(exact_avg("product_volume_cm3"), 2).alias("avg_volume_cm3"),
            round_half_up(exact_avg("product_density_g_per_cm3"), 3).alias("avg_density"),
        )
    )


def build_translated_category_summary(summary: DataFrame, lookup: DataFrame) -> DataFrame:
    """The category summary with English names (falling back to the original) and a display label.

    The lookup has one row per category; adaptive execution broadcasts it once its size is measured.
    """
    s = summary.withColumn("category_pt", F.col("product_category_name"))
    out = lookup_with_fallback(s, lookup, "category_pt", "category_en", "category_en")
    return out.withColumn("category_en_display", display_label("category_en"))


# --------------------------------------------------------------------------- expected-result SQL
# DuckDB statements over the raw tables stating what each gold step returns (see silver.py).

ORDER_PERFORMANCE_SQL = f"""
WITH o AS (
  SELECT DISTINCT order_id, purchase_date, order_status_group, delivery_days, delay_days FROM ({SILVER_ORDERS_SQL}) s
),
li AS (
  SELECT order_id,
    CAST(ROUND(SUM(CAST(price AS DECIMAL(24,8)) + CAST(freight_value AS DECIMAL(24,8))), 2) AS DOUBLE) AS order_value,
    COUNT(*) AS item_count
  FROM ({SILVER_ORDER_ITEMS_SQL}) i GROUP BY order_id
),
pay AS (
  SELECT order_id, first(payment_type ORDER BY payment_sequential, payment_type) AS payment_type,
    CAST(ROUND(SUM(payment_value), 2) AS DOUBLE) AS total_payment,
    CAST(ROUND(CAST(AVG(CASE WHEN payment_installments <> 0 THEN payment_installments END) AS DECIMAL(38,9)), 2)
      AS DOUBLE) AS avg_installments
  FROM ({SILVER_PAYMENTS_SQL}) p GROUP BY order_id
),
rev AS (
  SELECT order_id, CAST(ROUND(CAST(AVG(review_score) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_review_score
  FROM ({SILVER_REVIEWS_SQL}) r GROUP BY order_id
)
SELECT o.order_id, o.purchase_date, o.order_status_group, o.delivery_days, o.delay_days, li.order_value,
  li.item_count, pay.payment_type, pay.total_payment, pay.avg_installments, rev.avg_review_score
FROM o LEFT JOIN li ON o.order_id = li.order_id LEFT JOIN pay ON o.order_id = pay.order_id
  LEFT JOIN rev ON o.order_id = rev.order_id
"""

DELIVERY_SPEED_SATISFACTION_SQL = f"""
SELECT CASE WHEN delivery_days <= 3 THEN '0-3 day' WHEN delivery_days <= 7 THEN '4-7 day'
            WHEN delivery_days <= 14 THEN '8-14 day' ELSE '15+ day' END AS delivery_speed,
  COUNT(*) AS orders,
  CAST(ROUND(CAST(AVG(CAST(order_value AS DECIMAL(24,8))) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_value,
  CAST(ROUND(CAST(AVG(CAST(avg_review_score AS DECIMAL(24,8))) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_review
FROM ({ORDER_PERFORMANCE_SQL}) p WHERE avg_review_score IS NOT NULL GROUP BY 1
"""

AVG_ORDER_VALUE_SQL = f"""
SELECT CAST(ROUND(CAST(AVG(CAST(order_value AS DECIMAL(24,8))) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_order_value
FROM ({ORDER_PERFORMANCE_SQL}) p
"""

ORDER_PERFORMANCE_BY_PAYMENT_SQL = f"""
SELECT payment_type, COUNT(*) AS order_count,
  CAST(ROUND(CAST(AVG(CAST(order_value AS DECIMAL(24,8))) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_order_value,
  CAST(ROUND(CAST(AVG(CAST(avg_review_score AS DECIMAL(24,8))) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_review,
  CAST(ROUND(CAST(AVG(delivery_days) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_delivery_days
FROM ({ORDER_PERFORMANCE_SQL}) p GROUP BY payment_type
"""

TOP_STATES_BY_CITY_DIVERSITY_SQL = f"""
SELECT customer_state, COUNT(DISTINCT customer_city) AS distinct_cities
FROM ({SILVER_CUSTOMERS_SQL}) c WHERE customer_state IS NOT NULL
GROUP BY customer_state ORDER BY distinct_cities DESC, customer_state LIMIT 5
"""

CUSTOMER_DISTRIBUTION_BY_STATE_SQL = f"""
WITH c AS (SELECT * FROM ({SILVER_CUSTOMERS_SQL}) s WHERE customer_state IS NOT NULL),
per_state AS (
  SELECT customer_state, COUNT(DISTINCT customer_city) AS distinct_cities, COUNT(*) AS total_customers
  FROM c GROUP BY customer_state
),
top AS (
  SELECT customer_state, customer_city AS top_city, cnt AS top_city_customers FROM (
    SELECT customer_state, customer_city, cnt,
      row_number() OVER (PARTITION BY customer_state ORDER BY cnt DESC, customer_city) AS rn
    FROM (SELECT customer_state, customer_city, COUNT(*) AS cnt FROM c WHERE customer_city IS NOT NULL
          GROUP BY 1, 2) g) r
  WHERE rn = 1
)
SELECT p.customer_state, p.distinct_cities, p.total_customers,
  CASE WHEN p.distinct_cities > 0 THEN
    CAST(ROUND(CAST(p.total_customers / p.distinct_cities AS DECIMAL(38,9)), 2) AS DOUBLE) END AS avg_customers_per_city,
  t.top_city, t.top_city_customers
FROM per_state p LEFT JOIN top t ON p.customer_state = t.customer_state
"""

SELLER_CITY_PARETO_SQL = f"""
WITH s AS (
  SELECT array_to_string(list_transform(string_split(lower(replace(seller_city, '_', ' ')), ' '),
           lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') AS city_display,
         seller_state AS state_code
  FROM ({SILVER_SELLERS_SQL}) x
),
g AS (SELECT city_display, state_code, COUNT(*) AS seller_count FROM s GROUP BY 1, 2)
SELECT city_display, state_code, seller_count,
  CAST(dense_rank() OVER (ORDER BY seller_count DESC, city_display ASC NULLS LAST) AS INTEGER) AS rnk,
  CAST(ROUND(CAST(SUM(seller_count) OVER (ORDER BY seller_count DESC, city_display ASC NULLS LAST,
    state_code ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / SUM(seller_count) OVER ()
    AS DECIMAL(38,9)), 3) AS DOUBLE) AS cum_share
FROM g
"""

PRODUCT_CATEGORY_SUMMARY_SQL = f"""
SELECT product_category_name,
  CAST(ROUND(CAST(AVG(CAST(product_weight_g AS DECIMAL(24,8))) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_weight_g,
  CAST(ROUND(CAST(AVG(CAST(product_length_cm AS DECIMAL(24,8))) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_length_cm,
  CAST(ROUND(CAST(AVG(CAST(product_height_cm AS DECIMAL(24,8))) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_height_cm,
  CAST(ROUND(CAST(AVG(CAST(product_width_cm AS DECIMAL(24,8))) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_width_cm,
  CAST(ROUND(CAST(AVG(product_volume_cm3) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_volume_cm3,
  CAST(ROUND(CAST(AVG(product_density_g_per_cm3) AS DECIMAL(38,9)), 3) AS DOUBLE) AS avg_density
FROM ({SILVER_PRODUCT_MEASURES_SQL}) p WHERE product_category_name IS NOT NULL GROUP BY product_category_name
"""

TRANSLATED_CATEGORY_SUMMARY_SQL = f"""
SELECT s.*, s.product_category_name AS category_pt, COALESCE(l.category_en, s.product_category_name) AS category_en,
  array_to_string(list_transform(string_split(lower(replace(COALESCE(l.category_en, s.product_category_name), '_', ' ')),
    ' '), lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') AS category_en_display
FROM ({PRODUCT_CATEGORY_SUMMARY_SQL}) s LEFT JOIN ({CATEGORY_LOOKUP_SQL}) l ON s.product_category_name = l.category_pt
"""
