"""Questions about customers, sellers and prices that need more than one grouped aggregate.

Who comes back, which sellers serve best, how weeks differ, what was paid against the list price, where deliveries
lose time, and what is bought together. The inputs are silver tables and the gold order table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.numeric import exact, exact_avg, round_half_up, share
from marketlake.operators.relational import as_of_join, dense_rank_of
from marketlake.plans import analytics
from marketlake.plans.analytics import SELLER_PERFORMANCE_SQL, build_sales_trend, build_seller_performance
from marketlake.plans.gold import ORDER_PERFORMANCE_SQL
from marketlake.plans.marketplace import Marketplace, with_stored_orders, with_stored_tables
from marketlake.plans.silver import (
    CATEGORY_LOOKUP_SQL,
    SILVER_CUSTOMERS_SQL,
    SILVER_ORDER_ITEMS_SQL,
    SILVER_ORDERS_SQL,
    SILVER_PAYMENTS_SQL,
    SILVER_PRODUCT_MEASURES_SQL,
    SILVER_REVIEWS_SQL,
    SILVER_SELLERS_SQL,
    STAGED_REVIEWS_SQL,
    distinct_orders,
)
from marketlake.sources.store import input_store


def _mean(col: str | Column) -> Column:
    return round_half_up(exact_avg(col), 2)


# --------------------------------------------------------------------------- prices

def build_sold_at_list_price(items: DataFrame, orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Each order line beside the list price that was in force when its order was placed.

    In force is the product's latest price update up to the purchase, by the update's own time; of several at one
    time, the one with the highest id. The list columns are NULL where there is none, the product is NULL or the
    order is unknown. Prices aren't converted between currencies.
    """
    placed = distinct_orders(orders).select("order_id", "order_purchase_timestamp")
    lines = items.select("order_id", "order_item_id", "product_id", "price").join(placed, "order_id", "left")
    updates = prices.select("product_id", "update_id", "update_time_ts", F.col("price").alias("list_price"), "currency")
    priced = as_of_join(lines, updates, "product_id", "order_purchase_timestamp", "update_time_ts", ["update_id"], "listed")
    return priced.select("order_id", "order_item_id", "product_id", "price", F.col("listed.list_price").alias("list_price"),
                         F.col("listed.currency").alias("list_currency"), F.col("listed.update_time_ts").alias("list_since"))


# --------------------------------------------------------------------------- customers

def build_customer_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """By month of the first purchase and months since: how many of these persons bought again.

    A person counts once a month, whatever the number of orders, so month 0 has rate 1. An order counts for
    each person its customer id belongs to; orders without a known customer are left out.
    """
    persons = customers.select("customer_id", "customer_unique_id").distinct()
    active = (orders.select("customer_id", F.trunc("purchase_date", "month").alias("month")).distinct()
              .join(persons, "customer_id").select("customer_unique_id", "month").distinct())
    first = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    by_month = active.join(first, "customer_unique_id").groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return by_month.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        share(F.col("active_customers"), F.col("cohort_size")).alias("retention_rate"))


# --------------------------------------------------------------------------- sellers

def build_best_service_sellers(performance: DataFrame, n: int = 20) -> DataFrame:
    """Sellers among the `n` best ranks by delivery days or by review score, with both ranks.

    Ranks are dense, so ties are all kept; a seller without a value has no rank in that list.
    """
    ranked = dense_rank_of(performance.select("seller_id", "avg_delivery_days", "avg_review"), "avg_delivery_days", "speed_rank")
    ranked = dense_rank_of(ranked, "avg_review", "review_rank", desc=True)
    return ranked.where((F.col("speed_rank") <= n) | (F.col("review_rank") <= n))


# --------------------------------------------------------------------------- weeks

def build_weekly_trends(perf: DataFrame, payments: DataFrame) -> DataFrame:
    """By week from Monday: orders, revenue with growth over the week before, and the payments of its orders.

    Growth is NULL where the calendar week before has no orders or no revenue. Payments of unknown orders are left out.
    """
    weeks = build_sales_trend(perf, "week")
    before = weeks.select(F.date_add("week_start", 7).alias("week_start"), F.col("revenue").alias("_before"))
    paid = (payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("payment_value").alias("_paid"))
            .join(perf.select("order_id", F.date_trunc("week", "purchase_date").cast("date").alias("week_start")), "order_id")
            .groupBy("week_start").agg(F.sum("_n").alias("payments"), round_half_up(F.sum("_paid"), 2).alias("paid_value")))
    now, last = exact("revenue"), exact("_before")
    growth = F.when(last != 0, F.try_divide(((now - last) * 100).cast("decimal(22,4)"), last.cast("decimal(20,4)")))
    return (weeks.drop("growth_pct").join(before, "week_start", "left").join(paid, "week_start", "left")
            .select("week_start", "orders", "revenue", round_half_up(growth, 2).alias("growth_pct"),
                    F.coalesce("payments", F.lit(0)).alias("payments"), "paid_value"))


# --------------------------------------------------------------------------- lanes

def build_delivery_lanes(orders: DataFrame, items: DataFrame, sellers: DataFrame, customers: DataFrame) -> DataFrame:
    """By seller state and customer state: shipments, days of handling and transit, and late ones, also by the seller's fault.

    A shipment is what one seller sends for one order. It is late by the seller if the carrier got it after
    the latest shipping limit of its lines.
    """
    known = distinct_orders(orders).select("order_id", "customer_id", "approved_date", "carrier_date", "delivered_date", "delay_days")
    shipments = items.groupBy("order_id", "seller_id").agg(F.max("shipping_limit_date").cast("date").alias("limit")).join(known, "order_id")
    from_state = sellers.select("seller_id", "seller_state")
    to_state = customers.select("customer_id", "customer_state").distinct()
    lanes = shipments.join(from_state, "seller_id", "left").join(to_state, "customer_id", "left")
    late = F.col("delay_days") > 0
    return lanes.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("shipments"),
        _mean(F.datediff("carrier_date", "approved_date")).alias("avg_handling_days"),
        _mean(F.datediff("delivered_date", "carrier_date")).alias("avg_transit_days"),
        F.count_if(late).alias("late_shipments"),
        F.count_if(late & (F.col("carrier_date") > F.col("limit"))).alias("late_by_seller"))


# --------------------------------------------------------------------------- baskets

def build_categories_bought_together(items: DataFrame, products: DataFrame, lookup: DataFrame) -> DataFrame:
    """Pairs of product categories found in one order, with how much more often than by chance (lift).

    Lines are first reduced to the set of categories of each order, whose size the number of categories bounds.
    """
    named = products.select("product_id", "product_category_name").join(
        lookup, F.col("product_category_name") == F.col("category_pt"), "left").select(
        "product_id", F.coalesce("category_en", "product_category_name").alias("category"))
    baskets = (items.join(named, "product_id").groupBy("order_id")
               .agg(F.array_sort(F.collect_set("category")).alias("all_categories")).select("all_categories"))
    # Equal baskets are counted once, so that pairs are made for each kind of basket and not for each order.
    kinds = baskets.groupBy("all_categories").agg(F.count(F.lit(1)).alias("orders"))
    single = kinds.select(F.explode("all_categories").alias("category"), "orders").groupBy("category").agg(F.sum("orders").alias("n"))
    first = kinds.select("orders", "all_categories", F.posexplode("all_categories").alias("at", "category_a"))
    pairs = (first.select("orders", "category_a", F.explode(F.expr("slice(all_categories, at + 2, size(all_categories))")).alias("category_b"))
             .groupBy("category_a", "category_b").agg(F.sum("orders").alias("orders_together")))
    # In whole numbers, rounded half-up to 4 places: orders_together * all orders / (orders_a * orders_b).
    total = kinds.agg(F.sum("orders").cast("decimal(14,0)")).scalar()
    top, below = F.col("orders_together").cast("decimal(14,0)") * total, F.col("orders_a").cast("decimal(14,0)") * F.col("orders_b").cast("decimal(14,0)")
    lift = F.floor(F.try_divide(top * 20000 + below, below * 2)).cast("double") / 10000
    return (pairs.join(single.select(F.col("category").alias("category_a"), F.col("n").alias("orders_a")), "category_a")
            .join(single.select(F.col("category").alias("category_b"), F.col("n").alias("orders_b")), "category_b")
            .select("category_a", "category_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")))


# --------------------------------------------------------------------------- reviews

def build_review_terms(staged: DataFrame, reviews: DataFrame) -> DataFrame:
    """By word of the review comments: reviews that hold it, their mean score, and the share of bad ones (1 or 2).

    Words are runs of letters and their marks, in lower case. The score is that of the clean review; the text is the title and
    message of all staged rows with its id.
    """
    scores = reviews.select("review_id", "review_score")
    found = F.regexp_extract_all(F.concat_ws(" ", "review_comment_title", "review_comment_message"), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))
    words = (staged.select("review_id", F.explode(F.array_distinct(F.transform(found, F.lower))).alias("word")).distinct()
             .join(scores, "review_id"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), _mean("review_score").alias("avg_score"),
                                     share(F.count_if(F.col("review_score") <= 2), F.count(F.lit(1))).alias("negative_share"))


# --------------------------------------------------------------------------- runners

def run_review_terms(spark: SparkSession, folder: str) -> DataFrame:
    """What customers write about: each word of the review comments with its reviews and their scores."""
    m = Marketplace(spark, folder)
    return build_review_terms(m.staged_reviews, m.silver_reviews)


#: Tables of the gold analytics build and the reports they hold.
GOLD_ANALYTICS = {
    "customer_lifetime_value": lambda m: analytics.build_customer_lifetime_value(m.placed_orders, m.silver_customers),
    "seller_performance": lambda m: build_seller_performance(m.silver_order_items, m.order_performance),
    "category_performance": lambda m: analytics.build_category_performance(
        m.silver_order_items, m.silver_products, m.category_lookup, m.order_performance),
    "regional_logistics": lambda m: analytics.build_regional_logistics(
        m.placed_orders, m.placed_orders, m.silver_order_items, m.silver_sellers, m.silver_geolocation),
    "payment_behavior": lambda m: analytics.build_payment_behavior(m.silver_payments, m.placed_orders),
    "sales_trend": lambda m: build_sales_trend(m.order_performance),
    "business_kpis": lambda m: analytics.build_business_kpis(m.placed_orders, m.silver_order_items),
}


def run_gold_analytics_build(spark: SparkSession, folder: str) -> DataFrame:
    """The whole gold job: customer, seller, category, region, payment, trend and KPI tables, each stored; their row counts.

    All read the same stored order lines and orders, which are cleaned and linked to their customers once. A rerun
    replaces every table.
    """
    store = input_store(spark, "gold_analytics", folder)
    m = with_stored_tables(spark, folder, "silver_order_items", "order_performance", "placed_orders")
    counts = [store.replace(build(m), name).agg(F.count(F.lit(1)).alias("row_cnt")).select(F.lit(name).alias("table_name"), "row_cnt")
              for name, build in GOLD_ANALYTICS.items()]
    return reduce(DataFrame.unionAll, counts)


def run_customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohorts by first purchase, and the share buying again in each later month."""
    m = Marketplace(spark, folder)
    return build_customer_retention(m.silver_orders, m.silver_customers)


def run_best_service_sellers(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The best sellers by delivery speed and by review score, ties kept."""
    m = with_stored_orders(spark, folder)
    return build_best_service_sellers(build_seller_performance(m.silver_order_items, m.order_performance), n)


def run_weekly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue with growth and payments per calendar week."""
    m = with_stored_orders(spark, folder)
    return build_weekly_trends(m.order_performance, m.silver_payments)


def run_delivery_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery times and causes of delay from each seller state to each customer state."""
    m = Marketplace(spark, folder)
    return build_delivery_lanes(m.silver_orders, m.silver_order_items, m.silver_sellers, m.silver_customers)


def run_categories_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of categories bought in one order, with the strength of the link."""
    m = Marketplace(spark, folder)
    return build_categories_bought_together(m.silver_order_items, m.silver_products, m.category_lookup)


# --------------------------------------------------------------------------- the same results in DuckDB SQL

_R2 = "CAST(ROUND(CAST({} AS DECIMAL(38,9)), 2) AS DOUBLE)"

# `price_updates` is the table of ingested price updates.
SOLD_AT_LIST_PRICE_SQL = f"""
WITH lines AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.price, o.order_purchase_timestamp AS at
  FROM ({SILVER_ORDER_ITEMS_SQL}) i
  LEFT JOIN (SELECT DISTINCT order_id, order_purchase_timestamp FROM ({SILVER_ORDERS_SQL}) s) o ON i.order_id = o.order_id
)
SELECT l.order_id, l.order_item_id, l.product_id, l.price, u.price AS list_price, u.currency AS list_currency, u.update_time_ts AS list_since
FROM lines l LEFT JOIN price_updates u ON u.product_id = l.product_id AND u.update_time_ts <= l.at
QUALIFY row_number() OVER (PARTITION BY l.order_id, l.order_item_id ORDER BY u.update_time_ts DESC NULLS LAST, u.update_id DESC) = 1
"""

CUSTOMER_RETENTION_SQL = f"""
WITH a AS (
  SELECT DISTINCT c.customer_unique_id AS person, date_trunc('month', o.purchase_date) AS m
  FROM ({SILVER_ORDERS_SQL}) o JOIN ({SILVER_CUSTOMERS_SQL}) c ON o.customer_id = c.customer_id
),
f AS (SELECT person, MIN(m) AS cohort FROM a GROUP BY person),
n AS (SELECT cohort, COUNT(*) AS size FROM f GROUP BY cohort)
SELECT CAST(f.cohort AS DATE) AS cohort_month, CAST(date_diff('month', f.cohort, a.m) AS INTEGER) AS months_since,
  n.size AS cohort_size, COUNT(*) AS active_customers, CAST(ROUND(CAST(COUNT(*) / n.size AS DECIMAL(38,9)), 4) AS DOUBLE) AS retention_rate
FROM a JOIN f ON a.person = f.person JOIN n ON n.cohort = f.cohort GROUP BY f.cohort, a.m, n.size
"""

BEST_SERVICE_SELLERS_SQL = f"""
WITH r AS (
  SELECT seller_id, avg_delivery_days, avg_review,
    CASE WHEN avg_delivery_days IS NOT NULL THEN CAST(dense_rank() OVER (ORDER BY avg_delivery_days ASC NULLS LAST) AS INTEGER) END AS speed_rank,
    CASE WHEN avg_review IS NOT NULL THEN CAST(dense_rank() OVER (ORDER BY avg_review DESC NULLS LAST) AS INTEGER) END AS review_rank
  FROM ({SELLER_PERFORMANCE_SQL}) p
)
SELECT * FROM r WHERE speed_rank <= 20 OR review_rank <= 20
"""

WEEKLY_TRENDS_SQL = f"""
WITH perf AS (SELECT *, CAST(date_trunc('week', purchase_date) AS DATE) AS week_start FROM ({ORDER_PERFORMANCE_SQL}) p),
w AS (
  SELECT week_start, COUNT(*) AS orders, CAST(ROUND(SUM(CAST(order_value AS DECIMAL(24,8))), 2) AS DECIMAL(20,2)) AS revenue
  FROM perf GROUP BY week_start
),
paid AS (
  SELECT week_start, COUNT(*) AS payments, CAST(SUM(payment_value) AS DOUBLE) AS paid_value
  FROM ({SILVER_PAYMENTS_SQL}) x JOIN perf ON x.order_id = perf.order_id GROUP BY week_start
)
SELECT w.week_start, w.orders, CAST(w.revenue AS DOUBLE) AS revenue,
  CASE WHEN b.revenue <> 0 THEN {_R2.format("100 * (w.revenue - b.revenue) / b.revenue")} END AS growth_pct,
  COALESCE(paid.payments, 0) AS payments, paid.paid_value
FROM w LEFT JOIN w b ON b.week_start = w.week_start - 7 LEFT JOIN paid ON paid.week_start = w.week_start
"""

DELIVERY_LANES_SQL = f"""
WITH shipments AS (
  SELECT i.order_id, i.seller_id, CAST(MAX(i.shipping_limit_date) AS DATE) AS limit_day FROM ({SILVER_ORDER_ITEMS_SQL}) i GROUP BY 1, 2
)
SELECT s.seller_state, c.customer_state, COUNT(*) AS shipments,
  {_R2.format("AVG(date_diff('day', o.approved_date, o.carrier_date))")} AS avg_handling_days,
  {_R2.format("AVG(date_diff('day', o.carrier_date, o.delivered_date))")} AS avg_transit_days,
  COUNT(*) FILTER (WHERE o.delay_days > 0) AS late_shipments,
  COUNT(*) FILTER (WHERE o.delay_days > 0 AND o.carrier_date > x.limit_day) AS late_by_seller
FROM shipments x JOIN (SELECT DISTINCT * FROM ({SILVER_ORDERS_SQL}) q) o ON x.order_id = o.order_id
LEFT JOIN ({SILVER_SELLERS_SQL}) s ON s.seller_id = x.seller_id
LEFT JOIN (SELECT DISTINCT customer_id, customer_state FROM ({SILVER_CUSTOMERS_SQL}) k) c ON c.customer_id = o.customer_id
GROUP BY 1, 2
"""

CATEGORIES_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (
  SELECT DISTINCT i.order_id, COALESCE(l.category_en, p.product_category_name) AS c
  FROM ({SILVER_ORDER_ITEMS_SQL}) i JOIN ({SILVER_PRODUCT_MEASURES_SQL}) p ON i.product_id = p.product_id
  LEFT JOIN ({CATEGORY_LOOKUP_SQL}) l ON l.category_pt = p.product_category_name
),
n AS (SELECT c, COUNT(*) AS n FROM b GROUP BY c)
SELECT x.c AS category_a, y.c AS category_b, COUNT(*) AS orders_together, na.n AS orders_a, nb.n AS orders_b,
  CAST(ROUND(CAST(COUNT(*) * (SELECT COUNT(DISTINCT order_id) FROM b) / (na.n * nb.n) AS DECIMAL(38,9)), 4) AS DOUBLE) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.c < y.c JOIN n na ON na.c = x.c JOIN n nb ON nb.c = y.c
GROUP BY x.c, y.c, na.n, nb.n
"""

REVIEW_TERMS_SQL = f"""
WITH w AS (
  SELECT DISTINCT s.review_id, r.review_score,
    lower(unnest(regexp_extract_all(concat_ws(' ', s.review_comment_title, s.review_comment_message), '[\\p{{L}}\\p{{M}}]+'))) AS word
  FROM ({STAGED_REVIEWS_SQL}) s JOIN ({SILVER_REVIEWS_SQL}) r ON r.review_id = s.review_id
)
SELECT word, COUNT(*) AS reviews, {_R2.format("AVG(review_score)")} AS avg_score,
  CAST(ROUND(CAST(COUNT(*) FILTER (WHERE review_score <= 2) / COUNT(*) AS DECIMAL(38,9)), 4) AS DOUBLE) AS negative_share
FROM w GROUP BY word
"""

GOLD_ANALYTICS_BUILD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_cnt FROM ({sql}) q" for name, sql in [
        ("customer_lifetime_value", analytics.CUSTOMER_LIFETIME_VALUE_SQL), ("seller_performance", SELLER_PERFORMANCE_SQL),
        ("category_performance", analytics.CATEGORY_PERFORMANCE_SQL), ("regional_logistics", analytics.REGIONAL_LOGISTICS_SQL),
        ("payment_behavior", analytics.PAYMENT_BEHAVIOR_SQL), ("sales_trend", analytics.SALES_TREND_SQL), ("business_kpis", analytics.BUSINESS_KPIS_SQL)])
