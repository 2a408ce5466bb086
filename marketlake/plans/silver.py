"""Silver layer: cleaned, typed and deduplicated marketplace tables.

Every function takes the raw (bronze) table and returns its cleaned form. One projection per
table: casts, parsing, flags and derived columns are computed in a single pass, and the only
shuffles are the keyed dedupes and the per-category means.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numeric import exact, guarded_ratio, round_half_up
from marketlake.functions.text import collapse_whitespace, fold_accents, normalize_text, plain_int
from marketlake.functions.time import parse_timestamp, short_day_name
from marketlake.operators.relational import Order, bucketize, dedupe_by_key, group_mode, impute_group_mean

# Review time texts are accepted in these layouts, tried in order.
REVIEW_TIME_PATTERNS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")


def _now(now: _dt.datetime | None) -> Column:
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


# --------------------------------------------------------------------------- orders

def part_of_day(hour: Column) -> Column:
    """6-11 morning, 12-17 afternoon, 18-22 evening, anything else (NULL too) night."""
    return bucketize(hour, [(hour.between(6, 11), "morning"), (hour.between(12, 17), "afternoon"),
                            (hour.between(18, 22), "evening")], "night")


def order_status_group(status: Column) -> Column:
    """Trimmed lower-case status: delivered/invoiced completed, canceled/unavailable canceled, else pending."""
    s = F.lower(F.trim(status))
    return bucketize(s, [(s.isin("delivered", "invoiced"), "completed"),
                         (s.isin("canceled", "unavailable"), "canceled")], "pending")


def build_silver_orders(orders: DataFrame) -> DataFrame:
    """One enriched row per raw order row (repeats kept): dates, hours, weekdays, day gaps and flags."""
    purchase = F.col("order_purchase_timestamp")
    approved = F.col("order_approved_at")
    carrier = F.col("order_delivered_carrier_date")
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    p_hour = F.hour(purchase)
    return orders.select(
        "order_id",
        "customer_id",
        purchase.alias("order_purchase_timestamp"),
        delivered.alias("order_delivered_customer_date"),
        F.to_date(purchase).alias("purchase_date"),
        F.to_date(approved).alias("approved_date"),
        F.to_date(carrier).alias("carrier_date"),
        F.to_date(delivered).alias("delivered_date"),
        F.to_date(estimated).alias("estimated_date"),
        p_hour.alias("purchase_hour"),
        F.hour(delivered).alias("delivered_hour"),
        short_day_name(purchase).alias("purchase_weekday_name"),
        short_day_name(delivered).alias("delivered_weekday_name"),
        F.datediff(F.to_date(delivered), F.to_date(purchase)).alias("delivery_days"),
        F.datediff(F.to_date(delivered), F.to_date(estimated)).alias("delay_days"),
        part_of_day(p_hour).alias("purchase_part_of_day"),
        F.coalesce(F.dayofweek(purchase).isin(1, 7), F.lit(False)).alias("is_weekend_purchase"),
        order_status_group(F.col("order_status")).alias("order_status_group"),
        ((approved < purchase) | (carrier < approved) | (delivered < carrier)).alias("is_invalid_timeflow"),
        delivered.isNull().alias("is_missing_customer_date"),
        carrier.isNull().alias("is_missing_carrier_date"),
        approved.isNull().alias("is_missing_approved"),
    )


def distinct_orders(silver_orders: DataFrame) -> DataFrame:
    """One row per order id (raw repeats of an order are identical copies)."""
    return silver_orders.dropDuplicates(["order_id"])


# --------------------------------------------------------------------------- order lines

def build_silver_order_items(items: DataFrame, first_year: int = 2017, last_year: int = 2019) -> DataFrame:
    """One row per (trimmed order id, line number), latest limit date then highest price wins.

    Bad prices, freight and ship dates are flagged, not dropped.
    """
    trimmed = items.withColumns({c: F.trim(F.col(c)) for c in ("order_id", "product_id", "seller_id")})
    one = dedupe_by_key(
        trimmed,
        ["order_id", "order_item_id"],
        [Order("shipping_limit_date", desc=True), Order("price", desc=True), Order("product_id"),
         Order("seller_id"), Order("freight_value")],
    )
    ship = F.col("shipping_limit_date")
    price, freight = F.col("price"), F.col("freight_value")
    return one.select(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value",
        (price <= 0).alias("is_price_nonpositive"),
        (freight < 0).alias("is_freight_negative"),
        (~F.year(ship).between(first_year, last_year)).alias("is_ship_date_outlier"),
        round_half_up(exact(price) + exact(freight), 2).alias("total_item_value"),
        round_half_up(guarded_ratio(freight, price), 3).alias("freight_ratio"),
        F.year(ship).alias("ship_year"),
        F.month(ship).alias("ship_month"),
        F.dayofmonth(ship).alias("ship_day"),
    )


# --------------------------------------------------------------------------- payments

def build_silver_payments(payments: DataFrame) -> DataFrame:
    """One row per raw payment: type normalised, money as decimal(18,2), value per installment."""
    value = F.round(exact("payment_value"), 2).cast("decimal(18,2)")
    inst = F.col("payment_installments")
    per = F.when(inst > 0, F.round(F.try_divide(value, inst.cast("decimal(10,0)")), 2)).cast("decimal(18,2)")
    return payments.select(
        "order_id",
        "payment_sequential",
        F.lower(F.trim("payment_type")).alias("payment_type"),
        inst.alias("payment_installments"),
        value.alias("payment_value"),
        per.alias("payment_per_installment"),
    )


# --------------------------------------------------------------------------- reviews

def build_staged_reviews(reviews: DataFrame) -> DataFrame:
    """Raw reviews typed safely: trimmed ids, integer score, parsed times with raw text kept."""
    def tidy(c: str) -> Column:
        return collapse_whitespace(F.trim(F.col(c)))

    return reviews.select(
        F.trim("review_id").alias("review_id"),
        F.trim("order_id").alias("order_id"),
        plain_int("review_score").alias("review_score"),
        tidy("review_comment_title").alias("review_comment_title"),
        tidy("review_comment_message").alias("review_comment_message"),
        parse_timestamp("review_creation_date", *REVIEW_TIME_PATTERNS).alias("review_creation_ts"),
        parse_timestamp("review_answer_timestamp", *REVIEW_TIME_PATTERNS).alias("review_answer_ts"),
        F.col("review_creation_date").alias("review_creation_date_str"),
        F.col("review_answer_timestamp").alias("review_answer_timestamp_str"),
    )


def valid_score(col: str = "review_score") -> Column:
    return F.col(col).between(1, 5)


def build_silver_reviews(staged: DataFrame, title_chars: int = 50) -> DataFrame:
    """Valid reviews, one per review id (latest answer, then latest creation), title backfilled."""
    kept = staged.where(F.col("review_id").isNotNull() & valid_score())
    one = dedupe_by_key(kept, ["review_id"], [Order("review_answer_ts", desc=True),
                                              Order("review_creation_ts", desc=True), Order("order_id")])
    title, msg = F.col("review_comment_title"), F.col("review_comment_message")
    return one.select(
        "review_id",
        "order_id",
        "review_score",
        F.coalesce(title, F.substring(msg, 1, title_chars)).alias("review_comment_title"),
        "review_creation_ts",
        "review_answer_ts",
        (title.isNull() & msg.isNull()).alias("is_missing_comment"),
        (title.isNotNull() & msg.isNull()).alias("has_title_only"),
        (title.isNull() & msg.isNotNull()).alias("has_message_only"),
    )


def quarantine_tests() -> dict[str, Column]:
    """The quarantine rules, by name, over staged review columns."""
    def bad_time(raw: str, parsed: str) -> Column:
        return (F.trim(F.col(raw)) != "") & F.col(parsed).isNull()

    return {
        "null_id": F.col("review_id").isNull(),
        "null_score": F.col("review_score").isNull(),
        "bad_creation": F.coalesce(bad_time("review_creation_date_str", "review_creation_ts"), F.lit(False)),
        "bad_answer": F.coalesce(bad_time("review_answer_timestamp_str", "review_answer_ts"), F.lit(False)),
    }


def build_review_quarantine(staged: DataFrame) -> DataFrame:
    """Staged rows with a missing id, a missing score, or a non-blank time text that did not parse."""
    t = quarantine_tests()
    return staged.where(t["null_id"] | t["null_score"] | t["bad_creation"] | t["bad_answer"])


# --------------------------------------------------------------------------- customers, sellers

def build_silver_customers(customers: DataFrame) -> DataFrame:
    """Non-NULL ids, exact duplicate rows removed before normalising city and state."""
    return (
        customers.where(F.col("customer_id").isNotNull())
        .distinct()
        .select(
            "customer_id",
            "customer_unique_id",
            "customer_zip_code_prefix",
            normalize_text("customer_city", "lower").alias("customer_city"),
            F.upper(F.trim("customer_state")).alias("customer_state"),
        )
    )


def build_silver_sellers(sellers: DataFrame) -> DataFrame:
    """One row per seller id: first by raw city, state, zip (NULLs last), then normalised."""
    one = dedupe_by_key(sellers.where(F.col("seller_id").isNotNull()), ["seller_id"],
                        ["seller_city", "seller_state", "seller_zip_code_prefix"])
    return one.select(
        "seller_id",
        "seller_zip_code_prefix",
        normalize_text("seller_city", "lower").alias("seller_city"),
        F.upper(F.trim("seller_state")).alias("seller_state"),
    )


# --------------------------------------------------------------------------- products

PRODUCT_MEASURES = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")


def build_silver_products(products: DataFrame, now: _dt.datetime | None = None, max_weight: int = 10000,
                          max_side: int = 200) -> DataFrame:
    """Plausible products with defaults, category-mean lengths, volume and density."""
    typed = products.select(
        "product_id",
        "product_category_name",
        *[F.col(c).cast("int").alias(c) for c in ("product_name_lenght", "product_description_lenght",
                                                   "product_photos_qty")],
        *[F.col(c).cast("float").alias(c) for c in PRODUCT_MEASURES],
    )
    w, l, h, d = (F.col(c) for c in PRODUCT_MEASURES)
    kept = typed.where((w > 0) & (w < max_weight) & (l > 0) & (l < max_side) & (h > 0) & (h < max_side)
                       & (d > 0) & (d < max_side))
    defaulted = kept.withColumns({
        "product_category_name": F.coalesce(F.col("product_category_name"), F.lit("unknown_category")),
        "product_photos_qty": F.coalesce(F.col("product_photos_qty"), F.lit(1)),
    })
    filled = impute_group_mean(defaulted, ["product_category_name"],
                               ["product_name_lenght", "product_description_lenght"], places=0, as_type="int")
    volume = (l * h * d).cast("decimal(18,2)")
    return filled.select(
        "product_id", "product_category_name", "product_name_lenght", "product_description_lenght",
        "product_photos_qty", *PRODUCT_MEASURES,
        volume.alias("product_volume_cm3"),
        F.round(F.try_divide(exact(w), volume), 4).cast("decimal(18,4)").alias("product_density_g_per_cm3"),
        _now(now).alias("last_update_ts"),
    )


# --------------------------------------------------------------------------- geolocation

def build_silver_geolocation(geo: DataFrame) -> DataFrame:
    """One row per zip prefix: mean coordinates (6 places) and the most frequent folded city/state."""
    pts = geo.where(F.col("geolocation_zip_code_prefix").isNotNull()).select(
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        fold_accents("geolocation_city").alias("geolocation_city"),
        F.upper(F.col("geolocation_state")).alias("geolocation_state"),
    )
    zip_col = "geolocation_zip_code_prefix"
    centres = pts.groupBy(zip_col).agg(
        *[round_half_up(F.avg(F.col(c).cast("decimal(30,14)")), 6).alias(c) for c in ("geolocation_lat", "geolocation_lng")]
    )
    mode = group_mode(pts, [zip_col], ["geolocation_city", "geolocation_state"]).drop("_mode_cnt")
    return centres.join(mode, zip_col, "inner").select(
        zip_col, "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state")


# --------------------------------------------------------------------------- category lookup

def build_category_lookup(translation: DataFrame) -> DataFrame:
    """The translation table with short names: category_pt, category_en."""
    return translation.select(F.col("product_category_name").alias("category_pt"),
                              F.col("product_category_name_english").alias("category_en"))


# --------------------------------------------------------------------------- expected-result SQL
# DuckDB statements over the raw tables that state what each cleaning step returns; the tests
# compare the DataFrame jobs with them. Exact decimal rounding is written out as casts.

SILVER_ORDERS_SQL = r"""
SELECT order_id, customer_id, order_purchase_timestamp, order_delivered_customer_date,
  CAST(order_purchase_timestamp AS DATE) AS purchase_date,
  CAST(order_approved_at AS DATE) AS approved_date,
  CAST(order_delivered_carrier_date AS DATE) AS carrier_date,
  CAST(order_delivered_customer_date AS DATE) AS delivered_date,
  CAST(order_estimated_delivery_date AS DATE) AS estimated_date,
  CAST(hour(order_purchase_timestamp) AS INTEGER) AS purchase_hour,
  CAST(hour(order_delivered_customer_date) AS INTEGER) AS delivered_hour,
  strftime(order_purchase_timestamp, '%a') AS purchase_weekday_name,
  strftime(order_delivered_customer_date, '%a') AS delivered_weekday_name,
  CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER)
    AS delivery_days,
  CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE))
    AS INTEGER) AS delay_days,
  CASE WHEN hour(order_purchase_timestamp) BETWEEN 6 AND 11 THEN 'morning'
       WHEN hour(order_purchase_timestamp) BETWEEN 12 AND 17 THEN 'afternoon'
       WHEN hour(order_purchase_timestamp) BETWEEN 18 AND 22 THEN 'evening' ELSE 'night' END AS purchase_part_of_day,
  COALESCE(dayofweek(order_purchase_timestamp) IN (0, 6), false) AS is_weekend_purchase,
  CASE WHEN lower(trim(order_status)) IN ('delivered', 'invoiced') THEN 'completed'
       WHEN lower(trim(order_status)) IN ('canceled', 'unavailable') THEN 'canceled' ELSE 'pending' END
    AS order_status_group,
  (order_approved_at < order_purchase_timestamp OR order_delivered_carrier_date < order_approved_at
    OR order_delivered_customer_date < order_delivered_carrier_date) AS is_invalid_timeflow,
  order_delivered_customer_date IS NULL AS is_missing_customer_date,
  order_delivered_carrier_date IS NULL AS is_missing_carrier_date,
  order_approved_at IS NULL AS is_missing_approved
FROM order_headers
"""

SILVER_ORDER_ITEMS_SQL = r"""
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
  price <= 0 AS is_price_nonpositive,
  freight_value < 0 AS is_freight_negative,
  NOT (year(shipping_limit_date) BETWEEN 2017 AND 2019) AS is_ship_date_outlier,
  CAST(ROUND(CAST(price AS DECIMAL(24,8)) + CAST(freight_value AS DECIMAL(24,8)), 2) AS DOUBLE) AS total_item_value,
  CASE WHEN price > 0 THEN CAST(ROUND(CAST(freight_value / price AS DECIMAL(38,9)), 3) AS DOUBLE) END AS freight_ratio,
  CAST(year(shipping_limit_date) AS INTEGER) AS ship_year,
  CAST(month(shipping_limit_date) AS INTEGER) AS ship_month,
  CAST(day(shipping_limit_date) AS INTEGER) AS ship_day
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id
    ORDER BY shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, product_id ASC NULLS LAST,
             seller_id ASC NULLS LAST, freight_value ASC NULLS LAST) AS rn
  FROM (SELECT trim(order_id) AS order_id, order_item_id, trim(product_id) AS product_id,
               trim(seller_id) AS seller_id, shipping_limit_date, price, freight_value FROM order_items) t
) d
WHERE rn = 1
"""

SILVER_PAYMENTS_SQL = r"""
SELECT order_id, payment_sequential, lower(trim(payment_type)) AS payment_type, payment_installments,
  CAST(ROUND(CAST(payment_value AS DECIMAL(24,8)), 2) AS DECIMAL(18,2)) AS payment_value,
  CASE WHEN payment_installments > 0 THEN CAST(ROUND(CAST(
    CAST(ROUND(CAST(payment_value AS DECIMAL(24,8)), 2) AS DECIMAL(18,2)) / payment_installments AS DECIMAL(38,9)), 2)
    AS DECIMAL(18,2)) END AS payment_per_installment
FROM order_payments
"""

STAGED_REVIEWS_SQL = r"""
SELECT trim(review_id) AS review_id, trim(order_id) AS order_id,
  CASE WHEN regexp_matches(trim(review_score), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(review_score) AS INTEGER) END
    AS review_score,
  regexp_replace(trim(review_comment_title), '[ \t\n\x0B\f\r]+', ' ', 'g') AS review_comment_title,
  regexp_replace(trim(review_comment_message), '[ \t\n\x0B\f\r]+', ' ', 'g') AS review_comment_message,
  COALESCE(try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S'), try_strptime(review_creation_date, '%Y-%m-%d'))
    AS review_creation_ts,
  COALESCE(try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S'),
           try_strptime(review_answer_timestamp, '%Y-%m-%d')) AS review_answer_ts,
  review_creation_date AS review_creation_date_str,
  review_answer_timestamp AS review_answer_timestamp_str
FROM order_reviews
"""

SILVER_REVIEWS_SQL = rf"""
SELECT review_id, order_id, review_score,
  COALESCE(review_comment_title, substr(review_comment_message, 1, 50)) AS review_comment_title,
  review_creation_ts, review_answer_ts,
  review_comment_title IS NULL AND review_comment_message IS NULL AS is_missing_comment,
  review_comment_title IS NOT NULL AND review_comment_message IS NULL AS has_title_only,
  review_comment_title IS NULL AND review_comment_message IS NOT NULL AS has_message_only
FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY review_answer_ts DESC NULLS LAST,
    review_creation_ts DESC NULLS LAST, order_id ASC NULLS LAST) AS rn
  FROM ({STAGED_REVIEWS_SQL}) s
  WHERE review_id IS NOT NULL AND review_score BETWEEN 1 AND 5
) d
WHERE rn = 1
"""

REVIEW_QUARANTINE_SQL = rf"""
SELECT * FROM ({STAGED_REVIEWS_SQL}) s
WHERE review_id IS NULL OR review_score IS NULL
   OR (trim(review_creation_date_str) <> '' AND review_creation_ts IS NULL)
   OR (trim(review_answer_timestamp_str) <> '' AND review_answer_ts IS NULL)
"""

SILVER_CUSTOMERS_SQL = r"""
SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
  lower(trim(regexp_replace(customer_city, '[ \t\n\x0B\f\r]+', ' ', 'g'))) AS customer_city,
  upper(trim(customer_state)) AS customer_state
FROM (SELECT DISTINCT * FROM customers WHERE customer_id IS NOT NULL) d
"""

SILVER_SELLERS_SQL = r"""
SELECT seller_id, seller_zip_code_prefix,
  lower(trim(regexp_replace(seller_city, '[ \t\n\x0B\f\r]+', ' ', 'g'))) AS seller_city,
  upper(trim(seller_state)) AS seller_state
FROM (
  SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY seller_city ASC NULLS LAST,
    seller_state ASC NULLS LAST, seller_zip_code_prefix ASC NULLS LAST) AS rn
  FROM sellers WHERE seller_id IS NOT NULL
) d
WHERE rn = 1
"""

# Without the run-time column `last_update_ts`.
SILVER_PRODUCT_MEASURES_SQL = r"""
WITH kept AS (
  SELECT product_id, COALESCE(product_category_name, 'unknown_category') AS product_category_name,
    product_name_lenght, product_description_lenght, COALESCE(product_photos_qty, 1) AS product_photos_qty,
    CAST(product_weight_g AS FLOAT) AS product_weight_g, CAST(product_length_cm AS FLOAT) AS product_length_cm,
    CAST(product_height_cm AS FLOAT) AS product_height_cm, CAST(product_width_cm AS FLOAT) AS product_width_cm
  FROM products
  WHERE product_weight_g > 0 AND product_weight_g < 10000 AND product_length_cm > 0 AND product_length_cm < 200
    AND product_height_cm > 0 AND product_height_cm < 200 AND product_width_cm > 0 AND product_width_cm < 200
),
means AS (
  SELECT product_category_name,
    CAST(ROUND(CAST(AVG(product_name_lenght) AS DECIMAL(38,9)), 0) AS INTEGER) AS m_name,
    CAST(ROUND(CAST(AVG(product_description_lenght) AS DECIMAL(38,9)), 0) AS INTEGER) AS m_desc
  FROM kept GROUP BY product_category_name
)
SELECT k.product_id, k.product_category_name,
  COALESCE(k.product_name_lenght, m.m_name) AS product_name_lenght,
  COALESCE(k.product_description_lenght, m.m_desc) AS product_description_lenght,
  k.product_photos_qty, k.product_weight_g, k.product_length_cm, k.product_height_cm, k.product_width_cm,
  CAST(k.product_length_cm * k.product_height_cm * k.product_width_cm AS DECIMAL(18,2)) AS product_volume_cm3,
  CAST(ROUND(CAST(k.product_weight_g / CAST(k.product_length_cm * k.product_height_cm * k.product_width_cm
    AS DECIMAL(18,2)) AS DECIMAL(38,9)), 4) AS DECIMAL(18,4)) AS product_density_g_per_cm3
FROM kept k JOIN means m ON k.product_category_name = m.product_category_name
"""

SILVER_GEOLOCATION_SQL = r"""
WITH pts AS (
  SELECT geolocation_zip_code_prefix AS z, geolocation_lat AS lat, geolocation_lng AS lng,
    regexp_replace(translate(lower(geolocation_city), 'áàãâäéèêëíìîïóòõôöúùûüçñýÿ', 'aaaaaeeeeiiiiooooouuuucnyy'),
                   '[^a-z ]', '', 'g') AS city,
    upper(geolocation_state) AS state
  FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL
),
centres AS (
  SELECT z, CAST(ROUND(CAST(AVG(CAST(lat AS DECIMAL(30,14))) AS DECIMAL(38,12)), 6) AS DOUBLE) AS lat,
    CAST(ROUND(CAST(AVG(CAST(lng AS DECIMAL(30,14))) AS DECIMAL(38,12)), 6) AS DOUBLE) AS lng
  FROM pts GROUP BY z
),
modes AS (
  SELECT z, city, state, row_number() OVER (PARTITION BY z ORDER BY cnt DESC, city ASC NULLS LAST,
    state ASC NULLS LAST) AS rn
  FROM (SELECT z, city, state, COUNT(*) AS cnt FROM pts GROUP BY z, city, state) c
)
SELECT c.z AS geolocation_zip_code_prefix, c.lat AS geolocation_lat, c.lng AS geolocation_lng,
  m.city AS geolocation_city, m.state AS geolocation_state
FROM centres c JOIN modes m ON c.z = m.z AND m.rn = 1
"""

CATEGORY_LOOKUP_SQL = r"""
SELECT product_category_name AS category_pt, product_category_name_english AS category_en FROM category_translation
"""
