"""Analytics over the silver and gold tables: costs, trends, mixes, rates, people, sellers, places.

Each report is a grouped aggregate, usually after joining a child table to its parent on a key
(line to product, payment to order, order to customer). Children are aggregated to the parent's
grain first where a parent row would otherwise multiply. Shares divide by a total taken from the
aggregate itself, so no extra pass over the rows is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.numeric import exact, exact_avg, exact_sum, round_half_up, share
from marketlake.functions.text import fold_accents
from marketlake.operators.relational import Order, dedupe_by_key, exact_quantile, impute_group_median
from marketlake.plans.gold import ORDER_PERFORMANCE_SQL, order_places
from marketlake.plans.marketplace import Marketplace, with_stored_orders, with_stored_tables
from marketlake.plans.silver import (
    CATEGORY_LOOKUP_SQL,
    PRODUCT_MEASURES,
    SILVER_CUSTOMERS_SQL,
    SILVER_GEOLOCATION_SQL,
    SILVER_ORDER_ITEMS_SQL,
    SILVER_ORDERS_SQL,
    SILVER_PAYMENTS_SQL,
    SILVER_PRODUCT_MEASURES_SQL,
    SILVER_REVIEWS_SQL,
    SILVER_SELLERS_SQL,
    distinct_orders,
)
from marketlake.session import work_root
from marketlake.sources.raw import read_raw

EARTH_RADIUS_KM = 6371.0


def _r2(c: Column) -> Column:
    return round_half_up(c, 2)


def _with_total_share(df: DataFrame, count_col: str, out: str = "share", places: int = 4) -> DataFrame:
    """Add count / grand total over an aggregated frame (one row per group)."""
    total = F.sum(count_col).over(Window.partitionBy())
    return df.withColumn(out, share(F.col(count_col), total, places))


# --------------------------------------------------------------------------- lines and payments

def build_item_cost_summary(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category: lines, mean price, freight and line value, and freight-heavy lines."""
    cats = products.select("product_id", "product_category_name")
    lines = items.join(cats, "product_id", "left")
    return lines.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("lines"),
        _r2(exact_avg("price")).alias("avg_price"),
        _r2(exact_avg("freight_value")).alias("avg_freight"),
        _r2(exact_avg("total_item_value")).alias("avg_line_value"),
        F.count_if(F.col("freight_ratio") > 0.5).alias("high_freight_lines"),
    )


def build_shipping_trend(items: DataFrame, grain: str = "month") -> DataFrame:
    """Order lines per shipping-limit period (day, month or year); NULL dates form a NULL period."""
    if grain not in ("day", "month", "year"):
        raise ValueError(f"unknown grain {grain!r}")
    period = F.to_date(F.date_trunc(grain, F.col("shipping_limit_date")))
    return items.groupBy(period.alias("period_start")).agg(F.count(F.lit(1)).alias("lines"))


def period_start(date: str, grain: str) -> Column:
    """The first day of the date's month, or the Monday of its week, as `month_start` or `week_start`."""
    if grain not in ("week", "month"):
        raise ValueError(f"unknown grain {grain!r}")
    return F.trunc(date, grain).alias(f"{grain}_start")


def build_payment_mix(payments: DataFrame) -> DataFrame:
    """Per payment type: payments, share of all payments, installment and value statistics."""
    per_type = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        _r2(exact_avg("payment_installments")).alias("avg_installments"),
        _r2(exact_avg("payment_per_installment")).alias("avg_per_installment"),
        _r2(F.sum("payment_value")).alias("total_value"),
        _r2(exact_avg("payment_value")).alias("avg_value"),
    )
    return _with_total_share(per_type, "payments").select(
        "payment_type", "payments", "share", "avg_installments", "avg_per_installment", "total_value", "avg_value")


def build_payment_trend(payments: DataFrame, orders: DataFrame, grain: str = "month") -> DataFrame:
    """Payments per purchase month (or week) of their order; payments of unknown orders are left out."""
    dated = payments.join(distinct_orders(orders).select("order_id", "purchase_date"), "order_id", "inner")
    return dated.groupBy(period_start("purchase_date", grain)).agg(
        F.count(F.lit(1)).alias("payments"), _r2(F.sum("payment_value")).alias("total_value"))


# --------------------------------------------------------------------------- reviews

def sentiment(score: Column) -> Column:
    return F.when(score >= 4, "positive").when(score == 3, "neutral").otherwise("negative")


def build_review_distribution(reviews: DataFrame) -> DataFrame:
    """Per score: reviews, share of all reviews and a sentiment label."""
    per_score = reviews.groupBy("review_score").agg(F.count(F.lit(1)).alias("reviews"))
    return _with_total_share(per_score, "reviews").withColumn("sentiment", sentiment(F.col("review_score"))).select(
        "review_score", "reviews", "share", "sentiment")


def build_review_engagement(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """One row: reviews, comment ratios and mean days from purchase to review."""
    dated = reviews.join(distinct_orders(orders).select("order_id", "purchase_date"), "order_id", "left")
    days = F.datediff(F.to_date("review_creation_ts"), F.col("purchase_date"))
    row = dated.agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if("is_missing_comment").alias("_none"),
        F.count_if("has_title_only").alias("_title"),
        F.count_if("has_message_only").alias("_msg"),
        _r2(exact_avg(days)).alias("avg_days_to_review"),
    )
    return row.select(
        "reviews",
        share(F.col("_none"), F.col("reviews")).alias("no_comment_ratio"),
        share(F.col("_title"), F.col("reviews")).alias("title_only_ratio"),
        share(F.col("_msg"), F.col("reviews")).alias("message_only_ratio"),
        "avg_days_to_review",
    )


# --------------------------------------------------------------------------- geolocation

def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlng = p2 - p1, F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def build_geo_density_outliers(geo: DataFrame, max_km: float = 100.0) -> DataFrame:
    """Raw points farther than `max_km` from the mean point of their zip prefix."""
    zip_col = "geolocation_zip_code_prefix"
    pts = geo.where(F.col(zip_col).isNotNull())
    centres = pts.groupBy(F.col(zip_col).alias("_zip")).agg(
        F.avg("geolocation_lat").alias("_clat"), F.avg("geolocation_lng").alias("_clng"))
    joined = pts.join(centres, pts[zip_col] == centres["_zip"], "inner")
    dist = haversine_km(F.col("geolocation_lat"), F.col("geolocation_lng"), F.col("_clat"), F.col("_clng"))
    return (joined.select(zip_col, "geolocation_lat", "geolocation_lng", dist.alias("distance_km"))
            .where(F.col("distance_km") > max_km))


# --------------------------------------------------------------------------- orders

def build_order_status_breakdown(orders: DataFrame) -> DataFrame:
    """Per status group: orders and share of all orders."""
    per = distinct_orders(orders).groupBy("order_status_group").agg(F.count(F.lit(1)).alias("orders"))
    return _with_total_share(per, "orders")


def build_purchase_time_patterns(orders: DataFrame) -> DataFrame:
    """Orders per (weekday, hour) of purchase with a weekend flag."""
    per = distinct_orders(orders).groupBy("purchase_weekday_name", "purchase_hour").agg(
        F.count(F.lit(1)).alias("orders"))
    return per.withColumn("is_weekend", F.col("purchase_weekday_name").isin("Sat", "Sun"))


def build_order_integrity_rates(orders: DataFrame) -> DataFrame:
    """One row: orders and the rates of invalid time flow and each missing date."""
    row = distinct_orders(orders).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("is_invalid_timeflow")).alias("_inv"),
        F.count_if("is_missing_customer_date").alias("_cust"),
        F.count_if("is_missing_carrier_date").alias("_carr"),
        F.count_if("is_missing_approved").alias("_appr"),
    )
    o = F.col("orders")
    return row.select("orders", share(F.col("_inv"), o).alias("invalid_timeflow_rate"),
                      share(F.col("_cust"), o).alias("missing_customer_date_rate"),
                      share(F.col("_carr"), o).alias("missing_carrier_date_rate"),
                      share(F.col("_appr"), o).alias("missing_approved_rate"))


def build_delivery_estimate_accuracy(orders: DataFrame) -> DataFrame:
    """One row over delivered orders: mean delay, mean absolute delay, late and early shares."""
    d = F.col("delay_days")
    row = distinct_orders(orders).where(d.isNotNull()).agg(
        F.count(F.lit(1)).alias("orders"),
        _r2(exact_avg(d)).alias("avg_delay_days"),
        _r2(exact_avg(F.abs(d))).alias("avg_abs_delay_days"),
        F.count_if(d > 0).alias("_late"),
        F.count_if(d < 0).alias("_early"),
    )
    return row.select("orders", "avg_delay_days", "avg_abs_delay_days",
                      share(F.col("_late"), F.col("orders")).alias("late_share"),
                      share(F.col("_early"), F.col("orders")).alias("early_share"))


# --------------------------------------------------------------------------- people

def build_customer_lifetime_value(owned: DataFrame, customers: DataFrame, vip_quantile: float = 0.9) -> DataFrame:
    """Per person: orders, total value, mean review, first and last purchase, repeat and VIP flags.

    `owned` has the gold order rows with the customer_id of each.

    The VIP threshold is the exact quantile of total value over all persons, computed without
    gathering the values in one task.
    """
    persons = customers.select("customer_id", "customer_unique_id").distinct()
    linked = owned.join(persons, "customer_id")
    per = linked.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        _r2(F.sum(exact("order_value"))).alias("total_value"),
        _r2(exact_avg("avg_review_score")).alias("avg_review"),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
    )
    work_root(per.sparkSession)  # makes sure a shared checkpoint folder is set
    per = per.checkpoint()  # read for the threshold and for the result
    threshold = exact_quantile(per, "total_value", vip_quantile)
    vip = (F.col("total_value") >= F.lit(threshold)) if threshold is not None else F.lit(False)
    return per.withColumns({"is_repeat": F.col("orders") > 1, "is_vip": F.coalesce(vip, F.lit(False))})


# --------------------------------------------------------------------------- sellers and categories

def build_seller_performance(items: DataFrame, perf: DataFrame) -> DataFrame:
    """Per seller: distinct orders, lines, sales, and means over its orders of delivery days and score.

    Lines are first reduced to one row per (seller, order), so the join to orders and the final
    aggregate see at most one row per order and seller.
    """
    per_order = items.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(exact("price")).alias("_sales"))
    joined = per_order.join(perf.select("order_id", "delivery_days", "avg_review_score"), "order_id", "left")
    return joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_lines").alias("units"),
        _r2(F.sum("_sales")).alias("sales"),
        _r2(exact_avg("delivery_days")).alias("avg_delivery_days"),
        _r2(exact_avg("avg_review_score")).alias("avg_review"),
    )


def guarded_corr(x: Column, y: Column) -> Column:
    """Pearson correlation; NULL with fewer than two pairs or when either side is constant."""
    both = x.isNotNull() & y.isNotNull()
    xx, yy = F.when(both, x), F.when(both, y)
    sx, sy = F.stddev_pop(xx), F.stddev_pop(yy)
    return F.when((F.count(xx) >= 2) & (sx > 0) & (sy > 0), F.try_divide(F.covar_pop(xx, yy), sx * sy))


def build_category_performance(items: DataFrame, products: DataFrame, lookup: DataFrame, perf: DataFrame) -> DataFrame:
    """Per English category: lines, sales, mean order score of the lines and price-score correlation."""
    cats = products.select("product_id", "product_category_name").join(
        lookup, F.col("product_category_name") == F.col("category_pt"), "left").select(
        "product_id", F.coalesce("category_en", "product_category_name").alias("category_en"))
    lines = (items.join(cats, "product_id", "left")
             .join(perf.select("order_id", "avg_review_score"), "order_id", "left"))
    return lines.groupBy("category_en").agg(
        F.count(F.lit(1)).alias("units"),
        _r2(exact_sum("price")).alias("sales"),
        _r2(exact_avg("avg_review_score")).alias("avg_review"),
        guarded_corr(F.col("price"), F.col("avg_review_score")).alias("price_rating_corr"),
    )


# --------------------------------------------------------------------------- places

def build_regional_logistics(placed: DataFrame, places: DataFrame, items: DataFrame, sellers: DataFrame,
                             geo: DataFrame) -> DataFrame:
    """Per customer state: order volume, delivery time and lateness, and buyer-seller distance.

    `placed` has the gold order rows with each order's customer and place, `places` at least the latter.
    Distance runs between the consolidated points of the customer's and each seller's zip prefix;
    an order's distance is the mean over its lines. `distance_delivery_corr` relates distance to
    delivery days across the state's delivered orders.
    """
    pts = geo.select(F.col("geolocation_zip_code_prefix").alias("_zip"),
                     F.col("geolocation_lat").alias("_lat"), F.col("geolocation_lng").alias("_lng"))
    located = places.join(pts, F.col("customer_zip_code_prefix") == F.col("_zip"), "left").select(
        "order_id", F.col("_lat").alias("c_lat"), F.col("_lng").alias("c_lng"))
    where_sell = sellers.join(pts, F.col("seller_zip_code_prefix") == F.col("_zip"), "left").select(
        "seller_id", F.col("_lat").alias("s_lat"), F.col("_lng").alias("s_lng"))
    line_dist = (items.select("order_id", "seller_id").join(where_sell, "seller_id", "left")
                 .join(located, "order_id", "inner")
                 .select("order_id", haversine_km(F.col("c_lat"), F.col("c_lng"), F.col("s_lat"), F.col("s_lng"))
                         .alias("km")))
    order_dist = line_dist.groupBy("order_id").agg(F.avg("km").alias("distance_km"))
    per_order = placed.select("order_id", "customer_state", "delivery_days", "delay_days").join(order_dist, "order_id", "left")
    return per_order.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("delivery_days").alias("delivered_orders"),
        _r2(exact_avg("delivery_days")).alias("avg_delivery_days"),
        _r2(exact_avg("delay_days")).alias("avg_delay_days"),
        share(F.count_if(F.col("delay_days") > 0), F.count("delay_days")).alias("late_share"),
        _r2(F.avg("distance_km")).alias("avg_distance_km"),
        round_half_up(guarded_corr(F.col("distance_km"), F.col("delivery_days").cast("double")), 4)
        .alias("distance_delivery_corr"),
    )


def installment_band(n: Column) -> Column:
    """1, 2-3, 4-6, 7-12, 13+ installments (0 or NULL: 'none')."""
    return (F.when(n >= 13, "13+").when(n >= 7, "7-12").when(n >= 4, "4-6").when(n >= 2, "2-3")
            .when(n == 1, "1").otherwise("none"))


def build_payment_behavior(payments: DataFrame, places: DataFrame, high_ticket: float = 500.0,
                           low_ticket: float = 50.0) -> DataFrame:
    """Order value by first payment method, customer state and installment band.

    An order's value is the sum of its payments; its method is its first payment's type and its
    band comes from its largest installment count. High- and low-ticket orders are counted per
    group by fixed value bounds.
    """
    per_order = payments.groupBy("order_id").agg(
        F.min(F.struct("payment_sequential", "payment_type"))["payment_type"].alias("payment_type"),
        F.sum("payment_value").alias("order_value"),
        F.max("payment_installments").alias("installments"),
    )
    placed = per_order.join(places.select("order_id", "customer_state"), "order_id", "inner")
    v = F.col("order_value")
    return placed.groupBy("payment_type", "customer_state",
                          installment_band(F.col("installments")).alias("installment_band")).agg(
        F.count(F.lit(1)).alias("orders"),
        _r2(F.sum(v)).alias("total_value"),
        _r2(exact_avg(v)).alias("avg_order_value"),
        F.count_if(v >= high_ticket).alias("high_ticket_orders"),
        F.count_if(v < low_ticket).alias("low_ticket_orders"),
    )


# --------------------------------------------------------------------------- trends and KPIs

def _growth_pct(now: Column, before: Column) -> Column:
    """Growth in percent to at least 14 places, for one rounding; NULL after a period without revenue."""
    change = ((now - before) * 100).cast("decimal(22,4)")
    return F.when(before != 0, F.try_divide(change, before.cast("decimal(20,4)")))


def build_sales_trend(perf: DataFrame, grain: str = "month") -> DataFrame:
    """Orders and revenue per purchase month (or week), with growth over the preceding calendar month (or week)."""
    start = f"{grain}_start"
    totals = perf.groupBy(period_start("purchase_date", grain)).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(exact("order_value")).alias("_rev"))
    following = F.add_months(start, 1) if grain == "month" else F.date_add(start, 7)
    prev = totals.select(following.alias(start), F.col("_rev").alias("_prev"))
    joined = totals.join(prev, start, "left")
    growth = _growth_pct(F.col("_rev"), F.col("_prev"))
    return joined.select(start, "orders", _r2(F.col("_rev")).alias("revenue"),
                         _r2(growth).alias("growth_pct"))


def build_sales_trend_by_state(placed: DataFrame) -> DataFrame:
    """Orders and revenue per customer state and purchase month, with growth over the state's previous month."""
    monthly = placed.groupBy("customer_state", F.trunc("purchase_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(exact("order_value")).alias("_rev"))
    prev = monthly.select(F.col("customer_state").alias("_state"), F.add_months("month_start", 1).alias("_month"),
                          F.col("_rev").alias("_prev"))
    joined = monthly.join(prev, monthly["customer_state"].eqNullSafe(prev["_state"])
                          & (monthly["month_start"] == prev["_month"]), "left")
    growth = _growth_pct(F.col("_rev"), F.col("_prev"))
    return joined.select("customer_state", "month_start", "orders", _r2(F.col("_rev")).alias("revenue"),
                         _r2(growth).alias("growth_pct"))


def build_sales_forecast(trend: DataFrame, horizon: int = 3) -> DataFrame:
    """Revenue for the `horizon` months after the last, from an OLS line over all months."""
    first = F.min("month_start").over(Window.partitionBy())
    t = F.months_between(F.col("month_start"), first).cast("int")
    pts = trend.select("month_start", "revenue", t.alias("t"))
    fit = pts.agg(F.regr_intercept("revenue", "t").alias("a"), F.regr_slope("revenue", "t").alias("b"),
                  F.max("month_start").alias("last"), F.max("t").alias("last_t"))
    steps = fit.select("a", "b", "last", "last_t", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"))
    return steps.select(F.add_months("last", F.col("k")).alias("month_start"),
                        _r2(F.col("a") + F.col("b") * (F.col("last_t") + F.col("k"))).alias("forecast_revenue"))


def build_business_kpis(placed: DataFrame, items: DataFrame) -> DataFrame:
    """One row of headline metrics.

    on_time_rate: delivered orders arriving by the estimate; satisfaction_index: reviewed orders
    scoring 4 or more; revenue per active seller and per customer state; delay impact: mean score
    of on-time orders minus that of late orders.
    """
    d = F.col("delay_days")
    s = F.col("avg_review_score")
    row = placed.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(d).alias("delivered_orders"),
        F.count_if(d <= 0).alias("_on_time"),
        F.count(s).alias("reviewed_orders"),
        F.count_if(s >= 4).alias("_satisfied"),
        F.sum(exact("order_value")).alias("_revenue"),
        F.count_distinct("customer_state").alias("regions"),
        exact_avg(F.when(d <= 0, s)).alias("_score_on_time"),
        exact_avg(F.when(d > 0, s)).alias("_score_late"),
    )
    active_sellers = items.agg(F.count_distinct("seller_id")).scalar()
    both = row.withColumn("active_sellers", active_sellers)
    return both.select(
        "orders", "delivered_orders",
        share(F.col("_on_time"), F.col("delivered_orders")).alias("on_time_rate"),
        "reviewed_orders",
        share(F.col("_satisfied"), F.col("reviewed_orders")).alias("satisfaction_index"),
        _r2(F.col("_revenue")).alias("revenue"),
        "active_sellers",
        _r2(F.try_divide(F.col("_revenue"), F.col("active_sellers"))).alias("revenue_per_seller"),
        "regions",
        _r2(F.try_divide(F.col("_revenue"), F.col("regions"))).alias("revenue_per_region"),
        _r2(F.col("_score_on_time")).alias("avg_review_on_time"),
        _r2(F.col("_score_late")).alias("avg_review_late"),
        _r2(F.col("_score_on_time") - F.col("_score_late")).alias("delay_impact"),
    )


def build_top_sellers(items: DataFrame, k: int = 10) -> DataFrame:
    """The k sellers with the highest sales (sum of line prices), ties by seller id."""
    per = items.groupBy("seller_id").agg(_r2(exact_sum("price")).alias("sales"), F.count(F.lit(1)).alias("units"),
                                         F.count_distinct("order_id").alias("orders"))
    return per.orderBy(F.col("sales").desc(), F.col("seller_id")).limit(k)


def build_sales_peaks(trend: DataFrame, k: int = 3) -> DataFrame:
    """The k months with the highest revenue, ranked (ties by month)."""
    top = trend.where(F.col("revenue").isNotNull()).orderBy(F.col("revenue").desc(), F.col("month_start")).limit(k)
    return top.withColumn("peak_rank", F.row_number().over(Window.orderBy(F.col("revenue").desc(),
                                                                          F.col("month_start")))).select(
        "peak_rank", "month_start", "orders", "revenue")


def build_state_centroids(geo: DataFrame) -> DataFrame:
    """Per upper-cased state: geolocation points, distinct zip prefixes and the mean point (6 places)."""
    return geo.groupBy(F.upper("geolocation_state").alias("state")).agg(
        F.count(F.lit(1)).alias("points"),
        F.count_distinct("geolocation_zip_code_prefix").alias("zip_prefixes"),
        round_half_up(F.avg(F.col("geolocation_lat").cast("decimal(30,14)")), 6).alias("centroid_lat"),
        round_half_up(F.avg(F.col("geolocation_lng").cast("decimal(30,14)")), 6).alias("centroid_lng"),
    )


# --------------------------------------------------------------------------- integrity

def build_orphan_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Silver lines whose order id matches no silver order."""
    return items.join(orders.select("order_id").distinct(), "order_id", "left_anti").select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")


def build_payment_reconciliation(perf: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Orders whose payments differ from their line value by more than `tolerance`."""
    diff = exact("total_payment") - exact("order_value")
    return (perf.where(F.col("order_value").isNotNull() & F.col("total_payment").isNotNull()
                       & (F.abs(diff) > F.lit(tolerance).cast("decimal(24,8)")))
            .select("order_id", "order_value", "total_payment", _r2(diff).alias("difference")))


def build_address_consistency(customers: DataFrame, sellers: DataFrame, geo: DataFrame) -> DataFrame:
    """Customers and sellers whose city or state disagrees with their zip's consolidated place."""
    parties = customers.select(F.lit("customer").alias("party"), F.col("customer_id").alias("party_id"),
                               F.col("customer_zip_code_prefix").alias("zip"), F.col("customer_city").alias("city"),
                               F.col("customer_state").alias("state")).unionByName(
        sellers.select(F.lit("seller").alias("party"), F.col("seller_id").alias("party_id"),
                       F.col("seller_zip_code_prefix").alias("zip"), F.col("seller_city").alias("city"),
                       F.col("seller_state").alias("state")))
    places = geo.select(F.col("geolocation_zip_code_prefix").alias("_zip"),
                        F.col("geolocation_city").alias("geo_city"), F.col("geolocation_state").alias("geo_state"))
    joined = parties.join(places, F.col("zip") == F.col("_zip"), "left")
    return joined.select("party", "party_id", "zip", "city", "state", "geo_city", "geo_state",
                         (fold_accents("city") == F.col("geo_city")).alias("city_matches"),
                         (F.col("state") == F.col("geo_state")).alias("state_matches"))


def build_impute_category_median(products: DataFrame) -> DataFrame:
    """Missing product measures filled with their category's exact median; filled cells counted.

    Spark's exact median keeps a count per distinct value of a group, which the integer measure
    domain keeps small however many rows a category has.
    """
    p = products.select("product_id",
                        F.coalesce("product_category_name", F.lit("unknown_category")).alias("product_category_name"),
                        *PRODUCT_MEASURES)
    filled, _ = impute_group_median(p, ["product_category_name"], list(PRODUCT_MEASURES))
    return filled


# --------------------------------------------------------------------------- runners

def run_item_cost_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price, freight and line value per product category, with freight-heavy lines."""
    m = Marketplace(spark, folder)
    return build_item_cost_summary(m.silver_order_items, m.silver_products)


def run_shipping_trend(spark: SparkSession, folder: str, grain: str = "month") -> DataFrame:
    """Order lines per shipping-limit period (day, month or year)."""
    return build_shipping_trend(Marketplace(spark, folder).silver_order_items, grain)


def run_payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of payments per method with installment and value statistics."""
    return build_payment_mix(Marketplace(spark, folder).silver_payments)


def run_payment_trend(spark: SparkSession, folder: str, grain: str = "month") -> DataFrame:
    """Payments per purchase month (or week) of their order."""
    m = Marketplace(spark, folder)
    return build_payment_trend(m.silver_payments, m.silver_orders, grain)


def run_review_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Share of reviews per score with a sentiment label."""
    return build_review_distribution(Marketplace(spark, folder).silver_reviews)


def run_review_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Comment ratios and mean days from purchase to review."""
    m = Marketplace(spark, folder)
    return build_review_engagement(m.silver_reviews, m.silver_orders)


def run_geo_density_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Geolocation points farther than 100 km from their zip prefix's centre."""
    return build_geo_density_outliers(read_raw(spark, folder, "geolocation"))


def run_order_status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Completed, canceled and pending shares of orders."""
    return build_order_status_breakdown(Marketplace(spark, folder).silver_orders)


def run_purchase_time_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per purchase weekday and hour, with a weekend flag."""
    return build_purchase_time_patterns(Marketplace(spark, folder).silver_orders)


def run_order_integrity_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rates of invalid time flow and of each missing order date."""
    return build_order_integrity_rates(Marketplace(spark, folder).silver_orders)


def run_delivery_estimate_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and absolute delay against the estimate, late and early shares."""
    return build_delivery_estimate_accuracy(Marketplace(spark, folder).silver_orders)


def run_customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per person: orders, value, repeat buying, satisfaction and a VIP flag."""
    m = with_stored_orders(spark, folder)
    owned = m.order_performance.join(distinct_orders(m.silver_orders).select("order_id", "customer_id"), "order_id")
    return build_customer_lifetime_value(owned, m.silver_customers)


def run_seller_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: orders, units, sales, delivery days and review score."""
    m = with_stored_orders(spark, folder)
    return build_seller_performance(m.silver_order_items, m.order_performance)


def run_category_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per English category: units, sales, mean review and price-score correlation."""
    m = with_stored_orders(spark, folder)
    return build_category_performance(m.silver_order_items, m.silver_products, m.category_lookup, m.order_performance)


def run_regional_logistics(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer state: volume, delivery time, lateness and buyer-seller distance."""
    m = with_stored_tables(spark, folder, "order_performance", "silver_orders", "silver_customers", "silver_order_items",
                           "silver_sellers", "silver_geolocation")
    places = order_places(m.silver_orders, m.silver_customers)
    return build_regional_logistics(m.placed_orders, places, m.silver_order_items, m.silver_sellers, m.silver_geolocation)


def run_payment_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """Order value by payment method, customer state and installment band, with ticket sizes."""
    m = Marketplace(spark, folder)
    return build_payment_behavior(m.silver_payments, order_places(m.silver_orders, m.silver_customers))


def run_sales_trend(spark: SparkSession, folder: str, grain: str = "month") -> DataFrame:
    """Orders and revenue per month (or week) with growth over the preceding one."""
    return build_sales_trend(with_stored_orders(spark, folder).order_performance, grain)


def run_sales_trend_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly orders and revenue per customer state with month-over-month growth."""
    m = with_stored_orders(spark, folder)
    return build_sales_trend_by_state(m.placed_orders)


def run_sales_forecast(spark: SparkSession, folder: str, horizon: int = 3) -> DataFrame:
    """Revenue forecast for the next months from a linear trend."""
    return build_sales_forecast(build_sales_trend(with_stored_orders(spark, folder).order_performance), horizon)


def run_business_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """One row of on-time rate, satisfaction index, revenue per seller and region, delay impact."""
    m = with_stored_orders(spark, folder)
    return build_business_kpis(m.placed_orders, m.silver_order_items)


def run_top_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-selling sellers by sales, with units and orders."""
    return build_top_sellers(Marketplace(spark, folder).silver_order_items)


def run_sales_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """The three months with the highest revenue."""
    return build_sales_peaks(build_sales_trend(with_stored_orders(spark, folder).order_performance))


def run_state_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Geolocation points, zip prefixes and mean point per state."""
    return build_state_centroids(read_raw(spark, folder, "geolocation"))


def run_orphan_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose order does not exist."""
    m = Marketplace(spark, folder)
    return build_orphan_order_items(m.silver_order_items, m.silver_orders)


def run_payment_reconciliation(spark: SparkSession, folder: str, tolerance: float = 0.01) -> DataFrame:
    """Orders whose payments differ from their line value beyond a tolerance."""
    return build_payment_reconciliation(with_stored_orders(spark, folder).order_performance, tolerance)


def run_address_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and sellers whose city or state disagrees with their zip's place."""
    m = Marketplace(spark, folder)
    return build_address_consistency(m.silver_customers, m.silver_sellers, m.silver_geolocation)


def run_impute_category_median(spark: SparkSession, folder: str) -> DataFrame:
    """Missing product measures filled with the category median, with filled-cell counts."""
    return build_impute_category_median(read_raw(spark, folder, "products"))


# --------------------------------------------------------------------------- expected-result SQL
# DuckDB statements over the raw tables stating what each analytic returns.

_R2 = "CAST(ROUND(CAST({} AS DECIMAL(38,9)), 2) AS DOUBLE)"
_SHARE = "CAST(ROUND(CAST({} / {} AS DECIMAL(38,9)), 4) AS DOUBLE)"

ITEM_COST_SUMMARY_SQL = f"""
SELECT p.product_category_name, COUNT(*) AS lines,
  {_R2.format("AVG(i.price)")} AS avg_price,
  {_R2.format("AVG(i.freight_value)")} AS avg_freight,
  {_R2.format("AVG(i.total_item_value)")} AS avg_line_value,
  COUNT(*) FILTER (WHERE i.freight_ratio > 0.5) AS high_freight_lines
FROM ({SILVER_ORDER_ITEMS_SQL}) i LEFT JOIN ({SILVER_PRODUCT_MEASURES_SQL}) p ON i.product_id = p.product_id
GROUP BY p.product_category_name
"""

SHIPPING_TREND_SQL = f"""
SELECT CAST(date_trunc('month', shipping_limit_date) AS DATE) AS period_start, COUNT(*) AS lines
FROM ({SILVER_ORDER_ITEMS_SQL}) i GROUP BY 1
"""

PAYMENT_MIX_SQL = f"""
SELECT payment_type, COUNT(*) AS payments, {_SHARE.format("COUNT(*)", "SUM(COUNT(*)) OVER ()")} AS share,
  {_R2.format("AVG(payment_installments)")} AS avg_installments,
  {_R2.format("AVG(payment_per_installment)")} AS avg_per_installment,
  {_R2.format("SUM(payment_value)")} AS total_value,
  {_R2.format("AVG(payment_value)")} AS avg_value
FROM ({SILVER_PAYMENTS_SQL}) p GROUP BY payment_type
"""

PAYMENT_TREND_SQL = f"""
SELECT CAST(date_trunc('month', o.purchase_date) AS DATE) AS month_start, COUNT(*) AS payments,
  {_R2.format("SUM(p.payment_value)")} AS total_value
FROM ({SILVER_PAYMENTS_SQL}) p JOIN (SELECT DISTINCT order_id, purchase_date FROM ({SILVER_ORDERS_SQL}) s) o
  ON p.order_id = o.order_id
GROUP BY 1
"""

REVIEW_DISTRIBUTION_SQL = f"""
SELECT review_score, COUNT(*) AS reviews, {_SHARE.format("COUNT(*)", "SUM(COUNT(*)) OVER ()")} AS share,
  CASE WHEN review_score >= 4 THEN 'positive' WHEN review_score = 3 THEN 'neutral' ELSE 'negative' END AS sentiment
FROM ({SILVER_REVIEWS_SQL}) r GROUP BY review_score
"""

REVIEW_ENGAGEMENT_SQL = f"""
SELECT COUNT(*) AS reviews,
  {_SHARE.format("COUNT(*) FILTER (WHERE is_missing_comment)", "COUNT(*)")} AS no_comment_ratio,
  {_SHARE.format("COUNT(*) FILTER (WHERE has_title_only)", "COUNT(*)")} AS title_only_ratio,
  {_SHARE.format("COUNT(*) FILTER (WHERE has_message_only)", "COUNT(*)")} AS message_only_ratio,
  {_R2.format("AVG(date_diff('day', o.purchase_date, CAST(r.review_creation_ts AS DATE)))")} AS avg_days_to_review
FROM ({SILVER_REVIEWS_SQL}) r
LEFT JOIN (SELECT DISTINCT order_id, purchase_date FROM ({SILVER_ORDERS_SQL}) s) o ON r.order_id = o.order_id
"""

GEO_DENSITY_OUTLIERS_SQL = """
WITH pts AS (SELECT * FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL),
c AS (SELECT geolocation_zip_code_prefix AS z, AVG(geolocation_lat) AS clat, AVG(geolocation_lng) AS clng
      FROM pts GROUP BY 1),
d AS (
  SELECT p.geolocation_zip_code_prefix, p.geolocation_lat, p.geolocation_lng,
    2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(c.clat) - radians(p.geolocation_lat)) / 2), 2)
      + cos(radians(p.geolocation_lat)) * cos(radians(c.clat))
      * pow(sin((radians(c.clng) - radians(p.geolocation_lng)) / 2), 2)))) AS distance_km
  FROM pts p JOIN c ON p.geolocation_zip_code_prefix = c.z
)
SELECT * FROM d WHERE distance_km > 100
"""

_DISTINCT_ORDERS = f"(SELECT DISTINCT * FROM ({SILVER_ORDERS_SQL}) s)"

ORDER_STATUS_BREAKDOWN_SQL = f"""
SELECT order_status_group, COUNT(*) AS orders, {_SHARE.format("COUNT(*)", "SUM(COUNT(*)) OVER ()")} AS share
FROM {_DISTINCT_ORDERS} o GROUP BY 1
"""

PURCHASE_TIME_PATTERNS_SQL = f"""
SELECT purchase_weekday_name, purchase_hour, COUNT(*) AS orders, purchase_weekday_name IN ('Sat', 'Sun') AS is_weekend
FROM {_DISTINCT_ORDERS} o GROUP BY 1, 2
"""

ORDER_INTEGRITY_RATES_SQL = f"""
SELECT COUNT(*) AS orders,
  COALESCE({_SHARE.format("COUNT(*) FILTER (WHERE is_invalid_timeflow)", "NULLIF(COUNT(*), 0)")}, 0.0)
    AS invalid_timeflow_rate,
  COALESCE({_SHARE.format("COUNT(*) FILTER (WHERE is_missing_customer_date)", "NULLIF(COUNT(*), 0)")}, 0.0)
    AS missing_customer_date_rate,
  COALESCE({_SHARE.format("COUNT(*) FILTER (WHERE is_missing_carrier_date)", "NULLIF(COUNT(*), 0)")}, 0.0)
    AS missing_carrier_date_rate,
  COALESCE({_SHARE.format("COUNT(*) FILTER (WHERE is_missing_approved)", "NULLIF(COUNT(*), 0)")}, 0.0)
    AS missing_approved_rate
FROM {_DISTINCT_ORDERS} o
"""

DELIVERY_ESTIMATE_ACCURACY_SQL = f"""
SELECT COUNT(*) AS orders, {_R2.format("AVG(delay_days)")} AS avg_delay_days,
  {_R2.format("AVG(abs(delay_days))")} AS avg_abs_delay_days,
  COALESCE({_SHARE.format("COUNT(*) FILTER (WHERE delay_days > 0)", "NULLIF(COUNT(*), 0)")}, 0.0) AS late_share,
  COALESCE({_SHARE.format("COUNT(*) FILTER (WHERE delay_days < 0)", "NULLIF(COUNT(*), 0)")}, 0.0) AS early_share
FROM {_DISTINCT_ORDERS} o WHERE delay_days IS NOT NULL
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH linked AS (
  SELECT p.*, c.customer_unique_id
  FROM ({ORDER_PERFORMANCE_SQL}) p
  JOIN (SELECT DISTINCT order_id, customer_id FROM ({SILVER_ORDERS_SQL}) s) o ON p.order_id = o.order_id
  JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM ({SILVER_CUSTOMERS_SQL}) x) c
    ON o.customer_id = c.customer_id
),
per AS (
  SELECT customer_unique_id, COUNT(*) AS orders,
    CAST(ROUND(SUM(CAST(order_value AS DECIMAL(24,8))), 2) AS DOUBLE) AS total_value,
    {_R2.format("AVG(avg_review_score)")} AS avg_review,
    MIN(purchase_date) AS first_purchase, MAX(purchase_date) AS last_purchase
  FROM linked GROUP BY customer_unique_id
)
SELECT *, orders > 1 AS is_repeat,
  COALESCE(total_value >= (SELECT quantile_cont(total_value, 0.9) FROM per), false) AS is_vip
FROM per
"""

SELLER_PERFORMANCE_SQL = f"""
WITH po AS (
  SELECT seller_id, order_id, COUNT(*) AS n_lines, SUM(CAST(price AS DECIMAL(24,8))) AS sales
  FROM ({SILVER_ORDER_ITEMS_SQL}) i GROUP BY 1, 2
)
SELECT po.seller_id, COUNT(*) AS orders, SUM(n_lines) AS units, CAST(ROUND(SUM(sales), 2) AS DOUBLE) AS sales,
  {_R2.format("AVG(p.delivery_days)")} AS avg_delivery_days, {_R2.format("AVG(p.avg_review_score)")} AS avg_review
FROM po LEFT JOIN ({ORDER_PERFORMANCE_SQL}) p ON po.order_id = p.order_id GROUP BY po.seller_id
"""

CATEGORY_PERFORMANCE_SQL = f"""
WITH lines AS (
  SELECT COALESCE(l.category_en, pr.product_category_name) AS category_en, i.price, p.avg_review_score AS s
  FROM ({SILVER_ORDER_ITEMS_SQL}) i
  LEFT JOIN ({SILVER_PRODUCT_MEASURES_SQL}) pr ON i.product_id = pr.product_id
  LEFT JOIN ({CATEGORY_LOOKUP_SQL}) l ON pr.product_category_name = l.category_pt
  LEFT JOIN ({ORDER_PERFORMANCE_SQL}) p ON i.order_id = p.order_id
)
SELECT category_en, COUNT(*) AS units, CAST(ROUND(SUM(CAST(price AS DECIMAL(24,8))), 2) AS DOUBLE) AS sales,
  {_R2.format("AVG(s)")} AS avg_review,
  CASE WHEN COUNT(s) >= 2 AND stddev_pop(CASE WHEN s IS NOT NULL THEN price END) > 0 AND stddev_pop(s) > 0
       THEN covar_pop(price, s) / (stddev_pop(CASE WHEN s IS NOT NULL THEN price END) * stddev_pop(s)) END
    AS price_rating_corr
FROM lines GROUP BY category_en
"""

SALES_TREND_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month_start, COUNT(*) AS orders,
    SUM(CAST(order_value AS DECIMAL(24,8))) AS rev
  FROM ({ORDER_PERFORMANCE_SQL}) p GROUP BY 1
)
SELECT m.month_start, m.orders, CAST(ROUND(m.rev, 2) AS DOUBLE) AS revenue,
  CASE WHEN prev.rev <> 0 THEN {_R2.format("(m.rev - prev.rev) * 100 / prev.rev")} END AS growth_pct
FROM m LEFT JOIN m prev ON prev.month_start = m.month_start - INTERVAL 1 MONTH
"""

SALES_FORECAST_SQL = f"""
WITH t AS (
  SELECT month_start, revenue,
    date_diff('month', MIN(month_start) OVER (), month_start) AS t
  FROM ({SALES_TREND_SQL}) s
),
fit AS (SELECT regr_intercept(revenue, t) AS a, regr_slope(revenue, t) AS b, MAX(month_start) AS last,
               MAX(t) AS last_t FROM t)
SELECT CAST(last + k * INTERVAL 1 MONTH AS DATE) AS month_start, {_R2.format("a + b * (last_t + k)")} AS forecast_revenue
FROM fit, range(1, 4) r(k)
"""

ORPHAN_ORDER_ITEMS_SQL = f"""
SELECT order_id, order_item_id, product_id, seller_id, price, freight_value FROM ({SILVER_ORDER_ITEMS_SQL}) i
WHERE order_id NOT IN (SELECT order_id FROM ({SILVER_ORDERS_SQL}) s WHERE order_id IS NOT NULL)
"""

PAYMENT_RECONCILIATION_SQL = f"""
SELECT order_id, order_value, total_payment,
  CAST(ROUND(CAST(total_payment AS DECIMAL(24,8)) - CAST(order_value AS DECIMAL(24,8)), 2) AS DOUBLE) AS difference
FROM ({ORDER_PERFORMANCE_SQL}) p
WHERE order_value IS NOT NULL AND total_payment IS NOT NULL
  AND abs(CAST(total_payment AS DECIMAL(24,8)) - CAST(order_value AS DECIMAL(24,8))) > 0.01
"""

ADDRESS_CONSISTENCY_SQL = f"""
WITH parties AS (
  SELECT 'customer' AS party, customer_id AS party_id, customer_zip_code_prefix AS zip, customer_city AS city,
    customer_state AS state FROM ({SILVER_CUSTOMERS_SQL}) c
  UNION ALL
  SELECT 'seller', seller_id, seller_zip_code_prefix, seller_city, seller_state FROM ({SILVER_SELLERS_SQL}) s
)
SELECT p.party, p.party_id, p.zip, p.city, p.state, g.geolocation_city AS geo_city, g.geolocation_state AS geo_state,
  regexp_replace(translate(lower(p.city), 'áàãâäéèêëíìîïóòõôöúùûüçñýÿ', 'aaaaaeeeeiiiiooooouuuucnyy'), '[^a-z ]', '',
    'g') = g.geolocation_city AS city_matches,
  p.state = g.geolocation_state AS state_matches
FROM parties p LEFT JOIN ({SILVER_GEOLOCATION_SQL}) g ON p.zip = g.geolocation_zip_code_prefix
"""

IMPUTE_CATEGORY_MEDIAN_SQL = """
WITH p AS (
  SELECT product_id, COALESCE(product_category_name, 'unknown_category') AS product_category_name,
    CAST(product_weight_g AS DOUBLE) AS w, CAST(product_length_cm AS DOUBLE) AS l,
    CAST(product_height_cm AS DOUBLE) AS h, CAST(product_width_cm AS DOUBLE) AS d
  FROM products
),
m AS (SELECT product_category_name, median(w) AS mw, median(l) AS ml, median(h) AS mh, median(d) AS md
      FROM p GROUP BY 1)
SELECT p.product_id, p.product_category_name, COALESCE(w, mw) AS product_weight_g, COALESCE(l, ml) AS product_length_cm,
  COALESCE(h, mh) AS product_height_cm, COALESCE(d, md) AS product_width_cm,
  CAST((w IS NULL AND mw IS NOT NULL)::INT + (l IS NULL AND ml IS NOT NULL)::INT + (h IS NULL AND mh IS NOT NULL)::INT
    + (d IS NULL AND md IS NOT NULL)::INT AS INTEGER) AS filled_cells
FROM p JOIN m ON p.product_category_name = m.product_category_name
"""

_CUSTOMER_LOCATIONS = f"""
(SELECT customer_id, customer_state, customer_zip_code_prefix FROM (
   SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_state NULLS LAST,
     customer_zip_code_prefix NULLS LAST, customer_city NULLS LAST) AS rn
   FROM ({SILVER_CUSTOMERS_SQL}) c) x WHERE rn = 1)
"""

_HAVERSINE = ("2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(s_lat) - radians(c_lat)) / 2), 2) "
              "+ cos(radians(c_lat)) * cos(radians(s_lat)) * pow(sin((radians(s_lng) - radians(c_lng)) / 2), 2))))")

_CORR = """CASE WHEN COUNT({y}) FILTER (WHERE {x} IS NOT NULL) >= 2
  AND stddev_pop(CASE WHEN {y} IS NOT NULL THEN {x} END) > 0 AND stddev_pop(CASE WHEN {x} IS NOT NULL THEN {y} END) > 0
  THEN covar_pop({x}, {y}) / (stddev_pop(CASE WHEN {y} IS NOT NULL THEN {x} END)
                              * stddev_pop(CASE WHEN {x} IS NOT NULL THEN {y} END)) END"""

REGIONAL_LOGISTICS_SQL = f"""
WITH pts AS (SELECT geolocation_zip_code_prefix AS z, geolocation_lat AS lat, geolocation_lng AS lng
             FROM ({SILVER_GEOLOCATION_SQL}) g),
wc AS (SELECT c.customer_id, c.customer_state, p.lat AS c_lat, p.lng AS c_lng
       FROM {_CUSTOMER_LOCATIONS} c LEFT JOIN pts p ON c.customer_zip_code_prefix = p.z),
ws AS (SELECT s.seller_id, p.lat AS s_lat, p.lng AS s_lng
       FROM ({SILVER_SELLERS_SQL}) s LEFT JOIN pts p ON s.seller_zip_code_prefix = p.z),
owners AS (SELECT o.order_id, wc.customer_state, wc.c_lat, wc.c_lng
           FROM (SELECT DISTINCT order_id, customer_id FROM ({SILVER_ORDERS_SQL}) x) o
           LEFT JOIN wc ON o.customer_id = wc.customer_id),
line_dist AS (SELECT i.order_id, {_HAVERSINE} AS km
              FROM ({SILVER_ORDER_ITEMS_SQL}) i LEFT JOIN ws ON i.seller_id = ws.seller_id
              JOIN owners ON i.order_id = owners.order_id),
od AS (SELECT order_id, AVG(km) AS distance_km FROM line_dist GROUP BY order_id),
po AS (SELECT p.order_id, p.delivery_days, p.delay_days, ow.customer_state, od.distance_km
       FROM ({ORDER_PERFORMANCE_SQL}) p LEFT JOIN owners ow ON p.order_id = ow.order_id
       LEFT JOIN od ON p.order_id = od.order_id)
SELECT customer_state, COUNT(*) AS orders, COUNT(delivery_days) AS delivered_orders,
  {_R2.format("AVG(delivery_days)")} AS avg_delivery_days, {_R2.format("AVG(delay_days)")} AS avg_delay_days,
  COALESCE({_SHARE.format("COUNT(*) FILTER (WHERE delay_days > 0)", "NULLIF(COUNT(delay_days), 0)")}, 0.0)
    AS late_share,
  {_R2.format("AVG(distance_km)")} AS avg_distance_km,
  CAST(ROUND(CAST({_CORR.format(x="distance_km", y="CAST(delivery_days AS DOUBLE)")} AS DECIMAL(38,9)), 4)
    AS DOUBLE) AS distance_delivery_corr
FROM po GROUP BY customer_state
"""

PAYMENT_BEHAVIOR_SQL = f"""
WITH per_order AS (
  SELECT order_id, first(payment_type ORDER BY payment_sequential, payment_type) AS payment_type,
    SUM(payment_value) AS order_value, MAX(payment_installments) AS installments
  FROM ({SILVER_PAYMENTS_SQL}) p GROUP BY order_id
),
placed AS (
  SELECT po.*, cl.customer_state FROM per_order po
  JOIN (SELECT DISTINCT order_id, customer_id FROM ({SILVER_ORDERS_SQL}) x) o ON po.order_id = o.order_id
  LEFT JOIN {_CUSTOMER_LOCATIONS} cl ON o.customer_id = cl.customer_id
)
SELECT payment_type, customer_state,
  CASE WHEN installments >= 13 THEN '13+' WHEN installments >= 7 THEN '7-12' WHEN installments >= 4 THEN '4-6'
       WHEN installments >= 2 THEN '2-3' WHEN installments = 1 THEN '1' ELSE 'none' END AS installment_band,
  COUNT(*) AS orders, {_R2.format("SUM(order_value)")} AS total_value, {_R2.format("AVG(order_value)")}
    AS avg_order_value,
  COUNT(*) FILTER (WHERE order_value >= 500) AS high_ticket_orders,
  COUNT(*) FILTER (WHERE order_value < 50) AS low_ticket_orders
FROM placed GROUP BY 1, 2, 3
"""

BUSINESS_KPIS_SQL = f"""
WITH placed AS (
  SELECT p.*, cl.customer_state FROM ({ORDER_PERFORMANCE_SQL}) p
  LEFT JOIN (SELECT DISTINCT order_id, customer_id FROM ({SILVER_ORDERS_SQL}) x) o ON p.order_id = o.order_id
  LEFT JOIN {_CUSTOMER_LOCATIONS} cl ON o.customer_id = cl.customer_id
),
k AS (
  SELECT COUNT(*) AS orders, COUNT(delay_days) AS delivered_orders,
    COUNT(*) FILTER (WHERE delay_days <= 0) AS on_time, COUNT(avg_review_score) AS reviewed_orders,
    COUNT(*) FILTER (WHERE avg_review_score >= 4) AS satisfied,
    SUM(CAST(order_value AS DECIMAL(24,8))) AS revenue, COUNT(DISTINCT customer_state) AS regions,
    AVG(CASE WHEN delay_days <= 0 THEN avg_review_score END) AS s_on_time,
    AVG(CASE WHEN delay_days > 0 THEN avg_review_score END) AS s_late
  FROM placed
),
s AS (SELECT COUNT(DISTINCT seller_id) AS active_sellers FROM ({SILVER_ORDER_ITEMS_SQL}) i)
SELECT orders, delivered_orders,
  COALESCE({_SHARE.format("on_time", "NULLIF(delivered_orders, 0)")}, 0.0) AS on_time_rate,
  reviewed_orders, COALESCE({_SHARE.format("satisfied", "NULLIF(reviewed_orders, 0)")}, 0.0) AS satisfaction_index,
  CAST(ROUND(revenue, 2) AS DOUBLE) AS revenue, active_sellers,
  {_R2.format("revenue / active_sellers")} AS revenue_per_seller, regions,
  {_R2.format("revenue / regions")} AS revenue_per_region,
  {_R2.format("s_on_time")} AS avg_review_on_time, {_R2.format("s_late")} AS avg_review_late,
  {_R2.format("s_on_time - s_late")} AS delay_impact
FROM k, s
"""

TOP_SELLERS_SQL = f"""
SELECT seller_id, CAST(ROUND(SUM(CAST(price AS DECIMAL(24,8))), 2) AS DOUBLE) AS sales, COUNT(*) AS units,
  COUNT(DISTINCT order_id) AS orders
FROM ({SILVER_ORDER_ITEMS_SQL}) i GROUP BY seller_id ORDER BY sales DESC, seller_id LIMIT 10
"""

SALES_PEAKS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, month_start) AS INTEGER) AS peak_rank, month_start, orders, revenue
FROM ({SALES_TREND_SQL}) t WHERE revenue IS NOT NULL ORDER BY revenue DESC, month_start LIMIT 3
"""

STATE_CENTROIDS_SQL = """
SELECT upper(geolocation_state) AS state, COUNT(*) AS points, COUNT(DISTINCT geolocation_zip_code_prefix) AS zip_prefixes,
  CAST(ROUND(CAST(AVG(CAST(geolocation_lat AS DECIMAL(30,14))) AS DECIMAL(38,12)), 6) AS DOUBLE) AS centroid_lat,
  CAST(ROUND(CAST(AVG(CAST(geolocation_lng AS DECIMAL(30,14))) AS DECIMAL(38,12)), 6) AS DOUBLE) AS centroid_lng
FROM geolocation GROUP BY 1
"""

SALES_TREND_BY_STATE_SQL = f"""
WITH placed AS (
  SELECT p.*, cl.customer_state FROM ({ORDER_PERFORMANCE_SQL}) p
  LEFT JOIN (SELECT DISTINCT order_id, customer_id FROM ({SILVER_ORDERS_SQL}) x) o ON p.order_id = o.order_id
  LEFT JOIN {_CUSTOMER_LOCATIONS} cl ON o.customer_id = cl.customer_id
),
m AS (
  SELECT customer_state, CAST(date_trunc('month', purchase_date) AS DATE) AS month_start, COUNT(*) AS orders,
    SUM(CAST(order_value AS DECIMAL(24,8))) AS rev
  FROM placed GROUP BY 1, 2
)
SELECT m.customer_state, m.month_start, m.orders, CAST(ROUND(m.rev, 2) AS DOUBLE) AS revenue,
  CASE WHEN prev.rev <> 0 THEN {_R2.format("(m.rev - prev.rev) * 100 / prev.rev")} END AS growth_pct
FROM m LEFT JOIN m prev ON prev.customer_state IS NOT DISTINCT FROM m.customer_state
  AND prev.month_start = m.month_start - INTERVAL 1 MONTH
"""
