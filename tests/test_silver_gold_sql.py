"""The silver and gold jobs return exactly what their expected-result SQL states, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from marketlake.plans import gold, silver
from marketlake.plans.marketplace import Marketplace
from tests.conftest import assert_same_rows

CASES = [
    ("silver_orders", silver.SILVER_ORDERS_SQL, ()),
    ("silver_order_items", silver.SILVER_ORDER_ITEMS_SQL, ()),
    ("silver_payments", silver.SILVER_PAYMENTS_SQL, ()),
    ("staged_reviews", silver.STAGED_REVIEWS_SQL, ()),
    ("silver_reviews", silver.SILVER_REVIEWS_SQL, ()),
    ("review_quarantine", silver.REVIEW_QUARANTINE_SQL, ()),
    ("silver_customers", silver.SILVER_CUSTOMERS_SQL, ()),
    ("silver_sellers", silver.SILVER_SELLERS_SQL, ()),
    ("silver_products", silver.SILVER_PRODUCT_MEASURES_SQL, ("last_update_ts",)),
    ("silver_geolocation", silver.SILVER_GEOLOCATION_SQL, ()),
    ("category_lookup", silver.CATEGORY_LOOKUP_SQL, ()),
    ("order_performance", gold.ORDER_PERFORMANCE_SQL, ()),
    ("product_category_summary", gold.PRODUCT_CATEGORY_SUMMARY_SQL, ()),
    ("translated_category_summary", gold.TRANSLATED_CATEGORY_SUMMARY_SQL, ()),
]


@pytest.mark.parametrize("name,sql,drop", CASES, ids=[c[0] for c in CASES])
def test_marketplace_step_matches_sql(spark, sf_dir, duck, name, sql, drop):
    df = getattr(Marketplace(spark, sf_dir), name)
    assert_same_rows(df, duck.sql(sql).df(), drop)


GOLD_REPORTS = [
    ("delivery_speed_satisfaction", gold.build_delivery_speed_satisfaction, gold.DELIVERY_SPEED_SATISFACTION_SQL),
    ("avg_order_value", gold.build_avg_order_value, gold.AVG_ORDER_VALUE_SQL),
    ("order_performance_by_payment", gold.build_order_performance_by_payment, gold.ORDER_PERFORMANCE_BY_PAYMENT_SQL),
]


@pytest.mark.parametrize("name,fn,sql", GOLD_REPORTS, ids=[c[0] for c in GOLD_REPORTS])
def test_order_reports_match_sql(spark, sf_dir, duck, name, fn, sql):
    assert_same_rows(fn(Marketplace(spark, sf_dir).order_performance), duck.sql(sql).df())


CUSTOMER_SELLER = [
    ("top_states_by_city_diversity", lambda m: gold.build_top_states_by_city_diversity(m.silver_customers),
     gold.TOP_STATES_BY_CITY_DIVERSITY_SQL),
    ("customer_distribution_by_state", lambda m: gold.build_customer_distribution_by_state(m.silver_customers),
     gold.CUSTOMER_DISTRIBUTION_BY_STATE_SQL),
    ("seller_city_pareto", lambda m: gold.build_seller_city_pareto(m.silver_sellers), gold.SELLER_CITY_PARETO_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CUSTOMER_SELLER, ids=[c[0] for c in CUSTOMER_SELLER])
def test_customer_seller_reports_match_sql(spark, sf_dir, duck, name, fn, sql):
    assert_same_rows(fn(Marketplace(spark, sf_dir)), duck.sql(sql).df())


def test_batch_build_counts_match_sql(spark, sf_dir, duck):
    from marketlake.plans import marketplace

    assert_same_rows(marketplace.run_marketplace_batch_build(spark, sf_dir),
                     duck.sql(marketplace.MARKETPLACE_BATCH_BUILD_SQL).df())


def test_stored_table_function_agrees_with_dataframe_form(spark, sf_dir):
    from marketlake.plans import marketplace

    args = dict(payment_filter="credit_card", min_order_value=50.0, max_delivery_days=10)
    stored = marketplace.run_order_performance_by_payment(spark, sf_dir, **args)
    direct = gold.build_order_performance_by_payment(Marketplace(spark, sf_dir).order_performance, **args)
    assert sorted(stored.collect()) == sorted(direct.collect())
    assert spark.sql("SELECT avg_order_value() AS v").first()["v"] == \
        gold.build_avg_order_value(Marketplace(spark, sf_dir).order_performance).first()[0]
