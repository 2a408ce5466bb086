"""The analytics jobs return what their expected-result SQL states, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from marketlake.plans import analytics as a
from tests.conftest import assert_same_rows

CASES = [
    ("item_cost_summary", a.run_item_cost_summary, a.ITEM_COST_SUMMARY_SQL),
    ("shipping_trend", a.run_shipping_trend, a.SHIPPING_TREND_SQL),
    ("payment_mix", a.run_payment_mix, a.PAYMENT_MIX_SQL),
    ("payment_trend", a.run_payment_trend, a.PAYMENT_TREND_SQL),
    ("review_distribution", a.run_review_distribution, a.REVIEW_DISTRIBUTION_SQL),
    ("review_engagement", a.run_review_engagement, a.REVIEW_ENGAGEMENT_SQL),
    ("geo_density_outliers", a.run_geo_density_outliers, a.GEO_DENSITY_OUTLIERS_SQL),
    ("order_status_breakdown", a.run_order_status_breakdown, a.ORDER_STATUS_BREAKDOWN_SQL),
    ("purchase_time_patterns", a.run_purchase_time_patterns, a.PURCHASE_TIME_PATTERNS_SQL),
    ("order_integrity_rates", a.run_order_integrity_rates, a.ORDER_INTEGRITY_RATES_SQL),
    ("delivery_estimate_accuracy", a.run_delivery_estimate_accuracy, a.DELIVERY_ESTIMATE_ACCURACY_SQL),
    ("customer_lifetime_value", a.run_customer_lifetime_value, a.CUSTOMER_LIFETIME_VALUE_SQL),
    ("seller_performance", a.run_seller_performance, a.SELLER_PERFORMANCE_SQL),
    ("category_performance", a.run_category_performance, a.CATEGORY_PERFORMANCE_SQL),
    ("sales_trend", a.run_sales_trend, a.SALES_TREND_SQL),
    ("sales_forecast", a.run_sales_forecast, a.SALES_FORECAST_SQL),
    ("orphan_order_items", a.run_orphan_order_items, a.ORPHAN_ORDER_ITEMS_SQL),
    ("payment_reconciliation", a.run_payment_reconciliation, a.PAYMENT_RECONCILIATION_SQL),
    ("address_consistency", a.run_address_consistency, a.ADDRESS_CONSISTENCY_SQL),
    ("impute_category_median", a.run_impute_category_median, a.IMPUTE_CATEGORY_MEDIAN_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_analytic_matches_sql(spark, sf_dir, duck, name, fn, sql):
    assert_same_rows(fn(spark, sf_dir), duck.sql(sql).df())
