"""The wide-export reports return what their expected-result SQL states, on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlake.plans import reports as r
from tests.conftest import assert_same_rows

CASES = [
    ("clean_flat_orders", r.run_clean_flat_orders, r.CLEAN_FLAT_ORDERS_SQL, ()),
    ("flat_orders_quality_snapshot", r.run_flat_orders_quality_snapshot, r.FLAT_ORDERS_QUALITY_COUNTS_SQL,
     ("quality_check_timestamp",)),
    ("state_category_sales", r.run_state_category_sales, r.STATE_CATEGORY_SALES_SQL, ()),
    ("state_segment_sales", r.run_state_segment_sales, r.STATE_SEGMENT_SALES_SQL, ()),
    ("customer_segments", r.run_customer_segments, r.CUSTOMER_SEGMENTS_SQL, ()),
    ("segment_sales_fanout", r.run_segment_sales_fanout, r.SEGMENT_SALES_FANOUT_SQL, ()),
    ("order_status_frequency", r.run_order_status_frequency, r.ORDER_STATUS_FREQUENCY_SQL, ()),
    ("top_status_sales", r.run_top_status_sales, r.TOP_STATUS_SALES_SQL, ()),
    ("warehouse_shipping_pairs", r.run_warehouse_shipping_pairs, r.WAREHOUSE_SHIPPING_PAIRS_SQL, ()),
    ("refresh_pair_lookup", r.run_refresh_pair_lookup, r.WAREHOUSE_SHIPPING_PAIRS_SQL, ()),
    ("delivery_summary_append", r.run_delivery_summary_append, r.DELIVERY_SUMMARY_SQL, ()),
    ("refresh_delivery_summary", r.run_refresh_delivery_summary, r.DELIVERY_SUMMARY_SQL, ()),
    ("flat_orders_report_job", r.run_flat_orders_report_job, r.FLAT_ORDERS_REPORT_JOB_SQL, ()),
]


@pytest.mark.parametrize("name,fn,sql,drop", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf_dir, duck, name, fn, sql, drop):
    df = fn(spark, sf_dir)
    if drop:
        df = df.drop(*drop)
    assert_same_rows(df, duck.sql(sql).df())


def test_refresh_is_idempotent(spark, sf_dir):
    first = sorted(r.run_refresh_delivery_summary(spark, sf_dir).collect())
    second = sorted(r.run_refresh_delivery_summary(spark, sf_dir).collect())
    assert first == second


def test_refresh_empties_a_pair_with_no_rows_left(spark, sf_dir):
    store = r.report_store(spark, sf_dir)
    clean = r.clean_flat_orders(spark, sf_dir)
    lookup = r.refresh_pair_lookup(store, r.build_warehouse_shipping_pairs(clean))
    r.refresh_delivery_summary(store, clean, lookup, name="summary_emptied_pair")
    gone = lookup.limit(1)
    wh, st = gone.first()
    without = clean.where(~((F.col("warehouse_code") == wh) & (F.col("shipping_type") == st)))
    after = r.refresh_delivery_summary(store, without, gone, name="summary_emptied_pair")
    assert after.where((F.col("warehouse_code") == wh) & (F.col("shipping_type") == st)).count() == 0
    assert after.count() == lookup.count() - 1


def test_append_appends_again(spark, sf_dir):
    store = r.report_store(spark, sf_dir)
    clean = r.clean_flat_orders(spark, sf_dir)
    summary = r.build_delivery_summary(clean, r.build_warehouse_shipping_pairs(clean))
    n = summary.count()
    r.append_delivery_summary(store, summary, name="append_twice")
    before = store.read("append_twice").count()
    r.append_delivery_summary(store, summary, name="append_twice")
    assert store.read("append_twice").count() == before + n


def test_segment_outputs_are_partitions(spark, sf_dir):
    segments = r.run_segment_sales_fanout(spark, sf_dir).select("customer_segment").distinct().count()
    stored = spark.read.parquet(r.report_store(spark, sf_dir).path("gold_segment_sales"))
    assert stored.select("segment_folder").distinct().count() == segments


def test_given_status_and_segments_filter_at_the_scan(spark, sf_dir):
    df = r.run_top_status_sales(spark, sf_dir, status="shipped")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Order_Status), EqualTo(Order_Status,shipped)]" in plan
    assert df.where("order_status <> 'shipped'").count() == 0
    seg = r.run_segment_sales_fanout(spark, sf_dir, segments=["consumer", "enterprise"])
    assert {x[0] for x in seg.select("customer_segment").distinct().collect()} == {"consumer", "enterprise"}
