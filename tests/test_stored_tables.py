"""Stored tables keep earlier results readable, and later jobs reuse the gold order table."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from marketlake.operators.relational import exact_quantile
from marketlake.plans import analytics, marketplace, quality, reports
from marketlake.sources.store import TableStore, input_store
from tests.conftest import assert_same_rows


def test_a_result_outlives_the_table_version_it_reads(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = store.replace(spark.range(3), "t")
    second = store.replace(spark.range(5), "t")
    third = store.rewrite("t", lambda now: now.where("id > 0"))
    assert [first.count(), second.count(), third.count(), store.read("t").count()] == [3, 5, 4, 4]


def test_outdated_versions_are_removed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    results = [store.replace(spark.range(n), "t") for n in range(1, 5)]
    assert store.keep_newest("t", 5) == []
    assert len(store.keep_newest("t")) == 2 and store.keep_newest("t") == []
    assert [r.count() for r in results[2:]] == [3, 4] and store.read("t").count() == 4
    assert len(os.listdir(tmp_path / "t")) == 2
    other = TableStore(spark, str(tmp_path))  # a later run doesn't remove what others have written
    other.replace(spark.range(9), "t")
    assert other.keep_newest("t", 1) == [] and len(other.versions("t")) == 3
    with pytest.raises(ValueError):
        store.keep_newest("t", 0)


def test_rows_are_inserted_by_name_before_cleaning(spark, sf_dir, duck, tmp_path):
    assert_same_rows(reports.run_insert_segment_rows(spark, sf_dir), duck.sql(reports.INSERT_SEGMENT_ROWS_SQL).df())
    sales = input_store(spark, "reports_with_segments", sf_dir).read("gold_state_segment_sales")
    assert_same_rows(sales, duck.sql(reports.WITH_SEGMENT_ORDERS_SQL + reports.STATE_SEGMENT_SALES_SQL.replace("FROM flat_orders", "FROM all_orders")).df())
    assert {"student", "reseller"} <= {r[0] for r in sales.select("customer_segment").distinct().collect()}

    store = TableStore(spark, str(tmp_path))
    store.replace(spark.createDataFrame([(1, "a", 2.5)], "Id int, Name string, Price double"), "t")
    assert [tuple(r) for r in reports.insert_rows_by_name(store, "t", spark.createDataFrame([("7", "2")], "price string, id string")).orderBy("Id").collect()] == [
        (1, "a", 2.5), (2, None, 7.0)]
    with pytest.raises(ValueError, match="color"):
        reports.insert_rows_by_name(store, "t", spark.createDataFrame([("1", "red")], "id string, color string"))
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        reports.insert_rows_by_name(store, "t", spark.createDataFrame([("x",)], "id string"))
    assert store.read("t").count() == 2


def test_refused_rows_leave_the_table_as_it_was(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    reviews = spark.createDataFrame([("a", 5)], "review_id string, review_score int")
    marketplace.store_silver_reviews(store, reviews)
    with pytest.raises(quality.CheckFailed):
        marketplace.store_silver_reviews(store, reviews.withColumn("review_score", F.lit(6)))
    assert [tuple(r) for r in store.read("silver_reviews").collect()] == [("a", 5)]
    assert len(os.listdir(tmp_path / "silver_reviews")) == 1


def test_the_order_table_is_built_once_for_each_state_of_input_and_rules(spark, sf_dir, tmp_path, monkeypatch):
    for name in marketplace.STORED_TABLE_INPUTS["order_performance"]:
        shutil.copyfile(f"{sf_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    first = marketplace.stored_table(spark, str(tmp_path), "order_performance")
    assert marketplace.stored_table(spark, str(tmp_path), "order_performance").inputFiles() == first.inputFiles()
    assert set(analytics.run_sales_trend(spark, str(tmp_path)).inputFiles()) == set(first.inputFiles())
    os.utime(tmp_path / "order_items.parquet", (1, 1))
    rebuilt = marketplace.stored_table(spark, str(tmp_path), "order_performance")
    assert not set(rebuilt.inputFiles()) & set(first.inputFiles())
    assert first.count() == rebuilt.count() > 0
    monkeypatch.setattr(marketplace, "rules_state", lambda: "other rules")
    assert not marketplace.current_store(spark, str(tmp_path), "order_performance").exists("order_performance")


def test_quantile_of_repeated_values(spark):
    df = spark.createDataFrame([(1.0,)] * 8 + [(3.0,), (None,), (5.0,)], "x double")
    assert [exact_quantile(df, "x", q) for q in (0.0, 0.5, 0.8, 0.9, 1.0)] == pytest.approx([1, 1, 1.4, 3.2, 5])
    assert exact_quantile(df.limit(0), "x", 0.5) is None


def test_weekly_sales_grow_over_the_preceding_week(spark):
    day = dt.date
    perf = spark.createDataFrame([(day(2018, 1, 1), 10.0), (day(2018, 1, 7), 10.0), (day(2018, 1, 8), 30.0), (day(2018, 1, 29), 5.0)],
                                 "purchase_date date, order_value double")
    got = {tuple(r) for r in analytics.build_sales_trend(perf, "week").collect()}
    assert got == {(day(2018, 1, 1), 2, 20.0, None), (day(2018, 1, 8), 1, 30.0, 50.0), (day(2018, 1, 29), 1, 5.0, None)}
