"""Customer, seller, price and basket reports: hand-made rows, brute force, and SQL over the test tables."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from marketlake.operators.relational import as_of_join, dense_rank_of
from marketlake.plans import analytics, insights, quality, silver
from marketlake.sources.store import input_store
from tests.conftest import assert_same_rows, duck_over

CASES = [
    (insights.run_customer_retention, insights.CUSTOMER_RETENTION_SQL),
    (insights.run_best_service_sellers, insights.BEST_SERVICE_SELLERS_SQL),
    (insights.run_weekly_trends, insights.WEEKLY_TRENDS_SQL),
    (insights.run_delivery_lanes, insights.DELIVERY_LANES_SQL),
    (insights.run_categories_bought_together, insights.CATEGORIES_BOUGHT_TOGETHER_SQL),
    (insights.run_review_terms, insights.REVIEW_TERMS_SQL),
    (insights.run_gold_analytics_build, insights.GOLD_ANALYTICS_BUILD_SQL),
    (quality.run_relation_audit, quality.RELATION_AUDIT_SQL),
    (quality.run_review_quarantine_repair, quality.REVIEW_QUARANTINE_REPAIR_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("run, sql", CASES, ids=[run.__name__ for run, _ in CASES])
def test_report_matches_sql(spark, data_root, data, run, sql):
    folder = os.path.join(data_root, data)
    assert_same_rows(run(spark, folder), duck_over(folder).sql(sql).df())


def test_gold_build_cleans_order_lines_once_for_all_reports(spark, data_root, tmp_path, monkeypatch):
    folder = str(shutil.copytree(os.path.join(data_root, "odd"), tmp_path / "tables"))
    build, cleaned = silver.build_silver_order_items, []
    monkeypatch.setattr(silver, "build_silver_order_items", lambda items: cleaned.append(items) or build(items))
    tables = [r["table_name"] for r in insights.run_gold_analytics_build(spark, folder).collect()]
    assert len(tables) == 7 and len(cleaned) == 1
    for name in tables:
        alone = getattr(analytics, f"run_{name}")(spark, folder).toPandas()
        assert_same_rows(input_store(spark, "gold_analytics", folder).read(name), alone)


def test_as_of_join_equals_brute_force(spark):
    draw = random.Random(7)
    key = lambda: draw.choice(["hot", "hot", "a", "b", "c", None])  # a third of all rows and more share one key
    events = [(key(), draw.choice([None, *range(0, 60, 3)]), i, draw.random()) for i in range(150)]
    rows = [(i, key(), draw.choice([None, *range(-2, 70)])) for i in range(900)] + [(5000, "unpriced", 9)] * 2
    left = spark.createDataFrame(rows, "id int, product string, at int")
    right = spark.createDataFrame(events, "product string, at int, id int, price double").repartition(3)
    found = as_of_join(left, right, "product", "at", "at", ["id"])
    assert found.columns == ["id", "product", "at", "event"]

    def latest(product, at):
        fit = [e for e in events if product is not None and at is not None and e[0] == product and e[1] is not None and e[1] <= at]
        return max(fit, key=lambda e: (e[1], e[2]), default=None)

    got = sorted(((r["id"], r["event"] and tuple(r["event"])) for r in found.collect()), key=str)
    assert got == sorted(((i, latest(p, at)) for i, p, at in rows), key=str)
    assert as_of_join(left, right.limit(0), "product", "at", "at").where("event is not null").isEmpty()
    assert as_of_join(left.limit(0), right, "product", "at", "at").isEmpty()


@pytest.mark.parametrize("desc", [False, True])
def test_dense_ranks_over_the_whole_table(spark, desc):
    draw = random.Random(3)
    values = [draw.choice([None, *[x / 4 for x in range(-100, 100)]]) for _ in range(600)] + [1.5] * 300
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    order = {v: i + 1 for i, v in enumerate(sorted({v for v in values if v is not None}, reverse=desc))}
    assert {(r["id"], r["place"]) for r in dense_rank_of(df, "v", "place", desc).collect()} == {(i, order.get(v)) for i, v in enumerate(values)}
    assert dense_rank_of(df.where("v is null"), "v", "place").where("place is not null").isEmpty()


def test_prices_in_force_at_purchase(spark):
    t = lambda day, hour=0: dt.datetime(2018, 1, day, hour)
    items = spark.createDataFrame([("o1", 1, "p", 9.0), ("o1", 2, None, 9.0), ("o2", 1, "p", 8.0), ("o3", 1, "p", 7.0), ("gone", 1, "p", 1.0)],
                                  "order_id string, order_item_id int, product_id string, price double")
    orders = spark.createDataFrame([("o1", t(5)), ("o1", t(5)), ("o2", t(6, 3)), ("o3", t(1))], "order_id string, order_purchase_timestamp timestamp")
    prices = spark.createDataFrame([(1, "p", 10.0, "USD", t(5)), (2, "p", 11.0, "EUR", t(5)), (3, "p", 12.0, "EUR", t(6, 4)), (4, "p", 99.0, "EUR", None)],
                                   "update_id long, product_id string, price double, currency string, update_time_ts timestamp")
    found = {tuple(r)[:2]: tuple(r)[3:] for r in insights.build_sold_at_list_price(items, orders, prices).collect()}
    none = (None, None, None)
    assert found == {("o1", 1): (9.0, 11.0, "EUR", t(5)), ("o1", 2): (9.0, *none), ("o2", 1): (8.0, 11.0, "EUR", t(5)),
                     ("o3", 1): (7.0, *none), ("gone", 1): (1.0, *none)}


def test_persons_count_once_a_month(spark):
    day = dt.date
    orders = spark.createDataFrame([("c1", day(2018, 1, 31)), ("c1", day(2018, 1, 2)), ("c2", day(2018, 3, 1)), ("c3", day(2018, 1, 9)), ("lost", day(2018, 1, 1)),
                                    (None, day(2018, 1, 1))], "customer_id string, purchase_date date")
    customers = spark.createDataFrame([("c1", "ann"), ("c2", "ann"), ("c2", "ann"), ("c3", "bob")], "customer_id string, customer_unique_id string")
    found = sorted(tuple(r) for r in insights.build_customer_retention(orders, customers).collect())
    assert found == [(day(2018, 1, 1), 0, 2, 2, 1.0), (day(2018, 1, 1), 2, 2, 1, 0.5)]


def test_ties_of_best_sellers_are_kept(spark):
    rows = [("a", 1.0, None), ("b", 1.0, 5.0), ("c", 2.0, 4.0), ("d", 3.0, 3.0), ("e", None, 5.0), ("f", None, None)]
    best = insights.build_best_service_sellers(spark.createDataFrame(rows, "seller_id string, avg_delivery_days double, avg_review double"), n=1)
    assert best.columns == ["seller_id", "avg_delivery_days", "avg_review", "speed_rank", "review_rank"]
    assert {tuple(r)[0]: tuple(r)[3:] for r in best.collect()} == {"a": (1, None), "b": (1, 1), "e": (None, 1)}


def test_repairs_of_quarantined_reviews(spark):
    from marketlake.plans.silver import build_review_quarantine, build_staged_reviews

    # Made-up reviews: id, order, score, title, message, creation date, answer time.
    rows = [("r1", "o", None, None, None, "2018-01-01", None), ("r1", "o", "4", None, None, "", None), ("r1", "x", "9", None, None, None, None),
            ("r2", "o", "cinco", None, None, None, None), ("r2", "o", "1", None, None, None, None), ("r2", "o", "2", None, None, None, None),
            ("r3", "o", "5", None, None, " 31/12/2017 ", None), ("r4", "o", "5", None, None, "31/02/2017", "1/2/2018"),
            (None, "o", "5", None, None, None, None), ("r5", "o", "6", None, None, "01/02/2018", None)]
    columns = "review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp"
    staged = build_staged_reviews(spark.createDataFrame(rows, columns.replace(",", " string,") + " string"))
    found = quality.build_quarantine_repair(staged, build_review_quarantine(staged)).orderBy(F.col("review_id")).collect()
    assert [(r["review_id"], r["review_score"], r["review_creation_ts"], r["is_fixed"]) for r in found] == [
        (None, 5, None, False), ("r1", 4, dt.datetime(2018, 1, 1), True), ("r2", None, None, False), ("r3", 5, dt.datetime(2017, 12, 31), True),
        ("r4", 5, None, False), ("r5", 6, dt.datetime(2018, 2, 1), False)]
    assert {r["fixable_share"] for r in found} == {0.3333}
