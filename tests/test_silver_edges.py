"""Edge cases of the silver and gold steps on small hand-made rows (ids and values are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlake.plans import gold, silver

T = dt.datetime


def _orders(spark, rows):
    schema = ("order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp, "
              "order_approved_at timestamp, order_delivered_carrier_date timestamp, "
              "order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp")
    return spark.createDataFrame(rows, schema)


def test_part_of_day_boundaries_and_status_groups(spark):
    hours = [5, 6, 11, 12, 17, 18, 22, 23]
    statuses = ["delivered", " Invoiced", "UNAVAILABLE", "canceled", "shipped", None, "created", "approved"]
    rows = [(f"o{h}", "c", s, T(2018, 1, 6, h, 0), None, None, None, T(2018, 1, 20)) for h, s in zip(hours, statuses)]
    out = {r["order_id"]: r for r in silver.build_silver_orders(_orders(spark, rows)).collect()}
    parts = [out[f"o{h}"]["purchase_part_of_day"] for h in hours]
    assert parts == ["night", "morning", "morning", "afternoon", "afternoon", "evening", "evening", "night"]
    groups = [out[f"o{h}"]["order_status_group"] for h in hours]
    assert groups == ["completed", "completed", "canceled", "canceled", "pending", "pending", "pending", "pending"]
    assert all(r["is_weekend_purchase"] for r in out.values())  # 2018-01-06 is a Saturday
    assert out["o5"]["purchase_weekday_name"] == "Sat"


def test_day_gaps_across_midnight_and_undelivered(spark):
    rows = [
        ("a", "c", "delivered", T(2018, 3, 1, 23, 59), T(2018, 3, 2, 0, 1), T(2018, 3, 2, 0, 1), T(2018, 3, 2, 0, 1),
         T(2018, 3, 10)),
        ("b", "c", "shipped", T(2018, 3, 1, 10), None, None, None, T(2018, 3, 10)),
    ]
    out = {r["order_id"]: r for r in silver.build_silver_orders(_orders(spark, rows)).collect()}
    assert out["a"]["delivery_days"] == 1 and out["a"]["delay_days"] == -8
    assert out["a"]["is_invalid_timeflow"] is False
    b = out["b"]
    assert b["delivery_days"] is None and b["delivered_hour"] is None and b["delivered_weekday_name"] is None
    assert b["is_invalid_timeflow"] is None  # nothing known to be out of order, two comparisons unknown
    assert b["is_missing_customer_date"] and b["is_missing_carrier_date"] and b["is_missing_approved"]


def test_invalid_timeflow_true_beats_unknown(spark):
    rows = [("a", "c", "delivered", T(2018, 3, 2), T(2018, 3, 1), None, None, T(2018, 3, 10))]
    assert silver.build_silver_orders(_orders(spark, rows)).first()["is_invalid_timeflow"] is True


def _products(spark, rows):
    schema = ("product_id string, product_category_name string, product_name_lenght int, "
              "product_description_lenght int, product_photos_qty int, product_weight_g int, product_length_cm int, "
              "product_height_cm int, product_width_cm int")
    return spark.createDataFrame(rows, schema)


def test_product_measure_bounds_and_imputation(spark):
    rows = [
        ("w0", "x", 10, 100, 1, 0, 10, 10, 10),
        ("w9999", "x", None, 101, None, 9999, 10, 10, 10),
        ("w10000", "x", 10, 100, 1, 10000, 10, 10, 10),
        ("s199", "x", 21, None, 2, 500, 199, 10, 10),
        ("s200", "x", 10, 100, 1, 500, 200, 10, 10),
        ("snull", "x", 10, 100, 1, 500, None, 10, 10),
        ("nocat", None, None, None, None, 100, 10, 10, 10),
    ]
    out = {r["product_id"]: r for r in silver.build_silver_products(_products(spark, rows)).collect()}
    assert set(out) == {"w9999", "s199", "nocat"}
    assert out["w9999"]["product_name_lenght"] == 21  # the only value of category x
    assert out["s199"]["product_description_lenght"] == 101
    assert out["w9999"]["product_photos_qty"] == 1
    nocat = out["nocat"]
    assert nocat["product_category_name"] == "unknown_category" and nocat["product_name_lenght"] is None
    assert float(nocat["product_volume_cm3"]) == 1000.0 and float(nocat["product_density_g_per_cm3"]) == 0.1


def _reviews(spark, rows):
    schema = ("review_id string, order_id string, review_score string, review_comment_title string, "
              "review_comment_message string, review_creation_date string, review_answer_timestamp string")
    return spark.createDataFrame(rows, schema)


def test_review_staging_quarantine_and_clean(spark):
    long_msg = "m" * 51
    rows = [
        ("r0", "o1", "0", None, None, "2018-01-01 00:00:00", None),
        ("r1", "o1", "1", None, "  hi \r\n  there\t ", "2018-01-01", "2018-01-02 10:00:00"),
        ("r5", "o1", "5", "t", long_msg, "", None),
        ("r6", "o1", "6", None, None, None, None),
        ("rt", "o1", "cinco", None, None, None, None),
        ("rs", "o1", " 4 ", "", None, "01/02/2018", None),
        ("rd", "o1", "3", None, "", "2018-02-30 00:00:00", None),
        (None, "o1", "3", None, None, None, None),
    ]
    staged = silver.build_staged_reviews(_reviews(spark, rows))
    st = {r["review_id"]: r for r in staged.collect()}
    assert st["r1"]["review_comment_message"] == "hi there "
    assert st["r1"]["review_creation_ts"] == T(2018, 1, 1)
    assert st["rs"]["review_score"] == 4 and st["rt"]["review_score"] is None
    assert st["rd"]["review_creation_ts"] is None
    quarantined = {r["review_id"] for r in silver.build_review_quarantine(staged).collect()}
    assert quarantined == {"rt", "rs", "rd", None}
    clean = {r["review_id"]: r for r in silver.build_silver_reviews(staged).collect()}
    assert set(clean) == {"r1", "r5", "rs", "rd"}  # 0 and 6 are in neither output; rs and rd are in both
    assert clean["r1"]["review_comment_title"] == "hi there "
    assert clean["r1"]["has_message_only"] and not clean["r1"]["is_missing_comment"]
    assert clean["rs"]["review_comment_title"] == "" and clean["rs"]["has_title_only"]
    assert clean["rd"]["has_message_only"]  # an empty message counts as present


def test_review_dedupe_prefers_latest_answer_then_creation(spark):
    rows = [
        ("r", "o1", "5", None, None, "2018-01-01", "2018-01-05 00:00:00"),
        ("r", "o2", "1", None, None, "2018-01-03", None),
        ("r", "o3", "2", None, None, "2018-01-02", "2018-01-05 00:00:00"),
    ]
    out = silver.build_silver_reviews(silver.build_staged_reviews(_reviews(spark, rows))).collect()
    assert len(out) == 1 and out[0]["order_id"] == "o3"


def test_items_dedupe_and_flags(spark):
    schema = ("order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date timestamp, "
              "price double, freight_value double")
    rows = [
        (" o1", 1, "p", "s", T(2018, 1, 1), 10.0, 1.0),
        ("o1", 1, "p", "s", T(2018, 1, 2), 9.0, 1.0),
        ("o1", 1, "p", "s", T(2018, 1, 2), 11.0, 1.0),
        ("o1", 2, "p", "s", None, 0.0, -1.0),
        ("o1", 3, "p", "s", T(2021, 1, 1), 20.0, 10.005),
    ]
    out = {r["order_item_id"]: r for r in silver.build_silver_order_items(spark.createDataFrame(rows, schema)).collect()}
    assert out[1]["order_id"] == "o1" and out[1]["price"] == 11.0
    assert out[2]["is_price_nonpositive"] and out[2]["is_freight_negative"] and out[2]["is_ship_date_outlier"] is None
    assert out[2]["freight_ratio"] is None
    assert out[3]["is_ship_date_outlier"] and out[3]["total_item_value"] == 30.01 and out[3]["freight_ratio"] == 0.5


def test_city_text_normalisation_and_folding(spark):
    df = spark.createDataFrame([("  São\t  Paulo ",), ("Ribeirão Preto ",), ("x ",), (None,)], "c string")
    got = df.select(silver.normalize_text("c", "lower").alias("n"), silver.fold_accents("c").alias("f")).collect()
    assert got[0]["n"] == "são paulo" and got[0]["f"] == "  sao  paulo "
    assert got[1]["f"] == "ribeirao preto " and got[2]["f"] == "x " and got[3]["f"] is None


def test_delivery_speed_bands(spark):
    df = spark.createDataFrame([(d,) for d in [-1, 3, 4, 7, 8, 14, 15, None]], "d int")
    bands = [r[0] for r in df.select(gold.delivery_speed(F.col("d"))).collect()]
    assert bands == ["0-3 day", "0-3 day", "4-7 day", "4-7 day", "8-14 day", "8-14 day", "15+ day", "15+ day"]


def test_pareto_same_city_two_states_share_rank(spark):
    rows = [(f"s{i}", 1, city, st) for i, (city, st) in enumerate(
        [("lagoa", "QA"), ("lagoa", "QA"), ("lagoa", "QB"), ("lagoa", "QB"), ("rio", "QA")])]
    sellers = spark.createDataFrame(rows, "seller_id string, seller_zip_code_prefix int, seller_city string, "
                                          "seller_state string")
    out = {(r["city_display"], r["state_code"]): r for r in gold.build_seller_city_pareto(sellers).collect()}
    assert out[("Lagoa", "QA")]["rnk"] == out[("Lagoa", "QB")]["rnk"] == 1
    assert out[("Rio", "QA")]["rnk"] == 2
    assert out[("Lagoa", "QA")]["cum_share"] == 0.4 and out[("Lagoa", "QB")]["cum_share"] == 0.8
    assert out[("Rio", "QA")]["cum_share"] == 1.0


def test_order_performance_children_and_null_children(spark, sf_dir):
    from marketlake.plans.marketplace import Marketplace

    m = Marketplace(spark, sf_dir)
    perf = m.order_performance
    assert perf.count() == perf.select("order_id").distinct().count()
    assert perf.count() == m.silver_orders.select("order_id").distinct().count()
    no_lines = perf.where(F.col("item_count").isNull())
    assert no_lines.where(F.col("order_value").isNotNull()).count() == 0
