"""Results worked out by hand for cases that a careless plan gets wrong."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from marketlake.plans.analytics import build_payment_mix, build_sales_trend
from marketlake.plans.quality import build_key_frequency
from marketlake.plans.reports import store_segment_outputs
from marketlake.sources.landing import bind_by_header
from marketlake.sources.store import TableStore


def landed(spark, *files):
    rows = [("f", name, i, line) for name, lines in files for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "feed string, file_name string, line_no int, line string")


def test_quoted_headers_and_fields_past_the_header(spark):
    lines = landed(spark, ("a.csv", ['"order_id","name, full",x\r', '0001,"A, B",1\r', "2,,3,4,5\r"]), ("b.csv", ["x,order_id", "9,A-2"]))
    rows = bind_by_header(lines, ["order_id", "name, full"], rescue=True, keep=()).collect()
    found = {r["order_id"]: (r["name, full"], json.loads(r["_rescued_data"])) for r in rows}
    assert found == {"0001": ("A, B", {"x": "1"}), "2": (None, {"x": "3", "_extra_1": "4", "_extra_2": "5"}), "A-2": (None, {"x": "9"})}


def test_means_are_rounded_once(spark):
    # 20,001 payments that sum to 99.999: the mean 0.00499970 is 0.00, though at six places it is 0.005.
    payments = spark.range(20_001).select(
        F.lit("card").alias("payment_type"), F.lit(1).alias("payment_installments"),
        F.when(F.col("id") < 1, 99.99).otherwise(0.0).cast("decimal(18,2)").alias("payment_value")).withColumn("payment_per_installment", F.col("payment_value"))
    row = build_payment_mix(payments).first()
    assert (row["avg_value"], row["avg_per_installment"], row["total_value"]) == (0.0, 0.0, 99.99)


def test_growth_is_rounded_once(spark):
    perf = spark.createDataFrame([("2018-01-03", 2000000.0), ("2018-02-01", 2000099.99)], "d string, order_value double").select(
        F.to_date("d").alias("purchase_date"), "order_value")
    growth = {str(r["month_start"]): r["growth_pct"] for r in build_sales_trend(perf).collect()}
    assert growth == {"2018-01-01": None, "2018-02-01": 0.0}  # 0.0049995 percent


def test_key_frequency_totals_and_ties(spark):
    keys = spark.createDataFrame([(k,) for k in [3, 3, 2, 2, 1, None]], "k int")
    assert [tuple(r) for r in build_key_frequency(keys, "k", 2).collect()] == [(2, 2, 6, 3), (3, 2, 6, 3)]


def test_segments_keep_their_text_and_reruns_replace_their_own(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    def sales(*rows):
        return spark.createDataFrame(rows, "state string, customer_segment string, total double")
    store_segment_outputs(store, sales(("s", "007", 1.0), ("s", "9", 2.0), ("s", "", 3.0), ("s", None, 4.0)))
    found = store_segment_outputs(store, sales(("t", "007", 5.0)))
    assert {(r["state"], r["customer_segment"], r["total"]) for r in found.collect()} == {("t", "007", 5.0), ("s", "9", 2.0), ("s", "", 3.0), ("s", None, 4.0)}
