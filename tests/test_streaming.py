"""File-stream jobs on small landing folders written by the tests (all rows are made up)."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from marketlake.streaming import  items


def _land(root: str, name: str, lines: list[str]) -> None:
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))


def _run():
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return base, os.path.join(base, "landing"), os.path.join(base, "out"), os.path.join(base, "ckpt")


def test_item_staging_restart_takes_only_appends(spark):
    base, _, out, ckpt = _run()
    src = os.path.join(base, "src")
    schema = ("order_id string, order_item_id int, product_id string, seller_id string, "
              "shipping_limit_date timestamp, price double, freight_value double")
    spark.createDataFrame([("o1", 1, "p", "s", None, 49.0, 1.0)], schema).write.mode("append").parquet(src)
    assert items.stage_order_items(spark, src, out, ckpt).count() == 1
    spark.createDataFrame([("o2", 1, "p", "s", None, 100.0, None)], schema).write.mode("append").parquet(src)
    staged = items.stage_order_items(spark, src, out, ckpt)
    assert staged.count() == 2
    enriched = {r["order_id"]: r for r in items.enrich_items(staged).collect()}
    assert enriched["o1"]["price_segment"] == "medium" and enriched["o1"]["has_freight"]
    assert enriched["o2"]["total_amount"] is None and enriched["o2"]["price_segment"] == "high"
    assert not enriched["o2"]["has_freight"]
    summary = {r["price_segment"]: r for r in items.item_segment_summary(items.enrich_items(staged)).collect()}
    assert summary["high"]["total_orders"] == 1 and summary["high"]["total_revenue"] is None
    assert staged.where(F.col("order_id") == "o1").first()["total_amount"] == 50.0


def test_line_numbers_survive_file_splits(spark):
    from marketlake.sources.files import read_file_lines

    base, landing, _, _ = _run()
    lines = ["h1,h2"] + [f"{i},{'x' * (i % 7)}" for i in range(400)]
    _land(landing, "big/one.csv", lines)
    _land(landing, "big/two.csv", ["h1,h2", "a,b", "", "c,d\r"])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        got = {(r["file_name"].rsplit("/", 1)[-1], r["line_no"]): r["line"]
               for r in read_file_lines(spark, landing).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {("one.csv", i + 1): line for i, line in enumerate(lines)}
    want.update({("two.csv", 1): "h1,h2", ("two.csv", 2): "a,b", ("two.csv", 4): "c,d"})
    assert got == want
