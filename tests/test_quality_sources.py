"""Quality audits on awkward inputs and the file readers (all rows and files are made up)."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from marketlake.plans import quality
from marketlake.sources import files


@pytest.fixture()
def awkward(spark):
    rows = [(None, "a", 1.0), (None, "  ", float("nan")), ("k1", "\t", None), ("k1", "", 2.0), ("k2", None, 3.0)]
    return spark.createDataFrame(rows, "id string, txt string, x double")


def test_missing_value_report_counts_blank_and_nan(spark, awkward):
    got = {r["column_name"]: r for r in quality.build_missing_value_report({"t": awkward}).collect()}
    assert got["id"]["missing_count"] == 2
    assert got["txt"]["missing_count"] == 3  # NULL, spaces and empty; a tab is not a space
    assert got["x"]["missing_count"] == 2 and got["x"]["missing_ratio"] == 0.4


def test_missing_value_report_on_empty_table(spark):
    empty = spark.createDataFrame([], "id string, x double")
    got = quality.build_missing_value_report({"e": empty}).collect()
    assert {(r["column_name"], r["missing_count"], r["missing_ratio"]) for r in got} == {("id", 0, 0.0), ("x", 0, 0.0)}


def test_key_audits_count_null_keys_as_designed(spark, awkward):
    audit = quality.build_duplicate_key_audit({"t": awkward}, {"t": ["id"]}).first()
    assert (audit["total_rows"], audit["distinct_keys"], audit["duplicates"]) == (5, 3, 2)
    pk = quality.build_primary_key_check({"t": awkward}, {"t": "id"}).first()
    assert (pk["n_rows"], pk["unique_ids"], pk["dupes"], pk["null_ids"]) == (5, 2, 3, 2)
    dup = {r["id"]: r["cnt"] for r in quality.build_duplicate_keys(awkward, "id").collect()}
    assert dup == {None: 2, "k1": 2}


def test_numeric_summary_skips_nan(spark, awkward):
    row = quality.build_numeric_summary({"t": awkward}).first()
    assert row["column_name"] == "x" and row["count"] == 4 and row["mean"] == 2.0 and row["max"] == 3.0


def test_profile_exact_and_approx(spark, awkward):
    exact = {r["column_name"]: r for r in quality.build_profile_columns({"t": awkward}).collect()}
    assert exact["id"]["distinct_count"] == 2 and exact["txt"]["distinct_count"] == 4
    assert exact["x"]["data_type"] == "double" and exact["id"]["min_value"] == "k1"
    approx = {r["column_name"]: r for r in quality.build_approx_profile_columns({"t": awkward}).collect()}
    assert approx["id"]["non_null_count"] == 3 and approx["id"]["approx_distinct"] == 2.0


def test_score_gate(spark):
    ok = spark.createDataFrame([(1,), (5,)], "review_score int")
    bad = spark.createDataFrame([(1,), (6,), (None,)], "review_score int")
    assert quality.build_score_check(ok).first()["passed"]
    row = quality.build_score_check(bad).first()
    assert row["violations"] == 2 and not row["passed"]
    from pyspark.sql import functions as F

    with pytest.raises(quality.CheckFailed):
        quality.enforce_check(bad, "score", F.col("review_score").between(1, 5))


def _write(root, name, text):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_csv_readers(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(root, "a/one.csv", "id,amount,note\n1,2.5,\"multi\nline\"\n2,3,plain\n")
    _write(root, "b/two.csv", "amount,id,extra\n4,3,x\n")
    typed = files.read_csv(spark, os.path.join(root, "a"), multi_line=True)
    assert dict(typed.dtypes)["amount"] == "double" and typed.count() == 2
    pos = files.read_csv_positional(spark, os.path.join(root, "a/one.csv"), ["c1", "c2", "c3"], "id")
    assert pos.count() == 3  # the multi-line note splits into an extra line when read line by line
    folder = {r["id"]: r for r in files.read_csv_folder(spark, root).collect()}
    assert folder["3"]["amount"] == "4" and folder["3"]["extra"] == "x" and folder["2"]["extra"] is None
    meta = files.with_file_metadata(typed).select("source_file").first()[0]
    assert meta.endswith("one.csv")
    big = files.largest_files(spark, root, k=1).first()
    assert big["path"].endswith("one.csv") and math.isclose(big["size_kb"], round(45 / 1024, 2))
    assert files.read_binary_files(spark, os.path.join(root, "b/*.csv")).first()["length"] == 22


def test_history_keeps_one_slice_per_run(spark, sf_dir):
    import datetime as dt

    from marketlake.sources.store import TableStore

    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    df = spark.createDataFrame([("t", "c", 1, 0.5)], "table_name string, column_name string, missing_count bigint, "
                                                      "missing_ratio double")
    from pyspark.sql import functions as F

    for ts in (t1, t2, t1):
        hist = quality.store_history_slice(store, df.select(F.lit(ts).alias("run_ts"), "*"), "hist")
    assert hist.count() == 2


def test_publish_with_comments(spark):
    from marketlake.sources.store import TableStore

    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    store.replace(spark.createDataFrame([(1, "a")], "id int, name string"), "people")
    t = store.publish("people", "silver_test.people", comment="People's table", column_comments={"id": "the key"})
    assert t.count() == 1
    described = {r["col_name"]: r["comment"] for r in spark.sql("DESCRIBE TABLE silver_test.people").collect()}
    assert described["id"] == "the key"
    info = spark.sql("DESCRIBE TABLE EXTENDED silver_test.people").collect()
    assert any(r["data_type"] == "People's table" for r in info)


def test_publish_follows_a_moved_table(spark):
    from marketlake.sources.store import TableStore

    a = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    b = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    a.replace(spark.createDataFrame([(1,)], "id int"), "t")
    b.replace(spark.createDataFrame([(1,), (2,)], "id int"), "t")
    assert a.publish("t", "moved_test.t").count() == 1
    assert b.publish("t", "moved_test.t").count() == 2
    assert a.read("t").count() == 1  # the first folder is untouched
