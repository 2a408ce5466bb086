"""Header-bound parsing of landed lines, file inventory and the customer change feed.

All feed lines here are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest
from marketlake.sources.landing import bind_by_header, build_file_inventory, build_largest_files

T = dt.datetime

FILES = {
    "orders/a.csv": ["order_id,amount,category", "o1,10.5,Books", 'o2,"1,5","Home, Garden"', "o3,,Toys"],
    "orders/b.csv": ["order_id,category,amount,coupon\r", "o4,Toys,7\r", "o5,,null\r"],
    "orders/c.csv": ["amount,order_id", "3.25,o6"],
}
LANDED = {"orders/a.csv": T(2018, 1, 1), "orders/b.csv": T(2018, 1, 2), "orders/c.csv": T(2018, 1, 3)}


def _lines(spark, files=FILES, feed="order_feed"):
    rows = [(feed, name, LANDED.get(name, T(2018, 1, 1)), i + 1, line)
            for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "feed string, file_name string, landed_at timestamp, line_no int, line string")


def _brute_force(files, columns):
    out = []
    for name, lines in files.items():
        text = "\n".join(line.rstrip("\r") for line in lines)
        reader = csv.reader(io.StringIO(text))
        header = next(reader)
        for i, rec in enumerate(reader):
            row = dict(zip(header, rec))
            out.append((name, i + 2, *[(row.get(c) or None) for c in columns]))
    return sorted(out)


def test_bind_by_header_matches_python_csv(spark):
    cols = ["order_id", "amount", "category", "coupon"]
    got = sorted(tuple(r) for r in bind_by_header(_lines(spark), cols, keep=("file_name", "line_no")).collect())
    assert got == _brute_force(FILES, cols)


def test_rescue_keeps_unknown_columns_as_json(spark):
    rows = {r["line_no"]: r for r in bind_by_header(_lines(spark).where("file_name = 'orders/b.csv'"),
                                                    ["order_id", "amount", "category"], rescue=True).collect()}
    assert rows[2]["_rescued_data"] is None  # coupon is empty on this line
    files = {"x.csv": ["order_id,coupon,extra", "o9,SAVE,1"]}
    r = bind_by_header(_lines(spark, files), ["order_id"], rescue=True).first()
    assert r["_rescued_data"] == '{"coupon":"SAVE","extra":"1"}'


def test_inventory_sizes_and_headers(spark):
    inv = {r["file_name"]: r for r in build_file_inventory(_lines(spark)).collect()}
    for name, lines in FILES.items():
        assert inv[name]["size_bytes"] == sum(len(line.encode("utf-8")) + 1 for line in lines)
        assert inv[name]["data_rows"] == len(lines) - 1
    assert inv["orders/b.csv"]["header"] == "order_id,category,amount,coupon"
    top = build_largest_files(build_file_inventory(_lines(spark)), k=2).collect()
    assert [r["file_name"] for r in top] == ["orders/a.csv", "orders/b.csv"]


CUSTOMER_FILES = {
    "customers/1.csv": ["customer_id,customer_name,membership_level,city,email,operation_ts",
                        "1,Ana,Standard,Lakemont,ana@mail.example,2018-01-01 00:00:00",
                        "2,Bo,Silver,Ashgrove,bo@mail,2018-01-01 00:00:00"],
    "customers/2.csv": ["customer_id,customer_name,membership_level,city,email,operation_ts",
                        "1,Ana,Gold,Lakemont,ana@mail.example,2018-02-01 00:00:00",
                        "1,Ana,Gold,Lakemont,ana@mail.example,2018-02-01 00:00:00",
                        "3,Cy,Premium,Rio,cy@mail.example,2018-02-01 00:00:00"],
    "customers/3.csv": ["customer_id,customer_name,membership_level,city,email,operation_ts\r",
                        "2,Bo,Gold,Ashgrove,bo@mail.example,2018-03-01 00:00:00\r",
                        ",NoId,Gold,X,x@mail.example,2018-03-01 00:00:00\r",
                        "4,,Gold,X,x@mail.example,2018-03-01 00:00:00\r",
                        "5,Dee,Diamond,X,x@mail.example,2018-03-01 00:00:00\r",
                        "6,Eve,Gold,X,x@mail.example,\r"],
}
CUSTOMER_LANDED = {"customers/1.csv": T(2018, 1, 2), "customers/2.csv": T(2018, 2, 2), "customers/3.csv": T(2018, 3, 2)}


@pytest.fixture()
def change_lines(spark):
    rows = [("customer_updates", name, CUSTOMER_LANDED[name], i + 1, line)
            for name, lines in CUSTOMER_FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "feed string, file_name string, landed_at timestamp, line_no int, line string")
