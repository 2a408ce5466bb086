"""CSV files read back field by field. All rows are made up for the tests."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlake.plans.bronze import load_marketplace_csv, typed_columns
from marketlake.sources.files import read_csv_folder, scan_landed_files, write_csv
from marketlake.sources.raw import MARKETPLACE_TABLES, read_raw
from marketlake.sources.store import TableStore

ODD_TEXT = ["x,y", 'she said "no"', '"', '""', "", None, " outer ", "\t", "a\r\nb\rc\nd", "\n", "\r", "\\", "\\\"q\\", "ção 😀", "null", "NULL", "\\N",
            "#x", "-", "'", "a\\,b", ",", "end\r"]


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write(path: str, content: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(content)


def test_odd_text_survives_a_round_trip(spark):
    rows = [(a, b, a) for a in ODD_TEXT for b in ODD_TEXT] + [(None, None, None)] * 2
    path = folder() + "/out"
    write_csv(spark.createDataFrame(rows, "a string, `b c` string, d string").repartition(3), path)
    back = read_csv_folder(spark, path)
    assert back.columns == ["file_name", "a", "b c", "d"]
    assert Counter(tuple(r)[1:] for r in back.collect()) == Counter(rows)


def test_quoted_headers_and_torn_lines(spark):
    root = folder()
    write(root + "/d 1/a.csv", b'"id","note, long","x"\r\n1,"two\r\nlines",\r\n2,"",3\r\n')
    write(root + "/d 1/b.csv", b'x,id\n9,7\n')
    write(root + "/e/c.csv", b"")
    rows = {r["id"]: r for r in read_csv_folder(spark, root).collect()}
    assert set(rows) == {"1", "2", "7"}
    assert (rows["1"]["note, long"], rows["1"]["x"]) == ("two\r\nlines", None)
    assert (rows["2"]["note, long"], rows["2"]["x"]) == ("", "3")
    assert (rows["7"]["note, long"], rows["7"]["x"]) == (None, "9") and rows["7"]["file_name"].endswith("b.csv")
    assert read_csv_folder(spark, root, glob="*.txt").count() == 0


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_all_marketplace_tables_are_loaded_unchanged(spark, data_root, data):
    source, root = os.path.join(data_root, data), folder()
    for name in MARKETPLACE_TABLES:
        write_csv(read_raw(spark, source, name), f"{root}/files/{name}")
    loaded = load_marketplace_csv(spark, f"{root}/files", TableStore(spark, root + "/tables"))
    for name in MARKETPLACE_TABLES:
        raw = read_raw(spark, source, name)
        assert loaded[name].dtypes == raw.dtypes
        assert loaded[name].exceptAll(raw).isEmpty() and raw.exceptAll(loaded[name]).isEmpty(), name


def test_text_of_another_type_is_an_error(spark):
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        typed_columns(spark.createDataFrame([("12x",)], "n string"), [("n", "int")]).collect()


def test_landed_files_are_scanned_as_they_lie(spark):
    root = folder()
    files = {"a/2018/x 1.csv": b"h\r\n1\r\n", "a/2018/copy.csv": b"h\r\n1\r\n", "b/bytes.bin": bytes(range(256))}
    for name, content in files.items():
        write(f"{root}/{name}", content)
    write(root + "/b/empty.csv", b"")
    scanned = scan_landed_files(spark, root + "/")
    assert {r["file_name"]: bytes(r["content"]) for r in scanned.collect()} == files
    assert {r["file_name"]: r["length"] for r in scanned.drop("content").collect()} == {n: len(c) for n, c in files.items()}
    assert scanned.where(F.length("content") != F.col("length")).isEmpty()
