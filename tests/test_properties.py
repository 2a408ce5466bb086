"""Property tests: core operators against brute-force Python on small generated frames."""

from __future__ import annotations

import csv
import datetime as dt
import io
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.functions.numeric import exact, round_half_up, share
from marketlake.operators.relational import Order, dedupe_by_key, exact_quantile, group_mode
from marketlake.sources.landing import bind_by_header

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

cents = st.integers(min_value=-10**7, max_value=10**7).map(lambda c: c / 100)


@SETTINGS
@given(st.lists(st.tuples(cents, cents), min_size=1, max_size=30))
def test_sum_and_round_are_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "a double, b double")
    got = df.agg(round_half_up(F.sum(exact("a") + exact("b")), 2).alias("s"),
                 round_half_up(F.avg(exact("a")), 2).alias("m")).first()
    total = sum(Decimal(str(a)) + Decimal(str(b)) for a, b in pairs)
    mean = sum(Decimal(str(a)) for a, _ in pairs) / len(pairs)
    assert Decimal(str(got["s"])) == total.quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert Decimal(str(got["m"])) == mean.quantize(Decimal("0.01"), ROUND_HALF_UP)


@SETTINGS
@given(st.integers(min_value=0, max_value=10**6), st.integers(min_value=0, max_value=10**6))
def test_share_rounds_half_up(spark, part, whole):
    got = spark.range(1).select(share(F.lit(part), F.lit(whole), 4).alias("s")).first()["s"]
    want = 0.0 if whole == 0 else float((Decimal(part) / Decimal(whole)).quantize(Decimal("0.0001"), ROUND_HALF_UP))
    assert got == want


keys = st.sampled_from(["a", "b", "c", None])
maybe_ts = st.one_of(st.none(), st.integers(min_value=0, max_value=5).map(lambda d: dt.datetime(2018, 1, 1 + d)))
maybe_num = st.one_of(st.none(), st.integers(min_value=0, max_value=4))


@SETTINGS
@given(st.lists(st.tuples(keys, maybe_ts, maybe_num, st.text(alphabet="xyz", max_size=2)), min_size=1, max_size=25))
def test_dedupe_matches_python_sort(spark, rows):
    df = spark.createDataFrame(rows, "k string, t timestamp, n int, s string")
    got = {r["k"]: tuple(r) for r in dedupe_by_key(df, ["k"], [Order("t", desc=True), Order("n"), Order("s")]).collect()}

    def sort_key(r):
        t, n = r[1], r[2]
        return (t is None, -(t.timestamp()) if t else 0, n is None, n if n is not None else 0, r[3])

    want = {}
    for r in sorted(rows, key=sort_key):
        want.setdefault(r[0], r)
    assert set(got) == set(want)
    for k in want:
        assert sort_key(got[k]) == sort_key(want[k])


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([1, 2]), st.sampled_from(["p", "q", "r"])), min_size=1, max_size=30))
def test_group_mode_ties_to_smallest(spark, rows):
    df = spark.createDataFrame(rows, "g int, v string")
    got = {r["g"]: (r["v"], r["_mode_cnt"]) for r in group_mode(df, ["g"], ["v"]).collect()}
    for g in {r[0] for r in rows}:
        counts = {}
        for gg, v in rows:
            if gg == g:
                counts[v] = counts.get(v, 0) + 1
        best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        assert got[g] == best


@SETTINGS
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60),
       st.sampled_from([0.0, 0.1, 0.5, 0.9, 1.0]))
def test_exact_quantile_matches_interpolation(spark, values, q):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    s = sorted(values)
    pos = q * (len(s) - 1)
    lo, hi = int(pos // 1), int(-(-pos // 1))
    want = s[lo] + (s[hi] - s[lo]) * (pos - lo)
    assert abs(exact_quantile(df, "x", q) - want) < 1e-9


field = st.one_of(st.just(""), st.text(alphabet="ab ,\"", min_size=1, max_size=4))


@SETTINGS
@given(st.permutations(["id", "x", "y"]), st.lists(st.tuples(field, field, field), min_size=1, max_size=5))
def test_header_binding_matches_csv_module(spark, header, records):
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    w.writerow(header)
    for rec in records:
        w.writerow(rec)
    text = buf.getvalue()
    lines = text.split("\n")[:-1]
    if any("\n" in f for rec in records for f in rec) or len(lines) != len(records) + 1:
        return
    rows = [("f", "file.csv", dt.datetime(2018, 1, 1), i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "feed string, file_name string, landed_at timestamp, line_no int, line string")
    got = sorted(tuple(r) for r in bind_by_header(df, ["id", "x", "y"], keep=("line_no",)).collect())
    parsed = list(csv.reader(io.StringIO(text)))
    want = sorted((i + 2, *[(dict(zip(parsed[0], rec)).get(c) or None) for c in ["id", "x", "y"]])
                  for i, rec in enumerate(parsed[1:]))
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(min_value=0, max_value=9),
                          st.integers(min_value=0, max_value=3)), min_size=1, max_size=60, unique=True))
def test_sequence_within_key_matches_window(spark, rows):
    from pyspark.sql import Window

    from marketlake.operators.relational import sequence_within_key

    df = spark.createDataFrame(rows, "k string, t int, u int").repartition(5)
    got = sorted(tuple(r) for r in sequence_within_key(df, "k", ["t", "u"], "t", "seq", "nxt").collect())
    w = Window.partitionBy("k").orderBy("t", "u")
    want = sorted(tuple(r) for r in df.select("k", "t", "u", F.row_number().over(w).alias("seq"),
                                               F.lead("t").over(w).alias("nxt")).collect())
    assert got == want
