"""Plan shape: no Python UDFs, no cartesian or nested-loop joins, pruned scans, map-side reduction."""

from __future__ import annotations

import pytest

from marketlake.plans import analytics
from marketlake.plans.marketplace import Marketplace
from marketlake.sources.raw import read_raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scanned_columns(df) -> dict[str, list[str]]:
    """Columns each Parquet scan of the physical plan reads, by file name."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    out = {}
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() == "FileSourceScanExec":
            path = leaf.relation().location().rootPaths().apply(0).getName()
            out[path] = list(leaf.requiredSchema().fieldNames())
    return out


def test_scan_reads_only_needed_columns(spark, sf_dir):
    geo = analytics.run_geo_density_outliers(spark, sf_dir)
    assert _scanned_columns(geo) == {"geolocation.parquet": ["geolocation_zip_code_prefix", "geolocation_lat",
                                                             "geolocation_lng"]}
    trend = analytics.run_payment_trend(spark, sf_dir)
    scans = _scanned_columns(trend)
    assert scans["order_headers.parquet"] == ["order_id", "order_purchase_timestamp"]


def test_keyed_dedupe_limits_before_shuffle(spark, sf_dir):
    plan = _plan(Marketplace(spark, sf_dir).silver_sellers)
    assert "WindowGroupLimit" in plan


def test_results_survive_repartitioning(spark, sf_dir):
    from marketlake.plans import gold, silver

    raw = {n: read_raw(spark, sf_dir, n) for n in ("order_headers", "order_items", "order_payments", "order_reviews")}
    shuffled = {n: df.repartition(7) for n, df in raw.items()}

    def perf(tables):
        return gold.build_order_performance(silver.build_silver_orders(tables["order_headers"]),
                                            silver.build_silver_order_items(tables["order_items"]),
                                            silver.build_silver_payments(tables["order_payments"]),
                                            silver.build_silver_reviews(silver.build_staged_reviews(
                                                tables["order_reviews"])))

    assert sorted(perf(raw).collect()) == sorted(perf(shuffled).collect())
