"""Approximate summaries against exact answers, on the given tables and on skewed input."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stockcover import jobs
from stockcover.operators.sketches import heavy_hitters
from tests.conftest import data_dir


@pytest.mark.parametrize("fan_in", [1000, 2])
def test_heavy_hitters_bounds_on_skewed_input(spark, fan_in):
    rng = random.Random(11)
    # Made-up weights: one key holds a third of the weight, a few are near the thresholds.
    rows = [("hot", 1.0)] * 30000 + [("near", 1.0)] * 1100 + [("half", 1.0)] * 480
    rows += [(f"k{rng.randrange(5000)}", 1.0) for _ in range(58000)] + [(None, 1.0)] * 500
    df = spark.createDataFrame(rows, "key string, w double").repartition(7)
    total = sum(w for _, w in rows)
    exact = {}
    for k, w in rows:
        if k is not None:
            exact[k] = exact.get(k, 0.0) + w
    got = {r.key: r.approx_w for r in heavy_hitters(df, "key", "w", 0.01, 0.001, fan_in=fan_in).collect()}
    for k, w in exact.items():
        if w >= 0.01 * total:
            assert k in got
        if w < 0.005 * total:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.001 * total


def test_top_sellers_on_tables(spark):
    d = data_dir("sf0.01")
    analysis = jobs.sales_coverage_analysis(spark, d)
    exact = {r.product_id: r.units for r in analysis.groupBy("product_id").agg(F.sum("units").alias("units")).collect()}
    total = sum(exact.values())
    got = {r.product_id: r.approx_units for r in jobs.approx_top_sellers(spark, d).collect()}
    hot = max((k for k in exact if k is not None), key=lambda k: exact[k])
    assert hot in got
    for k, w in exact.items():
        if k is not None and w >= 0.01 * total:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= 0.005 * total and abs(est - exact[k]) <= 0.001 * total


def test_distinct_products_per_brand(spark):
    d = data_dir("sf0.01")
    analysis = jobs.sales_coverage_analysis(spark, d)
    exact = {r.brand: r.n for r in analysis.groupBy("brand").agg(F.count_distinct("product_id").alias("n")).collect()}
    got = {r.brand: r.approx_products for r in jobs.approx_distinct_products_by_brand(spark, d).collect()}
    assert set(got) == set(exact)
    within = sum(1 for b in exact if abs(got[b] - exact[b]) <= 0.05 * max(exact[b], 1))
    assert within >= 0.95 * len(exact)
    assert all(abs(got[b] - exact[b]) <= max(0.1 * exact[b], 1) for b in exact)


def test_doc_quantiles_rank_error(spark):
    d = data_dir("sf0.01")
    docs = sorted(r.doc for r in jobs.inventory_coverage_report(spark, d).where("drr > 0").collect())
    n = len(docs)
    for r in jobs.approx_doc_quantiles(spark, d).collect():
        lo = sum(1 for v in docs if v < r.doc)
        hi = sum(1 for v in docs if v <= r.doc)
        target = r.quantile * n
        assert r.doc in docs
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_quantiles_of_nothing_are_null(spark):
    from stockcover.operators.sketches import approx_quantiles

    empty = spark.createDataFrame([], "doc double")
    got = [(r.quantile, r.doc) for r in approx_quantiles(empty, "doc", [0.5, 0.9]).collect()]
    assert got == [(0.5, None), (0.9, None)]
