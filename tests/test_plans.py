"""Physical plans and properties that must hold at any scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockcover import jobs
from stockcover.plans import coverage as cov
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


CORE = ["sales_coverage_analysis", "out_of_stock_report", "unique_product_report", "inventory_coverage_report",
        "headline_metrics", "coverage_by_sales_file", "coverage_days_sweep", "brand_manager_exceptions",
        "daily_units_by_product", "period_run_rate_change", "key_variant_audit", "measure_parse_audit"]


@pytest.mark.parametrize("name", CORE)
def test_core_plans_stay_in_the_jvm(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_scan_prunes_columns_and_pushes_filters(spark):
    sales = spark.read.parquet(f"{data_dir('sf0.001')}/sales_report.parquet")
    plan = _plan(cov.raw_units_total(sales))
    assert "ReadSchema: struct<row_no:bigint,units:string>" in plan
    pushed = _plan(sales.where(F.col("file_id") == 0).select("row_no"))
    assert "PushedFilters: [IsNotNull(file_id), EqualTo(file_id,0)]" in pushed


def test_results_do_not_depend_on_partitioning(spark):
    d = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(jobs.unique_product_report(spark, d).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(jobs.unique_product_report(spark, d).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x.product_id == y.product_id
        assert x.drr == y.drr and x.doc == y.doc
        assert all(abs((x[c] or 0) - (y[c] or 0)) <= 1e-9 * max(abs(x[c] or 0), 1.0) for c in ("units", "amount", "cp", "stock"))


def test_report_properties(spark):
    d = data_dir("odd")
    analysis = jobs.sales_coverage_analysis(spark, d)
    n = analysis.count()
    buckets = jobs.stock_bucket_counts(spark, d).first()
    assert sum(buckets) == n
    oos = {r.row_no for r in jobs.out_of_stock_report(spark, d).collect()}
    over = {r.row_no for r in jobs.overstock_report(spark, d).collect()}
    assert not oos & over
    raw = jobs.raw_units_total(spark, d).first().total_units
    assert raw >= analysis.agg(F.sum("units")).first()[0]
    distinct_lines = spark.read.parquet(f"{d}/sales_report.parquet").select("row_no").distinct().count()
    assert analysis.select("row_no").distinct().count() == n <= distinct_lines
    listings = jobs.inventory_coverage_report(spark, d).count()
    assert listings == jobs.clean_inventory_export(spark, d).count()
