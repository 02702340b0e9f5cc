"""Every report on the hand-worked data set of ``tests/golden.py``."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockcover.plans import coverage as cov
from tests.golden import golden_tables


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


@pytest.fixture(scope="module")
def analysis(tables):
    sales, master, listings = tables
    return cov.sales_coverage_analysis(sales, master, listings, 27)


def _by(df, key, cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def test_sales_coverage_rows(analysis):
    got = _by(analysis, "row_no", ["product_id", "brand", "units", "drr", "stock", "doc"])
    assert got == {
        1: ("A", "Acme", 27.0, 1.0, 30.0, 30.0),
        2: ("A", "Acme", 54.0, 2.0, 30.0, 15.0),
        3: ("B", None, 27.0, 1.0, 0.0, 0.0),
        4: ("C", "Core", 1.0, 0.04, 10.0, 250.0),
        8: ("F", None, 27.0, 1.0, None, 0.0),
        9: ("G", "Acme", 27.0, 1.0, -5.0, -5.0),
        10: (None, "Ghost", 27.0, 1.0, None, 0.0),
        11: ("H", "Acme", 27.0, 1.0, 90.0, 90.0),
    }


def test_sales_coverage_columns(analysis):
    assert analysis.columns == ["row_no", "file_id", "product_id", "vendor_sku", "product_name", "brand_manager",
                                "brand", "sku_id", "units", "amount", "fns", "cp", "drr", "stock", "doc"]
    assert dict(analysis.dtypes)["cp"] == "string"


def test_exception_reports(analysis):
    oos = cov.out_of_stock_report(analysis)
    assert [r.row_no for r in oos.collect()] == [3, 8, 10]
    assert {r.stock for r in oos.collect()} == {0.0}
    over = cov.overstock_report(analysis)
    assert [r.row_no for r in over.collect()] == [4, 11]


def test_unique_product_report(analysis):
    got = _by(cov.unique_product_report(analysis), "product_id",
              ["sku_id", "units", "amount", "cp", "drr", "stock", "doc"])
    assert got == {
        "A": ("A-2", 81.0, 8100.0, 20.0, 3.0, 60.0, 45.0),
        "B": ("B-1", 27.0, 540.0, 2.5, 1.0, 0.0, 0.0),
        "C": ("C-1", 1.0, 100.0, 0.0, 0.04, 10.0, 250.0),
        "F": ("F-1", 27.0, 270.0, 0.0, 1.0, 0.0, 0.0),
        "G": ("G-1", 27.0, 810.0, 3.0, 1.0, -5.0, -5.0),
        "H": ("H-1", 27.0, 1350.0, 1.0, 1.0, 90.0, 90.0),
    }


def test_inventory_reports(tables, analysis):
    _, master, listings = tables
    report = cov.inventory_coverage_report(listings, analysis, master, 27)
    got = sorted((r.product_id or "", r.cp, r.stock, r.stock_value, r.sales_qty, r.drr, r.doc) for r in report.collect())
    assert got == sorted([
        ("A", 10.0, 30.0, 300.0, 81.0, 3.0, 10.0), ("A", 10.0, 999.0, 9990.0, 81.0, 3.0, 333.0),
        ("B", 2.5, 0.0, 0.0, 27.0, 1.0, 0.0), ("C", 0.0, 10.0, 0.0, 1.0, 0.04, 250.0),
        ("D", 4.0, 8.0, 32.0, 0.0, 0.0, 0.0), ("E", 0.125, 1.0, 0.12, 0.0, 0.0, 0.0),
        ("G", 3.0, -5.0, -15.0, 27.0, 1.0, -5.0), ("H", 1.0, 90.0, 90.0, 27.0, 1.0, 90.0),
        ("", 1.0, 7.0, 7.0, 27.0, 1.0, 7.0),
    ])
    assert report.columns[:13] == ["row_no", "file_id", "product_id", "vendor_sku", "brand", "brand_manager", "cp",
                                   "stock", "stock_value", "sales_qty", "drr", "doc", "stock_raw"]
    zero = cov.zero_sales_report(report)
    assert sorted(r.product_id for r in zero.collect()) == ["D", "E"]
    shape = {r.table_name: (r.rows, r.columns) for r in cov.inventory_shape(report).collect()}
    assert shape["clean_inventory"][0] == 9 and shape["zero_sales"] == (2, len(report.columns))


def test_clean_listings(tables):
    _, _, listings = tables
    clean = cov.clean_inventory_export(listings)
    assert sorted(r.row_no for r in clean.collect()) == [1, 2, 4, 5, 6, 7, 8, 9, 10]
    assert clean.columns == listings.columns


def test_summaries(analysis):
    oos = cov.exception_summary(cov.out_of_stock_report(analysis))
    assert [(r.label, r.doc, r.drr) for r in oos.collect()] == [
        ("Ghost | nan", 0.0, 1.0), ("nan | B", 0.0, 1.0), ("nan | F", 0.0, 1.0)]
    over = cov.exception_summary(cov.overstock_report(analysis))
    assert [(r.label, r.doc, r.drr) for r in over.collect()] == [("Acme | H", 90.0, 1.0), ("Core | C", 250.0, 0.04)]
    brands = cov.brand_only_summary(cov.out_of_stock_report(analysis))
    assert [(r.brand, r.label) for r in brands.collect()] == [("Ghost", "Ghost"), (None, "nan")]


def test_headline_figures(tables, analysis):
    sales, master, listings = tables
    h = cov.headline_metrics(sales, master, listings, 27).first()
    assert (h.total_lines, h.total_units, h.gmv, h.avg_doc) == (8, 222, 11197.0, 47.5)
    assert cov.duplicate_product_rows(sales).first().duplicate_rows == 2
    assert cov.raw_units_total(sales).first().total_units == 222.0
    b = cov.stock_bucket_counts(analysis).first()
    assert (b.critical, b.low, b.optimal, b.monitor, b.high, b.excess) == (4, 0, 1, 1, 0, 2)


def test_column_moves(spark):
    from stockcover.operators.ordering import move_after, move_before, move_to_front, select_existing

    df = spark.createDataFrame([(1, 2, 3, 4, 5)], "a int, sku int, b int, mgr int, brand int")
    assert move_before(df, ["mgr", "brand"], "sku").columns == ["a", "mgr", "brand", "sku", "b"]
    assert move_before(df.drop("sku"), ["mgr", "brand"], "sku").columns == ["a", "b", "mgr", "brand"]
    assert move_after(df, ["brand", "zzz"], "a").columns == ["a", "brand", "sku", "b", "mgr"]
    assert move_to_front(df, ["b", "nope", "a"]).columns == ["b", "a", "sku", "mgr", "brand"]
    assert select_existing(df, ["brand", "x", "a"]).columns == ["brand", "a"]


def test_promote_header(spark):
    from stockcover.operators.listings import promote_header

    # A made-up export read under its first header row, with an empty row above the second.
    rows = [(0, 1, None, None, None), (1, 1, " product_id", "stock ", "title"), (2, 1, "A", "30", "x"),
            (3, 2, "B", "1", "y")]
    df = spark.createDataFrame(rows, "row_no bigint, file_id bigint, c1 string, c2 string, c3 string")
    out = promote_header(df)
    assert out.columns == ["row_no", "file_id", "product_id", "stock", "title"]
    assert sorted(r.row_no for r in out.collect()) == [0, 2]


def test_summaries_without_product_or_brand(analysis):
    by_brand = cov.exception_summary(cov.out_of_stock_rows(analysis).drop("product_id"))
    assert [(r.label, r.doc, r.drr) for r in by_brand.collect()] == [("Ghost", 0.0, 1.0), ("nan", 0.0, 2.0)]
    empty = cov.exception_summary(cov.out_of_stock_rows(analysis).drop("brand"))
    assert empty.columns == ["label", "doc", "drr"] and empty.count() == 0


def test_keys_match_exactly(spark, tables):
    _, master, listings = tables
    # Made-up lines whose ids differ from the master key only in case or padding.
    sales = spark.createDataFrame([(1, 0, "a", "s", "x", "1", "1"), (2, 0, "A ", "s", "x", "1", "1")],
                                  "row_no bigint, file_id bigint, product_id string, sku_id string, brand string, "
                                  "units string, amount string")
    rows = cov.sales_coverage_analysis(sales, master, listings, 27).collect()
    assert [(r.product_id, r.fns, r.stock) for r in sorted(rows)] == [("a", None, None), ("A ", None, None)]


def test_no_valid_line_leaves_every_listing_unsold(spark, tables):
    sales, master, listings = tables
    invalid = sales.withColumn("amount", F.lit("0"))
    analysis = cov.sales_coverage_analysis(invalid, master, listings, 27)
    assert analysis.count() == 0
    report = cov.inventory_coverage_report(listings, analysis, master, 27)
    assert cov.zero_sales_report(report).count() == cov.clean_inventory_export(listings).count() == 9
    h = cov.headline_metrics(invalid, master, listings, 27).first()
    assert (h.total_lines, h.total_units, h.gmv, h.avg_doc) == (0, 222, 0.0, None)
