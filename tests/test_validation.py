"""Validation before any job runs: day counts, required columns and headers."""

from __future__ import annotations

import pytest

from stockcover.operators.validation import MissingColumnsError, require_columns, trim_column_names, validate_days
from stockcover.plans import audits
from stockcover.plans import coverage as cov
from tests.golden import golden_tables


@pytest.mark.parametrize("days", [0, 366, -1, 2.5, True, "27"])
def test_rejects_bad_days(days):
    with pytest.raises(ValueError):
        validate_days(days)


@pytest.mark.parametrize("days", [1, 27, 365])
def test_accepts_days(days):
    assert validate_days(days) == days


@pytest.mark.parametrize("table,column", [
    ("sales_report", "product_id"), ("sales_report", "units"), ("product_master", "fns"),
    ("product_master", "brand"), ("product_master", "brand_manager"), ("product_master", "vendor_sku"),
    ("product_master", "product_name"), ("product_master", "cp"), ("inventory_export", "product_id"),
    ("inventory_export", "stock"),
])
def test_each_missing_column_is_named(spark, table, column):
    sales, master, listings = golden_tables(spark)
    tables = {"sales_report": sales, "product_master": master, "inventory_export": listings}
    tables[table] = tables[table].drop(column)
    with pytest.raises(MissingColumnsError) as err:
        require_columns(tables)
    assert err.value.missing == {table: [column]}
    rows = [tuple(r) for r in audits.required_column_check(spark, tables).collect()]
    assert rows == [(table, column)]
    with pytest.raises(MissingColumnsError):
        cov.sales_coverage_analysis(tables["sales_report"], tables["product_master"], tables["inventory_export"])


def test_headers_are_trimmed_and_case_counts(spark):
    df = spark.createDataFrame([(1, "2")], "` product_id ` bigint, `Units` string")
    assert trim_column_names(df).columns == ["product_id", "Units"]
    from stockcover.operators.validation import missing_columns
    assert missing_columns(df, ["product_id", "units"]) == ["units"]


def test_ambiguous_headers_are_rejected(spark):
    df = spark.createDataFrame([(1, 2)], "`a ` bigint, `A` bigint")
    with pytest.raises(ValueError):
        trim_column_names(df)


def test_amount_column_is_optional(spark):
    sales, master, listings = golden_tables(spark)
    h = cov.headline_metrics(sales.drop("amount"), master, listings, 27).first()
    assert h.total_lines == 9 and h.gmv is None
