"""Report writing: a whole run, reruns, the zero-sales rule and catalog table refresh."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from stockcover.plans import coverage as cov
from stockcover.sinks import history, runs
from stockcover.sinks.master import current_master, merge_master_batch
from stockcover.sinks.reports import RUN_REPORTS, process_exports_run, publish_period_runs, read_report, refresh_report_tables
from tests.golden import golden_tables


def _result(df):
    return {r.report: (r.rows, r.written) for r in df.collect()}


def test_run_writes_every_report(spark, scratch):
    sales, master, listings = golden_tables(spark)
    got = _result(process_exports_run(sales, master, listings, 27, root=scratch))
    assert got == {
        "sales_coverage_analysis": (8, True), "out_of_stock_report": (3, True), "overstock_report": (2, True),
        "unique_product_report": (6, True), "inventory_coverage_report": (9, True), "zero_sales_report": (2, True),
        "out_of_stock_summary": (3, True), "overstock_summary": (2, True),
    }
    again = _result(process_exports_run(sales, master, listings, 27, root=scratch))
    assert again == got
    assert read_report(spark, scratch, "out_of_stock_report").count() == 3


def test_empty_zero_sales_leaves_no_earlier_rows(spark, scratch):
    sales, master, listings = golden_tables(spark)
    first = _result(process_exports_run(sales, master, listings, 27, root=scratch, database="golden_run"))
    assert first["zero_sales_report"] == (2, True)
    sold_everything = listings.where(F.col("product_id").isin("A", "B", "C") | F.col("row_no").isin(0, 3))
    second = _result(process_exports_run(sales, master, sold_everything, 27, root=scratch, database="golden_run"))
    assert second["zero_sales_report"] == (0, False)
    with pytest.raises(FileNotFoundError):
        read_report(spark, scratch, "zero_sales_report")
    assert spark.table("golden_run.out_of_stock_report").count() == read_report(spark, scratch, "out_of_stock_report").count() == second["out_of_stock_report"][0]
    assert not spark.catalog.tableExists("golden_run.zero_sales_report")
    assert set(second) == set(RUN_REPORTS)


def test_invalid_days_write_nothing(spark, scratch):
    sales, master, listings = golden_tables(spark)
    with pytest.raises(ValueError):
        process_exports_run(sales, master, listings, 0, root=scratch)
    with pytest.raises(ValueError):
        process_exports_run(sales.drop("units"), master, listings, 27, root=scratch)
    import os
    assert os.listdir(scratch) == []


def test_refresh_replaces_rows_and_schema(spark, scratch):
    sales, master, listings = golden_tables(spark)
    spark.sql("CREATE DATABASE IF NOT EXISTS pivots")
    spark.range(50).withColumn("old", F.lit(1)).write.mode("overwrite").option("path", f"{scratch}/oos").saveAsTable(
        "pivots.oos")
    got = {r.table_name: (r.rows, r.columns) for r in refresh_report_tables(
        sales, master, listings, 27, 90, "oos", "over", root=scratch, database="pivots").collect()}
    assert got == {"oos": (3, 15), "over": (2, 15)}
    assert "old" not in spark.table("pivots.oos").columns


def test_master_merge_is_order_free_and_idempotent(spark, scratch):
    _, master, _ = golden_tables(spark)
    master = master.withColumn("category", F.lit("c"))
    parts = master.randomSplit([1.0, 1.0, 1.0], seed=3)
    target = f"{scratch}/current"
    for part in [parts[2], parts[0], parts[1], parts[0]]:
        merge_master_batch(part, target)
    assert merge_master_batch(master, target) == 0
    got = {r.fns: (r.master_row_no, r.brand) for r in current_master(spark, target).collect()}
    assert got == {"A": (1, "Acme"), "B": (3, None), "C": (5, "Core"), "D": (6, "Core"), "E": (7, "Core"),
                   "G": (8, "Acme"), "H": (9, "Acme"), None: (10, "Ghost")}
    assert current_master(spark, target).count() == len(got)  # one stored row per key


def test_a_merge_rewrites_only_the_parts_it_changes(spark, scratch):
    _, master, _ = golden_tables(spark)
    merge_master_batch(master, scratch)
    parts = lambda: {row.run: row.path for row in runs.published(spark, scratch).collect()}
    before = parts()
    assert merge_master_batch(master.where("fns = 'A'").withColumn("row_no", F.col("row_no") - 5), scratch) == 1
    assert sum(before[run] != path for run, path in parts().items()) == 1
    assert current_master(spark, scratch).where("fns = 'A'").first().master_row_no == -4


def test_write_reports_in_csv_and_skip_empty(spark, scratch):
    from stockcover.sinks.reports import write_reports

    rows = spark.createDataFrame([(1, "a")], "row_no bigint, v string")
    empty = rows.where("row_no > 5")
    got = write_reports({"kept": rows, "zero_sales_report": empty}, scratch, fmt="csv")
    assert got == {"kept": True, "zero_sales_report": False}
    assert [tuple(r) for r in read_report(spark, scratch, "kept").select("row_no", "v").collect()] == [("1", "a")]
    assert [row.name for row in runs.published(spark, scratch).collect()] == ["kept"]


def test_table_names_keep_their_database(spark, scratch):
    from stockcover.sinks.reports import write_report

    write_report(spark.createDataFrame([(1,)], "v int"), scratch, "pivots_test.kept", "default")
    assert spark.table("pivots_test.kept").count() == 1 and not spark.catalog.tableExists("default.kept")


def test_a_run_that_stops_midway_leaves_the_one_before(spark, scratch, monkeypatch):
    sales, master, listings = golden_tables(spark)
    process_exports_run(sales, master, listings, 27, root=scratch)
    before = sorted(tuple(row)[:-1] for row in runs.published(spark, scratch).collect())

    def stop(*_):
        raise RuntimeError("stopped")
    monkeypatch.setattr(cov, "zero_sales_report", stop)
    with pytest.raises(RuntimeError):
        process_exports_run(sales.where("row_no < 4"), master, listings, 27, root=scratch)
    assert sorted(tuple(row)[:-1] for row in runs.published(spark, scratch).collect()) == before
    assert read_report(spark, scratch, "sales_coverage_analysis").count() == 8


JANUARY, FEBRUARY = (datetime.date(2026, 1, 1), 31), (datetime.date(2026, 2, 1), 28)


@pytest.fixture()
def two_periods(spark):
    """Made-up lines of two months; the second month has two files."""
    files = spark.createDataFrame([(1, "sales", *JANUARY), (2, "sales", *FEBRUARY), (3, "sales", *FEBRUARY)],
                                  "file_id bigint, kind string, period_start date, days int")
    rows = [(1, 1, "A", "31", "10"), (2, 1, "B", "31", "10"), (3, 2, "A", "14", "10"), (4, 3, "A", "14", "10"), (4, 3, "A", "14", "10"), (5, 3, "A", "0", "1")]
    sales = spark.createDataFrame([(*row[:3], None, None, *row[3:]) for row in rows],
                                  "row_no bigint, file_id bigint, product_id string, sku_id string, brand string, units string, amount string")
    return sales, files


def test_period_runs_replace_only_themselves(spark, scratch, two_periods):
    (sales, files), (_, master, listings) = two_periods, golden_tables(spark)
    first = sorted(map(tuple, publish_period_runs(sales, files, master, listings, scratch).collect()))
    rows = {row[:3]: row[3] for row in first}
    assert rows[(*JANUARY, "sales_coverage_analysis")] == rows[(*FEBRUARY, "sales_coverage_analysis")] == 2 and len(rows) == 16
    publish_period_runs(sales.where("row_no < 4"), files, master, listings, scratch, periods=[FEBRUARY])
    again = {tuple(row)[:3]: row[3] for row in publish_period_runs(sales, files, master, listings, scratch, periods=[]).collect()}
    of_january = lambda found: {key: count for key, count in found.items() if key[0] == JANUARY[0]}
    assert of_january(again) == of_january(rows) and again[(*FEBRUARY, "sales_coverage_analysis")] == 1
    assert read_report(spark, scratch, "unique_product_report", "2026-01-01/31").count() == 2


def test_history_is_the_same_however_it_is_filled(spark, scratch, two_periods):
    (sales, files), (_, _, listings) = two_periods, golden_tables(spark)
    fill = lambda root, **how: history.backfill_coverage_history(sales, files, listings, f"{scratch}/{root}", **how)
    read = lambda root: sorted(map(tuple, history.coverage_history(spark, f"{scratch}/{root}", files).collect()))
    assert fill("all") == 2
    assert [fill("parts", periods=[FEBRUARY]), fill("parts", only_missing=True), fill("parts", only_missing=True), fill("parts", periods=[FEBRUARY])] == [1, 1, 0, 1]
    assert read("all") == read("parts") == [
        (*JANUARY, "A", 31.0, 10.0, 1.0, 30.0, 30.0, "monitor", None), (*JANUARY, "B", 31.0, 10.0, 1.0, 0.0, 0.0, "critical", None),
        (*FEBRUARY, "A", 28.0, 20.0, 1.0, 30.0, 30.0, "monitor", "monitor")]
    assert read("none") == []
