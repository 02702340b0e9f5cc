"""Report jobs over a data folder: each reads the export tables it needs and returns a DataFrame.

Every function takes a ``SparkSession`` and the folder holding ``sales_report.parquet``,
``product_master.parquet``, ``inventory_export.parquet`` and ``export_files.parquet``, plus the
report's own parameters. The DataFrame-level logic lives in ``stockcover.plans``; these
wrappers only read the inputs, so the same plans run on any other source of the same tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stockcover.functions.measures import DEFAULT_DAYS, DEFAULT_MIN_DOC
from stockcover.operators.listings import LISTING_DATA_COLUMNS
from stockcover.operators.validation import REQUIRED_COLUMNS, require_columns, validate_days
from stockcover.plans import approximate, audits, catalogue, demand, rollups, stock_decisions, trends
from stockcover.plans import coverage as cov
from stockcover.sinks import history, reports
from stockcover.sources import loaders
from stockcover.sources.delimited import MASTER_EXPORT_HEADERS, SALES_EXPORT_HEADERS, exports_in_order
from stockcover.sources.tables import ARCHIVE, ARCHIVE_FILES, FILES, INVENTORY, MASTER, SALES, read_exports, read_table


# Sales columns every coverage computation needs. Jobs that use only some report columns
# project the feed to these (plus their own) before copies are removed: the distinct keys on
# every column it is given, so narrowing the feed first is what keeps the exchange narrow.
LINE_COLUMNS = ("row_no", "product_id", "units", "amount")


def _analysis(spark: SparkSession, data_dir: str, days: int,
              sales_columns: tuple[str, ...] | None = None) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    sales, master, inventory = read_exports(spark, data_dir)
    if sales_columns is not None:
        sales = sales.select(*[c for c in sales.columns if c in sales_columns])
    return cov.sales_coverage_analysis(sales, master, inventory, days), sales, master, inventory


def _inventory_report(spark: SparkSession, data_dir: str, days: int) -> DataFrame:
    sales, master, inventory = read_exports(spark, data_dir)
    require_columns({SALES: sales, MASTER: master, INVENTORY: inventory})
    sold = cov.valid_sales_lines(sales.select(*[c for c in LINE_COLUMNS if c in sales.columns]))
    return cov.inventory_coverage_report(inventory, sold, master, days)


def _valid_lines(spark: SparkSession, data_dir: str, days: int, columns=LINE_COLUMNS) -> DataFrame:
    """Valid sales lines without any lookup, for figures that need none."""
    validate_days(days)
    sales = read_table(spark, data_dir, SALES)
    require_columns({SALES: sales})
    return cov.valid_sales_lines(sales.select(*[c for c in columns if c in sales.columns]))


def _grouped(spark: SparkSession, data_dir: str, days: int) -> DataFrame:
    """The sales coverage by product and units, for summaries; ``lines`` counts the sales lines."""
    return cov.grouped_coverage(*read_exports(spark, data_dir), days)


def sales_coverage_analysis(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Per valid sales line: master details, run rate, first-listing stock and coverage."""
    return _analysis(spark, data_dir, days)[0]


def out_of_stock_report(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Valid sales lines whose product has zero or unknown stock, for reordering."""
    return cov.out_of_stock_report(sales_coverage_analysis(spark, data_dir, days))


def overstock_report(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS,
                     min_doc: float = DEFAULT_MIN_DOC) -> DataFrame:
    """Valid sales lines covered for ``min_doc`` days or more, highest coverage first."""
    return cov.overstock_report(sales_coverage_analysis(spark, data_dir, days), min_doc)


def unique_product_report(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """One row per sold product with six summed measures."""
    return cov.unique_products(*read_exports(spark, data_dir), days)


def clean_inventory_export(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Writes the listing exports without empty rows and without each file's description row."""
    return reports.write_load(cov.clean_inventory_export(read_table(spark, data_dir, INVENTORY)), "clean_inventory_export", root)


def inventory_coverage_report(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Per listing: cost, stock value, units sold, run rate and coverage."""
    return _inventory_report(spark, data_dir, days)


def zero_sales_report(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Listings whose product had no valid sale in the period."""
    return cov.zero_sales_report(_inventory_report(spark, data_dir, days))


def out_of_stock_summary(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Brand and product summary of the out-of-stock lines (the data behind its chart)."""
    return cov.exception_summary(cov.out_of_stock_rows(_grouped(spark, data_dir, days)), "lines")


def overstock_summary(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS,
                      min_doc: float = DEFAULT_MIN_DOC) -> DataFrame:
    """Brand and product summary of the overstock lines."""
    return cov.exception_summary(cov.overstock_rows(_grouped(spark, data_dir, days), min_doc), "lines")


def brand_only_summary(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Per-brand summary of the out-of-stock lines, labelled by brand alone."""
    return cov.brand_only_summary(cov.out_of_stock_rows(_grouped(spark, data_dir, days)), "lines")


def headline_metrics(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Valid line count, raw units, sales value and mean coverage of a run."""
    sales, master, inventory = read_exports(spark, data_dir)
    return cov.headline_metrics(sales, master, inventory, days)


def stock_bucket_counts(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Valid sales lines in six coverage buckets."""
    return cov.stock_bucket_counts(_grouped(spark, data_dir, days), "lines")


def coverage_band_rows(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Each valid sales line's coverage band and colours."""
    return cov.coverage_band_rows(_analysis(spark, data_dir, days, LINE_COLUMNS)[0])


def raw_units_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units in the sales feed after cleaning, before filters."""
    return cov.raw_units_total(read_table(spark, data_dir, SALES))


def duplicate_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines beyond the first per product id, before filtering."""
    return cov.duplicate_product_rows(read_table(spark, data_dir, SALES))


def inventory_shape(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Rows and columns of the cleaned listings and rows of the zero-sales report."""
    return cov.inventory_shape(_inventory_report(spark, data_dir, days))


def first_listing_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock of each product's first raw listing, as the sales coverage uses it."""
    return cov.first_listing_stock(read_table(spark, data_dir, INVENTORY))


def master_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First master row of each product key, nulls and all."""
    from stockcover.operators.lookups import master_first_rows as first_rows

    master = read_table(spark, data_dir, MASTER)
    cols = ["row_no", "brand", "brand_manager", "vendor_sku", "product_name", "cp"]
    return first_rows(master, cols).select("fns", *cols)


# --- rollups ----------------------------------------------------------------------------------


def coverage_by_sales_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales coverage per delivered sales file, each with its own period length."""
    sales, master, inventory = read_exports(spark, data_dir)
    return rollups.coverage_by_sales_file(sales, master, inventory, read_table(spark, data_dir, FILES))


def brand_coverage_rollup(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Per brand: listings, stock, value, units sold, run rate and coverage."""
    return rollups.brand_coverage_rollup(_inventory_report(spark, data_dir, days), days)


def category_coverage_rollup(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Per product category: listings, stock, value, units sold, run rate and coverage."""
    master = read_table(spark, data_dir, MASTER)
    return rollups.category_coverage_rollup(_inventory_report(spark, data_dir, days), master, days)


def brand_manager_exceptions(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS,
                             min_doc: float = DEFAULT_MIN_DOC) -> DataFrame:
    """Work list per brand manager."""
    report = _inventory_report(spark, data_dir, days)
    return rollups.brand_manager_exceptions(_grouped(spark, data_dir, days), report, min_doc, "lines")


def location_run_rate(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Run rate of each product at each fulfilment location."""
    return rollups.location_run_rate(_valid_lines(spark, data_dir, days, (*LINE_COLUMNS, "location_id")), days)


def stock_value_by_band(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Stock value held in each coverage band across all listings."""
    return rollups.stock_value_by_band(_inventory_report(spark, data_dir, days))


def dead_stock_by_brand(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Unsold listings per brand with their stock and value."""
    return rollups.dead_stock_by_brand(zero_sales_report(spark, data_dir, days))


def reorder_candidates(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Selling listings that run out within 15 days."""
    return rollups.reorder_candidates(_inventory_report(spark, data_dir, days))


def band_counts_by_brand(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Stock-bucket counts of valid sales lines per brand."""
    return rollups.band_counts_by_brand(_grouped(spark, data_dir, days), "lines")


def top_products_by_units(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS, k: int = 100) -> DataFrame:
    """The best-selling products by valid units."""
    return rollups.top_products_by_units(_valid_lines(spark, data_dir, days), k)


def top_overstock_value(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS, k: int = 100) -> DataFrame:
    """The overstocked listings tying up the most stock value."""
    return rollups.top_overstock_value(_inventory_report(spark, data_dir, days), k)


def negative_stock_listings(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Listings reporting negative stock."""
    return rollups.negative_stock_listings(_inventory_report(spark, data_dir, days))


def inventory_headline(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Headline figures of the listing side."""
    return rollups.inventory_headline(_inventory_report(spark, data_dir, days))


def coverage_days_sweep(spark: SparkSession, data_dir: str, days_list=(7, 14, 27, 30, 60, 90)) -> DataFrame:
    """Bucket, out-of-stock and overstock counts for several period lengths in one job."""
    sales, master, inventory = read_exports(spark, data_dir)
    return rollups.coverage_days_sweep(sales, master, inventory, days_list)


# --- audits -----------------------------------------------------------------------------------


def required_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required columns that an input lacks; empty when all are present."""
    sales, master, inventory = read_exports(spark, data_dir)
    return audits.required_column_check(spark, {SALES: sales, MASTER: master, INVENTORY: inventory})


def duplicate_listing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with more than one listing."""
    return audits.duplicate_listing_audit(read_table(spark, data_dir, INVENTORY))


def master_conflict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product keys entered more than once in the master."""
    return audits.master_conflict_audit(read_table(spark, data_dir, MASTER))


def unmatched_sales_products(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Sold products missing from the master, the listings or both."""
    return audits.unmatched_sales_products(_grouped(spark, data_dir, days), read_table(spark, data_dir, INVENTORY))


def measure_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How measure text parses, per table and column."""
    return audits.measure_parse_audit(*read_exports(spark, data_dir))


def quarantine_bad_measures(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Writes the rows whose measure text is present but not a number to a table of their own."""
    return reports.write_load(audits.quarantine_bad_measures(*read_exports(spark, data_dir)), "quarantine_bad_measures", root)


def key_variant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales ids that would match the master after trimming and upper-casing."""
    return audits.key_variant_audit(read_table(spark, data_dir, SALES), read_table(spark, data_dir, MASTER))


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sales file, lines dated before the file's period."""
    return audits.late_line_report(read_table(spark, data_dir, SALES), read_table(spark, data_dir, FILES))


def redelivered_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines delivered more than once."""
    return audits.redelivered_line_audit(read_table(spark, data_dir, SALES))


def sales_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sales file: delivered, distinct and valid lines and units."""
    return audits.sales_file_reconciliation(read_table(spark, data_dir, SALES), read_table(spark, data_dir, FILES))


# --- loads: each replaces the table below ``root`` (default: in the warehouse folder) and returns it ---


def load_sales_feed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Writes the typed sales feed."""
    return reports.write_load(loaders.load_sales_feed(read_table(spark, data_dir, SALES)), "load_sales_feed", root)


def load_inventory_exports(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Writes the typed, cleaned listings."""
    return reports.write_load(loaders.load_inventory_exports(read_table(spark, data_dir, INVENTORY)), "load_inventory_exports", root)


def load_product_master(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Writes the typed product master."""
    return reports.write_load(loaders.load_product_master(read_table(spark, data_dir, MASTER)), "load_product_master", root)


# --- trends -----------------------------------------------------------------------------------


def daily_units_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units per product by business day of sale."""
    return trends.daily_units_by_product(read_table(spark, data_dir, SALES))


def rolling_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day run rate per product for every day it sold."""
    return trends.rolling_run_rate(daily_units_by_product(spark, data_dir))


def period_run_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run rate per product and sales period beside the previous period's."""
    return trends.period_run_rate_change(read_table(spark, data_dir, SALES), read_table(spark, data_dir, FILES))


# --- decisions on stock -----------------------------------------------------------------------


def sales_value_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sold products ranked by sales value, in classes A, B and C."""
    return stock_decisions.sales_value_classes(read_table(spark, data_dir, SALES))


def stock_allocation_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's stock split over the locations that sell it, in whole units."""
    return stock_decisions.stock_allocation_by_location(read_table(spark, data_dir, SALES), read_table(spark, data_dir, INVENTORY))


def linked_stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-stock products whose item has stock under another product id."""
    return stock_decisions.linked_stock_cover(*read_exports(spark, data_dir))


def stockout_risk(spark: SparkSession, data_dir: str, horizon: int = 7) -> DataFrame:
    """The chance that each product's stock is sold within ``horizon`` days."""
    return stock_decisions.stockout_risk(read_table(spark, data_dir, ARCHIVE), read_table(spark, data_dir, ARCHIVE_FILES),
                                         read_table(spark, data_dir, INVENTORY), horizon)


def purchase_plan(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS, cover_days: int = 30, root: str | None = None) -> DataFrame:
    """Writes what to buy so that each product's stock lasts ``cover_days``."""
    return reports.write_load(demand.purchase_plan(*read_exports(spark, data_dir), days, cover_days), "purchase_plan", root)


def lost_sales_estimate(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS, min_units: float = 10) -> DataFrame:
    """Gaps in which a product would normally have sold, with lost units and value."""
    return demand.lost_sales_estimate(read_table(spark, data_dir, ARCHIVE), days, min_units)


def reorder_policy_backtest(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS, lead_days: int = 7) -> DataFrame:
    """Lost sales and stock kept under several coverage targets, replayed over past demand."""
    return demand.reorder_policy_backtest(read_table(spark, data_dir, ARCHIVE), days, lead_days)


# --- catalogue and approximate summaries ------------------------------------------------------


def linked_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product keys grouped transitively through shared vendor SKU codes."""
    return catalogue.linked_product_groups(read_table(spark, data_dir, MASTER))


def master_gap_suggestions(spark: SparkSession, data_dir: str, min_similarity: float = 0.5) -> DataFrame:
    """For listings missing from the master, the entry with the most similar name."""
    return catalogue.master_gap_suggestions(read_table(spark, data_dir, INVENTORY), read_table(spark, data_dir, MASTER), min_similarity)


def approx_distinct_products_by_brand(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Approximate distinct products sold per brand."""
    return approximate.approx_distinct_products_by_brand(_grouped(spark, data_dir, days))


def approx_doc_quantiles(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Approximate quantiles of listing-level coverage."""
    return approximate.approx_doc_quantiles(_inventory_report(spark, data_dir, days))


def approx_top_sellers(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Products holding at least 1% of valid units."""
    return approximate.approx_top_sellers(_valid_lines(spark, data_dir, days))


# --- writers ----------------------------------------------------------------------------------


def process_exports_run(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS, root: str | None = None,
                        database: str | None = None) -> DataFrame:
    """Produces and writes every report of one run; returns (report, rows, written)."""
    sales, master, inventory = read_exports(spark, data_dir)
    return reports.process_exports_run(sales, master, inventory, days, root, database)


def refresh_report_tables(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS,
                          min_doc: float = DEFAULT_MIN_DOC, out_of_stock_table: str = "out_of_stock_data",
                          overstock_table: str = "overstock_data", root: str | None = None,
                          database: str = "default") -> DataFrame:
    """Replaces the two catalog tables that feed downstream pivots; returns their shapes."""
    sales, master, inventory = read_exports(spark, data_dir)
    return reports.refresh_report_tables(sales, master, inventory, days, min_doc, out_of_stock_table,
                                         overstock_table, root, database)


def reports_from_export_folders(spark: SparkSession, sales_folder: str, master_folder: str, listing_folder: str,
                                days: int = DEFAULT_DAYS, root: str | None = None,
                                listing_headers: Mapping[str, str] | None = None) -> DataFrame:
    """From folders of delivered files, in any mix of formats, to all reports; returns the written report
    of one row per product. "First" follows the names of the files, then the place in the file.

    ``listing_headers`` maps the marketplace's own headers of listing files to ``product_id``, ``stock`` and so on;
    headers that it doesn't hold are taken as they are."""
    validate_days(days)
    root = root or f"{reports.default_root(spark)}/stockcover_reports"
    read = lambda folder, name, columns, headers: exports_in_order(spark, folder, columns, headers, REQUIRED_COLUMNS[name])
    sales = read(sales_folder, SALES, ("product_id", "sku_id", "brand", "units", "amount", "location_id", "fulfilment", "sale_date", "reported_at"),
                 SALES_EXPORT_HEADERS)
    master = read(master_folder, MASTER, REQUIRED_COLUMNS[MASTER], MASTER_EXPORT_HEADERS)
    inventory = read(listing_folder, INVENTORY, LISTING_DATA_COLUMNS, listing_headers or {})
    reports.process_exports_run(sales, master, inventory, days, root)
    return reports.read_report(spark, root, "unique_product_report")


def publish_report_runs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every report for every archived sales period, each period as one complete run; returns the manifest."""
    _, master, inventory = read_exports(spark, data_dir)
    return reports.publish_period_runs(read_table(spark, data_dir, ARCHIVE), read_table(spark, data_dir, ARCHIVE_FILES), master, inventory, root)


def backfill_coverage_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Fills the coverage history for all archived sales periods and returns it."""
    root = root or f"{reports.default_root(spark)}/stockcover_history"
    files = read_table(spark, data_dir, ARCHIVE_FILES)
    history.backfill_coverage_history(read_table(spark, data_dir, ARCHIVE), files, read_table(spark, data_dir, INVENTORY), root)
    return history.coverage_history(spark, root, files)
