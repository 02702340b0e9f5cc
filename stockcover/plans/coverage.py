"""Stock-coverage reports over the three exports: sales feed, product master, listings.

The flow is::

    sales lines (copies once) -> parse units/amount -> keep units > 0 and amount > 0
        -> product lookup (first master row, first listing stock) -> DRR, DOC   = sales coverage
    sales coverage -> out of stock / overstock -> brand and product summaries
    sales coverage -> one row per product
    listings (cleaned) -> units sold per product, first master row -> value, DRR, DOC
        -> zero sales

Every function here is a pure transformation of DataFrames into a DataFrame. Nothing is
collected to the driver; single-row results are single-group aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcover.functions.measures import (
    DEFAULT_DAYS,
    DEFAULT_MIN_DOC,
    STOCK_BUCKETS,
    band_fill,
    band_font,
    clean_units,
    coverage_band,
    daily_run_rate,
    days_of_coverage,
    in_bucket,
    parse_number,
    stock_value,
    sum_of_rounded,
    summary_label,
    zero_if_null,
)
from stockcover.operators.listings import clean_listings
from stockcover.operators.lookups import join_lookup, master_first_rows, product_lookup
from stockcover.operators.ordering import ROW_ORDER, arrange, distinct_lines, first_non_null
from stockcover.operators.validation import require_columns, validate_days

# Column order of the per-line sales coverage; other sales columns follow in input order.
SALES_COVERAGE_LEADING = (
    "row_no", "file_id", "product_id", "vendor_sku", "product_name", "brand_manager", "brand",
    "sku_id", "units", "amount", "fns", "cp", "drr", "stock", "doc",
)

# Column order of the one-row-per-product report.
UNIQUE_PRODUCT_COLUMNS = (
    "product_id", "vendor_sku", "product_name", "brand_manager", "brand", "sku_id", "units",
    "amount", "fns", "cp", "drr", "stock", "doc",
)
UNIQUE_PRODUCT_SUMS = ("units", "amount", "cp", "drr", "stock", "doc")
UNIQUE_PRODUCT_FIRSTS = ("vendor_sku", "product_name", "brand_manager", "brand", "sku_id", "fns")

# Column order of the per-listing inventory coverage; other listing columns follow.
INVENTORY_COVERAGE_LEADING = (
    "row_no", "file_id", "product_id", "vendor_sku", "brand", "brand_manager", "cp", "stock",
    "stock_value", "sales_qty", "drr", "doc", "stock_raw",
)


def _days_column(days: int | Column | str) -> Column:
    if isinstance(days, int):
        return F.lit(validate_days(days))
    return F.col(days) if isinstance(days, str) else days


# --- sales side -------------------------------------------------------------------------------


def parsed_sales_lines(sales: DataFrame, unique_lines: bool = False) -> DataFrame:
    """Sales lines with copies once, ``units`` cleaned (missing or negative = 0) and ``amount``
    parsed (null when it does not parse). An absent amount column stays absent.

    ``unique_lines`` says the feed already holds one row per ``row_no`` (for example the typed
    feed written by ``load_sales_feed``), which skips the exchange that removes copies. Note
    that the typed feed has nulled missing-value tokens, so an id such as ``NA`` there matches
    the null lookup key.
    """
    lines = sales if unique_lines else distinct_lines(sales)
    out = lines.withColumn("units", clean_units("units"))
    if "amount" in lines.columns:
        out = out.withColumn("amount", parse_number("amount"))
    return out


def valid_line_condition(df: DataFrame) -> Column:
    """A line is valid when units > 0 and, if there is an amount column, amount > 0."""
    cond = clean_units("units") > 0
    if "amount" in df.columns:
        cond = cond & (parse_number("amount") > 0)
    return cond


def valid_sales_lines(sales: DataFrame, unique_lines: bool = False) -> DataFrame:
    """Valid sales lines, copies once, with parsed measures.

    The validity filter is applied to the raw text before the copies are removed; copies are
    identical, so the result is the same, and fewer rows reach the exchange.
    """
    return parsed_sales_lines(sales.where(valid_line_condition(sales)), unique_lines)


def without_lookup_columns(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Drops sales columns the lookup replaces (such as the seller's brand) before the lines
    are deduplicated, so they are neither read nor shuffled."""
    replaced = {c.lower() for c in lookup.columns} - {"product_id"}
    return sales.select(*[c for c in sales.columns if c.lower() not in replaced])


def with_coverage(lines: DataFrame, lookup: DataFrame, days: int | Column | str) -> DataFrame:
    """Joins the product lookup to sales lines and adds ``drr`` and ``doc``."""
    joined = join_lookup(lines, lookup, "product_id")
    drr = daily_run_rate("units", _days_column(days))
    return joined.withColumn("drr", drr).withColumn("doc", days_of_coverage("stock", "drr"))


def sales_coverage_analysis(sales: DataFrame, master: DataFrame, inventory: DataFrame,
                            days: int = DEFAULT_DAYS, unique_lines: bool = False) -> DataFrame:
    """Per valid sales line: master details, DRR, first-listing stock and DOC.

    Copies of a line count once. A product's master brand replaces the seller's brand even when
    it is null. ``cp`` is passed through as text. Unmatched lookups give nulls, and a null
    product id matches the null master key and the null listing key. Measures may be text or
    already parsed numbers; with ``unique_lines`` (a feed of one row per ``row_no``) the copies
    are not looked for.
    """
    validate_days(days)
    require_columns({"sales_report": sales, "product_master": master, "inventory_export": inventory})
    lookup = product_lookup(master, inventory)
    out = with_coverage(valid_sales_lines(without_lookup_columns(sales, lookup), unique_lines), lookup, days)
    return arrange(out, SALES_COVERAGE_LEADING)


def grouped_coverage(sales: DataFrame, master: DataFrame, inventory: DataFrame, days: int = DEFAULT_DAYS,
                     columns: Sequence[str] = (), aggregates: Sequence[Column] = ()) -> DataFrame:
    """The sales coverage with one row for all valid lines of equal product and units; ``lines``
    counts them.

    DRR and DOC depend on nothing else of a line, so summaries that need no single line join this
    small table to the lookup instead of the whole feed. ``aggregates`` over the lines' measures
    and further ``columns`` are added to each row.
    """
    validate_days(days)
    require_columns({"sales_report": sales, "product_master": master, "inventory_export": inventory})
    narrow = sales.select(*[c for c in (ROW_ORDER, "product_id", "units", "amount", *columns) if c in sales.columns])
    groups = valid_sales_lines(narrow).groupBy("product_id", "units").agg(F.count("*").alias("lines"), *aggregates)
    return with_coverage(groups, product_lookup(master, inventory), days)


def count_lines(condition: Column, lines: str | None = None) -> Column:
    """Aggregate: lines that meet the condition, where column ``lines`` says how many a row stands for."""
    return F.coalesce(F.sum(F.when(condition, F.col(lines))), F.lit(0)) if lines else F.count_if(condition)


def mean_over_lines(c: Column, lines: str) -> Column:
    """Aggregate: the mean of a two-place value over all lines where it isn't null; null without any."""
    return sum_of_rounded(c * F.col(lines)) / F.sum(F.when(c.isNotNull(), F.col(lines)))


def _sum_over_lines(c: str, lines: str | None) -> Column:
    return sum_of_rounded(F.col(c) * F.col(lines) if lines else c).alias(c)


def out_of_stock_rows(analysis: DataFrame) -> DataFrame:
    """Sales coverage lines whose stock is zero or unknown (unknown is written as 0), unordered.

    Negative stock is not out of stock. ``doc`` is 0 on every row.
    """
    return analysis.withColumn("stock", zero_if_null("stock")).where(F.col("stock") == 0)


def out_of_stock_report(analysis: DataFrame) -> DataFrame:
    """The out-of-stock lines ordered by doc, then row_no."""
    return out_of_stock_rows(analysis).orderBy(F.col("doc").asc_nulls_last(), F.col(ROW_ORDER))


def overstock_rows(analysis: DataFrame, min_doc: float = DEFAULT_MIN_DOC) -> DataFrame:
    """Sales coverage lines covered for ``min_doc`` days or more, unordered."""
    return analysis.where(F.col("doc") >= F.lit(float(min_doc)))


def overstock_report(analysis: DataFrame, min_doc: float = DEFAULT_MIN_DOC) -> DataFrame:
    """The overstock lines, highest coverage first, then by row_no."""
    return overstock_rows(analysis, min_doc).orderBy(F.col("doc").desc_nulls_last(), F.col(ROW_ORDER))


def unique_products(sales: DataFrame, master: DataFrame, inventory: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """The unique product report straight from the exports, without the coverage of single lines.

    Of the text columns only the SKU differs between lines of a product, so each group of lines
    keeps its first SKU and that line's number.
    """
    aggregates = [F.sum("amount").alias("amount")] if "amount" in sales.columns else []
    if "sku_id" in sales.columns:
        with_sku = F.min(F.when(F.col("sku_id").isNotNull(), F.col(ROW_ORDER)))
        aggregates += [first_non_null("sku_id").alias("sku_id"), F.coalesce(with_sku, F.min(ROW_ORDER)).alias(ROW_ORDER)]
    else:
        aggregates.append(F.min(ROW_ORDER).alias(ROW_ORDER))
    return unique_product_report(grouped_coverage(sales, master, inventory, days, ["sku_id"], aggregates), "lines")


def unique_product_report(analysis: DataFrame, lines: str | None = None) -> DataFrame:
    """One row per non-null product id with units, amount, cost, DRR, stock and DOC summed.

    A product with two lines shows twice its stock and cost, by design: the listing-level
    report carries the meaningful product coverage. Text columns take the first non-null value
    by row order. Ordered by product id. ``lines`` names the column that counts the lines of a
    row of ``grouped_coverage``, whose amount is summed already.
    """
    def total(c: str) -> Column:
        value = zero_if_null(parse_number(c) if c == "cp" else F.col(c))
        if lines and c != "amount":
            value = value * F.col(lines)
        return sum_of_rounded(value) if c in ("drr", "doc") else F.sum(value)

    sums = [total(c).alias(c) for c in UNIQUE_PRODUCT_SUMS if c in analysis.columns]
    firsts = [first_non_null(c).alias(c) for c in UNIQUE_PRODUCT_FIRSTS if c in analysis.columns]
    grouped = analysis.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(*sums, *firsts)
    cols = [c for c in UNIQUE_PRODUCT_COLUMNS if c in grouped.columns]
    return grouped.select(*cols).orderBy("product_id")


def exception_summary(report: DataFrame, lines: str | None = None) -> DataFrame:
    """Brand and product summary of an exception report: label, summed DOC and DRR per group.

    Null brand or product is a group of its own and is written ``nan`` in the label. Without a
    product column it summarises by brand alone; without a brand column it is empty. ``lines``
    names the column that counts the lines of a row of ``grouped_coverage``.
    """
    if "brand" not in report.columns:
        return report.sparkSession.createDataFrame([], "label string, doc double, drr double")
    if "product_id" not in report.columns:
        return brand_only_summary(report, lines)
    grouped = report.groupBy("brand", "product_id").agg(_sum_over_lines("doc", lines), _sum_over_lines("drr", lines))
    out = grouped.select("brand", "product_id", summary_label("brand", "product_id").alias("label"), "doc", "drr")
    return out.orderBy(F.col("brand").asc_nulls_last(), F.col("product_id").asc_nulls_last())


def brand_only_summary(report: DataFrame, lines: str | None = None) -> DataFrame:
    """Per-brand summary of an exception report, labelled by the brand alone (``nan`` if null)."""
    grouped = report.groupBy("brand").agg(_sum_over_lines("doc", lines), _sum_over_lines("drr", lines))
    out = grouped.select("brand", summary_label("brand").alias("label"), "doc", "drr")
    return out.orderBy(F.col("brand").asc_nulls_last())


def bucket_count_columns(doc: str = "doc", lines: str | None = None) -> list[Column]:
    """Aggregates counting lines in each stock bucket; empty buckets count 0."""
    return [count_lines(in_bucket(doc, lo, hi), lines).alias(name) for name, lo, hi in STOCK_BUCKETS]


def stock_bucket_counts(analysis: DataFrame, lines: str | None = None) -> DataFrame:
    """One row: sales coverage lines per stock bucket, critical (below 7, negative included)
    to excess (60 and above). The counts add up to the line count."""
    return analysis.agg(*bucket_count_columns(lines=lines))


def coverage_band_rows(analysis: DataFrame) -> DataFrame:
    """Each sales coverage line's band, fill and font colour as data columns."""
    return analysis.select(
        ROW_ORDER, "product_id", "doc",
        coverage_band("doc").alias("band"), band_fill("doc").alias("fill_rgb"), band_font("doc").alias("font_rgb"),
    )


def headline_metrics(sales: DataFrame, master: DataFrame, inventory: DataFrame,
                     days: int = DEFAULT_DAYS) -> DataFrame:
    """One row: valid line count, raw units, sales value (GMV) and mean coverage.

    Raw units are summed over all lines (copies once) before the validity filters, with missing
    and negative units as 0, truncated to an integer. GMV and mean DOC are over valid lines;
    GMV is 0 and the mean null when there are none. Lines of equal product and units are one row
    before the lookup join.
    """
    validate_days(days)
    require_columns({"sales_report": sales, "product_master": master, "inventory_export": inventory})
    has_amount = "amount" in sales.columns
    lines = parsed_sales_lines(sales.select(ROW_ORDER, "product_id", "units", *(["amount"] if has_amount else [])))
    valid = F.col("units") > 0
    if has_amount:
        valid = valid & (F.col("amount") > 0)
    flagged = lines.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    groups = flagged.groupBy("product_id", "units", "_valid").agg(
        F.count("*").alias("lines"), (F.sum("amount") if has_amount else F.lit(None).cast("double")).alias("amount"))
    covered = with_coverage(groups, product_lookup(master, inventory), days)
    gmv = (F.coalesce(F.sum(F.when(F.col("_valid"), F.col("amount"))), F.lit(0.0)) if has_amount
           else F.lit(None).cast("double"))
    return covered.agg(
        count_lines(F.col("_valid"), "lines").alias("total_lines"),
        F.coalesce(F.sum(F.col("units") * F.col("lines")), F.lit(0.0)).cast("long").alias("total_units"),
        gmv.alias("gmv"),
        mean_over_lines(F.when(F.col("_valid"), F.col("doc")), "lines").alias("avg_doc"),
    )


def raw_units_total(sales: DataFrame) -> DataFrame:
    """One row: units over all lines (copies once), missing and negative as 0, not truncated."""
    lines = distinct_lines(sales.select(ROW_ORDER, "units"))
    return lines.agg(F.coalesce(F.sum(clean_units("units")), F.lit(0.0)).alias("total_units"))


def duplicate_product_rows(sales: DataFrame) -> DataFrame:
    """One row: lines (copies once) minus distinct product ids, null counting as one id."""
    lines = distinct_lines(sales.select(ROW_ORDER, "product_id"))
    distinct_ids = F.count_distinct("product_id") + F.max(F.col("product_id").isNull().cast("long"))
    return lines.agg((F.count("*") - F.coalesce(distinct_ids, F.lit(0))).alias("duplicate_rows"))


# --- listing side -----------------------------------------------------------------------------


def clean_inventory_export(raw: DataFrame) -> DataFrame:
    """Listings without empty rows and without each file's description row, values untouched."""
    return clean_listings(raw)


def units_by_product(sold: DataFrame) -> DataFrame:
    """Units per product id, null id kept, as ``sales_qty``."""
    return sold.groupBy("product_id").agg(F.sum("units").alias("sales_qty"))


def inventory_coverage_report(inventory: DataFrame, sold: DataFrame, master: DataFrame,
                              days: int = DEFAULT_DAYS) -> DataFrame:
    """Per cleaned listing: cost, stock value, units sold, DRR and DOC.

    ``sold`` holds the valid sales lines with their parsed units: the sales coverage report, or
    ``valid_sales_lines`` of a narrow projection of the feed (the same lines and units; the
    lookups of the coverage report do not change its rows). Listings of one product are not
    merged: each gets the product's full units. Cost comes from the first master row; missing
    cost and stock count as 0 and the stock text is kept as ``stock_raw``. A listing without
    sales has DRR and DOC 0.
    """
    days_col = _days_column(days)
    listings = clean_listings(inventory).withColumnRenamed("stock", "stock_raw")
    sold = units_by_product(sold).withColumnRenamed("product_id", "_sold_key")
    first_master = master_first_rows(master, ["brand", "brand_manager", "vendor_sku", "cp"])
    first_master = first_master.drop(ROW_ORDER).withColumnRenamed("fns", "_master_key")
    out = join_lookup(listings, sold, "product_id", "_sold_key")
    out = join_lookup(out, first_master, "product_id", "_master_key")
    out = (out
           .withColumn("cp", zero_if_null(parse_number("cp")))
           .withColumn("stock", zero_if_null(parse_number("stock_raw")))
           .withColumn("stock_value", stock_value("cp", "stock"))
           .withColumn("sales_qty", zero_if_null("sales_qty"))
           .withColumn("drr", daily_run_rate("sales_qty", days_col))
           .withColumn("doc", days_of_coverage("stock", "drr")))
    return arrange(out, INVENTORY_COVERAGE_LEADING)


def zero_sales_report(inventory_report: DataFrame) -> DataFrame:
    """Listings whose product had no valid sale in the period, whatever their stock."""
    return inventory_report.where(F.col("sales_qty") == 0)


def inventory_shape(inventory_report: DataFrame) -> DataFrame:
    """Two rows: the cleaned listings' rows and data columns, and the zero-sales report's rows
    and columns. Both counts come from one pass over the listing report."""
    n_cols = len(inventory_report.columns)
    n_data = len([c for c in inventory_report.columns
                  if c in ("product_id", "stock_raw", "sku_id", "title", "listing_status")])
    counts = inventory_report.agg(F.count("*").alias("c"), F.count_if(F.col("sales_qty") == 0).alias("z"))
    return counts.select(F.inline(F.array(
        F.struct(F.lit("clean_inventory").alias("table_name"), F.col("c").alias("rows"), F.lit(n_data).cast("long").alias("columns")),
        F.struct(F.lit("zero_sales").alias("table_name"), F.col("z").alias("rows"), F.lit(n_cols).cast("long").alias("columns")),
    )))


def first_listing_stock(inventory: DataFrame) -> DataFrame:
    """Per product id of the raw listings (null being one key): the first listing's row and
    its parsed stock, null when that text does not parse. Listings are not summed."""
    agg = inventory.groupBy("product_id").agg(
        F.min(ROW_ORDER).alias("listing_row_no"),
        F.min_by(F.col("stock").cast("string"), F.col(ROW_ORDER)).alias("_stock"),
    )
    return agg.select("product_id", "listing_row_no", parse_number("_stock").alias("stock"))

