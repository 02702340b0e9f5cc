"""Rollups of the coverage reports: per file, brand, manager, location, band and top-k views.

Each function takes report DataFrames (see ``stockcover.plans.coverage``) and adds one
aggregation; none of them shuffles the per-line data by more than its grouping key, and every
aggregate runs a partial step before its exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcover.functions.measures import (
    DEFAULT_DAYS,
    DEFAULT_MIN_DOC,
    STOCK_BUCKETS,
    coverage_band,
    daily_run_rate,
    days_of_coverage,
    round2,
    sum_of_rounded,
    zero_if_null,
)
from stockcover.operators.lookups import join_lookup, master_first_rows, product_lookup
from stockcover.operators.ordering import ROW_ORDER
from stockcover.operators.validation import require_columns, validate_days
from stockcover.plans.coverage import (
    bucket_count_columns,
    count_lines,
    mean_over_lines,
    valid_sales_lines,
    with_coverage,
)


def _sum0(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0.0))


def _out_of_stock(stock: str = "stock") -> Column:
    return zero_if_null(stock) == 0


def sales_files(files: DataFrame) -> DataFrame:
    """Sales files of the delivery manifest."""
    return files.where(F.col("kind") == "sales")


def coverage_by_sales_file(sales: DataFrame, master: DataFrame, inventory: DataFrame,
                           files: DataFrame, min_doc: float = DEFAULT_MIN_DOC) -> DataFrame:
    """The sales coverage run separately per delivered sales file, each with its own period
    length, summarised per file. Files without valid lines give zero counts.

    One plan serves every file: lines of equal file, product and units are one row, which carries
    its file's day count into the run-rate expression and is joined to the lookup once.
    """
    require_columns({"sales_report": sales, "product_master": master, "inventory_export": inventory})
    manifest = sales_files(files).select("file_id", F.col("days").cast("int").alias("days"))
    lookup = product_lookup(master, inventory)
    narrow = sales.select(*[c for c in (ROW_ORDER, "file_id", "product_id", "units", "amount") if c in sales.columns])
    groups = valid_sales_lines(narrow).groupBy("file_id", "product_id", "units").agg(
        F.count("*").alias("lines"), F.sum("amount").alias("amount"))
    covered = with_coverage(groups.join(manifest, "file_id"), lookup, F.col("days"))
    per_file = covered.groupBy("file_id").agg(
        F.sum("lines").alias("lines"),
        _sum0(F.col("units") * F.col("lines")).alias("units"),
        _sum0("amount").alias("gmv"),
        count_lines(_out_of_stock(), "lines").alias("out_of_stock"),
        count_lines(F.col("doc") >= F.lit(float(min_doc)), "lines").alias("overstock"),
        mean_over_lines(F.col("doc"), "lines").alias("avg_doc"),
    )
    out = manifest.join(per_file, "file_id", "left")
    return out.select(
        "file_id", "days",
        F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("units", F.lit(0.0)).alias("units"),
        F.coalesce("gmv", F.lit(0.0)).alias("gmv"), F.coalesce("out_of_stock", F.lit(0)).alias("out_of_stock"),
        F.coalesce("overstock", F.lit(0)).alias("overstock"), "avg_doc",
    )


def brand_coverage_rollup(inventory_report: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Per brand of the listing report: listings, stock, value, units sold, DRR and DOC.

    A product's sales count once per listing, as in the listing report.
    """
    validate_days(days)
    grouped = inventory_report.groupBy("brand").agg(
        F.count("*").alias("listings"), F.sum("stock").alias("stock"),
        sum_of_rounded("stock_value").alias("stock_value"), F.sum("sales_qty").alias("sales_qty"),
    )
    return (grouped.withColumn("drr", daily_run_rate("sales_qty", days))
            .withColumn("doc", days_of_coverage("stock", "drr")))


def category_coverage_rollup(inventory_report: DataFrame, master: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Per product category: listings, stock, stock value, units sold, DRR and DOC.

    A listing's category is the category of its product's first master row (null when the
    product has no master row), matched like every other lookup: exactly, null matching null.
    As in the listing report, a product's sales count once per listing.
    """
    validate_days(days)
    categories = master_first_rows(master, ["category"]).select(
        F.col("fns").alias("_category_key"), "category")
    with_category = join_lookup(inventory_report.drop("category"), categories, "product_id", "_category_key")
    grouped = with_category.groupBy("category").agg(
        F.count("*").alias("listings"), F.sum("stock").alias("stock"),
        sum_of_rounded("stock_value").alias("stock_value"), F.sum("sales_qty").alias("sales_qty"),
    )
    return (grouped.withColumn("drr", daily_run_rate("sales_qty", days))
            .withColumn("doc", days_of_coverage("stock", "drr")))


def brand_manager_exceptions(analysis: DataFrame, inventory_report: DataFrame,
                             min_doc: float = DEFAULT_MIN_DOC, lines: str | None = None) -> DataFrame:
    """Work list per brand manager: out-of-stock and overstock lines, unsold listings and the
    value of unsold stock. A manager appears when any of the three is non-zero."""
    sales_side = analysis.groupBy("brand_manager").agg(
        count_lines(_out_of_stock(), lines).alias("out_of_stock_lines"),
        count_lines(F.col("doc") >= F.lit(float(min_doc)), lines).alias("overstock_lines"),
        F.lit(0).cast("long").alias("zero_sales_listings"), F.lit(0.0).alias("dead_stock_value"),
    )
    zero = inventory_report.where(F.col("sales_qty") == 0)
    listing_side = zero.groupBy("brand_manager").agg(
        F.lit(0).cast("long").alias("out_of_stock_lines"), F.lit(0).cast("long").alias("overstock_lines"),
        F.count("*").alias("zero_sales_listings"), sum_of_rounded("stock_value").alias("dead_stock_value"),
    )
    both = sales_side.unionByName(listing_side).groupBy("brand_manager").agg(
        F.sum("out_of_stock_lines").alias("out_of_stock_lines"),
        F.sum("overstock_lines").alias("overstock_lines"),
        F.sum("zero_sales_listings").alias("zero_sales_listings"),
        F.coalesce(sum_of_rounded("dead_stock_value"), F.lit(0.0)).alias("dead_stock_value"),
    )
    return both.where((F.col("out_of_stock_lines") > 0) | (F.col("overstock_lines") > 0)
                      | (F.col("zero_sales_listings") > 0))


def location_run_rate(analysis: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Units and DRR of each product at each fulfilment location; null is a group value."""
    validate_days(days)
    grouped = analysis.groupBy("product_id", "location_id").agg(F.sum("units").alias("units"))
    return grouped.withColumn("drr", round2(F.col("units") / F.lit(days)))


def stock_value_by_band(inventory_report: DataFrame) -> DataFrame:
    """Listings, stock and stock value per coverage band of the listing report."""
    banded = inventory_report.withColumn("band", coverage_band("doc"))
    return banded.groupBy("band").agg(
        F.count("*").alias("listings"), F.sum("stock").alias("stock"), sum_of_rounded("stock_value").alias("stock_value"))


def dead_stock_by_brand(zero_sales: DataFrame) -> DataFrame:
    """Unsold listings per brand with their stock and stock value (negative stock included)."""
    return zero_sales.groupBy("brand").agg(
        F.count("*").alias("listings"), F.sum("stock").alias("stock"), sum_of_rounded("stock_value").alias("stock_value"))


def reorder_candidates(inventory_report: DataFrame, horizon_days: float = 15.0) -> DataFrame:
    """Selling listings that run out within ``horizon_days`` (critical below 7, else low)."""
    rows = inventory_report.where((F.col("drr") > 0) & (F.col("doc") < F.lit(float(horizon_days))))
    band = F.when(F.col("doc") < 7, F.lit("critical")).otherwise(F.lit("low"))
    return rows.select(ROW_ORDER, "product_id", "brand", "stock", "drr", "doc", band.alias("band"))


def band_counts_by_brand(analysis: DataFrame, lines: str | None = None) -> DataFrame:
    """Stock-bucket counts of the sales coverage lines per brand."""
    return analysis.groupBy("brand").agg(*bucket_count_columns(lines=lines))


def _ranked(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank``.

    The limit plans as a per-partition top-k followed by a merge of at most ``k`` rows per
    partition, so the numbering window only ever sees ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_products_by_units(analysis: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` best-selling products by valid units; ties by product id."""
    per_product = analysis.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("units").alias("units"), F.sum("amount").alias("amount"))
    ranked = _ranked(per_product, [F.col("units").desc(), F.col("product_id").asc()], k)
    return ranked.select("rank", "product_id", "units", "amount")


def top_overstock_value(inventory_report: DataFrame, k: int = 100,
                        min_doc: float = DEFAULT_MIN_DOC) -> DataFrame:
    """The ``k`` overstocked listings holding the most stock value; ties by row order."""
    rows = inventory_report.where(F.col("doc") >= F.lit(float(min_doc)))
    ranked = _ranked(rows, [F.col("stock_value").desc(), F.col(ROW_ORDER).asc()], k)
    return ranked.select("rank", ROW_ORDER, "product_id", "brand", "stock_value", "doc")


def negative_stock_listings(inventory_report: DataFrame) -> DataFrame:
    """Listings reporting negative stock (a data error giving negative coverage and value)."""
    return inventory_report.where(F.col("stock") < 0).select(ROW_ORDER, "product_id", "stock", "stock_value", "doc")


def inventory_headline(inventory_report: DataFrame) -> DataFrame:
    """One row: listings, distinct products (null counting as one), stock, stock value, and the
    unsold listings with their value. One aggregation over the listing report."""
    unsold = F.col("sales_qty") == 0
    distinct_products = F.count_distinct("product_id") + F.coalesce(
        F.max(F.col("product_id").isNull().cast("long")), F.lit(0))
    return inventory_report.agg(
        F.count("*").alias("listings"),
        distinct_products.alias("products"),
        _sum0("stock").alias("total_stock"),
        F.coalesce(sum_of_rounded("stock_value"), F.lit(0.0)).alias("total_stock_value"),
        F.count_if(unsold).alias("zero_sales_listings"),
        F.coalesce(sum_of_rounded(F.when(unsold, F.col("stock_value"))), F.lit(0.0)).alias("zero_sales_value"),
    )


def coverage_days_sweep(sales: DataFrame, master: DataFrame, inventory: DataFrame,
                        days_list: Sequence[int] = (7, 14, 27, 30, 60, 90),
                        min_doc: float = DEFAULT_MIN_DOC) -> DataFrame:
    """What-if counts for several period lengths in one job.

    The valid lines are grouped by product and units and joined to the lookup once; each group is
    then expanded to one row per day count and all counts come from one aggregation by ``days``.
    Day counts without lines still get a row of zeros.
    """
    days_values = sorted({validate_days(d) for d in days_list})
    require_columns({"sales_report": sales, "product_master": master, "inventory_export": inventory})
    lookup = product_lookup(master, inventory)
    narrow = sales.select(*[c for c in (ROW_ORDER, "product_id", "units", "amount") if c in sales.columns])
    groups = valid_sales_lines(narrow).groupBy("product_id", "units").agg(F.count("*").alias("lines"))
    base = groups.join(lookup.select("_lookup_key", "stock"),
                       F.col("product_id").eqNullSafe(F.col("_lookup_key")), "left")
    per_days = base.select("units", "stock", "lines", F.explode(F.array(*[F.lit(d) for d in days_values])).alias("days"))
    per_days = (per_days.withColumn("drr", daily_run_rate("units", F.col("days")))
                .withColumn("doc", days_of_coverage("stock", "drr")))
    counts = per_days.groupBy("days").agg(
        F.sum("lines").alias("total_lines"),
        *bucket_count_columns(lines="lines"),
        count_lines(_out_of_stock(), "lines").alias("out_of_stock"),
        count_lines(F.col("doc") >= F.lit(float(min_doc)), "lines").alias("overstock"),
    )
    wanted = sales.sparkSession.range(1).select(F.explode(F.array(*[F.lit(d) for d in days_values])).alias("days"))
    out = wanted.join(counts, "days", "left")
    names = ["total_lines", *[b[0] for b in STOCK_BUCKETS], "out_of_stock", "overstock"]
    return out.select("days", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names])
