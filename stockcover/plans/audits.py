"""Data-quality audits of the exports: copies, conflicts, unmatched keys and bad measures.

Audits report on the raw tables and never change what the reports compute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcover.functions.measures import clean_units, is_missing, parse_number
from stockcover.operators.listings import clean_listings
from stockcover.operators.ordering import ROW_ORDER, distinct_lines, first_value, last_value
from stockcover.operators.validation import REQUIRED_COLUMNS, missing_columns
from stockcover.plans.coverage import valid_line_condition
from stockcover.plans.rollups import sales_files


def required_column_check(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per required column an input lacks; empty when every input is complete.

    Only schemas are inspected, so the check runs before any job reads data.
    """
    rows = [(name, col) for name, df in tables.items() if name in REQUIRED_COLUMNS
            for col in missing_columns(df, REQUIRED_COLUMNS[name])]
    return spark.createDataFrame(rows, "input_table string, missing_column string")


def duplicate_listing_audit(inventory: DataFrame) -> DataFrame:
    """Products with two or more cleaned listings: how many, the first listing and its stock
    (the stock the coverage uses) and the stock summed over all listings."""
    rows = clean_listings(inventory).where(F.col("product_id").isNotNull())
    grouped = rows.groupBy("product_id").agg(
        F.count("*").alias("listings"),
        F.min(ROW_ORDER).alias("first_row_no"),
        parse_number(first_value(F.col("stock").cast("string"))).alias("first_stock"),
        F.sum(parse_number("stock")).alias("total_stock"),
    )
    return grouped.where(F.col("listings") >= 2)


def master_conflict_audit(master: DataFrame) -> DataFrame:
    """Product keys entered more than once in the master, with how far the entries disagree."""
    grouped = master.where(F.col("fns").isNotNull()).groupBy("fns").agg(
        F.count("*").alias("entries"),
        F.count_distinct("brand").alias("brands"),
        F.count_distinct(F.col("cp").cast("string")).alias("costs"),
        first_value("brand").alias("first_brand"),
        last_value("brand").alias("last_brand"),
    )
    return grouped.where(F.col("entries") >= 2)


def unmatched_sales_products(groups: DataFrame, inventory: DataFrame) -> DataFrame:
    """Sold products missing from the master, the listings or both, with their valid volume.

    ``groups`` is the coverage grouped by product and units. It already carries the master match
    (``fns`` is set exactly when the product id has a master row), so only the listing side needs
    a join, against the distinct product ids of the cleaned listings.
    """
    sold = groups.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("lines").alias("lines"), F.sum(F.col("units") * F.col("lines")).alias("units"),
        F.max(F.col("fns").isNotNull()).alias("in_master"),
    )
    listed = (clean_listings(inventory).where(F.col("product_id").isNotNull())
              .select(F.col("product_id").alias("_listed")).distinct())
    out = sold.join(listed, F.col("product_id") == F.col("_listed"), "left")
    out = out.withColumn("in_listings", F.col("_listed").isNotNull())
    return (out.where(~(F.col("in_master") & F.col("in_listings")))
            .select("product_id", "lines", "units", "in_master", "in_listings"))


def _measure_cells(sales: DataFrame, master: DataFrame, inventory: DataFrame) -> list[tuple[str, str, DataFrame]]:
    """(table, column, frame of row_no and text) for each audited measure."""
    lines = distinct_lines(sales.select(ROW_ORDER, "units", "amount"))
    listings = clean_listings(inventory)
    return [
        ("sales_report", "units", lines.select(ROW_ORDER, F.col("units").cast("string").alias("value"))),
        ("sales_report", "amount", lines.select(ROW_ORDER, F.col("amount").cast("string").alias("value"))),
        ("product_master", "cp", master.select(ROW_ORDER, F.col("cp").cast("string").alias("value"))),
        ("inventory_export", "stock", listings.select(ROW_ORDER, F.col("stock").cast("string").alias("value"))),
    ]


def _unparseable(value: Column) -> Column:
    return ~is_missing(value) & parse_number(value).isNull()


def measure_parse_audit(sales: DataFrame, master: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per table and measure column: rows, parsed numbers, missing values and junk.

    Each table is scanned once; the two sales measures are counted in one aggregation and
    then laid out as two rows.
    """
    def counts(c: str) -> list[Column]:
        v = F.col(c)
        return [F.count("*"), F.count_if(~is_missing(v) & parse_number(v).isNotNull()),
                F.count_if(is_missing(v)), F.count_if(_unparseable(v))]

    def row(table: str, column: str, cs: list[Column]) -> Column:
        names = ["total", "parsed", "null_or_token", "unparseable"]
        return F.struct(F.lit(table).alias("input_table"), F.lit(column).alias("column_name"),
                        *[c.alias(n) for c, n in zip(cs, names)])

    lines = distinct_lines(sales.select(ROW_ORDER, "units", "amount"))
    sales_rows = lines.agg(F.array(row("sales_report", "units", counts("units")),
                                   row("sales_report", "amount", counts("amount"))).alias("r"))
    master_rows = master.agg(F.array(row("product_master", "cp", counts("cp"))).alias("r"))
    listing_rows = clean_listings(inventory).agg(F.array(row("inventory_export", "stock", counts("stock"))).alias("r"))
    return sales_rows.unionByName(master_rows).unionByName(listing_rows).select(F.inline("r"))


def quarantine_bad_measures(sales: DataFrame, master: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rows whose measure text is present but not a number, with the offending text."""
    parts = []
    for table, column, frame in _measure_cells(sales, master, inventory):
        parts.append(frame.where(_unparseable(F.col("value"))).select(
            F.lit(table).alias("source_table"), ROW_ORDER, F.lit(column).alias("column_name"),
            F.col("value").alias("bad_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_variant_audit(sales: DataFrame, master: DataFrame) -> DataFrame:
    """Sales product ids that match no master key as given but would after trimming spaces and
    upper-casing. Lines are counted per id first, so the joins see one row per distinct id."""
    lines = distinct_lines(sales.select(ROW_ORDER, "product_id")).where(F.col("product_id").isNotNull())
    per_id = lines.groupBy(F.col("product_id").alias("raw_id")).agg(F.count("*").alias("lines"))
    keys = master.where(F.col("fns").isNotNull()).select(F.col("fns").alias("_fns")).distinct()
    unmatched = per_id.join(keys, F.col("raw_id") == F.col("_fns"), "left_anti")
    normalized = unmatched.withColumn("normalized_id", F.upper(F.trim(F.col("raw_id"), F.lit(" "))))
    hits = normalized.join(keys, F.col("normalized_id") == F.col("_fns"), "left_semi")
    return hits.select("raw_id", "normalized_id", "lines", F.lit(True).alias("matches_master"))


def late_line_report(sales: DataFrame, files: DataFrame) -> DataFrame:
    """Per sales file: lines, lines dated before the file's period, their units and the
    largest delay in days (null when none)."""
    manifest = sales_files(files).select("file_id", "period_start")
    lines = distinct_lines(sales.select(ROW_ORDER, "file_id", "units", "sale_date"))
    joined = lines.join(manifest, "file_id")
    late = F.col("sale_date") < F.col("period_start")
    per_file = joined.groupBy("file_id").agg(
        F.count("*").alias("lines"),
        F.count_if(late).alias("late_lines"),
        F.sum(F.when(late, clean_units("units"))).alias("late_units"),
        F.max(F.when(late, F.datediff("period_start", "sale_date"))).alias("max_delay_days"),
    )
    out = manifest.select("file_id").join(per_file, "file_id", "left")
    return out.select(
        "file_id", F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("late_lines", F.lit(0)).alias("late_lines"),
        F.coalesce("late_units", F.lit(0.0)).alias("late_units"),
        F.col("max_delay_days").cast("int").alias("max_delay_days"),
    )


def redelivered_line_audit(sales: DataFrame) -> DataFrame:
    """Feed lines (``row_no``) stored two or more times, with the number of copies."""
    counts = sales.groupBy(ROW_ORDER).agg(F.count("*").alias("copies"))
    return counts.where(F.col("copies") >= 2)


def sales_file_reconciliation(sales: DataFrame, files: DataFrame) -> DataFrame:
    """Per sales file: stored and distinct lines, raw units, and valid lines, units and GMV.

    One aggregation keyed by the line counts its stored copies and removes them at once; a
    second, per file, rolls the distinct lines up. Valid lines do not depend on the lookups.
    """
    cols = [ROW_ORDER, "file_id", "units", "amount"]
    per_line = sales.select(*cols).groupBy(*cols).agg(F.count("*").alias("_copies"))
    valid = valid_line_condition(per_line)
    units = clean_units("units")
    per_file = per_line.groupBy("file_id").agg(
        F.sum("_copies").alias("raw_lines"),
        F.count("*").alias("distinct_lines"),
        F.sum(units).alias("raw_units"),
        F.count_if(valid).alias("valid_lines"),
        F.sum(F.when(valid, units)).alias("valid_units"),
        F.sum(F.when(valid, parse_number("amount"))).alias("gmv"),
    )
    out = sales_files(files).select("file_id").join(per_file, "file_id", "left")
    return out.select(
        "file_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("raw_lines", "distinct_lines")],
        F.coalesce("raw_units", F.lit(0.0)).alias("raw_units"),
        F.coalesce("valid_lines", F.lit(0)).cast("long").alias("valid_lines"),
        F.coalesce("valid_units", F.lit(0.0)).alias("valid_units"),
        F.coalesce("gmv", F.lit(0.0)).alias("gmv"),
    )
