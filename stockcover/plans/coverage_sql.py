"""Reference SQL (DuckDB dialect) for the coverage reports, used to test the Spark plans.

Each constant is one self-contained query over views named ``sales_report``,
``product_master``, ``inventory_export`` and ``export_files``, for a 27-day period and an
overstock threshold of 90 days. The SQL is written independently of the Spark plans: first
rows come from window ranking and the two lookups are separate joins.
"""

from __future__ import annotations

from stockcover.functions.measures import COVERAGE_BANDS

DAYS = 27
MIN_DOC = 90

# Missing-value tokens of the feed loaders (the empty string included), as a SQL list.
TOKENS_SQL = ("('NA','N/A','n/a','#N/A','#N/A N/A','#NA','NULL','null','None','NaN','nan',"
              "'-NaN','-nan','<NA>','1.#IND','1.#QNAN','-1.#IND','-1.#QNAN','')")


def num(x: str) -> str:
    """SQL for a plain decimal parsed from text, else NULL."""
    return (f"(CASE WHEN regexp_full_match(trim(CAST({x} AS VARCHAR), ' '), "
            f"'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CAST(trim(CAST({x} AS VARCHAR), ' ') AS DOUBLE) END)")


def round2(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100 + 0.0)"


def drr(units: str, days: str | int = DAYS) -> str:
    return f"(CASE WHEN {units} > 0 THEN {round2(f'{units} / {days}')} ELSE 0.0 END)"


def doc(stock: str, drr_sql: str) -> str:
    return f"(CASE WHEN {stock} IS NOT NULL AND {drr_sql} > 0 THEN {round2(f'{stock} / {drr_sql}')} ELSE 0.0 END)"


def units_clean(x: str) -> str:
    return f"greatest(coalesce({num(x)}, 0.0), 0.0)"


# Distinct sales lines with parsed measures; the first master row and first raw listing per key.
BASE_CTES = f"""
lines AS (SELECT DISTINCT * FROM sales_report),
parsed AS (
  SELECT row_no, file_id, product_id, sku_id, brand AS seller_brand,
         {units_clean('units')} AS units, {num('amount')} AS amount,
         location_id, fulfilment, sale_date, reported_at
  FROM lines),
valid AS (SELECT * FROM parsed WHERE units > 0 AND amount > 0),
master_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fns ORDER BY row_no) AS rn FROM product_master),
master_first AS (SELECT * EXCLUDE (rn) FROM master_ranked WHERE rn = 1),
listing_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY row_no) AS rn FROM inventory_export),
listing_first AS (
  SELECT product_id, row_no AS listing_row_no, {num('stock')} AS stock FROM listing_ranked WHERE rn = 1)
"""


def coverage_ctes(days: str | int = DAYS) -> str:
    """CTEs ending in ``sales_coverage``: the per-line sales coverage for ``days`` (a number or column)."""
    d = drr("v.units", days)
    return BASE_CTES + f""",
sales_coverage AS (
  SELECT v.row_no, v.file_id, v.product_id, m.vendor_sku, m.product_name, m.brand_manager,
         m.brand, v.sku_id, v.units, v.amount, m.fns, m.cp, {d} AS drr, s.stock,
         {doc('s.stock', d)} AS doc, v.location_id, v.fulfilment, v.sale_date, v.reported_at
  FROM valid v
  LEFT JOIN master_first m ON v.product_id IS NOT DISTINCT FROM m.fns
  LEFT JOIN listing_first s ON v.product_id IS NOT DISTINCT FROM s.product_id)
"""


COVERAGE_CTES = coverage_ctes()

CLEAN_LISTINGS_CTES = """
non_empty AS (
  SELECT * FROM inventory_export
  WHERE NOT (product_id IS NULL AND stock IS NULL AND sku_id IS NULL AND title IS NULL
             AND listing_status IS NULL)),
file_first AS (SELECT file_id, min(row_no) AS first_row FROM non_empty GROUP BY file_id),
clean AS (
  SELECT n.* FROM non_empty n JOIN file_first f ON n.file_id = f.file_id
  WHERE n.row_no <> f.first_row)
"""

SOLD_CTES = """
sold AS (SELECT product_id, sum(units) AS sales_qty FROM sales_coverage GROUP BY product_id)
"""

LISTING_COVERAGE_TAIL = f"""
listing_coverage AS (
  SELECT c.row_no, c.file_id, c.product_id, m.vendor_sku, m.brand, m.brand_manager,
         coalesce({num('m.cp')}, 0.0) AS cp, coalesce({num('c.stock')}, 0.0) AS stock,
         {round2(f"coalesce({num('m.cp')}, 0.0) * coalesce({num('c.stock')}, 0.0)")} AS stock_value,
         coalesce(s.sales_qty, 0.0) AS sales_qty,
         {drr('coalesce(s.sales_qty, 0.0)')} AS drr,
         {doc(f"coalesce({num('c.stock')}, 0.0)", drr('coalesce(s.sales_qty, 0.0)'))} AS doc,
         c.stock AS stock_raw, c.sku_id, c.title, c.listing_status
  FROM clean c
  LEFT JOIN sold s ON c.product_id IS NOT DISTINCT FROM s.product_id
  LEFT JOIN master_first m ON c.product_id IS NOT DISTINCT FROM m.fns)
"""

LISTING_COVERAGE_CTES = COVERAGE_CTES + "," + CLEAN_LISTINGS_CTES + "," + SOLD_CTES + "," + LISTING_COVERAGE_TAIL

SALES_COVERAGE_ANALYSIS_SQL = f"WITH {COVERAGE_CTES} SELECT * FROM sales_coverage"

OUT_OF_STOCK_CTES = """
out_of_stock_rows AS (SELECT * REPLACE (coalesce(stock, 0.0) AS stock) FROM sales_coverage WHERE coalesce(stock, 0.0) = 0)
"""
OVERSTOCK_CTES = f"""
overstock_rows AS (SELECT * FROM sales_coverage WHERE doc >= {MIN_DOC})
"""

OUT_OF_STOCK_REPORT_SQL = f"WITH {COVERAGE_CTES}, {OUT_OF_STOCK_CTES} SELECT * FROM out_of_stock_rows ORDER BY doc, row_no"

OVERSTOCK_REPORT_SQL = f"WITH {COVERAGE_CTES}, {OVERSTOCK_CTES} SELECT * FROM overstock_rows ORDER BY doc DESC, row_no"


def _first_nn(c: str) -> str:
    return f"arg_min({c}, row_no) FILTER (WHERE {c} IS NOT NULL) AS {c}"


UNIQUE_PRODUCT_REPORT_SQL = f"""WITH {COVERAGE_CTES}
SELECT product_id, {_first_nn('vendor_sku')}, {_first_nn('product_name')},
       {_first_nn('brand_manager')}, {_first_nn('brand')}, {_first_nn('sku_id')},
       sum(coalesce(units, 0.0)) AS units, sum(coalesce(amount, 0.0)) AS amount,
       {_first_nn('fns')}, sum(coalesce({num('cp')}, 0.0)) AS cp,
       sum(coalesce(drr, 0.0)) AS drr, sum(coalesce(stock, 0.0)) AS stock,
       sum(coalesce(doc, 0.0)) AS doc
FROM sales_coverage WHERE product_id IS NOT NULL GROUP BY product_id ORDER BY product_id
"""

CLEAN_INVENTORY_EXPORT_SQL = f"WITH {CLEAN_LISTINGS_CTES} SELECT * FROM clean"

INVENTORY_COVERAGE_REPORT_SQL = f"WITH {LISTING_COVERAGE_CTES} SELECT * FROM listing_coverage"

ZERO_SALES_REPORT_SQL = f"WITH {LISTING_COVERAGE_CTES} SELECT * FROM listing_coverage WHERE sales_qty = 0"


def _summary(rows: str) -> str:
    return f"""
SELECT brand, product_id,
       coalesce(CAST(brand AS VARCHAR), 'nan') || ' | ' || coalesce(CAST(product_id AS VARCHAR), 'nan') AS label,
       sum(doc) AS doc, sum(drr) AS drr
FROM {rows} GROUP BY brand, product_id ORDER BY brand NULLS LAST, product_id NULLS LAST"""


OUT_OF_STOCK_SUMMARY_SQL = f"WITH {COVERAGE_CTES}, {OUT_OF_STOCK_CTES} {_summary('out_of_stock_rows')}"

OVERSTOCK_SUMMARY_SQL = f"WITH {COVERAGE_CTES}, {OVERSTOCK_CTES} {_summary('overstock_rows')}"

BRAND_ONLY_SUMMARY_SQL = f"""WITH {COVERAGE_CTES}, {OUT_OF_STOCK_CTES}
SELECT brand, coalesce(brand, 'nan') AS label, sum(doc) AS doc, sum(drr) AS drr
FROM out_of_stock_rows GROUP BY brand ORDER BY brand NULLS LAST
"""

HEADLINE_METRICS_SQL = f"""WITH {COVERAGE_CTES}
SELECT (SELECT count(*) FROM sales_coverage) AS total_lines,
       (SELECT CAST(trunc(coalesce(sum(units), 0.0)) AS BIGINT) FROM parsed) AS total_units,
       (SELECT coalesce(sum(amount), 0.0) FROM sales_coverage) AS gmv,
       (SELECT avg(doc) FROM sales_coverage) AS avg_doc
"""


def bucket_counts_sql(doc_col: str = "doc") -> str:
    return (f"count(*) FILTER (WHERE {doc_col} < 7) AS critical, "
            f"count(*) FILTER (WHERE {doc_col} >= 7 AND {doc_col} < 15) AS low, "
            f"count(*) FILTER (WHERE {doc_col} >= 15 AND {doc_col} < 30) AS optimal, "
            f"count(*) FILTER (WHERE {doc_col} >= 30 AND {doc_col} < 45) AS monitor, "
            f"count(*) FILTER (WHERE {doc_col} >= 45 AND {doc_col} < 60) AS high, "
            f"count(*) FILTER (WHERE {doc_col} >= 60) AS excess")


STOCK_BUCKET_COUNTS_SQL = f"WITH {COVERAGE_CTES} SELECT {bucket_counts_sql()} FROM sales_coverage"


def band_sql(doc_col: str, field: int) -> str:
    """CASE expression giving field ``field`` (0 band, 1 fill, 2 font) of ``COVERAGE_BANDS``."""
    d = f"coalesce({doc_col}, 0.0)"
    whens = " ".join(f"WHEN {d} >= {lower} THEN '{values[field]}'" for lower, *values in reversed(COVERAGE_BANDS))
    return f"(CASE {whens} END)"


COVERAGE_BAND_ROWS_SQL = f"""WITH {COVERAGE_CTES}
SELECT row_no, product_id, doc, {band_sql('doc', 0)} AS band, {band_sql('doc', 1)} AS fill_rgb,
       {band_sql('doc', 2)} AS font_rgb
FROM sales_coverage
"""

RAW_UNITS_TOTAL_SQL = f"""WITH lines AS (SELECT DISTINCT * FROM sales_report)
SELECT coalesce(sum({units_clean('units')}), 0.0) AS total_units FROM lines
"""

DUPLICATE_PRODUCT_ROWS_SQL = """WITH lines AS (SELECT DISTINCT * FROM sales_report)
SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM lines)) AS duplicate_rows
FROM lines
"""

INVENTORY_SHAPE_SQL = f"""WITH {LISTING_COVERAGE_CTES}
SELECT 'clean_inventory' AS table_name, (SELECT count(*) FROM clean) AS rows, CAST(5 AS BIGINT) AS columns
UNION ALL
SELECT 'zero_sales', (SELECT count(*) FROM listing_coverage WHERE sales_qty = 0), CAST(16 AS BIGINT)
"""

FIRST_LISTING_STOCK_SQL = f"WITH {BASE_CTES} SELECT product_id, listing_row_no, stock FROM listing_first"

MASTER_FIRST_ROWS_SQL = f"""WITH {BASE_CTES}
SELECT fns, row_no, brand, brand_manager, vendor_sku, product_name, cp FROM master_first
"""


def _count(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))"


PROCESS_EXPORTS_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, {_count(sql)} AS rows, "
    + (f"{_count(sql)} > 0" if name == "zero_sales_report" else "true") + " AS written"
    for name, sql in [
        ("sales_coverage_analysis", SALES_COVERAGE_ANALYSIS_SQL), ("out_of_stock_report", OUT_OF_STOCK_REPORT_SQL),
        ("overstock_report", OVERSTOCK_REPORT_SQL), ("unique_product_report", UNIQUE_PRODUCT_REPORT_SQL),
        ("inventory_coverage_report", INVENTORY_COVERAGE_REPORT_SQL), ("zero_sales_report", ZERO_SALES_REPORT_SQL),
        ("out_of_stock_summary", OUT_OF_STOCK_SUMMARY_SQL), ("overstock_summary", OVERSTOCK_SUMMARY_SQL),
    ])

REFRESH_REPORT_TABLES_SQL = (
    f"SELECT 'out_of_stock_data' AS table_name, {_count(OUT_OF_STOCK_REPORT_SQL)} AS rows, CAST(19 AS BIGINT) AS columns "
    f"UNION ALL SELECT 'overstock_data', {_count(OVERSTOCK_REPORT_SQL)}, CAST(19 AS BIGINT)")
