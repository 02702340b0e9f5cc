"""Reference SQL (DuckDB dialect) for the rollups, used to test the Spark plans.

Same views and parameters as ``coverage_sql``: a 27-day period, overstock from 90 days.
"""

from __future__ import annotations

from stockcover.plans.coverage_sql import (
    BASE_CTES,
    DAYS,
    MIN_DOC,
    OUT_OF_STOCK_CTES,
    OVERSTOCK_CTES,
    COVERAGE_CTES,
    LISTING_COVERAGE_CTES,
    band_sql,
    bucket_counts_sql,
    doc,
    drr,
    round2,
)


def _per_file_coverage_ctes() -> str:
    d = drr("v.units", "v.days")
    return BASE_CTES + f""",
valid_in_file AS (
  SELECT v0.*, f0.days FROM valid v0
  JOIN export_files f0 ON v0.file_id = f0.file_id AND f0.kind = 'sales'),
sales_coverage AS (
  SELECT v.row_no, v.file_id, v.units, v.amount, s.stock, {d} AS drr, {doc('s.stock', d)} AS doc
  FROM valid_in_file v LEFT JOIN listing_first s ON v.product_id IS NOT DISTINCT FROM s.product_id)
"""


COVERAGE_BY_SALES_FILE_SQL = f"""WITH {_per_file_coverage_ctes()}
SELECT f.file_id, CAST(f.days AS INTEGER) AS days, count(sales_coverage.row_no) AS lines,
       coalesce(sum(sales_coverage.units), 0.0) AS units, coalesce(sum(sales_coverage.amount), 0.0) AS gmv,
       count(sales_coverage.row_no) FILTER (WHERE coalesce(sales_coverage.stock, 0.0) = 0) AS out_of_stock,
       count(sales_coverage.row_no) FILTER (WHERE sales_coverage.doc >= {MIN_DOC}) AS overstock, avg(sales_coverage.doc) AS avg_doc
FROM export_files f LEFT JOIN sales_coverage ON sales_coverage.file_id = f.file_id
WHERE f.kind = 'sales'
GROUP BY f.file_id, f.days
"""

BRAND_COVERAGE_ROLLUP_SQL = f"""WITH {LISTING_COVERAGE_CTES},
g AS (SELECT brand, count(*) AS listings, sum(stock) AS stock, sum(stock_value) AS stock_value,
             sum(sales_qty) AS sales_qty FROM listing_coverage GROUP BY brand)
SELECT brand, listings, stock, stock_value, sales_qty, {drr('sales_qty')} AS drr,
       {doc('stock', drr('sales_qty'))} AS doc
FROM g
"""

CATEGORY_COVERAGE_ROLLUP_SQL = f"""WITH {LISTING_COVERAGE_CTES},
c AS (SELECT listing_coverage.*, m.category FROM listing_coverage LEFT JOIN master_first m ON listing_coverage.product_id IS NOT DISTINCT FROM m.fns),
g AS (SELECT category, count(*) AS listings, sum(stock) AS stock, sum(stock_value) AS stock_value,
             sum(sales_qty) AS sales_qty FROM c GROUP BY category)
SELECT category, listings, stock, stock_value, sales_qty, {drr('sales_qty')} AS drr,
       {doc('stock', drr('sales_qty'))} AS doc
FROM g
"""

BRAND_MANAGER_EXCEPTIONS_SQL = f"""WITH {LISTING_COVERAGE_CTES}, {OUT_OF_STOCK_CTES}, {OVERSTOCK_CTES},
managers AS (
  SELECT brand_manager FROM out_of_stock_rows UNION SELECT brand_manager FROM overstock_rows
  UNION SELECT brand_manager FROM listing_coverage WHERE sales_qty = 0)
SELECT m.brand_manager,
       (SELECT count(*) FROM out_of_stock_rows x WHERE x.brand_manager IS NOT DISTINCT FROM m.brand_manager) AS out_of_stock_lines,
       (SELECT count(*) FROM overstock_rows x WHERE x.brand_manager IS NOT DISTINCT FROM m.brand_manager) AS overstock_lines,
       (SELECT count(*) FROM listing_coverage x WHERE x.sales_qty = 0 AND x.brand_manager IS NOT DISTINCT FROM m.brand_manager) AS zero_sales_listings,
       (SELECT coalesce(sum(stock_value), 0.0) FROM listing_coverage x WHERE x.sales_qty = 0
          AND x.brand_manager IS NOT DISTINCT FROM m.brand_manager) AS dead_stock_value
FROM managers m
"""

LOCATION_RUN_RATE_SQL = f"""WITH {COVERAGE_CTES}
SELECT product_id, location_id, sum(units) AS units, {round2(f'sum(units) / {DAYS}')} AS drr
FROM sales_coverage GROUP BY product_id, location_id
"""

STOCK_VALUE_BY_BAND_SQL = f"""WITH {LISTING_COVERAGE_CTES}
SELECT {band_sql('doc', 0)} AS band, count(*) AS listings, sum(stock) AS stock, sum(stock_value) AS stock_value
FROM listing_coverage GROUP BY 1
"""

DEAD_STOCK_BY_BRAND_SQL = f"""WITH {LISTING_COVERAGE_CTES}
SELECT brand, count(*) AS listings, sum(stock) AS stock, sum(stock_value) AS stock_value
FROM listing_coverage WHERE sales_qty = 0 GROUP BY brand
"""

REORDER_CANDIDATES_SQL = f"""WITH {LISTING_COVERAGE_CTES}
SELECT row_no, product_id, brand, stock, drr, doc, CASE WHEN doc < 7 THEN 'critical' ELSE 'low' END AS band
FROM listing_coverage WHERE drr > 0 AND doc < 15
"""

BAND_COUNTS_BY_BRAND_SQL = f"WITH {COVERAGE_CTES} SELECT brand, {bucket_counts_sql()} FROM sales_coverage GROUP BY brand"

TOP_PRODUCTS_BY_UNITS_SQL = f"""WITH {COVERAGE_CTES},
p AS (SELECT product_id, sum(units) AS units, sum(amount) AS amount FROM sales_coverage
      WHERE product_id IS NOT NULL GROUP BY product_id),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY units DESC, product_id ASC) AS INTEGER) AS rank, * FROM p)
SELECT rank, product_id, units, amount FROM ranked WHERE rank <= 100
"""

TOP_OVERSTOCK_VALUE_SQL = f"""WITH {LISTING_COVERAGE_CTES},
ranked AS (SELECT CAST(row_number() OVER (ORDER BY stock_value DESC, row_no ASC) AS INTEGER) AS rank, *
           FROM listing_coverage WHERE doc >= {MIN_DOC})
SELECT rank, row_no, product_id, brand, stock_value, doc FROM ranked WHERE rank <= 100
"""

NEGATIVE_STOCK_LISTINGS_SQL = f"""WITH {LISTING_COVERAGE_CTES}
SELECT row_no, product_id, stock, stock_value, doc FROM listing_coverage WHERE stock < 0
"""

INVENTORY_HEADLINE_SQL = f"""WITH {LISTING_COVERAGE_CTES}
SELECT count(*) AS listings,
       (SELECT count(*) FROM (SELECT DISTINCT product_id FROM listing_coverage)) AS products,
       coalesce(sum(stock), 0.0) AS total_stock, coalesce(sum(stock_value), 0.0) AS total_stock_value,
       count(*) FILTER (WHERE sales_qty = 0) AS zero_sales_listings,
       coalesce(sum(stock_value) FILTER (WHERE sales_qty = 0), 0.0) AS zero_sales_value
FROM listing_coverage
"""


def _sweep_one(days: int) -> str:
    d = drr("v.units", days)
    dc = doc("s.stock", d)
    return f"""
SELECT CAST({days} AS INTEGER) AS days, count(*) AS total_lines,
       {bucket_counts_sql(dc)},
       count(*) FILTER (WHERE coalesce(s.stock, 0.0) = 0) AS out_of_stock,
       count(*) FILTER (WHERE {dc} >= {MIN_DOC}) AS overstock
FROM valid v LEFT JOIN listing_first s ON v.product_id IS NOT DISTINCT FROM s.product_id"""


COVERAGE_DAYS_SWEEP_SQL = f"WITH {COVERAGE_CTES} " + " UNION ALL ".join(_sweep_one(d) for d in (7, 14, 27, 30, 60, 90))
