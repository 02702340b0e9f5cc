"""Reference SQL (DuckDB dialect) for the audits, trends and typed loads, used in tests."""

from __future__ import annotations

from stockcover.plans.coverage_sql import CLEAN_LISTINGS_CTES, COVERAGE_CTES, TOKENS_SQL, num, round2, units_clean


def _missing(x: str) -> str:
    return f"({x} IS NULL OR {x} IN {TOKENS_SQL})"


def _unparseable(x: str) -> str:
    return f"(NOT {_missing(x)} AND {num(x)} IS NULL)"


REQUIRED_COLUMN_CHECK_SQL = """
SELECT * FROM (VALUES ('sales_report', 'product_id')) t(input_table, missing_column) WHERE false
"""

DUPLICATE_LISTING_AUDIT_SQL = f"""WITH {CLEAN_LISTINGS_CTES},
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY row_no) AS rn
           FROM clean WHERE product_id IS NOT NULL)
SELECT product_id, count(*) AS listings, min(row_no) AS first_row_no,
       max(CASE WHEN rn = 1 THEN {num('stock')} END) AS first_stock, sum({num('stock')}) AS total_stock
FROM ranked GROUP BY product_id HAVING count(*) >= 2
"""

MASTER_CONFLICT_AUDIT_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fns ORDER BY row_no) AS rn_first,
            row_number() OVER (PARTITION BY fns ORDER BY row_no DESC) AS rn_last
  FROM product_master WHERE fns IS NOT NULL)
SELECT fns, count(*) AS entries, count(DISTINCT brand) AS brands, count(DISTINCT cp) AS costs,
       max(CASE WHEN rn_first = 1 THEN brand END) AS first_brand,
       max(CASE WHEN rn_last = 1 THEN brand END) AS last_brand
FROM ranked GROUP BY fns HAVING count(*) >= 2
"""

UNMATCHED_SALES_PRODUCTS_SQL = f"""WITH {COVERAGE_CTES}, {CLEAN_LISTINGS_CTES},
p AS (SELECT product_id, count(*) AS lines, sum(units) AS units FROM sales_coverage
      WHERE product_id IS NOT NULL GROUP BY product_id),
flags AS (
  SELECT p.*, EXISTS (SELECT 1 FROM product_master m WHERE m.fns = p.product_id) AS in_master,
         EXISTS (SELECT 1 FROM clean c WHERE c.product_id = p.product_id) AS in_listings
  FROM p)
SELECT * FROM flags WHERE NOT (in_master AND in_listings)
"""

MEASURE_CELLS_CTES = f"""
lines AS (SELECT DISTINCT * FROM sales_report),
{CLEAN_LISTINGS_CTES},
cells AS (
  SELECT 'sales_report' AS t, row_no, 'units' AS c, CAST(units AS VARCHAR) AS v FROM lines
  UNION ALL SELECT 'sales_report', row_no, 'amount', CAST(amount AS VARCHAR) FROM lines
  UNION ALL SELECT 'product_master', row_no, 'cp', CAST(cp AS VARCHAR) FROM product_master
  UNION ALL SELECT 'inventory_export', row_no, 'stock', CAST(stock AS VARCHAR) FROM clean)
"""

MEASURE_PARSE_AUDIT_SQL = f"""WITH {MEASURE_CELLS_CTES}
SELECT t AS input_table, c AS column_name, count(*) AS total,
       count(*) FILTER (WHERE NOT {_missing('v')} AND {num('v')} IS NOT NULL) AS parsed,
       count(*) FILTER (WHERE {_missing('v')}) AS null_or_token,
       count(*) FILTER (WHERE {_unparseable('v')}) AS unparseable
FROM cells GROUP BY t, c
"""

QUARANTINE_BAD_MEASURES_SQL = f"""WITH {MEASURE_CELLS_CTES}
SELECT t AS source_table, row_no, c AS column_name, v AS bad_value FROM cells WHERE {_unparseable('v')}
"""

KEY_VARIANT_AUDIT_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sales_report),
ids AS (SELECT product_id AS raw_id, count(*) AS lines FROM lines WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT raw_id, upper(trim(raw_id, ' ')) AS normalized_id, lines, true AS matches_master
FROM ids
WHERE NOT EXISTS (SELECT 1 FROM product_master m WHERE m.fns = ids.raw_id)
  AND EXISTS (SELECT 1 FROM product_master m WHERE m.fns = upper(trim(ids.raw_id, ' ')))
"""

LATE_LINE_REPORT_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM sales_report)
SELECT f.file_id, count(l.row_no) AS lines,
       count(l.row_no) FILTER (WHERE l.sale_date < f.period_start) AS late_lines,
       coalesce(sum({units_clean('l.units')}) FILTER (WHERE l.sale_date < f.period_start), 0.0) AS late_units,
       CAST(max(date_diff('day', l.sale_date, f.period_start)) FILTER (WHERE l.sale_date < f.period_start) AS INTEGER)
         AS max_delay_days
FROM export_files f LEFT JOIN lines l ON l.file_id = f.file_id
WHERE f.kind = 'sales' GROUP BY f.file_id
"""

REDELIVERED_LINE_AUDIT_SQL = """
SELECT row_no, count(*) AS copies FROM sales_report GROUP BY row_no HAVING count(*) >= 2
"""

SALES_FILE_RECONCILIATION_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM sales_report),
raw AS (SELECT file_id, count(*) AS raw_lines FROM sales_report GROUP BY file_id),
d AS (SELECT file_id, count(*) AS distinct_lines, sum({units_clean('units')}) AS raw_units,
             count(*) FILTER (WHERE {units_clean('units')} > 0 AND {num('amount')} > 0) AS valid_lines,
             sum({units_clean('units')}) FILTER (WHERE {units_clean('units')} > 0 AND {num('amount')} > 0) AS valid_units,
             sum({num('amount')}) FILTER (WHERE {units_clean('units')} > 0 AND {num('amount')} > 0) AS gmv
      FROM lines GROUP BY file_id)
SELECT f.file_id, coalesce(raw.raw_lines, 0) AS raw_lines, coalesce(d.distinct_lines, 0) AS distinct_lines,
       coalesce(d.raw_units, 0.0) AS raw_units, coalesce(d.valid_lines, 0) AS valid_lines,
       coalesce(d.valid_units, 0.0) AS valid_units, coalesce(d.gmv, 0.0) AS gmv
FROM export_files f LEFT JOIN raw ON raw.file_id = f.file_id LEFT JOIN d ON d.file_id = f.file_id
WHERE f.kind = 'sales'
"""

DAILY_CTES = f"""
lines AS (SELECT DISTINCT * FROM sales_report),
daily AS (SELECT product_id, sale_date, sum({units_clean('units')}) AS units, count(*) AS lines
          FROM lines GROUP BY product_id, sale_date)
"""

DAILY_UNITS_BY_PRODUCT_SQL = f"WITH {DAILY_CTES} SELECT * FROM daily"

ROLLING_RUN_RATE_SQL = f"""WITH {DAILY_CTES}
SELECT a.product_id, a.sale_date, sum(b.units) AS units_7d, {round2('sum(b.units) / 7')} AS drr_7d
FROM daily a JOIN daily b ON a.product_id = b.product_id
  AND b.sale_date BETWEEN a.sale_date - INTERVAL 6 DAY AND a.sale_date
WHERE a.product_id IS NOT NULL
GROUP BY a.product_id, a.sale_date
"""

PERIOD_RUN_RATE_CHANGE_SQL = f"""WITH {DAILY_CTES},
periods AS (SELECT DISTINCT period_start, CAST(days AS INTEGER) AS days FROM export_files
            WHERE kind = 'sales' AND period_start IS NOT NULL AND days IS NOT NULL),
numbered AS (SELECT *, row_number() OVER (ORDER BY period_start, days) AS period_no FROM periods),
pp AS (SELECT d.product_id, n.period_start, n.days, n.period_no, sum(d.units) AS units
       FROM daily d JOIN numbered n
         ON d.sale_date >= n.period_start AND d.sale_date < n.period_start + n.days
       WHERE d.product_id IS NOT NULL
       GROUP BY d.product_id, n.period_start, n.days, n.period_no HAVING sum(d.units) > 0),
rated AS (SELECT *, {round2('units / days')} AS drr FROM pp)
SELECT r.product_id, r.period_start, r.units, r.drr,
       CASE WHEN r.period_no = 1 THEN NULL ELSE coalesce(p.drr, 0.0) END AS prev_drr
FROM rated r LEFT JOIN rated p ON p.product_id = r.product_id AND p.period_no = r.period_no - 1
"""


def _nulled(c: str) -> str:
    return f"(CASE WHEN {c} IN {TOKENS_SQL} THEN NULL ELSE {c} END)"


LOAD_SALES_FEED_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM sales_report),
n AS (SELECT row_no, file_id, {_nulled('product_id')} AS product_id, {_nulled('sku_id')} AS sku_id,
             {_nulled('brand')} AS brand, {_nulled('units')} AS units_text, {_nulled('amount')} AS amount_text,
             {_nulled('location_id')} AS location_id, {_nulled('fulfilment')} AS fulfilment, sale_date, reported_at
      FROM lines)
SELECT row_no, file_id, product_id, sku_id, brand, {num('units_text')} AS units, {num('amount_text')} AS amount,
       units_text, amount_text, location_id, fulfilment, sale_date, reported_at
FROM n
"""

LOAD_INVENTORY_EXPORTS_SQL = f"""WITH {CLEAN_LISTINGS_CTES}
SELECT row_no, file_id, {_nulled('product_id')} AS product_id, {num(_nulled('stock'))} AS stock,
       {_nulled('stock')} AS stock_text, {_nulled('sku_id')} AS sku_id, {_nulled('title')} AS title,
       {_nulled('listing_status')} AS listing_status
FROM clean
"""

LOAD_PRODUCT_MASTER_SQL = f"""
SELECT row_no, file_id, {_nulled('fns')} AS fns, {_nulled('brand')} AS brand,
       {_nulled('brand_manager')} AS brand_manager, {_nulled('vendor_sku')} AS vendor_sku,
       {_nulled('product_name')} AS product_name, {num(_nulled('cp'))} AS cp, {_nulled('cp')} AS cp_text,
       {_nulled('category')} AS category
FROM product_master
"""
