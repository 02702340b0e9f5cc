"""Reference SQL (DuckDB dialect) for the purchase plan and the lost sales."""

from __future__ import annotations

from stockcover.plans.coverage_sql import BASE_CTES, DAYS, drr, num, round2, units_clean

PURCHASE_PLAN_SQL = f"""WITH {BASE_CTES},
p AS (SELECT v.product_id, {drr('sum(v.units)')} AS drr, coalesce(any_value(s.stock), 0.0) AS stock
      FROM valid v LEFT JOIN listing_first s ON v.product_id = s.product_id WHERE v.product_id IS NOT NULL GROUP BY v.product_id),
o AS (SELECT *, CAST(ceil({round2('drr * 30 - stock')}) AS BIGINT) AS order_units FROM p)
SELECT product_id, m.vendor_sku, m.brand, m.brand_manager, drr, stock, order_units, {num('m.cp')} AS unit_cost,
       {round2(f"order_units * {num('m.cp')}")} AS order_cost
FROM o LEFT JOIN master_first m ON o.product_id = m.fns WHERE order_units > 0
"""

LOST_SALES_ESTIMATE_SQL = f"""WITH
l AS (SELECT product_id, sale_date, {units_clean('units')} AS units, {num('amount')} AS amount FROM (SELECT DISTINCT * FROM sales_archive) WHERE product_id IS NOT NULL),
d AS (SELECT product_id, sale_date, sum(units) AS units FROM l GROUP BY ALL HAVING sum(units) > 0),
n AS (SELECT product_id, sale_date + 1 AS first_day, lead(sale_date) OVER (PARTITION BY product_id ORDER BY sale_date) - 1 AS last_day FROM d),
g AS (SELECT *, CAST(last_day - first_day + 1 AS INTEGER) AS gap_days FROM n WHERE last_day >= first_day),
r AS (SELECT g.product_id, first_day, last_day, gap_days, {round2(f'sum(l.units) / {DAYS}')} AS drr,
             sum(CASE WHEN l.units > 0 AND l.amount > 0 THEN l.amount END) / sum(CASE WHEN l.units > 0 AND l.amount > 0 THEN l.units END) AS avg_price
      FROM g JOIN l ON l.product_id = g.product_id AND l.sale_date BETWEEN first_day - {DAYS} AND first_day - 1 GROUP BY ALL),
e AS (SELECT *, {round2('drr * gap_days')} AS lost_units FROM r)
SELECT product_id, first_day, last_day, gap_days, drr, lost_units, avg_price, lost_units * avg_price AS lost_value FROM e WHERE lost_units >= 10
"""
