"""Reference SQL (DuckDB dialect) for the decisions on stock and the coverage history."""

from __future__ import annotations

from stockcover.plans.catalogue_sql import LINKED_PRODUCT_GROUPS_SQL
from stockcover.plans.coverage_sql import BASE_CTES, doc, drr, num
from stockcover.functions.measures import COVERAGE_BANDS

SALES_VALUE_CLASSES_SQL = f"""WITH {BASE_CTES},
p AS (SELECT product_id, round(sum(amount), 2) AS amount FROM valid WHERE product_id IS NOT NULL GROUP BY product_id),
r AS (SELECT *, row_number() OVER w AS rank, sum(CAST(amount AS DECIMAL(38, 2))) OVER w AS running,
             (SELECT sum(CAST(amount AS DECIMAL(38, 2))) FROM p) AS total
      FROM p WINDOW w AS (ORDER BY amount DESC, product_id)),
s AS (SELECT *, CAST(running - CAST(amount AS DECIMAL(38, 2)) AS DOUBLE) / CAST(total AS DOUBLE) AS better FROM r)
SELECT rank, product_id, amount, CAST(running AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN better < 0.8 THEN 'A' WHEN better < 0.95 THEN 'B' ELSE 'C' END AS class FROM s
"""

STOCK_ALLOCATION_BY_LOCATION_SQL = f"""WITH {BASE_CTES},
s AS (SELECT product_id, floor(stock) AS stock FROM listing_first WHERE stock >= 1 AND product_id IS NOT NULL),
l AS (SELECT product_id, location_id, sum(units) AS units FROM valid WHERE location_id IS NOT NULL GROUP BY product_id, location_id),
q AS (SELECT l.*, s.stock, round(s.stock * units / sum(units) OVER (PARTITION BY l.product_id), 6) AS quota FROM l JOIN s USING (product_id)),
r AS (SELECT *, stock - sum(floor(quota)) OVER (PARTITION BY product_id) AS left_over,
             row_number() OVER (PARTITION BY product_id ORDER BY round((quota - floor(quota)) * 1000000) DESC, location_id) AS place FROM q)
SELECT product_id, location_id, units, quota, CAST(floor(quota) + CASE WHEN place <= left_over THEN 1 ELSE 0 END AS BIGINT) AS allocated FROM r
"""

LINKED_STOCK_COVER_SQL = f"""WITH {BASE_CTES},
g AS (SELECT * FROM ({LINKED_PRODUCT_GROUPS_SQL})),
o AS (SELECT v.product_id, sum(v.units) AS units FROM valid v LEFT JOIN listing_first s ON v.product_id = s.product_id
      WHERE v.product_id IS NOT NULL AND coalesce(s.stock, 0) = 0 GROUP BY v.product_id),
pairs AS (SELECT o.product_id, own.group_id, o.units, other.fns AS source_id, s.stock
          FROM o JOIN g own ON o.product_id = own.fns JOIN g other ON own.group_id = other.group_id AND other.fns <> own.fns
          JOIN listing_first s ON s.product_id = other.fns AND s.stock > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY stock DESC, source_id) AS place FROM pairs)
SELECT product_id, group_id, units, count(*) AS sources, sum(stock) AS linked_stock,
       max(CASE WHEN place = 1 THEN source_id END) AS source_product_id, max(CASE WHEN place = 1 THEN stock END) AS source_stock
FROM r GROUP BY product_id, group_id, units
"""

_BAND = "CASE " + " ".join(f"WHEN doc >= {low} THEN '{band}'" for low, band, *_ in reversed(COVERAGE_BANDS)) + " END"

BACKFILL_COVERAGE_HISTORY_SQL = f"""WITH
f AS (SELECT DISTINCT file_id, period_start, CAST(days AS INTEGER) AS days FROM archive_files),
periods AS (SELECT period_start, days, row_number() OVER (ORDER BY period_start, days) AS place FROM (SELECT DISTINCT period_start, days FROM f)),
s AS (SELECT product_id, {num('stock')} AS stock FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY row_no) AS rn FROM inventory_export) WHERE rn = 1),
v AS (SELECT file_id, product_id, {num('units')} AS units, {num('amount')} AS amount FROM (SELECT DISTINCT * FROM sales_archive)
      WHERE product_id IS NOT NULL AND {num('units')} > 0 AND {num('amount')} > 0),
p AS (SELECT period_start, days, product_id, sum(units) AS units, sum(amount) AS amount FROM v JOIN f USING (file_id) GROUP BY ALL),
c AS (SELECT p.*, {drr('units', 'days')} AS drr, s.stock, {doc('s.stock', drr('units', 'days'))} AS doc FROM p LEFT JOIN s USING (product_id)),
b AS (SELECT *, {_BAND} AS band FROM c JOIN periods USING (period_start, days))
SELECT b.period_start, b.days, b.product_id, b.units, b.amount, b.drr, b.stock, b.doc, b.band, e.band AS previous_band
FROM b LEFT JOIN b e ON e.place = b.place - 1 AND e.product_id = b.product_id
"""
