"""Reference SQL (DuckDB dialect) for the catalogue views, used in tests.

The product groups are found by brute force: every pair of keys sharing a SKU is an edge and a
recursive query collects everything each key reaches.
"""

from stockcover.plans.coverage_sql import CLEAN_LISTINGS_CTES, num, round2

LINKED_PRODUCT_GROUPS_SQL = """
WITH RECURSIVE
pairs AS (SELECT DISTINCT fns, vendor_sku FROM product_master WHERE fns IS NOT NULL AND vendor_sku IS NOT NULL),
edges AS (SELECT a.fns AS u, b.fns AS v FROM pairs a JOIN pairs b ON a.vendor_sku = b.vendor_sku),
reach(u, v) AS (SELECT u, v FROM edges UNION SELECT r.u, e.v FROM reach r JOIN edges e ON r.v = e.u),
nodes AS (SELECT DISTINCT fns FROM product_master WHERE fns IS NOT NULL)
SELECT n.fns, coalesce(min(r.v), n.fns) AS group_id, greatest(count(DISTINCT r.v), 1) AS group_size
FROM nodes n LEFT JOIN reach r ON r.u = n.fns
GROUP BY n.fns
"""


def _words(text: str) -> str:
    return f"list_distinct(regexp_extract_all(lower({text}), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+'))"


MASTER_GAP_SUGGESTIONS_SQL = f"""WITH {CLEAN_LISTINGS_CTES},
t AS (SELECT *, {_words('title')} AS words FROM clean WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT fns FROM product_master WHERE fns IS NOT NULL)),
m AS (SELECT *, {_words('product_name')} AS words FROM product_master WHERE fns IS NOT NULL),
p AS (SELECT t.row_no, t.product_id, t.title, t.stock, m.row_no AS master_row_no, m.fns, m.product_name, m.brand, m.brand_manager, m.cp,
             len(list_intersect(t.words, m.words)) AS shared, len(t.words) + len(m.words) AS all_words FROM t, m),
r AS (SELECT *, shared / (all_words - shared) AS similarity FROM p WHERE shared > 0),
b AS (SELECT *, row_number() OVER (PARTITION BY row_no ORDER BY similarity DESC, master_row_no) AS place FROM r WHERE similarity >= 0.5)
SELECT row_no, product_id, title, similarity, master_row_no, fns, product_name, brand, brand_manager, cp,
       {round2(f"coalesce({num('cp')}, 0.0) * coalesce({num('stock')}, 0.0)")} AS stock_value FROM b WHERE place = 1
"""
