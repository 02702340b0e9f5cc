"""A small hand-worked data set with a known answer for every report (period of 27 days).

All rows are made up for the tests. Sales hold a product sold on two lines, a return, junk
units, a zero amount, products missing from the master or the listings and a null key. The
master repeats keys with later, different rows and has a null brand and a junk cost. The
listings have a description row, an all-empty row, a second listing of one product, zero and
negative stock and a row without a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALES_ROWS = [
    (1, 0, "A", None, "old", "27", "2700"),
    (2, 0, "A", "A-2", "old", "54", "5400"),
    (3, 0, "B", "B-1", "old", "27", "540"),
    (4, 0, "C", "C-1", "old", "1", "100"),
    (5, 0, "D", "D-1", "old", "-3", "-300"),
    (6, 0, "D", "D-1", "old", "abc", "100"),
    (7, 0, "E", "E-1", "old", "5", "0"),
    (8, 0, "F", "F-1", "old", "27", "270"),
    (9, 0, "G", "G-1", "old", "27", "810"),
    (10, 0, None, "N-1", "old", "27", "27"),
    (11, 0, "H", "H-1", "old", "27", "1350"),
]
SALES_SCHEMA = ("row_no bigint, file_id bigint, product_id string, sku_id string, brand string, "
                "units string, amount string")

MASTER_ROWS = [
    (1, 9, "A", "Acme", "m1", "vA", "Anvil", "10"),
    (2, 9, "A", "Late", "m9", "vX", "Late", "99"),
    (3, 9, "B", None, "m1", "vB", "Bolt", "2.5"),
    (4, 9, "B", "Late", "m9", "vX", "Late", "99"),
    (5, 9, "C", "Core", "m2", "vC", "Cog", "tbd"),
    (6, 9, "D", "Core", "m2", "vD", "Dial", "4"),
    (7, 9, "E", "Core", "m2", "vE", "Edge", "0.125"),
    (8, 9, "G", "Acme", "m1", "vG", "Gear", "3"),
    (9, 9, "H", "Acme", "m1", "vH", "Hook", "1"),
    (10, 9, None, "Ghost", "m0", "v0", "Blank", "1"),
]
MASTER_SCHEMA = ("row_no bigint, file_id bigint, fns string, brand string, brand_manager string, "
                 "vendor_sku string, product_name string, cp string")

LISTING_ROWS = [
    (0, 5, "Product identifier", "Current stock count", None, "Title of the listing", None),
    (1, 5, "A", "30", None, "first", None),
    (2, 5, "A", "999", None, "second", None),
    (3, 5, None, None, None, None, None),
    (4, 5, "B", "0", None, "b", None),
    (5, 5, "C", "10", None, "c", None),
    (6, 5, "D", "8", None, "d", None),
    (7, 5, "E", "1", None, "e", None),
    (8, 5, "G", "-5", None, "g", None),
    (9, 5, "H", "90", None, "h", None),
    (10, 5, None, "7", None, "no key", None),
]
LISTING_SCHEMA = ("row_no bigint, file_id bigint, product_id string, stock string, sku_id string, "
                  "title string, listing_status string")


def golden_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (spark.createDataFrame(SALES_ROWS, SALES_SCHEMA), spark.createDataFrame(MASTER_ROWS, MASTER_SCHEMA),
            spark.createDataFrame(LISTING_ROWS, LISTING_SCHEMA))
