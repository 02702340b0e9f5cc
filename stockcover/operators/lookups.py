"""Many-to-one product lookups.

Every lookup matches the product id exactly (case and spaces count) with null matching null,
and uses the first row (lowest ``row_no``) per key, so a left join never changes the row count
of its left side.

The sales side is by far the largest input. Both of its lookups (master and first listing) are
folded into one product-keyed table built by a single aggregation over the two small inputs,
so the sales lines are joined (and, unless adaptive execution finds the lookup small enough to
broadcast, shuffled) once rather than twice. A best-selling product concentrates many sales
lines on one join key; adaptive skew-join handling splits that partition of the left side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcover.functions.measures import parse_number
from stockcover.operators.ordering import ROW_ORDER

LOOKUP_KEY = "_lookup_key"

# Master columns the sales coverage takes from the first master row of a product.
MASTER_SALES_COLUMNS = ("brand_manager", "brand", "fns", "vendor_sku", "product_name", "cp")


def product_lookup(master: DataFrame, inventory: DataFrame,
                   master_columns: Sequence[str] = MASTER_SALES_COLUMNS) -> DataFrame:
    """One row per product key: the first master row's columns and the first listing's stock.

    ``stock`` is the parsed stock of the product's first raw listing (description and empty
    rows included), null when that listing's text does not parse, even if a later one would.
    """
    m_cols = list(master_columns)
    master_rows = master.select(
        F.col("fns").alias(LOOKUP_KEY),
        F.lit(0).alias("_side"),
        F.col(ROW_ORDER),
        F.struct(*[F.col(c) for c in m_cols]).alias("_master"),
        F.lit(None).cast("string").alias("_stock"),
    )
    listing_rows = inventory.select(
        F.col("product_id").alias(LOOKUP_KEY),
        F.lit(1).alias("_side"),
        F.col(ROW_ORDER),
        F.lit(None).cast(master_rows.schema["_master"].dataType).alias("_master"),
        F.col("stock").cast("string").alias("_stock"),
    )
    both = master_rows.unionByName(listing_rows)
    is_master, is_listing = F.col("_side") == 0, F.col("_side") == 1
    agg = both.groupBy(LOOKUP_KEY).agg(
        F.min_by("_master", F.when(is_master, F.col(ROW_ORDER))).alias("_master"),
        F.min_by("_stock", F.when(is_listing, F.col(ROW_ORDER))).alias("_stock"),
    )
    return agg.select(
        LOOKUP_KEY,
        *[F.col(f"_master.{c}").alias(c) for c in m_cols],
        parse_number("_stock").alias("stock"),
    )


def join_lookup(left: DataFrame, lookup: DataFrame, left_key: str, lookup_key: str = LOOKUP_KEY) -> DataFrame:
    """Null-safe left join on a unique-keyed lookup; lookup columns win every name clash."""
    clash = {c.lower() for c in lookup.columns if c != lookup_key}
    kept = [c for c in left.columns if c.lower() not in clash or c == left_key]
    joined = left.select(*kept).join(lookup, F.col(left_key).eqNullSafe(F.col(lookup_key)), "left")
    return joined.drop(lookup_key)


def master_first_rows(master: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The first master row of each ``fns`` (null being one key), its nulls kept."""
    from stockcover.operators.ordering import first_row_per_key

    cols = list(columns) if columns is not None else [c for c in master.columns if c != "fns"]
    if ROW_ORDER not in cols:
        cols = [ROW_ORDER, *cols]
    return first_row_per_key(master.select("fns", *cols), "fns")
