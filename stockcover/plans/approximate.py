"""Approximate summaries of the coverage reports, cheap at feed scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcover.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters

DOC_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_distinct_products_by_brand(analysis: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct non-null product ids sold per brand (null brand included)."""
    return analysis.groupBy("brand").agg(approx_distinct("product_id", relative_error).alias("approx_products"))


def approx_doc_quantiles(inventory_report: DataFrame, quantiles=DOC_QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of listing-level days of coverage over listings that sell."""
    selling = inventory_report.where(F.col("drr") > 0)
    return approx_quantiles(selling, "doc", quantiles, accuracy)


def approx_top_sellers(analysis: DataFrame, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Products holding at least ``support`` of valid units, found with bounded memory."""
    return heavy_hitters(analysis, "product_id", "units", support, error)
