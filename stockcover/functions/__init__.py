"""Scalar column functions: measure parsing, rounding, run rate, coverage, bands and labels."""

from stockcover.functions.measures import (
    COVERAGE_BANDS,
    DEFAULT_DAYS,
    DEFAULT_MIN_DOC,
    MAX_DAYS,
    MIN_DAYS,
    MISSING_TOKENS,
    PLAIN_NUMBER,
    STOCK_BUCKETS,
    band_fill,
    band_font,
    clean_units,
    coverage_band,
    daily_run_rate,
    days_of_coverage,
    in_bucket,
    is_missing,
    null_if_missing_token,
    parse_number,
    round2,
    stock_bucket,
    stock_value,
    sum_of_rounded,
    summary_label,
    zero_if_null,
)

__all__ = [
    "COVERAGE_BANDS", "DEFAULT_DAYS", "DEFAULT_MIN_DOC", "MAX_DAYS", "MIN_DAYS", "MISSING_TOKENS",
    "PLAIN_NUMBER", "STOCK_BUCKETS", "band_fill", "band_font", "clean_units", "coverage_band",
    "daily_run_rate", "days_of_coverage", "in_bucket", "is_missing", "null_if_missing_token",
    "parse_number", "round2", "stock_bucket", "stock_value", "sum_of_rounded", "summary_label", "zero_if_null",
]
