"""Column expressions that parse export text and derive the stock-coverage measures.

Every function takes and returns a ``Column``. They are built only from Spark's built-in
functions, so they stay inside whole-stage code generation wherever a plan uses them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that spreadsheet and CSV exports use for "no value". A cell equal to one of these
# exactly (the empty string included) is treated as missing when a feed is loaded.
MISSING_TOKENS = (
    "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "NULL", "null", "None", "NaN", "nan",
    "-NaN", "-nan", "<NA>", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN", "",
)

# A plain decimal number: optional sign, digits with an optional point (or a point and digits),
# optional exponent. Thousands separators, currency signs, units and type suffixes do not match.
# The quantifiers are possessive: the pattern never needs to backtrack, so this only saves time.
PLAIN_NUMBER = r"^[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# The sales period length a coverage run accepts, in days.
MIN_DAYS, MAX_DAYS, DEFAULT_DAYS = 1, 365, 27

# Lines covered for this many days or more are overstocked.
DEFAULT_MIN_DOC = 90.0


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """The number a measure cell holds, or null.

    The text is trimmed of spaces and must be a plain decimal (see ``PLAIN_NUMBER``); anything
    else, such as ``1,200``, ``₹5``, ``12d``, ``NaN``, ``inf`` or the empty string, is null.
    Numeric input is accepted too.
    """
    text = F.trim(as_column(c).cast("string"), F.lit(" "))
    return F.when(text.rlike(PLAIN_NUMBER), text.cast("double"))


def null_if_missing_token(c: Column | str) -> Column:
    """The text unchanged, or null when it is exactly one of ``MISSING_TOKENS``."""
    c = as_column(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def is_missing(c: Column | str) -> Column:
    """True when the cell is null or a missing-value token."""
    c = as_column(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(as_column(c), F.lit(0.0))


def clean_units(c: Column | str) -> Column:
    """Units sold as a number: unparseable or missing is 0, and returns (negatives) are 0."""
    return F.greatest(zero_if_null(parse_number(c)), F.lit(0.0))


def round2(c: Column | str) -> Column:
    """Rounds to two decimal places, ties to even on the value times 100.

    ``rint(x * 100) / 100`` differs from both ``round`` and ``bround`` for values such as
    23 / 40; the added ``0.0`` turns a negative zero into zero.
    """
    return F.rint(as_column(c) * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)


def sum_of_rounded(c: Column | str) -> Column:
    """Aggregate: the sum of values that have at most two decimal places (run rates, coverage,
    stock values), rounded back to two places.

    The exact sum of such values has two places too, so the rounding removes only the error
    of floating-point addition, and the result no longer depends on the order in which a
    distributed aggregation adds the values.
    """
    return round2(F.sum(as_column(c)))


def daily_run_rate(units: Column | str, days: Column | str | int) -> Column:
    """DRR: units per day over the period, rounded to two places; 0 unless units are positive."""
    units = as_column(units)
    days_col = F.lit(days) if isinstance(days, int) else as_column(days)
    return F.when(units > 0, round2(units / days_col)).otherwise(F.lit(0.0))


def days_of_coverage(stock: Column | str, drr: Column | str) -> Column:
    """DOC: stock divided by the rounded run rate, rounded; 0 when stock is unknown or DRR is 0.

    Negative stock gives a negative coverage; it is not clamped.
    """
    stock, drr = as_column(stock), as_column(drr)
    return F.when(stock.isNotNull() & (drr > 0), round2(stock / drr)).otherwise(F.lit(0.0))


def stock_value(cp: Column | str, stock: Column | str) -> Column:
    """Stock valued at unit cost, rounded to two places; a missing input counts as 0."""
    return round2(zero_if_null(cp) * zero_if_null(stock))


# Coverage bands for exports, by days of coverage with inclusive lower bounds:
# (lower bound, band, fill colour, font colour). Coverage below 0 has no band.
COVERAGE_BANDS = (
    (0, "critical", "FF0000", "FFFFFF"),
    (7, "low", "FFA500", "FFFFFF"),
    (15, "optimal", "008000", "FFFFFF"),
    (30, "monitor", "FFFF00", "000000"),
    (45, "high", "87CEEB", "000000"),
    (60, "excess", "8B4513", "FFFFFF"),
    (90, "overstocked", "000000", "FFFFFF"),
)

# Stock buckets of the headline counts, by days of coverage: (bucket, lower bound inclusive,
# upper bound exclusive). Unlike the bands, negative coverage is critical and 90+ is excess.
STOCK_BUCKETS = (
    ("critical", None, 7),
    ("low", 7, 15),
    ("optimal", 15, 30),
    ("monitor", 30, 45),
    ("high", 45, 60),
    ("excess", 60, None),
)


def _band_field(doc: Column | str, field: int) -> Column:
    doc = F.coalesce(as_column(doc), F.lit(0.0))
    expr = None
    for lower, *values in reversed(COVERAGE_BANDS):
        cond = doc >= F.lit(float(lower))
        expr = F.when(cond, F.lit(values[field])) if expr is None else expr.when(cond, F.lit(values[field]))
    return expr


def coverage_band(doc: Column | str) -> Column:
    """Band name of a days-of-coverage value; a missing value counts as 0, negative gives null."""
    return _band_field(doc, 0)


def band_fill(doc: Column | str) -> Column:
    """Fill colour (RGB hex) of the coverage band."""
    return _band_field(doc, 1)


def band_font(doc: Column | str) -> Column:
    """Font colour (RGB hex) of the coverage band."""
    return _band_field(doc, 2)


def in_bucket(doc: Column | str, lower: float | None, upper: float | None) -> Column:
    doc = as_column(doc)
    cond = F.lit(True)
    if lower is not None:
        cond = cond & (doc >= F.lit(float(lower)))
    if upper is not None:
        cond = cond & (doc < F.lit(float(upper)))
    return cond


def stock_bucket(doc: Column | str) -> Column:
    """Bucket name of a days-of-coverage value (see ``STOCK_BUCKETS``)."""
    expr = None
    for name, lower, upper in STOCK_BUCKETS:
        cond = in_bucket(doc, lower, upper)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def summary_label(*cols: Column | str) -> Column:
    """Chart label: the values joined by ``" | "``, a missing value written as ``nan``."""
    return F.concat_ws(" | ", *[F.coalesce(as_column(c).cast("string"), F.lit("nan")) for c in cols])
