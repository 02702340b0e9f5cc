"""Input validation that runs on schemas only, before any Spark job starts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from stockcover.functions.measures import MAX_DAYS, MIN_DAYS

# Columns each export must carry, by exact, case-sensitive name (after trimming the header).
REQUIRED_COLUMNS = {
    "sales_report": ("product_id", "units"),
    "product_master": ("fns", "brand", "brand_manager", "vendor_sku", "product_name", "cp"),
    "inventory_export": ("product_id", "stock"),
}


class MissingColumnsError(ValueError):
    """An input lacks columns a report needs."""

    def __init__(self, missing: dict[str, list[str]]):
        self.missing = missing
        parts = [f"{table}: {', '.join(cols)}" for table, cols in missing.items() if cols]
        super().__init__("missing required columns - " + "; ".join(parts))


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Required names absent from ``df``; names are compared exactly after trimming spaces."""
    present = {c.strip() for c in df.columns}
    return [name for name in required if name not in present]


def require_columns(tables: dict[str, DataFrame], required: dict[str, Iterable[str]] | None = None) -> None:
    """Raises ``MissingColumnsError`` naming every absent required column of every input."""
    required = REQUIRED_COLUMNS if required is None else required
    missing = {name: missing_columns(df, required[name]) for name, df in tables.items() if name in required}
    if any(missing.values()):
        raise MissingColumnsError({k: v for k, v in missing.items() if v})


def validate_days(days: int) -> int:
    """The sales period length as an int, or ``ValueError`` when it is not 1 to 365."""
    if isinstance(days, bool) or not isinstance(days, int):
        raise ValueError(f"days must be an integer, got {days!r}")
    if not MIN_DAYS <= days <= MAX_DAYS:
        raise ValueError(f"days must be between {MIN_DAYS} and {MAX_DAYS}, got {days}")
    return days


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strips spaces around each header; rejects headers that become equal, ignoring case."""
    names = [c.strip() for c in df.columns]
    folded = [n.lower() for n in names]
    clashes = sorted({n for n in folded if folded.count(n) > 1})
    if clashes:
        raise ValueError(f"ambiguous column names after trimming: {clashes}")
    if names == df.columns:
        return df
    return df.toDF(*names)
