"""Cleaning of raw listing (inventory) exports.

Each export file starts with a description row (plain-language column descriptions) below its
header, and may hold all-empty rows. Cleaning drops empty rows and then, per file, the first
remaining row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcover.operators.ordering import ROW_ORDER

# Data columns of a listing export; a row with all of them null is empty.
LISTING_DATA_COLUMNS = ("product_id", "stock", "sku_id", "title", "listing_status")


def data_columns(df: DataFrame, exclude: Sequence[str] = (ROW_ORDER, "file_id")) -> list[str]:
    return [c for c in df.columns if c not in exclude]


def drop_empty_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drops rows whose data columns are all null; the position columns do not count."""
    columns = list(columns) if columns is not None else data_columns(df)
    return df.na.drop(how="all", subset=columns)


def drop_description_rows(df: DataFrame, file_col: str = "file_id", order: str = ROW_ORDER,
                          among: DataFrame | None = None) -> DataFrame:
    """Drops the lowest-``order`` row of each file (of ``among``, default ``df``), whatever
    it holds.

    The first row per file is found with a partial aggregate (one row per file leaves each
    task), and removed with an anti join against that small table; no window is partitioned
    by file, so one very large file does not become one task.
    """
    firsts = (df if among is None else among).groupBy(file_col).agg(F.min(order).alias(order))
    return df.join(firsts, [file_col, order], "left_anti").select(*df.columns)


def promote_header(df: DataFrame, order: str = ROW_ORDER, file_col: str = "file_id") -> DataFrame:
    """Uses the first non-empty row as the column names and drops each file's first non-empty
    row; empty rows stay (``drop_empty_rows`` removes them).

    For exports read with their first header row as names, whose second header row (the
    description row) carries the names to use. Only that one row reaches the driver; the
    position columns keep their names. Names are trimmed, and must not clash.
    """
    from stockcover.operators.validation import trim_column_names

    data = data_columns(df, exclude=(order, file_col))
    header = df.where(F.greatest(*[F.col(c).isNotNull() for c in data])).orderBy(order).select(*data).first()
    if header is None:
        return df
    names = [str(header[c]) if header[c] is not None else c for c in data]
    renamed = df.select(*[F.col(c).alias(n) if c in data else F.col(c)
                          for c, n in zip(df.columns, _names_in_place(df.columns, data, names))])
    non_empty = drop_empty_rows(renamed, names)
    return trim_column_names(drop_description_rows(renamed, file_col, order, among=non_empty))


def _names_in_place(columns: Sequence[str], data: Sequence[str], names: Sequence[str]) -> list[str]:
    mapping = dict(zip(data, names))
    return [mapping.get(c, c) for c in columns]


def clean_listings(raw: DataFrame, columns: Sequence[str] | None = None, file_col: str = "file_id",
                   order: str = ROW_ORDER) -> DataFrame:
    """Listing rows without empty rows and without each file's description row, values as is.

    ``file_col`` names the file of a row and ``order`` its position (for rows read by
    ``sources.delimited.scan_csv``: ``source_file`` and ``file_row``).
    """
    columns = list(columns) if columns is not None else data_columns(raw, exclude=(order, file_col))
    return drop_description_rows(drop_empty_rows(raw, columns), file_col, order)
