"""Comparison of a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("sales_report", "product_master", "inventory_export", "export_files", "sales_archive", "archive_files")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        v = datetime.datetime(v.year, v.month, v.day)
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple, str)) and pd.isna(v)) else v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0) for v in row)


def diff(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, columns: list[str] | None = None) -> str | None:
    """None when both hold the same rows (order ignored, floats to 6 places), else a message."""
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        return f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}"
    a = sorted(rows_of(spark_pdf), key=_key)
    b = sorted(rows_of(duck_pdf), key=_key)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            close = len(x) == len(y) and all(
                (u == v) or (isinstance(u, float) and isinstance(v, float) and math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-6))
                or (isinstance(u, (int, float)) and isinstance(v, (int, float)) and not isinstance(u, bool) and math.isclose(float(u), float(v), abs_tol=1e-6))
                for u, v in zip(x, y))
            if not close:
                return f"first differing row: spark {x} vs duckdb {y}"
    return None
