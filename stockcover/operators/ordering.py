"""Row-order aware operators: "first" always means the lowest ``row_no`` (file order).

A DataFrame has no order of its own, so the exports carry their line position as ``row_no``
and every "first" below is an aggregate over it. Aggregates run a partial step before the
shuffle, so a key holding a large share of the rows reaches the exchange as one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_ORDER = "row_no"


def first_row_per_key(df: DataFrame, key: str, order: str = ROW_ORDER) -> DataFrame:
    """The whole row with the lowest ``order`` for each value of ``key``, null being one key.

    Values of that row are kept as they are, nulls included (not filled from later rows).
    """
    others = [c for c in df.columns if c != key]
    first = F.min_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_first")
    return df.groupBy(key).agg(first).select(key, *[F.col(f"_first.{c}").alias(c) for c in others])


def first_non_null(c: Column | str, order: str = ROW_ORDER) -> Column:
    """Aggregate: the first non-null value of ``c`` by ``order``, null when there is none."""
    c = F.col(c) if isinstance(c, str) else c
    return F.min_by(c, F.when(c.isNotNull(), F.col(order)))


def first_value(c: Column | str, order: str = ROW_ORDER) -> Column:
    """Aggregate: the value of ``c`` on the row with the lowest ``order``, null kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.min_by(c, F.col(order))


def last_value(c: Column | str, order: str = ROW_ORDER) -> Column:
    """Aggregate: the value of ``c`` on the row with the highest ``order``, null kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.max_by(c, F.col(order))


def arrange(df: DataFrame, leading: Sequence[str], drop: Sequence[str] = ()) -> DataFrame:
    """Puts the present ``leading`` columns first, in that order, and keeps the rest after them."""
    present = [c for c in leading if c in df.columns]
    rest = [c for c in df.columns if c not in present and c not in drop]
    return df.select(*present, *rest)


move_to_front = arrange


def select_existing(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Projects the listed columns that ``df`` has, in the listed order."""
    return df.select(*[c for c in names if c in df.columns])


def move_before(df: DataFrame, names: Sequence[str], anchor: str) -> DataFrame:
    """Moves ``names`` just before ``anchor``; leaves ``df`` as it is unless all of them exist."""
    if anchor not in df.columns or any(n not in df.columns for n in names):
        return df
    rest = [c for c in df.columns if c not in names]
    i = rest.index(anchor)
    return df.select(*rest[:i], *names, *rest[i:])


def move_after(df: DataFrame, names: Sequence[str], anchor: str) -> DataFrame:
    """Moves the present ``names`` just after ``anchor``."""
    present = [n for n in names if n in df.columns and n != anchor]
    if anchor not in df.columns or not present:
        return df
    rest = [c for c in df.columns if c not in present]
    i = rest.index(anchor) + 1
    return df.select(*rest[:i], *present, *rest[i:])


def distinct_lines(df: DataFrame, tasks: int | None = None) -> DataFrame:
    """Feed lines with redelivered copies once.

    Copies of a line share its ``row_no`` and are equal in every column, so a distinct over the
    projected columns keeps exactly one row per ``row_no``. The lines are hash-partitioned by
    ``row_no`` first: copies meet in one task, the exchange is even however skewed the products
    are (every line has its own ``row_no``), and the distinct then runs without a map-side
    partial aggregate, which would remove almost nothing since copies are rare. Filters on the
    line's own columns are still pushed below the exchange.

    Each task keeps its lines in memory. Without ``tasks``, Spark chooses how many share them.
    """
    return (df.repartition(tasks, ROW_ORDER) if tasks else df.repartition(ROW_ORDER)).distinct()
