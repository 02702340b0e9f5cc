"""Shared parts of the two operators that remove repeated passages: row keys, rolling hashes, cuts."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from stockcover.llm.texts import utf8

BROADCAST_BYTES = 128 << 20  # what is measured to be smaller may be sent to every executor
_MULTIPLIER = 0x9E3779B97F4A7C15
_KEPT_POWERS = 1 << 20
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(multiplier: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, kept for the next text unless this one is very long."""
    known = _powers.get(multiplier)
    if known is None or len(known[0]) < size:
        tables = []
        for base in (multiplier, pow(multiplier, -1, 1 << 64)):
            powers = np.full(max(size, 1 << 16), base, np.uint64)
            powers[0] = 1
            tables.append(np.multiply.accumulate(powers))
        known = tuple(tables)
        if size <= _KEPT_POWERS:
            _powers[multiplier] = known
    return known


def window_hashes(values: np.ndarray, window: int, multiplier: int = _MULTIPLIER) -> np.ndarray:
    """A hash of each run of ``window`` values; ``values`` holds at least so many."""
    return span_hashes(values, np.s_[:-window], np.s_[window:], multiplier)


def span_hashes(values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice,
                multiplier: int = _MULTIPLIER) -> np.ndarray:
    """A hash of the values between each start and its end."""
    powers, inverse = _power_tables(multiplier, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    out = (sums[ends] - sums[starts]) * inverse[:len(sums)][starts]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def with_row_key(docs: DataFrame) -> DataFrame:
    """``document`` (all columns), ``row`` (a 64-bit hash of id and text) and ``text`` as bytes.

    Rows equal in both share a key; they get the same result.
    """
    text = utf8()
    return docs.select(F.struct("*").alias("document"), F.xxhash64("doc_id", text).alias("row"), text.alias("text"))


def flat_rows(find: Callable[[bytes], tuple[np.ndarray, ...]], schema: list[str], kinds: list[pa.DataType]):
    """For ``mapInArrow`` over ``(row, text)``: a row for each element of the arrays that ``find`` returns."""
    def run(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            rows = batch.column(0).to_numpy(zero_copy_only=False)
            found = [find(text.as_py()) for text in batch.column(1)]
            if not found:
                continue
            columns = [np.repeat(rows, [len(arrays[0]) for arrays in found]), *map(np.concatenate, zip(*found))]
            yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c, kind)
                                              for c, kind in zip(columns, [pa.int64(), *kinds])], names=["row", *schema])
    return run


def merged(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def join_found(docs: DataFrame, found: DataFrame, lists: str, how: str) -> DataFrame:
    """``docs`` joined with ``found`` (one row per key ``row``, with the array column ``lists``).

    What was found is stored and measured first: while it is small it goes to the documents, so that
    whole texts needn't be exchanged; beyond ``BROADCAST_BYTES`` both sides are.
    """
    found = found.withColumnRenamed("row", "of_row").checkpoint()
    rows, elements = found.agg(F.count("*"), F.coalesce(F.sum(F.size(lists)), F.lit(0))).first()
    kind = found.schema[lists].dataType.elementType
    width = 16 + 8 * len(kind) if isinstance(kind, StructType) else 8
    if 64 * rows + width * elements <= BROADCAST_BYTES:
        found = F.broadcast(found)
    return docs.join(found, F.col("row") == F.col("of_row"), how).drop("of_row")


@F.pandas_udf(ArrayType(LongType()))
def _packed(ranges: pd.Series) -> pd.Series:
    """Ranges packed into ``start << 32 | end``, merged."""
    return ranges.map(lambda packed: [a << 32 | b for a, b in merged(unpacked(packed))])


def unpacked(ranges: Iterable[int]) -> list[tuple[int, int]]:
    return [(int(r) >> 32, int(r) & 0xFFFFFFFF) for r in ranges]


def cut_ranges(docs: DataFrame, ranges: DataFrame, cut: Callable[[bytes, list[tuple[int, int]]], tuple],
               schema: str) -> DataFrame:
    """``document`` and the struct ``result`` that ``cut(text, ranges)`` gives for each row.

    ``docs`` comes from ``with_row_key``; ``ranges`` has ``row, start, end``.
    """
    packed = F.shiftleft(F.col("start").cast("long"), 32).bitwiseOR(F.col("end"))
    by_row = ranges.groupBy("row").agg(F.collect_set(packed).alias("ranges")).select("row", _packed("ranges").alias("ranges"))
    names = [part.split()[0] for part in schema.split(", ")]

    @F.pandas_udf(schema)
    def apply(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = [cut(text, unpacked(spans) if spans is not None else [])
                for text, spans in zip(texts, found)]
        return pd.DataFrame(rows, columns=names)

    joined = join_found(docs.select("document", "row"), by_row, "ranges", "left")
    return joined.select("document", apply(utf8("document.text"), "ranges").alias("result"))
