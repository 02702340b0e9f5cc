"""Approximate summaries with bounded memory: heavy hitters, distinct counts and quantiles.

Distinct counts and quantiles use Spark's own HyperLogLog++ and Greenwald-Khanna style
aggregates. Heavy hitters use weighted Misra-Gries summaries, which are mergeable: each task
keeps at most ``k`` counters over its partition, and adding the summaries of all tasks gives
estimates that undercount a key's weight by at most ``W / (k + 1)`` of the total weight ``W``
(Agarwal et al., "Mergeable Summaries", PODS 2012).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The per-task functions below are shipped to the Python workers by value, so executors need
# not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SKETCH_SCHEMA = "key string, weight double, is_total boolean"


def _prune(counters: pd.Series, k: int) -> pd.Series:
    """Keeps at most ``k`` counters: subtracts the (k+1)-th largest weight from all of them."""
    if len(counters) <= k:
        return counters
    cut = counters.nlargest(k + 1).iloc[-1]
    counters = counters - cut
    return counters[counters > 0]


def misra_gries(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Weighted Misra-Gries summary of one partition: at most ``k`` (key, weight) rows, plus one
    row with the partition's total weight. Null keys add to the total only."""
    counters = pd.Series(dtype="float64")
    total = 0.0
    for pdf in batches:
        weights = pdf["weight"].fillna(0.0)
        total += float(weights.sum())
        keyed = pdf.assign(weight=weights).dropna(subset=["key"])
        if keyed.empty:
            continue
        counters = _prune(counters.add(keyed.groupby("key")["weight"].sum(), fill_value=0.0), k)
    rows = pd.DataFrame({"key": counters.index.astype(object), "weight": counters.values, "is_total": False})
    yield pd.concat([rows, pd.DataFrame({"key": [None], "weight": [total], "is_total": [True]})], ignore_index=True)


def _merge(batches: Iterator[pd.DataFrame], k: int) -> tuple[pd.Series, float]:
    """Merges summaries (and their totals) into one summary of at most ``k`` counters."""
    counters = pd.Series(dtype="float64")
    total = 0.0
    for pdf in batches:
        total += float(pdf.loc[pdf["is_total"], "weight"].sum())
        part = pdf.loc[~pdf["is_total"]]
        if not part.empty:
            counters = _prune(counters.add(part.groupby("key")["weight"].sum(), fill_value=0.0), k)
    return counters, total


def _merge_summaries(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters, total = _merge(batches, k)
        rows = pd.DataFrame({"key": counters.index.astype(object), "weight": counters.values, "is_total": False})
        yield pd.concat([rows, pd.DataFrame({"key": [None], "weight": [total], "is_total": [True]})],
                        ignore_index=True)
    return run


def _merge_and_select(k: int, support: float, slack: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters, total = _merge(batches, k)
        keep = counters[counters >= (support - slack) * total]
        yield pd.DataFrame({"key": keep.index.astype(object), "weight": keep.values + slack * total / 2})
    return run


def heavy_hitters(df: DataFrame, key: str, weight: str, support: float = 0.01,
                  error: float = 0.001, fan_in: int = 1000) -> DataFrame:
    """Keys holding at least ``support`` of the total weight, with estimated weights.

    Every key at or above ``support`` is reported, no key below ``support - error`` is, and each
    estimate is within ``error`` of the total weight of the key's true weight. Each task
    summarises its partition in one pass with ``k`` counters. Summaries are merged in a tree:
    groups of up to ``fan_in`` task summaries first, then the group summaries in one task, so
    no task holds more than ``k`` counters or reads more than ``fan_in`` summaries per level.
    """
    k = math.ceil(2.0 / error)
    slack = 1.0 / (k + 1)
    source = df.select(F.col(key).cast("string").alias("key"), F.col(weight).cast("double").alias("weight"))
    sketches = source.mapInPandas(lambda it: misra_gries(it, k), _SKETCH_SCHEMA)
    group = F.floor(F.spark_partition_id() / F.lit(fan_in))
    grouped = (sketches.withColumn("_group", group).repartition("_group").drop("_group")
               .mapInPandas(_merge_summaries(k), _SKETCH_SCHEMA))
    merged = grouped.repartition(1).mapInPandas(_merge_and_select(k, support, slack), "key string, weight double")
    return merged.select(F.col("key").alias(key), F.col("weight").alias(f"approx_{weight}"))


def approx_distinct(c: Column | str, relative_error: float = 0.01) -> Column:
    """HyperLogLog++ estimate of distinct non-null values (``relative_error`` is the standard
    error of the estimate)."""
    return F.approx_count_distinct(c, rsd=relative_error)


def approx_quantiles(df: DataFrame, c: str, quantiles: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """One row per quantile with a value of ``c`` whose rank is within ``1 / accuracy`` of the
    row count of the exact rank; the value is null when there are no rows."""
    qs = [float(q) for q in quantiles]
    values = F.percentile_approx(F.col(c), qs, accuracy)
    pairs = F.transform(F.array(*[F.lit(q) for q in qs]),
                        lambda q, i: F.struct(q.alias("quantile"), F.element_at(F.col("_v"), i + 1).alias(c)))
    return df.agg(values.alias("_v")).select(F.inline(pairs))
