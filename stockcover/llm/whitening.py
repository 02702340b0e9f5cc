"""Whitening of embeddings: uncorrelated components of equal variance, exact to double precision.

The entries are counted in steps of 1/64, so sums and products over the whole corpus are whole
numbers and exact, however Spark groups them. Only their totals, one matrix of the vectors' size,
reach the driver. There the eigenvectors are found in single precision and corrected by the
iteration of Ogita and Aishima, "Iterative refinement for symmetric eigenvalue decomposition" (2018),
which needs only matrix products, in extended precision. Where eigenvalues lie so close together that
their vectors can't be corrected one by one, the small problem within their common space is solved
anew (part II, 2019).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcover.llm.texts import table

STEPS = 64  # an entry is counted in so many parts of one
OFFSET = 1_000_000
COMPONENTS = 32
_LIMIT = 1 << 31  # counts beyond are set to it
_HALF = 1 << 16


def _counted(lists: pa.ListArray, size: int) -> np.ndarray:
    """Entries as whole numbers of steps above the offset; missing places of shorter vectors count as zero."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), size))
    out[np.arange(size) < sizes[:, None]] = lists.flatten().to_numpy()
    return np.clip(np.floor(STEPS * out), -_LIMIT, _LIMIT).astype(np.int64) + OFFSET


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact sums of products over the rows: of whole numbers up to 2**16 doubles lose nothing."""
    return sum((left[i:i + (1 << 20)].T.astype(np.float64) @ right[i:i + (1 << 20)]).astype(np.int64)
               for i in range(0, len(left), 1 << 20))


def _sum_products(size: int, centre: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per task the sums of products of entries less ``centre``, in three parts: ``2**32, 2**16, 1`` times."""
        parts = np.zeros((3, size, size), np.int64)
        for batch in batches:
            high, low = np.divmod(_counted(batch.column(0), size) - centre, _HALF)
            parts[2] += _products(low, low)
            if high.any():
                mixed = _products(high, low)
                parts[1] += mixed + mixed.T
                parts[0] += _products(high, high)
        place = np.arange(size * size)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (place, *parts.reshape(3, -1))], names=["place", "a", "b", "c"])
    return run


def exact_moments(vectors: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """The number of ``vectors`` (one column ``embedding``), the whole part of their mean, what the sum has
    beyond it, and the covariance in extended precision, all of whole numbers until the last division."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total = 0, np.zeros(size, np.int64)
        for batch in batches:
            rows, total = rows + batch.num_rows, total + _counted(batch.column(0), size).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(np.r_[total, rows])], names=["place", "total"])

    exact = lambda name: F.sum(F.col(name).cast("decimal(38,0)")).alias(name)
    totals = {row.place: int(row.total) for row in vectors.mapInArrow(sums, "place long, total long").groupBy("place").agg(exact("total")).collect()}
    rows = totals.pop(size)
    centre, rest = np.array([divmod(totals[i], rows) for i in range(size)]).T
    found = vectors.mapInArrow(_sum_products(size, centre), "place long, a long, b long, c long").groupBy("place").agg(*map(exact, "abc"))
    products = np.zeros(size * size, object)
    for row in found.collect():
        products[row.place] = int(row.a) * _HALF * _HALF + int(row.b) * _HALF + int(row.c)
    whole = products.reshape(size, size) * rows - np.outer(rest.astype(object), rest.astype(object))
    return rows, centre, rest, whole.astype(np.longdouble) / np.longdouble(rows) ** 2


def _clusters(values: np.ndarray, gap: float) -> list[slice]:
    """Runs of two or more sorted values that differ by less than ``gap`` from the next."""
    edges = np.nonzero(np.r_[True, np.abs(np.diff(values)) >= gap, True])[0]
    return [slice(a, b) for a, b in zip(edges, edges[1:]) if b - a > 1]


def _slices(matrix: np.ndarray, axis: int, bits: int) -> list[np.ndarray]:
    """Doubles of few bits each that add up to the matrix."""
    out = []
    while len(out) < 4 and matrix.any():
        unit = np.ldexp(np.longdouble(1), np.frexp(np.abs(matrix).max(axis=axis, keepdims=True))[1] - bits)
        part = np.rint(matrix / unit) * unit
        out.append(part.astype(np.float64))
        matrix = matrix - part
    return out


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The matrix product in extended precision, from exact products of slices in double precision."""
    bits = (53 - int(np.ceil(np.log2(left.shape[1] + 1)))) // 2
    out = np.zeros((left.shape[0], right.shape[1]), np.longdouble)
    for i, a in enumerate(_slices(left, 1, bits)):
        for j, b in enumerate(_slices(right, 0, bits)):
            if i + j < 4:
                out += a @ b
    return out


def _orthonormal(vectors: np.ndarray) -> np.ndarray:
    """Nearly orthonormal vectors made so to twice as many digits."""
    return vectors + product(vectors, np.eye(vectors.shape[1], dtype=np.longdouble) - product(vectors.T, vectors)) / 2


def refine(matrix: np.ndarray, vectors: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors of a symmetric matrix, from approximate ``vectors``."""
    one = np.eye(len(matrix), dtype=np.longdouble)
    x = vectors.astype(np.longdouble)
    for _ in range(rounds):
        off, image = one - product(x.T, x), product(x.T, product(matrix, x))
        values = np.diag(image) / (1 - np.diag(off))
        largest = np.abs(values).max()
        wrong = np.linalg.norm((image - np.diag(values) + values * off).astype(np.float64)) + float(largest) * np.linalg.norm(off.astype(np.float64))
        least = float(16 * len(x) * np.finfo(np.longdouble).eps * largest)  # closer eigenvalues are one
        gap = max(2 * wrong, least)
        apart = np.abs(values[:, None] - values) > gap
        change = np.where(apart, (image + values * off) / np.where(apart, values - values[:, None], 1), off / 2)
        order = np.argsort(-values, kind="stable")
        x = (x + product(x, change))[:, order]
        if gap == least:
            break
        for group in _clusters(values[order], gap):
            # Within their common space these vectors are arbitrary as yet: solve the small problem there.
            inner = _orthonormal(x[:, group])
            small = product(inner.T, product(matrix, inner))
            small = small - np.diag(small).mean() * np.eye(len(small))
            turn = np.linalg.eigh((small / (np.abs(small).max() or 1)).astype(np.float64))[1][:, ::-1]
            x[:, group] = product(inner, _orthonormal(turn.astype(np.longdouble)))
    for _ in range(3):  # vectors of equal eigenvalues may have moved towards each other
        x = _orthonormal(x)
    values = np.einsum("ij,ij->j", x, product(matrix, x))
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


def principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a covariance, falling, and unit eigenvectors, to double precision."""
    scale = np.abs(covariance).max(initial=0)
    if scale == 0:
        return np.zeros(len(covariance)), np.eye(len(covariance))
    start = np.linalg.eigh((covariance / scale).astype(np.float32))[1]
    values, vectors = refine(covariance / scale, start)
    return (values * scale).astype(np.float64), vectors.astype(np.float64)


def _exact_deviation(entries: np.ndarray, rows: int) -> list[int]:
    """Sums of squares of whole numbers, beyond 64 bits where they must be."""
    if float(np.abs(entries).max(initial=0)) ** 2 * entries.shape[1] < 2 ** 62:
        return (entries * entries).sum(axis=1).tolist()
    return [sum(value * value for value in row) for row in entries.tolist()]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Per row with a usable vector and component: ``vec_id, component`` (from 1), ``n`` (usable vectors),
    ``deviation`` (exact sum of squares of n times the entries less their sums), ``whitened`` (the
    projection, scaled to variance 1), ``explained`` (the component's share of all variance) and
    ``identity_error`` (largest difference between the covariance of ``whitened`` and the identity).

    Vectors that are null or hold null or non-finite entries are dropped; shorter vectors count as padded with
    zeros, and entries beyond 2**31 steps as that many. A component without variance has a null ``whitened`` and takes no
    part in ``identity_error``. Rows are kept as they are: repeated, or with a null id. Other columns are ignored.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.select("vec_id", "embedding").where(finite)
    only = usable.select("embedding")
    size = only.agg(F.max(F.size("embedding"))).first()[0] or 0
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double"
    if not size:
        return spark.createDataFrame([], f"{schema}, identity_error double")
    rows, centre, rest, covariance = exact_moments(only, size)
    values, axes = principal_axes(covariance)
    found = min(components, size)
    varied = values[:found] > size * np.finfo(np.float64).eps * values.max(initial=0)
    scaled = axes[:, :found] / np.sqrt(np.where(varied, values[:found], 1))
    share = values[:found] / (values.sum() or 1)

    def white(entries: np.ndarray) -> np.ndarray:
        return ((entries - centre) - rest / rows) @ scaled

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, products = np.zeros(found), np.zeros((found, found))
        for batch in batches:
            part = white(_counted(batch.column(0), size))
            total, products = total + part.sum(axis=0), products + part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(found * (found + 1))), pa.array(np.r_[products.ravel(), total])], names=["place", "total"])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                entries = _counted(part.column(1), size)
                deviation = _exact_deviation((entries - centre) * rows - rest, rows)
                ids = part.column(0).take(pa.array(np.repeat(np.arange(len(entries)), found)))
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(entries))), pa.array(np.full(len(ids), rows)),
                    pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(np.repeat(np.arange(len(entries)), found))),
                    pa.array(white(entries).ravel(), mask=~np.tile(varied, len(entries))), pa.array(np.tile(share, len(entries))),
                ], names=["vec_id", "component", "n", "deviation", "whitened", "explained"])

    sums = np.zeros(found * (found + 1))
    for row in only.mapInArrow(spread, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).collect():
        sums[row.place] = row.total
    mean = sums[found * found:] / rows
    error = np.abs(sums[:found * found].reshape(found, found) / rows - np.outer(mean, mean) - np.eye(found))[np.ix_(varied, varied)]
    return usable.mapInArrow(project, schema).withColumn("identity_error", F.lit(float(error.max(initial=0))))


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first components of all embeddings; deviations beyond 64 bits are null."""
    found = whiten(table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
