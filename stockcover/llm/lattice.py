"""Near-duplicate embeddings of one label, found by lattice hashing and verified by cosine.

Each table projects the unit vector at random to ``BLOCKS`` times 8 dimensions and rounds each block
to the nearest point of the E8 lattice, the densest packing in 8 dimensions; the points together
name the vector's cell. A vector also visits the cells next to its own that are nearest to it. Close
vectors share a cell in some table, and their exact cosine decides.

Equal vectors are one node from the start. Vectors are sent out only for cells that several of them
visit. A cell with many visitors is cut into parts, and each pair of parts is compared by a task of
its own, so no task holds more than two parts, and a comparison gives at most a count and a link per
member, never its pairs. Two vectors that meet in several cells are counted in the first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from stockcover.llm.texts import table
from stockcover.operators.graph import connected_components
from stockcover.session import ensure_checkpoint_dir

MIN_COSINE = 0.93
TABLES = 7
BLOCKS = 2  # lattice points that name a cell; more of them keep cells small in a larger corpus
SCALE = 0.6  # of the projections; a larger one makes finer cells, which need more tables
NEIGHBOURS = 2  # cells visited beside the own one, for each block
PART = 1024  # vectors of a cell that are compared at once with as many others


@lru_cache(maxsize=1)
def shortest_vectors() -> np.ndarray:
    """The 240 lattice points next to the origin, one per column."""
    pairs = [np.bincount(places, signs, 8) for places in combinations(range(8), 2) for signs in product((1, -1), repeat=2)]
    halves = [signs for signs in product((0.5, -0.5), repeat=8) if np.prod(signs) > 0]
    return np.array([*pairs, *halves]).T


def _even_point(values: np.ndarray) -> np.ndarray:
    """The nearest whole numbers with an even sum, row by row."""
    point = np.rint(values)
    odd = np.nonzero(point.sum(axis=1) % 2)[0]
    rest = values[odd] - point[odd]
    worst = np.abs(rest).argmax(axis=1)
    point[odd, worst] += np.where(rest[np.arange(len(odd)), worst] < 0, -1, 1)
    return point


def lattice_point(values: np.ndarray) -> np.ndarray:
    """The nearest point of the E8 lattice: whole numbers with an even sum, or those shifted by a half."""
    whole, shifted = _even_point(values), _even_point(values - 0.5) + 0.5
    nearer = ((values - whole) ** 2).sum(axis=1) <= ((values - shifted) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, shifted)


@lru_cache(maxsize=4)
def _projections(size: int, tables: int, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Random directions, and odd factors that turn the points of a table into one number."""
    rng = np.random.default_rng(size)
    return rng.normal(size=(tables, blocks, size, 8)), rng.integers(1, 1 << 62, (tables, blocks, 8)) * 2 + 1


def visited_cells(units: np.ndarray, tables: int = TABLES, blocks: int = BLOCKS, scale: float = SCALE,
                  neighbours: int = NEIGHBOURS) -> np.ndarray:
    """For each unit vector the numbers of the cells it visits, its own of each table among them."""
    directions, factors = _projections(units.shape[1], tables, blocks)
    out = []
    for of_table, odd in zip(directions, factors):
        own, moves = np.zeros(len(units), np.int64), []
        for direction, factor in zip(of_table, odd):
            values = units @ direction * scale
            point = lattice_point(values)
            own += (2 * point).astype(np.int64) @ factor
            near = np.argpartition((point - values) @ shortest_vectors(), neighbours, axis=1)[:, :neighbours]
            moves.append(((2 * shortest_vectors().T).astype(np.int64) @ factor)[near])
        out += [own[:, None], own[:, None] + np.concatenate(moves, axis=1)]
    return np.concatenate(out, axis=1)


def _padded(lists: pa.ListArray, fill: float) -> tuple[np.ndarray, np.ndarray]:
    """Lists as rows of a matrix, and their lengths."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.full((len(lists), sizes.max(initial=0)), fill, lists.type.value_type.to_pandas_dtype())
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out, sizes


def unit_vectors(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length 1 in double precision, shorter ones padded with zeros, and their sizes."""
    values, sizes = _padded(lists, 0)
    values = values.astype(np.float64)
    values /= np.abs(values).max(axis=1, initial=0)[:, None]
    return values / np.sqrt((values ** 2).sum(axis=1))[:, None], sizes


def _add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with ``cells``; vectors of different size or label share none but by chance."""
    for batch in batches:
        units, sizes = unit_vectors(batch.column("embedding"))
        kind = batch.column("kind").to_numpy()
        cells = np.empty((len(units), TABLES * (1 + BLOCKS * NEIGHBOURS)), np.int64)
        for size in np.unique(sizes):
            rows = np.nonzero(sizes == size)[0]
            cells[rows] = visited_cells(units[rows, :size])
        cells ^= kind[:, None]
        flat = pa.ListArray.from_arrays(np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1], cells.ravel())
        yield pa.RecordBatch.from_arrays([*batch.columns, flat], names=[*batch.schema.names, "cells"])


def _met_before(cells: np.ndarray, here: int) -> np.ndarray:
    """Whether two rows share a cell with a smaller number than ``here``."""
    met = np.zeros((len(cells), len(cells)), bool)
    row, column = np.nonzero(cells < here)
    numbers, of_cell, times = np.unique(cells[row, column], return_inverse=True, return_counts=True)
    shared = times[of_cell] > 1
    row, of_cell = row[shared], np.unique(of_cell[shared], return_inverse=True)[1]
    for start in range(0, int(of_cell.max(initial=-1)) + 1, 4096):
        some = (of_cell >= start) & (of_cell < start + 4096)
        visits = np.zeros((len(cells), 4096), np.float32)
        visits[row[some], of_cell[some] - start] = 1
        met |= visits @ visits.T > 0
    return met


def _smallest_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the smallest row in its component."""
    left, right = np.nonzero(linked)
    root = np.arange(len(linked))
    while (root[left] != root[right]).any():
        np.minimum.at(root, root[left], root[right])
        root = root[root]
    return root


def _compare(min_cosine: float):
    def found_in(rows: pa.Table) -> pa.RecordBatch:
        """Links between the rows of each group; groups lie together."""
        column = {name: rows.column(name).combine_chunks() for name in rows.column_names}
        units, sizes = unit_vectors(column["embedding"])
        cells, _ = _padded(column["cells"], np.iinfo(np.int64).max)
        node, kind, copies, cell, low, high, part = (column[name].to_numpy() for name in
                                                     ("node", "kind", "copies", "cell", "low", "high", "part"))
        edges = np.nonzero(np.r_[True, (cell[1:] != cell[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1]), True])[0]
        out = [np.empty((3, 0), np.int64)]
        for start, end in zip(edges, edges[1:]):
            at = slice(start, end)
            linked = units[at] @ units[at].T >= min_cosine
            np.fill_diagonal(linked, False)
            if not linked.any():
                continue
            for same in (sizes[at], kind[at]):
                linked &= same[:, None] == same
            if low[start] != high[start]:
                linked &= part[at][:, None] != part[at]
            linked &= ~_met_before(cells[at], cell[start])
            some = np.nonzero(linked.any(axis=1))[0]
            out.append(np.stack([node[at], linked @ copies[at], node[at][_smallest_reached(linked)]])[:, some])
        return pa.RecordBatch.from_arrays([pa.array(values) for values in np.concatenate(out, axis=1)], names=["node", "links", "other"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group; a group may go over several batches."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = [batch.column(name).to_numpy() for name in ("cell", "low", "high")]
            changes = np.nonzero(np.logical_or.reduce([key != key[-1] for key in keys]))[0]
            last = changes[-1] + 1 if len(changes) else 0
            if held and any(held[0].column(name)[0].as_py() != key[0] for name, key in zip(("cell", "low", "high"), keys)):
                yield found_in(pa.Table.from_batches(held))
                held = []
            if last:
                yield found_in(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield found_in(pa.Table.from_batches(held))
    return run


def _usable() -> F.Column:
    """Whether a row can have links: a label and a vector of finite numbers that aren't all zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))


def near_vector_groups(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Per row of ``vectors`` (``vec_id, embedding, label``): ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other rows of the same label and size that were found with a cosine of at
    least ``min_cosine``, ``component_id`` is the smallest vec_id that links lead to, and ``kept``
    marks the row to keep of each component. Rows whose label or vector is null, or whose vector is
    empty, zero or not finite throughout, link with nothing. Rows with equal vectors always link, also
    where they repeat a vec_id. Null ids count as largest. Other columns are ignored.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    key = [F.xxhash64("label", "embedding").alias("key"), F.xxhash64(F.lit(1), "label", "embedding").alias("key2")]
    usable = vectors.select("vec_id", "label", "embedding").where(_usable())
    distinct = (usable.groupBy("label", "embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
                .select("copies", "first", *key, F.xxhash64("label").alias("kind"), "embedding",
                        F.monotonically_increasing_id().alias("node")))
    with_cells = StructType([*distinct.schema.fields, StructField("cells", ArrayType(LongType()))])
    nodes = distinct.mapInArrow(_add_cells, with_cells).checkpoint()

    visits = nodes.select("node", F.explode(F.array_distinct("cells")).alias("cell"))
    shared = visits.groupBy("cell").agg(F.count("*").alias("visitors")).where("visitors > 1")
    of_node = visits.join(shared, "cell").groupBy("node").agg(F.collect_list(F.struct("cell", "visitors")).alias("shared"))
    parts = F.ceil(F.col("visit.visitors") / PART)
    sent = (nodes.join(of_node, "node")
            .select("node", "kind", "copies", "embedding", F.col("shared.cell").alias("cells"), F.explode("shared").alias("visit"))
            .select("*", F.col("visit.cell").alias("cell"), F.pmod(F.xxhash64("node", "visit.cell"), parts).alias("part"),
                    F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"))
            .select("node", "kind", "copies", "embedding", "cells", "cell", "part",
                    F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))
    compared = (sent.repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high")
                .mapInArrow(_compare(min_cosine), "node long, links long, other long").checkpoint())

    component = connected_components(nodes, compared.select(F.col("node").alias("u"), F.col("other").alias("v")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.select("node", "key", "key2", "copies", "first").join(component, "node").join(links, "node", "left")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    result = named.join(smallest, "component").select(
        "key", "key2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    ids = vectors.select("vec_id", *(F.when(_usable(), column).alias(name) for column, name in zip(key, ("key", "key2"))))
    of_row = ids.join(result.withColumn("found", F.lit(True)), ["key", "key2"], "left")
    component_id = F.when(F.col("found"), F.col("component_id")).otherwise(F.col("vec_id"))
    return of_row.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component_id.alias("component_id"),
                         F.col("vec_id").eqNullSafe(component_id).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vector_groups(table(spark, data_dir, "embeddings"))
