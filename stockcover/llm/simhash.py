"""Near-duplicate groups from SimHash fingerprints.

A fingerprint has 64 bits. It is cut into ``max_bits + 4`` blocks: two fingerprints that differ in
at most ``max_bits`` bits agree on all but ``max_bits`` of the blocks (pigeonhole), so joining on
every choice of four blocks finds every such pair, and comparing the remaining bits decides.
Equal fingerprints are one node from the start. With two bits allowed, members of one joined group
can differ in 22 bits only, so no group holds more than 2**22 fingerprints (32 MB), whatever the
data, and a group gives at most one link per member.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcover.llm.texts import map_texts, table, utf8
from stockcover.operators.graph import connected_components
from stockcover.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
EQUAL_BLOCKS = 4
PAIRWISE = 512  # up to so many members, compare all; beyond, look up every allowed change
SEED = 42


def fingerprint(text: bytes, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """64 bits, each 1 if set in over half of the shingles' hashes; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    ones = np.zeros(64, np.int64)
    while part := [xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, 1 << 16)]:
        ones += np.unpackbits(np.array(part, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(words) - size + 1).view(">i8")[0])


def _block_masks(max_bits: int) -> list[int]:
    """For each choice of blocks that must agree, the mask of their bits, as signed integers."""
    bounds = np.linspace(0, 64, max_bits + EQUAL_BLOCKS + 1).round().astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(bounds, bounds[1:])]
    masks = [sum(choice) for choice in combinations(blocks, EQUAL_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _pairs(prints: np.ndarray, free: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of the sorted distinct ``prints`` that differ in at most ``max_bits`` bits."""
    if len(prints) <= PAIRWISE:
        near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= max_bits
        left, right = np.nonzero(np.triu(near, 1))
        return left, right
    bits = [1 << b for b in range(64) if free >> b & 1]
    lefts, rights = [], []
    for change in (sum(c) for n in range(1, max_bits + 1) for c in combinations(bits, n)):
        other = prints ^ np.uint64(change)
        at = np.minimum(np.searchsorted(prints, other), len(prints) - 1)
        left = np.nonzero((prints[at] == other) & (prints < other))[0]
        lefts.append(left)
        rights.append(at[left])
    return np.concatenate(lefts), np.concatenate(rights)


def _spanning(prints: np.ndarray, free: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the pairs connect: each member with the first of its component."""
    left, right = _pairs(prints, free, max_bits)
    root = np.arange(len(prints))
    while (root[left] != root[right]).any():
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        root = root[root]
    moved = np.nonzero(root != np.arange(len(prints)))[0]
    return prints[moved], prints[root[moved]]


def _linker(masks: list[int], max_bits: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group; a group may go over several batches."""
        held = [np.empty(0, np.int32), np.empty(0, np.uint64), np.empty(0, np.uint64)]

        def groups(choice, value, prints):
            edges = np.nonzero(np.r_[True, (choice[1:] != choice[:-1]) | (value[1:] != value[:-1]), True])[0]
            wide = np.nonzero(np.diff(edges) > 1)[0]
            found = [_spanning(np.sort(prints[edges[g]:edges[g + 1]]), ~masks[choice[edges[g]]] & (2**64 - 1), max_bits)
                     for g in wide]
            ends = [np.concatenate(side).view(np.int64) for side in zip(*found)] if found else [np.empty(0, np.int64)] * 2
            return pa.RecordBatch.from_arrays([pa.array(e) for e in ends], names=["u", "v"])

        for batch in batches:
            new = [batch.column(0).to_numpy(), *(batch.column(i).to_numpy().view(np.uint64) for i in (1, 2))]
            held = [np.concatenate(pair) for pair in zip(held, new)]
            if not len(held[0]):
                continue
            last = np.nonzero((held[0] != held[0][-1]) | (held[1] != held[1][-1]))[0]
            done = last[-1] + 1 if len(last) else 0
            if done:
                yield groups(*(x[:done] for x in held))
                held = [x[done:] for x in held]
        if len(held[0]):
            yield groups(*held)
    return link


def near_fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(u, v)`` between distinct values of ``fingerprint`` that connect exactly the
    fingerprints reachable by steps of at most ``max_bits`` differing bits."""
    masks = _block_masks(max_bits)
    blocks = prints.select("fingerprint", F.posexplode(F.array(*(
        F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in masks))).alias("choice", "value"))
    sorted_blocks = (blocks.select("choice", "value", "fingerprint").repartition("choice", "value")
                     .sortWithinPartitions("choice", "value"))
    return sorted_blocks.mapInArrow(_linker(masks, max_bits), "u long, v long").distinct()


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """Per document row: ``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest doc_id that can be reached by steps of at most ``max_bits`` differing bits.

    Texts without words, null ones included, have fingerprint 0 and are linked like any other. A
    group in which every doc_id is null has a null component. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = map_texts(docs.select("doc_id", utf8().alias("text")),
                       lambda text: (fingerprint(text, words_per_shingle),), "fingerprint long").checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    component = connected_components(prints.select(F.col("fingerprint").alias("node")),
                                     near_fingerprint_links(prints, max_bits))
    named = component.join(prints, component.node == prints.fingerprint).select("node", "component", "first")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    of_print = named.join(smallest, "component").select(F.col("node").alias("fingerprint"), "component_id")
    return marked.join(of_print, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))
