"""Removes long strings that occur more than once anywhere in the corpus, by suffix sorting.

Every window of 400 bytes has a key that its content alone decides: the smallest hash among its
32-byte strings. Neighbouring windows mostly share it, so a text falls into segments of a few
hundred bytes, and equal windows always lie in segments with the same key. Equal segments are
counted once, where they lie; where different segments share a key, or one may repeat a window
inside itself, they meet in a shard.
Shards are planned to fit into memory, but all segments of a key stay together.
A shard is sorted by external induced suffix sorting (``suffixes``), which keeps its queues on disk
when a shard outgrows memory. Neighbours in suffix order with a common prefix of 400 bytes mark
both windows as repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcover.llm.repeats import cut_ranges, flat_rows, join_found, window_hashes, with_row_key
from stockcover.llm.suffixes import sorted_suffixes, temporary_file
from stockcover.llm.texts import table
from stockcover.session import ensure_checkpoint_dir

LENGTH = 400
KEY_BYTES = 32
SHARD_BYTES = 3 << 20
BETWEEN = b"\xff"  # never occurs in UTF-8


def _smallest(values: np.ndarray, window: int) -> np.ndarray:
    """The minimum of each run of ``window`` values."""
    size = 1
    while 2 * size <= window:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (window - size)], values[window - size:])


def _segments(length: int):
    def find(text: bytes) -> tuple[np.ndarray, ...]:
        """``start, end`` of the windows' starts in each segment, its key, a hash of its bytes, and
        whether the string behind the key occurs twice, without which no window can."""
        if len(text) < length:
            return tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64, bool))
        size = min(KEY_BYTES, length)
        hashes, reach = window_hashes(np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), size), length - size + 1
        keys = _smallest(hashes, reach)
        around = np.pad(~keys, reach - 1, constant_values=np.uint64(2**64 - 1))
        chosen = hashes[hashes == ~_smallest(around, reach)]  # the smallest of some window
        twice = np.unique(chosen[1:][chosen[1:] == chosen[:-1]])
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        ends = np.r_[starts[1:], len(keys)]
        same = [xxhash.xxh3_64_intdigest(text[a:b + length - 1]) for a, b in zip(starts.tolist(), ends.tolist())]
        return starts, ends, keys[starts], np.array(same, np.uint64), np.isin(keys[starts], twice)
    return find


def _repeated_starts(length: int):
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Segments ``(row, start, times, piece)`` of one shard: ranges ``row, start, end`` repeated in it."""
        file, sizes, rows, starts, times = temporary_file(), [], [], [], []
        for batch in batches:
            for piece in batch.column(3):
                piece = piece.as_py()
                file.write(piece + BETWEEN)
                sizes.append(len(piece) + 1)
            for held, column in zip((rows, starts, times), batch.columns):
                held.append(column.to_numpy())
        if not sizes:
            return
        file.flush()
        text = np.memmap(file, np.uint8, "r")
        rows, starts, times = map(np.concatenate, (rows, starts, times))
        begins = np.r_[0, np.cumsum(sizes)]
        repeated = np.zeros(len(text), bool)
        last = None
        for part in sorted_suffixes(text, length):
            segment = np.searchsorted(begins, part, "right") - 1
            part = part[part + length < begins[segment + 1]]  # starts of whole windows
            if len(part):
                line = part if last is None else np.r_[last, part]
                same = _agree(text, line[:-1], line[1:], length)
                repeated[line[:-1][same]] = repeated[line[1:][same]] = True
                last = part[-1]
        edges = np.flatnonzero(np.diff(np.r_[0, repeated.astype(np.int8), 0]))
        first, end = edges[::2], edges[1::2]
        segment = np.searchsorted(begins, first, "right") - 1
        known = times[segment] == 1  # the others are repeated as a whole
        first, end, segment = first[known], end[known], segment[known]
        shift = starts[segment] - begins[segment]
        yield pa.RecordBatch.from_arrays([pa.array(rows[segment]), pa.array(first + shift), pa.array(end + shift + length - 1)],
                                         names=["row", "start", "end"])
    return sort


def _agree(text: np.ndarray, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    """Which pairs of positions have ``length`` equal bytes, compared eight at a time."""
    size = 8 if length >= 8 else 1
    words = np.ndarray((len(text) - size + 1,), np.uint64 if size == 8 else np.uint8, text, strides=(1,))
    pairs = np.arange(len(left))
    for offset in [*range(0, length - size, size), length - size]:
        pairs = pairs[words[left[pairs] + offset] == words[right[pairs] + offset]]
    out = np.zeros(len(left), bool)
    out[pairs] = True
    return out


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``row, start, end``: byte ranges covered by strings of ``length`` bytes that occur elsewhere too."""
    texts = docs.select("row", "text")
    segments = texts.mapInArrow(flat_rows(_segments(length), ["start", "end", "key", "same", "inner"],
                                          [*[pa.int64()] * 4, pa.bool_()]),
                                "row long, start long, end long, key long, same long, inner boolean").checkpoint()
    kinds = segments.groupBy("key", "same").agg(F.count("*").alias("times"), F.max("inner").alias("inner"),
                                                F.min(F.struct("row", "start", "end")).alias("at")).checkpoint()
    whole = segments.join(kinds.where("times > 1").select("key", "same"), ["key", "same"], "left_semi")
    mixed = kinds.groupBy("key").agg(F.count("*").alias("kinds"), F.max("inner").alias("inner")).where("kinds > 1 or inner").select("key")
    chosen = kinds.join(mixed, "key", "left_semi")
    size = chosen.agg(F.sum(F.col("at.end") - F.col("at.start") + length)).first()[0] or 0
    wanted = (chosen.groupBy("at.row")
              .agg(F.collect_list(F.struct("at.start", "at.end", "times", "key")).alias("parts")))
    pieces = join_found(texts, wanted, "parts", "inner").select("row", "text", F.explode("parts").alias("part"))
    pieces = pieces.select("row", "part.start", "part.times", "part.key", F.expr(
        f"substring(text, cast(part.start + 1 as int), cast(part.end - part.start + {length - 1} as int))").alias("piece"))
    found = (pieces.repartition(size // SHARD_BYTES + 1, "key").select("row", "start", "times", "piece")
             .mapInArrow(_repeated_starts(length), "row long, start long, end long"))
    return whole.select("row", "start", (F.col("end") + length - 1).alias("end")).unionByName(found)


def _cut(text: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    ends = [0, *(end for _, end in ranges)]
    kept = b"".join(text[a:b] for a, b in zip(ends, [*(start for start, _ in ranges), len(text)]))
    return kept, len(text) - len(kept), len(ranges)


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``document`` (the row as it was) and ``result``: ``kept`` (bytes), ``n_removed`` and ``n_spans``.

    A byte goes if a string of ``length`` bytes that covers it starts anywhere else too, in any
    document; strings never cross documents and are judged on the input. Null texts are empty, and
    shorter texts stay whole. Repeated rows repeat each other. Columns may have any names.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = with_row_key(docs)
    return cut_ranges(keyed, repeated_ranges(keyed, length), _cut, "kept binary, n_removed long, n_spans long")


def without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the strings of 400 bytes that occur more than once."""
    cut = remove_repeated_strings(table(spark, data_dir, "documents"))
    return cut.select("document.doc_id", (F.octet_length("result.kept") + F.col("result.n_removed")).alias("n_bytes"),
                      "result.n_removed", "result.n_spans", F.sha2("result.kept", 256).alias("kept_sha256"))
