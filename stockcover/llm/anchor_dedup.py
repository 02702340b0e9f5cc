"""Removes word sequences that occur more than once anywhere in the corpus, by difference-cover anchors.

Sequences of 15 words are hashed only where their position modulo 21 is in a difference cover: for
any two positions some shift below 21 takes both into the cover. Two equal windows of 35 words
therefore share an aligned anchor. Where an anchor occurs twice, it is extended by all words that a
window around it can reach. Occurrences that agree this far, the anchor's place among these words included,
are repeated as a whole. Where they differ, one of each kind is compared window by window, by two
independent 64-bit hashes. Two anchors of a short text can reach the same words, which then occur
only once: their places tell them apart.

An anchor or window that occurs very often is counted before the exchange, and finding where the
repeated ones lie is a join whose large partitions Spark can split.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcover.llm.repeats import cut_ranges, flat_rows, join_found, span_hashes, window_hashes, with_row_key
from stockcover.llm.texts import table
from stockcover.session import ensure_checkpoint_dir

WINDOW = 35
# By period: positions whose differences give every number modulo the period.
COVERS = {21: (0, 1, 4, 14, 16), 13: (0, 1, 3, 9), 7: (0, 1, 3), 3: (0, 1), 1: (0,)}
OTHER_MULTIPLIER = 0xC2B2AE3D27D4EB4F


def _word_hashes(text: bytes) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(word) for word in text.split()], np.uint64)


def _anchors(window: int, period: int):
    size, cover = window - period + 1, np.isin(np.arange(period), COVERS[period])

    def find(text: bytes) -> tuple[np.ndarray, ...]:
        words = _word_hashes(text)
        if len(words) < window:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        hashes = window_hashes(words, size)
        at = np.flatnonzero(np.resize(cover, len(hashes)))
        return at, hashes[at]
    return find


def _extended(window: int, period: int):
    """For ``mapInArrow`` over ``(row, text, anchors)``: each anchor's place and hash, the range of words
    that windows around it can reach, and a hash of them and of the anchor's place among them."""
    size = window - period + 1

    def run(batches):
        for batch in batches:
            out = [[np.empty(0, np.int64)] * 6]
            for row, text, anchors in zip(*batch.columns):
                words, at = _word_hashes(text.as_py()), np.asarray(anchors.values)
                start, end = np.maximum(0, at - period + 1), np.minimum(len(words), at + window)
                same = span_hashes(words, start, end) + (at - start).astype(np.uint64) * np.uint64(OTHER_MULTIPLIER)
                out.append([np.full(len(at), row.as_py()), at, window_hashes(words, size)[at].view(np.int64), start, end,
                            same.view(np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                             names=["row", "at", "anchor", "start", "end", "same"])
    return run


def _windows(window: int, period: int):
    """For ``mapInArrow`` over ``(row, text, anchors)``: the windows that hold a whole anchor."""
    def run(batches):
        for batch in batches:
            out = [[np.empty(0, np.int64)] * 4]
            for row, text, anchors in zip(*batch.columns):
                words = _word_hashes(text.as_py())
                step = np.zeros(len(words) + 1, np.int64)
                at = np.asarray(anchors.values)
                np.add.at(step, np.maximum(0, at - period + 1), 1)
                np.add.at(step, at + 1, -1)
                starts = np.flatnonzero(np.cumsum(step)[:len(words) - window + 1])
                out.append([np.full(len(starts), row.as_py()), starts, window_hashes(words, window)[starts].view(np.int64),
                            window_hashes(words, window, OTHER_MULTIPLIER)[starts].view(np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["row", "start", "h1", "h2"])
    return run


def repeated_word_ranges(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``row, start, end``: ranges of words covered by windows that occur elsewhere too."""
    period = max(p for p in COVERS if p <= (window + 7) // 2)
    texts = docs.select("row", "text")
    anchors = texts.mapInArrow(flat_rows(_anchors(window, period), ["at", "anchor"], [pa.int64(), pa.int64()]),
                               "row long, at long, anchor long").withColumn("at", F.col("at").cast("int"))
    repeated = anchors.groupBy("anchor").count().where("count > 1").select("anchor").checkpoint()
    found = anchors.join(repeated, "anchor", "left_semi").groupBy("row").agg(F.collect_set("at").alias("anchors"))
    touched = join_found(texts, found, "anchors", "inner").select("row", "text", F.col("anchors").cast("array<long>"))
    extended = touched.mapInArrow(_extended(window, period), "row long, at long, anchor long, start long, end long, same long")
    kinds = (extended.groupBy("anchor", "same").agg(F.count("*").alias("times"), F.min(F.struct("row", "at")).alias("first"))
             .checkpoint())
    whole = extended.join(kinds.where("times > 1").select("anchor", "same"), ["anchor", "same"], "left_semi")
    differing = kinds.groupBy("anchor").count().where("count > 1").select("anchor")
    chosen = kinds.join(differing, "anchor", "left_semi").groupBy("first.row").agg(F.collect_set("first.at").alias("anchors"))
    windows = (join_found(texts, chosen, "anchors", "inner").select("row", "text", "anchors")
               .mapInArrow(_windows(window, period), "row long, start long, h1 long, h2 long"))
    twice = windows.groupBy("h1", "h2").count().where("count > 1").select("h1", "h2").checkpoint()
    single = windows.join(twice, ["h1", "h2"], "left_semi").select("row", "start", (F.col("start") + window).alias("end"))
    return whole.where(F.col("end") - F.col("start") >= window).select("row", "start", "end").unionByName(single)


def _cut(text: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    words = text.split()
    total = len(words)
    for start, end in reversed(ranges):
        del words[start:end]
    return b" ".join(words), total, total - len(words)


def remove_repeated_words(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``document`` (the row as it was) and ``result``: ``kept`` (words joined by spaces, in UTF-8),
    ``n_words`` and ``n_removed``.

    A word goes if a sequence of ``window`` words that covers it starts anywhere else too, in any
    document. Sequences never cross documents and are judged on the input. Null texts have no words,
    and shorter texts keep all. Repeated rows repeat each other. Columns may have any names.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = with_row_key(docs)
    return cut_ranges(keyed, repeated_word_ranges(keyed, window), _cut, "kept binary, n_words long, n_removed long")


def without_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the sequences of 35 words that occur more than once."""
    cut = remove_repeated_words(table(spark, data_dir, "documents"))
    return cut.select("document.doc_id", "result.n_words", "result.n_removed", F.sha2("result.kept", 256).alias("kept_sha256"))
