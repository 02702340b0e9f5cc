"""Finds benchmark passages in documents by Wu-Manber multi-pattern search over words.

The test strings are the 13-word windows of every benchmark item (an item of fewer words is one
window). For each window length there is one table: a shift for every block of up to three words
says how far the search may jump without missing a window, the block at the end of a window and
its first word select the candidates, and comparing the words decides.

Documents are read in place, without an exchange. The benchmark reaches the tasks in blocks of
bounded size; each further block is another pass over the documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcover.llm.texts import table, utf8
from stockcover.session import ensure_checkpoint_dir

WINDOW = 13
BENCHMARK_BLOCK_BYTES = 8 << 20

# Letters and digits stay (A-Z in lower case), as does every byte of a character beyond ASCII;
# all other ASCII characters separate words.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class PhraseTable:
    """Wu-Manber tables for phrases of one length, in words."""

    def __init__(self, length: int, phrases: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(3, length)
        self.furthest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.by_suffix: dict[tuple[bytes, ...], dict[bytes, list]] = defaultdict(lambda: defaultdict(list))
        for phrase, items in phrases.items():
            for end in range(self.block, length + 1):
                part = phrase[end - self.block:end]
                self.shift[part] = min(self.shift.get(part, self.furthest), length - end)
            self.by_suffix[phrase[-self.block:]][phrase[0]].append((list(phrase), items))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """(start, items) of every occurrence."""
        length, block, furthest, shift = self.length, self.block, self.furthest, self.shift
        end, last = length, len(words)
        while end <= last:
            part = tuple(words[end - block:end])
            step = shift.get(part, furthest)
            if not step:
                start = end - length
                for phrase, items in self.by_suffix[part].get(words[start], ()):
                    if phrase == words[start:end]:
                        yield start, items
                step = 1
            end += step


def phrase_tables(items: list[tuple[str, bytes]], window: int) -> list[PhraseTable]:
    phrases: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1) if length else ():
            phrases[length][tuple(words[start:start + length])].add(item)
    return [PhraseTable(length, found) for length, found in sorted(phrases.items())]


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[str, bytes]]]:
    """The items in blocks of at most ``limit`` bytes of text, or of one longer item."""
    block, size = [], 0
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), utf8().alias("text"))
    for item, text in rows.toLocalIterator():
        if block and size + len(text) > limit:
            yield block
            block, size = [], 0
        block.append((item, bytes(text)))
        size += len(text)
    yield block


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                            block_bytes: int = BENCHMARK_BLOCK_BYTES) -> DataFrame:
    """Per document row: ``doc_id, n_words, n_hit`` (words inside a passage), ``hit`` (one byte per
    word, 1 inside a passage; empty if there is none) and ``items`` (ids found, sorted as text).

    Null and empty texts have no words. Repeated rows give repeated results. A null item id is
    reported as ``null``. An empty benchmark finds nothing. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select("doc_id", utf8().alias("text"), F.lit(b"").alias("hit"),
                         F.array().cast("array<string>").alias("items"), F.lit(0).cast("long").alias("n_words"),
                         F.lit(0).cast("long").alias("n_hit"))
    schema = marked.schema
    for number, block in enumerate(_blocks(benchmark, block_bytes)):
        if number:  # one pass at a time: a task then holds the tables of one block
            marked = marked.checkpoint()
        marked = marked.mapInArrow(_searcher(block, window), schema)
    return marked.select("doc_id", "n_words", "n_hit", "hit", "items")


def _searcher(block: list[tuple[str, bytes]], window: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = phrase_tables(block, window)
        for batch in batches:
            hits, items, counts = [], [], []
            for text, hit, known in zip(*(batch.column(i) for i in (1, 2, 3))):
                words, hit, known = words_of(text.as_py()), hit.as_py(), set(known.as_py())
                mask = bytearray(hit)
                for phrases in tables:
                    for start, found in phrases.find(words):
                        mask = mask or bytearray(len(words))
                        mask[start:start + phrases.length] = b"\1" * phrases.length
                        known |= found
                hits.append(bytes(mask))
                items.append(sorted(known))
                counts.append(len(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(hits, pa.binary()),
                 pa.array(items, pa.list_(pa.string())), pa.array(counts, pa.int64()),
                 pa.array([sum(mask) for mask in hits], pa.int64())], names=batch.schema.names)
    return search


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Contamination report: a document is contaminated when passages make up 5% of its words."""
    found = find_benchmark_passages(docs, benchmark)
    n_hit = F.col("n_hit")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document against every benchmark item."""
    return contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
