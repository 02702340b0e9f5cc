"""Collocations: phrases whose words occur together far more often than their parts suggest.

Phrases are counted with a compressed text index per shard. A shard holds the texts of one task, up to
``SHARD_BYTES``, as word numbers; its index is the Burrows-Wheeler transform of the words in both
directions, in suffix order as deep as the longest phrase. Every phrase is an interval of that order, and
words are added at its left or right end to all intervals at once. Counts are summed across shards.

Phrases of more than two words are counted a length at a time: one can only be frequent if both parts
without an end word are. The frequent phrases of the length before are marked in a bit table of fixed size,
which every task gets. Different phrases may share a bit, which costs time but loses nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockcover.llm.texts import table, utf8
from stockcover.session import ensure_checkpoint_dir

MAX_WORDS = 3
MIN_COUNT = 10
SUBSUMED_PERCENT = 50  # a phrase that so often continues to a longer one is dropped
PER_LANGUAGE = 2000
SHARD_BYTES = 6 << 20
TABLE_BITS = 26
UNKNOWN_LANGUAGE = "und"

_BREAK = b"."  # stands for every character that ends a piece
_TO_BREAK = bytes.maketrans(b",;:!?\n\v\f\r", _BREAK * 9)


def numbered_words(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """The words of all texts in lower case as numbers from 1, and what they stand for; 0 ends a piece."""
    text = _BREAK.join([b"", *texts, b""]).lower().translate(_TO_BREAK).replace(_BREAK, b" . ")
    found = pc.ascii_split_whitespace(pa.array([text], pa.large_binary()).cast(pa.large_string())).flatten()
    words = found.filter(pc.greater(pc.binary_length(found), 0)).dictionary_encode()
    return words.indices.to_numpy().astype(np.int64), words.dictionary.cast(pa.string())  # the first of all is a break


def _places_in_order(keys: np.ndarray, limit: int) -> np.ndarray:
    """Positions sorted by their keys, which are below ``limit``."""
    size = len(keys)
    if limit * size >= 1 << 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys * size + np.arange(size)) % size


class Direction:
    """The index of one reading direction: intervals of phrases, extended at their front."""

    def __init__(self, words: np.ndarray, depth: int):
        self.symbols = int(words.max(initial=0)) + 1
        rank, order = words, _places_in_order(words, self.symbols)
        for place in range(1, depth):  # by the first word, then by the first two, and so on
            keys = rank * self.symbols + np.r_[words[place:], np.zeros(min(place, len(words)), np.int64)]
            order = _places_in_order(keys, (int(rank.max(initial=0)) + 1) * self.symbols)
            rank = np.empty_like(words)
            rank[order] = np.cumsum(np.r_[False, np.diff(keys[order]) != 0])
        self.before = words[order - 1]  # of each suffix in order, the word in front of it
        self.places = np.sort(self.before * len(words) + np.arange(len(words)))  # of each word in front, word by word

    def front_words(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For disjoint intervals all words in front of them: interval, word and number of times."""
        sizes = high - low
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        of = np.repeat(np.arange(len(low)), sizes)
        found, times = np.unique(of * self.symbols + self.before[np.repeat(low, sizes) + within], return_counts=True)
        return *np.divmod(found, self.symbols), times

    def extended(self, word: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Where the interval starts that has ``word`` in front of the one that starts at ``low``: after all suffixes
        with a smaller first word, and those with this one whose rest comes earlier."""
        return np.searchsorted(self.places, word * len(self.before) + low)


class PhraseIndex:
    """Intervals of phrases in both directions at once. Words are numbered from 1; 0 is a break."""

    def __init__(self, words: np.ndarray, depth: int):
        self.forward, self.backward = Direction(words, depth), Direction(words[::-1].copy(), depth)

    def root(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The empty phrase: words, start forwards, start backwards, count."""
        return np.empty((1, 0), np.int64), np.zeros(1, np.int64), np.zeros(1, np.int64), np.array([len(self.forward.before)])

    def extend(self, phrases: tuple, left: bool) -> tuple:
        """All phrases with a word more at the left or right end."""
        words, forward, backward, times = phrases
        own, other = (forward, backward) if left else (backward, forward)
        side = self.forward if left else self.backward
        order = np.argsort(own)
        of, word, found = side.front_words(own[order], (own + times)[order])
        first = np.r_[True, of[1:] != of[:-1]] if len(of) else np.empty(0, bool)
        smaller = np.cumsum(found) - found
        smaller -= np.repeat(smaller[first], np.diff(np.r_[np.nonzero(first)[0], len(of)]))
        of = order[of]
        own, other = side.extended(word, own[of]), other[of] + smaller
        longer = np.column_stack([word, words[of]] if left else [words[of], word])
        kept = word > 0
        return tuple(x[kept] for x in (longer, *((own, other) if left else (other, own)), found))

    def inner(self, phrases: tuple) -> list[np.ndarray]:
        """How often each phrase has another word of its piece on the left, and on the right."""
        out = []
        for side, low in ((self.forward, phrases[1]), (self.backward, phrases[2])):
            words = np.r_[0, np.cumsum(side.before > 0)]
            out.append(words[low + phrases[3]] - words[low])
        return out


def _bit(codes: np.ndarray, language: int) -> np.ndarray:
    """Each phrase's place in the bit table, from the checksums of its words."""
    out = np.full(len(codes), language)
    for column in codes.T:
        out = (out * 31 + column) % (1 << TABLE_BITS)
    return out


def _marked(frequent: DataFrame) -> np.ndarray:
    """The bit table of ``lang, phrase``."""
    bit = F.aggregate(F.split("phrase", " "), F.crc32(F.col("lang").cast("binary")) % (1 << TABLE_BITS),
                      lambda code, word: (code * 31 + F.crc32(word.cast("binary"))) % (1 << TABLE_BITS))
    bits = frequent.select((bit + 1).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    out = np.zeros(1 << TABLE_BITS >> 3, np.uint8)
    for row in bits.toLocalIterator():
        part = np.frombuffer(row.bits, np.uint8)
        out[(row.bucket - 1) * len(part):row.bucket * len(part)] = part
    return out


def _counted_phrases(index: PhraseIndex, codes: np.ndarray, language: int, size: int, marked: np.ndarray | None) -> Iterator[tuple]:
    """Phrases of a shard: all of up to two words, or those of ``size`` words whose two parts are marked."""
    phrases = index.extend(index.root(), left=False)
    if marked is None:
        yield phrases
        yield index.extend(phrases, left=False)
        return

    def only(found: tuple, words: slice) -> tuple:
        bit = _bit(codes[found[0][:, words]], language)
        kept = marked[bit >> 3] >> (bit & 7) & 1 > 0
        return tuple(x[kept] for x in found)

    for _ in range(size - 2):
        phrases = index.extend(phrases, left=False)
    yield only(index.extend(only(phrases, np.s_[:]), left=True), np.s_[:-1])


def _count_in_shards(size: int, marked: np.ndarray | None):
    def counts(language: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        words, names = numbered_words(texts)
        index = PhraseIndex(words, size)
        codes = np.empty(0)
        if marked is None:
            yield pa.RecordBatch.from_pydict({"lang": [language], "phrase": [""], "words": pa.array([0], pa.int32()),
                                              "count": [int((words > 0).sum())], "left": [0], "right": [0]})
        else:
            codes = np.array([crc32(word) for word in names.cast(pa.binary()).to_pylist()])
        for found in _counted_phrases(index, codes, crc32(language.encode()) % (1 << TABLE_BITS), size, marked):
            inner = index.inner(found)
            for start in range(0, len(found[0]), 100_000):
                at = np.s_[start:start + 100_000]
                text = pc.binary_join_element_wise(*(names.take(pa.array(column)) for column in found[0][at].T), " ")
                rows = len(text)
                yield pa.RecordBatch.from_arrays([
                    pa.repeat(language, rows), text, pa.repeat(pa.scalar(found[0].shape[1], pa.int32()), rows),
                    pa.array(found[3][at]), *(pa.array(side[at]) for side in inner)], names=["lang", "phrase", "words", "count", "left", "right"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = defaultdict(list)
        taken = 0
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held[language].append(text.as_py())
                taken += len(held[language][-1])
                if taken >= SHARD_BYTES:
                    for part in held.items():
                        yield from counts(*part)
                    held, taken = defaultdict(list), 0
        for part in held.items():
            yield from counts(*part)
    return run


def phrase_counts(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """Per ``lang`` every phrase of up to ``max_words`` words that occurs ``min_count`` times or more:
    ``phrase, words, count``, and how often another word of the same piece comes before it (``left``) and
    after it (``right``). The phrase of no words has the number of all words as ``count``.

    Words are what spaces and tabs separate, A-Z in lower case; phrases don't reach across
    ``.,;:!?`` and line ends. A null ``lang`` counts as ``und``, null texts have no words, and other columns
    are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), utf8().alias("text"))
    schema = "lang string, phrase string, words int, count long, left long, right long"

    def summed(size: int, marked: np.ndarray | None) -> DataFrame:
        return (texts.mapInArrow(_count_in_shards(size, marked), schema).groupBy("lang", "phrase", "words")
                .agg(*(F.sum(name).alias(name) for name in ("count", "left", "right")))
                .where((F.col("count") >= min_count) | (F.col("words") == 0)).checkpoint())

    found = last = summed(2, None)
    for size in range(3, max_words + 1):
        last = summed(size, _marked(last.where(F.col("words") == size - 1)))
        found = found.unionByName(last)
    return found.where(F.col("words") <= max_words)


def score_collocations(counts: DataFrame, subsumed_percent: int = SUBSUMED_PERCENT, per_language: int = PER_LANGUAGE) -> DataFrame:
    """The best phrases of two words or more per ``lang``, from ``phrase_counts``: ``lang, rank, phrase, a`` (its
    count), ``l, r`` (those of the two parts at its weakest cut), ``n`` (all words), ``score`` (a * a / (l * r) in
    millionths), ``left, right``.

    Phrases that lie inside a longer one with at least ``subsumed_percent`` of their count are dropped.
    """
    part = lambda start, length: F.array_join(F.slice("list", start, length), " ")
    candidates = counts.where("words > 1").withColumn("list", F.split("phrase", " "))
    inside = candidates.where("words > 2").select("lang", "count", "words", "list", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("length"))
    inside = inside.select("lang", "count", "length", "list", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)).alias("start"))
    longer = inside.groupBy("lang", part("start", "length").alias("phrase")).agg(F.max("count").alias("longer"))
    kept = candidates.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < subsumed_percent * F.col("count")))

    cuts = kept.select("lang", "phrase", "list", "words", F.col("count").alias("a"), "left", "right", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "left", "right", "cut", part(F.lit(1), "cut").alias("first"), part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("rest"))
    of = lambda phrase, times: counts.select("lang", F.col("phrase").alias(phrase), F.col("count").alias(times))
    scored = cuts.join(of("first", "l"), ["lang", "first"]).join(of("rest", "r"), ["lang", "rest"])
    score = F.expr("1000000BD * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0)) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    weakest = scored.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "cut", "a", "l", "r", "left", "right")).alias("best")).select("lang", "phrase", "best.*")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    numbered = lambda rows, *keys: rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", *keys).orderBy(*order)).cast("long")).where(F.col("rank") <= per_language)
    # The best of each share of a language first, so that no task sorts a whole language.
    best = numbered(numbered(weakest.withColumn("share", F.pmod(F.crc32(F.col("phrase").cast("binary")), F.lit(256))), "share").drop("rank"))
    total = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score", "left", "right")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of each language in all documents."""
    return score_collocations(phrase_counts(table(spark, data_dir, "documents")))
