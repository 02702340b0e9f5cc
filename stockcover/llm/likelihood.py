"""Masked pseudo-likelihood of documents under a network that sees both sides of each word.

The network predicts a word from the two words before and the two after it: an embedding for each
word and place, added up, one hidden layer, and the word's number in two digits, the second given
the first. The most frequent words of the corpus have numbers of their own and all others share
numbers by hash. A word that shares its number has the number's probability times its part of all
occurrences of that number, so the probabilities of all words of the corpus at a place add up to
one. A document's score is the sum of the log-probabilities of all its words.

Words are counted over all documents. Tasks hold the counts of common words; those of all others,
however many, are joined to the documents that have them. Training covers every word of the corpus once: each round masks
its own share of the places, and every task trains on those of its documents from the common start; the weighted mean of
all tasks' parameters starts the next round. Means are taken in two steps, so no task reads more than
a share of the parameter sets.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcover.llm.texts import table, utf8
from stockcover.session import ensure_checkpoint_dir

DIGITS = 32
WORDS = DIGITS * DIGITS  # numbers: the first three quarters for frequent words
FREQUENT = WORDS * 3 // 4
COMMON = 500_000  # a word is common if it is at least one in so many, so there are no more than that
HIDDEN = 16
PLACES = (-2, -1, 1, 2)
EDGE = WORDS  # stands before and after a document
ROUNDS = 2
BATCH = 4096  # places for one step of training
STEP_SIZE = 0.01
AT_ONCE = 2048  # words scored at once
REMEMBERED = 400_000  # words whose number a task remembers

SHAPES = {"near": (len(PLACES), WORDS + 1, HIDDEN), "first": (DIGITS, HIDDEN), "to_first": (HIDDEN, DIGITS),
          "to_second": (HIDDEN, DIGITS), "first_bias": (DIGITS,), "second_bias": (DIGITS, DIGITS)}


class Numbers(dict):
    """Word numbers: by rank for frequent words, else by hash."""

    def __missing__(self, word: bytes) -> int:
        number = FREQUENT + zlib.crc32(word) % (WORDS - FREQUENT)
        if len(self) < REMEMBERED:
            self[word] = number
        return number

    def line(self, text: bytes) -> np.ndarray:
        words = text.lower().split()
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


class Places(dict):
    """Where common words stand in tables by word; each shared number has a place after them."""

    def __missing__(self, word: bytes) -> int:
        return len(self) + zlib.crc32(word) % (WORDS - FREQUENT)


def unpack(values: np.ndarray) -> dict[str, np.ndarray]:
    out, start = {}, 0
    for name, shape in SHAPES.items():
        size = int(np.prod(shape))
        out[name] = values[start:start + size].reshape(shape)
        start += size
    return out


def start_values(counts: np.ndarray) -> np.ndarray:
    """Small random weights, and biases that give each word its share of the corpus."""
    values = np.random.default_rng(0).normal(0, 0.1, sum(int(np.prod(s)) for s in SHAPES.values())).astype(np.float32)
    share = (counts + 1.0).reshape(DIGITS, DIGITS)
    part = unpack(values)
    part["first_bias"][:] = np.log(share.sum(1) / share.sum())
    part["second_bias"][:] = np.log(share / share.sum(1, keepdims=True))
    return values


def _forward(net: dict[str, np.ndarray], line: np.ndarray, at: np.ndarray):
    """For the places ``at`` of a padded line: both digits of the word, hidden layers, and scores of
    all digits, exponentiated (they are small sums of bounded terms)."""
    first, second = np.divmod(line[at], DIGITS)
    total = net["near"][0].take(line[at + PLACES[0]], 0)
    for near, place in zip(net["near"][1:], PLACES[1:]):
        total += near.take(line[at + place], 0)
    hidden = np.tanh(total), np.tanh(total + net["first"].take(first, 0))
    scores = hidden[0] @ net["to_first"] + net["first_bias"], hidden[1] @ net["to_second"] + net["second_bias"].take(first, 0)
    return (first, second), hidden, [np.exp(score, out=score) for score in scores]


def log_probabilities(net: dict[str, np.ndarray], line: np.ndarray, at: np.ndarray) -> np.ndarray:
    digits, _, scores = _forward(net, line, at)
    rows, ones = np.arange(len(at)), np.ones(DIGITS, np.float32)
    return sum(np.log(score[rows, digit] / (score @ ones)) for digit, score in zip(digits, scores))


def slope(net: dict[str, np.ndarray], line: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Gradient of the mean log-probability, laid out like the parameters."""
    (first, second), hidden, scores = _forward(net, line, at)
    values = np.zeros(sum(v.size for v in net.values()), np.float32)
    out, rows, ones = unpack(values), np.arange(len(at)), np.ones(DIGITS, np.float32)
    errors = []
    for digit, score in zip((first, second), scores):
        error = score * (-1 / (len(at) * (score @ ones)))[:, None]
        error[rows, digit] += 1 / len(at)
        errors.append(error)
    out["to_first"][:], out["to_second"][:] = hidden[0].T @ errors[0], hidden[1].T @ errors[1]
    out["first_bias"][:] = errors[0].sum(0)
    with_first = (first == np.arange(DIGITS)[:, None]).astype(np.float32)  # by digit, the places that have it
    out["second_bias"][:] = with_first @ errors[1]
    second_back = errors[1] @ net["to_second"].T * (1 - hidden[1] ** 2)
    out["first"][:] = with_first @ second_back
    back = (errors[0] @ net["to_first"].T * (1 - hidden[0] ** 2) + second_back).ravel()
    for i, place in enumerate(PLACES):
        cells = line[at + place][:, None] * HIDDEN + np.arange(HIDDEN)
        out["near"][i] = np.bincount(cells.ravel(), back, (WORDS + 1) * HIDDEN).reshape(-1, HIDDEN)
    return values


def padded(lines: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Documents in one line with edges between them, and where their words are."""
    edge = np.full(2, EDGE, np.int32)
    line = np.concatenate([edge, *(part for words in lines for part in (words, edge))])
    return line, np.flatnonzero(line != EDGE)


def _grouped(lines: Iterator[np.ndarray], words: int) -> Iterator[list[np.ndarray]]:
    group, size = [], 0
    for line in lines:
        group.append(line)
        size += len(line)
        if size >= words:
            yield group
            group, size = [], 0
    if group:
        yield group


def masked(at: np.ndarray, turn: int, rounds: int) -> np.ndarray:
    """The places that a round masks: scattered, and each in one round."""
    return at[(at * 2654435761 >> 16) % rounds == turn]


def _trainer(numbers: dict[bytes, int], values: np.ndarray, turn: int, rounds: int):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, known, seen = values.copy(), Numbers(numbers), 0
        mean, square, steps = np.zeros_like(own), np.zeros_like(own), 0
        lines = (known.line(text.as_py()) for batch in batches for text in batch.column(0))
        for group in _grouped(lines, 8 * BATCH * rounds):
            line, at = padded(group)
            at = masked(at, turn, rounds)
            for start in range(0, len(at), BATCH):
                part = at[start:start + BATCH]
                gradient = slope(unpack(own), line, part)
                steps, seen = steps + 1, seen + len(part)
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient ** 2 - square)
                own += STEP_SIZE * (mean / (1 - 0.9 ** steps)) / (np.sqrt(square / (1 - 0.99 ** steps)) + 1e-6)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([zlib.crc32(own.tobytes()) % 64], pa.int32()), pa.array([float(seen)]),
                                              pa.array([own.astype(np.float64)], pa.list_(pa.float64()))],
                                             names=["part", "weight", "parameters"])
    return train


def _mean(parameters: DataFrame, by: str) -> DataFrame:
    vector = array_to_vector("parameters")
    return parameters.groupBy(by).agg(vector_to_array(Summarizer.mean(vector, F.col("weight"))).alias("parameters"),
                                       F.sum("weight").alias("weight"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter()
        for text in batch.column(0):
            counts.update(text.as_py().lower().split())
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                         names=["word", "times"])


def count_words(docs: DataFrame) -> DataFrame:
    """``word, times`` of every word of the corpus, stored."""
    words = docs.select(utf8().alias("text")).mapInArrow(_count_words, "word binary, times long")
    return words.groupBy("word").agg(F.sum("times").alias("times")).checkpoint()


def common_words(words: DataFrame) -> tuple[dict[bytes, int], np.ndarray]:
    """Counts of the common words, most frequent first, and of all numbers."""
    shared = F.crc32("word") % (WORDS - FREQUENT)
    counts = np.zeros(WORDS)
    for row in words.groupBy(shared.alias("number")).agg(F.sum("times").alias("times")).collect():
        counts[FREQUENT + row.number] = row.times
    found = words.where(F.col("times") * COMMON >= int(counts.sum())).collect()
    common = dict(sorted(((bytes(row.word), row.times) for row in found), key=lambda item: (-item[1], item[0])))
    for number, (word, times) in enumerate(islice(common.items(), FREQUENT)):
        counts[number] = times
        counts[FREQUENT + zlib.crc32(word) % (WORDS - FREQUENT)] -= times
    return common, counts


def train(docs: DataFrame, numbers: dict[bytes, int], counts: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """The parameters of the network."""
    texts = docs.select(utf8().alias("text"))
    values = start_values(counts)
    for turn in range(rounds):
        trained = texts.mapInArrow(_trainer(numbers, values, turn, rounds), "part int, weight double, parameters array<double>")
        mean = _mean(_mean(trained, "part").withColumn("part", F.lit(0)), "part").first()
        if mean:  # None without any word
            values = np.array(mean.parameters, np.float32)
    return values


def score_likelihood(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Per document row: ``doc_id, n_words, log_likelihood`` (natural, summed over all words) and
    ``mean_log_likelihood``.

    Texts without words, null ones included, have the sum 0 and a null mean. Repeated rows count as
    often as they occur and score alike. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = count_words(docs)
    common, counts = common_words(words)
    frequent = {word: i for i, word in enumerate(islice(common, FREQUENT))}
    values = train(docs, frequent, counts, rounds)

    places = {word: i for i, word in enumerate(common)}
    known = Numbers(frequent)
    numbers = np.array([*map(known.__getitem__, common), *range(FREQUENT, WORDS)], np.int32)
    times = np.array([*common.values(), *[1] * (WORDS - FREQUENT)], np.float64)  # those of other words are joined
    parts = np.log(times / np.maximum(counts[numbers], 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, net = Places(places), unpack(values)
        for batch in batches:
            sizes, sums, rare = [], [], []

            def lines() -> Iterator[np.ndarray]:
                for text in batch.column(1):
                    words = text.as_py().lower().split()
                    at = np.fromiter(map(known.__getitem__, words), np.int32, len(words))
                    sizes.append(len(words))
                    sums.append(float(parts[at].sum()))
                    rare.append([words[i] for i in np.flatnonzero(at >= len(known))])
                    yield numbers[at]

            done = 0
            for group in _grouped(lines(), 64 * AT_ONCE):
                line, at = padded(group)
                chances = np.concatenate([np.empty(0), *(log_probabilities(net, line, at[i:i + AT_ONCE])
                                                         for i in range(0, len(at), AT_ONCE))])
                ends = np.cumsum([len(words) for words in group])
                for words, end in zip(group, ends):
                    sums[done] += float(chances[end - len(words):end].sum())
                    done += 1
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.float64()),
                                              pa.array(rare, pa.list_(pa.binary()))],
                                             names=["doc_id", "n_words", "log_likelihood", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = (docs.select("doc_id", utf8().alias("text"))
              .mapInArrow(score, f"doc_id {kind}, n_words long, log_likelihood double, rare array<binary>")
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    whole = (F.log("times") * 2**32).cast("long")  # sums of whole numbers don't depend on their order
    rest = (scored.select("row", F.explode("rare").alias("word")).join(words, "word")
            .groupBy("row").agg((F.sum(whole) / 2**32).alias("rest")))
    total = F.col("log_likelihood") + F.coalesce("rest", F.lit(0.0))
    return (scored.join(rest, "row", "left").select("doc_id", "n_words", total.alias("log_likelihood"))
            .withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_words")))


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document scored by a network trained on all of them."""
    return score_likelihood(table(spark, data_dir, "documents"))
