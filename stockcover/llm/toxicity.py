"""Toxic spans from a linear-chain conditional random field, and document scores from its marginals.

Documents are labelled as a whole, so token labels are made first: words, and beginnings of words,
that occur many times more often in toxic documents than in clean ones are signals, and a word with
a signal is labelled toxic in a toxic document; all other words are labelled clean. The field is
trained on the words around signals. Forward and backward passes then give each signal of a whole
text the probability that it is toxic there; stretches without signals are one matrix power. A
logistic regression turns sum, maximum and share of these marginals into a score.

Everything is fitted on at most ``fit_documents`` labelled documents of each class, chosen by hash and
weighted by the number of all labelled documents of the class.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcover.llm.decontaminate import WORD_BYTES, words_of
from stockcover.llm.texts import map_texts, table, utf8
from stockcover.session import ensure_checkpoint_dir

FIT_DOCUMENTS = 8_000  # of each class
MOST_SIGNALS = 2_000
TIMES_MORE_OFTEN = 20
AROUND = 4  # words on either side of a signal in training
WORD = re.compile(rb"\S+")


def signals_of(word: bytes) -> list[bytes]:
    """The word itself, marked by a space, and its beginnings of 4 to 8 bytes."""
    return [word + b" ", *(word[:size] for size in range(4, min(8, len(word)) + 1))]


class Signals(dict):
    """The strongest signal of each word, 0 for none; numbers start at 1, strongest first."""

    def __init__(self, signals: list[bytes]):
        super().__init__()
        self.number = {signal: i for i, signal in enumerate(signals, 1)}

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        found = self[word] = min((self.number[s] for s in signals_of(word) if s in self.number), default=0)
        return found

    def find(self, words: list[bytes]) -> list[tuple[int, int]]:
        return [(i, signal) for i, signal in enumerate(map(self.__getitem__, words)) if signal]


def _count_signals(batches):
    """Documents of each class that have a signal, counted per batch."""
    for batch in batches:
        counts = Counter()
        for toxic, text in zip(*(column.to_pylist() for column in batch.columns)):
            counts.update((s, toxic) for s in {s for word in set(words_of(text)) for s in signals_of(word)})
        keys = list(counts)
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.binary()), pa.array([k[1] for k in keys], pa.int32()),
                                          pa.array([counts[k] for k in keys], pa.int64())], names=["signal", "toxic", "documents"])


def _contexts(signals: list[bytes]):
    def run(batches):
        known = Signals(signals)
        for batch in batches:
            rows = []
            for toxic, text in zip(*(column.to_pylist() for column in batch.columns)):
                line = np.pad(np.fromiter(map(known.__getitem__, words_of(text) or [b""]), np.int32), AROUND)
                places = np.flatnonzero(line) if line.any() else [len(line) // 2]
                rows += [(toxic, line[max(0, i - AROUND):i + AROUND + 1].tolist()) for i in places]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()),
                                              pa.array([r[1] for r in rows], pa.list_(pa.int32()))], names=["toxic", "line"])
    return run


def _passes(emission: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For lines of equal length: forward and backward messages, normalised, and the steps' matrices."""
    step = np.exp(change)[None, None] * np.stack([np.ones_like(emission), np.exp(emission)], -1)[:, :, None, :]
    forward, backward = np.zeros((*emission.shape, 2)), np.ones((*emission.shape, 2))
    before = np.tile([1.0, 0.0], (len(emission), 1))  # a text starts after a clean word
    for t in range(emission.shape[1]):
        before = np.einsum("ni,nij->nj", before, step[:, t])
        before /= before.sum(1, keepdims=True)
        forward[:, t] = before
    for t in range(emission.shape[1] - 2, -1, -1):
        after = np.einsum("nij,nj->ni", step[:, t + 1], backward[:, t + 1])
        backward[:, t] = after / after.sum(1, keepdims=True)
    return forward, backward, step


def train_field(lines: np.ndarray, toxic: np.ndarray, times: np.ndarray, signals: int,
                rounds: int = 300, rate: float = 0.1, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the signals (0: a word without one) and of the changes between clean and toxic."""
    truth = (lines > 0) & (toxic[:, None] > 0)
    weight, change = np.zeros(signals + 1), np.zeros((2, 2))
    share = times / times.sum()
    before = np.c_[np.zeros(len(lines), bool), truth[:, :-1]]
    seen = np.zeros((2, 2))
    np.add.at(seen, (before.astype(int), truth.astype(int)), np.broadcast_to(share[:, None], lines.shape))
    squares = [np.full_like(weight, 1e-8), np.full_like(change, 1e-8)]
    for _ in range(rounds):
        forward, backward, step = _passes(weight[lines], change)
        joint = forward * backward
        toxic_now = joint[..., 1] / joint.sum(-1)
        origin = np.concatenate([np.tile([1.0, 0.0], (len(lines), 1, 1)), forward[:, :-1]], 1)
        moves = origin[..., :, None] * step * backward[..., None, :]
        moves *= share[:, None, None, None] / moves.sum((-1, -2), keepdims=True)
        slope = np.bincount(lines.ravel(), ((truth - toxic_now) * share[:, None]).ravel(), signals + 1)
        for value, gradient, square in ((weight, slope - decay * weight, squares[0]),
                                        (change, seen - moves.sum((0, 1)) - decay * change, squares[1])):
            square *= 0.9
            square += 0.1 * gradient ** 2
            value += rate * gradient / np.sqrt(square)
    return weight, change


class Field:
    """A trained field, applied to whole texts."""

    def __init__(self, signals: list[bytes], weight: np.ndarray, change: np.ndarray):
        self.signals, self.weight = Signals(signals), np.exp(weight)
        self.change = np.exp(change)
        self.runs: dict[int, np.ndarray] = {}

    def clean_run(self, words: int) -> np.ndarray:
        """The joint step over words without signals, scaled."""
        if words in self.runs:
            return self.runs[words]
        length = words
        out, square = np.eye(2), self.change * [1.0, self.weight[0]]
        while words:
            if words & 1:
                out = out @ square / (out @ square).sum()
            square = square @ square / (square @ square).sum()
            words >>= 1
        if len(self.runs) < 10_000:
            self.runs[length] = out
        return out

    def marginals(self, found: list[tuple[int, int]], words: int) -> list[float]:
        """The probability that each signal is toxic where it stands."""
        ends = [-1, *(i for i, _ in found), words]
        gaps = [self.clean_run(b - a - 1) for a, b in zip(ends, ends[1:])]
        own = [self.change * [1.0, self.weight[signal]] for _, signal in found]
        forward, message = [], np.array([1.0, 0.0])
        for gap, step in zip(gaps, own):
            message = message @ gap @ step
            message = message / message.sum()
            forward.append(message)
        out, message = [], gaps[-1].sum(1)
        for left, gap, step in zip(reversed(forward), reversed(gaps[:-1]), reversed(own)):
            both = left * message
            out.append(float(both[1] / both.sum()))
            message = gap @ (step @ message)
            message = message / message.sum()
        return out[::-1]

    def evidence(self, text: bytes) -> tuple[list[float], list[tuple[int, int]]]:
        """Sum (on a log scale), maximum and share of the marginals, and the byte ranges of toxic words."""
        words = words_of(text)
        found = self.signals.find(words)
        if not found:
            return [0.0, 0.0, 0.0], []
        marginals = self.marginals(found, len(words))
        toxic = {i for (i, _), p in zip(found, marginals) if p >= 0.5}
        spans = [m.span() for i, m in enumerate(WORD.finditer(text.translate(WORD_BYTES))) if i in toxic] if toxic else []
        return [float(np.log1p(sum(marginals))), max(marginals), sum(marginals) / len(words)], spans


def _logistic(rows: np.ndarray, toxic: np.ndarray, times: np.ndarray, decay: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, the constant last; row i counts ``times[i]``."""
    x, weight = np.c_[rows, np.ones(len(rows))], np.zeros(rows.shape[1] + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weight, -30, 30)))
        slope = x.T @ (times * (toxic - p)) - decay * times.sum() * weight * ([1.0] * rows.shape[1] + [0.0])
        weight += np.linalg.solve((x * (times * (p * (1 - p) + 1e-6))[:, None]).T @ x + decay * times.sum() * np.eye(len(weight)), slope)
    return weight


def fit(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> tuple[Field, np.ndarray] | None:
    """Field and score weights; None if there are no documents of both classes."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("toxic") == c).orderBy(order, "doc_id").limit(fit_documents) for c in (0, 1)]
    texts = docs.select("doc_id", utf8().alias("text"))
    sample = (texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")  # fit_documents rows of each at most
              .select(F.col("toxic").cast("int"), "text").dropDuplicates(["text"]).checkpoint())
    total = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(total) < 2:
        return None
    # Each class counts as much as it has labelled documents, however many of them are in the sample.
    labelled = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    times = np.array([labelled[c] / total[c] for c in (0, 1)])
    counts = (sample.mapInArrow(_count_signals, "signal binary, toxic int, documents long").groupBy("signal")
              .agg(F.sum(F.col("documents") * F.col("toxic")).alias("toxic"), F.sum("documents").alias("documents")))
    share = F.col("toxic") / total[1]
    odds = share / ((F.col("documents") - F.col("toxic") + 0.5) / total[0])
    strong = (counts.where((F.col("toxic") >= max(5, total[1] // 100)) & (odds >= TIMES_MORE_OFTEN))
              .orderBy(F.desc("toxic"), "signal").limit(MOST_SIGNALS).collect())
    signals = [bytes(row.signal) for row in strong]
    lines = sample.mapInArrow(_contexts(signals), "toxic int, line array<int>").groupBy("toxic", "line").count().toPandas()
    weight, change = train_field(np.stack(lines["line"]), lines["toxic"].to_numpy(), lines["count"].to_numpy() * times[lines["toxic"]], len(signals))
    field = Field(signals, weight, change)
    evidence = map_texts(sample, lambda text: tuple(field.evidence(text)[0]), "total double, most double, share double").toPandas()
    return field, _logistic(evidence[["total", "most", "share"]].to_numpy(), evidence["toxic"].to_numpy(), times[evidence["toxic"]])


def score_toxicity(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """Per document row: ``doc_id, score`` (0 to 1) and ``spans``, byte ranges of the toxic words.

    Only the text decides a score. Null and empty texts have no words and get the score of a text
    without signals. Without labelled documents of both classes every score is 0. Labels may repeat
    (a document with any toxic label is toxic) or be null (not used). Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    fitted = fit(docs, labels, fit_documents)

    def score(text: bytes) -> tuple:
        if fitted is None:
            return 0.0, []
        field, weight = fitted
        evidence, spans = field.evidence(text)
        return float(1 / (1 + np.exp(-np.clip(np.dot(weight, [*evidence, 1.0]), -30, 30)))), spans
    return map_texts(docs.select("doc_id", utf8().alias("text")), score, "score double, spans array<struct<start: int, end: int>>")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document scored; a fifth of the labelled ones, by hash of the id, is held out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    labels = table(spark, data_dir, "labels").where(~held_out)
    scored = score_toxicity(table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         F.size("spans").cast("long").alias("n_toxic_words"))
