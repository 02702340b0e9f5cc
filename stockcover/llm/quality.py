"""Quality rules whose thresholds keep a proven limit on falsely rejected documents.

Fixed base rules reject very short and very repetitive texts. Beyond them, each document has an
oddity: over several measures (share of symbols, capitals, exclamation marks, repeated lines and
words, length of words), the smallest share of good documents that are at least as extreme. It is
learned from one half of the labelled documents. The other half selects, for each stratum, up to
which oddity documents are rejected: levels are tested in a fixed order, from the mildest, with the
exact binomial probability of so few good documents rejected if the true share were the limit; the
first failure ends the sequence, and the error rate is divided by the number of strata (Bonferroni).
Of the levels that pass, the one that separates good from bad best is used, the mildest of equals.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcover.llm.texts import map_texts, table, utf8
from stockcover.session import ensure_checkpoint_dir

FALSE_REJECTION = 0.02  # limit on the share of good documents rejected in a stratum
ERROR_RATE = 0.05  # chance that any stratum exceeds the limit
LEVELS = [0.0, *(10 ** (step / 4 - 5) for step in range(17))]  # oddities tested, 0 to 0.1
STEPS = 1000  # measures are compared in thousandths

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_lines long, n_capitals long, n_exclamations long")
# Each measure as a share from 0 to 1; higher is worse.
SHARES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "exclamations": ("n_exclamations", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "long_words": ("word_chars", "n_words * 50"),
}

_SPACES = b" \t\n\v\f\r"
_NOT_COUNTED = _SPACES + bytes(range(0x80, 0xC0))  # white space and all but the first byte of a character
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))


def _without(text: bytes, characters: bytes) -> int:
    return len(text.translate(None, characters))


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words inside a window of words that occurs twice or more, its first occurrence included."""
    windows = list(zip(*(islice(words, i, None) for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, end = 0, 0
    for start, found in enumerate(windows):
        if times[found] > 1:
            covered += start + window - max(start, end)
            end = start + window
    return covered


def measure(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if not line.isspace() and line]
    size = len(text)
    return (len(words), _without(text, _NOT_COUNTED), size - _without(text, b"#*$%&|<>"), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), size - _without(text, _CAPITALS), size - _without(text, b"!"))


def certified(rejected: int, good: int, limit: float, error_rate: float) -> bool:
    """Whether ``rejected`` of ``good`` or fewer would have at most the chance ``error_rate`` if the
    true share were ``limit``: the exact binomial test behind the Clopper-Pearson bound."""
    if not good or rejected > limit * good:
        return False
    term = math.exp(math.lgamma(good + 1) - math.lgamma(rejected + 1) - math.lgamma(good - rejected + 1)
                    + rejected * math.log(limit) + (good - rejected) * math.log1p(-limit))
    total, k = 0.0, rejected
    while k >= 0 and term > 1e-18 * (total or 1):
        total += term
        term *= k / (good - k + 1) * (1 - limit) / limit
        k -= 1
    return total <= error_rate


def choose_level(good: list[int], bad: list[int], limit: float, error_rate: float) -> int:
    """The level up to which a stratum rejects, -1 for none; ``good`` and ``bad`` count documents
    by the first level that would reject them, the last entry those that none would."""
    best, chosen, lost, caught = 0.0, -1, 0, 0
    for level in range(len(good) - 1):
        lost, caught = lost + good[level], caught + bad[level]
        if not certified(lost, sum(good), limit, error_rate):
            break
        gain = caught / max(1, sum(bad)) - lost / sum(good)
        if gain > best:
            best, chosen = gain, level
    return chosen


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", limit: float = FALSE_REJECTION,
                  error_rate: float = ERROR_RATE, also: tuple[str, ...] = ()) -> DataFrame:
    """Per document row: ``doc_id``, the columns named in ``also``, the measures, ``stratum, level`` (of
    its oddity), ``base_failed`` and ``kept``.

    Null texts have no words. A null stratum is a stratum of its own, as is one without labels, in
    which only the base rules reject. Labels that are null or belong to no document are not used,
    and a document with several labels counts once for each. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = map_texts(docs.select("doc_id", *also, F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                                     utf8().alias("text")), measure, MEASURES)
    shares = F.array(*(F.expr(f"cast(least({STEPS}, ceil({STEPS} * coalesce(try_divide({part}, {whole}), 0))) as int)")
                       for part, whole in SHARES.values()))
    measured = measured.withColumn("shares", shares).checkpoint()
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    marks = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    labelled = measured.where(~failed).join(marks, "doc_id").withColumn("half", F.pmod(F.xxhash64("doc_id"), F.lit(2)))

    # How many good documents of the first half have each value of each measure.
    seen = (labelled.where("half = 0 and quality = 1").select(F.posexplode("shares").alias("rule", "share"))
            .groupBy("rule", "share").count().collect())
    tails = _tail_levels([(row.rule, row.share, row["count"]) for row in seen])
    level = F.array_min(F.transform(F.sequence(F.lit(0), F.lit(len(SHARES) - 1)), lambda rule: F.element_at(
        F.element_at(F.lit(tails), rule + 1), F.element_at(F.col("shares"), rule + 1) + 1)))
    levels = labelled.where("half = 1").select("stratum", "quality", level.alias("level"))
    counts: dict[str, tuple[list[int], list[int]]] = defaultdict(lambda: ([0] * (len(LEVELS) + 1), [0] * (len(LEVELS) + 1)))
    for row in levels.groupBy("stratum", "quality", "level").count().collect():
        counts[row.stratum][row.quality == 0][row.level] += row["count"]
    chosen = [(name, choose_level(good, bad, limit, error_rate / len(counts))) for name, (good, bad) in counts.items()]
    cuts = docs.sparkSession.createDataFrame(chosen, "stratum string, cut int")
    return (measured.withColumn("level", level).join(cuts, "stratum", "left")
            .withColumn("kept", ~F.col("base_failed") & (F.col("level") > F.coalesce("cut", F.lit(-1))))
            .drop("shares", "cut"))


def _tail_levels(seen: list[tuple[int, int, int]]) -> list[list[int]]:
    """By measure and value in thousandths: the first level that rejects it."""
    counts = [[0] * (STEPS + 1) for _ in SHARES]
    for rule, share, count in seen:
        counts[rule][share] += count
    out = []
    for by_share in counts:
        total, above, levels = sum(by_share), 0, []
        for count in reversed(by_share):
            above += count
            tail = above / total if total else 1.0
            levels.append(next((i for i, level in enumerate(LEVELS) if tail <= level), len(LEVELS)))
        out.append(levels[::-1])
    return out


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document judged, thresholds selected on the labelled ones."""
    judged = judge_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "stratum", "level")
