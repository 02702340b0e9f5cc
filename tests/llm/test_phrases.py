"""Phrase counts and collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stockcover.llm import phrases

SCHEMA = "lang string, text string"
ODD_TEXTS = [("en", None), (None, ""), ("en", " . ,, \n"), (None, "A\tb A b"), ("en", "\x00 é É\x0b\x0cx"), ("en", "one word" * 3000),
             ("und", "a b a b"), ("en", "the end")]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(12)]
    made = [(rng.choice(["en", "de", None]), "".join(rng.choice(words[:rng.choice([3, 12])]) + rng.choice([" ", " ", "  ", " ", ". ", "\n"])
                                                    for _ in range(rng.randint(1, 150)))) for _ in range(60)]
    return [*ODD_TEXTS, *made, *made[:2]]


def all_phrases(texts, longest):
    """Counts of all phrases as tuples of words, per language, the empty phrase standing for all words."""
    found = defaultdict(Counter)
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    for lang, text in texts:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            found[lang or "und"][()] += len(words)
            found[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    return found


@pytest.mark.parametrize("shard, longest", [(phrases.SHARD_BYTES, 3), (500, 4)])  # in one shard, and in many
def test_phrase_counts(spark, monkeypatch, texts, shard, longest):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard)
    docs = spark.createDataFrame(texts, SCHEMA).withColumns({"phrase": F.lit("clash"), "count": F.lit(1)})
    got = {(row.lang, row.phrase): (row["count"], row.left, row.right) for row in phrases.phrase_counts(docs, longest, 5).collect()}
    want = {}
    for lang, found in all_phrases(texts, longest + 1).items():
        left, right = Counter(), Counter()
        for phrase, times in found.items():
            left[phrase[1:]] += times * (len(phrase) > 1)
            right[phrase[:-1]] += times * (len(phrase) > 1)
        want |= {(lang, " ".join(p)): (times, left[p], right[p]) if p else (times, 0, 0)
                 for p, times in found.items() if len(p) <= longest and (times >= 5 or not p)}
    assert got == want


@pytest.mark.parametrize("per_language", [phrases.PER_LANGUAGE, 7])
def test_collocations(spark, texts, per_language):
    got = phrases.score_collocations(phrases.phrase_counts(spark.createDataFrame(texts, SCHEMA)), per_language=per_language).collect()
    want = []
    for lang, times in all_phrases(texts, 3).items():
        candidates = {p: a for p, a in times.items() if len(p) > 1 and a >= 10}
        inside = {part for p, a in candidates.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * times[part]}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, cut = min((10 ** 6 * a * a // (times[p[:k]] * times[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p), times[p[:cut]], times[p[cut:]]))
        want += [(lang, rank, p, -a, l, r, times[()], -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:per_language], 1)]
    assert sorted(tuple(row)[:8] for row in got) == sorted(want) and want


def test_scores_of_very_large_counts(spark):
    rows = [("en", "", 0, 10 ** 15), ("en", "a", 1, 3 * 10 ** 14), ("en", "b", 1, 4 * 10 ** 14), ("en", "a b", 2, 2 * 10 ** 14)]
    counts = spark.createDataFrame(rows, "lang string, phrase string, words int, count long").withColumns({"left": F.lit(0), "right": F.lit(0)})
    assert [row.score for row in phrases.score_collocations(counts).collect()] == [333333]


def test_no_documents(spark):
    assert phrases.score_collocations(phrases.phrase_counts(spark.createDataFrame([], SCHEMA))).count() == 0
