"""Removal of repeated strings and word sequences against brute force, and the suffix order itself."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockcover.llm import anchor_dedup, suffix_dedup, suffixes


def without_repeats(items: list, length: int) -> list[list]:
    """What is left of each sequence by counting every window."""
    times = Counter(tuple(x[i:i + length]) for x in items for i in range(len(x) - length + 1))
    out = []
    for x in items:
        covered = {j for i in range(len(x) - length + 1) if times[tuple(x[i:i + length])] > 1 for j in range(i, i + length)}
        out.append([part for i, part in enumerate(x) if i not in covered])
    return out


@pytest.mark.parametrize("spill", [False, True])
def test_suffix_order_matches_sorting(monkeypatch, spill):
    monkeypatch.setattr(suffixes, "SORTED_DIRECTLY", 4)  # recursion on short texts
    if spill:
        monkeypatch.setattr(suffixes, "IN_MEMORY", 64)
        monkeypatch.setattr(suffixes, "PIECE", 7)
    rng = random.Random(1)
    for _ in range(150):
        text = bytes(rng.choice(b"abcd"[:rng.randint(1, 4)]) for _ in range(rng.randint(1, 80)))
        got = np.concatenate(list(suffixes.sorted_suffixes(np.frombuffer(text, np.uint8), 6))).tolist()
        assert sorted(got) == list(range(len(text)))
        assert [text[i:i + 6] for i in got] == sorted(text[i:i + 6] for i in range(len(text)))


def kept_parts(result) -> dict:
    return {row.doc_id: bytes(row.kept) for row in result.select("document.doc_id", "result.kept").collect()}


@pytest.mark.parametrize("length", [5, 40])
def test_repeated_strings(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choice("abcé") for _ in range(rng.randint(0, 80))) for _ in range(40)]
    texts += [texts[3] + "x" + texts[4], texts[5] * 3, None, "", texts[7], "a" * 100]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("row", F.lit("clash"))
    want = without_repeats([(text or "").encode() for text in texts], length)
    assert kept_parts(suffix_dedup.remove_repeated_strings(docs, length)) == {i: bytes(w) for i, w in enumerate(want)}
    assert suffix_dedup.remove_repeated_strings(docs.limit(0), length).count() == 0


@pytest.mark.parametrize("window", [3, 35])
def test_repeated_words(spark, window):
    rng = random.Random(window)
    words = lambda n: [str(rng.randint(0, 9 if window < 9 else 999)) for _ in range(n)]
    shared = [words(window + 5) for _ in range(6)]
    texts = [" ".join(words(rng.randint(0, 30)) + rng.choice(shared)[rng.randint(0, 8):] + words(4) + rng.choice(shared))
             for _ in range(40)]
    texts += [texts[5] + "\n" + texts[5], None, "", texts[7], "a " * 100]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("anchor", F.lit("clash"))
    want = without_repeats([(text or "").encode().split() for text in texts], window)
    assert kept_parts(anchor_dedup.remove_repeated_words(docs, window)) == {i: b" ".join(w) for i, w in enumerate(want)}


def test_phrases_repeated_inside_a_short_text(spark):
    phrase = [f"w{i}" for i in range(7)]
    items = [phrase * 5, [f"v{i % 9}" for i in range(48)], [f"u{i % 16}" for i in range(36)]]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "doc_id long, text string")
    want = without_repeats(items, 35)
    assert want[0] == items[0]  # a single window
    assert kept_parts(anchor_dedup.remove_repeated_words(docs, 35)) == {i: " ".join(w).encode() for i, w in enumerate(want)}
    twice = spark.createDataFrame([(0, " ".join(words)) for words in (items[0], items[0])], "doc_id long, text string")
    assert kept_parts(anchor_dedup.remove_repeated_words(twice, 35)) == {0: b""}


def test_covers_take_any_two_positions_to_a_shared_anchor():
    for period, cover in anchor_dedup.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
