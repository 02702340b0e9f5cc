"""The corpus operators against brute force, the tokenizers' own libraries and held-out labels."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from stockcover.llm import decontaminate, likelihood, pieces, quality, sharding, simhash, toxicity
from tests.conftest import data_dir

ODD_TEXTS = ["", " ", "  a  b ", "a\nb\tc\n\n", "x　y▁z", "<s> </s> <0x41>", "\x00a", "é🙂 naïve", "ab" * 3000, " " * 50 + "x",
             "Don't stop-me now, 1234567890!", "ñandú über Straße", None]


@pytest.fixture(scope="module")
def texts(spark):
    found = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("text").toPandas()["text"]
    return [*ODD_TEXTS, *found[:60]]


def frame(spark, texts, **extra):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return docs.withColumns({name: F.lit(value) for name, value in extra.items()})


def test_encoding_equals_the_library(spark, texts):
    model = pieces.model_file()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in pieces.encode_documents(frame(spark, texts, ids="clash"), model).collect():
        want = library.encode(texts[row.doc_id] or "")
        assert row.ids == want
        assert row.decoded == library.decode(want)


def test_token_counts_equal_a_unigram_tokenizer(spark, texts):
    model = pieces.model_file()
    known = pieces.load(model)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    scores = [(known.pieces[i], library.get_score(i)) for i in range(len(known.pieces))]
    unigram = Tokenizer(models.Unigram(scores, 0, True))
    for row in pieces.count_tokens(frame(spark, texts), model).collect():
        text = texts[row.doc_id]
        assert row.n_tokens == (len(unigram.encode("▁" + text.replace(" ", "▁")).ids) if text else 0)


def test_fingerprint_groups_match_brute_force(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice("abcdefgh") * 3 for _ in range(60)) for _ in range(12)]
    texts = base + [text + " tail" for text in base] + [text.upper() for text in base[:3]] + [None, "", "one"]

    def bits(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(part, 42) for part in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    prints = [bits(text) for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    got = {row.doc_id: (row.fingerprint, row.component_id) for row in simhash.near_duplicate_groups(frame(spark, texts, node=1)).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in range(len(texts))}


def test_large_blocks_give_the_same_pairs():
    rng = np.random.default_rng(0)
    prints = np.unique(rng.integers(0, 1 << 14, 900).astype(np.uint64))
    pairs = [set(zip(*(side.tolist() for side in simhash._pairs(part, (1 << 14) - 1, 2)))) for part in (prints[:500],)]
    many = set(zip(*(side.tolist() for side in simhash._pairs(prints, (1 << 14) - 1, 2))))
    assert {pair for pair in many if max(pair) < 500} == pairs[0]


def test_benchmark_passages(spark):
    rng = random.Random(2)
    words = lambda n: [f"w{rng.randint(0, 99999)}" for _ in range(n)]
    items = [words(40), words(20), ["only", "three", "words"], []]
    texts = [" ".join(words(100) + items[0][5:25] + words(30)), ", ".join(items[1]).upper(), "Only-three WORDS here", " ".join(items[0][:12]),
             None, ""]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)] + [(9, None)], "item_id long, text string")
    for size in (1 << 20, 1):  # in one block, and an item at a time
        found = decontaminate.find_benchmark_passages(frame(spark, texts, items=0), benchmark, block_bytes=size).orderBy("doc_id").collect()
        assert [(row.n_words, row.n_hit, list(row["items"])) for row in found] == [
            (150, 20, ["0"]), (20, 20, ["1"]), (4, 3, ["2"]), (12, 0, []), (0, 0, []), (0, 0, [])]


@pytest.mark.parametrize("rows", [0, 7, 1003])
def test_shards_are_even_and_slots_gapless(spark, rows):
    docs = spark.range(rows).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text"), F.lit(1).alias("cell"))
    found = sharding.shard_rows(docs, 8).toPandas()
    counts = found.groupby("shard").size().reindex(range(8), fill_value=0)
    assert len(found) == rows and counts.max() - counts.min() <= 1
    assert all(sorted(part) == list(range(len(part))) for _, part in found.groupby("shard")["slot"])


def test_quality_measures_by_hand():
    assert quality.measure("a b c a b c\n\na b c\nÉ #x!".encode()) == (11, 13, 1, 0, 9, 3, 0, 1)
    assert quality.measure(b"x y\nx y\nx y") == (6, 6, 0, 2, 6, 3, 0, 0)


def test_certified_is_the_binomial_test():
    assert quality.certified(0, 149, 0.02, 0.05) and not quality.certified(0, 148, 0.02, 0.05)  # 0.98 ** 149 < 0.05
    assert not quality.certified(5, 149, 0.02, 0.05) and not quality.certified(0, 0, 0.02, 0.05)


def test_gradient_of_the_network():
    values = likelihood.start_values(np.ones(likelihood.WORDS)).astype(np.float64)
    line, at = likelihood.padded([np.random.default_rng(1).integers(0, likelihood.WORDS, 30).astype(np.int32)])
    slope = likelihood.slope(likelihood.unpack(values), line, at)
    score = lambda v: likelihood.log_probabilities(likelihood.unpack(v), line, at).mean()
    for place in np.flatnonzero(slope)[::400]:
        change = np.zeros_like(values)
        change[place] = 1e-5
        assert slope[place] == pytest.approx((score(values + change) - score(values - change)) / 2e-5, abs=1e-5)


def test_training_raises_the_likelihood_and_odd_rows_score(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    before, after = (likelihood.score_likelihood(docs, rounds).agg(F.sum("log_likelihood"), F.count("*")).first() for rounds in (0, 2))
    assert after[0] > before[0] and after[1] == docs.count()
    assert [tuple(row) for row in likelihood.score_likelihood(frame(spark, [None])).collect()] == [(0, 0, 0.0, None)]


@pytest.mark.parametrize("common", [likelihood.COMMON, 900])  # with 900, only the frequent words are common
def test_words_with_a_shared_number_have_their_own_probability(spark, monkeypatch, common):
    monkeypatch.setattr(likelihood, "COMMON", common)
    shared = lambda word: zlib.crc32(word.encode()) % (likelihood.WORDS - likelihood.FREQUENT)
    other = next(word for word in (f"typo{i}" for i in range(9999)) if shared(word) == shared("known"))
    often = " ".join(f"a{i}" for i in range(likelihood.FREQUENT))
    texts = [" ".join([often] * 20), "known " * 8, "known", other]
    scores = {row.doc_id: row.log_likelihood for row in likelihood.score_likelihood(frame(spark, texts), 0).collect()}
    assert scores[2] - scores[3] == pytest.approx(np.log(9), abs=1e-6)


def test_toxicity_of_held_out_documents(spark):
    scored = toxicity.toxicity_scores(spark, data_dir("sf0.1")).where("held_out")
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    table = scored.join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted")).collect()
    shares = {row.toxic: row[1] for row in table}
    assert shares[1] > 0.85 and shares[0] < 0.03


def test_toxicity_without_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [row.score for row in toxicity.score_toxicity(frame(spark, [None, "a"]), labels).collect()] == [0.0, 0.0]


def test_toxicity_of_labelled_texts_without_words(spark):
    # Made-up words stand for toxic ones.
    texts = [None, "", "one", *(f"badword {i} here" for i in range(8)), *(f"clean text {i}" for i in range(8)), None, ""]
    labels = spark.createDataFrame([(i, int("badword" in (text or ""))) for i, text in enumerate(texts[:-2])], "doc_id long, toxic int")
    scores = [row.score for row in toxicity.score_toxicity(frame(spark, texts, toxic=1, score="clash"), labels).orderBy("doc_id").collect()]
    assert min(scores[3:11]) > 0.5 > max(scores[:3] + scores[11:]) and scores[0] == scores[1] == scores[-1] == scores[-2]


def test_marginals_match_the_sum_over_all_taggings():
    rng = np.random.default_rng(9)
    weight, change = np.array([0.3, 1.5, -0.7]), rng.normal(size=(2, 2))
    line = [0, 1, 0, 0, 2, 1]
    total, toxic = 0.0, np.zeros(len(line))
    for tags in itertools.product((0, 1), repeat=len(line)):
        chance = np.exp(sum(change[a, b] + b * weight[signal] for a, b, signal in zip((0, *tags), tags, line)))
        total, toxic = total + chance, toxic + chance * np.array(tags)
    field = toxicity.Field([b"x", b"y"], weight, change)
    found = [(i, signal) for i, signal in enumerate(line) if signal]
    assert field.marginals(found, len(line)) == pytest.approx([toxic[i] / total for i, _ in found])


def test_a_threshold_rejects_bad_documents(spark):
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    texts = [" ".join((word().upper() if i % 4 == 0 else word()) for _ in range(60)) for i in range(3000)]  # every fourth text is shouted
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(2000)], "doc_id long, quality int")
    judged = quality.judge_quality(frame(spark, texts, lang="en"), labels).collect()
    kept = {row.doc_id for row in judged if row.kept}
    assert not any(i % 4 == 0 for i in kept) and len(kept) > 0.97 * 2250 and not any(row.base_failed for row in judged)


def test_quality_without_labels_keeps_what_the_base_rules_keep(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    long = " ".join(f"w{i}" for i in range(60))
    judged = quality.judge_quality(frame(spark, [None, long, "a b c " * 30, "short"], lang=None, cut="clash"), labels).orderBy("doc_id")
    assert [row.kept for row in judged.collect()] == [False, True, False, False]


def test_model_path_comes_from_the_environment():
    assert pieces.model_file() == pieces.model_file(os.environ["TOKENIZER_DIR"])


def test_rounds_mask_every_place_once():
    at = np.arange(2, 50_000)
    parts = [likelihood.masked(at, turn, 3) for turn in range(3)]
    assert sorted(np.concatenate(parts)) == at.tolist() and min(map(len, parts)) > 0.3 * len(at)
