"""The corpus pipeline on rows that share an id or have none."""

from __future__ import annotations

import random

import corpus_pipeline


def test_repeated_rows_and_null_ids(spark, scratch):
    rng = random.Random(3)
    once, unnamed, other, passage = (" ".join(f"w{rng.randint(0, 99999)}" for _ in range(90)) for _ in range(4))
    rows = [(1, once), (1, once), (None, unnamed), (None, unnamed), (None, "too short"), (None, passage), (1, other), (None, None)]
    docs = spark.createDataFrame([(i, text, None, None, 1) for i, text in rows],
                                 "doc_id long, text string, lang string, n_chars long, place int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
    assert docs.columns == ["doc_id", "text", "lang", "n_chars", "place"]
    assert sorted((row.doc_id or 0, row.text) for row in docs.collect()) == sorted([(1, once), (0, unnamed), (1, other)])


def test_no_documents(spark, scratch):
    for name, schema in {"documents": "doc_id long, text string, lang string", "labels": "doc_id long, quality int",
                         "benchmark": "item_id long, text string"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
