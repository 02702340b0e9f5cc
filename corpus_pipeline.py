"""Prepares a text corpus for training: from raw documents to token digests.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; ``run`` writes it as Parquet
below the shared checkpoint folder and reads it back as the next stage's ``docs``. A stage that is
lost with its executors starts again from the written output of the one before. All but the last
return the columns of ``documents``. ``docs`` is read from Parquet files as it is: stages know a row by
its file and place there, so ids may be null or occur more than once. Further columns may have any names and
stay as they are, and without documents every stage returns none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stockcover.llm import decontaminate, pieces, quality, simhash, suffix_dedup
from stockcover.llm.texts import table
from stockcover.session import checkpoint_root


def _placed(docs: DataFrame, *columns: str) -> DataFrame:
    """Of each document the ``columns`` that a stage needs, and ``place``, which no two rows share and every
    read gives alike."""
    return docs.select(*columns, F.struct("_metadata.file_path", "_metadata.row_index").alias("place"))


def _keep(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The documents whose ``place`` is in ``places``, with all their columns, whatever these are called."""
    whole = docs.select(F.struct("*").alias("document"), F.struct("_metadata.file_path", "_metadata.row_index").alias("place"))
    return whole.join(places.select("place"), "place", "left_semi").select("document.*")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    judged = quality.judge_quality(_placed(docs, "doc_id", "lang", "text"), table(spark, data_dir, "labels"), also=("place",))
    return _keep(docs, judged.where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each near-duplicate group: the smallest id, null ids last, and of equal ids the first place."""
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place")
    groups = simhash.near_duplicate_groups(_placed(docs, "doc_id", "text").select(order.alias("doc_id"), "text"))
    return _keep(docs, groups.where("doc_id.place = component_id.place").select("doc_id.place"))


@F.pandas_udf(StringType())
def _decode(texts):
    return texts.map(lambda text: None if text is None else bytes(text).decode("utf-8", "ignore"))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without long strings that occur more than once; characters cut in half go too."""
    cut = suffix_dedup.remove_repeated_strings(docs)
    text = F.when(F.col("result.n_removed") == 0, F.col("document.text")).otherwise(_decode("result.kept"))
    kept = cut.select("document", text.alias("text"))
    columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*(columns.get(name, F.col("document").getField(name)).alias(name) for name in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that aren't contaminated by benchmark passages."""
    placed = _placed(docs, "text").select(F.col("place").alias("doc_id"), "text")
    report = decontaminate.contamination(placed, table(spark, data_dir, "benchmark"))
    return _keep(docs, report.where("not contaminated").select(F.col("doc_id").alias("place")))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token counts and digests of the remaining texts."""
    return pieces.encoding_digests(docs, pieces.model_file(), forget=True)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("benchmark passages", drop_contaminated),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
