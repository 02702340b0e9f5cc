"""Runs whose outputs become valid all at once.

A run writes its datasets to a folder of its own, ``<root>/runs/<id>``. Only when all are complete does it
add one row to the manifest, ``<root>/manifest``, which names them and how many rows they have. Readers use
what the latest row of a run names: while a run is under way, and after it stopped midway, they see the
run before it, whole. A run that is repeated replaces its own outputs and no others. Folders that no row
names any more are left for the owner's retention rules; nothing here deletes data.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

MANIFEST_SCHEMA = "run string, version long, outputs array<struct<name: string, rows: long, path: string, format: string>>"


def new_folder() -> str:
    """Where a run writes, below the root."""
    return f"runs/{uuid.uuid4().hex}"


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).option("recursiveFileLookup", True).parquet(f"{root.rstrip('/')}/manifest")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MANIFEST_SCHEMA)


def publish(spark: SparkSession, root: str, runs: dict[str, Sequence[tuple[str, int, str, str]]]) -> None:
    """Makes the given outputs (``name, rows, path below the root, format``) the valid ones of each run.

    All rows are written as one file, which appears in one step, in a folder of its own, so that several runs
    may publish at once.
    """
    version = (_manifest(spark, root).agg(F.max("version")).first()[0] or 0) + 1
    rows = [(run, version, list(outputs)) for run, outputs in runs.items()]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.parquet(f"{root.rstrip('/')}/manifest/{uuid.uuid4().hex}")


def published(spark: SparkSession, root: str) -> DataFrame:
    """The valid outputs: ``run, name, rows, path, format``."""
    latest = _manifest(spark, root).groupBy("run").agg(F.max_by("outputs", "version").alias("outputs"))
    return latest.select("run", F.inline("outputs"))


def read_published(spark: SparkSession, root: str, name: str, run: str = "") -> DataFrame:
    """The valid output ``name`` of a run; ``FileNotFoundError`` if it has none."""
    found = published(spark, root).where((F.col("run") == run) & (F.col("name") == name)).first()
    if found is None:
        raise FileNotFoundError(f"no published {name} of run {run!r} in {root}")
    return spark.read.format(found.format).option("header", True).load(f"{root.rstrip('/')}/{found.path}")
