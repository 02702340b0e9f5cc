"""A keyed current-master table where the earliest entry of each product wins.

The table holds one row per key, in ``BUCKETS`` parts by a hash of the key. A merge finds the batch rows
that beat the current entry of their key (no entry yet, or a lower ``row_no``) and rewrites only the parts
that hold these keys; all become valid at once (see ``sinks.runs``). Merging the same rows again, in any
batch order, changes nothing, so repeated and replayed batches are harmless. One merge runs at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcover.operators.ordering import ROW_ORDER, first_row_per_key
from stockcover.operators.validation import REQUIRED_COLUMNS, MissingColumnsError, missing_columns
from stockcover.session import ensure_checkpoint_dir
from stockcover.sinks import runs

MASTER_TABLE_COLUMNS = ("fns", "master_row_no", "brand", "brand_manager", "vendor_sku", "product_name",
                        "cp", "category")
_SCHEMA = ", ".join(f"{c} {'bigint' if c == 'master_row_no' else 'string'}" for c in MASTER_TABLE_COLUMNS)
BUCKETS = 64  # fixed for the life of a table


def current_master(spark: SparkSession, path: str, buckets: list[int] | None = None) -> DataFrame:
    """The current master: one row per key with the earliest entry merged so far (of some ``buckets`` only)."""
    parts = runs.published(spark, path)
    if buckets is not None:
        parts = parts.where(F.col("run").isin([str(bucket) for bucket in buckets]))
    paths = [f"{path.rstrip('/')}/{row.path}" for row in parts.collect()]
    return spark.read.schema(_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], _SCHEMA)


def merge_master_batch(batch: DataFrame, path: str) -> int:
    """Merges one batch of master rows into the keyed table at ``path``; returns how many
    entries it changed or added. The earliest row of each key (null included) wins."""
    missing = missing_columns(batch, REQUIRED_COLUMNS["product_master"])
    if missing:
        raise MissingColumnsError({"product_master": missing})
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    values = [F.col(c) if c in batch.columns else F.lit(None).cast("string").alias(c) for c in MASTER_TABLE_COLUMNS[2:]]
    rows = batch.select("fns", F.col(ROW_ORDER).alias("master_row_no"), *values)
    firsts = first_row_per_key(rows, "fns", order="master_row_no")
    known = current_master(spark, path).select(F.col("fns").alias("_fns"), F.col("master_row_no").alias("_known"))
    winners = (firsts.join(known, F.col("fns").eqNullSafe(F.col("_fns")), "left")
               .where(F.col("_known").isNull() | (F.col("master_row_no") < F.col("_known"))).drop("_fns", "_known")
               .withColumn("bucket", F.pmod(F.xxhash64("fns"), F.lit(BUCKETS)).cast("int")).checkpoint())
    changed = {row.bucket: row["count"] for row in winners.groupBy("bucket").count().collect()}
    if not changed:
        return 0
    touched = current_master(spark, path, list(changed)).withColumn("bucket", F.pmod(F.xxhash64("fns"), F.lit(BUCKETS)).cast("int"))
    merged = first_row_per_key(touched.unionByName(winners), "fns", order="master_row_no")
    folder = runs.new_folder()
    merged.repartition("bucket").write.partitionBy("bucket").parquet(f"{path.rstrip('/')}/{folder}")
    sizes = spark.read.parquet(f"{path.rstrip('/')}/{folder}").groupBy("bucket").count().collect()
    runs.publish(spark, path, {str(row.bucket): [("entries", row["count"], f"{folder}/bucket={row.bucket}", "parquet")] for row in sizes})
    return sum(changed.values())
