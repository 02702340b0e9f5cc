"""A history of product coverage by sales period, filled and refilled period by period.

Each backfill computes any number of periods in one pass over the archive and writes a folder per period;
the manifest of ``sinks.runs`` then names the valid folder of each. Which periods are filled, in what order
and how often therefore never shows in the table. The band of the period before is looked up on reading.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcover.functions.measures import coverage_band, daily_run_rate, days_of_coverage
from stockcover.operators.ordering import ROW_ORDER
from stockcover.plans.coverage import first_listing_stock, valid_sales_lines
from stockcover.plans.trends import sales_periods
from stockcover.sinks import runs

HISTORY_SCHEMA = ("period_start date, days int, product_id string, units double, amount double, drr double, stock double, "
                  "doc double, band string")


def period_coverage(sales: DataFrame, files: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per sales period and product with valid lines: units, run rate and how long today's stock would last.
    A line belongs to the period of the file that carried it."""
    period_of = files.select("file_id", "period_start", F.col("days").cast("int").alias("days")).distinct()
    lines = valid_sales_lines(sales.select(ROW_ORDER, "file_id", "product_id", "units", "amount")).where(F.col("product_id").isNotNull())
    sums = lines.groupBy("file_id", "product_id").agg(F.sum("units").alias("units"), F.sum("amount").alias("amount"))
    sold = sums.join(period_of, "file_id").groupBy("period_start", "days", "product_id").agg(F.sum("units").alias("units"), F.sum("amount").alias("amount"))
    stock = first_listing_stock(inventory).select("product_id", "stock")
    out = sold.join(stock, "product_id", "left").withColumn("drr", daily_run_rate("units", "days")).withColumn("doc", days_of_coverage("stock", "drr"))
    return out.select("period_start", "days", "product_id", "units", "amount", "drr", "stock", "doc", coverage_band("doc").alias("band"))


def backfill_coverage_history(sales: DataFrame, files: DataFrame, inventory: DataFrame, root: str,
                              periods: Sequence[tuple[date, int]] | None = None, only_missing: bool = False) -> int:
    """Fills the history at ``root`` for ``periods`` (start and days; default: all of ``files``) and returns how many
    were filled. With ``only_missing``, periods that are there already stay as they are: this goes on where
    an earlier call stopped."""
    spark = sales.sparkSession
    known = [(row.period_start, row.days) for row in sales_periods(files).collect()]
    wanted = {f"{start}/{days}": (start, days) for start, days in known if periods is None or (start, days) in periods}
    if only_missing:
        for row in runs.published(spark, root).select("run").distinct().collect():
            wanted.pop(row.run, None)
    if not wanted:
        return 0
    chosen = files.join(spark.createDataFrame(list(wanted.values()), "period_start date, days int"), ["period_start", "days"], "left_semi")
    own = sales.join(chosen.select("file_id").distinct(), "file_id", "left_semi")
    folder = runs.new_folder()
    covered = period_coverage(own, chosen, inventory).withColumn("period", F.concat_ws("_", "period_start", "days"))
    covered.write.partitionBy("period").parquet(f"{root.rstrip('/')}/{folder}")
    written = spark.read.schema(f"{HISTORY_SCHEMA}, period string").parquet(f"{root.rstrip('/')}/{folder}").groupBy("period").count()
    rows = {row.period: row["count"] for row in written.collect()}
    entries = {run: (f"{start}_{days}", rows.get(f"{start}_{days}", 0)) for run, (start, days) in wanted.items()}
    runs.publish(spark, root, {run: [("coverage", count, f"{folder}/period={period}", "parquet")] for run, (period, count) in entries.items()})
    return len(wanted)


def coverage_history(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """The history with ``previous_band``, the product's band in the period just before, if it has a row there."""
    paths = [f"{root.rstrip('/')}/{row.path}" for row in runs.published(spark, root).where("rows > 0").collect()]
    rows = spark.read.schema(HISTORY_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], HISTORY_SCHEMA)
    numbered = rows.join(sales_periods(files), ["period_start", "days"])
    before = numbered.select((F.col("period_no") + 1).alias("period_no"), "product_id", F.col("band").alias("previous_band"))
    return numbered.join(before, ["period_no", "product_id"], "left").select(*rows.columns, "previous_band")
