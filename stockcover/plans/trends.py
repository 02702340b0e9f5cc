"""Run-rate trends by business day of sale and by sales period.

Daily units are the pre-aggregate every trend starts from: one row per product and day, which
bounds each product's window partition by the number of calendar days rather than by its
number of sales lines, however much a best seller dominates the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcover.functions.measures import clean_units, round2
from stockcover.operators.ordering import ROW_ORDER, distinct_lines
from stockcover.plans.rollups import sales_files

LINES_PER_TASK = 250_000


def daily_units_by_product(sales: DataFrame) -> DataFrame:
    """Units and line count per product and sale day (copies once, late lines on their own
    day); the null product id is a key like any other.

    The lines are counted first, so that a task looks for copies among ``LINES_PER_TASK`` lines, however long the feed.
    """
    tasks = max(sales.count() // LINES_PER_TASK + 1, sales.sparkSession.sparkContext.defaultParallelism)
    lines = distinct_lines(sales.select(ROW_ORDER, "product_id", "sale_date", "units"), tasks)
    return lines.groupBy("product_id", "sale_date").agg(
        F.sum(clean_units("units")).alias("units"), F.count("*").alias("lines"))


def rolling_run_rate(daily: DataFrame, window_days: int = 7) -> DataFrame:
    """Trailing ``window_days`` units and run rate per product, for every day it sold.

    The frame is a range over the day number, so days without lines count as 0 without being
    materialised.
    """
    rows = daily.where(F.col("product_id").isNotNull()).withColumn("_day", F.unix_date("sale_date"))
    frame = Window.partitionBy("product_id").orderBy("_day").rangeBetween(-(window_days - 1), 0)
    out = rows.withColumn("units_7d", F.sum("units").over(frame))
    return out.select("product_id", "sale_date", "units_7d",
                      round2(F.col("units_7d") / F.lit(float(window_days))).alias("drr_7d"))


def sales_periods(files: DataFrame) -> DataFrame:
    """Distinct sales periods (start, length) of the manifest with a running period number.

    The periods table has one row per calendar period, so numbering it needs no partitioning.
    """
    periods = (sales_files(files).select("period_start", F.col("days").cast("int").alias("days"))
               .where(F.col("period_start").isNotNull() & F.col("days").isNotNull()).distinct())
    return periods.withColumn("period_no", F.row_number().over(Window.orderBy("period_start", "days")))


def period_run_rate_change(sales: DataFrame, files: DataFrame) -> DataFrame:
    """Per product and sales period: units, DRR and the previous period's DRR.

    Lines are first reduced to daily units per product; each period is expanded to its days
    (a calendar-sized table) so that lines find their period by an equi-join on the day.
    ``prev_drr`` is 0 when the product had no units in the preceding period and null in the
    first period.
    """
    periods = sales_periods(files)
    period_days = periods.select(
        "period_start", "days", "period_no",
        F.explode(F.sequence(F.col("period_start"), F.date_add("period_start", F.col("days") - 1))).alias("sale_date"))
    daily = daily_units_by_product(sales).where(F.col("product_id").isNotNull())
    per_period = (daily.join(period_days, "sale_date")
                  .groupBy("product_id", "period_start", "days", "period_no")
                  .agg(F.sum("units").alias("units"))
                  .where(F.col("units") > 0)
                  .withColumn("drr", round2(F.col("units") / F.col("days"))))
    by_product = Window.partitionBy("product_id").orderBy("period_no")
    prev_no = F.lag("period_no").over(by_product)
    prev_drr = F.lag("drr").over(by_product)
    out = per_period.withColumn("_prev_no", prev_no).withColumn("_prev_drr", prev_drr)
    prev = (F.when(F.col("period_no") == 1, F.lit(None).cast("double"))
            .when(F.col("_prev_no") == F.col("period_no") - 1, F.col("_prev_drr"))
            .otherwise(F.lit(0.0)))
    return out.select("product_id", "period_start", "units", "drr", prev.alias("prev_drr"))
