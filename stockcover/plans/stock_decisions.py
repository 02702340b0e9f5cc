"""Decisions on stock: what matters most, what may run out, where to keep it and where it still lies."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcover.functions.measures import zero_if_null
from stockcover.operators.ordering import ROW_ORDER
from stockcover.plans.catalogue import linked_product_groups
from stockcover.plans.coverage import first_listing_stock, valid_sales_lines
from stockcover.plans.trends import daily_units_by_product
from stockcover.session import ensure_checkpoint_dir

HISTORY_DAYS = 90
MOST_STEPS = 1 << 22  # of a demand distribution; beyond, units are counted in larger steps


def _valid(sales: DataFrame, *columns: str) -> DataFrame:
    names = (ROW_ORDER, "product_id", "units", "amount", *columns)
    return valid_sales_lines(sales.select(*[c for c in names if c in sales.columns])).where(F.col("product_id").isNotNull())


def sales_value_classes(sales: DataFrame, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """All sold products ranked by sales value (ties by id), with their running share of all value:
    class A brings the first ``a_share`` of it, B the next up to ``b_share``, C the rest.

    Products are sorted by ranges of value. Rank and running sum start in each range from the totals of
    the ranges before it, a table of one row per range, so no task sees all products. Sums are in
    hundredths and exact.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    order = [F.desc("cents"), F.asc("product_id")]
    products = _valid(sales).groupBy("product_id").agg(F.rint(F.sum("amount") * 100).cast("long").alias("cents"))
    ranged = products.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = ranged.groupBy("range").agg(F.count("*").alias("products"), F.sum("cents").alias("value")).select(
        "range", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"earlier_{c}") for c in ("products", "value")),
        F.sum("value").over(everything).alias("total"))
    within = Window.partitionBy("range").orderBy(*order)
    running = F.sum("cents").over(within.rowsBetween(Window.unboundedPreceding, 0))
    ranked = (ranged.select("*", F.row_number().over(within).alias("place"), running.alias("running")).join(ranges, "range")
              .withColumn("sum", F.col("earlier_value") + F.col("running")))
    better = F.coalesce(F.try_divide(F.col("sum") - F.col("cents"), "total"), F.lit(0.0))
    return ranked.select(
        (F.col("earlier_products") + F.col("place")).alias("rank"), "product_id", (F.col("cents") / 100).alias("amount"),
        F.coalesce(F.try_divide("sum", "total"), F.lit(1.0)).alias("cumulative_share"),
        F.when(better < a_share, "A").when(better < b_share, "B").otherwise("C").alias("class"))


def stock_allocation_by_location(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Each product's stock in whole units, split over the locations that sell it in proportion to their units.

    A location gets the whole part of its quota; units left over go to the largest fractions, ties to the
    smaller location. Products without a whole unit of stock are left out. There is one row per product and
    location before anything is ranked, so a best seller is no larger than its number of locations.
    """
    sold = _valid(sales, "location_id").where(F.col("location_id").isNotNull()).groupBy("product_id", "location_id").agg(F.sum("units").alias("units"))
    stock = first_listing_stock(inventory).select("product_id", F.floor("stock").alias("stock")).where("stock >= 1")
    of_product = Window.partitionBy("product_id")
    quota = F.round(F.col("stock") * F.col("units") / F.sum("units").over(of_product), 6)
    shares = sold.join(stock, "product_id").withColumn("quota", quota).withColumn("whole", F.floor("quota"))
    largest = of_product.orderBy(F.round((F.col("quota") - F.col("whole")) * 1_000_000).desc(), "location_id")
    left_over = F.col("stock") - F.sum("whole").over(of_product)
    extra = (F.row_number().over(largest) <= left_over).cast("long")
    return shares.select("product_id", "location_id", "units", "quota", (F.col("whole") + extra).alias("allocated"))


def linked_stock_cover(sales: DataFrame, master: DataFrame, inventory: DataFrame) -> DataFrame:
    """Products that sold, are out of stock, and whose item has stock under another product id.

    An out-of-stock product is never one of its group's ids with stock, so one summary per group of
    linked ids serves all its members, however many there are.
    """
    stock = first_listing_stock(inventory).where(F.col("product_id").isNotNull()).select("product_id", "stock")
    groups = linked_product_groups(master).select(F.col("fns").alias("product_id"), "group_id")
    best = F.min(F.struct((-F.col("stock")).alias("less"), "product_id"))
    sources = (groups.join(stock.where("stock > 0"), "product_id").groupBy("group_id")
               .agg(F.count("*").alias("sources"), F.sum("stock").alias("linked_stock"), best.alias("best")))
    sold = _valid(sales).groupBy("product_id").agg(F.sum("units").alias("units"))
    out_of_stock = sold.join(stock, "product_id", "left").where(zero_if_null("stock") == 0).drop("stock")
    return out_of_stock.join(groups, "product_id").join(sources, "group_id").select(
        "product_id", "group_id", "units", "sources", "linked_stock", F.col("best.product_id").alias("source_product_id"),
        (-F.col("best.less")).alias("source_stock"))


def chance_of_reaching(values: np.ndarray, days: np.ndarray, draws: int, stock: float) -> float:
    """The chance that ``draws`` independent days sell ``stock`` units or more, where ``days[i]`` of the days
    known sold ``values[i]``. The distribution of the sum is a power of that of one day."""
    if stock <= 0:
        return 1.0
    scale = next((s for s in (1, 10, 100) if (values * s == np.rint(values * s)).all()), 1000)
    steps, wanted = np.rint(values * scale), np.ceil(round(stock * scale, 6))
    if draws * steps.max() < wanted:
        return 0.0
    coarser = max(1.0, draws * steps.max() / MOST_STEPS)
    steps, wanted = np.rint(steps / coarser).astype(int), int(np.ceil(wanted / coarser))
    size = draws * int(steps.max()) + 1
    one_day = np.bincount(steps, days / days.sum(), size)
    width = 1 << (size - 1).bit_length()
    total = np.fft.irfft(np.fft.rfft(one_day, width) ** draws, width)
    return float(np.clip(total[wanted:size].sum(), 0, 1))


def _risks(horizon: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = []
            for stock, history in zip(batch.column("stock").to_pylist(), batch.column("history").to_pylist()):
                days = np.array([day["days"] for day in history])
                values = np.array([0.0, *(day["units"] for day in history)])
                chances.append(chance_of_reaching(values, np.r_[HISTORY_DAYS - days.sum(), days], horizon, stock))
            yield pa.RecordBatch.from_arrays([batch.column("product_id"), batch.column("mean_daily_units"), batch.column("stock"), pa.array(chances, pa.float64())],
                                             names=["product_id", "mean_daily_units", "stock", "stockout_probability"])
    return run


def stockout_risk(sales: DataFrame, files: DataFrame, inventory: DataFrame, horizon: int = 7) -> DataFrame:
    """The chance that each product's stock is sold within ``horizon`` days, if each is like one of its last
    90 days (those up to the latest period's end). Coverage in days shows only the average.

    A product's history reaches the calculation as its different daily units and how often each occurred.
    Without stock the chance is 1.
    """
    if isinstance(horizon, bool) or not isinstance(horizon, int) or horizon < 1:
        raise ValueError(f"horizon must be a whole number of days, got {horizon!r}")
    end = files.agg(F.max("period_end")).first()[0]
    columns = "product_id string, mean_daily_units double, stock double, stockout_probability double"
    if end is None:
        return sales.sparkSession.createDataFrame([], columns)
    recent = sales.where(F.col("sale_date").between(end - timedelta(days=HISTORY_DAYS - 1), end) & F.col("product_id").isNotNull())
    days = daily_units_by_product(recent).where("units > 0").groupBy("product_id", "units").agg(F.count("*").alias("days"))
    history = days.groupBy("product_id").agg((F.sum(F.col("units") * F.col("days")) / HISTORY_DAYS).alias("mean_daily_units"),
                                             F.collect_list(F.struct("units", "days")).alias("history"))
    stock = first_listing_stock(inventory).select("product_id", "stock")
    rows = history.join(stock, "product_id", "left").select("product_id", "mean_daily_units", zero_if_null("stock").alias("stock"), "history")
    return rows.mapInArrow(_risks(horizon), columns)
