"""What past demand says about buying: orders needed now, sales lost in gaps, and ordering rules replayed."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcover.functions.measures import DEFAULT_DAYS, clean_units, daily_run_rate, parse_number, round2, zero_if_null
from stockcover.operators.lookups import master_first_rows
from stockcover.operators.ordering import ROW_ORDER, distinct_lines
from stockcover.operators.validation import validate_days
from stockcover.plans.coverage import first_listing_stock, valid_sales_lines
from stockcover.plans.trends import daily_units_by_product

COVER_DAYS = (15, 30, 45, 60, 90)


def _whole_number(name: str, value: int) -> int:
    if isinstance(value, bool) or not isinstance(value, int) or value < 1:
        raise ValueError(f"{name} must be a whole number above 0, got {value!r}")
    return value


def purchase_plan(sales: DataFrame, master: DataFrame, inventory: DataFrame, days: int = DEFAULT_DAYS, cover_days: int = 30) -> DataFrame:
    """Units to buy of each sold product, and their cost, so that its stock lasts ``cover_days`` at the run rate of
    the period. Unknown stock counts as none, and negative stock is made up for."""
    validate_days(days)
    _whole_number("cover_days", cover_days)
    lines = valid_sales_lines(sales.select(*[c for c in (ROW_ORDER, "product_id", "units", "amount") if c in sales.columns]))
    sold = lines.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.sum("units").alias("units"))
    stock = first_listing_stock(inventory).select("product_id", "stock")
    wanted = (sold.join(stock, "product_id", "left").withColumn("drr", daily_run_rate("units", days)).withColumn("stock", zero_if_null("stock"))
              .withColumn("order_units", F.ceil(round2(F.col("drr") * cover_days - F.col("stock")))).where("order_units > 0"))
    details = master_first_rows(master, ["vendor_sku", "brand", "brand_manager", "cp"]).withColumnRenamed("fns", "product_id")
    return wanted.join(details, "product_id", "left").withColumn("unit_cost", parse_number("cp")).select(
        "product_id", "vendor_sku", "brand", "brand_manager", "drr", "stock", "order_units", "unit_cost",
        round2(F.col("order_units") * F.col("unit_cost")).alias("order_cost"))


def lost_sales_estimate(sales: DataFrame, days: int = DEFAULT_DAYS, min_units: float = 10) -> DataFrame:
    """Gaps in a product's daily sales with what it would have sold in them at the run rate of the ``days`` days
    before, if that is ``min_units`` or more.

    Only days with sales are rows; a gap is what lies between two of them. A product has one row per day at most,
    so the windows stay small however much it sells.
    """
    validate_days(days)
    lines = distinct_lines(sales.select(ROW_ORDER, "product_id", "sale_date", "units", "amount").where(F.col("product_id").isNotNull()))
    amount = F.when(parse_number("amount") > 0, parse_number("amount"))
    priced = F.when(amount.isNotNull(), clean_units("units"))
    daily = lines.where(clean_units("units") > 0).groupBy("product_id", F.unix_date("sale_date").alias("day")).agg(
        F.sum(clean_units("units")).alias("units"), F.sum(amount).alias("amount"), F.sum(priced).alias("priced"))
    by_day = Window.partitionBy("product_id").orderBy("day")
    before = by_day.rangeBetween(1 - days, 0)
    gaps = daily.select("product_id", "day", (F.lead("day").over(by_day) - F.col("day") - 1).alias("gap_days"),
                        round2(F.sum("units").over(before) / days).alias("drr"),
                        (F.sum("amount").over(before) / F.sum("priced").over(before)).alias("avg_price"))
    lost = gaps.where("gap_days > 0").withColumn("lost_units", round2(F.col("drr") * F.col("gap_days"))).where(F.col("lost_units") >= min_units)
    return lost.select("product_id", F.date_from_unix_date(F.col("day") + 1).alias("first_day"), F.date_from_unix_date(F.col("day") + F.col("gap_days")).alias("last_day"),
                       "gap_days", "drr", "lost_units", "avg_price", (F.col("lost_units") * F.col("avg_price")).alias("lost_value"))


def replay(demand: np.ndarray, cover_days: np.ndarray, days: int, lead_days: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lost units, days with lost units and mean stock, per product (row of daily ``demand``) and coverage target."""
    two_places = lambda x: np.rint(x * 100) / 100
    total = np.pad(np.cumsum(demand, axis=1), ((0, 0), (1, 0)))
    rate = two_places((total[:, days:] - total[:, :-days]) / days)  # column i: of the days up to i + days - 1
    stock = np.ceil(two_places(rate[:, :1] * cover_days))
    coming = [np.zeros_like(stock) for _ in range(lead_days)]
    lost, short, kept = np.zeros_like(stock), np.zeros_like(stock), np.zeros_like(stock)
    for day in range(days, demand.shape[1]):
        stock = stock + coming.pop(0)
        missed = np.maximum(demand[:, day:day + 1] - stock, 0)
        stock = np.maximum(stock - demand[:, day:day + 1], 0)
        lost, short, kept = lost + missed, short + (missed > 0), kept + stock
        coming.append(np.maximum(np.ceil(two_places(rate[:, day - days + 1:day - days + 2] * cover_days - stock - sum(coming))), 0))
    return lost, short, kept / max(1, demand.shape[1] - days)


def reorder_policy_backtest(sales: DataFrame, days: int = DEFAULT_DAYS, lead_days: int = 7, cover_days: Sequence[int] = COVER_DAYS) -> DataFrame:
    """Per product and coverage target: what ordering up to this target every day would have lost and kept in stock.

    Each day's order brings stock and open orders to ``cover_days`` at the run rate of the last ``days`` days, and arrives
    ``lead_days`` later. The first ``days`` days only give the first run rate. A task replays some products at a time,
    each as its demand per day.
    """
    validate_days(days)
    _whole_number("lead_days", lead_days)
    covers = np.array([_whole_number("cover_days", c) for c in cover_days], float)
    schema = "product_id string, cover_days int, demand double, lost_units double, fill_rate double, stockout_days long, avg_stock double"
    first, last = sales.agg(F.min(F.unix_date("sale_date")), F.max(F.unix_date("sale_date"))).first()
    if first is None or last - first < days:
        return sales.sparkSession.createDataFrame([], schema)
    history = (daily_units_by_product(sales).where("product_id is not null and units > 0").groupBy("product_id")
               .agg(F.collect_list(F.struct((F.unix_date("sale_date") - first).alias("day"), "units")).alias("history")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                demand = np.zeros((part.num_rows, last - first + 1))
                for row, sold in zip(demand, part.column("history").to_pylist()):
                    row[[day["day"] for day in sold]] = [day["units"] for day in sold]
                own = demand[:, days:].sum(axis=1)
                some = np.flatnonzero(own > 0)
                lost, short, kept = replay(demand[some], covers, days, lead_days)
                total = np.repeat(own[some], len(covers))
                yield pa.RecordBatch.from_arrays([
                    part.column("product_id").take(pa.array(np.repeat(some, len(covers)))), pa.array(np.tile(covers.astype(np.int32), len(some))),
                    pa.array(total), pa.array(lost.ravel()), pa.array(1 - lost.ravel() / total), pa.array(short.ravel().astype(np.int64)), pa.array(kept.ravel())],
                    names=["product_id", "cover_days", "demand", "lost_units", "fill_rate", "stockout_days", "avg_stock"])
    return history.mapInArrow(run, schema)
