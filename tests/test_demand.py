"""Orders, lost sales and replayed ordering rules, by hand and against a plain replay; all rows are made up."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest

from stockcover.plans import demand
from tests.golden import golden_tables

DAY = datetime.date(2026, 1, 1)
SALES = "row_no bigint, product_id string, units string, amount string, sale_date date"


def sold(spark, days):
    """One line for each ``(product, day number, units, amount)``."""
    return spark.createDataFrame([(i, p, str(u), a, DAY + datetime.timedelta(days=d)) for i, (p, d, u, a) in enumerate(days)], SALES)


def test_purchase_plan_by_hand(spark):
    sales, master, listings = golden_tables(spark)
    got = {row.product_id: tuple(row)[3:] for row in demand.purchase_plan(sales, master, listings, 27, 30).collect()}
    # A sells 3 a day and has 30, B 1 and none, C 0.04 and 10 (no order), G 1 and lacks 5, H 1 and has 90 (no order); F has no master entry.
    assert got == {"A": ("m1", 3.0, 30.0, 60, 10.0, 600.0), "B": ("m1", 1.0, 0.0, 30, 2.5, 75.0), "F": (None, 1.0, 0.0, 30, None, None),
                   "G": ("m1", 1.0, -5.0, 35, 3.0, 105.0)}
    with pytest.raises(ValueError):
        demand.purchase_plan(sales, master, listings, 27, 0)


def test_lost_sales_by_hand(spark):
    days = [("a", 0, 100, "1000"), ("a", 1, 20, "x"), ("a", 5, 1, "1"), ("a", 7, 1, "1"), ("b", 0, 1, "1"), ("b", 9, 1, "1"), (None, 0, 99, "1"), (None, 9, 99, "1")]
    got = [tuple(row) for row in demand.lost_sales_estimate(sold(spark, days), days=2, min_units=10).collect()]
    assert got == [("a", DAY + datetime.timedelta(days=2), DAY + datetime.timedelta(days=4), 3, 60.0, 180.0, 10.0, 1800.0)]


def plain_replay(units, cover, days, lead):
    rate = lambda day: round(sum(units[day - days + 1:day + 1]) / days * 100) / 100
    up = lambda x: math.ceil(round(x * 100) / 100)
    stock, orders, lost, short, kept = up(rate(days - 1) * cover), {}, 0, 0, []
    for day in range(days, len(units)):
        stock += orders.pop(day - lead, 0)
        missed = max(0, units[day] - stock)
        stock = max(0, stock - units[day])
        lost, short = lost + missed, short + (missed > 0)
        kept.append(stock)
        orders[day] = max(0, up(rate(day) * cover - stock - sum(orders.values())))
    return sum(units[days:]), lost, 1 - lost / sum(units[days:]), short, sum(kept) / len(kept)


def test_backtest_matches_a_plain_replay(spark):
    rng = np.random.default_rng(2)
    units = {f"p{i}": (rng.poisson(6, 60) * rng.integers(0, 2, 60)).tolist() for i in range(5)} | {"early": [3] * 5 + [0] * 55}
    sales = sold(spark, [(p, day, n, "1") for p, line in units.items() for day, n in enumerate(line)])
    got = {(row.product_id, row.cover_days): tuple(row)[2:] for row in demand.reorder_policy_backtest(sales, 14, 3, (5, 20)).collect()}
    assert got == {(p, cover): pytest.approx(plain_replay(line, cover, 14, 3)) for p, line in units.items() if p != "early" for cover in (5, 20)}
    assert demand.reorder_policy_backtest(sales, 60).count() == 0
