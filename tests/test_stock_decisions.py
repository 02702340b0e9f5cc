"""Decisions on stock, with values worked out by hand; all rows are made up for the tests."""

from __future__ import annotations

import datetime
import itertools

import numpy as np
import pytest

from stockcover.plans import stock_decisions as decisions

SALES = "row_no bigint, product_id string, units string, amount string, location_id string"
LISTINGS = "row_no bigint, product_id string, stock string"


def test_value_classes_by_hand(spark):
    rows = [(1, "a", "1", "500", None), (1, "a", "1", "500", None), (2, "a", "2", "300.004", None), (3, "b", "1", "150", None), (4, "c", "1", "30", None),
            (5, "d", "1", "20", None), (6, "e", "0", "999", None), (7, None, "1", "999", None), (8, "f", "1", "0.001", None)]
    got = decisions.sales_value_classes(spark.createDataFrame(rows, SALES)).orderBy("rank").collect()
    assert [tuple(row) for row in got] == [(1, "a", 800.0, 0.8, "A"), (2, "b", 150.0, 0.95, "B"), (3, "c", 30.0, 0.98, "C"), (4, "d", 20.0, 1.0, "C"),
                                           (5, "f", 0.0, 1.0, "C")]


def test_ranks_have_no_gaps_across_ranges(spark):
    rows = [(i, f"p{i:04}", "1", str(i * 7 % 50 + 1), None) for i in range(1000)]
    got = decisions.sales_value_classes(spark.createDataFrame(rows, SALES)).orderBy("rank").collect()
    order = sorted(rows, key=lambda row: (-int(row[3]), row[1]))
    assert [(row.rank, row.product_id) for row in got] == [(i, row[1]) for i, row in enumerate(order, 1)]
    assert got[-1].cumulative_share == 1.0


def test_allocation_by_hand(spark):
    rows = [(1, "a", "1", "1", "x"), (2, "a", "1", "1", "y"), (3, "a", "1", "1", "z"), (4, "b", "9", "1", "x"), (5, "b", "1", "1", "y"), (6, "c", "1", "1", "x")]
    stock = [(1, "a", "5.7"), (2, "b", "4"), (3, "c", "0.9"), (4, "a", "900")]
    got = decisions.stock_allocation_by_location(spark.createDataFrame(rows, SALES), spark.createDataFrame(stock, LISTINGS)).collect()
    assert sorted(tuple(row) for row in got) == [("a", "x", 1.0, 1.666667, 2), ("a", "y", 1.0, 1.666667, 2), ("a", "z", 1.0, 1.666667, 1),
                                                 ("b", "x", 9.0, 3.6, 4), ("b", "y", 1.0, 0.4, 0)]


def test_linked_stock_by_hand(spark):
    master = spark.createDataFrame([(1, "a", "v1"), (2, "b", "v1"), (3, "b", "v2"), (4, "c", "v2"), (5, "d", "v2"), (6, "e", "v9")],
                                   "row_no bigint, fns string, vendor_sku string")
    sales = spark.createDataFrame([(1, "a", "2", "1", None), (2, "a", "3", "1", None), (3, "b", "1", "1", None), (4, "e", "1", "1", None)], SALES)
    stock = spark.createDataFrame([(1, "a", "0"), (2, "b", "x"), (3, "c", "7"), (4, "d", "7"), (5, "e", "0")], LISTINGS)
    got = decisions.linked_stock_cover(sales, master, stock).collect()
    assert sorted(tuple(row) for row in got) == [("a", "a", 5.0, 2, 14.0, "c", 7.0), ("b", "a", 1.0, 2, 14.0, "c", 7.0)]


@pytest.mark.parametrize("values, days, draws, stock", [([0, 1, 4], [5, 3, 2], 3, 6), ([0, 0.5, 2.25], [1, 1, 1], 4, 4.5), ([0, 3], [0, 9], 2, 6), ([0, 3], [1, 8], 2, 7)])
def test_chance_matches_all_draws(values, days, draws, stock):
    chance = np.array(days) / sum(days)
    want = sum(np.prod([chance[i] for i in drawn]) for drawn in itertools.product(range(len(days)), repeat=draws)
               if sum(values[i] for i in drawn) >= stock)
    assert decisions.chance_of_reaching(np.array(values, float), np.array(days), draws, stock) == pytest.approx(want, abs=1e-9)


def test_chance_of_very_large_sales():
    assert decisions.chance_of_reaching(np.array([0.0, 1e9]), np.array([45, 45]), 1, 5e8) == pytest.approx(0.5)
    assert decisions.chance_of_reaching(np.array([0.0, 5.0]), np.array([45, 45]), 7, -3) == 1.0


def test_stockout_risk_by_hand(spark):
    day = datetime.date(2026, 6, 30)
    lines = [(i, "a", "2", day - datetime.timedelta(days=i)) for i in range(45)] + [(99, "a", "500", day - datetime.timedelta(days=90)), (100, "b", "1", day)]
    sales = spark.createDataFrame([*lines, lines[0]], "row_no bigint, product_id string, units string, sale_date date")
    files = spark.createDataFrame([(day,), (datetime.date(2026, 1, 1),)], "period_end date")
    got = {row.product_id: tuple(row)[1:] for row in decisions.stockout_risk(sales, files, spark.createDataFrame([(1, "a", "4")], LISTINGS), 2).collect()}
    assert got == {"a": (1.0, 4.0, pytest.approx(0.25)), "b": (pytest.approx(1 / 90), 0.0, 1.0)}
    with pytest.raises(ValueError):
        decisions.stockout_risk(sales, files, sales, 0)
