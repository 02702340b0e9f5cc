"""Trends of a long feed: more lines are dealt out over more tasks."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from stockcover.plans import trends


@pytest.fixture()
def sales(spark, monkeypatch):
    """Made-up feed of 300 lines, each delivered twice."""
    monkeypatch.setattr(trends, "LINES_PER_TASK", 20)
    lines = [(i, f"P{i % 3}", dt.date(2026, 7, 1 + i % 2), "2") for i in range(300)]
    return spark.createDataFrame(lines * 2, "row_no long, product_id string, sale_date date, units string")


def _tasks(df, capsys) -> set[str]:
    """How many tasks look for copies."""
    df.explain()
    return set(re.findall(r"hashpartitioning\(row_no#\d+L?, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out))


def test_daily_units_take_more_tasks_for_more_lines(sales, capsys):
    daily = trends.daily_units_by_product(sales)
    assert _tasks(daily, capsys) == {"31"}
    assert {(row.units, row.lines) for row in daily.collect()} == {(100.0, 50)}


def test_period_changes_take_more_tasks_for_more_lines(spark, sales, capsys):
    files = spark.createDataFrame([(0, "sales", dt.date(2026, 7, 1), 31)], "file_id long, kind string, period_start date, days long")
    change = trends.period_run_rate_change(sales, files)
    assert _tasks(change, capsys) == {"31"}
    assert {(row.product_id, row.units) for row in change.collect()} == {("P0", 200.0), ("P1", 200.0), ("P2", 200.0)}


def test_rolling_rates_take_more_tasks_for_more_lines(sales, capsys):
    rolling = trends.rolling_run_rate(trends.daily_units_by_product(sales))
    assert _tasks(rolling, capsys) == {"31"}
    assert {row.units_7d for row in rolling.collect()} == {100.0, 200.0}
