"""Each job against its reference SQL, run by DuckDB over the same tables.

Runs on the smallest scale and on the odd copy of the tables (nulls, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from stockcover import jobs
from stockcover.plans import audits_sql, catalogue_sql, coverage_sql, demand_sql, rollups_sql, stock_decisions_sql
from tests.compare import diff, duckdb_result
from tests.conftest import data_dir

SQL_MODULES = (coverage_sql, rollups_sql, audits_sql, catalogue_sql, stock_decisions_sql, demand_sql)
PAIRS = sorted(
    (name, getattr(module, f"{name.upper()}_SQL"))
    for module in SQL_MODULES for name in dir(jobs)
    if not name.startswith("_") and hasattr(module, f"{name.upper()}_SQL") and callable(getattr(jobs, name))
)


def test_every_job_with_sql_is_covered():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, folder, name, sql):
    d = data_dir(folder)
    got = getattr(jobs, name)(spark, d).toPandas()
    want = duckdb_result(d, sql)
    assert diff(got, want) is None
