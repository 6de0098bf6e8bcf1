"""Every query with reference SQL returns the same rows as DuckDB running that SQL on the same files."""

from __future__ import annotations

import os

import pytest

from procurelens.plans import alerting, analytics, modeling, operations, portfolio, reporting, streams
from procurelens.plans.sql import available, reference_sql
from tests.conftest import data_root
from tests.reference import assert_same_rows, duckdb_result

JOBS = {
    **{n: getattr(portfolio, n) for n in dir(portfolio) if not n.startswith("_")},
    **{n: getattr(analytics, n) for n in dir(analytics) if not n.startswith("_")},
    **{n: getattr(alerting, n) for n in dir(alerting) if not n.startswith("_")},
    **{n: getattr(operations, n) for n in dir(operations) if not n.startswith("_")},
    **{n: getattr(reporting, n) for n in dir(reporting) if not n.startswith("_")},
    **{n: getattr(modeling, n) for n in dir(modeling) if not n.startswith("_")},
    **{n: getattr(streams, n) for n in dir(streams) if not n.startswith("_")},
}

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, name, folder):
    root = os.path.join(data_root(), folder)
    result = JOBS[name](spark, root).toPandas()
    expected = duckdb_result(root, reference_sql(name))
    assert_same_rows(result, expected, f"{name}@{folder}")
