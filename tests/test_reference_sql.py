"""Every query with reference SQL returns the same rows as that SQL run in DuckDB.

Runs on the 0.01-scale tables and on the small table copy full of nulls,
repeats and odd values.
"""

from __future__ import annotations

import os

import pytest

from cohortly.plans import incremental, jobs, warehouse
from cohortly.plans.reference_sql import reference_sql
from tests.compare import diff, duckdb_rows
from tests.conftest import data_root

SQL = reference_sql()
SCALES = ("sf0.01", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, scale):
    data_dir = os.path.join(data_root(), scale)
    module = next(m for m in (jobs, warehouse, incremental) if hasattr(m, name))
    result = getattr(module, name)(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, SQL[name])
    got = [tuple(r) for r in result.collect()]
    assert result.columns[: len(cols)] == cols
    only_spark, only_duck = diff([g[: len(cols)] for g in got], expected)
    assert not only_spark and not only_duck, (
        f"{name} at {scale}: {sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} rows only in DuckDB, e.g. {list(only_duck)[:3]}"
    )
