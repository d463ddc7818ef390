"""Each job equals its DuckDB statement on the sf0.01 tables and the odd tables."""

import pytest

from triagekit.plans import dashboard, reports, streams
from triagekit.plans.reference_sql import reference_sql

from tests.compare import diff

SQL = reference_sql()


def job(name):
    for module in (reports, dashboard, streams):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    assert diff(job(name)(spark, sf001), SQL[name], sf001) == []


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert diff(job(name)(spark, odd_dir), SQL[name], odd_dir) == []
