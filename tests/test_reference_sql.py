"""Each query against its reference SQL, run in DuckDB over the same tables."""

import pytest

from compare import assert_same
from folders import data_dir
from runstats.plans import documents, employees, landing, report_jobs, runs, shared
from runstats.plans.sql import reference_sql

MODULES = (runs, documents, employees, landing, shared, report_jobs)
SQL = reference_sql()


def _query(name):
    for m in MODULES:
        f = getattr(m, name, None)
        if callable(f):
            return f
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, scale):
    tables = f"{data_dir()}/{scale}"
    assert_same(_query(name)(spark, tables), tables, SQL[name], name)
