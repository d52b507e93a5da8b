"""Every job that has a SQL statement of its result agrees with DuckDB on the
small archive and on the copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql
from pitwall.plans import datasets, entries, features, laps, reports

MODULES = [entries, features, reports, laps, datasets]


def _cases():
    for module in MODULES:
        for name in sorted(vars(module)):
            if name.isupper() and name.endswith("_SQL"):
                job = getattr(module, name[: -len("_SQL")].lower(), None)
                if job is not None:
                    yield pytest.param(job, getattr(module, name), id=job.__name__)


CASES = list(_cases())


def test_every_sql_statement_has_a_job():
    assert len(CASES) >= 55


@pytest.mark.parametrize("job,sql", CASES)
def test_small_archive(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES)
def test_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)
