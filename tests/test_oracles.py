"""Every job with a DuckDB statement returns exactly the rows the statement returns."""

import os

import pytest

from keyflow.plans import calls, feeds, logins, people, reference_sql, reference_sql_names
from tests.compare import assert_same_rows, duck

JOBS = {}
for module in (calls, feeds, logins, people):
    for name in reference_sql_names():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def test_every_statement_has_a_job():
    assert sorted(JOBS) == reference_sql_names()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    con = duck(data_dir)
    assert_same_rows(JOBS[name](spark, data_dir), con, reference_sql(name))
