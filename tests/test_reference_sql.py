"""Each job with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, duck_run
from voltlake.plans import dimensions, facts, incident_sql, incidents, kpis, reference_sql, summaries

# The SQL of a job is named after the function that runs it.
SQL = {name.removesuffix("_SQL").lower(): text for module in (reference_sql, incident_sql)
       for name, text in vars(module).items() if name.endswith("_SQL")}
JOBS = {name: getattr(module, f"run_{name}") for name in SQL for module in (dimensions, facts, incidents, summaries, kpis) if hasattr(module, f"run_{name}")}


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    job = JOBS[name]
    expected = duck_run(sf001, SQL[name])
    assert_same_rows(job(spark, sf001), expected)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd-rows copy in the test data folder")
    job = JOBS[name]
    expected = duck_run(root, SQL[name])
    assert_same_rows(job(spark, root), expected)
