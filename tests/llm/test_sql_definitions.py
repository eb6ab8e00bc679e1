"""Tests that corpus jobs with a SQL definition match the result of running that SQL in DuckDB."""

import pytest

from panelrisk.llm import jobs
from panelrisk.plans.catalog import sql_definition
from tests.support import assert_same_rows, run_sql

JOBS_WITH_SQL = (jobs.near_duplicate_classes, jobs.archived_pages)


@pytest.mark.parametrize(
    "job",
    [pytest.param(job, marks=pytest.mark.job(job, "small")) for job in JOBS_WITH_SQL],
)
def test_job_matches_sql_definition(job, run):
    assert_same_rows(run.table, run_sql(sql_definition(job), run.data_dir))
