"""Tests that empty input tables produce empty results, and profiles that still list every column."""

import pytest
from panelrisk.plans.profiling import jobs as profiling


@pytest.mark.job(profiling.dataset_overview, "empty")
def test_overview_has_zero_counts_and_null_dates(run):
    assert list(run.rows["statements"]) == [0, 0]
    assert run.rows[["first_date", "longest_history"]].isna().all(axis=None)
