"""Test partition coalescing for concurrent tree fits, needed because each task shuffles its own histograms."""

import numpy as np
import pandas as pd
import pytest
from panelrisk.ml.learners import BoostedTrees, coalesce_for_tree_fits
from panelrisk.session import materialise
from tests.support import packed


@pytest.fixture(scope="module")
def table(spark):
    """Return 200 synthetic customers in 20 partitions, the partition count of a table with two billion values."""
    ids = np.arange(200, dtype="int32")
    splits = {"fold": ids % 5, "is_holdout": ids % 5 == 0}
    return materialise(
        packed(
            spark, pd.DataFrame({"x": ids / 2}), target=ids // 100, **splits
        ).repartition(20)
    )


@pytest.fixture
def fits(monkeypatch) -> list[tuple[int, int]]:
    """Record the partition count and row count of each BoostedTrees.fit call."""
    calls, original_fit = [], BoostedTrees.fit

    def spy_fit(learner, train):
        calls.append((train.rdd.getNumPartitions(), train.count()))
        return original_fit(learner, train)

    monkeypatch.setattr(BoostedTrees, "fit", spy_fit)
    return calls


@pytest.mark.parametrize(
    ("partitions", "count", "tasks"), [(2, 5, 2), (6, 5, 3), (22, 1, 22), (100, 5, 20)]
)
def test_coalesce_preserves_rows_and_scales_with_input_partitions(
    spark, partitions, count, tasks
):
    coalesced_df = coalesce_for_tree_fits(
        spark.range(300, numPartitions=partitions), count
    )
    assert coalesced_df.rdd.getNumPartitions() == tasks
    assert sorted(row["id"] for row in coalesced_df.collect()) == list(range(300))
