"""Heavy key detection and skew-aware joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from panelrisk.session import materialise

# Session config keys. A key with at most HEAVY_KEY_MIN_ROWS rows is never split; a lookup table with more
# than BROADCAST_MAX_ROWS rows is never broadcast.
HEAVY_KEY_MIN_ROWS = "spark.panelrisk.heavyKeyMinRows"
BROADCAST_MAX_ROWS = "spark.panelrisk.broadcastMaxRows"
# The broadcast row limit assumes rows about the size of this many numeric values.
_NARROW_ROW_WIDTH = 12


def broadcast_max_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_MAX_ROWS, "1000000"))


def heavy_key_threshold(spark: SparkSession, total_rows: int, num_tasks: int) -> int:
    """Return the row count above which a key is heavy.

    This is at least half the average rows per task, so fewer than ``2 * num_tasks`` keys can exceed it.
    """
    return max(
        int(spark.conf.get(HEAVY_KEY_MIN_ROWS, "10000")), total_rows // (2 * num_tasks)
    )


def join_narrow(
    packed_df: DataFrame,
    narrow_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a few columns, such as a label or a fold, to packed features. Both sides must have one row per key.

    The narrow side is broadcast if its row count is within the limit. The features are never broadcast, although
    Spark would often pick them as the smaller side because it estimates an array's size as one element.
    """
    can_broadcast = narrow_df.count() <= broadcast_max_rows(packed_df.sparkSession)
    return packed_df.join(
        narrow_df.hint("broadcast" if can_broadcast else "merge"), list(join_keys), how
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    frequency: str | None = None,
    row_width: int = _NARROW_ROW_WIDTH,
    rejoin: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table that has one row per key.

    The lookup table is broadcast if its row count is within the limit. Otherwise only a bounded number of hot keys
    are broadcast, and the remaining, evenly distributed rows use a sort-merge join.

    Args:
        how: ``inner``, ``left`` or ``left_semi``.
        frequency: A lookup column with the precomputed row count per key, which avoids counting them again.
        row_width: The number of numeric values per lookup row. Wide rows lower the broadcast row limit.
        rejoin: Repartitions the shuffled rows to match the others, so that the result preserves their partitioning.
    """
    join_keys = list(join_keys)
    limit = max(
        1,
        broadcast_max_rows(df.sparkSession)
        * _NARROW_ROW_WIDTH
        // max(row_width, _NARROW_ROW_WIDTH),
    )
    if lookup_df.count() <= limit:
        return df.join(broadcast(lookup_df), join_keys, how)

    counts_df = (
        lookup_df.withColumn("count", col(frequency))
        if frequency
        else materialise(df.groupBy(*join_keys).count())
    )
    total = counts_df.agg(F.sum("count")).first()[0] or 0
    hot_keys_df = broadcast(
        counts_df.filter(col("count") > total / limit).select(
            *join_keys, lit(True).alias("_frequent")
        )
    )
    flagged_df = df.join(hot_keys_df, join_keys, "left")
    # Null keys never match, but a shuffle would still send them all to one partition.
    skips_shuffle = col("_frequent").isNotNull()
    for key in join_keys:
        skips_shuffle |= col(key).isNull()
    hot_df = flagged_df.filter(skips_shuffle).join(
        broadcast(lookup_df.join(hot_keys_df, join_keys, "left_semi")), join_keys, how
    )
    shuffled_df = flagged_df.filter(~skips_shuffle).join(
        lookup_df.hint("merge"), join_keys, how
    )
    return hot_df.unionByName(rejoin(shuffled_df)).drop("_frequent")
