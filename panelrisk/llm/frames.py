"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    crc32,
    desc,
    explode,
    floor,
    lit,
    log2,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from panelrisk.operators.skew import join_lookup
from panelrisk.session import materialise

_LEVELS_PER_DOUBLING = 16


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def in_fold(key: str, num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the key string modulo ``num_folds`` equals ``fold``. Null keys return false."""
    return coalesce(crc32(col(key).cast("string")) % num_folds == fold, lit(False))


def most_frequent(
    counts_df: DataFrame, limit: int, per: str | None = None
) -> DataFrame:
    """Return up to ``limit`` top rows by ``count`` from a materialised table, with an equal quota per ``per`` group.

    The cutoff comes from a histogram of at most a thousand buckets, so the table is never sorted or collected.
    Each bucket is kept or dropped as a whole, which makes the result independent of row order.
    """
    bucket = floor(log2("count") * _LEVELS_PER_DOUBLING)
    bucketed_df = counts_df.withColumns(
        {"_group": col(per) if per else lit(0), "_level": bucket}
    )
    num_groups = counts_df.select(per).distinct().count() if per else 1
    top_buckets_df = (
        bucketed_df.groupBy("_group", "_level")
        .agg(count("*").alias("_rows"))
        .withColumn(
            "_rows",
            F.sum("_rows").over(Window.partitionBy("_group").orderBy(desc("_level"))),
        )
        .where(col("_rows") * num_groups <= limit)
    )
    # Every selected bucket contains at least one output row, so at most ``limit`` rows are broadcast.
    return bucketed_df.join(
        broadcast(top_buckets_df), ["_group", "_level"], "left_semi"
    ).select(*counts_df.columns)


def cogroup_blocks(
    build_df: DataFrame,
    probe_df: DataFrame,
    probe_id_col: str,
    max_probe_rows: int,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Cogroup by ``block`` and call ``search(build_rows, probe_rows)`` for each block present on both sides.

    The caller must bound the build rows per block. Blocks with more than about ``max_probe_rows`` probe rows are salted:
    build rows are replicated and probe rows are split across the replicas, so both inputs to each call stay bounded.
    """

    def search_non_empty(left: pa.Table, right: pa.Table) -> pa.Table:
        return search(left, right) if len(left) and len(right) else schema.empty_table()

    salt_counts_df = materialise(
        probe_df.groupBy("block")
        .count()
        .withColumn("_copies", ceil(col("count") / max_probe_rows))
    )
    salted_build = join_lookup(build_df, salt_counts_df, ["block"], frequency="count")
    salted_build = salted_build.withColumn(
        "_copy", explode(sequence(lit(0), col("_copies") - 1))
    )
    salted_probe = join_lookup(probe_df, salt_counts_df, ["block"], frequency="count")
    salted_probe = salted_probe.withColumn(
        "_copy", pmod(xxhash64(probe_id_col), "_copies")
    )
    # Assign new attribute ids to avoid ambiguous column references when both sides derive from the same table.
    salted_build, salted_probe = (
        df.toDF(*df.columns).groupBy("block", "_copy")
        for df in (salted_build, salted_probe)
    )
    return salted_build.cogroup(salted_probe).applyInArrow(
        search_non_empty, from_arrow_schema(schema)
    )
