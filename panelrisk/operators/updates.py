"""Merge late-arriving and corrected statements into the stored statement and feature tables.

An update is a full statement record with ``update_id`` and ``issued_at``; it replaces the row with the same ``row_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_xor,
    col,
    desc,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from panelrisk.operators.reshape import unpack
from panelrisk.operators.skew import join_lookup, join_narrow
from panelrisk.operators.summaries import history_features
from panelrisk.schema import PanelSpec
from panelrisk.session import materialise
from panelrisk.sources.keyed import BucketedTable

MERGE_ACTION = "merge_action"
# Feature table column holding a digest of the updates applied to an entity, or null if there are none.
APPLIED_UPDATES = "applied_updates"
# Versions of a statement are ordered by these columns; the greatest takes precedence.
VERSION_COLUMNS = ("issued_at", "update_id")


def deduplicate_updates(updates_df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Keep the latest update per statement. Each task drops its older versions map-side, before the shuffle."""
    window = Window.partitionBy(spec.tiebreak).orderBy(*map(desc, VERSION_COLUMNS))
    return (
        updates_df.withColumn("_age", row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )


def with_merge_metadata(statements: DataFrame) -> DataFrame:
    """Add the initial merge action and version columns to the original statements."""
    return statements.selectExpr(
        "*",
        f"'kept' AS {MERGE_ACTION}",
        "CAST(NULL AS TIMESTAMP_NTZ) AS issued_at",
        "CAST(NULL AS BIGINT) AS update_id",
    )


def merge_updates(table: BucketedTable, updates_df: DataFrame, spec: PanelSpec) -> None:
    """Upsert the updates that are newer than the stored rows.

    Each row stores its version, so the merge is idempotent and independent of update order and batching.
    Only the key and version columns of the target table are read.
    """
    target_df = table.read()
    versions_df = target_df.select(
        spec.tiebreak,
        struct(*VERSION_COLUMNS).alias("_version"),
        col(MERGE_ACTION).alias("_action"),
    )
    is_newer = col("_version.update_id").isNull() | (
        struct(*VERSION_COLUMNS) > col("_version")
    )
    action = when(col("_action").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    newer_df = (
        deduplicate_updates(updates_df, spec)
        .join(versions_df, spec.tiebreak, "left")
        .filter(is_newer)
    )
    changes_df = materialise(
        newer_df.withColumn(MERGE_ACTION, action).selectExpr(*target_df.columns)
    )
    if not changes_df.isEmpty():
        table.upsert(changes_df)


def build_initial_features(statements: DataFrame, spec: PanelSpec) -> DataFrame:
    """Build the initial feature table for ``refresh_features`` to update incrementally."""
    return unpack(history_features(statements, spec)).withColumn(
        APPLIED_UPDATES, lit(None).cast("bigint")
    )


def refresh_features(
    table: BucketedTable, statements: DataFrame, updates_df: DataFrame, spec: PanelSpec
) -> None:
    """Incrementally refresh the feature table to match a full rebuild from the original ``statements`` and all updates.

    A statement's latest update affects both the entity it references and the entity of the original statement. Each
    feature row stores a digest of the updates affecting it and is recomputed when that digest changes. This also covers
    entities that gained a statement in one update and lost it in a later one. Entities with no statements left are deleted.
    """
    columns = [*spec.keys, *spec.value_columns]
    latest_df = materialise(
        deduplicate_updates(updates_df.selectExpr(*VERSION_COLUMNS, *columns), spec)
    )
    change_cols = [spec.entity, spec.tiebreak, *VERSION_COLUMNS]
    superseded_df = statements.select(spec.entity, spec.tiebreak).join(
        latest_df.select(change_cols[1:]), spec.tiebreak
    )
    changes_df = latest_df.select(change_cols).unionByName(superseded_df).distinct()
    digests_df = changes_df.groupBy(spec.entity).agg(
        bit_xor(xxhash64(*change_cols[1:])).alias(APPLIED_UPDATES)
    )
    stored_df = (
        table.read()
        .filter(col(APPLIED_UPDATES).isNotNull())
        .select(spec.entity, col(APPLIED_UPDATES).alias("_before"))
    )
    stale_df = digests_df.join(stored_df, spec.entity, "full").filter(
        ~col(APPLIED_UPDATES).eqNullSafe(col("_before"))
    )
    stale_df = materialise(stale_df.drop("_before"))
    if stale_df.isEmpty():
        return

    original_df, updated_df = (
        join_lookup(df.selectExpr(*columns), stale_df, [spec.entity], "left_semi")
        for df in (statements, latest_df)
    )
    merged_df = original_df.join(
        latest_df.select(spec.tiebreak), spec.tiebreak, "left_anti"
    ).unionByName(updated_df)
    rebuilt_df = materialise(
        join_narrow(history_features(merged_df, spec), stale_df, [spec.entity])
    )
    table.upsert(
        unpack(rebuilt_df),
        removed_keys=stale_df.join(rebuilt_df, spec.entity, "left_anti"),
    )
