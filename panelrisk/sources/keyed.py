"""A merge-on-read Parquet table with one row per key that supports upserts without a full rewrite."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, pmod, row_number, struct, xxhash64
from pyspark.sql.types import StructType

from panelrisk.sources import files
from panelrisk.sources.tables import union_all, write_parquet

_BUCKET = "key_bucket"
_FULL, _CHANGES = "full", "changes"
# Number of shuffle partitions per bucket, used to derive the default bucket count.
_PARTITIONS_PER_BUCKET = 25
_MIN_BUCKETS = 8


@dataclass(frozen=True)
class BucketedTable:
    """A table hash-bucketed on its first key column. Each bucket holds a base snapshot plus subsequent changes.

    An upsert writes only the changed rows, and each bucket is compacted independently once it exceeds ``max_changes``
    change sets, so cost scales with the size of the change. Each version is committed by publishing a manifest of
    every bucket's folders, so an interrupted write leaves either the old table or the new one. Files are never
    deleted: folders not referenced by the latest manifest can be expired by a storage retention policy. Concurrent
    writers are not supported.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    max_changes: int = 8
    buckets: int | None = None

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if nothing has been committed."""
        manifests = files.glob(self.spark, f"{self.path}/_versions/*.json")
        return (
            int(manifests[-1].rpartition("/")[2].removesuffix(".json"))
            if manifests
            else -1
        )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the buckets that the first key column of ``near`` hashes to."""
        manifest = self._manifest()
        if near is None:
            return self._read(manifest, range(len(manifest["folders"])))
        matching_buckets = near.select(self._bucket(manifest)).distinct().collect()
        return self._read(manifest, [bucket for (bucket,) in matching_buckets])

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``. This is a no-op if ``version`` is already committed."""
        if (version := self._uncommitted(version)) is None:
            return
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        bucket_count = self.buckets or max(
            _MIN_BUCKETS, shuffle_partitions // _PARTITIONS_PER_BUCKET
        )
        manifest = {
            "schema": df.schema.jsonValue(),
            "folders": [[] for _ in range(bucket_count)],
        }
        self._write(manifest, df, version, _FULL)
        self._commit(manifest, version)

    def upsert(
        self,
        df: DataFrame,
        removed_keys: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Upsert ``df`` by key and delete ``removed_keys``. A key must not appear in both DataFrames.

        Streaming callers pass the batch ID as ``version``, which makes batch replays idempotent.
        """
        if self.version < 0:
            self.replace(df, version)
            return
        if (version := self._uncommitted(version)) is None:
            return
        manifest = self._manifest()
        changes_df = df.withColumn("_removed", lit(False))
        if removed_keys is not None:
            changes_df = union_all(
                [
                    changes_df,
                    removed_keys.select(*self.keys, lit(True).alias("_removed")),
                ]
            )
        self._write(
            manifest,
            changes_df.withColumn("_version", lit(version).cast("bigint")),
            version,
            _CHANGES,
        )
        if to_compact := [
            bucket
            for bucket, folders in enumerate(manifest["folders"])
            if len(folders) > self.max_changes + 1
        ]:
            compacted_df = self._read(manifest, to_compact)
            for bucket in to_compact:
                manifest["folders"][bucket].clear()
            self._write(manifest, compacted_df, version, _FULL)
        self._commit(manifest, version)

    def _uncommitted(self, version: int | None) -> int | None:
        latest_version = self.version
        return (
            latest_version + 1
            if version is None
            else version if version > latest_version else None
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_versions/{version:012d}.json"

    def _manifest(self) -> dict:
        if (version := self.version) < 0:
            raise FileNotFoundError(f"No version of {self.path} has been committed.")
        return files.read_json(self.spark, self._manifest_path(version))

    def _commit(self, manifest: dict, version: int) -> None:
        path = self._manifest_path(version)
        files.write_json(self.spark, f"{path}.draft", manifest, indent=None)
        files.rename(self.spark, f"{path}.draft", path)

    def _bucket(self, manifest: dict) -> Column:
        return pmod(xxhash64(self.keys[0]), lit(len(manifest["folders"])))

    def _write(self, manifest: dict, df: DataFrame, version: int, kind: str) -> None:
        """Write a folder partitioned by bucket, and register it in the manifest for each bucket that received rows."""
        folder = f"{version:012d}-{kind}"
        bucketed_df = df.withColumn(_BUCKET, self._bucket(manifest)).hint(
            "rebalance", _BUCKET
        )
        write_parquet(bucketed_df, f"{self.path}/{folder}", [_BUCKET])
        for bucket_path in files.glob(self.spark, f"{self.path}/{folder}/{_BUCKET}=*"):
            manifest["folders"][int(bucket_path.rpartition("=")[2])].append(folder)

    def _read(self, manifest: dict, buckets: Iterable[int]) -> DataFrame:
        paths = {_FULL: [], _CHANGES: []}
        for bucket in buckets:
            for folder in manifest["folders"][bucket]:
                paths[folder.partition("-")[2]].append(
                    f"{self.path}/{folder}/{_BUCKET}={bucket}"
                )
        schema = StructType.fromJson(manifest["schema"])
        base_df = self.spark.read.schema(schema).parquet(*paths[_FULL])
        if not paths[_CHANGES]:
            return base_df
        changes_schema = (
            StructType(list(schema)).add("_removed", "boolean").add("_version", "long")
        )
        changes_df = self.spark.read.schema(changes_schema).parquet(*paths[_CHANGES])
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("_version"))
        )
        latest_df = changes_df.withColumn("_version", version_rank).filter(
            "_version = 1 AND NOT _removed"
        )
        # Wrap the join key in a struct to make the comparison null-safe.
        join_key = struct(*self.keys)
        unchanged_df = base_df.join(
            changes_df.select(join_key.alias("_key")),
            join_key == col("_key"),
            "left_anti",
        )
        return unchanged_df.unionByName(latest_df.drop("_version", "_removed"))
