"""A Parquet table supporting upserts and deletes by key, at a cost that scales with the number of changes."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketmill.functions.columns import flag
from marketmill.operators.joins import lookup
from marketmill.runtime import checkpoint, shuffle_partitions
from marketmill.sources import files
from marketmill.sources.store import Store

# When true, this column marks the row's key as deleted.
TOMBSTONE = "_removed"
VERSION = "_version"
BUCKET = "_bucket"

MANIFEST = "_manifest.json"
COMMIT_MARKER = "_COMMITTED"

# A new table's bucket count scales with the session's shuffle partitions, which are tuned to the data volume.
MIN_BUCKETS = 32
PARTITIONS_PER_BUCKET = 8

# A part is compacted once subsequent changes reach this fraction of its row count.
COMPACTION_RATIO = 0.5


class Part(NamedTuple):
    """Metadata for the rows that one version wrote to one bucket."""

    version: int
    rows: int


@dataclass(frozen=True)
class Manifest:
    """Snapshot metadata for one version: the schema and each bucket's active parts, oldest first."""

    columns: dict
    buckets: list[list[Part]]

    @classmethod
    def empty(cls, df: DataFrame) -> "Manifest":
        num_buckets = max(MIN_BUCKETS, shuffle_partitions(df) // PARTITIONS_PER_BUCKET)
        return cls(df.schema.toNullable().jsonValue(), [[] for _ in range(num_buckets)])

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)


class KeyedTable:
    """A versioned merge-on-read table in which each version adds parts to the hash buckets it changes.

    Key lookups read only the matching buckets. A bucket's parts are compacted once the newer ones reach
    `COMPACTION_RATIO` of an older one, so buckets have few parts and a small change never rewrites a large part.

    A version is committed once its marker exists and is then immutable, so interrupted writes are invisible and
    commits are idempotent. Concurrent writers are not supported. Old parts are never deleted; those not listed
    in the last two manifests are left to the folder's retention policy.
    """

    def __init__(
        self,
        store: Store,
        key: Sequence[str],
        *,
        bucket_by: Sequence[str] = (),
        versions: int | None = None,
    ):
        """`bucket_by` lists the key columns used for lookups. If `versions` is set, only lower versions are visible."""
        self.store = store
        self.key = list(key)
        self.bucket_by = list(bucket_by or key)
        committed = (
            int(marker.split("/")[-2])
            for marker in files.glob_paths(
                store.spark, store.folder, f"*/{COMMIT_MARKER}"
            )
        )
        self._versions = {
            version for version in committed if versions is None or version < versions
        }

    @property
    def next_version(self) -> int:
        return max(self._versions, default=-1) + 1

    def read(
        self, before: int | None = None, *, near: DataFrame | None = None
    ) -> DataFrame | None:
        """Return the latest snapshot, or the one preceding version `before`; None if there is no such commit.

        With `near`, prune to the buckets that can contain its keys, which is sufficient for a join with it.
        """
        if (manifest := self._manifest(before)) is None:
            return None
        buckets = (
            range(len(manifest.buckets))
            if near is None
            else self._count_by_bucket(near, manifest)
        )
        base_parts, delta_parts = (
            [
                (bucket, part.version)
                for bucket in buckets
                for part in manifest.buckets[bucket][part_slice]
            ]
            for part_slice in (slice(1), slice(1, None))
        )
        df = self._read_parts(base_parts, manifest)
        if delta_parts:
            # Deduplicate only the deltas by key. While they are small, the base rows need no shuffle.
            changes_df = self._latest(self._read_parts(delta_parts, manifest))
            unchanged_df = lookup(
                df,
                changes_df.select(*self.key),
                self.key,
                "left_anti",
                match_nulls=self.key,
            )
            df = unchanged_df.unionByName(changes_df.where(~F.col(TOMBSTONE)))
        return df.drop(TOMBSTONE, VERSION)

    def commit(self, version: int, changes_df: DataFrame) -> DataFrame:
        """Commit changes (at most one row per key) unless the version exists, and return its upserted rows."""
        if version not in self._versions:
            manifest = self._write(version, changes_df)
            files.write_text(
                self.store.spark,
                self._path(version, MANIFEST),
                json.dumps(asdict(manifest)),
            )
            files.touch(self.store.spark, self._path(version, COMMIT_MARKER))
            self._versions.add(version)
        manifest = self._manifest(before=version + 1)
        latest_versions = {
            bucket: parts[-1].version
            for bucket, parts in enumerate(manifest.buckets)
            if parts
        }
        new_parts = [
            (bucket, version)
            for bucket in latest_versions
            if latest_versions[bucket] == version
        ]
        return (
            self._read_parts(new_parts, manifest)
            .where(f"{VERSION} = {version} AND NOT {TOMBSTONE}")
            .drop(TOMBSTONE, VERSION)
        )

    def _write(self, version: int, changes_df: DataFrame) -> Manifest:
        manifest = self._manifest(before=version) or Manifest.empty(
            changes_df.drop(TOMBSTONE)
        )
        df = changes_df.select(
            *(F.col(field.name).cast(field.dataType) for field in manifest.schema),
            flag(
                F.col(TOMBSTONE) if TOMBSTONE in changes_df.columns else F.lit(False)
            ).alias(TOMBSTONE),
            F.lit(version).cast("long").alias(VERSION),
        )
        buckets = [list(parts) for parts in manifest.buckets]
        parts_to_compact = []
        if any(buckets):
            df = checkpoint(df)
            for bucket, row_count in self._count_by_bucket(df, manifest).items():
                while (
                    buckets[bucket]
                    and row_count >= COMPACTION_RATIO * buckets[bucket][-1].rows
                ):
                    part = buckets[bucket].pop()
                    parts_to_compact.append((bucket, part.version))
                    row_count += part.rows
        if parts_to_compact:
            df = self._latest(
                df.unionByName(self._read_parts(parts_to_compact, manifest))
            )

        # Tombstones are only needed in buckets that still have an older part.
        has_older_part = F.substring(
            F.lit(bytes(map(bool, buckets))), F.col(BUCKET) + 1, 1
        ) == F.lit(b"\1")
        df = df.withColumn(BUCKET, self._bucket(manifest)).where(
            ~F.col(TOMBSTONE) | has_older_part
        )
        stored_df = self.store.write(
            f"{version:010d}", df.hint("rebalance", BUCKET), partition_by=BUCKET
        )
        for bucket, row_count in stored_df.groupBy(BUCKET).count().collect():
            buckets[bucket].append(Part(version, row_count))
        return replace(manifest, buckets=buckets)

    def _path(self, version: int, name: str) -> str:
        return self.store.path(f"{version:010d}/{name}")

    def _manifest(self, before: int | None) -> Manifest | None:
        if not (
            prior_versions := [
                version
                for version in self._versions
                if before is None or version < before
            ]
        ):
            return None
        metadata = json.loads(
            files.read_text(self.store.spark, self._path(max(prior_versions), MANIFEST))
        )
        return Manifest(
            metadata["columns"],
            [[Part(*part) for part in parts] for parts in metadata["buckets"]],
        )

    def _bucket(self, manifest: Manifest) -> Column:
        bucket_columns = (
            F.col(name).cast(manifest.schema[name].dataType) for name in self.bucket_by
        )
        return F.pmod(F.xxhash64(*bucket_columns), F.lit(len(manifest.buckets))).cast(
            "int"
        )

    def _count_by_bucket(self, df: DataFrame, manifest: Manifest) -> dict[int, int]:
        return dict(df.groupBy(self._bucket(manifest)).count().collect())

    def _read_parts(
        self, parts: Iterable[tuple[int, int]], manifest: Manifest
    ) -> DataFrame:
        paths = (
            files.escape_glob(self._path(version, f"{BUCKET}={bucket}"))
            for bucket, version in parts
        )
        schema = manifest.schema.add(TOMBSTONE, "boolean").add(VERSION, "long")
        return self.store.spark.read.schema(schema).parquet(*paths)

    def _latest(self, df: DataFrame) -> DataFrame:
        payload = F.struct(*df.drop(*self.key).columns)
        return (
            df.groupBy(*self.key)
            .agg(F.max_by(payload, VERSION).alias("_row"))
            .select(*self.key, "_row.*")
        )
