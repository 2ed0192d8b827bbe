"""Merge-on-read upserts on plain Parquet.

A table is hash-bucketed by its first key column. A merge only appends the incoming rows, and readers resolve the
latest row per key, scanning only the buckets that they need::

    <path>/commit=0/bucket=3     the bucket's base files
    <path>/commit=7/bucket=3     the delta written by one merge
    <path>/_live-0, _live-1      manifests of each bucket's commits; written alternately, so one is always intact

A bucket's base is rewritten only when its deltas exceed it in size. A commit becomes visible once the manifest
lists it, so readers never see a partial merge. Concurrent writers are not supported.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlework.operators.relational import get_latest_per_key, create_empty_df
from candlework.sources.filesystem import Location, OwnedFolder

BUCKETS_SETTING = "spark.candlework.storeBuckets"
DEFAULT_BUCKETS = 16

# Maps each bucket to its commits, oldest first, as [commit ID, size in bytes within that bucket].
type _Parts = dict[int, list[list[int]]]


@dataclass(frozen=True)
class _TableState:
    n_buckets: int
    parts: _Parts = field(default_factory=dict)
    serial: int = 0
    next_commit: int = 0


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table with one row per key. Key columns must not be null.

    For each key, the row with the highest ``version`` is kept, so merges are idempotent and
    order-independent. Without version columns, the most recently merged row is kept.

    ``buckets`` defaults to the session setting and is fixed by the first write. A DataFrame read from the table
    stays valid until the next write completes; directories written by this instance are deleted once obsolete.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    version: Sequence[str] = ()
    max_change_sets: int = 16
    buckets: int | None = None
    _written: dict[int, OwnedFolder] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._state().serial > 0

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined with ``matching``, a DataFrame of leading key columns.

        All rows that match a single row of ``matching`` must fit in one task, as a symbol's daily bars do.
        """
        return self._resolve(
            self._state().parts if matching is None else self._parts_of(matching),
            matching,
        )

    def read_buckets_of(self, rows: DataFrame) -> DataFrame:
        """Read the current rows of every bucket that the first key of ``rows`` hashes to, for the caller to filter."""
        return self._resolve(self._parts_of(rows))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must be unique by key."""
        state = self._state()
        self._publish(state, self._write(state, rows))
        self._retire_all_but(state.parts)

    def merge(self, rows: DataFrame) -> DataFrame:
        """Upsert ``rows``, which must be unique by key, and return them as stored. Empty input is a no-op."""
        state = self._state()
        if new_parts := self._write(state, rows):
            updated_parts = {
                bucket: state.parts.get(bucket, []) + commits
                for bucket, commits in new_parts.items()
            }
            self._publish(state, state.parts | updated_parts)
            self._fold(
                {
                    bucket: to_compact
                    for bucket, commits in updated_parts.items()
                    if (to_compact := self._due(commits))
                }
            )
            self._retire_all_but(state.parts, new_parts)
        return self._resolve(new_parts)

    def compact(self) -> None:
        """Compact each bucket's deltas into a new base, which can be read without a shuffle."""
        parts = self._state().parts
        self._fold(
            {bucket: commits for bucket, commits in parts.items() if len(commits) > 1}
        )
        self._retire_all_but(parts)

    def superseded(self) -> list[str]:
        """List obsolete and orphaned commit paths, such as those of earlier runs, that a retention policy may delete."""
        state = self._state()
        live_ids = {
            commit_id for commits in state.parts.values() for commit_id, _ in commits
        }
        unreferenced_ids = sorted(
            _list_partition_values(self._root, "commit") - live_ids
        )
        return [
            self._folder(commit_id).path
            for commit_id in unreferenced_ids
            if commit_id < state.next_commit
        ]

    def _due(self, commits: list[list[int]]) -> list[list[int]]:
        """Return the trailing commits of a bucket that are due for compaction, if any."""
        (_, base_size), *deltas = commits
        if len(deltas) > 1 and sum(size for _, size in deltas) > base_size:
            return commits
        return deltas if len(deltas) >= self.max_change_sets else []

    def _fold(self, to_compact: _Parts) -> None:
        if to_compact:
            state = self._state()
            compacted = self._write(state, self._resolve(to_compact))
            updated_parts = {
                bucket: state.parts[bucket][: -len(to_compact[bucket])]
                + compacted[bucket]
                for bucket in to_compact
            }
            self._publish(state, state.parts | updated_parts)

    def _write(self, state: _TableState, rows: DataFrame) -> _Parts:
        commit_id = next(
            candidate
            for candidate in count(state.next_commit)
            if not self._folder(candidate).exists()
        )
        commit_dir = self._written[commit_id] = OwnedFolder(
            self.spark, self._folder(commit_id).path
        )
        bucketed = rows.select(*self.schema.names, self._bucket(state)).hint(
            "rebalance", "bucket"
        )
        # Sorting lets readers that filter on the first key skip most Parquet pages.
        bucketed.sortWithinPartitions("bucket", *self.keys).write.parquet(
            commit_dir.path, "append", "bucket"
        )
        if not (buckets := _list_partition_values(commit_dir, "bucket")):
            self._written.pop(commit_id).discard()
        return {
            bucket: [[commit_id, commit_dir.child(f"bucket={bucket}").size()]]
            for bucket in buckets
        }

    def _retire_all_but(self, *retained_parts: _Parts) -> None:
        """Delete partitions written by this instance, unless they are live or a recent DataFrame may still read them."""
        referenced = {
            part
            for parts in (self._state().parts, *retained_parts)
            for part in _to_commit_bucket_pairs(parts)
        }
        for commit_id, commit_dir in list(self._written.items()):
            for bucket in _list_partition_values(commit_dir, "bucket"):
                if (commit_id, bucket) not in referenced:
                    commit_dir.discard(f"bucket={bucket}")
            if all(referenced_id != commit_id for referenced_id, _ in referenced):
                self._written.pop(commit_id).discard()

    def _resolve(self, parts: _Parts, matching: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key across ``parts``."""
        deltas = _to_commit_bucket_pairs(
            {bucket: commits[1:] for bucket, commits in parts.items()}
        )
        base_df, parts_to_dedupe = (
            self._scan(_to_commit_bucket_pairs(parts) - deltas, matching),
            deltas,
        )
        if deltas and self.version:
            parts_to_dedupe = _to_commit_bucket_pairs(
                {
                    bucket: commits
                    for bucket, commits in parts.items()
                    if len(commits) > 1
                }
            )
            base_df = self._scan(
                _to_commit_bucket_pairs(parts) - parts_to_dedupe, matching
            )
        elif deltas:
            # Spark broadcasts the delta keys while their files are small, which avoids shuffling the base files.
            base_df = base_df.join(self._scan(deltas), list(self.keys), "left_anti")
        latest_df = self._scan(parts_to_dedupe, matching)
        if len(parts_to_dedupe) > len({bucket for _, bucket in parts_to_dedupe}):
            # Repartition by the join keys so that the caller's windows over them need no further shuffle.
            partitioned_df = (
                latest_df
                if matching is None
                else latest_df.repartition(*matching.columns)
            )
            latest_df = get_latest_per_key(
                partitioned_df, self.keys, self.version or ["commit"]
            )
        return base_df.select(*self.schema.names).union(
            latest_df.select(*self.schema.names)
        )

    def _scan(
        self, parts: Collection[tuple[int, int]], matching: DataFrame | None = None
    ) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, self.schema)
        partition_paths = [
            f"{self.path}/commit={commit_id}/bucket={bucket}"
            for commit_id, bucket in sorted(parts)
        ]
        rows = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*partition_paths)
        )
        return (
            rows
            if matching is None
            else rows.join(matching, matching.columns, "left_semi")
        )

    def _parts_of(self, rows: DataFrame) -> _Parts:
        state = self._state()
        matched_buckets = (
            {
                row.bucket
                for row in rows.select(self._bucket(state)).distinct().collect()
            }
            if state.parts
            else ()
        )
        return {
            bucket: commits
            for bucket, commits in state.parts.items()
            if bucket in matched_buckets
        }

    def _bucket(self, state: _TableState) -> Column:
        bucket_key = self.schema[self.keys[0]]
        return F.pmod(
            F.xxhash64(F.col(bucket_key.name).cast(bucket_key.dataType)),
            state.n_buckets,
        ).alias("bucket")

    def _state(self) -> _TableState:
        states = [
            _TableState(
                self.buckets
                or int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
            )
        ]
        for manifest in (self._root.child(f"_live-{slot}") for slot in (0, 1)):
            if manifest.exists() and (manifest_json := manifest.read_text()).endswith(
                "\n"
            ):
                n_buckets, parts, serial, next_commit = json.loads(manifest_json)
                states.append(_TableState(n_buckets, dict(parts), serial, next_commit))
        return max(states, key=lambda state: state.serial)

    def _publish(self, previous_state: _TableState, parts: _Parts) -> None:
        serial = previous_state.serial + 1
        next_commit = max(
            [
                previous_state.next_commit,
                *(commit_id + 1 for commit_id, _ in _to_commit_bucket_pairs(parts)),
            ]
        )
        manifest_json = json.dumps(
            [previous_state.n_buckets, list(parts.items()), serial, next_commit]
        )
        self._root.child(f"_live-{serial % 2}").write_text(manifest_json + "\n")

    def _folder(self, commit_id: int) -> Location:
        return self._root.child(f"commit={commit_id}")

    @cached_property
    def _root(self) -> Location:
        return Location(self.spark, self.path)


def _to_commit_bucket_pairs(parts: _Parts) -> set[tuple[int, int]]:
    """Flatten ``parts`` into (commit ID, bucket) pairs."""
    return {
        (commit_id, bucket)
        for bucket, commits in parts.items()
        for commit_id, _ in commits
    }


def _list_partition_values(directory: Location, partition_column: str) -> set[int]:
    return {
        int(name.removeprefix(f"{partition_column}="))
        for name in directory.children()
        if name.startswith(f"{partition_column}=")
    }
