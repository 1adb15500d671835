"""A partitioned, merge-on-read Parquet table with one current row per key. Updates write only the changed rows.

Each update is written to a new folder and committed with an empty marker file. Files are never renamed,
rewritten or deleted, so the table stays readable on any file system if a job fails at any point.
Lookups and compaction read only the partitions affected by an update. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.operators.joins import bloom_prefilter
from tickloom.sources import files
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import create_local_dataframe, write_parquet

Transform = Callable[[DataFrame], DataFrame]
Partitioning = Callable[..., Column]

_CHANGES, _SNAPSHOT = "changes", "snapshot"
_SECONDS_PER_DAY = 86_400


def partition_by_period(days: int) -> Partitioning:
    """Partition into periods of ``days`` days by the first key column, which must be a timestamp."""
    return lambda ts, *_: F.floor(F.unix_seconds(ts) / (days * _SECONDS_PER_DAY)).cast(
        "int"
    )


def partition_by_hash(num_buckets: int) -> Partitioning:
    """Hash-partition by key into ``num_buckets`` partitions."""
    return lambda *key: F.pmod(F.xxhash64(*key), F.lit(num_buckets)).cast("int")


class _Commit(NamedTuple):
    version: int
    kind: str
    folder: str


class _Snapshot(NamedTuple):
    """The commits containing current rows. ``bases`` maps each base to its partitions superseded by a later base."""

    bases: dict[_Commit, set[int]]
    changes: list[_Commit]


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table stored at ``path``. Files are sorted by ``key``, so put its timestamp column first, if any."""

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...]
    partitioning: Partitioning = partition_by_hash(1)
    snapshot_every: int = 30
    batch_id: int | None = None

    def for_batch(self, batch_id: int) -> "KeyedTable":
        """Return the table as of the start of a micro-batch. Retries read the same rows and writes are idempotent."""
        return replace(self, batch_id=batch_id)

    def is_empty(self) -> bool:
        """Return whether the table has no visible commits."""
        return not self._visible()

    def versions(self) -> DataFrame:
        """Return the stored rows, including superseded ones, with ``version`` and partition ``part`` in one scan."""
        return self._scan(*self._state())

    def newest(self, versions: DataFrame) -> DataFrame:
        """Return the row with the highest ``version`` for each key."""
        rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("version"))
        )
        return (
            versions.drop("part")
            .withColumn("_age", rank)
            .filter(F.col("_age") == 1)
            .drop("_age", "version")
        )

    def read(self, key_filter: Transform | None = None) -> DataFrame:
        """Return the current rows. ``key_filter`` filters by key before deduplication to reduce the shuffle."""
        state = self._state()
        if key_filter is None:
            return self._current(state)
        versions = key_filter(self._scan(*state))
        return (
            self.newest(versions) if state.changes else versions.drop("version", "part")
        )

    def last_partition(self) -> DataFrame:
        """Return the ``versions`` in the highest partition, pruning all other partitions."""
        bases, changes = state = self._state()
        partitions = set().union(*map(self._parts, (*bases, *changes)))
        return self._scan(*state).filter(F.col("part") == max(partitions, default=None))

    def upsert(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Atomically upsert ``df``, which must have at most one row per key, and return its rows as stored.

        Evenly distributed input can skip ``rebalance``: each task then writes one file per partition it holds.
        """
        commits = self._commits()
        latest_version = commits[-1].version if commits else -1
        version = latest_version + 1 if self.batch_id is None else self.batch_id
        if version < latest_version:
            raise RuntimeError(
                f"{self.path} is at batch {latest_version}, not {version}. Was its stream's checkpoint lost?"
            )
        existing_commit = next(
            (
                commit
                for commit in commits
                if (commit.version, commit.kind) == (version, _CHANGES)
            ),
            None,
        )
        if (
            existing_commit is None
            and 1 + len(self._state().changes) >= self.snapshot_every
        ):
            self.compact()
        return self._scan(
            {}, [existing_commit or self._commit(df, version, _CHANGES, rebalance)]
        ).drop("version", "part")

    def sharing_keys_with(self, df: DataFrame) -> Transform:
        """Return a semi-join filter on the keys in ``df``, which is read several times and should be materialized."""
        prefilter = self._near(df)
        return lambda stored_df: prefilter(stored_df).join(
            df, list(self.key), "left_semi"
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table. ``df`` must have one row per key."""
        if self.is_empty():
            return df
        prefilter = self._near(materialize(df.select(*self.key)))
        return df.join(prefilter(self.versions()), list(self.key), "left_anti")

    def merge(self, df: DataFrame, combine: Transform) -> DataFrame:
        """Reduce ``df`` and the matching stored rows to one row per key with ``combine``, then upsert the result."""
        if self.is_empty():
            return self.upsert(combine(df))
        incoming_df = materialize(combine(df))
        return self.upsert(
            combine(
                incoming_df.unionByName(self.read(self.sharing_keys_with(incoming_df)))
            )
        )

    def compact(self) -> None:
        """Compact the changed partitions into one snapshot so that reads no longer need to merge changes."""
        state = self._state()
        if state.changes:
            self._commit(
                self._current(state, only_changed_parts=True),
                state.changes[-1].version,
                _SNAPSHOT,
            )

    def obsolete_folders(self) -> list[str]:
        """List folders that new readers do not use: those superseded by a snapshot or orphaned by an interrupted job.

        They are safe to delete while no job is running.
        """
        bases, changes = self._state()
        folders = {
            f"{self.path}/data/{name}"
            for name in files.list_names(self.spark, f"{self.path}/data")
        }
        superseded = {
            f"{self._folder(base)}/part={part}"
            for base, partitions in bases.items()
            for part in partitions
        }
        return sorted(
            folders - {self._folder(commit) for commit in (*bases, *changes)}
            | superseded
        )

    def _near(self, df: DataFrame) -> Transform:
        """Return an approximate filter on the keys in ``df`` using partition and row group pruning and a Bloom filter."""
        partitions = [
            part
            for (part,) in df.select(self.partitioning(*self.key)).distinct().collect()
        ]
        predicate = F.col("part").isin(partitions) & (
            F.col(self.key[0]) >= df.select(F.min(self.key[0])).scalar()
        )
        return lambda stored_df: bloom_prefilter(
            stored_df.filter(predicate), df, self.key
        )

    def _commits(self) -> list[_Commit]:
        names = files.list_names(self.spark, f"{self.path}/commits")
        return sorted(
            _Commit(int(name.split("-")[0]), name.split("-")[1], name) for name in names
        )

    def _visible(self) -> list[_Commit]:
        return [
            commit
            for commit in self._commits()
            if self.batch_id is None or commit.version < self.batch_id
        ]

    def _state(self) -> _Snapshot:
        """Resolve the active commits. A snapshot includes all earlier changes, so the first commit counts as one."""
        visible_commits = self._visible()
        base_commits = [
            commit
            for commit in visible_commits
            if commit.kind == _SNAPSHOT or commit == visible_commits[0]
        ]
        bases, covered_partitions = {}, set()
        for commit in reversed(base_commits):
            partitions = self._parts(commit)
            if partitions - covered_partitions:
                bases[commit] = partitions & covered_partitions
            covered_partitions |= partitions
        return _Snapshot(
            bases, [commit for commit in visible_commits if commit > base_commits[-1]]
        )

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/data/commit={commit.folder}"

    def _parts(self, commit: _Commit) -> set[int]:
        names = files.list_names(self.spark, self._folder(commit))
        return {
            int(name.removeprefix("part="))
            for name in names
            if name.startswith("part=")
        }

    def _scan(
        self, bases: dict[_Commit, set[int]], changes: list[_Commit]
    ) -> DataFrame:
        if not bases and not changes:
            return create_local_dataframe(
                self.spark, [], f"{self.schema}, part int, version int"
            )
        reader = self.spark.read.schema(f"{self.schema}, commit string, part int")
        df = reader.option("basePath", f"{self.path}/data").parquet(
            *map(self._folder, (*bases, *changes))
        )
        for base, superseded_partitions in bases.items():
            if superseded_partitions:
                df = df.filter(
                    (F.col("commit") != base.folder)
                    | ~F.col("part").isin(superseded_partitions)
                )
        return df.withColumn(
            "version", F.substring_index("commit", "-", 1).cast("int")
        ).drop("commit")

    def _current(self, state: _Snapshot, only_changed_parts: bool = False) -> DataFrame:
        # Base commits usually hold most of the data, so anti-join only the partitions that have changes.
        base_df = self._scan(state.bases, []).drop("version")
        if not state.changes:
            return base_df.drop("part")
        changes_df = self._scan({}, state.changes)
        has_changes = F.col("part").isin(set().union(*map(self._parts, state.changes)))
        unchanged_df = (
            base_df.filter(has_changes)
            .drop("part")
            .join(changes_df, list(self.key), "left_anti")
        )
        merged_df = self.newest(changes_df).unionByName(unchanged_df)
        if only_changed_parts:
            return merged_df
        return merged_df.unionByName(base_df.filter(~has_changes).drop("part"))

    def _commit(
        self, df: DataFrame, version: int, kind: str, rebalance: bool = True
    ) -> _Commit:
        commit = _Commit(version, kind, f"{version:010d}-{kind}-{uuid.uuid4().hex}")
        output_df = df.to(StructType.fromDDL(self.schema)).withColumn(
            "part", self.partitioning(*self.key)
        )
        # Rebalancing keeps the file count per partition low and splits partitions too large for one task.
        sorted_df = (
            output_df.hint("rebalance", "part") if rebalance else output_df
        ).sortWithinPartitions("part", *self.key)
        write_parquet(
            sorted_df, self._folder(commit), partition_by="part", compression="zstd"
        )
        files.write_text(self.spark, f"{self.path}/commits/{commit.folder}", "")
        return commit
