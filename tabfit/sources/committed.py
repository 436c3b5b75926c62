"""Parquet tables with atomic commits.

Each write goes to a new folder under ``parts/`` and becomes visible only once its marker exists under
``commits/``. An interrupted write therefore leaves the table unchanged, and nothing is ever
overwritten. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabfit.operators.frames import latest_per_key, null_safe_join_condition, union_all
from tabfit.operators.lookup import broadcast_if_small
from tabfit.sources import files

# Commit kinds: a full snapshot, one version's changes, or the compacted changes since a version.
SNAPSHOT = "snapshot"
CHANGES = "changes"
_SINCE = "since"

MAX_PARTS = 16


class Commit(NamedTuple):
    first_version: int
    version: int
    folder: str
    marker: str


class CommitLog:
    """A versioned log of the completed writes under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._own = files.ManagedPaths(spark)

    def live_commits(self) -> list[Commit]:
        """Return the commits that have not been superseded, oldest first."""
        live = []
        for name in files.list_names(self.spark, f"{self.path}/commits"):
            version, kind, _ = name.split("-")
            first_version = {SNAPSHOT: 0, CHANGES: version}.get(
                kind, kind.removeprefix(_SINCE)
            )
            commit = Commit(
                int(first_version),
                int(version),
                f"{self.path}/parts/{name}",
                f"{self.path}/commits/{name}",
            )
            if live and live[-1][:2] == commit[:2]:
                raise RuntimeError(
                    f"two writers committed version {commit.version} of {self.path}"
                )
            if (
                not live
                or live[-1].version < commit.version
                or commit.first_version < live[-1].first_version
            ):
                live = [
                    *(
                        earlier
                        for earlier in live
                        if earlier.version < commit.first_version
                    ),
                    commit,
                ]
        return live

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        return max((commit.version for commit in self.live_commits()), default=-1)

    def exists(self) -> bool:
        return self.last_version() >= 0

    def commit(
        self, write_fn: Callable[[str], None], kind: str, version: int | None = None
    ) -> None:
        """Write a new folder with ``write_fn``, then publish it. Skip versions at or below the latest one."""
        last_version = self.last_version()
        version = last_version + 1 if version is None else version
        if version > last_version:
            self._publish(write_fn, kind, version)

    def read_commit(self, version: int) -> DataFrame:
        """Read the rows written by the live commit with the given version."""
        [folder] = (
            commit.folder for commit in self.live_commits() if commit.version == version
        )
        return self.spark.read.parquet(folder)

    def _publish(
        self, write_fn: Callable[[str], None], kind: str, version: int
    ) -> None:
        # Snapshot and compacted commits sort after the same version's changes commit, which they supersede.
        name = f"{version:012d}-{kind}-{uuid.uuid4().hex}"
        write_fn(self._own.claim(f"{self.path}/parts/{name}"))
        files.write_text(self.spark, self._own.claim(f"{self.path}/commits/{name}"), "")

    def _require_commits(self) -> list[Commit]:
        commits = self.live_commits()
        if not commits:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return commits


class CommittedTable(CommitLog):
    """A table that supports append and replace. Given a ``schema``, it reads as empty before the first commit.

    Files are sorted by the ``sorted_by`` columns to enable data skipping for selective filters on them.

    Above ``max_parts``, the newest parts are compacted. An older part is included only if it is no larger
    than the newer parts combined, so the bulk of the table is rewritten only after an equal volume of
    changes. Superseded parts are retained for active readers until the next compaction, and are then
    deleted if this instance wrote them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        sorted_by: Sequence[str] = (),
        max_parts: int = MAX_PARTS,
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.sorted_by = sorted_by
        self.max_parts = max_parts
        self._merged: list[Commit] = []

    def append(self, df: DataFrame, version: int | None = None) -> None:
        commits = self.live_commits()
        if len(commits) > self.max_parts and (
            version is None or version > commits[-1].version
        ):
            self._merge_newest(commits)
        self.commit(self._writer(df), CHANGES, version)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        self.commit(self._writer(df), SNAPSHOT, version)

    def read(self, where: Column | str = "true") -> DataFrame:
        return self._read(
            self.live_commits() if self.schema else self._require_commits(), where
        )

    def _read(self, commits: list[Commit], where: Column | str) -> DataFrame:
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*(commit.folder for commit in commits)).filter(where)

    def _writer(self, df: DataFrame) -> Callable[[str], None]:
        return (
            df.sortWithinPartitions(*self.sorted_by) if self.sorted_by else df
        ).write.parquet

    def _merge_newest(self, commits: list[Commit]) -> None:
        sizes = [files.size_in_bytes(self.spark, commit.folder) for commit in commits]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(commits) - 2,
        )
        compacted = self._read(commits[start:], "true").hint(
            "rebalance", *self.sorted_by
        )
        self._publish(
            self._writer(compacted),
            f"{_SINCE}{commits[start].first_version}",
            commits[-1].version,
        )
        for commit in self._merged:
            self._own.remove_if_own(commit.marker)
            self._own.remove_if_own(commit.folder)
        self._merged = commits[start:]


class KeyedTable(CommittedTable):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    ``combine`` reduces rows to one per key and must be associative; by default the row from the latest
    commit is kept. Reads merge only the keys that changed since the oldest part, and may filter
    on key columns only.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        sorted_by: Sequence[str] = (),
        max_parts: int = MAX_PARTS,
    ):
        super().__init__(spark, path, None, sorted_by, max_parts)
        self.key = list(key)
        self.combine = combine

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        self.append(self._combined([changes]), version)

    def _read(self, commits: list[Commit], where: Column | str) -> DataFrame:
        base_commit, *delta_commits = commits
        base = self.spark.read.parquet(base_commit.folder).filter(where)
        if not delta_commits:
            return base
        changes = [
            self.spark.read.schema(base.schema).parquet(commit.folder).filter(where)
            for commit in delta_commits
        ]
        changed_keys = broadcast_if_small(union_all(changes).select(*self.key))
        join_condition = null_safe_join_condition(base, changed_keys, self.key)
        if self.combine:
            changes.insert(0, base.join(changed_keys, join_condition, "left_semi"))
        return base.join(changed_keys, join_condition, "left_anti").unionByName(
            self._combined(changes)
        )

    def _combined(self, parts_oldest_first: list[DataFrame]) -> DataFrame:
        if self.combine:
            return self.combine(union_all(parts_oldest_first))
        df = union_all(
            part.withColumn("_place", lit(i))
            for i, part in enumerate(parts_oldest_first)
        )
        return latest_per_key(df, self.key, ["_place"]).drop("_place")
