"""A Parquet table with one current row per key that stays readable if a write is interrupted."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from riskframe.sources import files

SNAPSHOT = "snapshot"
CHANGES = "changes"
# Suffixed with a commit number: a compacted delta that replaces all deltas from that commit on.
CHANGES_SINCE = "changes-since-"
COMPACTION = "compaction"
MAX_PENDING_CHANGES = 8


@dataclass(frozen=True)
class Commit:
    """A committed write. Its four fields are encoded in the marker file name."""

    number: int
    kind: str
    folder: str
    label: str

    @classmethod
    def from_marker(cls, name: str) -> Commit:
        """Parse a commit from its marker file name."""
        number, kind, folder, label = name.split(".", 3)
        return cls(int(number), kind, folder, unquote(label))

    @property
    def marker(self) -> str:
        """The marker file name. Marker names sort in commit order."""
        return (
            f"{self.number:010d}.{self.kind}.{self.folder}.{quote(self.label, safe='')}"
        )


class KeyedTable:
    """A merge-on-read table: Parquet folders in ``data/``, empty commit markers in ``commits/``.

    Each write goes to a new folder and becomes visible only once its marker exists, so nothing is
    modified in place and readers never see a partial write. An upsert stores only the changed rows
    as a delta, which readers merge with the latest snapshot. When too many deltas accumulate, the
    newest are compacted; an older commit is rewritten only once the later ones total half its size.
    Only one writer is supported at a time, and keys must not be null.

    Nothing is deleted by default. With ``retained_commits``, data written by this instance is
    deleted once it has been superseded for that many commits, which gives readers a grace period.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        retained_commits: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._retained_commits = retained_commits
        self._own_rows: dict[Commit, str] = {}
        self._commits: list[Commit] = []
        self._schemas: dict[str, StructType | None] = {}

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        folder = files.join_path(self.path, "commits")
        if files.count_entries(self.spark, folder) != len(self._commits):
            names = sorted(files.list_names(self.spark, folder))
            self._commits = [
                Commit.from_marker(name) for name in names if name[0].isdigit()
            ]
        return list(self._commits)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        active_commits = _get_active_commits(self.commits())
        if not active_commits:
            raise FileNotFoundError(f"no table is saved at {self.path}")
        return self._overlay([self._rows(commit) for commit in active_commits])

    def new_folder(self) -> str:
        """Return a new folder path for the next write. Files staged there are committed with it."""
        return files.join_path(self.path, "data", uuid.uuid4().hex)

    def folder_of(self, commit: Commit) -> str:
        """Return the path of a commit's data folder."""
        return files.join_path(self.path, "data", commit.folder)

    def replace(
        self, df: DataFrame, label: str = "replace", folder: str | None = None
    ) -> None:
        """Replace the contents of the table with ``df``."""
        self._publish(df, SNAPSHOT, label, folder)

    def upsert(
        self, df: DataFrame, label: str = "upsert", folder: str | None = None
    ) -> None:
        """Upsert ``df`` (one row per key), replacing existing rows with the same key."""
        self._publish(df, CHANGES if self.commits() else SNAPSHOT, label, folder)
        active_commits = _get_active_commits(self.commits())
        if len(active_commits) > MAX_PENDING_CHANGES:
            self._compact(active_commits)

    def superseded_paths(self) -> list[str]:
        """Return the data paths that new readers no longer need, including any already deleted."""
        commits = self.commits()
        active_commits = _get_active_commits(commits)
        return [
            self._rows_path(commit)
            for commit in commits
            if commit not in active_commits
        ]

    def _compact(self, active_commits: list[Commit]) -> None:
        sizes = [
            files.get_total_bytes(self.spark, self._rows_path(c))
            for c in active_commits
        ]
        start = len(active_commits) - 2
        while start and 2 * sum(sizes[start:]) >= sizes[start - 1]:
            start -= 1
        kind = f"{CHANGES_SINCE}{active_commits[start].number}" if start else SNAPSHOT
        compacted_df = self._overlay([self._rows(c) for c in active_commits[start:]])
        self._publish(compacted_df.hint("rebalance"), kind, COMPACTION, None)

    def _expire(self) -> None:
        old_commits = self._commits[
            : max(len(self._commits) - self._retained_commits, 0)
        ]
        for commit in self._own_rows.keys() & (
            set(old_commits) - set(_get_active_commits(old_commits))
        ):
            files.remove_own_folder(self.spark, self._own_rows.pop(commit))

    def _publish(
        self, df: DataFrame, kind: str, label: str, folder: str | None
    ) -> None:
        commits = self.commits()
        folder = folder or self.new_folder()
        number = commits[-1].number + 1 if commits else 0
        commit = Commit(number, kind, folder.rsplit("/", 1)[-1], label)
        df.write.parquet(files.join_path(folder, "rows"))
        files.create_marker(
            self.spark, files.join_path(self.path, "commits", commit.marker)
        )
        self._commits.append(commit)
        self._schemas[commit.folder] = df.schema
        self._schemas = {
            c.folder: self._schemas.get(c.folder)
            for c in _get_active_commits(self._commits)
        }
        if self._retained_commits is not None:
            self._own_rows[commit] = files.join_path(folder, "rows")
            self._expire()

    def _rows_path(self, commit: Commit) -> str:
        return files.join_path(self.folder_of(commit), "rows")

    def _rows(self, commit: Commit) -> DataFrame:
        cached_schema = self._schemas.get(commit.folder)
        reader = (
            self.spark.read.schema(cached_schema) if cached_schema else self.spark.read
        )
        return reader.parquet(self._rows_path(commit))

    def _overlay(self, commit_dfs: Sequence[DataFrame]) -> DataFrame:
        base_df, *delta_dfs = commit_dfs
        if not delta_dfs:
            return base_df
        latest_df = (
            delta_dfs[0]
            if len(delta_dfs) == 1
            else _get_latest_rows(delta_dfs, self.key)
        )
        unchanged_df = base_df.join(latest_df.select(self.key), self.key, "left_anti")
        return latest_df.unionByName(unchanged_df)


def _get_active_commits(commits: list[Commit]) -> list[Commit]:
    """Return the commits that make up the table state: a snapshot and the deltas to apply to it."""
    active_commits: list[Commit] = []
    for commit in commits:
        if commit.kind != CHANGES:
            since = (
                0
                if commit.kind == SNAPSHOT
                else int(commit.kind.removeprefix(CHANGES_SINCE))
            )
            active_commits = [c for c in active_commits if c.number < since]
        active_commits.append(commit)
    return active_commits


def _get_latest_rows(delta_dfs: Sequence[DataFrame], key: list[str]) -> DataFrame:
    """Return the latest row for each key. A window partition has at most one row per delta."""
    versioned_dfs = [
        df.withColumn("_version", lit(i)) for i, df in enumerate(delta_dfs)
    ]
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(desc("_version")))
    ranked_df = reduce(DataFrame.unionByName, versioned_dfs).withColumn(
        "_age", row_number
    )
    return ranked_df.filter("_age = 1").drop("_version", "_age")
