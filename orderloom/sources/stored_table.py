"""Versioned Parquet tables with atomic commits, used to persist batch and streaming job state.

Each write creates an empty intent marker in `_commits`, writes its data to its own `commit=<number>` directory, and
commits by renaming the marker. Readers follow the markers, so a partial write is never visible and is overwritten by
the next one. Committed data is never modified or moved, so it can be read while a stream is writing. Concurrent
writers are not supported. For tables that external tools also read, see `plain_table`.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.storage import Location
from orderloom.workspace import write_and_count

APPEND = "append"
REPLACE = "replace"
# A compaction supersedes earlier commits, starting at the commit number stored in its label.
COMPACT = "fold"


class UnreadableTable(RuntimeError):
    """Raised when a table's contents are unreadable or inconsistent with its commit markers."""


@dataclass(frozen=True)
class Commit:
    """A completed write. `label` identifies the loaded data, such as a load date or a micro-batch."""

    number: int
    kind: str
    rows: int
    label: str

    @classmethod
    def from_marker(cls, name: str) -> Commit:
        number, kind, rows, label = name.split(".", 3)
        return cls(int(number), kind, int(rows), label)

    @property
    def marker(self) -> str:
        return f"{self.number:09d}.{self.kind}.{self.rows}.{self.label}"


def _commit_folder_name(number: int) -> str:
    return f"commit={number:09d}"


class StoredTable:
    """A versioned table made up of the latest replace commit and all subsequent appends."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._root = Location(spark, path)
        self._markers = self._root / "_commits"
        self._schema: StructType | None = None
        self._known: list[Commit] = []

    def _intent(self, number: int) -> Location:
        return self._markers / f"_writing-{number:09d}"

    def history(self) -> list[Commit]:
        """Return all commits, oldest first. A directory with untracked data is an error, not a new table."""
        # Streams can run for months, so refresh the cached log only if another writer has written since.
        if (
            self._known
            and not (self._root / _commit_folder_name(len(self._known) + 1)).exists()
        ):
            return list(self._known)
        folders = self._root.visible_names()
        commits = [Commit.from_marker(name) for name in self._markers.visible_names()]
        numbers = [commit.number for commit in commits]
        is_contiguous = numbers == list(range(1, len(commits) + 1))
        if self._intent(len(commits) + 1).exists():
            numbers.append(len(commits) + 1)
        if not is_contiguous or not set(folders) <= set(
            map(_commit_folder_name, numbers)
        ):
            if len(self._markers.visible_names()) > len(commits):
                # The writer committed between the two listings, so retry.
                return self.history()
            raise UnreadableTable(
                f"the content of {self.path} does not match its commit markers"
            )
        self._known = commits
        return list(commits)

    def current(self) -> list[Commit]:
        """Return the commits in the current snapshot."""
        snapshot = []
        for commit in self.history():
            if commit.kind != APPEND:
                snapshot = [
                    prior
                    for prior in snapshot
                    if commit.kind == COMPACT and prior.number < int(commit.label)
                ]
            snapshot.append(commit)
        return snapshot

    def exists(self) -> bool:
        return bool(self.history())

    def has_label(self, label: str | date) -> bool:
        return any(commit.label == str(label) for commit in self.history())

    def folder(self, commit: Commit) -> str:
        return f"{self.path}/{_commit_folder_name(commit.number)}"

    def superseded_folders(self) -> list[str]:
        """List directories of old versions, safe to delete once no reader is using them."""
        snapshot = set(self.current())
        return [
            self.folder(commit) for commit in self.history() if commit not in snapshot
        ]

    def read_commits(self, commits: list[Commit]) -> DataFrame:
        """Read the rows written by the given commits."""
        if not commits:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        reader = self.spark.read.option("recursiveFileLookup", True)
        rows = (reader.schema(self._schema) if self._schema else reader).parquet(
            *map(self.folder, commits)
        )
        self._schema = rows.schema
        return rows

    def read(self) -> DataFrame:
        return self.read_commits(self.current())

    def stage(self, rows: DataFrame, kind: str, label: str | date) -> Commit:
        """Stage the next write, which stays invisible to readers until `commit`."""
        number = len(self.history()) + 1
        if not self._intent(number).exists():
            self._intent(number).create_marker()
        count = write_and_count(rows, f"{self.path}/{_commit_folder_name(number)}")
        if number == 1 or kind == REPLACE:
            self._schema = rows.schema
        return Commit(number, kind, count, str(label))

    def commit(self, staged: Commit) -> Commit:
        """Make a staged write visible."""
        self._intent(staged.number).move_to(self._markers / staged.marker)
        self._known = [*self._known[: staged.number - 1], staged]
        return staged

    def append(self, rows: DataFrame, label: str | date) -> Commit:
        """Atomically append `rows`, which may be derived from this table."""
        return self.commit(self.stage(rows, APPEND, label))

    def replace(self, rows: DataFrame, label: str | date) -> Commit:
        """Replace the table with `rows`, which may be derived from it. The previous version remains readable."""
        return self.commit(self.stage(rows, REPLACE, label))


class KeyedTable(StoredTable):
    """A merge-on-read table with one current row per non-null key.

    An upsert writes only the changed rows, and `read` merges these deltas with the base data. Small commits are
    compacted as they accumulate, and the table is rewritten only when the changes exceed `MAX_CHANGED_SHARE`.
    Upsert cost therefore scales with the size of the change rather than the size of the table.
    """

    MAX_CHANGED_SHARE = 0.2
    MAX_PENDING_COMMITS = 50

    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(spark, path)
        self.key = key

    def _latest_of(self, commits: list[Commit]) -> DataFrame:
        changes = self.read_commits(commits)
        # Commit numbers are zero-padded, so the maximum file path belongs to the latest commit.
        latest = F.max_by(
            F.struct(*changes.columns), F.col("_metadata.file_path")
        ).alias("latest")
        return changes.groupBy(self.key).agg(latest).select("latest.*")

    def read(self) -> DataFrame:
        snapshot = self.current()
        base_df = self.read_commits(snapshot[:1])
        if len(snapshot) == 1:
            return base_df
        unchanged_df = base_df.join(
            self.read_commits(snapshot[1:]).select(self.key), self.key, "left_anti"
        )
        return unchanged_df.select(*base_df.columns).unionByName(
            self._latest_of(snapshot[1:])
        )

    def upsert(self, changes: DataFrame, label: str | date) -> Commit:
        """Insert or replace rows by key. `changes` must contain at most one row per key."""
        committed = self.append(changes, label)
        base, *deltas = self.current()
        sizes = [commit.rows for commit in deltas]
        if sum(sizes) > self.MAX_CHANGED_SHARE * base.rows:
            self.replace(self.read(), label)
        elif len(deltas) > self.MAX_PENDING_COMMITS:
            # Skip leading commits that are larger than all later ones combined, to limit write amplification.
            start = next(
                (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
                -2,
            )
            self.commit(
                self.stage(
                    self._latest_of(deltas[start:]),
                    COMPACT,
                    f"{deltas[start].number:09d}",
                )
            )
        return committed
