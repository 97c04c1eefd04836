"""Plain Parquet tables with all-or-nothing writes, readable by any Parquet reader.

The table directory contains only the current data. Each write is staged next to it in `_log/<table>`, committed
there with an empty marker file, and then moved into place; superseded files are moved out. Interrupted moves are
completed the next time the table is opened. External readers can see a partial write only while files are being moved.

The log is not required for reads, so a directory written by another tool can be adopted. Files are never
overwritten or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.lifecycle import month_of
from orderloom.operators.frames import empty_frame
from orderloom.session import shuffle_partitions
from orderloom.sources.stored_table import APPEND, REPLACE, UnreadableTable
from orderloom.storage import Location
from orderloom.workspace import write_and_count

COMPACT = "compact"
MONTH_COLUMN = "year_month"
# Only files below this size are compacted.
SMALL_FILE_BYTES = 32 * 2**20

_ROWS_PER_WRITER = 1_000_000
# These tables consist largely of random IDs, which Snappy cannot compress.
_COMPRESSION = "zstd"
_NULL_PARTITION = f"{MONTH_COLUMN}=__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DateFilter:
    """A filter on inclusive date ranges. If `undated` is set, null timestamps also match."""

    ranges: Sequence[tuple[date, date]]
    undated: bool = False

    @classmethod
    def around(cls, days: Iterable[date | None], margin_days: int = 0) -> DateFilter:
        """Build a filter with one range per month in `days`, padded by `margin_days`. None matches null timestamps."""
        days, days_by_month = set(days), {}
        for day in sorted(days - {None}):
            days_by_month.setdefault((day.year, day.month), []).append(day)
        margin = timedelta(margin_days)
        padded_ranges = [
            (
                max(month_days[0], date.min + margin) - margin,
                min(month_days[-1], date.max - margin) + margin,
            )
            for month_days in days_by_month.values()
        ]
        return cls(padded_ranges, None in days)

    def touches(self, partition: str) -> bool:
        if partition == _NULL_PARTITION:
            return self.undated
        month = date.fromisoformat(partition.removeprefix(f"{MONTH_COLUMN}="))
        return any(start.replace(day=1) <= month <= end for start, end in self.ranges)

    def holds(self, timestamp_col: str) -> Column:
        """Return a predicate that Spark can push down to skip row groups using their statistics."""
        predicates = [f"`{timestamp_col}` IS NULL" if self.undated else "false"] + [
            f"`{timestamp_col}` >= TIMESTAMP_NTZ '{start}' AND `{timestamp_col}` <= TIMESTAMP_NTZ '{end} 23:59:59.999999'"
            for start, end in self.ranges
        ]
        # Combine predicates pairwise to keep the expression tree shallow, even with many months.
        while len(predicates) > 1:
            predicates = [
                f"({' OR '.join(predicates[i : i + 2])})"
                for i in range(0, len(predicates), 2)
            ]
        return F.expr(predicates[0])


@dataclass(frozen=True)
class WriteRecord:
    """A write log entry. `label` identifies the loaded data, such as a load date or a micro-batch."""

    number: int
    kind: str
    rows: int
    rows_after: int
    draft: str
    label: str

    @classmethod
    def from_marker(cls, name: str) -> WriteRecord:
        number, kind, rows, rows_after, staging_id, label = name.split(".", 5)
        return cls(int(number), kind, int(rows), int(rows_after), staging_id, label)

    @property
    def marker(self) -> str:
        return f"{self.number:09d}.{self.kind}.{self.rows}.{self.rows_after}.{self.draft}.{self.label}"


class ParquetTable:
    """A directory of Parquet files, partitioned by `year_month` if `dated_by` names a timestamp column.

    An existing unpartitioned directory stays unpartitioned until it is compacted.
    """

    def __init__(self, spark: SparkSession, path: str, dated_by: str | None = None):
        self.spark = spark
        self.path = path
        self.dated_by = dated_by
        parent, _, name = path.rstrip("/").rpartition("/")
        self._root = Location(spark, path)
        self._log = Location(spark, f"{parent or '.'}/_log/{name}")
        self._schema: StructType | None = None
        self._known: list[WriteRecord] = []

    def history(self) -> list[WriteRecord]:
        """Return all committed writes, oldest first."""
        # Streams can run for months, so refresh the cached log only if another writer has written since.
        if not self._known or (self._log / f"drafts/{len(self._known) + 1}").exists():
            writes = [
                WriteRecord.from_marker(name)
                for name in (self._log / "writes").visible_names()
            ]
            if writes and not (self._draft(writes[-1]) / "moved").exists():
                self._move_in(writes[-1])
            self._known = writes
        return list(self._known)

    def _entries(self) -> list[str]:
        """List the data files or month partitions. An empty directory is an error, not a new table."""
        has_history = bool(self.history())
        entries = self._root.visible_names()
        if not entries and (has_history or self._root.exists()):
            raise UnreadableTable(f"{self.path} has no data files")
        if any("=" in name for name in entries) and not all(
            name.startswith(f"{MONTH_COLUMN}=") for name in entries
        ):
            raise UnreadableTable(
                f"{self.path} is neither a folder of files nor one of months"
            )
        return entries

    def exists(self) -> bool:
        return bool(self.history() and self._root.exists() or self._entries())

    def has_label(self, label: str | date) -> bool:
        return any(write.label == str(label) for write in self.history())

    def row_count(self) -> int:
        """Return the row count from the log, falling back to a scan that also verifies all files can be opened."""
        if not self.exists():
            return 0
        if self._known:
            return self._known[-1].rows_after
        try:
            return self.read().count()
        except (Py4JJavaError, PySparkException) as error:
            raise UnreadableTable(f"{self.path} cannot be read as Parquet") from error

    def _scan(self, paths: Sequence[str], **options: str) -> DataFrame:
        reader = self.spark.read.option("recursiveFileLookup", True)
        self._schema = self._schema or reader.parquet(self.path).schema
        if not paths:
            return empty_frame(self.spark, self._schema)
        return reader.schema(self._schema).options(**options).parquet(*paths)

    def read(self, date_filter: DateFilter | None = None) -> DataFrame:
        """Read the current rows. `date_filter` filters them and prunes partitions before their files are listed."""
        entries = self._entries()
        if not entries:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        if date_filter is None:
            return self._scan([self.path])
        paths = [self.path]
        if _is_partitioned_by_month(entries):
            paths = [
                f"{self.path}/{name}" for name in entries if date_filter.touches(name)
            ]
        return self._scan(paths).filter(date_filter.holds(self.dated_by))

    def read_appended(self, appends: Sequence[WriteRecord]) -> DataFrame:
        """Read the rows added by `appends`. Fails if the table has since been replaced or compacted."""
        if any(
            write.kind != APPEND for write in self.history()[appends[0].number - 1 :]
        ):
            raise ValueError(
                f"{self.path} has been rewritten since write {appends[0].number}"
            )
        return self._scan(
            [self.path],
            pathGlobFilter=f"{{{','.join(str(write.number) for write in appends)}}}-part-*",
        )

    def _draft(self, write: WriteRecord) -> Location:
        return self._log / f"drafts/{write.number}/{write.draft}"

    def new_side_folder(self) -> Location:
        """Return a unique location for archiving this table's superseded data."""
        return self._log / f"superseded/{uuid.uuid4().hex}"

    def superseded_folders(self) -> list[str]:
        """List directories of old versions and abandoned staged writes, safe to delete while no write is running."""
        stale_dirs = [
            f"superseded/{name}" for name in (self._log / "superseded").names()
        ]
        for write in self.history():
            staging_root = f"drafts/{write.number}"
            stale_dirs += [
                f"{staging_root}/{name}"
                for name in (self._log / staging_root).names()
                if name != write.draft
            ]
        return [f"{self._log.uri}/{name}" for name in stale_dirs]

    def stage(
        self,
        rows: DataFrame,
        kind: str,
        label: str | date,
        max_rows: int | None = None,
        regroup: bool = True,
    ) -> WriteRecord:
        """Stage the next write, which stays invisible to readers until `commit`. `max_rows` is only a planning hint.

        If `regroup` is false, rows are not repartitioned by month, so each task writes one file per month it contains.
        """
        entries = self._entries()
        rows_before = self.row_count()
        kind = kind if entries else REPLACE
        if kind != REPLACE and dict(rows.dtypes) != dict(self._scan([]).dtypes):
            raise UnreadableTable(
                f"{self.path} has other columns or types than {rows.schema.simpleString()}"
            )

        number = len(self._known) + 1
        staging_id = uuid.uuid4().hex
        staging_path = f"{self._log.uri}/drafts/{number}/{staging_id}/rows"
        if self.dated_by and (kind == REPLACE or _is_partitioned_by_month(entries)):
            with_month_df = rows.withColumn(MONTH_COLUMN, month_of(self.dated_by))
            output_df = (
                _repartition_for_write(with_month_df, max_rows)
                if regroup
                else with_month_df
            )
            count = write_and_count(
                output_df,
                staging_path,
                MONTH_COLUMN,
                sort_by=[MONTH_COLUMN, self.dated_by],
                compression=_COMPRESSION,
            )
            if not count and kind == REPLACE:
                # Readers need at least one file to infer the schema.
                empty_frame(self.spark, rows.schema).write.parquet(
                    f"{staging_path}/{_NULL_PARTITION}"
                )
        else:
            count = write_and_count(rows, staging_path, compression=_COMPRESSION)
        rows_after = {
            REPLACE: count,
            APPEND: rows_before + count,
            COMPACT: rows_before,
        }[kind]
        return WriteRecord(number, kind, count, rows_after, staging_id, str(label))

    def commit(self, staged: WriteRecord) -> WriteRecord:
        """Record a staged write in the log and move its files into the table."""
        (self._log / f"writes/{staged.marker}").create_marker()
        self._move_in(staged)
        self._known = [*self._known[: staged.number - 1], staged]
        return staged

    def _move_in(self, write: WriteRecord) -> None:
        """Complete any pending file moves for a committed write."""
        staging_dir = self._draft(write)
        archive_dir = self._log / f"superseded/{write.draft}"
        staged_data = staging_dir / "rows"
        if write.kind == REPLACE:
            self._schema = None
            if staged_data.exists():
                if self._root.exists():
                    self._root.move_to(archive_dir)
                staged_data.move_to(self._root)
        elif write.rows:
            for name, _ in (staging_dir / "merged").data_files():
                if (self._root / name).exists():
                    (self._root / name).move_to(archive_dir / name)
            for name, _ in staged_data.data_files():
                partition, separator, filename = name.rpartition("/")
                (staged_data / name).move_to(
                    self._root / f"{partition}{separator}{write.number}-{filename}"
                )
        (staging_dir / "moved").create_marker()

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        label: str | date,
        max_rows: int | None = None,
        regroup: bool = True,
    ) -> WriteRecord:
        committed = self.commit(self.stage(rows, kind, label, max_rows, regroup))
        self._schema = rows.schema
        return committed

    def append(
        self,
        rows: DataFrame,
        label: str | date,
        max_rows: int | None = None,
        regroup: bool = True,
    ) -> WriteRecord:
        """Append `rows` in one all-or-nothing write. They may be derived from this table. See `stage` for options."""
        return self._write(rows, APPEND, label, max_rows, regroup)

    def replace(self, rows: DataFrame, label: str | date) -> WriteRecord:
        """Replace the table's contents with `rows`, which may be derived from this table."""
        return self._write(rows, REPLACE, label)

    def compact(
        self, date_filter: DateFilter | None = None, max_small_files: int = 1
    ) -> None:
        """Compact the small files in each partition that has more than `max_small_files`. The data is unchanged.

        Other files are neither read nor moved, and `date_filter` limits which partitions are inspected. Only an
        unpartitioned table is rewritten in full.
        """
        if not self.dated_by:
            raise ValueError(f"{self.path} is not kept by month")
        entries = self._entries()
        if entries and not _is_partitioned_by_month(entries):
            self.replace(self.read(), COMPACT)
            return
        files_to_compact = []
        for partition in (
            name for name in entries if date_filter is None or date_filter.touches(name)
        ):
            small_files = [
                f"{partition}/{name}"
                for name, size in (self._root / partition).data_files()
                if size < SMALL_FILE_BYTES
            ]
            files_to_compact += (
                small_files if len(small_files) > max_small_files else []
            )
        if files_to_compact:
            staged = self.stage(
                self._scan([f"{self.path}/{name}" for name in files_to_compact]),
                COMPACT,
                COMPACT,
            )
            for name in files_to_compact:
                (self._draft(staged) / f"merged/{name}").create_marker()
            self.commit(staged)


def _is_partitioned_by_month(entries: Sequence[str]) -> bool:
    return entries[0].startswith(f"{MONTH_COLUMN}=")


def _repartition_for_write(rows: DataFrame, max_rows: int | None) -> DataFrame:
    """Repartition so that small month partitions get one file and large ones get several."""
    if max_rows is not None and max_rows <= _ROWS_PER_WRITER:
        # Rebalancing would coalesce an input this small into one task, which would write all months sequentially.
        return rows.repartition(
            min(shuffle_partitions(rows.sparkSession), 16), MONTH_COLUMN
        )
    return rows.hint("rebalance", MONTH_COLUMN)
