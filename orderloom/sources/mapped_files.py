"""Read untyped CSV by header name, using an explicit mapping of column names and types."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.cells import parse_cell
from orderloom.operators.frames import empty_frame, union_all
from orderloom.session import run_concurrently
from orderloom.sources.csv_files import (
    positional_column_names,
    iter_part_files,
    read_header,
    scan_cells,
)


@dataclass(frozen=True)
class ColumnMapping:
    """A mapping that casts the CSV column `source` to `type` and renames it to `target`."""

    source: str
    target: str
    type: str


class MissingColumns(ValueError):
    """Raised when files are missing mapped columns. `refused` maps each rejected path to its missing columns."""

    def __init__(self, missing_by_path: Mapping[str, list[str]]):
        self.refused = dict(missing_by_path)
        super().__init__(
            "; ".join(
                f"{path} lacks {', '.join(names)}"
                for path, names in missing_by_path.items()
            )
        )


@dataclass(frozen=True)
class MappedFiles:
    """Mapped rows from accepted files, each with its `file_path`, and the missing columns of each rejected file."""

    rows: DataFrame
    refused: dict[str, list[str]]

    def all_rows(self) -> DataFrame:
        """Return the mapped columns, or raise `MissingColumns` if any file was rejected."""
        if self.refused:
            raise MissingColumns(self.refused)
        return self.rows.drop("file_path")


def _is_valid_header(header: Sequence[str]) -> bool:
    return all(header) and len({name.lower() for name in header}) == len(header)


def read_mapped(
    spark: SparkSession,
    paths: Sequence[str],
    mapping: Sequence[ColumnMapping],
    single_line: bool = False,
) -> MappedFiles:
    """Select, rename and cast columns by exact header name. Column order may differ between paths.

    Unmapped names may be blank or duplicated; a duplicated mapped name uses its first occurrence. Paths with the same
    header share one scan. A part file with a mismatched header is either mapped separately or fails the scan.
    """

    def read_headers(path: str) -> list[tuple[str, list[str]]]:
        header = read_header(spark, path)
        if _is_valid_header(header):
            return [(path, header)]
        # Spark can only validate part files against a header that is a valid schema, so read each part's header.
        return [
            (part.uri, read_header(spark, part.uri))
            for part in iter_part_files(spark, path)
        ]

    paths_by_header = defaultdict(list)
    missing_by_path = {}
    for path, header in chain.from_iterable(
        run_concurrently(spark, read_headers, paths)
    ):
        missing_columns = [
            column.source for column in mapping if column.source not in header
        ]
        if missing_columns:
            missing_by_path[path] = missing_columns
        else:
            paths_by_header[tuple(header)].append(path)

    def scan_group(header: Sequence[str], group_paths: Sequence[str]) -> DataFrame:
        names = positional_column_names(len(header))
        is_valid = _is_valid_header(header)
        raw_df = scan_cells(
            spark,
            group_paths,
            header if is_valid else names,
            single_line,
            enforceSchema=not is_valid,
        )
        mapped_columns = [
            parse_cell(F.col(names[header.index(c.source)]), c.type).alias(c.target)
            for c in mapping
        ]
        return raw_df.toDF(*names, "file_path").select("file_path", *mapped_columns)

    scans = [
        scan_group(header, group_paths)
        for header, group_paths in paths_by_header.items()
    ]
    schema = ", ".join(
        [
            "file_path string",
            *[f"`{column.target}` {column.type}" for column in mapping],
        ]
    )
    return MappedFiles(
        union_all(scans) if scans else empty_frame(spark, schema), missing_by_path
    )
