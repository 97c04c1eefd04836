"""Read and write UTF-8 CSV with headers and quotes escaped by doubling. Text is never trimmed and may span lines.

An input "file" may be a single file or a folder of part files with headers, and is parsed the same way at any size.
Multiline CSV is not splittable (one task reads each part), so tables are written as multiple part files. If a table
is known to have no multiline records, pass `single_line` to let Spark split each file across tasks.
"""

from __future__ import annotations

import csv
import io
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderloom.functions.cells import parse_cell
from orderloom.operators.frames import union_all
from orderloom.schema import TEXT, Table
from orderloom.storage import Location
from orderloom.workspace import scratch_folder

_HEADER_BYTES = 4_096
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_options(
    single_line: bool = False, crlf: bool = False
) -> dict[str, str | bool]:
    """Build reader options. With `crlf`, records must end in CRLF; auto-detection would turn embedded CRLFs into LF."""
    line_sep_option = {"lineSep": "\r\n"} if crlf and not single_line else {}
    return {
        "header": True,
        "escape": '"',
        "recursiveFileLookup": True,
        "multiLine": not single_line,
        **line_sep_option,
    }


def csv_path(root: str, name: str) -> str:
    return f"{root}/{name}.csv"


def resolve_input_path(spark: SparkSession, root: str, table: Table) -> str:
    """Return the table's input path under `root`, falling back to its alias if only that file exists."""
    path = csv_path(root, table.name)
    alias_path = csv_path(root, table.alias or table.name)
    use_alias = (
        table.alias
        and not Location(spark, path).exists()
        and Location(spark, alias_path).exists()
    )
    return alias_path if use_alias else path


def positional_column_names(count: int) -> list[str]:
    """Generate positional column names that are safe to use regardless of the header."""
    return [f"cell_{position}" for position in range(count)]


def text_schema(columns: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def iter_part_files(spark: SparkSession, path: str) -> Iterator[Location]:
    """Iterate over a folder's non-empty part files, or over the file itself if `path` is a file."""
    file = Location(spark, path)
    if not file.exists():
        raise FileNotFoundError(path)
    return (
        iter([file])
        if file.is_file()
        else (file / name for name, size in file.data_files() if size)
    )


def _sniff_header(part: Location) -> tuple[list[str], bool]:
    """Return a part file's column names and whether its header ends in CRLF."""
    read_size = _HEADER_BYTES
    while True:
        prefix = part.first_bytes(read_size)
        buffer = io.StringIO(prefix.decode("utf-8-sig", "replace"), newline="")
        header = next(filter(None, csv.reader(buffer)), [])
        header_end = buffer.tell()
        if buffer.read(1) or len(prefix) < read_size:
            return header, buffer.getvalue()[:header_end].endswith("\r\n")
        read_size *= 2


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the header names verbatim, including blanks and duplicates. For a folder, only one part file is read."""
    return next((_sniff_header(part)[0] for part in iter_part_files(spark, path)), [])


def _group_by_line_ending(
    spark: SparkSession, paths: Sequence[str]
) -> dict[bool, list[str]]:
    """Group paths by whether their records end in CRLF. Folders with mixed endings are expanded into part files."""
    grouped = defaultdict(list)
    for path in paths:
        crlf_by_uri = {
            part.uri: _sniff_header(part)[1] for part in iter_part_files(spark, path)
        }
        is_mixed = len(set(crlf_by_uri.values())) > 1
        for uri, crlf in (
            crlf_by_uri.items() if is_mixed else [(path, any(crlf_by_uri.values()))]
        ):
            grouped[crlf].append(uri)
    return grouped


def _scan_by_line_ending(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    single_line: bool = False,
    **options: str | bool,
) -> Iterator[DataFrame]:
    for crlf, group_paths in _group_by_line_ending(spark, paths).items():
        yield spark.read.options(**read_options(single_line, crlf), **options).csv(
            group_paths, schema
        )


def scan_cells(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str],
    single_line: bool = False,
    **options: str | bool,
) -> DataFrame:
    """Read cells as strings, mapped to `columns` by position, and append a `file_path` column.

    Extra cells are ignored, and empty or missing ones are null. `options` are passed to the CSV reader.
    """
    return union_all(
        df.select("*", df.metadataColumn("_metadata")["file_path"]).toDF(
            *positional_column_names(len(columns) + 1)
        )
        for df in _scan_by_line_ending(
            spark, paths, text_schema(columns), single_line, **options
        )
    ).toDF(*columns, "file_path")


def read_text(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    keep_empty_strings: bool = False,
    single_line: bool = False,
) -> DataFrame:
    """Read one file as string columns. With `keep_empty_strings`, a quoted empty cell is an empty string, not null."""
    # Unquoted empty cells always read as null. A nullValue that matches no cell preserves "" as an empty string.
    options = {"nullValue": uuid.uuid4().hex} if keep_empty_strings else {}
    return union_all(
        _scan_by_line_ending(
            spark, [path], text_schema(columns), single_line, **options
        )
    )


def cast_to_lake_types(df: DataFrame, table: Table) -> DataFrame:
    """Cast the table's string columns to their data lake types. Malformed values become null; no rows are dropped."""
    fields_to_cast = [field for field in table.fields if field.stored_type != TEXT]
    return df.withColumns(
        {
            field.name: parse_cell(F.col(field.name), field.stored_type)
            for field in fields_to_cast
        }
    )


def read_typed(
    spark: SparkSession, path: str, table: Table, single_line: bool = False
) -> DataFrame:
    """Read columns by position with the table's fixed schema, ignoring the header names."""
    return cast_to_lake_types(
        read_text(spark, path, table.columns, single_line=single_line), table
    )


def read_inferred(
    spark: SparkSession, path: str, keep_as_text: Sequence[str] = ()
) -> DataFrame:
    """Read by header with schema inference. `keep_as_text` columns stay strings, preserving values such as "007"."""
    schema = spark.read.options(**read_options()).csv(path, inferSchema=True).schema
    fields = [
        StructField(field.name, StringType()) if field.name in keep_as_text else field
        for field in schema
    ]
    return union_all(_scan_by_line_ending(spark, [path], StructType(fields)))


def write_csv(df: DataFrame, path: str, keep_empty_strings: bool = False) -> None:
    """Overwrite `path` with a folder of part files with headers, written in parallel.

    Nulls and empty strings are written as empty cells. With `keep_empty_strings`, empty strings are quoted instead.
    """
    string_df = df.select(*[F.col(name).cast("string") for name in df.columns])
    string_df.write.options(**_WRITE_OPTIONS).csv(
        path, mode="overwrite", emptyValue='""' if keep_empty_strings else ""
    )


def write_single_file(df: DataFrame, path: str, file_format: str = "csv") -> None:
    """Overwrite the single file at `path` with a small DataFrame that is already in one sorted partition.

    The existing file is replaced only after the new content is fully staged.
    """
    spark, header = df.sparkSession, ""
    if file_format == "csv":
        # Write the header separately because Spark rejects column names that differ only in case.
        csv.writer(buffer := io.StringIO()).writerow(df.columns)
        df = df.toDF(*positional_column_names(len(df.columns)))
        header = buffer.getvalue().removesuffix("\r\n") + "\n"
    with scratch_folder(spark, "draft") as folder:
        staging_dir = Location(spark, f"{folder}/content")
        writer = df.coalesce(1).write.options(
            **_WRITE_OPTIONS, emptyValue="", maxRecordsPerFile=0
        )
        writer.save(staging_dir.uri, file_format, header=False)
        (part,) = [name for name in staging_dir.names() if name.startswith("part-")]
        (staging_dir / part).copy_file_to(Location(spark, path), header.encode())
