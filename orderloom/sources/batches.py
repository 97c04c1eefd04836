"""Read and write dated batches, stored as a table of raw records or as `<load_date>/<table>.csv` files."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.cells import cell_text, split_record
from orderloom.schema import RAW_TABLES, Table
from orderloom.sources.csv_files import (
    csv_path,
    resolve_input_path,
    read_options,
    read_typed,
    scan_cells,
    text_schema,
    cast_to_lake_types,
)
from orderloom.sources.tables import empty_table_frame
from orderloom.storage import Location

RECORDS_PER_PART = 250_000

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"


def filter_records_by_table(records: DataFrame, *tables: Table) -> DataFrame:
    return records.filter(F.col("table_name").isin([table.name for table in tables]))


def with_cells(records: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Split each record, adding `cell_count` and its leading cells as string columns named by `column_names`."""
    cells = F.col("cells")
    cell_columns = [
        cell_text(F.get(cells, position)).alias(name)
        for position, name in enumerate(column_names)
    ]
    # The generator blocks predicate pushdown, which would inline the split and re-evaluate it for every cell.
    cell_generator = F.inline(
        F.array(F.struct(F.size(cells).alias("cell_count"), *cell_columns))
    )
    return records.withColumn("cells", split_record(F.col("record_text"))).select(
        *records.columns, cell_generator
    )


def parse_record_cells(records: DataFrame, table: Table) -> DataFrame:
    """Filter to one table's records and split them into its columns as strings, using `with_cells`."""
    return with_cells(filter_records_by_table(records, table), table.columns)


def parse_typed_records(records: DataFrame, table: Table) -> DataFrame:
    """Parse one table's records into `record_id`, `load_date` and typed columns. Supports streaming DataFrames."""
    return cast_to_lake_types(parse_record_cells(records, table), table).select(
        "record_id", "load_date", *table.columns
    )


def get_latest_records_per_file(records: DataFrame, table: Table) -> DataFrame:
    """Return the latest typed record, by `record_id`, for each load date and non-null key."""
    values = F.struct(*[name for name in table.columns if name != table.key])
    return (
        parse_typed_records(records, table)
        .filter(F.col(table.key).isNotNull())
        .groupBy(table.key, "load_date")
        .agg(F.max_by(values, "record_id").alias("last"))
        .select(table.key, "last.*", "load_date")
    )


def extract_load_date(file_path: Column) -> Column:
    """Extract the load date from the path of a dated file or one of its part files."""
    return F.regexp_extract(file_path, rf".*/({_DATE_PATTERN})/[^/]+\.csv", 1).cast(
        "date"
    )


class DatedFiles:
    """A raw zone with one folder per load date. Any file may be missing on any date.

    `single_line` lists the tables whose files contain no multiline records.
    """

    def __init__(
        self, spark: SparkSession, root: str, single_line: Collection[Table] = ()
    ):
        self.spark = spark
        self.root = root
        self.single_line = single_line

    def load_dates(self) -> list[date]:
        names = Location(self.spark, self.root).names()
        return [
            date.fromisoformat(name)
            for name in names
            if re.fullmatch(_DATE_PATTERN, name)
        ]

    def file(self, load_date: date, table: Table) -> Location:
        return Location(
            self.spark,
            resolve_input_path(self.spark, f"{self.root}/{load_date}", table),
        )

    def read(self, load_date: date, table: Table) -> DataFrame | None:
        """Read one file with the table's schema, or return None if it is missing. Other read errors propagate."""
        file = self.file(load_date, table)
        return (
            read_typed(self.spark, file.uri, table, table in self.single_line)
            if file.exists()
            else None
        )

    def paths(self, table: Table) -> list[str]:
        """List the table's paths for all load dates, split so that the part files under each path share a header."""
        paths = []
        for file in (self.file(load_date, table) for load_date in self.load_dates()):
            if file.exists():
                paths += [
                    f"{file.uri}/{name}"
                    for name in file.names()
                    if name.startswith("header=")
                ] or [file.uri]
        return paths

    def read_all(self, table: Table) -> DataFrame:
        """Read the table's files for all dates in one scan, returning typed rows with their `load_date`."""
        paths = self.paths(table)
        if not paths:
            return empty_table_frame(self.spark, table).select(
                F.lit(None).cast("date").alias("load_date"), "*"
            )
        typed_df = cast_to_lake_types(
            scan_cells(self.spark, paths, table.columns, table in self.single_line),
            table,
        )
        return typed_df.select(
            extract_load_date(F.col("file_path")).alias("load_date"), *table.columns
        )

    def stream(self, table: Table, crlf: bool = False) -> DataFrame:
        """Read the table's files as a typed stream. Move each file into place only once it is fully written.

        Line endings cannot be detected in advance. Set `crlf` if records end in CRLF and embedded CRLFs must be kept.
        """
        reader = self.spark.readStream.options(
            **read_options(table in self.single_line, crlf)
        )
        return cast_to_lake_types(
            reader.csv(
                csv_path(f"{self.root}/*", table.name), text_schema(table.columns)
            ),
            table,
        )


def _write_parts(records: DataFrame, path: str) -> None:
    """Hash-partition each file's records into `parts` part files, each starting with the header."""
    partition_columns = ["load_date", "table_name", "header", "part"]
    bucketed_df = records.withColumns(
        {
            "header": F.hex(F.xxhash64("header_line")),
            "part": F.pmod(F.xxhash64("record_id"), "parts"),
        }
    )
    is_first_row = (
        F.row_number().over(Window.partitionBy(*partition_columns).orderBy("record_id"))
        == 1
    )
    lines_df = bucketed_df.withColumn(
        "text",
        F.concat_ws("\n", F.when(is_first_row, F.col("header_line")), "record_text"),
    )
    sorted_df = lines_df.sortWithinPartitions(*partition_columns, "record_id").select(
        *partition_columns, "text"
    )
    sorted_df.write.partitionBy(*partition_columns).option("maxRecordsPerFile", 0).text(
        path
    )


def land_records(
    records: DataFrame,
    root: str,
    tables: Sequence[Table] = RAW_TABLES,
    records_per_part: int = RECORDS_PER_PART,
) -> DatedFiles:
    """Write raw records byte for byte to the dated files of `tables`. Existing files are never overwritten.

    Each file is a folder of part files with headers. Records are hash-partitioned by their unique id, so even a file
    that holds most of the records is written, and later read, in parallel.
    """
    spark = records.sparkSession
    is_selected = F.col("table_name").isin([table.name for table in tables])

    # Safe to collect: at most one row per date and table, plus one per date for unselected tables.
    part_counts = (
        records.groupBy(
            "load_date", F.when(is_selected, F.col("table_name")).alias("table_name")
        )
        .agg(F.ceil(F.count("*") / records_per_part).alias("parts"))
        .toArrow()
    )
    selected_df = records.filter(is_selected).join(
        F.broadcast(spark.createDataFrame(part_counts)), ["load_date", "table_name"]
    )

    with Location(spark, root).scratch_folder("_landing") as staging_dir:
        _write_parts(selected_df, f"{staging_dir.uri}/files")
        for load_date, name in zip(
            part_counts["load_date"].to_pylist(), part_counts["table_name"].to_pylist()
        ):
            folder = Location(spark, f"{root}/{load_date}")
            folder.make_folder()
            if name is not None:
                (
                    staging_dir / f"files/load_date={load_date}/table_name={name}"
                ).move_to(folder / f"{name}.csv")
    return DatedFiles(spark, root)
