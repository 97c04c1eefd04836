"""Read published reports for the dashboard as measures, as JSON or in chart order.

Each report is one small file (days, months, categories or high-volume cities), read by a single task in file order.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.frames import union_all
from orderloom.operators.ordering import sort_into_single_partition
from orderloom.reports.kpis import exact_kpis
from orderloom.reports.ledger import IncrementalReportStore
from orderloom.reports.orders import APPROVAL_STAGES, CARRIER_STAGES
from orderloom.schema import CUSTOMERS, PRODUCTS, REVIEWS, Table
from orderloom.session import run_concurrently
from orderloom.sources.csv_files import (
    csv_path,
    positional_column_names,
    read_header,
    read_text,
    write_single_file,
)

KPI_REPORT_NAME = "kpis"

_MEAN_COLUMNS = {*CARRIER_STAGES, *APPROVAL_STAGES}


def _row_position() -> Column:
    return (F.monotonically_increasing_id() + 1).cast("int").alias("position")


def read_report(spark: SparkSession, presentation_root: str, name: str) -> DataFrame:
    """Read a report as string columns, preceded by a 1-based row `position`."""
    path = csv_path(presentation_root, name)
    header = read_header(spark, path)
    raw_df = read_text(spark, path, positional_column_names(len(header)))
    return raw_df.select(_row_position(), "*").toDF("position", *header)


def _with_positional_columns(
    report_df: DataFrame,
) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """Return the report with safe positional column names, and a list of (header name, column) pairs."""
    _, *header = report_df.columns
    aliases = positional_column_names(len(header))
    return report_df.toDF("position", *aliases), list(zip(header, map(F.col, aliases)))


def unpivot_reports(
    spark: SparkSession, presentation_root: str, names: Sequence[str]
) -> DataFrame:
    """Unpivot reports into one long table: a row per report row and numeric column, labelled by the first column."""

    def unpivot_report(name: str) -> DataFrame:
        report_df, ((_, label), *measures) = _with_positional_columns(
            read_report(spark, presentation_root, name)
        )
        entries = [
            F.struct(F.lit(position), F.lit(measure), column)
            for position, (measure, column) in enumerate(measures, 2)
        ]
        entry_schema = "struct<column_position: int, measure: string, value: double>"
        typed_entries = F.array(*[entry.cast(entry_schema) for entry in entries]).cast(
            f"array<{entry_schema}>"
        )
        return report_df.select(
            F.lit(name).alias("report"),
            "position",
            label.alias("label"),
            F.inline(typed_entries),
        )

    return union_all(run_concurrently(spark, unpivot_report, names))


def read_published_measures(
    spark: SparkSession, presentation_root: str, names: Sequence[str]
) -> DataFrame:
    """Return `unpivot_reports` without `column_position`, for reports with unique column names."""
    return unpivot_reports(spark, presentation_root, names).drop("column_position")


def to_json_records(report_df: DataFrame) -> DataFrame:
    """Serialize `read_report` rows as JSON objects of strings, with means to six decimals and nulls as empty strings."""

    def format_field(name: str, column: Column) -> Column:
        text = (
            column.cast("decimal(38,6)").cast("string")
            if name in _MEAN_COLUMNS
            else column
        )
        return F.coalesce(text, F.lit("")).alias(name)

    report_df, columns = _with_positional_columns(report_df)
    return report_df.select(
        "position",
        F.to_json(F.struct(*[format_field(*column) for column in columns])).alias(
            "record"
        ),
    )


def publish_feed(
    spark: SparkSession, presentation_root: str, feed_root: str, names: Sequence[str]
) -> DataFrame:
    """Write `<feed_root>/<report>.json` as `{"file_name": ..., "data": [...]}`, and return all records."""

    def publish_report(name: str) -> DataFrame:
        records_df = to_json_records(read_report(spark, presentation_root, name))
        separator = F.when(F.col("position") > 1, ",").otherwise("")
        body_df = records_df.select(
            F.lit(1).alias("section"),
            "position",
            F.concat(separator, "record").alias("text"),
        )
        envelope = [
            (0, f'{{"file_name":{json.dumps(f"{name}.csv")},"data":['),
            (2, "]}"),
        ]
        envelope_dfs = [
            spark.range(1).select(F.lit(section), F.lit(text)).toDF("section", "text")
            for section, text in envelope
        ]
        document_df = sort_into_single_partition(
            union_all([body_df, *envelope_dfs]), "section", "position"
        )
        write_single_file(
            document_df.select("text"), f"{feed_root}/{name}.json", "text"
        )
        return records_df.select(F.lit(name).alias("report"), "*")

    return union_all(run_concurrently(spark, publish_report, names))


def publish_kpis(
    read: Callable[[Table], DataFrame],
    feed_root: str,
    ledger: IncrementalReportStore | None = None,
) -> None:
    """Write the four KPIs to `<feed_root>/kpis.json`. `read` loads a zone's tables or their snapshots."""
    compute_kpis = ledger.exact_kpis if ledger else exact_kpis
    write_single_file(
        compute_kpis(*map(read, (PRODUCTS, CUSTOMERS, REVIEWS))),
        f"{feed_root}/{KPI_REPORT_NAME}.json",
        "json",
    )


def read_published_records(
    spark: SparkSession, feed_root: str, names: Sequence[str]
) -> DataFrame:
    """Read `document`, `position` and `record` from the published JSON files, which hold one record per line."""
    documents_df = spark.read.text(
        [f"{feed_root}/{name}.json" for name in names], wholetext=True
    )
    name = F.regexp_replace("_metadata.file_name", r"\.json\z", "")
    lines = F.split(F.btrim("value", F.lit("\n")), "\n")
    records = F.when(name == KPI_REPORT_NAME, lines).otherwise(
        F.slice(lines, 2, F.size(lines) - 2)
    )
    return documents_df.select(name.alias("document"), F.posexplode(records)).select(
        "document",
        (F.col("pos") + 1).alias("position"),
        F.ltrim("col", F.lit(",")).alias("record"),
    )


def reorder_for_chart(category_report_df: DataFrame) -> DataFrame:
    """Sort the published category report, including 'Others', by descending numeric sales and renumber its rows."""
    parsed_df = category_report_df.select(
        F.coalesce("category", F.lit("")).alias("category"),
        F.col("total_sales").try_cast("double").alias("total_sales"),
    )
    return sort_into_single_partition(
        parsed_df, F.desc_nulls_last("total_sales"), "category"
    ).select(_row_position(), "*")
