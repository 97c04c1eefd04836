"""Data quality checks on raw batch records before they are loaded."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.cells import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    cell_text,
    parse_cell,
    split_record,
)
from orderloom.functions.rules import is_malformed, is_missing, is_too_long
from orderloom.schema import BATCH_RECORDS, RAW_TABLES, TIMESTAMP, Field, Table
from orderloom.session import run_concurrently
from orderloom.sources.batches import with_cells
from orderloom.sources.csv_files import positional_column_names, cast_to_lake_types
from orderloom.workspace import scratch_folder

# Cell-level checks keyed by quarantine reason, in descending order of severity.
_CELL_CHECKS = {
    "missing_required": is_missing,
    "malformed_value": is_malformed,
    "too_long": is_too_long,
}
# Records from all tables are parsed in a single pass, so their cells use positional column names.
_CELL_COLUMNS = positional_column_names(max(len(table.fields) for table in RAW_TABLES))
_QUARANTINE = "quarantine"


def infer_column_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty cells, per batch file and header column.

    All files are processed in a single pass: each cell sets a type flag, and only the bitmasks are shuffled.
    """
    file_keys = ["load_date", "table_name"]
    integer_flag = 1
    decimal_flag = 2
    timestamp_flag = 4
    string_flag = 8
    text = F.col("text")
    type_flag = (
        F.when(text.isNull(), 0)
        .when(text.rlike(INTEGER_PATTERN), integer_flag)
        .when(text.rlike(DECIMAL_PATTERN), decimal_flag)
        .when(parse_cell(text, TIMESTAMP).isNotNull(), timestamp_flag)
        .otherwise(string_flag)
    )

    def explode_cells(df: DataFrame, line_column: str) -> DataFrame:
        cells_df = df.select(
            *file_keys,
            F.posexplode(split_record(F.col(line_column))).alias("index", "cell"),
        )
        return cells_df.select(
            *file_keys,
            (F.col("index") + 1).alias("position"),
            cell_text(F.col("cell")).alias("text"),
        )

    type_masks_df = (
        explode_cells(records, "record_text")
        .groupBy(*file_keys, "position")
        .agg(F.bit_or(type_flag).alias("kinds"))
    )
    headers_df = records.groupBy(*file_keys).agg(
        F.min_by("header_line", "record_id").alias("header_line")
    )
    type_mask = F.col("kinds")
    inferred_type = (
        F.when(type_mask == integer_flag, "integer")
        .when(type_mask.isin(decimal_flag, integer_flag | decimal_flag), "number")
        .when(type_mask == timestamp_flag, "timestamp")
        .otherwise("string")
    )
    return (
        explode_cells(headers_df, "header_line")
        .join(type_masks_df, [*file_keys, "position"], "left")
        .select(
            *file_keys,
            "position",
            F.coalesce(text, F.lit("")).alias("column_name"),
            inferred_type.alias("inferred_type"),
        )
    )


def _iter_positional_fields(table: Table) -> Iterator[tuple[str, Field]]:
    """Yield each column name with a copy of its field renamed to the positional cell column."""
    return (
        (field.name, replace(field, name=cell_column))
        for field, cell_column in zip(table.fields, _CELL_COLUMNS)
    )


def _dispatch_by_table(build_expr: Callable[[Table], Column]) -> Column:
    """Build a CASE expression that applies `build_expr` for each record's table, or null for an unknown table."""
    case_expr = F
    for table in RAW_TABLES:
        case_expr = case_expr.when(F.col("table_name") == table.name, build_expr(table))
    return case_expr


def _constraint_violations(table: Table) -> Column:
    """Return a record's row-level constraint violations as comma-separated `column_name rule` pairs."""
    checks = [("not_null", is_missing), ("too_long", is_too_long)]
    violations = [
        F.when(check(field), f"{name} {rule}")
        for name, field in _iter_positional_fields(table)
        for rule, check in checks
    ]
    return F.concat_ws(",", *violations)


def file_violations(records: DataFrame) -> DataFrame:
    """Count unique key, not-null and length constraint violations within each batch file.

    Records are scanned and parsed once, and only their keys are shuffled.
    """
    file_keys = ["load_date", "table_name"]
    key = _dispatch_by_table(
        lambda table: (
            F.col(_CELL_COLUMNS[table.columns.index(table.key)])
            if table.key
            else F.lit(None)
        )
    )
    key_check = F.struct(
        _dispatch_by_table(lambda table: F.lit(f"{table.key} repeated_key")).alias(
            "breaches"
        ),
        key.alias("key"),
    )
    row_check = F.struct(
        _dispatch_by_table(_constraint_violations).alias("breaches"),
        F.lit(None).cast("string").alias("key"),
    )
    checks = F.array(F.when(key.isNotNull(), key_check), row_check)
    counts_df = (
        with_cells(records, _CELL_COLUMNS)
        .select(*file_keys, F.inline(checks))
        .filter(F.col("breaches") != "")
    )
    counts_df = counts_df.groupBy(*counts_df.columns).count()
    # The first occurrence of a key is not a duplicate.
    violation_count = F.col("count") - F.col("key").isNotNull().cast("int")
    column, rule = (F.split("breach", " ")[index] for index in (0, 1))
    return (
        counts_df.filter(violation_count > 0)
        .withColumn("breach", F.explode(F.split("breaches", ",")))
        .groupBy(*file_keys, column.alias("column_name"), rule.alias("rule"))
        .agg(F.sum(violation_count).alias("violations"))
    )


def _violation_struct(reason: str, column: str | None = None) -> Column:
    return F.struct(
        F.lit(reason).alias("reason"), F.lit(column).cast("string").alias("column_name")
    )


def _first_violation(table: Table) -> Column:
    """Return a record's most severe violation, breaking ties by column order, or null if it is valid."""
    violation = F.when(
        F.col("cell_count") != len(table.fields), _violation_struct("cell_count")
    )
    for reason, check in _CELL_CHECKS.items():
        for name, field in _iter_positional_fields(table):
            violation = violation.when(check(field), _violation_struct(reason, name))
    return violation


def judge_records(records: DataFrame) -> DataFrame:
    """Validate records in one scan, setting `destination` to their table (with `cells`) or quarantine (with `fault`)."""
    violation = _dispatch_by_table(_first_violation).otherwise(
        _violation_struct("unknown_table")
    )
    is_valid = F.col("fault").isNull()
    return (
        with_cells(records, _CELL_COLUMNS)
        .withColumn("fault", violation)
        .select(
            *["record_id", "load_date", "table_name", "fault"],
            *[
                F.when(~is_valid, F.col(name)).alias(name)
                for name in ("header_line", "record_text")
            ],
            F.when(is_valid, F.struct(*_CELL_COLUMNS)).alias("cells"),
            F.when(is_valid, F.col("table_name"))
            .otherwise(_QUARANTINE)
            .alias("destination"),
        )
    )


def quarantine(records: DataFrame, root: str) -> DataFrame:
    """Cast and write valid records to `<root>/accepted/<table>`, and write invalid ones to `<root>/quarantine`.

    Return the stored quarantine table: the original records with their `reason` and `column_name`.
    """
    spark = records.sparkSession
    validated_df = judge_records(records)
    with scratch_folder(spark, "judged") as staging_dir:
        validated_df.write.parquet(f"{staging_dir}/records", partitionBy="destination")
        staged_df = spark.read.schema(validated_df.schema).parquet(
            f"{staging_dir}/records"
        )
        quarantined_df = staged_df.filter(F.col("destination") == _QUARANTINE).select(
            *BATCH_RECORDS.columns, "fault.*"
        )
        outputs = {_QUARANTINE: quarantined_df}
        for table in RAW_TABLES:
            named_columns = [
                F.col("cells")[field.name].alias(name)
                for name, field in _iter_positional_fields(table)
            ]
            valid_df = staged_df.filter(F.col("destination") == table.name).select(
                "record_id", "load_date", *named_columns
            )
            outputs[f"accepted/{table.name}"] = cast_to_lake_types(valid_df, table)
        run_concurrently(
            spark,
            lambda name: outputs[name].write.parquet(
                f"{root}/{name}", mode="overwrite"
            ),
            outputs,
        )
    return spark.read.schema(quarantined_df.schema).parquet(f"{root}/{_QUARANTINE}")
