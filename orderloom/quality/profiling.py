"""Profile stored tables directly from their files, as a starting point for exploratory analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.frames import union_all
from orderloom.plans.warehouse import create_or_replace_table
from orderloom.schema import SOURCE_TABLES
from orderloom.session import run_concurrently
from orderloom.storage import Location


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact counts, min, max and the most frequent value of every column. Supports empty tables.

    A single scan counts the values of all columns, and only distinct values are shuffled. Values are compared in
    their native type and returned as strings. Ties for `top_value` resolve to the smallest value.
    """
    aliases = [f"column_{index}" for index in range(len(df.columns))]
    value_counts_df = (
        df.toDF(*aliases).groupingSets([[alias] for alias in aliases], *aliases).count()
    )
    row_count = F.coalesce(F.expr(f"sum(count) div {len(aliases)}"), F.lit(0))

    def build_column_stats(index: int, column: str, data_type: str) -> Column:
        value = F.col(aliases[index])
        most_frequent = F.min(
            F.when(
                value.isNotNull(),
                F.struct((-F.col("count")).alias("rarity"), value.alias("value")),
            )
        )
        non_null_count = F.coalesce(
            F.sum(F.when(value.isNotNull(), F.col("count"))), F.lit(0)
        )
        return F.struct(
            F.lit(column).alias("column_name"),
            F.lit(index + 1).alias("position"),
            F.lit(data_type).alias("data_type"),
            row_count.alias("row_count"),
            (row_count - non_null_count).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.min(value).cast("string").alias("min_value"),
            F.max(value).cast("string").alias("max_value"),
            most_frequent["value"].cast("string").alias("top_value"),
            F.coalesce(-most_frequent["rarity"], F.lit(0)).alias("top_count"),
        )

    column_stats = [
        build_column_stats(index, *column) for index, column in enumerate(df.dtypes)
    ]
    return value_counts_df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def catalog_zone(
    spark: SparkSession,
    processed_root: str,
    name: str = "processed_catalog",
    path: str | None = None,
) -> DataFrame:
    """Create or replace the SQL table `name` with the `profile_columns` output for every Parquet folder in the zone.

    A folder named after a table's alias is listed under the table's name. CSV snapshots are skipped.
    """
    root = Location(spark, processed_root)
    alias_to_name = {table.alias: table.name for table in SOURCE_TABLES}
    folders = [
        entry
        for entry in root.visible_names()
        if not (entry.endswith(".csv") or (root / entry).is_file())
    ]
    if not folders:
        raise FileNotFoundError(f"there are no tables at {processed_root}")

    def profile_folder(folder: str) -> DataFrame:
        profile_df = profile_columns(spark.read.parquet((root / folder).uri))
        return profile_df.select(
            F.lit(alias_to_name.get(folder, folder)).alias("table_name"), "*"
        )

    return create_or_replace_table(
        union_all(run_concurrently(spark, profile_folder, folders)), name, path
    )
