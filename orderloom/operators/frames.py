"""Utilities for creating, combining and profiling DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.operators.unseen import prefilter_by_keys
from orderloom.workspace import materialize_and_count


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema.

    Unlike `createDataFrame([])`, this starts no Python worker and the optimizer can prune it.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .filter("false")
        .select(F.lit(None).cast(struct_type.toNullable()).alias("row"))
        .select("row.*")
    )


def outcomes_to_frame(spark: SparkSession, outcomes: Sequence, ddl: str) -> DataFrame:
    """Convert a job's outcome records (dataclasses) to a DataFrame."""
    if not outcomes:
        return empty_frame(spark, ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist([asdict(outcome) for outcome in outcomes]), ddl
    )


def with_copies(rows: DataFrame, name: str, collapse: bool) -> DataFrame:
    """Add a weight column. With `collapse`, deduplicate the rows and weight each by its count; otherwise use 1.

    A join then multiplies weights instead of fanning out rows. Collapsing costs a shuffle, which tables with a
    unique key can skip.
    """
    return (
        rows.groupBy(*rows.columns).agg(F.count("*").alias(name))
        if collapse
        else rows.withColumn(name, F.lit(1))
    )


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute `row_count` and `null_count` for every column of every table, scanning each table once."""

    def profile_table(name: str, rows: DataFrame) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(column)).alias("null_count"),
            )
            for column in rows.columns
        ]
        stats = rows.agg(F.array(*column_stats).alias("columns"))
        return stats.select(F.lit(name).alias("table_name"), F.inline("columns"))

    return union_all(profile_table(name, rows) for name, rows in tables.items())


def compute_content_stats(rows: DataFrame) -> DataFrame:
    """Return one row with `row_count`, `distinct_rows` (using null-safe equality) and `null_cells`.

    A row with a unique hash has no duplicates, so only the remaining rows are shuffled and compared by value.
    """
    hashed = rows.withColumn("fingerprint", F.xxhash64(*rows.columns))
    duplicate_hashes = (
        hashed.groupBy("fingerprint")
        .count()
        .filter(F.col("count") > 1)
        .select("fingerprint")
    )
    candidates = prefilter_by_keys(
        hashed, *materialize_and_count(duplicate_hashes, "fingerprints")
    ).drop("fingerprint")
    duplicate_count = with_copies(candidates, "copies", True).agg(
        F.sum(F.col("copies") - 1).alias("surplus")
    )
    nulls_per_row = sum(F.col(name).isNull().cast("int") for name in rows.columns)
    totals = (
        rows.agg(
            F.count("*").alias("row_count"), F.sum(nulls_per_row).alias("null_cells")
        )
        .crossJoin(duplicate_count)
        .fillna(0)
    )
    return totals.select(
        "row_count",
        (F.col("row_count") - F.col("surplus")).alias("distinct_rows"),
        "null_cells",
    )
