"""The processed zone for full loads, and SQL access to the tables of any zone."""

from __future__ import annotations

import threading
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from orderloom.schema import PROCESSED_TABLES, Table
from orderloom.session import run_concurrently
from orderloom.storage import Location

# Temp views are session-scoped, so one zone must not replace them while another zone's query is being analyzed.
_view_names_lock = threading.RLock()


class Zone(Protocol):
    """A set of processed tables."""

    spark: SparkSession

    def read(self, table: Table) -> DataFrame: ...


def resolve_table_folder(spark: SparkSession, root: str, table: Table) -> str:
    """Return the table's path in a zone, falling back to its alias if only that directory exists."""
    zone_dir = Location(spark, root)
    use_alias = (
        table.alias
        and not (zone_dir / table.name).exists()
        and (zone_dir / table.alias).exists()
    )
    return f"{root}/{table.alias if use_alias else table.name}"


class ParquetZone:
    """A zone with one plain Parquet directory per table, fully overwritten on each write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.parquet(
            resolve_table_folder(self.spark, self.root, table)
        )

    def overwrite(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table and return a DataFrame backed by the written files."""
        path = resolve_table_folder(self.spark, self.root, table)
        df.write.parquet(path, mode="overwrite", compression="snappy")
        return self.spark.read.schema(df.schema).parquet(path)


def register_views(
    zone: Zone, tables: Sequence[Table] = PROCESSED_TABLES
) -> dict[Table, DataFrame]:
    """Register the zone's tables as temp views under their names and aliases, and return their DataFrames."""
    dfs_by_table = dict(zip(tables, run_concurrently(zone.spark, zone.read, tables)))
    with _view_names_lock:
        for table, df in dfs_by_table.items():
            df.createOrReplaceTempView(table.name)
            if table.alias:
                df.createOrReplaceTempView(table.alias)
    return dfs_by_table


def run_sql(zone: Zone, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the seven processed tables."""
    with _view_names_lock:
        register_views(zone)
        return zone.spark.sql(statement)
