"""Staging tables on shared storage, and joins that choose a strategy based on measured table size."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from orderloom.operators.skew import salted_join
from orderloom.storage import Location
from orderloom.workspace import create_temp_folder

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 16 * 2**20


@dataclass(frozen=True)
class StagedTable:
    """A materialized table that survives executor loss, with the metrics collected during the write."""

    rows: DataFrame
    count: int
    measures: Mapping[str, Any]
    path: str

    @property
    def is_small(self) -> bool:
        location = Location(self.rows.sparkSession, self.path)
        return (
            self.count <= MAX_BROADCAST_ROWS and location.size() <= MAX_BROADCAST_BYTES
        )

    @property
    def join_side(self) -> DataFrame:
        """The rows, with a broadcast hint if the table is small. Otherwise, joining them shuffles both sides."""
        return F.broadcast(self.rows) if self.is_small else self.rows

    def select(self, *columns: Column | str) -> StagedTable:
        return replace(self, rows=self.rows.select(*columns))


def stage(rows: DataFrame, folder: str | None = None, **metrics: Column) -> StagedTable:
    """Materialize `rows` under `folder`, which defaults to a temporary folder kept until the application exits.

    `metrics` are aggregates computed over all rows during the write.
    """
    spark = rows.sparkSession
    path = f"{folder or create_temp_folder(spark, 'staged')}/{uuid.uuid4().hex}"
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    rows.observe(
        observation, F.count("*").alias("row_count"), *metric_columns
    ).write.parquet(path)
    observed = observation.get
    return StagedTable(
        spark.read.schema(rows.schema).parquet(path),
        observed.pop("row_count"),
        observed,
        path,
    )


def join_skewed(
    rows: DataFrame, lookup: StagedTable, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a key that may be skewed in `rows`. Use a broadcast join if `lookup` is small, else a salted join."""
    if lookup.is_small:
        return rows.join(F.broadcast(lookup.rows), key, how)
    return salted_join(rows, lookup.rows, key, how)


def literal_table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Embed a small config table in the query plan as a literal, so reading it does not start a Python worker."""
    schema = StructType.fromDDL(ddl)
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )


def packed(rows: DataFrame, without: Sequence[str] = ()) -> Column:
    """Pack the input columns into a `row` struct to avoid name collisions with an operator's internal columns."""
    escaped_names = [
        name.replace("`", "``") for name in rows.columns if name.lower() not in without
    ]
    return F.struct(*[F.col(f"`{name}`") for name in escaped_names]).alias("row")
