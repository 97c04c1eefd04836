"""Helpers for building small test corpora. All words, sites and insults in them are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "rows",
    "id",
    "lot",
    "size",
    "digest",
    "scores",
    "bucket",
    "rank",
    "host",
    "words",
    "a.b",
)


def table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str = DOCUMENT_SCHEMA
) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(5_000)}" for _ in range(count)]


def prose(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def run_corpus_sql(data_dir: str, statement: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages", "embeddings", "labels"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.execute(statement).fetchall()
