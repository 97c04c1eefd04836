"""Working space on shared storage, below the folder that `spark.checkpoint.dir` names."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderloom.session import is_local
from orderloom.storage import Location


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If it is unset, only local sessions fall back to a temporary folder."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return context.getCheckpointDir()


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder that is kept until the application exits."""
    return Location(spark, get_shared_folder(spark)).new_temporary_folder(purpose).uri


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder that is deleted when the context exits."""
    with Location(spark, get_shared_folder(spark)).scratch_folder(purpose) as folder:
        yield folder.uri


def write_and_count(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    sort_by: Sequence[str] = (),
    compression: str | None = None,
) -> int:
    """Write `df` as Parquet and return the row count, observed during the write to avoid a second pass."""
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("rows"))
    output_df = observed_df.sortWithinPartitions(*sort_by) if sort_by else observed_df
    output_df.write.parquet(
        path, mode="overwrite", partitionBy=partition_by, compression=compression
    )
    return observation.get["rows"]


def materialize_and_count(df: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with its row count. See `materialize`."""
    spark = df.sparkSession
    path = f"{create_temp_folder(spark, purpose)}/rows"
    row_count = write_and_count(df, path)
    return spark.read.schema(df.schema).parquet(path), row_count


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to Parquet and read it back, which truncates the lineage and survives executor loss.

    Downstream plans see a plain scan of known size, which enables column pruning and skew join optimization.
    """
    return materialize_and_count(df, purpose)[0]
