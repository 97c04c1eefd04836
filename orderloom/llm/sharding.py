"""Uniform random shuffle into shards of exact sizes (Gustedt, "Randomized permutations in a coarse grained parallel
environment", 2003).

Under a uniform random permutation, the row counts sent from input partitions to shards follow a multivariate
hypergeometric distribution. This communication matrix is sampled first. Each partition then permutes its rows and
splits them according to the matrix, the rows are exchanged once, and each shard permutes the rows it receives.
Rows stay in the JVM throughout.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.staging import literal_table, packed, stage
from orderloom.session import shuffle_partitions

# The matrix is sampled on the driver and broadcast. Input partitions are coalesced to keep it within this limit.
MAX_MATRIX_CELLS = 8_000_000

# Splits are hash-partitioned across tasks, so the load is only balanced with many more splits than tasks.
_SPLITS_PER_TASK = 16
_MAX_SPLITS = 2**20
# `monotonically_increasing_id` stores the row number within a partition in its lowest 33 bits.
_ROW_IDS_PER_PARTITION = 2**33


def sample_hypergeometric(
    rng: np.random.Generator, populations: np.ndarray, sample_sizes: np.ndarray
) -> np.ndarray:
    """Sample `sample_sizes[i]` items from `populations[i]` without replacement and return the counts per category.

    NumPy's sampler is limited to a billion items, so this uses Bernoulli sampling to draw a uniform subset of roughly
    the required size. A subset within that size is accepted; an oversized one becomes the new population. Each
    iteration reduces the error to its square root.
    """
    counts = np.zeros_like(populations)
    populations = populations.copy()
    remaining = sample_sizes.copy()
    while len(pending := np.flatnonzero(remaining)):
        sampled = rng.binomial(
            populations[pending],
            (remaining[pending] / populations[pending].sum(axis=1))[:, None],
        )
        accepted = sampled.sum(axis=1) <= remaining[pending]
        counts[pending[accepted]] += sampled[accepted]
        remaining[pending[accepted]] -= sampled[accepted].sum(axis=1)
        populations[pending] = np.where(
            accepted[:, None], populations[pending] - sampled, sampled
        )
    return counts


def sample_communication_matrix(
    partition_sizes: Sequence[int], shards: int, seed: int
) -> np.ndarray:
    """Sample the row count each partition sends to each shard. Column sums differ by at most one, largest first.

    Shard capacity is split recursively between the two halves of the partition list.
    """
    rng = np.random.default_rng(seed)
    total_rows = sum(partition_sizes)
    num_partitions = len(partition_sizes)
    padded_sizes = np.zeros(1 << max(num_partitions - 1, 0).bit_length(), np.int64)
    padded_sizes[:num_partitions] = partition_sizes
    matrix = total_rows // shards + (np.arange(shards)[None] < total_rows % shards)
    while len(matrix) < len(padded_sizes):
        left_counts = sample_hypergeometric(
            rng, matrix, padded_sizes.reshape(len(matrix), 2, -1)[:, 0].sum(axis=1)
        )
        matrix = np.stack([left_counts, matrix - left_counts], axis=1).reshape(
            -1, shards
        )
    return matrix[:num_partitions]


def _bisect_right(bounds: Column, rank: Column, shards: int) -> Column:
    """Count the values in the sorted `bounds` array that are at most `rank`, using binary search."""
    steps = F.lit([2**power for power in reversed(range(shards.bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(bounds, acc + step - 1) <= rank, acc + step
        ).otherwise(acc),
    )


def _assign_shards(rows: DataFrame, shards: int, seed: int) -> DataFrame:
    """Assign each `row` a `shard` and a new random sort key `lot`, without moving it out of its input partition."""
    spark = rows.sparkSession
    coalesced = rows.coalesce(max(1, MAX_MATRIX_CELLS // shards)).withColumns(
        {
            "sender": F.spark_partition_id(),
            "lot": F.xxhash64(F.lit(seed), F.monotonically_increasing_id()),
        }
    )
    partition_sizes = dict(sorted(coalesced.groupBy("sender").count().collect()))
    bounds = (
        sample_communication_matrix(list(partition_sizes.values()), shards, seed)
        .cumsum(axis=1)
        .tolist()
    )
    bounds_lookup = F.broadcast(
        literal_table(
            spark, zip(partition_sizes, bounds), "sender int, cuts array<bigint>"
        )
    )

    ranked = coalesced.sortWithinPartitions("lot").withColumn(
        "rank", F.monotonically_increasing_id() % _ROW_IDS_PER_PARTITION
    )
    rank = F.col("rank")
    shard = F.when(
        rank < F.get("cuts", shards - 1), _bisect_right(F.col("cuts"), rank, shards)
    )
    validated_shard = shard.otherwise(
        F.raise_error("the input's partitions changed after they were counted")
    )
    sort_key = F.xxhash64(F.lit(seed), "sender", "rank").bitwiseAND(2**63 - 1)
    return ranked.join(bounds_lookup, "sender", "left").select(
        "row", validated_shard.alias("shard"), sort_key.alias("lot")
    )


def shuffle_into_shards(
    rows: DataFrame, shards: int, seed: int = 0, is_file_scan: bool = False
) -> DataFrame:
    """Shuffle rows uniformly at random, adding `shard` and a contiguous, zero-based `slot` within each shard.

    Shard sizes differ by at most one row. Column values are never inspected, so nulls, long texts and duplicates
    need no special handling, and no value can cause skew. Existing `shard` or `slot` columns are replaced. With fewer
    rows than shards, the last shards are empty. The order depends on `seed` and the input partitioning.

    Partitions are counted before they are read, so partitioning must be deterministic. Set `is_file_scan` if `rows`
    is a plain file scan; any other input is materialized first.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    packed_rows = rows.select(packed(rows, without=("shard", "slot")))
    assigned = _assign_shards(
        packed_rows if is_file_scan else stage(packed_rows).rows, shards, seed
    )

    # A shard is too large for one task, so split it into contiguous sort key ranges and permute each separately.
    splits_per_shard = math.ceil(
        min(_SPLITS_PER_TASK * shuffle_partitions(rows.sparkSession), _MAX_SPLITS)
        / shards
    )
    assigned = assigned.withColumn(
        "piece", F.floor(F.col("lot") / 2.0**63 * splits_per_shard)
    )
    # Counting rows per split reads no input columns. There are at most `_MAX_SPLITS` splits, or one per shard.
    first_slot = F.sum("count").over(
        Window.partitionBy("shard").orderBy("piece")
    ) - F.col("count")
    split_offsets = (
        assigned.groupBy("shard", "piece")
        .count()
        .select("shard", "piece", first_slot.alias("first_slot"))
    )
    slot = (
        F.col("first_slot")
        + F.row_number().over(Window.partitionBy("shard", "piece").orderBy("lot"))
        - 1
    )
    return assigned.join(F.broadcast(split_offsets), ["shard", "piece"]).select(
        "row.*", "shard", slot.alias("slot")
    )


def write_shards(sharded: DataFrame, folder: str) -> DataFrame:
    """Write `shuffle_into_shards` output to a new `folder` as Parquet partitioned by shard, and read it back."""
    sharded.write.parquet(folder, partitionBy="shard")
    return sharded.sparkSession.read.schema(sharded.schema).parquet(folder)
