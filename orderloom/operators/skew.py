"""Hot key detection and salting for skewed joins.

Jobs pre-aggregate facts by join key wherever possible. `salted_join` is for row-level lookups.
Adaptive query execution alone does not cover those: it cannot split a skewed join with an aggregate over the join key.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.session import shuffle_partitions

HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 1_000
_SAMPLES_PER_HOT_KEY = 100
# Salt buckets are hash-partitioned across tasks, so the load is only balanced if buckets far outnumber tasks.
_SALT_BUCKETS_PER_TASK = 16
_MIN_SALT_BUCKETS = 1_024

HotKeys = dict[Hashable, int]


def detect_hot_keys_by_column(
    rows: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> dict[str, HotKeys]:
    """For each column in `keys`, map its most frequent values (at least `HOT_KEY_ROWS` rows) to salt bucket counts.

    Frequencies are estimated from one small sample of those columns. They only affect how work is distributed,
    never the results. Sampling is skipped if `row_count` is given and below `HOT_KEY_ROWS`.
    """
    hot_keys = {key: {} for key in keys}
    if row_count is not None and row_count < HOT_KEY_ROWS:
        return hot_keys
    sample_fraction = min(1.0, _SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS)
    sample = (
        rows.select(*keys)
        .sample(sample_fraction, seed=0)
        .groupingSets([[], *[[key] for key in keys]], *keys)
    )
    column_name = F.coalesce(*[F.when(F.grouping(key) == 0, key) for key in keys])
    counts = sample.agg(column_name.alias("column"), F.count("*").alias("probes"))
    frequent = counts.filter(F.col("probes") >= sample_fraction * HOT_KEY_ROWS)
    total, *hot_key_rows = frequent.orderBy(
        F.isnotnull("column"), F.desc("probes")
    ).take(1 + MAX_HOT_KEYS) or [None]

    for row in hot_key_rows:
        if (
            num_buckets := get_salt_bucket_count(
                rows.sparkSession, row["probes"] / total["probes"]
            )
        ) > 1:
            hot_keys[row["column"]][row[row["column"]]] = num_buckets
    return hot_keys


def detect_hot_keys(rows: DataFrame, key: str, row_count: int | None = None) -> HotKeys:
    """Detect the hot keys of a single column. See `detect_hot_keys_by_column`."""
    return detect_hot_keys_by_column(rows, [key], row_count)[key]


def get_salt_bucket_count(spark: SparkSession, share: float) -> int:
    """Return the number of salt buckets for a key with the given share of the rows."""
    return math.ceil(
        share
        * max(_MIN_SALT_BUCKETS, _SALT_BUCKETS_PER_TASK * shuffle_partitions(spark))
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot: Mapping[Hashable, int] | None = None,
) -> DataFrame:
    """Compute `facts.join(lookup, key, how)` with hot keys salted. Supports inner, left and semi joins.

    Only the lookup rows of hot keys are replicated, by a factor that scales with task count rather than data size.
    Pass `hot` from `detect_hot_keys` if it is already known or cheaper to compute on another table.
    The salt hashes every column of `facts`, so select only the required columns first.
    """
    hot = detect_hot_keys(facts, key) if hot is None else hot
    if not hot:
        return facts.join(lookup, key, how)
    hot_values = [value for value in hot if value is not None]
    num_buckets = F.when(F.col(key).isNull(), hot.get(None, 1))
    if hot_values:
        buckets_by_key = F.create_map(
            *[F.lit(x) for value in hot_values for x in (value, hot[value])]
        )
        num_buckets = num_buckets.when(
            F.col(key).isin(hot_values), F.element_at(buckets_by_key, F.col(key))
        )
    num_buckets = num_buckets.otherwise(1)

    # Hashing the partition ID also spreads duplicate rows. Unlike a random salt, it is stable across task retries.
    row_salt = F.pmod(F.hash(F.spark_partition_id(), *facts.columns), num_buckets)
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    joined = facts.withColumn("salt", row_salt).join(
        lookup.withColumn("salt", all_salts), [key, "salt"], how
    )
    return joined.drop("salt")
