"""Deduplication of an incoming batch against a much larger existing table."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A hash table of this many 64-bit fingerprints takes roughly 16 MB.
MAX_BROADCAST_FINGERPRINTS = 250_000
# A Bloom filter takes about 3 bytes per batch row, up to 130 MB. Above 128 rows per block, false positives dominate.
MAX_FILTER_BLOCKS = 1_400_000
_ROWS_PER_BLOCK, _MOST_ROWS_PER_BLOCK = 32, 128
_WORDS_PER_BLOCK = 8


def _prefilter_by_fingerprint(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the distinct existing rows whose hash matches an incoming row. Other rows are scanned but not shuffled."""
    fingerprint = F.xxhash64(*existing.columns)
    fingerprints = F.broadcast(incoming.select(fingerprint.alias("offered")))
    return existing.join(
        fingerprints, fingerprint == F.col("offered"), "left_semi"
    ).distinct()


def prefilter_by_bloom_filter(df: DataFrame, keys: DataFrame, blocks: int) -> DataFrame:
    """Return the rows of `df` that match `keys` on its columns, plus some false positives, without shuffling `df`.

    The split-block Bloom filter is a broadcast table of `blocks` rows. Each key hashes to one block and to one bit
    in each word of that block.
    """
    fingerprint = F.xxhash64(*keys.columns)
    hash_cols = {
        "block": F.pmod(fingerprint, F.lit(blocks)),
        "bits": F.xxhash64(fingerprint),
    }
    bit_masks = {
        f"word_{n}": F.expr(f"shiftleft(1L, int(shiftright(bits, {6 * n}) & 63))")
        for n in range(_WORDS_PER_BLOCK)
    }
    bloom_filter = keys.withColumns(hash_cols).groupBy(F.col("block").alias("place"))
    bloom_filter = bloom_filter.agg(
        *[F.bit_or(mask).alias(word) for word, mask in bit_masks.items()]
    )
    bit_checks = [F.col(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items()]
    join_condition = reduce(operator.and_, bit_checks, F.col("block") == F.col("place"))
    return (
        df.withColumns(hash_cols)
        .join(F.broadcast(bloom_filter), join_condition, "left_semi")
        .select(*df.columns)
    )


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, key_count: float | None = None
) -> DataFrame:
    """Apply `prefilter_by_bloom_filter` sized for `keys`, or return `df` unfiltered if there are too many keys.

    The keys are counted unless `key_count` provides an upper bound.
    """
    key_count = keys.count() if key_count is None else key_count
    if key_count > MAX_FILTER_BLOCKS * _MOST_ROWS_PER_BLOCK:
        return df
    return prefilter_by_bloom_filter(
        df, keys, min(math.ceil(key_count / _ROWS_PER_BLOCK) or 1, MAX_FILTER_BLOCKS)
    )


def _intersect_distinct(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the distinct rows in both inputs. Unlike `intersect`, this deduplicates before its single shuffle."""
    tagged = existing.withColumn("is_stored", F.lit(True)).union(
        incoming.withColumn("is_stored", F.lit(False))
    )
    on_both_sides = (F.bool_or("is_stored") & ~F.bool_and("is_stored")).alias(
        "on_both_sides"
    )
    return tagged.groupBy(*existing.columns).agg(on_both_sides).filter("on_both_sides")


def find_new_rows(
    batch: DataFrame,
    existing: DataFrame,
    join_keys: Sequence[str],
    null_safe: bool = True,
    batch_rows: int | None = None,
) -> DataFrame:
    """Return the rows of `batch` with no match in `existing` on `join_keys`. Duplicates within the batch are kept.

    With `null_safe`, nulls compare equal, which makes reloading a batch idempotent. Without it, a row with
    a null join key is always treated as new.

    The existing table is first prefiltered to candidate matches. `batch_rows`, an upper bound on the batch size,
    selects the strategy: broadcast fingerprints, a bounded-size Bloom filter or, above roughly 180 million rows,
    a single shuffle with no prefilter. The final anti join compares the actual values.
    """
    existing = existing.select(*join_keys)
    incoming = batch.select(*join_keys)
    batch_rows = math.inf if batch_rows is None else batch_rows
    if batch_rows <= MAX_BROADCAST_FINGERPRINTS:
        candidates = _prefilter_by_fingerprint(existing, incoming)
    else:
        candidates = _intersect_distinct(
            prefilter_by_keys(existing, incoming, batch_rows), incoming
        )
    equality_op = "<=>" if null_safe else "="
    join_condition = F.expr(
        " AND ".join(
            f"batch.`{name}` {equality_op} known.`{name}`" for name in join_keys
        )
    )
    return batch.alias("batch").join(
        candidates.alias("known"), join_condition, "left_anti"
    )
