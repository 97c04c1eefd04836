"""Candidate generation for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set is embedded as `SIGNATURE_TOKENS` MinHash tokens. The fraction of tokens that two sets share approximates their
Jaccard similarity. A run starts with all sets in one bucket and splits it recursively: a bucket samples `1 / threshold`
token positions on average and, for each position, assigns its members to a child bucket keyed by their token there.
A similar pair therefore shares one child on average, while less similar pairs are gradually separated. Small buckets
are brute-forced on sketches, and buckets too dense to benefit from splitting become candidate groups as they are.
Runs are repeated until the recall lower bound for the depths reached meets the target.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import lengths_to_offsets, rebatch_by_group
from orderloom.llm.staging import StagedTable, join_skewed, stage
from orderloom.llm.words import splitmix64_finalize
from orderloom.operators.frames import union_all

SIGNATURE_TOKENS = 128

# A signature stores the first byte of every token (the sketch), then the second byte of every token, and so on.
_TOKEN_BYTES = 4
# Depth assumed when estimating the initial number of runs. More runs are added if a bucket goes deeper.
_PLANNED_DEPTH = 6
_SMALL, _DENSE, _SPLIT = "small", "dense", "split"


def compute_signatures(sets: Sequence[np.ndarray], seed: int) -> np.ndarray:
    """Return a MinHash signature, as a row of bytes, for each non-empty set of well-mixed 64-bit hashes."""
    all_hashes = np.concatenate([np.zeros(0, np.uint64), *sets])
    starts = lengths_to_offsets([len(hashes) for hashes in sets])[:-1]
    multipliers = (
        np.random.default_rng(seed).integers(
            2**64, size=SIGNATURE_TOKENS, dtype=np.uint64
        )
        | 1
    )
    tokens = splitmix64_finalize(
        np.column_stack(
            [
                np.minimum.reduceat(all_hashes * multiplier, starts)
                for multiplier in multipliers
            ]
        )
    )
    return np.hstack(
        [
            (tokens >> 8 * byte_index).astype(np.uint8)
            for byte_index in range(_TOKEN_BYTES)
        ]
    )


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components in `roots` along edges (`left`, `right`) and return each index's smallest connected index."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


@dataclass(frozen=True)
class ChosenPathSettings:
    """Settings for chosen-path candidate generation.

    A pair with similarity `threshold` becomes a candidate with probability at least `recall`. Buckets of up to
    `bucket_size` sets are brute-forced.
    """

    threshold: float = 0.8
    recall: float = 0.999
    bucket_size: int = 1_024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0.1 <= self.threshold <= 1 and 0 < self.recall <= 0.99999):
            raise ValueError(
                "the threshold must be from 0.1 to 1, and the recall above 0 and at most 0.99999"
            )

    def _shared_token_odds(self) -> np.ndarray:
        """Return the binomial probabilities that a pair at the threshold shares 0, 1, 2, ... tokens."""
        p = self.threshold
        shared_counts = range(SIGNATURE_TOKENS + 1)
        return np.array(
            [
                math.comb(SIGNATURE_TOKENS, n)
                * p**n
                * (1 - p) ** (SIGNATURE_TOKENS - n)
                for n in shared_counts
            ],
            float,
        )

    @property
    def least_shared(self) -> int:
        """Minimum number of tokens two sketches must share. Uses at most a quarter of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._shared_token_odds()), (1 - self.recall) / 4, "right"
            )
        )

    def proven_recall(self, depths: Sequence[int]) -> float:
        """Return a lower bound on recall at the threshold, assuming a pair must survive to a run's maximum depth."""
        match_rate, (min_branches, extra_branch_prob) = np.arange(
            SIGNATURE_TOKENS + 1
        ) / SIGNATURE_TOKENS, divmod(1 / self.threshold, 1)
        miss_prob = np.ones(SIGNATURE_TOKENS + 1)
        for depth in depths:
            survival_prob = np.ones(SIGNATURE_TOKENS + 1)
            for _ in range(depth):
                child_miss_prob = 1 - match_rate * survival_prob
                survival_prob = 1 - child_miss_prob**min_branches * (
                    1 - extra_branch_prob + extra_branch_prob * child_miss_prob
                )
            miss_prob *= 1 - survival_prob
        miss_prob[: self.least_shared] = 1
        return 1 - self._shared_token_odds() @ miss_prob


def _split_buckets(members: DataFrame, threshold: float) -> DataFrame:
    """Assign each member to the children of its `bucket`. The bucket id determines the sampled token positions."""
    min_branches, extra_branch_prob = divmod(1 / threshold, 1)
    num_branches = int(min_branches) + (
        F.pmod(F.xxhash64("bucket"), F.lit(2**20)) < extra_branch_prob * 2**20
    ).cast("int")
    position = F.pmod(F.hash("bucket", "branch"), F.lit(SIGNATURE_TOKENS)) + 1
    token_bytes = [
        F.substring("signature", position + byte_index * SIGNATURE_TOKENS, F.lit(1))
        for byte_index in range(_TOKEN_BYTES)
    ]
    branched = members.withColumn(
        "branch", F.explode(F.sequence(F.lit(1), num_branches))
    )
    return branched.select(
        F.xxhash64("bucket", "branch", *token_bytes).alias("bucket"), "id", "signature"
    )


def _sketch() -> Column:
    return F.substring("signature", 1, SIGNATURE_TOKENS)


def _is_dense(settings: ChosenPathSettings, depth: int) -> Column:
    """Check whether two random members of a bucket are so similar that most of its pairs must be compared anyway.

    Moderately similar sets take many splits to separate, so comparing them directly is cheaper in smaller buckets.
    Those buckets use a lower similarity cutoff, and the size limit for it doubles with each level.
    """
    sample_key = F.xxhash64("bucket", "id")
    left = F.min_by(_sketch(), sample_key)
    right = F.max_by(_sketch(), sample_key)
    positions = F.sequence(F.lit(1), F.lit(SIGNATURE_TOKENS))
    num_shared = F.size(
        F.filter(
            positions,
            lambda pos: F.substring(left, pos, F.lit(1))
            == F.substring(right, pos, F.lit(1)),
        )
    )
    within_size_limit = F.count("*") <= settings.bucket_size * 2.0**depth
    return num_shared >= SIGNATURE_TOKENS * F.when(
        within_size_limit, 0.65 * settings.threshold
    ).otherwise(0.9 * settings.threshold)


def _classify_buckets(
    members: DataFrame, settings: ChosenPathSettings, is_dense: Column, staging_dir: str
) -> StagedTable:
    """Stage the buckets with multiple members, with their `size`, smallest id (`leader`) and category (`fate`)."""
    size = F.count("*")
    category = (
        F.when(size <= settings.bucket_size, _SMALL)
        .when(is_dense, _DENSE)
        .otherwise(_SPLIT)
    )
    buckets = members.groupBy("bucket").agg(
        size.alias("size"), F.min("id").alias("leader"), category.alias("fate")
    )
    return stage(
        buckets.filter(F.col("size") > 1),
        staging_dir,
        unsettled=F.count_if(F.col("fate") == _SPLIT),
    )


def _build_bucket_levels(
    sets: DataFrame, runs: range, settings: ChosenPathSettings, staging_dir: str
) -> list[DataFrame]:
    """Execute the given runs together and return the bucket memberships at each level."""
    roots = F.array(*[F.xxhash64(F.lit(settings.seed), F.lit(run)) for run in runs])
    # Most sets land in singleton buckets after one split, so join signatures back only for the rest.
    members = _split_buckets(
        sets.withColumn("bucket", F.explode(roots)), settings.threshold
    ).drop("signature")
    buckets = _classify_buckets(members, settings, F.lit(False), staging_dir)
    levels = [
        stage(
            join_skewed(members, buckets, "bucket").join(sets, "id"), staging_dir
        ).rows
    ]
    while buckets.measures["unsettled"]:
        members = _split_buckets(
            levels[-1].filter(F.col("fate") == _SPLIT), settings.threshold
        )
        buckets = _classify_buckets(
            members, settings, _is_dense(settings, len(levels) + 1), staging_dir
        )
        levels.append(stage(join_skewed(members, buckets, "bucket"), staging_dir).rows)
    return levels


def _brute_force(rows: pa.RecordBatch, min_shared_tokens: int) -> pa.RecordBatch:
    """Compare sketches within each bucket of the sorted rows and return connected components instead of pairs."""
    buckets = np.append(rows["bucket"].to_numpy(), ~rows["bucket"][-1].as_py())
    ids = rows["id"].to_numpy()
    sketches = np.frombuffer(
        b"".join(rows["sketch"].to_numpy(zero_copy_only=False)), np.uint8
    ).reshape(-1, SIGNATURE_TOKENS)
    roots = active_indices = np.arange(len(ids))
    # Vectorized across buckets: compare each row with the row at offset 1, then offset 2, and so on.
    for offset in count(1):
        active_indices = active_indices[
            buckets[active_indices + offset] == buckets[active_indices]
        ]
        if not len(active_indices):
            break
        left = active_indices[roots[active_indices] != roots[active_indices + offset]]
        left = left[
            (sketches[left] == sketches[left + offset]).sum(axis=1, dtype=np.uint8)
            >= min_shared_tokens
        ]
        roots = merge_components(roots, left, left + offset)
    sizes = np.bincount(roots)[roots]
    return pa.record_batch({"id": ids, "leader": ids[roots], "size": sizes}).filter(
        pa.array(sizes > 1)
    )


def find_candidate_groups(
    sets: DataFrame, settings: ChosenPathSettings, staging_dir: str
) -> DataFrame:
    """Return group memberships (`id`, `leader`, group `size`) for sets with a unique `id` and a `signature`.

    Two sets are a candidate pair if they share a leader. Pairs are never materialized and buckets are never truncated.
    Intermediate tables are written under `staging_dir`, which must exist until the result has been consumed.
    """
    sets, levels, depths = sets.select("id", "signature"), [], []
    while settings.proven_recall(depths) < settings.recall:
        expected_depth = max([_PLANNED_DEPTH, *depths])
        num_runs = next(
            n
            for n in count(1)
            if settings.proven_recall(depths + [expected_depth] * n) >= settings.recall
        )
        new_levels = _build_bucket_levels(
            sets, range(len(depths), len(depths) + num_runs), settings, staging_dir
        )
        levels += new_levels
        depths += [len(new_levels)] * num_runs

    members = union_all(levels)
    min_shared_tokens = settings.least_shared

    def find_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _brute_force(rows, min_shared_tokens)
            for rows in rebatch_by_group(batches, ["bucket"])
        )

    small_buckets = members.filter(F.col("fate") == _SMALL).select(
        "bucket", "id", _sketch().alias("sketch")
    )
    partitioned = small_buckets.repartition("bucket").sortWithinPartitions(
        "bucket", "id"
    )
    dense_buckets = members.filter(F.col("fate") == _DENSE).select(
        "id", "leader", "size"
    )
    return partitioned.mapInArrow(
        find_components, "id bigint, leader bigint, size bigint"
    ).union(dense_buckets)
