"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size token blocks.

Each source's documents are sorted in a seeded random order and split into blocks with equal token counts. The order
repeats for each additional epoch. Treating blocks as seats and targets as votes gives every shard an integer quota
of blocks per source, which it fills with that source's next blocks. Since the seed determines each block's contents,
this is uniform sampling without replacement. Tokens are delimited by ASCII whitespace.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.staging import literal_table, packed, stage
from orderloom.session import shuffle_partitions

# Quotas for all sources and shards are computed on the driver and broadcast.
MAX_QUOTAS = 2_000_000

_MIN_BLOCKS_PER_SOURCE = 200
_SLICES_PER_TASK = 8

Source = str | None


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    `weights` receives all sources, sorted by code point with nulls last, and returns their weights.

    The mix contains `budget` times the corpus token count and uses each source at most `max_epochs` times. The block
    size is `block_tokens`, reduced if rounding to whole blocks would noticeably distort the smallest target.
    """

    weights: Callable[[Sequence[Source]], Sequence[float]]
    budget: float = 1.0
    max_epochs: int = 1
    shards: int = 1
    block_tokens: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 <= self.budget < math.inf
            or min(self.max_epochs, self.shards, self.block_tokens) < 1
        ):
            raise ValueError(
                "a mix needs a finite budget of 0 or more, and at least one epoch, shard and block token"
            )


def named_weights(
    weights: Mapping[Source, float],
) -> Callable[[Sequence[Source]], list[float]]:
    """Return a function that looks up weights by source name. Unlisted sources are excluded from the mix."""
    return lambda sources: [weights.get(source, 0) for source in sources]


def allocate_capped_targets(
    weights: Sequence[float], caps: Sequence[int], total: Fraction
) -> list[Fraction]:
    """Allocate `total` in proportion to `weights`, redistributing any excess over a cap to sources below theirs."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    shares = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    targets = [Fraction(0)] * len(caps)
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: caps[source] / shares[source]):
        targets[source] = min(
            Fraction(caps[source]), total * shares[source] / remaining_weight
        )
        total = total - targets[source]
        remaining_weight = remaining_weight - shares[source]
    return targets


def apportion_sainte_lague(votes: Sequence[Fraction], seats: int) -> list[int]:
    """Assign each seat to the party with the highest `votes / (2 * allocated + 1)`. Ties go to the lower index."""
    total = sum(votes)
    if not total:
        return [0] * len(votes)
    # Start from the rounded shares of slightly fewer seats, an intermediate state of the sequential algorithm.
    initial_seats = max(0, seats - len(votes))
    allocated = [
        math.ceil(Fraction(vote) * initial_seats / total - Fraction(1, 2))
        for vote in votes
    ]
    quotients = [
        (-Fraction(vote) / (2 * allocated[party] + 1), party)
        for party, vote in enumerate(votes)
    ]
    heapq.heapify(quotients)
    for _ in range(seats - sum(allocated)):
        party = quotients[0][1]
        allocated[party] += 1
        heapq.heapreplace(
            quotients, (-Fraction(votes[party]) / (2 * allocated[party] + 1), party)
        )
    return allocated


def allocate_shard_quotas(
    targets: Sequence[Fraction], num_blocks: int, num_shards: int
) -> list[list[int]]:
    """Return the block count per shard and source. Allocation is cumulative, so any shard prefix is proportional."""
    cumulative = [
        apportion_sainte_lague(targets, num_blocks * shard // num_shards)
        for shard in range(num_shards + 1)
    ]
    return [
        [after - before for before, after in zip(*pair)]
        for pair in pairwise(cumulative)
    ]


def _plan_source_quotas(
    subtotals: DataFrame, config: MixConfig
) -> tuple[DataFrame, int]:
    """Return a table of each source's size, target and cumulative shard quotas, and the block size in tokens."""
    per_source = (
        subtotals.groupBy("source")
        .agg(F.sum("slice_size"))
        .orderBy(F.asc_nulls_last("source"))
    )
    sizes = dict(per_source.take(MAX_QUOTAS // config.shards + 1))
    if len(sizes) * config.shards > MAX_QUOTAS:
        raise ValueError(
            f"sources times shards exceed {MAX_QUOTAS}; group the sources or use fewer shards"
        )

    caps = [config.max_epochs * size for size in sizes.values()]
    targets = allocate_capped_targets(
        config.weights(list(sizes)), caps, Fraction(config.budget) * sum(sizes.values())
    )
    block_size = max(
        1,
        min(
            [
                config.block_tokens,
                *[target // _MIN_BLOCKS_PER_SOURCE for target in targets if target],
            ]
        ),
    )
    quotas = allocate_shard_quotas(
        targets, round(sum(targets) / block_size), config.shards
    )
    rows = zip(
        sizes,
        sizes.values(),
        map(float, targets),
        [list(accumulate(counts)) for counts in zip(*quotas)],
    )
    ddl = "planned string, source_size bigint, target double, blocks_through array<bigint>"
    return literal_table(subtotals.sparkSession, rows, ddl), block_size


def token_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def _sample_documents(
    docs: DataFrame, config: MixConfig, *passthrough_cols: Column | str
) -> DataFrame:
    """Return `passthrough_cols`, then `source`, `size`, `source_size`, `target` and each document's `shards`."""
    # Compute subtotals per hash range so that a large source is spread across all tasks.
    num_slices = _SLICES_PER_TASK * shuffle_partitions(docs.sparkSession)
    hashed = docs.select(
        *passthrough_cols,
        F.col("source").cast("string").alias("source"),
        token_count("text").alias("size"),
        F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("lot"),
    ).withColumn("slice", F.floor(F.col("lot") / 2.0**64 * num_slices))
    subtotals = hashed.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    slice_offset = F.sum("slice_size").over(
        Window.partitionBy("source").orderBy("slice")
    ) - F.col("slice_size")
    subtotals = stage(subtotals.withColumn("before", slice_offset))
    plan, block_size = _plan_source_quotas(subtotals.rows, config)

    # A struct key makes the join null-safe. The join and the window use the same key, so they share one shuffle.
    join_key = F.struct("source", "slice").alias("place")
    slice_window = (
        Window.partitionBy("place")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = (
        hashed.select("*", join_key)
        .join(subtotals.select(join_key, "before").join_side, "place")
        .withColumn(
            "middle",
            F.col("before")
            + F.sum("size").over(slice_window)
            - F.ceil(F.col("size") / 2),
        )
        .join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("planned")))
    )

    def get_shard(epoch: Column) -> Column:
        block_index = F.floor(
            (epoch * F.col("source_size") + F.col("middle")) / block_size
        )
        return F.size(
            F.filter("blocks_through", lambda boundary: boundary <= block_index)
        )

    shards = F.filter(
        F.transform(F.lit(list(range(config.max_epochs))), get_shard),
        lambda shard: shard < config.shards,
    )
    return with_offsets.select(
        *hashed.columns[:-2], "source_size", "target", shards.alias("shards")
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return `doc_id`, `source`, `size`, the source's `source_size` and `target`, and `shards` for each row of `docs`.

    `shards` lists the shard of each sampled copy. Documents are never split and are assigned to the block containing
    their middle token, so a source deviates from its quota by at most half a document.

    Null is treated as a separate source, and a null text has no tokens. A source without tokens contributes nothing.
    Duplicate rows and rows with null ids are treated as ordinary documents, and other columns are ignored. The result
    depends only on the rows and `config`, not on partitioning.
    """
    return _sample_documents(docs, config, "doc_id")


def mix_documents(
    docs: DataFrame, config: MixConfig, shard_column: str | None = None
) -> DataFrame:
    """Return one row per copy sampled by `plan_mix`, with all columns of `docs`.

    If `shard_column` is given, it stores each copy's shard and replaces any existing column of that name.
    """
    row_struct = packed(docs, without=[shard_column.lower()] if shard_column else ())
    copies = _sample_documents(docs, config, row_struct).select(
        "row", F.explode("shards").alias("shard")
    )
    return copies.select(
        "row.*", *([F.col("shard").alias(shard_column)] if shard_column else [])
    )
