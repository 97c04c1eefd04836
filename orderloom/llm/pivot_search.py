"""Exact top-k inner-product search with pivot-based pruning (Micó, Oncina and Vidal, 1994).

The index stores each vector's distances to a set of pivots. By the triangle inequality, the difference between a
query's and a candidate's distance to any pivot is a lower bound on the distance between them. The identity
`q·x = (|q|² + |x|² - |q - x|²) / 2` converts the tightest of these into an upper bound on the score. Candidates are
scored in descending order of that bound until it falls below the k-th best score. The benefit depends on the data:
few candidates are pruned with many independent dimensions, and nearly all when vectors are clustered.

Queries and candidates are both partitioned into blocks, and each block pair is processed as a group of bounded size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.staging import StagedTable, stage

NUM_PIVOTS = 24
PIVOT_SAMPLE_SIZE = 2_048
QUERY_BLOCK_SIZE = 1_024
CANDIDATE_BLOCK_SIZE = 16_384

_INITIAL_BATCH_SIZE = 64
# Distances are stored as float32, so bounds are relaxed by a relative tolerance of several rounding errors.
_TOLERANCE = 2.0**-20


@dataclass(frozen=True)
class PivotIndex:
    """The pivot vectors and a staged table of `vec_id`, `vector` and `distances` to each pivot."""

    pivots: np.ndarray
    table: StagedTable


def quantize(embedding: Column | str, scale: int) -> Column:
    """Quantize each component `x` to `floor(scale * x)`, or null if it is null, non-finite or too large for bigint."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(embedding, quantize_component)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # A null component makes the sum null. Capping the squared norm prevents scores from overflowing.
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return typed.filter(F.col("vec_id").isNotNull() & (squared_norm < 2.0**63))


def _to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, min_width: int = 1
) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one zero-padded row per list."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _distances_to(points: np.ndarray, pivot: np.ndarray) -> np.ndarray:
    return np.linalg.norm(
        points - np.pad(pivot, (0, points.shape[1] - len(pivot))), axis=1
    )


def select_farthest_first_pivots(points: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select up to `num_pivots` pivots by farthest-first traversal, starting with the origin."""
    pivots = [np.zeros(points.shape[1], np.int64)]
    min_distances = _distances_to(points, pivots[0])
    while len(pivots) < num_pivots and min_distances.any():
        pivots.append(points[min_distances.argmax()])
        min_distances = np.minimum(min_distances, _distances_to(points, pivots[-1]))
    return np.array(pivots)


def _with_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def compute_distances(lists: pa.Array) -> pa.Array:
        points = _to_padded_matrix(lists, pivots.shape[1])
        matrix = np.column_stack(
            [_distances_to(points, pivot) for pivot in pivots]
        ).astype(np.float32)
        return pa.FixedSizeListArray.from_arrays(matrix.ravel(), len(pivots)).cast(
            pa.list_(pa.float32())
        )

    return vectors.withColumn(
        "distances", F.arrow_udf(compute_distances, "array<float>")("vector")
    )


def build_index(
    vectors: DataFrame,
    num_pivots: int = NUM_PIVOTS,
    sample_size: int = PIVOT_SAMPLE_SIZE,
) -> PivotIndex:
    """Build a pivot index from rows of `vec_id` and integer `vector`.

    Pivots are selected from a sample of `sample_size` rows and affect only speed, not results.

    Rows are dropped if the id, the vector or any component is null, or if the squared norm overflows a bigint.
    Shorter vectors are treated as zero-padded. Duplicate rows are separate candidates; other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    sample = valid_vectors.orderBy(F.xxhash64("vec_id")).limit(sample_size).toArrow()
    pivots = select_farthest_first_pivots(
        _to_padded_matrix(sample["vector"]), num_pivots
    )
    return PivotIndex(pivots, stage(_with_distances(valid_vectors, pivots)))


class CandidateBlock:
    """A searchable in-memory block of indexed vectors. `evaluated` counts the inner products computed so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self._ids = ids
        self._vectors = vectors
        self._by_pivot = np.ascontiguousarray(distances.T)
        self._squares = np.square(vectors, dtype=np.float64).sum(axis=1)
        self._farthest = float(distances.max(initial=0))
        self.evaluated = 0

    def _score_bounds(self, query: np.ndarray, distances: np.ndarray) -> np.ndarray:
        min_dist = np.zeros(len(self._ids), np.float32)
        for candidate_dists, query_dist in zip(self._by_pivot, distances):
            np.maximum(min_dist, np.abs(candidate_dists - query_dist), out=min_dist)
        min_dist = np.maximum(
            min_dist.astype(np.float64)
            - _TOLERANCE * (self._farthest + float(distances.max())),
            0,
        )
        return (
            (self._squares + np.square(query, dtype=np.float64).sum())
            * (1 + _TOLERANCE)
            - min_dist**2
        ) / 2

    def best(
        self, query: np.ndarray, distances: np.ndarray, k: int, skip_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` candidates in descending score order, excluding `skip_id`."""
        bounds = self._score_bounds(query, distances)
        pending = np.argsort(-bounds)
        batch_size = max(k, _INITIAL_BATCH_SIZE)
        ids = np.zeros(0, np.int64)
        scores = np.zeros(0, np.int64)
        threshold = np.iinfo(np.int64).min
        # Keep searching when a bound equals the k-th score, since ties are broken by the smaller id.
        while len(pending) and bounds[pending[0]] >= threshold:
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 3 * batch_size
            batch = batch[bounds[batch] >= threshold]
            self.evaluated += len(batch)
            new_ids = self._ids[batch]
            new_scores = (self._vectors.take(batch, axis=0) @ query).astype(np.int64)
            eligible = (new_scores >= threshold) & (
                skip_id is None or new_ids != skip_id
            )
            ids = np.concatenate([ids, new_ids[eligible]])
            scores = np.concatenate([scores, new_scores[eligible]])
            top_k = np.lexsort([ids, -scores])[:k]
            ids, scores = ids[top_k], scores[top_k]
            threshold = scores[-1] if len(scores) == k else threshold
        return ids, scores


def _select_exact_dtype(vectors: np.ndarray) -> type:
    """Return the fastest dtype that exactly represents all inner products of `vectors` and their partial sums."""
    max_squared_norm = np.square(vectors, dtype=np.float64).sum(axis=1).max()
    return (
        np.float32
        if max_squared_norm < 2**23
        else np.float64 if max_squared_norm < 2**52 else np.int64
    )


def _search_blocks(rows: pa.Table, k: int, skip_own: bool) -> pa.Table:
    ids = rows["vec_id"].to_numpy()
    vectors = _to_padded_matrix(rows["vector"])
    distances = _to_padded_matrix(rows["distances"])
    vectors = vectors.astype(_select_exact_dtype(vectors))
    is_query = rows["is_query"].to_numpy()
    candidates = CandidateBlock(
        ids[~is_query], vectors[~is_query], distances[~is_query]
    )
    results = [np.zeros((3, 0), np.int64)]
    for row in np.flatnonzero(is_query):
        neighbor_ids, scores = candidates.best(
            vectors[row], distances[row], k, ids[row] if skip_own else None
        )
        results.append([np.full(len(neighbor_ids), ids[row]), neighbor_ids, scores])
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def search(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    skip_own: bool = False,
    query_block: int = QUERY_BLOCK_SIZE,
    candidate_block: int = CANDIDATE_BLOCK_SIZE,
) -> DataFrame:
    """Return up to `k` highest inner products per query as `query_id`, `rank`, `vec_id` and `score`.

    `queries` follows the same schema and validation rules as the input to `build_index`. Queries are deduplicated by
    id, keeping the lexicographically smallest vector. Score ties are broken by the smaller `vec_id`. If `skip_own` is
    set, candidates with the same id as the query are excluded.
    """
    deduplicated = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    query_table = stage(_with_distances(deduplicated, index.pivots))
    query_blocks = max(1, math.ceil(query_table.count / query_block))
    candidate_blocks = max(1, math.ceil(index.table.count / candidate_block))

    def assign_block(num_blocks: int) -> Column:
        # Hashing the file name and row index spreads out duplicate rows and is deterministic across task retries.
        return F.pmod(
            F.xxhash64("_metadata.file_name", "_metadata.row_index"), F.lit(num_blocks)
        )

    def replicate(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_blocks - 1)))

    query_df = query_table.rows.select(
        "*", F.lit(True), assign_block(query_blocks), replicate(candidate_blocks)
    )
    candidate_df = index.table.rows.select(
        "*", F.lit(False), replicate(query_blocks), assign_block(candidate_blocks)
    )
    combined = query_df.union(candidate_df).toDF(
        *query_table.rows.columns, "is_query", "query_block", "candidate_block"
    )
    # Cost scales with the number of block pairs rather than data size, so AQE must not coalesce these partitions.
    partitioned = combined.repartition(
        min(query_blocks * candidate_blocks, 2**20), "query_block", "candidate_block"
    )
    local_top_k = partitioned.groupBy("query_block", "candidate_block").applyInArrow(
        lambda rows: _search_blocks(rows, k, skip_own),
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
