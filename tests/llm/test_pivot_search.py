from __future__ import annotations

import numpy as np

from orderloom.equivalent_sql import load_sql
from orderloom.llm import queries
from orderloom.llm.pivot_search import (
    CandidateBlock,
    build_index,
    select_farthest_first_pivots,
    quantize,
    search,
)
from tests.llm.corpus import run_corpus_sql, table, with_conflicting_columns
from tests.support import assert_same_rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_knn(
    vectors: list[tuple], query_vectors: list[tuple], k: int
) -> list[tuple]:
    def find_top_k(query_id: int, query: list[int]) -> list[tuple]:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        return [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]

    return [row for query in query_vectors for row in find_top_k(*query)]


def test_blocked_search_matches_brute_force_with_ties_and_large_components(spark):
    rng = np.random.default_rng(0)
    points = [*rng.integers(-3, 4, (500, 3)).tolist(), *[[2, 2, 2]] * 250]
    points += [[2**30 + 1, 3, 0], [2**30 + 1, 2, 1], [0] * 3]
    vectors = list(zip(rng.permutation(len(points)).tolist(), points))
    query_vectors = vectors[::25] + vectors[-2:]
    index = build_index(table(spark, vectors, VECTOR_SCHEMA))
    result = search(
        index,
        table(spark, query_vectors, VECTOR_SCHEMA),
        k=7,
        skip_own=True,
        query_block=12,
        candidate_block=300,
    )
    assert_same_rows(result, brute_force_knn(vectors, query_vectors, 7))


def test_bounds_prune_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(0)
    points = rng.integers(-60, 60, (20, 32)).repeat(250, axis=0) + rng.integers(
        -3, 4, (5_000, 32)
    )
    distances = np.linalg.norm(
        points[:, None] - select_farthest_first_pivots(points, 24), axis=2
    ).astype(np.float32)
    block = CandidateBlock(np.arange(len(points)), points, distances)
    for row in range(0, 5_000, 100):
        neighbor_ids, _ = block.best(points[row], distances[row], 10, None)
        assert (
            neighbor_ids.tolist()
            == np.argsort(-(points @ points[row]), kind="stable")[:10].tolist()
        )
    assert block.evaluated < 0.1 * 50 * len(points)


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf")],
        [1e30],
    ]
    rows = [
        (1, [1.0, -0.01]),
        (2, [0.5]),
        (2, [0.5]),
        (3, []),
        (None, [1.0]),
        *enumerate(invalid_embeddings, 10),
    ]
    embeddings = table(spark, rows, "vec_id bigint, embedding array<float>")
    vectors = with_conflicting_columns(
        embeddings.withColumn("vector", quantize("embedding", 64))
    )
    valid_vectors = [(1, [64, -1]), (2, [32]), (3, [])]
    result = search(build_index(vectors), vectors, 5, skip_own=True)
    assert_same_rows(
        result, brute_force_knn([*valid_vectors, valid_vectors[1]], valid_vectors, 5)
    )


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    single_row_df = table(spark, [(1, [1])], VECTOR_SCHEMA)
    assert (
        search(build_index(empty_df), single_row_df, 3).count()
        == search(build_index(single_row_df), empty_df, 3).count()
        == 0
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, load_sql("nearest_vectors"))
    assert_same_rows(queries.nearest_vectors(spark, sample_dir), expected)
