from __future__ import annotations

import math
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from orderloom.llm import queries, sharding
from orderloom.llm.sharding import (
    sample_communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import run_corpus_sql, prose, table, with_conflicting_columns
from tests.support import assert_same_rows, get_query_plan, collect_rows


def places(num_rows: int, num_shards: int) -> list[tuple]:
    return [(row % num_shards, row // num_shards) for row in range(num_rows)]


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    observed_counts = Counter(
        sample_hypergeometric(rng, np.tile([7, 5], (5_000, 1)), np.full(5_000, 8))[
            :, 0
        ].tolist()
    )
    expected_pmf = {
        k: math.comb(7, k) * math.comb(5, 8 - k) / math.comb(12, 8) for k in range(3, 8)
    }
    assert {k: count / 5_000 for k, count in observed_counts.items()} == pytest.approx(
        expected_pmf, abs=0.02
    )
    large_samples = sample_hypergeometric(
        rng, np.tile([10**11, 3 * 10**11], (400, 1)), np.full(400, 10**6)
    )[:, 0]
    assert np.mean(large_samples) == pytest.approx(250_000, abs=90) and np.std(
        large_samples
    ) == pytest.approx(433, rel=0.15)


def test_matrix_has_exact_margins():
    matrix = sample_communication_matrix([5, 0, 1_000, 33], 4, seed=1)
    assert matrix.sum(axis=1).tolist() == [5, 0, 1_000, 33] and matrix.sum(
        axis=0
    ).tolist() == [260, 260, 259, 259]


def test_matrix_distribution_matches_uniform_permutations():
    def permutation_to_matrix(permutation: tuple) -> tuple:
        return tuple(
            np.bincount(3 * np.array(permutation) + [0, 0, 1, 1, 2]).tolist() + [0, 0]
        )[:9]

    exact_counts = Counter(map(permutation_to_matrix, permutations([0, 0, 1, 2, 2])))
    observed_counts = Counter(
        tuple(sample_communication_matrix([2, 1, 2], 3, seed).ravel().tolist())
        for seed in range(3_000)
    )
    assert {cells: n / 3_000 for cells, n in observed_counts.items()} == pytest.approx(
        {cells: n / 120 for cells, n in exact_counts.items()}, abs=0.025
    )


def test_margins_are_exact_for_billions_of_rows():
    sizes = np.random.default_rng(0).integers(10**6, size=50_001)
    matrix = sample_communication_matrix(sizes.tolist(), 8, seed=0)
    assert (
        matrix.min() >= 0
        and (matrix.sum(axis=1) == sizes).all()
        and np.ptp(matrix.sum(axis=0)) <= 1
    )


def test_shuffle_is_uniform_and_deterministic_per_seed(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MAX_MATRIX_CELLS", 25)
    df = spark.range(20_003, numPartitions=7)
    shuffled_df = shuffle_into_shards(df, 5, is_file_scan=True)
    assert not [
        operator
        for operator in ("Python", "Arrow", "Pandas", "RDD")
        if operator in get_query_plan(shuffled_df)
    ]
    ids, shards, slots = np.array(sorted(collect_rows(shuffled_df))).T
    assert sorted(zip(shards, slots)) == sorted(
        places(20_003, 5)
    ) and ids.tolist() == list(range(20_003))

    bin_counts = np.bincount(
        ids * 10 // len(ids) * 20 + shards * 4 + slots * 4 // 4_001
    )
    assert 110 < ((bin_counts - bin_counts.mean()) ** 2 / bin_counts.mean()).sum() < 240
    assert np.mean(shards[1:] == shards[:-1]) == pytest.approx(0.2, abs=0.01)
    assert_same_rows(
        shuffle_into_shards(df, 5, is_file_scan=True), zip(ids, shards, slots)
    )
    assert sorted(
        collect_rows(shuffle_into_shards(df, 5, seed=1, is_file_scan=True))
    ) != list(zip(ids, shards, slots))


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [(1, None), (None, ""), (2, prose(0, 100_000)), *[(3, "again")] * 40]
    docs = with_conflicting_columns(table(spark, rows))
    written_df = write_shards(
        shuffle_into_shards(docs.selectExpr("*", "9 AS SHARD"), 4),
        str(tmp_path / "odd"),
    )
    assert set(written_df.columns) == {*docs.columns, "shard", "slot"}
    assert_same_rows(written_df.select("doc_id", "text"), rows)
    assert_same_rows(written_df.select("shard", "slot"), places(len(rows), 4))


def test_fewer_rows_than_shards(spark, tmp_path):
    assert_same_rows(
        shuffle_into_shards(spark.range(3), 8).select("shard", "slot"), places(3, 8)
    )
    assert (
        write_shards(
            shuffle_into_shards(table(spark, []), 8), str(tmp_path / "none")
        ).count()
        == 0
    )


def test_query_assigns_every_document_to_a_shard(spark, sample_dir):
    result = queries.document_shards(spark, sample_dir)
    sizes = run_corpus_sql(sample_dir, "SELECT doc_id, strlen(text) + 1 FROM documents")
    assert_same_rows(result.select("doc_id", "size"), sizes)
    assert_same_rows(result.select("shard", "slot"), places(len(sizes), 8))
