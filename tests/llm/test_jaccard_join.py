from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from orderloom.llm import chosen_path, queries, staging
from orderloom.llm import jaccard_join as join_module
from orderloom.llm.chosen_path import (
    ChosenPathSettings,
    find_candidate_groups,
    compute_signatures,
)
from orderloom.llm.jaccard_join import JoinSettings, drop_near_duplicates, jaccard_join
from tests.llm.corpus import (
    run_corpus_sql,
    prose,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows

LONG_DOCUMENT = words(7, 60_000)
EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Two words"),
        (6, "two\tWORDS "),
        (7, "words two"),
    ],
    *[(8, "said twice"), (8, "said twice"), (None, "two words"), (None, "two words")],
    *[
        (9, " ".join(LONG_DOCUMENT)),
        (-(2**63), " ".join(LONG_DOCUMENT[:-9])),
        (11, " ".join(LONG_DOCUMENT[:40_000])),
    ],
]


def brute_force_clusters(docs: list[tuple]) -> list[tuple]:
    def get_shingles(text: str) -> set[tuple]:
        tokens = text.lower().split()
        return {
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        }

    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in docs}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    degrees = Counter()
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if 4 * len(left) <= 5 * len(right) <= 7 * len(left) and 9 * len(
            left & right
        ) >= 4 * (len(left) + len(right)):
            degrees.update([left_id, right_id])
            if clusters[left_id] is not clusters[right_id]:
                merged = clusters[left_id] | clusters[right_id]
                clusters.update(dict.fromkeys(merged, merged))
    return [(doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in shingle_sets]


def make_adversarial_corpus() -> list[tuple]:
    """Build a corpus with near and exact duplicates, a similarity chain, a shared passage and borderline pairs."""
    rng, texts = random.Random(0), []
    for index in range(150):
        variant = words(1, 120)
        for _ in range(rng.randrange(1, 3)):
            variant[rng.randrange(len(variant))] = f"edit{index}"
        texts.append(variant)
    texts += [texts[0]] * 100
    texts += [words(2, 400)[start : start + 100] for start in range(0, 120, 8)]
    texts += [words(3, 50) + words(100 + index, 50) for index in range(120)]
    texts += [words(4, 104), words(4, 84), words(5, 104), words(5, 83)]
    rng.shuffle(texts)
    return [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]


def test_finds_all_pairs_with_small_buckets_and_blocks(spark, monkeypatch, as_at_scale):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", 0)
    docs = make_adversarial_corpus()
    result = jaccard_join(
        table(spark, docs), JoinSettings(bucket_size=40, block_shingles=20_000)
    )
    assert_same_rows(result, brute_force_clusters(docs))


def test_deduplication_with_small_blocks_matches_brute_force_clusters(spark):
    docs = make_adversarial_corpus()
    deduplicated_df = drop_near_duplicates(
        table(spark, docs), JoinSettings(block_shingles=5_000)
    )
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        {(cluster_id,) for _, cluster_id, _ in brute_force_clusters(docs)},
    )


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    row_counts = []
    original_verify = join_module._verified
    monkeypatch.setattr(
        join_module,
        "_verified",
        lambda df, *args: row_counts.append(df.count()) or original_verify(df, *args),
    )
    docs_df = spark.range(6_000).selectExpr(
        "id AS doc_id", f"'{prose(0, 100)} ' || id AS text"
    )
    result = jaccard_join(docs_df, JoinSettings(block_shingles=100_000))
    assert_same_rows(result.groupBy("class_id", "n_links").count(), [(0, 5_999, 6_000)])
    assert sum(row_counts) < 6_100


def test_query_matches_brute_force(spark, sample_dir):
    docs = run_corpus_sql(sample_dir, "SELECT doc_id, text FROM documents")
    assert_same_rows(
        queries.near_duplicate_classes(spark, sample_dir), brute_force_clusters(docs)
    )


def test_handles_edge_case_rows(spark):
    singletons = [(doc_id, doc_id, 0) for doc_id in (1, 2, 3, 4, 7, 8, 11, None)]
    clustered = [(5, 5, 1), (6, 5, 1), (9, -(2**63), 1), (-(2**63), -(2**63), 1)]
    assert_same_rows(
        jaccard_join(with_conflicting_columns(table(spark, EDGE_CASE_ROWS))),
        singletons + clustered,
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(table(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (1, 2, 3, 4, 5, 7, 8, None, None, -(2**63), 11)],
    )


def test_recall_at_threshold_matches_theoretical_bound(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(chosen_path, "_PLANNED_DEPTH", 1)
    settings = ChosenPathSettings(recall=0.95)
    hashes = np.random.default_rng(1).integers(2**64, size=(2_000, 100), dtype="u8")
    signatures = compute_signatures(
        [shingles for pair in hashes for shingles in (pair[:90], pair[10:])], seed=0
    )
    signatures_df = table(
        spark,
        enumerate(row.tobytes() for row in signatures),
        "id bigint, signature binary",
    )
    candidates = {
        (row["leader"], row["id"])
        for row in find_candidate_groups(
            signatures_df, settings, str(tmp_path)
        ).collect()
    }
    assert all(leader // 2 == member // 2 for leader, member in candidates)
    assert len(candidates) / 4_000 == pytest.approx(
        settings.proven_recall([1, 1]), abs=0.03
    )


def test_deeper_runs_require_more_repetitions():
    settings = ChosenPathSettings()
    assert (
        settings.proven_recall([1] * 5)
        > settings.recall
        > settings.proven_recall([10] * 5)
    )
    assert ChosenPathSettings(threshold=1).proven_recall([50]) == 1
