"""Compare the generic operators with brute-force results, forcing small inputs through the large-scale code paths."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderloom.operators import frames, skew
from orderloom.operators.cooccurrence import find_frequent_pairs
from orderloom.operators.graphs import connected_components, page_rank
from orderloom.operators.ordering import running_totals
from orderloom.operators.skew import detect_hot_keys, salted_join
from orderloom.operators.unseen import (
    MAX_BROADCAST_FINGERPRINTS,
    prefilter_by_bloom_filter,
    find_new_rows,
)
from orderloom.session import scoped_settings
from tests.support import assert_same_rows, get_query_plan, collect_rows

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def table(spark, ddl, rows):
    return spark.createDataFrame(pd.DataFrame(list(rows), dtype=object), ddl)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_keys(
    spark, as_at_scale, how
):
    keys = (
        ["hot"] * 400
        + [None] * 300
        + ["hot but unknown"] * 20
        + [f"k{number}" for number in range(200)]
    )
    fact_df = table(spark, "key string, fact int", zip(keys, range(1000)))
    lookup_df = table(
        spark,
        "key string, value int",
        [("hot", 1), ("hot", 2), ("k1", 3), (None, 4), ("unused", 5)],
    )
    assert detect_hot_keys(fact_df, "key") == {
        "hot": 446,
        None: 334,
        "hot but unknown": 23,
    }
    joined_df = salted_join(fact_df, lookup_df, "key", how)
    assert_same_rows(joined_df, collect_rows(fact_df.join(lookup_df, "key", how)))
    with scoped_settings(spark, NO_COALESCE_SETTINGS):
        rows_per_partition = Counter(
            collect_rows(joined_df.select(F.spark_partition_id()))
        )
    assert max(rows_per_partition.values()) < 0.3 * rows_per_partition.total()


@pytest.mark.parametrize("batch_rows", [5, MAX_BROADCAST_FINGERPRINTS + 1, 10**9, None])
def test_find_new_rows_broadcasts_only_when_batch_is_known_to_be_small(
    spark, as_at_scale, batch_rows
):
    existing_df = table(
        spark, "a string, b string", [("x", None), ("x", "y"), ("x", "y")]
    )
    # Hashing skips nulls, so (None, "x") collides with the existing row ("x", None).
    new_rows = [(None, "x"), ("x", ""), ("x", "")]
    batch_df = table(spark, "a string, b string", [("x", None), ("x", "y"), *new_rows])
    result_df = find_new_rows(batch_df, existing_df, ["a", "b"], batch_rows=batch_rows)
    assert ("Broadcast" in get_query_plan(result_df)) == (
        batch_rows not in (10**9, None)
    )
    assert_same_rows(result_df, new_rows)
    assert_same_rows(
        find_new_rows(batch_df, existing_df, ["a", "b"], False, batch_rows),
        [("x", None), *new_rows],
    )


def test_bloom_filter_keeps_all_matches_and_drops_most_other_rows_before_shuffle(
    spark, as_at_scale
):
    existing_df = spark.range(200_000)
    batch_df = spark.range(190_000, 222_000)
    filtered_df = prefilter_by_bloom_filter(existing_df, batch_df, blocks=1_000)
    matches, false_positives = filtered_df.agg(
        F.count_if(F.col("id") >= 190_000), F.count_if(F.col("id") < 190_000)
    ).first()
    assert matches == 10_000 and false_positives < 1_000
    assert get_query_plan(filtered_df).count("hashpartitioning") == 1


def test_content_stats_compare_only_candidate_duplicates(spark, monkeypatch):
    # Hashing skips nulls, so the distinct rows ("x", None) and (None, "x") have the same hash.
    colliding_rows = [
        ("x", None),
        (None, "x"),
        (None, None),
        (None, None),
        *[("x", "y")] * 3,
    ]
    df = table(
        spark,
        "a string, b string",
        [*colliding_rows, *[(f"a{number}", "b") for number in range(1_000)]],
    )
    compared_row_counts = []
    original_with_copies = frames.with_copies

    def spy_with_copies(candidates_df, *args):
        compared_row_counts.append(candidates_df.count())
        return original_with_copies(candidates_df, *args)

    monkeypatch.setattr(frames, "with_copies", spy_with_copies)
    assert collect_rows(frames.compute_content_stats(df)) == [(1_007, 1_004, 6)]
    assert sum(compared_row_counts) < 20
    assert collect_rows(frames.compute_content_stats(df.where("a = 'absent'"))) == [
        (0, 0, 0)
    ]


def test_running_totals_accumulate_across_range_partitions(spark):
    amounts = random.Random(0).choices(range(-5, 50), k=500)
    sorted_rows = sorted(enumerate(amounts), key=lambda row: (-row[1], row[0]))
    with scoped_settings(spark, NO_COALESCE_SETTINGS):
        df = table(spark, "id int, amount int", enumerate(amounts))
        result_df = running_totals(
            df, [F.desc("amount"), "id"], {"sum": F.col("amount")}
        )
        assert len(result_df.inputFiles()) == 8
    sums = accumulate(amount for _, amount in sorted_rows)
    assert_same_rows(
        result_df,
        [
            (*row, running_total, sum(amounts))
            for row, running_total in zip(sorted_rows, sums)
        ],
    )


def make_mixed_baskets(seed):
    """Generate small baskets, large low-overlap baskets, large near-duplicates, and one with almost every item."""
    rng = random.Random(seed)
    baskets = [{0, *rng.sample(range(60), rng.randint(0, 3))} for _ in range(60)]
    baskets += [set(rng.sample(range(120), rng.randint(5, 25))) for _ in range(8)]
    baskets += [set(rng.sample(range(120, 140), 18)) for _ in range(9)]
    return [*baskets, set(range(0, 130))]


@pytest.mark.parametrize(("seed", "small_basket"), [(0, 4), (1, 16), (2, 1000)])
def test_frequent_pairs_match_brute_force_counts(
    spark, as_at_scale, seed, small_basket
):
    baskets = make_mixed_baskets(seed)
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    item_counts = Counter(item for items in baskets for item in items)
    basket_items = table(
        spark,
        "basket int, item int",
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )
    expected = [
        (a, item_counts[a], b, item_counts[b], count)
        for (a, b), count in pair_counts.items()
        if count > 1
    ]
    assert_same_rows(find_frequent_pairs(basket_items, small_basket), expected)


def test_frequent_pairs_avoid_pair_explosion_for_very_large_basket(spark):
    items = spark.range(200_000).withColumnRenamed("id", "item")
    basket_items = items.withColumn(
        "basket", F.explode(F.array(F.lit(-1), F.floor(F.col("item") / 2)))
    )
    pairs = find_frequent_pairs(basket_items)
    assert collect_rows(
        pairs.groupBy(F.col("item_b") - F.col("item_a"), "shared").count()
    ) == [(1, 2, 100_000)]


def test_connected_components_handle_long_chains_and_large_stars(spark, as_at_scale):
    nodes = [f"n{number:03d}" for number in range(400)]
    random.Random(0).shuffle(nodes)
    chain = nodes[:300]
    star = nodes[300:396]
    pair = nodes[396:398]
    isolated = nodes[398:]
    edges = [*pairwise(chain), *[(star[0], leaf) for leaf in star], pair, pair[::-1]]
    edges += [(isolated[0], isolated[0]), (isolated[1], None)]
    result_df = connected_components(
        table(spark, "node string", nodes * 2),
        table(spark, "a string, b string", edges),
    )
    components = [chain, star, pair, isolated[:1], isolated[1:]]
    assert_same_rows(
        result_df,
        [
            (node, min(component), len(component))
            for component in components
            for node in component
        ],
    )


def test_page_rank_matches_reference_power_iteration(spark, as_at_scale):
    rng = random.Random(0)
    edges = [
        (a, b, rng.randint(1, 9))
        for a, b in combinations(range(30), 2)
        if a == 0 or rng.random() < 0.1
    ]
    weights = defaultdict(dict)
    for a, b, weight in edges:
        weights[a][b] = weights[b][a] = weight
    assert len(weights[0]) > skew.HOT_KEY_ROWS

    scores = dict.fromkeys(weights, 1 / 30)
    for _ in range(7):
        contributions = {
            node: scores[node] / sum(weights[node].values()) for node in weights
        }
        inflow = {
            node: sum(
                contributions[neighbor] * weight
                for neighbor, weight in weights[node].items()
            )
            for node in weights
        }
        scores = {node: 0.15 / 30 + 0.85 * inflow[node] for node in weights}
    ranks_df = page_rank(table(spark, "a int, b int, weight int", edges), steps=7)
    assert_same_rows(
        ranks_df, [(node, len(weights[node]), score) for node, score in scores.items()]
    )
