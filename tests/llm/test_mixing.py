from __future__ import annotations

from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.mixing import (
    MixConfig,
    allocate_capped_targets,
    mix_documents,
    named_weights,
    plan_mix,
    apportion_sainte_lague,
    allocate_shard_quotas,
)
from orderloom.session import scoped_settings
from tests.llm.corpus import prose, table, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

SOURCED_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 12), min_size=1, max_size=6).filter(any), st.integers(0, 60)
)
def test_apportionment_matches_sequential_seat_allocation(votes, seats):
    expected = [0] * len(votes)
    for _ in range(seats):
        expected[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * expected[party] + 1),
            )
        ] += 1
    assert apportion_sainte_lague(votes, seats) == expected


def test_small_source_receives_its_quota_across_shards():
    assert allocate_shard_quotas([53, 24, 23], 7, 1) == [[3, 2, 2]]
    quotas = allocate_shard_quotas([95, 5], 40, 10)
    assert [sum(shard) for shard in quotas] == [4] * 10 and [
        sum(source) for source in zip(*quotas)
    ] == [38, 2]


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    assert allocate_capped_targets(
        [3, 1, 2, 0], [10, 1_000, 45, 50], Fraction(120)
    ) == [10, 65, 45, 0]
    assert allocate_capped_targets([1, 1], [5, 5], Fraction(120)) == [5, 5]


def test_shards_follow_source_weights_regardless_of_partitioning(spark):
    docs_df = spark.range(9_000).selectExpr(
        "id AS doc_id",
        "'a b c d' AS text",
        "elt(least(id % 9, 3) + 1, 'x', 'y', 'z', 'hot') AS source",
    )
    config = MixConfig(
        named_weights({"hot": 2, "x": 1, "y": 1}), budget=2 / 3, max_epochs=2, shards=3
    )
    plan_rows = collect_rows(plan_mix(docs_df, config))
    row_counts = Counter(
        (source, shard) for _, source, *_, shards in plan_rows for shard in shards
    )
    rows_per_shard = {"hot": 1_000, "x": 500, "y": 500}
    expected = {
        (source, shard): count
        for source, count in rows_per_shard.items()
        for shard in range(3)
    }
    assert row_counts == pytest.approx(expected, abs=10)
    assert {
        (source, len(shards)) for _, source, *_, shards in plan_rows if source != "y"
    } == {*[("hot", 0), ("hot", 1), ("x", 1), ("x", 2), ("z", 0)]}
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(plan_mix(docs_df.repartition(5), config), plan_rows)
    assert sorted(collect_rows(plan_mix(docs_df, replace(config, seed=1)))) != sorted(
        plan_rows
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "blank"),
        (2, "a\xa0b\x0bc", None),
        (None, "x", "s"),
        (3, "y", "s"),
        (3, "y", "s"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, [*rows, (4, prose(0, 100_000), "long")], SOURCED_DOCUMENT_SCHEMA)
    )
    two_epoch_config = replace(queries.MIX_CONFIG, budget=2)
    plan_df = plan_mix(docs_df, two_epoch_config).select(
        "doc_id", "size", "source_size", "target", F.size("shards")
    )
    single_word_rows = [(doc_id, 1, 3, 6.0, 2) for doc_id in (None, 3, 3)]
    assert_same_rows(
        plan_df,
        [
            (1, 0, 0, 0.0, 0),
            (2, 2, 2, 4.0, 2),
            *single_word_rows,
            (4, 100_000, 100_000, 200_000.0, 2),
        ],
    )
    mixed_df = mix_documents(docs_df, two_epoch_config, shard_column="shard")
    assert mixed_df.columns == [*docs_df.columns, "shard"]
    assert Counter(row["doc_id"] for row in mixed_df.collect()) == {
        2: 2,
        None: 2,
        3: 4,
        4: 2,
    }
    assert (
        plan_mix(table(spark, [], SOURCED_DOCUMENT_SCHEMA), queries.MIX_CONFIG).count()
        == 0
    )


def test_source_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    names = ["Z", "a", "\uffff", "😀", None]
    docs_df = table(
        spark,
        [(doc_id, "w " * 100, name) for doc_id, name in enumerate(names)],
        SOURCED_DOCUMENT_SCHEMA,
    )
    targets_df = plan_mix(docs_df, replace(queries.MIX_CONFIG, budget=1)).select(
        "source", "target"
    )
    assert_same_rows(targets_df, zip(names, [150.0, 50.0, 100.0, 150.0, 50.0]))


def test_query_meets_every_target_within_half_a_document(spark, sample_dir):
    mix_pdf = queries.source_mix(spark, sample_dir).toPandas()
    assert (mix_pdf["taken"] <= 2 * mix_pdf["size"]).all()
    by_source = mix_pdf.groupby(["source_size", "target"], as_index=False)
    stats = by_source.agg(taken=("taken", "sum"), longest=("size", "max"))
    assert stats["target"].sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert (
        (stats["taken"] - stats["target"]).abs()
        <= stats["longest"] / 2 + stats["target"] / 200
    ).all()


@pytest.mark.parametrize(
    "setting", [{"budget": -1}, {"max_epochs": 0}, {"shards": 0}, {"block_tokens": 0}]
)
def test_rejects_invalid_config_before_reading_data(setting):
    with pytest.raises(ValueError, match="a mix needs"):
        replace(queries.MIX_CONFIG, **setting)
