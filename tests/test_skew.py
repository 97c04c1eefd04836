"""Tests for skew handling. Hot keys are salted; below the salting threshold, joins stay eligible for AQE skew splitting."""

from __future__ import annotations

import pytest

from orderloom.catalog import all_queries
from orderloom.equivalent_sql import load_sql
from orderloom.operators import skew
from orderloom.operators.unseen import find_new_rows
from orderloom.plans.warehouse import order_facts
from orderloom.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, TRANSLATION
from orderloom.session import scoped_settings
from orderloom.sources.tables import SourceTables
from tests.support import (
    assert_same_rows,
    get_query_plan,
    run_reference_sql,
    write_tables,
)

ROW_COUNT = 30_000

# Cluster size thresholds, scaled down to match the test tables.
SCALED_DOWN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.files.maxPartitionBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Yield source tables where one customer has a third of the orders and one order has a third of the order items."""
    key_pairs = [(number, number if number % 3 else 0) for number in range(ROW_COUNT)]
    timestamps = [
        f"2017-{1 + n % 11:02d}-{1 + n % 23:02d} 10:{n % 59:02d}:00"
        for n in range(ROW_COUNT)
    ]
    tables = {
        CUSTOMERS: [
            (f"c{n}", f"u{n // 2}", 1, "Alba", f"S{n % 7}") for n, _ in key_pairs
        ],
        ORDERS: [
            (
                f"o{n}",
                f"c{skewed_key}",
                "delivered",
                timestamps[n],
                None,
                None,
                "2017-12-01",
            )
            for n, skewed_key in key_pairs
        ],
        ORDER_ITEMS: [
            (f"o{skewed_key}", n, f"p{n % 50}", "s", None, n, 1)
            for n, skewed_key in key_pairs
        ],
        PRODUCTS: [(f"p{n}", "cha") for n in range(50)],
        TRANSLATION: [("cha", "health_tea")],
    }
    with scoped_settings(spark, SCALED_DOWN_SETTINGS):
        yield SourceTables(
            spark, write_tables(tmp_path_factory.mktemp("skewed"), tables)
        )


@pytest.mark.parametrize(
    "name",
    ["category_sales_by_month", "customer_cohort_retention", "open_order_backlog"],
)
@pytest.mark.parametrize(
    ("hot_key_rows", "remedy"), [(ROW_COUNT // 10, "salt"), (ROW_COUNT, "skew=true")]
)
def test_skew_is_mitigated_without_changing_results(
    spark, skewed, monkeypatch, name, hot_key_rows, remedy
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_key_rows)
    result_df = all_queries()[name](spark, skewed.folder)
    assert_same_rows(result_df, run_reference_sql(skewed.folder, load_sql(name)))
    assert remedy in get_query_plan(result_df)


def test_order_facts_uses_aqe_skew_join_for_hot_customer_key(skewed):
    fact_df = order_facts(
        skewed.orders, skewed.customers, skewed.lines, skewed.payments, skewed.reviews
    )
    assert len(fact_df.collect()) == ROW_COUNT
    assert "skew=true" in get_query_plan(fact_df)


def test_find_new_rows_uses_aqe_skew_join_for_large_batch_with_hot_key(skewed):
    new_rows_df = find_new_rows(
        skewed.orders, skewed.customers.filter("customer_id <> 'c0'"), ["customer_id"]
    )
    assert len(new_rows_df.collect()) == ROW_COUNT // 3
    assert "skew=true" in get_query_plan(new_rows_df)
