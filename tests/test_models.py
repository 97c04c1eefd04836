"""Evaluate models against simple baselines on held-out data. Models must also handle edge-case and empty tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from orderloom.equivalent_sql import expand_sql_references
from orderloom.models import queries, recommendations
from orderloom.models.forecast import forecast_by_state
from orderloom.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, REVIEWS
from orderloom.session import run_concurrently
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_df,
    get_query_plan,
    collect_rows,
    run_reference_sql,
    write_tables,
)

DELIVERIES_SQL = """
SELECT order_id,
       order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS days,
       order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS is_late,
       order_purchase_timestamp >= '2018-06-01' AS is_scored
FROM shop_orders
WHERE order_status = 'delivered' AND days IS NOT NULL
"""
PURCHASES_SQL = expand_sql_references("""
SELECT DISTINCT customer_unique_id, product_id, order_purchase_timestamp < '2018-06-01'
FROM ${purchases} JOIN order_items USING (order_id)
WHERE product_id IS NOT NULL
""")
DAILY_ORDERS_SQL = """
SELECT customer_state, order_purchase_timestamp::DATE AS day, count(*) AS orders
FROM shop_orders JOIN customers USING (customer_id)
WHERE customer_state IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
"""


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_delivery_time_model_beats_training_median_baseline(spark, large_dir):
    predictions = queries.delivery_time_model(spark, large_dir).toPandas()
    ((median,),) = run_reference_sql(
        large_dir, f"SELECT median(days) FROM ({DELIVERIES_SQL}) WHERE NOT is_scored"
    )
    mae = (predictions.predicted_days - predictions.actual_days).abs().mean()
    assert mae <= 0.9 * (predictions.actual_days - median).abs().mean()


def test_late_delivery_risk_meets_auc_threshold(spark, large_dir):
    predictions = queries.late_delivery_risk(spark, large_dir).toPandas()
    assert roc_auc(predictions.is_late, predictions.risk) >= 0.65


@pytest.mark.parametrize(
    "model", [queries.delivery_time_model, queries.late_delivery_risk]
)
def test_post_purchase_data_does_not_leak_into_predictions(
    spark, tmp_path, awkward_dir, model
):
    tables = generate_edge_case_tables()
    for order in tables[ORDERS]:
        order[4:6] = [None, None]
        if order[3] and order[6] and order[3] >= datetime(2018, 6, 1):
            order[6] += timedelta(days=40)
    for order_item in tables[ORDER_ITEMS]:
        order_item[4] = None

    def collect_predictions(data_dir):
        return collect_rows(
            model(spark, data_dir).drop("actual_days", "is_late").orderBy("order_id")
        )

    original, altered = run_concurrently(
        spark, collect_predictions, [awkward_dir, write_tables(tmp_path, tables)]
    )
    assert original and dict(altered) == pytest.approx(dict(original))


def test_product_category_model_meets_holdout_accuracy_threshold(spark, large_dir):
    holdout = (
        queries.product_category_model(spark, large_dir)
        .toPandas()
        .dropna(subset="product_category")
    )
    assert (holdout.product_category == holdout.predicted_category).mean() >= 0.35


def test_customer_segments_have_low_within_cluster_variance(spark, large_dir):
    customers = queries.customer_segments(spark, large_dir).toPandas()
    features = np.log1p(
        customers[["recency_days", "order_count", "spend"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    within_cluster_sse = (
        ((features - features.groupby(customers.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(customers.segment) == set(range(5))
    assert within_cluster_sse <= 0.38 * (features**2).to_numpy().sum()


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    forecast = queries.daily_orders_forecast(spark, large_dir).toPandas()
    counts = {
        (state, day): orders
        for state, day, orders in run_reference_sql(large_dir, DAILY_ORDERS_SQL)
    }
    last_week = [
        date(2018, 6, 24) + timedelta((day - date(2018, 7, 1)).days % 7)
        for day in forecast.day
    ]
    baseline = np.array(
        [counts.get(key, 0) for key in zip(forecast.customer_state, last_week)]
    )
    actual = forecast.actual_orders
    assert ((forecast.forecast_orders - actual) ** 2).mean() < (
        (baseline - actual) ** 2
    ).mean()


def test_forecast_captures_weekly_seasonality_and_ignores_outliers(spark):
    start_date = date(2018, 7, 2)
    volume = {offset: 4 if offset % 7 == 0 else 2 for offset in range(-56, 0)} | {
        -3: 60,
        5: 99,
    }
    order_dates = [
        start_date + timedelta(offset)
        for offset, count in volume.items()
        for _ in range(count)
    ]
    orders = make_df(
        spark,
        ORDERS,
        [(f"o{number}", "c", "placed", day) for number, day in enumerate(order_dates)],
    )
    forecast = forecast_by_state(
        orders, make_df(spark, CUSTOMERS, [("c", "u", 1, "Alba", "AA")]), start_date, 7
    )
    assert [
        row.forecast_orders for row in forecast.orderBy("day").collect()
    ] == pytest.approx([4, 2, 2, 2, 2, 2, 2])


@pytest.mark.parametrize("daily", [2, 200])
def test_forecast_tracks_level_shift_and_includes_inactive_states(spark, daily):
    start_date = date(2018, 7, 1)
    active_state_df = spark.range(-300, 0).selectExpr(
        "id", f"explode(array_repeat('AA', if(id < -42, 1, 2) * {daily}))"
    )
    orders = active_state_df.union(spark.sql("SELECT -290, 'BB'")).selectExpr(
        "uuid() AS order_id",
        "col AS customer_id",
        f"DATE '{start_date}' + int(id) AS order_purchase_timestamp",
    )
    customers = make_df(
        spark, CUSTOMERS, [(state, "u", 1, "Alba", state) for state in ("AA", "BB")]
    )
    by_state = forecast_by_state(orders, customers, start_date).groupBy(
        "customer_state"
    )
    forecast = dict(collect_rows(by_state.avg("forecast_orders")))
    assert forecast["AA"] == pytest.approx(2 * daily, rel=0.1) and forecast["BB"] > 0


def test_recommendations_are_diverse_with_hit_rate_near_popularity_baseline(
    spark, large_dir
):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, is_train in run_reference_sql(large_dir, PURCHASES_SQL):
        (train if is_train else holdout)[customer].add(product)
    recommended = defaultdict(set)
    for customer, _, product in collect_rows(
        queries.product_recommendations(spark, large_dir)
    ):
        recommended[customer].add(product)

    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        customer: [p for p in best_sellers[: 10 + len(seen)] if p not in seen][:10]
        for customer, seen in train.items()
    }
    hits = sum(len(holdout[customer] & recommended[customer]) for customer in train)
    baseline_hits = sum(
        len(holdout[customer].intersection(baseline[customer])) for customer in train
    )
    assert recommended.keys() == train.keys()
    assert all(
        len(recommended[customer]) == 10 and not recommended[customer] & train[customer]
        for customer in train
    )
    assert len(set().union(*recommended.values())) >= 100
    assert hits >= 0.8 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark, as_at_scale):
    rng = random.Random(1)
    products = ["", "best-sellers", *[f"p{number}" for number in range(48)]]
    baskets = [
        rng.choices(products, range(50, 0, -1), k=rng.randint(1, 6)) for _ in range(200)
    ]
    orders = [(f"u{rng.randrange(120)}", basket) for basket in baskets]
    orders += [("owns most", products[3:]), ("owns all", products)]
    history = [
        (customer, f"o{n}", product)
        for n, (customer, basket) in enumerate(orders)
        for product in basket
    ]
    customer_products = defaultdict(set)
    product_orders = defaultdict(set)
    for customer, order_id, product in history:
        customer_products[customer].add(product)
        product_orders[product].add(order_id)

    def score(customer, candidate):
        pair_counts = {
            p: len(product_orders[p] & product_orders[candidate])
            for p in customer_products[customer]
        }
        probabilities = [
            n / (len(product_orders[p]) + recommendations.PRIOR_ORDERS)
            for p, n in pair_counts.items()
            if n > 1
        ]
        return max([len(product_orders[candidate]) / len(orders), *probabilities])

    expected = []
    for customer, seen in customer_products.items():
        top_products = sorted(
            (-score(customer, product), product)
            for product in products
            if product not in seen
        )[:10]
        expected += [
            (customer, rank, product)
            for rank, (_, product) in enumerate(top_products, start=1)
        ]
    history_pdf = pd.DataFrame(
        history, columns=["customer_unique_id", "order_id", "product_id"]
    )
    assert_same_rows(
        recommendations.recommend_products(spark.createDataFrame(history_pdf)), expected
    )


def test_short_histories_skip_pagination_and_produce_same_recommendations(
    spark, as_at_scale
):
    rng = random.Random(4)
    products = [f"p{number}" for number in range(40)]
    baskets = [rng.choices(products, range(40, 0, -1), k=3) for _ in range(300)]
    rows = [
        (f"u{n % 200}", f"o{n}", product)
        for n, basket in enumerate(baskets)
        for product in basket
    ]
    history_df = spark.createDataFrame(
        pd.DataFrame(rows, columns=["customer_unique_id", "order_id", "product_id"])
    )
    result_df = recommendations.recommend_products(history_df, 3)
    assert "page#" not in get_query_plan(result_df)
    assert_same_rows(
        result_df,
        collect_rows(
            recommendations.recommend_products(history_df, 3, short_history=0)
        ),
    )
