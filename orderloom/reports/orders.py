"""Order volume by day, and volume and delivery times by city. The inputs are delivered orders."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.lifecycle import (
    APPROVED_AT,
    SHIPPED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    DELIVERED_AT,
    day_of,
    days_between,
)
from orderloom.operators.frames import with_copies
from orderloom.operators.ordering import sort_into_single_partition, top_k

Stages = Mapping[str, tuple[str, str]]

# Minimum number of orders for a city to appear in the delivery reports.
MIN_CITY_ORDERS = 911

# Start and end timestamps of each stage. `delay_days` ends at the estimated delivery date, so positive means early.
CARRIER_STAGES: Stages = {
    "carrier_days": (PURCHASED_AT, SHIPPED_AT),
    "deliver_days": (SHIPPED_AT, DELIVERED_AT),
    "delay_days": (DELIVERED_AT, ESTIMATED_DELIVERY_AT),
}
APPROVAL_STAGES: Stages = {
    "approve_days": (PURCHASED_AT, APPROVED_AT),
    "deliver_days": (APPROVED_AT, DELIVERED_AT),
    "delay_days": (DELIVERED_AT, ESTIMATED_DELIVERY_AT),
}


def daily_counts(orders: DataFrame) -> DataFrame:
    """Count `orders` per purchase `day`, unsorted. Supports streaming DataFrames."""
    return orders.groupBy(day_of(PURCHASED_AT).alias("day")).agg(
        F.count("*").alias("orders")
    )


def sorted_daily_counts(orders: DataFrame) -> DataFrame:
    """Return `daily_counts` sorted by ascending day. Days without orders are omitted."""
    return sort_into_single_partition(daily_counts(orders), F.asc_nulls_first("day"))


def city_totals(
    orders: DataFrame,
    customers: DataFrame,
    stages: Stages = CARRIER_STAGES,
    repeated_keys: bool = False,
) -> DataFrame:
    """Compute `order_count` and mean stage durations in calendar days per city. Cities with the same name are merged.

    Each mean excludes orders missing the stage's start or end date. Orders are pre-aggregated per customer in the
    shuffle that the join already requires. Set `repeated_keys` if `customers` may contain many duplicate rows.
    """
    return compute_city_means(
        aggregate_city_sums(orders, customers, stages, repeated_keys), stages
    )


def aggregate_city_sums(
    orders: DataFrame, customers: DataFrame, stages: Stages, repeated_keys: bool
) -> DataFrame:
    """Compute the sums and counts used by `city_totals`. They are additive across disjoint subsets of a table."""
    agg_exprs = {"order_count": F.count("order_id")}
    for name, time_columns in stages.items():
        agg_exprs |= {
            f"{name}_sum": F.sum(days_between(*time_columns)),
            f"{name}_count": F.count(days_between(*time_columns)),
        }
    customer_sums_df = orders.groupBy("customer_id").agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    customer_cities_df = with_copies(
        customers.select("customer_id", "customer_city"), "copies", repeated_keys
    )
    weighted_sums = [
        F.sum(F.col(name) * F.col("copies")).alias(name) for name in agg_exprs
    ]
    return (
        customer_sums_df.join(customer_cities_df, "customer_id")
        .groupBy("customer_city")
        .agg(*weighted_sums)
    )


def compute_city_means(city_sums_df: DataFrame, stages: Stages) -> DataFrame:
    """Compute mean stage durations from `aggregate_city_sums` output, giving the `city_totals` result."""
    means = [
        F.try_divide(f"{name}_sum", f"{name}_count").alias(name) for name in stages
    ]
    return city_sums_df.select("customer_city", "order_count", *means)


def get_top_cities(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` rows of `city_totals` with the most orders."""
    return top_k(totals, "order_count", "customer_city", k)


def top_city_order_counts(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` cities by order volume with their `order_count`."""
    return get_top_cities(totals, k).select("customer_city", "order_count")


def stage_days_by_city(
    totals: DataFrame, min_orders: int = MIN_CITY_ORDERS
) -> DataFrame:
    """Return mean stage durations for cities with at least `min_orders` orders, by ascending sum of the means."""
    eligible_cities_df = totals.filter(F.col("order_count") >= min_orders).drop(
        "order_count"
    )
    total_days = reduce(
        operator.add,
        [F.col(name) for name in eligible_cities_df.columns if name != "customer_city"],
    )
    return sort_into_single_partition(
        eligible_cities_df,
        total_days.asc_nulls_first(),
        F.asc_nulls_last("customer_city"),
    )
