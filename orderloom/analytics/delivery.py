"""Delivery performance by seller, delay, distance, day and state. `orders` must contain only delivered orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.analytics.customers import get_customer_purchases
from orderloom.functions.geo import great_circle_km
from orderloom.functions.lifecycle import (
    SHIPPED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    DELIVERED_AT,
    day_of,
    days_between,
)
from orderloom.functions.money import amount_or_zero, ratio, sum_or_zero
from orderloom.operators.skew import detect_hot_keys, salted_join
from orderloom.workspace import materialize

QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def _aggregate_scores_by_order(reviews: DataFrame) -> DataFrame:
    """Aggregate valid review scores (1 to 5) into a count, sum and low-score count per order."""
    score = F.col("review_score")
    return (
        reviews.filter(score.between(1, 5))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("scores"),
            F.sum(score).alias("score_sum"),
            F.count_if(score <= 2).alias("low_scores"),
        )
    )


def _mean_score() -> Column:
    return F.try_divide(F.sum("score_sum"), F.sum("scores")).alias("avg_review_score")


def shipments(lines: DataFrame) -> DataFrame:
    """Return one row per order and seller, with total sales, total freight and the earliest shipping deadline."""
    return (
        lines.filter(F.col("seller_id").isNotNull())
        .groupBy("order_id", "seller_id")
        .agg(
            F.sum("price").alias("sales"),
            F.sum("freight_value").alias("freight"),
            F.min("shipping_limit_date").alias("deadline"),
        )
    )


def build_seller_scorecard(
    sellers: DataFrame, orders: DataFrame, lines: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute every seller's order count, sales, late shipments and mean score. A review counts once per seller."""
    order_scores = orders.select("order_id", SHIPPED_AT).join(
        _aggregate_scores_by_order(reviews), "order_id", "left"
    )
    seller_metrics = (
        salted_join(
            shipments(lines),
            order_scores,
            "order_id",
            hot=detect_hot_keys(lines, "order_id"),
        )
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("sales").alias("total_sales"),
            F.count_if(F.col(SHIPPED_AT) > F.col("deadline")).alias("late_handovers"),
            _mean_score(),
        )
    )
    scorecard = (
        sellers.select("seller_id").distinct().join(seller_metrics, "seller_id", "left")
    )
    return scorecard.fillna(0, ["order_count", "late_handovers"]).withColumn(
        "total_sales", amount_or_zero("total_sales")
    )


def aggregate_scores_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate review scores by calendar days delivered before (positive) or after (negative) the estimated date."""
    return (
        orders.dropna(subset=[DELIVERED_AT, ESTIMATED_DELIVERY_AT])
        .join(_aggregate_scores_by_order(reviews), "order_id", "left")
        .groupBy(days_between(DELIVERED_AT, ESTIMATED_DELIVERY_AT).alias("delay_days"))
        .agg(
            F.count("*").alias("order_count"),
            F.coalesce(F.sum("scores"), F.lit(0)).alias("review_count"),
            _mean_score(),
            F.try_divide(F.sum("low_scores"), F.sum("scores")).alias("low_share"),
        )
    )


def get_zip_locations(geolocation: DataFrame) -> DataFrame:
    """Return the coordinates (`place`) of each `zip` prefix, using the median for robustness to outliers."""
    median_location = F.struct(
        F.median("geolocation_lat").alias("lat"),
        F.median("geolocation_lng").alias("lng"),
    )
    points = geolocation.dropna(
        subset=["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"]
    )
    zip_locations = points.groupBy(
        F.col("geolocation_zip_code_prefix").alias("zip")
    ).agg(median_location.alias("place"))
    return materialize(zip_locations, "places")


def get_seller_locations(sellers: DataFrame, zip_locations: DataFrame) -> DataFrame:
    """Return one `origin` per seller, using the coordinates of its smallest zip prefix."""
    seller_zips = sellers.groupBy("seller_id").agg(
        F.min("seller_zip_code_prefix").alias("zip")
    )
    return seller_zips.join(zip_locations, "zip").select(
        "seller_id", F.col("place").alias("origin")
    )


def with_destination(
    orders: DataFrame, customers: DataFrame, zip_locations: DataFrame
) -> DataFrame:
    """Join each order's ID and dates to its customer columns and `destination`, which are null if unmatched."""
    customer_locations = customers.join(
        zip_locations.toDF("customer_zip_code_prefix", "destination"),
        "customer_zip_code_prefix",
        "left",
    )
    order_dates = orders.select(
        "order_id", "customer_id", PURCHASED_AT, DELIVERED_AT, ESTIMATED_DELIVERY_AT
    )
    return salted_join(order_dates, customer_locations, "customer_id", "left")


def aggregate_shipments_by_distance(
    orders: DataFrame,
    customers: DataFrame,
    lines: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
    band_km: int = 100,
) -> DataFrame:
    """Compute shipment count, mean freight and mean days to delivery per seller-to-customer distance band."""
    zip_locations = get_zip_locations(geolocation)
    deliveries = with_destination(orders, customers, zip_locations).select(
        "order_id",
        "destination",
        days_between(PURCHASED_AT, DELIVERED_AT).alias("days"),
    )
    shipments_df = shipments(lines).select("order_id", "seller_id", "freight")
    shipments_df = salted_join(
        shipments_df, deliveries, "order_id", hot=detect_hot_keys(lines, "order_id")
    )
    shipments_df = salted_join(
        shipments_df,
        get_seller_locations(sellers, zip_locations),
        "seller_id",
        "left",
        detect_hot_keys(lines, "seller_id"),
    )
    distance_band = (
        F.floor(great_circle_km(F.col("origin"), F.col("destination")) / band_km)
        * band_km
    )
    return shipments_df.groupBy(distance_band.cast("int").alias("band_km")).agg(
        F.count("*").alias("shipments"),
        ratio(sum_or_zero("freight"), F.count("*")).alias("avg_freight"),
        F.avg("days").alias("avg_days"),
    )


def compute_daily_backlog(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count open orders, and those past their estimated delivery date, per state and day.

    To avoid exploding orders into one row per day, each order emits three delta events (purchased, overdue, delivered).
    A running sum over each state's daily deltas gives the backlog.
    """
    purchase_date = day_of(PURCHASED_AT)
    delivery_date = day_of(DELIVERED_AT)
    overdue_from = F.greatest(
        purchase_date, F.date_add(day_of(ESTIMATED_DELIVERY_AT), 1)
    )
    is_late = (
        F.col(ESTIMATED_DELIVERY_AT).isNotNull() & (overdue_from < delivery_date)
    ).cast("int")
    events = [
        F.struct(
            day.alias("since"),
            F.lit(open_delta).alias("opened"),
            overdue_delta.alias("overdue"),
        )
        for day, open_delta, overdue_delta in [
            (purchase_date, 1, F.lit(0)),
            (overdue_from, 0, is_late),
            (delivery_date, -1, -is_late),
        ]
    ]
    daily_deltas = (
        get_customer_purchases(
            orders.filter(purchase_date < delivery_date),
            customers,
            DELIVERED_AT,
            ESTIMATED_DELIVERY_AT,
        )
        .select("customer_state", F.inline(F.array(*events)))
        .groupBy("customer_state", "since")
        .agg(F.sum("opened").alias("opened"), F.sum("overdue").alias("overdue"))
    )
    state_window = Window.partitionBy("customer_state").orderBy("since")
    backlog_intervals = daily_deltas.withColumns(
        {
            "open_orders": F.sum("opened").over(state_window),
            "overdue_orders": F.sum("overdue").over(state_window),
            "until": F.date_sub(F.lead("since").over(state_window), 1),
        }
    )
    return backlog_intervals.filter(F.col("open_orders") > 0).select(
        "customer_state",
        F.explode(F.sequence("since", "until")).alias("day"),
        "open_orders",
        "overdue_orders",
    )


def compute_duration_percentiles(
    orders: DataFrame, customers: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of purchase-to-delivery seconds per state. Relative rank error is at most 1 / `accuracy`."""
    duration_seconds = (F.col(DELIVERED_AT) - F.col(PURCHASED_AT)).cast("bigint")
    percentiles = F.percentile_approx(
        duration_seconds, list(QUANTILES.values()), accuracy
    )
    return (
        get_customer_purchases(
            orders.filter(F.col(DELIVERED_AT).isNotNull()), customers, DELIVERED_AT
        )
        .groupBy("customer_state")
        .agg(
            F.count("*").alias("order_count"),
            *[percentiles[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )
