"""Top-down forecasting of daily orders per state.

Most states have too few orders to estimate their own trend or weekly seasonality, so both are fitted on total orders
and the forecast is allocated by each state's recent share. After the first aggregation, tables have at most one row
per state and day. The full history is used, with exponentially decaying weights.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.analytics.customers import get_customer_purchases
from orderloom.functions.lifecycle import PURCHASED_AT, day_of
from orderloom.workspace import materialize

# Half-lives in days: one for the current level, and one for the slower-moving trend, seasonality and state shares.
LEVEL_HALF_LIFE, PATTERN_HALF_LIFE = 14, 120


def _recency_weight(half_life: int) -> Column:
    return F.pow(2.0, F.col("t") / half_life)


def _weighted_mean(value: Column, half_life: int, days: WindowSpec) -> Column:
    weight = F.when(value.isNotNull(), F.col("credence") * _recency_weight(half_life))
    return F.try_divide(F.sum(weight * value).over(days), F.sum(weight).over(days))


def _forecast_total_orders(history: DataFrame, horizon_days: int) -> DataFrame:
    """Forecast total `expected` orders for days `t >= 0` as a level plus linear trend, times a weekday factor."""
    t = F.col("t")
    orders = F.col("orders")
    level = F.col("level")
    calendar = history.agg(F.min(t).alias("first")).select(
        F.explode(F.sequence("first", F.lit(horizon_days - 1))).alias("t")
    )
    daily_totals = history.groupBy("t").agg(F.sum("orders").alias("orders"))
    days = calendar.join(daily_totals, "t", "left").withColumn(
        "orders", F.when(t < 0, F.coalesce(orders, F.lit(0)))
    )

    weekday_window = Window.partitionBy(F.pmod(t, F.lit(7)))
    global_window = Window.partitionBy()
    # Down-weight outliers such as sales or outages, which deviate from the rolling median for the same weekday.
    # Sustained growth stays close to that median and keeps its weight.
    rolling_median = F.percentile(orders, 0.5).over(
        weekday_window.orderBy(t).rowsBetween(-2, 2)
    )
    scaled_residual = (orders - rolling_median) / (
        0.3 * rolling_median + 3 * F.sqrt(rolling_median + 1)
    )
    days = (
        days.withColumn("credence", F.exp(-(scaled_residual**2)))
        .withColumn("factor", _weighted_mean(orders, PATTERN_HALF_LIFE, weekday_window))
        .withColumn("level", F.try_divide(orders, "factor"))
    )

    time = F.when(level.isNotNull(), t.cast("double"))
    slow_ewma, fast_ewma = (
        partial(_weighted_mean, half_life=n, days=global_window)
        for n in (PATTERN_HALF_LIFE, LEVEL_HALF_LIFE)
    )
    # Regularise the variance so that a few days of history cannot produce a steep trend.
    time_variance = slow_ewma(time**2) - slow_ewma(time) ** 2 + LEVEL_HALF_LIFE**2
    slope = (
        slow_ewma(time * level) - slow_ewma(time) * slow_ewma(level)
    ) / time_variance
    expected = (fast_ewma(level) + slope * (t - fast_ewma(time))) * F.coalesce(
        "factor", slow_ewma(orders)
    )
    return days.select("t", F.greatest(expected, F.lit(0.0)).alias("expected")).filter(
        t >= 0
    )


def forecast_by_state(
    orders: DataFrame, customers: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Return `forecast_orders` and `actual_orders` per state and day, fitting on the days before `start_date`."""
    daily_orders = materialize(
        get_customer_purchases(
            orders, customers.filter(F.col("customer_state").isNotNull())
        )
        .groupBy(
            "customer_state",
            F.datediff(day_of(PURCHASED_AT), F.lit(start_date)).alias("t"),
        )
        .agg(F.count("*").alias("orders")),
        "daily-orders",
    )
    history = daily_orders.filter(F.col("t") < 0)
    weighted_orders = F.sum(F.col("orders") * _recency_weight(PATTERN_HALF_LIFE))
    state_totals = history.groupBy("customer_state").agg(
        weighted_orders.alias("recent")
    )
    share = F.coalesce(
        F.try_divide("recent", history.agg(weighted_orders).scalar()), F.lit(0.0)
    )
    return (
        state_totals.withColumn("share", share)
        .withColumn("t", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1))))
        .join(_forecast_total_orders(history, horizon_days), "t")
        .join(daily_orders, ["customer_state", "t"], "left")
        .select(
            "customer_state",
            F.date_add(F.lit(start_date), "t").alias("day"),
            F.coalesce("orders", F.lit(0)).alias("actual_orders"),
            (F.col("share") * F.col("expected")).alias("forecast_orders"),
        )
    )
