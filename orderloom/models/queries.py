"""Queries that train each model on a subset of the source tables, save it, and score the remaining rows.

If the training set is empty, every row receives a neutral fallback prediction.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.analytics.customers import compute_rfm
from orderloom.functions.lifecycle import (
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    DELIVERED_AT,
    start_of_day,
)
from orderloom.models import (
    EmptyTrainingSetError,
    categories,
    delivery,
    forecast,
    recommendations,
    segments,
)
from orderloom.schema import FOLLOWUP_REVIEWS
from orderloom.sources.stored_table import StoredTable
from orderloom.sources.tables import SourceTables
from orderloom.workspace import materialize, create_temp_folder

FIRST_SCORED_DAY = "2018-06-01"
FIRST_FORECAST_DAY = date(2018, 7, 1)


def _is_before_scoring_period(timestamp_col: str) -> Column:
    return F.col(timestamp_col) < start_of_day(FIRST_SCORED_DAY)


def _model_path(spark: SparkSession) -> str:
    return f"{create_temp_folder(spark, 'models')}/model"


def _delivery_features(
    source: SourceTables, *required_timestamp_cols: str
) -> DataFrame:
    orders = source.delivered_orders.dropna(subset=required_timestamp_cols)
    features = delivery.order_features(
        orders, source.customers, source.lines, source.sellers, source.geolocation
    )
    return materialize(features, "order-features")


def delivery_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual days to delivery for orders in the scoring period."""
    features = _delivery_features(
        SourceTables(spark, data_dir), PURCHASED_AT, DELIVERED_AT
    )
    model = delivery.DeliveryTimeModel(_model_path(spark))
    scoring_df = features.filter(~_is_before_scoring_period(PURCHASED_AT))
    try:
        model.train(features.filter(_is_before_scoring_period(PURCHASED_AT)))
        scored = model.score(scoring_df)
    except EmptyTrainingSetError:
        scored = scoring_df.withColumn(
            "predicted_days", F.coalesce("promised_days", F.lit(0)).cast("double")
        )
    return scored.select("order_id", "actual_days", "predicted_days")


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted late-delivery risk and the actual outcome for orders in the scoring period."""
    features = _delivery_features(
        SourceTables(spark, data_dir), PURCHASED_AT, DELIVERED_AT, ESTIMATED_DELIVERY_AT
    )
    model = delivery.LateDeliveryModel(_model_path(spark))
    scoring_df = features.filter(~_is_before_scoring_period(PURCHASED_AT))
    try:
        model.train(features.filter(_is_before_scoring_period(PURCHASED_AT)))
        scored = model.score(scoring_df)
    except EmptyTrainingSetError:
        scored = scoring_df.withColumn("risk", F.lit(0.5))
    return scored.select("order_id", "is_late", "risk")


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of uncategorized and held-out products from their measurements."""
    products = SourceTables(spark, data_dir).products
    path = _model_path(spark)
    scoring_df = products.filter(
        categories.is_held_out() | F.col("product_category").isNull()
    )
    try:
        categories.train_category_model(
            products.filter(~categories.is_held_out()), path
        )
        scored = categories.predict_categories(scoring_df, path)
    except EmptyTrainingSetError:
        scored = scoring_df.withColumn("predicted_category", F.lit(None).cast("string"))
    return scored.select("product_id", "product_category", "predicted_category")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, order count and spend, and assign one of five segments."""
    source = SourceTables(spark, data_dir)
    path = _model_path(spark)
    rfm = compute_rfm(source.delivered_orders, source.customers, source.lines)
    try:
        segments.train_segments(rfm, path)
    except EmptyTrainingSetError:
        return rfm.withColumn("segment", F.lit(0))
    return segments.assign_segments(rfm, path)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the top ten recommendations per customer, based on orders before the scoring period."""
    source = SourceTables(spark, data_dir)
    training_orders = source.delivered_orders.filter(
        _is_before_scoring_period(PURCHASED_AT)
    )
    history = recommendations.purchase_history(
        training_orders, source.customers, source.lines
    )
    output_table = StoredTable(spark, create_temp_folder(spark, "suggestions"))
    output_table.replace(recommendations.recommend_products(history), "rebuild")
    return output_table.read()


def daily_orders_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four weeks of forecast and actual daily order counts for each state."""
    source = SourceTables(spark, data_dir)
    return forecast.forecast_by_state(
        source.orders, source.customers, FIRST_FORECAST_DAY
    )
