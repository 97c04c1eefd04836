"""Models that predict delivery duration and late-delivery risk at purchase time.

Both use only features available at purchase: promised delivery days, month, customer state, order size,
seller distances, and the first seller's performance on the training orders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.analytics.delivery import (
    get_seller_locations,
    with_destination,
    get_zip_locations,
)
from orderloom.functions.geo import great_circle_km
from orderloom.functions.lifecycle import (
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    DELIVERED_AT,
    day_of,
    days_between,
)
from orderloom.models import EmptyTrainingSetError
from orderloom.operators.skew import salted_join

_NUMERIC_FEATURES = ("promised_days", "first_km", "mean_km", "line_count")
# Smoothing strength: with this many orders, a seller's mean excess overrun is shrunk halfway to zero.
_SELLER_PRIOR_ORDERS = 10


def order_features(
    orders: DataFrame,
    customers: DataFrame,
    order_lines: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Return one row per order with its features, and the targets `actual_days` and `is_late` where known."""
    zip_locations = get_zip_locations(geolocation)
    enriched_orders = with_destination(orders, customers, zip_locations).select(
        "order_id",
        PURCHASED_AT,
        "customer_state",
        "destination",
        F.month(day_of(PURCHASED_AT)).cast("string").alias("month"),
        days_between(PURCHASED_AT, ESTIMATED_DELIVERY_AT).alias("promised_days"),
        days_between(PURCHASED_AT, DELIVERED_AT).alias("actual_days"),
        (days_between(ESTIMATED_DELIVERY_AT, DELIVERED_AT) > 0).alias("is_late"),
    )
    seller_lines = order_lines.select("order_id", "order_item_id", "seller_id")
    seller_lines = salted_join(
        seller_lines, get_seller_locations(sellers, zip_locations), "seller_id", "left"
    )
    first_line = F.struct(
        F.isnull("order_item_id"), "order_item_id", "seller_id", "origin"
    )
    order_stats = seller_lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        F.min(first_line).alias("first"),
        F.struct(
            F.avg("origin.lat").alias("lat"), F.avg("origin.lng").alias("lng")
        ).alias("mean_origin"),
    )
    return enriched_orders.join(order_stats, "order_id", "left").select(
        *[name for name in enriched_orders.columns if name != "destination"],
        "line_count",
        "first.seller_id",
        great_circle_km(F.col("first.origin"), F.col("destination")).alias("first_km"),
        great_circle_km(F.col("mean_origin"), F.col("destination")).alias("mean_km"),
    )


def _safe_log1p(col_name: str) -> Column:
    """Return log(1 + x) of a column, treating null, NaN and negative values as 0."""
    return F.log1p(
        F.greatest(F.nanvl(F.col(col_name).cast("double"), F.lit(0.0)), F.lit(0.0))
    )


def _log_overrun() -> Column:
    """Return the log-scale difference between actual and promised days, or null if `promised_days` is null."""
    return F.when(
        F.col("promised_days").isNotNull(),
        _safe_log1p("actual_days") - _safe_log1p("promised_days"),
    )


def _with_derived_features(df: DataFrame) -> DataFrame:
    smoothed_excess = F.coalesce(
        F.col("seller_excess") / (F.col("seller_orders") + _SELLER_PRIOR_ORDERS),
        F.lit(0.0),
    )
    derived_cols = {"x_seller_record": smoothed_excess}
    for col_name in _NUMERIC_FEATURES:
        derived_cols[f"x_{col_name}"] = _safe_log1p(col_name)
        derived_cols[f"x_{col_name}_squared"] = _safe_log1p(col_name) ** 2
        derived_cols[f"x_{col_name}_unknown"] = F.isnull(col_name).cast("double")
    return df.withColumns(derived_cols)


@dataclass(frozen=True)
class _StoredModel:
    """A fitted pipeline and per-seller statistics, the latter stored as a table since the seller count is unbounded."""

    path: str

    def _train(self, features: DataFrame, label: Column, estimator: Estimator) -> None:
        count, mean_overrun = features.agg(F.count("*"), F.avg(_log_overrun())).first()
        if not count:
            raise EmptyTrainingSetError("no order has a known outcome")
        features = features.withColumns(
            {"label": label, "excess": _log_overrun() - (mean_overrun or 0.0)}
        )
        seller_stats = features.groupBy("seller_id").agg(
            F.sum("excess").alias("seller_excess"),
            F.count("excess").alias("seller_orders"),
        )
        seller_stats.write.parquet(f"{self.path}/sellers", mode="overwrite")

        # Exclude each training order's own outcome from its seller's statistics to avoid target leakage.
        leave_one_out_cols = {
            "seller_excess": F.col("seller_excess") - F.coalesce("excess", F.lit(0.0)),
            "seller_orders": F.col("seller_orders")
            - F.col("excess").isNotNull().cast("int"),
        }
        training_data = _with_derived_features(
            self._with_seller_records(features).withColumns(leave_one_out_cols)
        )
        stages = [
            FeatureHasher(
                inputCols=["customer_state", "month"],
                outputCol="x_hashed",
                numFeatures=1024,
            ),
            VectorAssembler(
                inputCols=[
                    "x_hashed",
                    *[name for name in training_data.columns if name.startswith("x_")],
                ],
                outputCol="features",
            ),
            estimator,
        ]
        Pipeline(stages=stages).fit(training_data).write().overwrite().save(
            f"{self.path}/pipeline"
        )

    def _with_seller_records(self, features: DataFrame) -> DataFrame:
        seller_stats = features.sparkSession.read.parquet(f"{self.path}/sellers")
        return salted_join(features, seller_stats, "seller_id", "left")

    def _score(
        self, features: DataFrame, output_col: str, output_expr: Column
    ) -> DataFrame:
        model = PipelineModel.load(f"{self.path}/pipeline")
        scored = model.transform(
            _with_derived_features(self._with_seller_records(features))
        )
        return scored.select(*features.columns, output_expr.alias(output_col))


class DeliveryTimeModel(_StoredModel):
    """Ridge regression on log-transformed delivery days, so that a few very long deliveries do not dominate."""

    def train(self, features: DataFrame) -> None:
        estimator = LinearRegression(solver="normal", regParam=1e-4)
        self._train(
            features.dropna(subset="actual_days"), _safe_log1p("actual_days"), estimator
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Add a `predicted_days` column."""
        return self._score(
            features, "predicted_days", F.greatest(F.expm1("prediction"), F.lit(0.0))
        )


class LateDeliveryModel(_StoredModel):
    """Logistic regression on whether the delivery date falls after the promised date."""

    def train(self, features: DataFrame) -> None:
        estimator = LogisticRegression(family="binomial", regParam=1e-3, maxIter=25)
        self._train(
            features.dropna(subset="is_late"),
            F.col("is_late").cast("double"),
            estimator,
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Add a `risk` column with the probability of late delivery."""
        return self._score(features, "risk", vector_to_array(F.col("probability"))[1])
