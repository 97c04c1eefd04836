"""K-means customer segmentation by recency, order count and spend (RFM)."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.models import EmptyTrainingSetError
from orderloom.session import run_concurrently
from orderloom.workspace import materialize

FEATURE_COLUMNS = ("recency_days", "order_count", "spend")


def _with_feature_vector(rfm: DataFrame) -> DataFrame:
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in FEATURE_COLUMNS
    ]
    return rfm.withColumn("point", array_to_vector(F.array(*log_features)))


def train_segments(
    rfm: DataFrame, path: str, num_segments: int = 5, num_runs: int = 3
) -> None:
    """Fit and save the scaler and k-means model, keeping the lowest-cost model of `num_runs` initializations.

    Customers are first binned into a fine grid, and k-means runs on the cells weighted by count. The number of cells
    barely grows with the number of customers, and the input is scanned twice regardless of the iteration count.
    """
    if rfm.isEmpty():
        raise EmptyTrainingSetError("there are no people to cluster")
    features = _with_feature_vector(rfm)
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True).fit(
        features
    )
    cell = F.transform(
        vector_to_array(F.col("features")), lambda coordinate: F.round(coordinate, 1)
    )
    cells = scaler.transform(features).groupBy(cell.alias("cell")).count()
    cells = materialize(
        cells.orderBy("cell").withColumn("features", array_to_vector(F.col("cell"))),
        "cells",
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments,
            weightCol="count",
            seed=seed,
            maxIter=15,
            tol=0.02,
            solver="row",
        ).fit(cells)

    best_model = min(
        run_concurrently(rfm.sparkSession, fit, range(num_runs)),
        key=lambda model: model.summary.trainingCost,
    )
    PipelineModel([scaler, best_model]).write().overwrite().save(path)


def assign_segments(rfm: DataFrame, path: str) -> DataFrame:
    """Add a `segment` column with the index of the nearest centroid in the saved model."""
    predictions = PipelineModel.load(path).transform(_with_feature_vector(rfm))
    return predictions.select(*rfm.columns, F.col("prediction").alias("segment"))
