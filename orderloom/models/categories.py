"""Category prediction from numeric features, for uncategorised products that the reports exclude."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    IndexToString,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.models import EmptyTrainingSetError
from orderloom.schema import PRODUCTS, TEXT

FEATURE_COLUMNS = [field.name for field in PRODUCTS.fields if field.type != TEXT]


def is_held_out() -> Column:
    """Return a predicate selecting which categorised products are held out from training to measure accuracy."""
    return F.right("product_id", F.lit(1)).isin("0", "1", "2")


def train_category_model(products: DataFrame, path: str) -> None:
    """Fit and save a Gaussian naive Bayes model on log-transformed features, imputing missing values with the mean."""
    labelled = products.filter(F.col("product_category").isNotNull())
    log_exprs = [f"log1p(abs(double({name})))" for name in FEATURE_COLUMNS]
    count, *means = labelled.agg(
        F.count("*"), *[F.avg(F.expr(expr)) for expr in log_exprs]
    ).first()
    if not count:
        raise EmptyTrainingSetError("no product has a category")
    input_cols = [f"x_{name}" for name in FEATURE_COLUMNS]
    imputed_exprs = [
        f"coalesce({expr}, {mean or 0:.6f}D) AS {name}"
        for expr, mean, name in zip(log_exprs, means, input_cols)
    ]
    label_indexer = StringIndexer(inputCol="product_category", outputCol="label").fit(
        labelled
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(imputed_exprs)} FROM __THIS__"),
        VectorAssembler(inputCols=input_cols, outputCol="features"),
        NaiveBayes(modelType="gaussian"),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=label_indexer.labels,
        ),
    ]
    Pipeline(stages=stages).fit(
        label_indexer.transform(labelled)
    ).write().overwrite().save(path)


def predict_categories(products: DataFrame, path: str) -> DataFrame:
    """Add a `predicted_category` column using the saved model."""
    return (
        PipelineModel.load(path)
        .transform(products)
        .select(*products.columns, "predicted_category")
    )
