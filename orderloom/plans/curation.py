"""Transformations from typed raw rows to processed rows, shared by all load jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.lifecycle import APPROVED_AT, day_of, is_delivered
from orderloom.functions.money import line_total
from orderloom.schema import TIMESTAMP


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


def cast_timestamps_to_dates(rows: DataFrame) -> DataFrame:
    """Cast every timestamp column to a date."""
    return rows.select(
        *[
            day_of(name).alias(name) if dtype == TIMESTAMP else name
            for name, dtype in rows.dtypes
        ]
    )


def keep_delivered(orders: DataFrame) -> DataFrame:
    """Filter to delivered orders and rename the approval timestamp to its data lake column name."""
    return orders.filter(is_delivered()).withColumnRenamed(
        "order_approved_at", APPROVED_AT
    )


def with_total_price(lines: DataFrame) -> DataFrame:
    return lines.withColumn("total_price", line_total())


def without_message(reviews: DataFrame) -> DataFrame:
    return reviews.drop("review_comment_message")


def with_translation(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Inner join products to translations on the exact category name, keeping both translation columns.

    Untranslated products are dropped and duplicate translations duplicate their products; see `audit_translation_loss`.
    No broadcast hint is set: Spark broadcasts the translation table automatically when it is small enough.
    """
    category_names = translation.select(
        "product_category_name", "product_category_name_english"
    )
    return products.join(
        category_names, F.col("product_category") == F.col("product_category_name")
    )


def english_catalogue(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Return the product columns used by the reports: ID, weight and English `category`."""
    category = F.col("product_category_name_english").alias("category")
    return with_translation(products, translation).select(
        "product_id", "product_weight_g", category
    )
