"""Derived tables for downstream tools: a denormalized order fact table and a referentially consistent sample."""

from __future__ import annotations

import threading

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.lifecycle import (
    PURCHASED_AT,
    DELIVERED_AT,
    day_of,
    days_between,
)
from orderloom.functions.money import amount_or_zero
from orderloom.operators.frames import union_all
from orderloom.operators.skew import salted_join
from orderloom.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, REVIEWS, Table
from orderloom.session import run_concurrently
from orderloom.sources.tables import SourceTables
from orderloom.sources.zones import ParquetZone

# Spark replaces a table by dropping and recreating it, which fails if two threads do so concurrently.
_table_replace_lock = threading.Lock()


def order_facts(
    orders: DataFrame,
    customers: DataFrame,
    lines: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Return one row per order with its customer, amounts, latest review score and days to delivery.

    Lines, payments and reviews are unioned and aggregated per order in one shuffle, which avoids join fan-out.
    """
    # Structs compare field by field, nulls first, so max() picks the latest answer and breaks ties by lowest score.
    review_sort_key = F.struct(
        "review_answer_timestamp",
        (-F.col("review_score").cast("bigint")).alias("negated_score"),
    )
    order_details = union_all(
        [
            lines.select(
                "order_id", F.lit(True).alias("is_line"), "price", "freight_value"
            ),
            payments.select("order_id", "payment_value"),
            reviews.filter(F.col("review_score").isNotNull()).select(
                "order_id", review_sort_key.alias("review")
            ),
        ]
    )
    order_aggregates = order_details.groupBy("order_id").agg(
        F.count("is_line").alias("line_count"),
        F.sum("price").alias("item_sales"),
        F.sum("freight_value").alias("freight"),
        F.sum("payment_value").alias("paid"),
        F.max("review").alias("review"),
    )
    order_headers = orders.select(
        "order_id", "customer_id", "order_status", PURCHASED_AT, DELIVERED_AT
    )
    return (
        salted_join(order_headers, customers, "customer_id", "left")
        .join(order_aggregates, "order_id", "left")
        .select(
            "order_id",
            "order_status",
            day_of(PURCHASED_AT).alias("purchase_date"),
            "customer_unique_id",
            "customer_city",
            "customer_state",
            F.coalesce("line_count", F.lit(0)).alias("line_count"),
            *[
                amount_or_zero(column).alias(column)
                for column in ("item_sales", "freight", "paid")
            ],
            (-F.col("review.negated_score")).cast("int").alias("review_score"),
            days_between(PURCHASED_AT, DELIVERED_AT).alias("delivery_days"),
        )
    )


def create_or_replace_table(
    df: DataFrame, name: str, path: str | None = None
) -> DataFrame:
    """Create or replace the Spark catalog table `name`, stored at `path` or, by default, in the session's warehouse."""
    with _table_replace_lock:
        df.write.saveAsTable(
            name, format="parquet", mode="overwrite", **({"path": path} if path else {})
        )
        return df.sparkSession.table(name)


def build_order_fact_table(
    source: SourceTables, name: str = "order_facts", path: str | None = None
) -> DataFrame:
    """Compute `order_facts` from the source tables and save the result with `create_or_replace_table`."""
    facts = order_facts(
        source.orders, source.customers, source.lines, source.payments, source.reviews
    )
    return create_or_replace_table(facts, name, path)


def is_sampled(order_id_col: str, fraction: float) -> Column:
    """Return a predicate that samples `fraction` of orders by ID hash, so membership is stable as orders are added."""
    return F.xxhash64(order_id_col, F.lit("extract")) / 2.0**64 + 0.5 < fraction


def extract_sample(
    source: SourceTables, root: str, fraction: float = 0.1
) -> dict[Table, DataFrame]:
    """Write a deterministic sample of orders with all their customers, lines, payments and reviews.

    The same sampling predicate filters the child tables at scan time, so only sampled rows are joined.
    """
    zone = ParquetZone(source.spark, root)
    sample_filter = is_sampled("order_id", fraction)
    orders = zone.overwrite(ORDERS, source.orders.filter(sample_filter))

    def write_related_rows(table: Table) -> tuple[Table, DataFrame]:
        if table == CUSTOMERS:
            related_df = source.customers.join(
                orders.select("customer_id").distinct(), "customer_id", "left_semi"
            )
        else:
            related_df = salted_join(
                source.read(table).filter(sample_filter),
                orders,
                "order_id",
                "left_semi",
            )
        return table, zone.overwrite(table, related_df.select(*table.columns))

    return {
        ORDERS: orders,
        **dict(
            run_concurrently(
                source.spark,
                write_related_rows,
                (CUSTOMERS, ORDER_ITEMS, PAYMENTS, REVIEWS),
            )
        ),
    }


def summarize_extract(extract: dict[Table, DataFrame]) -> DataFrame:
    """Count the lines, payments and reviews for each order in an extract."""
    tables_by_count_col = {
        "line_count": ORDER_ITEMS,
        "payment_count": PAYMENTS,
        "review_count": REVIEWS,
    }
    detail_dfs = [
        extract[table].select("order_id", F.lit(True).alias(name))
        for name, table in tables_by_count_col.items()
    ]
    counts = (
        union_all(detail_dfs)
        .groupBy("order_id")
        .agg(*[F.count(name).alias(name) for name in tables_by_count_col])
    )
    return (
        extract[ORDERS]
        .select("order_id", "customer_id")
        .join(counts, "order_id", "left")
        .fillna(0, list(tables_by_count_col))
    )
