"""Entry points that run each analytics query on a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.analytics import baskets, customers, delivery, identity
from orderloom.reports.queries import get_monthly_top_categories
from orderloom.sources.stored_table import StoredTable
from orderloom.sources.tables import SourceTables
from orderloom.workspace import create_temp_folder


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first-purchase month."""
    source = SourceTables(spark, data_dir)
    return customers.cohort_retention(source.delivered_orders, source.customers)


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, order count, spend and spend quintile."""
    source = SourceTables(spark, data_dir)
    rfm = customers.compute_rfm(source.delivered_orders, source.customers, source.lines)
    return customers.with_spend_quintile(rfm)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist one buyer sketch per state and month, then estimate monthly and cumulative distinct buyers from them."""
    source = SourceTables(spark, data_dir)
    sketch_table = StoredTable(spark, create_temp_folder(spark, "buyer-sketches"))
    sketch_table.replace(
        customers.build_monthly_buyer_sketches(
            source.delivered_orders, source.customers
        ),
        "rebuild",
    )
    return customers.estimate_active_buyers(sketch_table.read())


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer IDs linked by corrections into identity groups."""
    source = SourceTables(spark, data_dir)
    return identity.resolve_identities(source.customers, source.batch_records)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each seller's sales, late shipments and review score."""
    source = SourceTables(spark, data_dir)
    return delivery.build_seller_scorecard(
        source.sellers, source.delivered_orders, source.lines, source.reviews
    )


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by days delivered before or after the estimated date."""
    source = SourceTables(spark, data_dir)
    return delivery.aggregate_scores_by_delay(source.delivered_orders, source.reviews)


def delivery_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery time and freight by the distance between seller and customer."""
    source = SourceTables(spark, data_dir)
    return delivery.aggregate_shipments_by_distance(
        source.delivered_orders,
        source.customers,
        source.lines,
        source.sellers,
        source.geolocation,
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders per day and state."""
    source = SourceTables(spark, data_dir)
    return delivery.compute_daily_backlog(source.delivered_orders, source.customers)


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times per state."""
    source = SourceTables(spark, data_dir)
    return delivery.compute_duration_percentiles(
        source.delivered_orders, source.customers
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-purchased product pairs and their lift."""
    return baskets.find_product_pairs(SourceTables(spark, data_dir).lines)


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components of frequently co-purchased pairs."""
    return baskets.group_product_families(SourceTables(spark, data_dir).lines)


def product_basket_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return baskets.compute_product_pagerank(SourceTables(spark, data_dir).lines)


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of categories that frequently co-occur in an order."""
    source = SourceTables(spark, data_dir)
    return baskets.find_frequent_category_sets(source.lines, source.products)
