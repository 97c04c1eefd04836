"""Queries that replay source tables through each streaming job, restarting the job after every input batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.reports.queries import build_catalogue
from orderloom.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, REVIEWS
from orderloom.sources.batches import filter_records_by_table
from orderloom.sources.tables import SourceTables
from orderloom.streaming import jobs
from orderloom.streaming.replay import build_dated_file_feed, replay, build_table_feed
from orderloom.workspace import create_temp_folder


def stream_item_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate order lines from dated CSV files as they land."""
    feed = build_dated_file_feed(
        SourceTables(spark, data_dir).batch_records, ORDER_ITEMS
    )
    return replay(
        jobs.ingest_lines(feed.stream, create_temp_folder(spark, "lines")), feed
    )


def stream_orders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered orders per purchase date from a stream of orders."""
    feed = build_table_feed(SourceTables(spark, data_dir).orders)
    return replay(
        jobs.count_daily_orders(
            feed.stream, create_temp_folder(spark, "orders-per-day")
        ),
        feed,
    )


def stream_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per category from a stream of order lines."""
    source = SourceTables(spark, data_dir)
    feed = build_table_feed(source.lines)
    return replay(
        jobs.total_category_sales(
            feed.stream, build_catalogue(source), create_temp_folder(spark, "sales")
        ),
        feed,
    )


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status of each order from a stream of order records."""
    feed = build_table_feed(
        filter_records_by_table(SourceTables(spark, data_dir).batch_records, ORDERS)
    )
    return replay(
        jobs.track_order_status(feed.stream, create_temp_folder(spark, "order-status")),
        feed,
    )


def stream_review_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order and review streams, keeping reviews answered within a week after delivery."""
    source = SourceTables(spark, data_dir)
    order_feed = build_table_feed(source.orders)
    review_feed = build_table_feed(source.reviews)
    return replay(
        jobs.match_reviews(
            order_feed.stream, review_feed.stream, create_temp_folder(spark, "matches")
        ),
        order_feed,
        review_feed,
    )


def stream_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers, orders and reviews from a stream of batch records."""
    feed = build_table_feed(
        filter_records_by_table(
            SourceTables(spark, data_dir).batch_records, CUSTOMERS, REVIEWS
        )
    )
    return replay(jobs.count_kpis(feed.stream, create_temp_folder(spark, "kpis")), feed)
