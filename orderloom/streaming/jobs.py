"""Streaming job definitions.

No job sets a watermark, because arbitrarily late or redelivered rows must still be processed. Each result
depends only on the rows received, regardless of arrival order, micro-batch boundaries or restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.lifecycle import DELIVERED_AT, day_of, is_delivered
from orderloom.operators.frames import union_all
from orderloom.operators.skew import detect_hot_keys, salted_join
from orderloom.plans.curation import with_total_price
from orderloom.reports.categories import merge_totals, category_totals
from orderloom.reports.kpis import count_per_kpi, extract_kpi_ids
from orderloom.reports.orders import daily_counts
from orderloom.schema import CUSTOMERS, ORDERS, REVIEWS
from orderloom.sources.batches import parse_typed_records
from orderloom.sources.plain_table import DateFilter, ParquetTable
from orderloom.sources.stored_table import KeyedTable, StoredTable
from orderloom.streaming.job import StreamJob

STREAMED_KPIS = ("number_of_customers", "number_of_orders", "number_of_reviews")
# Compact a month partition of the arrivals table when it has more small files than this.
ARRIVAL_FILES_PER_MONTH = 16


def deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Deduplicate a stream in update mode, emitting each row when it first appears. Nulls compare equal.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas partial aggregation combines them
    before the shuffle. A row is new if its earliest and latest micro-batch timestamps are equal.
    """
    timestamped_df = rows.withColumn("batch_time", F.current_timestamp())
    seen_df = timestamped_df.groupBy(*rows.columns).agg(
        F.min("batch_time").alias("first"), F.max("batch_time").alias("latest")
    )
    return seen_df.filter(F.col("first") == F.col("latest")).select(*rows.columns)


def _merge_into_totals(
    target: StoredTable,
    batch_totals: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    label: str,
) -> None:
    """Overwrite a small aggregate table with the result of applying `merge` to its rows and `batch_totals`."""
    target.replace(
        merge(
            batch_totals.unionByName(target.read()) if target.exists() else batch_totals
        ),
        label,
    )


def ingest_lines(lines: DataFrame, path: str) -> StreamJob:
    """Deduplicate order lines and append them with their total price."""
    target = StoredTable(lines.sparkSession, path)
    return StreamJob(
        with_total_price(deduplicate_stream(lines)),
        "update",
        target,
        target.append,
        large_state=True,
    )


def count_daily_orders(orders: DataFrame, path: str) -> StreamJob:
    """Maintain delivered order counts by purchase date. The state holds only one count per day."""
    target = StoredTable(orders.sparkSession, path)
    return StreamJob(
        daily_counts(orders.filter(is_delivered())),
        "complete",
        target,
        target.replace,
        state_partitions=4,
    )


def total_category_sales(
    lines: DataFrame, catalogue: DataFrame, path: str
) -> StreamJob:
    """Maintain order line counts and sales totals per category.

    A stream cannot aggregate, join and aggregate again, so each micro-batch is processed in batch mode: aggregated
    by product, joined to the catalogue, and merged into the stored totals.
    """
    target = StoredTable(lines.sparkSession, path)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        _merge_into_totals(
            target,
            category_totals(batch_df, catalogue),
            lambda rows: merge_totals(rows, "category"),
            label,
        )

    return StreamJob(lines.select("product_id", "price"), "append", target, write_batch)


def track_order_status(records: DataFrame, path: str) -> StreamJob:
    """Upsert each order's latest status and the dates it was first seen, last seen and first seen as delivered."""
    target = KeyedTable(records.sparkSession, path, "order_id")
    status_df = (
        parse_typed_records(records, ORDERS)
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.max(F.struct("load_date", "record_id", "order_status"))[
                "order_status"
            ].alias("order_status"),
            F.min("load_date").alias("first_seen"),
            F.max("load_date").alias("last_seen"),
            F.min(F.when(is_delivered(), F.col("load_date"))).alias("delivered_seen"),
            F.count("*").alias("record_count"),
        )
    )
    return StreamJob(status_df, "update", target, target.upsert, large_state=True)


def match_reviews(
    orders: DataFrame, reviews: DataFrame, path: str, within_days: int = 7
) -> StreamJob:
    """Append deliveries joined to reviews answered up to `within_days` later, regardless of arrival order.

    Without a watermark, a stream-stream join would retain both inputs in state indefinitely and send all reviews of
    an order to one task. Instead, events are persisted to an arrivals table, and each micro-batch is batch-joined
    to the stored events from nearby dates. The table is partitioned by month and its files are sorted by time, so
    the cost of a micro-batch does not grow with the history, even for late data.
    """
    target = StoredTable(orders.sparkSession, path)
    arrivals = ParquetTable(
        orders.sparkSession, f"{path}/_state/arrivals", dated_by="time"
    )
    delivered_at = F.col("delivered_at")
    answered_at = F.col("answered_at")
    delivery_events = orders.filter(is_delivered()).select(
        "order_id", F.col(DELIVERED_AT).alias("delivered_at")
    )
    review_events = reviews.select(
        "order_id",
        "review_id",
        "review_score",
        F.col("review_answer_timestamp").alias("answered_at"),
    )
    events = union_all([delivery_events, review_events]).withColumn(
        "time", F.coalesce(delivered_at, answered_at)
    )

    def find_new_matches(candidates_df: DataFrame, is_new: Column) -> DataFrame:
        answered_df = candidates_df.filter(answered_at.isNotNull())
        delivered_df = candidates_df.filter(delivered_at.isNotNull())
        hot_keys = detect_hot_keys(answered_df, "order_id")
        join_inputs = [
            (answered_df.filter(is_new), delivered_df),
            (answered_df.filter(~is_new), delivered_df.filter(is_new)),
        ]
        matched_df = union_all(
            salted_join(
                left.select(*review_events.columns),
                right.select(*delivery_events.columns),
                "order_id",
                hot=hot_keys,
            )
            for left, right in join_inputs
        )
        is_in_window = answered_at.between(
            delivered_at, delivered_at + F.make_dt_interval(F.lit(within_days))
        )
        return matched_df.filter(is_in_window).select(
            "order_id", "review_id", "review_score", "delivered_at", "answered_at"
        )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        # Dates have low cardinality, so they are safe to collect to the driver.
        days, row_count = batch_df.agg(
            F.collect_set(day_of("time")), F.count("*")
        ).first()
        date_filter = DateFilter.around(days, within_days)
        if not arrivals.has_label(label):
            arrivals.append(
                batch_df.withColumn("batch", F.lit(label)), label, row_count
            )
        arrivals.compact(date_filter, ARRIVAL_FILES_PER_MONTH)
        target.append(
            find_new_matches(arrivals.read(date_filter), F.col("batch") == label), label
        )

    return StreamJob(
        events.filter(F.col("time").isNotNull()), "append", target, write_batch
    )


def count_kpis(records: DataFrame, path: str) -> StreamJob:
    """Maintain exact distinct counts of customers, orders and reviews as running totals of deduplicated IDs."""
    target = StoredTable(records.sparkSession, path)
    ids = extract_kpi_ids(
        {table: parse_typed_records(records, table) for table in (CUSTOMERS, REVIEWS)}
    )
    sum_exprs = [F.sum(kpi).alias(kpi) for kpi in STREAMED_KPIS]

    def write_batch(new_ids: DataFrame, label: str) -> None:
        _merge_into_totals(
            target,
            count_per_kpi(new_ids, STREAMED_KPIS),
            lambda rows: rows.agg(*sum_exprs),
            label,
        )

    return StreamJob(
        deduplicate_stream(ids), "update", target, write_batch, large_state=True
    )
