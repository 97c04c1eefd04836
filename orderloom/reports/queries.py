"""Report queries over a folder of source tables. Publishing jobs write to the shared workspace."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.frames import empty_frame, union_all
from orderloom.plans.curation import english_catalogue, keep_delivered, with_total_price
from orderloom.plans.mapped_load import mapped_load
from orderloom.plans.queries import (
    build_curated_zone,
    build_incremental_zone,
    init_incremental_zone,
)
from orderloom.reports import categories, feed, kpis, orders, publishing
from orderloom.reports.category_ledger import CategorySalesStore
from orderloom.reports.publishing import (
    DASHBOARD_VARIANT,
    REPORTED_TABLES,
    ShopSettings,
)
from orderloom.reports.refresh import DASHBOARD_TABLES, refresh_dashboard
from orderloom.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    PROCESSED_TABLES,
    PRODUCTS,
    REVIEWS,
    TRANSLATION,
)
from orderloom.session import run_concurrently
from orderloom.sources.csv_files import csv_path, write_single_file
from orderloom.sources.tables import SourceTables
from orderloom.sources.zones import run_sql
from orderloom.workspace import materialize, create_temp_folder

STATE_TOTALS_SQL = """
WITH details AS (
    SELECT order_id, price, NULL AS paid, 0 AS reviews FROM order_items
    UNION ALL SELECT order_id, NULL, payment_value, 0 FROM order_payments
    UNION ALL SELECT order_id, NULL, NULL, 1 FROM order_reviews
), per_order AS (
    SELECT order_id, sum(price) AS item_sales, sum(paid) AS paid, sum(reviews) AS reviews
    FROM details
    GROUP BY order_id
), per_customer AS (
    SELECT customer_id, count(*) AS orders, sum(item_sales) AS item_sales, sum(paid) AS paid, sum(reviews) AS reviews
    FROM shop_orders
    LEFT JOIN per_order USING (order_id)
    GROUP BY customer_id
)
SELECT customer_state,
       sum(orders) AS orders,
       CAST(coalesce(sum(item_sales), 0) AS DECIMAL(38, 2)) AS item_sales,
       CAST(coalesce(sum(paid), 0) AS DECIMAL(38, 2)) AS paid,
       coalesce(sum(reviews), 0) AS reviews
FROM per_customer
JOIN customers USING (customer_id)
GROUP BY customer_state
"""


def build_catalogue(source: SourceTables) -> DataFrame:
    return english_catalogue(source.products, source.translation)


def _category_totals(source: SourceTables) -> DataFrame:
    return categories.category_totals(source.lines, build_catalogue(source))


def get_monthly_top_categories(source: SourceTables) -> DataFrame:
    order_items = with_total_price(source.lines)
    return categories.top_categories_by_month_single_scan(
        source.delivered_orders, order_items, build_catalogue(source)
    )


def _city_totals(
    source: SourceTables, stages: orders.Stages = orders.CARRIER_STAGES
) -> DataFrame:
    return orders.city_totals(keep_delivered(source.orders), source.customers, stages)


def orders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered orders per purchase date."""
    return orders.sorted_daily_counts(SourceTables(spark, data_dir).delivered_orders)


def orders_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cities with the most delivered orders."""
    return orders.top_city_order_counts(
        _city_totals(SourceTables(spark, data_dir), stages={})
    )


def city_delivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean days to carrier handoff, to delivery and ahead of the estimated date for high-volume cities."""
    return orders.stage_days_by_city(_city_totals(SourceTables(spark, data_dir)))


def city_approval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean days to payment approval, to delivery and ahead of the estimated date for high-volume cities."""
    return orders.stage_days_by_city(
        _city_totals(SourceTables(spark, data_dir), orders.APPROVAL_STAGES)
    )


def top_city_delivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery stage durations for the top ten cities by order count, with no minimum order threshold."""
    return orders.get_top_cities(_city_totals(SourceTables(spark, data_dir)))


def category_sales_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all categories with their sales and rank."""
    return categories.rank_by_sales(_category_totals(SourceTables(spark, data_dir)))


def category_sales_with_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales for the top fifteen categories and a combined total for the rest."""
    return categories.top_categories_with_others(
        _category_totals(SourceTables(spark, data_dir))
    )


def category_sales_with_others_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales for the top fifteen categories and a combined total for the rest, with upper-case labels."""
    return categories.top_categories_with_others(
        _category_totals(SourceTables(spark, data_dir)), upper_case=True
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling categories."""
    return categories.get_top_categories(
        _category_totals(SourceTables(spark, data_dir))
    )


def category_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales for the top five categories, pivoted to one column per category pattern."""
    return categories.pivot_by_pattern(
        get_monthly_top_categories(SourceTables(spark, data_dir))
    )


def category_avg_total_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten untranslated categories with the highest mean item price, including freight."""
    source = SourceTables(spark, data_dir)
    return categories.top_categories_by_mean_price(source.lines, source.products)


def category_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten English categories with the most scored reviews."""
    source = SourceTables(spark, data_dir)
    return categories.top_categories_by_review_count(
        source.reviews, source.lines, build_catalogue(source)
    )


def category_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per category after each load date, updated incrementally from stored totals."""
    files, zone = init_incremental_zone(
        SourceTables(spark, data_dir), [ORDER_ITEMS, PRODUCTS]
    )
    sales_store = CategorySalesStore(zone, create_temp_folder(spark, "ledger"))
    for load_date in files.load_dates():
        run_concurrently(
            spark,
            partial(zone.load, files, load_date=load_date),
            [ORDER_ITEMS, PRODUCTS],
        )
        sales_store.refresh(load_date)
    return sales_store.read()


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts for the four KPIs."""
    source = SourceTables(spark, data_dir)
    return kpis.exact_kpis(
        build_catalogue(source), source.customers, source.reviews, keyed=True
    )


def approx_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate counts for the four KPIs in constant memory."""
    source = SourceTables(spark, data_dir)
    return kpis.estimate_kpis(build_catalogue(source), source.customers, source.reviews)


def snapshot_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four KPIs from the incremental zone's CSV snapshots after the latest batch."""
    tables = (PRODUCTS, CUSTOMERS, REVIEWS)
    zone = build_incremental_zone(SourceTables(spark, data_dir), tables, snapshots=True)
    return kpis.exact_kpis(*map(zone.read_snapshot, tables))


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, sales, payments and reviews per state with Spark SQL over the processed tables."""
    return run_sql(
        build_curated_zone(SourceTables(spark, data_dir), PROCESSED_TABLES),
        STATE_TOTALS_SQL,
    )


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's five CSV reports and return the published measures."""
    zone = build_curated_zone(SourceTables(spark, data_dir), PROCESSED_TABLES)
    root = create_temp_folder(spark, "presentation")
    return feed.read_published_measures(
        spark, root, publishing.publish_reports(spark, zone.root, root)
    )


def publish_shop_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five CSV reports with a smaller shop's settings and return their unpivoted values."""
    zone = build_curated_zone(SourceTables(spark, data_dir), PROCESSED_TABLES)
    root = create_temp_folder(spark, "presentation")
    settings = ShopSettings(min_city_orders=100, first_month="2016-10", by_leader=True)
    return feed.unpivot_reports(
        spark, root, publishing.publish_reports(spark, zone.root, root, settings)
    )


def publish_incremental_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's five CSV reports after the latest batch and return the published measures."""
    zone = build_incremental_zone(SourceTables(spark, data_dir), REPORTED_TABLES)
    root = create_temp_folder(spark, "presentation-incremental")
    return feed.read_published_measures(
        spark, root, publishing.publish_incremental_reports(spark, zone.root, root)
    )


def dashboard_json_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard reports, convert them to JSON documents, and return the records."""
    zone = build_curated_zone(SourceTables(spark, data_dir), REPORTED_TABLES)
    root = create_temp_folder(spark, "presentation")
    return feed.publish_feed(
        spark, root, f"{root}/feed", publishing.publish(zone, root)
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard for each load date in order and return the JSON feed records after each refresh."""
    files, zone = init_incremental_zone(SourceTables(spark, data_dir), DASHBOARD_TABLES)
    reports_root = create_temp_folder(spark, "presentation-incremental")
    feed_root = create_temp_folder(spark, "feed")
    feed_snapshots = [
        empty_frame(
            spark, "load_date date, document string, position int, record string"
        )
    ]
    for load_date in files.load_dates():
        report_names = refresh_dashboard(
            spark, load_date, files.root, zone.root, reports_root, feed_root
        )
        records = feed.read_published_records(spark, feed_root, report_names)
        feed_snapshots.append(
            materialize(records.withColumn("load_date", F.lit(load_date)), "documents")
        )
    return union_all(feed_snapshots)


def chart_category_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the category report and return it sorted for the dashboard chart."""
    root = create_temp_folder(spark, "presentation")
    write_single_file(
        category_sales_with_others(spark, data_dir),
        csv_path(root, DASHBOARD_VARIANT.category_sales),
    )
    return feed.reorder_for_chart(
        feed.read_report(spark, root, DASHBOARD_VARIANT.category_sales)
    )
