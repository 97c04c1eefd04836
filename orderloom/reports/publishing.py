"""Compute the five reports from a processed zone and publish each as a single CSV file with a header."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from orderloom.plans.incremental import IncrementalZone
from orderloom.reports import categories, orders
from orderloom.reports.ledger import IncrementalReportStore
from orderloom.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PROCESSED_TABLES,
    PRODUCTS,
    Table,
)
from orderloom.session import run_concurrently
from orderloom.sources.csv_files import csv_path, write_single_file
from orderloom.sources.zones import ParquetZone, Zone, register_views
from orderloom.storage import Location

REPORTED_TABLES = (CUSTOMERS, ORDERS, ORDER_ITEMS, PRODUCTS)


@dataclass(frozen=True)
class ShopSettings:
    """Per-shop report settings.

    A city needs `min_city_orders` to appear in the delivery report. The monthly report starts at `first_month`, given
    as yyyy-MM. With `by_leader` it is pivoted on the top categories instead of five fixed patterns.
    """

    min_city_orders: int = orders.MIN_CITY_ORDERS
    first_month: str = categories.REPORT_START_DATE.removesuffix("-01")
    by_leader: bool = False

    @property
    def first_day(self) -> date:
        return date.fromisoformat(f"{self.first_month}-01")


@dataclass(frozen=True)
class ReportVariant:
    """File names and options for one variant of the five reports."""

    daily: str = "orders_per_day"
    cities: str = "order_per_city"
    category_sales: str = "categorywise_total_sales"
    monthly: str = "product_category_sales_by_month"
    delivery: str = "city_by_delivery_time_stats"
    upper_case: bool = False
    from_approval: bool = False

    @property
    def names(self) -> list[str]:
        return [
            self.daily,
            self.cities,
            self.category_sales,
            self.monthly,
            self.delivery,
        ]


DASHBOARD_VARIANT = ReportVariant()
ANALYSIS_VARIANT = ReportVariant(
    cities="orders_per_city",
    category_sales="category_wise_sales",
    upper_case=True,
    from_approval=True,
)


def publish(
    zone: Zone,
    presentation_root: str,
    variant: ReportVariant = DASHBOARD_VARIANT,
    settings: ShopSettings = ShopSettings(),
    view_tables: Sequence[Table] = REPORTED_TABLES,
    ledger: IncrementalReportStore | None = None,
) -> list[str]:
    """Overwrite `<presentation_root>/<report>.csv` for the five reports and return their names.

    The two city reports share one aggregation, as do the two category reports. `view_tables` remain registered
    as SQL views in the session. Pass a `ledger` to reuse aggregates stored by earlier calls.
    """
    tables = register_views(zone, view_tables)
    start_date = settings.first_day
    delivered_orders = tables[ORDERS]
    order_items = tables[ORDER_ITEMS]
    # Only the incremental zone has duplicate keys and monthly partitions to prune.
    is_incremental = isinstance(zone, IncrementalZone)
    recent_orders = (
        zone.read(ORDERS, start_date) if is_incremental else delivered_orders
    )
    catalogue = tables[PRODUCTS].withColumnRenamed(
        "product_category_name_english", "category"
    )
    stages = orders.APPROVAL_STAGES if variant.from_approval else orders.CARRIER_STAGES

    if ledger:
        city_totals = ledger.city_totals(delivered_orders, tables[CUSTOMERS], stages)
        category_totals = ledger.category_totals(order_items, catalogue)
        get_monthly_sales = ledger.leaders_by_month
    else:
        city_totals = orders.city_totals(
            delivered_orders, tables[CUSTOMERS], stages, is_incremental
        )
        category_totals = categories.category_totals(
            order_items, catalogue, is_incremental
        )
        get_monthly_sales = partial(
            categories.leaders_by_month, repeated_keys=is_incremental
        )
    city_totals.persist()
    category_totals.persist()
    try:
        monthly_sales = get_monthly_sales(
            recent_orders,
            order_items,
            catalogue,
            category_totals,
            since=str(start_date),
        )
        if settings.by_leader:
            monthly_sales = categories.pivot_by_top_category(
                monthly_sales, category_totals
            )
        else:
            monthly_sales = categories.pivot_by_pattern(monthly_sales)
        reports = {
            variant.daily: orders.sorted_daily_counts(delivered_orders),
            variant.cities: orders.top_city_order_counts(city_totals),
            variant.category_sales: categories.top_categories_with_others(
                category_totals, upper_case=variant.upper_case
            ),
            variant.monthly: monthly_sales,
            variant.delivery: orders.stage_days_by_city(
                city_totals, settings.min_city_orders
            ),
        }
        run_concurrently(
            zone.spark,
            lambda name: write_single_file(
                reports[name], csv_path(presentation_root, name)
            ),
            reports,
        )
    finally:
        city_totals.unpersist()
        category_totals.unpersist()
    return variant.names


def publish_reports(
    spark: SparkSession,
    processed_root: str,
    presentation_root: str,
    settings: ShopSettings = ShopSettings(),
) -> list[str]:
    """Publish the dashboard reports from a full-load zone and register its seven tables as views."""
    return publish(
        ParquetZone(spark, processed_root),
        presentation_root,
        DASHBOARD_VARIANT,
        settings,
        PROCESSED_TABLES,
    )


def publish_incremental_reports(
    spark: SparkSession,
    processed_root: str,
    presentation_root: str,
    settings: ShopSettings = ShopSettings(),
    ledger: IncrementalReportStore | None = None,
) -> list[str]:
    """Publish the dashboard reports from the incremental zone, counting every stored version of a row.

    The file names match those of `publish_reports`, so use a separate presentation folder.
    """
    if not Location(spark, processed_root).exists():
        raise FileNotFoundError(f"there is no incremental zone at {processed_root}")
    return publish(
        IncrementalZone(spark, processed_root),
        presentation_root,
        DASHBOARD_VARIANT,
        settings,
        ledger=ledger,
    )


def publish_analysis_reports(
    spark: SparkSession,
    processed_root: str,
    presentation_root: str,
    settings: ShopSettings = ShopSettings(),
) -> list[str]:
    """Publish the analysis reports from a mapped-load zone, which includes the approval timestamps."""
    return publish(
        ParquetZone(spark, processed_root),
        presentation_root,
        ANALYSIS_VARIANT,
        settings,
    )
