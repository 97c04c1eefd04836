"""Daily dashboard refresh job: load one dated batch of CSV files and publish the JSON feed."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from orderloom.plans.incremental import IncrementalZone, incremental_load
from orderloom.reports import feed
from orderloom.reports.ledger import IncrementalReportStore
from orderloom.reports.publishing import (
    REPORTED_TABLES,
    ShopSettings,
    publish_incremental_reports,
)
from orderloom.schema import REVIEWS
from orderloom.session import run_concurrently

DASHBOARD_TABLES = (*REPORTED_TABLES, REVIEWS)


def refresh_dashboard(
    spark: SparkSession,
    load_date: date,
    raw_root: str,
    processed_root: str,
    presentation_root: str,
    feed_root: str,
    settings: ShopSettings = ShopSettings(),
) -> list[str]:
    """Load the files for `load_date`, refresh the CSV snapshots, reports and JSON feed, and return the report names.

    Every step is idempotent, so a failed date can be rerun. The aggregates behind the
    feed are stored in `<processed_root>/_ledger` for the next load date.
    """
    incremental_load(spark, raw_root, processed_root, load_date, DASHBOARD_TABLES)
    store = IncrementalReportStore(spark, f"{processed_root}/_ledger")

    def publish_reports() -> list[str]:
        report_names = publish_incremental_reports(
            spark, processed_root, presentation_root, settings, store
        )
        feed.publish_feed(spark, presentation_root, feed_root, report_names)
        return report_names

    publish_kpis = partial(
        feed.publish_kpis,
        IncrementalZone(spark, processed_root).read_snapshot,
        feed_root,
        store,
    )
    report_names, _ = run_concurrently(
        spark, lambda step: step(), [publish_reports, publish_kpis]
    )
    return [*report_names, feed.KPI_REPORT_NAME]
