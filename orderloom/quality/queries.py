"""Entry points that run each data quality check and audit on a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.queries import build_curated_zone, build_incremental_zone
from orderloom.quality import audits, batch_checks, profiling
from orderloom.schema import PROCESSED_TABLES
from orderloom.sources.tables import SourceTables
from orderloom.workspace import create_temp_folder


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names and inferred types of every batch file to expose schema drift."""
    return batch_checks.infer_column_types(SourceTables(spark, data_dir).batch_records)


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the source database's key, not-null and length constraints in every batch file."""
    return batch_checks.file_violations(SourceTables(spark, data_dir).batch_records)


def batch_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split batch records into accepted and quarantined rows, and return the reason for each quarantined row."""
    quarantined_df = batch_checks.quarantine(
        SourceTables(spark, data_dir).batch_records,
        create_temp_folder(spark, "screened"),
    )
    return quarantined_df.drop("header_line", "record_text")


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows with orphaned foreign keys, which inner joins would silently drop."""
    return audits.audit_orphan_keys(SourceTables(spark, data_dir))


def stored_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report facts that insert-only loads stored more than once, causing reports to double-count them."""
    return audits.audit_stored_versions(
        build_incremental_zone(SourceTables(spark, data_dir), list(audits.NATURAL_KEYS))
    )


def translation_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the products and sales that the category translation drops or duplicates."""
    source = SourceTables(spark, data_dir)
    return audits.audit_translation_loss(
        source.lines, source.products, source.translation
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders whose payment total does not match their order line total."""
    source = SourceTables(spark, data_dir)
    return audits.reconcile_payments(source.lines, source.payments)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving data: the purchase months in each batch and how many of its orders are new."""
    source = SourceTables(spark, data_dir)
    return audits.profile_late_arrivals(source.orders, source.batch_records)


def order_lifecycle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report misspelled statuses and missing or out-of-order timestamps, which distort the delivery reports."""
    return audits.audit_order_lifecycle(SourceTables(spark, data_dir).orders)


def city_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city names that the city reports split by spelling or merge across states."""
    source = SourceTables(spark, data_dir)
    return audits.audit_city_spellings(source.delivered_orders, source.customers)


def processed_zone_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the SQL table `processed_catalog`, which profiles every column of the processed zone."""
    zone = build_curated_zone(SourceTables(spark, data_dir), PROCESSED_TABLES)
    return profiling.catalog_zone(
        spark,
        zone.root,
        path=f"{create_temp_folder(spark, 'warehouse')}/processed_catalog",
    )
