"""Run each load job end to end on a directory of source tables, writing its zones to the shared workspace."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.frames import (
    compute_content_stats,
    null_profile,
    outcomes_to_frame,
    union_all,
)
from orderloom.plans import changes, compaction, incremental, warehouse
from orderloom.plans.full_load import curate
from orderloom.plans.full_load import full_load as run_full_load
from orderloom.plans.incremental import LOAD_RULES, IncrementalZone
from orderloom.plans.mapped_load import mapped_load, read_mapped_order_files
from orderloom.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PROCESSED_TABLES,
    PRODUCTS,
    RAW_TABLES,
    REVIEWS,
    SELLERS,
    TRANSLATION,
    Table,
)
from orderloom.session import run_concurrently
from orderloom.sources.batches import DatedFiles, land_records, filter_records_by_table
from orderloom.sources.stored_table import KeyedTable, StoredTable
from orderloom.sources.tables import SourceTables, empty_text_as_null, empty_table_frame
from orderloom.sources.zones import ParquetZone
from orderloom.workspace import create_temp_folder, scratch_folder, write_and_count


def build_curated_zone(source: SourceTables, tables: Sequence[Table]) -> ParquetZone:
    """Build the same processed tables as a full load, skipping the CSV round trip."""
    zone = ParquetZone(source.spark, create_temp_folder(source.spark, "processed"))
    translation = source.read_as_loaded(TRANSLATION)

    def write_table(table: Table) -> None:
        zone.overwrite(table, curate(table, source.read_as_loaded(table), translation))

    run_concurrently(source.spark, write_table, tables)
    return zone


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from the review batch files using the fixed schema."""
    records = SourceTables(spark, data_dir).batch_records
    return land_records(records, create_temp_folder(spark, "raw"), [REVIEWS]).read_all(
        REVIEWS
    )


def mapped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders from the batch files whose headers contain all mapped columns."""
    records = SourceTables(spark, data_dir).batch_records
    return read_mapped_order_files(
        land_records(records, create_temp_folder(spark, "raw"), [ORDERS])
    ).rows


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batch files into an empty zone and return the outcome for each load date and table."""
    with scratch_folder(spark, "raw") as raw_root:
        files = land_records(SourceTables(spark, data_dir).batch_records, raw_root)
        outcomes = incremental.incremental_load(
            spark, raw_root, create_temp_folder(spark, "processed"), files.load_dates()
        )
    return outcomes_to_frame(spark, outcomes, incremental.LoadOutcome.SCHEMA)


def init_incremental_zone(
    source: SourceTables, tables: Sequence[Table]
) -> tuple[DatedFiles, IncrementalZone]:
    """Land the batch files for `tables` and create a zone with the insert-only targets seeded from `source`."""
    root = create_temp_folder(source.spark, "incremental")
    zone = IncrementalZone(source.spark, f"{root}/processed")
    input_tables = [
        input_table
        for table in tables
        for input_table in (table, *LOAD_RULES[table].companions)
    ]
    landing_task = partial(
        land_records, source.batch_records, f"{root}/raw", input_tables
    )
    seed_tasks = [
        partial(zone.seed, table, source.read_as_loaded(table))
        for table in tables
        if LOAD_RULES[table].match_on
    ]
    files, *_ = run_concurrently(
        source.spark, lambda task: task(), [landing_task, *seed_tasks]
    )
    return files, zone


def build_incremental_zone(
    source: SourceTables,
    tables: Sequence[Table],
    null_safe: bool = True,
    snapshots: bool = False,
) -> IncrementalZone:
    """Seed a zone from the source tables and load all batch files for `tables` into it."""
    files, zone = init_incremental_zone(source, tables)
    incremental.incremental_load(
        source.spark,
        files.root,
        zone.root,
        files.load_dates(),
        tables,
        null_safe,
        snapshots,
    )
    return zone


def _load_table_incrementally(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    return build_incremental_zone(
        SourceTables(spark, data_dir), [table], snapshots=True
    ).read(table)


def incremental_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers after appending those with new IDs from each batch."""
    return _load_table_incrementally(spark, data_dir, CUSTOMERS)


def incremental_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered orders after appending the new rows from each batch."""
    return _load_table_incrementally(spark, data_dir, ORDERS)


def incremental_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines after appending the new rows from each batch."""
    return _load_table_incrementally(spark, data_dir, ORDER_ITEMS)


def incremental_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments after appending the new rows from each batch."""
    return _load_table_incrementally(spark, data_dir, PAYMENTS)


def incremental_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews after appending the new rows from each batch. Message-only edits are ignored."""
    return _load_table_incrementally(spark, data_dir, REVIEWS)


def refresh_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products from the latest load date that has both a catalogue and a translation file."""
    return _load_table_incrementally(spark, data_dir, PRODUCTS)


def refresh_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sellers from the latest seller file."""
    return _load_table_incrementally(spark, data_dir, SELLERS)


def incremental_reviews_plain_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews each batch appends without null-safe matching, which reinserts rows with null match keys."""
    target = build_incremental_zone(
        SourceTables(spark, data_dir), [REVIEWS], null_safe=False
    ).target(REVIEWS)
    _, *appends = target.history()
    batches = [(write.label, target.read_appended([write])) for write in appends] or [
        (None, empty_table_frame(spark, REVIEWS))
    ]
    return union_all(
        df.select(F.lit(load_date).cast("date").alias("load_date"), "*")
        for load_date, df in batches
    )


def continue_existing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches into existing Parquet directories with no write log, and return stats from a direct read."""
    source = SourceTables(spark, data_dir)
    root = create_temp_folder(spark, "inherited")
    table_dirs = {table: table.alias or table.name for table in PROCESSED_TABLES}

    def write_baseline(table: Table) -> tuple[list[str], int]:
        df = LOAD_RULES[table].prepare(
            *map(source.read_as_loaded, (table, *LOAD_RULES[table].companions))
        )
        return df.columns, write_and_count(df, f"{root}/{table_dirs[table]}")

    baselines = dict(
        zip(table_dirs.values(), run_concurrently(spark, write_baseline, table_dirs))
    )
    with scratch_folder(spark, "raw") as raw_root:
        incremental.incremental_load(
            spark,
            raw_root,
            root,
            land_records(source.batch_records, raw_root).load_dates(),
        )

    def compute_table_stats(table_dir: str) -> DataFrame:
        columns, rows_before = baselines[table_dir]
        stats_df = compute_content_stats(
            spark.read.parquet(f"{root}/{table_dir}").select(*columns)
        )
        metadata_cols = [
            F.lit(table_dir).alias("table_name"),
            F.lit(rows_before).cast("bigint").alias("rows_before"),
        ]
        return stats_df.select(*metadata_cols, "*").withColumnRenamed(
            "row_count", "rows_after"
        )

    return union_all(run_concurrently(spark, compute_table_stats, baselines))


def compact_orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the incrementally loaded orders into monthly partitions and summarize each partition."""
    zone = build_incremental_zone(SourceTables(spark, data_dir), [ORDERS])
    zone.target(ORDERS).compact()
    return compaction.summarize_monthly_partitions(zone.read(ORDERS))


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batches in load date order and return the current state of every order."""
    source = SourceTables(spark, data_dir)
    target = KeyedTable(spark, create_temp_folder(spark, "current-orders"), "order_id")
    changes.seed_current_orders(target, source.orders)
    records = filter_records_by_table(source.batch_records, ORDERS)
    for load_date in sorted(records.agg(F.collect_set("load_date")).first()[0]):
        changes.upsert_orders(target, records, load_date)
    return target.read()


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each customer's address history with validity date ranges (SCD Type 2)."""
    source = SourceTables(spark, data_dir)
    history = StoredTable(spark, create_temp_folder(spark, "address-history"))
    history.replace(
        changes.address_history(source.read_as_loaded(CUSTOMERS), source.batch_records),
        "rebuild",
    )
    return history.read()


def product_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products added, removed or changed by each catalogue batch."""
    source = SourceTables(spark, data_dir)
    return changes.detect_catalogue_changes(
        empty_text_as_null(source.products), source.batch_records
    )


def order_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the SQL table `order_facts`, with one denormalized row per order."""
    path = f"{create_temp_folder(spark, 'warehouse')}/order_facts"
    return warehouse.build_order_fact_table(SourceTables(spark, data_dir), path=path)


def order_sample_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a deterministic 10% sample of orders with their related rows, and count those rows per order."""
    extract = warehouse.extract_sample(
        SourceTables(spark, data_dir), create_temp_folder(spark, "extract")
    )
    return warehouse.summarize_extract(extract)
