"""Change data capture loads for updates that the insert-only load would ignore or append alongside the old row."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.frames import union_all
from orderloom.schema import CUSTOMERS, ORDERS, PRODUCTS
from orderloom.sources.batches import (
    get_latest_records_per_file,
    filter_records_by_table,
)
from orderloom.sources.stored_table import Commit, KeyedTable

ADDRESS_COLUMNS = ("customer_zip_code_prefix", "customer_city", "customer_state")


def seed_current_orders(target: KeyedTable, orders: DataFrame) -> Commit:
    """Initialize the current-state table from the source orders, with a null `load_date`."""
    if target.exists():
        raise ValueError(f"{target.path} has been loaded already")
    return target.replace(
        orders.withColumn("load_date", F.lit(None).cast("date")), date.min
    )


def upsert_orders(target: KeyedTable, records: DataFrame, load_date: date) -> Commit:
    """Upsert the order records for `load_date` into a table with one row per order.

    The latest record for an order replaces its existing row, unless that row has a later load date.
    Loads are therefore idempotent and can be applied in any order.
    """
    changes = get_latest_records_per_file(
        records.filter(F.col("load_date") == load_date), ORDERS
    )
    if any(commit.label > str(load_date) for commit in target.history()):
        newer_rows = target.read().filter(F.col("load_date") > load_date)
        changes = changes.join(newer_rows, "order_id", "left_anti")
    return target.upsert(changes, load_date)


def address_history(customers: DataFrame, records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer addresses, with `version`, `valid_from` and an exclusive `valid_to`.

    An address from `customers` has a null `valid_from`, and the current address has a null `valid_to`. Records are
    first deduplicated by customer and load date, so each window partition is bounded by the number of load dates.
    """
    snapshots = union_all(
        [
            customers.dropna(subset="customer_id"),
            get_latest_records_per_file(records, CUSTOMERS),
        ]
    )
    window = Window.partitionBy("customer_id").orderBy(
        F.col("load_date").asc_nulls_first()
    )
    address = F.struct(*ADDRESS_COLUMNS)
    changes = snapshots.withColumn(
        "moved", ~address.eqNullSafe(F.lag(address).over(window))
    ).filter("moved")
    return changes.select(
        "customer_id",
        F.row_number().over(window).alias("version"),
        *ADDRESS_COLUMNS,
        F.col("load_date").alias("valid_from"),
        F.lead("load_date").over(window).alias("valid_to"),
    )


def detect_catalogue_changes(products: DataFrame, records: DataFrame) -> DataFrame:
    """Return the products added, removed or changed between consecutive catalogue snapshots.

    `products` is version 0, followed by the dated files. One window over each product's versions replaces a full outer
    join per pair of snapshots: a version gap before a row marks an addition, and a gap after it marks a removal.
    """
    load_dates = (
        filter_records_by_table(records, PRODUCTS)
        .agg(F.sort_array(F.collect_set("load_date")))
        .scalar()
    )
    snapshots = union_all(
        [
            products.dropna(subset="product_id"),
            get_latest_records_per_file(records, PRODUCTS),
        ]
    ).withColumn(
        "edition",
        F.coalesce(F.array_position(load_dates, F.col("load_date")), F.lit(0)).cast(
            "int"
        ),
    )

    version = F.col("edition")
    window = Window.partitionBy("product_id").orderBy("edition")
    changed_cols = [
        F.when(~F.col(name).eqNullSafe(F.lag(name).over(window)), name)
        for name in PRODUCTS.columns[1:]
    ]
    diffs = snapshots.withColumns(
        {
            "listed_before": F.lag(version).over(window).eqNullSafe(version - 1),
            "listed_after": F.lead(version).over(window).eqNullSafe(version + 1),
            "differing": F.concat_ws(",", *changed_cols),
            "next_date": F.get(load_dates, version),
        }
    )

    null_string = F.lit(None).cast("string")
    change_rules = [
        ("added", ~F.col("listed_before"), "load_date", null_string),
        (
            "changed",
            F.col("listed_before") & (F.col("differing") != ""),
            "load_date",
            F.col("differing"),
        ),
        ("removed", ~F.col("listed_after"), "next_date", null_string),
    ]
    events = [
        F.struct(
            F.when(condition, F.col(date_col)).alias("load_date"),
            F.lit(change_type).alias("change_type"),
            columns.alias("changed_columns"),
        )
        for change_type, condition, date_col, columns in change_rules
    ]
    return (
        diffs.select("product_id", F.inline(F.array(*events)))
        .filter(F.col("load_date").isNotNull())
        .select("load_date", "product_id", "change_type", "changed_columns")
    )
