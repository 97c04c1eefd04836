"""Rebuild the processed zone from raw CSV files, mapping columns by position."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.lifecycle import APPROVED_AT
from orderloom.plans import curation
from orderloom.schema import (
    ORDER_ITEMS,
    ORDERS,
    PROCESSED_TABLES,
    PRODUCTS,
    REVIEWS,
    TRANSLATION,
    Table,
)
from orderloom.session import run_concurrently
from orderloom.sources.csv_files import resolve_input_path, read_inferred, read_typed
from orderloom.sources.zones import ParquetZone


def curate(
    table: Table, raw_df: DataFrame, translation: DataFrame | None = None
) -> DataFrame:
    """Apply the full-load transformations for one table. `translation` is required only for products."""
    transforms = {
        ORDERS: lambda orders: curation.keep_delivered(orders).drop(APPROVED_AT),
        ORDER_ITEMS: curation.with_total_price,
        REVIEWS: curation.without_message,
        PRODUCTS: lambda products: curation.english_catalogue(products, translation),
    }
    return curation.cast_timestamps_to_dates(
        transforms.get(table, curation.unchanged)(raw_df)
    )


def full_load(
    spark: SparkSession,
    raw_root: str,
    processed_root: str,
    tables: Sequence[Table] = PROCESSED_TABLES,
    single_line: Collection[Table] = (),
) -> dict[str, DataFrame]:
    """Overwrite `<processed_root>/<table>` from `<raw_root>/<table>.csv`, and return the stored tables by name.

    Tables load concurrently, each in a single pass without a shuffle. `single_line` lists the tables whose files
    have no multiline records, which lets Spark split each file across tasks.
    """
    zone = ParquetZone(spark, processed_root)

    def load_table(table: Table) -> tuple[str, DataFrame]:
        raw_df = read_typed(
            spark,
            resolve_input_path(spark, raw_root, table),
            table,
            table in single_line,
        )
        translation = None
        if table == PRODUCTS:
            translation = read_inferred(
                spark,
                resolve_input_path(spark, raw_root, TRANSLATION),
                TRANSLATION.columns,
            )
        return table.name, zone.overwrite(table, curate(table, raw_df, translation))

    return dict(run_concurrently(spark, load_table, tables))
