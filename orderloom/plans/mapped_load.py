"""Rebuild the processed zone from raw CSV files, mapping columns by header name.

Unlike the positional load, this load keeps full timestamps, the approval timestamp and more product columns.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.lifecycle import APPROVED_AT
from orderloom.plans import curation
from orderloom.schema import (
    ORDER_ITEMS,
    ORDERS,
    PROCESSED_TABLES,
    PRODUCTS,
    RAW_TABLES,
    REVIEWS,
    TEXT,
    TRANSLATION,
    Table,
)
from orderloom.session import run_concurrently
from orderloom.sources.batches import DatedFiles, extract_load_date
from orderloom.sources.csv_files import resolve_input_path
from orderloom.sources.mapped_files import ColumnMapping, MappedFiles, read_mapped
from orderloom.sources.zones import ParquetZone

log = logging.getLogger(__name__)

# Source-to-target column renames. Downstream consumers rely on the spelling "lenght".
_COLUMN_RENAMES = {
    "order_approved_at": APPROVED_AT,
    "product_name_length": "product_name_lenght",
    "product_description_length": "product_description_lenght",
}
_UNUSED_PRODUCT_COLUMNS = (
    "product_photos_qty",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

# Every column uses its source type, except zip code prefixes, which remain strings.
MAPPINGS = {
    table: [
        ColumnMapping(
            field.name,
            _COLUMN_RENAMES.get(field.name, field.name),
            TEXT if field.lake_type == TEXT else field.type,
        )
        for field in table.fields
    ]
    for table in RAW_TABLES
}


def mapped_load(
    spark: SparkSession,
    raw: str | Mapping[str, Sequence[str]],
    processed_root: str,
    tables: Sequence[Table] = PROCESSED_TABLES,
    single_line: Collection[Table] = (),
) -> dict[str, DataFrame]:
    """Overwrite the processed tables and return them by name.

    `raw` is the raw zone root, or a mapping from table name to input paths. All headers are validated first: if
    a mapped column is missing, `MissingColumns` is raised before any table is written.
    See `full_load` for `single_line`.
    """

    def read_table(table: Table) -> DataFrame:
        paths = (
            [resolve_input_path(spark, raw, table)]
            if isinstance(raw, str)
            else raw[table.name]
        )
        return read_mapped(
            spark, paths, MAPPINGS[table], table in single_line
        ).all_rows()

    required_tables = [*tables, TRANSLATION] if PRODUCTS in tables else tables
    mapped_dfs = dict(
        zip(required_tables, run_concurrently(spark, read_table, required_tables))
    )
    transforms = {
        ORDERS: curation.keep_delivered,
        ORDER_ITEMS: curation.with_total_price,
        REVIEWS: curation.without_message,
        PRODUCTS: lambda df: curation.with_translation(
            df.drop(*_UNUSED_PRODUCT_COLUMNS), mapped_dfs[TRANSLATION]
        ),
    }
    zone = ParquetZone(spark, processed_root)

    def write_table(table: Table) -> tuple[str, DataFrame]:
        return table.name, zone.overwrite(
            table, transforms.get(table, curation.unchanged)(mapped_dfs[table])
        )

    return dict(run_concurrently(spark, write_table, tables))


def read_mapped_order_files(files: DatedFiles) -> MappedFiles:
    """Read delivered orders from all batch files, with their `load_date`. Rejected files are logged and returned."""
    mapped_files = read_mapped(files.spark, files.paths(ORDERS), MAPPINGS[ORDERS])
    for path, missing_columns in mapped_files.refused.items():
        log.warning("refused %s: its header lacks %s", path, ", ".join(missing_columns))
    orders = mapped_files.rows.select(
        extract_load_date(F.col("file_path")).alias("load_date"), "*"
    ).drop("file_path")
    return MappedFiles(curation.keep_delivered(orders), mapped_files.refused)
