"""Update category sales incrementally after each load, without rescanning historical order lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.plans.incremental import IncrementalZone
from orderloom.reports.categories import (
    merge_totals,
    category_totals,
    product_totals,
    aggregate_by_category,
)
from orderloom.schema import ORDER_ITEMS, PRODUCTS
from orderloom.sources.stored_table import APPEND, StoredTable


class CategorySalesStore:
    """Stores sales totals per product and a derived snapshot of category sales for each load date.

    Totals are stored per product because a new catalogue can recategorize or drop a product's entire history.
    Their commit label is a high-water mark: the number of the last order line commit they include.
    """

    def __init__(self, zone: IncrementalZone, root: str):
        self._zone = zone
        self._per_product = StoredTable(zone.spark, f"{root}/product_totals")
        self._per_category = StoredTable(zone.spark, f"{root}/category_totals")

    def refresh(self, load_date: date) -> None:
        """Snapshot the zone's category sales after the load for `load_date`. Rerunning a date is a no-op."""
        if self._per_category.has_label(load_date):
            return
        totals = aggregate_by_category(
            self._current_product_totals(),
            self._zone.read(PRODUCTS),
            repeated_keys=True,
        )
        self._per_category.append(
            totals.select(F.lit(load_date).alias("load_date"), "*"), load_date
        )

    def _current_product_totals(self) -> DataFrame:
        lines_table = self._zone.target(ORDER_ITEMS)
        if not lines_table.history():
            return product_totals(self._zone.read(ORDER_ITEMS))
        high_water_mark = max(
            (int(commit.label) for commit in self._per_product.current()), default=0
        )
        new_commits = lines_table.history()[high_water_mark:]
        if not high_water_mark or any(commit.kind != APPEND for commit in new_commits):
            self._per_product.replace(
                product_totals(lines_table.read()), str(new_commits[-1].number)
            )
        elif new_commits:
            combined_df = self._per_product.read().unionByName(
                product_totals(lines_table.read_appended(new_commits))
            )
            self._per_product.replace(
                merge_totals(combined_df, "product_id"), str(new_commits[-1].number)
            )
        return self._per_product.read()

    def read(self) -> DataFrame:
        """Return `line_count` and `total_sales` per refreshed `load_date` and `category`."""
        if self._per_category.exists():
            return self._per_category.read()
        template_df = category_totals(
            self._zone.read(ORDER_ITEMS), self._zone.read(PRODUCTS)
        )
        return template_df.select(
            F.lit(None).cast("date").alias("load_date"), "*"
        ).filter(F.lit(False))
