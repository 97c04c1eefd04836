"""Dashboard aggregates, maintained incrementally across refreshes so that historical data is shuffled only once.

Each aggregate is stored with the list of files it has processed. Files are immutable, so as long as all of them still
exist, a refresh only processes rows from new files and the existing rows they join to. Otherwise, such as after a
compaction, the aggregate is fully recomputed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.frames import union_all
from orderloom.operators.unseen import prefilter_by_keys, find_new_rows
from orderloom.reports import categories, kpis
from orderloom.reports.orders import Stages, compute_city_means, aggregate_city_sums
from orderloom.schema import CUSTOMERS, PRODUCTS, REVIEWS, Table
from orderloom.session import run_concurrently
from orderloom.sources.stored_table import StoredTable
from orderloom.workspace import materialize, materialize_and_count

_COVERED_FILE_COLUMN = "covered_file"


@dataclass(frozen=True)
class _TableIncrement:
    """A full table (`whole`), its already aggregated rows (`earlier`) and its new rows, if any (`added`)."""

    whole: DataFrame
    earlier: DataFrame
    added: DataFrame | None = None


def _get_file_names(paths: Iterable[str]) -> set[str]:
    return {path.rpartition("/")[2] for path in paths}


def _split_by_new_files(df: DataFrame, new_files: set[str]) -> _TableIncrement:
    if not new_files:
        return _TableIncrement(df, df)
    is_new = df.metadataColumn("_metadata")["file_name"].isin(
        _get_file_names(new_files)
    )
    return _TableIncrement(df, df.filter(~is_new), df.filter(is_new))


def _incremental_join_inputs(
    left: _TableIncrement, right: _TableIncrement, join_key: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield (left, right) input pairs whose joins produce each new row of the join result exactly once."""
    if left.added is not None:
        yield left.added, prefilter_by_keys(right.whole, left.added.select(join_key))
    if right.added is not None:
        yield prefilter_by_keys(left.earlier, right.added.select(join_key)), right.added


def _merge_partial_sums(partial_dfs: Iterable[DataFrame], *keys: str) -> DataFrame:
    combined_df = union_all(partial_dfs)
    return combined_df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in combined_df.columns if name not in keys]
    )


class IncrementalReportStore:
    """Incremental equivalents of the report functions with the same names, with state persisted under `root`.

    Pass the append-only tables as read from their files, and read them the same way on every call.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _current(
        self,
        name: str,
        tables: Sequence[DataFrame],
        recompute: Callable[[], DataFrame],
        apply_increment: Callable[..., DataFrame],
    ) -> DataFrame:
        """Store and return `apply_increment(stored_df, *increments)`, falling back to a full `recompute()`."""
        store = StoredTable(self.spark, f"{self.root}/{name}")
        files_per_table = [set(df.inputFiles()) for df in tables]
        current_files = set().union(*files_per_table)

        def read_aggregate() -> DataFrame:
            return (
                store.read()
                .filter(F.isnull(_COVERED_FILE_COLUMN))
                .drop(_COVERED_FILE_COLUMN)
            )

        processed_files = (
            {
                path
                for (path,) in store.read()
                .select(_COVERED_FILE_COLUMN)
                .dropna()
                .collect()
            }
            if store.exists()
            else set()
        )
        if (
            processed_files
            and processed_files <= current_files
            and _get_file_names(processed_files).isdisjoint(
                _get_file_names(current_files - processed_files)
            )
        ):
            aggregate_df = apply_increment(
                read_aggregate(),
                *[
                    _split_by_new_files(df, table_files - processed_files)
                    for df, table_files in zip(tables, files_per_table)
                ],
            )
        else:
            aggregate_df = recompute()
        if not current_files:
            return aggregate_df
        manifest_df = self.spark.createDataFrame(
            pa.table({_COVERED_FILE_COLUMN: sorted(current_files)})
        ).coalesce(1)
        store.replace(union_all([aggregate_df, manifest_df]), "refresh")
        return read_aggregate()

    def city_totals(
        self, orders: DataFrame, customers: DataFrame, stages: Stages
    ) -> DataFrame:
        def compute_sums(*tables: DataFrame) -> DataFrame:
            return aggregate_city_sums(*tables, stages, repeated_keys=True)

        def apply_increment(
            stored_df: DataFrame, *increments: _TableIncrement
        ) -> DataFrame:
            delta_dfs = [
                compute_sums(*inputs)
                for inputs in _incremental_join_inputs(*increments, "customer_id")
            ]
            return _merge_partial_sums([stored_df, *delta_dfs], "customer_city")

        name = "-".join(["cities", *stages])
        return compute_city_means(
            self._current(
                name,
                [orders, customers],
                lambda: compute_sums(orders, customers),
                apply_increment,
            ),
            stages,
        )

    def category_totals(self, lines: DataFrame, catalogue: DataFrame) -> DataFrame:
        def apply_increment(
            stored_df: DataFrame, increment: _TableIncrement
        ) -> DataFrame:
            delta_dfs = (
                []
                if increment.added is None
                else [categories.product_totals(increment.added)]
            )
            return _merge_partial_sums([stored_df, *delta_dfs], "product_id")

        product_totals_df = self._current(
            "products",
            [lines],
            lambda: categories.product_totals(lines),
            apply_increment,
        )
        return categories.aggregate_by_category(
            product_totals_df, catalogue, repeated_keys=True
        )

    def leaders_by_month(
        self,
        orders: DataFrame,
        lines: DataFrame,
        catalogue: DataFrame,
        totals: DataFrame,
        since: str,
    ) -> DataFrame:
        """Incrementally compute monthly sales for the top categories.

        Their product listings are stored too, so that a product's historical sales can be added or retracted
        when it enters or leaves a top category.
        """
        top_listings_df = materialize(
            categories.get_top_category_listings(catalogue, totals, repeated_keys=True),
            "leading-products",
        )

        def compute_sums(
            orders: DataFrame,
            lines: DataFrame,
            listings_df: DataFrame = top_listings_df,
        ) -> DataFrame:
            return categories.aggregate_monthly_sales(
                orders, lines, listings_df, since, repeated_keys=True
            )

        def recompute() -> DataFrame:
            return union_all(
                [
                    compute_sums(
                        orders,
                        prefilter_by_keys(lines, top_listings_df.select("product_id")),
                    ),
                    top_listings_df,
                ]
            )

        def apply_increment(
            stored_df: DataFrame, orders: _TableIncrement, lines: _TableIncrement
        ) -> DataFrame:
            join_inputs = list(_incremental_join_inputs(orders, lines, "order_id"))
            retractions_df = stored_df.filter(F.isnotnull("listings")).withColumn(
                "listings", -F.col("listings")
            )
            listing_deltas_df = _merge_partial_sums(
                [top_listings_df, retractions_df.select(*top_listings_df.columns)],
                "product_id",
                "category",
            )
            changed_listings_df, changed_count = materialize_and_count(
                listing_deltas_df.filter(F.col("listings") != 0), "refiled-products"
            )
            if changed_count:
                existing_lines_df = lines.earlier.select(
                    "order_id", "product_id", "total_price"
                )
                affected_lines_df = materialize(
                    prefilter_by_keys(
                        existing_lines_df, changed_listings_df.select("product_id")
                    ),
                    "refiled-lines",
                )
                join_inputs.append(
                    (
                        prefilter_by_keys(
                            orders.earlier, affected_lines_df.select("order_id")
                        ),
                        affected_lines_df,
                        changed_listings_df,
                    )
                )
            delta_dfs = run_concurrently(
                self.spark, lambda inputs: compute_sums(*inputs), join_inputs
            )
            stored_sales_df = stored_df.filter(F.isnull("listings")).drop(
                "product_id", "listings"
            )
            monthly_sales_df = _merge_partial_sums(
                [stored_sales_df, *delta_dfs], "category", "year_month"
            ).filter(F.col("line_count") > 0)
            return union_all([monthly_sales_df, top_listings_df])

        monthly_sales_df = self._current(
            f"months-{since}", [orders, lines], recompute, apply_increment
        ).filter(F.isnull("listings"))
        sales = F.when(F.col("priced_lines") > 0, F.col("total_sales"))
        return monthly_sales_df.select(
            "category", "year_month", sales.alias("total_sales")
        )

    def exact_kpis(
        self, products: DataFrame, customers: DataFrame, reviews: DataFrame
    ) -> DataFrame:
        tables = {PRODUCTS: products, CUSTOMERS: customers, REVIEWS: reviews}

        def compute_table_kpis(table: Table) -> DataFrame:
            def recompute() -> DataFrame:
                return kpis.count_per_kpi(
                    kpis.extract_kpi_ids({table: tables[table]}).distinct()
                )

            def apply_increment(
                stored_df: DataFrame, increment: _TableIncrement
            ) -> DataFrame:
                if increment.added is None:
                    return stored_df
                incoming_ids_df, existing_ids_df = (
                    kpis.extract_kpi_ids({table: df})
                    for df in (increment.added, increment.earlier)
                )
                new_ids_df = find_new_rows(
                    incoming_ids_df,
                    existing_ids_df,
                    incoming_ids_df.columns,
                    batch_rows=incoming_ids_df.count(),
                )
                return _merge_partial_sums(
                    [stored_df, kpis.count_per_kpi(new_ids_df.distinct())]
                )

            return self._current(
                f"ids-{table.name}", [tables[table]], recompute, apply_increment
            )

        return _merge_partial_sums(
            run_concurrently(self.spark, compute_table_kpis, tables)
        )
