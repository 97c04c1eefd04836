"""Dashboard KPIs: distinct counts of products, customers, reviews and orders."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.sketches import id_sketch
from orderloom.operators.frames import union_all
from orderloom.schema import CUSTOMERS, PRODUCTS, REVIEWS, Table

# Source table and column for each KPI. The shop issues one customer_id per order, so it is used to count orders.
KPI_SOURCES = {
    "number_of_products": (PRODUCTS, "product_id"),
    "number_of_customers": (CUSTOMERS, "customer_unique_id"),
    "number_of_reviews": (REVIEWS, "review_id"),
    "number_of_orders": (CUSTOMERS, "customer_id"),
}


def _get_kpi_columns(
    table: Table, kpis: Sequence[str] = tuple(KPI_SOURCES)
) -> dict[str, str]:
    return {
        kpi: column
        for kpi, (source, column) in KPI_SOURCES.items()
        if source == table and kpi in kpis
    }


def extract_kpi_ids(
    tables: Mapping[Table, DataFrame], kpis: Sequence[str] = tuple(KPI_SOURCES)
) -> DataFrame:
    """Return a `(kpi, id)` row for every non-null KPI ID, scanning each table once. Supports streaming DataFrames."""

    def unpivot_ids(table: Table, df: DataFrame) -> DataFrame:
        ids_df = df.select(
            *[
                F.col(column).alias(kpi)
                for kpi, column in _get_kpi_columns(table, kpis).items()
            ]
        )
        return ids_df.unpivot([], ids_df.columns, "kpi", "id")

    return union_all(unpivot_ids(table, df) for table, df in tables.items()).filter(
        F.col("id").isNotNull()
    )


def count_per_kpi(
    distinct_ids_df: DataFrame, kpis: Sequence[str] = tuple(KPI_SOURCES)
) -> DataFrame:
    """Count the IDs for each KPI, returning exactly one row with one column per KPI."""
    return distinct_ids_df.agg(
        *[F.count_if(F.col("kpi") == kpi).alias(kpi) for kpi in kpis]
    )


def exact_kpis(
    products: DataFrame, customers: DataFrame, reviews: DataFrame, keyed: bool = False
) -> DataFrame:
    """Compute the four KPIs as one row in one shuffle. If `keyed`, assume `customer_id` needs no deduplication."""
    tables = {PRODUCTS: products, CUSTOMERS: customers, REVIEWS: reviews}
    if not keyed:
        return count_per_kpi(extract_kpi_ids(tables).distinct())
    non_unique_ids_df = extract_kpi_ids(
        tables, [kpi for kpi in KPI_SOURCES if kpi != "number_of_orders"]
    )
    return count_per_kpi(
        non_unique_ids_df.distinct().union(
            extract_kpi_ids({CUSTOMERS: customers}, ["number_of_orders"])
        )
    )


def estimate_kpis(
    products: DataFrame, customers: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return one `(kpi, estimate)` row per KPI. Only fixed-size HyperLogLog sketches are shuffled, never IDs."""

    def estimate_table_kpis(table: Table, df: DataFrame) -> DataFrame:
        sketches = {
            kpi: id_sketch(column, precision=16)
            for kpi, column in _get_kpi_columns(table).items()
        }
        estimates_df = df.agg(
            *[
                F.hll_sketch_estimate(sketch).alias(kpi)
                for kpi, sketch in sketches.items()
            ]
        )
        return estimates_df.unpivot([], estimates_df.columns, "kpi", "estimate")

    return union_all(
        [
            estimate_table_kpis(PRODUCTS, products),
            estimate_table_kpis(CUSTOMERS, customers),
            estimate_table_kpis(REVIEWS, reviews),
        ]
    )
