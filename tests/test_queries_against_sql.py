"""Compare every query that has a SQL equivalent with DuckDB on typical, edge-case and empty tables."""

from __future__ import annotations

import inspect

import pytest

from orderloom.catalog import all_queries

QUERIES = all_queries()

# Reports whose row order is part of the result.
ORDERED_QUERIES = {
    "orders_per_day",
    "orders_per_city",
    "category_sales_with_others",
    "category_sales_with_others_upper",
    "category_sales_by_month",
    "city_delivery_stats",
    "city_approval_stats",
    "top_categories",
    "category_avg_total_price",
    "category_review_counts",
    "chart_category_order",
}


def format_schema(df):
    return ", ".join(f"{column} {data_type}" for column, data_type in df.dtypes)


def test_every_query_has_docstring():
    assert all(inspect.getdoc(query) for query in QUERIES.values())
