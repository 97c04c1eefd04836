"""Test that incremental aggregates match a full recomputation as the source tables change."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from orderloom.plans.curation import with_total_price
from orderloom.reports import categories, orders
from orderloom.reports.ledger import IncrementalReportStore
from orderloom.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, REVIEWS
from tests.support import assert_same_rows, make_df, collect_rows

MARCH, APRIL = date(2017, 3, 1), date(2017, 4, 1)


@pytest.fixture
def ledger(spark, tmp_path):
    return IncrementalReportStore(spark, str(tmp_path / "ledger"))


@pytest.fixture
def stored(spark, tmp_path):
    """Return a helper that writes rows to a Parquet table (appending by default) and reads back the full table."""

    def write_and_read(table, *rows, mode="append"):
        if rows:
            make_df(spark, table, rows).coalesce(1).write.parquet(
                str(tmp_path / table.name), mode
            )
        return spark.read.schema(table.ddl).parquet(str(tmp_path / table.name))

    return write_and_read


def test_city_totals_count_late_arriving_orders_and_customers_once(ledger, stored):
    def make_order(order_id, customer_id, carrier_date=None):
        return order_id, customer_id, "delivered", MARCH, None, carrier_date

    batches = [
        (
            [make_order("o1", "c1", APRIL), make_order("o2", "c2")],
            [("c1", "u", 1, "Alba")],
        ),
        (
            [
                make_order("o3", "c1", MARCH),
                make_order("o4", "c2"),
                make_order("o5", None),
            ],
            [("c2", "u", 1, None)] * 2,
        ),
        ([], []),
    ]
    for new_orders, new_customers in batches:
        args = (
            stored(ORDERS, *new_orders),
            stored(CUSTOMERS, *new_customers),
            orders.CARRIER_STAGES,
        )
        assert_same_rows(
            ledger.city_totals(*args), collect_rows(orders.city_totals(*args))
        )


def test_historical_sales_reflect_recategorized_or_deleted_products(
    spark, ledger, stored
):
    def update_monthly_sales(products, new_orders=(), new_items=()):
        products_df = make_df(spark, PRODUCTS, products).withColumnRenamed(
            "product_category", "category"
        )
        item_rows = [
            (order_id, 1, product_id, "s", None, price, 0)
            for order_id, product_id, price in new_items
        ]
        items_df = with_total_price(stored(ORDER_ITEMS, *item_rows))
        orders_df = stored(
            ORDERS,
            *[
                (order_id, "c", "delivered", order_date)
                for order_id, order_date in new_orders
            ],
        )
        totals = categories.category_totals(items_df, products_df)
        return ledger.leaders_by_month(
            orders_df, items_df, products_df, totals, "2017-01-01"
        )

    items = [
        ("o1", "p1", 1),
        ("o1", "unpriced", None),
        ("o1", "p2", 2),
        ("late", "p1", 4),
    ]
    initial_sales = update_monthly_sales(
        [("p1", "tea"), ("unpriced", "tea"), ("p2", "kites")], [("o1", MARCH)], items
    )
    assert_same_rows(
        initial_sales, [("tea", MARCH, Decimal(1)), ("kites", MARCH, Decimal(2))]
    )
    updated_sales = update_monthly_sales(
        [("p1", "cups"), ("p1", "cups"), ("unpriced", "tea")],
        [("late", APRIL)],
        [("o1", "p1", 8)],
    )
    assert_same_rows(
        updated_sales,
        [
            ("tea", MARCH, None),
            ("cups", MARCH, Decimal(18)),
            ("cups", APRIL, Decimal(8)),
        ],
    )


def test_kpis_count_distinct_ids_and_recompute_after_overwrite(ledger, stored):
    reviews = stored(REVIEWS, ("r1",), ("r1",))
    initial_kpis = ledger.exact_kpis(
        stored(PRODUCTS, ("p1",), ("p2",)), stored(CUSTOMERS, ("c1", "u1")), reviews
    )
    assert collect_rows(initial_kpis) == [(2, 1, 1, 1)]
    customers = stored(CUSTOMERS, ("c2", "u1"), ("c2", "c1"), ("c3", None))
    assert collect_rows(
        ledger.exact_kpis(
            stored(PRODUCTS, ("p3",), mode="overwrite"), customers, reviews
        )
    ) == [(1, 2, 1, 3)]


def test_category_totals_skip_already_processed_files(spark, ledger, stored, tmp_path):
    products_df = make_df(spark, PRODUCTS, [("p", "tea")]).withColumnRenamed(
        "product_category", "category"
    )
    ledger.category_totals(
        stored(ORDER_ITEMS, ("o1", 1, "p", "s", None, 1)), products_df
    )
    # Corrupt the processed file so that any attempt to reread it fails.
    (processed_file,) = (tmp_path / ORDER_ITEMS.name).glob("part-*")
    processed_file.write_bytes(b"not parquet")
    totals = ledger.category_totals(
        stored(ORDER_ITEMS, ("o2", 1, "p", "s", None, 2)), products_df
    )
    assert collect_rows(totals) == [("tea", 2, Decimal(3))]
