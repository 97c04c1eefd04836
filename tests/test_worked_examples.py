"""Tests for analytics queries and data quality checks on a small synthetic dataset with hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest

from orderloom.catalog import all_queries
from orderloom.quality.batch_checks import file_violations, judge_records
from orderloom.schema import (
    BATCH_RECORDS,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TRANSLATION,
)
from orderloom.sources.tables import SourceTables
from tests.support import batch_rows, count_table_scans, write_tables

JANUARY = date(2018, 1, 1)
FIRST_LOAD = date(2018, 9, 15)
SECOND_LOAD = date(2018, 10, 1)

SHOP_TABLES = {
    CUSTOMERS: [
        ("c1", "ann", 1, "Alba", "AA"),
        ("c2", "ann", 1, "ÁLBA ", "AA"),
        ("c3", "bo", 1, "Alba", "BB"),
    ],
    # Timestamp columns: purchase, approval, carrier handover, delivery and estimated delivery.
    ORDERS: [
        (
            "o1",
            "c1",
            "delivered",
            "2018-01-01",
            "2018-01-01",
            "2018-01-03",
            "2018-01-04",
            "2018-01-02",
        ),
        (
            "o2",
            "c2",
            "delivered",
            "2018-01-03",
            "2018-01-04",
            "2018-01-03",
            "2018-01-05",
            None,
        ),
        (
            "o3",
            "c3",
            "delivered",
            "2018-01-10",
            "2018-01-10",
            "2018-01-10",
            "2018-01-10",
            "2018-01-20",
        ),
        ("o4", "c3", "Delivered", "2018-01-20"),
    ],
    ORDER_ITEMS: [
        ("o1", 1, "p1", "s1", "2018-01-02", "10.00", "1.00"),
        ("o1", 2, "p2", "s1", "2018-01-09", "5.00", "1.00"),
        ("o2", 1, "p1", "s1", "2018-01-09", "10.00", None),
        ("o4", 1, "p1", "s2", None, "99.00", "1.00"),
    ],
    PAYMENTS: [
        ("o1", 1, "card", 1, "17.00"),
        *[("o2", 1, "card", 1, "6.00")] * 2,
        ("o3", 1, "card", 1, "4.00"),
    ],
    REVIEWS: [("r1", "o1", 2), ("r2", "o2", 5), ("r3", "o2", 10)],
    PRODUCTS: [("p1", "tea"), ("p2", "kites")],
    SELLERS: [("s1",), ("s1",), ("s2",)],
    BATCH_RECORDS: batch_rows(
        (FIRST_LOAD, PRODUCTS, ["p1,tea,7", "p3,tea"]),
        (FIRST_LOAD, TRANSLATION, ["tea,drinks"]),
        (
            FIRST_LOAD,
            CUSTOMERS,
            ["c4,cy,1,Bree,AA", "c4,cy,1,Bree,AAA", "c4,,1,Bree,AAA", ",di", ",di"],
        ),
        (SECOND_LOAD, PRODUCTS, ["p1,tea,7", "p1,herbs,", "p2,kites", "p3,tea"]),
    ),
}

# All delivered order items share one state and one month, so category is the only cube dimension that varies.
CUBE_BY_CATEGORY = [(0, "tea", 2, 2, 20), (0, "kites", 1, 1, 5), (2, None, 3, 2, 25)]


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), SHOP_TABLES)


def test_catalog_profile_orders_values_by_column_type(spark, shop_dir, empty_dir):
    def get_column_stats(data_dir):
        catalog_df = all_queries()["processed_zone_catalog"](spark, data_dir).filter(
            "table_name = 'order_items'"
        )
        return {row[1]: row[2:] for row in catalog_df.collect()}

    stats = get_column_stats(shop_dir)
    assert stats["price"] == (6, "decimal(10,2)", 4, 0, 3, "5.00", "99.00", "10.00", 2)
    assert stats["shipping_limit_date"] == (
        5,
        "date",
        4,
        1,
        2,
        "2018-01-02",
        "2018-01-09",
        "2018-01-09",
        2,
    )
    assert stats["total_price"] == (
        8,
        "decimal(22,2)",
        4,
        1,
        3,
        "11.00",
        "100.00",
        "11.00",
        1,
    )
    assert get_column_stats(empty_dir)["order_id"] == (
        1,
        "string",
        0,
        0,
        0,
        None,
        None,
        None,
        0,
    )


@pytest.mark.parametrize("check", [file_violations, judge_records])
def test_batch_records_are_scanned_once(spark, shop_dir, check):
    assert (
        count_table_scans(
            check(SourceTables(spark, shop_dir).batch_records), BATCH_RECORDS
        )
        == 1
    )
