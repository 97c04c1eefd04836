"""Tests for report edge cases, published files and query plans."""

from __future__ import annotations

import json
from datetime import date

import pytest
from orderloom.plans.curation import with_total_price
from orderloom.plans.full_load import curate
from orderloom.reports import categories, feed, orders, queries
from orderloom.reports.publishing import (
    DASHBOARD_VARIANT,
    ShopSettings,
    publish,
    publish_reports,
)
from orderloom.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PROCESSED_TABLES,
    PRODUCTS,
    REVIEWS,
    TRANSLATION,
)
from orderloom.sources.csv_files import write_single_file
from orderloom.sources.tables import SourceTables
from orderloom.sources.zones import ParquetZone, run_sql
from tests.support import (
    assert_same_rows,
    make_df,
    get_query_plan,
    collect_rows,
    count_table_scans,
)


def shop(spark, prices):
    """Return order items (one per price) and a catalogue in which each product ID equals its category name."""
    order_items = make_df(
        spark,
        ORDER_ITEMS,
        [("o1", 2, name, "s", None, price, "1.00") for name, price in prices.items()],
    )
    products = make_df(spark, PRODUCTS, [(name, name) for name in prices])
    catalogue = products.withColumnRenamed("product_category", "category")
    return with_total_price(order_items), catalogue


def make_category_totals(spark, **prices):
    return categories.category_totals(*shop(spark, prices))


def test_ties_at_cutoff_are_kept_in_ranking_but_truncated_in_top_k(spark):
    tied_df = make_category_totals(spark, d=1, c=5, b=5, a=9, e=None)
    assert collect_rows(categories.top_categories_with_others(tied_df, leaders=2)) == [
        ("a", 9),
        ("b", 5),
        ("c", 5),
        ("Others", 1),
    ]
    assert collect_rows(categories.get_top_categories(tied_df, k=2)) == [
        (1, "a"),
        (2, "b"),
    ]
    assert dict(
        collect_rows(categories.rank_by_sales(tied_df).drop("total_sales"))
    ) == {"a": 1, "b": 2, "c": 2, "d": 4, "e": 5}


def test_others_row_is_always_present_and_deduplicated_only_for_dashboard(spark):
    assert collect_rows(
        categories.top_categories_with_others(make_category_totals(spark, a=1))
    ) == [("a", 1), ("Others", None)]
    collision_df = make_category_totals(spark, Others=4, a=2, b=2)
    assert collect_rows(
        categories.top_categories_with_others(collision_df, leaders=1)
    ) == [("Others", 4)]
    assert collect_rows(
        categories.top_categories_with_others(collision_df, leaders=1, upper_case=True)
    ) == [("OTHERS", 4), ("OTHERS", 4)]


@pytest.mark.parametrize("repeated_keys", [False, True])
def test_monthly_pivot_uses_like_patterns_and_counts_duplicate_orders(
    spark, repeated_keys
):
    order_items, catalogue = shop(
        spark, {"computers_accessories": 4, "computer": 3, "health_foods": 1}
    )
    order_dates = ["2017-01-31", "2017-01-31", "2016-12-31"]
    orders_df = make_df(
        spark, ORDERS, [("o1", "c", "delivered", day) for day in order_dates]
    )
    totals_df = categories.category_totals(order_items, catalogue)
    monthly_df = categories.leaders_by_month(
        orders_df, order_items, catalogue, totals_df, k=2, repeated_keys=repeated_keys
    )
    assert collect_rows(categories.pivot_by_pattern(monthly_df)) == [
        (date(2017, 1, 1), None, None, None, None, 20)
    ]
    pivoted_row = (
        categories.pivot_by_top_category(monthly_df, totals_df, k=2).first().asDict()
    )
    assert pivoted_row == {
        "year_month": date(2017, 1, 1),
        "computer": 16,
        "computers_accessories": 20,
    }


def test_city_stats_require_min_orders_and_report_early_delivery_as_positive(spark):
    timestamps = [
        "2018-01-01 23:59:00",
        None,
        "2018-01-02 00:01:00",
        "2018-01-05 10:00:00",
        "2018-01-07 00:00:00",
    ]
    timestamped_rows = [
        ("o1", "c1", "delivered", *timestamps),
        ("o3", "c3", "delivered", *timestamps),
    ]
    delivered_orders = make_df(
        spark, ORDERS, [*timestamped_rows, ("o2", "c2", "delivered")]
    )
    customer_rows = [
        ("c1", "u", 1, "Alba", "AA"),
        ("c2", "u", 2, "Alba", "BB"),
        ("c3", "u", 1, "alba", "AA"),
    ]
    customers = make_df(spark, CUSTOMERS, customer_rows)
    assert collect_rows(
        orders.stage_days_by_city(orders.city_totals(delivered_orders, customers), 2)
    ) == [("Alba", 1.0, 3.0, 2.0)]


def test_review_is_counted_once_per_order_item(spark):
    items, catalogue = shop(spark, {"tea": 1})
    reviews = make_df(spark, REVIEWS, [("r1", "o1", 5), ("r2", "o1", None)])
    assert collect_rows(
        categories.top_categories_by_review_count(
            reviews, items.union(items).union(items), catalogue
        )
    ) == [("tea", 3)]


@pytest.fixture(scope="module")
def zone(spark, tmp_path_factory):
    carrier_dates = ["2017-03-01", "2017-03-02", "2017-03-02"]
    rows_by_table = {
        CUSTOMERS: [("c1", "u1", 1, 'Ünd, "East"\n😀', "AA")],
        ORDERS: [
            (f"o{n}", "c1", "delivered", "2017-03-01", None, day)
            for n, day in enumerate(carrier_dates)
        ],
        ORDER_ITEMS: [("o1", 1, "p1", "s", None, "1000.00", "0.50")],
        PRODUCTS: [("p1", "cha")],
    }
    processed_zone = ParquetZone(spark, str(tmp_path_factory.mktemp("processed")))
    translation = make_df(spark, TRANSLATION, [("cha", "health_tea")])
    for table in PROCESSED_TABLES:
        processed_zone.overwrite(
            table,
            curate(
                table, make_df(spark, table, rows_by_table.get(table, [])), translation
            ),
        )
    return processed_zone


def test_republishing_overwrites_each_report_file(zone, tmp_path):
    publish(zone, str(tmp_path), settings=ShopSettings(min_city_orders=1))
    publish(zone, str(tmp_path), DASHBOARD_VARIANT)
    assert {
        path.stem: path.read_text().partition("\n")[2]
        for path in tmp_path.glob("*.csv")
    } == {
        "orders_per_day": "2017-03-01,3\n",
        "order_per_city": '"Ünd, ""East""\n😀",3\n',
        "categorywise_total_sales": "health_tea,1000.00\nOthers,\n",
        "product_category_sales_by_month": "2017-03-01,1000.50,,,,\n",
        "city_by_delivery_time_stats": "",
    }


def test_feed_documents_serialize_record_values_as_strings(spark, zone, tmp_path):
    names = publish(
        zone,
        str(tmp_path),
        settings=ShopSettings(min_city_orders=1, first_month="2018-01"),
    )
    feed.publish_feed(spark, str(tmp_path), str(tmp_path / "feed"), names)
    feed.publish_kpis(zone.read, str(tmp_path / "feed"))
    documents = {
        path.stem: json.loads(path.read_text())
        for path in (tmp_path / "feed").glob("*.json")
    }

    assert [documents[name]["file_name"] for name in names] == [
        f"{name}.csv" for name in names
    ]
    assert documents[DASHBOARD_VARIANT.monthly]["data"] == []
    assert documents[DASHBOARD_VARIANT.category_sales]["data"] == [
        {"category": "health_tea", "total_sales": "1000.00"},
        {"category": "Others", "total_sales": ""},
    ]
    assert documents[DASHBOARD_VARIANT.delivery]["data"] == [
        {
            "customer_city": 'Ünd, "East"\n😀',
            "carrier_days": "0.666667",
            "deliver_days": "",
            "delay_days": "",
        }
    ]
    assert documents["kpis"] == {
        "number_of_products": 1,
        "number_of_customers": 1,
        "number_of_reviews": 0,
        "number_of_orders": 1,
    }


def test_run_sql_can_query_all_processed_tables(zone):
    names = [*[table.name for table in PROCESSED_TABLES], "orders"]
    counts = run_sql(
        zone,
        " UNION ALL ".join(f"SELECT '{name}', count(*) FROM {name}" for name in names),
    )
    assert_same_rows(counts, zip(names, [1, 3, 1, 0, 0, 1, 0, 3]))


def test_publishing_registers_all_processed_tables(spark, zone, tmp_path):
    session = spark.newSession()
    publish_reports(session, zone.root, str(tmp_path))
    assert all(session.catalog.tableExists(table.name) for table in PROCESSED_TABLES)


def test_top_category_pivot_preserves_column_names_and_order(spark, tmp_path):
    order_items, catalogue = shop(
        spark, {"games": 5, "Games": 4, 'a.`b`,"%"': 3, "position": 2, "year_month": 1}
    )
    totals_df = categories.category_totals(order_items, catalogue)
    orders_df = make_df(spark, ORDERS, [("o1", "c", "", "2017-01-31")])
    monthly_df = categories.leaders_by_month(
        orders_df, order_items.filter("price > 1"), catalogue, totals_df
    )
    write_single_file(
        categories.pivot_by_top_category(monthly_df, totals_df),
        str(tmp_path / "monthly.csv"),
    )
    assert_same_rows(
        feed.unpivot_reports(spark, str(tmp_path), ["monthly"]).select(
            "column_position", "measure", "value"
        ),
        [
            (2, "games", 12.0),
            (3, "Games", 10.0),
            (4, 'a.`b`,"%"', 8.0),
            (5, "position", 6.0),
            (6, "year_month", None),
        ],
    )


def test_order_items_are_scanned_once_or_filtered_to_top_categories_before_orders_join(
    spark, sample_dir
):
    assert (
        count_table_scans(
            queries.category_sales_by_month(spark, sample_dir), ORDER_ITEMS
        )
        == 1
    )
    source = SourceTables(spark, sample_dir)
    items = with_total_price(source.lines)
    catalogue = queries.build_catalogue(source)
    monthly_df = categories.leaders_by_month(
        source.orders, items, catalogue, categories.category_totals(items, catalogue)
    )
    plan_nodes = str(monthly_df._jdf.queryExecution().optimizedPlan()).splitlines()
    last_join, previous_join, *_ = [node for node in plan_nodes if "Join" in node]
    assert "order_id" in last_join and "product_id" in previous_join


def test_monthly_report_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_query_plan(queries.category_sales_by_month(spark, sample_dir))
    assert "EqualTo(order_status,delivered)" in plan
    assert "GreaterThanOrEqual(order_purchase_timestamp,2017-01-01T00:00)" in plan
    assert "seller_id" not in plan and "customer_id" not in plan


def test_reports_do_not_force_broadcast_of_unbounded_tables(
    spark, sample_dir, as_at_scale
):
    for query in (
        queries.category_sales_ranked,
        queries.city_delivery_stats,
        queries.category_review_counts,
    ):
        assert "Broadcast" not in get_query_plan(query(spark, sample_dir))
