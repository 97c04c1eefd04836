"""Tests for load rules, reruns and recovery using hand-written files. Malformed records and files are synthetic."""

from __future__ import annotations

import shutil
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderloom.equivalent_sql import load_sql
from orderloom.plans import queries
from orderloom.plans.changes import address_history, upsert_orders, seed_current_orders
from orderloom.plans.curation import keep_delivered
from orderloom.plans.full_load import full_load
from orderloom.plans.incremental import IncrementalZone, incremental_load
from orderloom.plans.mapped_load import mapped_load, read_mapped_order_files
from orderloom.plans.warehouse import build_order_fact_table, extract_sample
from orderloom.reports.category_ledger import CategorySalesStore
from orderloom.schema import (
    BATCH_RECORDS,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PROCESSED_TABLES,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TRANSLATION,
)
from orderloom.session import run_concurrently
from orderloom.sources.batches import DatedFiles, land_records
from orderloom.sources.csv_files import text_schema
from orderloom.sources.mapped_files import MissingColumns
from orderloom.sources.stored_table import APPEND, KeyedTable, UnreadableTable
from orderloom.sources.tables import SourceTables
from orderloom.sources.zones import ParquetZone
from orderloom.storage import Location
from tests.support import (
    assert_same_rows,
    batch_rows,
    make_df,
    collect_rows,
    run_reference_sql,
    write_tables,
)

LOAD_DATES = [date(2018, 9, 15), date(2018, 10, 1), date(2018, 10, 15)]
NOON = "2018-01-01 12:00:00"


def write_file(directory: Path, table, *records: str, header: str | None = None) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    path = directory / f"{table.name}.csv"
    path.write_text("\n".join([header or ",".join(table.columns), *records]) + "\n")
    return str(path)


class Lake:
    """A test data lake with a raw zone partitioned by load date and an incrementally loaded processed zone."""

    def __init__(self, spark, root: Path):
        self.raw = root / "raw"
        self.zone = IncrementalZone(spark, str(root / "processed"))

    def send(self, date_index: int, table, *records: str) -> None:
        write_file(self.raw / str(LOAD_DATES[date_index]), table, *records)

    def load(
        self, date_index: int, table, *records: str, **options
    ) -> tuple[str, int, int, int]:
        if records:
            self.send(date_index, table, *records)
        (result,) = incremental_load(
            self.zone.spark,
            str(self.raw),
            self.zone.root,
            LOAD_DATES[date_index],
            [table],
            **options,
        )
        return result.action, result.rows_read, result.rows_written, result.rows_after

    def column(self, table, name: str) -> list:
        return sorted(
            value for (value,) in collect_rows(self.zone.read(table).select(name))
        )


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path)


def test_full_load_multiplies_total_by_line_number_and_overwrites_table(
    spark, tmp_path
):
    write_file(tmp_path / "raw", ORDER_ITEMS, f"o1,3,p,s,{NOON},58.90,13.29")
    for _ in range(2):
        loaded_df = full_load(
            spark, str(tmp_path / "raw"), str(tmp_path / "processed"), [ORDER_ITEMS]
        )[ORDER_ITEMS.name]
    assert collect_rows(loaded_df.select("shipping_limit_date", "total_price")) == [
        (date(2018, 1, 1), Decimal("216.57"))
    ]


def test_only_mapped_load_validates_header_names(spark, tmp_path):
    header = ",".join(ORDERS.columns).replace("order_approved_at", "approved")
    write_file(tmp_path / "raw", ORDERS, "o1,c1,delivered,,,,,", header=header)
    write_file(tmp_path / "raw", SELLERS, "s1,1,Alba,AA")
    assert (
        full_load(spark, str(tmp_path / "raw"), str(tmp_path / "full"), [ORDERS])[
            ORDERS.name
        ].count()
        == 1
    )
    with pytest.raises(MissingColumns, match="order_approved_at"):
        mapped_load(
            spark, str(tmp_path / "raw"), str(tmp_path / "mapped"), [SELLERS, ORDERS]
        )
    assert not (tmp_path / "mapped").exists()


def test_mapped_load_accepts_multiple_paths_with_any_column_order(spark, tmp_path):
    paths = [
        write_file(tmp_path / "a", SELLERS, "s1,007,Alba,AA"),
        write_file(
            tmp_path / "b",
            SELLERS,
            "BB,Bree,8,s2",
            header=",".join(reversed(SELLERS.columns)),
        ),
    ]
    loaded_df = mapped_load(
        spark, {SELLERS.name: paths}, str(tmp_path / "processed"), [SELLERS]
    )[SELLERS.name]
    assert_same_rows(
        loaded_df, [("s1", "007", "Alba", "AA"), ("s2", "8", "Bree", "BB")]
    )


def test_loads_resolve_files_by_table_alias(spark, tmp_path):
    batch_dir = tmp_path / "raw" / str(LOAD_DATES[0])
    for table, record in {
        ORDERS: "o1,c1,delivered",
        PRODUCTS: "p1,cha",
        TRANSLATION: "cha,tea",
    }.items():
        write_file(batch_dir, replace(table, name=table.alias or table.name), record)
    for load in (full_load, mapped_load):
        loaded_tables = load(
            spark, str(batch_dir), str(tmp_path / load.__name__), [ORDERS, PRODUCTS]
        )
        assert [df.count() for df in loaded_tables.values()] == [1, 1]
    results = incremental_load(
        spark,
        str(batch_dir.parent),
        str(tmp_path / "growing"),
        LOAD_DATES[0],
        [ORDERS, PRODUCTS],
    )
    assert [result.rows_after for result in results] == [1, 1]


def test_rejected_order_files_are_reported(spark, tmp_path, caplog):
    rejected_path = write_file(
        tmp_path / str(LOAD_DATES[0]),
        ORDERS,
        "o1,c1,delivered",
        header=",".join(ORDERS.columns[:6]),
    )
    mapped = read_mapped_order_files(DatedFiles(spark, str(tmp_path)))
    assert (
        mapped.refused == {rejected_path: ORDERS.columns[6:]} and mapped.rows.isEmpty()
    )
    assert rejected_path in caplog.text


def test_existing_customer_address_is_not_updated(lake):
    assert lake.load(0, CUSTOMERS, "c1,u1,1,Alba,AA") == ("first_load", 1, 1, 1)
    assert lake.load(
        1, CUSTOMERS, "c1,u1,1,Bree,AA", "c2,u2,1,Cair,AA", "c2,u2,1,Dale,AA"
    ) == ("appended", 3, 2, 3)
    assert lake.load(2, CUSTOMERS) == ("skipped", 0, 0, 3)
    assert lake.column(CUSTOMERS, "customer_city") == ["Alba", "Cair", "Dale"]


def test_corrected_order_item_is_appended_and_original_is_retained(lake):
    lake.load(0, ORDER_ITEMS, "o1,1,p,s,,1.00,0")
    lake.load(1, ORDER_ITEMS, "o1,1,p,s,,1,0.00", "o1,1,p,s,,2.00,0")
    assert lake.column(ORDER_ITEMS, "total_price") == [1, 2]


def test_order_loads_always_filter_to_delivered_and_ignore_carrier_date_changes(lake):
    assert lake.load(0, ORDERS, "o1,c1,shipped,,,,,", "o2,c1,delivered,,,,,") == (
        "first_load",
        2,
        1,
        1,
    )
    assert lake.load(
        1, ORDERS, "o1,c1,delivered,,,,,", f"o2,c1,delivered,,,{NOON},,"
    ) == ("appended", 2, 1, 2)


@pytest.mark.parametrize(("null_safe", "stored"), [(True, 1), (False, 2)])
def test_review_with_null_title_is_deduplicated_only_with_null_safe_matching(
    lake, null_safe, stored
):
    lake.load(0, REVIEWS, f"r1,o1,5,,first wording,{NOON},{NOON}")
    assert (
        lake.load(
            1, REVIEWS, f"r1,o1,5,,second wording,{NOON},{NOON}", null_safe=null_safe
        )[-1]
        == stored
    )


def test_product_load_requires_same_day_translation_and_skips_older_batches(lake):
    for date_index in (0, 2):
        lake.send(date_index, TRANSLATION, "cha,tea")
    assert lake.load(0, PRODUCTS, "p1,cha", "p2,other", "p3,") == ("replaced", 3, 1, 1)
    assert lake.load(1, PRODUCTS, "p4,cha") == ("skipped", 0, 0, 1)
    lake.load(2, PRODUCTS, "p5,cha")
    assert lake.load(0, PRODUCTS) == ("skipped", 0, 0, 1)
    assert collect_rows(lake.zone.read_snapshot(PRODUCTS)) == [("p5", None, "tea")]


def test_unreadable_target_raises_and_is_not_modified(lake):
    lake.load(0, PAYMENTS, "o1,1,card,1,5.00")
    (data_file,) = Path(lake.zone.target(PAYMENTS).path).glob("part-*")
    data_file.write_bytes(b"not parquet")
    with pytest.raises(Exception, match="(?i)footer|checksum"):
        lake.load(1, PAYMENTS, "o2,1,card,1,5.00")
    assert (
        data_file.read_bytes() == b"not parquet"
        and len(lake.zone.target(PAYMENTS).history()) == 1
    )

    write_file(Path(lake.zone.target(CUSTOMERS).path), CUSTOMERS, "stray")
    with pytest.raises(UnreadableTable):
        lake.load(0, CUSTOMERS, "c1,u1,1,Alba,AA")


def test_rerun_after_interrupted_load_matches_uninterrupted_load(
    spark, tmp_path, awkward_dir
):
    files = land_records(
        SourceTables(spark, awkward_dir).batch_records, str(tmp_path / "raw")
    )
    baseline, interrupted = (
        IncrementalZone(spark, str(tmp_path / name)) for name in ("calm", "troubled")
    )
    first_date = LOAD_DATES[0]
    last_date = LOAD_DATES[1]
    incremental_load(spark, files.root, baseline.root, [first_date, last_date])

    incremental_load(spark, files.root, interrupted.root, first_date, snapshots=False)
    incremental_load(
        spark,
        files.root,
        interrupted.root,
        last_date,
        [CUSTOMERS, ORDER_ITEMS],
        snapshots=False,
    )
    interrupted.target(PAYMENTS).stage(
        files.read(last_date, PAYMENTS), APPEND, last_date
    )
    incremental_load(spark, files.root, interrupted.root, last_date)
    rerun_results = incremental_load(spark, files.root, interrupted.root, last_date)

    assert not any(
        result.rows_written for result in rerun_results if result.action == "appended"
    )
    for table in PROCESSED_TABLES:
        assert_same_rows(interrupted.read(table), collect_rows(baseline.read(table)))
        string_df = baseline.read(table).select(
            *[F.col(name).cast("string") for name in baseline.read(table).columns]
        )
        assert_same_rows(interrupted.read_snapshot(table), collect_rows(string_df))


def test_category_sales_refresh_restates_recategorized_product_and_is_idempotent(
    lake, tmp_path
):
    for date_index, (category, price) in enumerate(
        [("tea", "1.00"), ("drinks", "2.00")]
    ):
        lake.send(date_index, TRANSLATION, f"cha,{category}")
        for _ in range(2):
            lake.load(date_index, PRODUCTS, "p1,cha")
            lake.load(date_index, ORDER_ITEMS, f"o{date_index},1,p1,s,,{price},0")
            CategorySalesStore(lake.zone, str(tmp_path / "ledger")).refresh(
                LOAD_DATES[date_index]
            )
    expected = [
        (LOAD_DATES[0], "tea", 1, Decimal("1.00")),
        (LOAD_DATES[1], "drinks", 2, Decimal("3.00")),
    ]
    assert_same_rows(
        CategorySalesStore(lake.zone, str(tmp_path / "ledger")).read(), expected
    )


def list_parquet_files(target) -> set[Path]:
    return set(Path(target.path).rglob("*.parquet"))


def test_compaction_preserves_rows_and_rewrites_only_modified_partitions(spark, lake):
    lake.load(
        0,
        ORDERS,
        "o1,c,delivered,2016-12-31 23:59:59",
        "o2,c,delivered,",
        f"o3,c,delivered,{NOON}",
    )
    lake.load(1, ORDERS, f"o4,c,delivered,{NOON}", f"o4,c,delivered,{NOON}")
    orders = lake.zone.target(ORDERS)
    rows_before = collect_rows(orders.read())
    files_before = list_parquet_files(orders)
    for _ in range(2):
        orders.compact()
        assert_same_rows(
            spark.read.parquet(orders.path).drop("year_month"), rows_before
        )
    assert len(orders.history()) == len(list_parquet_files(orders)) == 3
    assert {file.parent.name for file in files_before - list_parquet_files(orders)} == {
        "year_month=2018-01-01"
    }


def test_loads_and_reads_prune_month_partitions(lake):
    old_record = "o1,c,delivered,2016-11-30 23:59:59"
    undated_record = "o3,c,delivered,"
    lake.load(
        0,
        ORDERS,
        old_record,
        "o2,c,delivered,2016-12-01 00:00:00",
        undated_record,
        snapshots=False,
    )
    # Corrupt the December partition so that any scan of it fails.
    (december_file,) = Path(lake.zone.target(ORDERS).path).glob(
        "year_month=2016-12-01/part-*"
    )
    december_file.write_bytes(b"not parquet")
    records = [
        old_record,
        old_record.replace(",c,", ",corrected,"),
        undated_record,
        f"o4,c,delivered,{NOON}",
    ]
    assert lake.load(1, ORDERS, *records, snapshots=False) == ("appended", 4, 2, 5)
    assert_same_rows(
        lake.zone.read(ORDERS, since=date(2017, 1, 1)).select("order_id"), [("o4",)]
    )


def test_external_readers_do_not_see_overwritten_or_uncommitted_rows(spark, lake):
    lake.load(0, SELLERS, "s1,1,Alba,AA")
    lake.load(1, SELLERS, "s2,1,Alba,AA")
    sellers = lake.zone.target(SELLERS)
    sellers.stage(sellers.read(), APPEND, LOAD_DATES[2])
    assert collect_rows(spark.read.parquet(sellers.path)) == [("s2", "1", "Alba", "AA")]
    lake.load(0, ORDERS, "o1,c,shipped")
    assert spark.read.parquet(lake.zone.target(ORDERS).path).count() == 0


@pytest.mark.parametrize("table", [ORDERS, SELLERS])
def test_next_run_completes_interrupted_file_moves(lake, monkeypatch, table):
    lake.load(0, table, "a,1,delivered,")
    moves, original_move_to = [], Location.move_to

    def fail_after_first_move(source, target):
        if moves:
            raise OSError("stopped on purpose")
        moves.append(original_move_to(source, target))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(Location, "move_to", fail_after_first_move)
        lake.load(1, table, "b,1,delivered,", f"c,1,delivered,{NOON}")
    lake.load(1, table)
    assert lake.column(table, table.columns[0]) == (
        ["a", "b", "c"] if table == ORDERS else ["b", "c"]
    )


def test_load_tolerates_missing_commit_log_but_raises_on_missing_data_directory(
    spark, lake, tmp_path
):
    lake.load(0, PAYMENTS, "o1,1,card,1,5.00", "o2,1,card,1,5.00")
    without_log = Lake(spark, tmp_path / "a")
    without_data = Lake(spark, tmp_path / "b")
    shutil.copytree(
        lake.zone.root, without_log.zone.root, ignore=shutil.ignore_patterns("_log")
    )
    assert without_log.load(1, PAYMENTS, "o1,1,card,1,5.00", "o3,1,card,1,5.00") == (
        "appended",
        2,
        1,
        3,
    )
    shutil.copytree(f"{lake.zone.root}/_log", f"{without_data.zone.root}/_log")
    with pytest.raises(UnreadableTable):
        without_data.load(1, PAYMENTS, "o3,1,card,1,5.00")


def test_append_raises_on_target_schema_mismatch(spark, lake, tmp_path):
    write_file(tmp_path / "export", ORDER_ITEMS, f"o1,1,p,s,{NOON},1.00,0")
    full_load(spark, str(tmp_path / "export"), lake.zone.root, [ORDER_ITEMS])
    with pytest.raises(UnreadableTable, match="other columns or types"):
        lake.load(0, ORDER_ITEMS, f"o2,1,p,s,{NOON},1.00,0")


def test_legacy_orders_are_resolved_by_alias_and_compacted_into_month_partitions(
    spark, lake
):
    legacy_df = keep_delivered(make_df(spark, ORDERS, [("o1", "c", "delivered", NOON)]))
    legacy_df.write.parquet(f"{lake.zone.root}/orders")
    assert lake.load(0, ORDERS, f"o1,c,delivered,{NOON}", "o2,c,delivered") == (
        "appended",
        2,
        1,
        2,
    )
    lake.zone.target(ORDERS).compact()
    compacted_df = ParquetZone(spark, lake.zone.root).read(ORDERS)
    assert_same_rows(
        compacted_df.select("order_id", "year_month"),
        [("o1", date(2018, 1, 1)), ("o2", None)],
    )


def test_stale_snapshot_is_refreshed_on_read(lake):
    lake.load(0, PAYMENTS, "o1,1,card,1,5.00")
    lake.load(1, PAYMENTS, "o2,1,card,1,5.00", snapshots=False)
    assert lake.zone.read_snapshot(PAYMENTS).count() == 2


def test_snapshot_appends_new_rows_and_retains_existing_part_files(lake):
    lake.load(0, ORDERS, f"o1,c,delivered,{NOON}")
    snapshot_dir = Path(lake.zone.root, f"{ORDERS.name}.csv")
    initial_part_files = set(snapshot_dir.glob("part-*"))
    lake.load(
        1, ORDERS, f"o1,c,delivered,{NOON}", f"o2,c,delivered,{NOON}", snapshots=False
    )
    lake.load(2, ORDERS, "o3,c,delivered,")
    assert initial_part_files < set(snapshot_dir.glob("part-*"))
    assert_same_rows(
        lake.zone.read_snapshot(ORDERS).select("order_id"), [("o1",), ("o2",), ("o3",)]
    )
    lake.zone.target(ORDERS).compact()
    assert_same_rows(
        lake.zone.read_snapshot(ORDERS).select("order_id"), [("o1",), ("o2",), ("o3",)]
    )


@pytest.mark.parametrize("moves_done", [2, 3])
def test_interrupted_snapshot_append_recovers_without_duplicates(
    lake, monkeypatch, moves_done
):
    lake.load(0, PAYMENTS, "o1,1,card,1,5.00")
    lake.load(1, PAYMENTS, "o2,1,card,1,5.00", snapshots=False)
    moves, original_move_to = [], Location.move_to

    def fail_after_n_moves(source, target):
        if len(moves) == moves_done:
            raise OSError("stopped on purpose")
        moves.append(original_move_to(source, target))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(Location, "move_to", fail_after_n_moves)
        lake.zone.export_snapshot(PAYMENTS)
    assert_same_rows(
        lake.zone.read_snapshot(PAYMENTS).select("order_id"), [("o1",), ("o2",)]
    )


def test_review_is_deduplicated_across_lf_and_crlf_files(lake):
    for date_index, line_ending in enumerate(["", "\r"]):
        lake.load(
            date_index, REVIEWS, f'r1,o1,5,"x\r\ny\nz",,{NOON},{NOON}{line_ending}'
        )
    assert lake.column(REVIEWS, "review_comment_title") == ["x\r\ny\nz"]


def test_compacted_partitions_contain_loaded_orders(spark, awkward_dir, empty_dir):
    for data_dir in (awkward_dir, empty_dir):
        partition_stats = collect_rows(queries.compact_orders_by_month(spark, data_dir))
        assert_same_rows(
            partition_stats,
            [
                (*row, 1)
                for row in run_reference_sql(
                    data_dir, load_sql("stored_orders_by_month")
                )
            ],
        )


def test_upsert_is_idempotent_and_handles_out_of_order_batches(
    spark, tmp_path, awkward_dir
):
    source = SourceTables(spark, awkward_dir)
    target = KeyedTable(spark, str(tmp_path), "order_id")
    seed_current_orders(target, source.orders)
    for load_date in [
        LOAD_DATES[1],
        date(2018, 11, 1),
        LOAD_DATES[0],
        LOAD_DATES[2],
        LOAD_DATES[1],
    ]:
        upsert_orders(target, source.batch_records, load_date)
    assert_same_rows(
        target.read(), run_reference_sql(awkward_dir, load_sql("orders_upsert"))
    )


def test_reverting_to_previous_address_creates_new_version(spark):
    files = [
        (LOAD_DATES[0], CUSTOMERS, ["c1,u1,1,Cair,AA", "c1,u2,1,Bree,AA"]),
        (LOAD_DATES[1], CUSTOMERS, ["c1,u3,1,Bree,AA"]),
    ]
    records = make_df(
        spark,
        BATCH_RECORDS,
        batch_rows(*files, (LOAD_DATES[2], CUSTOMERS, ["c1,u1,,,"])),
    )
    customers = make_df(spark, CUSTOMERS, [("c1", "u1")]).to(
        text_schema(CUSTOMERS.columns)
    )
    assert_same_rows(
        address_history(customers, records).select(
            "version", "customer_city", "valid_from", "valid_to"
        ),
        [
            (1, None, None, LOAD_DATES[0]),
            (2, "Bree", LOAD_DATES[0], LOAD_DATES[2]),
            (3, None, LOAD_DATES[2], None),
        ],
    )


def test_fact_table_is_overwritten_and_queryable_with_sql(spark, tmp_path, awkward_dir):
    for data_dir in (
        awkward_dir,
        write_tables(tmp_path, {ORDERS: [("o1", "unknown")]}),
    ):
        build_order_fact_table(SourceTables(spark, data_dir), "facts_under_test")
    assert collect_rows(
        spark.sql("SELECT order_id, line_count, paid FROM facts_under_test")
    ) == [("o1", 0, 0)]


def test_sample_contains_ten_percent_of_each_month_with_all_related_rows(
    spark, sample_dir, awkward_dir
):
    related_counts_sql = """
        SELECT order_id, customer_id,
               (SELECT count(*) FROM order_items WHERE order_id = o.order_id),
               (SELECT count(*) FROM order_payments WHERE order_id = o.order_id),
               (SELECT count(*) FROM order_reviews WHERE order_id = o.order_id)
        FROM shop_orders o
    """
    monthly_ids_sql = "SELECT list(order_id) FROM shop_orders GROUP BY ROLLUP (date_trunc('month', order_purchase_timestamp))"

    def check_sample(data_dir):
        sample = collect_rows(queries.order_sample_extract(spark, data_dir))
        sampled_ids = {row[0] for row in sample}
        assert_same_rows(
            sample,
            [
                row
                for row in run_reference_sql(data_dir, related_counts_sql)
                if row[0] in sampled_ids
            ],
        )
        for (order_ids,) in run_reference_sql(data_dir, monthly_ids_sql):
            assert (
                abs(len(sampled_ids.intersection(order_ids)) - len(order_ids) / 10)
                <= 1.5 * len(order_ids) ** 0.5 + 1
            )

    run_concurrently(spark, check_sample, [sample_dir, awkward_dir])


def test_sample_is_stable_when_orders_are_added_and_excludes_orphan_rows(
    spark, tmp_path
):
    def sample_order_ids(count):
        ids = [f"o{number}" for number in range(300)]
        tables = {
            ORDERS: [(i, i) for i in ids[:count]],
            ORDER_ITEMS: [(i,) for i in ids],
            CUSTOMERS: [(i, "u") for i in ids],
        }
        source = SourceTables(spark, write_tables(tmp_path / f"source{count}", tables))
        extract = extract_sample(source, str(tmp_path / f"extract{count}"))
        orders, order_items, customers = (
            {row[0] for row in collect_rows(extract[t])}
            for t in (ORDERS, ORDER_ITEMS, CUSTOMERS)
        )
        assert orders and orders == order_items == customers
        return orders

    assert sample_order_ids(150) == {
        order_id for order_id in sample_order_ids(300) if int(order_id[1:]) < 150
    }
