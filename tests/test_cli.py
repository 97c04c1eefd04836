"""End-to-end tests that run the scheduled jobs through the CLI, as an operator would."""

from __future__ import annotations

import json

import pytest

from orderloom.cli import main
from orderloom.equivalent_sql import load_sql
from orderloom.reports.feed import read_published_measures
from orderloom.reports.publishing import DASHBOARD_VARIANT
from orderloom.schema import GEOLOCATION, ORDER_ITEMS, ORDERS, RAW_TABLES, SELLERS
from orderloom.sources.batches import land_records
from orderloom.sources.stored_table import StoredTable
from orderloom.sources.tables import SourceTables
from tests.support import assert_same_rows, collect_rows, run_reference_sql


def test_refresh_applies_shop_settings_and_is_idempotent(spark, tmp_path):
    files = {
        "customers": "c,u,1,Alba,AA",
        "orders": "o,c,delivered,2016-11-05 10:00:00",
    }
    (tmp_path / "dated/2018-09-15").mkdir(parents=True)
    for name, record in files.items():
        (tmp_path / f"dated/2018-09-15/{name}.csv").write_text(f"header\n{record}\n")
    zones = [
        str(tmp_path / name) for name in ("dated", "processed", "presentation", "feed")
    ]
    snapshots = []
    for _ in range(2):
        main(
            [
                "refresh",
                *zones,
                "2018-09-15",
                "--min-city-orders",
                "1",
                "--first-month",
                "2016-10",
                "--by-leader",
            ]
        )
        snapshots.append(
            {
                path.stem: json.loads(path.read_text())
                for path in (tmp_path / "feed").glob("*.json")
            }
        )
    assert (
        snapshots[0] == snapshots[1] and snapshots[0]["kpis"]["number_of_orders"] == 1
    )
    assert [
        record["customer_city"]
        for record in snapshots[0][DASHBOARD_VARIANT.delivery]["data"]
    ] == ["Alba"]

    main(["catalog", zones[1], "--table", "catalog_under_test"])
    assert {
        row["table_name"] for row in spark.table("catalog_under_test").collect()
    } == {"customers", "shop_orders"}


def test_screen_accepts_or_quarantines_each_record_exactly_once(
    spark, awkward_dir, tmp_path
):
    main(["screen", awkward_dir, str(tmp_path)])
    accepted = {
        table: spark.read.parquet(str(tmp_path / "accepted" / table.name))
        for table in RAW_TABLES
    }
    quarantined = dict(
        collect_rows(
            spark.read.parquet(str(tmp_path / "quarantine")).select(
                "record_id", "record_text"
            )
        )
    )
    source_records = dict(
        run_reference_sql(
            awkward_dir, "SELECT record_id, record_text FROM batch_records"
        )
    )

    accepted_ids = [
        row["record_id"] for df in accepted.values() for row in df.collect()
    ]
    assert (
        sorted([*accepted_ids, *quarantined]) == sorted(source_records)
        and quarantined.items() <= source_records.items()
    )
    parsed_items = run_reference_sql(awkward_dir, load_sql("line_records"))
    assert_same_rows(
        accepted[ORDER_ITEMS],
        [row for row in parsed_items if row[0] not in quarantined],
    )


def test_stream_lines_is_idempotent(spark, awkward_dir, tmp_path):
    landing_zone = land_records(
        SourceTables(spark, awkward_dir).batch_records,
        str(tmp_path / "dated"),
        [ORDER_ITEMS],
    )
    items_table = StoredTable(spark, str(tmp_path / "lines"))
    for _ in range(2):
        main(["stream-lines", landing_zone.root, items_table.path])
    assert_same_rows(
        items_table.read(),
        run_reference_sql(awkward_dir, load_sql("stream_item_ingest")),
    )


def test_missing_zone_raises_file_not_found(spark, tmp_path):
    missing_dir = str(tmp_path / "mistyped")
    target_dir = str(tmp_path / "target")
    with pytest.raises(FileNotFoundError):
        main(["incremental-load", missing_dir, target_dir, "2018-09-15"])
    with pytest.raises(FileNotFoundError):
        main(["publish", missing_dir, target_dir, "--zone", "incremental"])


def test_query_writes_full_result(spark, awkward_dir, tmp_path):
    main(["query", "orders_per_day", awkward_dir, "--output", str(tmp_path / "result")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        run_reference_sql(awkward_dir, load_sql("orders_per_day")),
    )
