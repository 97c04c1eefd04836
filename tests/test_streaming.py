"""Tests that streaming jobs update their tables and recover from a failure between a micro-batch write and its checkpoint."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderloom.equivalent_sql import load_sql
from orderloom.reports.queries import build_catalogue
from orderloom.schema import ORDER_ITEMS, ORDERS, REVIEWS
from orderloom.sources.batches import DatedFiles
from orderloom.sources.tables import SourceTables
from orderloom.streaming import jobs
from orderloom.streaming.replay import build_dated_file_feed, build_table_feed
from tests.support import arrow_table, assert_same_rows, run_reference_sql

# Query name -> (factory that builds the input feeds from source tables, job factory).
JOBS = {
    "stream_item_ingest": (
        lambda source: [build_dated_file_feed(source.batch_records, ORDER_ITEMS)],
        jobs.ingest_lines,
    ),
    "stream_orders_per_day": (
        lambda source: [build_table_feed(source.orders)],
        jobs.count_daily_orders,
    ),
    "stream_category_sales": (
        lambda source: [build_table_feed(source.lines)],
        jobs.total_category_sales,
    ),
    "stream_order_status": (
        lambda source: [build_table_feed(source.batch_records)],
        jobs.track_order_status,
    ),
    "stream_review_match": (
        lambda source: [
            build_table_feed(source.orders),
            build_table_feed(source.reviews),
        ],
        jobs.match_reviews,
    ),
    "stream_kpis": (
        lambda source: [build_table_feed(source.batch_records)],
        jobs.count_kpis,
    ),
}


def inject_failure_after_commit(job):
    def store_then_fail(batch_df, label):
        job.store(batch_df, label)
        raise RuntimeError("stopped on purpose")

    return replace(job, store=store_then_fail)


@pytest.mark.parametrize("name", JOBS)
def test_micro_batch_retry_is_idempotent(spark, tmp_path, awkward_dir, name):
    source = SourceTables(spark, awkward_dir)
    make_feeds, make_job = JOBS[name]
    feeds = make_feeds(source)
    static_dfs = (
        [build_catalogue(source)] if make_job is jobs.total_category_sales else []
    )

    for batch_index in range(3):
        for feed in feeds:
            feed.deliver(batch_index)
        job = make_job(*[feed.stream for feed in feeds], *static_dfs, str(tmp_path))
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                inject_failure_after_commit(job).catch_up()
        job.catch_up()
    assert_same_rows(job.result(), run_reference_sql(awkward_dir, load_sql(name)))


def test_running_stream_updates_report_and_counts_late_orders(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = jobs.count_daily_orders(
        spark.readStream.schema(ORDERS.ddl).parquet(str(input_dir)),
        str(tmp_path / "report"),
    )
    query = job.start(interval="100 milliseconds")
    try:
        expected = []
        for day in (date(2018, 8, 1), date(2016, 1, 1)):
            pq.write_table(
                arrow_table(ORDERS, [("o", "c", "delivered", day)] * 2),
                tmp_path / "arriving",
            )
            (tmp_path / "arriving").rename(input_dir / f"{day}.parquet")
            query.processAllAvailable()
            expected.append((day, 2))
            assert_same_rows(job.target.read(), expected)
    finally:
        query.stop()


def test_ingests_plain_dated_files_without_changing_session_config(spark, tmp_path):
    folder = tmp_path / "raw" / "2018-09-15"
    folder.mkdir(parents=True)
    (folder / "order_items.csv").write_text(
        "header\no1,2,p,,,1.5,1\no1,2,p,,,1.50,1.00\n"
    )
    (folder / "sellers.csv").write_text("header\ns1,1,Alba,AA\n")
    original_conf = spark.conf.getAll
    job = jobs.ingest_lines(
        DatedFiles(spark, str(tmp_path / "raw")).stream(ORDER_ITEMS),
        str(tmp_path / "lines"),
    )
    job.catch_up()
    assert_same_rows(job.result().select("order_id", "total_price"), [("o1", 5)])
    assert spark.conf.getAll == original_conf


def test_match_reviews_prunes_and_compacts_state_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(jobs, "ARRIVAL_FILES_PER_MONTH", 2)
    input_dirs = {table: tmp_path / table.name for table in (ORDERS, REVIEWS)}
    for input_dir in input_dirs.values():
        input_dir.mkdir()
    streams = [
        spark.readStream.schema(table.ddl).parquet(str(input_dir))
        for table, input_dir in input_dirs.items()
    ]
    job = jobs.match_reviews(*streams, str(tmp_path / "matches"))

    def ingest_batch(name, table, rows):
        pq.write_table(arrow_table(table, rows), input_dirs[table] / f"{name}.parquet")
        job.catch_up()

    delivery_dates = {"old": "2016-01-31", "between": "2017-01-15", "new": "2018-01-15"}
    ingest_batch(
        "first",
        ORDERS,
        [
            (order_id, "c", "delivered", None, None, None, day)
            for order_id, day in delivery_dates.items()
        ],
    )
    # Corrupt a file in a partition that should be pruned, so any micro-batch that reads it fails.
    (pruned_file,) = tmp_path.glob(
        "matches/_state/arrivals/year_month=2017-01-01/*.parquet"
    )
    pruned_file.write_bytes(b"not parquet")
    answer_dates = {"old": "2016-02-02", "new": "2018-01-16"}
    for review_id in "ab":
        ingest_batch(
            review_id,
            REVIEWS,
            [
                (review_id, order_id, 5, None, None, None, day)
                for order_id, day in answer_dates.items()
            ],
        )
    assert_same_rows(
        job.result().select("order_id", "review_id"),
        [(order_id, r) for order_id in answer_dates for r in "ab"],
    )
    assert (
        len(
            list(
                tmp_path.glob("matches/_state/arrivals/year_month=2018-01-01/*.parquet")
            )
        )
        == 1
    )
