"""Incrementally load date-partitioned CSV batches into the processed zone.

Fact tables are insert-only: a row is appended unless it matches one stored before its batch, and existing rows
are never updated. Catalogue tables are fully refreshed. Every target is a `ParquetTable`, so other tools can read
it, loads can continue a zone those tools wrote, and a failed load can be retried for the same date.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.lifecycle import (
    APPROVED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    DELIVERED_AT,
    day_of,
)
from orderloom.operators.unseen import find_new_rows
from orderloom.plans import curation
from orderloom.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PROCESSED_TABLES,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TRANSLATION,
    Table,
)
from orderloom.session import run_concurrently
from orderloom.sources.batches import DatedFiles
from orderloom.sources.csv_files import (
    csv_path,
    resolve_input_path,
    read_text,
    read_typed,
    text_schema,
    write_csv,
)
from orderloom.sources.plain_table import DateFilter, ParquetTable, WriteRecord
from orderloom.sources.stored_table import APPEND, REPLACE
from orderloom.sources.tables import empty_table_frame
from orderloom.storage import Location

log = logging.getLogger(__name__)

_SNAPSHOT_MARKER_PREFIX = "_shows-"


@dataclass(frozen=True)
class LoadRule:
    """Incremental load configuration for one table.

    `prepare` transforms the batch, along with the `companions` batches of the same date, into the rows to write.
    Rows with no existing match on the `match_on` columns are appended; without `match_on` the table is replaced.
    `dated_by` is a timestamp column in `match_on` that partitions the table by month. Matching rows share that
    timestamp, so a batch only needs to be compared with the partitions it touches, however old they are.
    """

    prepare: Callable[..., DataFrame] = curation.unchanged
    match_on: Sequence[str] = ()
    companions: Sequence[Table] = ()
    dated_by: str | None = None


LOAD_RULES = {
    CUSTOMERS: LoadRule(match_on=["customer_id"]),
    # The carrier timestamp is not in the match key, so correcting it alone does not append a new row.
    ORDERS: LoadRule(
        curation.keep_delivered,
        [
            "order_id",
            "customer_id",
            "order_status",
            PURCHASED_AT,
            APPROVED_AT,
            DELIVERED_AT,
            ESTIMATED_DELIVERY_AT,
        ],
        dated_by=PURCHASED_AT,
    ),
    ORDER_ITEMS: LoadRule(
        curation.with_total_price, ORDER_ITEMS.columns, dated_by="shipping_limit_date"
    ),
    PAYMENTS: LoadRule(match_on=PAYMENTS.columns),
    # The review message is not in the match key, so editing it alone does not append a new row.
    REVIEWS: LoadRule(
        match_on=[name for name in REVIEWS.columns if name != "review_comment_message"],
        dated_by="review_creation_date",
    ),
    PRODUCTS: LoadRule(curation.english_catalogue, companions=[TRANSLATION]),
    SELLERS: LoadRule(),
}


@dataclass(frozen=True)
class LoadOutcome:
    """Result of loading one table for one date. `action` is 'skipped', 'first_load', 'appended' or 'replaced'."""

    SCHEMA = "load_date date, table_name string, action string, rows_read bigint, rows_written bigint, rows_after bigint"

    load_date: date
    table_name: str
    action: str
    rows_read: int
    rows_written: int
    rows_after: int


def _get_appends_after(
    writes: Sequence[WriteRecord], draft_id: str
) -> Sequence[WriteRecord]:
    """Return the writes after `draft_id`, or an empty list if it is unknown or any later write is not an append."""
    later_writes = next(
        (
            writes[index + 1 :]
            for index, write in enumerate(writes)
            if write.draft == draft_id
        ),
        [],
    )
    return later_writes if all(write.kind == APPEND for write in later_writes) else []


class IncrementalZone:
    """Manages the tables at `<root>/<table>` and their CSV snapshots at `<root>/<table>.csv`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._targets: dict[Table, ParquetTable] = {}

    def target(self, table: Table) -> ParquetTable:
        """Resolve the target table by name, falling back to its alias if only the alias exists."""
        if table not in self._targets:
            names = filter(None, (table.name, table.alias))
            primary, *aliases = [
                ParquetTable(
                    self.spark, f"{self.root}/{name}", LOAD_RULES[table].dated_by
                )
                for name in names
            ]
            self._targets[table] = next(
                (alias for alias in aliases if not primary.exists() and alias.exists()),
                primary,
            )
        return self._targets[table]

    def read(self, table: Table, since: date | None = None) -> DataFrame:
        """Read the table, or return an empty DataFrame if it is missing. `since` prunes earlier monthly partitions."""
        target = self.target(table)
        date_filter = DateFilter([(since, date.max)]) if since else None
        return target.read(date_filter) if target.exists() else self._no_rows(table)

    def _no_rows(self, table: Table) -> DataFrame:
        rule = LOAD_RULES[table]
        return rule.prepare(
            *[
                empty_table_frame(self.spark, source)
                for source in (table, *rule.companions)
            ]
        )

    def seed(self, table: Table, *sources: DataFrame) -> None:
        """Seed a table with data predating the first batch. `sources` are its typed rows, then its companions'."""
        if self.target(table).exists():
            raise ValueError(f"{table.name} has been loaded already")
        self.target(table).append(
            LOAD_RULES[table].prepare(*sources), date.min, regroup=False
        )

    def load(
        self, files: DatedFiles, table: Table, load_date: date, null_safe: bool = True
    ) -> LoadOutcome:
        """Load the batch for `load_date` into one table. See `find_new_rows` for `null_safe`."""
        rule = LOAD_RULES[table]
        target = self.target(table)
        target_existed = target.exists()
        rows_before = target.row_count()
        batch_df, *companion_dfs = [
            files.read(load_date, source) for source in (table, *rule.companions)
        ]
        is_stale_catalogue = not rule.match_on and any(
            write.label > str(load_date) for write in target.history()
        )
        if is_stale_catalogue or any(df is None for df in (batch_df, *companion_dfs)):
            return LoadOutcome(load_date, table.name, "skipped", 0, 0, rows_before)

        batch_df.persist()
        try:
            # Dates have bounded cardinality, so the distinct values are safe to collect to the driver.
            date_col = (
                day_of(rule.dated_by) if rule.dated_by else F.lit(None).cast("date")
            )
            rows_read, rows_with_date, dates = batch_df.agg(
                F.count("*"), F.count(date_col), F.collect_set(date_col)
            ).first()
            output_df = rule.prepare(batch_df, *companion_dfs)
            if not rule.match_on:
                rows_written = target.replace(output_df, load_date).rows
                return LoadOutcome(
                    load_date,
                    table.name,
                    "replaced",
                    rows_read,
                    rows_written,
                    rows_written,
                )
            if target_existed:
                date_filter = (
                    DateFilter.around(dates + [None] * (rows_with_date < rows_read))
                    if rule.dated_by
                    else None
                )
                output_df = find_new_rows(
                    output_df,
                    target.read(date_filter),
                    rule.match_on,
                    null_safe,
                    rows_read,
                )
            rows_written = target.append(output_df, load_date, rows_read).rows
            action = "appended" if target_existed else "first_load"
            return LoadOutcome(
                load_date,
                table.name,
                action,
                rows_read,
                rows_written,
                rows_before + rows_written,
            )
        finally:
            batch_df.unpersist()

    def export_snapshot(self, table: Table) -> None:
        """Export the full table as a CSV snapshot with headers, unless the snapshot is already up to date.

        If there have only been appends since the last export, they are added as new part files; otherwise the
        snapshot is rewritten. The previous snapshot is moved only once the new part files are fully staged,
        so readers never see a partially updated snapshot.
        """
        target = self.target(table)
        if not target.exists():
            return
        changes = [
            write for write in target.history() if write.rows or write.kind == REPLACE
        ]
        # Without a write log, the directory size is the only way to detect a change.
        marker = f"{_SNAPSHOT_MARKER_PREFIX}{changes[-1].draft if changes else Location(self.spark, target.path).size()}"
        snapshot_dir = Location(self.spark, csv_path(self.root, table.name))
        if (snapshot_dir / marker).exists():
            return
        previous_marker = next(
            (
                name
                for name in snapshot_dir.names()
                if name.startswith(_SNAPSHOT_MARKER_PREFIX)
            ),
            "",
        )
        appends = _get_appends_after(
            changes, previous_marker.removeprefix(_SNAPSHOT_MARKER_PREFIX)
        )
        export_df = target.read_appended(appends) if appends else target.read()
        staging_dir = target.new_side_folder()
        previous_dir = target.new_side_folder()
        write_csv(export_df.select(*self._no_rows(table).columns), staging_dir.uri)
        if snapshot_dir.exists():
            snapshot_dir.move_to(previous_dir)
        if appends:
            for name in staging_dir.visible_names():
                (staging_dir / name).move_to(previous_dir / name)
            (previous_dir / previous_marker).move_to(previous_dir / marker)
            previous_dir.move_to(snapshot_dir)
        else:
            (staging_dir / marker).create_marker()
            staging_dir.move_to(snapshot_dir)

    def read_snapshot(self, table: Table) -> DataFrame:
        """Refresh the snapshot if stale and read it as strings. Return an empty DataFrame if the table is missing."""
        self.export_snapshot(table)
        empty_df = self._no_rows(table)
        if not self.target(table).exists():
            return empty_df.to(text_schema(empty_df.columns))
        return read_text(self.spark, csv_path(self.root, table.name), empty_df.columns)


def incremental_load(
    spark: SparkSession,
    raw_root: str,
    processed_root: str,
    load_dates: date | Sequence[date],
    tables: Sequence[Table] = PROCESSED_TABLES,
    null_safe: bool = True,
    snapshots: bool = True,
    single_line: Collection[Table] = (),
) -> list[LoadOutcome]:
    """Load `<raw_root>/<load_date>/<table>.csv` for one date, or for several in ascending order.

    Tables load concurrently. Each snapshot is exported once, after the table's last load date.
    See `DatedFiles` for `single_line`.
    """
    if not Location(spark, raw_root).exists():
        raise FileNotFoundError(f"there is no raw zone at {raw_root}")
    Location(spark, processed_root).make_folder()
    files = DatedFiles(spark, raw_root, single_line)
    zone = IncrementalZone(spark, processed_root)
    dates = [load_dates] if isinstance(load_dates, date) else sorted(load_dates)

    def load_table(table: Table) -> list[LoadOutcome]:
        outcomes = []
        for load_date in dates:
            outcomes.append(zone.load(files, table, load_date, null_safe))
            log.info("%s", outcomes[-1])
        if snapshots:
            zone.export_snapshot(table)
        return outcomes

    outcomes_per_table = run_concurrently(spark, load_table, tables)
    return [
        outcome
        for date_outcomes in zip(*outcomes_per_table)
        for outcome in date_outcomes
    ]


def seed_from_raw_zone(
    spark: SparkSession,
    raw_root: str,
    processed_root: str,
    tables: Sequence[Table] = PROCESSED_TABLES,
) -> None:
    """Seed the incremental zone from a full export at `<raw_root>/<table>.csv`, as the baseline for later batches.

    Existing tables are skipped, so an interrupted run is safe to retry.
    """
    zone = IncrementalZone(spark, processed_root)

    def seed_table(table: Table) -> None:
        sources = (table, *LOAD_RULES[table].companions)
        zone.seed(
            table,
            *[
                read_typed(spark, resolve_input_path(spark, raw_root, source), source)
                for source in sources
            ],
        )

    run_concurrently(
        spark,
        seed_table,
        [table for table in tables if not zone.target(table).exists()],
    )
