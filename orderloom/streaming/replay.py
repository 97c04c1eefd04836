"""Backfill a streaming job by replaying static tables in several input batches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.schema import Table
from orderloom.sources.batches import DatedFiles, land_records
from orderloom.storage import Location
from orderloom.streaming.job import StreamJob
from orderloom.workspace import create_temp_folder

DEFAULT_DELIVERY_COUNT = 3
_BYTES_PER_STATE_PARTITION = 256 * 2**20


@dataclass(frozen=True)
class ReplayFeed:
    """A file stream that reads from `inbox`, and the staged directories to move there for each input batch."""

    stream: DataFrame
    waiting: Location
    inbox: Location
    deliveries: Sequence[Sequence[str]]

    def deliver(self, batch_index: int) -> None:
        for name in self.deliveries[batch_index]:
            (self.waiting / name).move_to(self.inbox / name)


def _split_into_chunks(names: Sequence[str], num_chunks: int) -> list[Sequence[str]]:
    """Split sorted names into contiguous chunks of nearly equal size."""
    return [
        names[len(names) * i // num_chunks : len(names) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


def build_table_feed(
    df: DataFrame, num_batches: int = DEFAULT_DELIVERY_COUNT
) -> ReplayFeed:
    """Build a feed that hash-partitions rows into batches of Parquet files, so they arrive out of order."""
    spark = df.sparkSession
    staging_dir = Location(spark, create_temp_folder(spark, "waiting")) / "rows"
    input_dir = Location(spark, create_temp_folder(spark, "inbox"))
    batch_index = F.pmod(F.xxhash64(*df.columns), F.lit(num_batches))
    df.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
        staging_dir.uri
    )
    stream = (
        spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir.uri)
    )
    partitions = [name for name in staging_dir.names() if name.startswith("delivery=")]
    return ReplayFeed(
        stream, staging_dir, input_dir, _split_into_chunks(partitions, num_batches)
    )


def build_dated_file_feed(
    records: DataFrame, table: Table, num_batches: int = DEFAULT_DELIVERY_COUNT
) -> ReplayFeed:
    """Build a feed that replays one table's dated CSV files in load date order."""
    spark = records.sparkSession
    staging_dir = Location(spark, create_temp_folder(spark, "waiting"))
    input_dir = Location(spark, create_temp_folder(spark, "inbox"))
    date_dirs = [
        str(load_date)
        for load_date in land_records(records, staging_dir.uri, [table]).load_dates()
    ]
    return ReplayFeed(
        DatedFiles(spark, input_dir.uri).stream(table),
        staging_dir,
        input_dir,
        _split_into_chunks(date_dirs, num_batches),
    )


def replay(job: StreamJob, *feeds: ReplayFeed) -> DataFrame:
    """Replay input batches one at a time, restarting the job from its checkpoint for each. Return the final table."""
    if job.large_state and not job.state_partitions:
        estimated_partitions = (
            sum(feed.waiting.size() for feed in feeds) // _BYTES_PER_STATE_PARTITION
        )
        job = replace(
            job,
            state_partitions=max(
                estimated_partitions, job.target.spark.sparkContext.defaultParallelism
            ),
        )
    for batch_index in range(len(feeds[0].deliveries)):
        for feed in feeds:
            feed.deliver(batch_index)
        job.catch_up()
    return job.result()
