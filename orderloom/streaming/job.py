"""Streaming writes to a stored table, with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.frames import empty_frame
from orderloom.session import scoped_settings
from orderloom.sources.stored_table import StoredTable

# Keep unbounded state on disk in RocksDB. Changelog checkpointing uploads only each micro-batch's changes.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A stream, its target table, and a `store` callback that writes each micro-batch as one labelled commit.

    The checkpoint is stored in the target directory, so the two cannot be mismatched. Commits are labelled
    with the batch ID, which makes writes idempotent when Spark retries a micro-batch after a failure.

    `state_partitions` is fixed on the first run and defaults to the session's shuffle partition count.
    """

    rows: DataFrame
    output_mode: str
    target: StoredTable
    store: Callable[[DataFrame, str], object]
    large_state: bool = False
    state_partitions: int | None = None

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if self.target.has_label(label):
            # Already committed, but the micro-batch must still execute for Spark to checkpoint its state.
            batch_df.write.save(format="noop", mode="append")
        else:
            self.store(batch_df, label)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start a query that triggers every `interval` (e.g. "1 minute") or, if unset, stops after available data."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_once)
            .trigger(**trigger)
        )
        settings = dict(_LARGE_STATE_SETTINGS) if self.large_state else {}
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with scoped_settings(self.rows.sparkSession, settings):
            return writer.start(checkpointLocation=f"{self.target.path}/_checkpoint")

    def catch_up(self) -> None:
        """Resume from the checkpoint and block until all available data is committed."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def result(self) -> DataFrame:
        """Read the target table, initializing it from an empty batch if needed. The job must not be running."""
        if not self.target.exists():
            self.store(empty_frame(self.target.spark, self.rows.schema), "empty")
        return self.target.read()
