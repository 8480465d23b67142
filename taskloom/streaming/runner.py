"""Run Structured Streaming queries that write to a `Store` with exactly-once semantics."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskloom.functions.times import as_utc, from_micros, timestamp_literal
from taskloom.functions.values import union_with_label
from taskloom.scratch import materialize, scratch_scope
from taskloom.sources.layout import Table
from taskloom.sources.store import Store
from taskloom.sources.versions import ConcurrentUpdateError


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    interval          Processing-time trigger interval, such as "1 minute". If set, the query runs
                      indefinitely. By default it processes the available files and stops.
    files_per_batch   Maximum files per input in one batch; the rest are left for later batches.
    """

    interval: str | None = None
    files_per_batch: int = 1000


AVAILABLE_NOW = TriggerConfig()


class StreamRunner:
    """Manage the inputs, checkpoint and micro-batches of one query that writes to a store."""

    def __init__(self, name: str, store: Store, pace: TriggerConfig):
        self.name = name
        self.store = store
        self.pace = pace

    def read(self, table: str, spread: bool = False) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return self.store.inputs.stream(table, self.pace.files_per_batch, spread)

    def clock(self, as_of: datetime) -> datetime:
        """Return the batch time: the wall clock if a trigger interval is set, otherwise `as_of`."""
        return datetime.now(UTC) if self.pace.interval else as_of

    def hold_back(self, table: Table, incoming: DataFrame, now: datetime) -> DataFrame:
        """Return the incoming and buffered rows that are due, and buffer the rest in `table`.

        The table must be partitioned by the day of the due time, so future partitions are pruned.
        """
        is_due = F.col(table.partitioning.time_column) <= timestamp_literal(now)
        today = as_utc(now).date().isoformat()
        incoming = incoming.select(table.columns)
        released = self.store.read(
            table, lambda partition: partition[0] <= today
        ).where(is_due)
        self.store.merge(
            table,
            union_with_label(
                {"I": incoming.where(~is_due), "D": released}, "operation"
            ),
        )
        return incoming.where(is_due).unionByName(released)

    def advance_clock(self, batch_df: DataFrame, time_column: str) -> datetime:
        """Update and return the maximum event time seen so far. It is published with the batch."""
        clock_key = f"{self.name}.clock"
        max_event_time = F.greatest(
            F.max(F.unix_micros(time_column)), F.lit(self.store.marks.get(clock_key))
        )
        self.store.marks[clock_key] = batch_df.select(max_event_time).first()[0]
        return from_micros(self.store.marks[clock_key])

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame], None],
        output_mode: str = "append",
    ) -> None:
        """Call `process_batch` on each non-empty batch and publish its changes as one version."""

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                # Materializing the batch advances the streaming state exactly once, even on replay.
                # Read it back in the job's own session, because stateful queries disable adaptive
                # query execution in theirs.
                materialized_df = materialize(batch_df, self.store.spark)
                if not materialized_df.isEmpty():
                    self._publish_once(batch_id, lambda: process_batch(materialized_df))

        interval = self.pace.interval
        query = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self.store.root}/_checkpoints/{self.name}")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(on_batch)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _publish_once(self, batch_id: int, apply_changes: Callable[[], None]) -> None:
        """Publish a batch's changes together with its id, unless it was already published.

        Spark replays the last batch after a restart, and the stored id shows whether it was
        committed. If another job publishes first, the batch is retried on top of that version.
        """
        last_batch_key = f"{self.name}.last_batch"
        self.store.reload()
        if batch_id < self.store.marks.get(last_batch_key, -1):
            raise RuntimeError(
                f"the checkpoint of {self.name} is older than its tables"
            )
        while batch_id > self.store.marks.get(last_batch_key, -1):
            apply_changes()
            self.store.marks[last_batch_key] = batch_id
            with suppress(ConcurrentUpdateError):
                self.store.publish()
            self.store.reload()
