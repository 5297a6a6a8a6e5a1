"""Streaming jobs that write to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.scratch import scratch_scope
from tallyhouse.session import temporary_settings
from tallyhouse.sources.store import Delivery, Store, Update


@dataclass(frozen=True)
class StreamJob:
    """A job that commits ``apply(update, batch_df)`` for each micro-batch of ``stream``.

    Spark retries interrupted batches. The batch ID is committed together with the batch's changes,
    so retries are idempotent. The checkpoint lives inside the store to keep batch IDs in sync with
    the tables. A streaming aggregation emits updated rows and splits its state across
    ``state_partitions`` partitions, each of which writes one file per batch.
    """

    name: str
    stream: DataFrame
    store: Store
    apply: Callable[[Update, DataFrame], None]
    state_partitions: int | None = None

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger. It runs until stopped."""
        return self._start(processingTime=every)

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self._start(availableNow=True).awaitTermination()

    def _start(self, **trigger_options) -> StreamingQuery:
        writer = self.stream.writeStream.outputMode("update").foreachBatch(self._commit)
        writer = writer.option(
            "checkpointLocation", self.store.root / f"_streams/{self.name}"
        )
        shuffle_conf = {"spark.sql.shuffle.partitions": self.state_partitions}
        with temporary_settings(
            self.stream.sparkSession, shuffle_conf if self.state_partitions else {}
        ):
            return writer.trigger(**trigger_options).start()

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        delivery = Delivery(f"stream:{self.name}", batch_id)
        if self.store.has_applied(delivery):
            # Force evaluation: streaming state only advances when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.store.spark), self.store.update(delivery) as update:
            self.apply(update, batch_df)


@dataclass(frozen=True)
class IdempotentJob(StreamJob):
    """A job whose ``apply(store, batch_df)`` is idempotent and manages its own commits."""

    apply: Callable[[Store, DataFrame], None]

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.store.spark):
            self.apply(self.store, batch_df)
