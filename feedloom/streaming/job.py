"""Base classes for Structured Streaming jobs."""

import logging
from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedloom.errors import InputError
from feedloom.scratch import temporary_scratch
from feedloom.sinks.tables import UpsertTable
from feedloom.storage import Location

log = logging.getLogger(__name__)

DEFAULT_INTERVAL_SECONDS = 50

_NUMBERED_FOLDERS_GLOB = "{*,*/*,*/*/*}/{batch_id,version}=*"


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and outputs under one directory.

    Outputs are keyed by batch ID, so writes are idempotent: a batch replayed after a restart overwrites its previous
    attempt. Batch IDs come from the checkpoint, so the checkpoint and outputs must be kept or deleted together.
    """

    def __init__(self, output: Location):
        self.output = output

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process a non-empty micro-batch and write its output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, stream: DataFrame, interval_seconds: int = DEFAULT_INTERVAL_SECONDS
    ) -> StreamingQuery:
        """Start a query that triggers a micro-batch every `interval_seconds` until it is stopped."""
        return (
            self._writer(stream)
            .trigger(processingTime=f"{interval_seconds} seconds")
            .start()
        )

    def drain(self, stream: DataFrame) -> Self:
        """Process all currently available data, then stop."""
        self._writer(stream).trigger(availableNow=True).start().awaitTermination()
        return self

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        checkpoint = self.output / "checkpoint"
        if (
            not checkpoint.exists()
            and (self.output / _NUMBERED_FOLDERS_GLOB).count_matches()
        ):
            raise InputError(
                f"{self.output.path} holds batches but no checkpoint; a new stream would overwrite them"
            )
        return stream.writeStream.option(
            "checkpointLocation", checkpoint.path
        ).foreachBatch(self._handle)

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        if self._is_empty(batch):
            log.info("batch %d of %s is empty", batch_id, self.output.path)
            return
        with temporary_scratch():
            self.process(batch, batch_id)
        log.info("batch %d of %s is stored", batch_id, self.output.path)

    def _is_empty(self, batch: DataFrame) -> bool:
        return batch.isEmpty()


class RunningAggregateJob(StreamJob):
    """A stateful aggregation that upserts its updated rows into a table after each micro-batch."""

    key: str
    schema: str

    def __init__(self, output: Location):
        super().__init__(output)
        self._table = UpsertTable(output / "table", self.schema, self.key)

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Aggregate the stream by `key`, returning the columns in `schema`."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self._table.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return super()._writer(self.aggregate(stream)).outputMode("update")

    def _is_empty(self, batch: DataFrame) -> bool:
        # Skip isEmpty(): state is only committed once every partition of the batch has been fully consumed.
        return False
