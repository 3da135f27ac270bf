"""Base class for streaming tables: checkpointing, triggers and idempotent micro-batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from handmill.session import limit_listing_parallelism, temporary_settings
from handmill.storage.scratch import scratch_block
from handmill.storage.warehouse import LIVE, Warehouse

_BATCHES_PER_COMPACTION = 100

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_STORE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


class LiveTable(ABC):
    """A warehouse table updated incrementally from one or more streams.

    Spark replays an uncommitted batch after a restart. Batch labels are stable across retries, and
    tables skip writes whose label is already committed, which gives exactly-once semantics.
    """

    layer = LIVE
    name: str
    # Input table names, in the order their streams are passed to `start`.
    inputs: tuple[str, ...] = ("api_events",)
    # Required input columns; empty means all columns.
    columns: tuple[str, ...] = ()
    # Upsert key columns; empty for an append-only table.
    key: tuple[str, ...] = ()
    # Optional time column that batches use to look up existing rows.
    clustered_by: str | None = None

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        if self.key:
            self.table = warehouse.keyed_table(
                self.layer, self.name, self.key, self.clustered_by
            )
        else:
            self.table = warehouse.table(self.layer, self.name, self.clustered_by)
        # Subclasses register any additional tables they write to.
        self.all_tables = [self.table]

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the stream whose batches go to `apply`. Defaults to the single input stream."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Apply one micro-batch to the underlying tables."""

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self.table.read()

    def compact(self) -> list[str]:
        """Compact all underlying tables and return the superseded directories."""
        existing_tables = [table for table in self.all_tables if table.exists()]
        for table in existing_tables:
            table.compact()
        return [path for table in existing_tables for path in table.superseded()]

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint.

        `every` sets the trigger interval; without it, the query processes available data and stops.
        `partitions` overrides the session's shuffle partition count for this query. For stateful
        queries, the count cannot be changed after the first run.
        """
        spark = self.warehouse.spark
        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation", self.warehouse.location("_checkpoints", self.name)
            )
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self._run_batch)
        )
        settings = {
            key: spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_STORE_CONF.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        # The query copies the session settings at startup, so they can be restored afterwards.
        with temporary_settings(spark, settings):
            return writer.start()

    def catch_up(self, *streams: DataFrame, partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        with limit_listing_parallelism(self.warehouse.spark):
            self.start(*streams, partitions=partitions).awaitTermination()

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The query ID survives restarts but changes with a new checkpoint, which resets batch IDs.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_block(batch.sparkSession):
            self.apply(batch, f"batch{batch_id}-{query_id}")
        if (batch_id + 1) % _BATCHES_PER_COMPACTION == 0:
            self.compact()
