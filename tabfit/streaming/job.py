"""Base classes for streaming jobs with an output directory, checkpointing and exactly-once writes.

No job sets a watermark, because messages arrive up to a month late and none may be dropped. The state
store therefore retains one key per message indefinitely, and uses RocksDB to keep state off the heap.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabfit.session import set_if_missing
from tabfit.sources.committed import KeyedTable

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``folder`` and resumes from them on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer with its sink configured."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` by default."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        set_if_missing(self.spark, STATE_STORE_SETTINGS)
        return (
            self.writer()
            .option("checkpointLocation", f"{self.folder}/position")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        self.start().awaitTermination()
        return self.result()


class UpsertJob(StreamJob):
    """A streaming job that upserts each micro-batch into a table with one row per key."""

    def __init__(self, stream: DataFrame, folder: str, key: Sequence[str]):
        super().__init__(stream.sparkSession, folder)
        self.stream = stream
        self.key = key
        self.table = KeyedTable(self.spark, f"{folder}/table", key, self.combine)

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for a micro-batch. Overrides must scan the batch only once."""
        return batch_df

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Merge existing and incoming rows into one row per key."""

    def writer(self) -> DataStreamWriter:
        return self.stream.writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self.table.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.table.last_version():
            self.table.upsert(self.changes(batch_df), batch_id)
        else:
            # Replayed batch: the job stopped after the table commit but before the checkpoint commit.
            # Skip the upsert, but still consume the rows so that the state store advances.
            batch_df.write.format("noop").mode("append").save()
