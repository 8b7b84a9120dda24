"""Utilities for starting checkpointed streaming queries."""

from abc import ABC, abstractmethod
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cobasket.execution.lineage import scratch_tables
from cobasket.execution.settings import unless_set

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class MicroBatchJob(ABC):
    """Base class for jobs that merge each micro-batch into tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, as Spark replays it after a failure."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query on ``stream_df``; see :func:`start` for ``interval``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_tables(self.spark):
                self.absorb(batch_df, batch_id)

        return start(
            stream_df.writeStream.foreachBatch(process_batch), self.folder, interval
        )


def start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a query triggered every ``interval`` (e.g. "1 minute"), or ``availableNow`` if None."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager:
    """Use RocksDB for queries started in this context, unless a provider is already configured."""
    return unless_set(spark, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
