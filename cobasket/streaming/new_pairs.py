"""Streaming deduplication of ``key,item`` pairs from incoming CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cobasket.streaming.runner import start, use_rocksdb_state_store


class DistinctPairTable:
    """An append-only table of distinct pairs."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def start(self, pairs: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that deduplicates and stores ``basket_id`` and ``item`` pairs.

        Duplicates can arrive arbitrarily late, so a watermark cannot be used. The state grows as
        large as the table, so it is kept on disk rather than on the executor heap.
        """
        deduplicated = pairs.dropDuplicates(["basket_id", "item"])
        writer = deduplicated.writeStream.format("parquet").option(
            "path", f"{self.folder}/pairs"
        )
        with use_rocksdb_state_store(self.spark):
            return start(writer, self.folder, interval)

    def pairs(self) -> DataFrame:
        """Return the pairs from all committed batches."""
        reader = self.spark.read.schema("basket_id string, item string")
        return reader.parquet(f"{self.folder}/pairs")
