"""Incremental frequent itemset mining over all receipts in the point-of-sale scan stream."""

from pyspark.sql import DataFrame, SparkSession

from cobasket.mining.baskets import Baskets
from cobasket.mining.support import MinSupport
from cobasket.stores.itemset_store import ItemsetStore
from cobasket.streaming.runner import MicroBatchJob


class RunningItemsets(MicroBatchJob):
    """Maintains an exact table of the frequent itemsets, updated after every batch of scans."""

    def __init__(self, spark: SparkSession, folder: str, support: MinSupport) -> None:
        super().__init__(spark, folder)
        self._store = ItemsetStore(spark, self.folder, support)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the scans into their receipts, which may span multiple batches."""
        self._store.absorb(Baskets.of(batch_df, "receipt_id", "sku").rows, batch_id)

    def itemsets(self) -> DataFrame:
        """Return each frequent ``itemset`` with its ``size`` and ``support``."""
        return self._store.itemsets()
