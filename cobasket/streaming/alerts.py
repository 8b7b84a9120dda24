"""Alerts for watched itemsets, computed from the point-of-sale scan stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.execution.joins import distinct_keys, lookup, filter_by_keys
from cobasket.execution.lineage import save
from cobasket.execution.ordering import top_n_per_group
from cobasket.mining.baskets import Baskets
from cobasket.mining.coding import totals
from cobasket.mining.containment import match
from cobasket.stores.versioned import VersionedTable
from cobasket.streaming.runner import MicroBatchJob

_ENTRY_SCHEMA = "basket_id long, item string, entered_at timestamp_ntz"
_EARLIEST_SCHEMA = "set_id long, basket_id long, completed_at timestamp_ntz, ordinal long, support long"
_ALERT_SCHEMA = "set_id long, support long, reached_at timestamp_ntz"


class WatchSetAlerts(MicroBatchJob):
    """Raises an alert for each watched itemset once ``n_receipts`` receipts contain it.

    ``watch_sets`` has ``set_id`` and ``itemset`` columns and must not change between restarts. An
    item's entry time is its earliest ``received_at`` on the receipt, and an itemset's completion
    time is the latest entry time of its items. Additional scans can only move that time earlier,
    so only the ``n_receipts`` earliest completions of each itemset need to be stored.
    """

    def __init__(
        self, spark: SparkSession, folder: str, watch_sets: DataFrame, n_receipts: int
    ) -> None:
        super().__init__(spark, folder)
        self.watch_sets = watch_sets
        self.n_receipts = n_receipts
        self._entries = VersionedTable(spark, f"{self.folder}/entries", _ENTRY_SCHEMA)
        self._earliest = VersionedTable(
            spark, f"{self.folder}/earliest", _EARLIEST_SCHEMA
        )
        self._alerts = VersionedTable(spark, f"{self.folder}/alerts", _ALERT_SCHEMA)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Match the batch's receipts and update each itemset's support and completion times."""
        completions = save(self._completions(batch_df, batch_id)).frame
        previous = self._earliest.latest(before=batch_id)

        deltas = completions.where("is_new").selectExpr("set_id", "1L AS support")
        counts = (
            previous.where("ordinal = 1")
            .select("set_id", "support")
            .unionByName(deltas)
        )
        # A receipt can be on both sides of the union, so keep 2 * n_receipts before deduplicating.
        columns = ["set_id", "basket_id", "completed_at"]
        order_by = ["completed_at", "basket_id"]
        combined = completions.select(*columns).unionByName(previous.select(*columns))
        candidates = (
            top_n_per_group(combined, ["set_id"], order_by, 2 * self.n_receipts)
            .groupBy("set_id", "basket_id")
            .agg(F.min("completed_at").alias("completed_at"))
        )
        earliest = top_n_per_group(candidates, ["set_id"], order_by, self.n_receipts)
        supports = totals(counts, ["set_id"], ["support"])
        self._earliest.write(earliest.join(supports, "set_id"), batch_id)

        triggered = self._earliest.version(batch_id).where(
            F.col("ordinal") == self.n_receipts
        )
        self._alerts.write(
            triggered.withColumnRenamed("completed_at", "reached_at"), batch_id
        )

    def alerts(self) -> DataFrame:
        """Return one row per alerted ``set_id`` with its current ``support`` and ``reached_at``."""
        return self._alerts.latest()

    def _completions(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return ``completed_at`` and ``is_new`` for each itemset match in the batch's receipts."""
        pair_cols = ["basket_id", "item"]
        min_entered_at = F.min("entered_at").alias("entered_at")
        scans = batch_df.selectExpr(
            "receipt_id basket_id", "sku item", "received_at entered_at"
        )
        watched_items = self.watch_sets.selectExpr("explode(itemset) AS item")
        scans = lookup(scans.dropna(), watched_items, "item", "semi")
        self._entries.write(scans, batch_id)

        new_entries = self._entries.version(batch_id)
        history = self._entries.accumulated(before=batch_id)
        prior_entries = filter_by_keys(history, distinct_keys(new_entries, "basket_id"))
        merged_entries = (
            new_entries.withColumn("is_new", F.lit(True))
            .unionByName(prior_entries.withColumn("is_new", F.lit(False)))
            .groupBy(*pair_cols)
            .agg(
                F.struct(min_entered_at, F.every("is_new").alias("is_new")).alias(
                    "entry"
                )
            )
        )
        matches = match(
            Baskets(merged_entries).saved(), self.watch_sets, detail="entry"
        )
        return matches.hits_with("set_id").select(
            "set_id",
            "basket_id",
            F.array_max("details.entered_at").alias("completed_at"),
            F.array_contains("details.is_new", True).alias("is_new"),
        )
