"""Receipt assembly from the point-of-sale scan stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cobasket.execution.lineage import save_as_table, num_tasks_for_memory
from cobasket.sources.retail import SCAN_SCHEMA
from cobasket.stores.versioned import KeyedTable, VersionedTable
from cobasket.streaming.runner import MicroBatchJob

_BASKET_SCHEMA = (
    "receipt_id long, items array<string>, n_scans long, first_scanned_at timestamp_ntz"
)
_REJECTED_SCHEMA = f"{SCAN_SCHEMA}, reason string"

# Scans whose IDs differ only in this many low bits go to the same partition. With sequential IDs,
# this co-locates a receipt's scans, so they compress well and can be aggregated locally.
_RUN_BITS = 10


class ReceiptAssembler(MicroBatchJob):
    """Upserts scans into a receipts table and quarantines invalid or late scans.

    Lateness is measured per scan, from ``scanned_at`` to ``received_at``. A watermark would make
    it depend on the other rows in the batch and would drop rows silently.
    """

    def __init__(self, spark: SparkSession, folder: str, max_delay: timedelta) -> None:
        super().__init__(spark, folder)
        self.max_delay = max_delay
        self._seen = VersionedTable(spark, f"{self.folder}/seen", "scan_id long")
        self._rejected = VersionedTable(
            spark, f"{self.folder}/rejected", _REJECTED_SCHEMA
        )
        self._baskets = KeyedTable(
            spark, f"{self.folder}/baskets", _BASKET_SCHEMA, "receipt_id"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate the scans and route each to its receipt or to the rejected table."""
        rejection_reason = (
            F.when(F.isnull("receipt_id"), "no_receipt")
            .when(F.isnull("sku"), "no_sku")
            .when(F.isnull("scanned_at"), "no_scan_time")
            .when(
                F.col("received_at") - F.col("scanned_at") > F.lit(self.max_delay),
                "too_late",
            )
        )
        raw_scans = batch_df.select(*StructType.fromDDL(SCAN_SCHEMA).names)
        scans = self._first_deliveries(raw_scans, batch_id).withColumn(
            "reason", rejection_reason
        )
        self._seen.write(scans, batch_id)
        self._rejected.write(scans.where("reason IS NOT NULL"), batch_id)

        valid_scans = scans.where("reason IS NULL").selectExpr(
            "receipt_id", "sku", "1L AS n_scans", "scanned_at AS first_scanned_at"
        )
        existing_items = _explode_receipts(
            self._baskets.rows_for(valid_scans, before=batch_id)
        )
        merged = (
            valid_scans.unionByName(existing_items)
            .groupBy("receipt_id")
            .agg(
                F.sort_array(F.collect_set("sku")).alias("items"),
                F.sum("n_scans").alias("n_scans"),
                F.min("first_scanned_at").alias("first_scanned_at"),
            )
        )
        self._baskets.upsert(merged, batch_id)

    def compact(self) -> None:
        """Compact all batches into one snapshot. Call only while the stream is stopped."""
        self._baskets.compact()

    def baskets(self) -> DataFrame:
        """Return each receipt with its ``items``, ``n_scans`` and ``first_scanned_at``."""
        return self._baskets.current()

    def rejected(self) -> DataFrame:
        """Return one row per rejected scan, with its ``reason``."""
        return self._rejected.accumulated()

    def _first_deliveries(self, scans: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate scans within and across batches, reading only IDs in the batch's range."""
        stats = scans.selectExpr("count(*)", "min(scan_id)", "max(scan_id)")
        n_rows, min_scan_id, max_scan_id = stats.first()
        seen = self._seen.accumulated(before=batch_id)
        seen = seen.where(F.col("scan_id").between(min_scan_id, max_scan_id))
        was_seen = F.max("was_seen").over(Window.partitionBy("run", "scan_id"))
        return save_as_table(
            scans.unionByName(
                seen.selectExpr("*", "true was_seen"), allowMissingColumns=True
            )
            .withColumn("run", F.shiftright("scan_id", _RUN_BITS))
            .repartition(num_tasks_for_memory(self.spark, n_rows + seen.count()), "run")
            .withColumn("was_seen", was_seen)
            .where("was_seen IS NULL")
            .distinct()
            .select(*scans.columns)
        ).frame


def _explode_receipts(receipts: DataFrame) -> DataFrame:
    """Explode receipts to one row per ``sku``; ``n_scans`` is 0 on all but each one's first row."""
    return receipts.selectExpr("*", "posexplode(items) AS (place, sku)").selectExpr(
        "receipt_id", "sku", "if(place = 0, n_scans, 0) AS n_scans", "first_scanned_at"
    )
