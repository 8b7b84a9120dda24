"""A persistent receipt table that supports merging back-office corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.execution.lineage import save
from cobasket.functions.itemsets import to_itemset
from cobasket.mining.baskets import Baskets
from cobasket.stores.versioned import KeyedTable, VersionedTable

_BASKET_SCHEMA = (
    "receipt_id long, items array<string>, change_id long, changed_at timestamp_ntz"
)
_REJECTED_SCHEMA = (
    "change_id long, receipt_id long, change_kind string, skus array<string>, "
    "changed_at timestamp_ntz, reason string"
)
_REJECTION_REASON_SQL = """
    CASE WHEN receipt_id IS NULL THEN 'no_receipt'
         WHEN change_kind IS NULL OR change_kind NOT IN ('replace', 'void') THEN 'unknown_kind'
         WHEN change_kind = 'replace' AND skus IS NULL THEN 'no_content'
    END AS reason
"""


class BasketTable:
    """Stores each receipt's ``items`` and the last change applied to it.

    A deleted receipt is kept as a tombstone with no items, so a late-arriving older change cannot
    restore it. Merges are therefore idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._rows = KeyedTable(
            spark, f"{base_dir}/baskets", _BASKET_SCHEMA, "receipt_id"
        )
        self._rejected = VersionedTable(spark, f"{base_dir}/rejected", _REJECTED_SCHEMA)

    def create(self, receipts: Baskets) -> None:
        """Initialize the table with the original receipts, unless it already exists."""
        null_change_cols = (
            "cast(NULL AS long) AS change_id",
            "cast(NULL AS timestamp_ntz) AS changed_at",
        )
        initial_df = receipts.assembled().selectExpr(
            "basket_id AS receipt_id", "items", *null_change_cols
        )
        self._rows.create(initial_df)

    def merge(self, changes: DataFrame) -> None:
        """Upsert each receipt's latest valid change, and quarantine invalid ones with a reason."""
        validated_df = save(
            changes.distinct().selectExpr("*", _REJECTION_REASON_SQL)
        ).frame
        invalid_changes = validated_df.where("reason IS NOT NULL")
        invalid_changes = save(
            invalid_changes.join(self.rejected(), "change_id", "anti")
        )
        if invalid_changes.n_rows:
            self._rejected.write(invalid_changes.frame)

        items = to_itemset(F.expr("if(change_kind = 'replace', skus, array())")).alias(
            "items"
        )
        valid_changes = validated_df.where("reason IS NULL")
        existing_df = self._rows.rows_for(valid_changes).where("change_id IS NOT NULL")
        applied_changes = existing_df.selectExpr(
            "receipt_id", "struct(changed_at, change_id) AS applied"
        )
        self._rows.upsert(
            valid_changes.groupBy("receipt_id")
            .agg(F.max(F.struct("changed_at", "change_id", items)).alias("latest"))
            .select("receipt_id", "latest.*")
            .join(applied_changes, "receipt_id", "left")
            .where("applied IS NULL OR struct(changed_at, change_id) > applied")
            .drop("applied")
        )

    def compact(self) -> None:
        """Compact all merged changes into a new snapshot to speed up reads."""
        self._rows.compact()

    def baskets(self) -> DataFrame:
        """Return the current, non-deleted receipts; ``change_id`` is null for unmodified ones."""
        return self._rows.current().where("size(items) > 0").drop("changed_at")

    def rejected(self) -> DataFrame:
        """Return the deduplicated invalid changes, each with its rejection ``reason``."""
        return self._rejected.accumulated()
