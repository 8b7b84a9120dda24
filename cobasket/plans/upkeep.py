"""Jobs that publish tables and update them incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.execution.lineage import new_temp_path
from cobasket.functions.itemsets import itemset_size
from cobasket.mining.frequent import frequent_itemsets
from cobasket.plans import sql_parts as sql
from cobasket.plans.common import format_itemset_column, receipt_min_support
from cobasket.sources import retail
from cobasket.sources.itemset_table import publish_itemsets
from cobasket.stores.basket_table import BasketTable
from cobasket.stores.itemset_store import ItemsetStore


def itemset_table_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish frequent itemsets (0.1% support) as a table partitioned by size and read it back."""
    itemsets = frequent_itemsets(
        retail.read_receipt_baskets(spark, data_dir), receipt_min_support(1000)
    )
    return format_itemset_column(
        publish_itemsets(itemsets, output or new_temp_path(spark, "published"))
    )


PUBLISHED_ITEMSETS_SQL = sql.select_frequent_itemsets(sql.receipt_mining_ctes(1000))


def basket_table_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the receipts, merge back-office replacements and voids, and return the result."""
    basket_table = BasketTable(spark, output or new_temp_path(spark, "receipts"))
    basket_table.create(retail.read_receipt_baskets(spark, data_dir))
    basket_table.merge(retail.table(spark, data_dir, "receipt_changes"))
    size = itemset_size("items").alias("size")
    return format_itemset_column(
        basket_table.baskets().select("receipt_id", "items", size, "change_id"), "items"
    )


CORRECTED_BASKETS_SQL = """
    WITH applied AS (
        SELECT receipt_id, if(change_kind = 'void', [], skus) AS skus, change_id
        FROM receipt_changes WHERE receipt_id IS NOT NULL
            AND (change_kind = 'void' OR (change_kind = 'replace' AND skus IS NOT NULL))
        QUALIFY row_number() OVER (
            PARTITION BY receipt_id ORDER BY changed_at DESC, change_id DESC) = 1
    )
    SELECT receipt_id, array_to_string(list_sort(list_distinct(skus)), '|') AS items,
        len(list_distinct(skus)) AS size, change_id
    FROM (
        FROM applied UNION ALL
        SELECT receipt_id, list(sku), NULL FROM till_scans ANTI JOIN applied USING (receipt_id)
        WHERE receipt_id IS NOT NULL GROUP BY receipt_id
    ) WHERE size > 0
"""


def itemset_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: str = "2025-12-01",
) -> DataFrame:
    """Incrementally refresh the stored itemsets with new scans and return the changes.

    An empty store is initialised from the scans received before ``since``. An existing store
    resumes from its last processed scan and rejects the input if already processed data has changed.
    """
    store = ItemsetStore(
        spark, output or new_temp_path(spark, "itemsets"), receipt_min_support(500)
    )
    scans = retail.table(spark, data_dir, "till_scans").dropna(
        subset=["receipt_id", "sku"]
    )
    arrival_micros = F.timestamp_diff(
        "MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01'"), "received_at"
    )
    feed = scans.withColumns(
        {"basket_id": scans.receipt_id, "item": scans.sku, "arrival": arrival_micros}
    )
    if store.is_empty():
        store.catch_up(
            feed.where(F.col("received_at") < F.lit(since).cast("timestamp_ntz"))
        )
    return format_itemset_column(store.catch_up(feed).changes())


_OLD_AND_NEW_SCANS_SQL = """
    SELECT 'new', receipt_id, sku FROM till_scans
    UNION ALL SELECT 'old', receipt_id, sku FROM till_scans WHERE received_at < '2025-12-01'
"""

ITEMSET_CHANGES_SQL = f"""{sql.mined(_OLD_AND_NEW_SCANS_SQL, "greatest(n / 500, 7)", grouped=True)}
    SELECT {sql.FORMATTED_ITEMSET}, len(s.itemset) AS size,
        coalesce(max(support) FILTER (grp = 'old'), 0) AS old_support,
        max(support) FILTER (grp = 'new') AS new_support, status
    FROM ({sql.supports("frequent")}) s JOIN (
        SELECT itemset, CASE WHEN count(*) = 2 THEN 'kept' WHEN max(grp) = 'new' THEN 'added'
            ELSE 'dropped' END AS status
        FROM frequent GROUP BY itemset
    ) USING (itemset) GROUP BY s.itemset, status
"""
