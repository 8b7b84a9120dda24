"""Jobs that look up analyst-defined itemsets (watch sets) without mining."""

from pyspark.sql import DataFrame, SparkSession

from cobasket.functions.itemsets import itemset_size
from cobasket.mining.containment import count_support, match
from cobasket.plans import sql_parts as sql
from cobasket.plans.common import format_itemset_column
from cobasket.sources import retail

_WATCH_SET_CTES_SQL = f"{sql.mined(sql.RECEIPT_ITEMS, '1', extend_if='false')}, watched AS ({sql.WATCH_SETS})"


def watch_set_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipts that contain each watch set."""
    matches = match(
        retail.read_receipt_baskets(spark, data_dir), retail.watch_sets(spark, data_dir)
    )
    return matches.hits_with("set_id").selectExpr("set_id", "basket_id AS receipt_id")


WATCH_SET_CONTAINMENT_SQL = f"""{_WATCH_SET_CTES_SQL}
    SELECT set_id, basket_id AS receipt_id
    FROM watched JOIN ({sql.containing_baskets("watched")}) USING (itemset)
"""


def watch_set_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the receipts containing each distinct watch set, omitting sets with zero support."""
    watch_sets = retail.watch_sets(spark, data_dir)
    itemsets = watch_sets.select(
        "itemset", itemset_size("itemset").alias("size")
    ).distinct()
    return format_itemset_column(
        count_support(retail.read_receipt_baskets(spark, data_dir), itemsets).where(
            "support > 0"
        )
    )


WATCH_SET_SUPPORT_SQL = f"""{_WATCH_SET_CTES_SQL}
    SELECT {sql.FORMATTED_ITEMSET}, len(itemset) AS size, support FROM ({sql.supports("watched")})
"""
