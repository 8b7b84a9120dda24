"""Jobs that compute approximate supports using sampling and sketches."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.execution.lineage import new_temp_path
from cobasket.functions.itemsets import itemset_size
from cobasket.operators import approximate, summaries
from cobasket.plans.common import format_itemset_column, receipt_min_support
from cobasket.sources import retail
from cobasket.stores.versioned import VersionedTable


def sampled_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate frequent itemsets from sampled receipts (1% minimum support, 25% tolerance)."""
    receipts = retail.read_receipt_baskets(spark, data_dir)
    return format_itemset_column(
        approximate.sampled_itemsets(receipts, receipt_min_support(100), tolerance=0.25)
    )


def heavy_pairs_one_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter pairs (0.5% support) in bounded memory, accurate to 0.1% of receipts."""
    receipts = retail.read_receipt_baskets(spark, data_dir)
    return approximate.heavy_pairs(
        receipts, share=Fraction(1, 200), error=Fraction(1, 1000)
    )


def item_support_summaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store monthly HLL sketches of cards per product and merge them into quarterly estimates."""
    schema = "month_start date, item string, summary binary"
    sketch_table = VersionedTable(
        spark, output or new_temp_path(spark, "summaries"), schema
    )
    sketch_table.write(
        summaries.build_hll_sketches(
            retail.read_monthly_baskets(spark, data_dir, "card_no")
        )
    )
    quarter = F.trunc("month_start", "quarter").alias("quarter_start")
    return summaries.estimate_supports_from_hll(
        sketch_table.latest(), [quarter]
    ).withColumnRenamed("item", "sku")


def watch_set_support_estimates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store Theta sketches of cards per product and estimate watch set supports from them."""
    schema = "item string, summary binary"
    sketch_table = VersionedTable(
        spark, output or new_temp_path(spark, "summaries"), schema
    )
    sketch_table.write(
        summaries.build_theta_sketches(retail.read_card_baskets(spark, data_dir))
    )
    estimates = summaries.estimate_supports_from_theta(
        sketch_table.latest(), retail.watch_sets(spark, data_dir)
    )
    return estimates.select(
        "set_id", itemset_size("itemset").alias("size"), "est_support"
    )
