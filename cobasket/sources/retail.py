"""Readers for the retail tables (``NAME.parquet`` in a data directory) and their common baskets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.functions.itemsets import to_itemset
from cobasket.mining.baskets import Baskets
from cobasket.sources import files
from cobasket.sources.csv_exports import parse_baskets

# The columns of the till scan feed that the streaming jobs read.
SCAN_SCHEMA = "scan_id long, receipt_id long, sku string, scanned_at timestamp_ntz, received_at timestamp_ntz"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_scan_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream till scans from Parquet files arriving under ``input_dir``."""
    return (
        files.create_stream_reader(spark)
        .schema(SCAN_SCHEMA)
        .parquet(input_dir, recursiveFileLookup=True)
    )


def read_receipt_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    """Read one basket of SKUs per receipt."""
    return Baskets.of(table(spark, data_dir, "till_scans"), "receipt_id", "sku")


def read_card_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    """Read one basket per loyalty card, containing every SKU bought with it."""
    return Baskets.of(table(spark, data_dir, "till_scans"), "card_no", "sku")


def read_monthly_baskets(
    spark: SparkSession, data_dir: str, basket_key: str
) -> Baskets:
    """Read one basket of SKUs per ``basket_key``, grouped by the ``month_start`` date."""
    month_start = F.trunc(F.col("scanned_at").cast("date"), "month")
    scans = table(spark, data_dir, "till_scans").withColumn("month_start", month_start)
    return Baskets.of(scans, basket_key, "sku", by=["month_start"])


def read_cart_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    """Read one basket of SKUs per open web cart."""
    carts = table(spark, data_dir, "open_carts")
    return Baskets.of(carts, "cart_id", F.explode("skus"))


def read_visitor_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    """Read one basket of visited shops per visitor, parsed from raw CSV lines."""
    return parse_baskets(table(spark, data_dir, "visit_lines"))


def read_buyer_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    """Read one basket of purchased products per buyer, parsed from raw CSV lines."""
    return parse_baskets(table(spark, data_dir, "purchase_lines"))


def watch_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``set_id`` and ``itemset`` of each non-empty, analyst-defined watch set."""
    raw_df = table(spark, data_dir, "watch_sets")
    return raw_df.select("set_id", to_itemset("skus").alias("itemset")).where(
        "size(itemset) > 0"
    )
