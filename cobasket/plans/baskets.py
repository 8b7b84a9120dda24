"""Jobs that validate raw exports and build baskets before mining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.execution.ordering import with_global_row_number
from cobasket.functions.itemsets import to_itemset, label, itemset_size
from cobasket.operators.row_filters import row_filter_profile
from cobasket.plans import sql_parts as sql
from cobasket.plans.common import BUYER_ROW_FILTER, format_itemset_column
from cobasket.sources import csv_exports, retail


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each visit export by category: blank, broken, header, short or pair."""
    lines = retail.table(spark, data_dir, "visit_lines")
    return csv_exports.audit_lines(lines, csv_exports.read_header_from_lines(lines))


CSV_FILE_AUDIT_SQL = f"""
    SELECT file_name, count(*) AS n_lines,
        count(*) FILTER (kind = 'blank') AS n_blank,
        count(*) FILTER (kind = 'broken') AS n_broken,
        count(*) FILTER (kind = 'header') AS n_header,
        count(*) FILTER (kind = 'short') AS n_short,
        count(*) FILTER (kind = 'pair') AS n_pairs,
        count(*) FILTER (kind = 'pair' AND len(fields) > 2) AS n_wide,
        count(*) FILTER (kind = 'pair' AND '' IN (fields[1], fields[2])) AS n_empty
    FROM (
        SELECT *, CASE WHEN coalesce(raw_line, '') = '' THEN 'blank'
            WHEN fields IS NULL THEN 'broken'
            WHEN fields = {sql.header_fields("visit_lines")} THEN 'header'
            WHEN len(fields) = 1 THEN 'short' ELSE 'pair' END AS kind
        FROM ({sql.parsed_lines("visit_lines")})
    ) GROUP BY file_name
"""


def _basket_aggregation_sql(pairs_sql: str) -> str:
    return f"""
        SELECT basket_id, string_agg(DISTINCT item, '|' ORDER BY item) AS items,
            count(DISTINCT item) AS size, count(*) AS n_rows
        FROM ({pairs_sql}) t(basket_id, item)
        WHERE basket_id IS NOT NULL AND item IS NOT NULL GROUP BY basket_id
    """


def baskets_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct products and total scan count for each loyalty card."""
    return format_itemset_column(
        retail.read_card_baskets(spark, data_dir).assembled(), "items"
    )


BASKETS_BY_KEY_SQL = _basket_aggregation_sql(sql.CARD_ITEMS)


def baskets_transposed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's distinct visitors by keying the visit exports on their second field."""
    return format_itemset_column(
        retail.read_visitor_baskets(spark, data_dir).saved().transposed().assembled(),
        "items",
    )


BASKETS_TRANSPOSED_SQL = _basket_aggregation_sql(
    sql.transposed(sql.csv_pairs("visit_lines"))
)


def qualified_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baskets of buyers with more than 70 purchase lines, including duplicates."""
    buyers = retail.read_buyer_baskets(spark, data_dir).saved()
    return format_itemset_column(
        buyers.with_more_rows_than(BUYER_ROW_FILTER).assembled(), "items"
    )


QUALIFIED_BASKETS_SQL = _basket_aggregation_sql(
    sql.qualified_pairs(sql.csv_pairs("purchase_lines"), 70)
)


def basket_counts_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the buyers, lines and items retained at row filter thresholds 0, 10, ..., 100."""
    return row_filter_profile(
        retail.read_buyer_baskets(spark, data_dir), range(0, 101, 10)
    )


BASKET_COUNTS_BY_FILTER_SQL = f"""
    WITH pairs AS ({sql.csv_pairs("purchase_lines")}), sized AS (
        SELECT * FROM pairs JOIN (
            SELECT basket_id, count(*) AS n, count(DISTINCT item) AS size FROM pairs GROUP BY 1
        ) USING (basket_id)
    )
    SELECT row_filter, count(DISTINCT basket_id) AS n_baskets, count(item) AS n_rows,
        count(DISTINCT item) AS n_items, coalesce(max(size), 0) AS max_size
    FROM range(0, 101, 10) t(row_filter) LEFT JOIN sized ON n > row_filter GROUP BY row_filter
"""


def canonical_itemset_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct itemsets of open carts, labelled and numbered in report order."""
    cart_itemsets = (
        retail.table(spark, data_dir, "open_carts")
        .groupBy(to_itemset("skus").alias("itemset"))
        .agg(F.count("*").alias("n_carts"))
        .withColumn("size", itemset_size("itemset"))
        .where("size > 0")
    )
    ordered = with_global_row_number(cart_itemsets, ["size", "itemset"]).frame
    return ordered.select("ordinal", "size", label("itemset").alias("label"), "n_carts")


CANONICAL_ITEMSET_LABELS_SQL = """
    SELECT row_number() OVER (ORDER BY len(itemset), itemset) AS ordinal, len(itemset) AS size,
        '(''' || array_to_string(itemset, ''', ''') || ''')' AS label, count(*) AS n_carts
    FROM (SELECT list_sort(list_distinct(skus)) AS itemset FROM open_carts)
    WHERE len(itemset) > 0 GROUP BY itemset
"""
