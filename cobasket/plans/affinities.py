"""Affinity analysis jobs: co-occurrence, substitutes, similarity and connected components."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from cobasket.mining.frequent import frequent_pairs
from cobasket.mining.support import MinSupport
from cobasket.operators import affinity, graphs
from cobasket.operators.ranking import top_companions
from cobasket.plans import sql_parts as sql
from cobasket.plans.common import format_itemset_column, receipt_min_support
from cobasket.sources import retail

_VISITS_SQL = sql.csv_pairs("visit_lines")
_PAIRS_ONLY_PREDICATE = "len(itemset) < 2"


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products most often bought together with each product."""
    return top_companions(retail.read_receipt_baskets(spark, data_dir), 5)


BOUGHT_TOGETHER_SQL = f"""{sql.mined(sql.RECEIPT_ITEMS, "1", extend_if="false")}, pairs AS (
        SELECT a.item, b.item AS companion, count(*) AS support
        FROM members a JOIN members b USING (basket_id) WHERE a.item != b.item GROUP BY ALL
    )
    SELECT p.item, row_number() OVER (PARTITION BY p.item ORDER BY p.support DESC, companion)
        AS ordinal, companion, p.support, p.support / a.support AS confidence,
        p.support / a.support * (SELECT n FROM sizes) / b.support AS lift
    FROM pairs p JOIN items a ON a.item = p.item JOIN items b ON b.item = companion
    QUALIFY ordinal <= 5
"""


def substitute_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely substitutes: pairs of frequent products with a lift of at most 0.5."""
    receipts = retail.read_receipt_baskets(spark, data_dir)
    return affinity.substitute_pairs(
        receipts, receipt_min_support(100), max_lift=Fraction(1, 2)
    )


SUBSTITUTE_PAIRS_SQL = f"""{sql.receipt_mining_ctes(100, extend_if="false")}, met AS (
        SELECT [a.item, b.item] AS pair, count(*) AS n_both
        FROM common a JOIN common b USING (basket_id) GROUP BY ALL
    )
    SELECT a.itemset[1] AS item_a, b.itemset[1] AS item_b, coalesce(n_both, 0) AS support,
        a.support * b.support / n AS expected
    FROM sizes, frequent a JOIN frequent b ON a.itemset < b.itemset
    LEFT JOIN met ON pair = a.itemset || b.itemset
    WHERE 2 * coalesce(n_both, 0) * n <= a.support * b.support
"""


def similar_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visitor pairs with 7 or more shops in common and Jaccard similarity of at least 0.5."""
    visitors = retail.read_visitor_baskets(spark, data_dir).saved()
    similar_pairs = affinity.similar_baskets(
        visitors, min_shared=7, min_jaccard=Fraction(1, 2)
    )
    return similar_pairs.withColumnsRenamed(
        {"key_a": "visitor_a", "key_b": "visitor_b"}
    )


SIMILAR_VISITORS_SQL = f"""{sql.mined(sql.transposed(_VISITS_SQL), "7", extend_if=_PAIRS_ONLY_PREDICATE)}
    SELECT a.item AS visitor_a, b.item AS visitor_b, f.support AS n_shared,
        f.support / (a.support + b.support - f.support) AS jaccard
    FROM frequent f JOIN items a ON a.item = itemset[1] JOIN items b ON b.item = itemset[2]
    WHERE jaccard >= 0.5
"""


def frequent_pair_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of shops, linking shops with 7 or more visitors in common."""
    visitors = retail.read_visitor_baskets(spark, data_dir).saved()
    return graphs.item_families(frequent_pairs(visitors, MinSupport(7)))


FREQUENT_PAIR_COMPONENTS_SQL = f"""{sql.mined(_VISITS_SQL, "7", extend_if=_PAIRS_ONLY_PREDICATE)},
    links AS MATERIALIZED (
        SELECT unnest(itemset) AS item, unnest(list_reverse(itemset)) AS other
        FROM frequent WHERE size = 2
    ), reached AS (
        SELECT item, item AS origin FROM links
        UNION SELECT other, origin FROM reached JOIN links USING (item) WHERE origin < other
    )
    SELECT item, family, count(*) OVER (PARTITION BY family) AS family_size, n_links
    FROM (SELECT item, min(origin) AS family FROM reached GROUP BY item)
    JOIN (SELECT item, count(*) AS n_links FROM links GROUP BY item) USING (item)
"""


def dense_core_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bipartite core with at least 5 shops per visitor and 7 visitors per shop."""
    core = graphs.dense_core(
        retail.read_visitor_baskets(spark, data_dir), min_items=5, min_keys=7
    )
    return format_itemset_column(core.assembled().drop("n_rows"), "items")


DENSE_CORE_BASKETS_SQL = f"""
    WITH RECURSIVE peeled AS (
        SELECT DISTINCT basket_id, item, false AS is_stable FROM ({_VISITS_SQL})
        UNION ALL
        SELECT basket_id, item, bool_and(stays) OVER () FROM (
            SELECT basket_id, item, count(*) OVER (PARTITION BY basket_id) >= 5
                AND count(*) OVER (PARTITION BY item) >= 7 AS stays
            FROM peeled WHERE NOT is_stable
        ) QUALIFY stays
    )
    SELECT basket_id, string_agg(item, '|' ORDER BY item) AS items, count(*) AS size
    FROM peeled WHERE is_stable GROUP BY basket_id
"""
