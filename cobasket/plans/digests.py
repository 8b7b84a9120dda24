"""Jobs that condense mining results into human-readable summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.execution.constants import create_literal_df
from cobasket.execution.lineage import new_temp_path
from cobasket.execution.ordering import top_n_per_group
from cobasket.mining.containment import match_frequent
from cobasket.mining.frequent import frequent_itemsets
from cobasket.mining.support import MinSupport
from cobasket.models.compression import compressing_itemsets
from cobasket.models.segments import segment_baskets
from cobasket.operators import condensed, coverage, ranking, significance
from cobasket.plans import sql_parts as sql
from cobasket.plans.common import (
    MIN_RECEIPT_SUPPORT,
    format_itemset_column,
    receipt_min_support,
)
from cobasket.sources import retail
from cobasket.stores.versioned import VersionedTable


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shop itemsets with 7 or more visitors in common and no superset of equal support."""
    visitors = retail.read_visitor_baskets(spark, data_dir).saved()
    return format_itemset_column(
        condensed.closed_itemsets(frequent_itemsets(visitors, MinSupport(7)))
    )


CLOSED_ITEMSETS_SQL = f"""{sql.select_frequent_itemsets(sql.mined(sql.csv_pairs("visit_lines"), "7"))}
    WHERE NOT EXISTS (
        FROM (SELECT itemset, size, support, unnest(itemset) AS item FROM frequent) larger
        WHERE larger.item = frequent.itemset[1] AND larger.support = frequent.support
            AND larger.size > frequent.size AND list_has_all(larger.itemset, frequent.itemset))
"""


def minimal_generators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shop itemsets with 7 or more visitors in common and no subset of equal support."""
    visitors = retail.read_visitor_baskets(spark, data_dir).saved()
    return format_itemset_column(
        condensed.minimal_generators(frequent_itemsets(visitors, MinSupport(7)))
    )


MINIMAL_GENERATORS_SQL = f"""{sql.select_frequent_itemsets(sql.mined(sql.csv_pairs("visit_lines"), "7"))}
    WHERE frequent.itemset NOT IN (
        SELECT larger.itemset FROM (SELECT *, unnest(itemset) AS item FROM frequent) larger
        JOIN frequent smaller ON item = smaller.itemset[1] AND larger.support = smaller.support
        WHERE larger.size > smaller.size AND list_has_all(larger.itemset, smaller.itemset))
"""


def maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets on at least 0.1% of receipts that have no frequent superset."""
    itemsets = frequent_itemsets(
        retail.read_receipt_baskets(spark, data_dir), receipt_min_support(1000)
    )
    return format_itemset_column(condensed.maximal_itemsets(itemsets))


MAXIMAL_ITEMSETS_SQL = f"""{sql.select_frequent_itemsets(sql.receipt_mining_ctes(1000))}
    WHERE NOT EXISTS (
        FROM frequent larger
        WHERE larger.size > frequent.size AND list_has_all(larger.itemset, frequent.itemset))
"""


def top_k_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 itemsets of two or more products by receipt count."""
    return format_itemset_column(
        ranking.top_itemsets(retail.read_receipt_baskets(spark, data_dir), 200)
    )


_SUPPORT_OF_200TH_PAIR_SQL = """coalesce((
    SELECT count(*) FROM members a JOIN members b USING (basket_id) WHERE a.item < b.item
    GROUP BY a.item, b.item ORDER BY 1 DESC LIMIT 1 OFFSET 199), 1)
"""

TOP_K_ITEMSETS_SQL = f"""{sql.mined(sql.RECEIPT_ITEMS, _SUPPORT_OF_200TH_PAIR_SQL)}
    SELECT row_number() OVER (ORDER BY support DESC, size, frequent.itemset) AS ordinal,
        {sql.FORMATTED_ITEMSET}, size, support
    FROM frequent WHERE size > 1 QUALIFY ordinal <= 200
"""


def support_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count itemsets by size at decreasing thresholds to help choose a minimum support."""
    divisors = (50, 100, 200, 500, 1000, 2000)
    return ranking.support_sweep(
        retail.read_receipt_baskets(spark, data_dir), divisors, MIN_RECEIPT_SUPPORT
    )


SUPPORT_THRESHOLD_SWEEP_SQL = f"""{sql.receipt_mining_ctes(2000)}, steps AS (
        SELECT divisor::BIGINT AS divisor, greatest(ceil(n / divisor), 7)::BIGINT AS min_support
        FROM sizes, unnest([50, 100, 200, 500, 1000, 2000]) t(divisor)
    )
    SELECT divisor, size, min_support, count(*) AS n_itemsets, sum(support)::BIGINT AS total_support
    FROM steps JOIN frequent ON support >= min_support GROUP BY divisor, size, min_support
"""


def basket_pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each receipt's frequent itemset coverage to separate typical from unusual ones."""
    receipts = retail.read_receipt_baskets(spark, data_dir)
    coverage_df = coverage.basket_coverage(
        receipts, match_frequent(receipts, receipt_min_support(500))
    )
    return format_itemset_column(
        coverage_df.withColumnRenamed("basket_id", "receipt_id"), "best_pattern"
    )


BASKET_PATTERN_COVERAGE_SQL = f"""{sql.receipt_mining_ctes(500)}, covered AS (
        SELECT basket_id, count(*) AS n_patterns,
            len(list_distinct(flatten(list(itemset)))) AS n_covered,
            array_to_string(first(itemset ORDER BY size DESC, support DESC, itemset), '|') AS best
        FROM occurrences JOIN frequent USING (itemset) WHERE size > 1 GROUP BY basket_id
    )
    SELECT basket_id AS receipt_id, size, coalesce(n_patterns, 0) AS n_patterns,
        coalesce(n_covered, 0) AS n_covered, best AS best_pattern
    FROM (SELECT basket_id, count(*) AS size FROM members GROUP BY basket_id)
    LEFT JOIN covered USING (basket_id)
"""


def greedy_itemset_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten frequent itemsets to maximize the number of receipts covered."""
    patterns = match_frequent(
        retail.read_receipt_baskets(spark, data_dir), receipt_min_support(500)
    )
    return format_itemset_column(
        coverage.greedy_cover(patterns, 10).withColumnRenamed("pick", "round_no")
    )


def _greedy_round_sql(pick: int) -> str:
    return f"""
        pick_{pick} AS MATERIALIZED (
            SELECT {pick}::BIGINT AS round_no, itemset, count(*) AS n_new FROM left_{pick - 1}
            GROUP BY itemset ORDER BY n_new DESC, len(itemset), itemset LIMIT 1
        ), left_{pick} AS MATERIALIZED (
            FROM left_{pick - 1} WHERE basket_id NOT IN (
                SELECT basket_id FROM left_0 JOIN pick_{pick} USING (itemset))
        )
    """


GREEDY_ITEMSET_COVER_SQL = f"""{sql.receipt_mining_ctes(500)},
    left_0 AS MATERIALIZED (FROM occurrences WHERE len(itemset) > 1),
    {", ".join(map(_greedy_round_sql, range(1, 11)))}
    SELECT round_no, {sql.FORMATTED_ITEMSET}, support, n_new,
        (sum(n_new) OVER (ORDER BY round_no))::BIGINT AS n_covered
    FROM ({" UNION ALL ".join(f"FROM pick_{pick}" for pick in range(1, 11))})
    JOIN frequent USING (itemset)
"""


def significant_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistically significant frequent itemsets at a 5% family-wise error rate."""
    receipts = retail.read_receipt_baskets(spark, data_dir)
    return format_itemset_column(
        significance.significant_itemsets(receipts, receipt_min_support(500), risk=0.05)
    )


def compressing_itemset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the itemsets that together best compress the receipts, ranked best first."""
    return format_itemset_column(
        compressing_itemsets(
            retail.read_receipt_baskets(spark, data_dir), receipt_min_support(500)
        )
    )


def basket_pattern_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Segment receipts by shopping mission, write the assignments and return segment profiles.

    A profile lists the five itemsets that cover the most items in the segment's receipts. One row
    with a null segment counts the receipts that contain no frequent multi-item pattern.
    """
    segmentation = segment_baskets(
        retail.read_receipt_baskets(spark, data_dir), receipt_min_support(500)
    )
    output = output or new_temp_path(spark, "segments")
    VersionedTable(spark, output, "basket_id long, segment long").write(
        segmentation.assignments
    )
    order_by = [F.expr("-share * size(itemset)"), "itemset"]
    profiles = top_n_per_group(segmentation.descriptions, ["segment"], order_by, 5)
    profiles = profiles.select(
        "segment", "n_baskets", "ordinal", "itemset", "share", "lift"
    )
    unassigned = create_literal_df(
        spark, [(segmentation.n_plain,)], "n_baskets long"
    ).where("n_baskets > 0")
    return format_itemset_column(profiles).unionByName(
        unassigned, allowMissingColumns=True
    )
