"""Pairwise affinity measures that compare joint support with individual supports."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobasket.execution.joins import lookup
from cobasket.execution.lineage import save
from cobasket.functions.arithmetic import exact_product
from cobasket.mining.baskets import Baskets
from cobasket.mining.candidates import combinations
from cobasket.mining.frequent import encode_frequent, frequent_pairs_encoded
from cobasket.mining.support import MinSupport


def substitute_pairs(
    baskets: Baskets, support: MinSupport, max_lift: Fraction
) -> DataFrame:
    """Find pairs of frequent items whose ``support`` is at most ``max_lift`` times ``expected``.

    Pairs that never co-occur are the strongest candidates, so they are included with support 0.
    """
    encoded = encode_frequent(baskets, support)
    items = (
        encoded.item_supports()
        .where("support >= min_support")
        .select("item", "support")
    )
    cooccurrences = frequent_pairs_encoded(encoded.at_support(1))
    pairs = combinations(items, 2).selectExpr(
        "item[0] AS item_a",
        "item[1] AS item_b",
        "support[0] AS n_a",
        "support[1] AS n_b",
    )
    return (
        pairs.join(cooccurrences, ["item_a", "item_b"], "left")
        .fillna({"support": 0})
        .where(
            exact_product("support", baskets.count, max_lift.denominator)
            <= exact_product("n_a", "n_b", max_lift.numerator)
        )
        .withColumn(
            "expected", F.col("n_a").cast("double") * F.col("n_b") / baskets.count
        )
        .select("item_a", "item_b", "support", "expected")
    )


def similar_baskets(
    baskets: Baskets, min_shared: int, min_jaccard: Fraction
) -> DataFrame:
    """Find similar basket pairs (``key_a < key_b``) with their ``n_shared`` items and ``jaccard``.

    Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008): two baskets that share ``n`` items share
    one outside the ``n - 1`` most frequent of either. Candidates are generated only from rarer
    items and between baskets of similar size, so an item in nearly every basket counts towards
    the overlap without causing a join explosion.
    """
    members = save(baskets.members().selectExpr("string(basket_id) AS key", "item"))
    # Rank items by coarse frequency bucket to avoid sorting each basket.
    buckets = members.frame.groupBy("item").agg(
        F.expr("floor(4 * log2(count(*))) AS commonness")
    )
    ranked = members.reduced_to(
        lookup(members.frame, members.reduced_to(buckets), "item")
    )
    key_window = Window.partitionBy("key")
    prefix_buckets = save(
        ranked.frame.groupBy("key", "commonness")
        .count()
        .withColumn("size", F.sum("count").over(key_window))
        .withColumn(
            "n_left", F.sum("count").over(key_window.orderBy(F.desc("commonness")))
        )
        .where(F.col("n_left") >= min_shared)
    )
    prefix_items = save(lookup(ranked.frame, prefix_buckets, ["key", "commonness"]))

    def meets_ratio(part: Column | str, total: Column | str, ratio: Fraction) -> Column:
        return exact_product(part, ratio.denominator) >= exact_product(
            total, ratio.numerator
        )

    # The smaller basket needs a higher overlap ratio than the larger one.
    smaller = prefix_items.where(
        meets_ratio("n_left", "size", 2 * min_jaccard / (1 + min_jaccard))
    )
    larger = prefix_items.where(meets_ratio("n_left", "size", min_jaccard))
    candidates = save(
        lookup(
            larger.frame.selectExpr("item", "key other", "size other_size"),
            smaller,
            "item",
        )
        .where("size < other_size OR (size = other_size AND key < other)")
        .where(meets_ratio("size", "other_size", min_jaccard))
        .selectExpr("key", "other", "size + other_size AS n_both")
        .distinct()
    )
    candidate_items = lookup(candidates.frame, members, "key")
    shared = lookup(
        candidate_items, members.renamed("other", "item"), ["other", "item"], "semi"
    )
    n_shared = F.col("count")
    n_union = F.col("n_both") - F.col("count")
    return (
        shared.groupBy("key", "other", "n_both")
        .count()
        .where((n_shared >= min_shared) & meets_ratio(n_shared, n_union, min_jaccard))
        .select(
            F.least("key", "other").alias("key_a"),
            F.greatest("key", "other").alias("key_b"),
            n_shared.alias("n_shared"),
            (n_shared / n_union).alias("jaccard"),
        )
    )
