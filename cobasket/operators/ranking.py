"""Top-k itemset mining and threshold sweeps, for when the minimum support is not known upfront."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.execution.joins import lookup
from cobasket.execution.lineage import MaterializedFrame, save
from cobasket.execution.ordering import with_global_row_number, top_n_per_group
from cobasket.functions.itemsets import itemset_size
from cobasket.mining.baskets import Baskets
from cobasket.mining.coding import EncodedBaskets
from cobasket.mining.frequent import (
    encode_frequent,
    frequent_itemsets,
    frequent_pairs_encoded,
)
from cobasket.mining.search import search
from cobasket.mining.support import MinSupport


def top_itemsets(baskets: Baskets, k: int) -> DataFrame:
    """Return the top ``k`` itemsets of two or more items by support.

    Ties are broken by smaller size, then lexicographically. The support of the k-th ranked pair
    among the most frequent items is a safe threshold for all pairs, and that of the k-th ranked
    pair overall is a safe threshold for larger itemsets. An itemset ranks below all its subsets,
    which bounds its size.
    """
    items = baskets.item_codes().frame
    top_items = save(
        items.orderBy(F.desc("n_rows"), "item").limit(2 * k), fewest_rows="min(n_rows)"
    )
    encoded = encode_frequent(baskets, MinSupport(), top_items.frame.select("item"))
    pairs, cutoff = _top_pairs(encoded, k)
    if top_items.n_rows == 2 * k and top_items.metrics["fewest_rows"] >= cutoff:
        encoded = encode_frequent(baskets, MinSupport(max(cutoff, 1)))
        pairs, cutoff = _top_pairs(encoded, k)

    candidates = pairs.frame
    max_size = next(size for size in count(1) if 2 ** (size + 1) - size - 2 > k)
    if max_size > 2:
        larger_itemsets = encoded.decode(
            search(encoded.at_support(cutoff + 1), 3, max_size)
        )
        candidates = candidates.unionByName(larger_itemsets.drop("codes"))
    order_by = [F.desc("support"), "size", "itemset"]
    with_size = candidates.select(
        "itemset", itemset_size("itemset").alias("size"), "support"
    )
    return with_global_row_number(with_size.orderBy(*order_by).limit(k), order_by).frame


def _top_pairs(encoded: EncodedBaskets, k: int) -> tuple[MaterializedFrame, int]:
    """Return the top ``k`` pairs and the k-th pair's support (0 if there are fewer than ``k``)."""
    pairs = (
        frequent_pairs_encoded(encoded)
        .orderBy(F.desc("support"), "item_a", "item_b")
        .limit(k)
    )
    pairs = pairs.selectExpr("array(item_a, item_b) AS itemset", "support")
    materialized = save(pairs, last="min(support)")
    return materialized, materialized.metrics["last"] if materialized.n_rows == k else 0


def top_companions(baskets: Baskets, n: int) -> DataFrame:
    """Return the top ``n`` co-occurring items for each ``item``, breaking ties by name.

    Only pairs with a support of at least 2 are mined. Pairs with a support of 1 all tie, so only
    the first ``n + 1`` items of a basket can fill the remaining ranks. This avoids a full
    self-join of each basket.
    """
    order_by = [F.desc("support"), "companion"]
    symmetric_pairs_expr = (
        "stack(2, item_a, item_b, item_b, item_a) AS (item, companion)"
    )
    encoded = encode_frequent(baskets, MinSupport())
    pairs = frequent_pairs_encoded(encoded.at_support(2)).selectExpr(
        symmetric_pairs_expr, "support"
    )
    top_pairs = save(top_n_per_group(pairs, ["item"], order_by, n))

    members = lookup(encoded.members(), encoded.vocabulary, "code").select(
        "basket_id", "item"
    )
    complete_items = top_pairs.where(F.col("ordinal") == n).select("item")
    incomplete = save(lookup(members, complete_items, "item", "anti"))
    basket_ids = incomplete.reduced_to(incomplete.frame.select("basket_id").distinct())
    companions = lookup(members, basket_ids, "basket_id", "semi").withColumnRenamed(
        "item", "companion"
    )
    first_companions = top_n_per_group(companions, ["basket_id"], ["companion"], n + 1)
    fallback_pairs = lookup(incomplete.frame, first_companions, "basket_id").where(
        "item != companion"
    )

    candidates = (
        top_pairs.frame.drop("ordinal")
        .unionByName(fallback_pairs.selectExpr("item", "companion", "1L AS support"))
        .groupBy("item", "companion")
        .agg(F.max("support").alias("support"))
    )
    ranked = top_n_per_group(candidates, ["item"], order_by, n)
    item_supports = save(members.groupBy("item").count())
    for column in ("item", "companion"):
        ranked = lookup(ranked, item_supports.renamed(column, f"n_{column}"), column)
    return ranked.selectExpr(
        "item",
        "ordinal",
        "companion",
        "support",
        "support / n_item AS confidence",
        f"support / n_item * {baskets.count} / n_companion AS lift",
    )


def support_sweep(
    baskets: Baskets, divisors: Sequence[int], min_count: int
) -> DataFrame:
    """Count frequent itemsets by size at a relative support of ``1 / divisor`` for each divisor.

    Mines once at the lowest threshold and filters that result for the others.
    """
    lowest_support = MinSupport.one_in(max(divisors), min_count)
    thresholds = [
        F.struct(
            F.lit(divisor).cast("long").alias("divisor"),
            MinSupport.one_in(divisor, min_count)
            .column(F.lit(baskets.count))
            .alias("min_support"),
        )
        for divisor in divisors
    ]
    return (
        frequent_itemsets(baskets, lowest_support)
        .select("size", "support", F.inline(F.array(*thresholds)))
        .where("support >= min_support")
        .groupBy("divisor", "size", "min_support")
        .agg(F.count("*").alias("n_itemsets"), F.sum("support").alias("total_support"))
    )
