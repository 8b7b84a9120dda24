"""Constrained itemset mining. Constraints are pushed down to prune the search space."""

import math
from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.execution.joins import lookup
from cobasket.execution.lineage import save
from cobasket.functions.arithmetic import exact_product
from cobasket.functions.itemsets import itemset_size
from cobasket.mining.baskets import Baskets
from cobasket.mining.containment import match_encoded, assign_itemset_ids
from cobasket.mining.frequent import (
    encode_frequent,
    frequent_itemsets,
    frequent_itemsets_encoded,
)
from cobasket.mining.search import search
from cobasket.mining.support import MinSupport


def bundles_within_budget(
    baskets: Baskets, support: MinSupport, catalogue: DataFrame, budget: int
) -> DataFrame:
    """Mine frequent itemsets with a featured item and a ``total_price`` within the budget.

    ``catalogue`` has one row per eligible ``item``, with its ``price`` and ``featured`` flag.
    Items with a null or negative price are excluded.
    """
    total_price = F.expr("aggregate(price, 0L, (total, one) -> total + one)")
    affordable = catalogue.where(F.col("price").between(0, budget)).select(
        "item", "price", "featured"
    )
    return (
        frequent_itemsets(
            baskets, support, items=affordable, keep=total_price <= budget
        )
        .where(F.array_contains("featured", True))
        .select("itemset", "size", "support", total_price.alias("total_price"))
    )


def cohesive_itemsets(
    baskets: Baskets, support: MinSupport, min_cohesion: Fraction
) -> DataFrame:
    """Mine frequent itemsets of two or more items with a ``cohesion`` of at least ``min_cohesion``.

    Cohesion is all-confidence (Omiecinski, 2003): the itemset's support divided by that of its most
    frequent item. It filters out chance co-occurrences with popular items, so the support threshold
    can be very low.
    """
    encoded = encode_frequent(baskets, support)
    items = save(encoded.item_supports().withColumnRenamed("support", "item_support"))
    max_item_support = F.array_max("item_support")
    is_cohesive = exact_product("support", min_cohesion.denominator) >= exact_product(
        max_item_support, min_cohesion.numerator
    )
    itemsets = frequent_itemsets_encoded(
        replace(encoded, vocabulary=items), min_size=2, keep=is_cohesive
    )
    return itemsets.withColumn("cohesion", F.col("support") / max_item_support).drop(
        "item_support"
    )


def multilevel_itemsets(
    baskets: Baskets,
    support: MinSupport,
    taxonomy: DataFrame,
    level_cols: Sequence[str],
) -> DataFrame:
    """Mine frequent itemsets across the levels of a taxonomy (Srikant and Agrawal, 1995).

    ``taxonomy`` has one row per ``item``, with its nullable ancestors in ``level_cols``; no name
    may occur on two levels. Each basket is extended with the ancestors of its items. Itemsets with
    two names from the same taxonomy row are redundant and are excluded.
    """
    ancestors = F.array_compact(F.array(*level_cols))
    hierarchy = save(taxonomy.select("item", ancestors.alias("ancestors")))
    path_expr = "array_prepend(coalesce(ancestors, array()), item)"
    extended = lookup(baskets.rows, hierarchy, "item", "left").select(
        *baskets.key, F.expr(f"explode({path_expr}) AS item")
    )
    ancestor_sets = (
        hierarchy.frame.selectExpr(
            "ancestors", f"posexplode({path_expr}) AS (place, item)"
        )
        .selectExpr(
            "item", "explode(slice(ancestors, place + 1, size(ancestors))) AS ancestor"
        )
        .groupBy("item")
        .agg(F.collect_set("ancestor").alias("above"))
    )
    generalised = Baskets(extended, baskets.by)
    items = (
        generalised.item_codes()
        .frame.select("item")
        .distinct()
        .join(ancestor_sets, "item", "left")
    )
    is_non_redundant = ~F.arrays_overlap("itemset", F.flatten("above"))
    return frequent_itemsets(
        generalised, support, items=items, keep=is_non_redundant
    ).drop("above")


def high_value_itemsets(
    sales: DataFrame, support: MinSupport, min_share: Fraction
) -> DataFrame:
    """Mine frequent itemsets whose ``value`` is at least ``min_share`` of total sales value.

    ``sales`` has ``basket_id``, ``item`` and a positive integer ``value``. An itemset's value
    (utility) is the sum over its own items in the baskets that contain it, and may exceed that of
    its subsets. The total value of those baskets (transaction-weighted utility) is anti-monotone,
    so it is used to prune the search (Liu, Liao and Choudhary, 2005).
    """
    line_items = save(
        sales.groupBy("basket_id", "item").agg(F.sum("value").alias("value")),
        total="coalesce(sum(value), 0)",
    )
    meets_min_value = F.col("value") >= math.ceil(
        min_share * line_items.metrics["total"]
    )
    encoded = encode_frequent(
        Baskets(line_items.frame), support, weight="value", detail="value"
    )
    candidates = (
        search(encoded, keep=meets_min_value).where(meets_min_value).drop("value")
    )
    matches = match_encoded(encoded, assign_itemset_ids(encoded.decode(candidates)))
    value_in_basket = F.expr("aggregate(details, 0L, (total, one) -> total + one)")
    values = matches.hits.groupBy("set_no").agg(F.sum(value_in_basket).alias("value"))
    high_value = matches.sets.frame.join(values.where(meets_min_value), "set_no")
    return high_value.select(
        "itemset", itemset_size("itemset").alias("size"), "support", "value"
    )
