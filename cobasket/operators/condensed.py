"""Condensed representations of a complete, ungrouped mining result.

An itemset with a frequent superset has one that is exactly one item larger, and the same holds for
supersets of equal support. Each representation can therefore be computed by removing one item at a
time from each itemset.
"""

from pyspark.sql import DataFrame

from cobasket.execution.joins import lookup
from cobasket.execution.lineage import save


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return itemsets with no superset of equal support. They determine all other supports."""
    return _drop_subsumed_itemsets(itemsets, sharing=["support"])


def maximal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return itemsets with no frequent superset. Every frequent itemset is a subset of one."""
    return _drop_subsumed_itemsets(itemsets, sharing=[])


def minimal_generators(itemsets: DataFrame) -> DataFrame:
    """Return itemsets with no non-empty proper subset of equal support (Bastide et al., 2000).

    Among itemsets that match the same baskets, generators are minimal and the closed one maximal.
    """
    saved = save(itemsets)
    subsets = (
        saved.frame.where("size > 1")
        .selectExpr("*", "explode(itemset) AS item")
        .selectExpr("itemset", "array_remove(itemset, item) AS part", "support")
    )
    supports = saved.selectExpr("itemset AS part", "support")
    non_minimal = lookup(subsets, supports, ["part", "support"], "semi")
    return saved.frame.join(non_minimal, "itemset", "anti")


def _drop_subsumed_itemsets(itemsets: DataFrame, sharing: list[str]) -> DataFrame:
    saved = save(itemsets).frame
    subsumed = (
        saved.where("size > 1")
        .selectExpr("*", "explode(itemset) AS item")
        .selectExpr("array_remove(itemset, item) AS itemset", *sharing)
        .distinct()
    )
    return saved.join(subsumed, subsumed.columns, "anti").select(*itemsets.columns)
