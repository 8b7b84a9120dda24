"""Frequent itemset mining with exact support counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.execution.joins import lookup
from cobasket.execution.lineage import MaterializedFrame
from cobasket.functions.itemsets import itemset_size
from cobasket.mining.baskets import Baskets
from cobasket.mining.coding import EncodedBaskets, encode
from cobasket.mining.search import search
from cobasket.mining.support import MinSupport


def frequent_itemsets(
    baskets: Baskets,
    support: MinSupport | MaterializedFrame,
    *,
    min_size: int = 1,
    max_size: int | None = None,
    items: DataFrame | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Return one row per group and frequent itemset, with ``itemset``, ``size`` and ``support``.

    :param support: the minimum support rule applied to each group's baskets, or a materialized
        table of the group columns and each group's ``min_support``.
    :param min_size: exclude smaller itemsets from the result.
    :param max_size: stop the search at this size; by default it runs until no itemset is frequent.
    :param items: mine only these items, given as one row per ``item``. All baskets still count
        towards relative support. Each additional column is returned as an array of the items' values.
    :param keep: an additional predicate on the result columns. It prunes the search, so it must be
        anti-monotone: if it holds for an itemset, it must hold for all of its subsets.
    """
    if min_size < 1 or (max_size is not None and max_size < min_size):
        raise ValueError(f"no itemset has a size from {min_size} to {max_size}")
    return frequent_itemsets_encoded(
        encode_frequent(baskets, support, items), min_size, max_size, keep
    )


def frequent_itemsets_encoded(
    encoded: EncodedBaskets,
    min_size: int = 1,
    max_size: int | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Like :func:`frequent_itemsets`, but for baskets that are already encoded."""
    itemsets = encoded.decode(search(encoded, min_size, max_size, keep))
    if keep is not None:
        itemsets = itemsets.where(keep)
    extra_cols = [
        name
        for name in itemsets.columns
        if name not in (*encoded.by, "itemset", "codes")
    ]
    return itemsets.select(
        *encoded.by, "itemset", itemset_size("itemset").alias("size"), *extra_cols
    )


def frequent_items(baskets: Baskets, support: MinSupport) -> DataFrame:
    """Return each frequent ``item`` and its ``support``. The baskets must be ungrouped."""
    return baskets.item_supports().where(
        F.col("support") >= support.among(baskets.count)
    )


def frequent_pairs(baskets: Baskets, support: MinSupport) -> DataFrame:
    """Return one row per group and frequent pair (``item_a`` < ``item_b``), with its ``support``."""
    return frequent_pairs_encoded(encode_frequent(baskets, support))


def frequent_pairs_encoded(encoded: EncodedBaskets) -> DataFrame:
    """Like :func:`frequent_pairs`, but for baskets that are already encoded."""
    return encoded.decode_pairs(search(encoded, min_size=2, max_size=2))


def encode_frequent(
    baskets: Baskets,
    support: MinSupport | MaterializedFrame,
    items: DataFrame | None = None,
    weight: str | None = None,
    detail: str | None = None,
) -> EncodedBaskets:
    """Encode the baskets, dropping items that have too few rows to be frequent."""
    # Prune early: with many small groups there are nearly as many items as rows, most below every threshold.
    min_rows = support.count if baskets.by and isinstance(support, MinSupport) else 1
    item_counts = _items_with_thresholds(baskets, support, min_rows)
    vocabulary = item_counts.frame.where("n_rows >= min_support")
    if items is not None:
        vocabulary = vocabulary.join(items, "item")
    return encode(baskets, vocabulary.drop("n_rows"), weight, detail)


def encode_across_groups(baskets: Baskets, support: MinSupport) -> EncodedBaskets:
    """Encode the baskets, keeping every item that may be frequent in at least one group.

    Intended for a small number of groups. Itemsets mined in one group can then be counted in the
    others without rescanning the input.
    """
    item_counts = _items_with_thresholds(baskets, support)
    candidate_items = item_counts.where("n_rows >= min_support").select("item")
    return encode(
        baskets,
        lookup(item_counts.frame, candidate_items, "item", "semi").drop("n_rows"),
    )


def _items_with_thresholds(
    baskets: Baskets, support: MinSupport | MaterializedFrame, min_rows: int = 1
) -> MaterializedFrame:
    """Return each item's ``code`` and ``n_rows``, with its group's ``min_support``."""
    items = baskets.item_codes(min_rows)
    is_rule = isinstance(support, MinSupport)
    if baskets.by:
        support_table = baskets.thresholds(support) if is_rule else support
        thresholds = support_table.select(*baskets.by, "min_support")
        return items.reduced_to(lookup(items.frame, thresholds, baskets.by))
    threshold = (
        support.among(baskets.count) if is_rule else support.frame.first().min_support
    )
    return items.selectExpr("*", f"{threshold}L AS min_support")
