"""Approximate mining that reduces cost by estimating supports within an error bound."""

import math
from fractions import Fraction
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.execution.lineage import save
from cobasket.mining.baskets import Baskets
from cobasket.mining.coding import totals
from cobasket.mining.frequent import frequent_itemsets
from cobasket.mining.support import MinSupport
from cobasket.operators import lossy_counts

cloudpickle.register_pickle_by_value(lossy_counts)

# Each task counts pairs in chunks of baskets with approximately this many items.
_STRETCH_ITEMS = 1_000_000


def sampled_itemsets(
    baskets: Baskets, support: MinSupport, tolerance: float, risk: float = 1e-9
) -> DataFrame:
    """Mine frequent itemsets and ``est_support`` from a sample of whole baskets (Toivonen, 1996).

    The sample is just large enough that, by the Chernoff bound, a count at the threshold has a
    relative error above ``tolerance`` with probability at most ``risk``. With a relative support
    threshold, the sample size therefore does not grow with the data. Baskets are sampled by key
    hash, so results are deterministic.
    """
    required_count = (2 + tolerance) / tolerance**2 * math.log(1 / risk)
    n_baskets = baskets.rows.agg(F.approx_count_distinct("basket_id")).first()[0]
    sample_rate = min(1.0, required_count / support.among(n_baskets))
    normalised_hash = F.shiftrightunsigned(F.xxhash64("basket_id"), 11) / float(1 << 53)
    sample = Baskets(baskets.rows.where(normalised_hash < sample_rate)).saved()
    sample_support = MinSupport(math.ceil(support.count * sample_rate), support.share)
    est_support = (
        F.round(F.col("support") / sample_rate).cast("long").alias("est_support")
    )
    return frequent_itemsets(sample, sample_support).select(
        "itemset", "size", est_support
    )


def heavy_pairs(baskets: Baskets, share: Fraction, error: Fraction) -> DataFrame:
    """Find all pairs in at least ``share`` of baskets by lossy counting (Manku and Motwani, 2002).

    The input is read and grouped once. Each task counts pairs in chunks of whole baskets and emits
    only those frequent enough within a chunk, along with the basket count. ``est_support`` never
    overestimates, and underestimates by at most ``error`` times the number of baskets. No pair
    below ``share - error`` is reported. Basket length is bounded by the catalogue size.
    """
    if not 0 <= error < share:
        raise ValueError(
            f"the error must be from 0 to below the share {share}, not {error}"
        )
    basket_items = baskets.rows.groupBy(*baskets.key).agg(
        F.collect_set("item").alias("items")
    )
    partial_counts = basket_items.select("items").mapInArrow(
        partial(lossy_counts.count_pairs, error=error, stretch_items=_STRETCH_ITEMS),
        "item_a string, item_b string, est_support long",
    )
    counts = save(
        totals(partial_counts, ["item_a", "item_b"], ["est_support"]),
        n_baskets="coalesce(max(if(item_a IS NULL, est_support, 0)), 0)",
    )
    min_count = MinSupport(share=share - error).among(counts.metrics["n_baskets"])
    return counts.frame.where(
        F.isnotnull("item_a") & (F.col("est_support") >= min_count)
    )
