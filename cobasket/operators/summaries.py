"""Bounded-size per-item sketches for estimating support without rescanning the baskets.

Keys are hashed before being added to a sketch, because sketches ignore empty strings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.execution.joins import lookup
from cobasket.mining.baskets import Baskets


def build_hll_sketches(baskets: Baskets, precision: int = 13) -> DataFrame:
    """Build a mergeable HyperLogLog sketch (``summary``) of basket IDs per group and item.

    At the default precision a sketch takes at most 8 KB and has a standard error of about 1%.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("basket_id"), precision)
    return baskets.rows.groupBy(*baskets.by, "item").agg(sketch.alias("summary"))


def estimate_supports_from_hll(
    sketches: DataFrame, group_by: Sequence[Column | str]
) -> DataFrame:
    """Roll up sketches into an ``est_support`` per group and item, counting each basket ID once."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("summary"))
    return sketches.groupBy(*group_by, "item").agg(estimate.alias("est_support"))


def build_theta_sketches(baskets: Baskets, precision: int = 14) -> DataFrame:
    """Build a theta sketch (``summary``) of basket IDs per item.

    Each sketch retains roughly the ``2 ** precision`` smallest hashes. Sampling is therefore
    consistent across items, so the sketches can be intersected.
    """
    sketch = F.theta_sketch_agg(F.xxhash64("basket_id"), precision)
    return baskets.rows.groupBy("item").agg(sketch.alias("summary"))


def estimate_supports_from_theta(sketches: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Add ``est_support`` to distinct rows with an ``itemset``, using 0 if an item has no sketch."""
    members = itemsets.selectExpr("*", "explode(itemset) AS item")
    item_sketches = lookup(sketches, members.select("item").distinct(), "item", "semi")
    intersection_size = F.theta_sketch_estimate(F.theta_intersection_agg("summary"))
    estimates = (
        lookup(members.select("itemset", "item").distinct(), item_sketches, "item")
        .groupBy("itemset")
        .agg(intersection_size.alias("est_support"), F.count("*").alias("n_known"))
        .where("n_known = size(itemset)")
        .drop("n_known")
    )
    return lookup(itemsets, estimates, "itemset", "left").fillna({"est_support": 0})
