"""Significance testing of frequent itemsets, controlling for item frequency and basket size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.execution.joins import lookup
from cobasket.execution.lineage import save
from cobasket.mining.baskets import Baskets
from cobasket.mining.frequent import frequent_itemsets
from cobasket.mining.support import MinSupport


def significant_itemsets(
    baskets: Baskets, support: MinSupport, risk: float
) -> DataFrame:
    """Return frequent itemsets of two or more items with support significantly above ``expected``.

    The null model stratifies baskets by size and treats items as independent within each stratum,
    at their observed frequencies. Large baskets therefore do not create spurious associations.

    ``log10_p`` is the log10 Chernoff bound on the p-value, corrected for multiple testing over all
    possible itemsets, not only the frequent ones: pairs are allocated half of ``risk``, triples a
    quarter, and so on (Webb, 2008). The family-wise error rate is then at most ``risk``.
    """
    expected_supports = (
        frequent_itemsets(baskets, support, min_size=2)
        .selectExpr("*", "explode(itemset) AS item")
        .transform(lookup, _shares_by_basket_size(baskets), "item")
        .where("basket_size >= size")
        .groupBy("itemset", "size", "support", "basket_size", "n_baskets")
        .agg(F.product("share").alias("chance"), F.count("*").alias("n_present"))
        .where("n_present = size")
        .groupBy("itemset", "size", "support")
        .agg(F.expr("sum(chance * n_baskets) AS expected"))
    )
    n_items = baskets.item_codes().frame.count()
    log_tail_bound = F.expr("support - expected - support * ln(support / expected)")
    log_n_itemsets = (
        f"aggregate(sequence(1, size), 0D, (t, i) -> t + ln(({n_items} - i + 1) / i))"
    )
    log_correction = F.expr(f"{log_n_itemsets} + (size - 1) * ln(2)")
    return (
        expected_supports.withColumn("lift", F.col("support") / F.col("expected"))
        .withColumn("log10_p", (log_tail_bound + log_correction) / math.log(10))
        .where((F.col("lift") > 1) & (F.col("log10_p") <= math.log10(risk)))
    )


def _shares_by_basket_size(baskets: Baskets) -> DataFrame:
    """Return ``n_baskets`` per ``basket_size`` and the ``share`` of them containing each item."""
    members = save(baskets.members().drop("n_rows")).frame
    sizes = save(members.groupBy("basket_id").agg(F.count("*").alias("basket_size")))
    strata = sizes.frame.groupBy("basket_size").agg(F.count("*").alias("n_baskets"))
    counts = lookup(members, sizes, "basket_id").groupBy("item", "basket_size").count()
    return lookup(counts, strata, "basket_size").selectExpr(
        "item", "basket_size", "n_baskets", "count / n_baskets AS share"
    )
