"""Contrast set mining between two classes of baskets (Bay and Pazzani, 2001)."""

from statistics import NormalDist

from pyspark.sql import DataFrame

from cobasket.execution.joins import lookup
from cobasket.execution.lineage import save
from cobasket.mining.baskets import Baskets
from cobasket.mining.coding import totals
from cobasket.mining.containment import count_support_encoded
from cobasket.mining.frequent import encode_across_groups, frequent_itemsets_encoded
from cobasket.mining.support import MinSupport


def contrast_itemsets(
    baskets: Baskets, labels: DataFrame, support: MinSupport, risk: float
) -> DataFrame:
    """Find itemsets, frequent in either class, whose relative support differs between the classes.

    ``labels`` has a boolean ``label`` for each ``basket_id`` to include. Each output row has the
    support per class (``n_true`` and ``n_false``), the ``difference`` in relative support and its
    ``z_score``. The significance level ``risk`` is Bonferroni-corrected over all tested itemsets.
    """
    valid_labels = labels.select("basket_id", "label").dropna()
    labelled_baskets = Baskets(
        lookup(baskets.rows, valid_labels, "basket_id"), ["label"]
    )
    encoded = encode_across_groups(labelled_baskets, support)
    candidates = save(
        frequent_itemsets_encoded(encoded).select("itemset", "size").distinct()
    )
    class_candidates = candidates.frame.selectExpr(
        "*", "explode(array(true, false)) AS label"
    )
    counts = count_support_encoded(encoded, class_candidates).selectExpr(
        "itemset",
        "size",
        "if(label, support, 0) AS n_true",
        "if(label, 0, support) AS n_false",
    )

    class_sizes = dict(labelled_baskets.counts().collect())
    n_pos = class_sizes.get(True, 0)
    n_neg = class_sizes.get(False, 0)
    difference = f"try_divide(n_true, {n_pos}) - try_divide(n_false, {n_neg})"
    p_pooled = f"(n_true + n_false) / {n_pos + n_neg}"
    variance = f"{p_pooled} * (1 - {p_pooled}) * (try_divide(1, {n_pos}) + try_divide(1, {n_neg}))"
    z_critical = -NormalDist().inv_cdf(risk / 2 / max(candidates.n_rows, 1))
    return (
        totals(counts, ["itemset", "size"], ["n_true", "n_false"])
        .selectExpr("*", f"{difference} AS difference")
        .selectExpr("*", f"try_divide(difference, sqrt({variance})) AS z_score")
        .where(f"abs(z_score) >= {z_critical}")
    )
