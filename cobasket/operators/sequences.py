"""Sequential pattern mining: ordered sequences of itemsets that are frequent across keys."""

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.execution.joins import lookup
from cobasket.execution.lineage import save
from cobasket.mining.baskets import Baskets
from cobasket.mining.frequent import frequent_items
from cobasket.mining.support import MinSupport

# Prefix growth stays distributed until the projected database has fewer items than this.
_ITEMS_PER_TASK = 500_000


def frequent_sequences(visits: DataFrame, support: MinSupport) -> DataFrame:
    """Return every frequent ``sequence`` of itemsets occurring on strictly increasing days.

    ``visits`` must have the non-null columns ``basket_id``, ``day`` and ``item``. Infrequent items
    and duplicates are first removed in a distributed step, which bounds each key's history by the
    number of days times the number of frequent items, regardless of its row count. Patterns are
    mined with PrefixSpan (Pei et al., 2001).
    """
    baskets = Baskets(visits)
    filtered_visits = lookup(visits, frequent_items(baskets, support), "item", "semi")
    histories = save(
        filtered_visits.groupBy("basket_id", "day")
        .agg(F.collect_set("item").alias("items"))
        .groupBy("basket_id")
        .agg(F.expr("sort_array(collect_list(struct(day, items))).items AS sequence")),
        longest="coalesce(max(size(flatten(sequence))), 1)",
        n_pairs="coalesce(sum(pow(size(flatten(sequence)), 2)), 0)",
    )
    # PrefixSpan takes support as a fraction of its input rows and rounds the count up.
    support_ratio = (support.among(baskets.count) - 0.5) / max(histories.n_rows, 1)
    prefix_span = PrefixSpan(
        minSupport=min(support_ratio, 1.0),
        maxPatternLength=histories.metrics["longest"],
        maxLocalProjDBSize=_ITEMS_PER_TASK,
    )
    sequences = histories.spread_for(histories.metrics["n_pairs"]).where(
        F.lit(support_ratio <= 1)
    )
    return prefix_span.findFrequentSequentialPatterns(sequences).select(
        F.transform("sequence", lambda itemset: F.sort_array(itemset)).alias(
            "sequence"
        ),
        F.col("freq").alias("support"),
    )
