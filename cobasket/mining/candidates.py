"""Candidate itemset generation, including candidates that occur in no basket.

The miner never enumerates candidates. They are used to size a run and choose itemsets to monitor.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.execution.constants import create_literal_df
from cobasket.execution.joins import lookup
from cobasket.execution.lineage import MaterializedFrame, save, num_tasks_for_output
from cobasket.execution.ordering import with_global_row_number
from cobasket.functions.itemsets import itemset_size
from cobasket.mining.baskets import Baskets
from cobasket.mining.coding import branches
from cobasket.mining.containment import match_encoded, assign_itemset_ids
from cobasket.mining.frequent import encode_frequent
from cobasket.mining.search import search
from cobasket.mining.support import MinSupport


def surviving_items(itemsets: DataFrame) -> DataFrame:
    """Return the itemset count (``n_itemsets``) and ``max_support`` per ``size`` and ``item``."""
    return (
        itemsets.selectExpr("size", "explode(itemset) AS item", "support")
        .groupBy("size", "item")
        .agg(F.count("*").alias("n_itemsets"), F.max("support").alias("max_support"))
    )


def combinations(rows: DataFrame, size: int, order: str = "item") -> DataFrame:
    """Return all combinations of ``size`` rows, with each column as an array ascending by ``order``.

    Rows are numbered, and each combination is extended only with higher-numbered rows. This avoids
    generating rows that must be filtered out. The known output size sets the partition count.
    """
    ranked = with_global_row_number(rows, [order], "rank")
    result_df = ranked.frame.select(
        "rank", *(F.array(name).alias(name) for name in rows.columns)
    )
    rows_by_rank = ranked.select("rank", F.struct(*rows.columns).alias("added"))
    for length in range(2, size + 1):
        n_tasks = num_tasks_for_output(
            rows.sparkSession, math.comb(ranked.n_rows, length)
        )
        extended_df = (
            result_df.where(f"rank < {ranked.n_rows}")
            .repartition(n_tasks, order)
            .withColumn("rank", F.expr(f"explode(sequence(rank + 1, {ranked.n_rows}))"))
        )
        result_df = lookup(extended_df, rows_by_rank, "rank").select(
            "rank",
            *(
                F.array_append(name, F.col("added")[name]).alias(name)
                for name in rows.columns
            ),
        )
    return result_df.drop("rank")


def candidate_triples(pairs: DataFrame) -> DataFrame:
    """Return all triples of the items in frequent pairs, with an ``all_pairs_frequent`` flag."""
    frequent = save(pairs.select("item_a", "item_b"))
    items = frequent.frame.selectExpr(
        "explode(array(item_a, item_b)) AS item"
    ).distinct()
    triples = combinations(items, 3).selectExpr(
        "item[0] AS item_a",
        "item[1] AS item_b",
        "item[2] AS item_c",
        "true AS all_pairs_frequent",
    )
    for join_keys in (["item_a", "item_b"], ["item_a", "item_c"], ["item_b", "item_c"]):
        pair_lookup = frequent.reduced_to(
            frequent.frame.toDF(*join_keys).withColumn("found", F.lit(True))
        )
        triples = (
            lookup(triples, pair_lookup, join_keys, "left")
            .withColumn(
                "all_pairs_frequent", F.expr("all_pairs_frequent AND found IS NOT NULL")
            )
            .select(*triples.columns)
        )
    return triples


def negative_border(baskets: Baskets, support: MinSupport) -> DataFrame:
    """Return infrequent itemsets whose proper subsets are all frequent. Their support may be 0."""
    threshold = support.among(baskets.count)
    encoded = encode_frequent(baskets, support)
    frequent = save(search(encoded))

    items = baskets.item_supports().selectExpr("array(item) AS itemset", "support")
    frequent_codes = frequent.frame.where("size(codes) = 1").selectExpr(
        "codes[0] AS codes"
    )
    pair_counts = search(encoded.at_support(1), min_size=2, max_size=2)
    pairs = (
        combinations(frequent_codes, 2, "codes")
        .join(pair_counts, "codes", "left")
        .fillna(0)
    )
    infrequent = _generate_apriori_candidates(frequent).join(
        frequent.frame, "codes", "anti"
    )
    larger_itemsets = match_encoded(
        encoded, assign_itemset_ids(encoded.decode(infrequent))
    ).counted("support")

    def filter_infrequent(itemsets: DataFrame) -> DataFrame:
        return itemsets.where(F.col("support") < threshold)

    border = filter_infrequent(items).unionByName(
        encoded.decode(filter_infrequent(pairs)).drop("codes")
    )
    return border.unionByName(larger_itemsets).select(
        "itemset", itemset_size("itemset").alias("size"), "support"
    )


def level_profile(baskets: Baskets, support: MinSupport) -> DataFrame:
    """Return level-wise search statistics per ``size``, up to the first with no frequent itemsets.

    ``n_items`` counts the items remaining from the previous level, ``n_candidates`` the itemsets
    whose proper subsets are all frequent, and ``n_frequent`` the candidates that are frequent.
    """
    frequent = save(search(encode_frequent(baskets, support)))

    def aggregate_by_size(itemsets: DataFrame, agg_expr: str) -> dict[int, int]:
        return dict(itemsets.groupBy(F.size("codes")).agg(F.expr(agg_expr)).collect())

    n_frequent = aggregate_by_size(frequent.frame, "count(*)")
    exploded_df = frequent.frame.withColumn("code", F.explode("codes"))
    n_items = aggregate_by_size(exploded_df, "count(DISTINCT code)")
    n_items[0] = baskets.item_codes().frame.count()
    n_candidates = {1: n_items[0], 2: math.comb(n_frequent.get(1, 0), 2)}
    n_candidates |= aggregate_by_size(
        _generate_apriori_candidates(frequent), "count(*)"
    )
    levels = [
        (size, n_items[size - 1], n_candidates.get(size, 0), n_frequent.get(size, 0))
        for size in range(1, len(n_frequent) + 2)
    ]
    schema = "size bigint, n_items bigint, n_candidates bigint, n_frequent bigint"
    return create_literal_df(baskets.rows.sparkSession, levels, schema)


def _generate_apriori_candidates(frequent: MaterializedFrame) -> DataFrame:
    """Return the ``codes`` of k-itemsets (k >= 3) whose (k-1)-subsets are all frequent."""
    prefix_groups = save(
        frequent.frame.where("size(codes) > 1")
        .groupBy(F.expr("slice(codes, 1, size(codes) - 1) AS prefix"))
        .agg(F.expr("sort_array(collect_list(element_at(codes, -1))) AS codes")),
        n_pairs="coalesce(sum(pow(size(codes), 2)) / 2, 0)",
    )
    candidates = (
        branches(prefix_groups.spread_for(prefix_groups.metrics["n_pairs"]))
        .withColumn("partner", F.explode("codes"))
        .selectExpr(
            "concat(prefix, array(head, partner)) AS candidate",
            "explode(prefix) AS code",
        )
    )
    subsets = candidates.selectExpr(
        "candidate", "array_remove(candidate, code) AS codes"
    )
    subset_counts = (
        lookup(subsets, frequent, "codes", "semi").groupBy("candidate").count()
    )
    return subset_counts.where("count = size(candidate) - 2").selectExpr(
        "candidate AS codes"
    )
