"""Basket coverage metrics and greedy maximum-coverage pattern selection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.execution.constants import create_literal_df
from cobasket.execution.joins import lookup
from cobasket.execution.lineage import save
from cobasket.mining.baskets import Baskets
from cobasket.mining.containment import Matches


def basket_coverage(baskets: Baskets, matches: Matches) -> DataFrame:
    """Return each basket's ``size``, its ``n_patterns`` matches and its ``n_covered`` items.

    ``best_pattern`` is the largest match, with ties broken by highest support, then itemset order.
    """
    ranked = matches.ranked(F.desc("size"), F.desc("support"), "itemset")
    coverage = (
        ranked.hits_with("rank", "itemset")
        .selectExpr("basket_id", "rank", "posexplode(itemset) AS (place, item)")
        .groupBy("basket_id", "item")
        .agg(F.expr("count_if(place = 0) AS n_patterns"), F.min("rank").alias("rank"))
        .groupBy("basket_id")
        .agg(
            F.sum("n_patterns").alias("n_patterns"),
            F.count("*").alias("n_covered"),
            F.min("rank").alias("rank"),
        )
    )
    patterns_by_rank = ranked.sets.selectExpr("rank", "itemset AS best_pattern")
    return (
        baskets.sizes()
        .join(lookup(coverage, patterns_by_rank, "rank"), "basket_id", "left")
        .fillna({"n_patterns": 0, "n_covered": 0})
        .select("basket_id", "size", "n_patterns", "n_covered", "best_pattern")
    )


def greedy_cover(matches: Matches, max_patterns: int) -> DataFrame:
    """Greedily select up to ``max_patterns`` patterns, each covering the most uncovered baskets.

    Ties are broken by smallest size, then itemset order. Each ``pick`` has the number of newly
    covered baskets (``n_new``) and the running total (``n_covered``).
    """
    ranked = matches.ranked("size", "itemset")
    profiles = (
        ranked.ranks_per_basket()
        .groupBy("patterns")
        .agg(F.count("*").alias("n_baskets"))
    )
    uncovered = save(profiles).frame
    picks, n_covered = [], 0
    for pick in range(1, max_patterns + 1):
        best = (
            uncovered.selectExpr("explode(patterns) AS rank", "n_baskets")
            .groupBy("rank")
            .agg(F.sum("n_baskets").alias("n_new"))
            .orderBy(F.desc("n_new"), "rank")
            .first()
        )
        if best is None:
            break
        n_covered += best.n_new
        picks.append((pick, best.rank, best.n_new, n_covered))
        uncovered = uncovered.where(~F.array_contains("patterns", best.rank))
    schema = "pick bigint, rank bigint, n_new bigint, n_covered bigint"
    selected = lookup(
        create_literal_df(profiles.sparkSession, picks, schema), ranked.sets, "rank"
    )
    return selected.select("pick", "itemset", "support", "n_new", "n_covered")
