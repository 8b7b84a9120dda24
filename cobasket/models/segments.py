"""Segment baskets into shopping missions by the frequent itemsets they share.

Following Fung, Wang and Ester (2003), each segment is seeded with one frequent itemset. The
algorithm alternates between assigning baskets to the best-fitting segment and recomputing each
segment's typical patterns, until no assignment changes. A basket's *fit* is the number of typical
patterns it contains, minus the number expected at the typical-share threshold. Both steps increase
the total fit, so the algorithm converges.

Baskets that remain unassigned then seed segments from their own top-ranked pattern. Every basket
with a pattern is therefore assigned, and no segment becomes a catch-all.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.execution.constants import create_literal_df
from cobasket.execution.joins import lookup
from cobasket.execution.lineage import MaterializedFrame, save, save_as_table
from cobasket.execution.ordering import with_global_row_number
from cobasket.functions.itemsets import is_subset
from cobasket.mining.baskets import Baskets
from cobasket.mining.coding import totals
from cobasket.mining.containment import Matches, match_frequent_encoded
from cobasket.mining.frequent import encode_frequent
from cobasket.mining.support import MinSupport
from cobasket.models.shortlist import iter_top_disjoint_itemsets


@dataclass(frozen=True)
class Segmentation:
    """The result of segmenting baskets.

    ``assignments`` maps each ``basket_id`` to a ``segment``, which is null for the ``n_plain``
    baskets that match no itemset.

    ``descriptions`` has one row per segment and ``itemset``: the segment's ``n_baskets``, the
    ``share`` of them that contain the itemset, and its ``lift`` over the share in all baskets.
    """

    assignments: DataFrame
    descriptions: DataFrame
    n_plain: int


def segment_baskets(
    baskets: Baskets, support: MinSupport, typical_share: Fraction = Fraction(1, 4)
) -> Segmentation:
    """Cluster baskets into as many segments as needed, numbered by descending seed merit.

    A pattern is typical of a segment if at least ``typical_share`` of its baskets contain it.
    Baskets with the same patterns are aggregated into one weighted row.
    """
    encoded = encode_frequent(baskets, support)
    mined = match_frequent_encoded(encoded)
    scored = mined.sets.reduced_to(
        _with_merit_score(mined.sets, encoded.item_supports(), baskets.count)
    )
    matches = Matches(scored, mined.hits).ranked(F.round("merit", 3).desc(), "itemset")
    basket_patterns = save(matches.ranks_per_basket())

    # Segments are identified by the rank of their ``seed`` until they are final.
    profiles = basket_patterns.frame.groupBy("patterns").agg(
        F.count("*").alias("n_baskets")
    )
    members = save(profiles.withColumn("seed", F.lit(None).cast("long")))
    initial = save(
        _reassign_segments(members, save(_seed_patterns(matches.sets)), typical_share)
    )
    typical = _drop_subsumed_segments(
        save(_typical_patterns(initial, typical_share)), matches.sets
    )
    while True:
        members = save_as_table(
            _reassign_segments(members, save(typical), typical_share),
            n_moved="count_if(has_moved)",
            n_unplaced="count_if(seed IS NULL)",
        )
        if not members.metrics["n_moved"]:
            if not members.metrics["n_unplaced"]:
                break
            seed_expr = "coalesce(seed, patterns[0]) AS seed"
            members = members.selectExpr("patterns", "n_baskets", seed_expr)
        typical = _typical_patterns(members, typical_share)

    segment_ids = with_global_row_number(
        members.frame.select("seed").distinct(), ["seed"], "segment"
    )
    assigned = lookup(
        lookup(basket_patterns.frame, members, "patterns"), segment_ids, "seed"
    )
    basket_ids = baskets.rows.select("basket_id").distinct()
    stats = lookup(
        lookup(_pattern_counts(members), matches.sets, "rank"), segment_ids, "seed"
    )
    return Segmentation(
        assignments=basket_ids.join(
            assigned.select("basket_id", "segment"), "basket_id", "left"
        ),
        descriptions=stats.selectExpr(
            "segment",
            "n_baskets",
            "itemset",
            "n_with / n_baskets AS share",
            f"n_with / n_baskets * {baskets.count} / support AS lift",
        ),
        n_plain=baskets.count - basket_patterns.n_rows,
    )


def _with_merit_score(
    itemsets: MaterializedFrame, item_supports: DataFrame, n_baskets: int
) -> DataFrame:
    """Add a ``merit`` column: each itemset's support times the logarithm of its lift."""
    exploded = itemsets.frame.selectExpr("*", "explode(itemset) AS item")
    log_lift = f"ln(support / {n_baskets}) - sum(ln(n_item / {n_baskets}))"
    return (
        lookup(exploded, item_supports.selectExpr("item", "support AS n_item"), "item")
        .groupBy(*itemsets.frame.columns)
        .agg(F.expr(f"support * ({log_lift}) AS merit"))
    )


def _seed_patterns(itemsets: MaterializedFrame) -> DataFrame:
    """Return each top disjoint itemset as a ``seed``, paired with the ``rank`` of each subset."""
    top_sets = iter_top_disjoint_itemsets(itemsets.frame)
    seed_items = [
        (seed.rank, seed.itemset, item) for seed in top_sets for item in seed.itemset
    ]
    schema = "seed long, whole array<string>, item string"
    seeds = create_literal_df(itemsets.frame.sparkSession, seed_items, schema)
    candidates = lookup(
        itemsets.frame.withColumn("item", F.col("itemset")[0]), seeds, "item"
    )
    return candidates.where(is_subset("itemset", "whole")).select("seed", "rank")


def _drop_subsumed_segments(
    typical: MaterializedFrame, itemsets: MaterializedFrame
) -> DataFrame:
    """Drop segments whose seed items all occur in the typical patterns of one earlier segment."""
    items = itemsets.selectExpr("rank", "size", "explode(itemset) AS item")
    typical_items = (
        lookup(typical.frame, items, "rank")
        .selectExpr("seed AS earlier", "item")
        .distinct()
    )
    seeds = lookup(typical.frame.selectExpr("seed AS rank").distinct(), items, "rank")
    overlaps = (
        lookup(seeds, typical_items, "item")
        .where("earlier < rank")
        .groupBy("rank", "size", "earlier")
    )
    subsumed = overlaps.count().where("count = size").selectExpr("rank AS seed")
    return lookup(typical.frame, subsumed, "seed", "anti")


def _typical_patterns(members: MaterializedFrame, share: Fraction) -> DataFrame:
    is_typical = f"n_with * {share.denominator} >= n_baskets * {share.numerator}"
    return _pattern_counts(members).where(is_typical).select("seed", "rank")


def _reassign_segments(
    members: MaterializedFrame, typical: MaterializedFrame, share: Fraction
) -> DataFrame:
    """Assign each pattern profile to its best-fitting segment, keeping the current one on ties."""
    profile_cols = ["patterns", "n_baskets", "own"]
    current = members.frame.selectExpr("patterns", "n_baskets", "seed AS own")
    matched = lookup(
        current.selectExpr("*", "explode(patterns) AS rank"), typical, "rank"
    )
    candidates = matched.selectExpr(*profile_cols, "seed", "1L AS n_held").unionByName(
        current.selectExpr("*", "own AS seed", "0L AS n_held")
    )
    sizes = typical.reduced_to(
        typical.frame.groupBy("seed").agg(F.expr("count(*) AS n_typical"))
    )
    fit_expr = (
        f"n_held * {share.denominator} - coalesce(n_typical, 0) * {share.numerator}"
    )
    sort_key = f"struct(seed IS NOT NULL, {fit_expr}, seed <=> own, -seed)"
    return (
        lookup(
            totals(candidates, [*profile_cols, "seed"], ["n_held"]),
            sizes,
            "seed",
            "left",
        )
        .groupBy(*profile_cols)
        .agg(F.expr(f"max_by(seed, {sort_key}) AS seed"))
        .selectExpr("patterns", "n_baskets", "seed", "NOT seed <=> own AS has_moved")
    )


def _pattern_counts(members: MaterializedFrame) -> DataFrame:
    """Count matching (``n_with``) and total (``n_baskets``) baskets per ``seed`` and ``rank``."""
    segment_sizes = members.reduced_to(totals(members.frame, ["seed"], ["n_baskets"]))
    counts = (
        members.frame.selectExpr("seed", "n_baskets", "explode(patterns) AS rank")
        .groupBy("seed", "rank")
        .agg(F.sum("n_baskets").alias("n_with"))
    )
    return lookup(counts, segment_sizes, "seed")
