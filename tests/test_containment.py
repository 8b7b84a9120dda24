"""Tests for matching itemsets to the baskets that contain them."""

from pyspark.sql import functions as F

from cobasket import Baskets, MinSupport, count_support, match
from cobasket.mining.containment import match_frequent
from cobasket.operators.coverage import basket_coverage, greedy_cover
from tests.helpers import (
    EDGE_CASE_ITEMS,
    compute_all_supports,
    assert_rows,
    make_baskets,
    group_items_by_key,
    frequent,
    get_physical_plan,
    make_random_pairs,
    subsets,
    collect_supports,
)

PAIRS = make_random_pairs(seed=11)
SETS = subsets(EDGE_CASE_ITEMS[:8]) + [
    ("100", "unknown"),
    ("unknown",),
    tuple(sorted(EDGE_CASE_ITEMS)),
]


def make_itemsets_df(spark):
    return spark.createDataFrame(
        [(list(itemset),) for itemset in SETS], "itemset array<string>"
    )


def find_contained_patterns(items, patterns):
    return [
        itemset
        for itemset in patterns
        if len(itemset) > 1 and items.issuperset(itemset)
    ]


def test_match_returns_containing_baskets_with_details(spark, every_path):
    members_df = (
        make_baskets(spark, PAIRS)
        .members()
        .withColumn("note", F.expr("basket_id || item"))
    )
    matches_df = match(
        Baskets(members_df), make_itemsets_df(spark), detail="note"
    ).hits_with("itemset")
    assert_rows(
        matches_df.select("itemset", "basket_id", F.sort_array("details")),
        [
            (itemset, key, [f"{key}{item}" for item in itemset])
            for itemset in SETS
            for key, items in group_items_by_key(PAIRS).items()
            if items.issuperset(itemset)
        ],
    )


def test_count_support_includes_zero_counts_and_avoids_cross_join(
    spark, long_baskets, capsys
):
    supports_df = count_support(make_baskets(spark, PAIRS), make_itemsets_df(spark))
    expected = compute_all_supports(PAIRS)
    assert collect_supports(supports_df) == {
        itemset: expected[itemset] for itemset in SETS
    }
    plan = get_physical_plan(supports_df, capsys)
    assert not any(node in plan for node in ("Cartesian", "NestedLoop", "Python"))


def test_coverage_includes_every_basket(spark, long_baskets):
    baskets = make_baskets(spark, PAIRS)
    patterns = frequent(PAIRS, 4)
    expected = []
    for key, items in group_items_by_key(PAIRS).items():
        matched = find_contained_patterns(items, patterns)
        best = min(matched, key=lambda s: (-len(s), -patterns[s], s), default=None)
        expected.append(
            (key, len(items), len(matched), len(set().union(*matched)), best)
        )
    assert_rows(
        basket_coverage(baskets, match_frequent(baskets, MinSupport(4))), expected
    )


def test_greedy_cover_stops_when_no_itemset_increases_coverage(spark):
    patterns = frequent(PAIRS, 4)
    uncovered = [
        matched
        for items in group_items_by_key(PAIRS).values()
        if (matched := find_contained_patterns(items, patterns))
    ]
    n_coverable, expected = len(uncovered), []
    while uncovered:
        best = min(
            patterns,
            key=lambda s: (-sum(s in matched for matched in uncovered), len(s), s),
        )
        n_new = sum(best in matched for matched in uncovered)
        uncovered = [matched for matched in uncovered if best not in matched]
        expected.append(
            (
                len(expected) + 1,
                best,
                patterns[best],
                n_new,
                n_coverable - len(uncovered),
            )
        )
    matches = match_frequent(make_baskets(spark, PAIRS), MinSupport(4))
    assert 2 < len(expected) < 30
    assert_rows(greedy_cover(matches, 30), expected)
