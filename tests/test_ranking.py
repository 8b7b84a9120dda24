"""Tests for top-k itemsets, co-occurring items and pair metrics with many ties and long baskets."""

from fractions import Fraction
from itertools import combinations

import pytest

from cobasket import Baskets, MinSupport
from cobasket.operators.affinity import similar_baskets, substitute_pairs
from cobasket.operators.ranking import top_companions, top_itemsets
from tests.helpers import (
    compute_all_supports,
    assert_rows,
    make_baskets,
    group_items_by_key,
    make_random_pairs,
)

PAIRS = make_random_pairs(seed=41, n_baskets=25)

# Eight frequent items that occur only in single-item baskets, plus one rare bundle.
MOSTLY_SINGLETON_PAIRS = [(key, f"alone{key % 8}") for key in range(40)] + [
    (50, "x"),
    (50, "y"),
    (50, "z"),
]


@pytest.mark.parametrize(
    ("pairs", "k"),
    [(PAIRS, 1), (PAIRS, 60), (MOSTLY_SINGLETON_PAIRS, 4), (MOSTLY_SINGLETON_PAIRS, 9)],
)
def test_top_itemsets(spark, long_baskets, pairs, k):
    ranked = sorted(
        (-n, len(s), s) for s, n in compute_all_supports(pairs).items() if len(s) > 1
    )
    expected = [(rank, s, size, -n) for rank, (n, size, s) in enumerate(ranked[:k], 1)]
    assert_rows(top_itemsets(make_baskets(spark, pairs), k), expected)


def test_top_itemsets_of_single_long_basket_break_ties_by_size_then_name(spark):
    actual = top_itemsets(make_baskets(spark, [(1, f"{n:03}") for n in range(300)]), 20)
    assert_rows(actual, [(n, ("000", f"{n:03}"), 2, 1) for n in range(1, 21)])


def test_top_companions_include_single_cooccurrences_in_name_order(spark, long_baskets):
    pairs = PAIRS + [(10_000, "rare"), (777, "lonely")]
    supports = compute_all_supports(pairs)
    n_baskets = len(group_items_by_key(pairs))
    expected = []
    for item in set().union(*group_items_by_key(pairs).values()):
        cooccurrences = [
            (-n, s[s[0] == item])
            for s, n in supports.items()
            if len(s) == 2 and item in s
        ]
        for rank, (n, other) in enumerate(sorted(cooccurrences)[:4], 1):
            confidence = -n / supports[item,]
            lift = confidence * n_baskets / supports[other,]
            expected.append((item, rank, other, -n, confidence, lift))
    assert_rows(top_companions(make_baskets(spark, pairs), 4), expected)


def test_substitutes_include_pairs_at_threshold_or_with_zero_cooccurrence(spark):
    item_lists = ["ab", "a", "a", "a", "bc", "bc", "b", "d"]
    baskets = make_baskets(
        spark, [(n, item) for n, items in enumerate(item_lists) for item in items]
    )
    actual = substitute_pairs(baskets, MinSupport(2), Fraction(1, 2))
    assert_rows(actual, [("a", "b", 1, 2.0), ("a", "c", 0, 1.0)])


def test_jaccard_similarity_includes_high_frequency_items(spark, long_baskets):
    baskets = {str(key): items for key, items in group_items_by_key(PAIRS).items()}
    overlaps = [
        (a, b, len(baskets[a] & baskets[b]), len(baskets[a] | baskets[b]))
        for a, b in combinations(sorted(baskets), 2)
    ]
    expected = [
        (a, b, n, n / n_union)
        for a, b, n, n_union in overlaps
        if n >= 2 and 2 * n >= n_union
    ]
    assert_rows(
        similar_baskets(make_baskets(spark, PAIRS), 2, Fraction(1, 2)), expected
    )


def test_items_in_every_basket_do_not_generate_candidate_pairs(spark):
    # A self-join on the seven common items would produce over a billion pairs.
    items_expr = "explode(flatten(array(sequence(-7, -1), sequence(5 * twin, 5 * twin + 4)))) AS item"
    df = (
        spark.range(20_000)
        .selectExpr("id", "greatest(id, 1) AS twin")
        .selectExpr("id", items_expr)
    )
    actual = similar_baskets(Baskets.of(df, "id", "item"), 7, Fraction(1, 2))
    assert_rows(actual, [("0", "1", 12, 1.0)])
