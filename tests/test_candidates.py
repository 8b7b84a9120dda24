"""Tests for candidate generation, the negative border and condensed representations."""

from itertools import combinations as choose

import pytest

from cobasket import MinSupport
from cobasket.mining import candidates
from cobasket.operators import condensed
from tests.helpers import (
    EDGE_CASE_ITEMS,
    compute_all_supports,
    assert_rows,
    make_baskets,
    frequent,
    get_physical_plan,
    make_random_pairs,
    subsets,
    collect_supports,
)

PAIRS = make_random_pairs(seed=31) + [(0, "once")]
FREQUENT = frequent(PAIRS, 4)
ITEMS = sorted(
    itemset[0] for itemset in compute_all_supports(PAIRS) if len(itemset) == 1
)
CANDIDATES = [
    itemset
    for itemset in subsets(ITEMS)
    if all(subset in FREQUENT for subset in choose(itemset, len(itemset) - 1) if subset)
]


@pytest.fixture
def itemsets(spark):
    rows = [
        (list(itemset), len(itemset), support) for itemset, support in FREQUENT.items()
    ]
    return spark.createDataFrame(rows, "itemset array<string>, size long, support long")


@pytest.mark.parametrize("n_items", [0, 2, 9])
def test_combinations_avoid_cross_join(spark, capsys, n_items):
    items_df = spark.createDataFrame(
        [(item,) for item in EDGE_CASE_ITEMS[:n_items]], "item string"
    )
    triples_df = candidates.combinations(items_df, 3)
    assert not any(
        node in get_physical_plan(triples_df, capsys)
        for node in ("Cartesian", "NestedLoop")
    )
    assert_rows(
        triples_df,
        [(triple,) for triple in choose(sorted(EDGE_CASE_ITEMS[:n_items]), 3)],
    )


def test_candidate_triples_are_flagged_when_all_pairs_are_frequent(spark):
    pairs_df = spark.createDataFrame(
        map(tuple, ["ab", "ac", "bc", "cd"]), ["item_a", "item_b"]
    )
    expected = [(*triple, triple == "abc") for triple in ("abc", "abd", "acd", "bcd")]
    assert_rows(candidates.candidate_triples(pairs_df), expected)


def test_negative_border_includes_zero_support_itemsets(spark, long_baskets):
    supports = compute_all_supports(PAIRS)
    expected = {
        itemset: supports[itemset] for itemset in CANDIDATES if itemset not in FREQUENT
    }
    assert 0 in expected.values()
    border_df = candidates.negative_border(make_baskets(spark, PAIRS), MinSupport(4))
    assert collect_supports(border_df) == expected


def test_level_profile_ends_at_first_empty_level(spark):
    expected = [
        (
            size,
            len({item for s in FREQUENT if len(s) == size - 1 for item in s} or ITEMS),
            sum(len(s) == size for s in CANDIDATES),
            sum(len(s) == size for s in FREQUENT),
        )
        for size in range(1, max(map(len, FREQUENT)) + 2)
    ]
    assert_rows(
        candidates.level_profile(make_baskets(spark, PAIRS), MinSupport(4)), expected
    )


def test_closed_and_maximal_itemsets(itemsets):
    superset_supports = {
        s: [n for other, n in FREQUENT.items() if set(s) < set(other)] for s in FREQUENT
    }
    closed = {s: n for s, n in FREQUENT.items() if n not in superset_supports[s]}
    maximal = {s: n for s, n in FREQUENT.items() if not superset_supports[s]}
    assert len(maximal) < len(closed) < len(FREQUENT)
    assert collect_supports(condensed.closed_itemsets(itemsets)) == closed
    assert collect_supports(condensed.maximal_itemsets(itemsets)) == maximal


def test_minimal_generators_have_no_subset_of_equal_support(itemsets):
    subset_supports = {
        s: [n for other, n in FREQUENT.items() if set(other) < set(s)] for s in FREQUENT
    }
    expected = {s: n for s, n in FREQUENT.items() if n not in subset_supports[s]}
    assert len(expected) < len(FREQUENT)
    assert collect_supports(condensed.minimal_generators(itemsets)) == expected
