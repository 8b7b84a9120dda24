"""Tests that constrained mining matches unconstrained mining followed by a filter."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from cobasket import MinSupport
from cobasket.mining import search
from cobasket.operators import constraints
from tests.helpers import (
    EDGE_CASE_ITEMS,
    assert_rows,
    make_baskets,
    group_items_by_key,
    frequent,
    make_random_pairs,
    collect_supports,
)

PAIRS = make_random_pairs(seed=51, n_baskets=60)


@pytest.fixture(autouse=True)
def early_pruning(monkeypatch):
    """Lower the thresholds so small test inputs trigger constraint pruning, as large ones do."""
    monkeypatch.setattr(search, "_FEW_SUBSETS", 0)
    monkeypatch.setattr(search, "_FEW_SUBSETS_PER_PAIR", 5)


def test_constraint_prunes_search_when_all_itemsets_are_frequent(spark):
    items = [f"{n:02}" for n in range(40)]
    baskets = make_baskets(spark, [(key, item) for key in range(3) for item in items])
    prices_df = spark.createDataFrame(
        [(i, 1, True) for i in items], ["item", "price", "featured"]
    )
    bundles_df = constraints.bundles_within_budget(
        baskets, MinSupport(3), prices_df, budget=2
    )
    assert_rows(bundles_df.groupBy("size").count(), [(1, 40), (2, 780)])


def test_bundles_skip_unpriced_items_without_reducing_basket_count(spark, long_baskets):
    prices = dict(zip(EDGE_CASE_ITEMS, [4, None, 0, 3, -1, 3, 11, 2, 1]))
    featured = {"", "42", "98"}
    prices_df = spark.createDataFrame(
        [(item, price, item in featured) for item, price in prices.items()],
        "item string, price long, featured boolean",
    )
    support = MinSupport.one_in(30)
    valid_prices = {
        item: price
        for item, price in prices.items()
        if price is not None and price >= 0
    }
    expected = [
        (s, len(s), n, total)
        for s, n in frequent(
            PAIRS, support.among(len(group_items_by_key(PAIRS)))
        ).items()
        if featured & set(s)
        and (total := sum(valid_prices.get(item, 99) for item in s)) <= 7
    ]
    baskets = make_baskets(spark, PAIRS)
    assert_rows(
        constraints.bundles_within_budget(baskets, support, prices_df, 7), expected
    )


def test_cohesion_divides_by_max_item_support(spark, long_baskets):
    supports = frequent(PAIRS, 2)
    cohesions = {s: n / max(supports[item,] for item in s) for s, n in supports.items()}
    cohesive = [
        s for s, cohesion in cohesions.items() if len(s) > 1 and cohesion >= 0.25
    ]
    expected = [(s, len(s), supports[s], cohesions[s]) for s in cohesive]
    result_df = constraints.cohesive_itemsets(
        make_baskets(spark, PAIRS), MinSupport(2), Fraction(1, 4)
    )
    assert_rows(result_df, expected)


def test_multilevel_itemsets_allow_non_tree_taxonomy(spark, long_baskets):
    taxonomy = [
        ("p", "other", "D"),
        ("q", "other", "E"),
        ("r", None, "D"),
        ("s", "c", None),
    ]
    rng = random.Random(52)
    pairs = [
        (key, item)
        for key in range(30)
        for item in rng.sample("pqrsu", rng.randint(1, 4))
    ]
    hierarchy_by_item = {row[0]: row for row in taxonomy}
    ancestor_pairs = [
        (key, name) for key, item in pairs for name in hierarchy_by_item.get(item, ())
    ]
    expected = {
        itemset: n
        for itemset, n in frequent(pairs + ancestor_pairs, 3).items()
        if all(len(set(row) & set(itemset)) < 2 for row in taxonomy)
    }
    taxonomy_df = spark.createDataFrame(
        taxonomy, "item string, kind string, area string"
    )
    baskets = make_baskets(spark, pairs)
    result_df = constraints.multilevel_itemsets(
        baskets, MinSupport(3), taxonomy_df, ["kind", "area"]
    )
    assert collect_supports(result_df) == expected


def test_finds_high_value_itemsets_with_subsets_below_threshold(spark, every_path):
    rng = random.Random(53)
    sales = [(*pair, rng.randint(1, 50)) for pair in PAIRS if None not in pair]
    baskets = group_items_by_key(PAIRS)
    supports = frequent(PAIRS, 3)
    values = Counter()
    for key, item, value in sales:
        values.update(
            {s: value for s in supports if item in s and baskets[key].issuperset(s)}
        )
    total = sum(value for _, _, value in sales)
    high_value_sets = {
        itemset: value for itemset, value in values.items() if 15 * value >= total
    }
    assert any(
        itemset[1:] not in high_value_sets
        for itemset in high_value_sets
        if len(itemset) > 1
    )
    sales_df = spark.createDataFrame(sales, "basket_id long, item string, value long")
    assert_rows(
        constraints.high_value_itemsets(sales_df, MinSupport(3), Fraction(1, 15)),
        [(s, len(s), supports[s], value) for s, value in high_value_sets.items()],
    )
