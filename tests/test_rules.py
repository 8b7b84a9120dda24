"""Tests for association rules and mining requests."""

from fractions import Fraction

from cobasket import Baskets, MinSupport, association_rules
from cobasket.operators.requests import run_requests
from cobasket.operators.rules import (
    suggest_items,
    validate_rules,
    with_interest_measures,
)
from tests.helpers import (
    SMALL_PAIRS,
    assert_rows,
    make_baskets,
    group_items_by_key,
    frequent,
    make_random_pairs,
)

RULES = [
    (["a"], "x", 0.5),
    (["a", "b"], "x", 0.9),
    (["a"], "y", 0.6),
    (["q"], "a", 1.0),
]
CARTS = [(1, "a"), (1, "b"), (2, "a"), (2, "x"), (2, "x"), (3, "b"), (4, "a")]


def make_rules_df(spark):
    return spark.createDataFrame(RULES, ["antecedent", "consequent", "confidence"])


def test_rules_match_brute_force(spark):
    pairs = make_random_pairs(seed=71)
    supports = frequent(pairs, 3)
    n_baskets = len(group_items_by_key(pairs))
    expected = []
    for itemset, n in supports.items():
        for item in itemset:
            antecedent = tuple(other for other in itemset if other != item)
            if antecedent and 2 * n >= supports[antecedent]:
                confidence = n / supports[antecedent]
                lift = confidence * n_baskets / supports[item,]
                expected.append((antecedent, item, n, confidence, lift))
    rules = association_rules(make_baskets(spark, pairs), MinSupport(3), Fraction(1, 2))
    assert_rows(rules, expected)


def test_interest_measures_for_asymmetric_pair(spark):
    item_lists = ["ab"] * 2 + ["b"] * 3 + [""] * 5
    baskets = make_baskets(
        spark, [(n, i) for n, items in enumerate(item_lists) for i in items or [""]]
    )
    rules = association_rules(baskets, MinSupport(2), Fraction(0))
    assert_rows(
        with_interest_measures(rules, baskets.count),
        [
            (["a"], "b", 2, 1.0, 2.0, 0.1, None, 0.7, 0.6),
            (["b"], "a", 2, 0.4, 2.0, 0.1, 0.8 / 0.6, 0.7, 0.6),
        ],
    )


def test_suggestions_use_highest_confidence_rule_and_exclude_basket_items(spark):
    actual = suggest_items(make_rules_df(spark), make_baskets(spark, CARTS), n=1)
    assert_rows(actual, [(1, 1, "x", 0.9), (2, 1, "y", 0.6), (4, 1, "y", 0.6)])


def test_rule_with_unmatched_antecedent_has_null_test_confidence(spark):
    expected_metrics = [(3, 1, 1 / 3), (1, 0, 0.0), (3, 0, 0.0), (0, 0, None)]
    actual = validate_rules(make_rules_df(spark), make_baskets(spark, CARTS))
    assert_rows(
        actual, [rule + metrics for rule, metrics in zip(RULES, expected_metrics)]
    )


def test_invalid_requests_are_rejected_without_blocking_valid_requests(spark):
    outcomes = {
        ("1", "3", None): ("done", 6, 7, 3),
        ("1", "001", "0"): ("done", 6, 16, 4),
        ("2", "3", None): ("done", 5, 7, 3),
        ("1", "4", "2"): ("done", 4, 1, 1),
        ("1", "1", "999999999"): ("done", 0, 0, 0),
    }
    rejections = {
        "bad_case": [(None, "0", "x"), ("01", "3", None), (" 1", "3", None)],
        "bad_support": [
            ("1", text, "x") for text in (None, "00", "3\n", "٣", "+3", "1234567890")
        ],
        "bad_filter": [("1", "3", ""), ("1", "3", "-1"), ("2", "3", "0")],
    }
    for status, requests in rejections.items():
        outcomes |= dict.fromkeys(requests, (status, None, None, None))
    requests_df = spark.createDataFrame(
        [(request_id, *request) for request_id, request in enumerate(outcomes)],
        "request_id long, case_no string, min_support string, row_filter string",
    )
    pairs = [(str(key), item) for key, item in SMALL_PAIRS]
    results = run_requests(
        requests_df, Baskets(spark.createDataFrame(pairs, ["basket_id", "item"]))
    )
    assert_rows(
        results.summary,
        [(request_id, *row) for request_id, row in enumerate(outcomes.values())],
    )
    assert_rows(results.itemsets.where("request_id = 3"), [(3, ["100"], 1, 4)])
