"""Tests comparing the itemset miner with a brute-force reference on every execution path."""

import math
from collections import Counter

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.ml.fpm import FPGrowth

from cobasket import (
    Baskets,
    MinSupport,
    frequent_items,
    frequent_itemsets,
    frequent_pairs,
)
from cobasket.execution.settings import PREFIX_CODES
from cobasket.mining import in_task
from cobasket.mining.frequent import encode_frequent
from cobasket.sources import retail
from tests.helpers import (
    EDGE_CASE_ITEMS,
    SMALL_PAIRS,
    assert_rows,
    make_baskets,
    group_items_by_key,
    frequent,
    make_random_pairs,
    subsets,
    collect_supports,
)


@pytest.fixture
def level_by_level(configure):
    """Force level-wise search by disabling in-task mining of prefixes."""
    configure({PREFIX_CODES.key: 0})


@pytest.mark.parametrize(("support", "n_itemsets"), [(1, 16), (3, 7), (7, 0)])
def test_min_support_is_inclusive_and_ignores_duplicates(spark, support, n_itemsets):
    actual = collect_supports(
        frequent_itemsets(make_baskets(spark, SMALL_PAIRS), MinSupport(support))
    )
    assert actual == frequent(SMALL_PAIRS, support)
    assert len(actual) == n_itemsets


def test_empty_input_returns_empty_df_with_expected_schema(spark):
    actual = frequent_itemsets(make_baskets(spark, []), MinSupport.one_in(10))
    assert actual.dtypes == [
        ("itemset", "array<string>"),
        ("size", "bigint"),
        ("support", "bigint"),
    ]
    assert actual.isEmpty()


def test_edge_case_items_match_brute_force(spark, every_path):
    pairs = make_random_pairs(seed=1, n_long=4)
    actual = frequent_itemsets(make_baskets(spark, pairs), MinSupport(3))
    assert collect_supports(actual) == frequent(pairs, 3)


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_ITEMS), max_size=10), min_size=5, max_size=20
    ),
    st.integers(1, 4),
)
def test_generated_baskets_match_brute_force(spark, long_baskets, item_lists, support):
    pairs = [(key, item) for key, items in enumerate(item_lists) for item in items]
    actual = frequent_itemsets(make_baskets(spark, pairs), MinSupport(support))
    assert collect_supports(actual) == frequent(pairs, support)


def test_deep_level_wise_search_matches_brute_force(spark, level_by_level):
    pairs = make_random_pairs(seed=2, n_long=3)
    actual = collect_supports(
        frequent_itemsets(make_baskets(spark, pairs), MinSupport(2))
    )
    assert actual == frequent(pairs, 2)
    assert max(map(len, actual)) > 6


@pytest.mark.parametrize(("min_size", "max_size"), [(1, 1), (2, 2), (3, 4)])
def test_size_limits(spark, min_size, max_size):
    pairs = make_random_pairs(seed=3)
    baskets = make_baskets(spark, pairs)
    actual = frequent_itemsets(
        baskets, MinSupport(2), min_size=min_size, max_size=max_size
    )
    expected = {
        s: n for s, n in frequent(pairs, 2).items() if min_size <= len(s) <= max_size
    }
    assert collect_supports(actual) == expected


def test_rejects_min_size_above_max_size(spark):
    with pytest.raises(ValueError):
        frequent_itemsets(make_baskets(spark, []), MinSupport(), min_size=3, max_size=2)


@pytest.mark.parametrize("support", [1, 3])
def test_item_and_pair_mining_with_rare_items_and_identical_baskets(
    spark, configure, support
):
    configure({PREFIX_CODES.key: 8})
    pairs = make_random_pairs(seed=4) + [
        (500 + key, item) for key in range(3) for item in "pqrstuvw"
    ]
    expected = frequent(pairs, support)
    baskets = make_baskets(spark, pairs)
    for size, mine in ((1, frequent_items), (2, frequent_pairs)):
        rows = [
            (*itemset, n) for itemset, n in expected.items() if len(itemset) == size
        ]
        assert_rows(mine(baskets, MinSupport(support)), rows)


def test_finds_itemsets_that_occur_only_in_long_baskets(spark, long_baskets):
    pairs = [(key, item) for key in range(3) for item in "abcdefgh"] + [
        (9, "a"),
        (9, "z"),
    ]
    actual = frequent_itemsets(make_baskets(spark, pairs), MinSupport(3))
    assert collect_supports(actual) == frequent(pairs, 3)


def test_long_basket_is_counted_without_collecting_it_into_an_array(spark):
    n_triples = 20_000
    short_df = spark.range(6 * n_triples).selectExpr(
        "id div 3 AS key", f"id % {3 * n_triples} item"
    )
    long_df = spark.range(3 * n_triples).selectExpr("-1 AS key", "id AS item")
    baskets = Baskets.of(short_df.union(long_df), "key", "item")
    encoded = encode_frequent(baskets, MinSupport(3))
    assert encoded.short.frame.selectExpr("max(size(codes))").first()[0] == 3
    counts = (
        frequent_itemsets(baskets, MinSupport(3)).groupBy("size", "support").count()
    )
    assert_rows(
        counts, [(size, 3, math.comb(3, size) * n_triples) for size in (1, 2, 3)]
    )


def test_in_task_mining_respects_prefix_code_limit(spark, configure, monkeypatch):
    limit, original_finish = 200, in_task.finish

    def finish_with_size_check(batches, **options):
        batches, sizes = list(batches), Counter()
        for row in (row for batch in batches for row in batch.to_pylist()):
            sizes[tuple(row["prefix"])] += len(row["codes"])
        if max(sizes.values(), default=0) > limit:
            raise ValueError(f"too large: {sizes}")
        yield from original_finish(batches, **options)

    configure({PREFIX_CODES.key: limit})
    monkeypatch.setattr(in_task, "finish", finish_with_size_check)
    skewed_pairs = [
        (5000 + key, item) for key in range(500) for item in EDGE_CASE_ITEMS[3:8]
    ]
    pairs = make_random_pairs(seed=8, n_baskets=1000) + skewed_pairs
    actual = frequent_itemsets(make_baskets(spark, pairs), MinSupport(4))
    assert collect_supports(actual) == frequent(pairs, 4)


def test_grouped_mining_uses_per_group_baskets_and_thresholds(spark, every_path):
    groups = {
        "": make_random_pairs(5, 60),
        "b": make_random_pairs(6, 15),
        "c": [(1, "a")],
    }
    rows = [(group, *pair) for group, pairs in groups.items() for pair in pairs] + [
        (None, 1, "a")
    ]
    df = spark.createDataFrame(rows, "shop string, key long, item string")
    support = MinSupport.one_in(10, at_least=2)
    actual = frequent_itemsets(Baskets.of(df, "key", "item", by=["shop"]), support)
    assert_rows(
        actual,
        [
            (group, itemset, len(itemset), n)
            for group, pairs in groups.items()
            for itemset, n in frequent(
                pairs, support.among(len(group_items_by_key(pairs)))
            ).items()
        ],
    )


def test_task_retries_do_not_change_results(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    pairs = make_random_pairs(seed=7)
    df = make_baskets(spark, pairs).rows
    flaky_baskets = Baskets(df.mapInArrow(fail_on_first_attempt, df.schema)).saved()
    support = MinSupport.one_in(10)
    expected = frequent(pairs, support.among(len(group_items_by_key(pairs))))
    assert collect_supports(frequent_itemsets(flaky_baskets, support)) == expected


def test_receipt_itemsets_match_fp_growth(spark, data_root):
    receipts = retail.read_receipt_baskets(spark, f"{data_root}/sf0.01")
    actual = collect_supports(frequent_itemsets(receipts, MinSupport(10)))
    model = FPGrowth(minSupport=9.5 / receipts.count).fit(receipts.assembled())
    assert actual == {
        tuple(sorted(items)): n for items, n in model.freqItemsets.collect()
    }
    assert all(
        actual[subset] >= n
        for itemset, n in actual.items()
        for subset in subsets(itemset)
    )
