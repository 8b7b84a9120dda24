"""Tests that models and statistical summaries recover known patterns in synthetic baskets."""

import math
import random
from collections import Counter

import pytest

from cobasket import MinSupport
from cobasket.models.completion import CompletionModel
from cobasket.models.compression import compressing_itemsets
from cobasket.models.response import ResponseModel, customer_baskets
from cobasket.models.segments import segment_baskets
from cobasket.operators.significance import significant_itemsets
from cobasket.plans import digests, predictions
from tests.helpers import (
    EDGE_CASE_ITEMS,
    assert_rows,
    make_baskets,
    group_items_by_key,
    frequent,
    collect_rows,
    run_sql,
    subsets,
    collect_supports,
)

BUNDLES = [("bread", "butter", "jam"), ("gin", "lime", "tonic"), ("lime", "rum")]


def make_pairs_with_bundles(
    seed: int, n_baskets: int, bundles: list[tuple[str, ...]]
) -> list[tuple]:
    """Generate (key, item) pairs from bundle ``key % 8``, if any, plus independent noise items."""
    rng = random.Random(seed)
    pairs = [(None, "a"), (0, None)]
    for key in range(n_baskets):
        noise_rate = rng.choice([0.05, 0.1, 0.6])
        noise = [
            item
            for rank, item in enumerate(EDGE_CASE_ITEMS)
            if rng.random() < noise_rate * 0.9**rank
        ]
        bundle = bundles[key % 8] if key % 8 < len(bundles) else ()
        pairs += [(key, item) for item in (*bundle, *bundle, *noise)]
    return pairs


def compute_description_length(
    baskets: list[set[str]], code_table: list[tuple]
) -> tuple[float, Counter]:
    """Return the description length in bits and code usage counts, applying itemsets in order."""
    item_counts = Counter(item for basket in baskets for item in basket)
    usage = Counter()
    for basket in map(set, baskets):
        for itemset in code_table:
            if basket.issuperset(itemset):
                basket -= set(itemset)
                usage[itemset] += 1
        usage.update(basket)
    table_bits = sum(
        math.log2(item_counts.total() / item_counts[item])
        for itemset in code_table
        for item in itemset
    )
    return (
        table_bits + sum(n * math.log2(usage.total() / n) for n in usage.values()),
        usage,
    )


def area_under_curve(scores_and_labels: list[tuple[float, bool]]) -> float:
    positives = [score for score, label in scores_and_labels if label]
    negatives = [score for score, label in scores_and_labels if not label]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / len(positives) / len(negatives)


def test_basket_sizes_and_popularity_alone_are_not_significant(spark):
    baskets = make_baskets(spark, make_pairs_with_bundles(91, 4000, bundles=[]))
    assert significant_itemsets(baskets, MinSupport(20), risk=0.05).isEmpty()


def test_injected_bundles_are_significant_with_correct_expected_support(spark):
    pairs = make_pairs_with_bundles(92, 4000, BUNDLES[:2])
    actual = significant_itemsets(
        make_baskets(spark, pairs), MinSupport(200), risk=0.05
    )
    baskets_by_size = {}
    for items in group_items_by_key(pairs).values():
        baskets_by_size.setdefault(len(items), []).append(items)
    expected = {
        itemset: sum(
            len(group)
            * math.prod(sum(item in b for b in group) / len(group) for item in itemset)
            for size, group in baskets_by_size.items()
            if size >= len(itemset)
        )
        for bundle in BUNDLES[:2]
        for itemset in subsets(bundle)[len(bundle) :]
    }
    assert collect_supports(actual, "expected") == pytest.approx(expected)


def test_compression_finds_bundles_and_matches_reference_description_length(
    spark, long_baskets
):
    pairs = make_pairs_with_bundles(93, 400, BUNDLES)
    summary = compressing_itemsets(make_baskets(spark, pairs), MinSupport(20))
    rows = summary.orderBy("ordinal").collect()
    code_table = [tuple(row.itemset) for row in rows]
    baskets = list(group_items_by_key(pairs).values())
    assert set(code_table[:3]) == set(BUNDLES)
    lengths = [
        compute_description_length(baskets, code_table[:n])[0]
        for n in range(len(code_table) + 1)
    ]
    usage = compute_description_length(baskets, code_table)[1]
    for row, before, after in zip(rows, lengths, lengths[1:]):
        assert row.n_uses == usage[tuple(row.itemset)]
        assert 0 < row.bits_saved == pytest.approx(before - after)
        assert row.size_left == pytest.approx(after / lengths[0])
    unselected = [s for s in frequent(pairs, 20) if len(s) > 1 and s not in code_table]
    assert (
        min(
            compute_description_length(baskets, [*code_table, s])[0] for s in unselected
        )
        > lengths[-1]
    )


def test_compression_and_segmentation_do_not_cap_bundle_count(spark):
    bundles = [("bag", f"first {n:02}", f"second {n:02}") for n in range(70)]
    pairs = [(key, item) for key in range(700) for item in bundles[key % 70]]
    baskets = make_baskets(spark, pairs)
    assert_rows(
        compressing_itemsets(baskets, MinSupport(5)).select("itemset"), zip(bundles)
    )
    segments = dict(collect_rows(segment_baskets(baskets, MinSupport(5)).assignments))
    assert sorted(segments[key] for key in range(70)) == list(range(1, 71))
    assert all(segments[key] == segments[key % 70] for key in segments)


def test_segmentation_separates_injected_purchase_patterns(spark):
    rng = random.Random(94)
    patterns = [("bread", "butter", "eggs", "jam"), ("gin", "ice", "lime", "tonic")]
    pairs = [
        (key, item) for key in range(150) for item in rng.sample(patterns[key >= 90], 3)
    ]
    pairs += [(150, ""), (150, None), (None, "gin")]
    pairs += [(key, item) for key in range(151, 156) for item in ("nails", "saw")]
    result = segment_baskets(make_baskets(spark, pairs), MinSupport(5))
    segments = dict(collect_rows(result.assignments))
    pattern_by_segment = {segments[0]: patterns[0], segments[90]: patterns[1]}
    assert set(pattern_by_segment) == {1, 2}
    expected = [segments[0]] * 90 + [segments[90]] * 60 + [None] + [3] * 5
    assert segments == dict(enumerate(expected)) and result.n_plain == 1
    for row in result.descriptions.where("segment < 3").collect():
        assert set(row.itemset) < set(pattern_by_segment[row.segment])
        assert row.lift == pytest.approx(156 / row.n_baskets)


def test_completion_falls_back_to_popular_items_without_leaking_held_out_item(spark):
    pairs = [(key, item) for key in range(5) for item in "xy"] + [
        (key, "") for key in range(5, 20)
    ]
    model = CompletionModel.fit(make_baskets(spark, pairs + [(20, "z")]), MinSupport(2))
    carts = [
        (1, ["y", "x", "y", None]),
        (2, ["new", "z"]),
        (3, ["x", "x"]),
        (4, None),
        (5, []),
    ]
    actual = model.test(
        spark.createDataFrame(carts, "basket_id long, items array<string>"), 5
    )
    expected = [
        (1, rank, item, item == "y") for rank, item in enumerate(["y", "", "z"], 1)
    ]
    expected += [
        (2, rank, item, item == "z") for rank, item in enumerate(["", *"xyz"], 1)
    ]
    assert_rows(actual, expected)


def test_completion_outperforms_popularity_baseline_on_open_carts(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    suggestions = predictions.basket_completion_model(spark, data_dir).collect()
    popularity_query = """
        SELECT sku FROM till_scans WHERE sku IS NOT NULL
        GROUP BY sku ORDER BY count(DISTINCT receipt_id) DESC, sku
    """
    popular_skus = [sku for (sku,) in run_sql(data_dir, popularity_query).fetchall()]
    cart_rows = run_sql(
        data_dir, "SELECT skus FROM open_carts WHERE len(list_distinct(skus)) > 1"
    )
    carts = [
        [sku for sku in skus if sku is not None] for (skus,) in cart_rows.fetchall()
    ]
    n_baseline_hits = sum(
        cart[-1]
        in [sku for sku in popular_skus if sku == cart[-1] or sku not in cart][:5]
        for cart in carts
    )
    assert len(suggestions) == 5 * len(carts)
    assert sum(row.hit for row in suggestions) > 5 * n_baseline_hits > 0


@pytest.fixture
def shoppers(spark):
    """Build baskets where all customers buy a and b, but only even IDs buy both in one visit."""
    rows = [
        (n, visit, item) for n in range(80) for visit, item in ((0, "a"), (n % 2, "b"))
    ]
    rows += [(None, 0, "a"), (1, None, "c"), (2, 0, None)]
    df = spark.createDataFrame(rows, "who long, visit long, item string")
    return customer_baskets(df, "who", "visit", "item")


def test_saved_response_model_uses_multi_item_features(spark, shoppers, tmp_path):
    labels_df = spark.createDataFrame(
        [(n, n % 2 == 0) for n in range(60)], ["customer", "label"]
    )
    ResponseModel.fit(shoppers, labels_df, MinSupport(5)).save(str(tmp_path))
    model = ResponseModel.load(spark, str(tmp_path))
    scores = dict(
        collect_rows(model.score(shoppers, spark.range(60, 82).toDF("customer")))
    )
    assert area_under_curve([(scores[n], n % 2 == 0) for n in range(60, 80)]) == 1
    assert 0 < scores[80] == scores[81] < 0.5


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([(0, True), (1, True)], 1.0)]
)
def test_empty_or_single_class_labels_give_constant_score(
    spark, shoppers, labels, expected
):
    labels_df = spark.createDataFrame(labels, "customer long, label boolean")
    model = ResponseModel.fit(shoppers, labels_df, MinSupport(5))
    scores = model.score(shoppers, spark.range(2).toDF("customer"))
    assert dict(collect_rows(scores)) == pytest.approx({0: expected, 1: expected})


def test_response_classifier_exceeds_auc_threshold_on_second_wave(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scores = dict(
        collect_rows(predictions.itemset_response_classifier(spark, data_dir))
    )
    cards = run_sql(
        data_dir, "SELECT card_no, responded FROM cards WHERE wave = 2"
    ).fetchall()
    assert set(scores) == {card for card, _ in cards}
    scores_and_labels = [
        (scores[card], label) for card, label in cards if label is not None
    ]
    assert area_under_curve(scores_and_labels) > 0.73


def test_summary_jobs_on_sample_receipts(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    significant = digests.significant_itemsets(spark, data_dir).collect()
    assert significant and all(row.support > row.expected > 0 for row in significant)
    summary = digests.compressing_itemset_summary(spark, data_dir).collect()
    assert 0 < min(row.size_left for row in summary) < 0.95
    segments = digests.basket_pattern_segments(spark, data_dir, str(tmp_path))
    stored_counts = spark.read.parquet(f"{tmp_path}/*").groupBy("segment").count()
    assert set(collect_rows(segments, "segment", "n_baskets")) == set(
        collect_rows(stored_counts)
    )
