"""Tests that sampling, lossy counting and sketches stay within their error bounds."""

import random
from fractions import Fraction

import pyarrow as pa
import pytest

from cobasket import Baskets, MinSupport
from cobasket.operators import approximate, lossy_counts, summaries
from cobasket.plans import estimates, sql_parts
from tests.helpers import (
    compute_all_supports,
    assert_rows,
    make_baskets,
    group_items_by_key,
    frequent,
    make_random_pairs,
    collect_rows,
    run_sql,
    collect_supports,
)


def make_divisor_baskets(spark, n_keys: int, divisors: list[int]) -> Baskets:
    """Build baskets whose items are the values in `divisors` that evenly divide the key."""
    df = spark.range(n_keys).selectExpr(
        "id", f"explode(array{tuple(divisors)}) AS divisor"
    )
    return Baskets.of(df.where("id % divisor = 0"), "id", "divisor")


def test_sampled_estimates_are_deterministic_and_within_tolerance(spark):
    baskets = make_divisor_baskets(spark, 210_000, [2, 3, 5, 7])
    runs = [
        collect_supports(
            approximate.sampled_itemsets(source, MinSupport.one_in(12), 0.1),
            "est_support",
        )
        for source in (baskets, Baskets(baskets.rows.repartition(3)))
    ]
    divisors = {"2": 2, "3": 3, "5": 5, "7": 7, "23": 6, "25": 10, "27": 14, "35": 15}
    exact_supports = {
        tuple(digits): 210_000 // divisor for digits, divisor in divisors.items()
    }
    assert runs[0] == runs[1] == pytest.approx(exact_supports, rel=0.1)
    assert runs[0] != exact_supports


def test_small_input_is_not_downsampled(spark):
    pairs = make_random_pairs(seed=81)
    result_df = approximate.sampled_itemsets(
        make_baskets(spark, pairs), MinSupport(4), 0.25
    )
    assert collect_supports(result_df, "est_support") == frequent(pairs, 4)


def test_heavy_pairs_undercount_is_within_error_bound(
    spark, long_baskets, configure, monkeypatch
):
    monkeypatch.setattr(approximate, "_STRETCH_ITEMS", 300)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    pairs = make_random_pairs(seed=82, n_baskets=2000)
    supports = compute_all_supports(pairs)
    n = len(group_items_by_key(pairs))
    share, error = Fraction(1, 25), Fraction(1, 50)
    rows = approximate.heavy_pairs(make_baskets(spark, pairs), share, error).collect()
    undercounts = {(a, b): supports[a, b] - estimate for a, b, estimate in rows}
    assert {
        s for s, support in supports.items() if len(s) == 2 and support >= share * n
    } <= set(undercounts)
    assert all(supports[pair] >= (share - error) * n for pair in undercounts)
    assert min(undercounts.values()) >= 0 and 0 < max(undercounts.values()) <= error * n


def test_lossy_counting_prunes_infrequent_pairs():
    rng = random.Random(83)
    second_items = [
        0 if n % 10 == 0 else rng.randrange(1, 10**9) for n in range(10_000)
    ]
    baskets = [["x", str(item)] for item in second_items] + [
        [*map(str, range(1, 50_000))]
    ]
    counts = lossy_counts.count_pairs(
        [pa.record_batch({"items": baskets})], Fraction(1, 100), 1
    )
    actual = [tuple(row.values()) for batch in counts for row in batch.to_pylist()]
    assert actual == [(None, None, 10_001), ("0", "x", 1000)]


def test_heavy_pairs_scans_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = make_divisor_baskets(spark, 600, [2, 3]).rows
    baskets = Baskets(df.mapInArrow(count_rows, df.schema))
    assert_rows(
        approximate.heavy_pairs(baskets, Fraction(1, 4), Fraction(0)), [("2", "3", 100)]
    )
    assert rows_read.value == 500


def test_merged_hll_sketches_count_distinct_keys(spark):
    df = spark.range(60_000).selectExpr(
        "id % 3 part", "string(id % 20000) key", "'a' item"
    )
    df = df.union(spark.createDataFrame([(0, "", "b")], df.schema))
    sketches_df = summaries.build_hll_sketches(
        Baskets.of(df, "key", "item", by=["part"])
    )
    assert sketches_df.selectExpr("max(length(summary))").first()[0] < 9000
    actual = dict(collect_rows(summaries.estimate_supports_from_hll(sketches_df, [])))
    assert actual == {"a": pytest.approx(20_000, rel=0.05), "b": 1}


def test_theta_sketch_intersections_estimate_supports(spark):
    sketches_df = summaries.build_theta_sketches(
        make_divisor_baskets(spark, 120_000, [2, 3, 5]), precision=12
    )
    assert sketches_df.selectExpr("max(length(summary))").first()[0] < 2**12 * 16
    expected = {
        ("2",): 60_000,
        ("2", "3"): 20_000,
        ("2", "3", "5"): 4000,
        ("2", "unknown"): 0,
    }
    itemsets_df = spark.createDataFrame(
        [(list(itemset),) for itemset in expected], ["itemset"]
    )
    actual = collect_supports(
        summaries.estimate_supports_from_theta(sketches_df, itemsets_df), "est_support"
    )
    assert actual == pytest.approx(expected, rel=0.15)


def test_receipt_estimates_are_consistent_with_exact_mining(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    mining_ctes = sql_parts.mined(sql_parts.RECEIPT_ITEMS, "n / 250")
    (n,) = run_sql(data_dir, f"{mining_ctes} SELECT n FROM sizes").fetchone()
    rows = run_sql(
        data_dir, f"{mining_ctes} SELECT itemset, support FROM frequent"
    ).fetchall()
    exact = {tuple(itemset): support for itemset, support in rows}
    expected = [
        ("|".join(s), len(s), support)
        for s, support in exact.items()
        if support >= n / 100
    ]
    assert_rows(estimates.sampled_frequent_itemsets(spark, data_dir), expected)

    heavy_pairs = {
        row[:2]: row[2]
        for row in estimates.heavy_pairs_one_pass(spark, data_dir).collect()
    }
    assert {
        s for s, support in exact.items() if len(s) == 2 and support >= n / 200
    } <= set(heavy_pairs)
    assert all(
        0 <= exact[pair] - estimate <= n / 1000
        for pair, estimate in heavy_pairs.items()
    )


def test_quarterly_card_count_estimates_are_within_tolerance(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    exact_sql = """
        SELECT (date_trunc('quarter', scanned_at)::DATE, sku), count(DISTINCT card_no)
        FROM till_scans WHERE card_no IS NOT NULL AND sku IS NOT NULL AND scanned_at IS NOT NULL
        GROUP BY 1
    """
    actual = {
        row[:2]: row[2]
        for row in estimates.item_support_summaries(spark, data_dir).collect()
    }
    assert actual == pytest.approx(
        dict(run_sql(data_dir, exact_sql).fetchall()), rel=0.1, abs=2
    )


def test_watch_set_estimates_are_exact_below_sketch_capacity(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    exact_sql = f"""
        {sql_parts.mined(sql_parts.CARD_ITEMS, "1", extend_if="false")}, sets AS ({sql_parts.WATCH_SETS})
        SELECT set_id, len(itemset), coalesce(support, 0)
        FROM sets LEFT JOIN ({sql_parts.supports("sets")}) USING (itemset)
    """
    actual = estimates.watch_set_support_estimates(spark, data_dir).collect()
    assert sorted(actual) == sorted(run_sql(data_dir, exact_sql).fetchall())
