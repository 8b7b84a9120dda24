"""Tests for basket assembly, filtering and statistics."""

from fractions import Fraction

import pytest

from cobasket import Baskets, MinSupport
from cobasket.functions.itemsets import to_itemset, is_subset, label
from cobasket.operators.row_filters import row_filter_profile
from tests.helpers import (
    SMALL_PAIRS,
    assert_rows,
    make_baskets,
    get_physical_plan,
    collect_rows,
)


def test_basket_items_are_deduplicated_and_sorted_lexicographically(spark):
    baskets = make_baskets(spark, SMALL_PAIRS[:4] + [(1, None), (None, "7"), (2, None)])
    assert collect_rows(baskets.assembled()) == [(1, ("100", "101", "98"), 3, 4)]
    assert collect_rows(baskets.sizes()) == [(1, 3, 4)]
    assert baskets.count == 1


def test_long_basket_is_sorted_in_slices(spark, long_baskets, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    items = sorted(map(str, range(900)))
    baskets = make_baskets(
        spark, [(0, item) for item in items * 2] + [(1, "b"), (1, "a")]
    )
    assert max(row.size for row in baskets.sliced().collect()) < 300
    assert_rows(baskets.assembled(), [(0, items, 900, 1800), (1, ["a", "b"], 2, 2)])


def test_transpose_swaps_keys_and_items(spark):
    assembled_df = make_baskets(spark, SMALL_PAIRS).transposed().assembled()
    assert dict(collect_rows(assembled_df, "basket_id", "items"))["100"] == (
        "1",
        "2",
        "3",
        "5",
    )


def test_row_filter_uses_exclusive_threshold_and_counts_duplicates(spark):
    filtered_baskets = make_baskets(spark, SMALL_PAIRS).with_more_rows_than(2)
    assert collect_rows(filtered_baskets.sizes(), "basket_id") == [
        (1,),
        (2,),
        (3,),
        (5,),
    ]


@pytest.mark.parametrize("name", ["size", "two words"])
def test_rejects_reserved_or_invalid_group_column_names(spark, name):
    with pytest.raises(ValueError, match="rename"):
        Baskets(
            spark.createDataFrame([(1, 1, "a")], [name, "basket_id", "item"]), [name]
        )


def test_filter_profile_reports_zeros_when_no_baskets_remain(spark):
    profile_df = row_filter_profile(make_baskets(spark, SMALL_PAIRS), range(0, 5, 2))
    assert_rows(profile_df, [(0, 6, 17, 5, 4), (2, 4, 14, 4, 4), (4, 0, 0, 0, 0)])


def test_scan_prunes_columns_and_pushes_down_null_filters(spark, data_root, capsys):
    scans_df = spark.read.parquet(f"{data_root}/sf0.001/till_scans.parquet")
    plan = get_physical_plan(
        Baskets.of(scans_df, "receipt_id", "sku").assembled(), capsys
    )
    assert "ReadSchema: struct<receipt_id:bigint,sku:string>" in plan
    assert "PushedFilters: [IsNotNull(receipt_id), IsNotNull(sku)]" in plan


def test_itemset_expressions(spark):
    df = spark.createDataFrame(
        [(["o'x", None, "a", "a"],), (["b"],)], "items array<string>"
    )
    sets_df = df.select(to_itemset("items").alias("set")).selectExpr(
        "set", "array('b', 'c') other"
    )
    result_df = sets_df.select(label("set"), is_subset("set", "other"))
    assert_rows(result_df, [("('a', 'o'x')", False), ("('b')", True)])


@pytest.mark.parametrize(
    ("support", "n_baskets", "expected"),
    [
        (MinSupport(share=Fraction(7, 25)), 25, 7),
        (MinSupport.one_in(500, at_least=7), 3500, 7),
        (MinSupport.one_in(500, at_least=7), 3501, 8),
        (MinSupport(3), 0, 3),
        (MinSupport(share=Fraction(10**12 + 1, 10**15)), 10**15 - 1, 10**12 + 1),
    ],
)
def test_thresholds_are_exact(spark, support, n_baskets, expected):
    counts_df = spark.createDataFrame([(n_baskets,)], "n long")
    assert (
        support.among(n_baskets)
        == counts_df.select(support.column("n")).first()[0]
        == expected
    )


@pytest.mark.parametrize(
    "arguments", [(0,), (-1,), (1.5,), (1, 0.1), (1, Fraction(-1))]
)
def test_rejects_invalid_min_support(arguments):
    with pytest.raises(ValueError):
        MinSupport(*arguments)
