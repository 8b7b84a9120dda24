"""Tests for comparing itemsets across months and basket classes."""

import math
from datetime import date

import pytest

from cobasket import Baskets, MinSupport
from cobasket.operators.contrasts import contrast_itemsets
from cobasket.operators.trends import emerging_itemsets, seasonal_itemsets
from tests.helpers import assert_rows, make_baskets

DECEMBER = date(2024, 12, 1)
JANUARY = date(2025, 1, 1)
MARCH = date(2025, 3, 1)


def make_monthly_baskets(
    spark, baskets_by_month: dict[date | None, list[str]]
) -> Baskets:
    """Build baskets from strings with one character per item. Keys are reused across months."""
    rows = [
        (month, key, item)
        for month, baskets in baskets_by_month.items()
        for key, items in enumerate(baskets)
        for item in items
    ]
    df = spark.createDataFrame(rows, "month_start date, key long, item string")
    return Baskets.of(df, "key", "item", ["month_start"])


def test_emerging_itemsets_require_nonempty_previous_month(spark):
    baskets_by_month = {
        DECEMBER: list("aabbbb"),
        JANUARY: ["abc", "ac", "b"],
        MARCH: ["d", "d"],
    }
    result_df = emerging_itemsets(
        make_monthly_baskets(spark, baskets_by_month), MinSupport(2), 2
    )
    expected = [
        (["a"], 1, 2, 2, 2.0),
        (["c"], 1, 2, 0, None),
        (["a", "c"], 2, 2, 0, None),
    ]
    assert_rows(result_df, [(JANUARY, *row) for row in expected])


def test_seasonal_peak_ties_resolve_to_earliest_month(spark):
    baskets_by_month = {
        DECEMBER: ["abxy", "abb", "q"],
        JANUARY: ["abxy", "ab", "q", "q"],
        MARCH: ["xy", "cd", "cd", "cd", "q"],
        None: ["xy", "xy"],
    }
    result_df = seasonal_itemsets(
        make_monthly_baskets(spark, baskets_by_month), MinSupport(3), min_lift=2
    )
    assert_rows(
        result_df,
        [(["a", "b"], 2, 4, DECEMBER, 2, 2.0), (["c", "d"], 2, 3, MARCH, 3, 2.4)],
    )


def test_seasonal_peak_can_occur_in_low_volume_month(spark):
    baskets_by_month = {DECEMBER: ["ab"] * 3 + ["q"] * 15, JANUARY: ["ab"] * 2}
    result_df = seasonal_itemsets(
        make_monthly_baskets(spark, baskets_by_month), MinSupport(3), min_lift=2
    )
    assert_rows(result_df, [(["a", "b"], 2, 5, JANUARY, 2, 4.0)])


@pytest.fixture
def two_habits(spark) -> Baskets:
    """Build baskets where items a and b each have 50% support but co-occur only for even keys."""
    patterns = ["abb", "a", "", "b"]
    pairs = [
        (key, item) for key in range(204) for item in [*patterns[key % 4], "", None]
    ]
    return make_baskets(spark, pairs)


def test_detects_contrast_itemsets_when_item_supports_are_equal(spark, two_habits):
    labels = [(key, key % 2 == 0) for key in range(200)] + [(200, None), (999, True)]
    labels_df = spark.createDataFrame(labels, "basket_id long, label boolean")
    z_score = 0.5 / math.sqrt(0.25 * 0.75 * 2 / 100)
    assert_rows(
        contrast_itemsets(two_habits, labels_df, MinSupport(10), risk=0.05),
        [
            (["a", "b"], 2, 50, 0, 0.5, z_score),
            (["", "a", "b"], 3, 50, 0, 0.5, z_score),
        ],
    )


def test_single_class_has_no_contrasts(spark, two_habits):
    labels_df = spark.range(200).selectExpr("id AS basket_id", "true AS label")
    assert contrast_itemsets(two_habits, labels_df, MinSupport(10), risk=0.05).isEmpty()
