"""Tests for item families (connected components) and the dense core."""

from itertools import pairwise

from cobasket.operators.graphs import dense_core, item_families
from tests.helpers import assert_rows, make_baskets


def test_finds_connected_components_in_chain_and_star_graphs(spark):
    chain = [f"c{n:03}" for n in range(300)]
    leaves = [f"s{n}" for n in range(50)]
    edges = [*pairwise(chain), *((leaf, "🍐") for leaf in leaves), ("", "x")]
    expected = [
        (item, "c000", 300, 1 if item in ("c000", "c299") else 2) for item in chain
    ]
    expected += [(leaf, "s0", 51, 1) for leaf in leaves] + [("🍐", "s0", 51, 50)]
    expected += [("", "", 2, 1), ("x", "", 2, 1)]
    assert_rows(
        item_families(spark.createDataFrame(edges, ["item_a", "item_b"])), expected
    )


def test_dense_core_iteratively_prunes_dangling_chain(spark):
    core_pairs = [(key, item) for key in (-1, -2) for item in ("0", "core")]
    chain_pairs = [(key, str(item)) for key in range(6) for item in (key, key + 1)]
    baskets = make_baskets(spark, core_pairs + chain_pairs + chain_pairs)
    assert_rows(
        dense_core(baskets, min_items=2, min_keys=2).rows.select("basket_id", "item"),
        core_pairs,
    )
    assert dense_core(baskets, min_items=2, min_keys=3).rows.isEmpty()


def test_dense_core_drops_hot_key_after_its_items_are_pruned(spark, every_path):
    core_pairs = [(key, item) for key in (1, 2) for item in "ab"]
    skewed_pairs = (
        [(0, str(item)) for item in range(30)]
        + [(0, "a")]
        + [(key, "a") for key in range(3, 30)]
    )
    result = dense_core(
        make_baskets(spark, core_pairs + skewed_pairs), min_items=2, min_keys=2
    )
    assert_rows(result.rows.select("basket_id", "item"), core_pairs)
