"""Tests that incremental updates match a full recompute while mining only affected baskets."""

import pytest

from cobasket import MinSupport
from cobasket.mining import incremental
from cobasket.stores.itemset_store import ItemsetStore
from tests.helpers import (
    compute_all_supports,
    assert_rows,
    make_baskets,
    group_items_by_key,
    frequent,
    make_random_pairs,
    collect_rows,
    collect_supports,
)

SUPPORT = MinSupport.one_in(10, at_least=2)

# The item "sleeper" appears in too few of the 400 baskets to be tracked.
HISTORY = make_random_pairs(seed=121, n_baskets=400, n_long=0) + [
    (key, "sleeper") for key in range(25)
]


class CheckedStore:
    """ItemsetStore wrapper that validates results against brute force after each batch."""

    def __init__(self, spark, store_dir):
        self.spark = spark
        self.store = ItemsetStore(spark, str(store_dir), SUPPORT)
        self.pairs = []
        self.frequent = {}
        self.n_deliveries = 0

    def absorb(self, pairs) -> incremental.TallyUpdate:
        update = self.store.absorb(
            make_baskets(self.spark, pairs).rows, self.n_deliveries
        )
        old_supports = compute_all_supports(self.pairs)
        old_frequent = self.frequent
        self.pairs, self.n_deliveries = self.pairs + pairs, self.n_deliveries + 1
        new_supports = compute_all_supports(self.pairs)
        n_baskets = len(group_items_by_key(self.pairs))
        new_frequent = self.frequent = frequent(self.pairs, SUPPORT.among(n_baskets))
        assert collect_supports(self.store.itemsets()) == new_frequent

        tally = update.after
        bounds = {
            itemset: (n, n + max_error)
            for itemset, n, max_error in collect_rows(tally.sets)
        }
        assert tally.n_baskets == n_baskets
        for itemset, exact_support in new_supports.items():
            lower_bound, upper_bound = bounds.get(itemset, (0, tally.ceiling))
            assert lower_bound <= exact_support <= upper_bound

        statuses = dict.fromkeys(old_frequent, "dropped") | {
            s: "kept" if s in old_frequent else "added" for s in new_frequent
        }
        assert_rows(
            update.changes(),
            [
                (s, len(s), old_supports[s], new_supports[s], statuses[s])
                for s in statuses
            ],
        )
        return update


def test_history_is_recounted_only_when_itemset_may_become_frequent(
    spark, tmp_path, long_baskets
):
    store = CheckedStore(spark, tmp_path)
    assert not store.absorb(HISTORY).is_incremental

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            incremental, "count_support", lambda *_: pytest.fail("counted everything")
        )
        new_pairs = [
            (1000 + key, item) for key in range(6) for item in ("sleeper", "100", "100")
        ]
        duplicate_pairs = [pair for pair in HISTORY if pair[0] in (1, 2, 3)]
        assert store.absorb(
            new_pairs + duplicate_pairs * 3 + [(4, "98"), (5, "")]
        ).is_incremental
    assert ("sleeper",) not in store.frequent

    assert store.absorb([(key, "sleeper") for key in range(20, 40)]).is_incremental
    assert store.frequent["sleeper",] == 46


def test_full_recompute_when_untracked_support_bound_reaches_threshold(spark, tmp_path):
    store = CheckedStore(spark, tmp_path)
    store.absorb(HISTORY)
    late_pairs = [(key, f"late{key % 12}") for key in range(240)]
    assert store.absorb(late_pairs[:120]).is_incremental
    assert not store.absorb(late_pairs[120:]).is_incremental


def test_small_batches_increment_untracked_support_bound_only_once(spark, tmp_path):
    store = CheckedStore(spark, tmp_path)
    initial_bound = store.absorb(HISTORY).after.ceiling
    for key in range(3):
        update = store.absorb([(key, "drip")])
        assert update.is_incremental and update.after.ceiling == initial_bound + 1
