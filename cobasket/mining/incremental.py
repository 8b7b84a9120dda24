"""Incremental maintenance of exact frequent itemsets, usually without re-mining existing rows.

A *tally* tracks frequent and near-frequent itemsets (Hong, Wang and Tao, 2001), and stores an upper
bound (the *ceiling*) on the support of all others. New rows can only increase support in the
baskets they affect, so only those baskets are counted and mined (Cheung, Han, Ng and Wong, 1996).
A newly discovered itemset is counted in the historical baskets only when its upper bound reaches
the support threshold.

Each incremental update raises the ceiling by the support at which it mined. Small batches are
therefore *pooled*: they are mined together and share one increase, until the pool has enough
baskets to justify it.
"""

from dataclasses import dataclass, replace
from fractions import Fraction
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.execution.constants import create_literal_df
from cobasket.execution.joins import distinct_keys, filter_by_keys
from cobasket.execution.lineage import MaterializedFrame, save
from cobasket.functions.itemsets import itemset_size
from cobasket.mining.baskets import Baskets
from cobasket.mining.containment import count_support, match
from cobasket.mining.frequent import frequent_itemsets
from cobasket.mining.support import MinSupport

TALLY_SCHEMA = (
    "itemset array<string>, support long, missed long, n_pooled long, pool_ceiling long"
)

# Track an itemset once it reaches this fraction of the relative support threshold.
_TRACKED_SHARE = Fraction(3, 4)

# A full recompute is cheaper when new rows affect more than this fraction of the baskets.
_MAX_INCREMENT_RATIO = Fraction(1, 3)


@dataclass(frozen=True)
class Tally:
    """Support counts and upper bounds for itemsets in ``n_baskets`` baskets.

    Each tracked ``itemset`` has its counted ``support`` and a bound, ``missed``, on its occurrences
    before tracking began; this is zero for frequent itemsets. ``ceiling`` bounds the support of all
    untracked itemsets, and includes ``pool_ceiling`` from the last ``n_pooled`` batches.
    """

    sets: DataFrame
    n_baskets: int
    ceiling: int
    n_pooled: int = 0
    pool_ceiling: int = 0

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load a tally from :meth:`as_table` output. An empty table gives an empty tally."""
        totals = table.where("size(itemset) = 0").drop("itemset").collect()
        itemsets = table.where("size(itemset) > 0").select(
            "itemset", "support", "missed"
        )
        return cls(itemsets, *(totals[0] if totals else (0, 0)))

    def as_table(self) -> DataFrame:
        """Return the itemsets plus a totals row for the empty itemset, which is in every basket."""
        row = ([], self.n_baskets, self.ceiling, self.n_pooled, self.pool_ceiling)
        totals = create_literal_df(self.sets.sparkSession, [row], TALLY_SCHEMA)
        return self.sets.unionByName(totals, allowMissingColumns=True)

    def frequent(self, support: MinSupport) -> DataFrame:
        """Return each frequent ``itemset`` with its ``size`` and ``support``."""
        itemsets = self.sets.where(F.col("support") >= support.among(self.n_baskets))
        return itemsets.select(
            "itemset", itemset_size("itemset").alias("size"), "support"
        )


class TallyUpdate:
    """An update of the tally for the ``stored`` basket rows with the newly ``arrived`` rows.

    ``pooled`` is the subset of stored rows that came from the tally's pooled batches.
    """

    def __init__(
        self,
        before: Tally,
        stored: DataFrame,
        pooled: DataFrame,
        arrived: DataFrame,
        support: MinSupport,
    ) -> None:
        self.before = before
        self.support = support
        self._tracked = replace(support, share=support.share * _TRACKED_SHARE)
        self._stored = stored
        self._pooled = pooled
        self._arrived = arrived
        self._everything = Baskets(stored.unionByName(arrived))

    @cached_property
    def is_incremental(self) -> bool:
        """Whether few enough baskets are affected and the ceiling stays below the threshold."""
        return (
            self.before.n_baskets > 0
            and self._touched_keys.n_rows
            <= _MAX_INCREMENT_RATIO * self.before.n_baskets
            and self._raised_ceiling < self.support.among(self._n_baskets)
        )

    @cached_property
    def after(self) -> Tally:
        """The updated tally, covering both stored and new rows."""
        if self.is_incremental:
            pool_state = (
                ()
                if self._is_pool_full
                else (self.before.n_pooled + 1, self._pool_ceiling)
            )
            return Tally(
                self._settled(), self._n_baskets, self._raised_ceiling, *pool_state
            )
        n_baskets = self._everything.count
        mined = frequent_itemsets(self._everything, self._tracked)
        itemsets = save(mined.selectExpr("itemset", "support", "0L AS missed")).frame
        return Tally(itemsets, n_baskets, self._tracked.among(n_baskets) - 1)

    def changes(self) -> DataFrame:
        """Return the itemsets that are frequent before or after the update.

        Each has an exact ``old_support`` and ``new_support``, and a ``status`` of added, dropped
        or kept.
        """
        old_frequent = self.before.frequent(self.support).withColumnRenamed(
            "support", "was"
        )
        new_frequent = self.after.frequent(self.support).withColumnRenamed(
            "support", "now"
        )
        itemsets = old_frequent.join(new_frequent, ["itemset", "size"], "full")
        if self.is_incremental:
            itemsets = itemsets.join(self._advanced.frame, "itemset")
        else:
            itemsets = self._with_gains(itemsets)
        return itemsets.selectExpr(
            "itemset",
            "size",
            "coalesce(was, now - gain) AS old_support",
            "coalesce(now, was + gain) AS new_support",
            "if(was IS NULL, 'added', if(now IS NULL, 'dropped', 'kept')) AS status",
        )

    def _settled(self) -> DataFrame:
        """Return the itemsets to keep tracking, recounting any that may have become frequent."""
        itemsets = self._advanced.frame.drop("gain")
        if self._is_pool_full:
            itemsets = itemsets.where(f"support + missed > {self._raised_ceiling}")
        if not self._advanced.metrics["n_doubtful"]:
            return itemsets
        recounted = count_support(
            self._everything, itemsets.where(self._is_doubtful).select("itemset")
        )
        resolved = itemsets.where(f"NOT ({self._is_doubtful})")
        return save(
            resolved.unionByName(recounted.selectExpr("*", "0L AS missed"))
        ).frame

    @cached_property
    def _advanced(self) -> MaterializedFrame:
        """Tracked itemsets and those mined from affected baskets, with ``gain`` added to support."""
        candidates = frequent_itemsets(self._touched, self._tracked).select("itemset")
        itemsets = self.before.sets.join(candidates, "itemset", "full")
        gains = self._with_gains(
            itemsets.fillna({"support": 0, "missed": self.before.ceiling})
        )
        updated = gains.withColumn("support", F.expr("support + gain"))
        return save(updated, n_doubtful=f"count_if({self._is_doubtful})")

    def _with_gains(self, itemsets: DataFrame) -> DataFrame:
        """Add a ``gain`` column: the increase in each itemset's support due to the new rows."""
        matches = match(self._touched, itemsets, detail="was_stored")
        new_hits = matches.hits.where("size(array_compact(details)) < size(details)")
        return replace(matches, hits=new_hits).counted("gain")

    @property
    def _is_doubtful(self) -> str:
        return (
            f"missed > 0 AND support + missed >= {self.support.among(self._n_baskets)}"
        )

    @property
    def _raised_ceiling(self) -> int:
        return self.before.ceiling - self.before.pool_ceiling + self._pool_ceiling

    @property
    def _pool_ceiling(self) -> int:
        n_affected = self._touched_keys.n_rows
        return min(self._tracked.among(n_affected) - 1, n_affected)

    @property
    def _is_pool_full(self) -> bool:
        return self._pool_ceiling <= self._tracked.share * self._touched_keys.n_rows

    @cached_property
    def _n_baskets(self) -> int:
        n_existing = self._earlier_rows.select("basket_id").distinct().count()
        return self.before.n_baskets + self._touched_keys.n_rows - n_existing

    @cached_property
    def _touched(self) -> Baskets:
        """Complete baskets that have new or pooled rows; ``was_stored`` flags existing items."""
        existing_rows = self._earlier_rows.withColumn("was_stored", F.lit(True))
        return Baskets(
            existing_rows.unionByName(self._arrived, allowMissingColumns=True)
        )

    @cached_property
    def _earlier_rows(self) -> DataFrame:
        return save(filter_by_keys(self._stored, self._touched_keys).distinct()).frame

    @cached_property
    def _touched_keys(self) -> MaterializedFrame:
        return distinct_keys(self._arrived.unionByName(self._pooled), "basket_id")
