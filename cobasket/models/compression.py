"""Select a small set of itemsets that compresses the baskets (minimum description length).

Each basket is encoded as code table itemsets plus the remaining single items. A code used ``u``
times out of ``U`` takes ``log2(U / u)`` bits. An itemset is added to the code table if it saves
more bits than its table entry costs (Vreeken, van Leeuwen and Siebes, 2011). Each itemset is used
in every matching basket where none of its items is already covered by an earlier itemset.

Each pass evaluates all candidates together, best first, and prunes those that save no bits given
the others. A pass can therefore add many itemsets, even overlapping ones, with exact savings.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from copy import deepcopy

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cobasket.execution.constants import create_literal_df
from cobasket.execution.joins import lookup
from cobasket.execution.lineage import MaterializedFrame, save, save_as_table
from cobasket.mining.baskets import Baskets
from cobasket.mining.coding import totals
from cobasket.mining.containment import match_frequent
from cobasket.mining.support import MinSupport

# Maximum number of candidates per pass. The rest are deferred to the next pass.
_SETS_PER_PASS = 20_000

_ENTRY_SCHEMA = (
    "ordinal long, rank long, n_uses long, bits_saved double, size_left double"
)

# Greedy cover: scan a basket's itemsets in ``place`` order, skipping any with a covered item.
_COVER_SQL = """
    aggregate(
        sort_array(collect_list(struct(place, rank, itemset))),
        cast(struct(array(), array()) AS struct<taken: array<string>, used: array<long>>),
        (cover, next) -> if(
            arrays_overlap(cover.taken, next.itemset),
            cover,
            struct(cover.taken || next.itemset AS taken, cover.used || array(next.rank) AS used)
        )
    ) AS cover
"""


def compressing_itemsets(baskets: Baskets, support: MinSupport) -> DataFrame:
    """Greedily select frequent itemsets until none reduces the description length further.

    Each row has the itemset's selection order (``ordinal``), ``n_uses``, ``bits_saved`` and
    ``size_left``, the description length so far relative to encoding with single items only.
    """
    item_supports = save(
        baskets.item_supports(),
        n_codes="coalesce(sum(support), 0)",
        n_log_n="coalesce(sum(support * log2(support)), 0)",
    )
    code_table = _CodeTable(**item_supports.metrics)
    matches = match_frequent(baskets, support).ranked("size", "itemset")

    # Group baskets that match the same itemsets into one ``profile``. ``usable_sets`` has one row
    # per profile and itemset that the profile can still use.
    profiles = (
        matches.ranks_per_basket().groupBy("patterns").agg(F.count("*").alias("n_uses"))
    )
    profiles = save(
        profiles.withColumn("profile", F.monotonically_increasing_id())
    ).frame
    ranks = profiles.selectExpr("profile", "n_uses", "explode(patterns) AS rank")
    usable_sets = save_as_table(
        lookup(ranks, matches.sets.select("rank", "itemset"), "rank")
    ).frame
    while candidates := code_table.promising(usable_sets, item_supports):
        while True:
            covers = _compute_covers(usable_sets, candidates)
            usage = covers.selectExpr("explode(used) AS rank", "n_uses")
            n_uses = dict(totals(usage, ["rank"], ["n_uses"]).collect())
            trial_table = deepcopy(code_table)
            candidates = trial_table.add_paying(candidates, n_uses)
            if len(candidates) == len(n_uses):
                break
        code_table = trial_table
        remaining = usable_sets.join(
            covers.select("profile", "taken"), "profile", "left"
        )
        remaining = remaining.where(
            "taken IS NULL OR NOT arrays_overlap(taken, itemset)"
        )
        usable_sets = save_as_table(remaining.drop("taken")).frame

    entries = create_literal_df(
        usable_sets.sparkSession, code_table.entries, _ENTRY_SCHEMA
    )
    return lookup(entries, matches.sets, "rank").select(
        "ordinal", "itemset", "size", "support", "n_uses", "bits_saved", "size_left"
    )


class _CodeTable:
    """The selected itemsets and the running totals needed to compute a candidate's bit saving."""

    def __init__(self, n_codes: int, n_log_n: float) -> None:
        self.entries: list[tuple] = []
        self._n_codes = self._n_plain_codes = n_codes
        self._bits = self._plain_bits = _n_log_n(n_codes) - n_log_n
        self._taken: Counter[str] = Counter()

    def promising(
        self, usable_sets: DataFrame, item_supports: MaterializedFrame
    ) -> list[Row]:
        """Return candidates that each save bits if added next, best first, with ``members``."""

        def n_log_n(n: Column) -> Column:
            return F.coalesce(n * F.log2(n), F.lit(0.0))

        usage = totals(usable_sets, ["rank", "itemset"], ["n_uses"])
        covered = create_literal_df(
            usage.sparkSession, self._taken.items(), "item string, n_taken long"
        )
        members = lookup(
            usage.selectExpr("*", "explode(itemset) AS item"), item_supports, "item"
        )
        n_uses = F.col("n_uses")
        n_uncovered = F.expr("support - coalesce(n_taken, 0)")
        code_length = F.log2(self._n_plain_codes / F.col("support"))
        item_gain = F.sum(
            n_log_n(n_uncovered - n_uses) - n_log_n(n_uncovered) - code_length
        )
        n_codes = self._n_codes - (F.count("*") - 1) * n_uses
        bits_saved = (
            item_gain + n_log_n(n_uses) + _n_log_n(self._n_codes) - n_log_n(n_codes)
        )
        return (
            lookup(members, covered, "item", "left")
            .groupBy("rank", "n_uses")
            .agg(
                F.expr(
                    "map_from_entries(collect_list(struct(item, support))) AS members"
                ),
                F.round(bits_saved, 3).alias("saving"),
            )
            .where("saving > 0")
            .orderBy(F.desc("saving"), "rank")
            .take(_SETS_PER_PASS)
        )

    def add_paying(
        self, candidates: Sequence[Row], usage_by_rank: Mapping[int, int]
    ) -> list[Row]:
        """Add, in order, the candidates that save bits at the given usage, and return them."""
        added = []
        for row in candidates:
            n_uses = usage_by_rank.get(row.rank, 0)
            n_codes = self._n_codes - (len(row.members) - 1) * n_uses
            bits_saved = _n_log_n(n_uses) + _n_log_n(self._n_codes) - _n_log_n(n_codes)
            for item, support in sorted(row.members.items()):
                n_uncovered = support - self._taken[item]
                bits_saved += _n_log_n(n_uncovered - n_uses) - _n_log_n(n_uncovered)
                bits_saved -= math.log2(self._n_plain_codes / support)
            if bits_saved > 0:
                added.append(row)
                self._n_codes, self._bits = n_codes, self._bits - bits_saved
                self._taken.update(dict.fromkeys(row.members, n_uses))
                size_ratio = self._bits / self._plain_bits
                self.entries.append(
                    (len(self.entries) + 1, row.rank, n_uses, bits_saved, size_ratio)
                )
        return added


def _n_log_n(n: int) -> float:
    return n * math.log2(n) if n else 0.0


def _compute_covers(usable_sets: DataFrame, candidates: Sequence[Row]) -> DataFrame:
    """Return the ``used`` ranks and covered items (``taken``) of each profile with a candidate."""
    ranks = enumerate(row.rank for row in candidates)
    positions = create_literal_df(
        usable_sets.sparkSession, ranks, "place long, rank long"
    )
    covers = (
        lookup(usable_sets, positions, "rank")
        .groupBy("profile", "n_uses")
        .agg(F.expr(_COVER_SQL))
    )
    return save(covers).frame.select("profile", "n_uses", "cover.*")
