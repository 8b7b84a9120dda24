"""Two-pass SON mining over chunks of baskets (Savasere, Omiecinski and Navathe, 1995).

A globally frequent itemset meets a proportionally scaled support threshold in at least one chunk.
The first pass collects these itemsets as candidates; the second counts them over all baskets.

A chunk is a column, not a partition: every chunk is mined by the whole cluster, and the candidates
do not depend on the input file layout.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.execution.lineage import save
from cobasket.functions.itemsets import itemset_size
from cobasket.mining.baskets import Baskets
from cobasket.mining.coding import EncodedBaskets, totals
from cobasket.mining.containment import count_support_encoded
from cobasket.mining.frequent import (
    encode_across_groups,
    frequent_itemsets,
    frequent_itemsets_encoded,
)
from cobasket.mining.support import MinSupport

_log = logging.getLogger(__name__)


class UnsafeSplitError(ValueError):
    """Raised when a chunk is so small that every subset of its baskets would be a candidate."""


@dataclass(frozen=True)
class Chunking:
    """Assign baskets to chunks by the key's CRC-32, or a numeric key, modulo ``n_chunks``.

    Keep ``support / n_chunks`` at about 10 or more. When ``guarded`` is true, a split that lowers
    any chunk's threshold to 1 is rejected before mining.
    """

    n_chunks: int = 1
    hashed: bool = True
    guarded: bool = True

    def __post_init__(self) -> None:
        if self.n_chunks < 1:
            raise ValueError(f"there must be at least one chunk, not {self.n_chunks}")

    def chunk_of(self, key_col: str) -> Column:
        """Return the zero-based chunk ID for the basket key in ``key_col``."""
        numeric_key = (
            F.crc32(F.col(key_col).cast("string").cast("binary"))
            if self.hashed
            else F.col(key_col)
        )
        return F.pmod(numeric_key, F.lit(self.n_chunks)).cast("long")


class TwoPassMining:
    """A two-pass mining run over ungrouped baskets."""

    def __init__(
        self, baskets: Baskets, support: MinSupport, chunking: Chunking
    ) -> None:
        if baskets.by:
            raise ValueError("grouped baskets cannot be split into chunks")
        self.baskets = baskets
        self.support = support
        self.chunking = chunking
        chunk_id = chunking.chunk_of("basket_id")
        self.chunks = Baskets(baskets.rows.withColumn("chunk", chunk_id), ["chunk"])

    @classmethod
    def first_safe(
        cls, baskets: Baskets, support: MinSupport, chunk_counts: Sequence[int]
    ) -> Self:
        """Return a run for the first safe chunk count, falling back to the last one unchecked."""
        *preferred, fallback = (
            cls(baskets, support, Chunking(n)) for n in chunk_counts
        )
        for mining in preferred:
            try:
                mining.require_safe_split()
            except UnsafeSplitError as exc:
                _log.warning("%s", exc)
            else:
                return mining
        return fallback

    def require_safe_split(self) -> None:
        """Raise :class:`UnsafeSplitError` if one of several chunks has a threshold of 1."""
        if self.chunking.n_chunks == 1:
            return
        if (
            unsafe_chunk := self.thresholds()
            .where("threshold = 1")
            .orderBy("n_baskets", "chunk")
            .first()
        ):
            raise UnsafeSplitError(
                f"refusing {self.chunking.n_chunks} chunks: chunk {unsafe_chunk.chunk} has only "
                f"{unsafe_chunk.n_baskets} of {self.chunks.count} baskets, so its threshold is 1 or less "
                "and every subset of its baskets would be a candidate"
            )

    def thresholds(self) -> DataFrame:
        """Return ``n_baskets`` and the support ``threshold`` for each non-empty ``chunk``."""
        local_thresholds = self.chunks.thresholds(self._local_support()).frame
        return local_thresholds.withColumnRenamed("min_support", "threshold")

    def local_itemsets(self) -> DataFrame:
        """Return the itemsets in each ``chunk`` whose ``local_support`` meets its threshold."""
        return frequent_itemsets_encoded(self._coded).withColumnRenamed(
            "support", "local_support"
        )

    def candidates(self) -> DataFrame:
        """Run pass one: find locally frequent itemsets, their ``chunks`` and ``support`` there."""
        return (
            self.local_itemsets()
            .groupBy("itemset", "size")
            .agg(
                F.collect_list("chunk").alias("chunks"),
                F.sum("local_support").alias("support"),
            )
        )

    def verify(self, candidates: DataFrame) -> DataFrame:
        """Run pass two: compute ``n_chunks``, global ``support`` and ``is_frequent`` per candidate.

        A candidate is counted only in the chunks where the first pass did not already count it.
        """
        first_pass = save(
            candidates.withColumn("n_chunks", itemset_size("chunks"))
        ).frame
        other_chunks_expr = f"explode(array_except(sequence(0L, {self.chunking.n_chunks - 1}), chunks)) chunk"
        key_cols = ["itemset", "size", "n_chunks"]
        second_pass = count_support_encoded(
            self._coded, first_pass.selectExpr(*key_cols, other_chunks_expr)
        )
        supports = totals(
            second_pass.unionByName(first_pass, allowMissingColumns=True),
            key_cols,
            ["support"],
        )
        threshold = self.support.among(self.chunks.count)
        return supports.withColumn("is_frequent", F.col("support") >= threshold)

    def verified_candidates(self) -> DataFrame:
        """Run both passes. With a single chunk, the first pass already gives global supports."""
        if self.chunking.n_chunks > 1:
            return self.verify(self.candidates())
        frequent = frequent_itemsets(self.baskets, self.support)
        return frequent.selectExpr(
            "itemset", "size", "1L n_chunks", "support", "true is_frequent"
        )

    @cached_property
    def _coded(self) -> EncodedBaskets:
        """The encoded baskets, built once and reused by both passes."""
        if self.chunking.guarded:
            self.require_safe_split()
        return encode_across_groups(self.chunks, self._local_support())

    def _local_support(self) -> MinSupport:
        return _to_relative_support(self.support, self.chunks.count)


def compare_chunkings(
    baskets: Baskets,
    support: MinSupport,
    chunk_counts: Sequence[int],
    hashed: bool = True,
) -> DataFrame:
    """Return first-pass ``n_candidates`` and false positives (``n_false``) by chunk count and size.

    All chunkings are mined in one run with the same global ``min_support``. A single-chunk baseline
    is always included; its candidates are the frequent itemsets, so no second pass is needed.
    """
    assignments = [
        F.struct(F.lit(n).cast("long"), Chunking(n, hashed).chunk_of("basket_id"))
        for n in sorted({1, *chunk_counts})
    ]
    group_cols = ["n_chunks", "chunk"]
    chunks = Baskets(
        baskets.rows.select("*", F.inline(F.array(*assignments)).alias(*group_cols)),
        group_cols,
    )
    n_baskets = chunks.count // len(assignments)
    local_itemsets = frequent_itemsets(chunks, _to_relative_support(support, n_baskets))
    counts = local_itemsets.groupBy("n_chunks", "size").agg(
        F.countDistinct("itemset").alias("n_candidates")
    )
    n_frequent = "sum(if(n_chunks = 1, n_candidates, 0)) OVER (PARTITION BY size)"
    return counts.selectExpr(
        "*",
        f"n_candidates - {n_frequent} AS n_false",
        f"{support.among(n_baskets)}L min_support",
    )


def _to_relative_support(support: MinSupport, n_baskets: int) -> MinSupport:
    """Return the relative support that a globally frequent itemset must reach in some chunk."""
    return MinSupport(share=Fraction(support.among(n_baskets), max(n_baskets, 1)))
