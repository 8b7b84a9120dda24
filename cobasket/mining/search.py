"""Frequent itemset search over encoded items.

The search operates on *branches*: rows with a prefix, the ``codes`` that follow it in a basket, and
the number of matching baskets. Every itemset that starts with a prefix can be counted from that
prefix's branches alone. Codes sort rare items first, so popular items have short suffixes. Each
iteration measures the prefixes and picks a strategy by size:

* A small prefix is shuffled to one task, which mines it to any depth (Li et al., 2008).
* A large prefix goes through one distributed Apriori level (Agrawal and Srikant, 1994). Its codes
  are counted map-side, infrequent ones are pruned, duplicate rows are aggregated, and it is split
  into longer prefixes for the next iteration.

Both strategies count only combinations that occur and keep the data per task bounded.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import count
from typing import Self

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.execution.joins import lookup
from cobasket.execution.lineage import (
    MaterializedFrame,
    save,
    save_as_table,
    num_tasks_for_output,
)
from cobasket.execution.settings import PREFIX_CODES
from cobasket.functions.planning import prevent_filter_pushdown
from cobasket.mining import in_task, packing
from cobasket.mining.baskets import code_lower_bound
from cobasket.mining.coding import WORKLOAD_METRICS, EncodedBaskets, branches, totals
from cobasket.mining.long_baskets import LongBaskets

_log = logging.getLogger(__name__)

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(in_task)
cloudpickle.register_pickle_by_value(packing)

# Approximate cost of copying a code into a branch, relative to creating a row.
_ROWS_PER_CODE = 1 / 16

# A task unpacks about this many codes at a time.
_CODES_PER_SHARE = 8_000_000

# With more buckets than this, blocks would be too small to benefit from compression.
_MAX_BUCKETS = 8192

# NumPy cannot evaluate a Spark predicate, so a filtered search runs level by level until few
# subsets remain, either in absolute terms or relative to the pairs the next level would count.
_FEW_SUBSETS = 50_000_000
_FEW_SUBSETS_PER_PAIR = 8


def search(
    encoded: EncodedBaskets,
    min_size: int = 1,
    max_size: int | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Return the ``codes`` and measures of every frequent itemset within the size limits.

    The ``keep`` predicate prunes the search, but itemsets that fail it may still be returned.
    """
    results = [_frequent_single_items(encoded)] if min_size == 1 else []
    if max_size != 1:
        results.append(_Search(encoded, max_size, keep).combinations())
    itemsets = _union_by_name(df.select("codes", *encoded.measures) for df in results)
    return itemsets.where(f"size(codes) >= {min_size}")


@dataclass(frozen=True)
class _Frontier:
    """Branches with equal-length prefixes, and upper bounds on their workload.

    A prefix is stored as its last code, ``head``, and an array of the preceding codes, ``stem``.
    The first iteration, by far the largest, has no stem and so groups by scalar keys.
    """

    rows: DataFrame
    n_codes: float  # total codes across all branches
    most_per_prefix: int  # upper bound on codes per prefix
    n_subsets: float  # itemsets that an unpruned search would count
    longest: int  # upper bound on codes per branch

    @classmethod
    def of(cls, materialized: MaterializedFrame) -> Self:
        """Split rows materialized with ``WORKLOAD_METRICS`` into branches at each code."""
        metrics = materialized.metrics
        rows = branches(materialized.spread_for(metrics["n_pairs"] * _ROWS_PER_CODE))
        return cls(
            rows,
            metrics["n_pairs"],
            metrics["n_codes"],
            metrics["n_subsets"],
            metrics["longest"],
        )

    def plus(self, extra_branches: MaterializedFrame) -> Self:
        """Return the frontier extended by branches materialized with ``WORKLOAD_METRICS``."""
        return type(self)(
            self.rows.unionByName(extra_branches.frame),
            self.n_codes + extra_branches.metrics["n_codes"],
            self.most_per_prefix + extra_branches.metrics["n_codes"],
            self.n_subsets + extra_branches.metrics["n_subsets"],
            max(self.longest, extra_branches.metrics["longest"]),
        )


@dataclass(frozen=True)
class _Search:
    """A single search run and the constraints shared by all its iterations."""

    coded: EncodedBaskets
    max_size: int | None
    keep: Column | None

    def combinations(self) -> DataFrame:
        """Return the frequent itemsets of two or more codes."""
        baskets = self.coded.short.select("min_support", "codes", *self.coded.measures)
        if self.coded.has_few_items:
            baskets = save(self._merged(baskets.frame), **WORKLOAD_METRICS)
        frontier = _Frontier.of(baskets)
        if self.coded.long:
            long_baskets = LongBaskets(self.coded)
            relaxed_frontier = replace(
                frontier, rows=long_baskets.discounted(frontier.rows)
            )
            pairs = _union_by_name(
                _Search(self.coded, max_size=2, keep=None).turns(relaxed_frontier)
            )
            if self.max_size == 2:
                return long_baskets.added_to(pairs).where("support >= min_support")
            frontier = frontier.plus(
                save(long_baskets.branches(pairs), **WORKLOAD_METRICS)
            )
        return _union_by_name(self.turns(frontier))

    def turns(self, frontier: _Frontier) -> Iterator[DataFrame]:
        """Iteratively extend single-code prefixes, yielding DataFrames of frequent itemsets."""
        for size in count(2):
            small_df, large_df = self._by_size(frontier)
            if small_df is not None:
                yield self._finished_in_tasks(small_df, frontier.n_codes)
            if large_df is None:
                return
            level = save(self._counted_in_place(large_df))
            _log.info(
                "large prefixes gave %d frequent sets of size %d", level.n_rows, size
            )
            yield level.frame.select("codes", "min_support", *self.coded.measures)
            if level.n_rows < 2 or size == self.max_size:
                return
            frontier = _Frontier.of(
                save_as_table(
                    self._merged(_prune_infrequent_codes(large_df, level)),
                    **WORKLOAD_METRICS,
                )
            )

    def _by_size(
        self, frontier: _Frontier
    ) -> tuple[DataFrame | None, DataFrame | None]:
        """Split branches by prefix size into ``(small, large)``, with None for an empty side."""
        rows = frontier.rows
        key_cols = _prefix_columns(frontier.rows)
        max_codes = PREFIX_CODES.get(rows.sparkSession)
        max_subsets = max(_FEW_SUBSETS, _FEW_SUBSETS_PER_PAIR * frontier.n_codes)
        if self.keep is not None and frontier.n_subsets > max_subsets:
            return None, rows
        if frontier.most_per_prefix <= max_codes:
            return rows, None
        # A prefix's branch count is bounded by its head's row count, so skip measuring rare heads.
        popular_rows = rows.where(
            F.col("head") >= code_lower_bound(max_codes // frontier.longest)
        )
        prefix_sizes = save(
            totals(popular_rows, key_cols, ["n_later"]).where(f"n_later > {max_codes}"),
            n_codes="sum(n_later)",
        )
        if not prefix_sizes.n_rows:
            return rows, None
        if prefix_sizes.metrics["n_codes"] >= frontier.n_codes:
            return None, rows
        large_keys = prefix_sizes.select(*key_cols)
        return lookup(rows, large_keys, key_cols, "anti"), lookup(
            rows, large_keys, key_cols, "semi"
        )

    def _finished_in_tasks(self, rows: DataFrame, n_codes: float) -> DataFrame:
        key_cols = _prefix_columns(rows)
        numeric_cols = ["min_support", *self.coded.measures]
        bigint_cols = [F.expr(f"bigint(`{name}`) AS `{name}`") for name in numeric_cols]
        columns = [_prefix_expr(rows).alias("prefix"), "codes", *bigint_cols]
        schema = rows.select("codes", *bigint_cols).schema
        mine_partition = partial(
            in_task.finish, measures=self.coded.measures, max_size=self.max_size
        )
        n_tasks = num_tasks_for_output(rows.sparkSession, n_codes)
        n_buckets = n_tasks * math.ceil(n_codes / n_tasks / _CODES_PER_SHARE)
        if not 1 < n_buckets <= _MAX_BUCKETS:
            partitioned = rows.repartition(n_tasks, *key_cols).sortWithinPartitions(
                *key_cols
            )
            return partitioned.select(*columns).mapInArrow(mine_partition, schema)
        pack, unpack = (
            partial(func, numbers=numeric_cols)
            for func in (packing.pack, packing.unpack)
        )
        return (
            rows.select(
                F.pmod(F.xxhash64(*key_cols), F.lit(n_buckets)).alias("share"), *columns
            )
            .mapInArrow(pack, packing.BLOCK_SCHEMA)
            .repartitionById(n_tasks, F.expr(f"int(share % {n_tasks})"))
            .sortWithinPartitions("share")
            .mapInArrow(lambda blocks: mine_partition(unpack(blocks)), schema)
        )

    def _counted_in_place(self, rows: DataFrame) -> DataFrame:
        """Return frequent prefix extensions by one ``partner``, shuffling only partial counts."""
        exploded = rows.withColumn("partner", F.explode("codes"))
        key_cols = ["min_support", *_prefix_columns(rows), "partner"]
        level = (
            totals(exploded, key_cols, self.coded.measures)
            .where("support >= min_support")
            .withColumn("codes", F.array_append(_prefix_expr(rows), F.col("partner")))
        )
        if self.keep is not None:
            level = self.coded.decode(level).where(self.keep).select(*level.columns)
        return level

    def _merged(self, rows: DataFrame) -> DataFrame:
        measures = self.coded.measures
        return totals(
            rows, [name for name in rows.columns if name not in measures], measures
        )


def _prune_infrequent_codes(rows: DataFrame, level: MaterializedFrame) -> DataFrame:
    """Keep the codes that are frequent with their prefix, which becomes the next ``stem``."""
    key_cols = _prefix_columns(rows)
    partners = (
        level.frame.groupBy(*key_cols)
        .agg(F.expr("sort_array(collect_list(partner)) AS partners"))
        .where("size(partners) > 1")
    )
    return (
        lookup(rows.where("n_later > 1"), level.reduced_to(partners), key_cols)
        .withColumn(
            "codes", prevent_filter_pushdown(F.array_intersect("partners", "codes"))
        )
        .where("size(codes) > 1")
        .withColumn("stem", _prefix_expr(rows))
        .drop("partners", "head", "n_later")
    )


def _prefix_columns(rows: DataFrame) -> list[str]:
    return ["head", "stem"] if "stem" in rows.columns else ["head"]


def _prefix_expr(rows: DataFrame) -> Column:
    return F.expr(
        "array_append(stem, head)" if "stem" in rows.columns else "array(head)"
    )


def _frequent_single_items(encoded: EncodedBaskets) -> DataFrame:
    counts = totals(encoded.members(), ["min_support", "code"], encoded.measures)
    return counts.where("support >= min_support").withColumn("codes", F.array("code"))


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
