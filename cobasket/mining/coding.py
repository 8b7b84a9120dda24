"""Dictionary encoding of baskets: filter to a vocabulary and replace items with integer codes."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.execution.joins import lookup
from cobasket.execution.lineage import MaterializedFrame, save
from cobasket.execution.settings import BROADCAST_BYTES
from cobasket.mining.baskets import Baskets

_log = logging.getLogger(__name__)

# A vocabulary smaller than this fits in a single bigint bitmask.
_MASK_BITS = 64

# Aggregates over ``codes`` arrays, used to estimate the cost of each expansion strategy.
WORKLOAD_METRICS = {
    "n_codes": "coalesce(sum(size(codes)), 0)",
    "n_pairs": "coalesce(sum(0.5D * size(codes) * (size(codes) - 1)), 0)",
    "n_subsets": "coalesce(sum(pow(2, size(codes))), 0)",
    "longest": "coalesce(max(size(codes)), 0)",
}


@dataclass(frozen=True)
class EncodedBaskets:
    """Dictionary-encoded baskets used for mining and matching.

    ``short`` has one row per short basket, with its ``codes`` in ascending order. ``long`` has one
    row per ``code`` of each long basket, or is None. Both include the basket's ``key``, its
    ``min_support`` and the ``measures`` it contributes to every itemset it contains.

    Codes are unique across groups, so operations on codes do not need the group columns.
    """

    vocabulary: MaterializedFrame
    short: MaterializedFrame
    long: MaterializedFrame | None
    key: list[str]
    measures: list[str]

    @property
    def by(self) -> list[str]:
        """The group columns."""
        return self.key[:-1]

    @property
    def has_details(self) -> bool:
        """Whether ``short`` has a ``details`` map keyed by code and ``long`` a ``detail`` column."""
        return "details" in self.short.frame.columns

    @property
    def has_few_items(self) -> bool:
        """Whether the vocabulary is small enough to expect many duplicate baskets."""
        return self.vocabulary.n_rows < _MASK_BITS

    def at_support(self, min_support: int) -> Self:
        """Return a copy with a new ``min_support`` and the same baskets and vocabulary."""

        def with_min_support(table: MaterializedFrame) -> MaterializedFrame:
            return table.reduced_to(
                table.frame.withColumn("min_support", F.expr(f"{min_support}L"))
            )

        return replace(
            self,
            short=with_min_support(self.short),
            long=self.long and with_min_support(self.long),
        )

    def members(self) -> DataFrame:
        """Return one row per basket and ``code``, for both short and long baskets."""
        columns = [*self.key, "min_support", "code", *self.measures]
        short_df = self.short.frame.withColumn("code", F.explode("codes")).select(
            *columns
        )
        return (
            short_df.unionByName(self.long.frame.select(*columns))
            if self.long
            else short_df
        )

    def item_supports(self) -> DataFrame:
        """Return the vocabulary with each item's exact ``support``, without rescanning the input."""
        return lookup(
            totals(self.members(), ["code"], ["support"]), self.vocabulary, "code"
        )

    def decode(self, itemsets: DataFrame) -> DataFrame:
        """Decode ``codes``, adding the group columns and an ``itemset`` column.

        Each additional vocabulary column becomes an unordered array of the items' values.
        """
        item_lookup = self.vocabulary.reduced_to(
            self.vocabulary.frame.drop("min_support")
        )
        extra_cols = [
            name
            for name in item_lookup.frame.columns
            if name not in (*self.by, "item", "code")
        ]
        decoded_df = lookup(
            itemsets.selectExpr("*", "explode(codes) AS code"),
            item_lookup,
            "code",
            costly=True,
        )
        return decoded_df.groupBy(*self.by, *itemsets.columns).agg(
            F.expr("sort_array(collect_list(item)) AS itemset"),
            *(F.collect_list(name).alias(name) for name in extra_cols),
        )

    def decode_pairs(self, pairs: DataFrame) -> DataFrame:
        """Replace each ``codes`` pair with the group columns and items ``item_a`` < ``item_b``."""
        first_lookup = self.vocabulary.selectExpr(
            *self.by, "code AS first", "item AS first_item"
        )
        second_lookup = self.vocabulary.selectExpr(
            "code AS second", "item AS second_item"
        )
        code_pairs = pairs.selectExpr("*", "codes[0] AS first", "codes[1] AS second")
        with_first_item = lookup(code_pairs, first_lookup, "first", costly=True)
        return lookup(with_first_item, second_lookup, "second", costly=True).select(
            *self.by,
            F.least("first_item", "second_item").alias("item_a"),
            F.greatest("first_item", "second_item").alias("item_b"),
            *pairs.drop("codes").columns,
        )


def encode(
    baskets: Baskets,
    vocabulary: DataFrame,
    weight: str | None = None,
    detail: str | None = None,
) -> EncodedBaskets:
    """Encode the baskets, keeping only items in ``vocabulary`` (group, item, code, min_support).

    Every basket has a ``support`` of 1. If a ``weight`` column is given, its sum over the basket's
    retained rows is a second measure. If a ``detail`` column is given, its value is preserved for
    each item. It may be non-null in at most one row per basket and item.
    """
    saved_vocab = save(vocabulary)
    item_key = [*baskets.by, "item"]
    basket_key = [*baskets.key, "min_support"]
    codes = saved_vocab.select(*item_key, "code", "min_support")
    codes_agg = "sort_array(collect_set(code))"
    if 0 < saved_vocab.n_rows < _MASK_BITS:
        codes, codes_agg = _build_bitmask_encoding(codes)
    item_aggs = ["1L AS support"]
    basket_aggs = [f"{codes_agg} AS codes", "1L AS support"]
    if detail:
        map_entry = f"if(`{detail}` IS NULL, NULL, struct(code, `{detail}`))"
        item_aggs.append(f"max(`{detail}`) AS detail")
        basket_aggs.append(f"map_from_entries(collect_list({map_entry})) AS details")
    if weight:
        basket_aggs.append(f"sum(`{weight}`) AS `{weight}`")

    rows, long = baskets.rows, None
    if long_keys := baskets.long_keys(n_items=saved_vocab.n_rows):
        long_rows = lookup(
            lookup(rows, long_keys, baskets.key, "semi"), codes, item_key
        )
        long_items = long_rows.groupBy(*basket_key, "code").agg(*map(F.expr, item_aggs))
        long = save(
            lookup(long_items, totals(long_rows, basket_key, [weight]), basket_key)
            if weight
            else long_items
        )
        rows = lookup(rows, long_keys, baskets.key, "anti")
        _log.info("left %d items of long baskets as rows", long.n_rows)
    encoded_df = lookup(rows, codes, item_key, selective=bool(baskets.by))
    if saved_vocab.n_bytes > BROADCAST_BYTES.get(rows.sparkSession):
        # A shuffle join spreads baskets across partitions; single-item partial aggregates exceed the input size.
        encoded_df = encoded_df.repartition(*baskets.key)
    short = save(
        encoded_df.groupBy(*basket_key).agg(*map(F.expr, basket_aggs)),
        **WORKLOAD_METRICS,
    )
    _log.info("packed %d baskets over %d items", short.n_rows, saved_vocab.n_rows)
    return EncodedBaskets(
        saved_vocab, short, long, baskets.key, ["support", *filter(None, [weight])]
    )


def totals(df: DataFrame, key: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum the ``measures`` columns by ``key``."""
    return df.groupBy(*key).agg(
        *(F.expr(f"sum(`{name}`) AS `{name}`") for name in measures)
    )


def branches(df: DataFrame) -> DataFrame:
    """Explode each row into one row per code, except the last.

    ``head`` is that code, ``codes`` holds the codes after it, and ``n_later`` is their count.
    """
    return (
        df.selectExpr("*", "posexplode(codes) AS (place, head)")
        .selectExpr("*", "size(codes) - place - 1 AS n_later")
        .where("n_later > 0")
        .withColumn("codes", F.expr("slice(codes, place + 2, n_later)"))
        .drop("place")
    )


def _build_bitmask_encoding(codes: MaterializedFrame) -> tuple[MaterializedFrame, str]:
    """Return a small code table with a ``bit`` column added, and a SQL aggregate to collect codes.

    The aggregate uses a bitmask, which is much cheaper than ``collect_set``.
    """
    literals = [f"{code}L" for (code,) in sorted(codes.frame.select("code").collect())]
    bit_expr = f"shiftleft(1L, int(array_position(array({', '.join(literals)}), code)) - 1) AS bit"
    # Unroll the array because Spark does not support codegen for lambda functions.
    elements = (
        f"if(getbit(bit_or(bit), {i}) = 1, {code}, -1L)"
        for i, code in enumerate(literals)
    )
    return (
        codes.selectExpr("*", bit_expr),
        f"array_remove(array({', '.join(elements)}), -1L)",
    )
