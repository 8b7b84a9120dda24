"""Exact support counting for baskets too long to enumerate, such as a guest account or house card.

A frequent pair occurs either in some short basket or in at least ``min_support`` long ones.
Candidate pairs are therefore generated from short baskets and only probed in long baskets. Long
baskets generate candidates only among *crowded* items: those in at least ``min_support`` of them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.execution.joins import lookup
from cobasket.execution.lineage import save
from cobasket.execution.settings import LONG_BASKET_ROWS
from cobasket.mining.coding import EncodedBaskets, totals

_PAIR_COLUMNS = ["min_support", "head", "partner"]


class LongBaskets:
    """The contribution of long baskets to an itemset search.

    Count pairs in the short baskets using the :meth:`discounted` thresholds, then pass the result,
    with two ``codes`` per row, to :meth:`added_to` or :meth:`branches`.
    """

    def __init__(self, encoded: EncodedBaskets) -> None:
        self._members = encoded.long
        self._key = encoded.key
        self._measures = encoded.measures
        self._reach = save(
            encoded.long.frame.groupBy("code", "min_support").agg(
                F.count("*").alias("n_long")
            ),
            n_crowded="count_if(n_long >= min_support)",
        )

    def discounted(self, df: DataFrame) -> DataFrame:
        """Lower each row's ``min_support`` by the number of long baskets containing its ``head``."""
        adjusted_support = F.expr("min_support - n_with_head")
        return (
            self._with_reach(df, "head")
            .withColumn("min_support", adjusted_support)
            .drop("n_with_head")
        )

    def added_to(self, short_pairs: DataFrame) -> DataFrame:
        """Return candidate pairs with their original ``min_support`` and total measures."""
        columns = [*_PAIR_COLUMNS, *self._measures]
        candidates = save(self._candidates(short_pairs)).frame
        combined = candidates.select(*columns).unionByName(
            self._probe(candidates).select(*columns)
        )
        return totals(combined, _PAIR_COLUMNS, self._measures).withColumn(
            "codes", F.array("head", "partner")
        )

    def branches(self, short_pairs: DataFrame) -> DataFrame:
        """Return, per long basket and ``head``, the later ``codes`` that may be frequent with it.

        Each array is bounded by one item's number of candidate partners, so the rest of the search
        needs no special handling for long baskets.
        """
        return (
            self._probe(save(self._candidates(short_pairs)).frame)
            .groupBy(*self._key, "min_support", "head", *self._measures)
            .agg(
                F.expr("sort_array(collect_list(partner)) AS codes"),
                F.expr("count(*) n_later"),
            )
            .drop(*self._key)
        )

    def _with_reach(
        self, df: DataFrame, code_col: str, costly: bool = False
    ) -> DataFrame:
        long_counts = self._reach.selectExpr(
            f"code AS {code_col}", f"n_long AS n_with_{code_col}"
        )
        return lookup(df, long_counts, code_col, "left", costly=costly).fillna(
            {f"n_with_{code_col}": 0}
        )

    def _candidates(self, short_pairs: DataFrame) -> DataFrame:
        """Return pairs that may be frequent, with ``n_long`` bounding their long-basket support."""
        pairs = short_pairs.selectExpr("*", "codes[0] AS head", "codes[1] AS partner")
        pairs = self._with_reach(pairs, "head", costly=True)
        pairs = self._with_reach(pairs, "partner", costly=True).select(
            F.expr("min_support + n_with_head AS min_support"),
            F.expr("least(n_with_head, n_with_partner) AS n_long"),
            "head",
            "partner",
            *self._measures,
        )
        if self._reach.metrics["n_crowded"]:
            uncrowded_bound = F.expr("if(n_long < min_support, n_long, 0)")
            combined = pairs.withColumn("n_long", uncrowded_bound).unionByName(
                self._crowded_pairs(), allowMissingColumns=True
            )
            pairs = totals(
                combined.fillna(0), _PAIR_COLUMNS, [*self._measures, "n_long"]
            )
        return pairs.where("support + n_long >= min_support")

    def _probe(self, candidates: DataFrame) -> DataFrame:
        """Return one row per candidate and long basket containing it, with the basket's columns."""
        members = self._members
        heads = members.reduced_to(members.frame.withColumnRenamed("code", "head"))
        partners = members.selectExpr(*self._key, "code AS partner")
        head_matches = lookup(
            candidates.where("n_long > 0").select("head", "partner"), heads, "head"
        )
        return lookup(head_matches, partners, [*self._key, "partner"], "semi")

    def _crowded_pairs(self) -> DataFrame:
        """Return one row per long basket and pair of crowded items in it.

        Each basket is hash-partitioned into blocks the size of a regular basket. Each pair of
        blocks is an independent unit of work, so one basket can span as many tasks as needed.
        """
        key_cols = [*self._key, "min_support"]
        crowded_items = self._reach.where("n_long >= min_support")
        members = lookup(self._members.frame, crowded_items, "code", "semi")
        block_size = LONG_BASKET_ROWS.get(members.sparkSession)
        block_counts = members.groupBy(*key_cols).agg(
            F.ceil(F.count("*") / block_size).alias("n_blocks")
        )
        blocks = save(
            lookup(members, block_counts, key_cols)
            .groupBy(
                *key_cols, "n_blocks", F.expr("pmod(xxhash64(code), n_blocks) AS block")
            )
            .agg(F.collect_list("code").alias("codes"))
        )
        all_blocks_expr = "explode(sequence(0, n_blocks - 1)) AS block"
        left = blocks.frame.selectExpr(*key_cols, "codes AS heads", all_blocks_expr)
        block_pairs = save(
            lookup(left, blocks, [*key_cols, "block"]),
            work="sum(size(heads) * size(codes))",
        )
        return (
            block_pairs.spread_for(block_pairs.metrics["work"])
            .selectExpr("min_support", "codes", "explode(heads) AS head")
            .selectExpr(
                "min_support", "head", "explode(codes) AS partner", "1L AS n_long"
            )
            .where("head < partner")
        )
