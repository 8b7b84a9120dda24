"""A recommender that completes a basket from the items already in it."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.execution.joins import lookup
from cobasket.execution.lineage import MaterializedFrame, save
from cobasket.execution.ordering import with_global_row_number, top_n_per_group
from cobasket.mining.baskets import Baskets
from cobasket.mining.frequent import encode_frequent, frequent_pairs_encoded
from cobasket.mining.support import MinSupport

# Pseudocount added to each item's support to down-weight chance co-occurrences with rare items.
_SHRINKAGE = 5


@dataclass(frozen=True)
class CompletionModel:
    """Item-based recommendation by conditional probability (Deshpande and Karypis, 2004).

    Each basket item gives co-occurring items a ``vote``: the fraction of its baskets containing
    them. Item popularity breaks ties and backfills any remaining recommendation slots.
    """

    popularity: MaterializedFrame
    votes: MaterializedFrame

    @classmethod
    def fit(cls, baskets: Baskets, support: MinSupport, min_vote: float = 0.02) -> Self:
        """Fit the model on frequent pairs, dropping votes below ``min_vote`` as noise."""
        encoded = encode_frequent(baskets, MinSupport()).at_support(
            support.among(baskets.count)
        )
        items = encoded.item_supports().select("item", "support")
        popularity = with_global_row_number(items, [F.desc("support"), "item"], "rank")
        symmetric_expr = "stack(2, item_a, item_b, item_b, item_a) AS (item, companion)"
        pairs = frequent_pairs_encoded(encoded).selectExpr(
            symmetric_expr, "support AS n_both"
        )
        # Use decimals so that vote sums do not depend on aggregation order.
        vote_expr = f"cast(n_both / (support + {_SHRINKAGE}) AS decimal(7, 6)) AS vote"
        votes = lookup(pairs, popularity, "item").selectExpr(
            "item", "companion", vote_expr
        )
        return cls(popularity, save(votes.where(F.col("vote") >= min_vote)))

    def suggest(self, baskets: Baskets, n: int) -> DataFrame:
        """Return the top ``n`` known items not already in each basket, ranked by ``ordinal``."""
        members = save(baskets.members()).frame
        basket_votes = lookup(members, self.votes, "item")
        basket_votes = basket_votes.selectExpr("basket_id", "companion AS item", "vote")
        ranks_expr = f"explode(sequence(1, least(count + {n}, {self.popularity.n_rows}))) AS rank"
        ranks = members.groupBy("basket_id").count().selectExpr("basket_id", ranks_expr)
        fallback = lookup(ranks, self.popularity, "rank").selectExpr(
            "basket_id", "item", "0 vote"
        )
        scored = (
            basket_votes.unionByName(fallback)
            .groupBy("basket_id", "item")
            .agg(F.sum("vote").alias("score"))
            .join(members, ["basket_id", "item"], "anti")
            .transform(lookup, self.popularity, "item")
        )
        top_items = top_n_per_group(scored, ["basket_id"], [F.desc("score"), "rank"], n)
        return top_items.select("basket_id", "ordinal", "item")

    def test(self, item_lists: DataFrame, n: int) -> DataFrame:
        """Hold out the last of each ``items`` list and flag the matching suggestion as a ``hit``.

        Nulls and duplicates of the held-out item are also removed; lists left empty are skipped.
        """
        test_cases = item_lists.selectExpr(
            "basket_id", "array_compact(items) AS items"
        ).selectExpr(
            "struct(basket_id, try_element_at(items, -1) AS hidden) AS test_case",
            "explode(array_remove(items, try_element_at(items, -1))) AS item",
        )
        return self.suggest(Baskets.of(test_cases, "test_case", "item"), n).selectExpr(
            "basket_id.basket_id", "ordinal", "item", "item = basket_id.hidden AS hit"
        )
