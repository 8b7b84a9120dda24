"""Set-containment join: match itemsets to the baskets that contain all of their items.

Implemented as an equi-join on each itemset's rarest item, plus a subset predicate. An itemset is
compared only with baskets containing that item, so a common item adds no cost unless it is the
only item in the itemset.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.execution.joins import lookup
from cobasket.execution.lineage import MaterializedFrame, save
from cobasket.execution.ordering import with_global_row_number
from cobasket.functions.itemsets import is_subset, itemset_size
from cobasket.mining.baskets import Baskets
from cobasket.mining.coding import EncodedBaskets, encode
from cobasket.mining.frequent import encode_frequent
from cobasket.mining.search import search
from cobasket.mining.support import MinSupport

# Number of items checked individually before falling back to the general subset test.
_NUM_PRECHECK_ITEMS = 4


@dataclass(frozen=True)
class Matches:
    """Itemsets with a unique ``set_no``, and their matches (``hits``) as set_no and basket key."""

    sets: MaterializedFrame
    hits: DataFrame

    def hits_with(self, *columns: str) -> DataFrame:
        """Return the matches joined with the given itemset columns."""
        itemset_lookup = self.sets.select("set_no", *columns)
        return lookup(self.hits, itemset_lookup, "set_no")

    def ranked(self, *order_by: Column | str) -> "Matches":
        """Return a copy with a 1-based ``rank`` column added to the itemsets."""
        return Matches(
            with_global_row_number(self.sets.frame, order_by, "rank"), self.hits
        )

    def ranks_per_basket(self) -> DataFrame:
        """Return each matched basket with the sorted ranks of its itemsets as ``patterns``.

        The array size is bounded by the number of itemsets, not by the basket's row count.
        """
        ranks = F.sort_array(F.collect_list("rank")).alias("patterns")
        return self.hits_with("rank").groupBy("basket_id").agg(ranks)

    def counted(self, output_col: str) -> DataFrame:
        """Return the itemsets with their match counts in ``output_col``."""
        counts = self.hits.groupBy("set_no").agg(F.count("*").alias(output_col))
        return (
            self.sets.frame.join(counts, "set_no", "left")
            .fillna({output_col: 0})
            .drop("set_no")
        )


def match(baskets: Baskets, itemsets: DataFrame, detail: str | None = None) -> Matches:
    """Match each itemset to the baskets in its group that contain it.

    Rows of ``itemsets`` must be distinct and have a non-empty ``itemset``. If ``detail`` names a
    column of the basket rows, each match lists its values for the itemset's items in ``details``.
    That column may be non-null in at most one row per basket and item.
    """
    item_codes = baskets.item_codes().select(*baskets.by, "item", "code")
    encoded_itemsets = _encode_itemsets(itemsets, item_codes)
    required_codes = encoded_itemsets.reduced_to(
        encoded_itemsets.frame.selectExpr("explode(codes) AS code").distinct()
    )
    vocabulary = lookup(item_codes.frame, required_codes, "code", "semi").selectExpr(
        "*", "1L AS min_support"
    )
    return match_encoded(encode(baskets, vocabulary, detail=detail), encoded_itemsets)


def match_frequent(baskets: Baskets, support: MinSupport, min_size: int = 2) -> Matches:
    """Mine frequent itemsets and match them to the baskets, encoding the baskets only once."""
    return match_frequent_encoded(encode_frequent(baskets, support), min_size)


def match_frequent_encoded(encoded: EncodedBaskets, min_size: int = 2) -> Matches:
    """Like :func:`match_frequent`, but for baskets that are already encoded."""
    itemsets = encoded.decode(search(encoded, min_size)).withColumn(
        "size", itemset_size("itemset")
    )
    return match_encoded(encoded, assign_itemset_ids(itemsets))


def count_support(
    baskets: Baskets, itemsets: DataFrame, output_col: str = "support"
) -> DataFrame:
    """Add a column with the number of baskets containing each ``itemset``, which may be 0."""
    return match(baskets, itemsets).counted(output_col)


def count_support_encoded(
    encoded: EncodedBaskets, itemsets: DataFrame, output_col: str = "support"
) -> DataFrame:
    """Like :func:`count_support`, but for baskets encoded with all the items in ``itemsets``."""
    item_codes = encoded.vocabulary.select(*encoded.by, "item", "code")
    return match_encoded(encoded, _encode_itemsets(itemsets, item_codes)).counted(
        output_col
    )


def assign_itemset_ids(itemsets: DataFrame) -> MaterializedFrame:
    """Assign each row a unique ``set_no``, checkpointing to keep ids stable across task retries."""
    return save(itemsets.withColumn("set_no", F.monotonically_increasing_id()))


def match_encoded(encoded: EncodedBaskets, itemsets: MaterializedFrame) -> Matches:
    """Match itemsets that have a ``set_no`` and ascending ``codes``. Null codes match nothing."""
    keyed_itemsets = itemsets.where("codes IS NOT NULL").selectExpr(
        "set_no", "codes[0] AS head", "slice(codes, 2, size(codes)) AS others"
    )
    hits = _match_short_baskets(encoded, keyed_itemsets)
    if encoded.long:
        hits = hits.unionByName(_match_long_baskets(encoded, keyed_itemsets.frame))
    return Matches(itemsets.reduced_to(itemsets.frame.drop("codes")), hits)


def _encode_itemsets(
    itemsets: DataFrame, item_codes: MaterializedFrame
) -> MaterializedFrame:
    """Add ``set_no`` and ``codes``, which is null if any item is missing from ``item_codes``."""
    exploded_df = itemsets.selectExpr("*", "explode(itemset) AS item")
    codes_agg = (
        "if(count(code) = count(*), sort_array(collect_set(code)), NULL) AS codes"
    )
    encoded_df = lookup(
        exploded_df, item_codes, item_codes.frame.drop("code").columns, "left"
    )
    return assign_itemset_ids(
        encoded_df.groupBy(*itemsets.columns).agg(F.expr(codes_agg))
    )


def _match_short_baskets(
    encoded: EncodedBaskets, keyed_itemsets: MaterializedFrame
) -> DataFrame:
    itemsets_per_code = keyed_itemsets.n_rows / max(encoded.vocabulary.n_rows, 1)
    baskets = encoded.short.spread_for(
        encoded.short.metrics["n_codes"] * itemsets_per_code
    )
    candidates = lookup(
        baskets.withColumn("head", F.explode("codes")), keyed_itemsets, "head"
    )
    columns = ["set_no", *encoded.key]
    if encoded.has_details:
        columns.append(
            "transform(array_append(others, head), code -> details[code]) AS details"
        )
    return candidates.where(_contains_other_codes()).selectExpr(*columns)


def _contains_other_codes() -> Column:
    """Check whether ``codes`` contains all of ``others``.

    The rarest items are checked first, which is cheap and usually short-circuits the subset test.
    """
    when_clauses = "".join(
        f"WHEN size(others) = {i} THEN true WHEN NOT array_contains(codes, others[{i}]) THEN false "
        for i in range(_NUM_PRECHECK_ITEMS)
    )
    return F.coalesce(F.expr(f"CASE {when_clauses} END"), is_subset("others", "codes"))


def _match_long_baskets(
    encoded: EncodedBaskets, keyed_itemsets: DataFrame
) -> DataFrame:
    basket_codes = encoded.long.selectExpr(*encoded.key, "code AS head")
    required_codes = lookup(keyed_itemsets, basket_codes, "head").selectExpr(
        "set_no",
        *encoded.key,
        "size(others) + 1 AS n_needed",
        "explode(array_append(others, head)) AS code",
    )
    # Wrap in a struct so that collect_list preserves null details.
    detail_aggs = (
        ["collect_list(struct(detail)).detail AS details"]
        if encoded.has_details
        else []
    )
    return (
        lookup(required_codes, encoded.long, [*encoded.key, "code"])
        .groupBy("set_no", *encoded.key, "n_needed")
        .agg(F.count("*").alias("n_held"), *map(F.expr, detail_aggs))
        .where("n_held = n_needed")
        .drop("n_held", "n_needed")
    )
