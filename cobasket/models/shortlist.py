"""Greedy selection of top-scoring disjoint itemsets."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

_PAGE_SIZE = 1000


def iter_top_disjoint_itemsets(itemsets: DataFrame) -> Iterator[Row]:
    """Yield rows with positive ``merit``, best first, skipping overlaps with yielded itemsets.

    Rows are fetched to the driver lazily, one page at a time.
    """
    merit = F.round("merit", 3)
    page, used_items = None, set()
    while page is None or len(page) == _PAGE_SIZE:
        is_disjoint = ~F.arrays_overlap(
            "itemset", F.lit(sorted(used_items)).cast("array<string>")
        )
        page = (
            itemsets.where(is_disjoint & (merit > 0))
            .orderBy(merit.desc(), "itemset")
            .take(_PAGE_SIZE)
        )
        for row in page:
            if used_items.isdisjoint(row.itemset):
                used_items.update(row.itemset)
                yield row
