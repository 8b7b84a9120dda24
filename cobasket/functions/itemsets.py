"""Expressions on itemsets: arrays of distinct, non-null items in ascending order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_itemset(items: Column | str) -> Column:
    """Drop nulls, deduplicate and sort an array of items, so that equal sets compare equal."""
    return F.sort_array(F.array_distinct(F.array_compact(items)))


def itemset_size(itemset: Column | str) -> Column:
    """Return the number of items as a bigint, for consistency with other counts."""
    return F.array_size(itemset).cast("long")


def is_subset(itemset: Column | str, items: Column | str) -> Column:
    """Check that ``items`` contains every item of ``itemset``."""
    return F.array_size(F.array_except(itemset, items)) == 0


def label(itemset: Column | str) -> Column:
    """Format an itemset for reports, without escaping: ``('a')`` or ``('a', 'b')``."""
    return F.concat(F.lit("('"), F.array_join(itemset, "', '"), F.lit("')"))


def joined(itemset: Column | str) -> Column:
    """Format an itemset as ``a|b``. Items may contain a pipe, so never group or join on this."""
    return F.array_join(itemset, "|")
