"""Settings and output conventions shared across jobs."""

from pyspark.sql import DataFrame

from cobasket.functions.itemsets import joined
from cobasket.mining.support import MinSupport

# Itemsets on fewer receipts than this are treated as noise, regardless of input size.
MIN_RECEIPT_SUPPORT = 7

# Buyers with at most this many purchase lines have too little history to mine.
BUYER_ROW_FILTER = 70


def receipt_min_support(divisor: int) -> MinSupport:
    """Return a relative support threshold, as the POS feed adds receipts over the same products."""
    return MinSupport.one_in(divisor, MIN_RECEIPT_SUPPORT)


def format_itemset_column(df: DataFrame, column: str = "itemset") -> DataFrame:
    """Format an itemset column as a pipe-delimited string (``a|b``) for job output."""
    return df.withColumn(column, joined(column))
