"""Row numbering and ranking without shuffling a whole table or group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobasket.execution.lineage import MaterializedFrame, save

# monotonically_increasing_id stores a row's offset within its partition in the low 33 bits.
_ROW_OFFSET_BITS = 33


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "ordinal"
) -> MaterializedFrame:
    """Prepend a column of 1-based global row numbers in the given sort order.

    The rows are range-partitioned and sorted; only the per-partition row counts are collected.
    """
    indexed = save(
        df.orderBy(*order_by).withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", _ROW_OFFSET_BITS).cast("int")
    sizes = {}
    if indexed.n_partitions > 1:
        sizes = dict(indexed.frame.groupBy(partition_id).count().collect())
    starts = accumulate(
        (sizes.get(index, 0) for index in range(indexed.n_partitions)), initial=1
    )
    partition_start = F.get(F.lit(list(starts)), partition_id)
    row_number = partition_start + F.col("_place") % (1 << _ROW_OFFSET_BITS)
    return indexed.select(row_number.alias(output_col), *df.columns)


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their row number as ``ordinal``.

    Spark also applies the limit map-side, so a skewed group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    top_df = df.withColumn("ordinal", row_number).where(F.col("ordinal") <= n)
    return top_df.withColumn("ordinal", F.col("ordinal").cast("long"))
