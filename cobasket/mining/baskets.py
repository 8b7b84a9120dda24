"""Baskets: the distinct items grouped by key."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.execution.joins import lookup
from cobasket.execution.lineage import MaterializedFrame, save
from cobasket.execution.settings import LONG_BASKET_PAIRS, LONG_BASKET_ROWS
from cobasket.functions.itemsets import itemset_size
from cobasket.mining.support import MinSupport

# Unique item code that sorts rarer items first: the top byte stores the log of the row count.
_ITEM_CODE_SQL = (
    "shiftleft(floor(2 * log2(n_rows)), 56) + monotonically_increasing_id() AS code"
)

# Column names used internally by mining, which are not allowed as group columns.
_RESERVED_COLUMNS = set(
    "basket_id item itemset items size support count n_rows n_baskets min_support "
    "code codes head stem partner n_later first second others place block set_no "
    "detail details slice".split()
)


def code_lower_bound(n_rows: int) -> int:
    """Return an inclusive lower bound on the codes of items with more than ``n_rows`` rows."""
    return math.floor(2 * math.log2(max(n_rows, 1))) << 56


class Baskets:
    """Baskets held as ``(basket_id, item)`` rows, without nulls but possibly with repeats.

    Rows rather than arrays, because a single key may own a large part of the table. The columns
    named in ``by`` split the rows into groups that have their own baskets and are mined apart.
    """

    def __init__(self, rows: DataFrame, by: Sequence[str] = ()) -> None:
        if invalid_cols := [
            name for name in by if name in _RESERVED_COLUMNS or not name.isidentifier()
        ]:
            raise ValueError(f"rename the group columns {invalid_cols}")
        self.rows = rows
        self.by = list(by)
        self.key = [*by, "basket_id"]
        self._censuses: dict[int, MaterializedFrame] = {}

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Column | str,
        item: Column | str,
        by: Sequence[str] = (),
    ) -> "Baskets":
        """Build a basket of ``item`` values, cast to string, per ``key``. Drop rows with nulls."""
        rows = df.select(*by, key, item).toDF(*by, "basket_id", "item")
        not_null = " AND ".join(f"{name} IS NOT NULL" for name in rows.columns)
        return cls(
            rows.where(not_null).withColumn("item", F.col("item").cast("string")), by
        )

    def transposed(self) -> "Baskets":
        """Return baskets with the keys and items swapped."""
        return Baskets.of(self.rows, "item", "basket_id", self.by)

    def saved(self) -> "Baskets":
        """Materialize the baskets. Use for expensive inputs, since mining scans them three times."""
        return Baskets(save(self.rows).frame, self.by)

    def with_more_rows_than(self, n_rows: int) -> "Baskets":
        """Filter to baskets with strictly more than ``n_rows`` rows, including duplicates."""
        counts = self.rows.groupBy(*self.key).count()
        return self.restricted_to(
            counts.where(F.col("count") > n_rows).select(*self.key)
        )

    def restricted_to(self, keys: MaterializedFrame | DataFrame) -> "Baskets":
        """Filter to baskets whose key is in ``keys``."""
        return Baskets(lookup(self.rows, keys, self.key, "semi", reused=True), self.by)

    def members(self) -> DataFrame:
        """Return one row per basket and item, with its input row count as ``n_rows``."""
        return self.rows.groupBy(*self.key, "item").agg(F.count("*").alias("n_rows"))

    def sizes(self) -> DataFrame:
        """Return each basket's distinct item count (``size``) and row count (``n_rows``)."""
        aggs = [F.count("*").alias("size"), F.sum("n_rows").alias("n_rows")]
        return self.members().groupBy(*self.key).agg(*aggs)

    def sliced(self) -> DataFrame:
        """Return each basket as rows of sorted ``items``, with their ``size`` and ``n_rows``.

        A short basket is a single row. A long basket is range-partitioned into multiple rows,
        ordered by ``slice``, so this format has no limit on basket length.
        """
        short_df, long_df = self._short_and_long()
        return short_df.withColumn("slice", F.lit(0)).unionByName(long_df)

    def assembled(self) -> DataFrame:
        """Return one row per basket with its sorted ``items``, ``size`` and ``n_rows``.

        Intended for output. Only the final concatenation of a long basket's :meth:`sliced` rows
        runs in a single task. The resulting array must fit within Spark's 2 GB limit per value.
        """
        short_df, long_df = self._short_and_long()
        merged_df = long_df.groupBy(*self.key).agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(slice, items))).items) AS items"
            ),
            F.sum("size").alias("size"),
            F.sum("n_rows").alias("n_rows"),
        )
        return short_df.unionByName(merged_df)

    def item_supports(self) -> DataFrame:
        """Return one row per item with its ``support``, the number of baskets containing it."""
        return (
            self.members().groupBy(*self.by, "item").agg(F.count("*").alias("support"))
        )

    @property
    def count(self) -> int:
        """The total number of baskets across all groups."""
        return self._census.metrics["n_baskets"]

    def counts(self) -> DataFrame:
        """Return one row per group with its ``n_baskets``."""
        total = F.expr("coalesce(sum(n_baskets), 0) AS n_baskets")
        return self._census.frame.groupBy(*self.by).agg(total)

    def thresholds(self, support: MinSupport) -> MaterializedFrame:
        """Return one row per group with its ``n_baskets`` and the derived ``min_support``."""
        thresholds_df = self.counts().withColumn(
            "min_support", support.column("n_baskets")
        )
        return self._census.reduced_to(thresholds_df)

    def item_codes(self, min_rows: int = 1) -> MaterializedFrame:
        """Return ``n_rows`` and a ``code`` that sorts rare items first, per group and item.

        Items with fewer than ``min_rows`` rows are excluded. Codes are assigned separately for
        each value of ``min_rows``.
        """
        items = self._census_from(min_rows).where("item IS NOT NULL")
        return items.select(*self.by, "item", "n_rows", "code")

    def long_keys(self, n_items: int) -> MaterializedFrame | None:
        """Return keys with too many rows for one array, or None if no skew handling is needed.

        Basket size is bounded by the ``n_items`` being mined, regardless of the key's row count.
        """
        spark = self.rows.sparkSession
        metrics = self._census.metrics
        n_pairs = min(metrics["n_long_pairs"], metrics["n_long"] * n_items**2 / 2)
        if n_items <= LONG_BASKET_ROWS.get(spark) or n_pairs <= LONG_BASKET_PAIRS.get(
            spark
        ):
            return None
        return self._census.where("basket_id IS NOT NULL").select(*self.key)

    def _short_and_long(self) -> tuple[DataFrame, DataFrame]:
        """Return short baskets as one row each, and long baskets as one row per slice."""
        max_rows = LONG_BASKET_ROWS.get(self.rows.sparkSession)
        counts = self.rows.groupBy(*self.key).count()
        long_keys = save(counts.where(F.col("count") > max_rows).select(*self.key))
        short_rows, long_rows = (
            lookup(self.rows, long_keys, self.key, how) for how in ("anti", "semi")
        )
        short_baskets = short_rows.groupBy(*self.key).agg(
            F.sort_array(F.collect_set("item")).alias("items"),
            itemset_size(F.collect_set("item")).alias("size"),
            F.count("*").alias("n_rows"),
        )
        partitioned_df = (
            Baskets(long_rows, self.by).members().repartitionByRange(*self.key, "item")
        )
        slices = partitioned_df.withColumn("slice", F.spark_partition_id()).groupBy(
            *self.key, "slice"
        )
        return short_baskets, slices.agg(
            F.sort_array(F.collect_list("item")).alias("items"),
            F.count("*").alias("size"),
            F.sum("n_rows").alias("n_rows"),
        )

    @property
    def _census(self) -> MaterializedFrame:
        """The statistics table for any ``min_rows``, since basket statistics do not depend on it."""
        return self._census_from(max(self._censuses, default=1))

    def _census_from(self, min_rows: int) -> MaterializedFrame:
        if min_rows not in self._censuses:
            self._censuses[min_rows] = self._take_census(min_rows)
        return self._censuses[min_rows]

    def _take_census(self, min_rows: int) -> MaterializedFrame:
        """Materialize item row counts, basket counts per group and long basket keys in one table.

        Items with fewer than ``min_rows`` rows are excluded.
        """
        max_rows = LONG_BASKET_ROWS.get(self.rows.sparkSession)
        item_stats = self.rows.groupBy(*self.by, "item").agg(
            F.expr("count(*) AS n_rows")
        )
        item_stats = item_stats.where(F.col("n_rows") >= min_rows)
        basket_stats = (
            self.rows.groupBy(*self.key)
            .count()
            .groupBy(
                *self.by,
                F.expr(f"if(count > {max_rows}, basket_id, NULL) AS basket_id"),
            )
            .agg(F.expr("count(*) AS n_baskets"), F.expr("sum(count) AS n_rows"))
        )
        return save(
            item_stats.selectExpr("*", _ITEM_CODE_SQL).unionByName(
                basket_stats, allowMissingColumns=True
            ),
            n_baskets="coalesce(sum(n_baskets), 0)",
            n_long="count(basket_id)",
            n_long_pairs="coalesce(sum(if(basket_id IS NULL, 0, pow(n_rows, 2) / 2)), 0)",
        )
