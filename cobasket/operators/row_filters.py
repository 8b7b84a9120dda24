"""Profiling of the data retained at each row filter threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.execution.joins import lookup
from cobasket.execution.lineage import save
from cobasket.mining.baskets import Baskets


def row_filter_profile(baskets: Baskets, thresholds: range) -> DataFrame:
    """Summarize the baskets whose row count exceeds each ``row_filter``, one row per threshold.

    ``n_baskets``, ``n_rows`` and ``n_items`` count the retained baskets, rows and distinct items.
    ``max_size`` is the distinct item count of the largest basket. All are 0 if no baskets remain.
    """
    members = save(baskets.members()).frame
    size_aggs = [F.count("*").alias("size"), F.sum("n_rows").alias("n_rows")]
    sizes = save(members.groupBy("basket_id").agg(*size_aggs))
    max_rows_by_item = (
        lookup(members.drop("n_rows"), sizes, "basket_id")
        .groupBy("item")
        .agg(F.max("n_rows").alias("n_rows"))
    )

    def aggregate_by_threshold(df: DataFrame, *aggregates: str) -> DataFrame:
        exploded = df.withColumn("row_filter", F.explode(F.lit(list(thresholds))))
        filtered = exploded.where("n_rows > row_filter")
        return filtered.groupBy("row_filter").agg(*map(F.expr, aggregates))

    basket_stats = aggregate_by_threshold(
        sizes.frame,
        "count(*) AS n_baskets",
        "sum(n_rows) AS n_rows",
        "max(size) AS max_size",
    )
    return (
        members.sparkSession.range(thresholds.start, thresholds.stop, thresholds.step)
        .toDF("row_filter")
        .join(basket_stats, "row_filter", "left")
        .join(
            aggregate_by_threshold(max_rows_by_item, "count(*) n_items"),
            "row_filter",
            "left",
        )
        .fillna(0)
        .select("row_filter", "n_baskets", "n_rows", "n_items", "max_size")
    )
