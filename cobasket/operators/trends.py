"""Detection of emerging and seasonal itemsets in monthly baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.execution.joins import lookup
from cobasket.execution.lineage import save
from cobasket.execution.ordering import top_n_per_group
from cobasket.functions.arithmetic import exact_product
from cobasket.mining.baskets import Baskets
from cobasket.mining.containment import count_support_encoded, match_frequent
from cobasket.mining.frequent import encode_across_groups, frequent_itemsets_encoded
from cobasket.mining.support import MinSupport


def emerging_itemsets(
    baskets: Baskets, support: MinSupport, min_growth: int
) -> DataFrame:
    """Return each month's frequent itemsets with a growth rate of at least ``min_growth``.

    Growth is the month-over-month ratio of relative support, as in the emerging patterns of Dong
    and Li (1999). ``baskets`` must be grouped by the date column ``month_start``. ``prev_support``
    is counted even below the minimum support, and ``growth`` is null when it is 0. A month
    produces no rows if the previous month has no baskets.
    """
    monthly_counts = save(baskets.counts())
    encoded = encode_across_groups(baskets, support)
    frequent = lookup(frequent_itemsets_encoded(encoded), monthly_counts, "month_start")
    prev_month = frequent.selectExpr(
        "month_start AS month",
        "add_months(month_start, -1) AS month_start",
        "n_baskets AS n_now",
        "itemset",
        "size",
        "support",
    )
    comparison = lookup(
        count_support_encoded(encoded, prev_month, "prev_support"),
        monthly_counts,
        "month_start",
    )
    return comparison.where(
        exact_product("support", "n_baskets")
        >= exact_product("prev_support", "n_now", min_growth)
    ).selectExpr(
        "month AS month_start",
        "itemset",
        "size",
        "support",
        "prev_support",
        "try_divide(support / n_now, prev_support / n_baskets) AS growth",
    )


def seasonal_itemsets(
    baskets: Baskets, support: MinSupport, min_lift: int
) -> DataFrame:
    """Return itemsets that are frequent overall but concentrated in one month.

    ``baskets`` must be grouped by ``month_start``. ``peak_month`` is the earliest month with the
    itemset's highest relative support, and ``peak_support`` is its count in that month. ``lift``
    is the ratio of peak to overall relative support and must be at least ``min_lift``.
    """
    pooled = Baskets.of(baskets.rows, F.struct(*baskets.key), "item")
    matches = match_frequent(pooled, support)
    supports = matches.hits.groupBy("set_no", "basket_id.month_start").count()
    monthly_counts = (
        baskets.rows.select(*baskets.key).distinct().groupBy("month_start").count()
    )
    stats = lookup(
        supports, monthly_counts.withColumnRenamed("count", "n_baskets"), "month_start"
    )
    return (
        top_n_per_group(
            stats, ["set_no"], [F.expr("-count / n_baskets"), "month_start"], 1
        )
        .join(matches.sets.frame, "set_no")
        .where(
            exact_product("count", pooled.count)
            >= exact_product("support", "n_baskets", min_lift)
        )
        .selectExpr(
            "itemset",
            "size",
            "support",
            "month_start AS peak_month",
            "count AS peak_support",
            f"count / n_baskets * {pooled.count} / support AS lift",
        )
    )
