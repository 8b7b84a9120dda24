"""Jobs that mine till scans by group, over time or under business constraints."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.execution.joins import lookup
from cobasket.execution.lineage import measure_stored_table
from cobasket.functions.itemsets import joined, itemset_size
from cobasket.mining.baskets import Baskets
from cobasket.mining.frequent import frequent_itemsets
from cobasket.mining.support import MinSupport
from cobasket.operators import constraints, trends
from cobasket.operators.sequences import frequent_sequences
from cobasket.plans import sql_parts as sql
from cobasket.plans.common import (
    MIN_RECEIPT_SUPPORT,
    format_itemset_column,
    receipt_min_support,
)
from cobasket.sources import retail


def itemsets_per_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets at 0.5% minimum support within each sales territory."""
    scans = retail.table(spark, data_dir, "till_scans").select(
        "store_id", "receipt_id", "sku"
    )
    stores = retail.table(spark, data_dir, "stores").select("store_id", "territory")
    territory_scans = lookup(
        scans, measure_stored_table(stores), "store_id", "left"
    ).fillna({"territory": "unknown"})
    receipts = Baskets.of(territory_scans, "receipt_id", "sku", by=["territory"])
    return format_itemset_column(frequent_itemsets(receipts, receipt_min_support(200)))


_TERRITORY_SCANS_SQL = """
    SELECT coalesce(territory, 'unknown'), receipt_id, sku
    FROM till_scans LEFT JOIN stores USING (store_id)
"""

ITEMSETS_PER_TERRITORY_SQL = f"""
    {sql.mined(_TERRITORY_SCANS_SQL, "greatest(n / 200, 7)", grouped=True)}
    SELECT grp AS territory, {sql.FORMATTED_ITEMSET}, size, support FROM frequent
"""


def card_habit_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets within each card's receipts (25% support, at least 3 receipts)."""
    scans = retail.table(spark, data_dir, "till_scans")
    receipts = Baskets.of(scans, "receipt_id", "sku", by=["card_no"])
    card_itemsets = frequent_itemsets(receipts, MinSupport.one_in(4, at_least=3))
    return format_itemset_column(
        lookup(card_itemsets, receipts.counts(), "card_no", costly=True)
    )


_CARD_SCANS_SQL = "SELECT card_no, receipt_id, sku FROM till_scans"

CARD_HABIT_ITEMSETS_SQL = f"""{sql.mined(_CARD_SCANS_SQL, "greatest(n / 4, 3)", grouped=True)}
    SELECT grp AS card_no, {sql.FORMATTED_ITEMSET}, size, support, n AS n_baskets
    FROM frequent JOIN sizes USING (grp)
"""


def emerging_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly frequent itemsets whose relative support at least doubled month over month."""
    monthly_baskets = retail.read_monthly_baskets(spark, data_dir, "receipt_id")
    return format_itemset_column(
        trends.emerging_itemsets(
            monthly_baskets, receipt_min_support(200), min_growth=2
        )
    )


_MONTHLY_SCANS_SQL = (
    "SELECT date_trunc('month', scanned_at)::DATE, receipt_id, sku FROM till_scans"
)

EMERGING_ITEMSETS_SQL = f"""{sql.mined(_MONTHLY_SCANS_SQL, "greatest(n / 200, 7)", grouped=True)}
    SELECT f.grp AS month_start, array_to_string(f.itemset, '|') AS itemset, size, f.support,
        coalesce(p.support, 0) AS prev_support,
        (f.support / this.n) / (p.support / previous.n) AS growth
    FROM frequent f JOIN sizes this USING (grp)
    JOIN sizes previous ON previous.grp = f.grp - INTERVAL 1 MONTH
    LEFT JOIN ({sql.supports("frequent")}) p ON p.grp = previous.grp AND p.itemset = f.itemset
    WHERE f.support * previous.n >= 2 * coalesce(p.support, 0) * this.n
"""


def seasonal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets with a lift of at least 2 in their peak month, to time promotions."""
    monthly_baskets = retail.read_monthly_baskets(spark, data_dir, "receipt_id")
    return format_itemset_column(
        trends.seasonal_itemsets(monthly_baskets, receipt_min_support(500), min_lift=2)
    )


_POOLED_MONTHS_SQL = f"""
    SELECT struct_pack(month, receipt_id), sku FROM ({_MONTHLY_SCANS_SQL}) t(month)
    WHERE month IS NOT NULL AND receipt_id IS NOT NULL
"""

SEASONAL_ITEMSETS_SQL = f"""{sql.mined(_POOLED_MONTHS_SQL, "greatest(n / 500, 7)")}, months AS (
        SELECT basket_id.month AS peak_month, count(DISTINCT basket_id) AS n_month
        FROM members GROUP BY ALL
    ), peaks AS (
        SELECT itemset, peak_month, count(*) AS peak_support
        FROM occurrences JOIN months ON peak_month = basket_id.month
        WHERE len(itemset) > 1 GROUP BY itemset, peak_month, n_month
        QUALIFY row_number() OVER (
            PARTITION BY itemset ORDER BY peak_support / n_month DESC, peak_month) = 1
    )
    SELECT {sql.FORMATTED_ITEMSET}, size, support, peak_month, peak_support,
        peak_support / n_month * n / support AS lift
    FROM peaks JOIN months USING (peak_month) JOIN frequent USING (itemset) JOIN sizes USING (grp)
    WHERE peak_support * n >= 2 * support * n_month
"""


def taxonomy_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine multilevel itemsets of products (``s:``), categories (``c:``) and departments (``d:``)."""
    scans = retail.table(spark, data_dir, "till_scans")
    receipts = Baskets.of(scans, "receipt_id", F.expr("'s:' || sku"))
    taxonomy = retail.table(spark, data_dir, "products").selectExpr(
        "'s:' || sku AS item",
        "'c:' || category AS category",
        "'d:' || department AS department",
    )
    levels = ["category", "department"]
    return format_itemset_column(
        constraints.multilevel_itemsets(
            receipts, receipt_min_support(100), taxonomy, levels
        )
    )


_LINEAGE_SQL = "['s:' || sku, 'c:' || category, 'd:' || department]"

_GENERALISED_SCANS_SQL = f"""
    SELECT receipt_id, unnest({_LINEAGE_SQL}) FROM till_scans LEFT JOIN products USING (sku)
"""

_NO_ANCESTOR_OVERLAP_SQL = f"""NOT list_has_any(itemset, coalesce((
    SELECT list(DISTINCT other) FROM (
        SELECT name, unnest(lineage) AS other
        FROM (SELECT {_LINEAGE_SQL} AS lineage, unnest({_LINEAGE_SQL}) AS name FROM products)
    ) WHERE name = item AND other < name), []))
"""

TAXONOMY_ITEMSETS_SQL = sql.select_frequent_itemsets(
    sql.mined(
        _GENERALISED_SCANS_SQL,
        "greatest(n / 100, 7)",
        extend_if=_NO_ANCESTOR_OVERLAP_SQL,
    )
)


def constrained_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find promotion bundles: frequent itemsets that include dairy and cost at most 1,500 cents."""
    products = retail.table(spark, data_dir, "products").selectExpr(
        "sku AS item", "price_cents AS price", "department <=> 'dairy' AS featured"
    )
    receipts = retail.read_receipt_baskets(spark, data_dir)
    bundles = constraints.bundles_within_budget(
        receipts, receipt_min_support(2000), products, budget=1500
    )
    return format_itemset_column(
        bundles.withColumnRenamed("total_price", "total_cents")
    )


CONSTRAINED_ITEMSETS_SQL = f"""{sql.receipt_mining_ctes(2000)}
    SELECT {sql.FORMATTED_ITEMSET}, size, support, sum(price_cents)::BIGINT AS total_cents
    FROM (SELECT *, unnest(itemset) AS sku FROM frequent) f JOIN products USING (sku)
    WHERE price_cents >= 0 GROUP BY f.itemset, size, support
    HAVING count(*) = size AND bool_or(department = 'dairy') AND total_cents <= 1500
"""


def cohesive_rare_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets, including rare ones, with a cohesion (all-confidence) of at least 25%."""
    receipts = retail.read_receipt_baskets(spark, data_dir)
    min_support = MinSupport(MIN_RECEIPT_SUPPORT)
    return format_itemset_column(
        constraints.cohesive_itemsets(
            receipts, min_support, min_cohesion=Fraction(1, 4)
        )
    )


COHESIVE_RARE_ITEMSETS_SQL = f"""{sql.mined(sql.RECEIPT_ITEMS, "7")}
    SELECT {sql.FORMATTED_ITEMSET}, size, f.support, f.support / max(items.support) AS cohesion
    FROM (SELECT *, unnest(itemset) AS item FROM frequent WHERE size > 1) f JOIN items USING (item)
    GROUP BY f.itemset, size, f.support HAVING cohesion >= 0.25
"""


def high_revenue_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets whose items, sold together, earn at least 0.2% of revenue, excluding returns."""
    prices = retail.table(spark, data_dir, "products").select("sku", "price_cents")
    sales = (
        retail.table(spark, data_dir, "till_scans")
        .where("receipt_id IS NOT NULL AND quantity > 0")
        .select("scan_id", "receipt_id", "sku", "quantity")
        .transform(lookup, measure_stored_table(prices.where("price_cents > 0")), "sku")
        .distinct()
        .selectExpr(
            "receipt_id AS basket_id", "sku AS item", "quantity * price_cents AS value"
        )
    )
    itemsets = constraints.high_value_itemsets(
        sales, MinSupport(MIN_RECEIPT_SUPPORT), Fraction(1, 500)
    )
    return format_itemset_column(itemsets.withColumnRenamed("value", "revenue_cents"))


_SALES_SQL = """
    SELECT receipt_id AS basket_id, sku AS item, quantity * price_cents AS worth
    FROM (SELECT DISTINCT * FROM till_scans) JOIN products USING (sku)
    WHERE receipt_id IS NOT NULL AND quantity > 0 AND price_cents > 0
"""

HIGH_REVENUE_ITEMSETS_SQL = f"""
    {sql.mined(f"SELECT basket_id, item FROM ({_SALES_SQL})", "7")}, sales AS ({_SALES_SQL})
    SELECT {sql.FORMATTED_ITEMSET}, len(o.itemset) AS size, count(DISTINCT basket_id) AS support,
        sum(worth)::BIGINT AS revenue_cents
    FROM (SELECT *, unnest(itemset) AS item FROM occurrences) o JOIN sales USING (basket_id, item)
    GROUP BY o.itemset HAVING 500 * sum(worth) >= (SELECT sum(worth) FROM sales)
"""


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sequential patterns from each card's daily purchases (10% support, at least 20 cards)."""
    visits = retail.table(spark, data_dir, "till_scans").selectExpr(
        "card_no AS basket_id", "cast(scanned_at AS date) AS day", "sku AS item"
    )
    return frequent_sequences(
        visits.dropna(), MinSupport.one_in(10, at_least=20)
    ).select(
        F.array_join(F.transform("sequence", joined), " > ").alias("pattern"),
        itemset_size("sequence").alias("n_steps"),
        itemset_size(F.flatten("sequence")).alias("n_items"),
        "support",
    )


PURCHASE_SEQUENCES_SQL = """
    WITH RECURSIVE visits AS MATERIALIZED (
        SELECT DISTINCT card_no, scanned_at::DATE AS day, sku FROM till_scans
        WHERE card_no IS NOT NULL AND sku IS NOT NULL AND scanned_at IS NOT NULL
    ), common AS MATERIALIZED (
        SELECT *, (SELECT greatest(count(DISTINCT card_no) / 10, 20) FROM visits) AS needed
        FROM visits QUALIFY count(DISTINCT card_no) OVER (PARTITION BY sku) >= needed
    ), endings AS (
        SELECT card_no, day, [[sku]] AS steps FROM common
        UNION ALL
        SELECT card_no, day, steps FROM (
            SELECT DISTINCT card_no, c.day, needed, CASE WHEN c.day > e.day THEN steps || [[sku]]
                ELSE steps[:-2] || [steps[-1] || [sku]] END AS steps
            FROM endings e JOIN common c USING (card_no)
            WHERE c.day > e.day OR (c.day = e.day AND sku > steps[-1][-1])
        ) QUALIFY count(DISTINCT card_no) OVER (PARTITION BY steps) >= needed
    )
    SELECT array_to_string(list_transform(steps, lambda s: array_to_string(s, '|')), ' > ')
        AS pattern, len(steps) AS n_steps, len(flatten(steps)) AS n_items,
        count(DISTINCT card_no) AS support
    FROM endings GROUP BY steps
"""
