"""Jobs that mine baskets from standard warehouse tables: orders, line items and an event log."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.execution.joins import lookup
from cobasket.execution.lineage import measure_stored_table
from cobasket.mining.baskets import Baskets
from cobasket.mining.frequent import frequent_itemsets
from cobasket.mining.support import MinSupport
from cobasket.operators.sessions import session_baskets
from cobasket.plans import sql_parts as sql
from cobasket.plans.common import format_itemset_column
from cobasket.sources.retail import table


def _read_order_baskets(spark: SparkSession, data_dir: str, attribute: str) -> Baskets:
    """Read one basket per order, using the given part attribute as the item."""
    line_items = table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey")
    parts = table(spark, data_dir, "part").selectExpr(
        "p_partkey AS l_partkey", attribute
    )
    enriched_df = lookup(
        line_items, measure_stored_table(parts), "l_partkey", reused=True
    )
    return Baskets.of(enriched_df, "l_orderkey", attribute)


def _read_customer_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    """Read one basket per customer, containing the parts from all of their orders."""
    line_items = table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey")
    orders = table(spark, data_dir, "orders").selectExpr(
        "o_orderkey AS l_orderkey", "o_custkey"
    )
    purchases = lookup(line_items, measure_stored_table(orders), "l_orderkey")
    return Baskets.of(purchases, "o_custkey", "l_partkey").saved()


_LINES_WITH_PARTS_SQL = "FROM lineitem JOIN part ON l_partkey = p_partkey"
_CUSTOMER_PARTS_SQL = "SELECT {} FROM lineitem JOIN orders ON l_orderkey = o_orderkey"


def order_brand_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine brand itemsets found in at least 0.35% of orders (few items, many small baskets)."""
    min_support = MinSupport(share=Fraction("0.0035"))
    return format_itemset_column(
        frequent_itemsets(_read_order_baskets(spark, data_dir, "p_brand"), min_support)
    )


ORDER_BRAND_ITEMSETS_SQL = sql.select_frequent_itemsets(
    sql.mined(f"SELECT l_orderkey, p_brand {_LINES_WITH_PARTS_SQL}", "35 * n / 10000")
)


def order_type_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine part type itemsets found in at least 1% of orders (nearly every itemset is frequent)."""
    baskets = _read_order_baskets(spark, data_dir, "p_type")
    return format_itemset_column(frequent_itemsets(baskets, MinSupport.one_in(100)))


ORDER_TYPE_ITEMSETS_SQL = sql.select_frequent_itemsets(
    sql.mined(f"SELECT l_orderkey, p_type {_LINES_WITH_PARTS_SQL}", "n / 100")
)


def customer_part_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine part itemsets bought by at least 4 customers (many items, wide and sparse baskets)."""
    return format_itemset_column(
        frequent_itemsets(_read_customer_baskets(spark, data_dir), MinSupport(4))
    )


CUSTOMER_PART_ITEMSETS_SQL = sql.select_frequent_itemsets(
    sql.mined(_CUSTOMER_PARTS_SQL.format("o_custkey, l_partkey::TEXT"), "4")
)


def part_customer_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine groups of customers who have at least 4 purchased parts in common."""
    return format_itemset_column(
        frequent_itemsets(
            _read_customer_baskets(spark, data_dir).transposed(), MinSupport(4)
        )
    )


PART_CUSTOMER_ITEMSETS_SQL = sql.select_frequent_itemsets(
    sql.mined(_CUSTOMER_PARTS_SQL.format("l_partkey, o_custkey::TEXT"), "4")
)


def qualified_customer_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine part itemsets bought by at least 3 customers who each have over 50 line items."""
    qualified_baskets = _read_customer_baskets(spark, data_dir).with_more_rows_than(50)
    return format_itemset_column(frequent_itemsets(qualified_baskets, MinSupport(3)))


QUALIFIED_CUSTOMER_ITEMSETS_SQL = sql.select_frequent_itemsets(
    sql.mined(
        sql.qualified_pairs(
            _CUSTOMER_PARTS_SQL.format("o_custkey, l_partkey::TEXT"), 50
        ),
        "3",
    )
)


def order_attribute_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent combinations of order status, priority, year, market segment and nation."""
    orders = table(spark, data_dir, "orders").selectExpr(
        "o_orderkey",
        "o_custkey AS c_custkey",
        "o_orderstatus AS status",
        "o_orderpriority AS priority",
        "year(o_orderdate) AS year",
    )
    customers = table(spark, data_dir, "customer").selectExpr(
        "c_custkey", "c_nationkey", "c_mktsegment AS segment"
    )
    nations = table(spark, data_dir, "nation").selectExpr(
        "n_nationkey AS c_nationkey", "n_name AS nation"
    )
    enriched_df = lookup(
        orders, measure_stored_table(customers), "c_custkey", "left", reused=True
    )
    enriched_df = lookup(
        enriched_df, measure_stored_table(nations), "c_nationkey", "left", reused=True
    )
    attributes = ("status", "priority", "year", "segment", "nation")
    items = F.explode(
        F.array(*(F.concat(F.lit(f"{name}="), name) for name in attributes))
    )
    # Orders with only null attributes have no basket rows, but still count towards relative support.
    min_support = MinSupport(MinSupport.one_in(500, 7).among(orders.count()))
    return format_itemset_column(
        frequent_itemsets(Baskets.of(enriched_df, "o_orderkey", items), min_support)
    )


_ORDER_ATTRIBUTES_SQL = """
    SELECT o_orderkey, unnest(['status=' || o_orderstatus, 'priority=' || o_orderpriority,
        'year=' || year(o_orderdate), 'segment=' || c_mktsegment, 'nation=' || n_name])
    FROM orders LEFT JOIN customer ON o_custkey = c_custkey
    LEFT JOIN nation ON c_nationkey = n_nationkey
"""

ORDER_ATTRIBUTE_ITEMSETS_SQL = sql.select_frequent_itemsets(
    sql.mined(_ORDER_ATTRIBUTES_SQL, "(SELECT greatest(count(*) / 500, 7) FROM orders)")
)


def event_session_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine event type itemsets found in at least 7 sessions, with a 30-minute inactivity gap."""
    events = table(spark, data_dir, "events")
    sessions = session_baskets(
        events, "user_id", "ts", "event_type", timedelta(minutes=30)
    )
    return format_itemset_column(frequent_itemsets(sessions, MinSupport(7)))


_SESSION_EVENTS_SQL = """
    SELECT (user_id, count(*) FILTER (is_new) OVER (PARTITION BY user_id ORDER BY ts)), event_type
    FROM (
        SELECT *,
            ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS is_new
        FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
    )
"""

EVENT_SESSION_ITEMSETS_SQL = sql.select_frequent_itemsets(
    sql.mined(_SESSION_EVENTS_SQL, "7")
)
