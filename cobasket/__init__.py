"""Market-basket analysis on Spark: frequent itemset mining and association rules."""

from cobasket.mining.baskets import Baskets
from cobasket.mining.containment import count_support, match
from cobasket.mining.frequent import frequent_items, frequent_itemsets, frequent_pairs
from cobasket.mining.support import MinSupport
from cobasket.mining.two_pass import Chunking, TwoPassMining
from cobasket.operators.rules import association_rules
from cobasket.plans.exports import mine_exports
from cobasket.session import session_builder
from cobasket.sources.csv_exports import read_baskets
from cobasket.sources.report import read_report, write_report

__all__ = [
    "Baskets",
    "Chunking",
    "MinSupport",
    "TwoPassMining",
    "association_rules",
    "count_support",
    "frequent_itemsets",
    "match",
    "mine_exports",
    "read_baskets",
    "read_report",
    "session_builder",
    "write_report",
]
