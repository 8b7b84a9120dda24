"""Preconfigured streaming jobs for incoming exports and till scans.

Each job reads new files from ``input_dir`` and stores its tables and checkpoint in ``state_dir``.
With a trigger ``interval`` such as "1 hour" it runs until stopped. Without one it processes the
available files and stops, and the next call with the same ``state_dir`` resumes from there.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cobasket.functions.itemsets import itemset_size
from cobasket.mining.support import MinSupport
from cobasket.plans.common import (
    BUYER_ROW_FILTER,
    format_itemset_column,
    receipt_min_support,
)
from cobasket.sources import retail
from cobasket.sources.csv_exports import read_export_stream
from cobasket.streaming.alerts import WatchSetAlerts
from cobasket.streaming.itemsets import RunningItemsets
from cobasket.streaming.new_pairs import DistinctPairTable
from cobasket.streaming.qualified_supports import QualifiedSupports
from cobasket.streaming.receipts import ReceiptAssembler
from cobasket.streaming.window_pairs import SlidingWindowPairs


@dataclass(frozen=True)
class StreamingJobHandle:
    """A running ``query`` and a callable that reads its ``result`` as of the last completed batch."""

    query: StreamingQuery
    result: Callable[[], DataFrame]


def new_visits(
    spark: SparkSession, input_dir: str, state_dir: str, interval: str | None = None
) -> StreamingJobHandle:
    """Deduplicate (visitor, shop) pairs across exports, storing each on its first occurrence."""
    job = DistinctPairTable(spark, state_dir)
    visits = read_export_stream(spark, input_dir, header=["visitor_id", "shop_id"])
    return StreamingJobHandle(job.start(visits, interval), job.pairs)


def qualified_articles(
    spark: SparkSession, input_dir: str, state_dir: str, interval: str | None = None
) -> StreamingJobHandle:
    """Track articles with at least 50 buyers who each have over 70 purchase lines to date."""
    job = QualifiedSupports(spark, state_dir, BUYER_ROW_FILTER)
    purchases = read_export_stream(spark, input_dir, header=["buyer_id", "article_id"])
    return StreamingJobHandle(
        job.start(purchases, interval), lambda: job.supports().where("support >= 50")
    )


def timely_receipts(
    spark: SparkSession, input_dir: str, state_dir: str, interval: str | None = None
) -> StreamingJobHandle:
    """Assemble receipts from scans that arrive within 48 hours, and quarantine late scans."""
    job = ReceiptAssembler(spark, state_dir, max_delay=timedelta(hours=48))
    columns = [
        "receipt_id",
        "items",
        itemset_size("items").alias("size"),
        "n_scans",
        "first_scanned_at",
    ]
    query = job.start(retail.read_scan_stream(spark, input_dir), interval)
    return StreamingJobHandle(
        query, lambda: format_itemset_column(job.baskets().select(*columns), "items")
    )


def four_week_pairs(
    spark: SparkSession, input_dir: str, state_dir: str, interval: str | None = None
) -> StreamingJobHandle:
    """Track frequent pairs per four-week sliding window (0.5% support, at least 3 receipts)."""
    job = SlidingWindowPairs(
        spark, state_dir, MinSupport.one_in(200, at_least=3), n_weeks=4
    )
    return StreamingJobHandle(
        job.start(retail.read_scan_stream(spark, input_dir), interval), job.pairs
    )


def running_itemsets(
    spark: SparkSession, input_dir: str, state_dir: str, interval: str | None = None
) -> StreamingJobHandle:
    """Maintain frequent itemsets at 0.5% minimum support over all receipts to date."""
    job = RunningItemsets(spark, state_dir, receipt_min_support(200))
    query = job.start(retail.read_scan_stream(spark, input_dir), interval)
    return StreamingJobHandle(query, lambda: format_itemset_column(job.itemsets()))


def watch_set_alerts(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    interval: str | None = None,
    *,
    data_dir: str
) -> StreamingJobHandle:
    """Emit a timestamped alert when a watch set in ``data_dir`` has appeared on 7 receipts."""
    job = WatchSetAlerts(
        spark, state_dir, retail.watch_sets(spark, data_dir), n_receipts=7
    )
    return StreamingJobHandle(
        job.start(retail.read_scan_stream(spark, input_dir), interval), job.alerts
    )
