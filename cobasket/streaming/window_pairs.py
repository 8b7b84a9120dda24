"""Frequent item pairs over sliding windows of the point-of-sale scan stream.

Late scans are always counted, so state is stored in tables and no watermark is used. Counts are
kept per *span*, a range of consecutive windows. A receipt within a single week is counted once for
all windows covering that week; only the rare multi-week receipt is counted separately per window.

A pair can be frequent only if both its items are. All items are therefore counted, but pairs are
counted only among a span's *tracked* items: those that have been frequent in one of its windows.
A newly tracked item's pairs are backfilled from those weeks' stored scans, so supports stay exact.

Each batch applies its scans to their receipts incrementally and re-aggregates the counts for the
affected windows only.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.execution.joins import distinct_keys, lookup, filter_by_keys
from cobasket.execution.lineage import MaterializedFrame, save, save_as_table
from cobasket.mining.baskets import Baskets
from cobasket.mining.coding import totals
from cobasket.mining.support import MinSupport
from cobasket.stores.versioned import VersionedTable
from cobasket.streaming.runner import MicroBatchJob

# Weeks are indexed from Monday, 29 December 1969. A window is identified by its first week.
_WEEK_INDEX_SQL = "floor((unix_date(cast(scanned_at AS date)) + 3) / 7)"
_WINDOW_START_SQL = "date_from_unix_date(int(7 * first_week - 3))"

_SPAN = ["first_window", "last_window"]
_PAIR = ["item_a", "item_b"]

# In the count and pair tables, rows with no items store basket counts. Single items use `item_a`.
_ROW_SCHEMA = "week long, basket_id long, item string"
_COUNT_SCHEMA = (
    "first_window long, last_window long, item_a string, item_b string, support long"
)
_TRACKED_SCHEMA = "first_week long, item string"
_PAIR_SCHEMA = (
    "first_week long, item_a string, item_b string, support long, n_baskets long"
)


class SlidingWindowPairs(MicroBatchJob):
    """Maintains the frequent pairs of every window of ``n_weeks`` weeks starting on a Monday."""

    def __init__(
        self, spark: SparkSession, folder: str, support: MinSupport, n_weeks: int
    ) -> None:
        super().__init__(spark, folder)
        self.support = support
        self.n_weeks = n_weeks
        self._rows = VersionedTable(spark, f"{self.folder}/basket_rows", _ROW_SCHEMA)
        self._item_counts = VersionedTable(
            spark, f"{self.folder}/item_counts", _COUNT_SCHEMA
        )
        self._tracked = VersionedTable(spark, f"{self.folder}/tracked", _TRACKED_SCHEMA)
        self._counts = VersionedTable(spark, f"{self.folder}/counts", _COUNT_SCHEMA)
        self._pairs = VersionedTable(spark, f"{self.folder}/pairs", _PAIR_SCHEMA)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update only the windows that contain the batch's scans, however late they arrive."""
        if not self._item_counts.versions() and self._counts.versions():
            raise ValueError(
                f"{self.folder} holds no item counts; start in a new folder"
            )
        weekly = Baskets.of(
            batch_df.withColumn("week", F.expr(_WEEK_INDEX_SQL)),
            "receipt_id",
            "sku",
            ["week"],
        )
        self._rows.write(weekly.rows.sortWithinPartitions("basket_id"), batch_id)
        new_rows = self._rows.version(batch_id)
        history = self._rows.accumulated(before=batch_id)
        keys = distinct_keys(new_rows, "basket_id")
        baskets = save_as_table(
            self._baskets(_union_with_new_flag(new_rows, filter_by_keys(history, keys)))
        ).frame
        items = baskets.selectExpr(
            *_SPAN, "explode(added) AS item_a", "string(NULL) AS item_b"
        )
        if not (windows := self._add(self._item_counts, items, baskets, batch_id)):
            return
        tracked = self._track(windows, batch_id)
        if tracked.metrics["n_new"] and self._rows.versions(before=batch_id):
            backfill = lookup(
                self._with_new_items(history, tracked), keys, "basket_id", "anti"
            )
            baskets = baskets.unionByName(
                self._baskets(backfill.selectExpr("*", "false is_new"))
            )
        pairs = _uncounted_pairs(baskets, tracked)
        if windows := self._add(self._counts, pairs, baskets, batch_id):
            frequent_pairs = self._frequent(self._counts, windows).hint(
                "rebalance", "first_week"
            )
            self._pairs.write(frequent_pairs, batch_id, F.col("first_week"))

    def pairs(self) -> DataFrame:
        """Return ``item_a``, ``item_b``, ``support`` and ``n_baskets`` by ``window_start``."""
        pairs = self._pairs.newest_parts().where("item_a IS NOT NULL")
        return pairs.selectExpr(f"{_WINDOW_START_SQL} AS window_start", "*").drop(
            "first_week"
        )

    def _baskets(self, df: DataFrame) -> DataFrame:
        """Return the existing (``held``) and new (``added``) items per receipt and span."""
        max_offset = self.n_weeks - 1
        scans_expr = "collect_set(struct(week, item, if(is_new, NULL, item) AS old_item)) AS scans"
        week_span = f"array(struct(week - {max_offset} AS first_window, week AS last_window, scans))"
        windows = f"flatten(transform(array_distinct(scans.week), w -> sequence(w - {max_offset}, w)))"
        window_spans = f"""transform(array_distinct({windows}), w -> struct(w first_window, w last_window,
            filter(scans, scan -> scan.week >= w AND scan.week <= w + {max_offset}) AS scans))"""
        return (
            df.groupBy("basket_id")
            .agg(
                *map(
                    F.expr,
                    (
                        scans_expr,
                        "min(week) AS week",
                        "min(week) < max(week) AS straddles",
                    ),
                )
            )
            .selectExpr(f"inline(if(straddles, {window_spans}, {week_span}))")
            .selectExpr(
                *_SPAN,
                "array_intersect(scans.item, scans.old_item) AS held",
                "array_except(scans.item, scans.old_item) AS added",
            )
        )

    def _add(
        self,
        table: VersionedTable,
        new_rows: DataFrame,
        baskets: DataFrame,
        batch_id: int,
    ) -> set[int]:
        """Add counts of ``new_rows`` and new baskets to ``table``; return the affected windows."""
        new_baskets = baskets.where("size(held) = 0").select(*_SPAN)
        combined = new_rows.unionByName(new_baskets, allowMissingColumns=True)
        deltas = save(
            combined.groupBy(*_SPAN, *_PAIR).agg(F.count("*").alias("support")),
            spans="collect_set(struct(first_window, last_window))",
        )
        if spans := deltas.metrics["spans"]:
            previous = table.newest_parts({last for _, last in spans}, before=batch_id)
            counts = totals(
                previous.unionByName(deltas.frame), [*_SPAN, *_PAIR], ["support"]
            )
            table.write(
                counts.hint("rebalance", "last_window"), batch_id, F.col("last_window")
            )
        return {window for first, last in spans for window in range(first, last + 1)}

    def _track(self, windows: Collection[int], batch_id: int) -> MaterializedFrame:
        """Update and return the tracked items of spans around ``windows``, flagged ``is_new``."""
        max_offset = self.n_weeks - 1
        in_range = F.col("first_week").between(
            min(windows) - max_offset, max(windows) + max_offset
        )
        previous = self._tracked.accumulated(before=batch_id).where(in_range)
        frequent_items = self._frequent(self._item_counts, windows).where(
            "item_a IS NOT NULL"
        )
        new_items = frequent_items.selectExpr("first_week", "item_a AS item").subtract(
            previous
        )
        self._tracked.write(new_items, batch_id)
        week_spans = f"""transform(sequence(first_week, first_week + {max_offset}),
            week -> struct(week - {max_offset} AS first_window, week AS last_window))"""
        window_span = "struct(first_week AS first_window, first_week AS last_window)"
        return save(
            _union_with_new_flag(self._tracked.version(batch_id), previous)
            .selectExpr("*", f"inline(array_append({week_spans}, {window_span}))")
            .groupBy(*_SPAN, "item")
            .agg(F.every("is_new").alias("is_new")),
            n_new="count_if(is_new)",
            new_from="min(if(is_new, last_window, NULL))",
            new_until=f"max(if(is_new, first_window + {max_offset}, NULL))",
        )

    def _with_new_items(
        self, history: DataFrame, tracked: MaterializedFrame
    ) -> DataFrame:
        """Return all stored rows of receipts with a newly tracked item in a week of its span."""
        weeks_expr = (
            f"explode(sequence(last_window, first_window + {self.n_weeks - 1})) AS week"
        )
        new_items = (
            tracked.frame.where("is_new").selectExpr(weeks_expr, "item").distinct()
        )
        in_range = F.col("week").between(
            tracked.metrics["new_from"], tracked.metrics["new_until"]
        )
        matched_rows = lookup(
            history.where(in_range), new_items, ["week", "item"], "semi"
        )
        return filter_by_keys(history, distinct_keys(matched_rows, "basket_id"))

    def _frequent(self, table: VersionedTable, windows: Collection[int]) -> DataFrame:
        span_ends = {
            window + offset for window in windows for offset in range(self.n_weeks)
        }
        counts = (
            table.newest_parts(span_ends)
            .withColumn("first_week", F.explode(F.sequence(*_SPAN)))
            .where(F.col("first_week").isin(*windows))
        )
        basket_counts = totals(
            counts.where("item_a IS NULL"), ["first_week"], ["support"]
        )
        supports = totals(counts, ["first_week", *_PAIR], ["support"])
        is_frequent = F.col("support") >= self.support.column("n_baskets")
        joined = lookup(
            supports, basket_counts.toDF("first_week", "n_baskets"), "first_week"
        )
        return joined.where(is_frequent | F.isnull("item_a"))


def _union_with_new_flag(new: DataFrame, old: DataFrame) -> DataFrame:
    return new.selectExpr("*", "true is_new").unionByName(
        old.selectExpr("*", "false is_new")
    )


def _uncounted_pairs(baskets: DataFrame, tracked: MaterializedFrame) -> DataFrame:
    """Return each basket's tracked item pairs where either item is newly added or newly tracked."""
    df = baskets.selectExpr(
        *_SPAN, "size(held) AS n_held", "concat(held, added) AS items"
    )
    for item_col in _PAIR:
        exploded = df.selectExpr(
            "*", f"posexplode(items) AS ({item_col}_place, {item_col})"
        )
        df = lookup(
            exploded,
            tracked.renamed(*_SPAN, item_col, f"{item_col}_is_new"),
            [*_SPAN, item_col],
        )
    is_new = "item_a_is_new OR item_b_is_new OR greatest(item_a_place, item_b_place) >= n_held"
    return df.where("item_a < item_b").where(is_new).select(*_SPAN, *_PAIR)
