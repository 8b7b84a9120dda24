"""Persistent baskets and their frequent itemsets, updated incrementally as batches arrive."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cobasket.execution.constants import create_literal_df
from cobasket.mining.incremental import TALLY_SCHEMA, Tally, TallyUpdate
from cobasket.mining.support import MinSupport
from cobasket.stores.versioned import VersionedTable

_ROW_SCHEMA = "basket_id long, item string"
_ITEMSET_SCHEMA = "itemset array<string>, size long, support long"

# One row per batch: its ID, the ``arrival`` high-water mark and a checksum of all rows up to it.
_PROGRESS_MARKER_SCHEMA = "delivery long, through long, checksum decimal(38, 0)"


class ItemsetStore:
    """Maintains frequent itemsets incrementally, matching a full recompute after each batch.

    Batch IDs must be increasing. Replaying a batch, for example after a failure, is idempotent.
    """

    def __init__(self, spark: SparkSession, base_dir: str, support: MinSupport) -> None:
        self.support = support
        self._rows = VersionedTable(spark, f"{base_dir}/basket_rows", _ROW_SCHEMA)
        self._tally = VersionedTable(spark, f"{base_dir}/tally", TALLY_SCHEMA)
        self._frequent = VersionedTable(spark, f"{base_dir}/itemsets", _ITEMSET_SCHEMA)
        self._marks = VersionedTable(
            spark, f"{base_dir}/marks", _PROGRESS_MARKER_SCHEMA
        )

    def is_empty(self) -> bool:
        """Return True if no batch has been ingested yet."""
        return not self._frequent.versions()

    def catch_up(self, source_df: DataFrame) -> TallyUpdate:
        """Ingest the new rows of an append-only table as the next batch.

        Progress is tracked with a high-water mark on the integer ``arrival`` column.
        Raises ``ValueError`` if the source rows up to that mark do not match the stored rows.
        """
        markers = sorted(
            self._marks.read([*self._marks.versions().values()][-2:]).collect()
        )
        arrival = F.col("arrival")
        row_hash = F.xxhash64("basket_id", "item").cast("decimal(38, 0)")

        def is_covered_by(marker: Row | None) -> Column:
            return (
                F.lit(False)
                if marker is None or marker.through is None
                else arrival <= marker.through
            )

        previous_marker, last_marker = [None, None, *markers][-2:]
        agg_exprs = (
            F.max(arrival),
            F.sum(row_hash),
            F.sum(F.when(is_covered_by(last_marker), row_hash)),
        )
        high_water_mark, checksum, prefix_checksum = source_df.agg(*agg_exprs).first()
        if last_marker and prefix_checksum != last_marker.checksum:
            raise ValueError(
                "the rows do not extend those already stored; use a new folder"
            )
        # The progress marker is written before its batch, so an interrupted batch can be recovered.
        if last_marker and last_marker.delivery not in self._frequent.versions():
            self.absorb(
                source_df.where(
                    is_covered_by(last_marker) & ~is_covered_by(previous_marker)
                ),
                last_marker.delivery,
            )
        batch_id = self._frequent.next_version()
        marker_df = create_literal_df(
            source_df.sparkSession,
            [(batch_id, high_water_mark, checksum)],
            _PROGRESS_MARKER_SCHEMA,
        )
        self._marks.write(marker_df, batch_id)
        return self.absorb(source_df.where(~is_covered_by(last_marker)), batch_id)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> TallyUpdate:
        """Append a batch of non-null rows to new or existing baskets, and update the itemsets.

        The returned update can report which itemsets became or stopped being frequent.
        """
        self._rows.write(batch_df, batch_id)
        previous_counts = Tally.from_table(self._tally.latest(before=batch_id))
        previous_paths = [*self._rows.versions(before=batch_id).values()]
        update = TallyUpdate(
            before=previous_counts,
            stored=self._rows.read(previous_paths),
            pooled=self._rows.read(
                previous_paths[len(previous_paths) - previous_counts.n_pooled :]
            ),
            arrived=self._rows.version(batch_id),
            support=self.support,
        )
        self._tally.write(update.after.as_table(), batch_id)
        self._frequent.write(update.after.frequent(self.support), batch_id)
        return update

    def itemsets(self) -> DataFrame:
        """Return each currently frequent ``itemset`` with its ``size`` and ``support``."""
        return self._frequent.latest()
