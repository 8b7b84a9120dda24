"""Running item support counts over the keys whose row count exceeds a threshold.

History is kept in Spark's state store by two stateful operators:

- The first buffers a key's rows until it qualifies. It holds at most ``row_filter`` rows per key,
  regardless of basket size. Keys are hashed into shards because the overhead of one Python call
  per key would far exceed the work done. A batch reads and writes only the shards it affects.
- The second stores every pair of a qualified key for deduplication.
"""

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cobasket.execution.lineage import save
from cobasket.execution.settings import STATE_SHARDS
from cobasket.mining.coding import totals
from cobasket.sources import files
from cobasket.stores.versioned import VersionedTable
from cobasket.streaming.runner import MicroBatchJob, use_rocksdb_state_store

_SUPPORT_SCHEMA = "item string, support long"


class QualifiedSupports(MicroBatchJob):
    """Counts item support over the qualified keys in a stream of ``basket_id`` and ``item`` rows.

    A key qualifies once it exceeds ``row_filter`` rows. All its items then count, even earlier ones.
    """

    def __init__(self, spark: SparkSession, folder: str, row_filter: int) -> None:
        super().__init__(spark, folder)
        self.row_filter = row_filter
        self._supports = VersionedTable(
            spark, f"{self.folder}/supports", _SUPPORT_SCHEMA
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query; :meth:`absorb` receives each pair once, after its key qualifies."""
        rows = stream_df.select("basket_id", "item").dropna()
        pairs = _qualified_pairs(rows, self.row_filter, self._n_shards())
        with use_rocksdb_state_store(self.spark):
            return super().start(pairs.dropDuplicates(), interval)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Increment each item's support by its number of newly qualified pairs."""
        # A replayed batch skips the write, but must still be read for Spark to commit its state.
        deltas = save(batch_df.groupBy("item").count()).frame
        supports = self._supports.latest(before=batch_id).union(deltas)
        self._supports.write(totals(supports, ["item"], ["support"]), batch_id)

    def supports(self) -> DataFrame:
        """Return each ``item`` of a qualified key with the number of such keys containing it."""
        return self._supports.latest()

    def _n_shards(self) -> int:
        """Return the shard count, fixed on first start so that keys keep mapping to their state."""
        if markers := files.glob(self.spark, self.folder, "shards=*"):
            return int(markers[0].rsplit("=", 1)[1])
        if self._supports.versions():
            raise ValueError(
                f"{self.folder} holds state without shards; start in a new folder"
            )
        n_shards = STATE_SHARDS.get(self.spark)
        files.write_text(self.spark, f"{self.folder}/shards={n_shards}", "")
        return n_shards


def _qualified_pairs(df: DataFrame, row_filter: int, n_shards: int) -> DataFrame:
    """Emit the pairs of qualified keys, possibly with duplicates, and buffer all other pairs.

    The UDFs are closures so that executors do not need this package installed.
    """
    pair_cols = ["basket_id", "item"]

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count rows per pair. If a key is certain to qualify, assign its total to one pair."""
        for batch in batches:
            keys = batch["basket_id"].dictionary_encode().indices.to_numpy()
            _, first_indices, counts = np.unique(
                keys, return_index=True, return_counts=True
            )
            is_qualified = counts > row_filter
            n_rows = np.where(is_qualified[keys], 0, 1)
            n_rows[first_indices[is_qualified]] = counts[is_qualified]
            weighted = pa.table(batch).append_column(
                "n_rows", pa.array(n_rows, pa.int64())
            )
            sums = weighted.group_by(pair_cols, use_threads=False).aggregate(
                [("n_rows", "sum")]
            )
            yield from sums.rename_columns(weighted.column_names).to_batches()

    def update_shard_state(
        _shard: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Emit qualified pairs. State maps each key to buffered items, or None once qualified."""
        buffers = json.loads(state.get[0]) if state.exists else {}
        for pdf in pdfs:
            output_pairs = set()
            for key, item, n_rows in zip(
                *(pdf[name].tolist() for name in (*pair_cols, "n_rows"))
            ):
                items = buffers.setdefault(key, []) if n_rows else None
                if items is None:
                    output_pairs.add((key, item))
                elif len(items) + n_rows <= row_filter:
                    items += [item] * n_rows
                else:
                    output_pairs.update(
                        (key, basket_item) for basket_item in (*items, item)
                    )
                    buffers[key] = None
            if output_pairs:
                yield pd.DataFrame(list(output_pairs), columns=["key", "item"])
        state.update((json.dumps(buffers, separators=(",", ":")),))

    # Pairs with n_rows = 0 need no state, so a hot key's pairs can be spread across all shards.
    shard_expr = (
        f"pmod(xxhash64(basket_id, if(n_rows = 0, item, NULL)), {n_shards}) AS shard"
    )
    qualified_pairs = (
        df.mapInArrow(pre_aggregate, "basket_id string, item string, n_rows long")
        .selectExpr("*", shard_expr)
        .groupBy("shard")
        .applyInPandasWithState(
            update_shard_state,
            outputStructType="key string, item string",
            stateStructType="waiting string",
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )
    # Spark can shuffle this operator's output only after a projection, which the rename provides.
    return qualified_pairs.toDF(*pair_cols)
