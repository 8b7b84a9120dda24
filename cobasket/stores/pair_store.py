"""Incrementally load CSV exports into a table of pairs, quarantining malformed lines."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.execution.lineage import num_tasks_for_memory
from cobasket.execution.ordering import with_global_row_number
from cobasket.execution.settings import unless_set
from cobasket.mining.coding import totals
from cobasket.sources import csv_exports
from cobasket.stores.versioned import VersionedTable

_SCHEMA = (
    "file_name string, basket_id string, item string, reason string, raw_line string"
)

# Load new files in batches of this size to limit the number of paths passed to the reader.
_FILES_PER_LOAD = 10_000

# Keeping one writer open per output partition lets a task skip the sort before writing.
_CONCURRENT_WRITERS_CONF = ("spark.sql.maxConcurrentOutputFileWriters", "4")


class PairStore:
    """Stores the pairs and quarantined lines from all files loaded so far.

    Each load writes its pairs, quarantined lines and file manifest as partitions of one version,
    so they are committed atomically. Files are identified by path and loaded exactly once;
    exports are assumed to be immutable.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._loads = VersionedTable(spark, folder, _SCHEMA)

    def load(self, input_path: str) -> int:
        """Load the files under ``input_path`` that are not loaded yet, and return their count."""
        source_files = csv_exports.list_files(self._spark, input_path)
        new_files = with_global_row_number(
            source_files.join(self._part("files"), "file_name", "anti"), ["file_name"]
        )
        header = (
            csv_exports.read_header_from_files(self._spark, input_path)
            if new_files.n_rows
            else None
        )
        for offset in range(0, new_files.n_rows, _FILES_PER_LOAD):
            file_batch = new_files.frame.where(
                F.col("ordinal").between(offset + 1, offset + _FILES_PER_LOAD)
            )
            lines = csv_exports.read_lines(
                self._spark, [row.file_name for row in file_batch.collect()]
            )
            output_df = _route_lines(
                csv_exports.classify_lines(lines, header)
            ).unionByName(
                file_batch.withColumn("destination", F.lit("files")),
                allowMissingColumns=True,
            )
            with unless_set(self._spark, *_CONCURRENT_WRITERS_CONF):
                self._loads.write(output_df, part=F.col("destination"))
        return new_files.n_rows

    def pairs(self) -> DataFrame:
        """Return all valid records, including duplicates."""
        return self._part("pairs").select("basket_id", "item", "file_name")

    def pair_counts(self) -> DataFrame:
        """Return each distinct pair with its row count, ``n_rows``.

        Most pairs are rare, so a plain ``groupBy`` would buffer nearly all of a task's input.
        Instead, pre-aggregate each Arrow batch, then sum using a task count scaled to the row count.
        """
        key_cols = ["basket_id", "item"]

        def pre_aggregate(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                groups = pa.table(batch).group_by(key_cols, use_threads=False)
                counts = groups.aggregate([([], "count_all")])
                yield from counts.rename_columns([*key_cols, "n_rows"]).to_batches()

        pairs_df = self.pairs().select(*key_cols)
        partial_counts = pairs_df.mapInArrow(
            pre_aggregate, "basket_id string, item string, n_rows long"
        )
        repartitioned_df = partial_counts.repartition(
            num_tasks_for_memory(self._spark, pairs_df.count()), *key_cols
        )
        return totals(repartitioned_df, key_cols, ["n_rows"])

    def quarantine(self) -> DataFrame:
        """Return the lines quarantined for having a single field or invalid quoting."""
        return self._part("quarantine").select("file_name", "reason", "raw_line")

    def _part(self, name: str) -> DataFrame:
        return self._loads.read(
            [
                partition.folder
                for partition in self._loads.parts()
                if partition.name == name
            ]
        )


def _route_lines(lines: DataFrame) -> DataFrame:
    """Drop blank and header lines, and assign the rest a ``destination`` and its output columns."""
    return lines.where("kind NOT IN ('blank', 'header')").selectExpr(
        "if(kind = 'pair', 'pairs', 'quarantine') AS destination",
        "file_name",
        "if(kind = 'pair', basket_id, NULL) AS basket_id",
        "if(kind = 'pair', item, NULL) AS item",
        "CASE kind WHEN 'short' THEN 'one_field' WHEN 'broken' THEN 'broken_quote' END AS reason",
        "if(kind = 'pair', NULL, raw_line) AS raw_line",
    )
