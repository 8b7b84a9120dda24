"""Till scans as ``basket_id,item`` CSV files, with one key per loyalty card and day."""

from pyspark.sql import DataFrame, SparkSession

from cobasket.execution.lineage import save
from cobasket.mining.baskets import Baskets
from cobasket.sources import csv_exports, files
from cobasket.stores.versioned import VersionedTable

_REJECTED_SCHEMA = (
    "scan_id long, card_no string, sku string, scanned_at timestamp_ntz, reason string"
)
_REJECTION_REASON_SQL = r"""
    CASE WHEN card_no IS NULL THEN 'no_card'
         WHEN sku IS NULL THEN 'no_sku'
         WHEN scanned_at IS NULL THEN 'no_scan_time'
         WHEN card_no || sku RLIKE '[\n\r]' THEN 'line_break'
    END AS reason
"""

# Escape quotes by doubling them and preserve whitespace, so that strings round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": '""',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class PairExport:
    """A versioned CSV export under ``base_dir``.

    A new export atomically replaces the previous one once all of its files are written.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark = spark
        self._files = VersionedTable(
            spark, f"{base_dir}/pairs", "basket_id string, item string"
        )
        self._rejected = VersionedTable(spark, f"{base_dir}/rejected", _REJECTED_SCHEMA)

    def write(self, scans: DataFrame) -> None:
        """Write each distinct scan like ``2025-03-09-C17,sku``, or quarantine it with a reason."""
        deduplicated_df = scans.select(
            "scan_id", "card_no", "sku", "scanned_at"
        ).distinct()
        validated_df = save(
            deduplicated_df.selectExpr("*", _REJECTION_REASON_SQL)
        ).frame
        records = validated_df.where("reason IS NULL").selectExpr(
            "concat(cast(scanned_at AS date), '-', card_no) AS basket_id", "sku AS item"
        )
        version = self._rejected.next_version()
        self._rejected.write(validated_df.where("reason IS NOT NULL"), version)
        self._files.write(records, version, format="csv", **_CSV_OPTIONS)

    def location(self) -> str:
        """Return the directory of the latest export. Each CSV file in it has a header row."""
        return max(self._files.versions().items())[1]

    def baskets(self) -> Baskets:
        """Read the latest export back as baskets."""
        return csv_exports.read_baskets(self._spark, files.literal(self.location()))

    def rejected(self) -> DataFrame:
        """Return the scans rejected from the latest export, each with its ``reason``."""
        return self._rejected.version(max(self._files.versions()))
