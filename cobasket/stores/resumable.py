"""A two-pass mining run that can stop between passes and resume in another Spark application."""

import hashlib
import json
from dataclasses import asdict

from pyspark.sql import DataFrame

from cobasket.mining.two_pass import TwoPassMining
from cobasket.sources import files
from cobasket.stores.versioned import VersionedTable

_ITEMSET_SCHEMA = "itemset array<string>, size long, support long"
_CANDIDATE_SCHEMA = f"{_ITEMSET_SCHEMA}, chunks array<long>"


class ResumableRun:
    """Persists a run's candidates and results under ``base_dir``.

    State is stored in a subdirectory keyed by a hash of the run's parameters and input checksum,
    so a different run never reuses it. Incomplete writes are never read.
    """

    def __init__(self, mining: TwoPassMining, base_dir: str) -> None:
        input_df = mining.baskets.rows
        checksum_expr = (
            "sum(cast(xxhash64(basket_id, item) AS decimal(38, 0))) AS checksum"
        )
        parameters = {
            "support": asdict(mining.support),
            "chunking": asdict(mining.chunking),
            "input": input_df.selectExpr("count(*) AS n_rows", checksum_expr)
            .first()
            .asDict(),
        }
        self._mining = mining
        self._parameters = json.dumps(parameters, default=str, indent=2, sort_keys=True)
        digest = hashlib.sha256(self._parameters.encode()).hexdigest()
        self.folder = f"{base_dir.rstrip('/')}/run-{digest[:32]}"
        spark = input_df.sparkSession
        self._candidates = VersionedTable(
            spark, f"{self.folder}/candidates", _CANDIDATE_SCHEMA
        )
        self._itemsets = VersionedTable(
            spark, f"{self.folder}/itemsets", _ITEMSET_SCHEMA
        )

    def find_candidates(self) -> DataFrame:
        """Return the candidates, running and persisting the first pass if needed."""
        if not self._candidates.versions():
            spark = self._candidates.spark
            files.write_text(spark, f"{self.folder}/parameters.json", self._parameters)
            self._candidates.write(self._mining.candidates(), version=0)
        return self._candidates.latest()

    def finish(self) -> DataFrame:
        """Run any remaining passes, and return the stored frequent itemsets."""
        if not self._itemsets.versions():
            verified_df = self._mining.verify(self.find_candidates())
            self._itemsets.write(verified_df.where("is_frequent"), version=0)
        return self._itemsets.latest()
