"""Performance settings read from the Spark session config. None of them affects results."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the value configured in ``spark``, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


@contextmanager
def unless_set(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


# Maximum measured size of a table that may be broadcast.
BROADCAST_BYTES = Setting("spark.cobasket.broadcastBytes", 32 * 1024 * 1024)

# In a shuffle join, a key with more rows than this is salted across several tasks.
HOT_KEY_ROWS = Setting("spark.cobasket.hotKeyRows", 1_000_000)

# Target output rows per task when expanding baskets into item combinations.
ROWS_PER_TASK = Setting("spark.cobasket.rowsPerTask", 4_000_000)

# Target rows held in memory per task when sorting or grouping a whole load or batch.
HELD_ROWS = Setting("spark.cobasket.heldRows", 500_000)

# A key with more rows than this is a long basket, whose items are not collected for mining.
LONG_BASKET_ROWS = Setting("spark.cobasket.longBasketRows", 1024)

# Long baskets are only worth handling separately when their total pair count exceeds this.
LONG_BASKET_PAIRS = Setting("spark.cobasket.longBasketPairs", 10_000_000)

# A prefix followed by at most this many item codes across all baskets is mined in a single task.
PREFIX_CODES = Setting("spark.cobasket.prefixCodes", 1_000_000)

# Approximate input size of a micro-batch. Remaining files are deferred to the next batch.
BATCH_BYTES = Setting("spark.cobasket.batchBytes", 256 * 1024**3)

# A stream that buffers keys hashes them into this many state shards, fixed on its first run.
STATE_SHARDS = Setting("spark.cobasket.stateShards", 2048)
