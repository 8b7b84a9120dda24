"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.execution.lineage import MaterializedFrame, save
from cobasket.execution.settings import BROADCAST_BYTES, HOT_KEY_ROWS

# Skew detection hashes join keys into this many buckets, which bounds the list of hot buckets.
_NUM_KEY_BUCKETS = 1 << 16

# All buckets of a huge table are large, so a hot bucket must also exceed the mean by this factor.
_BUCKET_SKEW_FACTOR = 4

# The Bloom filter is a table of 64-bit words. With more keys per word, nearly every row would pass.
_BYTES_PER_WORD = 24
_MAX_KEYS_PER_WORD = 32


def lookup(
    rows: DataFrame,
    table: MaterializedFrame | DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    reused: bool = False,
    costly: bool = False,
    selective: bool = False,
) -> DataFrame:
    """Join possibly skewed ``rows`` to ``table``; ``how`` is inner, left, semi or anti.

    The table is broadcast if its measured size allows; a plain DataFrame is checkpointed to measure
    it. Otherwise both sides are shuffled and hot keys are salted across as many tasks as needed.
    Detecting hot keys takes an extra pass over the key columns of ``rows``, so set ``costly`` to
    checkpoint an expensive input first.

    Set ``reused`` to checkpoint the result of a shuffle join so that it runs only once. A broadcast
    join is cheaper to recompute than to materialize.

    Set ``selective`` for an inner or semi join in which few rows match. A Bloom filter then drops
    most unmatched rows before the shuffle.
    """
    keys = [on] if isinstance(on, str) else list(on)
    broadcast_threshold = BROADCAST_BYTES.get(rows.sparkSession)
    if isinstance(table, DataFrame):
        table = save(table)
    elif table.is_reduced and table.n_bytes > broadcast_threshold:
        table = save(table.frame)
    if table.n_bytes <= broadcast_threshold:
        return rows.join(F.broadcast(table.frame), keys, how)
    if costly:
        rows = save(rows).frame
    if selective and how in ("inner", "semi"):
        rows = _apply_bloom_filter(rows, table, keys, broadcast_threshold)
    joined_df = salted_join(rows, table.frame, keys, how)
    return save(joined_df).frame if reused else joined_df


def distinct_keys(rows: DataFrame, key: str, **metrics: str) -> MaterializedFrame:
    """Checkpoint a column's distinct values with their min and max for :func:`filter_by_keys`."""
    return save(
        rows.select(key).distinct(),
        lowest=f"min({key})",
        highest=f"max({key})",
        **metrics,
    )


def filter_by_keys(df: DataFrame, keys: MaterializedFrame) -> DataFrame:
    """Semi-join a large table to the result of :func:`distinct_keys`.

    The key range is pushed down to the scan. When keys increase over time, this skips older
    files.
    """
    (key,) = keys.frame.columns
    in_range = F.col(key).between(
        F.lit(keys.metrics["lowest"]), F.lit(keys.metrics["highest"])
    )
    return lookup(df.where(in_range), keys, key, "semi")


def salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Run the salted shuffle join of :func:`lookup`, for a table known to grow with ``rows``."""
    key_hash = F.xxhash64(*(F.col(key).cast(rows.schema[key].dataType) for key in keys))
    bucket = F.pmod(key_hash, F.lit(_NUM_KEY_BUCKETS))
    bucket_counts = save(
        rows.groupBy(bucket.alias("_slot")).count(),
        total="coalesce(sum(count), 0)",
        most="coalesce(max(count), 0)",
    )
    avg_bucket_rows = bucket_counts.metrics["total"] // _NUM_KEY_BUCKETS
    rows_per_salt = max(
        HOT_KEY_ROWS.get(rows.sparkSession), _BUCKET_SKEW_FACTOR * avg_bucket_rows
    )
    if bucket_counts.metrics["most"] <= rows_per_salt:
        return rows.join(table.hint("merge"), keys, how)
    n_salts = F.ceil(F.col("count") / rows_per_salt).alias("_n_salts")
    hot_buckets_df = bucket_counts.frame.select("_slot", n_salts).where("_n_salts > 1")

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_slot", bucket)
            .join(F.broadcast(hot_buckets_df), "_slot", "left")
            .fillna({"_n_salts": 1})
        )

    hashable_cols = [name for name, dtype in rows.dtypes if "map<" not in dtype]
    # The partition ID spreads even duplicate rows across salts and is stable across task retries.
    salt = F.pmod(F.hash(*hashable_cols, F.spark_partition_id()), F.col("_n_salts"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_n_salts") - 1))
    salted_df = with_salt_count(rows).select(*rows.columns, salt.alias("_salt"))
    replicated_df = with_salt_count(table).select(
        *table.columns, all_salts.alias("_salt")
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _apply_bloom_filter(
    rows: DataFrame, table: MaterializedFrame, keys: list[str], max_bytes: int
) -> DataFrame:
    """Prefilter rows by key with a Bloom filter of up to ``max_bytes``; false positives remain."""
    n_words = min(table.n_rows // 4 + 1, max_bytes // _BYTES_PER_WORD)
    key_types_match = rows.select(*keys).dtypes == table.frame.select(*keys).dtypes
    if not key_types_match or table.n_rows >= _MAX_KEYS_PER_WORD * n_words:
        return rows
    word = f"pmod(shiftright(_hash, 18), {n_words}) AS _word"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {n}) & 63))" for n in (0, 6, 12)
    )

    def with_bloom_bits(df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", F.xxhash64(*keys)).selectExpr(
            "*", word, f"{mask} AS _bits"
        )

    bloom_df = save(
        with_bloom_bits(table.frame)
        .groupBy("_word")
        .agg(F.bit_or("_bits").alias("_set"))
    ).frame
    probed_df = with_bloom_bits(rows).join(F.broadcast(bloom_df), "_word")
    return probed_df.where("(_set & _bits) = _bits").select(*rows.columns)
