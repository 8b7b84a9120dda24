"""Split documents into shards of nearly equal byte size by histogram sort (Kalé and Krishnan, 1993).

Documents are ordered by a key whose high bits hash the text and whose low bits hash the id. Each
pass counts the exact bytes below a set of probe keys, and the next pass probes only the intervals
whose splitters are still out of tolerance. These passes read only keys and sizes; the texts are
shuffled once.

Rows are processed only with built-in DataFrame functions.
"""

import json
import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobasket.execution.constants import create_literal_df
from cobasket.execution.lineage import MaterializedFrame, save
from cobasket.llm.documents import unique_column_name, text_or_empty

# Sort key layout: the high bits order distinct texts, and the low bits order duplicates of a text.
_TEXT_BITS, _COPY_BITS = 40, 20

# Limits on data collected to the driver: probes per pass, and key ranges to sort.
_MOST_PROBES, _MOST_RANGES = 1 << 18, 1 << 16

# Each pass splits an interval into at most 2^10 bins.
_MAX_BITS_PER_PASS = 10

# A shard is sorted as several key ranges if it is larger than this.
_RANGE_BYTES = 256 << 20


class _Boundary(NamedTuple):
    """A sort key with the exact cumulative byte and row counts below it."""

    key: int
    n_bytes: int
    n_rows: int


class _SplitTarget(NamedTuple):
    """The target cumulative byte count for a splitter, and the allowed deviation."""

    n_bytes: float
    slack: float


def assign_shards(
    docs: DataFrame, n_shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Add each document's ``size``, zero-based ``shard`` and zero-based ``slot`` within the shard.

    The size is the text's UTF-8 byte length plus one, so null and empty texts have size 1. Each
    shard boundary deviates from its target by at most ``tolerance`` times the target shard size,
    or half the longest text if that is larger. Duplicate texts are adjacent, and are split across
    shards only if the tolerance cannot be met otherwise. Rows with the same id (including null)
    and text always share a shard but get distinct slots. Small inputs may leave shards empty, and
    empty input gives empty output. Other columns are preserved unless an output column has the
    same name.
    """
    if not 1 <= n_shards <= _MOST_RANGES:
        raise ValueError(f"n_shards must be from 1 to {_MOST_RANGES}")
    size = F.octet_length(text_or_empty()).cast("long") + 1
    keys = save(
        docs.select(_sort_key().alias("key"), size.alias("size")),
        total="coalesce(sum(size), 0)",
        largest="coalesce(max(size), 0)",
    )
    shard_targets, range_targets = _compute_split_targets(keys, n_shards, tolerance)
    splitters = _find_splitters(keys, [*shard_targets, *range_targets])
    shard_starts = sorted(
        [_Boundary(0, 0, 0), *(splitters[target] for target in shard_targets)]
    )
    range_starts = sorted({*shard_starts, *splitters.values()})
    shard_ids = [bisect_right(shard_starts, start) - 1 for start in range_starts]
    slot_offsets = [
        start.n_rows - shard_starts[shard].n_rows
        for start, shard in zip(range_starts, shard_ids)
    ]

    key_col = unique_column_name(docs, "key")
    range_col = unique_column_name(docs, "range")
    partitioned = (
        docs.withColumn(key_col, _sort_key())
        .withColumn(
            range_col,
            _find_range_index(F.col(key_col), [start.key for start in range_starts]),
        )
        .repartitionById(len(range_starts), range_col)
    )
    row_index = (
        F.row_number().over(Window.partitionBy(range_col).orderBy(key_col, "doc_id"))
        - 1
    )
    output_columns = {
        "size": size,
        "shard": _long_array_literal(shard_ids)[F.col(range_col)].cast("int"),
        "slot": _long_array_literal(slot_offsets)[F.col(range_col)] + row_index,
    }
    return partitioned.withColumns(output_columns).drop(key_col, range_col)


def write_shards(
    docs: DataFrame, path: str, n_shards: int, tolerance: float = 0.001
) -> None:
    """Write the output of :func:`assign_shards` to a new directory as Parquet, partitioned by shard."""
    sharded = assign_shards(docs, n_shards, tolerance).sortWithinPartitions(
        "shard", "slot"
    )
    sharded.write.partitionBy("shard").parquet(path)


def _sort_key() -> Column:
    text_hash = F.shiftrightunsigned(F.xxhash64(text_or_empty()), 64 - _TEXT_BITS)
    id_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _COPY_BITS)
    return F.shiftleft(text_hash, _COPY_BITS) + id_hash


def _compute_split_targets(
    keys: MaterializedFrame, n_shards: int, tolerance: float
) -> tuple[list[_SplitTarget], list[_SplitTarget]]:
    """Return split targets for shards, and looser ones for the per-task sort ranges within them."""
    shard_bytes = keys.metrics["total"] / n_shards
    min_slack = keys.metrics["largest"] / 2
    n_partitions = int(keys.frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges_per_shard = math.ceil(
        max(n_partitions / n_shards, shard_bytes / _RANGE_BYTES)
    )
    ranges_per_shard = min(ranges_per_shard, _MOST_RANGES // n_shards)
    range_bytes = shard_bytes / ranges_per_shard
    shard_targets = [
        _SplitTarget(shard * shard_bytes, max(tolerance * shard_bytes, min_slack))
        for shard in range(1, n_shards)
    ]
    range_targets = [
        _SplitTarget(index * range_bytes, max(range_bytes / 4, min_slack))
        for index in range(n_shards * ranges_per_shard)
        if index % ranges_per_shard
    ]
    return shard_targets, range_targets


def _find_splitters(
    keys: MaterializedFrame, targets: Sequence[_SplitTarget]
) -> dict[_SplitTarget, _Boundary]:
    """Narrow an interval around each target until one of its bounds is within tolerance."""
    interval_bits = _TEXT_BITS + _COPY_BITS
    full_range = (
        _Boundary(0, 0, 0),
        _Boundary(1 << interval_bits, keys.metrics["total"], keys.n_rows),
    )
    intervals = dict.fromkeys(targets, full_range)

    def get_nearest_boundary(target: _SplitTarget) -> _Boundary:
        return min(
            intervals[target],
            key=lambda boundary: abs(boundary.n_bytes - target.n_bytes),
        )

    def exceeds_tolerance(target: _SplitTarget) -> bool:
        return abs(get_nearest_boundary(target).n_bytes - target.n_bytes) > target.slack

    while interval_bits and (pending_targets := [*filter(exceeds_tolerance, targets)]):
        starts = {intervals[target][0] for target in pending_targets}
        step = min(_MAX_BITS_PER_PASS, (_MOST_PROBES // len(starts)).bit_length() - 1)
        # Try all boundaries between distinct texts before splitting the duplicates of a text.
        bin_bits = max(
            interval_bits - step, _COPY_BITS if interval_bits > _COPY_BITS else 0
        )
        bins = _histogram(keys.frame, starts, interval_bits, bin_bits)
        for target in pending_targets:
            interval_bins = bins[intervals[target][0]]
            bin_index = bisect_right(
                interval_bins, target.n_bytes, key=lambda bounds: bounds[1].n_bytes
            )
            intervals[target] = interval_bins[bin_index]
        interval_bits = bin_bits
    return {target: get_nearest_boundary(target) for target in targets}


def _histogram(
    keys: DataFrame, starts: Iterable[_Boundary], interval_bits: int, bin_bits: int
) -> dict[_Boundary, list[tuple[_Boundary, _Boundary]]]:
    """Split each interval into bins and return the bounds of its non-empty bins.

    An interval spans ``2^interval_bits`` keys, and a bin spans ``2^bin_bits``.
    """
    start_by_prefix = {start.key >> interval_bits: start for start in starts}
    prefixes_df = create_literal_df(
        keys.sparkSession, zip(start_by_prefix), "prefix long"
    )
    counts = (
        keys.withColumn("prefix", F.shiftright("key", interval_bits))
        .join(F.broadcast(prefixes_df), "prefix")
        .groupBy("prefix", F.shiftright("key", bin_bits))
        .agg(F.sum("size"), F.count("*"))
    )
    bins = defaultdict(list)
    for prefix, bin_id, n_bytes, n_rows in sorted(counts.collect()):
        start = start_by_prefix[prefix]
        prev_end = bins[start][-1][1] if bins[start] else start
        end = _Boundary(
            (bin_id + 1) << bin_bits,
            prev_end.n_bytes + n_bytes,
            prev_end.n_rows + n_rows,
        )
        bins[start].append((prev_end._replace(key=bin_id << bin_bits), end))
    return bins


def _find_range_index(key: Column, starts: Sequence[int]) -> Column:
    """Binary search the ascending ``starts`` for the index of the last value at or below ``key``."""
    steps = [1 << bit for bit in reversed(range(len(starts).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(_long_array_literal(starts), index + step) <= key, index + step
        ).otherwise(index)

    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _long_array_literal(numbers: Sequence[int]) -> Column:
    """Build a bigint array that Spark constant-folds to one literal, not an expression per element."""
    return F.from_json(F.lit(json.dumps(numbers)), "array<bigint>")
