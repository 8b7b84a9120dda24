"""Task-local itemset mining for prefixes small enough to fit in a single task.

Spark co-locates all branches of a prefix in one partition. The task then extends many prefixes at
once with vectorized operations, so deeper levels of the search need no additional shuffle.

This module is pickled by value for the executors and must not import the rest of the package.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Build the next level in parts of about this many codes to bound task memory.
_CODES_PER_PART = 250_000

# A large odd multiplier that distributes prefixes across the hash buckets.
_HASH_MULTIPLIER = 2_654_435_761


class Branches(NamedTuple):
    """Equal-length prefixes and their branches, stored as flat arrays."""

    prefixes: np.ndarray  # one row of codes per prefix
    min_supports: np.ndarray  # support threshold per prefix
    owners: np.ndarray  # prefix index per branch
    weights: list[
        np.ndarray
    ]  # per measure and branch; the first measure is the support
    lengths: np.ndarray  # entry count per branch
    entries: np.ndarray  # concatenated codes of all branches, as indexes into `codes`
    codes: np.ndarray


def finish(
    batches: Iterable[pa.RecordBatch], measures: Sequence[str], max_size: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield ``codes``, ``min_support`` and measures for each frequent extension of a prefix.

    Input rows have a ``prefix``, its ``codes``, a ``min_support`` and the measures. All prefixes
    must have the same length, and rows with the same prefix must be contiguous.
    """
    for batch in _rebatch_by_prefix(batches):
        for itemsets, *numeric_cols in _mine_extensions(
            _batch_to_branches(batch, measures), max_size
        ):
            offsets = np.arange(0, itemsets.size + 1, itemsets.shape[1], dtype=np.int32)
            columns = [
                pa.ListArray.from_arrays(offsets, itemsets.ravel()),
                *numeric_cols,
            ]
            yield pa.record_batch(columns, ["codes", "min_support", *measures])


def _mine_extensions(
    level: Branches, max_size: int | None
) -> Iterator[tuple[np.ndarray, ...]]:
    """Count the one-code extensions of each prefix, then yield and recurse on the frequent ones."""
    branch_ids, entries = _candidate_entries(level)
    extension_ids, keys = _factorize(
        level.owners[branch_ids] * len(level.codes) + entries
    )
    parents, added_entries = np.divmod(keys, len(level.codes))
    totals = [
        _sum_by_group(extension_ids, weight[branch_ids], len(keys))
        for weight in level.weights
    ]
    is_frequent = totals[0] >= level.min_supports[parents]
    if not is_frequent.any():
        return
    parents = parents[is_frequent]
    itemsets = np.column_stack(
        [level.prefixes[parents], level.codes[added_entries[is_frequent]]]
    )
    min_supports = level.min_supports[parents]
    yield itemsets, min_supports, *(total[is_frequent] for total in totals)
    if itemsets.shape[1] == max_size:
        return

    # Each frequent entry starts a new branch with the later frequent entries of its current branch.
    frequent_idx = np.flatnonzero(is_frequent[extension_ids])
    branch_ids, entries = branch_ids[frequent_idx], entries[frequent_idx]
    prefix_ids = (np.cumsum(is_frequent) - 1)[extension_ids[frequent_idx]]
    suffix_lengths = np.cumsum(np.bincount(branch_ids))[branch_ids] - np.arange(
        1, len(frequent_idx) + 1
    )
    part_ids = (
        np.cumsum(_sum_by_group(prefix_ids, suffix_lengths, len(itemsets)))
        // _CODES_PER_PART
    )
    entry_part_ids = np.where(suffix_lengths > 0, part_ids[prefix_ids], -1)
    for part_id in np.unique(part_ids):
        starts = np.flatnonzero(entry_part_ids == part_id)
        lengths = suffix_lengths[starts]
        suffix_offsets = np.repeat(starts + 1 + lengths - lengths.cumsum(), lengths)
        next_level = level._replace(
            prefixes=itemsets,
            min_supports=min_supports,
            owners=prefix_ids[starts],
            weights=[weight[branch_ids[starts]] for weight in level.weights],
            lengths=lengths,
            entries=entries[suffix_offsets + np.arange(len(suffix_offsets))],
        )
        yield from _mine_extensions(next_level, max_size)


def _candidate_entries(level: Branches) -> tuple[np.ndarray, np.ndarray]:
    """Return the branch indexes and values of entries that may be frequent with their prefix.

    In sparse baskets most combinations occur only once. Counting by hash bucket first prunes
    nearly all of them, at a fraction of the cost of an exact count (Park, Chen and Yu, 1995).
    """
    branch_ids = np.repeat(np.arange(len(level.lengths)), level.lengths)
    if len(level.prefixes) * len(level.codes) <= len(branch_ids):
        return branch_ids, level.entries
    n_buckets = 2 << len(branch_ids).bit_length()
    buckets = ((level.owners * _HASH_MULTIPLIER)[branch_ids] + level.entries) & (
        n_buckets - 1
    )
    upper_bounds = _sum_by_group(buckets, level.weights[0][branch_ids], n_buckets)[
        buckets
    ]
    candidate_idx = np.flatnonzero(
        upper_bounds >= level.min_supports[level.owners][branch_ids]
    )
    return branch_ids[candidate_idx], level.entries[candidate_idx]


def _rebatch_by_prefix(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no prefix is split across batches."""
    buffered, current_prefix = [], None
    for batch in filter(len, batches):
        prefixes = _extract_prefixes(batch)
        if buffered and not np.array_equal(prefixes[-1], current_prefix):
            split_idx = (prefixes == prefixes[-1]).all(axis=1).argmax()
            yield pa.concat_batches([*buffered, batch.slice(0, split_idx)])
            buffered, batch = [], batch.slice(split_idx)
        buffered.append(batch)
        current_prefix = prefixes[-1]
    if buffered:
        yield pa.concat_batches(buffered)


def _batch_to_branches(rows: pa.RecordBatch, measures: Sequence[str]) -> Branches:
    prefixes = _extract_prefixes(rows)
    is_first = np.append(True, (prefixes[1:] != prefixes[:-1]).any(axis=1))
    entries, codes = _factorize(rows["codes"].flatten().to_numpy())
    return Branches(
        prefixes=prefixes[is_first],
        min_supports=rows["min_support"].to_numpy()[is_first],
        owners=np.cumsum(is_first) - 1,
        weights=[rows[name].to_numpy() for name in measures],
        lengths=np.diff(rows["codes"].offsets.to_numpy()),
        entries=entries,
        codes=codes,
    )


def _extract_prefixes(rows: pa.RecordBatch) -> np.ndarray:
    return rows["prefix"].flatten().to_numpy().reshape(len(rows), -1)


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning the indexes and the distinct values."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary.to_numpy()


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    sums = np.zeros(n_groups, np.int64)
    np.add.at(sums, group_ids, values)
    return sums
