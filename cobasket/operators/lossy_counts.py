"""Executor-side pair counting for :func:`cobasket.operators.approximate.heavy_pairs`.

This module is pickled by value and sent to executors, so it must not import the rest of the
package.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate number of pairs generated per batch, regardless of basket length.
_PAIRS_PER_BATCH = 1_000_000

_PAIR_COUNT_SCHEMA = pa.schema(
    {"item_a": pa.string(), "item_b": pa.string(), "est_support": pa.int64()}
)


def count_pairs(
    batches: Iterable[pa.RecordBatch], error: Fraction, stretch_items: int
) -> Iterator[pa.RecordBatch]:
    """Count pairs per chunk of baskets, yielding those whose share of the chunk exceeds ``error``.

    Each basket is a list of distinct ``items``. A sentinel output row with null items holds the
    chunk's basket count.
    """
    chunk, n_items = [], 0
    for batch in batches:
        chunk.append(batch["items"])
        n_items += len(batch["items"].flatten())
        if n_items >= stretch_items:
            yield from _recurring_pairs(pa.concat_arrays(chunk), error)
            chunk, n_items = [], 0
    if chunk:
        yield from _recurring_pairs(pa.concat_arrays(chunk), error)


def _recurring_pairs(
    baskets: pa.ListArray, error: Fraction
) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch([[None], [None], [len(baskets)]], _PAIR_COUNT_SCHEMA)
    threshold = math.floor(error * len(baskets))
    vocab = baskets.flatten().unique().sort()
    codes = pc.index_in(baskets.flatten(), vocab).to_numpy().astype(np.int64)
    entries = pc.list_parent_indices(baskets).to_numpy() * len(vocab) + codes
    # Prune items at or below the threshold, since none of their pairs can exceed it.
    basket_ids, codes = np.divmod(
        np.sort(entries[np.bincount(codes)[codes] > threshold]), len(vocab)
    )
    n_following = (
        np.cumsum(np.bincount(basket_ids))[basket_ids] - np.arange(len(basket_ids)) - 1
    )

    # Keep all pairs with the same first item in one batch, so each batch's counts are complete.
    item_order = np.argsort(codes, kind="stable")
    batch_ids = (np.cumsum(np.bincount(codes, n_following)) // _PAIRS_PER_BATCH)[
        codes[item_order]
    ]
    for left_idx in np.split(item_order, np.flatnonzero(np.diff(batch_ids)) + 1):
        counts = n_following[left_idx]
        offsets = np.cumsum(counts) - counts
        right_idx = np.repeat(left_idx + 1 - offsets, counts) + np.arange(counts.sum())
        pairs = np.repeat(codes[left_idx], counts) * len(vocab) + codes[right_idx]
        pairs, supports = np.unique(pairs, return_counts=True)
        item_codes = np.divmod(pairs[supports > threshold], len(vocab))
        yield pa.record_batch(
            [*map(vocab.take, item_codes), supports[supports > threshold]],
            _PAIR_COUNT_SCHEMA,
        )
