"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across buckets.

Multikey quicksort sorts the suffixes to a shallow depth. Groups still tied at that depth have long
common prefixes, so each is sorted with a blind trie, which inspects only the bits where its
suffixes differ.

Suffixes are never reordered. Instead, each is assigned a *rank*: the suffix array index at which
its group of tied suffixes starts.
"""

from typing import NamedTuple

import numpy as np

from cobasket.llm.arrays import lengths_to_offsets

# Number of bytes per quicksort comparison.
KEY_BYTES = 8


class _Text(NamedTuple):
    """A byte buffer whose suffixes are compared on their first ``depth`` bytes."""

    data: np.ndarray
    keys: np.ndarray
    depth: int

    def bits_at(self, starts: np.ndarray, bit_offsets: np.ndarray) -> np.ndarray:
        """Return each suffix's bit at the given offset, counting most significant bit first."""
        return self.data[starts + (bit_offsets >> 3)] >> (7 - (bit_offsets & 7)) & 1

    def first_difference(
        self, left: np.ndarray, right: np.ndarray, prefix_len: int
    ) -> np.ndarray:
        """Return the offset of the first differing bit of each suffix pair, or -1 if there is none.

        The first ``prefix_len`` bytes of each pair must be equal.
        """
        diff_bits = np.full(len(left), -1)
        for offset in reversed(range(prefix_len, self.depth, KEY_BYTES)):
            offset = min(offset, self.depth - KEY_BYTES)
            key_xor = self.keys[offset:][left] ^ self.keys[offset:][right]
            if len(mismatches := np.flatnonzero(key_xor)):
                diff_bits[mismatches] = 8 * offset + _count_leading_zeros(
                    key_xor[mismatches]
                )
        return diff_bits


def pack_sort_keys(data: np.ndarray) -> np.ndarray:
    """Pack the :data:`KEY_BYTES` bytes at each offset into an order-preserving integer key."""
    n_keys = max(len(data) - KEY_BYTES + 1, 0)
    return np.ndarray(n_keys, ">u8", data, strides=1).astype(np.uint64)


def suffix_ranks(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_depth: int = 24,
) -> np.ndarray:
    """Rank the suffixes at ``starts`` by bucket, then by their first ``depth`` bytes.

    Suffixes that tie on both share a rank, so a stable argsort of the result gives the suffix
    array. Each suffix needs at least ``depth`` bytes, and ``depth`` must be >= :data:`KEY_BYTES`.
    """
    text = _Text(data, pack_sort_keys(data), depth)
    ranks = lengths_to_offsets(np.bincount(buckets))[buckets]
    _multikey_quicksort(text, starts, ranks, min(shallow_depth, depth))
    if shallow_depth < depth:
        tied = _find_tied_indices(ranks)
        ranks[tied] += _blind_trie_ranks(
            text, starts[tied], _to_dense_labels(ranks[tied]), shallow_depth
        )
    return ranks


def _multikey_quicksort(
    text: _Text, starts: np.ndarray, ranks: np.ndarray, max_depth: int
) -> None:
    """Refine ``ranks`` in place by three-way partitioning each tied group around a pivot.

    Only the partition equal to the pivot advances to the next key.
    """
    # Each group uses its last element as the pivot, so permuting gives a random pivot.
    active = np.random.default_rng(0).permutation(_find_tied_indices(ranks))
    groups = _to_dense_labels(ranks[active])
    depths = np.zeros(len(active), np.int64)
    while len(active):
        keys = text.keys[starts[active] + np.minimum(depths, text.depth - KEY_BYTES)]
        pivots = np.empty(groups.max() + 1, np.uint64)
        pivots[groups] = keys
        pivot = pivots[groups]
        partitions = 3 * groups + (keys >= pivot) + (keys > pivot)
        sizes = np.bincount(partitions, minlength=3 * len(pivots))
        offsets = np.zeros_like(sizes)
        offsets[1::3], offsets[2::3] = sizes[::3], sizes[::3] + sizes[1::3]
        to_update = np.flatnonzero(offsets[partitions])
        ranks[active[to_update]] += offsets[partitions[to_update]]
        depths += KEY_BYTES * (keys == pivot)
        remaining = np.flatnonzero((sizes[partitions] > 1) & (depths < max_depth))
        active = active[remaining]
        groups = _to_dense_labels(partitions[remaining])
        depths = depths[remaining]


def _blind_trie_ranks(
    text: _Text, starts: np.ndarray, groups: np.ndarray, prefix_len: int
) -> np.ndarray:
    """For each suffix, count the smaller suffixes in its group using a blind trie.

    Suffixes in a group must share their first ``prefix_len`` bytes.

    Each node stores only the bit offset at which its two subtrees diverge. A suffix traverses the
    trie using only those bits and is then compared with the leaf it reaches. All suffixes are
    inserted at once; if several need a new node on the same edge, one succeeds and the rest retry.

    ``links`` stores each group's root edge, followed by two edges per node. A non-negative edge
    points to a node, indexed by the suffix that created it. A negative edge points to the leaf of
    suffix ``~edge``.
    """
    n_roots = groups.max(initial=-1) + 1
    suffixes = np.arange(len(starts))
    links = np.empty(n_roots + 2 * len(starts), np.int64)
    node_bits = np.empty_like(suffixes)
    links[groups] = ~suffixes
    leaves = suffixes.copy()

    def descend(suffix_ids: np.ndarray, stop_bits: np.ndarray) -> np.ndarray:
        edges = groups[suffix_ids]
        active = np.flatnonzero(links[edges] >= 0)
        while len(active):
            active = active[node_bits[links[edges[active]]] < stop_bits[active]]
            nodes = links[edges[active]]
            sides = text.bits_at(starts[suffix_ids[active]], node_bits[nodes])
            edges[active] = n_roots + 2 * nodes + sides
            active = active[links[edges[active]] >= 0]
        return edges

    pending = np.flatnonzero(links[groups] != ~suffixes)
    while len(pending):
        leaf_ids = ~links[descend(pending, np.full(len(pending), 8 * text.depth))]
        diff_bits = text.first_difference(starts[pending], starts[leaf_ids], prefix_len)
        leaves[pending] = np.where(diff_bits < 0, leaf_ids, pending)
        pending = pending[diff_bits >= 0]
        diff_bits = diff_bits[diff_bits >= 0]
        edges, inserted = np.unique(descend(pending, diff_bits), return_index=True)
        nodes = pending[inserted]
        node_bits[nodes] = diff_bits[inserted]
        sides = text.bits_at(starts[nodes], diff_bits[inserted])
        links[n_roots + 2 * nodes + sides] = ~nodes
        links[n_roots + 2 * nodes + 1 - sides] = links[edges]
        links[edges] = nodes
        pending = np.delete(pending, inserted)
    return _count_preceding_suffixes(
        links, n_roots, np.bincount(leaves, minlength=len(starts))
    )[leaves]


def _count_preceding_suffixes(
    links: np.ndarray, n_roots: int, leaf_sizes: np.ndarray
) -> np.ndarray:
    """For each leaf, sum the sizes of the preceding leaves in its trie."""
    levels, edges = [], np.arange(n_roots)
    while len(edges):
        node_edges = edges[links[edges] >= 0]
        leaf_edges = edges[links[edges] < 0]
        left_edges = n_roots + 2 * links[node_edges]
        levels.append((node_edges, leaf_edges, left_edges))
        edges = np.concatenate([left_edges, left_edges + 1])
    sizes = np.zeros_like(links)
    offsets = np.zeros_like(links)
    result = np.zeros_like(leaf_sizes)
    for node_edges, leaf_edges, left_edges in reversed(levels):
        sizes[leaf_edges] = leaf_sizes[~links[leaf_edges]]
        sizes[node_edges] = sizes[left_edges] + sizes[left_edges + 1]
    for node_edges, leaf_edges, left_edges in levels:
        result[~links[leaf_edges]] = offsets[leaf_edges]
        offsets[left_edges], offsets[left_edges + 1] = (
            offsets[node_edges],
            offsets[node_edges] + sizes[left_edges],
        )
    return result


def _find_tied_indices(ranks: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.bincount(ranks)[ranks] > 1)


def _to_dense_labels(labels: np.ndarray) -> np.ndarray:
    """Map small non-negative integer labels to consecutive integers starting at 0."""
    is_used = np.zeros(labels.max(initial=0) + 1, bool)
    is_used[labels] = True
    return np.cumsum(is_used)[labels] - 1


def _count_leading_zeros(words: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        words = words | words >> shift
    return 64 - np.bitwise_count(words).astype(np.int64)
