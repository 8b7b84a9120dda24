"""Many texts at once as flat NumPy arrays, for use inside tasks.

A ragged collection is a flat array and its *offsets*: member ``i`` lies between ``offsets[i]`` and
``offsets[i + 1]``.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are worked on in parts of about this size, so that their arrays stay in the CPU's cache.
CHUNK_BYTES = 1 << 18

# What each text counts for beyond its bytes, which bounds the number of texts in a part.
_BYTES_PER_TEXT = 32

# An odd number whose multiples spread evenly over 64 bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SPACE = ord(" ")


class TokenizedTexts(NamedTuple):
    """Texts cut into bytes or into words."""

    data: np.ndarray  # the bytes of all units
    starts: np.ndarray  # offsets of the units in `data`
    offsets: np.ndarray  # offsets of the texts among the units

    def excerpts(self, first: np.ndarray, stop: np.ndarray) -> pa.Array:
        """The bytes of each run of units from ``first`` up to ``stop``."""
        sizes = self.starts[stop] - self.starts[first]
        return to_binary_array(
            self.data[concat_ranges(self.starts[first], sizes)],
            lengths_to_offsets(sizes),
        )

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Each unit's index among the distinct units, and those."""
        coded = to_binary_array(self.data, self.starts).dictionary_encode()
        return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def lengths_to_offsets(counts: np.ndarray) -> np.ndarray:
    """The offsets of members that have these lengths."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def lengths_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """For each element of members that have these lengths, the index of its member."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges that begin at ``starts`` and have ``counts`` numbers, end to end."""
    offsets = lengths_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of adjacent rows that are equal in all columns."""
    is_border = np.zeros(len(columns[0]) + 1, bool)
    is_border[[0, -1]] = True
    for column in columns:
        is_border[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_border)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive items in groups that, without their last item, add up to less than ``limit``."""
    borders = run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return map(slice, borders, borders[1:])


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Slices of about :data:`PART_BYTES`, each of whole texts."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    return slice_by_size(sizes + _BYTES_PER_TEXT, CHUNK_BYTES)


def map_in_chunks(
    function: Callable[[pa.Array], pa.Array], texts: pa.Array
) -> pa.Array:
    """Apply a function that gives one value per text, part by part."""
    return pa.concat_arrays(
        [function(texts[part]) for part in iter_chunk_slices(texts)]
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: Sequence[str], n_rows: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows sorted by ``key``, about ``n_rows`` at a time in whole groups, and their offsets."""

    def groups(rows: pa.RecordBatch) -> np.ndarray:
        return run_offsets(*(rows[name].to_numpy() for name in key))

    unfinished = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*unfinished, batch])
        finished = groups(rows)[:-1]
        for part in slice_by_size(np.diff(finished), n_rows):
            offsets = finished[part.start : part.stop + 1]
            yield rows[offsets[0] : offsets[-1]], offsets - offsets[0]
        unfinished = [rows[finished[-1] :]]
    for rows in unfinished:
        yield rows, groups(rows)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Ragged bytes as an Arrow array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts or binary values without nulls, and their offsets."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of texts without nulls, and their offsets."""
    strings = texts.to_pylist()
    points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return points, lengths_to_offsets(
        np.fromiter(map(len, strings), np.int64, len(strings))
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """The words of texts without nulls, each followed by one space."""
    data, offsets = to_byte_buffer(texts)
    data = np.insert(data, offsets[1:], _SPACE)
    data[(data >= 0x09) & (data <= 0x0D)] = _SPACE
    in_word = data != _SPACE
    after_word = np.roll(in_word, 1)
    word_ends = np.flatnonzero(after_word & ~in_word)
    packed = data[in_word | after_word]
    starts = np.concatenate([[0], np.flatnonzero(packed == _SPACE) + 1])
    return TokenizedTexts(
        packed, starts, np.searchsorted(word_ends, offsets + np.arange(len(offsets)))
    )


def hash_binary_values(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each binary value."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values.to_numpy(False)), np.uint64, len(values)
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """64-bit numbers scrambled one to one."""
    hashes = hashes * _HASH_MULTIPLIER
    hashes ^= hashes >> 29
    return hashes


def reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray], covered: int = 1
) -> np.ndarray:
    """Combine every ``width`` consecutive places, of which each value already spans ``covered``.

    The span doubles with each pass. In the last one, the two halves may overlap.
    """
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def hash_ngrams(values: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive places, as in :func:`sliding`."""
    return mix_hashes(
        reduce_sliding_windows(
            values, width, lambda left, right: mix_hashes(left) + right, covered
        )
    )
