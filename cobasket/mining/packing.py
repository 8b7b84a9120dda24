"""Packing of branches into compressed blocks for the shuffle to the mining tasks.

A basket of n items has n * (n - 1) / 2 codes in its branches, so this is by far the largest
shuffle. Most bytes of a code barely vary, so blocks use byte-stream splitting: the first bytes of
all values, then the second bytes, and so on. This compresses to about half the size of plain rows.

A *share* is a bounded hash bucket of complete prefixes. Each block holds branches from one bucket.

This module is pickled by value for the executors and must not import the rest of the package.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

# A branch's fields are its numeric columns, its prefix codes and its length.
BLOCK_SCHEMA = "share long, n_fields long, n_branches long, n_codes long, data binary"

# Pack rows this many bytes at a time to bound task memory.
_GATHERED_BYTES = 32 * 1024 * 1024

_ROWS_PER_BATCH = 10_000


def pack(
    batches: Iterable[pa.RecordBatch], numbers: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Pack rows of ``share``, ``prefix``, ``codes`` and the bigint ``numbers`` into blocks."""
    for batch in _sorted_runs(batches):
        offsets, codes = (
            batch["codes"].offsets.to_numpy(),
            batch["codes"].values.to_numpy(),
        )
        prefixes = batch["prefix"].flatten().to_numpy().reshape(len(batch), -1).T
        fields = np.vstack([*(batch[name].to_numpy() for name in numbers), prefixes])
        fields = np.vstack([fields, np.diff(offsets)])
        buckets, starts = np.unique(batch["share"].to_numpy(), return_index=True)
        yield pa.RecordBatch.from_pylist(
            [
                _encode_block(
                    bucket, fields[:, start:stop], codes[offsets[start] : offsets[stop]]
                )
                for bucket, (start, stop) in zip(
                    buckets.tolist(), pairwise([*starts, len(batch)])
                )
            ]
        )


def unpack(
    batches: Iterable[pa.RecordBatch], numbers: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Unpack blocks already grouped by ``share``, keeping the rows of each prefix contiguous."""
    blocks = (block for batch in batches for block in batch.to_pylist())
    for _, bucket_blocks in groupby(blocks, itemgetter("share")):
        fields, codes = map(np.hstack, zip(*map(_decode_block, bucket_blocks)))
        prefixes = fields[len(numbers) : -1]
        lengths = fields[-1]
        columns = [
            _to_list_array(prefixes.T.ravel(), np.full_like(lengths, len(prefixes))),
            _to_list_array(codes, lengths),
            *fields[: len(numbers)],
        ]
        rows = pa.record_batch(columns, ["prefix", "codes", *numbers])
        order = np.lexsort(prefixes)
        for start in range(0, len(order), _ROWS_PER_BATCH):
            yield rows.take(order[start : start + _ROWS_PER_BATCH])


def _sorted_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered, n_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _GATHERED_BYTES:
            yield pa.concat_batches(buffered).sort_by("share")
            buffered, n_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered).sort_by("share")


def _encode_block(share: int, fields: np.ndarray, codes: np.ndarray) -> dict:
    byte_planes = (
        np.append(fields, codes)
        .astype("<i8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)
        .T
    )
    return {
        "share": share,
        "n_fields": fields.shape[0],
        "n_branches": fields.shape[1],
        "n_codes": len(codes),
        "data": pa.compress(byte_planes.ravel(), "zstd", asbytes=True),
    }


def _decode_block(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Decompress a block and return its fields and codes."""
    split_idx = block["n_fields"] * block["n_branches"]
    byte_planes = pa.decompress(
        block["data"], 8 * (split_idx + block["n_codes"]), "zstd"
    )
    values = np.frombuffer(byte_planes, np.uint8).reshape(8, -1).T.ravel().view("<i8")
    return values[:split_idx].reshape(block["n_fields"], -1), values[split_idx:]


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, lengths.cumsum()), pa.int32()), values
    )
