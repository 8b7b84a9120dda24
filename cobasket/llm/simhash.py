"""Near-duplicate detection using SimHash (Charikar, 2002) and bit-sliced comparison.

1. Compute a 64-bit fingerprint per text. Exact duplicates share a fingerprint, so only distinct
   fingerprints are processed further.
2. Split the bits into ``max_distance + 2`` bands. Two fingerprints within that Hamming distance
   match on at least two whole bands (Manku, Jain and Das Sarma, 2007), so they share the bucket for
   that pair of bands. Skewed buckets are split into bounded tiles that together cover every pair.
3. Each task stores its tiles as bit planes and compares one fingerprint with 64 others per machine
   word. It returns a spanning forest of the edges it finds rather than every matching pair.
4. The connected components of all the forests are the near-duplicate groups.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.execution.joins import lookup, salted_join
from cobasket.execution.lineage import MaterializedFrame, save
from cobasket.llm.arrays import (
    map_in_chunks,
    lengths_to_parent_indices,
    slice_by_size,
    split_words,
    concat_ranges,
    rebatch_by_group,
)
from cobasket.llm.documents import (
    DOC_KEY_COLUMNS,
    document_key,
    order_to_doc_id,
    join_by_key,
    unique_column_name,
    text_or_empty,
)
from cobasket.operators.graphs import connected_components

_HASH_SEED = 42

# Approximate batch sizes within a task: fingerprints loaded, and blocks of 64 compared.
_FINGERPRINTS_AT_ONCE = 1 << 14
_BLOCKS_AT_ONCE = 1 << 14

_ALL_LANES = np.uint64(2**64 - 1)


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Return the SimHash of a text as a signed long.

    ASCII letters are lower-cased. Every shingle of ``shingle_words`` words, joined by spaces, is
    hashed with XXH64; a shorter text is one shingle. A bit is set if it is set in over half of the
    hashes, including duplicates. Null texts and texts without words have the fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return map_in_chunks(
            partial(_compute_fingerprints, shingle_words=shingle_words), texts
        )

    return simhash(F.coalesce(text, F.lit("")))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 1 << 14,
) -> DataFrame:
    """Return the ``doc_id``, :func:`fingerprint` and ``component_id`` of each row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. The component id is
    the smallest document id in the connected component, or null if all its ids are null. Null texts
    and texts without words are matched like any others, duplicate rows are preserved, and other
    columns are ignored. Buckets with more than ``tile_rows`` fingerprints are split across tasks,
    which does not change the result.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance, tile_rows)
    return grouped.select(
        order_to_doc_id("doc_order").alias("doc_id"),
        "fingerprint",
        order_to_doc_id("first.doc_order").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 1 << 14,
) -> DataFrame:
    """Keep the first document of each of the :func:`near_duplicate_groups`, with all its columns.

    Exactly one row is kept per group, even if that document has duplicate rows.
    """
    doc_counts = (
        _assign_duplicate_groups(docs, shingle_words, max_distance, tile_rows)
        .groupBy(
            *DOC_KEY_COLUMNS,
            (F.struct(*DOC_KEY_COLUMNS) == F.col("first")).alias("is_first"),
        )
        .count()
    )
    duplicates = save(
        doc_counts.where("NOT is_first OR count > 1"), n_repeated="count_if(is_first)"
    )
    unique_docs = join_by_key(docs, duplicates.select(*DOC_KEY_COLUMNS), "anti")
    if not duplicates.metrics["n_repeated"]:
        return unique_docs
    key_col = unique_column_name(docs, "key")
    repeated_first_docs = join_by_key(
        docs, duplicates.where("is_first").select(*DOC_KEY_COLUMNS), "semi"
    )
    deduplicated = (
        repeated_first_docs.withColumn(key_col, F.struct(*document_key()))
        .dropDuplicates([key_col])
        .drop(key_col)
    )
    return unique_docs.union(deduplicated)


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return each row's key and fingerprint, and the key of the ``first`` document in its group."""
    if not 0 <= max_distance <= 62:
        raise ValueError("max_distance must be from 0 to 62")
    fingerprint_expr = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    doc_fingerprints = save(docs.select(*document_key(), fingerprint_expr))
    distinct_fingerprints = save(
        doc_fingerprints.frame.groupBy("fingerprint").agg(
            F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first")
        )
    )
    forest = _spanning_edges(distinct_fingerprints, max_distance, tile_rows)
    edges = save(
        forest.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)").distinct()
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = save(
        distinct_fingerprints.frame.join(components.hint("merge"), "fingerprint")
    ).frame
    first_by_component = members.groupBy("leader").agg(
        F.min("first").alias("linked_first")
    )
    labelled_members = salted_join(
        members.drop("first"), first_by_component, ["leader"]
    )
    first_by_fingerprint = distinct_fingerprints.frame.join(
        labelled_members.hint("merge"), "fingerprint", "left"
    ).select("fingerprint", F.coalesce("linked_first", "first").alias("first"))
    return salted_join(doc_fingerprints.frame, first_by_fingerprint, ["fingerprint"])


def _spanning_edges(
    distinct_fingerprints: MaterializedFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return edges ``a, b`` with the same connected components as the full similarity graph."""
    buckets = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in _bucket_masks(max_distance)
    ]
    bucketed = distinct_fingerprints.spread_for(
        distinct_fingerprints.n_rows * len(buckets)
    ).select("fingerprint", F.explode(F.array(*buckets)).alias("bucket"))
    # Split each skewed bucket into parts, with one tile for every pair of parts.
    skewed_buckets = (
        bucketed.groupBy("bucket").count().where(F.col("count") > tile_rows)
    )
    part_counts = skewed_buckets.select(
        "bucket", F.ceil(2 * F.col("count") / tile_rows).alias("n_parts")
    )
    tiled = (
        lookup(bucketed, part_counts, "bucket", "left")
        .fillna({"n_parts": 1})
        .selectExpr("*", "pmod(xxhash64(fingerprint), n_parts) AS own")
        .selectExpr("*", "explode(sequence(0, n_parts - 1)) AS other")
        .where("own != other OR n_parts = 1")
        .selectExpr(
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
            "fingerprint",
        )
    )
    partitioned = tiled.repartition("tile").sortWithinPartitions("tile", "fingerprint")
    return partitioned.mapInArrow(
        partial(_build_spanning_forests, max_distance=max_distance), "a long, b long"
    )


def _bucket_masks(max_distance: int) -> list[int]:
    """Return a signed long bitmask for each pair of the ``max_distance + 2`` bands."""
    n_bands = max_distance + 2
    boundaries = [64 * index // n_bands for index in range(n_bands + 1)]
    band_masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    masks = np.array([a | b for a, b in combinations(band_masks, 2)], np.uint64)
    return masks.view(np.int64).tolist()


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    doc_indices = lengths_to_parent_indices(n_shingles)
    starts = concat_ranges(words.offsets[:-1], n_shingles)
    stops = np.minimum(starts + shingle_words, words.offsets[doc_indices + 1])
    spans = map(
        slice, words.starts[starts].tolist(), (words.starts[stops] - 1).tolist()
    )
    shingles = map(words.data.tobytes().__getitem__, spans)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )

    # Count set bits one byte at a time: multiply each text's byte histogram by a bit lookup table.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
    result = np.empty((len(texts), 8), np.uint8)
    for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        counts = np.bincount(
            doc_indices * 256 + values, minlength=len(texts) * 256
        ).reshape(-1, 256)
        is_set = 2 * (counts @ byte_to_bits) > n_shingles[:, None]
        result[:, byte_index] = np.packbits(is_set, bitorder="little")
    return pa.array(result.view(np.int64).ravel())


def _build_spanning_forests(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each fingerprint to the smallest one in its component within the tile."""
    for batch, tile_offsets in rebatch_by_group(
        batches, ["tile"], _FINGERPRINTS_AT_ONCE
    ):
        fingerprints = batch["fingerprint"].to_numpy()
        tile_ends = np.repeat(tile_offsets[1:], np.diff(tile_offsets))
        roots = np.arange(len(fingerprints))
        for src, dst in find_close_pairs(fingerprints, tile_ends, max_distance):
            roots = _union_components(roots, src, dst)
        is_non_root = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
        )


def find_close_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of index pairs ``i < j < stops[i]`` within ``max_distance`` bits."""
    planes = _bit_planes(fingerprints)
    queries = np.flatnonzero(np.arange(len(fingerprints)) + 1 < stops)
    first_blocks = (queries + 1) // 64
    n_blocks = (stops[queries] - 1) // 64 - first_blocks + 1
    for chunk in slice_by_size(n_blocks, _BLOCKS_AT_ONCE):
        query = np.repeat(queries[chunk], n_blocks[chunk])
        block = concat_ranges(first_blocks[chunk], n_blocks[chunk])
        n_skip_low = np.maximum(query + 1 - 64 * block, 0).astype(np.uint64)
        n_skip_high = np.maximum(64 * (block + 1) - stops[query], 0).astype(np.uint64)
        lane_masks = (_ALL_LANES << n_skip_low) & (_ALL_LANES >> n_skip_high)
        probe_indices, lane_masks = _lanes_within_distance(
            planes, fingerprints[query], block, lane_masks, max_distance
        )
        match_indices, lane = np.divmod(np.flatnonzero(_unpack_bits(lane_masks)), 64)
        yield query[probe_indices[match_indices]], 64 * block[
            probe_indices[match_indices]
        ] + lane


def _bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into 64 bit planes.

    Plane ``b`` has one word per block of 64 fingerprints; each lane holds bit ``b`` of one of them.
    """
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % 64))).reshape(
        -1, 64
    )
    return (
        np.packbits(bits.T.ravel(), bitorder="little").view(np.uint64).reshape(64, -1)
    )


def _lanes_within_distance(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the selected lanes of its block.

    Return the indices of the probes that have matches, and the masks of their matching lanes.
    Hamming distances are held in bit-sliced counters, one word per counter bit. The counters are
    biased so that a lane overflows exactly when its distance exceeds ``max_distance``.
    """
    n_counter_bits = max(max_distance.bit_length(), 1)
    bias = (1 << n_counter_bits) - 1 - max_distance
    counter_bits = [
        np.full(len(lane_masks), _ALL_LANES * (bias >> i & 1))
        for i in range(n_counter_bits)
    ]
    probe_indices = np.arange(len(lane_masks))
    for bit in range(0, 64, 2):
        diff_low, diff_high = (
            planes[b][blocks] ^ -(probes >> b & 1).view(np.uint64)
            for b in (bit, bit + 1)
        )
        # A carry-save adder sums two planes at once; its carry propagates through the higher bits.
        half_sum = counter_bits[0] ^ diff_low
        counter_bits[0], carry = half_sum ^ diff_high, (counter_bits[0] & diff_low) | (
            half_sum & diff_high
        )
        for i in range(1, n_counter_bits):
            counter_bits[i], carry = counter_bits[i] ^ carry, counter_bits[i] & carry
        lane_masks = lane_masks & ~carry
        if bit % 8 == 6:
            candidates = np.flatnonzero(lane_masks)
            probe_indices, probes, blocks, lane_masks, *counter_bits = (
                column[candidates]
                for column in (probe_indices, probes, blocks, lane_masks, *counter_bits)
            )
    return probe_indices, lane_masks


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little")


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union the components of ``src`` and ``dst``, and return each node's smallest connected index."""
    while len(unmerged := np.flatnonzero(roots[src] != roots[dst])):
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
