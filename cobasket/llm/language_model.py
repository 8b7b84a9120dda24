"""Text scoring with a distributed n-gram language model trained on the corpus itself.

The model is never pruned, collected or broadcast. Its counts are hash-partitioned by n-gram into
*shards*, and *blocks* of documents fetch the counts they need in batches (Brants et al., 2007):

1. Each block sends its distinct n-grams to their shards, along with its local training counts.
   With this pre-aggregation, even the most frequent word produces only one entry per block.
2. Each shard sums the counts and returns the totals to every block, in request order.
3. Each block builds its part of the backoff automaton from the totals and traverses it.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cobasket.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    run_offsets,
)
from cobasket.llm.backoff_automaton import BackoffAutomaton, Ngrams, Smoothing
from cobasket.llm.documents import text_or_empty

_SCORE_SCHEMA = (
    "doc_id long, is_training boolean, n_tokens long, n_known long, train_tokens long, "
    "unigram_score double, score double"
)


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 2,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = 6 << 20,
) -> DataFrame:
    """Train an n-gram model of the given ``order`` on the ``is_training`` rows and score every row.

    Each text is tokenised into words, with A to Z lowercased, followed by an end token. Null and
    empty texts have only the end token. Each output row has ``doc_id``, ``is_training`` (null is
    treated as false), ``n_tokens``, ``n_known`` (tokens seen in training), the corpus-wide
    ``train_tokens``, and two log10 probabilities: ``unigram_score`` and the full model's ``score``.

    Ids may be null or duplicated, rows are not deduplicated, and other columns are ignored. Without
    training rows, all scores are 0. Task memory grows with ``order`` and ``block_bytes``; the latter
    does not affect the result.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        F.coalesce(is_training, F.lit(False)).alias("is_training"),
    )
    n_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(n_cores, math.ceil(n_bytes / block_bytes))
    n_shards = n_blocks * max(order - 1, 1)
    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int")
    blocks = _group_round_robin(texts.withColumn("block", block_id), "block", n_blocks)

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_count_requests(order, n_shards, block)

    def score(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(order, smoothing, block, responses)

    requests = blocks.applyInArrow(
        build_requests, "shard int, block int, keys binary, counts binary"
    )
    shards = _group_round_robin(requests, "shard", n_shards)
    responses = shards.applyInArrow(
        _build_count_responses, "shard int, asker int, totals binary"
    )
    corpus_stats = shards.applyInArrow(
        _count_tokens, "n_tokens long, n_types long"
    ).agg(
        F.struct(F.sum("n_tokens").alias("n_tokens"), F.sum("n_types").alias("n_types"))
    )
    responses_by_block = _group_round_robin(
        responses.withColumn("corpus", corpus_stats.scalar()), "asker", n_blocks
    )
    return blocks.cogroup(responses_by_block).applyInArrow(score, _SCORE_SCHEMA)


def _group_round_robin(df: DataFrame, id_col: str, n_groups: int) -> GroupedData:
    """Group by ``id_col``, partitioning groups round-robin. Hashing so few keys would cause skew."""
    n_partitions = min(
        n_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(n_partitions, id_col).groupBy(id_col)


def _extract_ngrams(order: int, block: pa.Table) -> tuple[Ngrams, np.ndarray]:
    """Return a block's n-grams and their indices in key order, which is independent of row order."""
    ngrams = Ngrams.of(
        block["text"].combine_chunks(), block["is_training"].to_numpy(), order
    )
    return ngrams, np.argsort(ngrams.keys, kind="stable")


def _build_count_requests(order: int, n_shards: int, block: pa.Table) -> pa.Table:
    ngrams, key_order = _extract_ngrams(order, block)
    keys = ngrams.keys[key_order]
    shards = ((keys >> 32) * n_shards >> 32).astype(np.int32)
    offsets = run_offsets(shards)
    return pa.table(
        {
            "shard": shards[offsets[:-1]],
            "block": pa.repeat(block["block"][0], len(offsets) - 1),
            "keys": to_binary_array(keys.view(np.uint8), keys.itemsize * offsets),
            "counts": pack_counts(ngrams.counts[key_order], offsets),
        }
    )


def _build_count_responses(requests: pa.Table) -> pa.Table:
    keys, counts, offsets = _entries(requests)
    unique_keys, key_indices = np.unique(keys, return_inverse=True)
    totals = np.zeros(len(unique_keys), np.int64)
    np.add.at(totals, key_indices, counts)
    packed_totals = pack_counts(totals[key_indices], offsets)
    return pa.table(
        {
            "shard": requests["shard"],
            "asker": requests["block"],
            "totals": packed_totals,
        }
    )


def _count_tokens(requests: pa.Table) -> pa.Table:
    keys, counts, _ = _entries(requests)
    is_token = (keys & 1 == 1) & (counts > 0)
    n_types = len(run_offsets(np.sort(keys[is_token]))) - 1
    return pa.table({"n_tokens": [counts[is_token].sum()], "n_types": [n_types]})


def _entries(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a shard's requests into flat arrays of keys, counts and per-request offsets."""
    data, offsets = to_byte_buffer(requests["keys"].combine_chunks())
    keys = data.view(np.uint64)
    return (
        keys,
        unpack_counts(requests["counts"].combine_chunks()),
        offsets // keys.itemsize,
    )


def _score_block(
    order: int, smoothing: Smoothing, block: pa.Table, responses: pa.Table
) -> pa.Table:
    ngrams, key_order = _extract_ngrams(order, block)
    counts = np.empty_like(ngrams.counts)
    counts[key_order] = unpack_counts(
        responses.sort_by("shard")["totals"].combine_chunks()
    )
    n_tokens, n_types = responses["corpus"][0].as_py().values()
    automaton = BackoffAutomaton.of(ngrams, counts, n_tokens, n_types, smoothing)

    def sum_per_text(token_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(token_values, ngrams.ends[:-1] + 1)

    return pa.table(
        {
            "doc_id": block["doc_id"],
            "is_training": block["is_training"],
            "n_tokens": np.diff(ngrams.ends),
            "n_known": sum_per_text(np.minimum(counts[ngrams.tokens], 1)),
            "train_tokens": np.full(len(block), n_tokens),
            "unigram_score": sum_per_text(automaton.weights[ngrams.tokens]),
            "score": sum_per_text(automaton.traverse(ngrams.tokens)),
        }
    )


def pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode ragged counts as binary values of varints (LEB128), since most fit in one byte."""
    multibyte = np.flatnonzero(counts >> 7)
    widths = np.ones(len(counts), np.int64)
    widths[multibyte] = np.searchsorted(
        1 << np.arange(0, 63, 7), counts[multibyte], side="right"
    )
    starts = lengths_to_offsets(widths)
    data = np.empty(starts[-1], np.uint8)
    positions, remaining = starts[:-1], counts
    while len(positions):
        has_more = remaining > 0x7F
        data[positions] = remaining.astype(np.uint8) | has_more * np.uint8(0x80)
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return to_binary_array(data, starts[offsets])


def unpack_counts(values: pa.Array) -> np.ndarray:
    """Decode the output of :func:`pack_counts` into a flat array of counts."""
    data, _ = to_byte_buffer(values)
    positions = np.flatnonzero(data <= 0x7F)
    counts = data[positions].astype(np.int64)
    pending = np.arange(len(positions))
    while len(continued := np.flatnonzero(data[positions - 1] > 0x7F)):
        positions = positions[continued] - 1
        pending = pending[continued]
        counts[pending] = counts[pending] << 7 | data[positions] & 0x7F
    return counts
