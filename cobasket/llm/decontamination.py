"""Detect benchmark contamination in documents with approximate substring matching.

Benchmark items are split into overlapping *passages*. By the q-gram lemma (Jokinen and Ukkonen,
1991), a text within ``k`` edits of a passage of ``m`` characters shares at least ``m + 1 - q * (k +
1)`` of its q-grams, and these lie on ``k + 1`` adjacent diagonals. Shared q-grams are therefore
counted in diagonal bands that overlap by ``k`` (Rasmussen, Stoye and Myers, 2006), and only bands
that meet the threshold are aligned. The filter has no false negatives within the edit budget.

The benchmark is sent to the tasks in blocks of bounded size, and the documents are not shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.execution.lineage import MaterializedFrame, save
from cobasket.llm.arrays import (
    to_code_points,
    hash_ngrams,
    lengths_to_parent_indices,
    iter_chunk_slices,
    slice_by_size,
    concat_ranges,
)
from cobasket.llm.documents import (
    DOC_KEY_COLUMNS,
    document_key,
    order_to_doc_id,
    join_by_key,
    text_or_empty,
)

# Per-task batch sizes: q-gram hits held in memory (approximate), and bands aligned at a time.
_HITS_AT_ONCE, _BANDS_AT_ONCE = 1 << 18, 1 << 12

# Code points at or above this value are compared without folding.
_FOLDING_TABLE_SIZE = 0x20000

# Separator between concatenated texts. No character folds to this value.
_GAP = 0

_SPACE = ord(" ")


@dataclass(frozen=True)
class LeakRule:
    """Matching thresholds for leak detection. Lengths are measured after folding.

    *Folding* normalizes text to lowercase letters and digits, collapsing anything between them to
    one space. Each item yields a passage of ``passage_chars`` every ``stride`` characters, with the
    last aligned to its end. A shorter item is a single passage, and items below ``min_chars`` are
    skipped as too short to be evidence. A passage has leaked if a substring of a document is
    within ``edit_rate`` edits per character of it.
    """

    passage_chars: int = 80
    stride: int = 16
    min_chars: int = 32
    edit_rate: float = 0.1
    q: int = 8

    def __post_init__(self) -> None:
        if not 1 <= self.q <= self.min_chars <= self.passage_chars or self.stride < 1:
            raise ValueError(
                "1 <= q <= min_chars <= passage_chars and 1 <= stride must hold"
            )
        lengths = np.arange(self.min_chars, self.passage_chars + 1)
        if not 0 <= self.edit_rate < 0.5 or self.shared_grams(lengths).min() < 1:
            raise ValueError(
                "this edit rate could leave no q-gram intact; choose a smaller q"
            )

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the edit budget (maximum edit distance) for each passage length."""
        return np.floor(lengths * self.edit_rate + 1e-9).astype(np.int64)

    def shared_grams(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams a match must share, for each passage length."""
        return lengths + 1 - self.q * (self.edits(lengths) + 1)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_chars: int = 1 << 21,
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id, text``) found in it.

    Each row has ``doc_id, item_id``, the ``n_passages`` matched, their minimum ``edits``, and the
    ``start`` and ``end`` code point offsets that span them all, accurate to within the edit budget.
    Null and empty texts never match on either side. Ids may be null, duplicate rows count once,
    and other columns are ignored. The documents are scanned once per ``block_chars`` of benchmark.
    """
    per_item = _find_matches(docs, benchmark, rule, block_chars).groupBy(
        *DOC_KEY_COLUMNS, "item_id"
    )
    leaks = per_item.agg(
        F.count_distinct("passage_start").alias("n_passages"),
        F.min("edits").alias("edits"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    return leaks.select(
        order_to_doc_id("doc_order").alias("doc_id"),
        *leaks.columns[len(DOC_KEY_COLUMNS) :],
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_chars: int = 1 << 21,
) -> DataFrame:
    """Add a summary of :func:`find_leaks` to every row, replacing columns with the same names.

    Adds ``contaminated``, ``n_items`` (the number of matched items) and ``min_edits`` (the edit
    distance of the closest match, or null if there is none).
    """
    flagged = join_by_key(
        docs, _aggregate_leaks_by_document(docs, benchmark, rule, block_chars), "left"
    )
    return flagged.withColumns(
        {
            "n_items": F.coalesce("n_items", F.lit(0)),
            "contaminated": F.col("n_items").isNotNull(),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_chars: int = 1 << 21,
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` finds a match, preserving all columns."""
    return join_by_key(
        docs, _aggregate_leaks_by_document(docs, benchmark, rule, block_chars), "anti"
    )


def _aggregate_leaks_by_document(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule, block_chars: int
) -> MaterializedFrame:
    matches = _find_matches(docs, benchmark, rule, block_chars).groupBy(
        *DOC_KEY_COLUMNS
    )
    n_items = F.count_distinct(F.struct("item_id"))
    return save(
        matches.agg(n_items.alias("n_items"), F.min("edits").alias("min_edits"))
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule, block_chars: int
) -> DataFrame:
    """Return the verified bands, materializing each block's matches before collecting the next."""
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .where("text != ''")
        .distinct()
    )
    items = save(items, n_chars="coalesce(sum(length(text)), 1)")
    n_blocks = math.ceil(items.metrics["n_chars"] / block_chars)
    item_block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    texts = docs.select(*document_key(), text_or_empty().alias("text"))
    folding = _build_folding_table()
    schema = (
        "doc_order long, text_hash long, item_id long, passage_start long, edits long, "
        "start long, end long"
    )

    def match_block(block_id: int) -> DataFrame:
        block = items.frame.where(item_block_id == block_id).toArrow()
        return save(
            texts.mapInArrow(partial(_search_block, block, rule, folding), schema)
        ).frame

    return reduce(DataFrame.union, map(match_block, range(n_blocks)))


def _build_folding_table() -> np.ndarray:
    characters = map(chr, range(_FOLDING_TABLE_SIZE))
    return np.array(
        [ord(c.lower()[0]) if c.isalnum() else _SPACE for c in characters], np.uint32
    )


class _FoldedTexts(NamedTuple):
    """Concatenated folded texts, with a gap of separators before, between and after them."""

    points: np.ndarray
    starts: np.ndarray  # start offset of each text in `points`
    lengths: np.ndarray  # folded length of each text
    origins: np.ndarray  # offset of each non-gap character in its original text


def _fold_texts(texts: pa.Array, folding: np.ndarray, gap: int) -> _FoldedTexts:
    points, offsets = to_code_points(texts)
    points = np.where(points < len(folding), folding.take(points, mode="clip"), points)
    in_word = points != _SPACE
    after_word = np.concatenate([[False], in_word])
    after_word[offsets] = False
    keep_idx = np.flatnonzero(in_word | after_word[:-1])
    boundaries = np.searchsorted(keep_idx, offsets)
    lengths = np.diff(boundaries)
    starts = boundaries[:-1] + gap * np.arange(1, len(offsets))
    folded = np.insert(points[keep_idx], np.repeat(boundaries, gap), _GAP)
    source_offsets = keep_idx - np.repeat(offsets[:-1], lengths)
    ends_in_space = folded[starts + lengths - 1] == _SPACE
    folded[(starts + lengths - 1)[ends_in_space]] = _GAP
    return _FoldedTexts(folded, starts, lengths - ends_in_space, source_offsets)


class _PassageIndex:
    """The passages of a block of benchmark items, with an inverted index of q-gram positions."""

    def __init__(self, items: _FoldedTexts, rule: LeakRule) -> None:
        self.rule, self.points = rule, items.points
        lengths = np.where(items.lengths >= rule.min_chars, items.lengths, 0)
        max_offsets = np.maximum(lengths - rule.passage_chars, 0)
        n_passages = np.where(lengths > 0, -(-max_offsets // rule.stride) + 1, 0)
        self.items = lengths_to_parent_indices(n_passages)
        stride_offsets = (
            concat_ranges(np.zeros_like(n_passages), n_passages) * rule.stride
        )
        self.places = np.minimum(stride_offsets, max_offsets[self.items])
        self.starts = items.starts[self.items] + self.places
        self.lengths = (lengths - max_offsets)[self.items]
        self.ends = self.starts + self.lengths
        self.item_bounds = rule.shared_grams(lengths - max_offsets)

        # Bands start every `band_step` diagonals and overlap by the largest edit budget.
        self.overlap = int(rule.edits(np.array(rule.passage_chars)))
        self.band_step = max(2 * self.overlap, 8)

        # Bucket q-grams by a truncated hash. Collisions only add candidates and never lose a match.
        n_grams = np.maximum(lengths - rule.q + 1, 0)
        grams = concat_ranges(items.starts, n_grams)
        self.slot_bits = min(len(grams).bit_length() + 4, 24)
        slots = self._slots(items.points)[grams]
        slot_order = np.argsort(slots)
        self.grams = grams[slot_order]
        self.gram_items = lengths_to_parent_indices(n_grams)[slot_order]
        self.slot_sizes = np.bincount(slots, minlength=1 << self.slot_bits).astype(
            np.int32
        )
        self.slot_ends = np.cumsum(self.slot_sizes, dtype=np.int32)
        self.is_filled = self.slot_sizes > 0

    def bands(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage and first diagonal of each band that meets the q-gram threshold.

        Results come in bounded batches. A *diagonal* is the passage's start offset in ``text``
        implied by a shared q-gram.
        """
        slots = self._slots(text)
        positions = np.flatnonzero(self.is_filled[slots])
        sizes = self.slot_sizes[slots[positions]]
        ends = self.slot_ends[slots[positions]]
        longest_match = self.rule.passage_chars + self.overlap
        for chunk in slice_by_size(sizes, _HITS_AT_ONCE):
            chunk = slice(
                chunk.start,
                np.searchsorted(positions, positions[chunk.stop - 1] + longest_match),
            )
            hits = concat_ranges(ends[chunk] - sizes[chunk], sizes[chunk])
            yield self._count(
                *self._clustered(np.repeat(positions[chunk], sizes[chunk]), hits)
            )

    def align(
        self, text: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's banded edit distance and the end offset of its best alignment."""
        band_offsets = np.arange(self.band_step + self.overlap, dtype=np.int32)[:, None]
        starts = self.starts[passages]
        lengths = self.lengths[passages]
        text_chars = text.take(
            diagonals + np.arange(lengths.max() + len(band_offsets))[:, None],
            mode="clip",
        )
        costs = np.zeros((len(band_offsets), len(passages)), np.int32)
        for row in range(lengths.max()):
            passage_chars = self.points.take(starts + row, mode="clip")
            next_costs = costs + (
                text_chars[row : row + len(band_offsets)] != passage_chars
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            next_costs = np.minimum.accumulate(next_costs - band_offsets) + band_offsets
            costs = np.where(row < lengths, next_costs, costs)
        return (
            costs.min(axis=0).astype(np.int64),
            diagonals + costs.argmin(axis=0) + lengths,
        )

    def _slots(self, points: np.ndarray) -> np.ndarray:
        hashes = hash_ngrams(points.astype(np.uint64), self.rule.q)
        return (hashes >> (64 - self.slot_bits)).view(np.int64)

    def _clustered(
        self, positions: np.ndarray, hits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter out isolated hits using a cheap per-item upper bound on the hit count."""
        grams = self.grams[hits]
        items = self.gram_items[hits]
        n_buckets = 2 << len(hits).bit_length()
        buckets = ((positions - grams) // self.band_step + items * 40_503) & (
            n_buckets - 1
        )
        counts = np.bincount(buckets, minlength=n_buckets).astype(np.int32)
        window_counts = sum(np.roll(counts, shift) for shift in range(-2, 3))
        in_cluster = window_counts[buckets] >= self.item_bounds[items]
        return positions[in_cluster], grams[in_cluster]

    def _count(
        self, positions: np.ndarray, grams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        first = np.searchsorted(self.ends, grams + self.rule.q)
        n_passages = np.maximum(
            np.searchsorted(self.starts, grams, side="right") - first, 0
        )
        passages = concat_ranges(first, n_passages)
        diagonals = np.repeat(positions - grams, n_passages) + self.starts[passages]
        bands, band_offsets = np.divmod(diagonals, self.band_step)
        keys = bands * len(self.starts) + passages
        prev_band_keys = keys[band_offsets < self.overlap] - len(self.starts)
        keys, counts = np.unique(
            np.concatenate([keys, prev_band_keys]), return_counts=True
        )
        bands, passages = np.divmod(keys, len(self.starts))
        meets_threshold = counts >= self.item_bounds[self.items[passages]]
        return passages[meets_threshold], bands[meets_threshold] * self.band_step


def _search_block(
    block: pa.Table,
    rule: LeakRule,
    folding: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    item_ids = block["item_id"].combine_chunks()
    index = _PassageIndex(
        _fold_texts(block["text"].combine_chunks(), folding, gap=1), rule
    )
    # The gap is wider than any edit budget, so a match cannot span two documents.
    gap = index.overlap + 1
    for docs in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        texts = _fold_texts(docs["text"], folding, gap)
        for passages, edits, ends in _find_verified_alignments(index, texts.points):
            lengths = index.lengths[passages]
            doc_idx = (
                np.searchsorted(texts.starts, ends - 1 - lengths // 2, side="right") - 1
            )
            doc_bounds = (
                texts.starts[doc_idx],
                texts.starts[doc_idx] + texts.lengths[doc_idx] - 1,
            )
            first, last = (
                texts.origins[np.clip(position, *doc_bounds) - gap * (doc_idx + 1)]
                for position in (ends - lengths, ends - 1)
            )
            yield pa.record_batch(
                {name: docs[name].take(doc_idx) for name in DOC_KEY_COLUMNS}
                | {
                    "item_id": item_ids.take(index.items[passages]),
                    "passage_start": index.places[passages],
                    "edits": edits,
                    "start": first,
                    "end": last + 1,
                }
            )


def _find_verified_alignments(
    index: _PassageIndex, text: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the passages, edit distances and end offsets of alignments within the edit budget."""
    for passages, diagonals in index.bands(text):
        for start in range(0, len(passages), _BANDS_AT_ONCE):
            chunk = slice(start, start + _BANDS_AT_ONCE)
            edits, ends = index.align(text, passages[chunk], diagonals[chunk])
            is_match = edits <= index.rule.edits(index.lengths[passages[chunk]])
            if is_match.any():
                yield passages[chunk][is_match], edits[is_match], ends[is_match]
