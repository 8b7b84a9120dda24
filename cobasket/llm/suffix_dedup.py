"""Substring deduplication using suffix arrays (based on Lee et al., 2022).

Corpus suffixes are bucketed by the anchor of their first ``min_bytes`` bytes
(:mod:`cobasket.llm.repeats`). A suffix with a unique anchor has no duplicates and is not shuffled.
Each bucket is sorted with deep-shallow suffix sorting (:mod:`cobasket.llm.suffix_sort`). Suffixes
still tied after ``min_bytes`` bytes share a prefix, and all but the earliest are duplicates.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.functions.planning import let
from cobasket.llm.arrays import TokenizedTexts, to_byte_buffer, hash_ngrams
from cobasket.llm.documents import text_or_empty
from cobasket.llm.repeats import (
    ROWS_PER_SALT_BUCKET,
    Excerpts,
    map_span_gaps,
    partition_by_document,
    find_repeats,
    merge_runs,
    with_spans,
)
from cobasket.llm.suffix_sort import KEY_BYTES, pack_sort_keys, suffix_ranks


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, share_rows: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that also occurs earlier.

    An earlier occurrence starts in an earlier document or at a lower offset in the same one.
    Occurrences may overlap, never span documents, and are matched against the original input.
    Adds three columns, replacing any existing columns with the same names:

    - ``removed``: the maximal removed spans, as ``start`` and ``end`` UTF-8 byte offsets;
    - ``kept_bytes``: all bytes outside those spans;
    - ``kept_text``: the kept bytes as text, without partial characters at span boundaries.

    Nothing is removed from null, empty or short texts. Null ids sort last, and ties on id are
    broken by a hash of the text. Duplicate rows count as one document, so they are not deduplicated
    against each other. Buckets with more than ``share_rows`` excerpts are split across tasks, which
    does not affect the result.
    """
    if min_bytes < KEY_BYTES:
        raise ValueError(f"min_bytes must be at least {KEY_BYTES}")
    sorter = _SuffixSorter(min_bytes, max(min_bytes // 3 // KEY_BYTES, 1) * KEY_BYTES)
    spans = merge_runs(partition_by_document(find_repeats(docs, sorter, share_rows)))
    data = text_or_empty().cast("binary")
    return with_spans(docs, spans, "removed").withColumns(
        {
            "kept_bytes": let(data, _remove_byte_spans),
            "kept_text": let(data, _remove_character_spans),
        }
    )


@dataclass(frozen=True)
class _SuffixSorter:
    """A :class:`cobasket.llm.repeats.Matcher` for fixed-length byte windows."""

    length: int
    anchor_length: int
    within_documents: bool = True

    def split(self, texts: pa.Array) -> TokenizedTexts:
        data, offsets = to_byte_buffer(texts)
        return TokenizedTexts(data, np.arange(len(data) + 1), offsets)

    def anchor_hashes(self, tokens: TokenizedTexts) -> np.ndarray:
        return hash_ngrams(pack_sort_keys(tokens.data), self.anchor_length, KEY_BYTES)

    def classes(self, excerpts: Excerpts) -> np.ndarray:
        tokens, groups, anchor_offsets, excerpt_ids, positions = excerpts
        # Identical substrings also share an anchor offset, so use it to subdivide the buckets.
        buckets = (groups * self.length + anchor_offsets)[excerpt_ids] - positions
        return suffix_ranks(
            tokens.data, tokens.offsets[excerpt_ids] + positions, buckets, self.length
        )


def _remove_byte_spans(data: Column) -> Column:
    segments = map_span_gaps(
        F.col("removed"),
        F.length(data),
        lambda a, b: _slice_bytes_as_string(data, a, b),
    )
    return F.array_join(segments, "").cast("binary")


def _remove_character_spans(data: Column) -> Column:
    def find_char_boundary(offset: Column, step: int) -> Column:
        """Return the nearest offset in direction ``step`` that is not a UTF-8 continuation byte."""
        offsets = F.sequence(offset, offset + 3 * step)
        continuation_range = (F.lit(b"\x80"), F.lit(b"\xbf"))
        return F.get(
            F.filter(
                offsets,
                lambda pos: ~F.substring(data, pos + 1, 1).between(*continuation_range),
            ),
            0,
        )

    def slice_complete_chars(start: Column, end: Column) -> Column:
        return _slice_bytes_as_string(
            data, find_char_boundary(start, 1), find_char_boundary(end, -1)
        )

    return F.array_join(
        map_span_gaps(F.col("removed"), F.length(data), slice_complete_chars), ""
    )


def _slice_bytes_as_string(data: Column, start: Column, end: Column) -> Column:
    """Cast a byte slice to string for ``array_join``, without validating or altering the bytes."""
    return F.substring(data, start + 1, end - start).cast("string")
