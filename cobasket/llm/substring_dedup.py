"""Deduplicate passages across documents using seed-and-extend matching.

Documents are matched on their winnowed anchors, the *seeds* (:mod:`cobasket.llm.repeats`). All
occurrences of a seed are extended together, one word at a time in both directions, and split into
groups where their words differ. The cost per occurrence is constant, whereas pairwise extension
would be quadratic. Occurrences that stay in the same group for ``min_words`` words match, and
contiguous matches from successive seeds are merged into maximal repeats.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.functions.planning import let
from cobasket.llm.arrays import (
    TokenizedTexts,
    hash_ngrams,
    hash_binary_values,
    split_words,
)
from cobasket.llm.documents import WHITESPACE_CHARS, order_to_doc_id, text_or_empty
from cobasket.llm.repeats import (
    ROWS_PER_SALT_BUCKET,
    Excerpts,
    map_span_gaps,
    partition_by_document,
    find_repeats,
    merge_runs,
    with_spans,
)


def repeated_passages(
    docs: DataFrame, min_words: int = 13, share_rows: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Find passages of at least ``min_words`` words that also occur in an earlier document.

    Rows are ``doc_id, start, end, source_doc_id, source_start``, with offsets in words. Each
    repeated window of ``min_words`` words is attributed to one earlier occurrence, and a passage
    extends for as long as that source stays contiguous. Nulls, duplicates and other edge cases are
    handled as in :func:`remove_repeated_passages`.
    """
    return _maximal_repeats(docs, min_words, share_rows).select(
        order_to_doc_id("doc_order").alias("doc_id"),
        "start",
        "end",
        order_to_doc_id("source_order").alias("source_doc_id"),
        (F.col("start") + F.col("diagonal")).alias("source_start"),
    )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, share_rows: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs in an earlier document.

    Passages are matched against the original input, and repeats within a document are kept. Two
    columns are added, replacing any existing columns with the same names:

    - ``removed``: the maximal removed spans, as ``start`` and ``end`` word offsets;
    - ``kept_text``: the remaining words, each with its trailing whitespace.

    Nothing is removed from null, empty or short texts. Null ids sort last, and ties on id are broken
    by text hash. Duplicate rows count as one document, so they are not deduplicated against each
    other. Seeds with more than ``share_rows`` occurrences are salted across tasks, which does not
    change the result.
    """
    spans = merge_runs(_maximal_repeats(docs, min_words, share_rows))
    words_with_whitespace = F.regexp_extract_all(
        text_or_empty(), F.lit(f"[^{WHITESPACE_CHARS}]+[{WHITESPACE_CHARS}]*"), 0
    )
    deduplicated_text = F.when(
        F.size("removed") > 0, let(words_with_whitespace, _remove_word_spans)
    ).otherwise(text_or_empty())
    return with_spans(docs, spans, "removed").withColumn("kept_text", deduplicated_text)


def _maximal_repeats(docs: DataFrame, min_words: int, share_rows: int) -> DataFrame:
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    matches = find_repeats(
        docs, _SeedExtender(min_words, min_words // 3 + 1), share_rows
    )
    with_diagonal = matches.withColumn(
        "diagonal", F.col("source_start") - F.col("start")
    )
    return merge_runs(
        partition_by_document(with_diagonal),
        ["source_order", "source_hash", "diagonal"],
    )


@dataclass(frozen=True)
class _SeedExtender:
    """A :class:`cobasket.llm.repeats.Matcher` that compares word windows by seed extension."""

    length: int
    anchor_length: int
    within_documents: bool = False

    def split(self, texts: pa.Array) -> TokenizedTexts:
        return split_words(texts)

    def anchor_hashes(self, tokens: TokenizedTexts) -> np.ndarray:
        token_ids, vocabulary = tokens.coded()
        return hash_ngrams(
            hash_binary_values(vocabulary)[token_ids], self.anchor_length
        )

    def classes(self, excerpts: Excerpts) -> np.ndarray:
        tokens, group_ids, anchor_offsets, excerpt_indices, window_offsets = excerpts
        token_ids, _ = tokens.coded()
        seed_positions = tokens.offsets[:-1] + anchor_offsets

        def extend_seeds(steps: Iterable[int]) -> Iterator[np.ndarray]:
            """Yield class ids after 0, 1, 2... steps; occurrences that still match share an id.

            An occurrence may read beyond its excerpt, but none of its windows uses those ids.
            """
            class_ids = group_ids
            yield class_ids
            for step in steps:
                words = token_ids.take(seed_positions + step, mode="clip")
                class_ids, _ = pd.factorize(class_ids * len(token_ids) + words)
                yield class_ids

        left_classes = np.stack(
            [*extend_seeds(range(-1, self.anchor_length - self.length - 1, -1))]
        )
        right_classes = np.stack([*extend_seeds(range(self.length))])
        n_left = anchor_offsets[excerpt_indices] - window_offsets
        combined_classes = (
            left_classes[n_left, excerpt_indices] * len(seed_positions)
            + right_classes[self.length - n_left, excerpt_indices]
        )
        return pd.factorize(combined_classes * self.length + n_left)[0]


def _remove_word_spans(words: Column) -> Column:
    def concat_words(start: Column, end: Column) -> Column:
        # Look up words by index, since a slice would copy the whole array for each gap.
        gap_words = F.transform(F.sequence(start, end - 1), lambda index: words[index])
        return F.when(start < end, F.array_join(gap_words, ""))

    return F.array_join(
        map_span_gaps(F.col("removed"), F.size(words), concat_words), ""
    )
