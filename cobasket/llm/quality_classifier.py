"""Document quality scoring based on line-level quality probabilities.

A conditional random field (CRF) labels each line using its own features and those of the previous
and next lines. The document score is the length-weighted mean of the line marginals.

Labels are given per document, so during training every line inherits its document's label. Each
training sequence concatenates two documents, so the CRF learns that quality can vary within a text.
"""

import unicodedata
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.llm.arrays import (
    to_code_points,
    map_in_chunks,
    lengths_to_offsets,
    lengths_to_parent_indices,
    iter_chunk_slices,
    run_offsets,
    split_words,
)
from cobasket.llm.chain_crf import ChainCrf
from cobasket.llm.documents import WHITESPACE_CHARS, text_or_empty, with_struct_fields
from cobasket.llm.sampling import collect_training_sample

_LETTER, _CAPITAL, _DIGIT, _SPACE, _FULL_STOP, _PUNCTUATION, _SYMBOL = _KINDS = range(7)

# Sentence-ending punctuation, and other punctuation common in prose.
_FULL_STOPS = ".?。？"
_PROSE_MARKS = ",;:'\"()-‘’“”«»–—、，"

# Higher code points are clipped to this one, so they are classified as ideographs.
_CHAR_CLASS_TABLE_SIZE = 0x20000


class _Lines(NamedTuple):
    """Features, lengths and per-text counts of the non-blank lines in a batch of texts."""

    features: np.ndarray
    lengths: np.ndarray
    n_per_text: np.ndarray


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted CRF quality classifier with a few dozen parameters."""

    field: ChainCrf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_sample_rows: int = 4000,
        max_sample_bytes: int = 16 << 20,
        l2: float = 1.0,
    ) -> Self:
        """Fit the model on ``labels`` with columns ``doc_id`` and ``quality`` (1 = good, 0 = bad).

        The sample is limited to ``max_sample_rows`` untruncated texts and ``max_sample_bytes``. Label
        rows with nulls are ignored. Multiple labels for one id are resolved by majority vote, with
        ties counting as good. Without training data, every line scores 0.5.
        """
        votes = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
        majority_labels = votes.agg(
            (F.avg("quality") >= 0.5).cast("int").alias("label")
        )
        sampled_labels = majority_labels.orderBy(F.xxhash64("doc_id")).limit(
            max_sample_rows
        )
        labelled = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        texts, doc_labels = collect_training_sample(
            labelled, max_sample_rows, max_sample_bytes
        )

        kinds = _build_char_class_table()
        line_batches = [
            _extract_line_features(texts[chunk], kinds)
            for chunk in iter_chunk_slices(texts)
        ] or [_extract_line_features(texts, kinds)]
        features, _, n_lines = map(np.concatenate, zip(*line_batches))
        chain_offsets = np.append(lengths_to_offsets(n_lines)[:-1:2], len(features))
        line_labels = np.repeat(np.array(doc_labels, np.int64), n_lines)
        return cls(ChainCrf.fit(features, line_labels, chain_offsets, l2))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add a quality ``score`` from 0 to 1 and the ``line_scores`` it is computed from.

        The full text is the only input. Blank lines are skipped, and null or entirely blank texts
        score 0. All rows are preserved regardless of id, as are all columns that do not share a
        name with an output.
        """
        score_chunk = partial(self._score, kinds=_build_char_class_table())

        @F.arrow_udf("score double, line_scores array<double>")
        def score_quality(texts: pa.Array) -> pa.Array:
            return map_in_chunks(score_chunk, texts)

        return with_struct_fields(docs, score_quality(text_or_empty()))

    def _score(self, texts: pa.Array, kinds: np.ndarray) -> pa.Array:
        features, lengths, n_lines = _extract_line_features(texts, kinds)
        chain_offsets = lengths_to_offsets(n_lines)
        text_indices = lengths_to_parent_indices(n_lines)
        marginals = np.minimum(self.field.marginals(features, chain_offsets), 1)
        weighted_sums, total_lengths = (
            np.bincount(text_indices, w, len(texts))
            for w in (marginals * lengths, lengths)
        )
        line_scores = pa.ListArray.from_arrays(
            chain_offsets.astype(np.int32), marginals
        )
        scores = weighted_sums / np.maximum(total_lengths, 1)
        return pa.StructArray.from_arrays(
            [scores, line_scores], ["score", "line_scores"]
        )


def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class."""

    def classify(character: str) -> int:
        category = unicodedata.category(character)
        if category[0] in "LM":
            return _CAPITAL if category == "Lu" else _LETTER
        return (
            _DIGIT if category[0] == "N" else _SPACE if character.isspace() else _SYMBOL
        )

    table = np.array(
        [classify(chr(code_point)) for code_point in range(_CHAR_CLASS_TABLE_SIZE + 1)],
        np.uint8,
    )
    table[[*map(ord, _FULL_STOPS)]], table[[*map(ord, _PROSE_MARKS)]] = (
        _FULL_STOP,
        _PUNCTUATION,
    )
    return table


def _extract_line_features(texts: pa.Array, kinds: np.ndarray) -> _Lines:
    """Extract features for each non-blank line and its neighbours in the same text, plus a bias."""
    split_lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(split_lines.flatten(), f"[^{WHITESPACE_CHARS}]")
    lines = pc.ascii_trim_whitespace(split_lines.flatten().filter(has_word))
    text_indices = pc.list_parent_indices(split_lines).filter(has_word).to_numpy()
    lengths = pc.utf8_length(lines).to_numpy()
    line_codes = lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        np.unique(text_indices * len(lines) + line_codes, return_index=True)[1]
    ] = False
    base_features = np.column_stack(
        [*_character_features(lines, kinds), *_word_features(lines), is_duplicate]
    )

    n_lines = np.bincount(text_indices, minlength=len(texts))
    offsets = lengths_to_offsets(n_lines)
    line_indices = np.arange(len(lines))
    prev_indices = np.maximum(line_indices - 1, offsets[text_indices])
    next_indices = np.minimum(line_indices + 1, offsets[text_indices + 1] - 1)
    features = np.column_stack(
        [
            np.ones(len(lines)),
            base_features,
            base_features[prev_indices],
            base_features[next_indices],
        ]
    )
    return _Lines(features, lengths, n_lines)


def _character_features(lines: pa.Array, kinds: np.ndarray) -> list[np.ndarray]:
    """Return the square root of each character class's share, and sentence start and end flags."""
    code_points, offsets = to_code_points(lines)
    char_classes = kinds.take(code_points, mode="clip")
    lengths = np.diff(offsets)
    bin_indices = lengths_to_parent_indices(lengths) * len(_KINDS) + char_classes
    counts = np.bincount(bin_indices, minlength=len(lines) * len(_KINDS)).reshape(
        -1, len(_KINDS)
    )
    first = char_classes[offsets[:-1]]
    last = char_classes[offsets[1:] - 1]
    return [*np.sqrt(counts.T / lengths), first == _CAPITAL, last == _FULL_STOP]


def _word_features(lines: pa.Array) -> list[np.ndarray]:
    """Return features for word count, mean word length, and overall and consecutive repetition."""
    words = split_words(lines)
    codes = words.coded()[0]
    n_words = np.diff(words.offsets)
    line_indices = lengths_to_parent_indices(n_words)
    line_word_keys = line_indices * len(codes) + codes

    def repeat_ratio(keys: np.ndarray) -> np.ndarray:
        return (
            1
            - np.bincount(line_indices[run_offsets(keys)[:-1]], minlength=len(lines))
            / n_words
        )

    mean_word_bytes = np.diff(words.starts[words.offsets]) / n_words
    return [
        1 / np.sqrt(n_words),
        1 / np.sqrt(mean_word_bytes),
        repeat_ratio(np.sort(line_word_keys)),
        repeat_ratio(line_word_keys),
    ]
