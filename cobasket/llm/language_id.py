"""Language identification using multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are fitted on a bounded
sample with FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty leaves most of them
exactly zero. Part of the sample is held out to calibrate the predicted probabilities with
temperature scaling (Guo et al., 2017).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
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
    concat_ranges,
)
from cobasket.llm.documents import text_or_empty, with_struct_fields
from cobasket.llm.sampling import collect_training_sample

# Language code for texts whose language cannot be determined.
UNDETERMINED = "und"

# N-grams of one to three characters are hashed to 2^18 features.
_LONGEST_GRAM, _FEATURE_BITS = 3, 18
_N_FEATURES = 1 << _FEATURE_BITS

# Odd multiplier that distributes hashes evenly over 32 bits.
_HASH_MULTIPLIER = np.uint32(2_654_435_761)

# Every nth sampled text of each language is held out for calibration.
_CALIBRATION_STEP = 5


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters. The learning rate is ``alpha / (beta + sqrt(sum(gradient^2)))``."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.001
    n_epochs: int = 4
    batch_size: int = 16


class _SparseVectors(NamedTuple):
    """Sparse row vectors in CSR format. Every row must be non-empty."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> Self:
        lengths = np.diff(self.offsets)[rows]
        indices = concat_ranges(self.offsets[rows], lengths)
        return type(self)(
            self.features[indices], self.values[indices], lengths_to_offsets(lengths)
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by ``weights.T``, returning one row per text and one column per language."""
        sums = [
            np.add.reduceat(w[self.features] * self.values, self.offsets[:-1])
            for w in weights
        ]
        return np.stack(sums, axis=1).astype(np.float64)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier. Its size depends on the language count, not the corpus size."""

    languages: list[str]
    idf: np.ndarray
    columns: (
        np.ndarray
    )  # feature -> column of `weights`; unused features map to all-zero column 0
    weights: np.ndarray
    temperature: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_sample_rows: int = 6000,
        max_sample_bytes: int = 32 << 20,
        max_languages: int = 128,
        optimizer: FtrlParams = FtrlParams(),
    ) -> Self:
        """Fit the model on documents with a non-empty ``text`` and a non-null ``lang``.

        The sample is limited to ``max_sample_rows`` untruncated texts and ``max_sample_bytes``, with
        an equal row quota per language. Raises ``ValueError`` if ``max_languages`` is exceeded.
        """
        labelled = docs.select("doc_id", "text", F.col("lang").alias("label"))
        labelled = labelled.where("label IS NOT NULL AND text != ''")
        label_counts = dict(
            labelled.groupBy("label").count().limit(max_languages + 1).collect()
        )
        if len(label_counts) > max_languages:
            raise ValueError(f"there are more than {max_languages} languages")
        idf = _inverse_document_frequencies(labelled, sum(label_counts.values()))
        texts, labels = collect_training_sample(
            _sample_balanced(labelled, label_counts, max_sample_rows),
            max_sample_rows,
            max_sample_bytes,
        )
        columns = np.zeros(_N_FEATURES, np.int32)
        if not labels:
            return cls([], idf, columns, np.zeros((0, 1), np.float32), 1.0)

        languages, classes = np.unique(labels, return_inverse=True)
        vectors = _stack_vectors(
            [_tf_idf(texts[chunk], idf) for chunk in iter_chunk_slices(texts)]
        )
        train_rows, holdout_rows = _train_calibration_split(classes)
        weights = _fit_ftrl(vectors.take(train_rows), classes[train_rows], optimizer)
        temperature = 1.0
        if len(holdout_rows):
            temperature = calibrate(
                vectors.take(holdout_rows).times(weights), classes[holdout_rows]
            )
        active_features = np.flatnonzero(weights.any(axis=0))
        columns[active_features] = np.arange(1, len(active_features) + 1)
        compact_weights = np.pad(weights[:, active_features], ((0, 0), (1, 0)))
        return cls(
            languages.tolist(),
            idf,
            columns,
            np.ascontiguousarray(compact_weights),
            temperature,
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the most likely language as ``lang_pred`` and its probability as ``score``.

        The full text is the only input. Texts that are null or have no letters get ``und`` and 0, as
        do all texts if there was no training data. Ties are broken alphabetically. All rows are
        preserved regardless of id, as are all columns that do not share a name with an output.
        """

        @F.arrow_udf("lang_pred string, score double")
        def identify(texts: pa.Array) -> pa.Array:
            return map_in_chunks(self._identify, texts)

        return with_struct_fields(docs, identify(text_or_empty()))

    def _identify(self, texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        )
        if self.languages and len(valid_rows):
            vectors = _tf_idf(texts.take(valid_rows), self.idf)
            remapped = vectors._replace(
                features=self.columns[vectors.features].astype(np.int64)
            )
            probabilities = _softmax(remapped.times(self.weights) / self.temperature)
            predictions[valid_rows], scores[valid_rows] = probabilities.argmax(
                1
            ), probabilities.max(1)
        lang_codes = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        return pa.StructArray.from_arrays([lang_codes, scores], ["lang_pred", "score"])


def calibrate(logits: np.ndarray, classes: np.ndarray) -> float:
    """Return the temperature that maximises the likelihood of the true classes.

    Targets are smoothed as in Platt (1999), so that a perfectly classified sample does not push the
    temperature to zero. The loss is convex in the inverse temperature, so bisection on its
    derivative finds the minimum.
    """
    smoothing = 1 / (len(classes) + 2)
    target_logits = (1 - smoothing) * logits[
        np.arange(len(classes)), classes
    ] + smoothing * logits.mean(axis=1)
    low, high = 1e-3, 1e3
    while high > 1.0001 * low:
        mid = (low * high) ** 0.5
        is_overconfident = (_softmax(logits / mid) * logits).sum() > target_logits.sum()
        low, high = (mid, high) if is_overconfident else (low, mid)
    return high


def _term_counts(texts: pa.Array) -> _SparseVectors:
    """Count hashed n-grams per text in one chunk, after lowercasing and padding with spaces."""
    code_points, offsets = to_code_points(pc.utf8_lower(texts))
    code_points = np.insert(
        code_points, np.concatenate([offsets[:-1], offsets[1:]]), ord(" ")
    )
    row_prefixes = (
        np.arange(len(texts), dtype=np.uint32).repeat(np.diff(offsets) + 2)
        << _FEATURE_BITS
    )
    keys = []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for shift in range(_LONGEST_GRAM):
        hashes = ((hashes ^ hashes >> 15)[:-1] + code_points[shift:]) * _HASH_MULTIPLIER
        is_same_text = row_prefixes[: len(hashes)] == row_prefixes[shift:]
        keys.append(
            (row_prefixes[shift:] | hashes >> (32 - _FEATURE_BITS))[is_same_text]
        )
    keys = np.sort(np.concatenate(keys))
    runs = run_offsets(keys)
    keys = keys[runs[:-1]].astype(np.int64)
    return _SparseVectors(
        keys % _N_FEATURES, np.diff(runs), run_offsets(keys >> _FEATURE_BITS)
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> _SparseVectors:
    """Compute L2-normalised TF-IDF vectors with sublinear term frequency scaling."""
    features, counts, offsets = _term_counts(texts)
    values = (1 + np.log(counts.astype(np.float32))) * idf[features]
    norms = np.sqrt(np.add.reduceat(values * values, offsets[:-1]))
    return _SparseVectors(
        features, values / np.repeat(norms, np.diff(offsets)), offsets
    )


def _inverse_document_frequencies(labelled: DataFrame, n_documents: int) -> np.ndarray:
    def count_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(_N_FEATURES, np.int64)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                np.add.at(frequencies, _term_counts(batch["text"][chunk]).features, 1)
        features = np.flatnonzero(frequencies)
        yield pa.record_batch({"feature": features, "n": frequencies[features]})

    partial_counts = labelled.select("text").mapInArrow(
        count_frequencies, "feature long, n long"
    )
    features, totals = partial_counts.groupBy("feature").sum("n").toArrow().columns
    frequencies = np.zeros(_N_FEATURES)
    frequencies[features.to_numpy()] = totals.to_numpy()
    return (1 + np.log((1 + n_documents) / (1 + frequencies))).astype(np.float32)


def _sample_balanced(
    labelled: DataFrame, label_counts: dict[str, int], n_rows: int
) -> DataFrame:
    """Sample a roughly equal share of ``n_rows`` per language, or all its rows if it has fewer."""
    if not label_counts:
        return labelled
    label_count = F.map_from_arrays(
        F.lit(list(label_counts)), F.lit(list(label_counts.values()))
    )[F.col("label")]
    return labelled.where(
        F.pmod(F.xxhash64("doc_id", "text"), label_count) < n_rows / len(label_counts)
    )


def _stack_vectors(chunks: list[_SparseVectors]) -> _SparseVectors:
    features, values, offsets = zip(*chunks)
    lengths = np.concatenate([*map(np.diff, offsets)])
    return _SparseVectors(
        np.concatenate(features), np.concatenate(values), lengths_to_offsets(lengths)
    )


def _train_calibration_split(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return training and calibration row indices. Every language appears in the training set."""
    is_holdout = np.zeros(len(classes), bool)
    for language in np.unique(classes):
        rows = np.flatnonzero(classes == language)
        is_holdout[rows[_CALIBRATION_STEP - 1 :: _CALIBRATION_STEP]] = True
    return np.flatnonzero(~is_holdout), np.flatnonzero(is_holdout)


def _fit_ftrl(
    vectors: _SparseVectors, classes: np.ndarray, params: FtrlParams
) -> np.ndarray:
    """Fit weights with mini-batch FTRL-Proximal, updating only the features in each batch."""
    shape = (classes.max() + 1, _N_FEATURES)
    linear_acc = np.zeros(shape, np.float32)
    squared_acc = np.zeros(shape, np.float32)

    def solve_weights(linear: np.ndarray, squared: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(linear) * np.maximum(np.abs(linear) - params.l1, 0)
        return -soft_thresholded / (
            (params.beta + np.sqrt(squared)) / params.alpha + params.l2
        )

    batches = []
    for rows in np.array_split(
        np.arange(len(classes)), -(-len(classes) // params.batch_size)
    ):
        batch = vectors.take(rows)
        features, local_indices = np.unique(batch.features, return_inverse=True)
        batches.append(
            (features, batch._replace(features=local_indices), classes[rows])
        )
    for features, batch, targets in batches * params.n_epochs:
        linear, squared = linear_acc.take(features, axis=1), squared_acc.take(
            features, axis=1
        )
        weights = solve_weights(linear, squared)
        errors = _softmax(batch.times(weights))
        errors[np.arange(len(targets)), targets] -= 1
        gradient_terms = (
            errors.T[:, lengths_to_parent_indices(np.diff(batch.offsets))]
            * batch.values
        )
        gradient = np.stack(
            [np.bincount(batch.features, terms) for terms in gradient_terms]
        )
        new_squared = squared + gradient**2
        sigma = (np.sqrt(new_squared) - np.sqrt(squared)) / params.alpha
        linear_acc[:, features], squared_acc[:, features] = (
            linear + gradient - sigma * weights,
            new_squared,
        )
    return solve_weights(linear_acc, squared_acc)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
