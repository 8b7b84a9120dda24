"""Test backoff automaton scores against the smoothing formula applied to raw n-gram counts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cobasket.llm import jobs
from cobasket.llm.backoff_automaton import BackoffAutomaton, Ngrams, Smoothing
from cobasket.llm.language_model import pack_counts, score_documents, unpack_counts
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import (
    ascii_lower,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    with_edge_case_rows,
    words,
)

END = " "


def compute_expected_scores(
    rows, is_training, order: int, smoothing: Smoothing
) -> list[tuple]:
    """Return each row's id, token counts (total, known, training), unigram and n-gram scores."""
    sequences = [
        (doc_id, (END, *words(ascii_lower(text)), END)) for doc_id, text in rows
    ]
    counts, context_counts = Counter(), Counter()
    for doc_id, tokens in sequences:
        for end in range(1, len(tokens)) if is_training(doc_id) else ():
            for start in range(max(end - order + 1, 0), end + 1):
                counts[tokens[start : end + 1]] += 1
                context_counts[tokens[start:end]] += 1
    smoothed_total = context_counts[()] + 0.1 * (
        sum(len(ngram) == 1 for ngram in counts) + 1
    )

    def probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 0.1) / smoothed_total
        backoff_prob = probability(ngram[1:])
        ngram_prob = (counts[ngram] + smoothing.prior * backoff_prob) / (
            context_counts[ngram[:-1]] + smoothing.prior
        )
        return smoothing.trust * ngram_prob + (1 - smoothing.trust) * backoff_prob

    def score(tokens: tuple, n: int) -> float:
        ngrams = (
            tokens[max(end - n + 1, 0) : end + 1] for end in range(1, len(tokens))
        )
        return sum(math.log10(probability(ngram)) for ngram in ngrams)

    def count_known_tokens(tokens: tuple) -> int:
        return sum((token,) in counts for token in tokens[1:])

    return [
        (
            doc_id,
            len(s) - 1,
            count_known_tokens(s),
            context_counts[()],
            score(s, 1),
            score(s, order),
        )
        for doc_id, s in sequences
    ]


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 1 << 20), (2, 1 << 20), (4, 10_000)]
)
def test_scores_match_smoothing_formula(spark, order, block_bytes):
    rng = random.Random(order)
    texts = [generate_text(rng, rng.randint(1, 300)) for _ in range(40)] + [
        generate_text(rng, 30_000)
    ]
    rows = with_edge_case_rows(enumerate(texts + texts[:1] * 20))
    smoothing = Smoothing(prior=2, trust=0.9)
    docs = with_conflicting_columns(documents(spark, rows))
    result = score_documents(
        docs, F.col("doc_id") % 3 != 0, order, smoothing, block_bytes
    )
    expected = compute_expected_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 3, order, smoothing
    )
    assert_rows(result.drop("is_training"), expected)


def test_probabilities_sum_to_one_in_every_state():
    texts = pa.array(["a b c a b d", "b c", "", "a a a", "unknown"])
    ngrams = Ngrams.of(texts, np.array([True] * 4 + [False]), order=3)
    automaton = BackoffAutomaton.of(ngrams, ngrams.counts, 15, 5, Smoothing(prior=1))
    tokens = np.arange(*ngrams.levels[:2])
    for state in np.unique(automaton.targets):
        _, log_probs = automaton.read(np.full(len(tokens), state), tokens)
        assert (10**log_probs).sum() == pytest.approx(1)


def test_word_order_affects_score(spark):
    rows = [(n, "the cat sat on a mat") for n in range(200)]
    rows += [(-1, "the cat sat on a mat"), (-2, "mat a on sat cat the")]
    result = score_documents(documents(spark, rows), F.col("doc_id") >= 0).where(
        "doc_id < 0"
    )
    (_, fluent_unigram, fluent_score), (_, reversed_unigram, reversed_score) = (
        collect_rows(result, "doc_id", "unigram_score", "score")
    )
    assert (
        reversed_score < fluent_unigram == pytest.approx(reversed_unigram)
        and fluent_unigram < fluent_score
    )


def test_empty_input_and_empty_training_set(spark):
    assert score_documents(documents(spark, []), F.lit(True)).collect() == []
    untrained_result = score_documents(
        documents(spark, [(1, "a b")]), F.lit(None).cast("boolean")
    )
    assert_rows(untrained_result, [(1, False, 3, 0, 0, 0.0, 0.0)])


@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300), min_size=1))
def test_pack_counts_round_trip(counts):
    packed = pack_counts(np.array(counts), np.array([0, len(counts) // 2, len(counts)]))
    assert unpack_counts(packed).tolist() == counts
    assert unpack_counts(packed[1:]).tolist() == counts[len(counts) // 2 :]


def test_job_matches_smoothing_formula(spark, data_root):
    def is_training(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 10 != 0

    folder = f"{data_root}/sf0.001"
    rows = read_sample_rows(spark, folder)
    scored = compute_expected_scores(rows, is_training, 2, Smoothing())
    expected = [(doc_id, not is_training(doc_id), *rest) for doc_id, *rest in scored]
    assert_rows(jobs.language_model_scores(spark, folder), expected)
