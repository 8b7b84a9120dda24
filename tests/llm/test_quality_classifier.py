"""Test the CRF against brute-force enumeration of label sequences, and on corrupted text."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from cobasket.execution.constants import create_literal_df
from cobasket.llm import jobs
from cobasket.llm.chain_crf import ChainCrf
from cobasket.llm.quality_classifier import QualityClassifier
from tests.helpers import sort_rows, collect_rows
from tests.llm.corpora import (
    assert_keeps_other_columns,
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
    words,
)


def spoiled(text: str) -> str:
    """Insert symbols between words to simulate low-quality text."""
    return text.replace(" ", "### ")


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark) -> QualityClassifier:
    """Fit a classifier on data that includes null, duplicate, conflicting and orphaned labels."""
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randint(20, 300)) for _ in range(150)]
    rows = [(n, text if n % 4 else spoiled(text)) for n, text in enumerate(texts)]
    labels = [(n, int(n % 4 > 0)) for n in range(150)] * 2
    labels += [(1, 0), (2, None), (None, 1), (777, 0), (9000, 0), (9001, 1)]
    docs = with_conflicting_columns(documents(spark, with_edge_case_rows(rows)))
    return QualityClassifier.fit(docs, make_labels_df(spark, labels))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    crf = ChainCrf(rng.normal(size=3), 2 * rng.normal(size=(2, 2)))
    chain_offsets = np.array([0, 1, 1, 9, 11, 20])
    features = rng.normal(size=(20, 3))
    expected, log_partition = [], 0
    for start, end in pairwise(np.unique(chain_offsets)):
        label_seqs = np.array([*product([0, 1], repeat=end - start)])
        transition_scores = crf.transitions[label_seqs[:, :-1], label_seqs[:, 1:]].sum(
            axis=1
        )
        potentials = np.exp(
            label_seqs @ features[start:end] @ crf.weights + transition_scores
        )
        expected += [*(potentials @ label_seqs / potentials.sum())]
        log_partition += np.log(potentials.sum())
    assert crf.marginals(features, chain_offsets) == pytest.approx(expected)
    assert crf.forward_backward(features, chain_offsets)[1] == pytest.approx(
        log_partition
    )
    assert crf.marginals(features[:9], chain_offsets[:4]) == pytest.approx(expected[:9])


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    rng = random.Random(1)
    lines = [generate_text(rng, 40).replace("\n", " ") for _ in range(6)]
    lines[4:] = map(spoiled, lines[4:])
    (row,) = model.predict(documents(spark, [(1, "\n\n".join(lines))])).collect()
    assert [round(score) for score in row.line_scores] == [1, 1, 1, 1, 0, 0]
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=[*map(len, lines)])
    )


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(2)
    text = f"{generate_text(rng, 50_000)}\n{spoiled(generate_text(rng, 100_000))}"
    (row,) = model.predict(documents(spark, [(1, text)])).collect()
    assert row.score == pytest.approx(0.25, abs=0.03)


def test_only_texts_without_words_score_zero(spark, model):
    rows = with_edge_case_rows([(1, "Kalo."), (2, "\n"), (3, "a\nb")])
    scored = model.predict(documents(spark, rows)).collect()
    assert all(0 <= row.score <= 1 for row in scored)
    assert sort_rows((*row[:2], row.score == 0) for row in scored) == sort_rows(
        (doc_id, text, not words(text)) for doc_id, text in rows
    )


def test_empty_input_and_conflicting_columns(spark, model):
    assert model.predict(documents(spark, [])).collect() == []
    docs = documents(spark, [(1, "Kalo."), (2, None)])
    untrained_model = QualityClassifier.fit(docs, make_labels_df(spark, []))
    assert collect_rows(untrained_model.predict(docs), "doc_id", "score") == [
        (1, 0.5),
        (2, 0.0),
    ]
    assert_keeps_other_columns(
        model.predict(with_conflicting_columns(docs)), replaced=["score"]
    )


def test_job_is_accurate_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = (
        jobs.quality_scores(spark, folder)
        .where("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [row.predicted == quality for row in rows if row.quality == quality]
            )
            >= 0.9
        )
