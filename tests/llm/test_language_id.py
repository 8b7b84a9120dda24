"""Test the language identifier's held-out accuracy and calibration."""

import random

import numpy as np
import pytest

from cobasket.llm import jobs
from cobasket.llm.language_id import LanguageIdentifier, calibrate
from cobasket.llm.sampling import collect_training_sample
from tests.helpers import sort_rows, collect_rows
from tests.llm.corpora import (
    SYLLABLES,
    assert_keeps_other_columns,
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)


@pytest.fixture(scope="module")
def labelled(spark):
    """Build a class-imbalanced training set with some missing ids, texts and labels."""
    rng = random.Random(0)
    languages = ["aa"] * 600 + ["bb"] * 40 + ["cc"] * 20
    rows = [
        (n, generate_text(rng, rng.randint(3, 60), lang), lang)
        for n, lang in enumerate(languages)
    ]
    rows += [
        (None, generate_text(rng, 9), "aa"),
        (-1, None, "bb"),
        (-2, "", "dd"),
        (-3, "kalo", None),
    ]
    return with_conflicting_columns(documents(spark, rows + rows[:2], "lang string"))


@pytest.fixture(scope="module")
def model(labelled) -> LanguageIdentifier:
    return LanguageIdentifier.fit(labelled, max_sample_rows=150)


def test_pruned_model_classifies_unseen_texts(spark, model):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, n, lang), lang)
        for lang in SYLLABLES
        for n in range(4, 30)
    ]
    rows.append(
        (0, generate_text(rng, 300, "aa") + generate_text(rng, 100_000, "bb"), "bb")
    )
    predictions = model.predict(documents(spark, rows, "truth string")).collect()
    assert all(
        row.lang_pred == row.truth and 0.5 < row.score <= 1 for row in predictions
    )
    assert model.weights.shape[1] < (model.idf < model.idf.max()).sum()


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = with_edge_case_rows([(1, "kalo"), (2, "½ ² _ 3"), (3, "日")])
    predictions = model.predict(documents(spark, rows)).collect()
    actual = sort_rows(
        (*row[:2], row.lang_pred == "und", row.score == 0) for row in predictions
    )
    assert actual == sort_rows(
        (doc_id, text, *[not any(map(str.isalpha, text or ""))] * 2)
        for doc_id, text in rows
    )


def test_model_is_independent_of_partitioning(labelled, model):
    refit_model = LanguageIdentifier.fit(labelled.repartition(5), max_sample_rows=150)
    assert (
        np.array_equal(refit_model.weights, model.weights)
        and refit_model.temperature == model.temperature
    )


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3))
    classes = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert calibrate(4 * logits, classes) == pytest.approx(4, rel=0.05)


def test_training_sample_respects_row_and_byte_limits(spark):
    rows = [(n, "x" * (10 if n else 999), "aa") for n in range(50)]
    labelled = documents(spark, rows, "label string")
    assert len(collect_training_sample(labelled, max_rows=7, max_bytes=500)[1]) == 7
    assert len(collect_training_sample(labelled, max_rows=70, max_bytes=125)[1]) == 12


def test_empty_input_and_conflicting_columns(spark, labelled, model):
    empty_df = documents(spark, [], "lang string")
    assert model.predict(empty_df).collect() == []
    untrained_result = LanguageIdentifier.fit(empty_df).predict(
        documents(spark, [(1, "kalo")])
    )
    assert collect_rows(untrained_result) == [(1, "kalo", "und", 0.0)]
    assert_keeps_other_columns(model.predict(labelled), replaced=["score"])
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageIdentifier.fit(labelled, max_languages=2)


def test_job_is_accurate_and_calibrated_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = (
        jobs.predicted_languages(spark, folder)
        .where("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    accuracy = np.mean([row.lang_pred == row.lang for row in rows])
    assert accuracy >= 0.98
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.03)
