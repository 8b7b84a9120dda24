"""Test that each corpus pipeline stage takes effect and preserves the input columns."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cobasket.execution.constants import create_literal_df
from cobasket.llm.bpe import WordBpe
from cobasket.llm.jobs import VOCABULARY_FILE
from tests.helpers import collect_rows
from tests.llm.corpora import (
    assert_keeps_other_columns,
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)

# Synthetic benchmark item.
QUESTION = generate_text(random.Random(0), 40)


def with_metadata_columns(docs):
    return docs.withColumns(
        {"lang": F.lit("aa"), "n_chars": F.length("text").cast("long")}
    )


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark = create_literal_df(spark, [(1, QUESTION)], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_removes_injected_defects_and_keeps_clean_documents(spark, folder):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 900) for _ in range(12)]
    unique_prefix, duplicate_passage = (
        generate_text(rng, 400) + " #",
        clean_texts[3][200:800],
    )
    # Synthetic low-quality, duplicated and contaminated texts.
    bad_texts = [
        "too short",
        clean_texts[0].replace(" ", " | "),
        clean_texts[1],
        clean_texts[2] + " Kalo",
        unique_prefix + duplicate_passage,
        f"{generate_text(rng, 200)} {QUESTION} {generate_text(rng, 200)}",
    ]
    docs = with_metadata_columns(documents(spark, enumerate(clean_texts + bad_texts)))
    docs.write.parquet(f"{folder}/documents.parquet")
    expected_docs = documents(spark, [*enumerate(clean_texts), (16, unique_prefix)])
    expected = WordBpe.load(VOCABULARY_FILE).encode(expected_docs)
    result = corpus_pipeline.run(spark, folder)
    assert collect_rows(result, "doc_id", "n_tokens", "token_ids") == collect_rows(
        expected.select("doc_id", F.size("token_ids"), "token_ids")
    )


def test_substring_dedup_updates_length_and_drops_emptied_documents(spark, folder):
    rows = [(1, QUESTION), (2, QUESTION), (3, f"Ö{QUESTION}ß"), (4, None), (5, "")]
    docs = with_metadata_columns(documents(spark, rows))
    result = corpus_pipeline.cut_repeated_strings(spark, docs, folder)
    expected = [(1, QUESTION, len(QUESTION)), (3, "Öß", 2), (4, None, None), (5, "", 0)]
    assert collect_rows(result, "doc_id", "text", "n_chars") == expected


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, folder, name, stage
):
    rng = random.Random(2)
    rows = with_edge_case_rows(
        enumerate(generate_text(rng, n) for n in (90, 100, 110, 40_000))
    )
    docs = with_conflicting_columns(with_metadata_columns(documents(spark, rows)))
    result = stage(spark, docs, folder)
    assert result.where("doc_id = 3").count() == 1
    assert stage(spark, docs.limit(0), folder).collect() == []
    if stage is not corpus_pipeline.encode_tokens:
        assert result.dtypes == docs.dtypes
        assert_keeps_other_columns(result, replaced=[])
