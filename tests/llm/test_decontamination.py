"""Test contamination detection against brute-force alignment of every passage-document pair."""

import random
import re

import numpy as np
import pytest

from cobasket.execution.constants import create_literal_df
from cobasket.llm import jobs
from cobasket.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.helpers import sort_rows, collect_rows
from tests.llm.corpora import (
    assert_keeps_other_columns,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)

# Synthetic benchmark question.
QUESTION = "If seven pears cost as much as three melons, how many pears buy a crate of nine melons?"


def benchmark(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def normalize_text(text: str | None) -> str:
    return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))


def substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance between the passage and any substring of the text."""
    code_points = np.array([*map(ord, text)])
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for character in passage:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(
            next_costs[1:], costs[:-1] + (code_points != ord(character))
        )
        costs = np.minimum.accumulate(next_costs - positions) + positions
    return int(costs.min())


def find_expected_contamination(rows, items, rule: LeakRule) -> list[tuple]:
    leaks = []
    for item_id, item in set(items):
        item = normalize_text(item)
        last_start = max(len(item) - rule.passage_chars, 0)
        starts = (
            {*range(0, last_start, rule.stride), last_start}
            if len(item) >= rule.min_chars
            else ()
        )
        max_edits = int(min(len(item), rule.passage_chars) * rule.edit_rate + 1e-9)
        for doc_id, text in set(rows):
            edits = [
                substring_edit_distance(
                    item[start:][: rule.passage_chars], normalize_text(text)
                )
                for start in starts
            ]
            if match_edits := [n for n in edits if n <= max_edits]:
                leaks.append((doc_id, item_id, len(match_edits), min(match_edits)))
    return leaks


def apply_random_edits(rng: random.Random, text: str, rate: float) -> str:
    """Apply random character substitutions, deletions and insertions to the text."""
    return "".join(
        rng.choice(["x", "", c + "y"]) if rng.random() < rate else c for c in text
    )


@pytest.mark.parametrize(
    ("rule", "block_chars"),
    [(LeakRule(), 1 << 20), (LeakRule(24, 10, 12, 0.2, 3), 250)],
)
def test_leaks_match_brute_force_alignment(spark, rule, block_chars):
    rng = random.Random(rule.q)
    texts = [
        generate_text(rng, n, lang)
        for n, lang in ((7, "aa"), (14, "cc"), (25, "aa"), (16, "bb"))
    ]
    items = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    items += [(7, None), (8, "?!"), (9, "x" * 90)]
    contaminated_texts = [
        generate_text(rng, n % 3 * 9)[1:]
        + apply_random_edits(rng, texts[n % 4], n / 200)
        + generate_text(rng, n % 2 * 9)
        for n in range(48)
    ]
    rows = with_edge_case_rows(enumerate(contaminated_texts))
    result = find_leaks(
        documents(spark, rows), benchmark(spark, items), rule, block_chars
    )
    expected = find_expected_contamination(rows, items, rule)
    assert collect_rows(
        result, "doc_id", "item_id", "n_passages", "edits"
    ) == sort_rows(expected)
    assert len({edits for *_, edits in expected}) > 3


def test_locates_reformatted_item_at_end_of_long_text(spark):
    prefix = generate_text(random.Random(0), 100_000, "cc")
    leaked_text = QUESTION.upper().replace(" ", " \n* ")
    docs = documents(spark, [(1, f"{prefix} {leaked_text} The end.")])
    (leak,) = find_leaks(docs, benchmark(spark, [(4, QUESTION)])).collect()
    assert (leak.edits, leak.start, leak.end) == (
        0,
        len(prefix) + 1,
        len(prefix) + len(leaked_text),
    )


def test_matches_do_not_cross_document_boundaries(spark):
    docs = documents(spark, [(1, QUESTION[:45]), (2, QUESTION[45:])]).coalesce(1)
    assert find_leaks(docs, benchmark(spark, [(4, QUESTION)])).collect() == []


def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark):
    rows = [(1, QUESTION), (1, QUESTION), (1, "clean"), (None, QUESTION), (None, None)]
    docs = with_conflicting_columns(documents(spark, rows))
    items = benchmark(spark, [(None, QUESTION)])
    flagged_df = flag_contaminated(docs, items)
    clean_df = drop_contaminated(docs, items)
    assert collect_rows(
        flagged_df, "doc_id", "text", "contaminated", "n_items"
    ) == sort_rows(
        (doc_id, text, text == QUESTION, int(text == QUESTION)) for doc_id, text in rows
    )
    assert collect_rows(clean_df, "doc_id", "text") == [(1, "clean"), (None, None)]
    assert_keeps_other_columns(flagged_df, replaced=["n_items"])
    assert_keeps_other_columns(clean_df, replaced=[])


def test_empty_inputs(spark):
    assert (
        drop_contaminated(
            documents(spark, []), benchmark(spark, [(1, QUESTION)])
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, QUESTION)]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_rejects_rule_without_recall_guarantee():
    with pytest.raises(ValueError, match="smaller q"):
        LeakRule(edit_rate=0.2)


def test_job_flags_only_documents_containing_benchmark_items(spark, data_root):
    folder = f"{data_root}/sf0.01"
    items = [
        normalize_text(text)
        for _, text in collect_rows(spark.read.parquet(f"{folder}/benchmark.parquet"))
    ]
    rows = read_sample_rows(spark, folder)
    expected = [
        (doc_id, any(map(normalize_text(text).__contains__, items)))
        for doc_id, text in rows
    ]
    result = jobs.benchmark_contamination(spark, folder)
    assert collect_rows(result, "doc_id", "contaminated") == sort_rows(expected)
